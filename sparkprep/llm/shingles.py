"""Word shingles and SuperMinHash signatures, vectorised over the bytes of many texts."""

from __future__ import annotations

import numpy as np

SIGNATURE = 252
BANDS = 36

_GOLDEN = np.uint64(0x9E3779B97F4A7C15)
_BASE = np.uint64(0x9E3779B97F4A7C13)
_BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C13, -1, 1 << 64))
# elements handled at once, each with a permutation of the signature's positions
_CHUNK = 65536


def mix(x: np.ndarray) -> np.ndarray:
    """The splitmix64 finaliser: spreads every input bit over the whole word."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE_CODES = mix(np.arange(1, 257, dtype=np.uint64) * _GOLDEN)
_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[ord("A"):ord("Z") + 1] += 32
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True


def word_hashes(text: str) -> np.ndarray:
    """A 64-bit hash of each word; words are split at ASCII white space, A-Z count as a-z."""
    data = np.frombuffer(text.encode("utf-8", "replace"), dtype=np.uint8)
    if not len(data):
        return np.empty(0, dtype=np.uint64)
    inside = np.concatenate([[False], ~_SPACE[data], [False]])
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[::2], edges[1::2]
    # polynomial of the word's bytes, from running sums over the whole text
    powers = np.cumprod(np.full(len(data), _BASE, dtype=np.uint64))
    sums = np.concatenate([[np.uint64(0)], np.cumsum(_BYTE_CODES[_FOLD[data]] * powers)])
    shift = np.concatenate([[np.uint64(1)], np.cumprod(np.full(int(starts[-1]) if len(starts) else 0, _BASE_INVERSE, dtype=np.uint64))])
    return mix((sums[ends] - sums[starts]) * shift[starts] + (ends - starts).astype(np.uint64))


def shingle_set(text: str | None, size: int = 5) -> np.ndarray:
    """Sorted distinct hashes of all runs of ``size`` words; a shorter text is one shingle, an empty one none."""
    words = word_hashes(text or "")
    if not len(words):
        return words
    size = min(size, len(words))
    total = np.zeros(len(words) - size + 1, dtype=np.uint64)
    for k in range(size):
        total = mix(total * _BASE + words[k:len(words) - size + 1 + k])
    return np.unique(total)


def super_minhash(sets: list[np.ndarray], length: int = SIGNATURE) -> np.ndarray:
    """Signatures of non-empty sets, one row each.

    Every element visits the positions in a random order of its own and offers its j-th
    position a value between j and j+1; each position keeps the smallest offer. Once all
    positions of a set hold less than j, later visits can't change it and stop.
    """
    signatures = np.full((len(sets), length), np.iinfo(np.uint64).max, dtype=np.uint64)
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    elements = np.concatenate(sets) if sets else np.empty(0, np.uint64)
    flat = signatures.reshape(-1)
    steps = np.arange(1, length + 1, dtype=np.uint64) * _GOLDEN
    for at in range(0, len(elements), _CHUNK):
        own, seeds = owner[at:at + _CHUNK], elements[at:at + _CHUNK]
        order = np.tile(np.arange(length, dtype=np.uint16), (len(seeds), 1))
        rows = np.arange(len(seeds))
        for j in range(length):
            open_sets = signatures[own[0]:own[-1] + 1].max(axis=1) >= np.uint64(j << 32)
            going = open_sets[own - own[0]]
            if not going.all():
                own, seeds, rows = own[going], seeds[going], rows[going]
            if not len(own):
                break
            random = mix(seeds + steps[j])
            pick = j + (((random & np.uint64(0xFFFFFFFF)) * np.uint64(length - j)) >> np.uint64(32)).astype(np.int64)
            position = order[rows, pick].astype(np.int64)
            order[rows, pick] = order[rows, j]
            np.minimum.at(flat, own * length + position, np.uint64(j << 32) + (random >> np.uint64(32)))
    return signatures


def band_keys(signatures: np.ndarray, bands: int = BANDS) -> np.ndarray:
    """One hash per band of consecutive signature positions."""
    parts = signatures.reshape(len(signatures), bands, -1)
    keys = np.tile(np.arange(bands, dtype=np.uint64), (len(signatures), 1))
    for k in range(parts.shape[2]):
        keys = mix(keys * _BASE + parts[:, :, k])
    return keys.view(np.int64)


def linked_groups(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set the first row it is linked to, directly or through others.

    Two sets are linked if their intersection has at least ``percent`` of their union. All
    intersections are counted at once: elements found in the same rows count together.
    """
    sizes = np.array([len(s) for s in sets], dtype=np.int64)
    rows = np.repeat(np.arange(len(sets)), sizes)
    elements = np.concatenate(sets)
    order = np.argsort(elements, kind="stable")
    rows, elements = rows[order], elements[order]
    starts = np.flatnonzero(np.concatenate([[True], elements[1:] != elements[:-1]]))
    counts = np.diff(np.append(starts, len(elements)))
    pattern = np.add.reduceat(mix(rows.astype(np.uint64) + _GOLDEN), starts)
    shared = counts > 1
    _, first, weight = np.unique(pattern[shared], return_index=True, return_counts=True)
    starts, counts = starts[shared][first], counts[shared][first]
    common = np.zeros((len(sets), len(sets)), dtype=np.float64)
    for at in range(0, len(starts), 2048):
        block = slice(at, at + 2048)
        columns = np.repeat(np.arange(len(starts[block])), counts[block])
        within = np.arange(len(columns)) - np.repeat(np.cumsum(counts[block]) - counts[block], counts[block])
        member = np.zeros((len(sets), len(starts[block])), dtype=np.float32)
        member[rows[np.repeat(starts[block], counts[block]) + within], columns] = 1
        common += (member * weight[block].astype(np.float32)) @ member.T
    linked = 100 * common >= percent * (sizes[:, None] + sizes[None, :] - common)
    np.fill_diagonal(linked, True)
    group = np.arange(len(sets))
    while True:
        lower = np.where(linked, group[None, :], len(sets)).min(axis=1)
        lower = lower[lower]
        if (lower == group).all():
            return group
        group = lower
