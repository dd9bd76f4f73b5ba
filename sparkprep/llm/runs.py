"""Stretches of a text that repeat the same words over and over, found through basic factors.

The dictionary of basic factors names every stretch of 1, 2, 4, ... words so that equal
stretches share a name; a longer name is the pair of its halves' names. The next place of a
name says how far its stretch moves before it comes again. Inside a run of period q, every
stretch of q to 2q words comes again exactly q words later, so neighbouring places with the
same distance are one progression, which spans the whole run. Each period is read at the one
length where it lies between half the length and the length, so no run is proposed twice.
A stretch that occurs once in a text is part of no longer repeated one and gets no name, which
leaves little to sort after the first lengths.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkprep.session import ship_package

CHUNK_WORDS = 1 << 18
RUNS_TYPE = "runs array<struct<start: long, length: long, period: long>>, collapsed string"


def find_runs(words: np.ndarray, min_length: int = 6, min_repeats: int = 4) -> np.ndarray:
    """(start, length, period) of every maximal run in a sequence of whole numbers, by start, then period.

    A run's length is at least ``min_length`` and ``min_repeats`` (3 or more) times its smallest period.
    """
    size, width = len(words), 1
    places, keys = np.arange(size), words.astype(np.int64)
    found = [np.empty((0, 3), np.int64)]
    while len(places) > 1:
        order = np.argsort(keys, kind="stable")
        places, keys = places[order], keys[order]
        again = keys[1:] == keys[:-1]
        step = np.diff(places)
        near = np.flatnonzero(again & (step <= width) & (2 * step > width))
        if len(near):
            found.append(progressions(places[near], step[near], width))
        repeated = np.append(again, False) | np.append(False, again)
        names = np.full(size + width, -1)
        names[places[repeated]] = np.cumsum(np.append(True, ~again))[repeated]
        places = np.flatnonzero((names[:size] >= 0) & (names[width:] >= 0))
        keys = names[places] * (size + 1) + names[places + width]
        width *= 2
    runs = np.concatenate(found)
    runs = runs[runs[:, 1] >= np.maximum(min_length, min_repeats * runs[:, 2])]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def progressions(places: np.ndarray, steps: np.ndarray, width: int) -> np.ndarray:
    """Joins neighbouring places whose stretches come again at the same distance: (start, length, period)."""
    order = np.argsort(places)
    places, steps = places[order], steps[order]
    first = np.flatnonzero(np.append(True, (np.diff(places) != 1) | (np.diff(steps) != 0)))
    last = np.append(first[1:], len(places)) - 1
    return np.column_stack((places[first], places[last] - places[first] + steps[first] + width, steps[first]))


def kept_words(size: int, runs: np.ndarray) -> np.ndarray:
    """False for the words that a run holds after its first period."""
    change = np.zeros(size + 1, np.int64)
    np.add.at(change, runs[:, 0] + runs[:, 2], 1)
    np.add.at(change, runs[:, 0] + runs[:, 1], -1)
    return np.cumsum(change)[:size] == 0


def chunks(texts: pd.Series) -> Iterator[list[list[bytes]]]:
    """The texts' words, in lists of texts of about ``CHUNK_WORDS`` words together."""
    chunk, size = [], 0
    for text in texts:
        chunk.append((text or "").encode().split())  # on bytes, only ASCII white space splits
        size += len(chunk[-1])
        if size >= CHUNK_WORDS:
            yield chunk
            chunk, size = [], 0
    yield chunk


def search_chunk(texts: list[list[bytes]], min_length: int, min_repeats: int) -> Iterator[np.ndarray]:
    """The runs of each text, found for all of them at once."""
    number, names, starts = count(), [], []
    for words in texts:
        starts.append(len(names))
        names.extend(map(defaultdict(number.__next__).__getitem__, words))
        names.append(next(number))  # occurs once, so no run leaves its text
    runs = find_runs(np.array(names, np.int64), min_length, min_repeats)
    cuts = np.searchsorted(runs[:, 0], [*starts, len(names)])
    for start, a, b in zip(starts, cuts, cuts[1:]):
        yield runs[a:b] - [start, 0, 0]


def collapse_runs(docs: DataFrame, text_col: str = "text", min_length: int = 6, min_repeats: int = 4) -> DataFrame:
    """Adds ``runs`` (start, length and period in words, by start, then period) and ``collapsed``.

    Words are what stands between ASCII white space. ``collapsed`` is the text with one period left
    of each run, its words joined by one space. A null or empty text has no runs and an empty
    ``collapsed``. All other columns stay; columns that have one of the new names are replaced.
    """
    ship_package(docs.sparkSession)

    @F.pandas_udf(RUNS_TYPE)
    def search(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for chunk in chunks(texts):
            for words, runs in zip(chunk, search_chunk(chunk, min_length, min_repeats)):
                left = words
                if len(runs):
                    left = [words[i] for i in np.flatnonzero(kept_words(len(words), runs))]
                rows.append(([dict(zip(("start", "length", "period"), r)) for r in runs.tolist()], b" ".join(left).decode()))
        return pd.DataFrame(rows, columns=["runs", "collapsed"])

    found = docs.withColumn("__found", search(F.col(text_col)))
    return found.withColumns({"runs": F.col("__found.runs"), "collapsed": F.col("__found.collapsed")}).drop("__found")
