"""Personal data in text: e-mail and IP addresses, card and phone numbers.

Exact forms are found by patterns. A character tagger (bidirectional LSTM with CRF
transitions) adds data in forms that no pattern knows, such as spelled-out signs. It learns from
labelled spans, from the same spans written in other ways, and from strings that only look alike.
Texts are read in overlapping windows; where windows overlap their tag scores are averaged, and one
best path over each connected stretch settles the spans. All these forms hold a digit, an at sign or
a spelled-out sign, so windows without any have none and need no network.
"""

from __future__ import annotations

import random
import re
from bisect import bisect_left
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkprep.llm.components import stored
from sparkprep.llm.tagger import CharTagger, character_codes
from sparkprep.session import ship_package

KINDS = ["email", "ip", "card", "phone"]
SPANS = "array<struct<kind: string, start: int, end: int, exact: boolean>>"
WINDOW, STRIDE = 64, 32
REWRITES = 3
# Fewest and most digits of a span that the tagger may add.
DIGITS = {"email": (0, 40), "ip": (4, 12), "card": (16, 19), "phone": (8, 15)}

LOCAL_PART = re.compile(r"[A-Za-z0-9._%+-]*\Z")
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
IP = re.compile(r"[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
SIGN = re.compile(r"[0-9@]")
#: Digits, at signs, and both signs of an address as words.
ANCHOR = re.compile(r"[0-9@]|\bdot\b|[(\[]at[)\]]|\bat [\w-]+\.\w")
AT_SIGN = re.compile(r"@|\bat\b")


def luhn(digits: str) -> bool:
    odd, even = digits[-1::-2], digits[-2::-2]
    return (sum(map(int, odd)) + sum(sum(divmod(2 * int(d), 10)) for d in even)) % 10 == 0


def email_spans(text: str) -> Iterator[tuple[int, int]]:
    """Leftmost addresses: each at sign with the characters before it, back to the last address."""
    done = 0
    at = text.find("@")
    while at >= 0:
        start = at
        while start > done and (text[start - 1] in "._%+-" or (text[start - 1].isascii() and text[start - 1].isalnum())):
            start -= 1
        match = DOMAIN.match(text, at) if start < at else None
        if match:
            yield start, match.end()
            done = match.end()
        at = text.find("@", max(at + 1, done))


def pattern_spans(text: str) -> list[tuple[str, int, int]]:
    """(kind, start, end) in code points, by kind as listed, then start."""
    if not SIGN.search(text):
        return []
    spans = [("email", a, b) for a, b in email_spans(text)]
    spans += [("ip", *m.span()) for m in IP.finditer(text) if all(len(p.lstrip("0")) <= 3 and int(p[-3:]) <= 255 for p in m[0].split("."))]
    for m in CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 16 <= len(digits) <= 19 and luhn(digits):
            spans.append(("card", *m.span()))
    spans += [("phone", *m.span()) for m in PHONE.finditer(text) if 8 <= sum(c.isdigit() for c in m[0]) <= 15]
    return spans


def window_starts(text: str) -> np.ndarray:
    """Starts of the windows, on a fixed grid, that hold a digit, an at sign or a spelled-out sign."""
    anchors = np.fromiter((m.start() for m in ANCHOR.finditer(text)), np.int64)
    last = anchors // STRIDE
    return np.unique(np.concatenate([last, last[last > 0] - 1])) * STRIDE


def windows(codes: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """(time, window); positions past the end are 0."""
    padded = np.concatenate([codes, np.zeros(WINDOW, codes.dtype)])
    return padded[starts[None, :] + np.arange(WINDOW)[:, None]]


def tag_scores(tagger: CharTagger, all_windows: np.ndarray) -> np.ndarray:
    """(window, time, tag), computed a bounded number of windows at a time."""
    parts = [tagger.emissions(all_windows[:, at:at + 1024]).transpose(1, 0, 2) for at in range(0, all_windows.shape[1], 1024)]
    return np.concatenate(parts)


def tagged_spans(tagger: CharTagger, texts: list[str]) -> list[list[tuple[str, int, int]]]:
    """The spans that the tagger sees in each text."""
    found: list[list[tuple[str, int, int]]] = [[] for _ in texts]
    starts = [window_starts(t) for t in texts]
    if not sum(map(len, starts)):
        return found
    scores = tag_scores(tagger, np.concatenate([windows(character_codes(t), s) for t, s in zip(texts, starts) if len(s)], axis=1))
    stretches, at = [], 0
    for row, begin in enumerate(starts):
        for run in np.split(begin, np.flatnonzero(np.diff(begin) > WINDOW) + 1) if len(begin) else []:
            length = int(run[-1] - run[0]) + WINDOW
            total, seen = np.zeros((length, scores.shape[2]), np.float32), np.zeros((length, 1), np.float32)
            for start in (run - run[0]).tolist():
                total[start:start + WINDOW] += scores[at]
                seen[start:start + WINDOW] += 1
                at += 1
            stretches.append((row, int(run[0]), total / np.maximum(seen, 1)))
    stretches.sort(key=lambda s: len(s[2]))
    for first in range(0, len(stretches), 64):
        some = stretches[first:first + 64]
        padded = np.full((len(some[-1][2]), len(some), scores.shape[2]), -1e6, np.float32)
        padded[:, :, 0] = 0
        for i, (_, _, score) in enumerate(some):
            padded[:len(score), i] = score
        for (row, offset, score), tags in zip(some, tagger.best_paths(padded).T):
            edges = np.flatnonzero(np.diff(np.concatenate([[0], tags[:len(score)], [0]])))
            for start, end in zip(edges[:-1].tolist(), edges[1:].tolist()):
                if tags[start]:
                    found[row].append((KINDS[tags[start] - 1], offset + start, min(offset + end, len(texts[row]))))
    return found


def acceptable(text: str, kind: str, start: int, end: int) -> bool:
    """Whether a tagged span has what its kind needs and doesn't cut a word or number in two."""
    part = text[start:end]
    digits = "".join(c for c in part if c in "0123456789")
    if start and text[start - 1].isalnum() and part[0].isalnum() or end < len(text) and text[end].isalnum() and part[-1].isalnum():
        return False
    if not DIGITS[kind][0] <= len(digits) <= DIGITS[kind][1]:
        return False
    if kind == "email":
        return bool(AT_SIGN.search(part, 1, len(part) - 1)) and ("." in part or "dot" in part)
    if kind == "ip":
        numbers = re.findall("[0-9]+", part)
        return len(numbers) == 4 and all(int(n) <= 255 for n in numbers)
    return kind != "card" or luhn(digits)


def other_form(kind: str, part: str, rng: random.Random) -> str:
    """The same data written as no pattern expects it."""
    if kind == "email":
        name, _, host = part.partition("@")
        at, dot = rng.choice([(" at ", " dot "), (" (at) ", " dot "), ("[at]", "[dot]"), (" at ", "."), (" (at) ", "."), (" @ ", ".")])
        return name + at + host.replace(".", dot)
    digits = "".join(c for c in part if c.isdigit())
    if kind == "ip":
        return rng.choice([" . ", "[.]", ". "]).join(part.split("."))
    if kind == "card":
        return rng.choice([".", "/", "  ", " - ", "_"]).join(digits[i:i + 4] for i in range(0, len(digits), 4))
    return rng.choice(["", "00", "(0)"]) + rng.choice([" ", "-", "/", "."]).join([digits[:3], digits[3:6], digits[6:]])


def look_alike(kind: str, rng: random.Random) -> str:
    """A string of similar characters that is no personal data."""
    number = lambda n: "".join(rng.choices("0123456789", k=n))
    if kind == "email":
        return rng.choice([f"@{number(2)}name", "at the dot", f"3 @ {number(2)}.50", "look at it. dot"])
    if kind == "ip":
        return rng.choice([f"{rng.randint(1, 20)}.{rng.randint(0, 30)}.{rng.randint(0, 9)}", f"{number(4)}.{number(2)}", f"v{number(1)}.{number(1)}"])
    if kind == "card":
        return rng.choice([number(rng.randint(20, 26)), number(rng.randint(9, 13)), f"{number(4)} {number(4)}"])
    return rng.choice([f"20{number(2)}-0{rng.randint(1, 9)}-1{number(1)}", f"{number(1)},{number(3)},{number(3)}", number(rng.randint(4, 7)), f"{number(2)}:{number(2)}:{number(2)}"])


def rewritten(text: str, spans: list[tuple[str, int, int]], rng: random.Random) -> tuple[str, np.ndarray]:
    """A text whose spans are written in other forms or make way for look-alikes, and the tag of each character."""
    parts, tags, at = [], [], 0
    for kind, start, end in sorted(spans, key=lambda s: s[1]):
        if start < at:
            continue
        real = rng.random() < 0.7
        new = other_form(kind, text[start:end], rng) if real else look_alike(kind, rng)
        parts += [text[at:start], new]
        tags += [np.zeros(start - at, np.int64), np.full(len(new), (KINDS.index(kind) + 1) * real)]
        at = end
    return "".join([*parts, text[at:]]), np.concatenate([*tags, np.zeros(len(text) - at, np.int64)])


def all_spans(tagger: CharTagger | None, texts: list[str]) -> list[list[tuple[str, int, int, bool]]]:
    """Pattern spans (exact), and tagged ones that don't touch them, by kind as listed, then start."""
    spans = [[(*s, True) for s in pattern_spans(t)] for t in texts]
    if tagger is not None:
        for text, known, more in zip(texts, spans, tagged_spans(tagger, texts)):
            taken = sorted((a, b) for _, a, b, _ in known)
            begins = [a for a, _ in taken]
            reach = list(accumulate((b for _, b in taken), max))
            for kind, start, end in more:
                before = bisect_left(begins, end)
                if acceptable(text, kind, start, end) and (before == 0 or reach[before - 1] <= start):
                    known.append((kind, start, end, False))
    return [sorted(s, key=lambda x: (KINDS.index(x[0]), x[1])) for s in spans]


def find_personal_data(docs: DataFrame, tagger: CharTagger | None, text_col: str = "text", spans_col: str = "spans") -> DataFrame:
    """Add the personal data of every whole text as spans: kind, start and end in code points, and
    whether it has an exact form.

    Without a tagger only the exact forms are found. A null text has none. A column named
    ``spans_col`` is replaced; other columns and repeated rows stay.
    """
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(tagger)

    @F.pandas_udf(SPANS)
    def find(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for column in batches:
            texts = [t or "" for t in column]
            found = [s for at in range(0, len(texts), 256) for s in all_spans(shared.value, texts[at:at + 256])]
            yield pd.Series([[{"kind": k, "start": a, "end": b, "exact": x} for k, a, b, x in s] for s in found], dtype=object)

    return docs.withColumn(spans_col, find(text_col))


def label_sample(docs: DataFrame, most: int = 3000, text_col: str = "text") -> DataFrame:
    """At most ``most`` distinct texts with a digit or an at sign, labelled by the patterns.

    Copies are merged by their hashes before the sample is cut, so they take one place together.
    """
    texts = docs.select(F.col(text_col).alias("text")).where(F.col("text").rlike("[0-9@]")).withColumn("order", F.xxhash64("text"))
    first = texts.select("order").distinct().orderBy("order").limit(most)
    picked = texts.join(F.broadcast(first), "order", "left_semi").select("text").distinct()
    return find_personal_data(stored(picked, "labelled"), None)


def train_tagger(labelled: DataFrame, most: int = 8000, text_col: str = "text", spans_col: str = "spans") -> CharTagger | None:
    """Train on at most ``most`` windows of labelled texts, half of them with a span if there are enough.

    Each text with spans is read as it is and ``REWRITES`` times with its spans rewritten.
    ``spans_col`` holds (kind, start, end) structs. Windows are picked by a hash of their
    content. Without a labelled span there is nothing to learn and the result is None.
    """
    ship_package(labelled.sparkSession)

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for text, spans in zip(batch["text"], batch["spans"]):
                text, tags, known = text or "", np.zeros(len(text or ""), np.int64), []
                for span in spans if spans is not None else []:
                    tags[span["start"]:span["end"]] = KINDS.index(span["kind"]) + 1
                    known.append((span["kind"], span["start"], span["end"]))
                rng = random.Random(text)
                for read, marked in [(text, tags), *(rewritten(text, known, rng) for _ in range(REWRITES if known else 0))]:
                    starts = window_starts(read)
                    if len(starts):
                        codes, marks = windows(character_codes(read), starts).T, windows(marked, starts).T
                        yield pd.DataFrame({"codes": [c.astype(np.uint8).tobytes() for c in codes], "tags": [t.astype(np.uint8).tobytes() for t in marks], "marked": marks.any(axis=1)})

    cuts = labelled.select(F.col(text_col).alias("text"), F.col(spans_col).alias("spans")).mapInPandas(cut, "codes binary, tags binary, marked boolean")
    some = [cuts.where(F.col("marked") == m).distinct().orderBy(F.xxhash64("codes"), "codes").limit(most // 2).collect() for m in (True, False)]
    if not some[0]:
        return None
    codes, tags = (np.array([np.frombuffer(r[c], np.uint8) for rows in some for r in rows]).T.astype(np.int64) for c in ("codes", "tags"))
    tagger = CharTagger(len(KINDS) + 1)
    tagger.fit(codes, tags, updates=400)
    return tagger
