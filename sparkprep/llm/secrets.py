"""Secrets in text: credentials by their form, and random-looking strings by entropy.

Strings of letters, digits and a few symbols are scanned with a sliding window. The window's
Shannon entropy is kept up to date from character counts as it moves, and compared with a
limit that depends on the characters the string is made of. Known harmless forms are let go.
Credentials found by their form and documented examples are cut out of a string first, so that
a key joined to one of them is seen.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkprep.session import ship_package

KINDS = ["assign", "access", "hex", "entropy"]
SPANS = "array<struct<kind: string, start: int, end: int>>"

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{32,}")
KEYWORDS = re.compile(r"passw|secret|token|api_?key", re.IGNORECASE | re.ASCII)

CANDIDATE = re.compile(r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{20,}")
WINDOW = 20
# Character classes of candidate strings with the entropy, in bits per character, from which a
# window counts as random. Strings of letters or digits alone are words and numbers.
CLASSES = [
    (re.compile(r"(?=.*[0-9])(?=.*[a-f])[0-9a-f]+|(?=.*[0-9])(?=.*[A-F])[0-9A-F]+"), 3.0),
    (re.compile(r"(?=.*[0-9])(?=.*[A-Za-z])[A-Za-z0-9+/_=-]+"), 3.6),
]
# Harmless strings that look random: UUIDs, paths and file names of words, documented example keys.
ALLOWED = [
    r"[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}",
    r"[A-Za-z]*([/_-][A-Za-z]*)*([/_-]?[0-9]{1,4})?",
    r"wJalrXUtnFEMI/K7MDENG[/+]bPxRfiCYz?EXAMPLEKEY|je7MtGbClwBF/2Zp9Utk/h3yCo8nvbEXAMPLEKEY",
]
# A run of letters and digits that holds this is harmless, but not what is joined to it.
EXAMPLE = r"EXAMPLE|example"
RUN = re.compile(r"[A-Za-z0-9]+")
JOINTS = "+/_=-"

_PART = [0.0, *(c * math.log2(c) for c in range(1, WINDOW + 1))]


def entropy_limit(text: str) -> float | None:
    """The limit for the characters that a string is made of; None if it can't be random."""
    return next((bits for form, bits in CLASSES if form.fullmatch(text)), None)


def random_stretch(text: str, limit: float) -> tuple[int, int] | None:
    """From the start of the first window with at least ``limit`` bits to the end of the last one."""
    counts: dict[str, int] = {}
    total, found = 0.0, None
    for i, c in enumerate(text):
        n = counts.get(c, 0)
        total += _PART[n + 1] - _PART[n] if n < WINDOW else 0.0
        counts[c] = n + 1
        if i >= WINDOW:
            old = text[i - WINDOW]
            n = counts[old]
            total -= _PART[n] - _PART[n - 1] if n <= WINDOW else 0.0
            counts[old] = n - 1
        if i >= WINDOW - 1 and math.log2(WINDOW) - total / WINDOW >= limit:
            found = (found[0] if found else i - WINDOW + 1, i + 1)
    return found


def left_over(text: str, start: int, end: int, cuts: list[tuple[int, int]]) -> Iterator[tuple[int, int]]:
    """The parts of a string, at least a window long, that ``cuts`` (by start) leave, without the joints to them."""
    at = start
    for a, b in [*cuts, (end, end)]:
        first = at + (start < at < end and text[at] in JOINTS)
        last = a - (first < a < end and text[a - 1] in JOINTS)
        if last - first >= WINDOW:
            yield first, last
        at = max(at, b)


def find_secrets(text: str, allowed: re.Pattern, example: re.Pattern) -> list[tuple[int, int, str]]:
    """(start, end, kind) in code points, by start and kind; entropy spans don't overlap others."""
    spans = []
    if KEYWORDS.search(text):
        spans += [(m.start(), m.end(), "assign") for m in ASSIGN.finditer(text) if len(m[2]) >= 8]
    spans += [(m.start(), m.end(), "access") for m in ACCESS.finditer(text) if len(m[0]) >= 16]
    spans += [(m.start(), m.end(), "hex") for m in HEX.finditer(text)]
    known = sorted(spans)
    at, reach = 0, 0
    for m in CANDIDATE.finditer(text):
        if entropy_limit(m[0]) is None or allowed.fullmatch(m[0]):
            continue
        cuts = [(m.start(), reach)] if reach > m.start() else []
        while at < len(known) and known[at][0] < m.end():
            cuts.append(known[at][:2])
            reach, at = max(reach, known[at][1]), at + 1
        for first, last in left_over(text, *m.span(), cuts):
            if allowed.fullmatch(text[first:last]):
                continue
            examples = [r.span() for r in RUN.finditer(text, first, last) if example.search(r[0])]
            for start, end in left_over(text, first, last, examples):
                part = text[start:end]
                limit = entropy_limit(part)
                if limit is not None and not allowed.fullmatch(part) and (stretch := random_stretch(part, limit)):
                    spans.append((start + stretch[0], start + stretch[1], "entropy"))
    return sorted(spans, key=lambda s: (s[0], KINDS.index(s[2])))


def scan_secrets(docs: DataFrame, allowed: list[str] = ALLOWED, example: str = EXAMPLE, text_col: str = "text", spans_col: str = "secrets", clean_col: str | None = None, mask: str = "[SECRET]") -> DataFrame:
    """Add the secrets of every whole text as spans: kind, start and end in code points.

    ``allowed`` are patterns of whole strings that only look random, ``example`` is one that marks
    a single run of letters and digits as harmless; they never hide a credential found by its
    form. With ``clean_col`` the text with every secret replaced by
    ``mask`` is added too. A null text has no secrets and stays null. Columns of these names
    are replaced.
    """
    ship_package(docs.sparkSession)
    harmless = "|".join(f"(?:{p})" for p in allowed) or r"(?!)"

    def masked(text: str | None, spans: list[tuple[int, int, str]]) -> str | None:
        if not spans:
            return text
        parts, done = [], 0
        for start, end, _ in spans:
            if start >= done:
                parts += [text[done:start], mask]
            done = max(done, end)
        return "".join([*parts, text[done:]])

    @F.pandas_udf(f"struct<spans: {SPANS}, clean: string>")
    def scan(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        patterns = re.compile(harmless), re.compile(example)
        for texts in batches:
            found = [find_secrets(t or "", *patterns) for t in texts]
            clean = [masked(t, s) for t, s in zip(texts, found)] if clean_col else [None] * len(found)
            yield pd.DataFrame({"spans": [[{"kind": k, "start": a, "end": b} for a, b, k in s] for s in found], "clean": pd.Series(clean, dtype=object)})

    scanned = docs.withColumn("__scan", scan(text_col)).withColumn(spans_col, F.col("__scan.spans"))
    if clean_col:
        scanned = scanned.withColumn(clean_col, F.col("__scan.clean"))
    return scanned.drop("__scan")
