"""Periodic runs against a plain search of every period."""

import numpy as np
import pytest

from sparkprep.llm import runs


def plain_runs(words, min_length=6, min_repeats=4):
    """Every maximal stretch that keeps a period, unless a smaller period holds in it too."""
    found = {}
    for period in range(1, len(words) // min_repeats + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end - start + period
            if end > start and length >= max(min_length, min_repeats * period):
                found.setdefault((start, length), (start, length, period))
            start = max(end, start) + 1
    smallest = [r for r in found.values() if not any(has_period(words[r[0]:r[0] + r[1]], p) for p in range(1, r[2]))]
    return sorted(smallest, key=lambda r: (r[0], r[2]))


def has_period(words, period):
    return all(a == b for a, b in zip(words, words[period:]))


@pytest.mark.parametrize("letters", [1, 2, 3, 20])
def test_runs_equal_plain_search(letters):
    rng = np.random.default_rng(letters)
    for size in [0, 1, 5, 6, 7, *rng.integers(8, 120, 60)]:
        words = rng.integers(0, letters, size)
        if size > 20:
            at, period = rng.integers(0, size // 2), rng.integers(1, 12)
            words[at:] = np.resize(words[at:at + period], size - at)
            words[rng.integers(0, size)] = 99
        assert [tuple(r) for r in runs.find_runs(words).tolist()] == plain_runs(words.tolist())


def test_texts_collapse_to_one_period(spark, monkeypatch):
    """Small chunks, an unbroken long text, non-ASCII spaces, a repeated row, nulls and clashing columns."""
    monkeypatch.setattr(runs, "CHUNK_WORDS", 10)
    long = "start " + "a b c " * 20000 + "end"
    rows = [(1, "x " * 9), (2, "go home\n" * 5 + "now"), (2, "go home\n" * 5 + "now"), (3, None), (None, ""), (4, long), (5, "one two three"), (6, "a\u00a0b " * 6), (7, "x"), (8, "x x x x x")]
    got = runs.collapse_runs(spark.createDataFrame([(i, t, "clash", 7) for i, t in rows], "doc_id long, text string, runs string, other int")).collect()
    assert [(r["doc_id"], r["text"], r["other"]) for r in got] == [(i, t, 7) for i, t in rows]
    assert [[tuple(x) for x in r["runs"]] for r in got] == [[(0, 9, 1)], [(0, 10, 2)], [(0, 10, 2)], [], [], [(1, 60000, 3)], [], [(0, 6, 1)], [], []]
    assert [r["collapsed"] for r in got] == ["x", "go home now", "go home now", "", "", "start a b c end", "one two three", "a\u00a0b", "x", "x x x x x"]
    assert runs.collapse_runs(spark.createDataFrame([], "text string")).count() == 0
