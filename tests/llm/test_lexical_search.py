"""Ranked search against a plain loop over the stated formula."""

import math
import random
import re

import numpy as np

from sparkprep.llm import lexical_search
from sparkprep.llm.lexical_search import Items, rank_documents, split_terms


def plain_terms(text):
    lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lowered)


def plain_ranks(items, docs, k):
    terms = [(i, plain_terms(t)) for i, t in docs]
    n_docs, n_terms = sum(bool(t) for _, t in terms), sum(len(t) for _, t in terms)
    weight = lambda t: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * sum(t in d for _, d in terms) + 1)))
    rows = []
    for item, text in items:
        scores = []
        for i, d in terms:
            m = 75 + 25 * len(d) * n_docs // max(1, n_terms)
            total = sum(weight(t) * (10**9 * d.count(t) // (1000 * d.count(t) + 12 * m)) for t in plain_terms(text) if t in d)
            scores += [(-total, i)] if total and i is not None else []
        rows += [(item, rank, i, -s) for rank, (s, i) in enumerate(sorted(scores)[:k], 1)]
    return rows


def test_terms_split_like_the_pattern():
    text = "Ab-c9_É´x y\x7f{Z}[q]@`日本 İ\x00\x85z"
    assert [t.decode() for t in split_terms(text)] == plain_terms(text)


def test_ranks_equal_plain_loop(spark, monkeypatch):
    """Ties, repeated rows, a very long text, empty and null texts, a missing id, clashing columns; small blocks and tiles."""
    monkeypatch.setattr(lexical_search, "BLOCK_CELLS", 40)
    monkeypatch.setattr(lexical_search, "TILE_CELLS", 100)
    rng = random.Random(5)
    words = ["Tea", "milk", "é1", "bread", "salt", "oil", "rye", "fig", "nut", "ham"]
    docs = [(i, " ".join(rng.choices(words[:rng.randint(1, 10)], k=rng.randint(1, 12)))) for i in range(150)]
    docs += [(200 + i, "fig, fig; nut") for i in range(30)] + [(200, "fig, fig; nut"), (900, None), (901, ""), (902, "ham " * 40000), (None, "tea salt")]
    items = [(3, "tea TEA milk unseen"), (1, "fig nut fig"), (7, None), (8, "..."), (9, "unseen"), (4, "ham é1 rye")]
    table = spark.createDataFrame([(i, t, 1.5) for i, t in docs], "doc_id long, text string, score double").repartition(5)
    got = rank_documents(spark.createDataFrame(items, "item_id long, text string"), table, k=7)
    assert sorted(map(tuple, got.collect())) == sorted(plain_ranks(items, docs, 7))
    assert rank_documents(spark.createDataFrame(items, "item_id long, text string"), table.limit(0)).count() == 0
    assert rank_documents(spark.createDataFrame([], "item_id long, text string"), table).count() == 0


def test_sums_stay_exact_for_terms_said_very_often():
    counts, weights = [{0: 7, 1: 3_000_000, 2: 1}, {1: 999_999, 2: 400_000}], np.array([11, 9973, 25013])
    matrix, columns, tiles = lexical_search.weight_matrix(Items([1, 2], counts, {b"a": 0, b"b": 1, b"c": 2}), weights)
    assert len(tiles) > 1 and all(matrix[:, t].max(axis=0).sum() * lexical_search.MOST_IMPACT < 2**53 for t in tiles)
    found = np.array([[999_983.0, 999_979.0, 3.0], [0.0, 999_961.0, 999_959.0]])
    want = [[sum(n * int(weights[t]) * int(d[t]) for t, n in c.items()) for d in found] for c in counts]
    assert lexical_search.tile_scores(matrix, columns, tiles, found).tolist() == want
