"""Continued texts keep to the corpus, their limits and its frequencies."""

from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from sparkprep.operators import generate, language


def test_slots_give_each_follower_its_weight():
    for weights in ([3.0], [1, 1, 1], [1, 2, 3, 94], [1000, 1, 1], np.random.default_rng(0).integers(1, 99, 200).astype(float)):
        weights = np.array(weights, float)
        share, other = generate.split_slots(weights)
        got = share + np.bincount(other, 1 - share, len(weights))
        assert np.allclose(got / len(weights), weights / weights.sum())


def test_slots_of_a_word_that_fills_whole_batches(spark):
    followers = spark.createDataFrame([("a", f"t{i}", 1 + i % 3) for i in range(7)] + [("b", "t1", 2), ("c", "t2", 1)], "before string, token string, n long")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "2")
    try:
        got = generate.follower_slots(followers.coalesce(1)).collect()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert sorted((r.word, r.slots, r.slot, r.low) for r in got) == [("a", 7, i, f"t{i}") for i in range(7)] + [("b", 1, 0, "t1"), ("c", 1, 0, "t2")]


def test_every_step_follows_the_corpus(spark):
    sentences = ["the cat sat .", "the cat ran .", "the cat ran .", "a dog ran home", "is the dog here ?"]
    followers = language.follower_counts(spark.createDataFrame([(s,) for s in sentences], "sentence string"), "sentence")
    rows = [(1, "See the", 9), (2, "the cat sat.", 30), (3, "unheard", 3), (4, "one two three", 3), (5, "go home", None), (6, " ", 9), (7, None, 9)]
    rows += [(100 + i, "cat", 2) for i in range(400)]
    prompts = spark.createDataFrame(rows, "id long, text string, room int").repartition(3)
    run = lambda: sorted(map(tuple, generate.continue_texts(prompts, "id", "text", F.coalesce("room", F.lit(50)), followers).collect()))
    got = run()
    assert got == run() and {(i, n) for i, n, _ in got} == {(i, n) for i in [1, 2, 3, 4, 5, *range(100, 500)] for n in (1, 2, 3)}
    pairs = {p for s in sentences for p in zip(s.split(), s.split()[1:])}
    starts, followed = {s.split()[0] for s in sentences}, {a for a, _ in pairs}
    texts = {i: (["the"], 7) if i == 1 else (["."], 26) if i == 2 else (["unheard"], 2) if i == 3 else (["three"], 0) if i == 4 else (["home"], 48) if i == 5 else (["cat"], 1) for i in {g[0] for g in got}}
    for i, _, tokens in got:
        (last,), most = texts[i]
        assert min(1, most) <= len(tokens) <= most
        for a, b in zip([last, *tokens], tokens):
            assert (a, b) in pairs if a in followed and a not in ".?" else b in starts
    after_cat = Counter(tokens[0] for i, _, tokens in got if i >= 100)
    assert set(after_cat) == {"sat", "ran"} and 1.6 < after_cat["ran"] / after_cat["sat"] < 2.5


def test_no_corpus_gives_empty_continuations(spark):
    followers = language.follower_counts(spark.createDataFrame([], "sentence string"), "sentence")
    prompts = spark.createDataFrame([(1, "a b")], "id long, text string")
    assert [r.tokens for r in generate.continue_texts(prompts, "id", "text", F.lit(9), followers, sequences=2).collect()] == [[], []]
