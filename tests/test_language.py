"""Masked words and question answering on hand-worked texts."""

import pytest
from pyspark.sql import functions as F

from sparkprep.operators import language
from sparkprep.plans import inference


def test_masked_words_follow_the_corpus(spark):
    # made-up sentences
    corpus = spark.createDataFrame([("the cat sat.",), ("the dog sat.",), ("The cat ran",), ("",), (None,)], "s string")
    prompts = spark.createDataFrame(
        [(1, "See the [MASK] and [MASK]", 5), (2, "[MASK] cat", 5), (3, "unseen [MASK]", 2), (4, "no mask", 5), (5, None, 5), (6, "the[MASK]!", 1)], "id long, text string, k int"
    )
    rows = language.fill_masks(prompts, "id", "text", F.col("k"), language.follower_counts(corpus, "s")).collect()
    got = {(r.id, r.rank): (r.token, round(r.score, 4), r.filled) for r in rows}
    assert got == {
        (1, 1): ("cat", 0.6667, "See the cat and [MASK]"),
        (1, 2): ("dog", 0.3333, "See the dog and [MASK]"),
        (2, 1): ("the", 1.0, "the cat"),
        (3, 1): ("the", 0.2727, "unseen the"),
        (3, 2): (".", 0.1818, "unseen ."),
        (6, 1): ("cat", 0.6667, "thecat!"),
    }


def test_best_sentence_and_its_place(spark):
    # made-up questions
    context = "  It rained.  The red fox slept? A red fox ran. ..\n"
    prompts = spark.createDataFrame(
        [(1, "Which red FOX ran", context), (2, "fox?", context), (3, "zebra", context), (4, "?!", context), (5, "fox", " . "), (6, None, context), (7, "fox", None), (8, "😀 fox", "😀. fox  ")],
        "id long, question string, context string",
    )
    got = {r.id: (r.answer, r.start, r.end, r.score) for r in language.best_sentences(prompts, "id", "question", "context").collect()}
    assert got[1] == ("A red fox ran.", 33, 47, 0.75)
    assert got[2][0] == "The red fox slept?" and got[2][3] == 1.0
    assert got[3][0] == "It rained." and got[3][3] == 0.0
    assert all(got[i] == (None, None, None, None) for i in (4, 5, 6, 7))
    assert got[8] == ("fox", 3, 6, pytest.approx(1.0))
    assert all(context[got[i][1]:got[i][2]] == got[i][0] for i in (1, 2, 3))


def test_every_prompt_gets_a_result_or_a_reason(spark, sf001):
    rows = inference.run_inference_tasks(spark, sf001).toPandas()
    prompts = spark.read.parquet(f"{sf001}/prompts.parquet").toPandas()
    assert set(rows["prompt_id"]) == set(prompts["prompt_id"])
    assert rows.loc[~rows["valid"], "reason"].notna().all()
    fills = rows[rows["valid"] & (rows["task"] == "fill-mask")]
    assert len(fills) and not fills["text"].str.count(r"\[MASK\]").gt(0).all()
    answers = rows[rows["valid"] & (rows["task"] == "question-answering") & rows["text"].notna()].merge(prompts, on="prompt_id")
    assert len(answers) and all(r.context[int(r.start):int(r.end)] == r.text_x for r in answers.itertuples())
