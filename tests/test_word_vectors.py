"""Word vectors learned from made-up sentences."""

import random

import numpy as np

from sparkprep.operators import word_vectors
from sparkprep.plans import inference


def learned(spark, sentences):
    rows = word_vectors.learn_word_vectors(spark.createDataFrame([(s,) for s in sentences], "sentence string"), "sentence").collect()
    return {r.token: np.array(r.vector) / (np.linalg.norm(r.vector) or 1) for r in rows}


def made_sentences(words, n, seed):
    rng = random.Random(seed)
    return [" ".join(rng.choices(words, weights=range(1, len(words) + 1), k=rng.randint(3, 12))) for _ in range(n)]


def test_weighted_sums_are_matrix_products(spark):
    ties = spark.createDataFrame([("a", "b", 0.5), ("b", "a", 0.5), ("a", "c", 2.0), ("c", "a", 2.0)], "token string, other string, weight double")
    vectors = spark.createDataFrame([("a", [1.0, -2.0]), ("b", [3.0, 4.0]), ("c", [-1.0, 0.0])], "token string, vector array<double>")
    got = {r.token: [round(x, 9) for x in r.vector] for r in word_vectors.multiply(ties, vectors).collect()}
    assert got == {"a": [-0.5, 2.0], "b": [0.5, -1.0], "c": [2.0, -4.0]}


def test_exchangeable_words_are_closest_and_separate_topics_apart(spark):
    """Every sentence with 'tea' stands there with 'milk' too; a second set of sentences shares no word with the first."""
    first, second = [f"a{i}" for i in range(40)] + ["tea"], [f"b{i}" for i in range(40)]
    sentences = made_sentences(first, 300, 1)
    sentences += [s.replace("tea", "milk") for s in sentences] + made_sentences(second, 300, 2)
    vectors = learned(spark, sentences)
    assert len({len(v) for v in vectors.values()}) == 1 and all(np.isfinite(v).all() for v in vectors.values())
    others = [w for w in vectors if w not in ("tea", "milk")]
    near = vectors["tea"] @ vectors["milk"]
    assert np.mean([max(vectors[w] @ vectors["tea"], vectors[w] @ vectors["milk"]) <= near for w in others]) > 0.95
    mean = lambda a, b: np.mean([vectors[x] @ vectors[y] for x in a for y in b if x != y and x in vectors and y in vectors])
    assert min(mean(first, first), mean(second, second)) > mean(first, second) + 0.01


def test_texts_get_a_vector_per_token(spark):
    vectors = spark.createDataFrame([("a", [1.0, 2.0]), ("b", [0.0, -1.0])], "token string, vector array<float>")
    texts = spark.createDataFrame([(1, "B a. b"), (2, " "), (3, None)], "id long, text string")
    assert [tuple(r) for r in word_vectors.vectors_of_texts(texts, "id", "text", vectors).collect()] == [(1, ["b", "a", ".", "b"], [[0.0, -1.0], [1.0, 2.0], [0.0, 0.0], [0.0, -1.0]])]
    assert [r.vectors for r in word_vectors.vectors_of_texts(texts, "id", "text", vectors.limit(0)).collect()] == [[[0.0]] * 4]


def test_labels_rank_by_the_company_of_their_words(spark, tmp_path):
    """Made-up sentences about tea and about ships; each text should find its own subject first."""
    tea, ships = ["tea", "milk", "cup", "sugar", "pot"], ["ship", "sail", "mast", "deck", "crew"]
    pairs = [(i, s, None, None) for i, s in enumerate(made_sentences(tea, 80, 3) + made_sentences(ships, 80, 4))]
    spark.createDataFrame(pairs, "pair_id long, sentence1 string, sentence2 string, label int").write.parquet(str(tmp_path / "sentence_pairs.parquet"))
    asked = [(1, "zero-shot-classification", "milk in a cup", ["ship", "pot", "unheard"]), (2, "zero-shot-classification", "Mast and deck", ["tea", "sail"])]
    spark.createDataFrame(asked, "prompt_id long, task string, text string, candidate_labels array<string>").write.parquet(str(tmp_path / "prompts.parquet"))
    got = {r.prompt_id: r.label for r in inference.zero_shot_rank(spark, str(tmp_path)).where("rank = 1").collect()}
    assert got == {1: "pot", 2: "sail"}
