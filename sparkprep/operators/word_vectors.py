"""Word vectors from the company that words keep in a corpus.

Words that stand near each other more often than chance links them are tied in a sparse symmetric
table. Its leading positive eigenvectors, scaled by their roots, are the vectors, so words used alike
lie close together. They are found from random starts by repeated multiplication: each one is a join and
a sum per word, and only matrices of ``WIDTH`` by ``WIDTH`` numbers reach the Spark driver.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkprep.operators.columns import q
from sparkprep.operators.tokens import tokenize
from sparkprep.session import new_output_dir, ship_package

WINDOW = 4
WIDTH = 48
ROUNDS = 6


def word_ties(sentences: DataFrame, text: str) -> DataFrame:
    """(token, other, weight), in both directions: the logarithm of how much oftener two words stand within ``WINDOW`` words than by chance.

    Pairs at chance level or below are left out, and so is a word's company with itself.
    """
    words = sentences.select(tokenize(F.col(text)).alias("w")).where(F.size("w") > 1)
    length = lambda gap: F.greatest(F.size("w") - gap, F.lit(0))
    shifted = [F.arrays_zip(F.slice("w", F.lit(1), length(gap)).alias("token"), F.slice("w", F.lit(1 + gap), length(gap)).alias("other")) for gap in range(1, WINDOW + 1)]
    pairs = words.select(F.inline(F.concat(*shifted))).where("token != other").groupBy("token", "other").agg(F.count(F.lit(1)).alias("n"))
    both = pairs.unionByName(pairs.select(F.col("other").alias("token"), F.col("token").alias("other"), "n")).groupBy("token", "other").agg(F.sum("n").alias("n"))
    both = stored(both, "word-pairs")
    totals = both.groupBy("token").agg(F.sum("n").alias("n_token"))
    everything = totals.agg(F.sum("n_token")).first()[0] or 1
    weighted = both.join(totals, "token").join(totals.toDF("other", "n_other"), "other")
    weight = F.log(F.col("n") * F.lit(float(everything)) / (F.col("n_token").cast("double") * F.col("n_other")))
    return weighted.select("token", "other", weight.alias("weight")).where("weight > 0")


def stored(df: DataFrame, name: str) -> DataFrame:
    path = new_output_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def multiply(ties: DataFrame, vectors: DataFrame) -> DataFrame:
    """Each word's sum of the other words' vectors, weighted by their ties."""
    met = ties.join(vectors.withColumnRenamed("token", "other"), "other")
    total = Summarizer.sum(array_to_vector("vector"), F.col("weight"))
    return met.groupBy("token").agg(vector_to_array(total).alias("vector"))


def inner_products(rows: DataFrame, left: str, right: str) -> np.ndarray:
    """The small matrix of sums over all rows of left[i] * right[j]."""

    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = sum(np.stack(b[left].to_list()).T @ np.stack(b[right].to_list()) for b in batches if len(b))
        if not np.isscalar(total):
            yield pd.DataFrame({"cell": np.arange(total.size), "value": total.ravel()})

    cells = rows.select(left, right).mapInPandas(add, "cell int, value double").groupBy("cell").agg(F.sum("value").alias("value"))
    values = [r["value"] for r in cells.orderBy("cell").collect()]
    return np.array(values).reshape(int(len(values) ** 0.5), -1)


def turn(vectors: DataFrame, matrix: np.ndarray) -> DataFrame:
    """Every vector times a small matrix."""

    @F.pandas_udf("array<double>")
    def times(column: pd.Series) -> pd.Series:
        return pd.Series(list(np.stack(column.to_list()) @ matrix)) if len(column) else column

    return vectors.select("token", times("vector").alias("vector"))


def orthogonal(vectors: DataFrame) -> DataFrame:
    """The same span with columns of length 1 at right angles; directions without extent are dropped."""
    sizes, axes = np.linalg.eigh(inner_products(vectors.withColumn("same", F.col("vector")), "vector", "same"))
    kept = sizes > 1e-10 * sizes.max()
    return stored(turn(vectors, axes[:, kept] / np.sqrt(sizes[kept])), "word-vectors")


def learn_word_vectors(sentences: DataFrame, text: str, seed: int = 0) -> DataFrame:
    """(token, vector) of every word that keeps company in the corpus; all vectors have the same length, at most ``WIDTH``."""
    ship_package(sentences.sparkSession)
    ties = stored(word_ties(sentences, text), "word-ties")
    if not ties.take(1):
        return sentences.sparkSession.createDataFrame([], "token string, vector array<float>")
    noise = F.array(*[(F.pmod(F.xxhash64(F.lit(seed), F.lit(i), F.col("token")), F.lit(1 << 20)) / float(1 << 19) - 1) for i in range(WIDTH)])
    basis = orthogonal(multiply(ties, ties.select("token").distinct().withColumn("vector", noise)))
    for _ in range(ROUNDS):
        basis = orthogonal(multiply(ties, basis))
    image = multiply(ties, basis).withColumnRenamed("vector", "image")
    small = inner_products(basis.join(image, "token"), "vector", "image")
    values, axes = np.linalg.eigh((small + small.T) / 2)
    kept = values > 1e-6 * values.max()
    found = turn(basis, (axes[:, kept] * np.sqrt(values[kept]))[:, ::-1])
    return found.select("token", F.col("vector").cast("array<float>").alias("vector"))


def vectors_of_texts(df: DataFrame, key: str, text: str, vectors: DataFrame) -> DataFrame:
    """(key, tokens, vectors) of each text that holds a token; unknown words have zeros. ``key`` is unique."""
    width = vectors.select(F.size("vector")).first()
    zeros = F.array_repeat(F.lit(0.0).cast("float"), width[0] if width else 1)
    words = df.select(q(key), F.posexplode(tokenize(F.col(text))).alias("place", "token"))
    placed = words.join(vectors, "token", "left").select(q(key), F.struct("place", "token", F.coalesce("vector", zeros).alias("vector")).alias("word"))
    ordered = placed.groupBy(key).agg(F.array_sort(F.collect_list("word")).alias("words"))
    return ordered.select(q(key), F.col("words.token").alias("tokens"), F.col("words.vector").alias("vectors"))


def mean_vectors(df: DataFrame, keys: list[str], text: str, vectors: DataFrame, out: str) -> DataFrame:
    """The mean vector of each text's known words; texts without one are left out. ``keys`` are unique together."""
    words = df.select(*[q(k) for k in keys], F.explode(tokenize(F.col(text))).alias("token"))
    return words.join(vectors, "token").groupBy(*keys).agg(vector_to_array(Summarizer.mean(array_to_vector("vector"))).alias(out))


def cosine(a: Column, b: Column) -> Column:
    """Likeness of two vectors from -1 to 1; 0 if one has no direction."""
    dot = lambda x, y: F.aggregate(F.zip_with(x, y, lambda i, j: i * j), F.lit(0.0), lambda t, v: t + v)
    return F.coalesce(F.try_divide(dot(a, b), F.sqrt(dot(a, a) * dot(b, b))), F.lit(0.0))
