"""Classifier training and scoring on feature tables.

Two paths, both distributed:

* MLlib ``LogisticRegression`` (its gradient is a tree aggregate over partitions) for
  multi-class image and specimen models;
* a Newton-step binary logistic model for small dense features, where every epoch is
  one aggregate of the gradient and Hessian over the training rows. Only the d×d
  matrix reaches the Spark driver, where the step is solved.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkprep.operators.columns import q
from sparkprep.session import work_dir


def with_vector(df: DataFrame, features: str, out: str = "__vec") -> DataFrame:
    """MLlib needs a vector column; nulls inside the array become 0."""
    return df.withColumn(out, array_to_vector(F.transform(F.col(features), lambda x: F.coalesce(x.cast("double"), F.lit(0.0)))))


# Training rows per partition: each optimiser iteration is one Spark job over all
# partitions, so small training sets use few partitions and large ones keep theirs.
ROWS_PER_PARTITION = 200_000


def fit_logistic(
    train: DataFrame, features: str, label: str, max_iter: int = 100, reg: float = 1e-4, family: str = "auto", tol: float = 1e-6
) -> LogisticRegressionModel:
    """Fit MLlib logistic regression (binomial or multinomial) on an array feature column."""
    data = with_vector(train.where(F.col(label).isNotNull()), features).select("__vec", F.col(label).cast("double").alias("__label"))
    work_dir(data.sparkSession)
    data = data.checkpoint()  # features are made by all tasks, before the partitions are merged
    n_rows = data.count()
    parts = data.rdd.getNumPartitions()
    wanted = max(1, min(parts, math.ceil(n_rows / ROWS_PER_PARTITION)))
    if wanted < parts:
        data = data.coalesce(wanted)
    lr = LogisticRegression(featuresCol="__vec", labelCol="__label", maxIter=max_iter, regParam=reg, family=family, tol=tol)
    return lr.fit(data)


def score_logistic(model: LogisticRegressionModel, df: DataFrame, features: str) -> DataFrame:
    """Add ``predicted`` (int) and ``probs`` (array<double>) from a fitted model."""
    scored = model.setFeaturesCol("__vec").setPredictionCol("__pred").setProbabilityCol("__prob").setRawPredictionCol("__raw").transform(with_vector(df, features))
    return scored.withColumn("predicted", F.col("__pred").cast("int")).withColumn("probs", vector_to_array(F.col("__prob"))).drop("__vec", "__pred", "__prob", "__raw")


def fit_sparse_logistic(rows: DataFrame, positions: Sequence[str], label: str, reg: float = 1e-4) -> PipelineModel:
    """Logistic regression on categories given by their positions, one column per encoded column.

    Each row becomes a sparse vector with one entry per column, so a column may have any number of
    categories. The model holds the encoder and the classifier and scores columns of the same names.
    """
    work_dir(rows.sparkSession)
    data = rows.select(*positions, F.col(label).cast("double").alias("__label")).checkpoint()
    hot = [f"{c}_hot" for c in positions]
    stages = [
        OneHotEncoder(inputCols=list(positions), outputCols=hot, dropLast=False),
        VectorAssembler(inputCols=hot, outputCol="__features"),
        LogisticRegression(featuresCol="__features", labelCol="__label", probabilityCol="__prob", predictionCol="__pred", rawPredictionCol="__raw", regParam=reg, family="binomial"),
    ]
    return Pipeline(stages=stages).fit(data.coalesce(max(1, min(data.rdd.getNumPartitions(), math.ceil(data.count() / ROWS_PER_PARTITION)))))


def score_sparse_logistic(model: PipelineModel, rows: DataFrame, made: str = "prob") -> DataFrame:
    """Adds the probability of label 1."""
    kept = rows.columns
    return model.transform(rows).select(*[q(c) for c in kept], F.get(vector_to_array("__prob"), F.lit(1)).alias(made))


def held_out_accuracy(scored: DataFrame, label: str = "label", pred: str = "predicted") -> DataFrame:
    """Correct, total and ratio over rows that have a label."""
    lab = scored.where(F.col(label).isNotNull())
    return lab.agg(F.count_if(F.col(pred) == F.col(label)).alias("correct"), F.count(F.lit(1)).alias("total")).withColumn(
        "accuracy", F.try_divide(F.col("correct"), F.col("total"))
    )


# ------------------------------------------------------------------ Newton-step logistic

def _dot(w: np.ndarray, xs: Sequence[Column]) -> Column:
    z = F.lit(float(w[0]))
    for wi, x in zip(w[1:], xs):
        z = z + F.lit(float(wi)) * x
    return z


def logistic_prob(w: np.ndarray, xs: Sequence[Column]) -> Column:
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-_dot(w, xs)))


def newton_epoch(train: DataFrame, xs: Sequence[Column], label: Column, w: np.ndarray, ridge: float = 1e-3) -> tuple[np.ndarray, float]:
    """One Newton step of L2-regularised logistic regression; returns (weights, mean loss).

    The gradient, Hessian and loss are one aggregate over the training rows.
    """
    feats = [F.lit(1.0), *xs]
    d = len(feats)
    p = logistic_prob(w, xs)
    y = label.cast("double")
    aggs = [F.count(F.lit(1)).alias("n"), F.sum(-(y * F.log(F.greatest(p, F.lit(1e-12))) + (1 - y) * F.log(F.greatest(1 - p, F.lit(1e-12))))).alias("loss")]
    for a in range(d):
        aggs.append(F.sum((p - y) * feats[a]).alias(f"g{a}"))
        for b in range(a, d):
            aggs.append(F.sum(p * (1 - p) * feats[a] * feats[b]).alias(f"h{a}_{b}"))
    row = train.agg(*aggs).first()
    n = max(int(row["n"]), 1)
    g = np.array([row[f"g{a}"] or 0.0 for a in range(d)]) / n
    h = np.zeros((d, d))
    for a in range(d):
        for b in range(a, d):
            h[a, b] = h[b, a] = (row[f"h{a}_{b}"] or 0.0) / n
    reg = ridge * np.eye(d)
    reg[0, 0] = 0.0
    g = g + reg @ w
    h = h + reg + 1e-9 * np.eye(d)
    step = np.linalg.solve(h, g)
    return w - step, float(row["loss"] or 0.0) / n


def save_weights(spark: SparkSession, path: str, weights: np.ndarray, names: Sequence[str]) -> None:
    """Store a small dense model as a table: the bias first, then a weight per feature."""
    rows = [(place, name, float(weight)) for place, (name, weight) in enumerate(zip(["bias", *names], weights))]
    spark.createDataFrame(rows, "place int, name string, weight double").coalesce(1).write.parquet(path)


def load_weights(spark: SparkSession, path: str) -> np.ndarray:
    return np.array([r["weight"] for r in spark.read.parquet(path).orderBy("place").collect()])
