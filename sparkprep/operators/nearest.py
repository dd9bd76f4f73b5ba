"""A classifier that compares a row's features with the mean of each class."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def fit_class_means(rows: DataFrame, features: str, label: str, width: int) -> DataFrame:
    """The model as a table with a row per class: label, mean (array) and spread.

    ``spread`` is the variance of a feature around its class's mean, over all classes and features.
    """
    values = [F.get(features, F.lit(i)) for i in range(width)]
    sums = rows.where(F.col(label).isNotNull() & F.col(features).isNotNull()).groupBy(F.col(label).alias("label")).agg(
        F.array(*[F.avg(v) for v in values]).alias("mean"), F.count(F.lit(1)).alias("n"), sum(F.var_pop(v) for v in values).alias("variance"))
    all_classes = Window.partitionBy()  # a row per class
    spread = F.sum(F.col("n") * F.col("variance")).over(all_classes) / (width * F.sum("n").over(all_classes))
    return sums.select("label", "mean", F.greatest(spread, F.lit(1e-9)).alias("spread"))


def nearest_class(rows: DataFrame, key: str, features: str, model: DataFrame) -> DataFrame:
    """(key, label, score) of the class with the nearest mean; ties go to the smaller label.

    ``score`` is its probability if features spread evenly around the means and classes are equally likely.
    ``key`` is unique.
    """
    classes = [r.asDict() for r in model.orderBy("label").collect()]  # a row per class
    if not classes:
        return rows.select(key, F.lit(None).cast("int").alias("label"), F.lit(None).cast("double").alias("score"))
    away = [sum(((F.get(features, F.lit(i)) - m) * (F.get(features, F.lit(i)) - m) for i, m in enumerate(c["mean"])), F.lit(0.0)) for c in classes]
    near = rows.select(key, F.array(*[F.struct(a.alias("away"), F.lit(c["label"]).alias("label")) for a, c in zip(away, classes)]).alias("all"))
    best = near.withColumn("best", F.array_min("all"))
    twice = 2 * classes[0]["spread"]
    total = F.aggregate("all", F.lit(0.0), lambda t, x: t + F.exp((F.col("best.away") - x["away"]) / twice))
    return best.select(key, "best.label", (1 / total).alias("score"))
