"""Feature preparation: encodings, exact seeded splits, vectors and image tensors.

Category and label tables are computed with distributed ``distinct`` and ranked with
the gapless row-id operator; rows find the positions of their categories by joins, so there
may be any number of them. Splits and shuffles rank rows by a seeded hash of their key, so
membership does not depend on partitioning, and cut ranks at exact sizes.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sparkprep.functions.parts import in_parts
from sparkprep.operators.columns import q
from sparkprep.operators.ordered import with_row_id
from sparkprep.session import ship_package

def seeded_hash(seed: int, *keys: Column) -> Column:
    """A 64-bit hash of the seed and keys: the same on every run and partitioning."""
    return F.xxhash64(F.lit(seed), *keys)


def category_table(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """``(column, col_pos, category, cat_pos)``: distinct values per column sorted by code
    point, null last as its own category."""
    pairs = F.array(*[F.struct(F.lit(c).alias("column"), F.lit(j).alias("col_pos"), q(c).cast("string").alias("category")) for j, c in enumerate(cols)])
    distinct = df.select(F.explode(pairs).alias("e")).select("e.*").distinct()
    ranked = with_row_id(distinct, [F.col("col_pos"), F.col("category").isNull(), F.col("category")], out="__r")
    first = ranked.groupBy("col_pos").agg(F.min("__r").alias("__first"))
    return ranked.join(F.broadcast(first), "col_pos").select(
        "column", F.col("col_pos").cast("int"), "category", (F.col("__r") - F.col("__first")).cast("int").alias("cat_pos")
    )


def with_positions(df: DataFrame, categories: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Adds ``__at0``, ``__at1``, ...: each column's category as its position in the category table, null if not in it.

    ``categories`` is best a stored table: Spark then ships it to the rows while it is small.
    """
    for j, c in enumerate(cols):
        table = categories.where(F.col("column") == c).select(F.col("category").alias("__category"), F.col("cat_pos").alias(f"__at{j}"))
        df = df.join(table, q(c).cast("string").eqNullSafe(F.col("__category")), "left").drop("__category")
    return df


def one_hot_vector(categories: DataFrame, cols: Sequence[str]) -> Column:
    """Dense float indicators in category order from the positions of ``with_positions``; an unknown category has none."""
    sizes = {r["column"]: r["n"] for r in categories.groupBy("column").agg(F.count(F.lit(1)).cast("int").alias("n")).collect()}
    zeros = lambda n: F.array_repeat(F.lit(0.0).cast("float"), n)
    blocks = []
    for j, c in enumerate(cols):
        at, n = F.col(f"__at{j}"), sizes.get(c, 0)
        held = F.concat(zeros(at), F.array(F.lit(1.0).cast("float")), zeros(F.lit(n) - at - 1))
        blocks.append(F.when(at.isNotNull(), held).otherwise(zeros(F.lit(n))))
    return F.concat(*blocks)


def one_hot_long(df: DataFrame, key: str, categories: DataFrame, cols: Sequence[str]) -> DataFrame:
    """One row per row and feature ``<column>_<category>``: 1.0 where the row holds that category, else 0.0."""
    name = F.concat("column", F.lit("_"), F.coalesce("category", F.lit("nan")))
    names = categories.select(name.alias("feature"), F.col("col_pos").alias("__col"), F.col("cat_pos").alias("__cat"))
    placed = with_positions(df.select(q(key), *[q(c) for c in cols]), categories, cols)
    held = F.array(*[F.struct(F.lit(j).alias("__col"), F.col(f"__at{j}").alias("__at")) for j in range(len(cols))])
    rows = placed.select(q(key), F.inline(held))
    return rows.join(names, "__col").select(q(key), "feature", (F.col("__at") == F.col("__cat")).cast("float").alias("value"))


def label_table(df: DataFrame, col: str) -> DataFrame:
    """Distinct non-null labels sorted by code point, numbered from 0."""
    labels = df.where(q(col).isNotNull()).select(q(col).alias("label_value")).distinct()
    return with_row_id(labels, [F.col("label_value")], out="label_id").select("label_value", F.col("label_id").cast("int"))


def exact_split(df: DataFrame, key: str, seed: int = 0, holdout_share: float = 0.3, out: str = "split") -> DataFrame:
    """Train/validation/test with exact sizes: holdout ``ceil(share·n)``, test ``ceil(holdout/2)``.

    Rows are ranked by a seeded hash of the key (ties by key), gaplessly; the first
    ``test`` ranks are test, the next ones validation, the rest train.
    """
    ranked = with_row_id(df, [seeded_hash(seed, q(key)), q(key)], out="__rank", materialize=True)
    n = ranked.count()
    holdout = math.ceil(holdout_share * n - 1e-9)
    test = math.ceil(holdout / 2)
    r = F.col("__rank")
    return ranked.withColumn(out, F.when(r < test, "test").when(r < holdout, "validation").otherwise("train")).drop("__rank")


def positions_within(df: DataFrame, groups: Sequence[str], order: Sequence[Column], out: str = "position", materialize: bool = True) -> DataFrame:
    """Gapless position from 0 inside each group, without one window per group.

    A global gapless id over (groups, order) minus each group's first id, which comes
    from a group-by over the ids (one row per group).
    """
    g = [F.col(c) for c in groups]
    ranked = with_row_id(df, [*g, *order], out="__gid", materialize=materialize)
    firsts = ranked.groupBy(*groups).agg(F.min("__gid").alias("__first"))
    return ranked.join(firsts, list(groups)).withColumn(out, F.col("__gid") - F.col("__first")).drop("__gid", "__first")


# ------------------------------------------------------------------ images

@F.pandas_udf(T.ArrayType(T.FloatType()))
def decode_chw(batches: Iterator[tuple[pd.Series, pd.Series, pd.Series, pd.Series]]) -> Iterator[pd.Series]:
    tensors = (
        np.frombuffer(b, dtype=np.uint8).reshape(int(h), int(w), int(c)).transpose(2, 0, 1).reshape(-1).astype(np.float32) / np.float32(255.0)
        for batch in batches for b, h, w, c in zip(*batch)
    )
    yield from map(pd.Series, in_parts(tensors, lambda tensor: tensor.nbytes))


def well_formed(pixels: str = "pixels") -> Column:
    return F.col(pixels).isNotNull() & (F.length(F.col(pixels)) == F.col("height") * F.col("width") * F.col("channels"))


def image_to_tensor(df: DataFrame, pixels: str = "pixels", out: str = "tensor") -> DataFrame:
    """H×W×C bytes of well-formed images to flat C×H×W floats in 0..1 (Arrow batches)."""
    ship_package(df.sparkSession)
    ok = df.where(well_formed(pixels))
    return ok.withColumn(out, decode_chw(F.col(pixels), F.col("height"), F.col("width"), F.col("channels")))


def normalize_channels(tensor: Column, mean: Sequence[float], std: Sequence[float], plane: Column, inverse: bool = False) -> Column:
    """``(x - mean[c]) / std[c]`` per channel of a C×H×W tensor, or the true inverse."""
    m = F.array(*[F.lit(float(v)) for v in mean])
    s = F.array(*[F.lit(float(v)) for v in std])

    def f(x, i):
        c = (i / plane).cast("int")
        mc, sc = F.get(m, c), F.get(s, c)
        return ((x * sc + mc) if inverse else ((x - mc) / sc)).cast("float")

    return F.transform(tensor, f)


def channel_sums(tensor: Column, channels: int, plane: Column) -> list[Column]:
    """Per-channel sum and sum of squares of one tensor, without exploding it."""
    out = []
    for c in range(channels):
        part = F.slice(tensor, plane * c + 1, plane)
        out.append(F.aggregate(part, F.lit(0.0), lambda acc, x: acc + x.cast("double")).alias(f"s{c}"))
        out.append(F.aggregate(part, F.lit(0.0), lambda acc, x: acc + x.cast("double") * x.cast("double")).alias(f"ss{c}"))
    return out


def channel_stats(df: DataFrame, tensor: str = "tensor", channels: int = 3) -> DataFrame:
    """Count, mean and sample deviation of each channel over all tensors."""
    plane = F.col("height") * F.col("width")
    per_image = df.select((plane).cast("long").alias("__hw"), *channel_sums(F.col(tensor), channels, plane))
    tot = per_image.agg(
        F.sum("__hw").alias("n"), *[F.sum(f"s{c}").alias(f"s{c}") for c in range(channels)], *[F.sum(f"ss{c}").alias(f"ss{c}") for c in range(channels)]
    )
    entries = []
    for c in range(channels):
        n = F.col("n").cast("double")
        mean = F.col(f"s{c}") / n
        var = (F.col(f"ss{c}") - n * mean * mean) / (n - 1)
        entries.append(
            F.struct(F.lit(c).alias("channel"), F.col("n").cast("long").alias("n"), mean.alias("mean"), F.sqrt(F.greatest(var, F.lit(0.0))).alias("std"))
        )
    return tot.select(F.inline(F.array(*entries)))
