"""Profiles and reports: each report covers all its columns in one aggregate.

Reports are DataFrames keyed by ``column_name``. A report never runs one job per
column: every statistic of every column is one aggregate (plus the bounded exact-
quantile pass where quartiles are needed), then the wide result row is unpivoted.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sparkprep.functions import stats
from sparkprep.operators.columns import is_missing, q
from sparkprep.operators.quality import iqr_fences, outside_fences


def overview(df: DataFrame, by: str | None = None) -> DataFrame:
    """Row count, column count and each column's name, position and type.

    With ``by`` there is one block of rows per value of ``by`` plus one block with
    ``by`` null for the whole table. One aggregate supplies all the row counts.
    """
    n_cols = len(df.columns)
    if by is None:
        counts = df.agg(F.count(F.lit(1)).alias("n_rows")).withColumn("split", F.lit(None).cast("string"))
    else:
        counts = (
            df.select(q(by).alias("__by"))
            .rollup("__by")
            .agg(F.count(F.lit(1)).alias("n_rows"), F.grouping("__by").alias("__g"))
            .select(F.when(F.col("__g") == 0, F.col("__by").cast("string")).alias("split"), "n_rows")
        )
    # the schema is known on the driver: one struct per column, inlined into each count row
    columns = F.array(
        *[
            F.struct(F.lit(f.name).alias("column_name"), F.lit(i).alias("col_pos"), F.lit(f.dataType.simpleString()).alias("data_type"))
            for i, f in enumerate(df.schema.fields)
        ]
    )
    return counts.select("split", "n_rows", F.inline(columns)).select(
        "split", "column_name", "col_pos", "data_type", "n_rows", F.lit(n_cols).cast("int").alias("n_cols")
    )


def duplicate_counts(df: DataFrame, exclude: Sequence[str] = ()) -> DataFrame:
    """Rows, distinct row values and repeats, comparing every column not excluded."""
    keys = [q(c) for c in df.columns if c not in set(exclude)]
    groups = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("__n"))
    return groups.agg(
        F.sum("__n").cast("long").alias("n_rows"), F.count(F.lit(1)).cast("long").alias("n_distinct")
    ).select(
        F.coalesce("n_rows", F.lit(0)).alias("n_rows"),
        "n_distinct",
        (F.coalesce("n_rows", F.lit(0)) - F.col("n_distinct")).alias("n_repeats"),
    )


def _present_value(df: DataFrame, c: str) -> Column:
    dt = df.schema[c].dataType
    if isinstance(dt, (T.DoubleType, T.FloatType)):
        return F.when(~F.isnan(q(c)), q(c))
    if isinstance(dt, T.BinaryType):  # images and files are compared by digest, not shuffled whole
        return F.sha2(q(c), 256)
    return q(c)


def distinct_counts(df: DataFrame, approx: bool = False, rsd: float = 0.01) -> DataFrame:
    """Distinct present values per column (NaN is missing); HyperLogLog++ when ``approx``."""
    if approx:
        aggs = [F.approx_count_distinct(_present_value(df, c), rsd).alias(f"d{j}") for j, c in enumerate(df.columns)]
    else:
        aggs = [F.count_distinct(_present_value(df, c)).alias(f"d{j}") for j, c in enumerate(df.columns)]
    row = df.agg(*aggs)
    entries = [F.struct(F.lit(c).alias("column_name"), F.lit(j).alias("col_pos"), F.col(f"d{j}").cast("long").alias("n_distinct")) for j, c in enumerate(df.columns)]
    return row.select(F.inline(F.array(*entries)))


def missing_counts(df: DataFrame) -> DataFrame:
    """Missing cells (null, or NaN in floating columns) per column, in one aggregate."""
    row = df.agg(*[F.count_if(is_missing(df, c)).alias(f"m{j}") for j, c in enumerate(df.columns)])
    entries = [F.struct(F.lit(c).alias("column_name"), F.lit(j).alias("col_pos"), F.col(f"m{j}").cast("long").alias("n_missing")) for j, c in enumerate(df.columns)]
    return row.select(F.inline(F.array(*entries)))


def missing_rates(df: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Missing share per column and whether it is strictly above ``threshold``."""
    row = df.agg(F.count(F.lit(1)).alias("__n"), *[F.count_if(is_missing(df, c)).alias(f"m{j}") for j, c in enumerate(df.columns)])
    entries = [
        F.struct(F.lit(c).alias("column_name"), F.try_divide(F.col(f"m{j}"), F.col("__n")).cast("double").alias("rate"))
        for j, c in enumerate(df.columns)
    ]
    return row.select(F.inline(F.array(*entries))).withColumn("high", F.col("rate") > F.lit(threshold))


def missing_crosstab(df: DataFrame, by: str, col: str) -> DataFrame:
    """Present and missing counts of ``col`` for each non-null value of ``by``."""
    miss = is_missing(df, col)
    return (
        df.where(q(by).isNotNull())
        .groupBy(q(by).alias(by))
        .agg(F.count_if(~miss).alias("n_present"), F.count_if(miss).alias("n_missing"))
    )


def negative_counts(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Values strictly below zero per column (-inf counts, NaN does not); only columns with some."""
    row = df.agg(*[F.count_if(stats.present(df, c) < 0).alias(f"n{j}") for j, c in enumerate(cols)])
    entries = [F.struct(F.lit(c).alias("column_name"), F.col(f"n{j}").cast("long").alias("n_negative")) for j, c in enumerate(cols)]
    return row.select(F.inline(F.array(*entries))).where("n_negative > 0")


def describe(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Count, mean, sample deviation, min, exact quartiles and max over present values."""
    extra = []
    for j, c in enumerate(cols):
        v = stats.present(df, c)
        extra += [
            F.count(v).alias(f"c{j}"),
            F.avg(v).alias(f"mean{j}"),
            F.stddev_samp(v).alias(f"sd{j}"),
            F.min(v).alias(f"min{j}"),
            F.max(v).alias(f"max{j}"),
        ]
    quart, ex = stats.exact_quantiles_with(df, cols, [0.25, 0.5, 0.75], extra)
    rows = []
    for j, c in enumerate(cols):
        qs = quart[c]
        rows.append((c, int(ex[f"c{j}"]), ex[f"mean{j}"], ex[f"sd{j}"], ex[f"min{j}"], qs[0], qs[1], qs[2], ex[f"max{j}"]))
    return df.sparkSession.createDataFrame(
        rows,
        "column_name string, count bigint, mean double, std double, min double, q25 double, q50 double, q75 double, max double",
    )


def fences(df: DataFrame, cols: Sequence[str], k: float = 1.5) -> dict[str, tuple[float | None, float | None, float | None, float | None]]:
    """``{col: (q25, q75, lo, hi)}`` from exact, linearly interpolated quartiles."""
    quart = stats.exact_quantiles(df, cols, [0.25, 0.75])
    out = {}
    for c in cols:
        q1, q3 = quart[c]
        lo, hi = iqr_fences(q1, q3, k)
        out[c] = (q1, q3, lo, hi)
    return out


def iqr_report(df: DataFrame, cols: Sequence[str], k: float = 1.5) -> DataFrame:
    """IQR fences and outlier counts per column, listing only columns with outliers."""
    fs = fences(df, cols, k)
    counts = df.agg(*[F.count_if(outside_fences(stats.present(df, c), fs[c][2], fs[c][3])).alias(f"o{j}") for j, c in enumerate(cols)])
    entries = [
        F.struct(
            F.lit(c).alias("column_name"),
            F.lit(fs[c][0]).cast("double").alias("q25"),
            F.lit(fs[c][1]).cast("double").alias("q75"),
            F.lit(fs[c][2]).cast("double").alias("lo"),
            F.lit(fs[c][3]).cast("double").alias("hi"),
            F.col(f"o{j}").cast("long").alias("n_outliers"),
        )
        for j, c in enumerate(cols)
    ]
    return counts.select(F.inline(F.array(*entries))).where("n_outliers > 0")


def outlier_rows(df: DataFrame, id_col: str, cols: Sequence[str], k: float = 1.5) -> DataFrame:
    """Rows outside the fences in at least one column, each once, with the column count.

    One filter ORs the per-column predicates, so no union or distinct is needed.
    """
    fs = fences(df, cols, k)
    flags = [outside_fences(stats.present(df, c), fs[c][2], fs[c][3]).cast("int") for c in cols]
    n = flags[0]
    for f in flags[1:]:
        n = n + f
    return df.select(q(id_col), n.cast("int").alias("n_columns"), *[q(c) for c in cols]).where("n_columns > 0")


def approx_quartile_report(df: DataFrame, cols: Sequence[str], k: float = 1.5, accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles and fences from one sketch pass, for tables too large to rank."""
    quart = stats.approx_quantiles(df, cols, [0.25, 0.5, 0.75], accuracy)
    rows = []
    for c in cols:
        q1, q2, q3 = quart[c]
        lo, hi = iqr_fences(q1, q3, k)
        if q1 is not None and q3 is not None:
            lo, hi = q1 - k * (q3 - q1), q3 + k * (q3 - q1)
        rows.append((c, q1, q2, q3, lo, hi))
    return df.sparkSession.createDataFrame(rows, "column_name string, q25 double, q50 double, q75 double, lo double, hi double")


def profile_by(df: DataFrame, by: str, k: float = 1.5) -> DataFrame:
    """One ``profile_report`` for each value of ``by``, a column of few names such as a split."""
    numeric = [f.name for f in df.schema.fields if isinstance(f.dataType, T.NumericType) and f.name != by]
    # the first part is empty and only gives the columns, for tables without rows
    values = [None, *(r[0] for r in df.select(q(by)).distinct().orderBy(by).collect() if r[0] is not None)]
    parts = [
        profile_report(df.where(q(by).eqNullSafe(F.lit(v))), by, numeric, k).select(F.lit(v).cast(df.schema[by].dataType).alias(by), "*") for v in values
    ]
    return reduce(DataFrame.unionByName, parts).where("n_rows > 0")


def profile_report(df: DataFrame, id_col: str, numeric: Sequence[str], k: float = 1.5) -> DataFrame:
    """Type, missing, distinct, negative and outlier counts of every column in one report.

    One aggregate holds every count; the exact quartiles add their bounded pass.
    """
    cols = [c for c in df.columns if c != id_col]
    numeric = list(numeric)
    fs = fences(df, numeric, k)
    aggs = [F.count(F.lit(1)).alias("__n")]
    for j, c in enumerate(cols):
        aggs += [F.count_if(is_missing(df, c)).alias(f"m{j}"), F.count_distinct(_present_value(df, c)).alias(f"d{j}")]
        if c in numeric:
            v = stats.present(df, c)
            aggs += [F.count_if(v < 0).alias(f"neg{j}"), F.count_if(outside_fences(v, fs[c][2], fs[c][3])).alias(f"o{j}")]
    row = df.agg(*aggs)
    entries = []
    for j, c in enumerate(cols):
        entries.append(
            F.struct(
                F.lit(c).alias("column_name"),
                F.lit(df.schema[c].dataType.simpleString()).alias("data_type"),
                F.col("__n").cast("long").alias("n_rows"),
                F.col(f"m{j}").cast("long").alias("n_missing"),
                F.col(f"d{j}").cast("long").alias("n_distinct"),
                (F.col(f"neg{j}") if c in numeric else F.lit(None)).cast("long").alias("n_negative"),
                (F.col(f"o{j}") if c in numeric else F.lit(None)).cast("long").alias("n_outliers"),
            )
        )
    return row.select(F.inline(F.array(*entries)))
