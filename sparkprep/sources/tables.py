"""Reading the Parquet tables a job works on."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def spread(df: DataFrame) -> DataFrame:
    """Spread a table over the session's cores when it has fewer input splits than cores.

    A Parquet file with one row group is read by one task; per-row work on it (regular
    expressions, decoding, tokenising) would then run on one core. Large inputs already
    have enough splits and are returned unchanged, with no extra shuffle.
    """
    target = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < target:
        return df.repartition(target)
    return df


def read_table(spark: SparkSession, data_dir: str, name: str, spread_rows: bool | None = None) -> DataFrame:
    """Read one table stored as ``<data_dir>/<name>.parquet``.

    Its rows are spread over the cores if ``spread_rows`` says so; by default only in local sessions.
    """
    if spread_rows is None:
        spread_rows = spark.sparkContext.master.startswith("local")
    df = spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")
    return spread(df) if spread_rows else df
