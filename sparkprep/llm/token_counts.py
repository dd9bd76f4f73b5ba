"""Token totals by source, language and tokenizer version, kept up to date by signed deltas.

A ledger folder holds one set of files per committed batch: signed entries per document and
their sums per group. Totals add up the sums of committed batches; no text is counted again.
Files of an attempt that broke off before its commit are never read.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkprep.llm.bpe import encode_texts, token_count

GROUP = ["source", "lang", "tokenizer"]
SUMS = ["n_docs", "n_tokens"]


def _read(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """A ledger table, empty before the first batch."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def _committed(spark: SparkSession, ledger: str) -> DataFrame:
    """The attempt that counts for each batch (the first by name, should two have raced)."""
    return _read(spark, f"{ledger}/commits", "batch_id string, attempt string").groupBy("batch_id").agg(F.min("attempt").alias("attempt"))


def _entries(spark: SparkSession, ledger: str) -> DataFrame:
    rows = _read(spark, f"{ledger}/entries", "doc_id long, source string, lang string, tokenizer string, n_docs long, n_tokens long, attempt string")
    return rows.join(_committed(spark, ledger), "attempt", "left_semi").drop("attempt")


def commit_batch(changes: DataFrame, ledger: str, batch_id: str, tokenizer_path: str, tokenizer: str) -> bool:
    """Apply one batch of changes to the ledger; False if the batch was committed before.

    ``changes`` has ``doc_id, text, source, lang`` and optionally ``change``: ``insert`` (also
    if null or without the column), ``revise`` or ``delete``. Deleting or revising takes away
    all that earlier batches hold for the ``doc_id`` under this tokenizer version; inserted and
    revised rows are then added, repeated rows each. A null text has no tokens; a row with a
    null ``doc_id`` can be inserted but not found again.
    """
    spark = changes.sparkSession
    if _committed(spark, ledger).where(F.col("batch_id") == batch_id).take(1):
        return False
    attempt = uuid.uuid4().hex
    added = changes
    if "change" in changes.columns:
        added = changes.where(F.coalesce("change", F.lit("insert")) != "delete")
    counted = encode_texts(added.select("doc_id", "text", "source", "lang"), tokenizer_path)
    entries = counted.select(F.col("doc_id").cast("long").alias("doc_id"), "source", "lang", F.lit(tokenizer).alias("tokenizer"), F.lit(1).cast("long").alias("n_docs"), token_count().alias("n_tokens"))
    if "change" in changes.columns:
        touched = changes.where(F.col("change").isin("delete", "revise")).select(F.col("doc_id").cast("long").alias("doc_id")).distinct()
        held = _entries(spark, ledger).where(F.col("tokenizer") == tokenizer).join(touched, "doc_id", "left_semi")
        held = held.groupBy("doc_id", *GROUP).agg(*(F.sum(c).alias(c) for c in SUMS)).where("n_docs != 0 OR n_tokens != 0")
        entries = entries.unionByName(held.withColumns({c: -F.col(c) for c in SUMS}))
    entries.write.parquet(f"{ledger}/entries/attempt={attempt}")
    written = spark.read.parquet(f"{ledger}/entries/attempt={attempt}")
    written.groupBy(*GROUP).agg(*(F.sum(c).alias(c) for c in SUMS)).write.parquet(f"{ledger}/sums/attempt={attempt}")
    spark.range(1).select(F.lit(batch_id).alias("batch_id"), F.lit(attempt).alias("attempt")).write.mode("append").parquet(f"{ledger}/commits")
    return True


def token_totals(spark: SparkSession, ledger: str) -> DataFrame:
    """Documents and tokens by source, language and tokenizer version; groups that are back to none are left out."""
    sums = _read(spark, f"{ledger}/sums", "source string, lang string, tokenizer string, n_docs long, n_tokens long, attempt string")
    held = sums.join(_committed(spark, ledger), "attempt", "left_semi")
    return held.groupBy(*GROUP).agg(*(F.sum(c).alias(c) for c in SUMS)).where("n_docs != 0")
