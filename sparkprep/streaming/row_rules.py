"""Row-local quality rules over a stream of rows.

Rules 3 (``±inf``), 4 (``negative value``), 6 (``currency string``), 7 (``mixed
string&number``) and 8 (``URL prefix``) look at one cell only, so they run on a
streaming DataFrame as a plain projection with no state. The issues go to an
exactly-once table sink; progress lives in the checkpoint folder.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkprep.operators import quality
from sparkprep.streaming.sinks import idempotent_writer

ROW_LOCAL_RULES = (3, 4, 6, 7, 8)
ISSUE_COLUMNS = ["row_id", "col", "rule_order", "cause", "value", "sugg_val"]


def row_issues(rows: DataFrame, id_col: str, numeric: Sequence[str], strings: Sequence[str]) -> DataFrame:
    """Row-local issues of a (streaming or static) DataFrame of rows."""
    positions = {c: i for i, c in enumerate(rows.columns) if c != id_col}
    prepared = quality.with_rule_inputs(rows, strings, positions)
    structs = quality.cell_issue_structs(prepared, numeric, strings, positions, None, rules=ROW_LOCAL_RULES)
    return quality.explode_issues(prepared, id_col, structs).select(*ISSUE_COLUMNS)


def start(rows: DataFrame, id_col: str, numeric: Sequence[str], strings: Sequence[str], table: str, checkpoint: str, available_now: bool = True):
    """Start the streaming query writing issues to ``table``; returns the running query."""
    writer = (
        row_issues(rows, id_col, numeric, strings)
        .writeStream.foreachBatch(idempotent_writer(table))
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def issues_table(spark, table: str) -> DataFrame:
    """The issue table written so far, without the batch bookkeeping column."""
    return spark.read.parquet(table).select(*ISSUE_COLUMNS).withColumn("rule_order", F.col("rule_order").cast("int"))
