"""Running training loss over a stream of log lines that may arrive out of order.

A custom stateful operator (``applyInPandasWithState``) keyed by (run_id, epoch,
block) keeps, for each step of the block, the loss of its latest log line. The state
of a key never exceeds the block size. Whenever a batch touches a block whose steps
are all present, the block's mean loss is emitted; a later re-logged step re-emits
it, so the newest emitted row of a block is its current value.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from sparkprep.session import ship_package
from sparkprep.streaming.sinks import idempotent_writer

OUTPUT_SCHEMA = "run_id string, epoch int, block long, last_step long, mean_loss double, n_steps long"
# NaN turns into null on its way from pandas, so a flag carries it.
EMITTED_SCHEMA = f"{OUTPUT_SCHEMA}, undefined boolean"
STATE_SCHEMA = "steps array<long>, stamps array<long>, losses array<double>"


def block_state_function(every: int):
    def update(key, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        run_id, epoch, block = key
        latest: dict[int, tuple[int, float]] = {}
        if state.exists:
            steps, stamps, losses = state.get
            for s, t, v in zip(steps, stamps, losses):
                latest[int(s)] = (int(t), float(v))
        for pdf in batches:
            for s, t, v in zip(pdf["step"], pdf["stamp"], pdf["loss"]):
                s, t = int(s), int(t)
                old = latest.get(s)
                if old is None or (t, float(v)) > old:
                    latest[s] = (t, float(v))
        order = sorted(latest)
        state.update((order, [latest[s][0] for s in order], [latest[s][1] for s in order]))
        if len(order) == every:
            mean = float(np.mean([latest[s][1] for s in order]))
            yield pd.DataFrame(
                {"run_id": [run_id], "epoch": [int(epoch)], "block": [int(block)], "last_step": [int(order[-1])], "mean_loss": [mean], "n_steps": [len(order)], "undefined": [bool(np.isnan(mean))]}
            )

    return update


def block_updates(log: DataFrame, every: int = 2000) -> DataFrame:
    """Streaming (or static) log lines to emitted block means (update semantics)."""
    ship_package(log.sparkSession)
    keyed = log.select(
        "run_id",
        "epoch",
        F.floor(F.col("step") / F.lit(every)).cast("long").alias("block"),
        F.col("step").cast("long").alias("step"),
        F.unix_micros(F.to_timestamp(F.col("logged_at"))).alias("stamp"),
        F.col("loss").cast("double").alias("loss"),
    )
    blocks = keyed.groupBy("run_id", "epoch", "block").applyInPandasWithState(
        block_state_function(every), EMITTED_SCHEMA, STATE_SCHEMA, "update", GroupStateTimeout.NoTimeout
    )
    return blocks.withColumn("mean_loss", F.when(F.col("undefined"), float("nan")).otherwise(F.col("mean_loss"))).drop("undefined")


def start(log: DataFrame, table: str, checkpoint: str, every: int = 2000, available_now: bool = True):
    writer = block_updates(log, every).writeStream.outputMode("update").foreachBatch(idempotent_writer(table)).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def current_blocks(table_df: DataFrame) -> DataFrame:
    """The newest emitted value of every block (the sink keeps every emission)."""
    w = Window.partitionBy("run_id", "epoch", "block").orderBy(F.col("batch_id").desc())
    return (
        table_df.withColumn("__r", F.row_number().over(w))
        .where("__r = 1")
        .select("run_id", F.col("epoch").cast("int"), "block", "last_step", "mean_loss")
    )
