"""Epoch shuffles and fixed-size batches as columns: ``(epoch, batch_id, batch_pos)``.

Rows are numbered once by the gapless row-id operator, so no window ever holds a whole
split, and each epoch permutes the numbers; padding per batch is a window over one batch (a few
rows) at most.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sparkprep.functions.arrays import pad_right
from sparkprep.operators.ordered import with_row_id


def shuffle_epochs(df: DataFrame, key: str, seed: int, epochs: int, groups: Sequence[str] = ()) -> DataFrame:
    """One copy of each row per epoch with ``position``: a fresh seeded permutation per
    epoch (and group) that depends only on seed, epoch and the keys.

    Rows are numbered once, in the order of ``key``. Every epoch then computes a row's position
    from its number, without another sort.
    """
    numbered = with_row_id(df, [*map(F.col, groups), F.col(key)], out="__number", materialize=True)
    spans = numbered.groupBy(*groups).agg(F.min("__number").alias("__first"), F.count(F.lit(1)).alias("__size"))
    if groups:
        numbered = numbered.join(spans, list(groups)).withColumn("__number", F.col("__number") - F.col("__first")).drop("__first")
    else:
        numbered = numbered.withColumn("__size", F.lit(spans.first()["__size"]))
    copies = numbered.withColumn("epoch", F.explode(F.sequence(F.lit(1), F.lit(epochs))))
    return permute(copies, "__number", "__size", [F.lit(seed), F.col("epoch")]).withColumnRenamed("__number", "position").drop("__size")


def permute(df: DataFrame, number: str, size: str, seeds: Sequence[Column], rounds: int = 4) -> DataFrame:
    """Replace ``number`` (0 to ``size`` - 1) by its place in a random permutation named by ``seeds``.

    The numbers are laid out in a square whose last row may be short. Each round turns every
    row by a random amount and then every column; both map the square's cells one to one.
    """
    side = F.ceil(F.sqrt(F.col(size)))
    out = df.withColumn("__side", side).withColumns({"__row": F.floor(F.col(number) / F.col("__side")), "__col": F.col(number) % F.col("__side")})
    full_rows, rest = F.floor(F.col(size) / F.col("__side")), F.col(size) % F.col("__side")
    for turn in range(rounds):
        width = F.when(F.col("__row") < full_rows, F.col("__side")).otherwise(rest)
        out = out.withColumn("__col", (F.col("__col") + F.pmod(F.xxhash64(*seeds, F.lit(2 * turn), "__row"), width)) % width)
        height = full_rows + F.when(F.col("__col") < rest, 1).otherwise(0)
        out = out.withColumn("__row", (F.col("__row") + F.pmod(F.xxhash64(*seeds, F.lit(2 * turn + 1), "__col"), height)) % height)
    return out.withColumn(number, (F.col("__row") * F.col("__side") + F.col("__col")).cast("long")).drop("__side", "__row", "__col")


def assign_batches(df: DataFrame, batch_size: int, position: str = "position") -> DataFrame:
    """Consecutive batches: ``batch_id = position div size``, ``batch_pos = position mod size``."""
    p = F.col(position)
    return df.withColumn("batch_id", F.floor(p / batch_size).cast("long")).withColumn("batch_pos", (p % batch_size).cast("int"))


def pad_to_batch(df: DataFrame, batch: Sequence[str], pad_id: int = 0) -> DataFrame:
    """Right-pad ids, types and mask to the longest ``input_ids`` of each batch."""
    longest = F.max(F.size("input_ids")).over(Window.partitionBy(*batch))
    out = df.withColumn("__len", longest)
    out = (
        out.withColumn("input_ids", pad_right(F.col("input_ids"), F.col("__len"), pad_id))
        .withColumn("token_type_ids", pad_right(F.col("token_type_ids"), F.col("__len"), 0))
        .withColumn("attention_mask", pad_right(F.col("attention_mask"), F.col("__len"), 0))
    )
    return out.drop("__len")


def batch_shapes(df: DataFrame, split: str, epochs: int = 3) -> DataFrame:
    """Rows and padded length per batch, and ``epochs × batches`` of its split."""
    per_batch = df.groupBy(split, "batch_id").agg(F.count(F.lit(1)).cast("int").alias("n_rows"), F.max(F.size("input_ids")).cast("int").alias("padded_length"))
    per_split = per_batch.groupBy(split).agg((F.count(F.lit(1)) * epochs).cast("long").alias("total_steps"))
    return per_batch.join(F.broadcast(per_split), split)
