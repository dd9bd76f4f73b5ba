"""Order-dependent operators: first occurrences, gapless row ids, forward and backward fill.

None of these runs an unpartitioned window over a whole table:

* repeats are found with a group-by (map-side combined) joined back to the rows, so a
  group of copies holding a large share of the table is split by AQE's skew join;
* gapless ids come from a range-partitioned, checkpointed sort plus per-partition
  offsets, never from one global window;
* fills run per group, and hot groups can be cut into ordered buckets whose carried
  values travel through a small per-bucket table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sparkprep.operators.columns import q
from sparkprep.session import work_dir


def flag_repeats(df: DataFrame, id_col: str, keys: Sequence[str] | None = None, out: str = "__repeat") -> DataFrame:
    """Add ``out``: true when another row with a lower ``id_col`` is equal on ``keys``.

    Null equals null and NaN equals NaN. Also adds ``__first``, the lowest id of the group.
    """
    keys = [c for c in df.columns if c != id_col] if keys is None else list(keys)
    firsts = df.groupBy(*[q(k) for k in keys]).agg(F.min(q(id_col)).alias("__first"))
    renamed = firsts.select(*[q(k).alias(f"__k{j}") for j, k in enumerate(keys)], "__first")
    cond = [q(k).eqNullSafe(F.col(f"__k{j}")) for j, k in enumerate(keys)]
    joined = df.join(renamed, cond, "inner").drop(*[f"__k{j}" for j in range(len(keys))])
    return joined.withColumn(out, q(id_col) > F.col("__first"))


def drop_duplicates(df: DataFrame, id_col: str, keys: Sequence[str] | None = None) -> DataFrame:
    """Keep the lowest-id row of each group of rows equal on ``keys`` (all other columns)."""
    others = [c for c in df.columns if c != id_col]
    if keys is None or set(keys) == set(others):
        return df.groupBy(*[q(c) for c in others]).agg(F.min(q(id_col)).alias(id_col)).select(*[q(c) for c in df.columns])
    return flag_repeats(df, id_col, keys).where(~F.col("__repeat")).drop("__repeat", "__first")


def with_row_id(
    df: DataFrame, order: Sequence[Column], out: str = "row_id", partitions: int | None = None, materialize: bool = False
) -> DataFrame:
    """Number rows 0..n-1 without gaps in the total order ``order``.

    The rows are range-partitioned and sorted on the order, then checkpointed so that
    partition numbers and positions are fixed; each row's id is its partition's offset
    (from a table with one row per partition) plus its position inside the partition.
    ``order`` must be a total order (end it with a unique column).

    Range partitioning first samples its input in a job of its own, which evaluates the
    whole upstream plan once more. ``materialize`` checkpoints the input first, for
    inputs that are expensive to compute (parsed, decoded or joined rows).
    """
    spark = df.sparkSession
    work_dir(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    if materialize:
        df = df.checkpoint(eager=True)
    ordered = df.repartitionByRange(n, *order).sortWithinPartitions(*order).checkpoint(eager=True)
    tagged = ordered.withColumn("__pid", F.spark_partition_id()).withColumn("__mid", F.monotonically_increasing_id())
    counts = tagged.groupBy("__pid").agg(F.count(F.lit(1)).alias("__n"))
    # one row per partition: a window over it is tiny
    offsets = counts.withColumn(
        "__off", F.coalesce(F.sum("__n").over(Window.orderBy("__pid").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    ).select("__pid", "__off")
    local = F.col("__mid") - F.shiftleft(F.col("__pid").cast("long"), 33)
    return (
        tagged.join(F.broadcast(offsets), "__pid")
        .withColumn(out, (F.col("__off") + local).cast("long"))
        .drop("__pid", "__mid", "__off")
    )


def _fill_forward(
    df: DataFrame,
    cols: Sequence[str],
    order: Sequence[Column],
    partition_by: Sequence[Column],
    bucket: Column | None,
) -> DataFrame:
    """Forward fill with an unbounded-preceding frame; ``bucket`` splits hot groups."""
    values = {c: F.when(~F.isnan(q(c)), q(c)) if isinstance(df.schema[c].dataType, (T.DoubleType, T.FloatType)) else q(c) for c in cols}
    work = df.withColumns({f"__v{j}": values[c] for j, c in enumerate(cols)})
    if bucket is None:
        w = Window.partitionBy(*partition_by).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
        filled = {c: F.coalesce(values[c], F.last(f"__v{j}", ignorenulls=True).over(w)) for j, c in enumerate(cols)}
        return work.withColumns(filled).drop(*[f"__v{j}" for j in range(len(cols))])
    work = work.withColumn("__b", bucket)
    groups = [F.col(f"__g{i}") for i in range(len(partition_by))]
    work = work.withColumns({f"__g{i}": p for i, p in enumerate(partition_by)})
    # last present value per (group, bucket): a small table, one row per bucket
    last_in_bucket = work.groupBy(*groups, "__b").agg(
        *[F.max_by(f"__v{j}", F.when(F.col(f"__v{j}").isNotNull(), F.struct(*order))).alias(f"__l{j}") for j in range(len(cols))]
    )
    carry_w = Window.partitionBy(*groups).orderBy(F.col("__b").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, -1)
    carried = last_in_bucket.select(
        *groups, "__b", *[F.last(f"__l{j}", ignorenulls=True).over(carry_w).alias(f"__c{j}") for j in range(len(cols))]
    )
    inner = Window.partitionBy(*groups, "__b").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    # null-safe keys: a null group (or bucket) is a group of its own
    keys = [f"__g{i}" for i in range(len(partition_by))] + ["__b"]
    right = carried.select(*[F.col(k).alias(f"{k}_r") for k in keys], *[f"__c{j}" for j in range(len(cols))])
    joined = work.join(right, [F.col(k).eqNullSafe(F.col(f"{k}_r")) for k in keys], "left").drop(*[f"{k}_r" for k in keys])
    filled = {
        c: F.coalesce(values[c], F.last(f"__v{j}", ignorenulls=True).over(inner), F.col(f"__c{j}")) for j, c in enumerate(cols)
    }
    drop = [f"__v{j}" for j in range(len(cols))] + [f"__c{j}" for j in range(len(cols))] + ["__b"] + [f"__g{i}" for i in range(len(partition_by))]
    return joined.withColumns(filled).drop(*drop)


def forward_fill(
    df: DataFrame,
    cols: Sequence[str],
    order: Sequence[Column],
    partition_by: Sequence[Column] = (),
    bucket: Column | None = None,
) -> DataFrame:
    """Carry the last present value forward (NaN counts as missing); leading gaps stay.

    ``order`` lists plain value expressions sorted ascending with nulls first; end it
    with a unique column. ``bucket`` is an optional expression that never decreases along
    ``order`` inside a group (for example the hour of a timestamp, nulls first). It cuts
    each group into pieces that are filled in parallel, with values carried across pieces
    through a table of one row per piece, so one hot group does not land on one task.
    """
    return _fill_forward(df, cols, list(order), list(partition_by), bucket)


def backward_fill(
    df: DataFrame,
    cols: Sequence[str],
    reversed_order: Sequence[Column],
    partition_by: Sequence[Column] = (),
    bucket: Column | None = None,
) -> DataFrame:
    """Carry the next present value backward; trailing gaps stay.

    This is the forward fill over the reversed order, which keeps the window frame
    unbounded-preceding (an unbounded-following frame is recomputed for every row).
    ``reversed_order`` and ``bucket`` follow ``forward_fill``'s rules for the reversed order.
    """
    return _fill_forward(df, cols, list(reversed_order), list(partition_by), bucket)


def fill_in_order(df: DataFrame, cols: Sequence[str], order: Sequence[Column], backward: bool = False, rows_per_bucket: int = 1_000_000) -> DataFrame:
    """Forward (or backward) fill over the whole table in ``order``, without one big window.

    Rows get gapless positions in ``order``; fixed-size runs of positions form buckets
    that are filled in parallel, the carried values passing through a table of one row
    per bucket.
    """
    pos = with_row_id(df, order, out="__pos")
    if backward:
        keyed = [-F.col("__pos")]
        bucket = -F.floor(F.col("__pos") / F.lit(rows_per_bucket)).cast("long")
    else:
        keyed = [F.col("__pos")]
        bucket = F.floor(F.col("__pos") / F.lit(rows_per_bucket)).cast("long")
    return _fill_forward(pos, cols, keyed, [], bucket).drop("__pos")
