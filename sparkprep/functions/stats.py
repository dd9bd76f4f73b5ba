"""Table statistics computed in a fixed number of distributed passes.

Exact quantiles use two passes instead of one ``percentile`` buffer that would have to
hold every distinct value of a column on one task:

1. one aggregate computes, per column, the count of present values and approximate
   quantiles just below and above each wanted rank (the sketch's rank error is bounded);
2. one pass keeps only the values inside each bracket, grouped by value, plus one
   count of the values below the bracket; a window over each small bracket then finds
   the values at the two ranks that linear interpolation needs.

Only the few selected values reach the Spark driver. If a bracket ever misses its rank, that
column is searched again with wider brackets, in the same way.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

SKETCH_ACCURACY = 20000
_MARGIN = 3.0 / SKETCH_ACCURACY


def present(df: DataFrame, name: str) -> Column:
    """The column as double, with NaN treated as missing."""
    c = F.col(f"`{name}`")
    dtype = df.schema[name].dataType
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return F.when(~F.isnan(c), c.cast("double"))
    return c.cast("double")


def _interpolate(lo: float, hi: float, frac: float) -> float:
    if lo == hi or frac == 0.0:
        return lo
    if frac == 1.0:
        return hi
    return lo + (hi - lo) * frac


def exact_quantiles(df: DataFrame, cols: Sequence[str], probs: Sequence[float]) -> dict[str, list[float | None]]:
    """Linearly interpolated quantiles of the present (non-null, non-NaN) values.

    Matches the usual ``(n - 1) * p`` definition. Returns ``{col: [q for p in probs]}``
    with ``None`` for a column that has no present value.
    """
    return exact_quantiles_with(df, cols, probs)[0]


def exact_quantiles_with(df: DataFrame, cols: Sequence[str], probs: Sequence[float], extra_aggs: Sequence[Column] = (), margin: float | None = None):
    """``exact_quantiles`` plus extra aggregate columns evaluated in the same first pass.

    Returns ``(quantiles, extras)`` where ``extras`` maps each extra alias to its value.
    Folding other statistics into the sketch pass saves one scan of the table. ``margin`` is the
    share of the rows that a bracket holds on each side of its rank.
    """
    cols = list(cols)
    probs = [float(p) for p in probs]
    extra_aggs = list(extra_aggs)
    if not cols:
        if not extra_aggs:
            return {}, {}
        return {}, df.agg(*extra_aggs).first().asDict()
    margin = _MARGIN if margin is None else margin
    brackets = [(max(0.0, p - margin), min(1.0, p + margin)) for p in probs]
    flat = [b for pair in brackets for b in pair]
    first = [F.count(present(df, c)).alias(f"__qn{j}") for j, c in enumerate(cols)]
    first += [
        F.percentile_approx(present(df, c), flat, SKETCH_ACCURACY).alias(f"__qa{j}")
        for j, c in enumerate(cols)
    ]
    row = df.agg(*first, *extra_aggs).first()
    extras = {k: v for k, v in row.asDict().items() if not k.startswith("__q")}
    counts = [int(row[f"__qn{j}"]) for j in range(len(cols))]
    bounds = [row[f"__qa{j}"] for j in range(len(cols))]

    result: dict[str, list[float | None]] = {c: [None] * len(probs) for c in cols}
    wanted: dict[tuple[int, int], tuple[int, int, float]] = {}
    entries = []
    for j, c in enumerate(cols):
        n = counts[j]
        if n == 0:
            continue
        for k, p in enumerate(probs):
            h = (n - 1) * p
            r0, r1 = int(math.floor(h)), int(math.ceil(h))
            lo_v, hi_v = bounds[j][2 * k], bounds[j][2 * k + 1]
            if brackets[k][0] == 0.0:
                lo_v = None
            if brackets[k][1] == 1.0:
                hi_v = None
            wanted[(j, k)] = (r0, r1, h - r0)
            v = present(df, c)
            keep = F.lit(True) if hi_v is None else (v <= F.lit(hi_v))
            bucket = v if lo_v is None else F.when(v >= F.lit(lo_v), v)
            entries.append(
                F.when(v.isNotNull() & keep, F.struct(F.lit(j).alias("j"), F.lit(k).alias("k"), bucket.alias("v")))
            )
    if not entries:
        return result, extras

    bracketed = (
        df.select(F.explode(F.array(*entries)).alias("e"))
        .where(F.col("e").isNotNull())
        .select("e.j", "e.k", "e.v")
        .groupBy("j", "k", "v")
        .agg(F.count(F.lit(1)).alias("cnt"))
    )
    w = Window.partitionBy("j", "k").orderBy(F.col("v").asc_nulls_first())
    ranks = [(j, k, r0, r1) for (j, k), (r0, r1, _) in wanted.items()]
    rank_df = bracketed.sparkSession.createDataFrame(ranks, "j int, k int, r0 long, r1 long")
    cum = bracketed.withColumn("hi_rank", F.sum("cnt").over(w)).withColumn("lo_rank", F.col("hi_rank") - F.col("cnt"))
    cum = cum.join(F.broadcast(rank_df), ["j", "k"])
    # rows holding rank r0 or r1 (0-based ranks lo_rank .. hi_rank - 1); the null bucket
    # holds the values below the bracket and must not be selected
    hits = cum.where(
        ((F.col("lo_rank") <= F.col("r0")) & (F.col("r0") < F.col("hi_rank")))
        | ((F.col("lo_rank") <= F.col("r1")) & (F.col("r1") < F.col("hi_rank")))
    ).select("j", "k", "v", "lo_rank", "hi_rank", "r0", "r1")
    found: dict[tuple[int, int], dict[str, float | None]] = {}
    for h in hits.collect():
        slot = found.setdefault((h["j"], h["k"]), {})
        if h["lo_rank"] <= h["r0"] < h["hi_rank"]:
            slot["v0"] = h["v"]
            slot["ok0"] = h["v"] is not None
        if h["lo_rank"] <= h["r1"] < h["hi_rank"]:
            slot["v1"] = h["v"]
            slot["ok1"] = h["v"] is not None
    missed: set[int] = set()
    for (j, k), (r0, r1, frac) in wanted.items():
        slot = found.get((j, k), {})
        if not (slot.get("ok0") and slot.get("ok1")):
            missed.add(j)
            continue
        result[cols[j]][k] = _interpolate(float(slot["v0"]), float(slot["v1"]), frac)
    if missed:
        result |= exact_quantiles_with(df, [cols[j] for j in sorted(missed)], probs, margin=4 * margin)[0]
    return result, extras


def approx_quantiles(df: DataFrame, cols: Sequence[str], probs: Sequence[float], accuracy: int = 10000) -> dict[str, list[float | None]]:
    """Quantiles from one sketch pass; each is a value of the column whose rank error is
    at most ``count / accuracy``."""
    row = df.agg(*[F.percentile_approx(present(df, c), list(probs), accuracy).alias(f"a{j}") for j, c in enumerate(cols)]).first()
    return {c: (list(row[f"a{j}"]) if row[f"a{j}"] is not None else [None] * len(probs)) for j, c in enumerate(cols)}


def modes(df: DataFrame, cols: Sequence[str]) -> dict[str, str | None]:
    """Most frequent present value of each column as text, the smallest on ties.

    Counts every (column, value) pair with a distributed group-by, then keeps the winner
    per column with ``min_by``, so no value set is gathered into one buffer.
    """
    cols = list(cols)
    if not cols:
        return {}
    pairs = F.array(*[F.struct(F.lit(j).alias("j"), F.col(f"`{c}`").cast("string").alias("v")) for j, c in enumerate(cols)])
    counted = (
        df.select(F.explode(pairs).alias("e"))
        .select("e.j", "e.v")
        .where(F.col("v").isNotNull())
        .groupBy("j", "v")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    best = counted.groupBy("j").agg(F.min_by("v", F.struct((-F.col("n")).alias("neg"), F.col("v"))).alias("v"))
    got = {r["j"]: r["v"] for r in best.collect()}
    return {c: got.get(j) for j, c in enumerate(cols)}
