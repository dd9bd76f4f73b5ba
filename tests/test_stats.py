"""Exact quantiles in two passes agree with numpy and do not depend on partitioning."""

import numpy as np
import pytest

from sparkprep.functions import stats

INF = float("inf")


def _numpy_quantiles(values, probs):
    arr = np.array([v for v in values if v is not None and not np.isnan(v)], dtype=float)
    return [float(np.quantile(arr, p, method="linear")) for p in probs]


@pytest.mark.parametrize("parts", [1, 7])
def test_quantiles_match_numpy(spark, parts):
    rng = np.random.default_rng(1)
    values = list(rng.normal(0, 10, 3000).round(1))  # many ties
    values += [None] * 50 + [float("nan")] * 20 + [INF, -INF] + [5.0] * 400
    df = spark.createDataFrame([(float(v) if v is not None else None,) for v in values], "x double").repartition(parts)
    probs = [0.25, 0.5, 0.75, 0.33, 0.999]
    got = stats.exact_quantiles(df, ["x"], probs)["x"]
    assert got == pytest.approx(_numpy_quantiles(values, probs), rel=1e-12, abs=1e-12)
    # the extremes are the infinities themselves
    assert stats.exact_quantiles(df, ["x"], [0.0, 1.0])["x"] == [-INF, INF]


def test_quantiles_beyond_sketch_memory(spark):
    # more rows than the sketch keeps exactly, so the bracket pass must do the work
    n = 200_000
    df = spark.range(n).selectExpr("cast((id * 7919) % 100003 as double) / 3 as x").repartition(5)
    vals = [(i * 7919) % 100003 / 3 for i in range(n)]
    probs = [0.1, 0.5, 0.9, 0.999]
    got = stats.exact_quantiles(df, ["x"], probs)["x"]
    assert got == pytest.approx(_numpy_quantiles(vals, probs), rel=1e-12)


def test_empty_and_all_missing(spark):
    df = spark.createDataFrame([(None, 1.0), (float("nan"), 2.0)], "a double, b double")
    got = stats.exact_quantiles(df, ["a", "b"], [0.5])
    assert got["a"] == [None]
    assert got["b"] == [1.5]


def test_modes_smallest_on_ties(spark):
    df = spark.createDataFrame([("b",), ("a",), ("b",), ("a",), (None,), ("c",)], "s string")
    assert stats.modes(df, ["s"]) == {"s": "a"}
    empty = spark.createDataFrame([(None,)], "s string")
    assert stats.modes(empty, ["s"]) == {"s": None}


def test_brackets_that_miss_their_rank_are_widened(spark, monkeypatch):
    """A sketch so coarse that the first brackets can't hold the wanted ranks."""
    monkeypatch.setattr(stats, "SKETCH_ACCURACY", 5)
    monkeypatch.setattr(stats, "_MARGIN", 0.002)
    df = spark.range(3000).selectExpr("double(id * 7919 % 3001) AS x")
    values = np.array([r.x for r in df.collect()])
    assert stats.exact_quantiles(df, ["x"], [0.1, 0.33, 0.5])["x"] == pytest.approx(np.quantile(values, [0.1, 0.33, 0.5]).tolist())
