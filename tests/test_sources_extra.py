"""Type inference, folder readers, head, mean baselines and the generic preprocess."""

import os
import tempfile

from pyspark.sql import functions as F

from sparkprep.operators import repair, types
from sparkprep.operators.columns import head


def test_infer_types(spark):
    rows = [("1", "1.5", "true", "x", None), (" -2 ", "inf", "False", "1", None), (None, "1e3", None, "2", None)]
    df = spark.createDataFrame(rows, "a string, b string, c string, d string, e string")
    assert types.infer_types(df) == {"a": "bigint", "b": "double", "c": "boolean", "d": "string", "e": "string"}
    out = types.typed(df).collect()
    assert [r.a for r in out] == [1, -2, None]
    assert [r.b for r in out] == [1.5, float("inf"), 1000.0]
    assert [r.c for r in out] == [True, False, None]


def test_head(spark):
    df = spark.range(100).withColumnRenamed("id", "k")
    assert [r.k for r in head(df, 3, ["k"]).collect()] == [0, 1, 2]


def test_preprocess_with_predicate(spark):
    # made-up table with an odd header, a repeat, an infinity and a URL
    df = spark.createDataFrame(
        [(0, 1.0, "https://a"), (1, float("inf"), "b"), (2, 1.0, "https://a"), (3, 2.0, "c")], "`Row ID` long, ` Amount ` double, `Web Site` string"
    )
    out = repair.preprocess(df, "row_id", lambda issues: F.col("cause").isin("duplicate row", "URL prefix"))
    rows = {r.row_id: r for r in out.collect()}
    assert set(rows) == {0, 1, 3}
    assert rows[0].web_site == "a"
    assert rows[1].amount is None
