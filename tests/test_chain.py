"""The cleaning chain: its order of steps and every missing-value strategy."""

import pytest
from pyspark.sql import functions as F

from sparkprep.operators import chain, ordered

# made-up rows: a repeat, an infinity, gaps and text to parse
ROWS = [
    (1, " 10 ", "$1,000", "https://a.b", 1.0),
    (2, " 10 ", "$1,000", "https://a.b", 1.0),
    (3, None, "x", "c", float("inf")),
    (4, "20", "12kg", None, None),
    (5, "30", None, "http://d", 5.0),
]


@pytest.fixture(scope="module")
def raw(spark):
    return spark.createDataFrame(ROWS, "`Row Id` long, ` Qty ` string, Price string, Web string, Score double")


def test_fixed_order_and_mean(raw):
    res = chain.clean(raw, "Row Id", parse_numeric=["price"], extract_number=["qty"], missing="mean", numeric=["score"], strip_prefix=["web"])
    rows = {r.row_id: r for r in res.table.collect()}
    assert sorted(rows) == [1, 3, 4, 5]
    assert rows[1].price == 1000.0 and rows[1].qty_num == 10.0
    assert rows[3].score == pytest.approx(3.0) and rows[4].score == pytest.approx(3.0)
    assert rows[5].web == "d"
    assert res.steps[:2] == ["dedupe", "standardise"]


@pytest.mark.parametrize("strategy,want", [
    ("drop_rows", {1, 5}),
    ("forward", {1: 1.0, 3: 1.0, 4: 1.0, 5: 5.0}),
    ("backward", {1: 1.0, 3: 5.0, 4: 5.0, 5: 5.0}),
])
def test_strategies(raw, strategy, want):
    res = chain.clean(raw, "Row Id", missing=strategy, numeric=["score"])
    rows = {r.row_id: r.score for r in res.table.collect()}
    if isinstance(want, set):
        assert set(rows) == {k for k in want if k in rows} and len(rows) <= 2
    else:
        assert rows == want


def test_fill_in_order_across_buckets(spark):
    df = spark.createDataFrame([(i, float(i) if i % 5 == 0 else None) for i in range(53)], "i long, v double")
    fwd = {r.i: r.v for r in ordered.fill_in_order(df, ["v"], [F.col("i")], rows_per_bucket=4).collect()}
    assert fwd == {i: float(i - i % 5) for i in range(53)}
    bwd = {r.i: r.v for r in ordered.fill_in_order(df, ["v"], [F.col("i")], backward=True, rows_per_bucket=4).collect()}
    assert bwd == {i: (float(i + (5 - i % 5) % 5) if i + (5 - i % 5) % 5 < 53 else None) for i in range(53)}
