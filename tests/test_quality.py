"""The eight-rule scan and the repair on a small hand-worked table and on the ledger."""

import math
import re

import pandas as pd
import pytest
from pyspark.sql import functions as F

from sparkprep.operators import quality, repair
from sparkprep.operators.columns import replace_infinite
from sparkprep.plans import ledger

INF = float("inf")

# row id, qty, city, note: every rule fires at least once
ROWS = [
    (0, 1.0, "a", "$1,200.50"),
    (1, 2.0, "b", "12kg"),
    (2, 3.0, None, "https://x1.org"),
    (3, 4.0, "b", "ok"),
    (4, None, "a", "ok"),
    (5, -INF, "c", "ok"),
    (6, 100.0, "a", "ok"),
    (7, 4.0, "b", "ok"),
    (8, 5.0, "c", "ok"),
]
SCHEMA = "_row_id long, qty double, city string, note string"


@pytest.fixture(scope="module")
def small(spark):
    return spark.createDataFrame(ROWS, SCHEMA)


def test_hand_worked_issues(small):
    issues = quality.scan_issues(small, "_row_id").collect()
    got = sorted((r.rule_order, r.row_id, r.col, r.cause, r.sugg_val) for r in issues)
    expected = sorted(
        [
            (1, 7, "__ROW__", "duplicate row", "DROP"),
            (2, 2, "city", "missing", "a"),
            (2, 4, "qty", "missing", "3.5"),
            (3, 5, "qty", "±inf", None),
            (4, 5, "qty", "negative value", "0"),
            (5, 5, "qty", "outlier", "3.5"),
            (5, 6, "qty", "outlier", "3.5"),
            (6, 0, "note", "currency string", "1200.5"),
            (7, 1, "note", "mixed string&number", "12"),
            (7, 2, "note", "mixed string&number", "1"),
            (8, 2, "note", "URL prefix", "x1.org"),
        ]
    )
    assert got == expected


def test_accepting_everything(small, spark):
    issues = quality.scan_issues(small, "_row_id")
    accepted = issues.withColumn("applied_policy_id", F.lit(0))
    fixed = replace_infinite(repair.apply_fixes(small, "_row_id", accepted), ["qty"])
    rows = {r._row_id: r for r in fixed.collect()}
    assert 7 not in rows
    assert [rows[i].qty for i in sorted(rows)] == [1, 2, 3, 4, 3.5, 3.5, 3.5, 5]
    assert rows[2].note == "x1.org"
    assert rows[2].city == "a"
    assert rows[0].note == "1200.5"


def test_rejecting_everything_changes_nothing(small):
    issues = quality.scan_issues(small, "_row_id")
    none = issues.where(F.lit(False)).withColumn("applied_policy_id", F.lit(0))
    fixed = repair.apply_fixes(small, "_row_id", none).orderBy("_row_id").collect()
    original = small.orderBy("_row_id").collect()
    for a, b in zip(fixed, original):
        assert a.city == b.city and a.note == b.note
        assert (a.qty == b.qty) or (a.qty is None and b.qty is None)


def test_empty_scan_keeps_schema(spark):
    df = spark.createDataFrame([(1, "x")], "_row_id long, name string")
    issues = quality.scan_issues(df, "_row_id")
    assert [(f.name, f.dataType) for f in issues.schema] == [(f.name, f.dataType) for f in quality.ISSUE_SCHEMA]
    assert issues.count() == 0


def _brute_force_counts(path):
    d = pd.read_parquet(path)
    cols = [c for c in d.columns if c != "row_no"]
    n = len(d)
    out = {}
    dup = d[cols].astype(str).duplicated()
    if dup.sum():
        out[("__ROW__", "duplicate row")] = int(dup.sum())
    for c in cols:
        m = int(d[c].isna().sum())
        if m:
            out[(c, "missing (>50%)" if m / n > 0.5 else "missing")] = m
    for c in ledger.NUMERIC:
        v = d[c].astype(float)
        if c != "visits" and int(v.abs().eq(math.inf).sum()):
            out[(c, "±inf")] = int(v.abs().eq(math.inf).sum())
        if int((v < 0).sum()):
            out[(c, "negative value")] = int((v < 0).sum())
        q1, q3 = v.dropna().quantile([0.25, 0.75])
        k = int(((v < q1 - 1.5 * (q3 - q1)) | (v > q3 + 1.5 * (q3 - q1))).sum())
        if k:
            out[(c, "outlier")] = k
    cur = re.compile(r"^\$[0-9,]+(\.[0-9]+)?$")
    for c in ledger.STRINGS:
        vals = [v for v in d[c] if isinstance(v, str)]
        for cause, k in (
            ("currency string", sum(1 for v in vals if cur.match(v))),
            ("mixed string&number", sum(1 for v in vals if re.search("[0-9]", v) and not cur.match(v))),
            ("URL prefix", sum(1 for v in vals if re.match(r"(?i)^https?://", v))),
        ):
            if k:
                out[(c, cause)] = k
    return out


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_ledger_issue_counts_match_brute_force(spark, folder, request):
    data_dir = request.getfixturevalue(folder)
    got = {(r.col, r.cause): r.n_issues for r in ledger.issue_summary(spark, data_dir).collect()}
    assert got == _brute_force_counts(f"{data_dir}/ledger_rows.parquet")


def test_issue_keys_unique(spark, sf001):
    issues = ledger.ledger_issues(ledger.load_ledger(spark, sf001))
    assert issues.count() == issues.select("row_id", "col", "rule_order").distinct().count()


def test_counted_summary_equals_grouped_issue_table(spark, odd):
    led = ledger.load_ledger(spark, odd)
    grouped = quality.issue_summary(ledger.ledger_issues(led))
    counted = quality.count_issues(led, ledger.ID, numeric=ledger.NUMERIC, strings=ledger.STRINGS)
    assert sorted(map(tuple, grouped.collect())) == sorted(map(tuple, counted.collect()))


def test_repeats_share_one_shuffle_of_the_rows(spark, tmp_path):
    spark.range(400).selectExpr("id", "id % 300 AS a", "cast(id % 300 AS string) AS b").write.parquet(str(tmp_path / "rows"))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        found = quality.duplicate_issues(spark.read.parquet(str(tmp_path / "rows")), "id")
        assert sorted(r.row_id for r in found.collect()) == list(range(300, 400))
        assert "ReusedExchange" in found._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_repeats_are_counted_by_whole_rows(spark):
    """Nulls that change places give equal hashes, but not equal rows."""
    rows = spark.createDataFrame([(1, "a", None, 0.0), (2, None, "a", 0.0), (3, "a", None, -0.0), (4, None, None, None), (5, None, None, None), (6, "b", "b", float("nan"))], "id long, s string, t string, v double")
    assert quality.count_repeats(rows, ["s", "t", "v"]) == 2
    assert quality.count_repeats(rows.limit(0), ["s", "t", "v"]) == 0
