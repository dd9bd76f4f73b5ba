"""Fills, gapless ids and deduplication: fixtures, brute force and partition independence."""

import pandas as pd
import pytest
from pyspark.sql import functions as F

from sparkprep.operators import ordered
from sparkprep.plans import ledger


def test_forward_and_backward_fill_fixture(spark):
    df = spark.createDataFrame([(i, v) for i, v in enumerate([None, 1.0, None, 3.0, float("nan")])], "i long, v double")
    f = ordered.forward_fill(df, ["v"], [F.col("i")], [F.lit(1)]).orderBy("i").collect()
    assert [r.v for r in f] == [None, 1.0, 1.0, 3.0, 3.0]
    b = ordered.backward_fill(df, ["v"], [-F.col("i")], [F.lit(1)]).orderBy("i").collect()
    assert [r.v for r in b] == [1.0, 1.0, 3.0, 3.0, None]


def test_bucketed_fill_equals_plain_fill(spark):
    rows = []
    for i in range(400):
        v = None if i % 3 else float(i)
        rows.append((i, i % 2, v, i // 25))
    df = spark.createDataFrame(rows, "i long, g long, v double, b long").repartition(7)
    plain = ordered.forward_fill(df, ["v"], [F.col("i")], [F.col("g")]).select("i", "v")
    bucketed = ordered.forward_fill(df, ["v"], [F.col("i")], [F.col("g")], bucket=F.col("b")).select("i", "v")
    assert sorted(plain.collect()) == sorted(bucketed.collect())


@pytest.mark.parametrize("parts", [1, 7])
def test_with_row_id_is_gapless_and_stable(spark, parts):
    df = spark.range(1000).selectExpr("id", "(id * 37) % 101 as k").repartition(parts)
    ids = ordered.with_row_id(df, [F.col("k"), F.col("id")], out="rid").collect()
    got = {r.id: r.rid for r in ids}
    want = {k: i for i, k in enumerate(sorted(range(1000), key=lambda x: ((x * 37) % 101, x)))}
    assert got == want


def test_drop_duplicates_first_and_idempotent(spark):
    rows = [(1, "a", None), (2, "a", None), (3, "b", float("nan")), (4, "b", float("nan")), (5, "b", 1.0)]
    df = spark.createDataFrame(rows, "id long, s string, x double")
    once = ordered.drop_duplicates(df, "id")
    assert sorted(r.id for r in once.collect()) == [1, 3, 5]
    twice = ordered.drop_duplicates(once, "id")
    assert sorted(r.id for r in twice.collect()) == [1, 3, 5]


def _ledger_ffill_brute(path, reverse=False):
    d = pd.read_parquet(path)
    d["g"] = d["account"].str.strip().str.lower()
    d["ts_null"] = d["exported_at"].isna()
    d = d.sort_values(["ts_null", "exported_at", "row_no"], ascending=[False, True, True], na_position="first")
    if reverse:
        d = d.iloc[::-1]
    out = {}
    last = {}
    for r in d.itertuples():
        key = r.g if isinstance(r.g, str) else None
        v = r.checking
        if v is not None and not pd.isna(v):
            last[key] = v
            out[r.row_no] = v
        else:
            out[r.row_no] = last.get(key)
    return out


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_ledger_fills_match_brute_force(spark, folder, request):
    data_dir = request.getfixturevalue(folder)
    path = f"{data_dir}/ledger_rows.parquet"
    fwd = {r.row_no: r.checking for r in ledger.forward_fill(spark, data_dir).collect()}
    bwd = {r.row_no: r.checking for r in ledger.backward_fill(spark, data_dir).collect()}
    assert fwd == _ledger_ffill_brute(path)
    assert bwd == _ledger_ffill_brute(path, reverse=True)


def test_ledger_with_row_id(spark, odd):
    d = pd.read_parquet(f"{odd}/ledger_rows.parquet")
    d = d.sort_values(["exported_at", "row_no"], na_position="last")
    want = {rn: i for i, rn in enumerate(d["row_no"])}
    got = {r.row_no: r.row_id for r in ledger.with_row_id(spark, odd).collect()}
    assert got == want


def test_fill_median_mode_matches_brute_force(spark, odd):
    d = pd.read_parquet(f"{odd}/ledger_rows.parquet")
    got = {r.row_no: r for r in ledger.fill_median_mode(spark, odd).collect()}
    for c in ledger.NUMERIC:
        v = d[c].astype(float)
        med = v.dropna().median()
        for rn, x in zip(d.row_no, v):
            want = med if pd.isna(x) else x
            assert got[rn][c] == pytest.approx(want) or (want == got[rn][c])
    for c in ledger.STRINGS:
        counts = d[c].dropna().value_counts()
        best = min(counts[counts == counts.max()].index) if len(counts) else "UNK"
        for rn, x in zip(d.row_no, d[c]):
            assert got[rn][c] == (best if x is None else x)
