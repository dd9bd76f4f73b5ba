"""Standing decisions and accepted fixes against plain-Python versions."""

import pandas as pd
from pyspark.sql import functions as F

from sparkprep.operators import quality, repair
from sparkprep.plans import ledger


def test_current_policy_matches_brute_force(spark, odd):
    d = pd.read_parquet(f"{odd}/repair_policy.parquet")
    d["column_name"] = d["column_name"].str.strip().str.lower()
    want = {}
    for (c, cause), g in d.groupby(["column_name", "cause"]):
        best = g.sort_values(["decided_at", "policy_id"]).iloc[-1]
        want[(c, cause)] = (None if pd.isna(best.accept) else bool(best.accept), int(best.policy_id), len(g))
    got = {
        (r.column_name, r.cause): (r.accept, r.policy_id, r.n_decisions)
        for r in repair.current_policy(spark.read.parquet(f"{odd}/repair_policy.parquet")).collect()
    }
    assert got == want


def test_apply_fixes_last_rule_wins(spark):
    df = spark.createDataFrame([(1, 5.0, "x"), (2, 6.0, "y"), (3, 7.0, "z")], "id long, v double, s string")
    issues = spark.createDataFrame(
        [(1, "v", 3, "±inf", None), (1, "v", 5, "outlier", "2.5"), (2, "v", 4, "negative value", "0"), (2, "v", 5, "outlier", None), (3, "__ROW__", 1, "duplicate row", "DROP"), (3, "s", 7, "mixed", "9")],
        "row_id long, col string, rule_order int, cause string, sugg_val string",
    )
    rows = {r.id: r for r in repair.apply_fixes(df, "id", issues).collect()}
    assert set(rows) == {1, 2}
    assert rows[1].v == 2.5
    assert rows[2].v is None


def test_repair_in_one_projection_equals_the_issue_table(spark, odd):
    """Accepted repeats are dropped, in whatever case the decision names them."""
    led = ledger.load_ledger(spark, odd)
    decisions = repair.current_policy(spark.read.parquet(f"{odd}/repair_policy.parquet"))
    assert decisions.where("column_name = '__row__' AND accept").count() == 1
    accepted = repair.accepted_issues(ledger.ledger_issues(led), decisions)
    want = repair.apply_fixes(led, ledger.ID, accepted)
    got = repair.repair_rows(led, ledger.ID, quality.cell_rules(led, ledger.ID, ledger.NUMERIC, ledger.STRINGS), decisions)
    assert got.schema.simpleString() == want.schema.simpleString()
    assert got.count() == want.count() < led.count()
    assert got.exceptAll(want).count() == 0


def test_repaired_ledger_has_no_infinities(spark, sf001):
    out = ledger.repair_ledger(spark, sf001)
    assert out.where(F.abs("checking") == float("inf")).count() == 0
    assert out.count() == out.select("row_id").distinct().count()


def test_upsert_policy_is_idempotent(spark, odd):
    import tempfile

    table = tempfile.mkdtemp(prefix="policy-test-") + "/policy"
    decisions = spark.read.parquet(f"{odd}/repair_policy.parquet")
    first = decisions.where("policy_id % 2 = 0")
    repair.upsert_policy(first, table)
    once = repair.upsert_policy(decisions, table)
    twice = repair.upsert_policy(decisions, table)
    want = repair.current_policy(decisions)
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, want.collect()))
    assert sorted(map(tuple, twice.collect())) == sorted(map(tuple, want.collect()))
    assert spark.read.parquet(f"{table}/decisions").count() == decisions.count()


def test_effect_of_the_repair(spark, odd, tmp_path):
    """Counts equal those of full scans of both tables, and no infinity is left."""
    got = {(r.col, r.rule_order): (r.n_before, r.n_after) for r in ledger.repair_effect(spark, odd, str(tmp_path / "out")).collect()}
    repaired = spark.read.parquet(str(tmp_path / "out/repaired"))
    scans = (ledger.ledger_issues(ledger.load_ledger(spark, odd)), quality.scan_issues(repaired, "row_id", ledger.NUMERIC, ledger.STRINGS))
    want = [{(r["col"], r.rule_order): r["count"] for r in scan.groupBy("col", "rule_order").count().collect()} for scan in scans]
    assert got == {key: (want[0].get(key, 0), want[1].get(key, 0)) for key in want[0].keys() | want[1].keys()}
    assert all(after == 0 for (_, rule), (_, after) in got.items() if rule == 3) and any(before > after for before, after in got.values())


def test_accepted_repeats_go_without_a_join(spark, capsys):
    rows = spark.createDataFrame([(2, "a", -1.0), (1, "a", -1.0), (3, "b", None)], "id long, s string, v double")
    decisions = spark.createDataFrame([("__row__", "duplicate row", True, 1), ("v", "negative value", True, 2)], "column_name string, cause string, accept boolean, policy_id long")
    fixed = repair.repair_rows(rows, "id", quality.cell_rules(rows, "id"), decisions)
    fixed.explain()
    assert "Join" not in capsys.readouterr().out
    assert sorted(map(tuple, fixed.collect())) == [(1, "a", 0.0), (3, "b", None)]


def test_repaired_ledger_stores_ids_of_repeats(spark, sf001, tmp_path):
    out = ledger.repair_ledger(spark, sf001, str(tmp_path / "out"))
    repeats = spark.read.parquet(str(tmp_path / "out" / "repeats"))
    assert repeats.columns == ["row_id"] and out.join(repeats, "row_id").count() == 0
    assert out.count() + repeats.distinct().count() == ledger.load_ledger(spark, sf001).count()


def test_review_sorts_issues_without_their_names(spark, sf001, monkeypatch):
    sorted_columns, number = [], ledger.ordered.with_row_id
    monkeypatch.setattr(ledger.ordered, "with_row_id", lambda df, *a, **b: sorted_columns.append(df.columns) or number(df, *a, **b))
    got = ledger.issue_review_table(spark, sf001).select("row_id", "col", "rule_order", "cause", "sugg_val")
    want = ledger.ledger_issues(ledger.load_ledger(spark, sf001)).select(*got.columns)
    assert sorted_columns == [["row_id", "col_pos", "rule_order", "sugg_val"]]
    assert got.count() == want.count() and got.exceptAll(want).count() == 0


def test_effect_takes_the_statistics_of_the_ledger_once(spark, sf001, monkeypatch):
    """The rules made for the repair also count the issues before it."""
    known, counts = [], spark.createDataFrame([("visits", 2, 1)], "col string, rule_order int, n_issues long")
    monkeypatch.setattr(quality, "cell_rules", lambda *a: "rules of the ledger")
    monkeypatch.setattr(ledger, "_repair", lambda spark, data_dir, led, cells, out: led)
    monkeypatch.setattr(quality, "count_issues", lambda *a, cells=None, **b: known.append(cells) or counts)
    ledger.repair_effect(spark, sf001)
    assert known == ["rules of the ledger", None]
