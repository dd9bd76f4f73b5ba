"""Repair: reviewer decisions, accepted fixes and the review table.

The scan and the repair are two jobs with a table between them: the issue table is
written, decisions are made on it (by a person or a predicate), and the decisions are
joined back. Row ids must therefore be stable between the two jobs; here they are the
table's own key.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sparkprep.operators.columns import q
from sparkprep.operators.ordered import drop_duplicates
from sparkprep.operators.quality import CAUSES, ROW_COL, CellRules


def current_policy(policy: DataFrame) -> DataFrame:
    """The standing decision per (column_name, cause): the latest ``decided_at``, then the
    highest ``policy_id``. ``column_name`` is trimmed and lower-cased; ``cause`` is exact.

    A group-by with ``max_by`` over a struct key (partially aggregated), not a window.
    """
    keyed = policy.withColumn("column_name", F.lower(F.trim(F.col("column_name"))))
    order = F.struct(F.col("decided_at"), F.col("policy_id"))
    latest = F.max_by(F.struct("accept", "decided_by", "decided_at", "policy_id"), order)
    return (
        keyed.groupBy("column_name", "cause")
        .agg(latest.alias("d"), F.count(F.lit(1)).alias("n_decisions"))
        .select("column_name", "cause", "d.accept", "d.decided_by", "d.decided_at", F.col("d.policy_id").cast("long").alias("policy_id"), "n_decisions")
    )


def upsert_policy(decisions: DataFrame, table: str) -> DataFrame:
    """Add new reviewer decisions to a standing policy table and return its current view.

    ``<table>/decisions`` is the log of every decision, appended with the rows whose
    ``policy_id`` it does not hold yet, so running the upsert again adds nothing.
    ``<table>/current/at=<time>`` is a new version of the view computed from the log: the
    standing decision per column and cause, as ``current_policy`` defines it; the newest
    version is the standing one.
    """
    spark = decisions.sparkSession
    log = f"{table.rstrip('/')}/decisions"
    try:
        known = spark.read.parquet(log).select("policy_id")
        new = decisions.join(known, "policy_id", "left_anti")
    except Exception as exc:
        if "PATH_NOT_FOUND" not in str(exc):
            raise
        new = decisions
    new.write.mode("append").parquet(log)
    # each upsert writes a new version of the view, so earlier readers keep their files
    version = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S%fZ")
    folder = f"{table.rstrip('/')}/current/at={version}"
    current_policy(spark.read.parquet(log)).write.mode("errorifexists").parquet(folder)
    return spark.read.parquet(folder)


def accepted_issues(issues: DataFrame, decisions: DataFrame) -> DataFrame:
    """Issues whose (col, cause) has a standing decision with ``accept`` true; case of ``col`` doesn't matter."""
    yes = decisions.where(F.col("accept") == F.lit(True)).select(
        F.lower("column_name").alias("__col"), F.col("cause").alias("__cause"), F.col("policy_id").alias("applied_policy_id")
    )
    return issues.join(yes, (F.lower("col") == F.col("__col")) & (F.col("cause") == F.col("__cause"))).drop("__col", "__cause")


def accepted_kinds(decisions: DataFrame, names: Sequence[tuple[str, str]]) -> set[tuple[str, str]]:
    """Those of the (column, cause) pairs ``names`` that a standing decision accepts.

    The answer is no longer than ``names``, however many decisions there are.
    """
    asked = decisions.sparkSession.createDataFrame(sorted(set(names)), "col string, cause string")
    return {(r["col"], r["cause"]) for r in accepted_issues(asked, decisions).select("col", "cause").distinct().collect()}


def repair_rows(df: DataFrame, id_col: str, cells: CellRules, decisions: DataFrame, repeats: DataFrame | None = None) -> DataFrame:
    """Apply every issue that the standing ``decisions`` accept, without an issue table between.

    Gives the same rows as ``apply_fixes`` with all accepted issues. Rules 2 to 8 look at one
    row, so their fixes are one projection over ``df``. Accepted repeats of other rows go first, before
    any helper column is made: one group-by over the rows drops them, or a join by id if ``repeats``,
    the issues of rule 1, are known already.
    """
    row_kind = (ROW_COL, CAUSES[1])
    accepted = accepted_kinds(decisions, [row_kind, *((col, cause) for col, cause, _ in cells.names)])
    kept = df
    if row_kind in accepted:
        kept = drop_duplicates(df, id_col) if repeats is None else df.join(repeats.select(F.col("row_id").alias(id_col)), id_col, "left_anti")
    fixes: dict[str, list[tuple[int, Column, Column]]] = {}
    for (col, cause, rule), (applies, issue) in zip(cells.names, cells.rules):
        if (col, cause) in accepted:
            fixes.setdefault(col, []).append((rule, applies, issue["sugg_val"]))
    out = []
    for f in df.schema.fields:
        target = repaired_type(f.dataType) if f.name != id_col else f.dataType
        value = q(f.name).cast(target)
        for _, applies, fix in sorted(fixes.get(f.name, []), key=lambda fix: fix[0]):  # the last rule decides
            value = F.when(applies, fix if isinstance(target, T.StringType) else fix.try_cast(target)).otherwise(value)
        out.append(value.alias(f.name))
    return cells.prepare(kept).select(out)


def repaired_type(dtype: T.DataType) -> T.DataType:
    """Whole numbers become double, as a suggested median can be fractional."""
    return T.DoubleType() if isinstance(dtype, T.IntegralType) else dtype


def apply_fixes(df: DataFrame, id_col: str, accepted: DataFrame) -> DataFrame:
    """Drop rows with an accepted duplicate issue and overwrite accepted cells.

    For each cell the accepted issue with the highest ``rule_order`` wins, even when its
    suggestion is null. Fixes become one map per row (bounded by the column count),
    left-joined to the rows; a text column takes the value as text and a numeric one as
    a number (integer columns become double). Everything else is unchanged.
    """
    drops = accepted.where(F.col("col") == ROW_COL).select(F.col("row_id").alias(id_col)).distinct()
    kept = df.join(drops, id_col, "left_anti")
    cells = (
        accepted.where(F.col("col") != ROW_COL)
        .groupBy("row_id", "col")
        .agg(F.max_by(F.struct("sugg_val"), "rule_order").alias("s"))
        .groupBy("row_id")
        .agg(F.map_from_entries(F.collect_list(F.struct("col", F.col("s.sugg_val")))).alias("__fix"))
        .withColumnRenamed("row_id", id_col)
    )
    joined = kept.join(cells, id_col, "left")
    out = {}
    for f in df.schema.fields:
        if f.name == id_col:
            continue
        dt = f.dataType
        target = repaired_type(dt)
        fixed = F.element_at(F.col("__fix"), F.lit(f.name))
        has = F.coalesce(F.map_contains_key(F.col("__fix"), F.lit(f.name)), F.lit(False))
        value: Column = fixed if isinstance(dt, T.StringType) else fixed.try_cast(target)
        out[f.name] = F.when(has, value).otherwise(q(f.name).cast(target))
    return joined.withColumns(out).drop("__fix")


def review_table(issues: DataFrame, df: DataFrame, id_col: str) -> DataFrame:
    """Each issue beside its whole source row (left join on the row id)."""
    return issues.join(df.withColumnRenamed(id_col, "row_id"), "row_id", "left")


def preprocess(df: DataFrame, id_col: str, decide, miss_thr: float = 0.5, iqr_k: float = 1.5) -> DataFrame:
    """Standardise names, scan, apply the accepted issues, then make remaining infinities missing.

    ``decide`` is a decisions table (``column_name, cause, accept, policy_id``) or a
    function from the issue table to a boolean column saying which issues to accept.
    """
    from sparkprep.operators.columns import replace_infinite, standardise_columns
    from sparkprep.operators.quality import scan_issues

    named = standardise_columns(df)
    issues = scan_issues(named, id_col, miss_thr=miss_thr, iqr_k=iqr_k)
    if callable(decide):
        accepted = issues.where(F.coalesce(decide(issues), F.lit(False))).withColumn("applied_policy_id", F.lit(None).cast("long"))
    else:
        accepted = accepted_issues(issues, current_policy(decide))
    fixed = apply_fixes(named, id_col, accepted)
    return replace_infinite(fixed)
