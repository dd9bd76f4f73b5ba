"""Data-quality scan: eight rules that turn bad cells into one long issue table.

Rules (their number is ``rule_order``), all over the table as given:

1. ``duplicate row``: a row equal in every non-id column to a row with a lower id.
2. ``missing`` / ``missing (>50%)``: a missing cell; the label says whether the column's
   missing share exceeds the threshold. Suggests the median (numeric) or the mode.
3. ``±inf``: an infinite number. Suggests missing.
4. ``negative value``: a number below zero (-inf too). Suggests 0.
5. ``outlier``: outside the IQR fences. Suggests the median.
6. ``currency string``: text like ``$1,234.50``. Suggests the number.
7. ``mixed string&number``: other text holding an ASCII digit. Suggests the first digit run.
8. ``URL prefix``: text starting with ``http://`` or ``https://`` in any case. Suggests the rest.

Plan shape: one statistics pass (counts, missing counts, quantile sketch), one bounded
exact-quantile pass and one mode pass produce a handful of literals; rules 2 to 8 are
then a single projection that emits an array of issue structs per row and explodes it.
Rule 1 is a group-by on all non-id columns (partially aggregated, so a hot group of
copies collapses map-side) joined back to the rows; the join is skew-split by AQE.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sparkprep.functions import stats
from sparkprep.functions.text import CURRENCY_PATTERN, HTTP_PREFIX_PATTERN, currency_number, strip_http_prefix
from sparkprep.operators.columns import columns_of_kind, is_missing, q
from sparkprep.operators.ordered import flag_repeats
from sparkprep.session import new_output_dir

ROW_COL = "__ROW__"

ISSUE_SCHEMA = T.StructType(
    [
        T.StructField("row_id", T.LongType()),
        T.StructField("col", T.StringType()),
        T.StructField("col_pos", T.IntegerType()),
        T.StructField("rule_order", T.IntegerType()),
        T.StructField("cause", T.StringType()),
        T.StructField("value", T.StringType()),
        T.StructField("sugg_val", T.StringType()),
        T.StructField("sugg_text", T.StringType()),
    ]
)

ISSUE_STRUCT = T.StructType([f for f in ISSUE_SCHEMA.fields if f.name != "row_id"])

# Cause label of each rule, by rule_order.
CAUSES = {
    1: "duplicate row",
    2: "missing",
    3: "±inf",
    4: "negative value",
    5: "outlier",
    6: "currency string",
    7: "mixed string&number",
    8: "URL prefix",
}
HIGH_MISSING_CAUSE = "missing (>50%)"

# Why each rule (by rule_order; 2 has a numeric and a text form) reports a cell, and where its suggestion comes from.
ADVICE = {
    1: "An earlier row holds exactly the same values, so this one adds nothing.",
    "2n": "The column is mostly empty; its median stands in here.",
    "2s": "The column is mostly empty; its commonest text, or UNK, stands in here.",
    3: "An infinite amount would spoil every sum and mean; the cell is better left empty.",
    4: "The column should not go below zero; zero is the nearest valid amount.",
    5: "The amount lies far outside the column's usual range; the median is a typical one.",
    6: "The amount is written as money; as a plain number it can be added up.",
    7: "The text surrounds a number; its first digits are suggested as written.",
    8: "Some addresses carry a web scheme and some don't; without it they compare equal.",
}


@dataclass
class ScanStats:
    """The statistics the rules need, as plain values on the Spark driver."""

    n_rows: int
    missing: dict[str, int]
    median: dict[str, float | None]
    fences: dict[str, tuple[float | None, float | None]]
    mode: dict[str, str | None]
    quartiles: dict[str, list[float | None]] = field(default_factory=dict)


def iqr_fences(q1: float | None, q3: float | None, k: float) -> tuple[float | None, float | None]:
    """``(Q1 - k·IQR, Q3 + k·IQR)``; a fence that is not a number becomes ``None``."""
    if q1 is None or q3 is None:
        return None, None
    iqr = q3 - q1
    lo, hi = q1 - k * iqr, q3 + k * iqr
    return (None if math.isnan(lo) else lo), (None if math.isnan(hi) else hi)


def outside_fences(v: Column, lo: float | None, hi: float | None) -> Column:
    """``v < lo or v > hi`` for a present value; a missing fence flags nothing.

    NaN fences are dropped beforehand because Spark orders NaN above every number.
    """
    cond = F.lit(False)
    if lo is not None:
        cond = cond | (v < F.lit(lo))
    if hi is not None:
        cond = cond | (v > F.lit(hi))
    return v.isNotNull() & cond


def scan_statistics(df: DataFrame, columns: Sequence[str], numeric: Sequence[str], iqr_k: float = 1.5) -> ScanStats:
    """Row count, missing counts, quartiles, medians and modes in three passes."""
    extra = [F.count(F.lit(1)).alias("__rows")]
    extra += [F.count_if(is_missing(df, c)).alias(f"__m{j}") for j, c in enumerate(columns)]
    quart, extras = stats.exact_quantiles_with(df, numeric, [0.25, 0.5, 0.75], extra)
    missing = {c: int(extras[f"__m{j}"]) for j, c in enumerate(columns)}
    other = [c for c in columns if c not in set(numeric) and missing[c] > 0]
    mode = stats.modes(df, other)
    return ScanStats(
        n_rows=int(extras["__rows"]),
        missing=missing,
        median={c: quart[c][1] for c in numeric},
        fences={c: iqr_fences(quart[c][0], quart[c][2], iqr_k) for c in numeric},
        mode=mode,
        quartiles=quart,
    )


def _lit_str(value) -> Column:
    """A suggestion literal as Spark renders it as text (doubles in Spark's own form)."""
    if value is None:
        return F.lit(None).cast("string")
    if isinstance(value, float):
        return F.lit(value).cast("double").cast("string")
    return F.lit(str(value))


def _issue(rule: int, col: str, pos: int, cause: Column | str, value: Column, sugg: Column, text: str) -> Column:
    return F.struct(
        F.lit(col).alias("col"),
        F.lit(pos).cast("int").alias("col_pos"),
        F.lit(rule).cast("int").alias("rule_order"),
        (cause if isinstance(cause, Column) else F.lit(cause)).alias("cause"),
        value.cast("string").alias("value"),
        sugg.cast("string").alias("sugg_val"),
        F.lit(text).alias("sugg_text"),
    )


def cell_issue_structs(
    df: DataFrame,
    numeric: Sequence[str],
    strings: Sequence[str],
    positions: dict[str, int],
    st: ScanStats | None,
    miss_thr: float = 0.5,
    rules: Sequence[int] = (2, 3, 4, 5, 6, 7, 8),
    meta: list | None = None,
    written: Mapping[str, str] | None = None,
) -> list[tuple[Column, Column]]:
    """One ``(condition, issue struct)`` pair per (rule, column) for rules 2 to 8.

    Rules 3, 4, 6, 7 and 8 need no statistics (``st`` may be ``None`` for them).
    ``meta``, when given, receives ``(col, cause, rule_order)`` for each pair, in order.
    ``written`` names the column that holds a numeric column's cells as text, to report them as they stand.
    """
    rules = set(rules)
    numeric_set = set(numeric)
    out: list[tuple[Column, Column]] = []

    def add(cond: Column, rule: int, col: str, pos: int, cause: str, value: Column, sugg: Column, text: str) -> None:
        out.append((cond, _issue(rule, col, pos, cause, value, sugg, text)))
        if meta is not None:
            meta.append((col, cause, rule))

    ordered_cols = sorted(positions, key=positions.get)
    if 2 in rules:
        for c in ordered_cols:
            if not st.missing.get(c):
                continue
            high = st.missing[c] / st.n_rows > miss_thr if st.n_rows else False
            cause = HIGH_MISSING_CAUSE if high else CAUSES[2]
            if c in numeric_set:
                sugg, text = _lit_str(st.median[c]), ADVICE["2n"]
            else:
                m = st.mode.get(c)
                sugg, text = _lit_str("UNK" if m is None else m), ADVICE["2s"]
            add(is_missing(df, c), 2, c, positions[c], cause, F.lit(None), sugg, text)
    for c in [c for c in ordered_cols if c in numeric_set]:
        v = stats.present(df, c)
        raw = q((written or {}).get(c, c))
        if 3 in rules and isinstance(df.schema[c].dataType, (T.DoubleType, T.FloatType)):
            add(F.abs(v) == F.lit(float("inf")), 3, c, positions[c], CAUSES[3], raw, F.lit(None), ADVICE[3])
        if 4 in rules:
            add(v < 0, 4, c, positions[c], CAUSES[4], raw, F.lit("0"), ADVICE[4])
        if 5 in rules:
            lo, hi = st.fences[c]
            if lo is not None or hi is not None:
                add(outside_fences(v, lo, hi), 5, c, positions[c], CAUSES[5], raw, _lit_str(st.median[c]), ADVICE[5])
    for c in [c for c in ordered_cols if c in set(strings)]:
        s = q(c)
        p = positions[c]
        is_currency, run, is_url = F.col(f"__cur{p}"), F.col(f"__run{p}"), F.col(f"__url{p}")
        if 6 in rules:
            add(is_currency, 6, c, p, CAUSES[6], s, currency_number(s).cast("string"), ADVICE[6])
        if 7 in rules:
            # the digits as written: leading zeros matter in codes and dates
            add((run != "") & ~is_currency, 7, c, p, CAUSES[7], s, run, ADVICE[7])
        if 8 in rules:
            add(is_url, 8, c, p, CAUSES[8], s, strip_http_prefix(s), ADVICE[8])
    return out


def with_rule_inputs(df: DataFrame, strings: Sequence[str], positions: dict[str, int]) -> DataFrame:
    """Evaluate each text rule's regular expressions once per cell, as helper columns.

    Rules 6 to 8 share them; computing them below the explode keeps each regex to one
    evaluation per cell instead of one per use.
    """
    helpers = {}
    for c in strings:
        p = positions[c]
        helpers[f"__cur{p}"] = q(c).rlike(CURRENCY_PATTERN)
        helpers[f"__run{p}"] = F.regexp_extract(q(c), r"[0-9]+", 0)
        helpers[f"__url{p}"] = q(c).rlike(HTTP_PREFIX_PATTERN)
    return df.withColumns(helpers) if helpers else df


@dataclass
class CellRules:
    """Rules 2 to 8 made ready for one table: its rows with the rules' helper columns, a condition
    and an issue per (rule, column), and the ``(col, cause, rule_order)`` of each. ``prepare`` adds
    the helper columns to other rows of the same table."""

    rows: DataFrame
    rules: list[tuple[Column, Column]]
    names: list[tuple[str, str, int]]
    prepare: Callable[[DataFrame], DataFrame]


def cell_rules(
    df: DataFrame,
    id_col: str,
    numeric: Sequence[str] | None = None,
    strings: Sequence[str] | None = None,
    miss_thr: float = 0.5,
    iqr_k: float = 1.5,
    stats_out: list | None = None,
    written: Mapping[str, str] | None = None,
) -> CellRules:
    """Compute the statistics of ``df`` and put them into the rules; arguments as in ``scan_issues``."""
    columns = scanned_columns(df, id_col, written)
    numeric = columns_of_kind(df, "numeric", exclude=[id_col]) if numeric is None else list(numeric)
    strings = columns_of_kind(df, "string", exclude=[id_col]) if strings is None else list(strings)
    positions = {c: i for i, c in enumerate(df.columns) if c in set(columns)}
    st = scan_statistics(df, columns, numeric, iqr_k)
    if stats_out is not None:
        stats_out.append(st)
    rows = with_rule_inputs(df, strings, positions)
    names: list[tuple[str, str, int]] = []
    rules = cell_issue_structs(rows, numeric, strings, positions, st, miss_thr, meta=names, written=written)
    return CellRules(rows, rules, names, lambda some: with_rule_inputs(some, strings, positions))


def scanned_columns(df: DataFrame, id_col: str, written: Mapping[str, str] | None = None) -> list[str]:
    outside = {id_col, *(written or {}).values()}
    return [c for c in df.columns if c not in outside]


def explode_issues(df: DataFrame, id_col: str, rules: list[tuple[Column, Column]]) -> DataFrame:
    """Explode the per-row issues into the issue table (typed even when empty).

    Each (condition, issue) pair contributes a one-element array when its condition
    holds and an empty one otherwise; their concatenation holds exactly the row's
    issues, so the explode generates no placeholder rows and carries only the row id.
    Everything stays inside one code-generated stage (no higher-order functions).
    """
    if not rules:
        return df.sparkSession.createDataFrame([], ISSUE_SCHEMA)
    empty = F.array().cast(T.ArrayType(ISSUE_STRUCT))
    parts = [F.when(F.coalesce(cond, F.lit(False)), F.array(issue)).otherwise(empty) for cond, issue in rules]
    issues = df.select(row_key(df, id_col), F.explode(F.concat(*parts)).alias("i"))
    return issues.select("row_id", "i.col", "i.col_pos", "i.rule_order", "i.cause", "i.value", "i.sugg_val", "i.sugg_text")


def row_key(df: DataFrame, id_col: str) -> Column:
    """The id of a row in the issue table: a whole number, or a struct of the columns that place the row."""
    is_struct = isinstance(df.schema[id_col].dataType, T.StructType)
    return (q(id_col) if is_struct else q(id_col).cast("long")).alias("row_id")


def duplicate_issues(df: DataFrame, id_col: str, keys: Sequence[str] | None = None) -> DataFrame:
    """Rule 1: every row equal to a lower-id row in all other columns (null equals null).

    Rows are told apart by a hash first; only those whose hash repeats are compared in full.
    """
    keys = [c for c in df.columns if c != id_col] if keys is None else list(keys)
    # a row without an id is never a later one; leaving it out here gives both uses of the rows below one shuffle
    hashed = df.where(q(id_col).isNotNull()).withColumn("__hash", F.xxhash64(*[q(c) for c in keys]))
    again = hashed.groupBy("__hash").agg(F.count(F.lit(1)).alias("__n")).where("__n > 1").select("__hash")
    flagged = flag_repeats(hashed.join(again, "__hash", "left_semi"), id_col, keys)
    return flagged.where("__repeat").select(
        row_key(df, id_col),
        F.lit(ROW_COL).alias("col"),
        F.lit(-1).cast("int").alias("col_pos"),
        F.lit(1).cast("int").alias("rule_order"),
        F.lit(CAUSES[1]).alias("cause"),
        F.lit(None).cast("string").alias("value"),
        F.lit("DROP").alias("sugg_val"),
        F.lit(ADVICE[1]).alias("sugg_text"),
    )


def scan_issues(
    df: DataFrame,
    id_col: str,
    numeric: Sequence[str] | None = None,
    strings: Sequence[str] | None = None,
    miss_thr: float = 0.5,
    iqr_k: float = 1.5,
    stats_out: list | None = None,
    written: Mapping[str, str] | None = None,
) -> DataFrame:
    """All eight rules as one issue table keyed by ``(row_id, col, rule_order)``.

    ``numeric`` defaults to the numeric columns and ``strings`` to the text columns;
    ``id_col`` (a number, or a struct that places the row) is outside every rule, and so are
    the columns that hold numeric cells as ``written``. ``col_pos`` is the column's position in ``df``.
    """
    cells = cell_rules(df, id_col, numeric, strings, miss_thr, iqr_k, stats_out, written)
    return all_issues(df, id_col, cells, written)


def all_issues(df: DataFrame, id_col: str, cells: CellRules, written: Mapping[str, str] | None = None) -> DataFrame:
    """The issue table of ``df`` from rules made ready for it, repeated rows included."""
    return duplicate_issues(df, id_col, scanned_columns(df, id_col, written)).unionByName(explode_issues(cells.rows, id_col, cells.rules))


def count_repeats(df: DataFrame, columns: Sequence[str]) -> int:
    """How many rows equal an earlier one in ``columns``: their number minus that of distinct rows.

    All rows are shuffled as hashes only; whole rows are grouped where a hash comes again. Those
    hashes are stored first, so that Spark knows their size and can send them to the rows.
    """
    hashed = df.select(F.xxhash64(*[q(c) for c in columns]).alias("__hash"), *[q(c) for c in columns])
    folder = new_output_dir(df.sparkSession, "repeated-hashes")
    hashed.groupBy("__hash").agg(F.count(F.lit(1)).alias("__n")).where("__n > 1").select("__hash").write.parquet(folder)
    alike = hashed.join(df.sparkSession.read.parquet(folder), "__hash", "left_semi")
    groups = alike.groupBy(*[q(c) for c in columns]).agg(F.count(F.lit(1)).alias("__n"))
    return int(groups.agg(F.sum(F.col("__n") - 1)).first()[0] or 0)


def count_issues(
    df: DataFrame,
    id_col: str,
    numeric: Sequence[str] | None = None,
    strings: Sequence[str] | None = None,
    miss_thr: float = 0.5,
    iqr_k: float = 1.5,
    cells: CellRules | None = None,
) -> DataFrame:
    """Issues per (col, cause) without building the issue table.

    Rules 2 to 8 are one aggregate with a ``count_if`` per (rule, column) and rule 1 is
    ``count_repeats``. Nothing is exploded, so the summary costs the statistics passes
    plus three more reads of the table. ``cells``, the rules made ready for ``df``, saves
    the statistics passes.
    """
    columns = scanned_columns(df, id_col)
    cells = cells or cell_rules(df, id_col, numeric, strings, miss_thr, iqr_k)
    counts = cells.rows.agg(*[F.count_if(F.coalesce(cond, F.lit(False))).alias(f"c{i}") for i, (cond, _) in enumerate(cells.rules)]).first() if cells.rules else None
    rows = [(ROW_COL, CAUSES[1], 1, count_repeats(df, columns))]
    totals: dict[tuple[str, str], list] = {}
    for i, (col, cause, rule) in enumerate(cells.names):
        slot = totals.setdefault((col, cause), [rule, 0])
        slot[1] += int(counts[f"c{i}"])
    rows += [(col, cause, rule, n) for (col, cause), (rule, n) in totals.items()]
    schema = "col string, cause string, rule_order int, n_issues bigint"
    return df.sparkSession.createDataFrame([r for r in rows if r[3] > 0], schema)


def issue_summary(issues: DataFrame) -> DataFrame:
    """Issues counted per (col, cause), with the rule that raised them."""
    return issues.groupBy("col", "cause").agg(F.min("rule_order").alias("rule_order"), F.count(F.lit(1)).alias("n_issues"))
