"""Jobs over the accounts ledger: quality scan, repair, cleaning chain and profiles.

The ledger is read from ``<data_dir>/ledger_rows.parquet``. ``row_no`` is the row id and
stays outside every rule; ``checking``, ``savings`` and ``visits`` are the numeric
columns and the other text columns are the string columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkprep.operators import impute, ordered, profile, quality, repair, strings
from sparkprep.operators.columns import drop_missing, is_finite, mask_where, replace_infinite, standardise_columns, standardised_names
from sparkprep.session import new_output_dir
from sparkprep.sources.tables import read_table

ID = "row_no"
NUMERIC = ["checking", "savings", "visits"]
STRINGS = ["account", "unit_price", "weight", "website", "birthday", "segment", "sku_code", "notes"]


def load_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ledger with standardised column names."""
    return standardise_columns(read_table(spark, data_dir, "ledger_rows"))


def ledger_issues(ledger: DataFrame, miss_thr: float = 0.5, iqr_k: float = 1.5) -> DataFrame:
    return quality.scan_issues(ledger, ID, numeric=NUMERIC, strings=STRINGS, miss_thr=miss_thr, iqr_k=iqr_k)


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet and return the written table, which cuts the lineage."""
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


def scan_ledger_issues(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Scan the whole ledger with the eight rules and write the issue table for review."""
    out = out or new_output_dir(spark, "ledger-issues")
    return write_table(ledger_issues(load_ledger(spark, data_dir)), out)


def issue_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ledger issues counted by column and cause: the first report a reviewer reads.

    Counted with one aggregate per rule group instead of building the issue table.
    """
    led = load_ledger(spark, data_dir)
    return quality.count_issues(led, ID, numeric=NUMERIC, strings=STRINGS)


# ---------------------------------------------------------------- profiles

def duplicate_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """First occurrences and repeats of whole rows, ignoring the row number."""
    return profile.duplicate_counts(load_ledger(spark, data_dir), exclude=[ID])


def distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact distinct present values of every ledger column."""
    return profile.distinct_counts(load_ledger(spark, data_dir))


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """HyperLogLog++ distinct counts (1% relative standard deviation) of every column."""
    return profile.distinct_counts(load_ledger(spark, data_dir), approx=True, rsd=0.01)


def describe_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, deviation, min, exact quartiles and max of the numeric columns."""
    return profile.describe(load_ledger(spark, data_dir), NUMERIC)


def approx_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketch quartiles and IQR fences, one pass, for tables too large for exact ranks."""
    return profile.approx_quartile_report(load_ledger(spark, data_dir), NUMERIC, accuracy=10000)


def missing_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.missing_counts(load_ledger(spark, data_dir))


def missing_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.missing_rates(load_ledger(spark, data_dir), threshold=0.5)


def missing_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Present and missing savings per segment (exact text; null segments left out)."""
    return profile.missing_crosstab(load_ledger(spark, data_dir), "segment", "savings")


def negative_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.negative_counts(load_ledger(spark, data_dir), NUMERIC)


def iqr_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.iqr_report(load_ledger(spark, data_dir), NUMERIC, k=1.5)


def outlier_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.outlier_rows(load_ledger(spark, data_dir), ID, NUMERIC, k=1.5)


def profile_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.profile_report(load_ledger(spark, data_dir), ID, NUMERIC, k=1.5)


def standardise_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each ledger column's position, original name and standard name (from the schema)."""
    raw = read_table(spark, data_dir, "ledger_rows")
    rows = standardised_names(raw.columns)
    return spark.createDataFrame(rows, "col_pos int, original_name string, new_name string")


# ---------------------------------------------------------------- fills

def fill_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infinities become null, then gaps in the numeric columns take the column mean."""
    led = replace_infinite(load_ledger(spark, data_dir), ["checking", "savings"])
    return impute.fill_mean(led, NUMERIC).select(ID, *NUMERIC)


def fill_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """segment -> 'Unknown', savings -> 0, visits -> the smallest observed visits."""
    led = load_ledger(spark, data_dir)
    out = impute.fill_values(led, {"segment": "Unknown", "savings": 0.0, "visits": F.min("visits")})
    return out.select(ID, "segment", "savings", "visits")


def _account_key():
    return F.lower(F.trim(F.col("account")))


def fill_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each account's earliest finite checking balance fills its missing checking values."""
    led = load_ledger(spark, data_dir)
    order = [F.col("exported_at").isNull(), F.col("exported_at"), F.col(ID)]
    return impute.fill_baseline(led, "checking", _account_key(), order).select(ID, "checking")


def fill_worst(spark: SparkSession, data_dir: str) -> DataFrame:
    return impute.fill_worst(load_ledger(spark, data_dir), "checking", "min").select(ID, "checking")


def fill_median_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    led = load_ledger(spark, data_dir)
    out = impute.fill_median_mode(led, NUMERIC, STRINGS)
    return out.select(ID, "account", "checking", "savings", "unit_price", "weight", "website", "birthday", "segment", "sku_code", "notes", "visits")


def impute_iterative(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regression imputation of checking, savings and visits in up to ten rounds."""
    led = load_ledger(spark, data_dir).select(ID, *NUMERIC)
    return impute.impute_iterative(led, NUMERIC, max_iter=10).select(ID, *NUMERIC)


def complete_numeric_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """All amounts as numbers without gaps: prices and weights are parsed, then every gap is imputed."""
    amounts = ["checking", "savings", "unit_price", "weight", "visits"]
    led = load_ledger(spark, data_dir).select(ID, *amounts)
    led = strings.parse_numeric(strings.parse_numeric(led, "unit_price"), "weight", delete="[^0-9.]")
    gaps = sum((~is_finite(F.col(c))).cast("int") for c in amounts)
    return impute.impute_iterative(led.withColumn("n_imputed", gaps), amounts, max_iter=10, decimals=2)


# ---------------------------------------------------------------- order-dependent

def drop_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the first row of each group of identical rows and renumber the survivors."""
    kept = ordered.drop_duplicates(load_ledger(spark, data_dir), ID)
    return ordered.with_row_id(kept.select(ID), [F.col(ID)], out="new_id", materialize=True).select(ID, "new_id")


def _hour_bucket(desc: bool = False):
    hours = F.floor(F.unix_micros(F.to_timestamp(F.col("exported_at"))) / F.lit(3_600_000_000)).cast("long")
    if desc:
        return F.coalesce(-hours, F.lit(2**62))
    return hours


def forward_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Last observed checking carried forward per account (trimmed, lower-cased) in export order."""
    led = load_ledger(spark, data_dir)
    order = [F.col("exported_at"), F.col(ID)]
    out = ordered.forward_fill(led, ["checking"], order, [_account_key()], bucket=_hour_bucket())
    return out.select(ID, "checking")


def backward_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Next observed checking carried backward per account in export order."""
    led = load_ledger(spark, data_dir)
    ts = F.unix_micros(F.to_timestamp(F.col("exported_at")))
    reverse = [F.col("exported_at").isNull(), -ts, -F.col(ID)]
    out = ordered.backward_fill(led, ["checking"], reverse, [_account_key()], bucket=_hour_bucket(desc=True))
    return out.select(ID, "checking")


def with_row_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gapless ids from 0 in export order (exported_at nulls last, then row_no)."""
    led = load_ledger(spark, data_dir).select(ID, "exported_at")
    order = [F.col("exported_at").isNull(), F.col("exported_at"), F.col(ID)]
    return ordered.with_row_id(led, order, out="row_id").select(ID, "row_id")


# ---------------------------------------------------------------- columns and text

def replace_infinite_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return replace_infinite(load_ledger(spark, data_dir), ["checking", "savings"]).select(ID, "checking", "savings")


def drop_missing_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return drop_missing(load_ledger(spark, data_dir)).select(ID)


def drop_missing_subset_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return drop_missing(load_ledger(spark, data_dir), ["account", "checking"]).select(ID)


def mask_where_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """checking kept where finite and at least 0, missing elsewhere."""
    c = F.col("checking")
    return mask_where(load_ledger(spark, data_dir), "checking", is_finite(c) & (c >= 0)).select(ID, "checking")


def parse_numeric_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return strings.parse_numeric(load_ledger(spark, data_dir), "unit_price").select(ID, "unit_price")


def parse_currency_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fails, naming the column, when any price is not a number after removing $ and commas."""
    return strings.parse_currency(load_ledger(spark, data_dir), "unit_price").select(ID, "unit_price")


def extract_number_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return strings.extract_number(load_ledger(spark, data_dir), "weight").select(ID, "weight", "weight_num")


def split_on_digits_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return strings.split_on_digits(load_ledger(spark, data_dir), "weight").select(ID, "pieces", "number")


def strip_chars_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return strings.strip_chars(load_ledger(spark, data_dir), "website", "https://").select(ID, "website")


def strip_url_prefix_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return strings.strip_prefix(load_ledger(spark, data_dir), "website").select(ID, "website")


def split_sku(spark: SparkSession, data_dir: str) -> DataFrame:
    return strings.split_column_long(load_ledger(spark, data_dir), ID, "sku_code", "-")


def split_birthday(spark: SparkSession, data_dir: str) -> DataFrame:
    """By '-' when present, else fixed positions 2 and 4; values are not validated."""
    led = load_ledger(spark, data_dir)
    by_delim = strings.split_named(led.select(ID, "birthday"), "birthday", "-", ["m1", "d1", "y1"])
    both = strings.split_fixed(by_delim, "birthday", [2, 4], ["m2", "d2", "y2"])
    dash = F.col("birthday").contains("-")
    return both.select(
        ID,
        F.when(dash, F.col("m1")).otherwise(F.col("m2")).alias("month"),
        F.when(dash, F.col("d1")).otherwise(F.col("d2")).alias("day"),
        F.when(dash, F.col("y1")).otherwise(F.col("y2")).alias("year"),
    )


def melt_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    led = load_ledger(spark, data_dir)
    return strings.melt(led, [ID, "account"], ["checking", "savings"], "account_type", "amount")


# ---------------------------------------------------------------- review and repair

LEDGER_COLUMNS = ["account", "checking", "savings", "unit_price", "weight", "website", "birthday", "segment", "sku_code", "notes", "visits", "active", "exported_at"]


def issue_review_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every issue beside its whole ledger row, numbered in review order from 0."""
    led = load_ledger(spark, data_dir)
    cells = quality.cell_rules(led, ID, NUMERIC, STRINGS)
    # column and cause follow from position and rule: they are added after the sort, which moves and stores every issue
    kinds = [(quality.ROW_COL, -1, 1, quality.CAUSES[1]), *((col, led.columns.index(col), rule, cause) for col, cause, rule in cells.names)]
    issues = quality.all_issues(led, ID, cells).select("row_id", "col_pos", "rule_order", "sugg_val")
    numbered = ordered.with_row_id(issues, [F.col("rule_order"), F.col("col_pos"), F.col("row_id")], out="review_pos", materialize=True)
    named = numbered.join(F.broadcast(spark.createDataFrame(kinds, "col string, col_pos int, rule_order int, cause string")), ["col_pos", "rule_order"])
    return repair.review_table(named, led, ID).select("review_pos", "row_id", "col", "rule_order", "cause", "sugg_val", *LEDGER_COLUMNS)


def current_repair_policy(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """Upsert the reviewer decisions into a standing policy table and return its current
    view: the latest decision per (column, cause), with how many decisions it merges."""
    table = table or new_output_dir(spark, "repair-policy")
    return repair.upsert_policy(read_table(spark, data_dir, "repair_policy"), table)


def _accepted(spark: SparkSession, data_dir: str, led: DataFrame) -> DataFrame:
    decisions = repair.current_policy(read_table(spark, data_dir, "repair_policy"))
    return repair.accepted_issues(ledger_issues(led), decisions)


def apply_accepted_fixes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop accepted duplicates and overwrite accepted cells; infinities not overwritten stay."""
    led = load_ledger(spark, data_dir)
    decisions = repair.current_policy(read_table(spark, data_dir, "repair_policy"))
    fixed = repair.repair_rows(led, ID, quality.cell_rules(led, ID, NUMERIC, STRINGS), decisions)
    return fixed.withColumnRenamed(ID, "row_id").select("row_id", *LEDGER_COLUMNS)


def repair_ledger(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Standardise, scan, apply the standing policy, null remaining infinities, write.

    Writes three tables under ``out``: ``issues`` (the accepted issues it applied, with
    the policy row behind each), ``policy_used`` and ``repaired``.
    """
    led = load_ledger(spark, data_dir)
    return _repair(spark, data_dir, led, quality.cell_rules(led, ID, NUMERIC, STRINGS), out)


def _repair(spark: SparkSession, data_dir: str, led: DataFrame, cells: quality.CellRules, out: str | None) -> DataFrame:
    out = out or new_output_dir(spark, "repair-ledger")
    policy = read_table(spark, data_dir, "repair_policy")
    decisions = repair.current_policy(policy)
    accepted = write_table(repair.accepted_issues(quality.all_issues(led, ID, cells), decisions), f"{out}/issues")
    used = accepted.select(F.col("applied_policy_id").alias("policy_id")).distinct()
    write_table(policy.join(used, "policy_id", "left_semi"), f"{out}/policy_used")
    # stored by themselves, the ids of repeats are so few bytes that mostly no row has to move for them
    repeats = write_table(accepted.where(F.col("col") == quality.ROW_COL).select("row_id"), f"{out}/repeats")
    fixed = replace_infinite(repair.repair_rows(led, ID, cells, decisions, repeats), ["checking", "savings", "visits"])
    return write_table(fixed.withColumnRenamed(ID, "row_id").select("row_id", *LEDGER_COLUMNS), f"{out}/repaired")


def repair_effect(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Issues per column and rule before and after the repair, to show what the policy solves, leaves and causes.

    The repaired rows are scanned anew, with statistics of their own; those of the ledger serve the repair and the count before it.
    """
    led = load_ledger(spark, data_dir)
    cells = quality.cell_rules(led, ID, NUMERIC, STRINGS)
    repaired = _repair(spark, data_dir, led, cells, out)
    counts = [
        quality.count_issues(table, key, numeric=NUMERIC, strings=STRINGS, cells=known).groupBy("col", "rule_order").agg(F.sum("n_issues").alias(n))
        for table, key, known, n in ((led, ID, cells, "n_before"), (repaired, "row_id", None, "n_after"))]
    return counts[0].join(counts[1], ["col", "rule_order"], "full").fillna(0, ["n_before", "n_after"])


def rows_by_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ledger rows behind every issue that a standing decision accepts (left semi join)."""
    led = load_ledger(spark, data_dir)
    ids = _accepted(spark, data_dir, led).select(F.col("row_id").alias(ID)).distinct()
    return led.join(ids, ID, "left_semi")
