"""The cleaning chain: fixed steps in a fixed order, each step's choice an argument.

Order matters and is kept: repeated rows go before parsing, infinities go before
means, and the reports are measured after filling. The chain builds one lazy plan;
Spark runs it when the result is written. The reports are DataFrames computed on demand.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkprep.operators import impute, ordered, profile, strings
from sparkprep.operators.columns import columns_of_kind, drop_missing, rename_columns, replace_infinite, standard_name, standardise_columns

# The ways the chain can handle missing values.
MISSING_STRATEGIES = ("none", "drop_rows", "drop_subset", "mean", "iterative", "forward", "backward")


@dataclass
class CleanResult:
    """The cleaned table, the numeric columns its reports cover, and the steps taken.

    The reports are computed on demand, from the table passed in (typically the cleaned
    table once written), so building the chain runs no job.
    """

    table: DataFrame
    numeric: list[str]
    iqr_k: float = 1.5
    steps: list[str] = field(default_factory=list)

    def negative_report(self, table: DataFrame | None = None) -> DataFrame:
        return profile.negative_counts(self.table if table is None else table, self.numeric)

    def outlier_report(self, table: DataFrame | None = None) -> DataFrame:
        return profile.iqr_report(self.table if table is None else table, self.numeric, self.iqr_k)


def clean(
    df: DataFrame,
    id_col: str,
    dedupe: bool = True,
    standardise: bool = True,
    rename: Mapping[str, str] | None = None,
    parse_numeric: Sequence[str] = (),
    extract_number: Sequence[str] = (),
    missing: str = "mean",
    missing_subset: Sequence[str] = (),
    numeric: Sequence[str] | None = None,
    order: Sequence[Column] = (),
    strip_prefix: Sequence[str] = (),
    melt: tuple[Sequence[str], Sequence[str]] | None = None,
    split: Mapping[str, str] | None = None,
    iqr_k: float = 1.5,
) -> CleanResult:
    """Run the cleaning chain over ``df`` and return the table with its reports.

    ``missing`` picks one of ``MISSING_STRATEGIES``; ``order`` is the row order for the
    forward and backward fills (defaults to ``id_col``). ``melt`` is ``(ids, values)``.
    ``split`` maps a column to its literal delimiter. Column arguments after the first
    step use the standardised (and renamed) names; ``id_col`` is given as in ``df``.
    """
    if missing not in MISSING_STRATEGIES:
        raise ValueError(f"unknown missing-value strategy {missing!r}")
    steps = []
    out = df
    if dedupe:
        out = ordered.drop_duplicates(out, id_col)
        steps.append("dedupe")
    if standardise:
        out = standardise_columns(out)
        id_col = standard_name(id_col)
        steps.append("standardise")
    if rename:
        out = rename_columns(out, rename)
        id_col = rename.get(id_col, id_col)
        steps.append("rename")
    for c in parse_numeric:
        out = strings.parse_numeric(out, c)
    for c in extract_number:
        out = strings.extract_number(out, c)
    steps += [f"parse:{c}" for c in parse_numeric] + [f"extract:{c}" for c in extract_number]
    out = replace_infinite(out)
    steps.append("infinities")
    num = columns_of_kind(out, "numeric", exclude=[id_col]) if numeric is None else list(numeric)
    keys = list(order) or [F.col(id_col)]
    if missing == "drop_rows":
        out = drop_missing(out)
    elif missing == "drop_subset":
        out = drop_missing(out, list(missing_subset))
    elif missing == "mean":
        out = impute.fill_mean(out, num)
    elif missing == "iterative":
        out = impute.impute_iterative(out, num)
    elif missing == "forward":
        out = ordered.fill_in_order(out, num, keys)
    elif missing == "backward":
        out = ordered.fill_in_order(out, num, keys, backward=True)
    steps.append(f"missing:{missing}")
    for c in strip_prefix:
        out = strings.strip_prefix(out, c)
    steps += [f"strip:{c}" for c in strip_prefix]
    if melt is not None:
        out = strings.melt(out, list(melt[0]), list(melt[1]))
        steps.append("melt")
    for c, delim in (split or {}).items():
        out = strings.split_column(out, c, delim)
        steps.append(f"split:{c}")
    return CleanResult(out, num, iqr_k, steps)
