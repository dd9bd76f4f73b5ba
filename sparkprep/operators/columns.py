"""Column-level operators: names, projections, type selection, masks and missing values.

All of these are single projections or filters, so they stay inside whole-stage
code generation and also work on streaming DataFrames.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

_WHITESPACE_RUN = re.compile(r"\s+")


def q(name: str) -> Column:
    """A column reference that tolerates spaces and punctuation in the name."""
    return F.col("`" + name.replace("`", "``") + "`")


def standard_name(name: str) -> str:
    """Strip, lower-case (Unicode) and turn each whitespace run into ``_``."""
    return _WHITESPACE_RUN.sub("_", str(name).strip().lower())


def standardised_names(columns: Sequence[str]) -> list[tuple[int, str, str]]:
    """``(position, original, new)`` for each column; raises if two new names collide."""
    out = [(i, c, standard_name(c)) for i, c in enumerate(columns)]
    seen: dict[str, str] = {}
    for _, orig, new in out:
        if new in seen:
            raise ValueError(f"column names {seen[new]!r} and {orig!r} both standardise to {new!r}")
        seen[new] = orig
    return out


def standardise_columns(df: DataFrame) -> DataFrame:
    """Rename every column to its standard name (schema-only; no data is touched)."""
    return df.toDF(*[new for _, _, new in standardised_names(df.columns)])


def rename_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Rename all at once, so swaps work; names not in the table are ignored."""
    return df.toDF(*[mapping.get(c, c) for c in df.columns])


def select_columns(df: DataFrame, keep: Sequence[str] | None = None, drop: Sequence[str] | None = None) -> DataFrame:
    """Keep (and reorder) or remove columns."""
    if keep is not None:
        df = df.select(*[q(c) for c in keep])
    if drop:
        df = df.drop(*drop)
    return df


def columns_of_kind(df: DataFrame, kind: str, exclude: Iterable[str] = ()) -> list[str]:
    """Names of ``numeric``, ``floating`` or ``string`` columns; booleans are not numeric."""
    exclude = set(exclude)
    out = []
    for f in df.schema.fields:
        if f.name in exclude:
            continue
        dt = f.dataType
        if kind == "numeric" and isinstance(dt, T.NumericType):
            out.append(f.name)
        elif kind == "floating" and isinstance(dt, (T.DoubleType, T.FloatType)):
            out.append(f.name)
        elif kind == "string" and isinstance(dt, T.StringType):
            out.append(f.name)
    return out


def select_by_type(df: DataFrame, kind: str, exclude: Iterable[str] = ()) -> DataFrame:
    return df.select(*[q(c) for c in columns_of_kind(df, kind, exclude)])


def is_missing(df: DataFrame, name: str) -> Column:
    """Null, or NaN in a floating column."""
    c = q(name)
    if isinstance(df.schema[name].dataType, (T.DoubleType, T.FloatType)):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def is_finite(c: Column) -> Column:
    return c.isNotNull() & ~F.isnan(c) & (F.abs(c) != F.lit(float("inf")))


def mask_where(df: DataFrame, col: str, keep: Column) -> DataFrame:
    """Keep the value where ``keep`` holds and make it missing elsewhere (null counts as not holding)."""
    return df.withColumn(col, F.when(F.coalesce(keep, F.lit(False)), q(col)))


def replace_infinite(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Make +inf and -inf missing in floating columns; NaN and other values are unchanged."""
    cols = columns_of_kind(df, "floating") if cols is None else list(cols)
    return df.withColumns({c: F.when(F.abs(q(c)) == F.lit(float("inf")), F.lit(None)).otherwise(q(c)) for c in cols})


def drop_missing(df: DataFrame, subset: Sequence[str] | None = None) -> DataFrame:
    """Drop rows missing a value (null, or NaN in floating columns) in any listed column."""
    cols = list(df.columns if subset is None else subset)
    keep = F.lit(True)
    for c in cols:
        keep = keep & ~is_missing(df, c)
    return df.where(keep)


def head(df: DataFrame, n: int = 5, order_by: Sequence[str] = ()) -> DataFrame:
    """The first ``n`` rows in ``order_by`` order (a top-n sort, not a full sort)."""
    return (df.orderBy(*[q(c) for c in order_by]) if order_by else df).limit(n)
