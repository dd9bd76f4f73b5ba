"""Type inference for text columns: one aggregate decides every column's type.

A column becomes ``bigint`` when every present value is an integer that fits (longer
digit strings stay text, as any number type would change them), ``double`` when
every present value is a decimal number (``inf``/``nan`` spellings included), ``boolean``
when every present value is a truth word, and stays ``string`` otherwise. A column
with no present value stays text. The casts are then one projection.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkprep.operators.columns import q

# Whole-value patterns of each inferred type, tried in this order.
INTEGER_PATTERN = r"^\s*[+-]?[0-9]+\s*$"
DECIMAL_PATTERN = r"^\s*[+-]?(([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|(?i:inf|infinity|nan))\s*$"
BOOLEAN_PATTERN = r"^\s*(?i:true|false)\s*$"


def infer_types(df: DataFrame, cols: Sequence[str] | None = None, wide_integers: str = "string") -> dict[str, str]:
    """``{column: type}`` for text columns, from one aggregate of pattern misses.

    ``wide_integers`` is the type of whole numbers that don't fit 64 bits: text, or double to calculate with.
    """
    cols = [f.name for f in df.schema.fields if f.dataType.simpleString() == "string"] if cols is None else list(cols)
    aggs = []
    for j, c in enumerate(cols):
        v = q(c)
        aggs += [
            F.count(v).alias(f"n{j}"),
            F.count_if(v.isNotNull() & ~v.rlike(INTEGER_PATTERN)).alias(f"i{j}"),
            F.count_if(v.isNotNull() & F.trim(v).try_cast("bigint").isNull()).alias(f"o{j}"),
            F.count_if(v.isNotNull() & ~v.rlike(DECIMAL_PATTERN)).alias(f"d{j}"),
            F.count_if(v.isNotNull() & ~v.rlike(BOOLEAN_PATTERN)).alias(f"b{j}"),
        ]
    if not aggs:
        return {}
    row = df.agg(*aggs).first()
    out = {}
    for j, c in enumerate(cols):
        if row[f"n{j}"] == 0:
            out[c] = "string"
        elif row[f"i{j}"] == 0:
            out[c] = "bigint" if row[f"o{j}"] == 0 else wide_integers
        elif row[f"d{j}"] == 0:
            out[c] = "double"
        elif row[f"b{j}"] == 0:
            out[c] = "boolean"
        else:
            out[c] = "string"
    return out


def apply_types(df: DataFrame, types: dict[str, str]) -> DataFrame:
    """Cast each column to its inferred type (values already checked by the patterns)."""
    casts = {}
    for c, t in types.items():
        if t == "string":
            continue
        v = F.trim(q(c))
        if t == "double":
            low = F.lower(v)
            v = F.when(low.isin("inf", "+inf", "infinity", "+infinity"), F.lit("Infinity")).when(
                low.isin("-inf", "-infinity"), F.lit("-Infinity")
            ).when(low.isin("nan", "+nan", "-nan"), F.lit("NaN")).otherwise(v)
        casts[c] = v.try_cast(t)
    return df.withColumns(casts) if casts else df


def typed(df: DataFrame, cols: Sequence[str] | None = None, wide_integers: str = "string") -> DataFrame:
    return apply_types(df, infer_types(df, cols, wide_integers))
