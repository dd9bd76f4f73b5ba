"""Delimited text output: comma-separated UTF-8 files with a header and no index."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sparkprep.operators.columns import q

# Standard CSV: quote with '"', double embedded quotes, keep whitespace, null as empty.
CSV_OPTIONS = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "emptyValue": '""',
    "lineSep": "\n",
}


def as_text(df: DataFrame) -> DataFrame:
    """Every column rendered as the text written to a file: doubles in Spark's shortest
    form, booleans as true/false, timestamps in ISO form with microseconds."""
    out = {}
    for f in df.schema.fields:
        c = q(f.name)
        if isinstance(f.dataType, (T.TimestampType, T.TimestampNTZType)):
            out[f.name] = F.date_format(c, "yyyy-MM-dd'T'HH:mm:ss.SSSSSS")
        elif not isinstance(f.dataType, T.StringType):
            out[f.name] = c.cast("string")
    return df.withColumns(out) if out else df


def write_csv(df: DataFrame, path: str, exclude: Sequence[str] = ()) -> None:
    """Write ``df`` (minus ``exclude``, e.g. the row id) as a folder of CSV part files."""
    keep = [c for c in df.columns if c not in set(exclude)]
    as_text(df.select(*[q(c) for c in keep])).write.options(**CSV_OPTIONS).mode("errorifexists").csv(path)


# Read-side marker of a quoted empty field, so that it comes back as "" and not null.
_EMPTY_MARK = "\u0000empty\u0000"


def read_csv_text(spark: SparkSession, path: str) -> DataFrame:
    """Read a folder written by ``write_csv`` back with every column as text.

    An unquoted empty field is null and a quoted one (``""``) the empty string.
    """
    df = (
        spark.read.options(**{k: v for k, v in CSV_OPTIONS.items() if k != "emptyValue"})
        .option("multiLine", "true")
        .option("inferSchema", "false")
        .option("emptyValue", _EMPTY_MARK)
        .csv(path)
    )
    return df.withColumns({c: F.when(q(c) == _EMPTY_MARK, F.lit("")).otherwise(q(c)) for c in df.columns})
