"""Column expressions for cleaning text: numbers in strings, URL prefixes, splitting.

Every function here returns a Spark ``Column`` built from JVM-side string functions,
so it runs inside whole-stage code generation with no Python worker.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from sparkprep.functions.arrays import bind

# A dollar amount: "$" then digits and commas, optionally a fraction. "(?d)" makes "$"
# also match before one final "\n" only, like Python's "re" module.
CURRENCY_PATTERN = r"(?d)^\$[0-9,]+(\.[0-9]+)?$"
# A leading http:// or https:// in any letter case.
HTTP_PREFIX_PATTERN = r"(?i)^https?://"
# Every character that is not an ASCII digit, a point or a minus sign.
NON_NUMERIC_CHARS = r"[^0-9.\-]"


def currency_number(s: Column) -> Column:
    """``$1,234.50`` -> 1234.5; null when nothing numeric is left (``$,``)."""
    return F.regexp_replace(s, r"[$,]", "").try_cast("double")


def first_digit_run(s: Column, strip_zeros: bool = False) -> Column:
    """The first maximal run of ASCII digits as text, or null; optionally without leading zeros.

    Kept as text because a run can be longer than any integer type holds.
    """
    run = F.nullif(F.regexp_extract(s, r"[0-9]+", 0), F.lit(""))
    if strip_zeros:
        run = F.when(run.isNotNull(), F.coalesce(F.nullif(F.ltrim(run, F.lit("0")), F.lit("")), F.lit("0")))
    return run


def first_number(s: Column) -> Column:
    """The first ASCII digit run read as a double; sign and fraction are ignored."""
    return first_digit_run(s).try_cast("double")


def strip_http_prefix(s: Column) -> Column:
    """Remove one leading ``http://`` or ``https://``, ignoring case."""
    return F.regexp_replace(s, HTTP_PREFIX_PATTERN, "")


def strip_literal_prefix(s: Column, prefix: str) -> Column:
    """Remove ``prefix`` once if the value starts with it (exact case)."""
    return F.when(s.startswith(prefix), F.substring(s, len(prefix) + 1, 2**31 - 1)).otherwise(s)


def strip_leading_chars(s: Column, chars: str) -> Column:
    """Remove leading characters that belong to the set ``chars`` (case-sensitive)."""
    return F.ltrim(s, F.lit(chars)) if chars else s


def parse_numeric(s: Column, delete: str = NON_NUMERIC_CHARS) -> Column:
    """Delete what matches ``delete`` (all but digits, ``.`` and ``-``), then parse; failures are null."""
    return F.regexp_replace(s, delete, "").try_cast("double")


def quote_regex(literal: str) -> str:
    """A Java regular expression matching ``literal`` exactly."""
    return r"\Q" + literal.replace(r"\E", r"\E\\E\Q") + r"\E"


def split_literal(s: Column, delim: str) -> Column:
    """Split on a literal delimiter, keeping empty pieces."""
    return F.split(s, quote_regex(delim), -1)


def digit_pieces(s: Column) -> Column:
    """Text and ASCII digit runs alternating: ``a12b3`` -> ``[a, 12, b, 3, '']``."""
    texts = F.split(s, r"[0-9]+", -1)
    runs = F.regexp_extract_all(s, F.lit(r"([0-9]+)"), F.lit(1))
    # texts[i], runs[i] in turn; there is always one more text piece than runs
    both = bind(runs, lambda r: F.flatten(F.transform(texts, lambda t, i: F.array(t, F.get(r, i)))))
    return bind(both, lambda pieces: F.slice(pieces, F.lit(1), F.size(pieces) - 1))
