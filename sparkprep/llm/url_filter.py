"""Allow or block web addresses by host and path rules and by a list of addresses.

A blocked Bloom filter of the listed addresses is sent to every task and tells most addresses
apart at once; it grows with the list up to a fixed bound. Only possible hits are joined with the list itself.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Most blocks of a filter; each is a row of two longs, so at most 16 MB of them are sent to a task.
FILTER_BLOCKS = 1 << 20
BLOCK_KEYS = 4
# Query parameters that track visits and don't change the page.
TRACKING = r"(^|&)(utm_[^=&]*|ref|fbclid|gclid)(=[^&]*)?"


def url_parts(url: str) -> tuple[Column, Column, Column]:
    """Host (A-Z lowered), path and query; all empty for a null address or one without ``://``."""
    start = F.locate("://", url)
    rest = F.when(start > 0, F.substring(F.col(url), start + 3, F.length(url))).otherwise("")
    host = F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), string.ascii_uppercase, string.ascii_lowercase)
    path = F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)
    query = F.regexp_extract(rest, r"^[^?#]*\?([^#]*)", 1)
    return host, path, query


def canonical_url(url: str) -> Column:
    """One form for addresses of the same page: no scheme, ``www.``, last slash, fragment or tracking; null without a host."""
    host, path, query = url_parts(url)
    kept = F.regexp_replace(F.regexp_replace(query, TRACKING, ""), "^&", "")
    return F.when(host != "", F.concat(F.regexp_replace(host, r"^www\.", ""), F.regexp_replace(path, "/+$", ""), F.when(kept != "", F.concat(F.lit("?"), kept)).otherwise("")))


def filter_size(n_keys: int) -> int:
    """Blocks for so many keys: about ``BLOCK_KEYS`` in each, as long as the bound allows."""
    return min(FILTER_BLOCKS, -(-n_keys // BLOCK_KEYS) or 1)


def filter_block(key: str, size: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(size))


def filter_bits(key: str) -> Column:
    """The four bits that a key sets in its block of 64."""
    spread = F.xxhash64(F.lit("bits"), key)
    bits = [F.call_function("shiftleft", F.lit(1).cast("long"), F.shiftrightunsigned(spread, 6 * k).bitwiseAND(F.lit(63)).cast("int")) for k in range(4)]
    return bits[0].bitwiseOR(bits[1]).bitwiseOR(bits[2]).bitwiseOR(bits[3])


def mark_listed(df: DataFrame, listed: DataFrame, key: str, flag: str = "listed") -> DataFrame:
    """Add whether ``key`` is in the first column of ``listed``; a null key is not.

    About one in 250 other keys passes the filter and reaches the join; more do once the list
    has over ``FILTER_BLOCKS * BLOCK_KEYS`` entries. The result is the same.
    """
    entries = listed.select(F.col(listed.columns[0]).alias("__entry")).where("__entry IS NOT NULL").distinct()
    size = filter_size(entries.count())
    blocks = entries.groupBy(filter_block("__entry", size).alias("__block")).agg(F.bit_or(filter_bits("__entry")).alias("__set"))
    tested = df.withColumn("__block", filter_block(key, size)).join(F.broadcast(blocks), "__block", "left")
    possible = F.coalesce(F.col("__set").bitwiseAND(filter_bits(key)) == filter_bits(key), F.lit(False)) & F.col(key).isNotNull()
    hits = tested.where(possible).join(entries, F.col(key) == F.col("__entry"), "left").withColumn(flag, F.col("__entry").isNotNull())
    rest = tested.where(~possible).withColumn(flag, F.lit(False))
    return hits.select(*df.columns, flag).unionByName(rest.select(*df.columns, flag))


def matching_rule(rules: list[tuple[str, str]], host: str, path: str) -> Column:
    """Struct of the longest rule that fits, as (verdict, rule); null if none does.

    A rule is a host and a path, like ``example.org/shop/``. It fits that host and all hosts
    below it if the address's path starts with the rule's.
    """
    found = F.lit(None).cast("struct<verdict: string, rule: string>")
    for verdict, rule in sorted(rules, key=lambda r: (len(r[1]), r[1])):
        name, slash, start = rule.partition("/")
        fits = ((F.col(host) == name) | F.endswith(F.col(host), F.lit(f".{name}"))) & F.startswith(F.col(path), F.lit(slash + start))
        found = F.when(fits, F.struct(F.lit(verdict).alias("verdict"), F.lit(rule).alias("rule"))).otherwise(found)
    return found


def judge_urls(pages: DataFrame, listed: DataFrame, rules: list[tuple[str, str]], url_col: str = "url") -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to every page.

    The longest fitting rule decides. Without one, an address whose canonical form is that of
    a listed address is blocked and all others are allowed. Columns of these names are replaced.
    """
    made = ("host", "path", "rule", "verdict")
    keep = [c for c in pages.columns if c not in made]
    host, path, _ = url_parts(url_col)
    split = pages.select(*keep, host.alias("host"), path.alias("path"), canonical_url(url_col).alias("__canonical"))
    entries = listed.select(canonical_url(listed.columns[0]).alias("url"))
    marked = mark_listed(split, entries, "__canonical", "__listed").withColumn("__rule", matching_rule(rules, "host", "path"))
    verdict = F.coalesce("__rule.verdict", F.when(F.col("__listed"), "block").otherwise("allow"))
    return marked.select(*keep, "host", "path", F.col("__rule.rule").alias("rule"), verdict.alias("verdict"))
