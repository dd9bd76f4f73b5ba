"""Word-level tokenising and encoding, entirely as JVM-side array expressions.

A token is, left to right: the literal ``[MASK]``; else a maximal run of Unicode
letters or digits, lower-cased; else one non-whitespace character. That rule is one
regular expression, so tokenising needs no Python worker.

Vocabulary lookups join the tokens with the vocabulary table, whatever its size: Spark ships
a small table to the tokens and shuffles both sides of a large one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sparkprep.functions.arrays import pad_right

MASK = "[MASK]"
# One token: the mask literal, a run of letters/digits, or any other non-space character.
TOKEN_PATTERN = r"(?U)\[MASK\]|[\p{L}\p{N}]+|\S"

PAD_ID, UNK_ID, CLS_ID, SEP_ID, MASK_ID = 0, 1, 2, 3, 4


def tokenize(text: Column) -> Column:
    raw = F.regexp_extract_all(text, F.lit(TOKEN_PATTERN), F.lit(0))
    return F.when(text.isNotNull(), F.transform(raw, lambda t: F.when(t == MASK, t).otherwise(F.lower(t))))


def look_up(df: DataFrame, key: str, arrays: dict[str, Column], table: DataFrame, default: int | str | None = None) -> DataFrame:
    """Adds ``{name: array}`` with every entry replaced by its value in ``table`` (columns entry, value), or by ``default``.

    Order is kept; a null array becomes an empty one. ``key`` is unique.
    """
    lists = F.array(*[F.struct(F.lit(j).alias("list"), array.alias("entries")) for j, array in enumerate(arrays.values())])
    entries = df.select(key, F.inline(lists)).select(key, "list", F.posexplode("entries").alias("place", "entry"))
    found = entries.join(table.select("entry", "value"), "entry", "left").withColumn("value", F.coalesce("value", F.lit(default)))
    ordered = [F.array_sort(F.collect_list(F.when(F.col("list") == j, F.struct("place", "value")))) for j in range(len(arrays))]
    regrouped = found.groupBy(key).agg(*[values.alias(f"__list{j}") for j, values in enumerate(ordered)])
    empty = F.array().cast(T.ArrayType(table.schema["value"].dataType))
    made = {name: F.coalesce(F.col(f"__list{j}.value"), empty) for j, name in enumerate(arrays)}
    return df.join(regrouped, key, "left").withColumns(made).drop(*[f"__list{j}" for j in range(len(arrays))])


def attach_ids(df: DataFrame, key: str, texts: dict[str, str], vocab: DataFrame) -> DataFrame:
    """Adds an array of token ids for each ``{text column: output column}``; unknown tokens get the unknown id."""
    table = vocab.select(F.col("token").alias("entry"), F.col("token_id").cast("int").alias("value"))
    return look_up(df, key, {out: tokenize(F.col(text)) for text, out in texts.items()}, table, UNK_ID)


def attach_tokens(df: DataFrame, key: str, ids: str, out: str, vocab: DataFrame) -> DataFrame:
    """Adds the tokens of an array of ids; an id that the vocabulary lacks gives null."""
    table = vocab.select(F.col("token_id").cast("int").alias("entry"), F.col("token").alias("value"))
    return look_up(df, key, {out: F.col(ids)}, table)


def special_wrap(ids: Column) -> Column:
    """``[CLS] ids [SEP]`` with token types all 0 and mask all 1."""
    input_ids = F.concat(F.array(F.lit(CLS_ID)), ids, F.array(F.lit(SEP_ID)))
    return F.struct(
        input_ids.alias("input_ids"),
        F.array_repeat(F.lit(0), F.size(ids) + 2).alias("token_type_ids"),
        F.array_repeat(F.lit(1), F.size(ids) + 2).alias("attention_mask"),
    )


def pair_wrap(a: Column, b: Column) -> Column:
    """``[CLS] a [SEP] b [SEP]``; type 0 through the first separator, 1 after it."""
    input_ids = F.concat(F.array(F.lit(CLS_ID)), a, F.array(F.lit(SEP_ID)), b, F.array(F.lit(SEP_ID)))
    types = F.concat(F.array_repeat(F.lit(0), F.size(a) + 2), F.array_repeat(F.lit(1), F.size(b) + 1))
    return F.struct(
        input_ids.alias("input_ids"),
        types.alias("token_type_ids"),
        F.array_repeat(F.lit(1), F.size(a) + F.size(b) + 3).alias("attention_mask"),
    )


def truncate_pair(a: Column, b: Column, max_length: int) -> tuple[Column, Column, Column]:
    """Right-truncate a pair to ``max_length`` including three special tokens.

    Removing one token at a time from the longer side (the second on ties) ends with
    the shorter side whole when it fits in half the budget, else both near half (the
    first side one longer when the budget is odd). Closed form, no loop.
    """
    budget = max_length - 3
    la, lb = F.size(a), F.size(b)
    over = (la + lb) > F.lit(budget)
    half_hi = (budget + 1) // 2
    half_lo = budget // 2
    keep_a = F.least(la, F.greatest(F.lit(budget) - lb, F.lit(half_hi)))
    keep_b = F.least(lb, F.greatest(F.lit(budget) - la, F.lit(half_lo)))
    new_a = F.when(over, F.slice(a, 1, keep_a)).otherwise(a)
    new_b = F.when(over, F.slice(b, 1, keep_b)).otherwise(b)
    return new_a, new_b, over


def pad_encoded(df: DataFrame, length: Column, pad_id: int = PAD_ID, types: bool = True) -> DataFrame:
    """Right-pad ids (with ``pad_id``), types and mask (with 0) to ``length``."""
    out = df.withColumn("input_ids", pad_right(F.col("input_ids"), length, pad_id)).withColumn(
        "attention_mask", pad_right(F.col("attention_mask"), length, 0)
    )
    if types:
        out = out.withColumn("token_type_ids", pad_right(F.col("token_type_ids"), length, 0))
    return out
