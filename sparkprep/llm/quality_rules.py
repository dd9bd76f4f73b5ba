"""Quality rules whose outcomes are kept as bits, so that policies can change without a new scan.

Every rule is evaluated once per document. The ledger holds the measurements and one bit per
failed rule; a policy is the set of rules that count. What a policy or a change to it would
reject is answered from the bits alone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Rules in the order of their bits, each with the condition under which a document fails it.
RULES = {
    "few_words": "n_words < 50",
    "repeated_words": "100 * n_repeat_words > 50 * n_words",
    "symbols": "10 * n_symbols > n_words",
    "repeated_lines": "10 * dup_line_chars > 3 * word_chars",
    "short_words": "word_chars < 2 * n_words",
    "long_words": "word_chars > 20 * n_words",
    "exclamations": "10 * n_exclamations > 3 * n_words",
}

# The rules that each version of the policy applies.
POLICIES = {
    "base": ["few_words", "repeated_words"],
    "v1": list(RULES),
}

MEASUREMENTS = ["n_words", "word_chars", "n_symbols", "n_exclamations", "n_lines", "n_dup_lines", "dup_line_chars", "n_repeat_words"]


def policy_mask(version: str) -> int:
    """The bits of the rules that a policy version applies."""
    return sum(1 << list(RULES).index(rule) for rule in POLICIES[version])


def placed_windows(words: str) -> Column:
    """The three-word windows of an array of words, sorted so that equal ones are side by side.

    Each is one long: a hash of its words above as many low bits as the position needs.
    """
    def key(word: Column, at: Column) -> Column:
        window = F.xxhash64(word, F.get(words, at + 1), F.get(words, at + 2))
        return F.call_function("shiftleft", window, position_bits(words)).bitwiseOR(at.cast("long"))

    return F.sort_array(F.transform(F.slice(words, F.lit(1), F.greatest(F.size(words) - 2, F.lit(0))), key))


def position_bits(array: str) -> Column:
    return F.length(F.bin(F.size(array)))


def repeated_words(words: str, placed: str) -> Column:
    """Words inside windows that occur at least twice, each word counted once."""
    bits = position_bits(words)

    def window(key: Column) -> Column:
        return F.call_function("shiftrightunsigned", key, bits)

    repeated = F.filter(placed, lambda key, i: (window(key) == window(F.get(placed, i + 1))) | ((i > 0) & (window(key) == window(F.get(placed, F.greatest(i - 1, F.lit(0)))))))
    starts = F.sort_array(F.transform(repeated, lambda key: key - F.call_function("shiftleft", window(key), bits)))
    empty = F.struct(F.lit(-3).cast("long").alias("last"), F.lit(0).cast("long").alias("words"))
    return F.aggregate(starts, empty, lambda seen, at: F.struct(at.alias("last"), (seen["words"] + F.least(F.lit(3).cast("long"), at - seen["last"])).alias("words")), lambda seen: seen["words"])


def rule_ledger(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Add the measurements and ``failed_rules``, a bit per failed rule, to every document.

    Words are runs of characters other than ASCII white space; lines count if they hold a word.
    Repeated lines are judged by their share of the words' characters, not of the lines: one
    short line said twice is much of a text of three lines, but little of what it says.
    A null text measures like an empty one. Columns of these names are replaced, other columns
    stay, and so do repeated rows.
    """
    keep = [c for c in docs.columns if c not in (*MEASUREMENTS, "failed_rules")]
    text = F.coalesce(F.col(text_col), F.lit(""))
    words = F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), "")
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    # Always 0, but not known to be: a filter on the results is then applied to them, not pushed
    # below, where it would compute every measurement again for each mention.
    never = F.shiftrightunsigned(F.monotonically_increasing_id(), 63)
    once = F.array_distinct("__lines")
    n_dup_lines = F.size("__lines") - F.size(once)
    once_chars = F.length(F.regexp_replace(F.array_join(once, ""), r"[\x20\x09-\x0D]+", ""))
    word_chars = F.length(F.array_join("__words", ""))
    split = docs.select(*keep, words.alias("__words"), lines.alias("__lines"))
    measured = split.withColumn("__placed", placed_windows("__words")).select(
        *keep,
        (F.size("__words") + never).cast("long").alias("n_words"),
        word_chars.cast("long").alias("word_chars"),
        F.regexp_count(text, F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
        F.regexp_count(text, F.lit("!")).cast("long").alias("n_exclamations"),
        F.size("__lines").cast("long").alias("n_lines"),
        n_dup_lines.cast("long").alias("n_dup_lines"),
        F.when(n_dup_lines > 0, word_chars - once_chars).otherwise(0).cast("long").alias("dup_line_chars"),
        repeated_words("__words", "__placed").alias("n_repeat_words"),
    )
    bits = sum((F.when(F.expr(fails), 1 << bit).otherwise(0) for bit, fails in enumerate(RULES.values())), F.lit(0))
    return measured.withColumn("failed_rules", bits.cast("long"))


def apply_policy(ledger: DataFrame, version: str, kept_col: str = "kept") -> DataFrame:
    """Mark the documents that fail none of the rules of a policy version."""
    return ledger.withColumn(kept_col, F.col("failed_rules").bitwiseAND(F.lit(policy_mask(version))) == 0)


def policy_ablation(ledger: DataFrame, version: str) -> DataFrame:
    """For each rule of a policy: documents that fail it, and those that only it rejects.

    Documents are first counted per combination of bits, so there is no second look at them.
    """
    combinations = ledger.groupBy("failed_rules").agg(F.count("*").alias("n"))
    rules = F.array(*(F.struct(F.lit(rule).alias("rule"), F.lit(1 << list(RULES).index(rule)).cast("long").alias("bit")) for rule in POLICIES[version]))
    each = combinations.select("n", F.col("failed_rules").bitwiseAND(F.lit(policy_mask(version))).alias("failed"), F.explode(rules).alias("r"))
    return each.groupBy("r.rule").agg(
        F.sum(F.when(F.col("failed").bitwiseAND(F.col("r.bit")) != 0, F.col("n")).otherwise(0)).alias("rejected"),
        F.sum(F.when(F.col("failed") == F.col("r.bit"), F.col("n")).otherwise(0)).alias("rejected_by_it_alone"),
    )
