"""Answers and suggestions from counted words: masked words and question answering.

Neither needs a trained network: masked words come from word pairs counted over a corpus,
answers from the words that a question shares with each sentence of its context.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sparkprep.operators.tokens import MASK, tokenize

# What stands for "at the start of a sentence" and "anywhere" among tokens, which are never blank.
SENTENCE_START, ANYWHERE = "", " "


def follower_counts(sentences: DataFrame, text: str) -> DataFrame:
    """``(before, token, n)``: how often a token follows another, begins a sentence or occurs at all."""
    words = sentences.select(tokenize(F.col(text)).alias("w")).where(F.size("w") > 0)
    before = F.concat(F.array(F.lit(SENTENCE_START)), F.slice("w", 1, F.size("w") - 1))
    pairs = words.select(F.inline(F.arrays_zip(before.alias("before"), F.col("w").alias("token"))))
    counted = pairs.groupBy("before", "token").agg(F.count(F.lit(1)).alias("n"))
    return counted.unionByName(counted.groupBy("token").agg(F.sum("n").alias("n")).withColumn("before", F.lit(ANYWHERE)))


def fill_masks(df: DataFrame, key: str, text: str, top_k: Column, followers: DataFrame) -> DataFrame:
    """The ``top_k`` likeliest tokens for the first mask of each text, as ``(key, rank, token, score, filled)``.

    Candidates follow the token before the mask somewhere in the corpus; if none does, every
    token of the corpus is one. ``score`` is the candidate's share of those occurrences; ties go
    to the smaller token. Texts without a mask are left out.
    """
    head = F.substring_index(text, MASK, 1)
    masked = df.where(F.contains(F.col(text), F.lit(MASK))).select(key, F.col(text).alias("__text"), head.alias("__head"), top_k.alias("__k"))
    masked = masked.withColumn("before", F.coalesce(F.try_element_at(tokenize(F.col("__head")), F.lit(-1)), F.lit(SENTENCE_START)))
    totals = followers.groupBy("before").agg(F.sum("n").alias("__total"))
    known = masked.join(totals.select("before", F.lit(True).alias("__known")), "before", "left")
    known = known.withColumn("before", F.when(F.col("__known"), F.col("before")).otherwise(ANYWHERE))

    # a constant bound lets each task drop all but the best candidates before the shuffle
    most = masked.agg(F.max("__k")).first()[0] or 0
    order = Window.partitionBy("before").orderBy(F.col("n").desc(), "token")
    best = followers.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most).join(totals, "before")
    filled = F.concat("__head", "token", F.substr("__text", F.length("__head") + len(MASK) + 1))
    return known.join(best, "before").where(F.col("rank") <= F.col("__k")).select(key, "rank", "token", (F.col("n") / F.col("__total")).alias("score"), filled.alias("filled"))


def distinct_words(text: Column) -> Column:
    """The different runs of letters or digits, lower-cased."""
    return F.array_distinct(F.transform(F.regexp_extract_all(text, F.lit(r"[\p{L}\p{N}]+"), F.lit(0)), F.lower))


def best_sentences(df: DataFrame, key: str, question: str, context: str) -> DataFrame:
    """The sentence of each context that holds most of its question's words, as ``(key, answer, start, end, score)``.

    Sentences end with a full stop, a question mark or the context. ``start`` and ``end`` are
    character positions of the answer; the first sentence wins ties. Where question or context
    has no words, the other columns are null. ``key`` is unique.
    """
    asked = df.select(key, distinct_words(F.col(question)).alias("__asked"), F.regexp_extract_all(context, F.lit("[^.?]*[.?]|[^.?]+"), F.lit(0)).alias("__parts"))
    parts = asked.where(F.size("__asked") > 0).select(key, "__asked", F.posexplode("__parts").alias("__pos", "__part"))
    earlier = Window.partitionBy(key).orderBy("__pos").rowsBetween(Window.unboundedPreceding, -1)
    placed = parts.withColumn("__offset", F.coalesce(F.sum(F.length("__part")).over(earlier), F.lit(0)))
    words = distinct_words(F.col("__part"))
    unindented = F.regexp_replace("__part", r"(?U)^\s+", "")
    start = (F.col("__offset") + F.length("__part") - F.length(unindented)).cast("int")
    answer = F.regexp_replace(unindented, r"(?U)\s+\z", "")
    scored = placed.where(F.size(words) > 0).select(
        key, "__pos", answer.alias("answer"), start.alias("start"), (start + F.length(answer)).alias("end"), (F.size(F.array_intersect("__asked", words)) / F.size("__asked")).alias("score")
    )
    best = scored.groupBy(key).agg(F.max_by(F.struct("answer", "start", "end", "score"), F.struct("score", -F.col("__pos"))).alias("b"))
    return df.select(key).join(best, key, "left").select(key, "b.answer", "b.start", "b.end", "b.score")
