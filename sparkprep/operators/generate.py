"""Text continued word by word along a graph of which word follows which.

Every word has as many slots as it has different followers. A slot holds two of them and a share
that parts them, set so that a random slot and a random number give each follower its weight in the
corpus. So one step of all unfinished texts is one join on word and slot, with one match each,
however common a word is.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkprep.operators.columns import q
from sparkprep.operators.language import ANYWHERE, SENTENCE_START
from sparkprep.operators.tokens import tokenize
from sparkprep.session import new_output_dir, ship_package

SENTENCE_ENDS = (".", "?")
STEPS_PER_JOB = 16
SLOTS = "word string, slots int, slot int, share double, low string, high string"


def split_slots(weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(share, other) per slot: slot i gives i with probability ``share`` and else ``other``, all slots being equally likely."""
    left = weights / weights.sum() * len(weights)
    share, other = np.ones(len(weights)), np.arange(len(weights))
    small, large = list(np.flatnonzero(left < 1)), list(np.flatnonzero(left >= 1))
    while small and large:
        a, b = small.pop(), large[-1]
        share[a], other[a] = left[a], b
        left[b] -= 1 - left[a]
        if left[b] < 1:
            small.append(large.pop())
    return share, other


def word_slots(rows: pd.DataFrame) -> pd.DataFrame:
    """Slots of whole words, from rows sorted by word."""
    words, tokens, weights = (rows[c].to_numpy() for c in ("before", "token", "n"))
    cuts = [*np.flatnonzero(np.append(True, words[1:] != words[:-1])), len(words)] if len(words) else [0]
    split = [split_slots(weights[a:b].astype(float)) for a, b in zip(cuts, cuts[1:])]
    sizes = np.diff(cuts)
    starts = np.repeat(np.array(cuts[:-1], int), sizes)
    share, other = (np.concatenate([part[i] for part in split]) if split else np.empty(0, int) for i in (0, 1))
    return pd.DataFrame({"word": words, "slots": np.repeat(sizes, sizes), "slot": np.arange(len(words)) - starts, "share": share, "low": tokens, "high": tokens[starts + other]})


def follower_slots(followers: DataFrame) -> DataFrame:
    """The graph as slots, from ``(before, token, n)``. Ends of sentences have none: after them a new sentence begins."""
    ship_package(followers.sparkSession)

    def split(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: list[pd.DataFrame] = []  # rows of the last word so far, which may go on in the next batch
        for batch in batches:
            word = batch["before"].iloc[-1]
            last = batch["before"] == word
            if not last.all() or held and held[0]["before"].iloc[0] != word:
                yield word_slots(pd.concat([*held, batch[~last]], ignore_index=True))
                held = []
            held.append(batch[last])
        if held:
            yield word_slots(pd.concat(held, ignore_index=True))

    pairs = followers.where((F.col("before") != ANYWHERE) & ~F.col("before").isin(*SENTENCE_ENDS))
    return pairs.repartition("before").sortWithinPartitions("before", "token").mapInPandas(split, SLOTS)


def follower_graph(spark: SparkSession, slots: DataFrame) -> DataFrame:
    """Slots that also tell where each of their words leads (``at``) and how many slots wait there, so a step needs one look-up.

    From a word without slots, which ends a sentence or was never followed, the way leads to the sentence starts.
    """
    sizes = slots.where("slot = 0").select("word", "slots")
    start = sizes.where(F.col("word") == SENTENCE_START).select(F.col("slots").alias("first"))
    graph = slots.drop("slots").withColumnRenamed("word", "at")
    for side in ("low", "high"):
        graph = graph.join(sizes.select(F.col("word").alias(side), F.col("slots").alias(f"{side}_slots")), side, "left")
        graph = graph.withColumn(f"{side}_at", F.when(F.col(f"{side}_slots").isNotNull(), F.col(side)).otherwise(SENTENCE_START))
    first = start.first()
    return graph.fillna(first["first"] if first else 0, ["low_slots", "high_slots"])


def continue_texts(df: DataFrame, key: str, text: str, room: Column, followers: DataFrame, sequences: int = 3, seed: int = 0) -> DataFrame:
    """``sequences`` continuations of each text: (key, sequence_no, tokens).

    A continuation ends with its sentence, or once text and continuation have ``room`` tokens together;
    a text that has no room left gets an empty one, as do all if the corpus is empty. Texts without a
    token are left out. ``followers`` is a table of ``language.follower_counts``. ``key`` is unique; the
    same seed gives the same rows.
    """
    spark, folder = df.sparkSession, new_output_dir(df.sparkSession, "continued-texts")
    follower_slots(followers).write.parquet(f"{folder}/slots")
    slots = spark.read.schema(SLOTS).parquet(f"{folder}/slots")
    follower_graph(spark, slots).write.parquet(f"{folder}/graph")
    graph = spark.read.parquet(f"{folder}/graph")

    words = df.select(q(key).alias("key"), tokenize(F.col(text)).alias("words"), room.alias("room")).where(F.size("words") > 0)
    begun = words.select("key", F.element_at("words", -1).alias("word"), (F.col("room") - F.size("words")).alias("left"))
    sizes = slots.where("slot = 0").select("word", "slots")
    placed = begun.join(sizes, "word", "left").withColumn("at", F.when(F.col("slots").isNotNull(), F.col("word")).otherwise(SENTENCE_START))
    start = sizes.where(F.col("word") == SENTENCE_START).first()
    walks = placed.selectExpr("key", f"explode(sequence(1, {sequences})) AS sequence_no", "at", f"coalesce(slots, {start['slots'] if start else 0}) AS slots", f"{'left' if start else 0} AS left", "cast(array() AS array<string>) AS tokens")
    parts = []
    while True:
        walks.write.parquet(f"{folder}/walks-{len(parts)}")
        walks = spark.read.parquet(f"{folder}/walks-{len(parts)}")
        parts.append(f"{folder}/walks-{len(parts)}")
        walks = walks.where("left > 0")
        if not walks.take(1):
            break
        for _ in range(STEPS_PER_JOB):
            walks = one_step(walks, graph, seed)
    return spark.read.parquet(*parts).where("left <= 0").select(F.col("key").alias(key), "sequence_no", "tokens")


def one_step(walks: DataFrame, graph: DataFrame, seed: int) -> DataFrame:
    """Every text with tokens ``left`` gets its next word; none are left after the end of a sentence."""
    draw = f"xxhash64({seed}, %d, key, sequence_no, size(tokens))"  # the same on every run and partitioning
    ends = ", ".join(f"'{end}'" for end in SENTENCE_ENDS)
    slotted = walks.selectExpr("*", f"if(left > 0, cast(pmod({draw % 1}, slots) AS int), null) AS slot")
    met = slotted.join(graph, ["at", "slot"], "left").selectExpr("*", f"pmod({draw % 2}, {1 << 30}) / {1 << 30}D < share AS is_low")
    return met.selectExpr(
        "key", "sequence_no",
        "if(slot IS NULL, at, if(is_low, low_at, high_at)) AS at",
        "if(slot IS NULL, slots, if(is_low, low_slots, high_slots)) AS slots",
        f"if(slot IS NULL, left, if(if(is_low, low, high) IN ({ends}), 0, left - 1)) AS left",
        "if(slot IS NULL, tokens, concat(tokens, array(if(is_low, low, high)))) AS tokens")
