"""Texts shortened to their most central sentences.

Sentences pass their scores on to the words they hold, and words theirs to all sentences that hold
them. After a few rounds those that share most with the rest of their text stand first. This costs
time in proportion to the words of a text, as no two sentences are compared.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkprep.operators.columns import q
from sparkprep.operators.language import distinct_words
from sparkprep.operators.tokens import tokenize
from sparkprep.session import ship_package

ROUNDS = 2


def centrality(sentences: list[np.ndarray], rounds: int = ROUNDS) -> np.ndarray:
    """A score per sentence, each given by its distinct words."""
    sizes = np.array([len(words) for words in sentences])
    holder = np.repeat(np.arange(len(sentences)), sizes)
    word = np.unique(np.concatenate(sentences), return_inverse=True)[1]
    score = np.ones(len(sentences))
    for _ in range(rounds):
        passed = np.bincount(holder, np.bincount(word, score[holder])[word]) - sizes * score  # nothing comes back to itself
        score = passed / max(1.0, passed.max())
    return score


def choose_sentences(sentences: list[np.ndarray], sizes: np.ndarray, room: int) -> list[int]:
    """Places of the most central sentences that fit in ``room`` tokens together; if none fits, of the most central one."""
    order = np.argsort(-centrality(sentences).round(9), kind="stable")
    taken, left = [], room
    for place in order:
        if sizes[place] <= left:
            taken.append(int(place))
            left -= sizes[place]
    return sorted(taken) or [int(order[0])]


def summarize(df: DataFrame, key: str, text: str, most_tokens: int = 100) -> DataFrame:
    """(key, summary, n_sentences) of every text that has a sentence.

    A sentence ends with a full stop, a question mark or the text, and holds a word; equal ones count once.
    The summary keeps the order of the text and has at most ``most_tokens`` tokens. If no whole sentence
    fits, it is the beginning of one, and ``n_sentences`` is 0.
    """
    ship_package(df.sparkSession)

    @F.pandas_udf("array<int>")
    def choose(words: pd.Series, sizes: pd.Series) -> pd.Series:
        return pd.Series([choose_sentences(list(w), s, most_tokens) for w, s in zip(words, sizes)], dtype=object)

    trimmed = F.transform(F.regexp_extract_all(text, F.lit("[^.?]*[.?]|[^.?]+"), F.lit(0)), lambda s: F.regexp_replace(s, r"(?U)^\s+|\s+\z", ""))
    parts = df.select(q(key), F.array_distinct(F.filter(trimmed, lambda s: s.rlike(r"[\p{L}\p{N}]"))).alias("parts")).where(F.size("parts") > 0)
    # words travel to the Python workers as numbers, which take a fraction of the memory of texts
    counted = parts.withColumn("words", F.transform("parts", lambda s: F.transform(distinct_words(s), lambda w: F.xxhash64(w)))).withColumn("sizes", F.transform("parts", lambda s: F.size(tokenize(s))))
    chosen = counted.withColumn("chosen", choose("words", "sizes"))
    whole = F.get("sizes", F.get("chosen", F.lit(0))) <= most_tokens
    beginning = F.regexp_extract(F.get("parts", F.get("chosen", F.lit(0))), r"(?U)^(?:\s*(?:\[MASK\]|[\p{L}\p{N}]++|\S)){1,%d}" % most_tokens, 0)
    joined = F.array_join(F.transform("chosen", lambda i: F.get("parts", i)), " ")
    return chosen.select(q(key), F.when(whole, joined).otherwise(beginning).alias("summary"), F.when(whole, F.size("chosen")).otherwise(0).alias("n_sentences"))
