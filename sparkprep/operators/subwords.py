"""Words cut into pieces of a small vocabulary that is learned from a corpus.

The vocabulary holds all characters, the commonest words whole, and the longer pieces that save most
cuts. From left to right, the longest piece that fits is taken, so a rare word needs no unknown token.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkprep.operators.tokens import MASK, tokenize
from sparkprep.session import ship_package

UNKNOWN = "[UNK]"
#: Marks a piece that continues a word.
CONTINUES = "##"
LONGEST = 16


class Cutter:
    """Cuts words by a vocabulary of pieces; the longest possible lengths are tried first."""

    def __init__(self, pieces: Iterable[str]):
        self.pieces = frozenset(pieces)
        self.longest = max((len(p) for p in self.pieces), default=0)
        self.known: dict[str, list[str]] = {MASK: [MASK]}

    def cut(self, word: str) -> list[str]:
        found, at = [], 0
        while at < len(word):
            mark = CONTINUES if at else ""
            end = next((end for end in range(min(len(word), at + self.longest), at, -1) if mark + word[at:end] in self.pieces), None)
            if end is None:
                return [UNKNOWN]
            found.append(mark + word[at:end])
            at = end
        return found

    def __call__(self, words: Iterable[str]) -> list[str]:
        out = []
        for word in words:
            if word not in self.known:
                if len(self.known) > 100_000:  # forget rare words now and then
                    self.known = {MASK: [MASK]}
                self.known[word] = self.cut(word)
            out += self.known[word]
        return out


def pieces_of(words: Column, pieces: Iterable[str]) -> Column:
    """The pieces of an array of words, in order."""
    cutter = Cutter(pieces)

    @F.pandas_udf("array<string>")
    def cut(column: pd.Series) -> pd.Series:
        return column.map(cutter)

    return cut(words)


def learn_pieces(sentences: DataFrame, text: str, most: int = 1000, whole: int = 100) -> list[str]:
    """The vocabulary: all characters, and at most ``most`` longer pieces.

    Among these stands every word that has fewer than ``whole`` others at least as common. Pieces
    that save many cuts in many different words are tried on the whole corpus; those kept saved most.
    """
    ship_package(sentences.sparkSession)
    words = sentences.select(F.explode(tokenize(F.col(text))).alias("word")).where(F.col("word") != MASK).groupBy("word").agg(F.count(F.lit(1)).alias("n")).checkpoint()
    characters = [r[0] for r in words.select(F.explode(F.split("word", "")).alias("c")).distinct().collect() if r[0]]
    top = words.orderBy(F.desc("n")).limit(whole + 1).collect()
    common = [r["word"] for r in top if len(top) <= whole or r["n"] > top[-1]["n"]]
    singles = [*characters, *(CONTINUES + c for c in characters), *common]

    rest = words.where(~F.col("word").isin(common) & (F.length("word") > 1))
    parts = rest.selectExpr(f"""inline(flatten(transform(sequence(1, length(word) - 1), s -> transform(
        sequence(2, least({LONGEST}, length(word) - s + 1)), l -> struct(concat(if(s > 1, '{CONTINUES}', ''), substring(word, s, l)) AS piece, l - 1 AS saved)))))""")
    room = most - sum(len(w) > 1 for w in common)
    tried = [r["piece"] for r in best_pieces(parts, 4 * room)]
    used = rest.select(F.explode(pieces_of(F.array("word"), [*singles, *tried])).alias("piece"))
    saving = used.where(~F.col("piece").isin(singles)).select("piece", (F.length(F.regexp_replace("piece", f"^{CONTINUES}", "")) - 1).alias("saved"))
    return list(Counter([*singles, *(r["piece"] for r in best_pieces(saving, room))]))


def best_pieces(pieces: DataFrame, n: int) -> list:
    return pieces.groupBy("piece").agg(F.sum("saved").alias("saved")).orderBy(F.desc("saved"), "piece").limit(max(0, n)).collect()
