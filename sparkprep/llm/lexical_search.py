"""Exact ranked search of all documents for a set of items, as dense matrix products.

An item is a row of weights over the items' own vocabulary; a document is a column of impacts
over the same vocabulary. One product of the two in double precision scores a tile of documents
for all items. All numbers are whole and the vocabulary is cut where a sum could reach 2^53, so
every score is exact. Items are taken in blocks of bounded size, each against all documents.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from itertools import repeat
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from sparkprep.session import ship_package

BLOCK_CELLS = 1 << 22
TILE_CELLS = 1 << 21
MERGERS = 64
#: No impact reaches this, as 1000000000 * tf / (1000 * tf + ...) stays below it.
MOST_IMPACT = 1_000_000
EXACT = 1 << 53

#: Bytes of a term stay (letters in lower case), all other ASCII characters become spaces.
TERM_BYTES = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()


class Items(NamedTuple):
    """A block of items: their ids, and the number of each term (by its place in ``vocabulary``) in each."""

    ids: list
    terms: list[Counter]
    vocabulary: dict[bytes, int]


def split_terms(text: str | None) -> list[bytes]:
    """Runs of ASCII letters and digits and all non-ASCII characters, A to Z in lower case."""
    return (text or "").encode().translate(TERM_BYTES).split()


def item_blocks(items: DataFrame, id_col: str, text_col: str) -> Iterator[Items]:
    """The items in blocks, each closed once its items times its terms reach ``BLOCK_CELLS``."""
    block = Items([], [], {})
    for row in items.select(id_col, text_col).toLocalIterator():
        counts = Counter(split_terms(row[1]))
        block.ids.append(row[0])
        block.terms.append(Counter({block.vocabulary.setdefault(t, len(block.vocabulary)): n for t, n in counts.items()}))
        if len(block.ids) * max(1, len(block.vocabulary)) >= BLOCK_CELLS:
            yield block
            block = Items([], [], {})
    if block.ids:
        yield block


def count_tiles(texts: pd.Series, vocabulary: dict[bytes, int]) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """Per tile of texts: its rows, their numbers of terms, and the count of each vocabulary term in each text."""
    width = len(vocabulary) + 1
    rows = max(1, TILE_CELLS // width)
    for start in range(0, len(texts), rows):
        tile, sizes, places = texts.iloc[start:start + rows], [], []
        for text in tile:
            terms = split_terms(text)
            sizes.append(len(terms))
            places.extend(map(vocabulary.get, terms, repeat(width - 1)))
        cells = np.repeat(np.arange(len(tile)) * width, sizes) + np.array(places, np.int64)
        yield slice(start, start + len(tile)), np.array(sizes, np.int64), np.bincount(cells, minlength=len(tile) * width).reshape(len(tile), width)[:, :-1]


def weight_matrix(items: Items, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[slice]]:
    """Item weights by column, the vocabulary place of each column, and tiles of columns whose products sum exactly.

    A column whose weight alone could break a sum (a term said many times) is shared between several.
    """
    matrix = np.zeros((len(items.ids), len(weights)), np.int64)
    for row, counts in enumerate(items.terms):
        for place, n in counts.items():
            matrix[row, place] = n * weights[place]
    most = (EXACT - 1) // MOST_IMPACT
    shares = np.maximum(1, -(-matrix.max(axis=0, initial=0) // most))
    columns = np.repeat(np.arange(len(weights)), shares)
    share = np.arange(len(columns)) - np.repeat(np.cumsum(shares) - shares, shares)
    matrix = np.clip(matrix[:, columns] - share * most, 0, most)
    tiles, start, total = [], 0, 0
    for i, top in enumerate(matrix.max(axis=0, initial=0).tolist()):
        if total + top > most:
            tiles.append(slice(start, i))
            start, total = i, 0
        total += top
    return matrix.astype(np.float64), columns, [*tiles, slice(start, len(columns))]


def impacts(counts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """What each term adds per unit of weight; ``lengths`` are the documents' length norms."""
    found = np.zeros(counts.shape)
    rows, columns = np.nonzero(counts)
    tf = counts[rows, columns]
    found[rows, columns] = 1_000_000_000 * tf // (1000 * tf + 12 * lengths[rows])
    return found


def tile_scores(matrix: np.ndarray, columns: np.ndarray, tiles: list[slice], found: np.ndarray) -> np.ndarray:
    """Exact scores (items by documents); columns that no document of the tile uses are left out."""
    scores = np.zeros((len(matrix), len(found)), np.int64)
    used = found.any(axis=0)[columns]
    for tile in tiles:
        keep = np.flatnonzero(used[tile]) + tile.start
        scores += (matrix[:, keep] @ found[:, columns[keep]].T).astype(np.int64)
    return scores


def best_of(scores: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` highest scores above 0 with their ids; of equal scores, smaller ids first."""
    keep = np.flatnonzero(scores > 0)
    if len(keep) > k:
        keep = keep[scores[keep] >= np.partition(scores[keep], -k)[-k]]  # all that tie with the k-th stay
    keep = keep[np.lexsort((ids[keep], -scores[keep]))[:k]]
    return scores[keep], ids[keep]


def rank_documents(items: DataFrame, docs: DataFrame, k: int = 20, item_id: str = "item_id", doc_id: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The ``k`` documents that score highest for each item: item_id, rank (from 1), doc_id, score.

    A term's weight falls with the number of documents that hold it; its impact in a document grows
    with its count and falls with the document's length. Scores are whole numbers above 0; equal ones
    go by ascending document id. Null or empty texts hold no term: such items have no rows and such
    documents are never found. Documents without an id count in the statistics but aren't ranked.
    A repeated row counts and ranks each time; a repeated item gives its rows each time.
    """
    spark = docs.sparkSession
    ship_package(spark)
    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    kind = items.schema[item_id].dataType
    ranked = spark.createDataFrame([], f"item_id {kind.simpleString()}, rank int, doc_id long, score long")
    for block in item_blocks(items, item_id, text_col):
        found = rank_block(rows, block, k)
        names = spark.createDataFrame([(n, i) for n, i in enumerate(block.ids)], f"item int, item_id {kind.simpleString()}")
        ranked = ranked.union(found.join(names, "item").select("item_id", "rank", "doc_id", "score"))
    return ranked


def rank_block(rows: DataFrame, block: Items, k: int) -> DataFrame:
    """One pass over the documents for their statistics and one for the scores: item (its place), rank, doc_id, score."""
    spark = rows.sparkSession
    shared = spark.sparkContext.broadcast(block.vocabulary)

    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Sums per task: how many documents hold each term; at -1 the documents, at -2 all terms."""
        held, totals = np.zeros(len(shared.value), np.int64), np.zeros(2, np.int64)
        for batch in batches:
            for _, sizes, counts in count_tiles(batch["text"], shared.value):
                held += np.count_nonzero(counts, axis=0)
                totals += [np.count_nonzero(sizes), sizes.sum()]
        places = np.flatnonzero(held)
        yield pd.DataFrame({"place": np.append([-1, -2], places), "n": np.append(totals, held[places])})

    sums = {r["place"]: r["n"] for r in rows.select("text").mapInPandas(measure, "place long, n long").groupBy("place").agg(F.sum("n").alias("n")).collect()}
    n_docs, n_terms = sums.get(-1, 0), sums.get(-2, 0)
    weights = [math.floor(1000 * math.log((2 * n_docs + 2) / (2 * sums.get(p, 0) + 1))) for p in range(len(block.vocabulary))]
    model = spark.sparkContext.broadcast(weight_matrix(block, np.array(weights, np.int64)))

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """The best of all documents of a task, for each item."""
        matrix, columns, tiles = model.value
        best = [(np.empty(0, np.int64), np.empty(0, np.int64))] * len(matrix)
        for batch in batches:
            ids = batch["doc_id"].to_numpy(np.int64)
            for part, sizes, counts in count_tiles(batch["text"], shared.value):
                norms = 75 + 25 * sizes * n_docs // max(1, n_terms)
                scores = tile_scores(matrix, columns, tiles, impacts(counts, norms))
                floors = np.array([s[-1] if len(s) == k else 1 for s, _ in best])
                for item in np.flatnonzero((scores >= floors[:, None]).any(axis=1)):
                    best[item] = best_of(np.append(best[item][0], scores[item]), np.append(best[item][1], ids[part]), k)
        yield pd.DataFrame({
            "item": np.repeat(np.arange(len(best)), [len(s) for s, _ in best]),
            "doc_id": np.concatenate([i for _, i in best]),
            "score": np.concatenate([s for s, _ in best])})

    found = rows.where("doc_id IS NOT NULL").mapInPandas(score, "item int, doc_id long, score long")
    found = found.withColumn("merger", F.spark_partition_id() % MERGERS)  # no task sorts what all tasks found for an item
    for keys in (["item", "merger"], ["item"]):
        order = Window.partitionBy(*keys).orderBy(F.desc("score"), "doc_id")
        found = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return found.select("item", "rank", "doc_id", "score")
