"""Exact top-k search by inner product over vectors keyed by pivot and distance.

Each vector is stored under its nearest pivot, sorted by its distance to it. A query expands
the sorted rings of a pivot from the most promising one. By the triangle inequality no vector
of a ring is nearer to the query than the difference of their distances to the pivot, which
bounds its inner product; the query stops when no ring left can reach its k-th best score.

The bounds work twice: a query is sent only to the rings that may hold one of its k best, and
a ring is copied only as often as the number of these queries asks for.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from sparkprep.llm.components import stored
from sparkprep.session import ship_package

PIVOTS = 32
RINGS = 32
SAMPLE = 2048
RING = 256
SHARD_ROWS = 16384
QUERY_ROWS = 2048


def fit_pivots(sample: np.ndarray, pivots: int = PIVOTS, rounds: int = 8) -> np.ndarray:
    """Centres of a bounded sample by Lloyd's rounds from evenly spaced rows."""
    centres = sample[np.linspace(0, len(sample) - 1, min(pivots, len(sample))).astype(int)]
    for _ in range(rounds):
        nearest = distances(sample, centres).argmin(axis=1)
        centres = np.array([sample[nearest == i].mean(axis=0) if (nearest == i).any() else c for i, c in enumerate(centres)])
    return centres


def distances(rows: np.ndarray, centres: np.ndarray) -> np.ndarray:
    squares = (rows**2).sum(axis=1)[:, None] + (centres**2).sum(axis=1)[None, :] - 2 * rows @ centres.T
    return np.sqrt(np.maximum(squares, 0))


def best(scores: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    order = np.lexsort((ids, -scores))[:k]
    return scores[order], ids[order]


def search_shard(queries: np.ndarray, query_ids: np.ndarray, floor: np.ndarray, rows: np.ndarray, ids: np.ndarray, pivot: np.ndarray, k: int) -> list[tuple]:
    """(query id, id, score) of each query's k best rows of one pivot that may reach ``floor``."""
    away = distances(rows, pivot[None, :])[:, 0]
    order = np.argsort(away, kind="stable")
    rows, ids, away = rows[order], ids[order], away[order]
    starts = np.arange(0, len(rows), RING)
    near, far = away[starts], away[np.minimum(starts + RING, len(rows)) - 1]
    longest = np.maximum.reduceat((rows**2).sum(axis=1), starts)
    own = distances(queries, pivot[None, :])
    gap = np.maximum(0, np.maximum(near[None, :] - own, own - far[None, :]) - 1e-6 * (1 + own))
    bound = ((queries**2).sum(axis=1)[:, None] + longest[None, :] - gap**2) / 2 + 1e-6 * (1 + longest[None, :])
    sequence = np.argsort(-bound, axis=1)
    found = [(np.empty(0), np.empty(0, np.int64))] * len(queries)
    floor = floor.copy()
    for turn in range(len(starts)):
        ring = sequence[:, turn]
        going = bound[np.arange(len(queries)), ring] >= floor
        if not going.any():
            break
        for r in np.unique(ring[going]):
            block = slice(starts[r], starts[r] + RING)
            asking = np.flatnonzero(going & (ring == r))
            scores = queries[asking] @ rows[block].T
            for q, line in zip(asking, scores):
                hit = (line >= floor[q]) & (ids[block] != query_ids[q])
                if hit.any():
                    found[q] = best(np.concatenate([found[q][0], line[hit]]), np.concatenate([found[q][1], ids[block][hit]]), k)
                    if len(found[q][0]) == k:
                        floor[q] = max(floor[q], found[q][0][-1])
    return [(query_ids[q], i, s) for q, (scores, kept) in enumerate(found) for s, i in zip(scores.tolist(), kept.tolist())]


def sound_vectors(df: DataFrame) -> DataFrame:
    """``vec_id``, ``vector`` and its ``width``, without rows that are null or hold null or non-finite values."""
    sound = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))) & F.col("vec_id").isNotNull()
    return df.where(sound).select(F.col("vec_id").cast("long").alias("vec_id"), "vector", F.size("vector").alias("width"))


def pivot_tables(sample: list) -> dict[int, tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Per vector length: pivots, and the distinct sampled vectors with their ids."""
    tables = {}
    for width in {r["width"] for r in sample}:
        known = {r["vec_id"]: r["vector"] for r in sample if r["width"] == width}
        rows = np.array(list(known.values()), dtype=float).reshape(len(known), width)
        tables[width] = fit_pivots(rows), rows, np.array(list(known))
    return tables


def pivots_of(tables: dict, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The origin is the pivot of lengths that the sample missed."""
    return tables.get(width) or (np.zeros((1, width)), np.empty((0, width)), np.empty(0, np.int64))


def rings_to_search(asked: DataFrame, rings: DataFrame) -> DataFrame:
    """The rings that may hold one of a query's best: those whose bound reaches its ``floor``.

    ``asked`` has a query's distances ``away`` to all pivots of its length; ``rings`` has the
    nearest and farthest distance and the longest vector of each ring.
    """
    own = F.get("away", F.col("pivot"))
    gap = F.greatest(F.lit(0.0), F.greatest(F.col("near") - own, own - F.col("far")) - 1e-6 * (1 + own))
    bound = (F.col("norm") + F.col("longest") - gap * gap) / 2 + 1e-6 * (1 + F.col("longest"))
    return asked.join(rings, "width").where(bound >= F.col("floor")).select("vec_id", "floor", "width", "pivot", "ring")


def exact_top_k(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """Each query's ``k`` rows of highest inner product: query_id, rank (from 1), vec_id, score.

    Both tables have ``vec_id`` and ``vector`` (array<double> of whole numbers). Rows that are
    null or hold null or non-finite values take no part; a query is compared with vectors of its
    own length. Equal scores go to the smaller id; a query never finds rows of its own id, and a
    repeated one is asked once, with its smallest vector. Pivots are fitted to at most
    ``SAMPLE`` vectors; every vector is indexed.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    rows = sound_vectors(vectors)
    sample = rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE).collect()
    shared = spark.sparkContext.broadcast(pivot_tables(sample))

    @F.pandas_udf("pivot int, away double, norm double")
    def place(column: pd.Series) -> pd.DataFrame:
        """Nearest pivot, the distance to it and the squared length."""
        out = np.zeros((len(column), 3))
        for width, at in column.groupby(column.map(len)).indices.items():
            batch = np.stack(column.iloc[at].to_list())
            away = distances(batch, pivots_of(shared.value, width)[0])
            out[at] = np.column_stack([away.argmin(axis=1), away.min(axis=1), (batch**2).sum(axis=1)])
        return pd.DataFrame({"pivot": out[:, 0].astype(np.int32), "away": out[:, 1], "norm": out[:, 2]})

    @F.pandas_udf("away array<double>, norm double, floor double")
    def outlook(column: pd.Series, ids: pd.Series) -> pd.DataFrame:
        """Distances to all pivots, the squared length, and a score that the k-th best reaches at least: that of the sampled rows."""
        out = []
        for vector, own_id in zip(column, ids):
            pivots, known, known_ids = pivots_of(shared.value, len(vector))
            scores = (known @ vector)[known_ids != own_id]
            floor = np.partition(scores, -k)[-k] if len(scores) >= k else -np.inf
            out.append((distances(vector[None, :], pivots)[0], float(vector @ vector), floor))
        return pd.DataFrame(out, columns=["away", "norm", "floor"])

    placed = rows.select("*", place("vector").alias("p")).select("vec_id", "vector", "width", "p.*")
    reach = placed.groupBy("width", "pivot").agg(F.max("away").alias("reach"))
    ring = F.when(F.col("reach") > 0, F.least(F.floor(RINGS * F.col("away") / F.col("reach")), F.lit(RINGS - 1))).otherwise(0).cast("int")
    placed = stored(placed.join(reach, ["width", "pivot"]).withColumn("ring", ring).drop("reach"), "vectors")
    keys = ["width", "pivot", "ring"]
    rings = placed.groupBy(*keys).agg(F.min("away").alias("near"), F.max("away").alias("far"), F.max("norm").alias("longest"), F.ceil(F.count("*") / SHARD_ROWS).alias("shards"))

    once = sound_vectors(queries).groupBy("vec_id").agg(F.min("vector").alias("vector")).withColumn("width", F.size("vector"))
    asked = stored(once.select("*", outlook("vector", "vec_id").alias("o")).select("vec_id", "vector", "width", "o.*"), "queries")
    wanted = stored(rings_to_search(asked.drop("vector"), rings), "wanted-rings")
    loads = wanted.groupBy(*keys).agg(F.ceil(F.count("*") / QUERY_ROWS).alias("parts")).join(rings.select(*keys, "shards"), keys)

    def dealt(count: str) -> Column:
        return F.pmod(F.xxhash64("vec_id"), F.col(count))

    def each(count: str) -> Column:
        return F.explode(F.sequence(F.lit(0).cast("long"), F.col(count) - 1))

    candidates = placed.join(loads, keys).select("vec_id", "vector", *keys, dealt("shards").alias("shard"), each("parts").alias("part"))
    asking = wanted.join(asked.select("vec_id", "vector"), "vec_id").join(loads, keys)
    asking = asking.select("vec_id", "vector", "floor", *keys, each("shards").alias("shard"), dealt("parts").alias("part"))

    def search(key: tuple, left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(left) and len(right):
            pivot = pivots_of(shared.value, key[0])[0][key[1]]
            found = search_shard(np.stack(left["vector"].to_list()), left["vec_id"].to_numpy(), left["floor"].to_numpy(), np.stack(right["vector"].to_list()), right["vec_id"].to_numpy(), pivot, k)
        return pd.DataFrame(found, columns=["query_id", "vec_id", "score"])

    spread = [*keys, "shard", "part"]
    found = asking.groupBy(*spread).cogroup(candidates.groupBy(*spread)).applyInPandas(search, "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", F.col("score").cast("long").alias("score"))
