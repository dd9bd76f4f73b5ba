"""Near-duplicate documents by word shingles.

1. Every text becomes its set of five-word shingles, a SuperMinHash signature of that set and
   a key per signature band. Texts with equal sets form one class and go on as one.
2. Classes that share a band key are candidates; candidates that hang together form a cluster.
3. Inside a cluster the full sets are compared exactly. Large clusters are cut by set size
   (sets of too different size can't be linked) and into blocks, and every two blocks that may
   hold links meet in one task. Only a spanning set of links leaves a task.
4. Links are grouped into components over the whole table.

A pair shares none of the 36 bands in about 2 of 10,000 cases at 80 % similarity, and in about
1 of 1,000,000 at 85 %.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sparkprep.llm.components import connected_components, stored
from sparkprep.llm.shingles import band_keys, linked_groups, shingle_set, super_minhash
from sparkprep.session import ship_package

BLOCK_ROWS = 1024
BLOCK_SHINGLES = 1_000_000
SKETCH = T.StructType().add("set_key", T.BinaryType()).add("n_shingles", T.LongType()).add("bands", T.ArrayType(T.LongType()))


@F.pandas_udf(SKETCH)
def sketch(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
    """Digest, size and band keys of each text's shingle set; an empty text has no bands."""
    for texts in batches:
        parts = []
        for at in range(0, len(texts), 256):
            sets = [shingle_set(t) for t in texts.iloc[at:at + 256]]
            full = [i for i, s in enumerate(sets) if len(s)]
            bands: list = [[]] * len(sets)
            for i, keys in zip(full, band_keys(super_minhash([sets[i] for i in full])) if full else []):
                bands[i] = keys
            parts.append(pd.DataFrame({"set_key": [hashlib.blake2b(s.tobytes(), digest_size=16).digest() for s in sets], "n_shingles": [len(s) for s in sets], "bands": bands}))
        yield pd.concat(parts, ignore_index=True) if parts else pd.DataFrame({"set_key": [], "n_shingles": [], "bands": []})


@F.pandas_udf(T.BinaryType())
def packed_shingles(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
    for texts in batches:
        yield pd.Series([shingle_set(t).tobytes() for t in texts], dtype=object)


def candidate_links(classes: DataFrame) -> DataFrame:
    """(a, b) links that connect all classes with a band key in common.

    Every band is named by its smallest class. A class and all its bands' names hang together
    through the smallest of these names, so a large group needs about one link per class
    however many bands its classes share.
    """
    banded = classes.select("class_id", F.explode("bands").alias("band"))
    first = banded.groupBy("band").agg(F.min("class_id").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
    names = banded.join(first, "band").groupBy("class_id").agg(F.collect_set("first").alias("names"))  # at most one per band
    links = names.select(F.explode(F.array_union("names", F.array("class_id"))).alias("a"), F.array_min("names").alias("b"))
    return links.where("a != b").distinct()


def candidate_clusters(classes: DataFrame) -> DataFrame:
    """(node, component) of classes that share band keys with others."""
    return connected_components(candidate_links(classes))


def comparison_units(members: DataFrame, percent: int) -> DataFrame:
    """For each class of a cluster the tasks in which its set is compared, as ``units``.

    Linked sets differ in size by less than 100 / percent, so they fall into the same or the
    next step of a geometric scale: a unit holds a step and the next one. A unit too large for
    a task is dealt into blocks, and each pair of blocks becomes a unit.
    """
    step = F.floor(F.log(F.col("n_shingles").cast("double")) / math.log(100 / percent) + 1e-9)
    placed = members.withColumn("step", step).select("*", F.explode(F.array("step", F.col("step") - 1)).alias("low"))
    load = placed.groupBy("component", "low").agg(F.count("*").alias("n"), F.sum("n_shingles").alias("size"), F.max(F.col("step") == F.col("low")).alias("own"))
    load = load.where("own AND n > 1").select("component", "low", F.ceil(F.greatest(F.col("n") / BLOCK_ROWS, F.col("size") / BLOCK_SHINGLES)).alias("blocks"))
    dealt = placed.join(load, ["component", "low"]).withColumn("block", F.pmod(F.xxhash64("class_id"), F.col("blocks")))
    with_blocks = F.transform(
        F.sequence(F.lit(0).cast("long"), F.greatest(F.col("blocks") - 1, F.lit(0))),
        lambda other: F.struct("component", "low", F.least("block", other).alias("i"), F.greatest("block", other).alias("j")),
    )
    # two blocks or more: a block meets itself within any unit it shares, so (i, i) isn't needed
    needed = F.filter(with_blocks, lambda u: (F.col("blocks") == 1) | (u["i"] != u["j"]))
    return dealt.groupBy("class_id").agg(F.flatten(F.collect_list(needed)).alias("units"))


def near_duplicates(docs: DataFrame, percent: int = 80, text_col: str = "text", id_col: str = "doc_id") -> DataFrame:
    """Group documents whose shingle sets share at least ``percent`` of their union.

    One row per document: ``id_col``, ``text_hash`` (to find its row again), ``n_shingles``,
    ``component_id`` (the smallest id it is linked to, directly or through others, itself
    included) and ``kept`` (it has that smallest id). Documents without words are linked with
    nothing. Repeated rows stay and share a component; rows without an id join groups but
    never name them, and stay (``kept``) only if their whole group has no id.
    """
    ship_package(docs.sparkSession)
    source = docs.select(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text_hash"), F.col(text_col).alias("text"))
    sketches = stored(source.withColumn("s", sketch("text")).select("id", "text_hash", "s.*"), "sketches")
    classes = sketches.where("n_shingles > 0").groupBy("set_key").agg(F.min("id").alias("low_id"), F.min(F.struct("id", "text_hash")).alias("row"), F.first("bands").alias("bands"), F.first("n_shingles").alias("n_shingles"))
    classes = stored(classes.withColumn("class_id", F.monotonically_increasing_id()), "classes")

    clusters = candidate_clusters(classes)
    members = classes.join(clusters.withColumnRenamed("node", "class_id"), "class_id").select("class_id", "component", "n_shingles")
    units = comparison_units(members, percent).join(classes.select("class_id", "row"), "class_id")
    wanted = units.select("class_id", "units", F.col("row.id").alias("row_id"), F.col("row.text_hash").alias("row_hash"))
    texts = source.join(wanted, source["id"].eqNullSafe(wanted["row_id"]) & (source["text_hash"] == wanted["row_hash"]))
    texts = texts.select("class_id", "units", "text").dropDuplicates(["class_id"])
    sets = texts.select("class_id", "units", packed_shingles("text").alias("shingles")).select(F.explode("units").alias("unit"), "class_id", "shingles")

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("class_id")
        ids = rows["class_id"].to_numpy()
        group = linked_groups([np.frombuffer(s, dtype=np.uint64) for s in rows["shingles"]], percent)
        return pd.DataFrame({"a": ids, "b": ids[group]})[ids != ids[group]]

    links = sets.groupBy("unit").applyInPandas(compare, "a long, b long")
    groups = connected_components(links).withColumnRenamed("node", "class_id")
    grouped = classes.join(groups, "class_id", "left").select("set_key", "low_id", F.coalesce("component", "class_id").alias("component"))
    lowest = grouped.groupBy("component").agg(F.min("low_id").alias("component_id"))
    named = grouped.join(lowest, "component").select("set_key", "component_id")
    labelled = sketches.where("n_shingles > 0").join(named, "set_key").select("id", "text_hash", "n_shingles", "component_id")
    empty = sketches.where("n_shingles = 0").select("id", "text_hash", "n_shingles", F.col("id").alias("component_id"))
    return labelled.unionByName(empty).select(F.col("id").alias(id_col), "text_hash", "n_shingles", "component_id", F.col("id").eqNullSafe(F.col("component_id")).alias("kept"))


def drop_near_duplicates(docs: DataFrame, percent: int = 80, text_col: str = "text", id_col: str = "doc_id") -> DataFrame:
    """One document of each group: that with the smallest id; repeated rows of it count once.

    Documents without words are no copies of each other and stay, repeated rows once.
    """
    groups = near_duplicates(docs, percent, text_col, id_col)
    kept = groups.where("kept").select(F.col(id_col).isNull().alias("__none"), F.coalesce(F.col(id_col), F.lit(0)).alias("__id"), F.col("text_hash").alias("__hash")).distinct()
    keys = docs.select("*", F.col(id_col).isNull().alias("__none"), F.coalesce(F.col(id_col), F.lit(0)).alias("__id"), F.xxhash64(text_col).alias("__hash"))
    return keys.join(kept, ["__none", "__id", "__hash"], "left_semi").dropDuplicates(["__none", "__id", "__hash"]).select(docs.columns)
