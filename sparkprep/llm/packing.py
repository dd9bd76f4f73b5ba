"""Packing tokenised documents into fixed-length training sequences.

Documents longer than a sequence are cut; the pieces are placed by the sum-of-squares rule:
among all open sequences with room, take the one after which the squared counts of open
sequences per remaining gap add up to the least. That keeps the gaps varied, so that later
pieces find exact fits. A new sequence is begun only if no open one has room.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sparkprep.llm.bpe import encode_texts
from sparkprep.llm.components import stored
from sparkprep.session import ship_package

GROUP_DOCUMENTS = 8192


def cut_documents(docs: DataFrame, tokenizer_path: str, capacity: int = 1024, end_id: int = 2, text_col: str = "text") -> DataFrame:
    """One row per piece of at most ``capacity`` tokens, without the text.

    A document's tokens are those of its text (none if null or empty) and ``end_id``. It is
    cut only if it is longer than a sequence, into full pieces after a first one that may be
    shorter. Adds ``piece`` (from 0), ``start`` (the document's tokens before it), ``length``
    and the packed ``token_ids``; columns of these names are replaced.
    """
    made = ("token_ids", "piece", "start", "length")
    keep = [c for c in docs.columns if c not in made and c != text_col]
    end = F.lit(int(end_id).to_bytes(4, "little"))
    encoded = encode_texts(docs, tokenizer_path, text_col).select(*keep, F.concat("token_ids", end).alias("__ids"))
    total = (F.octet_length("__ids") / 4).cast("int")
    first = (total - 1) % capacity + 1
    pieces = F.transform(
        F.sequence(F.lit(0), F.floor((total - 1) / capacity).cast("int")),
        lambda i: F.substring(F.col("__ids"), F.greatest(F.lit(0), first + (i - 1) * capacity) * 4 + 1, F.when(i == 0, first).otherwise(capacity) * 4),
    )
    exploded = encoded.select(*keep, first.alias("__first"), F.posexplode(pieces).alias("piece", "token_ids"))
    start = F.when(F.col("piece") == 0, F.lit(0).cast("long")).otherwise(F.col("__first") + (F.col("piece").cast("long") - 1) * capacity)
    return exploded.select(*keep, "piece", start.alias("start"), (F.octet_length("token_ids") / 4).cast("long").alias("length"), "token_ids")


def sum_of_squares(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and offset of each length, in the given order."""
    open_count = np.zeros(capacity + 1, dtype=np.int64)
    open_bins: list[list[int]] = [[] for _ in range(capacity + 1)]
    bins, offsets, made = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64), 0
    for row, size in enumerate(lengths.tolist()):
        if size >= capacity:
            bins[row], offsets[row], made = made, 0, made + 1
            continue
        # change of the sum of squares if the piece leaves a gap of 0, 1, 2, ...
        change = 2 * (open_count[: capacity - size + 1] - open_count[size:]) + 2
        change[0] -= 2 * open_count[0] + 1
        change[open_count[size:] == 0] = np.iinfo(np.int64).max
        gap = int(change.argmin())
        if not open_count[gap + size]:
            gap, target, made = capacity - size, made, made + 1
        else:
            target = open_bins[gap + size].pop()
            open_count[gap + size] -= 1
        bins[row], offsets[row] = target, capacity - gap - size
        if gap:
            open_bins[gap].append(target)
            open_count[gap] += 1
    return bins, offsets


def numbered(pieces: DataFrame) -> DataFrame:
    """Store pieces with ``__row``, a number that no other piece has, so that it stays the same."""
    return stored(pieces.withColumn("__row", F.monotonically_increasing_id()), "pieces")


def assign_sequences(pieces: DataFrame, documents: int, capacity: int = 1024) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to numbered pieces with a ``length`` of at most ``capacity``.

    ``documents`` is the number of documents the pieces come from. Pieces are dealt by a hash
    of ``__row`` into groups of about ``GROUP_DOCUMENTS`` documents, however many documents have
    no id or the same one, and each group is packed on its own, longest first. Ids are unique,
    not consecutive.
    """
    ship_package(pieces.sparkSession)
    groups = max(1, -(-documents // GROUP_DOCUMENTS))
    keep = [c for c in pieces.columns if c not in ("sequence_id", "offset")]
    dealt = pieces.select(*keep, F.pmod(F.xxhash64("__row"), F.lit(groups)).alias("__group"))
    schema = T.StructType([*pieces.select(*keep).schema.fields, T.StructField("sequence_id", T.LongType()), T.StructField("offset", T.LongType())])

    def pack(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.iloc[np.argsort(-rows["length"].to_numpy(), kind="stable")]
        bins, offsets = sum_of_squares(rows["length"].to_numpy(), capacity)
        return rows[keep].assign(sequence_id=bins * groups + key[0], offset=offsets)

    return dealt.groupBy("__group").applyInPandas(pack, schema)


def pack_documents(docs: DataFrame, tokenizer_path: str, capacity: int = 1024, end_id: int = 2, text_col: str = "text") -> DataFrame:
    """Tokenise, cut and place every document; one row per piece with its ``token_ids``.

    The pieces are stored first. Only their lengths go to the tasks that place them, so a task's
    memory doesn't depend on the size of the ids.
    """
    cut = cut_documents(docs, tokenizer_path, capacity, end_id, text_col).drop("sequence_id", "offset")
    pieces = numbered(cut)
    places = assign_sequences(pieces.select("__row", "length"), pieces.where("piece = 0").count(), capacity).select("__row", "sequence_id", "offset")
    return pieces.join(places, "__row").drop("__row")


def gather_sequences(packed: DataFrame) -> DataFrame:
    """One row per sequence: its packed token ids in order, ready for a data loader."""
    parts = packed.groupBy("sequence_id").agg(F.sort_array(F.collect_list(F.struct("offset", "token_ids"))).alias("parts"))
    joined = F.aggregate("parts", F.lit(b""), lambda ids, part: F.concat(ids, part["token_ids"]))
    return parts.select("sequence_id", joined.alias("token_ids"))
