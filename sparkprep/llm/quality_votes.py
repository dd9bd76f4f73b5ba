"""Text quality by the votes of the most similar labelled texts.

Texts become counts of hashed byte triples, weighted and reduced to a small latent space that
is fitted to a bounded sample of labelled texts. The sample's vectors are sent to every task;
each text is compared with all of them, a block of texts at a time, and its most similar
neighbours vote with their labels, weighted by similarity.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sparkprep.session import ship_package

BUCKETS = 2048
LATENT = 48
NEIGHBOURS = 25
BLOCK = 512


def text_profile(text: str | None) -> np.ndarray:
    """Damped, length-free counts of the text's hashed byte triples."""
    data = np.frombuffer(b"  " + (text or "").encode("utf-8", "replace") + b"  ", dtype=np.uint8).astype(np.uint32)
    codes = (data[:-2] * np.uint32(65536) + data[1:-1] * np.uint32(256) + data[2:]) * np.uint32(2654435761)
    counts = np.bincount(codes >> np.uint32(21), minlength=BUCKETS)
    return np.sqrt(counts / len(codes)).astype(np.float32)


def unit_rows(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-12)


class NeighbourVotes:
    """Latent axes and labelled vectors; ``fit`` on the sample, ``score`` anywhere."""

    def __init__(self, profiles: np.ndarray, labels: np.ndarray, seed: int = 0):
        self.labels = labels.astype(np.float32)
        self.rate = float(labels.mean()) if len(labels) else 0.5
        if not len(labels):
            return
        self.weights = np.log((1 + len(profiles)) / (1 + (profiles > 0).sum(axis=0))).astype(np.float32) + 1
        weighted = unit_rows(profiles * self.weights)
        # truncated singular vectors by subspace iteration from a random start
        axes = np.random.default_rng(seed).standard_normal((profiles.shape[1], min(LATENT, *profiles.shape)))
        for _ in range(8):
            axes, _ = np.linalg.qr(weighted.T @ (weighted @ axes))
        self.axes = axes.astype(np.float32)
        self.vectors = unit_rows(weighted @ self.axes)

    def score(self, profiles: np.ndarray) -> np.ndarray:
        if not len(self.labels):
            return np.full(len(profiles), self.rate)
        similar = unit_rows(unit_rows(profiles * self.weights) @ self.axes) @ self.vectors.T
        k = min(NEIGHBOURS, len(self.labels))
        nearest = np.argpartition(-similar, k - 1, axis=1)[:, :k]
        weight = np.maximum(np.take_along_axis(similar, nearest, axis=1), 1e-6) ** 8
        return np.clip((weight * self.labels[nearest]).sum(axis=1) / weight.sum(axis=1), 0.0, 1.0)


@F.pandas_udf(T.BinaryType())
def packed_profile(texts: pd.Series) -> pd.Series:
    return pd.Series([text_profile(t).tobytes() for t in texts], dtype=object)


def fit_votes(docs: DataFrame, labels: DataFrame, per_label: int = 1500, label_col: str = "quality", text_col: str = "text", id_col: str = "doc_id") -> NeighbourVotes:
    """Learn from at most ``per_label`` labelled documents of each label, 0 and 1.

    The documents are picked by a hash of their id, so the choice does not depend on row order.
    Labels other than 0 and 1, ids without a document and repeats of an id are passed over.
    """
    ship_package(docs.sparkSession)
    known = labels.where(F.col(id_col).isNotNull()).groupBy(id_col).agg(F.max(label_col).alias("label"))
    picked = [known.where(F.col("label") == value).orderBy(F.xxhash64(id_col), id_col).limit(per_label) for value in (0, 1)]
    sample = F.broadcast(picked[0].unionByName(picked[1]))  # at most 2 * per_label rows
    rows = docs.select(id_col, text_col).join(sample, id_col).groupBy(id_col, "label").agg(F.min(text_col).alias("text"))
    profiles = rows.select(id_col, "label", packed_profile("text").alias("profile")).orderBy(id_col).collect()
    matrix = np.array([np.frombuffer(r["profile"], np.float32) for r in profiles]).reshape(len(profiles), BUCKETS)
    return NeighbourVotes(matrix, np.array([r["label"] for r in profiles], dtype=np.float32))


def score_quality(docs: DataFrame, votes: NeighbourVotes, text_col: str = "text", score_col: str = "score") -> DataFrame:
    """Add the share of votes for label 1 among each whole text's most similar labelled texts.

    Null texts score like empty ones. Without any labelled text every score is 0.5. A column
    named ``score_col`` is replaced.
    """
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(votes)

    @F.pandas_udf("double")
    def vote(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            scores = [shared.value.score(np.array([text_profile(t) for t in texts.iloc[at:at + BLOCK]])) for at in range(0, len(texts), BLOCK)]
            yield pd.Series(np.concatenate(scores) if scores else [], dtype="float64")

    return docs.withColumn(score_col, vote(text_col))
