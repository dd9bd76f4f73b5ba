"""Scoring with caller-supplied code: batched user functions, models and task outputs.

User code runs in Python workers on Arrow batches:

* ``map_batches`` hands each batch to a function and appends the columns it returns;
* ``predict`` builds the caller's model once per task (``make_model``) and calls it on
  whole batches, returning logits or hidden states per row.

Everything around the model stays in Spark: zero-shot candidates come from exploding
each prompt's own label list (no cross join), normalisation and ranking are windows
over one prompt's candidates, and entity spans are a running sum over one text's tokens.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sparkprep.session import ship_package


def map_batches(df: DataFrame, fn: Callable[[pd.DataFrame], pd.DataFrame], added: str | T.StructType) -> DataFrame:
    """Run ``fn`` on every Arrow batch and append the columns it returns (same row count)."""
    ship_package(df.sparkSession)
    added_schema = T._parse_datatype_string(added) if isinstance(added, str) else added
    out_schema = T.StructType(list(df.schema.fields) + list(added_schema.fields))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            extra = fn(pdf)
            if len(extra) != len(pdf):
                raise ValueError("the batch function must return one row per input row")
            yield pd.concat([pdf.reset_index(drop=True), extra.reset_index(drop=True)], axis=1)

    return df.mapInPandas(run, out_schema)


def predict(df: DataFrame, make_model: Callable[[], Callable], inputs: Sequence[str], return_type: str | T.DataType, out: str = "output") -> DataFrame:
    """Score rows with the caller's model, built once per task and called per Arrow batch.

    ``make_model()`` returns a callable taking one list of values per input column and
    returning one output per row (for example a logits array). Scoring is its own plan
    node (``mapInPandas``), so the optimizer never moves the model call into another
    operator.
    """
    ship_package(df.sparkSession)
    rtype = T._parse_datatype_string(return_type) if isinstance(return_type, str) else return_type
    schema = T.StructType(list(df.schema.fields) + [T.StructField(out, rtype)])
    names = list(inputs)

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        model = make_model()
        for pdf in batches:
            pdf[out] = list(model(*[pdf[c].tolist() for c in names]))
            yield pdf

    return df.mapInPandas(score, schema)


def normalise_and_rank(df: DataFrame, group: Sequence[str], score: str, out_prob: str = "score", out_rank: str = "rank") -> DataFrame:
    """Softmax of ``score`` within each group (one text's candidates) and rank 1 = best."""
    w = Window.partitionBy(*group)
    m = F.max(score).over(w)
    e = F.exp(F.col(score) - m)
    ranked = df.withColumn(out_prob, e / F.sum(e).over(w))
    order = Window.partitionBy(*group).orderBy(F.col(out_prob).desc(), F.col("candidate_pos"))
    return ranked.withColumn(out_rank, F.row_number().over(order).cast("int"))


def group_entities(tagged: DataFrame, key: str, pos: str = "pos", tag: str = "tag", token: str = "token", score: str = "score") -> DataFrame:
    """Merge adjacent tokens of one entity type into spans with a mean score.

    ``B-X`` starts a span of type X, ``I-X`` continues a span of type X (or starts one
    after another type), and ``O`` is dropped. Spans come from a running sum of span
    starts over one text's tokens.
    """
    w = Window.partitionBy(key).orderBy(pos)
    kind = F.when(F.col(tag) == "O", F.lit(None)).otherwise(F.regexp_replace(F.col(tag), r"^[BI]-", ""))
    prev_kind = F.lag(kind).over(w)
    starts = F.when(kind.isNull(), F.lit(0)).when(F.col(tag).startswith("B-") | prev_kind.isNull() | (prev_kind != kind), F.lit(1)).otherwise(F.lit(0))
    marked = tagged.withColumn("__kind", kind).withColumn("__start", starts).withColumn("__span", F.sum("__start").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    spans = marked.where(F.col("__kind").isNotNull()).groupBy(key, "__span").agg(
        F.first("__kind").alias("entity"),
        F.min(pos).alias("start"),
        F.max(pos).alias("end"),
        F.avg(score).alias("score"),
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct(F.col(pos), F.col(token)))), lambda s: s[token]), " ").alias("word"),
    )
    return spans.drop("__span")


class HashedLinearModel:
    """A fixed-weight model over token ids, for jobs that need a model and have none.

    Every id gets a seeded embedding; a text's hidden state is the mean embedding and
    its logits a seeded linear map of it. Deterministic on every worker.
    """

    def __init__(self, n_labels: int, dim: int = 16, seed: int = 0, vocab_size: int = 4096):
        rng = np.random.default_rng(seed)
        self.emb = rng.normal(0.0, 1.0, (vocab_size, dim)).astype(np.float32)
        self.out = rng.normal(0.0, 1.0, (dim, n_labels)).astype(np.float32)
        self.vocab_size = vocab_size

    def hidden(self, ids: Sequence[int]) -> np.ndarray:
        idx = np.asarray(ids if ids is not None else [], dtype=np.int64) % self.vocab_size
        return self.emb[idx]

    def logits(self, ids: Sequence[int]) -> list[float]:
        h = self.hidden(ids)
        pooled = h.mean(axis=0) if len(h) else np.zeros(self.emb.shape[1], dtype=np.float32)
        return (pooled @ self.out).astype(np.float32).tolist()

    def __call__(self, ids_batch: list) -> list:
        return [self.logits(ids) for ids in ids_batch]
