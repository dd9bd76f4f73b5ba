"""Prepares a corpus for training: filter, deduplicate, mask secrets and pack, stage by stage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkprep.llm import packing, quality_rules, quality_votes, queries, secrets
from sparkprep.llm.components import stored
from sparkprep.llm.near_duplicates import drop_near_duplicates


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the classifier does not reject; held-out labels stay unseen, to measure it by."""
    votes = quality_votes.fit_votes(docs, queries.table(spark, sf_dir, "labels").where(~queries.held_out()))
    return quality_votes.score_quality(docs, votes, score_col="__score").where(F.col("__score") >= queries.KEEP_SCORE).drop("__score")


def keep_by_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the current policy."""
    ledger = quality_rules.rule_ledger(docs)
    return quality_rules.apply_policy(ledger, "v1", "__kept").where("__kept").select(docs.columns)


def keep_one_of_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return drop_near_duplicates(docs)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with every secret in their texts replaced by a mark."""
    clean = secrets.scan_secrets(docs, spans_col="__spans", clean_col="text")
    return clean.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents' token ids and their places in training sequences."""
    return packing.pack_documents(docs, queries.tokenizer_path())


STAGES = [
    ("quality classifier", keep_good_quality),
    ("quality rules", keep_by_rules),
    ("near duplicates", keep_one_of_copies),
    ("secrets", mask_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table; each stage's result is written before the next."""
    docs = queries.table(spark, sf_dir, "documents")
    for _, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, sf_dir), "corpus")
    return STAGES[-1][1](spark, docs, sf_dir)
