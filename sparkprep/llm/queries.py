"""Jobs over a folder of tables: documents, labels, pages and embeddings.

Each takes the session and the folder that holds ``<table>.parquet`` and applies one operator
to the whole table. Digest columns let two runs be compared without moving texts.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkprep.llm import captures, packing, personal_data, quality_rules, quality_votes, secrets, token_counts, vector_search
from sparkprep.llm.bpe import encode_texts, token_count
from sparkprep.llm.lexical_search import rank_documents
from sparkprep.llm.near_duplicates import near_duplicates
from sparkprep.llm.runs import collapse_runs
from sparkprep.session import new_output_dir

TOKENIZER = "byte_bpe_50k"
KEEP_SCORE = 0.3


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def tokenizer_path() -> str:
    """The byte-level BPE file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], f"{TOKENIZER}.json")


def joined_spans(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def count_kind(spans: str, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")


def count_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Commit all documents to a new ledger and return its totals by source, language and tokenizer."""
    ledger = new_output_dir(spark, "token-ledger")
    token_counts.commit_batch(table(spark, data_dir, "documents"), ledger, "documents", tokenizer_path(), TOKENIZER)
    return token_counts.token_totals(spark, ledger)


def pack_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """The place of every document piece in training sequences of 1024 tokens."""
    docs = table(spark, data_dir, "documents")
    pieces = packing.cut_documents(docs.select("doc_id", "text"), tokenizer_path())
    digests = pieces.select("doc_id", "piece", "start", "length", F.crc32("token_ids").alias("ids_crc32"))
    return packing.assign_sequences(packing.numbered(digests), docs.count()).drop("__row")


def encode_and_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count and digests of the ids of every document and of the text decoded from them."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    encoded = encode_texts(docs, tokenizer_path(), decoded_col="decoded")
    return encoded.select("doc_id", token_count().alias("n_tokens"), F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def held_out() -> Column:
    """Every fifth document by a checksum of its id; its label is never learned from."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False))


def classify_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, learned from the labels that are not held out."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    votes = quality_votes.fit_votes(docs, table(spark, data_dir, "labels").where(~held_out()))
    scored = quality_votes.score_quality(docs, votes)
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= KEEP_SCORE).cast("int").alias("predicted"))


def in_steps(value: Column) -> Column:
    """Whole steps of 1/256; null if not finite, as ``floor`` would make a number of it."""
    steps = 256 * value.cast("double")
    return F.when(F.abs(steps) < float("inf"), F.floor(steps).cast("double"))


def search_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest other embeddings of every fiftieth one, by inner product in 1/256 steps.

    Embeddings with a component that is null or not finite take no part.
    """
    vectors = table(spark, data_dir, "embeddings").select("vec_id", F.transform("embedding", in_steps).alias("vector"))
    return vector_search.exact_top_k(vectors, vectors.where(F.col("vec_id") % 50 == 0), 5)


def check_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measurements, failed rules and verdict of the current policy for every document."""
    ledger = quality_rules.rule_ledger(table(spark, data_dir, "documents").select("doc_id", "text"))
    base = quality_rules.apply_policy(ledger, "base", "base_kept")
    judged = quality_rules.apply_policy(base, "v1")
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", (~F.col("base_kept")).alias("base_failed"), "kept", "failed_rules")


def find_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets of every document as counts, spans and a digest of those found by their form."""
    found = secrets.scan_secrets(table(spark, data_dir, "documents").select("doc_id", "text"))
    by_form = F.filter("secrets", lambda s: s["kind"] != "entropy")
    return found.select("doc_id", *(count_kind("secrets", k) for k in secrets.KINDS), F.sha2(joined_spans(by_form), 256).alias("base_sha256"), joined_spans(F.col("secrets")).alias("spans"))


def find_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data of every document; the tagger learns from forms that the patterns know."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    tagger = personal_data.train_tagger(personal_data.label_sample(docs))
    found = personal_data.find_personal_data(docs, tagger).withColumn("exact", F.filter("spans", lambda s: s["exact"]))
    return found.select("doc_id", *(count_kind("exact", k) for k in personal_data.KINDS), F.sha2(joined_spans(F.col("exact")), 256).alias("base_sha256"), joined_spans(F.col("spans")).alias("spans"))


def group_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near copies that each document belongs to, at 85 % shared shingles."""
    return near_duplicates(table(spark, data_dir, "documents").select("doc_id", "text"), percent=85).drop("text_hash")


def report_runs(docs: DataFrame) -> DataFrame:
    """Runs of repeated words in every document: their number, the longest, and digests of all and of the text without them."""
    found = collapse_runs(docs.select("doc_id", "text"))
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r["length"], (-r["start"]).alias("start"), (-r["period"]).alias("period"))))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    rows = found.select("doc_id", "runs", "collapsed", longest.alias("top"), F.array_join(lines, "").alias("lines"))
    start, length, period = -F.col("top.start"), F.col("top.length"), -F.col("top.period")
    return rows.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), start.alias("start"), length.alias("length"), period.alias("period"),
        F.floor(1000 * length / period).alias("exponent_milli"), F.sha2("lines", 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))


def rank_documents_for_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 documents that share the weightiest terms with each benchmark item."""
    return rank_documents(table(spark, data_dir, "benchmark"), table(spark, data_dir, "documents"))


def archive_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages as web archives, find them again by their addresses, and tell what each record holds."""
    pages, folder = table(spark, data_dir, "pages"), new_output_dir(spark, "web-archives")
    captures.write_archives(pages, folder)
    records = captures.read_captures(captures.find_captures(spark, folder, pages), payloads=False)
    id_type = pages.schema["page_id"].dataType
    return records.select(F.col("id").try_cast(id_type).alias("page_id"), "payload_bytes", "payload_digest", "record_type", F.col("refers_to").try_cast(id_type).alias("refers_to"))
