"""Inference jobs: batched user functions, model scoring, zero-shot ranking, entities, tasks.

The registered jobs need a model; they use ``HashedLinearModel``, a fixed-weight model
over word ids, standing in for whatever model a caller supplies. All data movement
(tokenising, id lookup, exploding candidates, ranking, grouping) is Spark.
"""

from __future__ import annotations

from functools import reduce

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkprep.functions.arrays import softmax
from sparkprep.operators import language, scoring, tokens, word_vectors
from sparkprep.plans import text as text_jobs
from sparkprep.plans.prompts import corpus_sentences, corpus_word_vectors
from sparkprep.sources.tables import read_table

# The task names a prompt may ask for.
TASKS = (
    "text-classification", "sentiment-analysis", "feature-extraction", "text-generation", "summarization",
    "translation", "zero-shot-classification", "fill-mask", "ner", "question-answering", "image-classification",
    "audio-classification", "object-detection", "image-to-text", "image-text-to-text",
    "automatic-speech-recognition", "text-to-speech",
)
MEDIA_TASKS = ("image-classification", "audio-classification", "object-detection", "image-to-text", "image-text-to-text", "automatic-speech-recognition")
SENTIMENT_LABELS = ("NEGATIVE", "POSITIVE")


def sentence_lengths(pdf: pd.DataFrame) -> pd.DataFrame:
    """Example batch function: character and word counts of both sentences."""
    s1, s2 = pdf["sentence1"].fillna(""), pdf["sentence2"].fillna("")
    return pd.DataFrame(
        {
            "chars1": s1.str.len().astype("int32"),
            "chars2": s2.str.len().astype("int32"),
            "words1": s1.str.split().str.len().fillna(0).astype("int32"),
            "words2": s2.str.split().str.len().fillna(0).astype("int32"),
        }
    )


def map_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """A user function over Arrow batches of every split, its columns appended."""
    pairs = read_table(spark, data_dir, "sentence_pairs").select("pair_id", "split", "sentence1", "sentence2")
    return scoring.map_batches(pairs, sentence_lengths, "chars1 int, chars2 int, words1 int, words2 int")


def make_pair_model():
    return scoring.HashedLinearModel(n_labels=2, seed=7)


def make_sentiment_model():
    return scoring.HashedLinearModel(n_labels=len(SENTIMENT_LABELS), seed=11)


def predict_with_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logits of the caller's model for every encoded sentence pair."""
    enc = text_jobs.encode_pairs(spark, data_dir)
    return scoring.predict(enc, make_pair_model, ["input_ids"], "array<float>", out="logits").select("pair_id", "logits")


def _prompt_ids(spark: SparkSession, data_dir: str, prompts: DataFrame) -> DataFrame:
    return tokens.attach_ids(prompts, "prompt_id", {"text": "ids"}, read_table(spark, data_dir, "vocab"))


def score_text_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each label's probability per prompt text, from the caller's classifier."""
    p = read_table(spark, data_dir, "prompts").where(F.col("text").isNotNull()).select("prompt_id", "text")
    ids = _prompt_ids(spark, data_dir, p)
    scored = scoring.predict(ids, make_sentiment_model, ["ids"], "array<float>", out="logits")
    labels = F.array(*[F.lit(x) for x in SENTIMENT_LABELS])
    return scored.select("prompt_id", F.posexplode(softmax(F.col("logits"))).alias("i", "prob")).select(
        "prompt_id", F.get(labels, F.col("i")).alias("label"), "prob"
    )


def _task(col="task"):
    return F.lower(F.trim(F.col(col)))


def zero_shot_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zero-shot prompts: candidate labels ranked by how close their words are to the text's in the corpus.

    Text and label are the means of their words' vectors; a label without a known word is at right angles to all.
    """
    p = read_table(spark, data_dir, "prompts").where(
        (_task() == "zero-shot-classification") & F.col("text").isNotNull() & (F.size("candidate_labels") > 0)
    )
    vectors = corpus_word_vectors(spark, data_dir)
    labels = p.select("prompt_id", F.posexplode("candidate_labels").alias("candidate_pos", "label"))
    texts = word_vectors.mean_vectors(p, ["prompt_id"], "text", vectors, "text_vector")
    named = word_vectors.mean_vectors(labels, ["prompt_id", "candidate_pos"], "label", vectors, "label_vector")
    met = labels.join(named, ["prompt_id", "candidate_pos"], "left").join(texts, "prompt_id", "left")
    scored = met.withColumn("raw", word_vectors.cosine(F.col("text_vector"), F.col("label_vector")))
    return scoring.normalise_and_rank(scored, ["prompt_id"], "raw").select("prompt_id", "rank", "label", "score")


class CaseTagger:
    """Tags capitalised words as PER and numbers as NUM (B- first, I- continuing)."""

    def __call__(self, token_lists: list) -> list:
        out = []
        for toks in token_lists:
            tags, prev = [], None
            for t in toks if toks is not None else []:
                kind = "NUM" if t.isdigit() else ("PER" if t[:1].isupper() else None)
                if kind is None:
                    tags.append({"tag": "O", "score": 1.0})
                else:
                    tags.append({"tag": ("I-" if prev == kind else "B-") + kind, "score": 0.9 if kind == "PER" else 0.99})
                prev = kind
            out.append(tags)
        return out


def group_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Named-entity prompts: tokens tagged by the caller's tagger, merged into spans."""
    p = read_table(spark, data_dir, "prompts").where((_task() == "ner") & F.col("text").isNotNull())
    toks = p.select("prompt_id", F.regexp_extract_all(F.col("text"), F.lit(tokens.TOKEN_PATTERN), F.lit(0)).alias("toks"))
    tagged = scoring.predict(toks, CaseTagger, ["toks"], "array<struct<tag:string,score:double>>", out="tags")
    flat = tagged.select("prompt_id", F.posexplode(F.arrays_zip("toks", "tags")).alias("pos", "z")).select(
        "prompt_id", "pos", F.col("z.toks").alias("token"), F.col("z.tags.tag").alias("tag"), F.col("z.tags.score").alias("score")
    )
    return scoring.group_entities(flat, "prompt_id").select("prompt_id", "entity", "word", "start", "end", "score")


def validate_prompts(prompts: DataFrame, files: DataFrame) -> DataFrame:
    """Adds ``task_name`` (normalised), ``valid`` and ``reason`` to every prompt."""
    media = files.select(F.col("path").alias("__media"))
    t = _task()
    joined = prompts.join(media, F.col("text") == F.col("__media"), "left")
    reason = (
        F.when(F.col("task").isNull(), "missing task")
        .when(~t.isin(*TASKS), "unknown task")
        .when(t.isin(*MEDIA_TASKS) & F.col("__media").isNull(), "media file not found")
        .when(F.col("text").isNull(), "missing input")
        .when((t == "question-answering") & (F.col("question").isNull() | F.col("context").isNull()), "missing question or context")
        .when((t == "zero-shot-classification") & (F.coalesce(F.size("candidate_labels"), F.lit(0)) <= 0), "no candidate labels")
        .when((t == "fill-mask") & ~F.col("text").contains(tokens.MASK), "no mask token")
    )
    return joined.withColumn("task_name", t).withColumn("reason", reason).withColumn("valid", reason.isNull()).drop("__media")


RESULT_SCHEMA = "prompt_id long, task string, valid boolean, reason string, rank int, label string, score double, text string, start int, end int"


def task_rows(df: DataFrame, task: str | Column, **values: str) -> DataFrame:
    """Rows of the common result schema for valid prompts; columns not named in ``values`` are null."""
    fields = [f.strip().split(" ") for f in RESULT_SCHEMA.split(",")]
    given = {"prompt_id": F.col("prompt_id"), "task": F.lit(task) if isinstance(task, str) else task, "valid": F.lit(True)} | {k: F.col(v) for k, v in values.items()}
    return df.select(*[given.get(name, F.lit(None)).cast(kind).alias(name) for name, kind in fields])


def run_inference_tasks(spark: SparkSession, data_dir: str, make_classifier=make_sentiment_model) -> DataFrame:
    """Validate each prompt's task and inputs, then answer the valid ones by their task.

    One long table. Invalid prompts carry their reason. Text classification uses the caller's
    classifier over two labels; zero-shot prompts give ranked candidates, named entities and
    question answering give spans, masked texts give ranked words. Valid prompts of other tasks
    have no result and say that there is no model for them.
    """
    checked = validate_prompts(read_table(spark, data_dir, "prompts"), read_table(spark, data_dir, "raw_files"))
    task, ok = F.col("task_name"), checked.where("valid")
    classified = ("text-classification", "sentiment-analysis")
    answered = (*classified, "zero-shot-classification", "ner", "fill-mask", "question-answering")
    invalid = task_rows(checked.where(~F.col("valid")), task, reason="reason").withColumn("valid", F.lit(False))
    unanswered = task_rows(ok.where(~task.isin(*answered)).withColumn("why", F.lit("no model for this task")), task, reason="why")

    ids = _prompt_ids(spark, data_dir, ok.where(task.isin(*classified)).select("prompt_id", "task_name", "text"))
    scored = scoring.predict(ids, make_classifier, ["ids"], "array<float>", out="logits").select("prompt_id", "task_name", softmax(F.col("logits")).alias("probs"))
    best = F.array_position("probs", F.array_max("probs")).cast("int") - 1
    labels = scored.select("prompt_id", "task_name", F.lit(1).alias("rank"), F.get(F.array(*map(F.lit, SENTIMENT_LABELS)), best).alias("label"), F.get("probs", best).alias("score"))
    fills = language.fill_masks(ok.where(task == "fill-mask"), "prompt_id", "text", F.coalesce("top_k", F.lit(5)), language.follower_counts(corpus_sentences(spark, data_dir), "sentence"))
    answers = language.best_sentences(ok.where(task == "question-answering"), "prompt_id", "question", "context")
    results = [
        unanswered,
        task_rows(labels, task, rank="rank", label="label", score="score"),
        task_rows(zero_shot_rank(spark, data_dir), "zero-shot-classification", rank="rank", label="label", score="score"),
        task_rows(group_entities(spark, data_dir), "ner", label="entity", score="score", text="word", start="start", end="end"),
        task_rows(fills, "fill-mask", rank="rank", label="token", score="score", text="filled"),
        task_rows(answers, "question-answering", score="score", text="answer", start="start", end="end"),
    ]
    return reduce(DataFrame.unionByName, results, invalid)
