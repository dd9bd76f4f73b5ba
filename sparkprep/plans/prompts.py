"""Jobs that answer prompts from the tables themselves, without a pretrained model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkprep.operators import generate, language, nearest, subwords, summaries, word_vectors
from sparkprep.operators.features import well_formed
from sparkprep.operators.tokens import tokenize
from sparkprep.session import new_output_dir, work_dir
from sparkprep.sources.png import decode_pngs, mean_colour
from sparkprep.sources.tables import read_table


def prompts_of(spark: SparkSession, data_dir: str, task: str) -> DataFrame:
    return read_table(spark, data_dir, "prompts").where(F.trim("task") == task)


def corpus_sentences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both sentences of every pair, exact repeated rows once."""
    pairs = read_table(spark, data_dir, "sentence_pairs").distinct()
    return pairs.select(F.explode(F.array("sentence1", "sentence2")).alias("sentence")).where(F.col("sentence").isNotNull())


def fill_masked_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """The likeliest words for each masked prompt, five unless it asks for another number."""
    followers = language.follower_counts(corpus_sentences(spark, data_dir), "sentence")
    return language.fill_masks(prompts_of(spark, data_dir, "fill-mask"), "prompt_id", "text", F.coalesce("top_k", F.lit(5)), followers)


def answer_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The best-matching sentence of each question's context, with its place and score."""
    return language.best_sentences(prompts_of(spark, data_dir, "question-answering"), "prompt_id", "question", "context")


def continue_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three continuations of each text-generation prompt within its length limit, 50 tokens unless it names another."""
    followers = language.follower_counts(corpus_sentences(spark, data_dir), "sentence")
    return generate.continue_texts(prompts_of(spark, data_dir, "text-generation"), "prompt_id", "text", F.coalesce("max_length", F.lit(50)), followers)


def classify_prompted_images(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Name the class of each image file that an image-classification prompt points to, or say why it has none.

    The classifier knows the mean colour of each class over the complete training images; it is
    stored under ``out`` and read from there. Each file is decoded once, however many prompts name it.
    """
    out = out or new_output_dir(spark, "colour-classifier")
    images = read_table(spark, data_dir, "images").where((F.col("split") == "train") & F.col("label").isNotNull() & well_formed())
    nearest.fit_class_means(images.select("label", mean_colour("pixels").alias("colour")), "colour", "label", 3).write.parquet(f"{out}/model")

    asked = prompts_of(spark, data_dir, "image-classification").select("prompt_id", F.col("text").alias("path"))
    files = read_table(spark, data_dir, "media_files").join(asked.select("path").distinct(), "path", "left_semi")
    colours = decode_pngs(files.select("path", "content")).select("path", mean_colour("pixels").alias("colour"))
    classed = nearest.nearest_class(colours.where(F.col("colour").isNotNull()), "path", "colour", spark.read.parquet(f"{out}/model"))
    names = read_table(spark, data_dir, "class_names").where(F.col("dataset") == "images").select(F.col("label_id").alias("label"), "label_name").dropDuplicates(["label"])
    known = files.select("path", F.lit(True).alias("found")).join(classed, "path", "left").join(names, "label", "left")
    error = F.when(F.col("found").isNull(), "missing").when(F.col("label").isNull(), "unreadable")
    return asked.join(known, "path", "left").select("prompt_id", "label_name", "score", error.alias("error"))


def corpus_word_vectors(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Word vectors learned from the sentence corpus, stored under ``out`` for reuse."""
    out = out or new_output_dir(spark, "corpus-word-vectors")
    word_vectors.learn_word_vectors(corpus_sentences(spark, data_dir), "sentence").write.parquet(out)
    return spark.read.parquet(out)


def extract_text_features(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """One vector per token of each feature-extraction prompt."""
    return word_vectors.vectors_of_texts(prompts_of(spark, data_dir, "feature-extraction"), "prompt_id", "text", corpus_word_vectors(spark, data_dir, out))


def tokenize_subwords(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Every prompt text in pieces of a vocabulary learned from the sentence corpus, which is stored under ``out``."""
    work_dir(spark)
    out = out or new_output_dir(spark, "subwords")
    pieces = subwords.learn_pieces(corpus_sentences(spark, data_dir), "sentence")
    spark.createDataFrame([(n, p) for n, p in enumerate(pieces)], "piece_id int, piece string").write.parquet(f"{out}/vocabulary")
    texts = read_table(spark, data_dir, "prompts").where(F.col("text").isNotNull())
    return texts.select("prompt_id", subwords.pieces_of(tokenize(F.col("text")), pieces).alias("pieces"))


def summarize_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document in at most 100 tokens of its most central sentences."""
    return summaries.summarize(read_table(spark, data_dir, "documents"), "doc_id", "text")
