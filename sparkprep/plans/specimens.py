"""Jobs over labelled field specimens: encodings, exact splits and feature vectors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkprep.operators import features
from sparkprep.session import new_output_dir
from sparkprep.sources.tables import read_table

NOMINAL = ["cap_shape", "cap_surface", "cap_color", "bruises", "scent", "gill_spacing", "gill_color", "stem_root", "ring_type", "habitat"]
SEED = 0


def specimens(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "specimens")


def one_hot_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Long-form indicators of the ten nominal columns (categories over the whole table)."""
    s = specimens(spark, data_dir)
    categories = stored_table(features.category_table(s, NOMINAL), new_output_dir(spark, "categories"))
    return features.one_hot_long(s, "specimen_id", categories, NOMINAL)


def label_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class labels as stored (case matters) to 0..k-1 in sorted order; null stays null."""
    s = specimens(spark, data_dir)
    labels = features.label_table(s, "class").withColumnRenamed("label_value", "class").withColumnRenamed("label_id", "label")
    return s.select("specimen_id", "class").join(labels, "class", "left").select("specimen_id", "label")


def split_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seeded 70/15/15 split of all specimens with exact sizes."""
    return features.exact_split(specimens(spark, data_dir).select("specimen_id"), "specimen_id", seed=SEED)


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """[cap_diameter, stem_height] as floats (nulls kept) and class 'e'/'p' as 0.0/1.0."""
    s = specimens(spark, data_dir)
    label = F.when(F.col("class") == "e", F.lit(0.0)).when(F.col("class") == "p", F.lit(1.0)).cast("float")
    vec = F.array(F.col("cap_diameter").cast("float"), F.col("stem_height").cast("float"))
    return s.select("specimen_id", vec.alias("features"), label.alias("label"))


def classed_specimens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Specimens with a class, which is trimmed and lower-cased."""
    return specimens(spark, data_dir).where(F.col("class").isNotNull()).withColumn("class", F.lower(F.trim(F.col("class"))))


def stored_table(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def encode_stored(rows: DataFrame, encoder: str) -> DataFrame:
    """Feature vectors and labels of raw rows, by the category and label tables stored under ``encoder``."""
    categories = rows.sparkSession.read.parquet(f"{encoder}/categories")
    labels = rows.sparkSession.read.parquet(f"{encoder}/labels").select(F.col("label_value").alias("class"), F.col("label_id").cast("float").alias("label"))
    encoded = features.with_positions(rows.select("specimen_id", "class", *NOMINAL), categories, NOMINAL)
    vectors = encoded.select("specimen_id", "class", features.one_hot_vector(categories, NOMINAL).alias("features"))
    return vectors.join(labels, "class", "left").select("specimen_id", "features", "label")


def prepare_specimen_dataset(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Float one-hot feature vectors, encoded labels and an exact seeded 70/15/15 split.

    Rows with a null class are dropped and classes are trimmed and lower-cased first.
    Writes the category table and the label table under ``out``.
    """
    out = out or new_output_dir(spark, "specimen-dataset")
    s = classed_specimens(spark, data_dir)
    features.category_table(s, NOMINAL).write.parquet(f"{out}/categories")
    features.label_table(s, "class").write.parquet(f"{out}/labels")
    split = features.exact_split(encode_stored(s, out), "specimen_id", seed=SEED)
    return split.select("specimen_id", "features", "label", "split")
