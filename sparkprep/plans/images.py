"""Jobs over the 32×32 colour images: tensors, channel statistics, shuffles, batches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkprep.operators import batches, features
from sparkprep.operators.profile import overview, profile_by
from sparkprep.session import new_output_dir
from sparkprep.sources.tables import read_table

# Per-channel mean and deviation used to normalise image tensors (red, green, blue).
CHANNEL_MEAN = (0.4914, 0.4822, 0.4465)
CHANNEL_STD = (0.2470, 0.2435, 0.2616)
SEED = 0
EPOCHS = 5
IMAGE_BATCH = 4


def images(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "images")


def _plane():
    return F.col("height") * F.col("width")


def table_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Columns, types and row counts of the image table, overall and per split."""
    return overview(images(spark, data_dir), by="split")


def profile_by_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Column profiles of the image and sentence-pair tables, one block per split, to compare the splits."""
    tables = [profile_by(read_table(spark, data_dir, name), "split").select(F.lit(name).alias("dataset"), "*") for name in ("images", "sentence_pairs")]
    return tables[0].unionByName(tables[1])


def image_to_tensor(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.image_to_tensor(images(spark, data_dir)).select("image_id", "tensor")


def channel_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and sample deviation of each channel over well-formed training images."""
    train = images(spark, data_dir).where(F.col("split") == "train")
    return features.channel_stats(features.image_to_tensor(train))


def normalize_channels(spark: SparkSession, data_dir: str) -> DataFrame:
    t = features.image_to_tensor(images(spark, data_dir))
    fwd = features.normalize_channels(F.col("tensor"), CHANNEL_MEAN, CHANNEL_STD, _plane())
    t = t.withColumn("tensor", fwd)
    back = features.normalize_channels(F.col("tensor"), CHANNEL_MEAN, CHANNEL_STD, _plane(), inverse=True)
    return t.select("image_id", "tensor", back.alias("inverse_tensor"))


def shuffle_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """A fresh seeded permutation of the training images for each of five epochs."""
    train = images(spark, data_dir).where(F.col("split") == "train").select("image_id")
    return batches.shuffle_epochs(train, "image_id", SEED, EPOCHS).select("image_id", "epoch", "position")


def malformed_counts(raw: DataFrame) -> DataFrame:
    """How many images are dropped, by reason (null pixels or a wrong byte count)."""
    reason = F.when(F.col("pixels").isNull(), "null pixels").when(~features.well_formed(), "wrong length")
    return raw.select(reason.alias("reason")).where(F.col("reason").isNotNull()).groupBy("reason").agg(F.count(F.lit(1)).alias("n_images"))


def prepare_image_dataset(spark: SparkSession, data_dir: str, out: str | None = None, report: list | None = None) -> DataFrame:
    """Normalised channel-first tensors in seeded, shuffled batches of four per split and epoch.

    Malformed images (null pixels or a wrong byte count) are dropped; their counts by
    reason are written to ``<out>/malformed`` (and appended to ``report`` when given).
    """
    out = out or new_output_dir(spark, "image-dataset")
    raw = images(spark, data_dir)
    malformed_counts(raw).write.mode("errorifexists").parquet(f"{out}/malformed")
    if report is not None:
        report.extend(r.asDict() for r in spark.read.parquet(f"{out}/malformed").collect())
    t = features.image_to_tensor(raw)
    t = t.withColumn("tensor", features.normalize_channels(F.col("tensor"), CHANNEL_MEAN, CHANNEL_STD, _plane()))
    # shuffle light (id, split) rows, then attach each tensor once: sorting five copies
    # of every tensor through the range partitioning would move far more bytes
    ids = raw.where(features.well_formed()).select("image_id", "split")
    batched = batches.assign_batches(batches.shuffle_epochs(ids, "image_id", SEED, EPOCHS, groups=["split"]), IMAGE_BATCH)
    joined = batched.join(t.select("image_id", "label", "tensor"), "image_id")
    return joined.select("image_id", "split", "epoch", "batch_id", "batch_pos", "tensor", "label")
