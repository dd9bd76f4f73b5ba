"""Training jobs: specimen, image and sentence-pair classifiers, model save and reload."""

from __future__ import annotations

import numpy as np
from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkprep.operators import features, metrics, tokens, train
from sparkprep.operators.features import channel_sums
from sparkprep.plans import images as image_jobs
from sparkprep.plans import specimens as specimen_jobs
from sparkprep.plans import text as text_jobs
from sparkprep.session import new_output_dir
from sparkprep.sources.tables import read_table

PAIR_EPOCHS = 3


# ------------------------------------------------------------------ specimens

def fit_specimen_classifier(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Logistic regression of class on one-hot features; held-out rows scored."""
    out = out or new_output_dir(spark, "specimen-model")
    data = specimen_jobs.prepare_specimen_dataset(spark, data_dir, out=f"{out}/dataset")
    model = train.fit_logistic(data.where(F.col("split") == "train"), "features", "label", family="binomial")
    model.write().overwrite().save(f"{out}/model")
    scored = train.score_logistic(model, data.where(F.col("split") != "train"), "features")
    return scored.select("specimen_id", "split", "predicted", F.get(F.col("probs"), 1).alias("prob_p"))


def score_with_stored(rows: DataFrame, model: str, encoder: str) -> DataFrame:
    """Score raw specimen rows with nothing but a stored model and its stored encoder."""
    scored = train.score_logistic(LogisticRegressionModel.load(model), specimen_jobs.encode_stored(rows, encoder), "features")
    return scored.select("specimen_id", F.col("predicted").alias("predicted_reloaded"), F.get(F.col("probs"), 1).alias("prob_p_reloaded"))


def save_and_reload_model(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Fit, store the classifier with its category and label tables, reload and rescore.

    One row per held-out specimen with the probability from the fitted and from the
    reloaded model and whether the two predictions agree.
    """
    out = out or new_output_dir(spark, "specimen-model")
    data = specimen_jobs.prepare_specimen_dataset(spark, data_dir, out=f"{out}/dataset")
    model = train.fit_logistic(data.where(F.col("split") == "train"), "features", "label", family="binomial")
    model.write().overwrite().save(f"{out}/model")
    held = data.where(F.col("split") != "train")
    first = train.score_logistic(model, held, "features").select("specimen_id", "split", "predicted", F.get(F.col("probs"), 1).alias("prob_p"))
    raw = specimen_jobs.classed_specimens(spark, data_dir).join(held.select("specimen_id"), "specimen_id", "left_semi")
    second = score_with_stored(raw, f"{out}/model", f"{out}/dataset")
    both = first.join(second, "specimen_id")
    return both.withColumn("identical", (F.col("predicted") == F.col("predicted_reloaded")) & (F.abs(F.col("prob_p") - F.col("prob_p_reloaded")) <= 1e-12))


def score_new_specimens(spark: SparkSession, data_dir: str, out: str | None = None, cut_off: str = "2026-10-01 00:00:00") -> DataFrame:
    """Fit on the specimens collected before the cut-off, then classify those collected since.

    Categories, labels and model are stored under ``out``, and scoring uses nothing else. A
    specimen with a value that no training row has is not scored; ``unseen`` names its columns.
    """
    out = out or new_output_dir(spark, "specimen-classifier")
    before = F.col("collected_at") < F.lit(cut_off).cast("timestamp_ntz")
    known = specimen_jobs.classed_specimens(spark, data_dir).where(before & F.col("class").isin("e", "p"))
    features.category_table(known, specimen_jobs.NOMINAL).write.parquet(f"{out}/categories")
    features.label_table(known, "class").write.parquet(f"{out}/labels")
    positions = [f"__at{j}" for j in range(len(specimen_jobs.NOMINAL))]
    placed = features.with_positions(known, spark.read.parquet(f"{out}/categories"), specimen_jobs.NOMINAL)
    labelled = placed.join(spark.read.parquet(f"{out}/labels").withColumnRenamed("label_value", "class"), "class")
    train.fit_sparse_logistic(labelled, positions, "label_id").write().save(f"{out}/model")
    return classify_by_stored(specimen_jobs.specimens(spark, data_dir).where(~before), out)


def classify_by_stored(rows: DataFrame, folder: str) -> DataFrame:
    """Class, probability of 'p' and unseen columns of raw specimens, by the tables and model stored in a folder."""
    spark, cols = rows.sparkSession, specimen_jobs.NOMINAL
    placed = features.with_positions(rows.select("specimen_id", *cols), spark.read.parquet(f"{folder}/categories"), cols)
    unseen = F.array_compact(F.array(*[F.when(F.col(f"__at{j}").isNull(), F.lit(c)) for j, c in enumerate(cols)]))
    ready = placed.withColumn("unseen", unseen).fillna(0, [f"__at{j}" for j in range(len(cols))])
    scored = train.score_sparse_logistic(PipelineModel.load(f"{folder}/model"), ready)
    names = {r["label_id"]: r["label_value"] for r in spark.read.parquet(f"{folder}/labels").collect()}  # two classes
    prob = F.when(F.size("unseen") == 0, F.col("prob"))
    predicted = F.when(prob > 0.5, names.get(1)).when(prob.isNotNull(), names.get(0))
    return scored.select("specimen_id", predicted.alias("predicted"), prob.alias("prob_p"), "unseen")


# ------------------------------------------------------------------ images

def _image_features(df: DataFrame) -> DataFrame:
    """Per-channel mean and deviation of each normalised tensor, as a small feature vector."""
    plane = F.col("height") * F.col("width")
    sums = df.select("*", *channel_sums(F.col("tensor"), 3, plane))
    n = plane.cast("double")
    feats = []
    for c in range(3):
        mean = F.col(f"s{c}") / n
        feats.append(mean)
        feats.append(F.sqrt(F.greatest(F.col(f"ss{c}") / n - mean * mean, F.lit(0.0))))
    return sums.withColumn("features", F.array(*feats)).drop(*[f"s{c}" for c in range(3)], *[f"ss{c}" for c in range(3)])


def train_image_classifier(spark: SparkSession, data_dir: str, out: str | None = None, report: list | None = None) -> DataFrame:
    """Multinomial logistic regression on normalised pixels' channel statistics.

    Trains on labelled, well-formed training images; predicts every well-formed test
    image; saves the model and writes the test accuracy (correct, total, ratio).
    """
    out = out or new_output_dir(spark, "image-model")
    imgs = features.image_to_tensor(image_jobs.images(spark, data_dir))
    imgs = imgs.withColumn("tensor", features.normalize_channels(F.col("tensor"), image_jobs.CHANNEL_MEAN, image_jobs.CHANNEL_STD, F.col("height") * F.col("width")))
    feats = _image_features(imgs).select("image_id", "split", "label", "features")
    model = train.fit_logistic(feats.where((F.col("split") == "train") & F.col("label").isNotNull()), "features", "label", max_iter=100, reg=1e-3, family="multinomial", tol=1e-4)
    model.write().overwrite().save(f"{out}/model")
    scored = train.score_logistic(model, feats.where(F.col("split") == "test"), "features")
    acc = train.held_out_accuracy(scored)
    acc.write.mode("errorifexists").parquet(f"{out}/test_accuracy")
    if report is not None:
        report.append(spark.read.parquet(f"{out}/test_accuracy").first().asDict())
    names = (
        read_table(spark, data_dir, "class_names").where(F.col("dataset") == "images")
        .select(F.col("label_id").alias("predicted"), "label_name").dropDuplicates(["predicted"])
    )
    return scored.join(names, "predicted", "left").select("image_id", F.col("predicted").alias("predicted_label"), "label_name")


# ------------------------------------------------------------------ sentence pairs

def pair_features(df: DataFrame) -> list:
    """Overlap features of two id arrays ``a`` and ``b`` (specials excluded)."""
    sa, sb = F.array_distinct("a"), F.array_distinct("b")
    inter = F.size(F.array_intersect(sa, sb)).cast("double")
    union = F.size(F.array_union(sa, sb)).cast("double")
    la, lb = F.size("a").cast("double"), F.size("b").cast("double")
    jaccard = F.when(union > 0, inter / union).otherwise(F.lit(0.0))
    cover = F.when(F.least(F.size(sa), F.size(sb)) > 0, inter / F.least(F.size(sa), F.size(sb)).cast("double")).otherwise(F.lit(0.0))
    ratio = F.when(F.greatest(la, lb) > 0, F.least(la, lb) / F.greatest(la, lb)).otherwise(F.lit(1.0))
    return [jaccard, cover, ratio]


FEATURE_NAMES = ["jaccard", "coverage", "length_ratio"]


def features_of_pairs(pairs: DataFrame, vocab: DataFrame) -> DataFrame:
    """The classifier's features of raw sentence pairs, encoded and truncated as for training; a missing sentence is empty."""
    ids = tokens.attach_ids(pairs, "pair_id", {"sentence1": "a", "sentence2": "b"}, vocab)
    a, b, _ = tokens.truncate_pair(F.col("a"), F.col("b"), text_jobs.MAX_LENGTH)
    cut = ids.select("pair_id", "split", "label", a.alias("a"), b.alias("b"))
    return cut.select("pair_id", "split", "label", *[x.alias(n) for x, n in zip(pair_features(cut), FEATURE_NAMES)])


def finetune_pair_classifier(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Three epochs of training on encoded training pairs; validation accuracy and F1 per epoch.

    The model is a logistic classifier over token-overlap features of the two sentences.
    Each epoch is one Newton step whose gradient and Hessian are summed over all training
    batches of eight; the loss of every batch at the start of the epoch is logged.
    Every labelled validation pair is predicted, also one without a second sentence.
    The weights are saved with the vocabulary they were encoded with.
    """
    out = out or new_output_dir(spark, "pair-model")
    data = text_jobs.prepare_pair_dataset(spark, data_dir)
    # recover the sentence id arrays (without specials) from the encoded pair
    sep = F.array_position(F.col("input_ids"), 3).cast("int")
    real = F.aggregate(F.col("attention_mask"), F.lit(0), lambda acc, x: acc + x)
    data = data.withColumn("a", F.slice("input_ids", 2, sep - 2)).withColumn("b", F.slice("input_ids", sep + 1, real - sep - 1))
    xs_cols = pair_features(data)
    # the epochs read these few numbers per pair many times: store them once
    data = data.select("pair_id", "split", "batch_id", "label", *[x.alias(n) for x, n in zip(xs_cols, FEATURE_NAMES)]).checkpoint(eager=True)
    train_rows = data.where((F.col("split") == "train") & F.col("label").isNotNull())
    held_out = text_jobs.distinct_pairs(spark, data_dir).where((F.col("split") == "validation") & F.col("label").isNotNull())
    valid = features_of_pairs(held_out, read_table(spark, data_dir, "vocab")).checkpoint(eager=True)
    xs = [F.col(n) for n in FEATURE_NAMES]
    w = np.zeros(len(FEATURE_NAMES) + 1)
    results = []
    losses = []
    for epoch in range(1, PAIR_EPOCHS + 1):
        p = train.logistic_prob(w, xs)
        y = F.col("label").cast("double")
        step_loss = -(y * F.log(F.greatest(p, F.lit(1e-12))) + (1 - y) * F.log(F.greatest(1 - p, F.lit(1e-12))))
        losses.append(
            train_rows.groupBy("batch_id").agg(F.avg(step_loss).alias("loss")).withColumn("epoch", F.lit(epoch))
        )
        w, _ = train.newton_epoch(train_rows, xs, F.col("label"), w)
        pred = (train.logistic_prob(w, xs) >= 0.5).cast("int")
        counts = valid.agg(*metrics.binary_counts(pred, F.col("label"))).withColumn("epoch", F.lit(epoch))
        results.append(counts)
    log = losses[0]
    for extra in losses[1:]:
        log = log.unionByName(extra)
    log.select("epoch", F.col("batch_id").alias("step"), "loss").write.mode("errorifexists").parquet(f"{out}/loss_log")
    train.save_weights(spark, f"{out}/model/weights", w, FEATURE_NAMES)
    read_table(spark, data_dir, "vocab").write.mode("errorifexists").parquet(f"{out}/model/vocab")
    allc = results[0]
    for extra in results[1:]:
        allc = allc.unionByName(extra)
    return metrics.binary_from_counts(allc).select(F.col("epoch").cast("int"), "n", "accuracy", "f1")


def score_held_out_pairs(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Train the pair classifier, load it again and predict every validation and test pair, labelled or not.

    Scoring uses only the weights and the vocabulary stored under ``out``.
    """
    out = out or new_output_dir(spark, "pair-model")
    finetune_pair_classifier(spark, data_dir, out)
    held_out = text_jobs.distinct_pairs(spark, data_dir).where(F.col("split").isin("validation", "test"))
    rows = features_of_pairs(held_out, spark.read.parquet(f"{out}/model/vocab"))
    prob = train.logistic_prob(train.load_weights(spark, f"{out}/model/weights"), [F.col(n) for n in FEATURE_NAMES])
    scored = rows.select("pair_id", "split", prob.alias("prob")).withColumn("predicted", (F.col("prob") > 0.5).cast("int"))
    names = read_table(spark, data_dir, "class_names").where(F.col("dataset") == "sentence_pairs").dropDuplicates(["label_id"])
    named = scored.join(names.select(F.col("label_id").alias("predicted"), "label_name"), "predicted", "left")
    return named.select("pair_id", "split", "predicted", "label_name", "prob")
