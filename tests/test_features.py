"""Encodings, exact splits, batches and image tensors."""

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from sparkprep.functions.parts import PART_BYTES
from sparkprep.operators import batches, features, train
from sparkprep.plans import images, specimens, training


def test_label_table_sorts_by_value(spark):
    df = spark.createDataFrame([("10",), ("2",), ("10",), (None,)], "c string")
    table = {r.label_value: r.label_id for r in features.label_table(df, "c").collect()}
    assert table == {"10": 0, "2": 1}


@pytest.mark.parametrize("n,sizes", [(10, (7, 1, 2)), (1500, (1050, 225, 225)), (1, (0, 0, 1))])
def test_exact_split_sizes(spark, n, sizes):
    df = spark.range(n).withColumnRenamed("id", "k").repartition(3)
    split = features.exact_split(df, "k", seed=0)
    counts = {r.split: r["count"] for r in split.groupBy("split").count().collect()}
    assert (counts.get("train", 0), counts.get("validation", 0), counts.get("test", 0)) == sizes


def test_split_does_not_depend_on_partitioning(spark):
    a = features.exact_split(spark.range(500).withColumnRenamed("id", "k").repartition(1), "k")
    b = features.exact_split(spark.range(500).withColumnRenamed("id", "k").repartition(9), "k")
    assert sorted(a.collect()) == sorted(b.collect())


def test_one_hot_null_last(spark):
    df = spark.createDataFrame([(1, "b"), (2, None), (3, "a")], "id long, c string")
    cats = features.category_table(df, ["c"])
    assert [(r["column"], r["category"]) for r in cats.orderBy("cat_pos").collect()] == [("c", "a"), ("c", "b"), ("c", None)]
    rows = features.one_hot_long(df, "id", cats, ["c"]).where("value = 1.0").collect()
    assert sorted((r.id, r.feature) for r in rows) == [(1, "c_b"), (2, "c_nan"), (3, "c_a")]


def test_pad_to_batch(spark):
    rows = [(0, 0, [1] * 3), (1, 0, [1] * 5), (2, 1, [1] * 2)]
    df = spark.createDataFrame(rows, "i long, batch_id long, input_ids array<int>")
    df = df.withColumn("token_type_ids", F.array_repeat(F.lit(0), F.size("input_ids"))).withColumn("attention_mask", F.array_repeat(F.lit(1), F.size("input_ids")))
    out = batches.pad_to_batch(df, ["batch_id"]).orderBy("i").collect()
    assert [len(r.input_ids) for r in out] == [5, 5, 2]
    assert out[0].attention_mask == [1, 1, 1, 0, 0]


def test_shuffle_epochs_are_permutations(spark):
    df = spark.range(50).withColumnRenamed("id", "k")
    pos = batches.shuffle_epochs(df, "k", seed=0, epochs=3).collect()
    for e in (1, 2, 3):
        assert sorted(r.position for r in pos if r.epoch == e) == list(range(50))
    orders = [tuple(r.k for r in sorted((r for r in pos if r.epoch == e), key=lambda r: r.position)) for e in (1, 2)]
    assert orders[0] != orders[1]


def test_permutations_of_any_size(spark):
    """Every number is taken once, and no place is much likelier than another."""
    sizes = spark.range(1, 40).withColumnRenamed("id", "n").withColumn("i", F.explode(F.sequence(F.lit(0), F.col("n") - 1)))
    taken = batches.permute(sizes, "i", "n", [F.lit(7)]).groupBy("n").agg(F.sort_array(F.collect_list("i")).alias("all"))
    assert all(r["all"] == list(range(r["n"])) for r in taken.collect())
    epochs = spark.range(4000).withColumn("i", F.explode(F.sequence(F.lit(0), F.lit(10)))).withColumn("start", F.col("i")).withColumn("n", F.lit(11))
    places = batches.permute(epochs, "i", "n", [F.col("id")]).groupBy("start", "i").count().collect()
    assert len(places) == 121 and all(250 < r["count"] < 480 for r in places)


def _numpy_tensors(path, train_only=False):
    d = pd.read_parquet(path)
    if train_only:
        d = d[d.split == "train"]
    d = d[d.pixels.apply(lambda b: b is not None) & (d.pixels.str.len() == d.height * d.width * d.channels)]
    return {
        r.image_id: np.frombuffer(r.pixels, np.uint8).reshape(r.height, r.width, r.channels).transpose(2, 0, 1).ravel() / 255.0
        for r in d.itertuples()
    }


def test_image_tensors_and_stats(spark, odd):
    want = _numpy_tensors(f"{odd}/images.parquet")
    got = {r.image_id: np.array(r.tensor) for r in images.image_to_tensor(spark, odd).collect()}
    assert set(got) == set(want)
    for k in want:
        assert np.allclose(got[k], want[k], atol=1e-6)
    train = _numpy_tensors(f"{odd}/images.parquet", train_only=True)
    stack = np.stack(list(train.values())).reshape(len(train), 3, -1)
    stats = {r.channel: r for r in images.channel_stats(spark, odd).collect()}
    for c in range(3):
        assert stats[c].mean == pytest.approx(stack[:, c, :].mean(), rel=1e-6)
        assert stats[c].std == pytest.approx(stack[:, c, :].std(ddof=1), rel=1e-5)


def test_tensors_leave_the_worker_in_small_parts():
    pixels = [np.random.default_rng(i).integers(0, 256, 3072, np.uint8).tobytes() for i in range(2000)]
    batch = tuple(map(pd.Series, (pixels, [32] * 2000, [32] * 2000, [3] * 2000)))
    parts = list(features.decode_chw.func(iter([batch])))
    assert sum(len(p) for p in parts) == 2000 and max(sum(t.nbytes for t in p) for p in parts) <= PART_BYTES + 12288
    last = np.frombuffer(pixels[-1], np.uint8).reshape(32, 32, 3).transpose(2, 0, 1).ravel() / 255.0
    assert np.allclose(parts[-1].iloc[-1], last, atol=1e-6)


def test_normalize_inverse_round_trip(spark, sf001):
    rows = images.normalize_channels(spark, sf001).limit(5).collect()
    t = {r.image_id: np.array(r.inverse_tensor) for r in rows}
    raw = {r.image_id: np.array(r.tensor) for r in images.image_to_tensor(spark, sf001).collect()}
    for k, v in t.items():
        assert np.allclose(v, raw[k], atol=1e-5)


def test_specimen_dataset(spark, sf01):
    data = specimens.prepare_specimen_dataset(spark, sf01)
    d = pd.read_parquet(f"{sf01}/specimens.parquet")
    kept = d[d["class"].notna()]
    n = len(kept)
    hold = math.ceil(0.3 * n)
    counts = {r.split: r["count"] for r in data.groupBy("split").count().collect()}
    assert counts == {"test": math.ceil(hold / 2), "validation": hold - math.ceil(hold / 2), "train": n - hold}
    width = sum(kept[c].nunique() + int(kept[c].isna().any()) for c in specimens.NOMINAL)
    first = data.first()
    assert len(first.features) == width
    assert sum(first.features) == len(specimens.NOMINAL)
    assert set(r.label for r in data.select("label").distinct().collect()) == {0.0, 1.0}


def test_categories_without_number_limit(spark):
    """More categories than rows fit in one constant: positions, sparse model and dense vector agree."""
    n = 120_000
    df = spark.range(n).select(F.col("id"), F.format_string("c%06d", "id").alias("name"), F.when(F.col("id") % 2 == 0, "even").alias("side"), (F.col("id") % 2).alias("label"))
    categories = features.category_table(df, ["name", "side"]).checkpoint()
    placed = features.with_positions(df, categories, ["name", "side"])
    assert placed.where("__at0 = id AND __at1 = id % 2").count() == n
    model = train.fit_sparse_logistic(placed, ["__at0", "__at1"], "label")
    assert train.score_sparse_logistic(model, placed).where("(prob > 0.5) = (label = 1)").count() == n
    one = placed.where("id = 70001").select(features.one_hot_vector(categories, ["name", "side"]).alias("v")).first()["v"]
    assert len(one) == n + 2 and [i for i, x in enumerate(one) if x] == [70001, n + 1]


def test_new_specimens_with_unseen_values_are_named_not_scored(spark, tmp_path):
    """Made-up specimens: the scent tells the class; later rows bring a new scent and a missing habitat."""
    cols = specimens.NOMINAL
    row = lambda i, kind, scent, month, habitat="woods": (i, kind, *["x" if c not in ("scent", "habitat") else scent if c == "scent" else habitat for c in cols], f"2026-{month:02d}-01 00:00:00")
    rows = [row(i, " P" if i % 2 else "e", "foul" if i % 2 else "none", 1 + i % 9) for i in range(60)]
    rows += [row(100, None, "foul", 10), row(101, "e", "none", 11), row(102, "e", "new", 12, None), row(103, None, "other", 3)]
    df = spark.createDataFrame(rows, "specimen_id long, class string, " + ", ".join(f"{c} string" for c in cols) + ", at string")
    df.withColumn("collected_at", F.col("at").cast("timestamp_ntz")).drop("at").write.parquet(str(tmp_path / "specimens.parquet"))
    got = {r.specimen_id: r for r in training.score_new_specimens(spark, str(tmp_path), str(tmp_path / "out")).collect()}
    assert {i: (r.predicted, r.unseen) for i, r in got.items()} == {100: ("p", []), 101: ("e", []), 102: (None, ["scent", "habitat"])}
    assert got[100].prob_p > 0.5 > got[101].prob_p and got[102].prob_p is None
