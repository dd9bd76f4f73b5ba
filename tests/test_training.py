"""Classifiers reach their held-out accuracy, and a reloaded model scores identically."""

from pyspark.sql import functions as F

from sparkprep.operators import train
from sparkprep.plans import specimens, training


def test_specimen_classifier_accuracy(spark, sf01):
    fit = training.fit_specimen_classifier(spark, sf01)
    labels = specimens.prepare_specimen_dataset(spark, sf01).select("specimen_id", "label")
    test = fit.join(labels, "specimen_id").where("split = 'test'")
    acc = test.agg(F.avg((F.col("predicted") == F.col("label")).cast("double"))).first()[0]
    assert acc >= 0.8
    assert fit.where((F.col("prob_p") < 0) | (F.col("prob_p") > 1)).count() == 0


def test_pair_classifier_epochs(spark, sf01):
    rows = {r.epoch: r for r in training.finetune_pair_classifier(spark, sf01).collect()}
    assert sorted(rows) == [1, 2, 3]
    assert rows[3].accuracy >= 0.75
    assert all(0 <= r.accuracy <= 1 and 0 <= r.f1 <= 1 for r in rows.values())


def test_reloaded_model_scores_identically(spark, sf01):
    out = training.save_and_reload_model(spark, sf01)
    assert out.count() > 0
    assert out.where(~F.col("identical")).count() == 0


def test_reloaded_scores_come_from_the_stored_encoder(spark, sf001, tmp_path):
    """Renaming the stored categories leaves every row without a known one, so scores change."""
    out = str(tmp_path / "model")
    training.fit_specimen_classifier(spark, sf001, out)
    rows = specimens.classed_specimens(spark, sf001)
    broken = str(tmp_path / "broken")
    spark.read.parquet(f"{out}/dataset/categories").withColumn("category", F.concat("category", F.lit("?"))).write.parquet(f"{broken}/categories")
    spark.read.parquet(f"{out}/dataset/labels").write.parquet(f"{broken}/labels")
    right, wrong = ({r["specimen_id"]: r["prob_p_reloaded"] for r in training.score_with_stored(rows, f"{out}/model", e).collect()} for e in (f"{out}/dataset", broken))
    assert right.keys() == wrong.keys() and right != wrong


def test_newton_recovers_planted_weights(spark):
    # made-up rows from a known logistic model: y = 1 when 2x - 1 + noise > 0
    df = spark.range(20000).selectExpr("rand(7) * 4 - 2 as x", "randn(11) as e").selectExpr("x", "cast(2 * x - 1 + e * 0.3 > 0 as int) as y")
    import numpy as np

    w = np.zeros(2)
    for _ in range(8):
        w, _ = train.newton_epoch(df, [F.col("x")], F.col("y"), w, ridge=0.0)
    # the boundary 2x - 1 = 0 sits at x = 0.5
    assert abs(-w[0] / w[1] - 0.5) < 0.05


def test_held_out_pairs_are_scored_by_the_stored_model(spark, tmp_path):
    """Made-up pairs: equivalent ones share their words. One has no second sentence, one stands there twice, one only differs in case."""
    same, other = ("tea and milk {0}", "milk and tea {0}"), ("tea and milk {0}", "a ship at sea {0}")
    rows = [(i, "train", *(t.format(w) for t, w in zip(same if i % 2 else other, (i % 7, i % 5))), i % 2) for i in range(200)]
    rows += [(900, "validation", "tea and milk 1", "milk and tea 1", 1), (901, "validation", "tea and milk", None, 0), (902, "test", " TEA and  Milk 1", "milk and tea 1", None)]
    rows += [(903, "test", "tea", "a ship at sea", None)] * 2
    words = ["[PAD]", "[UNK]", "[CLS]", "[SEP]", "[MASK]", "tea", "and", "milk", "a", "ship", "at", "sea", *map(str, range(7))]
    for name, table, schema in (
        ("sentence_pairs", rows, "pair_id long, split string, sentence1 string, sentence2 string, label int"),
        ("vocab", [(i, w, i < 5) for i, w in enumerate(words)], "token_id int, token string, special boolean"),
        ("class_names", [("sentence_pairs", 1, "equivalent"), ("images", 0, "no")], "dataset string, label_id int, label_name string"),
    ):
        spark.createDataFrame(table, schema).write.parquet(str(tmp_path / f"{name}.parquet"))
    got = {r.pair_id: r for r in training.score_held_out_pairs(spark, str(tmp_path)).collect()}
    assert {i: (r.split, r.predicted, r.label_name) for i, r in got.items()} == {
        900: ("validation", 1, "equivalent"), 901: ("validation", 0, None), 902: ("test", 1, "equivalent"), 903: ("test", 0, None)}
    assert got[900].prob == got[902].prob and all(0 <= r.prob <= 1 for r in got.values())
    assert {r.n for r in training.finetune_pair_classifier(spark, str(tmp_path)).collect()} == {2}
