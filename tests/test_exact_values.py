"""Values that must come through unchanged: long numbers, leading zeros, NaN losses."""

import math
import tempfile

from pyspark.sql import functions as F

from sparkprep.functions.arrays import softmax
from sparkprep.functions.text import digit_pieces
from sparkprep.operators import ordered, types
from sparkprep.plans import ledger
from sparkprep.streaming import running_loss


def test_integers_too_long_for_a_number_type_stay_text(spark):
    df = spark.createDataFrame([("1", "7"), ("1234567890123456789012345", "8")], "a string, b string")
    got = types.typed(df)
    assert dict(got.dtypes) == {"a": "string", "b": "bigint"}
    assert {r["a"] for r in got.collect()} == {"1", "1234567890123456789012345"}


def test_suggested_digits_keep_leading_zeros(spark, odd):
    row = ledger.load_ledger(spark, odd).limit(1).withColumn("birthday", F.lit("01-02-1990"))
    issue = ledger.ledger_issues(row).where("col = 'birthday' AND rule_order = 7").first()
    assert issue["sugg_val"] == "01"


def test_softmax_of_many_classes(spark):
    row = spark.range(200).select(softmax(F.transform(F.sequence(F.lit(1), F.lit(1000)), lambda i: (i % 7).cast("float"))).alias("p")).first()
    total = sum(math.exp(i % 7) for i in range(1, 1001))
    assert len(row["p"]) == 1000 and abs(row["p"][5] - math.exp(6) / total) < 1e-12


def test_digit_pieces(spark):
    row = spark.createDataFrame([("a12b3",)], "s string").select(digit_pieces(F.col("s")).alias("p")).first()
    assert row["p"] == ["a", "12", "b", "3", ""]


def test_drop_duplicates_of_whole_rows_needs_no_join(spark):
    df = spark.createDataFrame([(3, "a", float("nan")), (1, "a", float("nan")), (2, None, 1.0)], "id int, t string, x double")
    got = ordered.drop_duplicates(df, "id")
    assert sorted(r["id"] for r in got.collect()) == [1, 2] and got.columns == df.columns
    assert "Join" not in got._jdf.queryExecution().toString()


def test_stream_keeps_undefined_losses(spark):
    df = spark.createDataFrame([("r", 1, s, float("nan") if s == 2 else 1.0) for s in range(8)], "run_id string, epoch int, step long, loss double")
    df = df.withColumn("logged_at", F.lit("2026-01-01 00:00:00").cast("timestamp_ntz"))
    base = tempfile.mkdtemp(prefix="loss-test-")
    df.write.parquet(f"{base}/in")
    running_loss.start(spark.readStream.schema(df.schema).parquet(f"{base}/in"), f"{base}/out", f"{base}/ck", every=4).awaitTermination()
    got = {r["block"]: r["mean_loss"] for r in running_loss.current_blocks(spark.read.parquet(f"{base}/out")).collect()}
    assert math.isnan(got[0]) and got[1] == 1.0
