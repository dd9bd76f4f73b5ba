"""Streaming jobs restart from their checkpoints and end equal to the batch jobs."""

import tempfile

from pyspark.sql import functions as F
from sparkprep.plans import ledger
from sparkprep.streaming import row_rules


def _land(df, folder, parts):
    df.repartition(parts).write.parquet(folder)


def test_row_rules_stream_equals_batch_after_restart(spark, odd):
    base = tempfile.mkdtemp(prefix="stream-test-")
    led = ledger.load_ledger(spark, odd)
    first, second = led.where("row_no % 2 = 0"), led.where("row_no % 2 = 1")
    _land(first, f"{base}/in/w0", 3)
    def run():
        stream = spark.readStream.schema(led.schema).option("maxFilesPerTrigger", 1).option("recursiveFileLookup", "true").parquet(f"{base}/in")
        row_rules.start(stream, ledger.ID, ledger.NUMERIC, ledger.STRINGS, f"{base}/out", f"{base}/ck").awaitTermination()
    run()
    _land(second, f"{base}/in/w1", 2)
    run()
    run()  # a restart with nothing new changes nothing
    got = row_rules.issues_table(spark, f"{base}/out")
    want = ledger.ledger_issues(led).where(F.col("rule_order").isin(3, 4, 6, 7, 8)).select(*row_rules.ISSUE_COLUMNS)
    assert got.count() == want.count()
    assert got.exceptAll(want).count() == 0
