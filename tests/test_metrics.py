"""Probabilities, predictions, losses and metrics on hand-worked values and brute force."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from sparkprep.functions import arrays


def test_softmax_argmax_cross_entropy(spark):
    df = spark.createDataFrame([([1.0, 3.0, 3.0], 0), ([1e30, 1e30], 1), ([1.0, float("nan")], 0), (None, 0)], "z array<float>, y int")
    rows = df.select(arrays.softmax(F.col("z")).alias("p"), arrays.argmax(F.col("z")).alias("a"), (arrays.logsumexp(F.col("z")) - F.get("z", F.col("y"))).alias("ce")).collect()
    assert rows[0].p == pytest.approx([0.063379, 0.468311, 0.468311], abs=1e-6)
    assert rows[0].a == 1
    assert rows[0].ce == pytest.approx(2.758624, abs=1e-6)
    assert rows[1].p == pytest.approx([0.5, 0.5])
    assert all(np.isnan(v) for v in rows[2].p) and rows[2].a == 1
    assert rows[3].p is None and rows[3].a is None


def _pred_frame(path):
    d = pd.read_parquet(path)
    d = d[d.logits.notna()]
    return d
