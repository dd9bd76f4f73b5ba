"""String parsing and splitting operators on the hand-worked values, under ANSI mode."""

import pytest
from sparkprep.operators.columns import standard_name, standardised_names


def _one(spark, values, fn, out):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i long, s string")
    return [r[out] for r in fn(df).orderBy("i").collect()]


def test_standard_names():
    assert standard_name(" Unit  Price ") == "unit_price"
    assert standard_name("A-B") == "a-b"
    assert standard_name("Public Sector") == "public_sector"
    with pytest.raises(ValueError):
        standardised_names(["A B", "a_b"])
