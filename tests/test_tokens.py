"""Word tokenising, id lookup and pair truncation against plain-Python versions."""

import random

import pandas as pd
import regex
from pyspark.sql import functions as F

from sparkprep.operators import tokens


def _py_tokens(s):
    if s is None:
        return None
    out = []
    for m in regex.finditer(r"\[MASK\]|[\p{L}\p{N}]+|\S", s):
        t = m.group(0)
        out.append(t if t == "[MASK]" else t.lower())
    return out


def test_tokenize_odd_text(spark):
    # made-up strings exercising accents, no-break spaces and the mask literal
    df = spark.createDataFrame([("Ça va? [MASK]x 12,5",), ("",), (None,)], "t string")
    rows = df.select(tokens.tokenize(F.col("t")).alias("k")).collect()
    assert rows[0].k == ["ça", "va", "?", "[MASK]", "x", "12", ",", "5"]
    assert rows[1].k == [] and rows[2].k is None


def _py_truncate(a, b, max_length):
    a, b = list(a), list(b)
    while len(a) + len(b) + 3 > max_length:
        if len(a) > len(b):
            a.pop()
        else:
            b.pop()
    return a, b


def test_truncate_pair_matches_loop(spark):
    rnd = random.Random(3)
    cases = [(rnd.randint(0, 30), rnd.randint(0, 30), rnd.randint(3, 40)) for _ in range(300)]
    rows = [(i, list(range(la)), list(range(100, 100 + lb)), m) for i, (la, lb, m) in enumerate(cases)]
    df = spark.createDataFrame(rows, "i long, a array<int>, b array<int>, m int")
    got = {}
    for m in sorted(set(c[2] for c in cases)):
        a, b, _ = tokens.truncate_pair(F.col("a"), F.col("b"), m)
        for r in df.where(F.col("m") == m).select("i", a.alias("a"), b.alias("b")).collect():
            got[r.i] = (r.a, r.b)
    for i, (la, lb, m) in enumerate(cases):
        assert got[i] == _py_truncate(range(la), range(100, 100 + lb), m)


def test_vocabulary_of_any_size(spark):
    """More words than any constant in a plan could hold; repeated, unknown and missing words, and an empty text."""
    vocab = spark.range(5, 600_005).select(F.col("id").cast("int").alias("token_id"), F.format_string("w%d", "id").alias("token"))
    df = spark.createDataFrame([(1, "w7 W600004 w7 new", "w5"), (2, "", None), (3, "w9", "x w6")], "k long, a string, b string")
    got = tokens.attach_ids(df, "k", {"a": "ia", "b": "ib"}, vocab)
    assert {r.k: (r.ia, r.ib) for r in got.collect()} == {1: ([7, 600004, 7, tokens.UNK_ID], [5]), 2: ([], []), 3: ([9], [tokens.UNK_ID, 6])}
    assert {r.k: r.back for r in tokens.attach_tokens(got, "k", "ia", "back", vocab).collect()} == {1: ["w7", "w600004", "w7", None], 2: [], 3: ["w9"]}
