"""Summaries hold whole sentences within their limit; scores equal sums over pairs."""

import random
import re

import numpy as np

from sparkprep.operators import summaries


def test_one_round_counts_the_words_shared_with_other_sentences():
    rng = random.Random(0)
    sentences = [np.array(sorted(set(rng.choices("abcdefghij", k=5)))) for _ in range(9)]
    shared = [sum(len(set(a) & set(b)) for b in sentences) - len(a) for a in sentences]
    assert np.allclose(summaries.centrality(sentences, rounds=1), np.array(shared) / max(shared))
    assert summaries.centrality([np.array(["a"])]).tolist() == [0.0]


def test_summaries_keep_their_laws(spark):
    rng = random.Random(3)
    words = ["tea", "milk", "Cup", "pot", "and", "the", "hot", "é9"]
    sentence = lambda: " ".join(rng.choices(words, k=rng.randint(1, 9))) + rng.choice([".", "?", " ."])
    texts = ["\n ".join(sentence() for _ in range(rng.randint(1, 12))) for _ in range(80)]
    texts += ["one two. . one two. !", "a, b" * 20 + " end. x y", "...", "", None, "word " * 30000, "[MASK] " * 40 + "a"]
    df = spark.createDataFrame(list(enumerate(texts)), "id long, text string")
    got = {r.id: (r.summary, r.n_sentences) for r in summaries.summarize(df, "id", "text", 12).collect()}
    tokens = lambda s: re.findall(r"\[MASK\]|\w+|[^\w\s]", s)
    for i, text in enumerate(texts[:80]):
        parts = list(dict.fromkeys(p.strip() for p in re.findall(r"[^.?]*[.?]|[^.?]+", text) if re.search(r"\w", p)))
        summary, n = got[i]
        kept = [p for p in re.findall(r"[^.?]*[.?]", summary) if p.strip()]
        places = [parts.index(p.strip()) for p in kept]
        assert places == sorted(set(places)) and len(places) == n and " ".join(parts[p] for p in places) == summary
        room = 12 - len(tokens(summary))
        assert room >= 0 and all(len(tokens(p)) > room for k, p in enumerate(parts) if k not in places)
    assert got[80] == ("one two.", 1) and got[81] == ("x y", 1) and got[85] == ("word " * 11 + "word", 0) and got[86] == ("[MASK] " * 11 + "[MASK]", 0)
    assert not {82, 83, 84} & set(got)


def test_words_leave_spark_as_numbers(spark, capsys):
    summaries.summarize(spark.createDataFrame([(1, "One two. Two three.")], "id long, text string"), "id", "text").explain()
    assert "xxhash64" in capsys.readouterr().out
