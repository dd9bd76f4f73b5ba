"""Subword pieces: laws of the vocabulary and of the cuts, on made-up words."""

import random
from collections import Counter

from sparkprep.operators import subwords
from sparkprep.operators.subwords import CONTINUES, Cutter


def test_longest_piece_is_taken_and_pieces_join_to_the_word():
    rng = random.Random(1)
    pieces = {*"abc", *(CONTINUES + c for c in "abc")} | {rng.choice(["", CONTINUES]) + "".join(rng.choices("abc", k=rng.randint(2, 5))) for _ in range(60)}
    cutter = Cutter(pieces)
    for _ in range(500):
        word = "".join(rng.choices("abc", k=rng.randint(1, 15)))
        cut, at = cutter.cut(word), 0
        assert "".join(p.removeprefix(CONTINUES) for p in cut) == word
        for piece in cut:
            mark = CONTINUES if at else ""
            fitting = [p for p in pieces if p.startswith(CONTINUES) == bool(at) and word.startswith(p.removeprefix(CONTINUES), at)]
            assert piece == max(fitting, key=len) and piece.startswith(mark)
            at += len(piece.removeprefix(CONTINUES))
    assert cutter(["ab", "[MASK]", "axb", ""]) == [*cutter.cut("ab"), "[MASK]", "[UNK]"]


def test_learned_vocabulary_saves_half_the_characters(spark):
    rng = random.Random(2)
    syllables = ["ka", "bro", "mi", "tel", "su", "nor", "é", "dag", "pli", "wo"]
    words = list({"".join(rng.choices(syllables, k=rng.randint(2, 5))) for _ in range(1500)})
    counts = Counter(rng.choices(words, weights=[1 / (i + 1) for i in range(len(words))], k=6000)) + Counter(words)
    sentences = spark.createDataFrame([(" ".join([w] * n),) for w, n in counts.items()] + [("[MASK] 7",), (None,)], "sentence string")
    pieces = subwords.learn_pieces(sentences, "sentence", most=200, whole=50)
    assert sum(len(p.removeprefix(CONTINUES)) > 1 for p in pieces) <= 200 and len(set(pieces)) == len(pieces)
    assert set("".join(words)) | {"7"} <= set(pieces)
    assert all(w in pieces for w in counts if sum(n >= counts[w] for n in counts.values()) <= 50)
    cutter = Cutter(pieces)
    assert sum(len(cutter.cut(w)) for w in words) <= 0.5 * sum(map(len, words))
    assert cutter.cut("xka") == ["[UNK]"] and subwords.learn_pieces(sentences.limit(0), "sentence") == []
