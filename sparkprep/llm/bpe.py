"""Byte-level BPE encoding and decoding of whole texts of any length.

A text longer than a leaf is cut into halves until every part fits; the parts are encoded
on their own and then concatenated pairwise. Around each join a window of tokens is
encoded again and grown until its first and last tokens agree with what the two sides
already hold. A token sequence is the encoding of its bytes exactly when every adjacent
pair of tokens is, so from that point on both sides are right as they stand.

Texts longer than ``SPREAD_CHARS`` are also cut across Spark tasks, each distinct text
once, so one huge text does not keep a single core busy.

Token ids travel as one binary value per text: little-endian unsigned 32-bit integers.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkprep.session import ship_package

LEAF_CHARS = 4096
SPREAD_CHARS = 65536

# The split pattern of byte-level BPE vocabularies of this kind, and what it is applied to:
# contractions, then words, numbers and symbols with one leading space, then white space.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def byte_symbols() -> dict[str, int]:
    """The printable character that stands for each byte in a byte-level vocabulary file."""
    plain = [*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)]
    rest = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


class ByteBpe:
    """Encodes and decodes with the vocabulary and merges of a tokenizer JSON file."""

    def __init__(self, definition: str):
        import tiktoken

        spec = json.loads(definition)
        split = spec.get("pre_tokenizer") or {}
        if spec.get("normalizer") or split.get("type") != "ByteLevel" or split.get("add_prefix_space"):
            raise ValueError("only byte-level BPE files without normalizer or added prefix space are supported")
        special = {t["content"]: t["id"] for t in spec.get("added_tokens", [])}
        vocab = spec["model"]["vocab"]
        merged = [vocab["".join(m.split(" ") if isinstance(m, str) else m)] for m in spec["model"]["merges"]]
        if merged != sorted(merged):
            raise ValueError("token ids must follow the order of the merges")
        symbols = byte_symbols()
        ranks = {bytes(symbols[c] for c in token): i for token, i in vocab.items() if token not in special}
        self.special = list(special)
        self.core = tiktoken.Encoding("bpe", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens=special)
        self.table: list[bytes] = [b""] * (max([*ranks.values(), *special.values()]) + 1)
        for token, i in [*ranks.items(), *((s.encode(), i) for s, i in special.items())]:
            self.table[i] = token
        self.first_window = max([16, *(len(s.encode()) for s in special)])

    def encode_leaf(self, text: str) -> np.ndarray:
        if any(s in text for s in self.special):
            ids = self.core.encode(text, allowed_special="all", disallowed_special=())
        else:
            ids = self.core.encode_ordinary(text)
        return np.array(ids, dtype="<u4")

    def encode(self, text: str, leaf_chars: int = LEAF_CHARS) -> np.ndarray:
        if len(text) <= leaf_chars:
            return self.encode_leaf(text)
        half = len(text) // 2
        return self.concatenate(self.encode(text[:half], leaf_chars), self.encode(text[half:], leaf_chars))

    def decode(self, ids: np.ndarray) -> str:
        return b"".join(map(self.table.__getitem__, ids.tolist())).decode("utf-8", "replace")

    def starts_character(self, token: int) -> bool:
        return self.table[token][0] & 0xC0 != 0x80

    def concatenate(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The encoding of two texts put together, from the encodings of both."""
        if not len(left) or not len(right):
            return left if len(left) else right
        take = self.first_window
        while True:
            a, b = max(0, len(left) - take), min(len(right), take)
            while a > 0 and not self.starts_character(left[a]):
                a -= 1
            while b < len(right) and not self.starts_character(right[b]):
                b += 1
            text = self.decode(np.concatenate([left[a:], right[:b]]))
            window = self.encode_leaf(text)
            # how white space splits depends on what follows it, so a window can't end there
            settled = b == len(right) or (window[-1] == right[b - 1] and not text[-1].isspace())
            if settled and (a == 0 or window[0] == left[a]):
                return np.concatenate([left[:a], window, right[b:]])
            take *= 2


_loaded: dict[str, ByteBpe] = {}


def load_bpe(definition: str) -> ByteBpe:
    """The codec of a tokenizer definition, built once per process."""
    key = hashlib.sha256(definition.encode()).hexdigest()
    if key not in _loaded:
        _loaded[key] = ByteBpe(definition)
    return _loaded[key]


def read_definition(path: str) -> str:
    with open(path, encoding="utf-8") as file:
        return file.read()


def _encoder(spark: SparkSession, definition: str, decoded: bool):
    """A user function from text to packed ids, or to (ids, text decoded from them)."""
    shared = spark.sparkContext.broadcast(definition)
    kind = "struct<ids: binary, decoded: string>" if decoded else "binary"

    def run(batches: Iterator[pd.Series]) -> Iterator[pd.Series | pd.DataFrame]:
        codec = load_bpe(shared.value)
        for texts in batches:
            packed = [codec.encode(t or "").tobytes() for t in texts]
            yield pd.DataFrame({"ids": packed, "decoded": [codec.decode(np.frombuffer(p, dtype="<u4")) for p in packed]}) if decoded else pd.Series(packed, dtype=object)

    run.__annotations__ = {"batches": Iterator[pd.Series], "return": Iterator[pd.DataFrame] if decoded else Iterator[pd.Series]}
    return F.pandas_udf(run, kind)


def _encode_spread(long_texts: DataFrame, definition: str, decoded: bool) -> DataFrame:
    """(text_key, encoded) of each distinct text, its parts encoded by many tasks."""
    spark = long_texts.sparkSession
    shared = spark.sparkContext.broadcast(definition)

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for key, text in zip(batch["text_key"], batch["text"]):
                starts = range(0, len(text), SPREAD_CHARS)
                yield pd.DataFrame({"text_key": key, "part": range(len(starts)), "text": [text[s:s + SPREAD_CHARS] for s in starts]})

    def join(batches: Iterator[pd.Series]) -> Iterator[pd.Series | pd.DataFrame]:
        codec = load_bpe(shared.value)
        for texts in batches:
            whole = [reduce(codec.concatenate, (np.frombuffer(p["ids"], dtype="<u4") for p in parts)) for parts in texts]
            packed = [i.tobytes() for i in whole]
            yield pd.DataFrame({"ids": packed, "decoded": [codec.decode(i) for i in whole]}) if decoded else pd.Series(packed, dtype=object)

    join.__annotations__ = {"batches": Iterator[pd.Series], "return": Iterator[pd.DataFrame] if decoded else Iterator[pd.Series]}
    join_parts = F.pandas_udf(join, "struct<ids: binary, decoded: string>" if decoded else "binary")
    parts = long_texts.mapInPandas(cut, "text_key string, part int, text string")
    parts = parts.groupBy("text_key", "part").agg(F.first("text").alias("text"))
    parts = parts.select("text_key", F.struct("part", _encoder(spark, definition, False)("text").alias("ids")).alias("piece"))
    whole = parts.groupBy("text_key").agg(F.sort_array(F.collect_list("piece")).alias("pieces"))
    return whole.select("text_key", join_parts("pieces").alias("encoded"))


def encode_texts(docs: DataFrame, tokenizer_path: str, text_col: str = "text", ids_col: str = "token_ids",
                 decoded_col: str | None = None) -> DataFrame:
    """Add the packed token ids of every whole text, and the text decoded from them if asked.

    A null or empty text has no tokens (an empty binary value). Repeated rows stay. A column
    already named ``ids_col`` or ``decoded_col`` is replaced. The tokenizer file is read once
    where the session runs and sent to the tasks.
    """
    spark = docs.sparkSession
    ship_package(spark)
    definition = read_definition(tokenizer_path)
    decoded = decoded_col is not None
    keep = [c for c in docs.columns if c not in (ids_col, decoded_col)]
    is_long = F.coalesce(F.length(text_col) > SPREAD_CHARS, F.lit(False))
    encode = _encoder(spark, definition, decoded)

    def finish(df: DataFrame) -> DataFrame:
        ids, text = ("__encoded.ids", "__encoded.decoded") if decoded else ("__encoded", None)
        return df.select(*keep, F.col(ids).alias(ids_col), *([F.col(text).alias(decoded_col)] if decoded else []))

    short = finish(docs.where(~is_long).withColumn("__encoded", encode(text_col)))
    long = docs.where(is_long).withColumn("__key", F.sha2(F.col(text_col), 256))
    texts = docs.where(is_long).select(F.sha2(F.col(text_col), 256).alias("text_key"), F.col(text_col).alias("text"))
    encoded = _encode_spread(texts, definition, decoded).select(F.col("text_key").alias("__key"), F.col("encoded").alias("__encoded"))
    return short.unionByName(finish(long.join(encoded, "__key")))


def decode_ids(df: DataFrame, tokenizer_path: str, ids_col: str = "token_ids", text_col: str = "text") -> DataFrame:
    """Add the text of packed token ids; a null value decodes to an empty text."""
    spark = df.sparkSession
    ship_package(spark)
    shared = spark.sparkContext.broadcast(read_definition(tokenizer_path))

    @F.pandas_udf("string")
    def decode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        codec = load_bpe(shared.value)
        for packed in batches:
            yield pd.Series([codec.decode(np.frombuffer(p or b"", dtype="<u4")) for p in packed], dtype=object)

    return df.withColumn(text_col, decode(ids_col))


def token_count(ids_col: str = "token_ids"):
    """Number of ids in a packed column."""
    return (F.octet_length(ids_col) / 4).cast("long")
