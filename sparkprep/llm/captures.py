"""Web archives (WARC) with a two-level index of their captures.

Pages are written as WARC records, each its own gzip member, so that any record can be read alone.
The index lists every capture under its address with the host's labels reversed, which puts a site's
pages side by side. Its sorted lines stand in compressed blocks; a sparse directory holds one row per
block with the first and last key. A look-up searches the directory, reads one block, searches that,
and reads the record's byte range from the archive.

Files are read and written through ``pyarrow.fs``, which knows local, Hadoop and object-store paths. Each
task attempt writes files with names of its own; only those of finished tasks are ever referred to.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import uuid
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from datetime import datetime, timezone
from urllib.parse import quote

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkprep.llm.components import stored
from sparkprep.session import ship_package
from sparkprep.sources.store import open_store

BLOCK_LINES = 3000
MOST_BLOCKS = 1 << 16
KEY_CHARS = 128
ARCHIVE_BYTES = 1 << 30
READ_BYTES = 8 << 20
READ_GAP = 64 << 10
TASK_BYTES = 128 << 20

CAPTURE = "key string, archive string, offset long, length long"
RECORD = "id string, url string, record_type string, payload_bytes long, payload_digest string, refers_to string, payload binary"


def url_key(url: Column) -> Column:
    """An address as its host's labels in reverse order, ``)`` and the rest: ``com,example,www)/a?b``.

    Scheme, fragment, white space and control characters are left out and the host is in lower case.
    An address without ``://`` stays as it is; a null one is empty.
    """
    clean = F.regexp_replace(F.coalesce(url, F.lit("")), r"[\x00-\x20\x7F]+|#.*$", "")
    host = F.lower(F.regexp_extract(clean, "^[^/?]*?://([^/?]*)", 1))
    rest = F.regexp_extract(clean, "^[^/?]*?://[^/?]*(.*)$", 1)
    return F.when(clean.contains("://"), F.concat(F.array_join(F.reverse(F.split(host, r"\.")), ","), F.lit(")"), rest)).otherwise(clean)


def record_bytes(url: str | None, capture: str, digest: str, refers_to: str | None, payload: bytes, date: str) -> bytes:
    """One WARC record: a response with its payload, or a revisit that names the response with the same payload."""
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    block = http if refers_to else http + payload
    lines = [
        "WARC/1.1",
        f"WARC-Type: {'revisit' if refers_to else 'response'}",
        f"WARC-Record-ID: <urn:capture:{capture}>",
        f"WARC-Date: {date}",
        *([f"WARC-Target-URI: {quote(url, safe=''.join(map(chr, range(33, 127))))}"] if url is not None else []),
        f"WARC-Payload-Digest: sha1:{digest}",
        *([f"WARC-Refers-To: <urn:capture:{refers_to}>", "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"] if refers_to else []),
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def parse_record(record: bytes) -> tuple:
    """The fields of ``RECORD``. Length and digest are taken from the payload itself, of a revisit from its headers."""
    head, _, rest = record.partition(b"\r\n\r\n")
    warc = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[:int(warc["Content-Length"])].partition(b"\r\n\r\n")
    named = lambda field: warc[field][len("<urn:capture:"):-1] if field in warc else None
    digest, size = warc["WARC-Payload-Digest"].removeprefix("sha1:"), int(http.rpartition(b"Content-Length: ")[2])
    if warc["WARC-Type"] == "revisit":
        return named("WARC-Record-ID"), warc.get("WARC-Target-URI"), "revisit", size, digest, named("WARC-Refers-To"), None
    found = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    if found != digest:
        raise ValueError(f"damaged record {warc['WARC-Record-ID']}: payload digest {found}, expected {digest}")
    return named("WARC-Record-ID"), warc.get("WARC-Target-URI"), "response", len(payload), found, None, payload


class MemberWriter:
    """Appends gzip members to files under a folder; begins a new file when one is full."""

    def __init__(self, folder: str, suffix: str, most: int = ARCHIVE_BYTES):
        self.store, self.root = open_store(folder)
        self.folder, self.suffix, self.most, self.stream = folder, suffix, most, None

    def add(self, content: bytes) -> tuple[str, int, int]:
        """Path, offset and length of what was written."""
        member = gzip.compress(content, 6, mtime=0)
        if self.stream is None or self.at + len(member) > self.most:
            self.close()
            name = f"{uuid.uuid4().hex}{self.suffix}"
            self.store.create_dir(self.root, recursive=True)
            self.stream, self.path, self.at = self.store.open_output_stream(f"{self.root}/{name}", compression=None), f"{self.folder}/{name}", 0
        self.stream.write(member)
        self.at += len(member)
        return self.path, self.at - len(member), len(member)

    def close(self) -> None:
        if self.stream is not None:
            self.stream.close()
            self.stream = None


def write_archives(pages: DataFrame, folder: str, id_col: str = "page_id", url_col: str = "url", payload_col: str = "html", least_bytes: int = 0) -> DataFrame:
    """Write every page as a WARC record and index the captures; returns them (key, archive, offset, length).

    A null payload is empty. Of the pages with equal payloads of ``least_bytes`` or more, the one with
    the smallest id is a response and the others revisit it. Pages without an id are revisits too, unless all
    with that payload have none. Repeated rows give a record each. ``folder`` must be new and shared.
    """
    spark = pages.sparkSession
    ship_package(spark)
    payload = F.coalesce(F.col(payload_col), F.lit(""))
    rows = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"), payload.alias("payload"), F.sha1(payload.cast("binary")).alias("digest"), url_key(F.col(url_col)).alias("key"))
    repeated = rows.where(F.octet_length("payload") >= least_bytes).groupBy("digest").agg(F.min("id").alias("first"), F.count("*").alias("n"))
    first = stored(repeated.where("n > 1 AND first IS NOT NULL").select("digest", "first"), "repeated-payloads")
    typed = rows.join(first, "digest", "left").withColumn("refers_to", F.expr("CASE WHEN first IS NOT NULL AND NOT first <=> id THEN first END"))
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        out = MemberWriter(f"{folder}/archives", ".warc.gz")
        for batch in batches:
            found = []
            for key, capture, url, text, digest, refers_to in batch.itertuples(index=False):
                record = record_bytes(url, capture or "", base64.b32encode(bytes.fromhex(digest)).decode(), refers_to, text.encode(), date)
                found.append((key, *out.add(record)))
            yield pd.DataFrame(found, columns=["key", "archive", "offset", "length"])
        out.close()

    texts = typed.select("key", F.col("id").cast("string"), "url", "payload", "digest", F.col("refers_to").cast("string"))
    captures = stored(texts.mapInPandas(write, CAPTURE), "captures")
    write_index(captures, folder)
    return captures


def write_index(captures: DataFrame, folder: str) -> None:
    """Sorted captures in compressed blocks, and the directory of the blocks as a table beside them.

    Blocks grow with the table so that the directory keeps to about ``MOST_BLOCKS`` rows.
    """
    lines = max(BLOCK_LINES, -(-captures.count() // MOST_BLOCKS))

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        out, block, rows = MemberWriter(f"{folder}/index", ".idx.gz"), [], []

        def close_block() -> None:
            text = "\n".join("\t".join(map(str, line)) for line in block)
            rows.append((block[0][0][:KEY_CHARS], block[-1][0][:KEY_CHARS], *out.add(text.encode())))
            block.clear()

        for batch in batches:
            for line in batch.itertuples(index=False):
                block.append(line)
                if len(block) == lines:
                    close_block()
        if block:
            close_block()
        out.close()
        yield pd.DataFrame(rows, columns=["first_key", "last_key", "file", "offset", "length"])

    order = ["key", "archive", "offset"]  # more than the key, so that one address may span many tasks
    blocks = captures.repartitionByRange(*order).sortWithinPartitions(*order).mapInPandas(write, "first_key string, last_key string, file string, offset long, length long")
    blocks.write.parquet(f"{folder}/directory")


def read_range(path: str, offset: int, length: int) -> bytes:
    store, name = open_store(path)
    with store.open_input_file(name) as file:
        return file.read_at(length, offset)


def find_captures(spark: SparkSession, folder: str, urls: DataFrame, url_col: str = "url") -> DataFrame:
    """The captures (key, archive, offset, length) of every address listed; each address counts once."""
    ship_package(spark)
    directory = spark.read.parquet(f"{folder}/directory").orderBy("first_key", "last_key").collect()  # a row per block, about MOST_BLOCKS
    shared = spark.sparkContext.broadcast(tuple(zip(*directory)) or ((),) * 5)

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        first, last, files, offsets, lengths = shared.value
        held, lines, keys = None, [], []
        for batch in batches:
            found = []
            for key in batch["key"]:
                cut = key[:KEY_CHARS]
                for block in range(bisect_left(last, cut), bisect_right(first, cut)):
                    if block != held:  # addresses come sorted, so a block is read once
                        text = gzip.decompress(read_range(files[block], offsets[block], lengths[block])).decode()
                        held, lines = block, [line.split("\t") for line in text.split("\n")]
                        keys = [line[0] for line in lines]
                    found += lines[bisect_left(keys, key):bisect_right(keys, key)]
            rows = pd.DataFrame(found, columns=["key", "archive", "offset", "length"])
            yield rows.astype({"offset": "int64", "length": "int64"})

    asked = urls.select(url_key(F.col(url_col)).alias("key")).distinct()
    return asked.repartitionByRange("key").sortWithinPartitions("key").mapInPandas(search, CAPTURE)


def read_captures(captures: DataFrame, payloads: bool = True) -> DataFrame:
    """The records at the places listed (columns of ``RECORD``); revisits have no payload of their own.

    Neighbouring records of an archive are read together, so reading all of them reads each file in order.
    Tasks are cut by the bytes of the records, as the places themselves are small.
    """
    spark = captures.sparkSession
    ship_package(spark)
    places = stored(captures.select("archive", "offset", "length"), "places")
    total = places.agg(F.sum("length")).first()[0] or 0
    tasks = max(spark.sparkContext.defaultParallelism, -(-total // TASK_BYTES))

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path, start, parts in joined_ranges(batch):
                content = read_range(path, start, parts[-1][0] + parts[-1][1] - start)
                records = [parse_record(gzip.decompress(content[offset - start:offset - start + length])) for offset, length in parts]
                yield pd.DataFrame([r if payloads else (*r[:-1], None) for r in records], columns=[f.split()[0] for f in RECORD.split(", ")])

    order = ["archive", "offset"]
    return places.repartitionByRange(tasks, *order).sortWithinPartitions(*order).mapInPandas(read, RECORD)


def joined_ranges(batch: pd.DataFrame) -> Iterator[tuple[str, int, list[tuple[int, int]]]]:
    """Byte ranges of one archive that lie close together, up to ``READ_BYTES``: path, start and the records' places."""
    path, start, parts = None, 0, []
    for archive, offset, length in batch.itertuples(index=False):
        if parts and (archive != path or offset > sum(parts[-1]) + READ_GAP or offset + length > start + READ_BYTES):
            yield path, start, parts
            parts = []
        if not parts:
            path, start = archive, offset
        parts.append((offset, length))
    if parts:
        yield path, start, parts
