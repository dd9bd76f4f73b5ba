"""Delimited files of any size and any header, parsed in parallel as one table.

A file is cut into byte ranges, each moved to the start of a line. A line starts either a record
or, if a quoted field holds the line end, in the middle of one. So every range is scanned twice:
as if it began outside and as if it began inside quotes. Chaining the outcomes tells where each range
really begins, and then each task parses the records that start in its ranges, reading on past the
end for the last one. Any cut gives the same rows.
"""

from __future__ import annotations

import csv
import io
import re
from collections import deque
from collections.abc import Iterator
from functools import cache

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sparkprep.operators.columns import standard_name
from sparkprep.operators.types import typed
from sparkprep.session import new_output_dir
from sparkprep.sources.landing import NULL_TOKENS, UTF16_BOMS, is_clean_text, pick_delimiter
from sparkprep.sources.store import list_files, open_store

UTF8_BOM = b"\xef\xbb\xbf"
RANGE_BYTES = 64 << 20
BLOCK_BYTES = 1 << 20
FRAME_ROWS = 10_000

FILE_SCHEMA = "path string, length long, wide boolean, delimiter string, names array<string>, reason string"
RANGE_SCHEMA = "path string, start long, end long, after_outside boolean, after_inside boolean, utf8 boolean"


def open_at(path: str, at: int = 0) -> io.BufferedReader:
    store, name = open_store(path)
    file = io.BufferedReader(store.open_input_file(name), BLOCK_BYTES)
    file.seek(at)
    return file


def unique_names(header: list[str]) -> list[str]:
    """Standard column names; a repeated one gets a number, an empty one its position."""
    names: list[str] = []
    for place, field in enumerate(header, 1):
        name = base = standard_name(field) or f"column_{place}"
        turn = 1
        while name in names:
            turn += 1
            name = f"{base}_{turn}"
        names.append(name)
    return names


def read_header(path: str) -> tuple[bool, str | None, list[str], str | None]:
    """(is UTF-16, delimiter, column names, why it can't be read) from a file's first record."""
    with open_at(path) as file:
        mark = file.peek(2)[:2]
        wide = mark in UTF16_BOMS
        text = io.TextIOWrapper(file, "utf-16" if wide else "utf-8-sig", errors="surrogateescape", newline="")
        try:
            line = decode(text.readline().rstrip("\r\n").encode("utf-8", "surrogateescape"))
            if not is_clean_text(line):
                return wide, None, [], "not delimited text" if mark else "empty file"
            delimiter, _ = pick_delimiter(line)
            text.seek(0)
            header = next(csv.reader(text, delimiter=delimiter))
        except (csv.Error, UnicodeError) as error:
            return wide, None, [], f"unreadable header: {error}"
    return wide, delimiter, unique_names([decode(field.encode("utf-8", "surrogateescape")) for field in header]), None


def decode(field: bytes) -> str:
    try:
        return field.decode()
    except UnicodeDecodeError:
        return field.decode("latin-1")


def describe_files(spark: SparkSession, path: str, pattern: str = "*") -> DataFrame:
    """One row per file: length, whether it is UTF-16, delimiter, column names, or the reason why it can't be read.

    Names that begin with ``_`` or ``.`` are left out: writers leave such files beside their tables.
    """
    listed = list_files(spark, path, [pattern]).where(~F.col("path").rlike("/[_.][^/]*$")).select("path", "length")

    def describe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [(path, length, *read_header(path)) for path, length in batch.itertuples(index=False)]
            yield pd.DataFrame(rows, columns=["path", "length", "wide", "delimiter", "names", "reason"])

    return listed.mapInPandas(describe, FILE_SCHEMA)


@cache
def quoted_field(delimiter: str) -> re.Pattern[bytes]:
    """A quoted field up to its closing quote (group 1) or, if it has none, the end of the data."""
    return re.compile(rb'(?:\A|(?<=[\r\n' + re.escape(delimiter.encode()) + rb']))"[^"]*+(?:""[^"]*+)*+("?)')


def ends_inside(data: bytes, delimiter: str) -> bool:
    """Whether quotes are still open at the end of data that starts at a record or, with a quote before it, within quotes."""
    last = deque(quoted_field(delimiter).finditer(data), maxlen=1)
    return bool(last) and not last[0][1]


def first_line_start(path: str, at: int, end: int) -> int | None:
    """The first place from ``at`` and before ``end`` where a line starts."""
    if at == 0:
        return 0
    with open_at(path, at - 1) as file:
        place = at - 1
        while place < end - 1:
            block = file.read(min(BLOCK_BYTES, end - 1 - place))
            found = block.find(b"\n")
            if found >= 0:
                return place + found + 1
            if not block:
                return None
            place += len(block)
    return None


def scan_range(path: str, start: int, end: int, delimiter: str) -> tuple[bool, bool, bool]:
    """Whether quotes are open after the range if it begins outside quotes, and if inside; whether it is UTF-8."""
    with open_at(path, start) as file:
        data = file.read(end - start)
    try:
        data.decode()
        utf8 = True
    except UnicodeDecodeError:
        utf8 = False
    if b'"' not in data:
        return False, True, utf8
    return ends_inside(data.removeprefix(UTF8_BOM) if start == 0 else data, delimiter), ends_inside(b'"' + data, delimiter), utf8


class RecordLines:
    """Lines of a byte range for a CSV reader; past the range's end only to finish a record that began in it."""

    def __init__(self, file: io.BufferedReader, start: int, end: int, encoding: str):
        self.file, self.at, self.end, self.encoding = file, start, end, encoding
        self.own, self.finishing, self.before = True, False, ""

    def __iter__(self) -> RecordLines:
        return self

    def __next__(self) -> str:
        line = self.file.readline() if self.at < self.end or self.finishing else b""
        if not line:
            raise StopIteration
        self.at, self.finishing = self.at + len(line), self.own
        text, self.before = self.before + line.decode(self.encoding), ""
        return text


def range_records(path: str, start: int, end: int, inside: bool, encoding: str, delimiter: str) -> Iterator[list[str]]:
    """The fields of each record that starts in a byte range; a file's header is one of them."""
    csv.field_size_limit(2**31 - 1)  # a field may be as long as its file
    with open_at(path, start) as file:
        if encoding == "utf-16":
            yield from csv.reader(io.TextIOWrapper(file, encoding, newline=""), delimiter=delimiter)
            return
        if start == 0 and file.peek(3).startswith(UTF8_BOM):
            start += len(file.read(len(UTF8_BOM)))
        lines = RecordLines(file, start, end, encoding)
        reader = csv.reader(split_returns(lines), delimiter=delimiter)
        if inside:  # leave out the rest of a record that an earlier range has read
            lines.own, lines.before = False, '"'
            next(reader, None)
            lines.own = True
        while (fields := next(reader, None)) is not None:
            lines.finishing = False
            yield fields


def split_returns(lines: Iterator[str]) -> Iterator[str]:
    """Cuts lines also after single carriage returns, which end a record outside quotes."""
    for line in lines:
        if "\r" in line[:-2]:
            yield from io.StringIO(line, newline="")
        else:
            yield line


def plan_ranges(files: DataFrame, range_bytes: int = RANGE_BYTES) -> DataFrame:
    """Byte ranges of all readable files: path, start, end, inside (quotes are open at its start), encoding.

    A UTF-16 file is one range, as its line ends can't be told from single bytes.
    """
    spark = files.sparkSession
    step = F.when(F.col("wide"), F.col("length")).otherwise(F.lit(range_bytes))
    cuts = files.where("reason IS NULL").withColumn("cut", F.explode(F.sequence(F.lit(0).cast("long"), F.col("length") - 1, step)))
    cuts = cuts.select("path", "length", "wide", "delimiter", "cut", F.least("length", F.col("cut") + step).alias("stop"))

    def align(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            starts = [first_line_start(p, at, stop) for p, at, stop in zip(batch["path"], batch["cut"], batch["stop"])]
            yield batch[["path", "length", "wide", "delimiter"]].assign(start=pd.array(starts, "Int64"))

    tasks = spark.sparkContext.defaultParallelism
    aligned = cuts.repartition(tasks).mapInPandas(align, "path string, length long, wide boolean, delimiter string, start long").where("start IS NOT NULL AND start < length")
    in_file = Window.partitionBy("path").orderBy("start")
    bounds = aligned.withColumn("end", F.coalesce(F.lead("start").over(in_file), "length"))

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples(index=False):
                outcome = (False, True, True) if row.wide else scan_range(row.path, row.start, row.end, row.delimiter)
                yield pd.DataFrame([(row.path, row.start, row.end, *outcome)], columns=[c.split()[0] for c in RANGE_SCHEMA.split(", ")])

    scanned = bounds.repartition(tasks).mapInPandas(scan, RANGE_SCHEMA)
    before = in_file.rowsBetween(Window.unboundedPreceding, -1)
    # a range ends in the same state however it begins, or keeps the state, or turns it round
    turns = scanned.withColumn("turns", F.sum((F.col("after_outside") & ~F.col("after_inside")).cast("int")).over(in_file))
    known = F.when(F.col("after_outside") == F.col("after_inside"), F.struct("after_outside", "turns"))
    chained = turns.withColumn("known", F.last(known, ignorenulls=True).over(before)).withColumn("turned", F.coalesce(F.lag("turns").over(in_file), F.lit(0)))
    state = F.coalesce(F.col("known.after_outside").cast("int"), F.lit(0)) + F.col("turned") - F.coalesce("known.turns", F.lit(0))
    encoded = chained.withColumn("utf8", F.min("utf8").over(Window.partitionBy("path")))
    ranges = encoded.join(files.select("path", "wide"), "path")
    encoding = F.when(F.col("wide"), "utf-16").when(F.col("utf8"), "utf-8").otherwise("latin-1")
    return ranges.select("path", "start", "end", (F.pmod(state, F.lit(2)) == 1).alias("inside"), encoding.alias("encoding"))


def read_delimited(spark: SparkSession, path: str, pattern: str = "*", range_bytes: int = RANGE_BYTES, skip_unreadable: bool = False) -> DataFrame:
    """All delimited files at ``path`` (a file or folder) as one table of typed columns.

    Delimiter, encoding (UTF-16 with its mark, UTF-8, else Latin-1) and header are found per file;
    columns of equal standard names become one, in the order of their first appearance, and are null
    where a file lacks them. The usual tokens for missing values become null. Each column gets the
    narrowest type that holds all its values: long, double, boolean or text. Fields beyond a file's
    header are left out. Files that are no delimited text raise an error unless ``skip_unreadable``.
    """
    out = new_output_dir(spark, "delimited")
    describe_files(spark, path, pattern).write.parquet(f"{out}/files")
    files = spark.read.schema(FILE_SCHEMA).parquet(f"{out}/files")
    failed = files.where("reason IS NOT NULL").orderBy("path").first()
    readable = files.where("reason IS NULL")
    if (failed and not skip_unreadable) or not readable.take(1):
        raise ValueError(f"{failed['path']}: {failed['reason']}" if failed else f"{path}: no files")
    placed = readable.select("path", F.posexplode("names").alias("place", "name")).groupBy("name").agg(F.min(F.struct("path", "place")).alias("at"))
    columns = [r["name"] for r in placed.orderBy("at").collect()]  # one row per column of the table
    plan_ranges(files, range_bytes).write.parquet(f"{out}/ranges")
    ranges = spark.read.parquet(f"{out}/ranges").join(readable.select("path", "delimiter", "names"), "path")

    def parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples(index=False):
                places = {name: place for place, name in enumerate(row.names)}
                take = [places.get(name, -1) for name in columns]
                records = range_records(row.path, row.start, row.end, row.inside, row.encoding, row.delimiter)
                if row.start == 0:
                    next(records, None)  # the header
                yield from frames(records, take, columns)

    tasks = max(spark.sparkContext.defaultParallelism, ranges.count())
    rows = ranges.repartition(tasks).mapInPandas(parse, T.StructType([T.StructField(c, T.StringType()) for c in columns]))
    rows.write.parquet(f"{out}/rows")
    return typed(spark.read.parquet(f"{out}/rows"), columns, wide_integers="double")


def frames(records: Iterator[list[str]], take: list[int], columns: list[str]) -> Iterator[pd.DataFrame]:
    """Records as frames of at most ``FRAME_ROWS`` rows with the table's columns."""
    rows = []
    for fields in records:
        if fields:  # not a blank line
            size = len(fields)
            rows.append([None if i < 0 or i >= size or fields[i] in NULL_TOKENS else fields[i] for i in take])
        if len(rows) == FRAME_ROWS:
            yield pd.DataFrame(rows, columns=columns, dtype=object)
            rows = []
    yield pd.DataFrame(rows, columns=columns, dtype=object)
