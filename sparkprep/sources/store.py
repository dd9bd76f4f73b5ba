"""Listing and opening files inside tasks, wherever they are stored.

Spark's own readers leave out empty files and don't read byte ranges; these helpers do both.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator, Sequence
from fnmatch import fnmatchcase

import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkprep.session import ship_package


def open_store(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path or address, and the path within it."""
    local = re.match("file:(?://)?(/.*)", path)
    if "://" in path and not local:
        return fs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", path))
    return fs.LocalFileSystem(), os.path.abspath(local[1] if local else path)


def list_files(spark: SparkSession, path: str, patterns: Sequence[str] = ("*",)) -> DataFrame:
    """``path``, ``modification_time`` and ``length`` of every file at or below ``path`` whose whole name matches a pattern.

    In patterns ``*`` stands for any characters, and case matters.

    Tasks list the subfolders, so only the entries of the folder itself pass the Spark driver.
    """
    ship_package(spark)
    store, root = open_store(path)
    address = path.rstrip("/")
    prefix = address[:-len(root)] if "://" in address and address.endswith(root) and not address.startswith("file:") else ""
    found = store.get_file_info(root)
    if found.type == fs.FileType.NotFound:
        raise FileNotFoundError(path)
    top = [found] if found.is_file else store.get_file_info(fs.FileSelector(root))

    def walk(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for name, modified, length in batch.itertuples(index=False):
                files = [(name, modified, length)]
                if length < 0:
                    inner, folder = open_store(name)
                    files = [(prefix + f.path, f.mtime_ns // 1000, f.size) for f in inner.get_file_info(fs.FileSelector(folder, recursive=True)) if f.is_file]
                kept = [f for f in files if any(fnmatchcase(f[0].rsplit("/", 1)[1], p) for p in patterns)]
                yield pd.DataFrame(kept, columns=["path", "modified", "length"])

    schema = "path string, modified long, length long"
    rows = spark.createDataFrame([(prefix + f.path, (f.mtime_ns or 0) // 1000, f.size if f.is_file else -1) for f in top], schema)
    files = rows.repartition(spark.sparkContext.defaultParallelism).mapInPandas(walk, schema)
    return files.select("path", F.timestamp_micros("modified").cast("timestamp_ntz").alias("modification_time"), "length")


def read_files(files: DataFrame) -> DataFrame:
    """Adds ``content``, the bytes of each listed file; one file at a time is held in memory."""

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for place, path in enumerate(batch["path"]):
                store, name = open_store(path)
                with store.open_input_stream(name, compression=None) as file:
                    yield batch.iloc[place:place + 1].assign(content=[file.read()])

    ship_package(files.sparkSession)
    listed = files.select("path", "modification_time", "length")
    return listed.repartition(files.sparkSession.sparkContext.defaultParallelism).mapInPandas(read, "path string, modification_time timestamp_ntz, length long, content binary")
