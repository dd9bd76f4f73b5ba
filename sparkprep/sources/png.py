"""PNG files as pixel bytes in the layout of the images table, decoded in Arrow batches."""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkprep.functions.parts import in_parts
from sparkprep.session import ship_package

SIGNATURE = b"\x89PNG\r\n\x1a\n"
#: Samples per pixel by colour type: grey, colour, palette, grey and colour with transparency.
SAMPLES = {0: 1, 2: 3, 3: 1, 4: 2, 6: 4}
DECODED = "height int, width int, pixels binary"


def read_chunks(content: bytes) -> dict[bytes, bytes]:
    """The file's chunks by name; those of one name are joined. A chunk that is cut short keeps what is there."""
    chunks: dict[bytes, bytes] = {}
    at = len(SIGNATURE)
    while at + 8 <= len(content):
        length, name = int.from_bytes(content[at:at + 4]), content[at + 4:at + 8]
        chunks[name] = chunks.get(name, b"") + content[at + 8:at + 8 + length]
        at += length + 12
    return chunks


def undo_filters(lines: np.ndarray, step: int) -> np.ndarray:
    """Sample bytes of each line from its filter type (first byte) and filtered bytes; ``step`` bytes are one pixel."""
    kinds, rows = lines[:, 0], lines[:, 1:].reshape(len(lines), -1, step).copy()
    above = np.zeros_like(rows[0])
    for kind, row in zip(kinds, rows):
        if kind == 1:  # difference from the pixel before
            np.cumsum(row, axis=0, dtype=np.uint8, out=row)
        elif kind == 2:  # difference from the pixel above
            row += above
        elif kind:
            undo_mixed(row, above, kind)
        above = row
    return rows


def undo_mixed(row: np.ndarray, above: np.ndarray, kind: int) -> None:
    """Differences from the mean of both neighbours (3), or from the nearest of left, above and corner to their plane (4)."""
    up = above.astype(np.int16)
    left, corner = np.zeros_like(up[0]), np.zeros_like(up[0])
    for place, over in enumerate(up):
        if kind == 3:
            guess = (left + over) // 2
        else:
            to_left, to_up, to_corner = np.abs(over - corner), np.abs(left - corner), np.abs(left + over - 2 * corner)
            guess = np.where((to_left <= to_up) & (to_left <= to_corner), left, np.where(to_up <= to_corner, over, corner))
        row[place] += guess.astype(np.uint8)
        left, corner = row[place].astype(np.int16), over


def decode_png(content: bytes | None) -> tuple[int, int, bytes] | None:
    """(height, width, red-green-blue bytes row by row), or None if it can't be read.

    That is so if it is no PNG, lacks pixel data, or has other than 8 bits a sample or interlaced
    lines. Transparency is dropped.
    """
    if not content or not content.startswith(SIGNATURE):
        return None
    chunks = read_chunks(content)
    head = chunks.get(b"IHDR", b"")
    if len(head) < 13:
        return None
    width, height, (depth, colour, _, _, interlaced) = int.from_bytes(head[:4]), int.from_bytes(head[4:8]), head[8:13]
    if depth != 8 or colour not in SAMPLES or interlaced:
        return None
    samples = SAMPLES[colour]
    size = height * (width * samples + 1)
    try:
        data = zlib.decompressobj().decompress(chunks.get(b"IDAT", b""), size)
    except zlib.error:
        return None
    if not size or len(data) < size:
        return None
    lines = np.frombuffer(data, np.uint8).reshape(height, -1)
    if lines[:, 0].max() > 4:  # no such filter
        return None
    pixels = undo_filters(lines, samples)
    if colour == 3:
        palette = np.zeros((256, 3), np.uint8)
        known = np.frombuffer(chunks.get(b"PLTE", b""), np.uint8).reshape(-1, 3)
        palette[:len(known)] = known
        pixels = palette[pixels[:, :, 0]]
    elif colour in (0, 4):
        pixels = pixels[:, :, :1].repeat(3, axis=2)
    return height, width, np.ascontiguousarray(pixels[:, :, :3]).tobytes()


def decode_parts(columns: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
    """``decode_png`` of every file, in parts of bounded size."""
    decoded = (decode_png(c) or (None, None, None) for column in columns for c in column)
    for part in in_parts(decoded, lambda image: len(image[2] or b"")):
        yield pd.DataFrame(part, columns=["height", "width", "pixels"]).astype({"height": "Int32", "width": "Int32"})


def decode_pngs(files: DataFrame, content: str = "content") -> DataFrame:
    """Adds ``height``, ``width`` and ``pixels``; they are null if ``decode_png`` can't read the file."""
    ship_package(files.sparkSession)

    @F.pandas_udf(DECODED)
    def decode(columns: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        yield from decode_parts(columns)

    found = files.withColumn("__png", decode(content))
    return found.withColumns({c: F.col(f"__png.{c}") for c in ("height", "width", "pixels")}).drop("__png")


def mean_colour(pixels: str) -> Column:
    """Mean red, green and blue of red-green-blue bytes."""

    @F.pandas_udf("array<double>")
    def mean(column: pd.Series) -> pd.Series:
        return column.map(lambda p: None if not p else np.frombuffer(p, np.uint8).reshape(-1, 3).mean(axis=0))

    return mean(pixels)
