"""PNG decoding against an encoder that filters as the format says, and classes of made-up pictures."""

import struct
import zlib

import numpy as np
import pandas as pd
import pytest

from sparkprep.functions.parts import PART_BYTES
from sparkprep.plans import prompts
from sparkprep.sources import png


def encode(pixels, colour, kinds, palette=b""):
    """A PNG whose lines use the filters ``kinds`` in turn, written byte by byte."""
    height, width, step = pixels.shape
    raw, above = b"", bytes(width * step)
    for y in range(height):
        line, kind = pixels[y].tobytes(), kinds[y % len(kinds)]
        out = bytearray()
        for i, value in enumerate(line):
            a, b, c = (line[i - step] if i >= step else 0), above[i], (above[i - step] if i >= step else 0)
            p = a + b - c
            nearest = min((abs(p - a), 0, a), (abs(p - b), 1, b), (abs(p - c), 2, c))[2]
            out.append((value - (0, a, b, (a + b) // 2, nearest)[kind]) % 256)
        raw, above = raw + bytes([kind]) + bytes(out), line
    chunk = lambda name, data: struct.pack(">I", len(data)) + name + data + struct.pack(">I", zlib.crc32(name + data))
    packed = zlib.compress(raw)
    head = struct.pack(">IIBBBBB", width, height, 8, colour, 0, 0, 0)
    return png.SIGNATURE + chunk(b"IHDR", head) + (chunk(b"PLTE", palette) if palette else b"") + chunk(b"IDAT", packed[:9]) + chunk(b"IDAT", packed[9:]) + chunk(b"IEND", b"")


@pytest.mark.parametrize("kinds", [[0], [1], [2], [3], [4], [4, 3, 2, 1, 0]])
def test_all_filters_and_colour_types(kinds):
    rng = np.random.default_rng(len(kinds))
    for colour, samples in png.SAMPLES.items():
        pixels = rng.integers(0, 256, (11, 7, samples), np.uint8)
        palette = rng.integers(0, 256, (256, 3), np.uint8)
        want = palette[pixels[:, :, 0]] if colour == 3 else pixels[:, :, :3] if samples >= 3 else pixels[:, :, :1].repeat(3, 2)
        assert png.decode_png(encode(pixels, colour, kinds, palette.tobytes() if colour == 3 else b"")) == (11, 7, want.tobytes())


def test_files_without_a_whole_picture():
    whole = encode(np.random.default_rng(0).integers(0, 256, (5, 5, 3), np.uint8), 2, [0])
    assert [png.decode_png(c) for c in (None, b"", b"text", png.SIGNATURE, whole[:30], whole[:45], whole[:50] + b"\xff" * 60)] == [None] * 7
    assert png.decode_png(whole) is not None


def test_decoded_files_leave_the_worker_in_small_parts():
    picture = np.random.default_rng(0).integers(0, 256, (100, 100, 3), np.uint8)
    files = pd.Series([encode(picture, 2, [0]), None] * 400)
    parts = list(png.decode_parts(iter([files[:500], files[500:]])))
    assert [p for part in parts for p in part["pixels"]] == [picture.tobytes(), None] * 400
    assert max(part["pixels"].dropna().str.len().sum() for part in parts) <= PART_BYTES + picture.nbytes


def test_prompted_images_get_the_nearest_class(spark, tmp_path):
    """Made-up plain pictures of two colours, one of them cut short, and prompts with and without a file."""
    plain = lambda colour, n: np.full((n, n, 3), colour, np.uint8)
    red, blue = (200, 20, 20), (10, 10, 180)
    images = [(i, "train", i % 2, 4, 4, 3, plain(red if i % 2 else blue, 4).tobytes()) for i in range(10)]
    images += [(50, "train", 0, 4, 4, 3, b"short"), (51, "test", 0, 4, 4, 3, plain(red, 4).tobytes()), (52, "train", None, 4, 4, 3, None)]
    files = [("/a b.png", encode(plain((180, 50, 30), 8), 2, [1])), ("/b.png", encode(plain(blue, 3), 2, [4])), ("/cut.png", encode(plain(red, 8), 2, [0])[:50]), ("/none.png", b"")]
    texts = ["/a b.png", "/b.png", "/a b.png", "/cut.png", "/none.png", "/other.png", None]
    asked = [(i, " image-classification ", t) for i, t in enumerate(texts)] + [(90, "Image-Classification", "/b.png")]
    for name, rows, schema in (
        ("images", images, "image_id long, split string, label int, height int, width int, channels int, pixels binary"),
        ("media_files", files, "path string, content binary"),
        ("prompts", asked, "prompt_id long, task string, text string"),
        ("class_names", [("images", 1, "red"), ("images", 0, "blue"), ("other", 0, "no")], "dataset string, label_id int, label_name string"),
    ):
        spark.createDataFrame(rows, schema).write.parquet(str(tmp_path / f"{name}.parquet"))
    got = {r.prompt_id: (r.label_name, r.error) for r in prompts.classify_prompted_images(spark, str(tmp_path)).collect()}
    assert got == {0: ("red", None), 1: ("blue", None), 2: ("red", None), 3: (None, "unreadable"), 4: (None, "unreadable"), 5: (None, "missing"), 6: (None, "missing")}
