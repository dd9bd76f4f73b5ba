"""Sniffing, parsing and media selection of landed files, and the CSV round trip."""

import tempfile
from datetime import datetime

import pytest
from sparkprep.sources import delimited

HEADER = "Account,Checking,Savings, Unit  Price ,Weight,Website,Birthday,Segment,Sku Code,Notes"

# made-up exports: one per encoding and delimiter, plus odd files
FILES = {
    "/l/a.csv": (HEADER + "\r\nAC-1,1.5,NA,$2,3kg,http://x,01012000,Retail,A-B,\"note, with comma\"\r\n").encode("utf-8"),
    "/l/b.tsv": ("﻿" + HEADER.replace(",", "\t") + "\nAC-2\t2\t\t$3\t\t\t\t\t\t\n").encode("utf-16"),
    "/l/c.csv": (HEADER.replace(",", ";") + "\n" + "\n".join(f"AC-{i};{i};;;;;;;;" for i in range(50)) + "\nAC-9;9;;;;;;;;café\n").encode("latin-1"),
    "/l/d.csv": (HEADER + '\n"AC-3","1","2","3","4","5","6","7","8","line one\nline ""two"""\n').encode("utf-8"),
    "/l/e.csv": b"Account\r\nAC-4\r\nAC-5\r\n",
    "/l/f.csv": (HEADER + "\r\n").encode("utf-8"),
    "/l/g.csv": b"",
    "/l/h.png": b"\x89PNG\r\n\x1a\n\x00\x00\x00\rIHDR",
    "/l/i.WAV": b"RIFF\x24\x00\x00\x00WAVEfmt ",
    "/l/j.csv": (HEADER + "\r\nAC-1,1.5,NA,$2,3kg,http://x,01012000,Retail,A-B,\"note, with comma\"\r\n").encode("utf-8"),
}


@pytest.fixture(scope="module")
def raw(spark):
    rows = [(p, datetime(2026, 1, 1 + i), len(c), bytearray(c)) for i, (p, c) in enumerate(FILES.items())]
    return spark.createDataFrame(rows, "path string, modification_time timestamp_ntz, length long, content binary")


def test_csv_round_trip(spark):
    # made-up rows with quotes, commas, line breaks, padding, empty text and nulls
    rows = [(1, 'a "q", b', 1.5, True, datetime(2026, 1, 2, 3, 4, 5, 6)), (2, "line\nbreak", None, None, None), (3, "  pad ", float("inf"), False, None), (4, "", 1e21, True, None)]
    df = spark.createDataFrame(rows, "row_no long, s string, x double, b boolean, t timestamp_ntz")
    out = tempfile.mkdtemp(prefix="csv-test-") + "/csv"
    delimited.write_csv(df, out, exclude=["row_no"])
    back = delimited.read_csv_text(spark, out)
    assert back.columns == ["s", "x", "b", "t"]
    key = lambda r: tuple("" if v is None else "\x00" + v for v in r)
    want = sorted((tuple(r) for r in delimited.as_text(df.drop("row_no")).collect()), key=key)
    assert sorted((tuple(r) for r in back.collect()), key=key) == want
