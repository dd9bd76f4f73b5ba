"""Files cut into byte ranges give the same rows as one reader over the whole file."""

import csv
import io
import random

import pytest

from sparkprep.sources import large_files

CELLS = ['plain', 'two "inner" marks', '"', '""', "line\nend", "line\r\nend", ";", ",", "", " ", "é", "日本", '\n"\n', '";\n', "x" * 90, "1.5"]


def made_file(rows, seed, line_end, encoding="utf-8", mark=b""):
    """Made-up cells, many with quotes and line ends; some unquoted fields hold a mark in their middle."""
    rng, text = random.Random(seed), io.StringIO(newline="")
    writer = csv.writer(text, delimiter=";", lineterminator=line_end)
    writer.writerow(["Row No", "First  Name", "first name", "", "Note"])
    for i in range(rows):
        cells = [c for c in CELLS if encoding == "utf-8" or c.isascii() or c == "é"]
        writer.writerow([i, *rng.choices(cells, k=rng.choice([4, 4, 4, 2, 6]))])
        if rng.random() < 0.2:
            text.write(f'{i};5" pipe;a "quoted" word;;{line_end}{line_end}')
    return mark + text.getvalue().encode(encoding)


def whole(content, encoding="utf-8-sig"):
    return [r for r in csv.reader(io.StringIO(content.decode(encoding), newline=""), delimiter=";") if r]


def in_ranges(path, size, step, encoding):
    """The rows by the library's own steps, with the outcomes chained in a plain loop."""
    starts = [s for at in range(0, size, step) if (s := large_files.first_line_start(path, at, min(size, at + step))) is not None and s < size]
    rows, inside = [], False
    for start, end in zip(starts, [*starts[1:], size]):
        rows += large_files.range_records(path, start, end, inside, encoding, ";")
        inside = large_files.scan_range(path, start, end, ";")[inside]
    return [r for r in rows if r]


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_any_cut_gives_the_same_records(tmp_path, line_end):
    for seed in range(12):
        content = made_file(12, seed, line_end, mark=large_files.UTF8_BOM if seed % 3 == 0 else b"")
        (tmp_path / "f").write_bytes(content)
        for step in (1, 3, 7, 20, 50, 333, len(content)):
            assert in_ranges(str(tmp_path / "f"), len(content), step, "utf-8") == whole(content), (seed, step)


def test_folder_of_odd_files_is_one_typed_table(spark, tmp_path):
    files = {
        "a.csv": made_file(300, 1, "\r\n"),
        "b.csv": made_file(60, 2, "\n", "latin-1"),
        "c d.csv": made_file(60, 3, "\n", "utf-16"),
        "e.csv": "Row No|Size|Flag|Long\n7|1e3|TRUE|123456789012345678901234567890\n8|-.5|false|N/A\n".encode(),
    }
    for name, content in files.items():
        (tmp_path / name).write_bytes(content)
    got = large_files.read_delimited(spark, str(tmp_path), range_bytes=700)
    assert got.dtypes == [("row_no", "bigint"), ("first_name", "string"), ("first_name_2", "string"), ("column_4", "string"), ("note", "string"), ("size", "double"), ("flag", "boolean"), ("long", "double")]
    want = [(7, *[None] * 4, 1000.0, True, float("123456789012345678901234567890")), (8, *[None] * 4, -0.5, False, None)]
    for name, encoding in (("a.csv", "utf-8"), ("b.csv", "latin-1"), ("c d.csv", "utf-16")):
        for row in whole(files[name], encoding)[1:]:
            cells = [None if c in large_files.NULL_TOKENS else c for c in [*row, *[None] * 5][:5]]
            want.append((int(cells[0]), *cells[1:], None, None, None))
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(want, key=repr)


def test_files_that_are_no_tables_are_named(spark, tmp_path):
    (tmp_path / "good.csv").write_text("a,b\n1,2\n")
    (tmp_path / "empty.csv").write_bytes(b"")
    (tmp_path / "picture.csv").write_bytes(b"\x89PNG\r\n\x1a\n\x00\x00")
    with pytest.raises(ValueError, match="empty.csv: empty file"):
        large_files.read_delimited(spark, str(tmp_path))
    assert large_files.read_delimited(spark, str(tmp_path), skip_unreadable=True).collect() == [(1, 2)]
    reasons = {r["path"].rsplit("/", 1)[1]: r["reason"] for r in large_files.describe_files(spark, str(tmp_path)).collect()}
    assert reasons == {"good.csv": None, "empty.csv": "empty file", "picture.csv": "not delimited text"}
