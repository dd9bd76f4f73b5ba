"""Archives and their index: every page comes back, equal payloads once, and addresses are found."""

import base64
import gzip
import hashlib
import os

from sparkprep.llm import captures

SCHEMA = "page_id long, url string, html string, archive string"


def made_pages():
    """Made-up pages: copies, null and empty payloads, a long one, one address many times, odd addresses, a missing id."""
    rows = [(i, f"https://www.Site{i % 7}.example.org/p/{i}?q=1#part", f"<p>{i % 40}</p>") for i in range(120)]
    rows += [(200 + i, "http://example.org/same", "é\r\n\r\n" * i) for i in range(30)]
    rows += [(300, None, None), (301, "no address\n", ""), (302, "http://a.b/" + "x" * 500, "<i>" * 300_000), (302, "http://a.b/" + "x" * 500, "<i>" * 300_000), (None, "http://a.b/" + "x" * 499, "<p>1</p>"), (None, "", "alone")]
    return [(*r, "clash") for r in rows]


def expected(rows):
    groups = {}
    for i, _, html, _ in rows:
        groups.setdefault(html or "", []).append(i)
    found = []
    for i, _, html, _ in rows:
        payload, ids = (html or "").encode(), [x for x in groups[html or ""] if x is not None]
        first = min(ids) if ids and min(ids) != i else None
        found.append((str(i) if i is not None else "", "response" if first is None else "revisit", len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode(), None if first is None else str(first)))
    return sorted(found, key=str)


def test_every_page_comes_back_through_the_index(spark, tmp_path, monkeypatch):
    for name, value in (("BLOCK_LINES", 7), ("ARCHIVE_BYTES", 4000), ("READ_BYTES", 3000), ("READ_GAP", 100)):
        monkeypatch.setattr(captures, name, value)
    rows, folder = made_pages(), str(tmp_path / "web")
    pages = spark.createDataFrame(rows, SCHEMA).repartition(3)
    captures.write_archives(pages, folder)
    records = captures.read_captures(captures.find_captures(spark, folder, pages)).collect()
    assert sorted([(r["id"], r["record_type"], r["payload_bytes"], r["payload_digest"], r["refers_to"]) for r in records], key=str) == expected(rows)
    assert {bytes(r["payload"]).decode() for r in records if r["payload"] is not None} == {r[2] or "" for r in rows}
    asked = spark.createDataFrame([("http://EXAMPLE.org/same#x",), ("http://example.org/none",), ("http://example.org/same",)], "url string")
    assert sorted(r["id"] for r in captures.read_captures(captures.find_captures(spark, folder, asked)).collect()) == [str(200 + i) for i in range(30)]


def test_archives_are_plain_records_one_after_the_other(spark, tmp_path):
    captures.write_archives(spark.createDataFrame(made_pages()[:40], SCHEMA).coalesce(1), str(tmp_path / "web"))
    (name,) = os.listdir(tmp_path / "web/archives")
    content, seen = gzip.open(tmp_path / "web/archives" / name).read(), 0
    while content:
        head, _, rest = content.partition(b"\r\n\r\n")
        length = int(head.rpartition(b"Content-Length: ")[2])
        assert head.startswith(b"WARC/1.1\r\nWARC-Type: response") and rest[length:length + 4] == b"\r\n\r\n"
        content, seen = rest[length + 4:], seen + 1
    assert seen == 40


def test_empty_table_and_small_payloads(spark, tmp_path):
    pages = spark.createDataFrame([(1, "http://a.b/", "ab", ""), (2, "http://a.b/", "ab", ""), (3, "http://a.b/", "abc", ""), (4, None, "abc", "")], SCHEMA)
    captures.write_archives(pages.limit(0), str(tmp_path / "none"))
    assert captures.read_captures(captures.find_captures(spark, str(tmp_path / "none"), pages)).count() == 0
    found = captures.write_archives(pages, str(tmp_path / "some"), least_bytes=3)
    assert sorted((r["id"], r["refers_to"]) for r in captures.read_captures(found).collect()) == [("1", None), ("2", None), ("3", None), ("4", "3")]
