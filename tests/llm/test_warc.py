"""WARC archives: what is written is read back, through any part of the index."""

from __future__ import annotations

import gzip
from hashlib import sha256
from pathlib import Path

from almanac.llm import warc
from almanac.llm.warc import read_archives, write_archives

LONG = "<p>é</p>" * 40
PAGES = [
    (5, "http://a/1", LONG),
    (3, "http://a/ 2", LONG),
    (9, None, LONG),
    (None, "http://b/", LONG),
    (1, "http://b/\r\nX: y", "short"),
    (2, "http://b/3", "short"),
    (4, "http://b/4", None),
    (6, "http://b/5", "\r\n\r\nWARC/1.1\r\n" * 60_000),
    (7, "http://b/6", "x" * 100),
    (7, "http://b/6", "x" * 100),
]


def test_round_trip(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(warc, "GAP_BYTES", 10)
    pages = spark.createDataFrame([(*p, "x") for p in PAGES], "page_id long, url string, html string, digest string").repartition(3)
    index = write_archives(pages, str(tmp_path), file_bytes=600)
    found = read_archives(index, str(tmp_path)).collect()
    assert len(found) == len(PAGES)
    html = {p[0]: (p[2] or "").encode() for p in PAGES}
    for r in found:
        assert (r.payload_bytes, r.payload_digest) == (len(html[r.page_id]), sha256(html[r.page_id]).hexdigest())
        assert r.payload is None if r.record_type == "revisit" else bytes(r.payload) == html[r.page_id]
    revisits = {(r.page_id, r.refers_to) for r in found if r.record_type == "revisit"}
    assert revisits == {(5, 3), (9, 3), (None, 3)}


def test_index_rows_choose_the_records(spark, tmp_path):
    pages = spark.createDataFrame([(n, f"http://a/{n}", f"page {n}") for n in range(200)], "page_id long, url string, html string")
    index = write_archives(pages.coalesce(2), str(tmp_path))
    some = read_archives(index.where("page_id % 7 = 3"), str(tmp_path)).select("page_id", "payload").collect()
    assert {(r.page_id, bytes(r.payload)) for r in some} == {(n, b"page %d" % n) for n in range(3, 200, 7)}


def test_files_are_plain_archives(spark, tmp_path):
    write_archives(spark.createDataFrame([(1, "http://a/", "<p>x</p>")], "page_id long, url string, html string"), str(tmp_path))
    (file,) = Path(tmp_path, "archives").iterdir()
    text = gzip.decompress(file.read_bytes()).decode()
    assert text.startswith("WARC/1.1\r\nWARC-Type: response\r\n")
    assert text.endswith("\r\n\r\n<p>x</p>\r\n\r\n")


def test_empty_table(spark, tmp_path):
    index = write_archives(spark.createDataFrame([], "page_id long, url string, html string"), str(tmp_path))
    assert read_archives(index, str(tmp_path)).count() == 0
