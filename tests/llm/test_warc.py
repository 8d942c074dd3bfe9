"""Archives: an exact round trip, references between copies, and damage."""

import gzip
import hashlib
import io
import os
import tempfile

import pytest

from fleetwx.llm import warc

DATE = "2026-01-01T00:00:00Z"


def test_round_trip(spark):
    long = "<p>é</p>" * 20
    rows = [(1, "http://a/ b\r\nX: y", long, 5), (2, None, long, 5), (3, "u", "short", 5), (4, "u", "short", 5), (5, "u", None, 5),
            (6, "u", "", 5), (None, "u", long, 5), (7, "u", "\r\n\r\n" * 60, 5), (9, "u", "twice" * 30, 5), (9, "u", "twice" * 30, 5),
            (10, "u", "x" * 3_000_000, 5)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, payload int")
    folder = tempfile.mkdtemp(prefix="fleetwx-warc-")
    archives = warc.write_archives(pages, DATE, folder)
    assert sum(r.records for r in archives.collect()) == len(rows)
    got = sorted(map(tuple, warc.read_archives(archives, folder, with_payload=True).collect()), key=str)
    refers = {2: 1, None: 1}
    expected = []
    for page, _, html, _ in rows:
        payload, first = (html or "").encode(), refers.get(page)
        expected.append((page, len(payload), hashlib.sha256(payload).hexdigest(), "revisit" if first else "response", first,
                         None if first else bytearray(payload)))
    assert got == sorted(expected, key=str)
    for name in os.listdir(folder):
        gzip.open(os.path.join(folder, name)).read()


def test_empty_table(spark):
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    archives = warc.write_archives(pages, DATE)
    assert warc.read_archives(archives, "file:///").collect() == []


def test_damaged_archives_are_refused():
    record = warc.member({"WARC-Type": "resource"}, b"block")
    assert [b for _, b in warc.records(io.BytesIO(record * 3))] == [b"block"] * 3
    for bad in (record[:-9], record + b"junk", gzip.compress(gzip.decompress(record).replace(b"block", b"blocK")),
                gzip.compress(gzip.decompress(record).replace(b"Length: 5", b"Length: 4"))):
        with pytest.raises(ValueError):
            list(warc.records(io.BytesIO(bad)))
