"""Round trip of pages through web archives."""

from __future__ import annotations

import hashlib
import os
import re
import zlib

import pytest
from noticeyard.llm import warc

SCHEMA = "page_id bigint, url string, html string"


def expected(rows):
    last = {}
    for page, _, html in rows:
        payload = (html or "").encode()
        if len(payload) >= 1000 and page is not None:
            last[payload] = max(page, last.get(payload, page))
    out = []
    for page, _, html in rows:
        payload = (html or "").encode()
        to = last.get(payload)
        again = to is not None and to != page
        out.append((page, len(payload), hashlib.sha1(payload).hexdigest(), "revisit" if again else "response",
                    to if again else None))
    return sorted(out, key=repr)


def result(captures):
    return sorted((tuple(r)[:5] for r in captures.collect()), key=repr)


def test_round_trip(spark, tmp_path):
    large = "<p>é😀</p>\r\n\r\nWARC/1.1\r\n" * 60
    rows = [(1, "http://a.example/", large), (2, "http://b.example/", large), (3, None, None), (4, "x\r\ny", ""),
            (5, "http://c.example/", "small"), (6, "http://d.example/", "small"), (7, "http://e.example/", large + "\n"),
            (2, "http://b.example/", large), (None, "http://f.example/", "no id")]
    folder = str(tmp_path / "archive")
    captures = warc.archive_pages(spark.createDataFrame(rows, SCHEMA), folder)
    assert result(captures) == expected(rows)
    assert captures.filter("request IS NULL OR metadata IS NULL").count() == 0
    stored = [os.path.join(folder, f) for f in os.listdir(folder) if f.endswith(".txt")]
    records = []
    for path in stored:
        with open(path, "rb") as file:
            left = file.read()
        while left:  # each record is a member that can be read alone
            member = zlib.decompressobj(31)
            records += warc.parse_records(member.decompress(left))
            left = member.unused_data
    assert len(records) == 3 * len(rows)
    for fields, _ in records:
        assert re.fullmatch(r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\dZ", fields["WARC-Date"])
        assert ("WARC-Profile" in fields) == (fields["WARC-Type"] == "revisit")


def test_very_long_page(spark):
    rows = [(1, "http://a.example/", "made up " * 3_000_000), (2, "http://b.example/", "short")]
    assert result(warc.archive_pages(spark.createDataFrame(rows, SCHEMA))) == expected(rows)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_stored_pages(spark, scale):
    pages = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], scale, "pages.parquet"))
    assert result(warc.archive_pages(pages)) == expected([(r["page_id"], r["url"], r["html"]) for r in pages.collect()])
    assert warc.archive_pages(pages.limit(0)).count() == 0
