"""Edge cases of the loaders and the queue.  Archives, jobs and events here are made up for the tests."""

from __future__ import annotations

import datetime as dt
import io
import os
import time
import zipfile

from noticeyard.functions.jobs import add_minutes, backoff_minutes
from noticeyard.sources.zipcsv import _archive_rows
from pyspark.sql import functions as F


def _archive(text: str) -> bytes:
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w", zipfile.ZIP_DEFLATED) as archive:
        archive.writestr("a.csv", text)
    return out.getvalue()


def test_long_fields_and_lone_returns_stay_in_their_record():
    rows = list(_archive_rows(1, _archive("h,i\r\n" + "x" * 200_000 + ",a\rb\r\n")))
    assert [[f["value"] for f in r["fields"]] for r in rows] == [["x" * 200_000, "a\rb"]]


def test_damaged_members_are_reported():
    good = _archive("h,i\r\n" + "1,2\r\n" * 50)
    for at in range(0, len(good), 3):
        bad = bytearray(good)
        bad[at] ^= 0xFF
        list(_archive_rows(1, bytes(bad)))
    encrypted = bytearray(good)
    encrypted[6] |= 1
    encrypted[good.index(b"PK\x01\x02") + 8] |= 1
    assert [r["error"] is not None for r in _archive_rows(1, bytes(encrypted))] == [True]


def test_backoff_of_many_attempts(spark):
    row = spark.range(1).select(
        backoff_minutes(F.lit(31)).alias("minutes"),
        add_minutes(F.lit("2026-03-08 00:00:00").cast("timestamp_ntz"), backoff_minutes(F.lit(3))).alias("retry")).first()
    assert row["minutes"] == 5 * 2 ** 30 and row["retry"] == dt.datetime(2026, 3, 8, 0, 20)
