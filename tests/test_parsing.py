"""Hand-written cases for the feed's text parsers, header resolution and checks."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from noticeyard.functions.jobs import backoff_minutes, outcome_error, render_command, retry_budget
from noticeyard.functions.parsing import parse_date, parse_int, parse_timestamp
from noticeyard.functions.timezones import format_local_time, ntz_literal
from noticeyard.operators.normalize import ingest_quarantine, normalize_feed
from noticeyard.schemas import FEED_RECORDS


def _values(spark, fn, texts):
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    return [r[0] for r in df.select(fn(F.col("s"))).collect()]


def test_parse_int(spark):
    assert _values(spark, parse_int, [" 12 ", "+5", "007", "1.0", "", "NULL", "１２", "1_000", "2147483648",
                                      "-2147483648", None]) == [12, 5, 7, None, None, None, None, None, None,
                                                                -2147483648, None]


def test_parse_timestamp(spark):
    got = _values(spark, parse_timestamp, ["2025-01-15T08:00:01", "1/5/2025 8:05", "2025-01-15 08:00:01",
                                           "2025-01-15T08:00:01-08:00", "2025-01-15", "2025-02-30 00:00:00",
                                           "2025-01-15 08:00:01.5", "2025-1-5 8:5:1", "2025-01-15 24:00:00"])
    assert got == [dt.datetime(2025, 1, 15, 8, 0, 1), dt.datetime(2025, 1, 5, 8, 5), dt.datetime(2025, 1, 15, 8, 0, 1),
                   None, None, None, None, dt.datetime(2025, 1, 5, 8, 5, 1), None]


def test_parse_date(spark):
    assert _values(spark, parse_date, ["1/5/2025", "2025-01-15T00:00:00", "2025-01-15", "2/30/2025"]) == [
        dt.date(2025, 1, 5), None, dt.date(2025, 1, 15), None]


def test_retry_budget_and_backoff(spark):
    df = spark.createDataFrame([(1,), (2,), (3,), (None,), (9,)], "p int")
    assert [r[0] for r in df.select(retry_budget(F.col("p"))).collect()] == [10, 5, 3, 3, 3]
    df = spark.createDataFrame([(0,), (1,), (2,), (3,)], "a int")
    assert [r[0] for r in df.select(backoff_minutes(F.col("a"))).collect()] == [2, 5, 10, 20]


def test_render_command(spark):
    df = spark.createDataFrame([("load", "DAM", dt.date(2025, 1, 15), 8, 1, "2"),
                                ("load", "DAM", dt.date(2025, 1, 15), 8, None, "2")],
                               "b string, m string, d date, h int, i int, v string")
    got = [r[0] for r in df.select(render_command(*[F.col(c) for c in "bmdhiv"])).collect()]
    assert got == ["load -m DAM -d 2025-01-15 -r 8 -i 1 -v 2", None]


def test_outcome_error(spark):
    df = spark.createDataFrame([
        (0, "warn", False, None), (1, "  boom\n　", False, None), (None, None, False, None),
        (2, "x", True, None), (3, "y", False, "ValueError('x')"), (1, "é" * 600, None, None)],
        "code int, err string, timed_out boolean, exc string")
    got = [r[0] for r in df.select(outcome_error(F.col("code"), F.col("err"), F.col("timed_out"), F.col("exc"))).collect()]
    assert got == [None, "exit=1 | stderr=boom", "exit=None | stderr=", "Timed out after 300s", "ValueError('x')",
                   "exit=1 | stderr=" + "é" * 500]


def test_local_time_offsets(spark):
    df = spark.range(1).select(
        format_local_time(ntz_literal("2025-01-14 23:00:00")).alias("a"),
        format_local_time(ntz_literal("2025-11-02 01:30:00")).alias("ambiguous"),
        format_local_time(ntz_literal("2025-03-09 02:30:00")).alias("skipped"),
        format_local_time(ntz_literal("2025-07-01 12:00:00")).alias("summer"))
    assert df.first().asDict() == {"a": "20250114T23:00-0800", "ambiguous": "20251102T01:30-0800",
                                   "skipped": "20250309T02:30-0800", "summer": "20250701T12:00-0700"}


def _records(spark, rows):
    """Raw records made up for the test: (member, row_no, [(name, value), ...])."""
    data = [(1, dt.datetime(2025, 1, 15, 8, 0, 1), m, n, [{"name": k, "value": v} for k, v in f]) for m, n, f in rows]
    return spark.createDataFrame(data, FEED_RECORDS)


BASE = [("report_name", "RPT_A"), ("oasis_section", "S"), ("market_run_id", "DAM"), ("publication_id", "7"),
        ("status", "Published"), ("atlpubversion", "1")]


def test_header_resolution(spark):
    rows = [
        ("a.csv", 1, [("REPORT_NAME", ""), ("REPORTNAME", "A")] + BASE[1:]),
        ("a.csv", 2, BASE[:4] + [("status", "NULL"), ("atlpubversion", "1"), ("opr_hr", "NULL"), ("oprhr", "5")]),
        ("b.CSV", 1, [("\ufeffReport_Name", "X")] + BASE[1:] + [("opr_hr", "1"), ("OPR_HR", "2")]),
        ("manifest.txt", 1, BASE),
    ]
    out = normalize_feed(_records(spark, rows)).orderBy("member_name", "row_no").collect()
    assert [r["report_name"] for r in out] == ["A", "RPT_A", "X"]
    assert out[1]["status"] == "NULL" and out[1]["opr_hr"] is None
    assert out[2]["opr_hr"] == 2
    assert out[0]["posted_at"] == dt.datetime(2025, 1, 15, 8, 0, 1)


def test_quarantine_reasons(spark):
    rows = [
        ("a.csv", 1, BASE),
        ("a.csv", 2, [c for c in BASE if c[0] != "status"]),
        ("a.csv", 3, BASE[:3] + [("publication_id", "99999999999")] + BASE[4:] + [("opr_hr", "2147483648")]),
        ("a.csv", 4, BASE + [(None, "extra")]),
        ("a.csv", 5, [("report_name", "R"), ("status", "")]),
    ]
    got = {r["row_no"]: r["reasons"] for r in ingest_quarantine(_records(spark, rows)).collect()}
    assert got == {2: ["missing_status"], 3: ["missing_publication_id", "int_overflow"], 4: ["extra_field"],
                   5: ["missing_oasis_section", "missing_market_run_id", "missing_publication_id",
                       "missing_atlpubversion"]}


def test_ingest_window(spark):
    from noticeyard.operators.ingest import ingest_window
    from noticeyard.schemas import PUBLICATIONS

    stored = spark.createDataFrame([(1, 1, dt.datetime(2025, 1, 15, 1, 0), None, None, None,
                                     dt.datetime(2025, 1, 15), 1)], PUBLICATIONS)
    got = ingest_window(stored, "2025-01-15 08:00:01").first()
    assert (got["start_text"], got["end_text"]) == ("20250114T23:00-0800", "20250116T00:00-0800")
    empty = ingest_window(spark.createDataFrame([], PUBLICATIONS), "2025-01-15 08:00:01").first()
    assert empty["start_text"] == "20250113T23:00-0800"
    assert empty["start_local"] == dt.datetime(2025, 1, 13, 23, 0)
