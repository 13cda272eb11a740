"""Feed records are parsed once, and whole records are neither sorted nor parsed again for a filter."""

from __future__ import annotations

from datetime import datetime

from noticeyard.operators import normalize as nz
from noticeyard.operators.feed_analytics import feed_header_drift
from noticeyard.schemas import FEED_RECORDS

AT = datetime(2026, 3, 1)


def _records(spark, rows):
    """Made-up records: delivery, row number, and names with values."""
    return spark.createDataFrame([(d, AT, "a.csv", n, list(fields.items())) for d, n, fields in rows], FEED_RECORDS)


def _notice(number: str) -> dict:
    return {"report_name": "R", "oasis_section": "S", "market_run_id": "DAM", "publication_id": number, "status": "A",
            "atlpubversion": "1"}


def test_a_filter_on_reasons_does_not_parse_again(spark):
    rejected = nz.ingest_quarantine(_records(spark, [(1, 1, _notice("7")), (1, 2, _notice("x"))]))
    filters = [line for line in rejected._jdf.queryExecution().optimizedPlan().toString().splitlines() if "Filter" in line]
    assert filters and not any("array_position" in line or "RLIKE" in line for line in filters)
    assert [(r["row_no"], r["reasons"]) for r in rejected.collect()] == [(2, ["missing_publication_id"])]


def test_header_layouts_come_from_first_records_without_sorting_all(spark):
    rows = [(1, 2, {"b": "1"}), (1, 1, {"a": "1"}), (1, 1, {"a": "1"}), (2, 5, {"c": "1"}), (2, None, {"d": "1"}), (None, 1, {"a": "2"})]
    layouts = feed_header_drift(_records(spark, rows))
    assert "BroadcastHashJoin" in layouts._jdf.queryExecution().executedPlan().toString()
    assert {(tuple(r["header_names"]), r["members"], r["records"]) for r in layouts.collect()} == {(("a",), 2, 4), (("d",), 1, 2)}
