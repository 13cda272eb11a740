"""Landed archives keep ids of their own, and publications are found by their first valid row."""

from __future__ import annotations

from datetime import datetime, timezone

from noticeyard.operators import ingest
from noticeyard.schemas import FEED_RECORDS


def test_first_valid_rows_are_the_first_staged(spark):
    """Made-up notices: 1 comes in two deliveries and twice in the first, 2 is invalid at first, 3 never valid."""
    def record(delivery, row, publication, version="1"):
        names = ["report_name", "oasis_section", "market_run_id", "publication_id", "status", "atlpubversion"]
        values = ["R", "S", "M", publication, f"from {delivery}/{row}", version]
        return delivery, datetime(2026, 3, 10 - delivery, tzinfo=timezone.utc), "a.csv", row, list(zip(names, values))

    records = spark.createDataFrame([record(1, 1, "1"), record(2, 2, "1"), record(2, 1, "1"), record(2, 3, "2", None),
                                     record(1, 2, "2"), record(1, 3, "3", None)], FEED_RECORDS)
    first = ingest.first_valid_rows(records)
    assert first._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1
    assert {r["publication_id"]: r["status"] for r in first.collect()} == {1: "from 2/1", 2: "from 1/2"}
    staged = ingest.first_per_key(ingest.staged_rows(records), ["publication_id"], [*ingest.LOAD_ORDER, *ingest.SOURCE_ORDER])
    assert sorted(first.collect()) == sorted(staged.select(*first.columns).collect())
