"""Missed notices, redundant jobs and revisions against plain Python over the same rows."""

from __future__ import annotations

from collections import defaultdict
from datetime import timedelta

import pytest

from noticeyard.operators import ingest
from noticeyard.plans import feed, service
from noticeyard.schemas import TABLE_SCHEMAS
from noticeyard.sources.tables import Warehouse
from tests.conftest import data_dir


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_missed_by_window(spark, scale):
    folder = data_dir(scale)
    wh = Warehouse(spark, folder)
    new = defaultdict(list)
    for p in feed.ingest_deliveries(spark, folder).collect():
        new[p["batch_id"]].append(p["publication_date"])
    newest = max(p["publication_date"] for p in wh.publications.collect() if p["publication_date"])
    got = {r["delivery_id"]: r for r in service.missed_by_window(spark, folder).collect()}
    order = wh.feed_records.select("delivered_at", "delivery_id").distinct().orderBy("delivered_at", "delivery_id").collect()
    assert len(got) == len(order)
    for _, delivery in order:
        own, start = new[delivery], newest - timedelta(hours=2)
        dates = [d for d in own if d]
        needed = max(0, (newest - min(dates)).total_seconds() / 60) if dates else None
        row = got[delivery]
        assert tuple(row)[1:4] == (start, len(own), sum(d < start for d in dates))
        assert row["needed_overlap_minutes"] == (None if needed is None else pytest.approx(needed))
        newest = max([newest, *dates])


def test_revisions_parse_the_feed_once(spark, tmp_path, monkeypatch):
    for name, schema in TABLE_SCHEMAS.items():
        spark.createDataFrame([], schema).write.parquet(f"{tmp_path}/{name}.parquet")
    calls, parse = [], ingest.parsed_records
    monkeypatch.setattr(ingest, "parsed_records", lambda *a, **b: calls.append(a) or parse(*a, **b))
    monkeypatch.setattr("noticeyard.operators.normalize.valid_rows", lambda *a, **b: pytest.fail("parsed again"))
    assert service.enqueue_revisions(spark, str(tmp_path)).isEmpty()
    assert len(calls) == 1
