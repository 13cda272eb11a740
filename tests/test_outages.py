"""Histories of reports and notices against plain Python over the same rows."""

from __future__ import annotations

import math
import random
from collections import defaultdict
from datetime import timezone
from itertools import groupby
from zoneinfo import ZoneInfo

import pytest
from pyspark.sql import functions as F
from noticeyard.operators.events import distinct_events, with_outcome
from noticeyard.operators.ingest import all_publication_types
from noticeyard.plans import analytics, feed, queue, service
from noticeyard.schemas import TABLE_SCHEMAS
from noticeyard.sources.tables import Warehouse
from tests.conftest import data_dir

SCALES = pytest.mark.parametrize("scale", ["sf0.001", "odd"])


def published(wall):
    """UTC wall time of a Pacific one."""
    return wall.replace(tzinfo=ZoneInfo("America/Los_Angeles")).astimezone(timezone.utc).replace(tzinfo=None)


@SCALES
def test_failure_streaks(spark, scale):
    wh = Warehouse(spark, data_dir(scale))
    reports = {r["queue_id"]: r["report_name"] for r in wh.queue_jobs.collect()}
    runs = defaultdict(list)
    for e in with_outcome(distinct_events(wh.job_events.filter("kind = 'finish'"))).collect():
        if e["queue_id"] in reports:
            runs[reports[e["queue_id"]]].append((e["event_time"], e["event_id"], e["success"], e["queue_id"]))
    expected = set()
    for report, own in runs.items():
        parts = [(ok, list(part)) for ok, part in groupby(sorted(own), key=lambda e: e[2])]
        following = [part[0][0] for _, part in parts[1:]] + [None]
        streaks = [(part, ended) for (ok, part), ended in zip(parts, following) if not ok]
        expected |= {(report, i, p[0][0], p[-1][0], ended, len(p), len({e[3] for e in p}))
                     for i, (p, ended) in enumerate(streaks, 1)}
    got = service.failure_streaks(spark, data_dir(scale)).collect()
    assert {tuple(r) for r in got} == expected and len(got) == len(expected)


@SCALES
def test_silent_reports(spark, scale):
    wh, load = Warehouse(spark, data_dir(scale)), feed.load(spark, data_dir(scale))
    types = {t["atl_pub_xref"]: (t["report_name"], t["market_run_id"])
             for t in all_publication_types(wh.publication_types, load.new_types).collect()}
    times = defaultdict(list)
    for p in wh.publications.collect() + load.publications.collect():
        if p["publication_date"] and p["atl_pub_xref"] in types:
            times[types[p["atl_pub_xref"]]].append(published(p["publication_date"]))
    as_of = max(max(own) for own in times.values())
    got = service.silent_reports(spark, data_dir(scale)).withColumn(
        "last_published_at", F.col("last_published_at").cast("timestamp_ntz")).collect()
    assert len(got) == len(times)
    for row in got:
        own = sorted(times[row["report_name"], row["market_run_id"]])
        gap = max(((b - a).total_seconds() / 60 for a, b in zip(own, own[1:])), default=None)
        silent = (as_of - own[-1]).total_seconds() / 60
        assert (row["publications"], row["last_published_at"]) == (len(own), own[-1])
        assert row["longest_gap_minutes"] == (None if gap is None else pytest.approx(gap))
        assert row["silent_minutes"] == pytest.approx(silent)
        assert row["silent"] == (gap is not None and silent > gap)


@SCALES
def test_notice_to_data_latency(spark, scale):
    folder = data_dir(scale)
    made = {r["queue_id"]: r["publication_id"] for r in analytics.job_publication_lineage(spark, folder).collect()}
    dates = {r["publication_id"]: r["publication_date"] for r in Warehouse(spark, folder).publications.collect()}
    jobs = defaultdict(list)
    for job in queue.apply_job_events(spark, folder).collect():
        if made.get(job["queue_id"]) is not None:
            jobs[job["report_name"], job["market_run_id"]].append(job)
    got = service.notice_to_data_latency(spark, folder).collect()
    assert len(got) == len(jobs)
    for row in got:
        own = jobs[row["report_name"], row["market_run_id"]]
        minutes = sorted((j["completed_at"] - published(dates[made[j["queue_id"]]])).total_seconds() / 60 for j in own
                         if j["status"] == "done" and j["completed_at"] and dates[made[j["queue_id"]]])
        n = len(minutes)
        places = [minutes[math.ceil(n * p / 100) - 1] if n else None for p in (50, 95, 100)]
        assert tuple(row)[2:6] == (len(own), sum(j["status"] == "done" for j in own),
                                   sum(j["status"] == "failed" for j in own), n)
        assert list(row)[6:] == [None if p is None else pytest.approx(p) for p in places]


def test_publication_history_is_ordered_in_one_shuffle(spark, tmp_path):
    """One shuffle finds each delivery's last record, and one puts the states of a publication in order."""
    for name, schema in TABLE_SCHEMAS.items():
        spark.createDataFrame([], schema).write.parquet(f"{tmp_path}/{name}.parquet")
    plan = service.publication_history(spark, str(tmp_path))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning(publication_id") == 2
