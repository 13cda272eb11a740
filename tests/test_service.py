"""The service run, what it stores, and rows that loads refuse."""

from __future__ import annotations

import io
import zipfile
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from noticeyard.functions.jobs import add_minutes, backoff_minutes
from noticeyard.operators import ingest as ig
from noticeyard.operators import lifecycle as lc
from noticeyard.plans import feed, queue, service, zipfeed
from noticeyard.schemas import FEED_ARCHIVES
from noticeyard.sources.tables import Warehouse

TABLES = ["rejected_records", "new_publication_types", "new_publications", "new_jobs", "jobs/version=1", "jobs/version=2"]


class Stopped(Exception):
    pass


def test_counts_add_up(spark, small):
    counts = {r["measure"]: r["value"] for r in service.run_service_cycle(spark, small).collect()}
    assert len(counts) == 11
    assert counts["total_jobs"] == Warehouse(spark, small).queue_jobs.count() + counts["new_jobs"]
    assert counts["total_jobs"] == sum(counts[f"{s}_jobs"] for s in ("pending", "running", "done", "failed"))
    assert counts["new_publications"] == feed.ingest_deliveries(spark, small).count()


def test_every_candidate_gets_a_job_or_a_reason(spark, small):
    wh = Warehouse(spark, small)
    load = feed.load(spark, small)
    candidates = ig.job_candidates(load.publications, wh.publication_types)
    taken = candidates.orderBy("publication_id").first()
    other = candidates.filter(F.col("atl_pub_xref") != taken["atl_pub_xref"]).agg(F.min("atl_pub_xref")).first()[0]
    active = wh.queue_jobs.limit(1).withColumns({
        "status": F.lit("pending"), "sys_string": F.lit(taken["sys_string"]), "source_posted_at": F.lit(taken["posted_at"])})
    types = wh.publication_types.withColumn("priority", F.when(F.col("atl_pub_xref") == other, 9).otherwise(F.col("priority")))
    result = ig.new_jobs(load.publications, types, active)
    jobs, rejected = result.jobs.collect(), {r["publication_id"]: r for r in result.rejected.collect()}
    assert {r["reason"] for r in rejected.values()} == {"bad_priority", "active_job", "duplicate"}
    assert sorted([r["publication_id"] for r in jobs] + list(rejected)) == sorted(
        r["publication_id"] for r in candidates.select("publication_id").collect())
    keys = {(r["sys_string"], r["source_posted_at"]) for r in jobs}
    for r in rejected.values():
        key = r["sys_string"], r["source_posted_at"]
        assert (r["reason"] == "bad_priority") == (r["priority"] not in (1, 2, 3))
        assert r["reason"] != "duplicate" or key in keys
        assert r["reason"] != "active_job" or key == (taken["sys_string"], taken["posted_at"])


def test_refused_priority_changes_are_listed_whatever_follows(spark, small):
    wh = Warehouse(spark, small)
    one, two = (r["queue_id"] for r in wh.queue_jobs.orderBy("queue_id").limit(2).collect())
    made_up = [(1, one, 1, 9), (1, one, 1, 9), (2, one, 2, 1), (3, two, 1, 2), (4, two, 2, 0), (5, two, 3, None), (6, -1, 1, 7)]
    events = spark.createDataFrame([(e, q, s, datetime(2026, 3, 9, s), "set_priority", p) for e, q, s, p in made_up],
                                   "event_id long, queue_id long, seq long, event_time timestamp_ntz, kind string, priority int")
    missing = {c: F.lit(None).cast(wh.job_events.schema[c].dataType) for c in wh.job_events.columns if c not in events.columns}
    got = lc.refused_priority_changes(wh.queue_jobs, events.withColumns(missing)).orderBy("event_id").collect()
    assert [(r["event_id"], r["queue_id"], r["refused_priority"], r["priority"]) for r in got] == [(1, one, 9, 1), (4, two, 0, 3)]


def test_damaged_members_of_every_kind_hide_no_others(spark, tmp_path):
    rows = []
    for kind in (zipfile.ZIP_STORED, zipfile.ZIP_DEFLATED, zipfile.ZIP_BZIP2, zipfile.ZIP_LZMA):
        content = io.BytesIO()
        with zipfile.ZipFile(content, "w", kind) as archive:
            archive.writestr("one.csv", "report_name\n" + "made up for the test\n" * 50)
            archive.writestr("two.CSV", "report_name\nwhole\n")
        start = 30 + len("one.csv")
        for at in range(start, start + 25, 3):
            damaged = bytearray(content.getvalue())
            damaged[at] ^= 0xFF
            rows.append((len(rows), f"{len(rows)}.zip", datetime(2026, 3, 1), len(damaged), bytes(damaged)))
    rows.append((len(rows), f"{len(rows)}.zip", datetime(2026, 3, 1), 4, b"none"))
    spark.createDataFrame(rows, FEED_ARCHIVES).write.parquet(str(tmp_path / "feed_archives.parquet"))
    bad = zipfeed.unreadable_archives(spark, str(tmp_path)).collect()
    assert [r for r in bad if not r["reason"] or r["path"] != f"{r['archive_id']}.zip"] == []
    assert {(r["member_no"], r["member_name"]) for r in bad} == {(1, "one.csv"), (0, None)}
    read = zipfeed.scan_zip_members(spark, str(tmp_path)).select("archive_id", "member_no").distinct().collect()
    assert {r["archive_id"] for r in read if r["member_no"] == 2} == set(range(len(rows) - 1))
    assert not {(r["archive_id"], r["member_no"]) for r in bad} & {tuple(r) for r in read}
    assert len(bad) + len(read) == 2 * len(rows) - 1


@pytest.mark.parametrize("attempt, expected", [
    (1, datetime(2026, 3, 1, 0, 5)), (3, datetime(2026, 3, 1, 0, 20)), (33, datetime(9999, 12, 31, 23, 59)),
    (60, datetime(9999, 12, 31, 23, 59)), (2000, datetime(9999, 12, 31, 23, 59))])
def test_retry_delays(spark, attempt, expected):
    start = F.lit("2026-03-01 00:00:00").cast("timestamp_ntz")
    assert spark.range(1).select(add_minutes(start, backoff_minutes(F.lit(attempt)))).first()[0] == expected


def test_failed_runs(spark, small):
    """The retry rule on made-up failures of stored jobs."""
    jobs = Warehouse(spark, small).queue_jobs
    at = datetime(2026, 3, 9)
    failed = jobs.select("queue_id", F.lit(at).cast("timestamp_ntz").alias("finish_time"), F.lit("e" * 3000).alias("error"))
    old = {r["queue_id"]: r for r in jobs.collect()}
    for r in lc.fail_jobs(jobs, failed).collect():
        before = old[r["queue_id"]]
        spent = before["attempt_count"] >= before["max_attempts"]
        assert (r["status"], r["last_error"], r["started_at"]) == ("failed" if spent else "pending", "e" * 2000, None)
        assert (r["rescrape_target_time"] - at).total_seconds() == 60 * (5 * 2 ** before["attempt_count"] // 2)
        assert (r["attempt_count"], r["priority"], r["queued_at"]) == (
            before["attempt_count"], before["priority"], before["queued_at"])


def test_priorities_set_budgets(spark, small):
    jobs = Warehouse(spark, small).queue_jobs
    changes = jobs.select("queue_id", (F.col("queue_id") % 3 + 1).cast("int").alias("priority"))
    for r in lc.set_job_priority(jobs, changes).collect():
        assert (r["priority"], r["max_attempts"]) == (r["queue_id"] % 3 + 1, {1: 10, 2: 5, 3: 3}[r["queue_id"] % 3 + 1])


def test_broken_rules_are_named(spark, small):
    good = Warehouse(spark, small).queue_jobs.filter("status = 'done' AND queue_id > 0").limit(1)
    assert queue.rp.validate_jobs(good).isEmpty()
    for change in ({"status": F.lit("lost")}, {"priority": F.lit(4)}):
        assert queue.rp.validate_jobs(good.withColumns(change)).count() == 1
