"""Laws of the loader and the job transitions, checked on the stored tables."""

from __future__ import annotations

import io
import os
import zipfile
from datetime import datetime

from pyspark.sql import functions as F

from noticeyard.operators import ingest as ig
from noticeyard.operators import lifecycle as lc
from noticeyard.operators import reports as rp
from noticeyard.operators.events import distinct_events, with_outcome
from noticeyard.plans import feed
from noticeyard.schemas import EVENT_KINDS, JOB_COLUMNS
from noticeyard.sources.tables import Warehouse
from noticeyard.sources.zipcsv import scan_archives, zip_errors, zip_records
from tests.compare import rows_of_spark


def test_second_sweep_changes_nothing(spark, small):
    jobs = Warehouse(spark, small).queue_jobs
    once = lc.recover_stuck_jobs(jobs, "2026-03-08 00:00:00")
    twice = lc.recover_stuck_jobs(once, "2026-03-08 00:00:00")
    assert rows_of_spark(once) == rows_of_spark(twice)
    assert rp.stuck_jobs(once, "2026-03-08 00:00:00").count() == 0


def test_replaying_a_load_adds_nothing(spark, small):
    wh = Warehouse(spark, small)
    first = feed.load(spark, small)
    types = ig.all_publication_types(wh.publication_types, first.new_types)
    stored = wh.publications.unionByName(first.publications.select(*ig.PUBLICATION_COLUMNS)
                                         .withColumn("publication_id", F.col("publication_id").cast("long")))
    again = ig.load_deliveries(wh.feed_records, types, stored, wh.queue_jobs)
    assert again.publications.count() == 0
    assert again.new_types.count() == 0
    assert again.jobs.count() == 0


def test_loaded_ids_are_new_and_unique(spark, small):
    wh = Warehouse(spark, small)
    pubs = feed.ingest_deliveries(spark, small)
    assert pubs.count() == pubs.select("publication_id").distinct().count()
    assert pubs.join(wh.publications.select(F.col("publication_id").cast("int").alias("publication_id")),
                     "publication_id").count() == 0
    new_types = feed.ingest_new_publication_types(spark, small)
    keys = new_types.select("atl_pub_xref")
    assert keys.distinct().count() == new_types.count()
    assert keys.join(wh.publication_types, "atl_pub_xref").count() == 0


def test_new_jobs_keep_active_keys_unique(spark, small):
    wh = Warehouse(spark, small)
    jobs = feed.ingest_new_jobs(spark, small)
    assert jobs.select("queue_id").distinct().count() == jobs.count()
    merged = wh.queue_jobs.select("sys_string", "source_posted_at", "status").unionByName(
        jobs.select("sys_string", "source_posted_at", "status"))
    active = merged.filter(F.col("status").isin("pending", "running"))
    assert active.count() == active.select("sys_string", "source_posted_at").distinct().count()


def _brute_force_replay(jobs_rows, event_rows):
    """Replays events per job in plain Python, one event at a time."""
    state = {r["queue_id"]: dict(r.asDict()) for r in jobs_rows}
    for e in sorted(event_rows, key=lambda e: (e["queue_id"], e["seq"], e["event_id"])):
        s = state.get(e["queue_id"])
        if s is None or e["kind"] not in EVENT_KINDS:
            continue
        spent = s["attempt_count"] >= s["max_attempts"]
        if e["kind"] == "start":
            s.update(status="running", started_at=e["event_time"], attempt_count=s["attempt_count"] + 1)
        elif e["kind"] == "finish" and e["success"]:
            s.update(status="done", completed_at=e["event_time"])
        elif e["kind"] == "finish":
            from datetime import timedelta
            minutes = int(5 * 2 ** (s["attempt_count"] - 1))
            s.update(status="failed" if spent else "pending", last_error=e["error"][:2000], started_at=None,
                     rescrape_target_time=e["event_time"] + timedelta(minutes=minutes))
        elif e["kind"] == "sweep" and s["status"] == "running":
            started = s["started_at"].strftime("%Y-%m-%d %H:%M:%S") if s["started_at"] else ""
            msg = (f"Recovered by stuck-job sweep at {e['event_time']:%Y-%m-%d %H:%M:%S} after 10 min threshold "
                   f"(was running since {started}, attempt {s['attempt_count']}/{s['max_attempts']}). "
                   f"Prior error: {s['last_error'] if s['last_error'] is not None else 'none'}")
            s.update(status="failed" if spent else "pending", started_at=None, last_error=msg)
        elif e["kind"] == "requeue":
            s.update(status="pending", attempt_count=0, last_error=None, started_at=None, completed_at=None)
        elif e["kind"] == "set_priority":
            p = 3 if e["priority"] is None else e["priority"]
            if 1 <= p <= 3:
                s.update(priority=p, max_attempts={1: 10, 2: 5}.get(p, 3))
    return sorted(tuple(s[c] for c in JOB_COLUMNS) for s in state.values())


def test_event_replay_matches_brute_force(spark, small):
    wh = Warehouse(spark, small)
    jobs, events = wh.queue_jobs, wh.job_events
    got = sorted(tuple(r) for r in lc.apply_job_events(jobs, events).select(*JOB_COLUMNS).collect())
    event_rows = with_outcome(distinct_events(events)).collect()
    assert got == _brute_force_replay(jobs.collect(), event_rows)


def test_zip_round_trip(spark, tmp_path):
    # Archives made up for the test: header variants, a short and a long record,
    # a quoted field, a manifest member, and a truncated archive.
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as zf:
        zf.writestr("readme.txt", "not data")
        zf.writestr("a.CSV", '\ufeffREPORT_NAME,status\r\nR1,"Pub,lished"\r\n\r\nR2\r\nR3,x,extra\r\n')
    good = buf.getvalue()
    rows = [(1, "a.zip", datetime(2026, 3, 1), len(good), good),
            (2, "b.zip", datetime(2026, 3, 2), 10, good[:10])]
    archives = spark.createDataFrame(rows, "archive_id long, path string, modified_at timestamp, length long, "
                                           "content binary")
    scanned = scan_archives(archives)
    recs = [(r["member_name"], r["member_no"], r["row_no"], [(f["name"], f["value"]) for f in r["fields"]])
            for r in zip_records(scanned).orderBy("row_no").collect()]
    assert recs == [
        ("a.CSV", 2, 1, [("\ufeffREPORT_NAME", "R1"), ("status", "Pub,lished")]),
        ("a.CSV", 2, 2, [("\ufeffREPORT_NAME", "R2"), ("status", None)]),
        ("a.CSV", 2, 3, [("\ufeffREPORT_NAME", "R3"), ("status", "x"), (None, "extra")]),
    ]
    assert [r["archive_id"] for r in zip_errors(scanned).collect()] == [2]
