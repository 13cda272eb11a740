"""Job states between events, against a plain replay of the same rows."""

from __future__ import annotations

from collections import defaultdict
from datetime import datetime, timedelta

import pytest

from noticeyard.functions.jobs import BUDGET_BY_PRIORITY
from noticeyard.operators.events import distinct_events, with_outcome
from noticeyard.plans import queue, service
from noticeyard.sources.tables import Warehouse
from tests.conftest import data_dir

SCALES = pytest.mark.parametrize("scale", ["sf0.001", "odd"])


def replay(job, events):
    """The job's status, attempts, budget and retry time at first and after each event."""
    status, attempts, budget, retry = job["status"], job["attempt_count"], job["max_attempts"], job["rescrape_target_time"]
    yield status, attempts, budget, retry
    for e in events:
        failed = e["kind"] == "finish" and not e["success"]
        if e["kind"] == "start":
            status, attempts = "running", attempts + 1
        elif e["kind"] == "finish" and e["success"]:
            status = "done"
        elif failed or e["kind"] == "sweep" and status == "running":
            status = "failed" if attempts >= budget else "pending"
        elif e["kind"] == "requeue":
            status, attempts = "pending", 0
        elif e["kind"] == "set_priority" and e["priority"] in (None, 1, 2, 3):
            budget = BUDGET_BY_PRIORITY.get(e["priority"], 3)
        if failed:
            retry = e["event_time"] + timedelta(minutes=int(5 * 2 ** (attempts - 1)))
        yield status, attempts, budget, retry


def lives(spark, folder):
    wh = Warehouse(spark, folder)
    events = defaultdict(list)
    for e in with_outcome(distinct_events(wh.job_events)).collect():
        events[e["queue_id"]].append(e)
    for job in wh.queue_jobs.collect():
        own = sorted(events[job["queue_id"]], key=lambda e: (e["seq"], e["event_id"]))
        yield job, own, list(replay(job, own))


@SCALES
def test_events_that_do_not_fit(spark, scale):
    expected = set()
    for job, events, states in lives(spark, data_dir(scale)):
        seqs = {e["seq"] for e in events}
        for i, (e, state) in enumerate(zip(events, states)):
            wanted = {"start": "pending", "finish": "running", "sweep": "running"}.get(e["kind"], state[0])
            reasons = [name for name, broken in (
                ("unexpected_status", state[0] != wanted), ("lost_event", e["seq"] > 1 and e["seq"] - 1 not in seqs),
                ("earlier_time", i > 0 and e["event_time"] < events[i - 1]["event_time"])) if broken]
            if reasons:
                expected.add((e["event_id"], job["queue_id"], e["seq"], e["kind"], e["event_time"], state[0], tuple(reasons)))
    got = service.validate_job_events(spark, data_dir(scale)).collect()
    assert {(*tuple(r)[:6], tuple(r["reasons"])) for r in got} == expected and len(got) == len(expected)


@SCALES
def test_time_by_state(spark, scale):
    folder = data_dir(scale)
    last = max(r["event_time"] for r in Warehouse(spark, folder).job_events.collect())
    expected = defaultdict(lambda: [0, 0, 0, 0, 0])
    for job, events, states in lives(spark, folder):
        own = expected[job["report_name"]]
        own[0] += 1
        times = [datetime.fromisoformat(queue.SNAPSHOT_TIME), *(e["event_time"] for e in events), last]
        for begin, end, (status, attempts, budget, retry) in zip(times, times[1:], states):
            end = max(begin, end)
            retry_at = min(max(retry or begin, begin), end)
            if status == "running":
                own[1] += (end - begin).total_seconds() / 3600
            elif status == "pending" and attempts >= budget:
                own[4] += (end - begin).total_seconds() / 3600
            elif status == "pending":
                own[2] += (retry_at - begin).total_seconds() / 3600
                own[3] += (end - retry_at).total_seconds() / 3600
    got = {r["report_name"]: list(r)[1:] for r in service.job_time_by_state(spark, folder).collect()}
    assert got.keys() == expected.keys()
    for report, own in got.items():
        assert own == pytest.approx(expected[report])
