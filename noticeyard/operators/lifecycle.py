"""Bulk transitions of the job table.

Every transition is a ``jobs -> jobs`` function: a table of per-job changes
(at most one row per job) is joined on ``queue_id`` and one ``withColumns``
rewrites the affected columns, so a whole worker cycle, sweep or repair is
one distributed join instead of one update per job.  Columns not named stay
unchanged and every snapshot row comes out once.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from noticeyard.functions.jobs import (
    STORED_ERROR_LIMIT, add_minutes, backoff_minutes, clip, effective_priority,
    requeue_conflict_message, requeue_not_found_message, requeue_ok_message, retry_budget,
    sweep_message, valid_priority,
)
from noticeyard.functions.timezones import ntz_literal
from noticeyard.operators.events import first_event, known_events, last_event, with_outcome
from noticeyard.schemas import ACTIVE_STATUSES, EVENT_KINDS, JOB_COLUMNS

STUCK_MINUTES = 10


def _as_of(as_of) -> Column:
    return as_of if isinstance(as_of, Column) else ntz_literal(as_of)


def _apply(jobs: DataFrame, changes: DataFrame, updates: dict[str, Column]) -> DataFrame:
    """Left-join per-job changes and rewrite columns where a change exists."""
    hit = F.col("_hit")
    joined = jobs.join(changes.withColumn("_hit", F.lit(True)), "queue_id", "left")
    cols = []
    for c in JOB_COLUMNS:
        if c in updates:
            cols.append(F.when(hit.isNotNull(), updates[c]).otherwise(F.col(c)).alias(c))
        else:
            cols.append(F.col(c))
    return joined.select(*cols)


def start_jobs(jobs: DataFrame, started: DataFrame) -> DataFrame:
    """Jobs started at ``start_time``: running, start time set, one attempt added."""
    return _apply(jobs, started.select("queue_id", "start_time"), {
        "status": F.lit("running"),
        "started_at": F.col("start_time"),
        "attempt_count": F.col("attempt_count") + 1,
    })


def complete_jobs(jobs: DataFrame, finished: DataFrame) -> DataFrame:
    """Successful runs: done, completion time set; an old error stays."""
    return _apply(jobs, finished.select("queue_id", "finish_time"), {
        "status": F.lit("done"),
        "completed_at": F.col("finish_time"),
    })


def _spent() -> Column:
    return F.col("attempt_count") >= F.col("max_attempts")


def fail_jobs(jobs: DataFrame, failed: DataFrame, backoff: bool = True) -> DataFrame:
    """Failed runs: retry (pending) or fail for good once the budget is spent.

    With ``backoff`` the retry waits ``floor(5 * 2^(attempts - 1))`` minutes
    from the failure, set even on the final failure; without it the retry
    time stays.
    """
    updates = {
        "status": F.when(_spent(), F.lit("failed")).otherwise(F.lit("pending")),
        "last_error": clip(F.col("error"), STORED_ERROR_LIMIT),
        "started_at": F.lit(None).cast("timestamp_ntz"),
    }
    if backoff:
        updates["rescrape_target_time"] = add_minutes(F.col("finish_time"), backoff_minutes(F.col("attempt_count")))
    return _apply(jobs, failed.select("queue_id", "finish_time", "error"), updates)


def stuck_condition(as_of, minutes: int = STUCK_MINUTES) -> Column:
    limit = F.timestamp_add("MINUTE", F.lit(-minutes), _as_of(as_of))
    return (F.col("status") == "running") & (F.col("started_at") < limit)


def recover_stuck_jobs(jobs: DataFrame, as_of, minutes: int = STUCK_MINUTES) -> DataFrame:
    """The stuck-job sweep as one projection: no join, no shuffle.

    Rows running since before ``as_of - minutes`` go back to pending, or fail
    when their budget is spent; the message quotes the old values, since all
    columns are rewritten in one ``select``.  A second sweep at the same
    ``as_of`` changes nothing.
    """
    stuck = F.coalesce(stuck_condition(as_of, minutes), F.lit(False))
    new = {
        "status": F.when(_spent(), F.lit("failed")).otherwise(F.lit("pending")),
        "started_at": F.lit(None).cast("timestamp_ntz"),
        "last_error": sweep_message(_as_of(as_of), F.lit(minutes), F.col("started_at"),
                                    F.col("attempt_count"), F.col("max_attempts"), F.col("last_error")),
    }
    return jobs.select(*[F.when(stuck, new[c]).otherwise(F.col(c)).alias(c) if c in new else F.col(c)
                         for c in JOB_COLUMNS])


def count_stuck(jobs: DataFrame, as_of, minutes: int = STUCK_MINUTES) -> DataFrame:
    """Number of jobs a sweep recovers, those it fails included."""
    return jobs.agg(F.count_if(F.coalesce(stuck_condition(as_of, minutes), F.lit(False))).alias("recovered"))


@dataclass
class Requeue:
    jobs: DataFrame
    messages: DataFrame


def requeue_jobs(jobs: DataFrame, requests: DataFrame) -> Requeue:
    """Operator repair: reset requested jobs of any status to pending, attempts 0.

    A request is refused when another job holding the same
    ``(sys_string, source_posted_at)`` is active, or is requested too with a
    lower id, so no two active jobs share a key afterwards.  ``queued_at``,
    the retry time, priority and budget stay.  Also returns one answer per
    requested id: reset, refused for a conflict, or not found.
    """
    key = ["sys_string", "source_posted_at"]
    req = requests.select("queue_id").distinct().withColumn("_requested", F.lit(True))
    flagged = jobs.join(req, "queue_id", "left").withColumn(
        "_requested", F.coalesce(F.col("_requested"), F.lit(False)))
    is_active = F.col("status").isin(*ACTIVE_STATUSES)
    # Per key: how many active jobs hold it and the lowest requested id.
    per_key = (flagged.filter(is_active | F.col("_requested"))
               .groupBy(*key)
               .agg(F.count_if(is_active).alias("_active"),
                    F.min(F.when(F.col("_requested"), F.col("queue_id"))).alias("_min_req")))
    asked = (flagged.filter(F.col("_requested"))
             .select("queue_id", "status", *key)
             .join(per_key, key, "left"))
    other_active = (F.coalesce(F.col("_active"), F.lit(0))
                    - F.when(F.col("status").isin(*ACTIVE_STATUSES), 1).otherwise(0)) > 0
    lower_request = F.coalesce(F.col("_min_req") < F.col("queue_id"), F.lit(False))
    judged = asked.select("queue_id", F.col("status").alias("old_status"),
                          (other_active | lower_request).alias("conflict"))
    reset = judged.filter(~F.col("conflict")).select("queue_id")
    out = _apply(jobs, reset, {
        "status": F.lit("pending"),
        "attempt_count": F.lit(0),
        "last_error": F.lit(None).cast("string"),
        "started_at": F.lit(None).cast("timestamp_ntz"),
        "completed_at": F.lit(None).cast("timestamp_ntz"),
    })
    answers = req.select("queue_id").join(judged, "queue_id", "left")
    outcome = (F.when(F.col("conflict").isNull(), F.lit("not_found"))
               .when(F.col("conflict"), F.lit("conflict"))
               .otherwise(F.lit("ok")))
    message = (F.when(F.col("conflict").isNull(), requeue_not_found_message(F.col("queue_id")))
               .when(F.col("conflict"), requeue_conflict_message(F.col("queue_id")))
               .otherwise(requeue_ok_message(F.col("queue_id"), F.col("old_status"))))
    return Requeue(out, answers.select("queue_id", outcome.alias("outcome"), message.alias("message")))


def set_job_priority(jobs: DataFrame, changes: DataFrame) -> DataFrame:
    """New priorities (NULL means 3) with the budget re-derived; status and attempts stay."""
    return _apply(jobs, changes.select("queue_id", F.col("priority").alias("new_priority")), {
        "priority": F.col("new_priority"),
        "max_attempts": retry_budget(F.col("new_priority")),
    })


def upgrade_legacy_jobs(legacy: DataFrame) -> DataFrame:
    """A snapshot from before priorities in the current schema: priority 3, no retry time."""
    return legacy.select(*[
        F.lit(3).alias("priority") if c == "priority"
        else F.lit(None).cast("timestamp_ntz").alias(c) if c == "rescrape_target_time"
        else retry_budget(F.lit(3)).alias(c) if c == "max_attempts"
        else F.col(c)
        for c in JOB_COLUMNS
    ])


def merge_snapshots(current: DataFrame, legacy: DataFrame) -> DataFrame:
    return current.select(*JOB_COLUMNS).unionByName(upgrade_legacy_jobs(legacy))


# ---------------------------------------------------------------------------
# Transitions driven by the event log
# ---------------------------------------------------------------------------

def first_starts(jobs: DataFrame, events: DataFrame) -> DataFrame:
    """Per known job, the time of its lowest-seq start event."""
    starts = known_events(events, jobs).filter(F.col("kind") == "start")
    return first_event(starts, ["event_time"]).withColumnRenamed("event_time", "start_time")


def _finishes(jobs: DataFrame, events: DataFrame) -> DataFrame:
    return with_outcome(known_events(events, jobs).filter(F.col("kind") == "finish"))


def first_successes(jobs: DataFrame, events: DataFrame) -> DataFrame:
    ok = _finishes(jobs, events).filter(F.col("success"))
    return first_event(ok, ["event_time"]).withColumnRenamed("event_time", "finish_time")


def first_failures(jobs: DataFrame, events: DataFrame) -> DataFrame:
    bad = _finishes(jobs, events).filter(~F.col("success"))
    return first_event(bad, ["event_time", "error"]).withColumnRenamed("event_time", "finish_time")


def requeue_requests(events: DataFrame) -> DataFrame:
    """Distinct job ids of requeue events, unknown ids included."""
    return events.filter(F.col("kind") == "requeue").select("queue_id").distinct()


def priority_changes(jobs: DataFrame, events: DataFrame) -> DataFrame:
    """Per known job, its highest-seq priority change (NULL means 3), unless its value is outside 1-3."""
    changes = known_events(events, jobs).filter(F.col("kind") == "set_priority")
    last = last_event(changes, ["priority"]).withColumn("priority", effective_priority(F.col("priority")))
    return last.filter(valid_priority(F.col("priority")))


def refused_priority_changes(jobs: DataFrame, events: DataFrame) -> DataFrame:
    """Logged changes to a priority outside 1-3, with the priority that the job has after all events."""
    refused = known_events(events.filter((F.col("kind") == "set_priority") & ~valid_priority(F.col("priority"))), jobs)
    asked = refused.select("queue_id").distinct()
    current = apply_job_events(jobs.join(asked, "queue_id", "left_semi"), events.join(asked, "queue_id", "left_semi"))
    return refused.withColumnRenamed("priority", "refused_priority").join(
        current.select("queue_id", "priority"), "queue_id").select(
        "event_id", "queue_id", "event_time", "refused_priority", "priority")


def stranded_by_changes(jobs: DataFrame, changed: DataFrame) -> DataFrame:
    """Pending jobs that a priority change leaves with a spent budget."""
    old = jobs.select("queue_id", F.col("priority").alias("old_priority"),
                      F.col("max_attempts").alias("old_max_attempts"),
                      (F.col("attempt_count") >= F.col("max_attempts")).alias("_was_stranded"))
    return (changed.filter((F.col("status") == "pending") & (F.col("attempt_count") >= F.col("max_attempts")))
            .join(old, "queue_id", "inner")
            .filter(~F.col("_was_stranded"))
            .select("queue_id", "old_priority", "old_max_attempts", "priority", "max_attempts",
                    "attempt_count"))


# ---------------------------------------------------------------------------
# Replaying the whole event log onto a snapshot
# ---------------------------------------------------------------------------

STATE_COLUMNS = ["status", "attempt_count", "max_attempts", "priority", "started_at", "completed_at",
                 "last_error", "rescrape_target_time"]


def _step(s: Column, e: Column) -> Column:
    """The job state after one event; every event acts at its ``event_time``."""
    kind, t = e["kind"], e["event_time"]
    is_start = kind == "start"
    is_ok = (kind == "finish") & e["success"]
    is_fail = (kind == "finish") & ~e["success"]
    is_sweep = (kind == "sweep") & F.coalesce(s["status"] == "running", F.lit(False))
    is_requeue = kind == "requeue"
    new_priority = effective_priority(e["priority"])
    is_priority = (kind == "set_priority") & valid_priority(new_priority)
    spent = s["attempt_count"] >= s["max_attempts"]
    null_ts = F.lit(None).cast("timestamp_ntz")
    settle = F.when(spent, F.lit("failed")).otherwise(F.lit("pending"))
    return F.struct(
        F.when(is_start, F.lit("running")).when(is_ok, F.lit("done"))
        .when(is_fail | is_sweep, settle).when(is_requeue, F.lit("pending"))
        .otherwise(s["status"]).alias("status"),
        F.when(is_start, s["attempt_count"] + 1).when(is_requeue, F.lit(0))
        .otherwise(s["attempt_count"]).alias("attempt_count"),
        F.when(is_priority, retry_budget(new_priority)).otherwise(s["max_attempts"]).alias("max_attempts"),
        F.when(is_priority, new_priority).otherwise(s["priority"]).alias("priority"),
        F.when(is_start, t).when(is_fail | is_sweep | is_requeue, null_ts)
        .otherwise(s["started_at"]).alias("started_at"),
        F.when(is_ok, t).when(is_requeue, null_ts).otherwise(s["completed_at"]).alias("completed_at"),
        F.when(is_fail, clip(e["error"], STORED_ERROR_LIMIT))
        .when(is_sweep, sweep_message(t, F.lit(STUCK_MINUTES), s["started_at"], s["attempt_count"],
                                      s["max_attempts"], s["last_error"]))
        .when(is_requeue, F.lit(None).cast("string"))
        .otherwise(s["last_error"]).alias("last_error"),
        F.when(is_fail, add_minutes(t, backoff_minutes(s["attempt_count"])))
        .otherwise(s["rescrape_target_time"]).alias("rescrape_target_time"),
    )


def applicable_events(jobs: DataFrame, events: DataFrame) -> DataFrame:
    """Distinct events of known jobs and known kinds, with run outcomes."""
    ev = known_events(events, jobs).filter(F.col("kind").isin(*EVENT_KINDS))
    return with_outcome(ev)


def fold_events(jobs: DataFrame, events: DataFrame) -> DataFrame:
    """Job rows after applying ``events`` (already applicable) in seq order per job.

    Events are grouped per job into one seq-sorted array and folded with the
    native ``aggregate`` function; jobs without events pass through untouched.
    """
    per_job = (events.groupBy("queue_id")
               .agg(F.array_sort(F.collect_list(F.struct(
                   "seq", "event_id", "kind", "event_time", "success", "error", "priority"))).alias("_events")))
    joined = jobs.join(per_job, "queue_id", "left")
    init = F.struct(*[F.col(c).alias(c) for c in STATE_COLUMNS])
    final = F.when(F.col("_events").isNull(), init).otherwise(F.aggregate("_events", init, _step))
    return joined.withColumn("_state", final).select(
        *[F.col(f"_state.{c}").alias(c) if c in STATE_COLUMNS else F.col(c) for c in JOB_COLUMNS])


def apply_job_events(jobs: DataFrame, events: DataFrame) -> DataFrame:
    """The current job table: every applicable logged event replayed onto the snapshot."""
    return fold_events(jobs, applicable_events(jobs, events))


def states_between_events(jobs: DataFrame, events: DataFrame) -> DataFrame:
    """Every state each job holds, from ``since`` (NULL for the snapshot), with the event that ends it as ``next``.

    ``events`` are distinct events of known jobs with their outcomes; those of
    an unknown kind change nothing.  ``next`` is NULL for a job's last state.
    """
    per_job = (events.groupBy("queue_id")
               .agg(F.array_sort(F.collect_list(F.struct(
                   "seq", "event_id", "kind", "event_time", "success", "error", "priority"))).alias("_events")))
    joined = jobs.join(per_job, "queue_id", "left")
    known = F.when(F.col("_events").isNotNull(), F.col("_events")).otherwise(F.array())

    def entry(since: Column, state: Column) -> Column:
        return F.struct(since.alias("since"), *[state[c].alias(c) for c in STATE_COLUMNS])

    snapshot = F.struct(*[F.col(c).alias(c) for c in STATE_COLUMNS])
    init = F.struct(snapshot.alias("cur"), F.array(entry(F.lit(None).cast("timestamp_ntz"), snapshot)).alias("hist"))

    def step(acc: Column, e: Column) -> Column:
        nxt = _step(acc["cur"], e)
        return F.struct(nxt.alias("cur"), F.array_append(acc["hist"], entry(e["event_time"], nxt)).alias("hist"))

    spans = F.zip_with(F.aggregate(known, init, step)["hist"], known,
                       lambda state, event: F.struct(state.alias("state"), event.alias("next")))
    return (joined.select("queue_id", "report_name", F.explode(spans).alias("_s"))
            .select("queue_id", "report_name", "_s.state.*", "_s.next"))


def state_timeline(jobs: DataFrame, events: DataFrame) -> DataFrame:
    """Every state each job holds: from ``since`` (NULL for the snapshot) until ``until`` (NULL for the last state)."""
    return states_between_events(jobs, applicable_events(jobs, events)).select(
        "queue_id", "since", F.col("next.event_time").alias("until"), *STATE_COLUMNS)


# DuckDB SQL of the bulk transitions at the snapshot time.
_JOB_LIST = ", ".join(JOB_COLUMNS)
_DISTINCT_KNOWN = """(SELECT * FROM job_events WHERE queue_id IN (SELECT queue_id FROM queue_jobs)
                      QUALIFY row_number() OVER (PARTITION BY event_id) = 1)"""

RECOVER_STUCK_JOBS_SQL = """
SELECT queue_id, sys_string, report_name, market_run_id, opr_dt, opr_hr, opr_interval, source_posted_at,
       CASE WHEN stuck THEN (CASE WHEN attempt_count >= max_attempts THEN 'failed' ELSE 'pending' END)
            ELSE status END AS status,
       attempt_count, max_attempts, queued_at,
       CASE WHEN stuck THEN NULL ELSE started_at END AS started_at,
       completed_at,
       CASE WHEN stuck THEN 'Recovered by stuck-job sweep at 2026-03-08 00:00:00 after 10 min threshold '
                            || '(was running since ' || strftime(started_at, '%Y-%m-%d %H:%M:%S')
                            || ', attempt ' || attempt_count || '/' || max_attempts || '). Prior error: '
                            || coalesce(last_error, 'none')
            ELSE last_error END AS last_error,
       priority, rescrape_target_time
FROM (SELECT *, coalesce(status = 'running'
                         AND started_at < TIMESTAMP '2026-03-08 00:00:00' - INTERVAL 10 MINUTE, false) AS stuck
      FROM queue_jobs)
"""

START_JOBS_SQL = f"""
WITH s AS (SELECT queue_id, arg_min(event_time, (seq, event_id)) AS t
           FROM {_DISTINCT_KNOWN} WHERE kind = 'start' GROUP BY queue_id)
SELECT j.queue_id, sys_string, report_name, market_run_id, opr_dt, opr_hr, opr_interval, source_posted_at,
       CASE WHEN s.t IS NULL THEN status ELSE 'running' END AS status,
       CASE WHEN s.t IS NULL THEN attempt_count ELSE attempt_count + 1 END AS attempt_count,
       max_attempts, queued_at,
       CASE WHEN s.queue_id IS NULL THEN started_at ELSE s.t END AS started_at,
       completed_at, last_error, priority, rescrape_target_time
FROM queue_jobs j LEFT JOIN s ON j.queue_id = s.queue_id
"""

UPGRADE_LEGACY_JOBS_SQL = f"""
SELECT {_JOB_LIST} FROM queue_jobs
UNION ALL
SELECT queue_id, sys_string, report_name, market_run_id, opr_dt, opr_hr, opr_interval, source_posted_at, status,
       attempt_count, 3 AS max_attempts, queued_at, started_at, completed_at, last_error, 3 AS priority,
       CAST(NULL AS TIMESTAMP) AS rescrape_target_time
FROM legacy_jobs
"""
