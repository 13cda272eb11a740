"""The job lifecycle event log: dedup, classification and the events that apply.

Workers log events at least once, so an event can arrive twice; copies share
``event_id`` and are identical.  ``seq`` orders one job's events.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from noticeyard.functions.jobs import outcome_error, outcome_success
from noticeyard.schemas import EVENT_KINDS


def distinct_events(events: DataFrame) -> DataFrame:
    """One row per event id (map-side combined, so repeats never cross the network twice)."""
    return events.dropDuplicates(["event_id"])


def with_outcome(events: DataFrame) -> DataFrame:
    """Adds ``success`` and ``error`` as the worker words a finished run."""
    return events.withColumns({
        "success": outcome_success(F.col("exit_code"), F.col("timed_out"), F.col("exception")),
        "error": outcome_error(F.col("exit_code"), F.col("stderr"), F.col("timed_out"), F.col("exception")),
    })


def classify_outcomes(events: DataFrame) -> DataFrame:
    """Success or error text per distinct finish event, unknown jobs included."""
    finishes = distinct_events(events.filter(F.col("kind") == "finish"))
    return with_outcome(finishes).select("event_id", "queue_id", "event_time", "success", "error")


def known_events(events: DataFrame, jobs: DataFrame) -> DataFrame:
    """Distinct events of jobs present in the snapshot."""
    return distinct_events(events).join(jobs.select("queue_id"), "queue_id", "left_semi")


def orphan_events(events: DataFrame, jobs: DataFrame) -> DataFrame:
    """Events that cannot be applied: unknown job (checked first) or unknown kind."""
    ev = distinct_events(events)
    tagged = ev.join(jobs.select("queue_id", F.lit(True).alias("_known")), "queue_id", "left")
    reason = (F.when(F.col("_known").isNull(), F.lit("unknown_job"))
              .when(~F.col("kind").isin(*EVENT_KINDS), F.lit("unknown_kind")))
    return (tagged.withColumn("reason", reason).filter(F.col("reason").isNotNull())
            .select("event_id", "queue_id", "kind", "event_time", "reason"))


def first_event(events: DataFrame, value_cols: list[str]) -> DataFrame:
    """Per job, the lowest-seq event of ``events`` with ``value_cols``.

    A grouped ``min`` over a struct led by ``seq``: partial aggregation before
    the shuffle keeps one row per job per map task.
    """
    extra = [c for c in value_cols if c not in ("seq", "event_id")]
    packed = F.min(F.struct("seq", "event_id", *extra)).alias("_e")
    return (events.groupBy("queue_id").agg(packed)
            .select("queue_id", *[F.col(f"_e.{c}").alias(c) for c in value_cols]))


def last_event(events: DataFrame, value_cols: list[str]) -> DataFrame:
    extra = [c for c in value_cols if c not in ("seq", "event_id")]
    packed = F.max(F.struct("seq", "event_id", *extra)).alias("_e")
    return (events.groupBy("queue_id").agg(packed)
            .select("queue_id", *[F.col(f"_e.{c}").alias(c) for c in value_cols]))


# White space as Python's str.isspace() sees it, for the DuckDB SQL below.
_WS = r"[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"

# DuckDB SQL: one row per distinct finish event with the worker's wording.
CLASSIFY_OUTCOMES_SQL = f"""
SELECT event_id, queue_id, event_time,
       (NOT coalesce(timed_out, false) AND exception IS NULL AND coalesce(exit_code = 0, false)) AS success,
       CASE WHEN coalesce(timed_out, false) THEN 'Timed out after 300s'
            WHEN exception IS NOT NULL THEN exception
            WHEN exit_code = 0 THEN NULL
            ELSE 'exit=' || coalesce(CAST(exit_code AS VARCHAR), 'None') || ' | stderr='
                 || substr(regexp_replace(coalesce(stderr, ''), '^{_WS}+|{_WS}+$', '', 'g'), 1, 500)
       END AS error
FROM (SELECT * FROM job_events WHERE kind = 'finish' QUALIFY row_number() OVER (PARTITION BY event_id) = 1)
"""

ORPHAN_JOB_EVENTS_SQL = """
SELECT event_id, queue_id, kind, event_time,
       CASE WHEN queue_id NOT IN (SELECT queue_id FROM queue_jobs) THEN 'unknown_job' ELSE 'unknown_kind' END AS reason
FROM (SELECT * FROM job_events QUALIFY row_number() OVER (PARTITION BY event_id) = 1)
WHERE queue_id NOT IN (SELECT queue_id FROM queue_jobs)
   OR kind NOT IN ('start', 'finish', 'sweep', 'requeue', 'set_priority')
"""
