"""Job-queue jobs over a warehouse folder: reports, bulk transitions, replay.

Each function takes a Spark session and the warehouse folder and returns a
DataFrame; nothing is collected.  ``SNAPSHOT_TIME`` is the time the stored
``queue_jobs`` snapshot was taken and the default clock of the reports.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from noticeyard.operators import events as ev
from noticeyard.operators import lifecycle as lc
from noticeyard.operators import reports as rp
from noticeyard.sources.tables import Warehouse

SNAPSHOT_TIME = "2026-03-08 00:00:00"


def queue_health(spark: SparkSession, root: str) -> DataFrame:
    return rp.queue_health(Warehouse(spark, root).queue_jobs)


def stuck_jobs(spark: SparkSession, root: str, as_of: str = SNAPSHOT_TIME, minutes: int = 10) -> DataFrame:
    return rp.stuck_jobs(Warehouse(spark, root).queue_jobs, as_of, minutes)


def failed_jobs(spark: SparkSession, root: str) -> DataFrame:
    return rp.failed_jobs(Warehouse(spark, root).queue_jobs)


def failed_jobs_by_queued_at(spark: SparkSession, root: str) -> DataFrame:
    return rp.failed_jobs_by_queued_at(Warehouse(spark, root).legacy_jobs)


def queue_summary(spark: SparkSession, root: str) -> DataFrame:
    return rp.queue_summary(Warehouse(spark, root).queue_jobs)


def eligible_jobs(spark: SparkSession, root: str, as_of: str = SNAPSHOT_TIME) -> DataFrame:
    return rp.eligible_jobs(Warehouse(spark, root).queue_jobs, as_of)


def next_jobs(spark: SparkSession, root: str, as_of: str = SNAPSHOT_TIME, k: int = 100) -> DataFrame:
    return rp.next_jobs(Warehouse(spark, root).queue_jobs, as_of, k)


def next_jobs_market_first(spark: SparkSession, root: str, k: int = 100) -> DataFrame:
    return rp.next_jobs_market_first(Warehouse(spark, root).legacy_jobs, k)


def stranded_jobs(spark: SparkSession, root: str) -> DataFrame:
    return rp.stranded_jobs(Warehouse(spark, root).queue_jobs)


def error_class_counts(spark: SparkSession, root: str) -> DataFrame:
    return rp.error_class_counts(Warehouse(spark, root).queue_jobs)


def job_runtime_by_report(spark: SparkSession, root: str) -> DataFrame:
    return rp.job_runtime_by_report(Warehouse(spark, root).queue_jobs)


def validate_jobs(spark: SparkSession, root: str) -> DataFrame:
    return rp.validate_jobs(Warehouse(spark, root).queue_jobs)


def upgrade_legacy_jobs(spark: SparkSession, root: str) -> DataFrame:
    wh = Warehouse(spark, root)
    return lc.merge_snapshots(wh.queue_jobs, wh.legacy_jobs)


def active_key_conflicts(spark: SparkSession, root: str) -> DataFrame:
    return rp.active_key_conflicts(upgrade_legacy_jobs(spark, root))


def claim_next_jobs(spark: SparkSession, root: str, as_of: str = SNAPSHOT_TIME, k: int = 3) -> DataFrame:
    """A worker cycle in bulk: the ``k`` best eligible jobs start at ``as_of``.

    The claimed ids are a top-k (at most ``k`` rows), so joining them back is
    a broadcast of a bounded table.
    """
    from pyspark.sql import functions as F

    jobs = Warehouse(spark, root).queue_jobs
    claimed = rp.next_jobs(jobs, as_of, k).select("queue_id", lc._as_of(as_of).alias("start_time"))
    return lc.start_jobs(jobs, F.broadcast(claimed))


def recover_stuck_jobs(spark: SparkSession, root: str, as_of: str = SNAPSHOT_TIME, minutes: int = 10) -> DataFrame:
    return lc.recover_stuck_jobs(Warehouse(spark, root).queue_jobs, as_of, minutes)


def classify_outcomes(spark: SparkSession, root: str) -> DataFrame:
    return ev.classify_outcomes(Warehouse(spark, root).job_events)


def orphan_job_events(spark: SparkSession, root: str) -> DataFrame:
    wh = Warehouse(spark, root)
    return ev.orphan_events(wh.job_events, wh.queue_jobs)


def start_jobs(spark: SparkSession, root: str) -> DataFrame:
    wh = Warehouse(spark, root)
    jobs = wh.queue_jobs
    return lc.start_jobs(jobs, lc.first_starts(jobs, wh.job_events))


def complete_jobs(spark: SparkSession, root: str) -> DataFrame:
    wh = Warehouse(spark, root)
    jobs = wh.queue_jobs
    return lc.complete_jobs(jobs, lc.first_successes(jobs, wh.job_events))


def fail_jobs(spark: SparkSession, root: str) -> DataFrame:
    wh = Warehouse(spark, root)
    jobs = wh.queue_jobs
    return lc.fail_jobs(jobs, lc.first_failures(jobs, wh.job_events), backoff=True)


def fail_jobs_without_backoff(spark: SparkSession, root: str) -> DataFrame:
    wh = Warehouse(spark, root)
    jobs = wh.queue_jobs
    return lc.fail_jobs(jobs, lc.first_failures(jobs, wh.job_events), backoff=False)


def requeue_jobs(spark: SparkSession, root: str) -> DataFrame:
    wh = Warehouse(spark, root)
    return lc.requeue_jobs(wh.queue_jobs, lc.requeue_requests(wh.job_events)).jobs


def requeue_messages(spark: SparkSession, root: str) -> DataFrame:
    wh = Warehouse(spark, root)
    return lc.requeue_jobs(wh.queue_jobs, lc.requeue_requests(wh.job_events)).messages


def set_job_priority(spark: SparkSession, root: str) -> DataFrame:
    wh = Warehouse(spark, root)
    jobs = wh.queue_jobs
    return lc.set_job_priority(jobs, lc.priority_changes(jobs, wh.job_events))


def refused_priority_changes(spark: SparkSession, root: str) -> DataFrame:
    wh = Warehouse(spark, root)
    return lc.refused_priority_changes(wh.queue_jobs, wh.job_events)


def stranded_after_priority_changes(spark: SparkSession, root: str) -> DataFrame:
    wh = Warehouse(spark, root)
    jobs = wh.queue_jobs
    return lc.stranded_by_changes(jobs, set_job_priority(spark, root))


def apply_job_events(spark: SparkSession, root: str) -> DataFrame:
    wh = Warehouse(spark, root)
    return lc.apply_job_events(wh.queue_jobs, wh.job_events)


def queue_health_after_events(spark: SparkSession, root: str) -> DataFrame:
    return rp.queue_health(apply_job_events(spark, root))
