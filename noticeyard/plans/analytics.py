"""Analytical jobs over a warehouse folder: lifecycle history, feed quality, sketches, models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from noticeyard.operators import feed_analytics as fa
from noticeyard.operators import history as hs
from noticeyard.operators import lifecycle as lc
from noticeyard.operators import models as ml
from noticeyard.operators import normalize as nz
from noticeyard.operators import sketches as sk
from noticeyard.operators.ingest import first_new_rows, staged_rows
from noticeyard.sources.staging import materialize
from noticeyard.sources.tables import Warehouse


def job_attempt_history(spark: SparkSession, root: str) -> DataFrame:
    wh = Warehouse(spark, root)
    return hs.job_attempt_history(wh.queue_jobs, wh.job_events)


def job_wait_times(spark: SparkSession, root: str) -> DataFrame:
    wh = Warehouse(spark, root)
    return hs.job_wait_times(wh.queue_jobs, wh.job_events)


def retry_outcomes_by_priority(spark: SparkSession, root: str) -> DataFrame:
    wh = Warehouse(spark, root)
    return hs.retry_outcomes_by_priority(lc.apply_job_events(wh.queue_jobs, wh.job_events))


def top_failure_messages(spark: SparkSession, root: str) -> DataFrame:
    wh = Warehouse(spark, root)
    return hs.top_failure_messages(wh.queue_jobs, wh.job_events)


def hourly_job_throughput(spark: SparkSession, root: str) -> DataFrame:
    return hs.hourly_job_throughput(Warehouse(spark, root).job_events)


def queue_backlog_by_hour(spark: SparkSession, root: str) -> DataFrame:
    wh = Warehouse(spark, root)
    return hs.queue_backlog_by_hour(wh.queue_jobs, wh.job_events)


def running_concurrency_by_hour(spark: SparkSession, root: str) -> DataFrame:
    wh = Warehouse(spark, root)
    return hs.running_concurrency_by_hour(wh.queue_jobs, wh.job_events)


def repeated_sweeps(spark: SparkSession, root: str) -> DataFrame:
    wh = Warehouse(spark, root)
    return hs.repeated_sweeps(wh.queue_jobs, wh.job_events)


def publication_volume_by_day(spark: SparkSession, root: str) -> DataFrame:
    wh = Warehouse(spark, root)
    return fa.publication_volume_by_day(wh.publications, wh.publication_types)


def _staged(spark: SparkSession, root: str) -> DataFrame:
    return staged_rows(Warehouse(spark, root).feed_records)


def publication_arrival_lag(spark: SparkSession, root: str) -> DataFrame:
    return fa.publication_arrival_lag(_staged(spark, root))


def unrouted_publications(spark: SparkSession, root: str) -> DataFrame:
    wh = Warehouse(spark, root)
    return fa.unrouted_publications(wh.publications, wh.publication_types)


def missing_jobs(spark: SparkSession, root: str) -> DataFrame:
    wh = Warehouse(spark, root)
    return fa.missing_jobs(wh.publications, wh.publication_types, wh.queue_jobs)


def job_publication_lineage(spark: SparkSession, root: str) -> DataFrame:
    wh = Warehouse(spark, root)
    return fa.job_publication_lineage(wh.queue_jobs, wh.publications, wh.publication_types)


def feed_header_drift(spark: SparkSession, root: str) -> DataFrame:
    return fa.feed_header_drift(Warehouse(spark, root).feed_records)


def repeated_feed_records(spark: SparkSession, root: str) -> DataFrame:
    return fa.repeated_feed_records(Warehouse(spark, root).feed_records)


def dropped_revisions(spark: SparkSession, root: str) -> DataFrame:
    wh = Warehouse(spark, root)
    staged = materialize(_staged(spark, root))
    return fa.dropped_revisions(staged, first_new_rows(staged, wh.publications), wh.publications, wh.publication_types)


def delivery_overlap(spark: SparkSession, root: str) -> DataFrame:
    return fa.delivery_overlap(materialize(_staged(spark, root)), Warehouse(spark, root).publications)


def approx_distinct_publications(spark: SparkSession, root: str) -> DataFrame:
    return sk.approx_distinct(_staged(spark, root), "report_name", "publication_id")


def approx_runtime_quantiles(spark: SparkSession, root: str) -> DataFrame:
    wh = Warehouse(spark, root)
    jobs = wh.queue_jobs
    runs = (hs.job_attempt_history(jobs, wh.job_events).filter(F.col("runtime_secs").isNotNull())
            .join(jobs.select("queue_id", "report_name"), "queue_id", "inner"))
    return sk.approx_quantiles(runs, "report_name", "runtime_secs", {"p50": 0.5, "p90": 0.9, "p99": 0.99}, "runs")


def approx_heavy_reports(spark: SparkSession, root: str) -> DataFrame:
    names = nz.normalize_feed(Warehouse(spark, root).feed_records).select("report_name")
    return sk.heavy_hitters(names, "report_name")


def approx_lag_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return sk.lag_quantiles(_staged(spark, root))


def job_failure_risk(spark: SparkSession, root: str) -> DataFrame:
    return ml.job_failure_risk(Warehouse(spark, root).queue_jobs)


def job_runtime_forecast(spark: SparkSession, root: str) -> DataFrame:
    wh = Warehouse(spark, root)
    jobs = wh.queue_jobs
    return ml.job_runtime_forecast(jobs, hs.job_attempt_history(jobs, wh.job_events))


def sql_views(spark: SparkSession, root: str) -> DataFrame:
    """Registers the monitoring views and the budget function; returns each view's row count."""
    from noticeyard.sql import register_sql

    names = register_sql(spark, Warehouse(spark, root).queue_jobs)
    counts = " UNION ALL ".join(f"SELECT '{n}' AS view_name, count(*) AS rows FROM {n}" for n in names)
    return spark.sql(f"SELECT view_name, rows, retry_budget(1) AS budget_p1, retry_budget(2) AS budget_p2, "
                     f"retry_budget(NULL) AS budget_default FROM ({counts})")
