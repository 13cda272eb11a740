"""Feed loading jobs over a warehouse folder.

``load`` runs the whole loader (all deliveries of ``feed_records`` on the
stored dimension, publications and queue); the query functions return its
parts, which the caller may store.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from noticeyard.operators import ingest as ig
from noticeyard.operators import normalize as nz
from noticeyard.sources.staging import materialize
from noticeyard.sources.tables import Warehouse


def load(spark: SparkSession, root: str) -> ig.LoadResult:
    wh = Warehouse(spark, root)
    return ig.load_deliveries(wh.feed_records, wh.publication_types, wh.publications, wh.queue_jobs)


def normalize_feed(spark: SparkSession, root: str) -> DataFrame:
    return nz.normalize_feed(Warehouse(spark, root).feed_records)


def ingest_quarantine(spark: SparkSession, root: str) -> DataFrame:
    return nz.ingest_quarantine(Warehouse(spark, root).feed_records)


def ingest_deliveries(spark: SparkSession, root: str) -> DataFrame:
    return load(spark, root).publications.select(*ig.PUBLICATION_COLUMNS)


def ingest_new_publication_types(spark: SparkSession, root: str) -> DataFrame:
    return load(spark, root).new_types


def ingest_new_jobs(spark: SparkSession, root: str) -> DataFrame:
    return load(spark, root).jobs.select(*ig.NEW_JOB_COLUMNS)


def rejected_job_candidates(spark: SparkSession, root: str) -> DataFrame:
    return load(spark, root).rejected_jobs


def ingest_load_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Counts per delivery at every stage of the load; the feed is parsed once and stored for all of them."""
    wh = Warehouse(spark, root)
    parsed = materialize(ig.parsed_records(wh.feed_records))
    result = ig.load_staged(materialize(ig.staged_valid_rows(parsed)), wh.publication_types, wh.publications, wh.queue_jobs)
    return ig.load_metrics(wh.feed_records, parsed.filter(F.size("reasons") > 0), result)


def enqueue_by_publication_date(spark: SparkSession, root: str) -> DataFrame:
    wh = Warehouse(spark, root)
    result = load(spark, root)
    return ig.jobs_by_publication_date(result.publications, wh.publication_types, wh.queue_jobs)


def staged_feed(spark: SparkSession, root: str) -> DataFrame:
    return ig.staged_rows(Warehouse(spark, root).feed_records)



WINDOW_AS_OF = "2026-03-16 00:00:00"


def ingest_window(spark: SparkSession, root: str, as_of_utc: str = WINDOW_AS_OF) -> DataFrame:
    """The next request window, as of an instant given in UTC."""
    return ig.ingest_window(Warehouse(spark, root).publications, as_of_utc)
