"""Loading landed ZIP archives (the ``feed_archives`` table) as deliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from noticeyard.operators import ingest as ig
from noticeyard.sources.tables import Warehouse
from noticeyard.sources.zipcsv import scan_archives, zip_errors, zip_records


def archive_records(archives: DataFrame) -> DataFrame:
    """Raw records of readable archives shaped as deliveries: one archive, one delivery."""
    scanned = zip_records(scan_archives(archives))
    stamps = archives.select("archive_id", "modified_at")
    return (scanned.join(stamps, "archive_id", "inner")
            .select(F.col("archive_id").alias("delivery_id"), F.col("modified_at").alias("delivered_at"),
                    "member_name", "member_no", "row_no", "fields"))


def scan_zip_members(spark: SparkSession, root: str) -> DataFrame:
    return zip_records(scan_archives(Warehouse(spark, root).feed_archives))


def unreadable_archives(spark: SparkSession, root: str) -> DataFrame:
    """Archives (member number 0) and CSV members that cannot be read to their end, with the reason."""
    archives = Warehouse(spark, root).feed_archives
    return zip_errors(scan_archives(archives)).join(archives.select("archive_id", "path", "modified_at"), "archive_id").select(
        "archive_id", "path", "modified_at", "member_no", "member_name", "reason")


def load_archives(spark: SparkSession, root: str) -> ig.LoadResult:
    wh = Warehouse(spark, root)
    return ig.load_deliveries(archive_records(wh.feed_archives), wh.publication_types, wh.publications,
                              wh.queue_jobs, source_order=ig.ZIP_SOURCE_ORDER)


def ingest_zip_deliveries(spark: SparkSession, root: str) -> DataFrame:
    return load_archives(spark, root).publications.select(*ig.PUBLICATION_COLUMNS)
