"""Analyses of the feed, the stored publications and their routing to jobs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from noticeyard.functions.jobs import effective_priority, elapsed_minutes, render_command, valid_priority
from noticeyard.functions.timezones import wall_to_utc
from noticeyard.operators.normalize import FEED_FIELDS, NO_ALIAS_FIELDS, _normalized_name, alias_of, csv_records
from noticeyard.schemas import TYPE_COLUMNS

LATE_MINUTES = 1440


def publication_volume_by_day(publications: DataFrame, types: DataFrame) -> DataFrame:
    """Stored publications per report and operating day, with gaps in hour and interval."""
    joined = publications.join(types.select("atl_pub_xref", "report_name"), "atl_pub_xref", "left")
    return joined.groupBy("report_name", "opr_dt").agg(
        F.count(F.lit(1)).alias("publications"),
        F.count_distinct("opr_hr").alias("distinct_hours"),
        F.count_if(F.col("opr_hr").isNull()).alias("missing_hour"),
        F.count_if(F.col("opr_interval").isNull()).alias("missing_interval"))


def delivery_lag_minutes() -> Column:
    """Minutes from the Pacific publication time to the delivery instant."""
    return elapsed_minutes(wall_to_utc(F.col("publication_date")), F.col("posted_at"))


def publication_arrival_lag(staged: DataFrame) -> DataFrame:
    """Delay from publication to delivery per report, over staged rows with a date."""
    lag = staged.filter(F.col("publication_date").isNotNull()).select(
        "report_name", delivery_lag_minutes().alias("lag"))
    return lag.groupBy("report_name").agg(
        F.count(F.lit(1)).alias("rows"),
        F.min("lag").alias("min_lag"), F.avg("lag").alias("avg_lag"), F.max("lag").alias("max_lag"),
        F.count_if(F.col("lag") > LATE_MINUTES).alias("late_rows"),
        F.count_if(F.col("lag") < 0).alias("negative_rows"))


def _routing(publications: DataFrame, types: DataFrame) -> DataFrame:
    t = types.select("atl_pub_xref", "report_name", "market_run_id", "atlpubversion",
                     F.col("sys_string").alias("base"), F.col("priority").alias("type_priority"),
                     F.lit(True).alias("_known_type"))
    return publications.join(t, "atl_pub_xref", "left")


def unrouted_publications(publications: DataFrame, types: DataFrame) -> DataFrame:
    """Stored publications that never got a job, per type and reason."""
    routed = _routing(publications, types)
    reason = (F.when(F.col("_known_type").isNull(), F.lit("unknown_type"))
              .when(F.col("base").isNull(), F.lit("no_route"))
              .when(F.col("opr_dt").isNull() | F.col("opr_hr").isNull() | F.col("opr_interval").isNull(),
                    F.lit("incomplete"))
              .when(~valid_priority(effective_priority(F.col("type_priority"))), F.lit("bad_priority")))
    return (routed.withColumn("reason", reason).filter(F.col("reason").isNotNull())
            .groupBy("atl_pub_xref", "report_name", "reason").agg(F.count(F.lit(1)).alias("publications")))


def _rebuilt_keys(publications: DataFrame, types: DataFrame) -> DataFrame:
    routed = _routing(publications, types)
    cmd = render_command(F.col("base"), F.col("market_run_id"), F.col("opr_dt"), F.col("opr_hr"),
                         F.col("opr_interval"), F.col("atlpubversion"))
    return routed.withColumn("sys_string", cmd).filter(F.col("sys_string").isNotNull())


def missing_jobs(publications: DataFrame, types: DataFrame, jobs: DataFrame) -> DataFrame:
    """Routed, complete publications whose job key no queue row holds."""
    keyed = (_rebuilt_keys(publications, types)
             .filter(valid_priority(effective_priority(F.col("type_priority"))))
             .withColumn("source_posted_at", F.col("posted_at")))
    held = jobs.select("sys_string", "source_posted_at")
    return (keyed.join(held, ["sys_string", "source_posted_at"], "left_anti")
            .select("publication_id", "atl_pub_xref", "posted_at", "sys_string"))


def job_publication_lineage(jobs: DataFrame, publications: DataFrame, types: DataFrame) -> DataFrame:
    """Per job, the publications whose rebuilt key equals its key, and whether the first agrees."""
    keyed = _rebuilt_keys(publications, types).withColumn("source_posted_at", F.col("posted_at"))
    per_key = keyed.groupBy("sys_string", "source_posted_at").agg(
        F.count(F.lit(1)).alias("matches"),
        F.min(F.struct("publication_id", "report_name", "market_run_id", "opr_dt", "opr_hr",
                       "opr_interval")).alias("_p"))
    joined = jobs.join(per_key, ["sys_string", "source_posted_at"], "left")
    agrees = F.lit(True)
    for c in ["report_name", "market_run_id", "opr_dt", "opr_hr", "opr_interval"]:
        agrees = agrees & F.col(c).eqNullSafe(F.col(f"_p.{c}"))
    return joined.select(
        "queue_id", F.coalesce(F.col("matches"), F.lit(0)).alias("matches"),
        F.col("_p.publication_id").cast("long").alias("publication_id"),
        F.when(F.col("_p").isNotNull(), agrees).alias("opr_dt_agrees"))


def feed_header_drift(records: DataFrame) -> DataFrame:
    """Header layouts of CSV members (names of each member's first record, as delivered)."""
    no_row = F.lit(-(2 ** 31) - 1)  # a record without a number comes first
    csv = csv_records(records).withColumn("_row", F.coalesce(F.col("row_no").cast("long"), no_row))
    # Members are few beside their records: counted first, they find their first records without a sort of whole records.
    counted = csv.groupBy("delivery_id", "member_name").agg(
        F.min("_row").alias("_row"),
        F.count(F.lit(1)).alias("_records"),
        F.min("delivered_at").alias("_first_seen"),
        F.max("delivered_at").alias("_last_seen")).alias("m")
    key = ["delivery_id", "member_name", "_row"]
    same = [F.col(f"r.{c}").eqNullSafe(F.col(f"m.{c}")) for c in key]
    members = csv.select(*key, "fields").alias("r").join(F.broadcast(counted), same).groupBy(
        "m.delivery_id", "m.member_name", "_records", "_first_seen", "_last_seen").agg(F.min(F.struct("fields")).alias("_first"))
    names = F.filter(F.transform(F.col("_first.fields"), lambda x: x["name"]), lambda n: n.isNotNull())
    layouts = members.select(names.alias("header_names"), "_records", "_first_seen", "_last_seen")
    normalized = F.transform(F.col("header_names"), _normalized_name)
    resolvable = F.lit(True)
    for field in FEED_FIELDS:
        found = F.array_contains(normalized, field)
        if field not in NO_ALIAS_FIELDS:
            found = found | F.array_contains(normalized, alias_of(field))
        resolvable = resolvable & found
    return layouts.groupBy("header_names").agg(
        F.count(F.lit(1)).alias("members"),
        F.sum("_records").cast("long").alias("records"),
        F.min("_first_seen").alias("first_seen"),
        F.max("_last_seen").alias("last_seen"),
    ).withColumn("resolvable", resolvable)


def repeated_feed_records(records: DataFrame) -> DataFrame:
    """Record positions delivered more than once: the trace of a file landed twice."""
    return (records.groupBy("delivery_id", "member_name", "row_no")
            .agg(F.count(F.lit(1)).alias("copies")).filter(F.col("copies") > 1))


def dropped_revisions(staged: DataFrame, stored_now: DataFrame, publications: DataFrame,
                      types: DataFrame) -> DataFrame:
    """Staged type values of a stored id that differ from the type it is stored under."""
    before = (publications.join(types.select("atl_pub_xref", *TYPE_COLUMNS), "atl_pub_xref", "left")
              .select(F.col("publication_id").cast("int").alias("publication_id"),
                      *[F.col(c).alias(f"_s_{c}") for c in TYPE_COLUMNS]))
    now = stored_now.select("publication_id", *[F.col(c).alias(f"_s_{c}") for c in TYPE_COLUMNS])
    stored_type = before.unionByName(now)
    seen = staged.groupBy("publication_id", *TYPE_COLUMNS).agg(
        F.count_distinct("delivery_id").alias("deliveries"),
        F.min("delivered_at").alias("first_delivered_at"))
    joined = seen.join(stored_type, "publication_id", "inner")
    same = F.lit(True)
    for c in TYPE_COLUMNS:
        same = same & F.col(c).eqNullSafe(F.col(f"_s_{c}"))
    return joined.filter(~same).select("publication_id", *TYPE_COLUMNS, "deliveries", "first_delivered_at")


def delivery_overlap(staged: DataFrame, publications: DataFrame) -> DataFrame:
    """Per delivery: distinct staged ids, those already stored or staged earlier, and new ones."""
    pairs = staged.select("publication_id", "delivery_id", "delivered_at").distinct()
    first = pairs.groupBy("publication_id").agg(F.min(F.struct("delivered_at", "delivery_id")).alias("_first"))
    stored = publications.select(F.col("publication_id").cast("int").alias("publication_id"),
                                 F.lit(True).alias("_stored"))
    judged = (pairs.join(first, "publication_id", "inner").join(stored, "publication_id", "left")
              .withColumn("_seen", F.col("_stored").isNotNull()
                          | (F.col("_first") < F.struct("delivered_at", "delivery_id"))))
    out = judged.groupBy("delivery_id").agg(
        F.count(F.lit(1)).alias("staged_ids"),
        F.count_if(F.col("_seen")).alias("seen_ids"))
    return out.withColumn("new_ids", F.col("staged_ids") - F.col("seen_ids"))


# DuckDB SQL for the feed and publication analyses.
REPEATED_FEED_RECORDS_SQL = """
SELECT delivery_id, member_name, row_no, count(*) AS copies
FROM feed_records GROUP BY ALL HAVING count(*) > 1
"""

PUBLICATION_VOLUME_BY_DAY_SQL = """
SELECT t.report_name, p.opr_dt, count(*) AS publications, count(DISTINCT p.opr_hr) AS distinct_hours,
       count(*) FILTER (WHERE p.opr_hr IS NULL) AS missing_hour,
       count(*) FILTER (WHERE p.opr_interval IS NULL) AS missing_interval
FROM publications p LEFT JOIN publication_types t ON p.atl_pub_xref = t.atl_pub_xref
GROUP BY ALL
"""

UNROUTED_PUBLICATIONS_SQL = """
SELECT atl_pub_xref, report_name, reason, count(*) AS publications FROM (
  SELECT p.atl_pub_xref, t.report_name,
         CASE WHEN t.atl_pub_xref IS NULL THEN 'unknown_type'
              WHEN t.sys_string IS NULL THEN 'no_route'
              WHEN p.opr_dt IS NULL OR p.opr_hr IS NULL OR p.opr_interval IS NULL THEN 'incomplete'
              WHEN coalesce(t.priority, 3) NOT BETWEEN 1 AND 3 THEN 'bad_priority' END AS reason
  FROM publications p LEFT JOIN publication_types t ON p.atl_pub_xref = t.atl_pub_xref)
WHERE reason IS NOT NULL GROUP BY ALL
"""

MISSING_JOBS_SQL = """
SELECT publication_id, atl_pub_xref, posted_at, sys_string FROM (
  SELECT p.publication_id, p.atl_pub_xref, p.posted_at,
         t.sys_string || ' -m ' || t.market_run_id || ' -d ' || strftime(p.opr_dt, '%Y-%m-%d') || ' -r '
           || p.opr_hr || ' -i ' || p.opr_interval || ' -v ' || t.atlpubversion AS sys_string
  FROM publications p JOIN publication_types t ON p.atl_pub_xref = t.atl_pub_xref
  WHERE coalesce(t.priority, 3) BETWEEN 1 AND 3) k
WHERE sys_string IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM queue_jobs j WHERE j.sys_string = k.sys_string AND j.source_posted_at = k.posted_at)
"""
