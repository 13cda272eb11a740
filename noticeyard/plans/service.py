"""The whole service in one run, and reports that join what loads and workers did."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from noticeyard.functions.jobs import render_command
from noticeyard.operators import ingest as ig
from noticeyard.operators import lifecycle as lc
from noticeyard.operators import normalize as nz
from noticeyard.operators import coverage, job_states, outages
from noticeyard.operators.feed_analytics import job_publication_lineage
from noticeyard.plans import feed
from noticeyard.plans.queue import SNAPSHOT_TIME
from noticeyard.plans.snapshot import merged_jobs, next_job_snapshot
from noticeyard.schemas import JOB_STATUSES, TYPE_COLUMNS
from noticeyard.sources.runs import Run
from noticeyard.sources.snapshots import publish_snapshot
from noticeyard.sources.staging import checkpoint_dir, materialize, store_table
from noticeyard.sources.tables import Warehouse

RUN_TIME = "2026-03-16 00:00:00"


def run_service_cycle(spark: SparkSession, root: str, as_of: str = RUN_TIME, store: str | None = None) -> DataFrame:
    """Loads all deliveries, enqueues jobs, applies worker events, recovers stuck jobs, and counts what it did.

    ``store`` is the run's folder, a new one if none is given.  It gets the
    parsed records, the new notice types, the new publications by load, the
    rejected records with their reasons, the job table before and after the
    recovery, and last the counts, whose presence makes the run complete.  A
    run that was stopped goes on where it was when it is started again with
    the same ``store``.
    """
    wh = Warehouse(spark, root)
    run = Run(spark, store or f"{checkpoint_dir(spark)}/service-{uuid.uuid4()}")
    if run.has("counts"):
        return run.read("counts")
    parsed = run.write_once("parsed_records", lambda: ig.parsed_records(wh.feed_records))
    staged = run.write_once("staged_rows", lambda: ig.staged_valid_rows(parsed))
    quarantine = run.write_once("rejected_records", lambda: parsed.filter(F.size("reasons") > 0).select(
        "delivery_id", "member_name", "row_no", "reasons"))
    new_types = run.write_once("new_publication_types", lambda: ig.new_publication_types(staged, wh.publication_types))
    types = ig.all_publication_types(wh.publication_types, new_types)
    stored = run.write_once("new_publications", lambda: ig.stored_publications(staged, wh.publications, types),
                            partition_by=("batch_id",)).withColumn("batch_id", F.col("batch_id").cast("long"))
    new_jobs = run.write_once("new_jobs", lambda: ig.new_jobs(stored, wh.publication_types, wh.queue_jobs).jobs)
    snapshots = f"{run.folder}/jobs"
    before = publish_snapshot(merged_jobs(lc.apply_job_events(wh.queue_jobs, wh.job_events), new_jobs), snapshots, 1)
    jobs = publish_snapshot(lc.recover_stuck_jobs(before, as_of), snapshots, 2)

    def counts() -> DataFrame:
        statuses = [F.count_if(F.col("status") == status).alias(f"{status}_jobs") for status in JOB_STATUSES]
        measures = [wh.feed_records.agg(F.count_distinct("delivery_id").alias("deliveries")),
                    quarantine.agg(F.count("*").alias("quarantined_records")),
                    new_types.agg(F.count("*").alias("new_publication_types")),
                    stored.agg(F.count("*").alias("new_publications")), new_jobs.agg(F.count("*").alias("new_jobs")),
                    lc.count_stuck(before, as_of).withColumnRenamed("recovered", "recovered_jobs"),
                    jobs.agg(*statuses, F.count("*").alias("total_jobs"))]
        rows = [F.col(c).cast("long").alias(c) for frame in measures for c in frame.columns]
        joined = measures[0]
        for frame in measures[1:]:  # one row each
            joined = joined.join(F.broadcast(frame))
        return joined.select(*rows).unpivot([], [c for f in measures for c in f.columns], "measure", "value").coalesce(1)

    return run.write_once("counts", counts)


def _all_publications(spark: SparkSession, root: str, load: ig.LoadResult | None = None) -> tuple[DataFrame, DataFrame, ig.LoadResult]:
    """Stored and newly loaded publications, stored and new types, and the load, which is run unless given."""
    wh, load = Warehouse(spark, root), load or feed.load(spark, root)
    new = load.publications.select(*ig.PUBLICATION_COLUMNS).withColumn("publication_id", F.col("publication_id").cast("long"))
    return wh.publications.unionByName(new), ig.all_publication_types(wh.publication_types, load.new_types), load


def fetched_data_by_day(spark: SparkSession, root: str) -> DataFrame:
    """Per report and operating day: notices whose data was fetched, is open, failed, or never got a job."""
    wh = Warehouse(spark, root)
    publications, types, load = _all_publications(spark, root)
    jobs = merged_jobs(lc.apply_job_events(wh.queue_jobs, wh.job_events), load.jobs)
    key = ["sys_string", "posted_at"]
    rank = F.when(F.col("status") == "done", 3).when(F.col("status").isin("pending", "running"), 2).otherwise(1)
    best = jobs.groupBy("sys_string", F.col("source_posted_at").alias("posted_at")).agg(F.max(rank).alias("best"))
    command = render_command(F.col("base"), F.col("market_run_id"), F.col("opr_dt"), F.col("opr_hr"), F.col("opr_interval"),
                             F.col("atlpubversion"))
    typed = publications.join(types.withColumnRenamed("sys_string", "base").select(
        "atl_pub_xref", "report_name", "market_run_id", "atlpubversion", "base"), "atl_pub_xref", "left")
    found = typed.withColumn("sys_string", command).join(best, key, "left")
    return found.groupBy("report_name", "opr_dt").agg(
        F.count("*").alias("publications"),
        *[F.count_if(F.col("best") == n).alias(name) for n, name in ((3, "fetched"), (2, "open"), (1, "failed"))],
        F.count_if(F.col("best").isNull()).alias("no_job"))


def types_to_route(spark: SparkSession, root: str) -> DataFrame:
    """Notice types without a command, what each holds back, and the commands that its report uses elsewhere."""
    publications, types, load = _all_publications(spark, root)
    held = publications.groupBy("atl_pub_xref").agg(F.count("*").alias("publications"))
    elsewhere = types.filter(F.col("sys_string").isNotNull()).groupBy("report_name", "market_run_id").agg(
        F.sort_array(F.collect_set("sys_string")).alias("known_commands"))
    new = load.new_types.select("atl_pub_xref", F.lit(True).alias("is_new"))
    return (types.filter(F.col("sys_string").isNull()).join(held, "atl_pub_xref", "left").join(new, "atl_pub_xref", "left")
            .join(elsewhere, ["report_name", "market_run_id"], "left").select(
            "report_name", "status", "oasis_section", "market_run_id", "atlpubversion",
            F.coalesce("is_new", F.lit(False)).alias("is_new"), F.coalesce("publications", F.lit(0)).alias("publications"),
            F.coalesce("known_commands", F.array().cast("array<string>")).alias("known_commands")))


def failure_streaks(spark: SparkSession, root: str) -> DataFrame:
    wh = Warehouse(spark, root)
    return outages.failure_streaks(wh.queue_jobs, wh.job_events)


def silent_reports(spark: SparkSession, root: str) -> DataFrame:
    publications, types, _ = _all_publications(spark, root)
    return outages.silent_reports(publications, types)


def notice_to_data_latency(spark: SparkSession, root: str) -> DataFrame:
    wh = Warehouse(spark, root)
    lineage = job_publication_lineage(wh.queue_jobs, wh.publications, wh.publication_types)
    return outages.notice_to_data_latency(lc.apply_job_events(wh.queue_jobs, wh.job_events), lineage, wh.publications)


def publication_history(spark: SparkSession, root: str) -> DataFrame:
    wh = Warehouse(spark, root)
    return outages.publication_history(nz.valid_rows(wh.feed_records, ("delivered_at",)), wh.publications, wh.publication_types)


def missed_by_window(spark: SparkSession, root: str) -> DataFrame:
    wh = Warehouse(spark, root)
    return coverage.missed_by_window(wh.feed_records, materialize(feed.load(spark, root).publications), wh.publications)


def redundant_jobs(spark: SparkSession, root: str) -> DataFrame:
    wh = Warehouse(spark, root)
    return coverage.redundant_jobs(merged_jobs(lc.apply_job_events(wh.queue_jobs, wh.job_events), feed.load(spark, root).jobs))


def enqueue_revisions(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Enqueues jobs for notices revised after they were stored, and returns these jobs.

    The job table with them becomes version 1 in ``store``, a new folder if none is given.
    The feed is parsed once, for the load and for the history of its publications.
    """
    wh = Warehouse(spark, root)
    valid = store_table(ig.parsed_records(wh.feed_records).filter(F.size("reasons") == 0))
    load = ig.load_staged(store_table(ig.staged_valid_rows(valid)), wh.publication_types, wh.publications, wh.queue_jobs, keep=store_table)
    history = outages.publication_history(valid.drop("reasons"), wh.publications, wh.publication_types)
    publications, types, _ = _all_publications(spark, root, load)
    stored = publications.join(types.select("atl_pub_xref", *TYPE_COLUMNS), "atl_pub_xref", "left")
    jobs = store_table(merged_jobs(lc.apply_job_events(wh.queue_jobs, wh.job_events), load.jobs))
    new = materialize(coverage.revision_jobs(history, stored, wh.publication_types, jobs))
    publish_snapshot(merged_jobs(jobs, new), store or f"{checkpoint_dir(spark)}/revisions-{uuid.uuid4()}", 1)
    return new


def validate_job_events(spark: SparkSession, root: str) -> DataFrame:
    wh = Warehouse(spark, root)
    return job_states.validate_job_events(wh.queue_jobs, wh.job_events)


def job_time_by_state(spark: SparkSession, root: str) -> DataFrame:
    wh = Warehouse(spark, root)
    return job_states.job_time_by_state(wh.queue_jobs, wh.job_events, SNAPSHOT_TIME)


def backlog_drain_forecast(spark: SparkSession, root: str, as_of: str = RUN_TIME, workers: int = 3) -> DataFrame:
    return job_states.backlog_drain_forecast(next_job_snapshot(spark, root), Warehouse(spark, root).queue_jobs, as_of, workers)
