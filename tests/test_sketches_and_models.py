"""Approximate answers against exact ones, and the risk model's calibration."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from noticeyard.operators import models, sketches
from noticeyard.operators.ingest import staged_rows
from noticeyard.operators import lifecycle as lc
from noticeyard.sources.tables import Warehouse


def test_distinct_estimate_is_exact_for_small_groups(spark, small):
    staged = staged_rows(Warehouse(spark, small).feed_records)
    got = {r[0]: r[1] for r in sketches.approx_distinct(staged, "report_name", "publication_id").collect()}
    exact = {r[0]: r[1] for r in staged.groupBy("report_name").agg(F.count_distinct("publication_id")).collect()}
    assert got.keys() == exact.keys()
    for k, n in exact.items():
        if n < 1000:
            assert got[k] == n
        else:
            assert abs(got[k] - n) <= 0.03 * n


def test_quantiles_within_rank_error(spark, small):
    df = spark.range(1, 1001).select((F.col("id") % 7).alias("g"), (F.col("id") * 1.5).alias("v"))
    got = sketches.approx_quantiles(df, "g", "v", {"p50": 0.5, "p99": 0.99}, "n").collect()
    for r in got:
        values = sorted(x[0] for x in df.filter(F.col("g") == r["g"]).select("v").collect())
        n = len(values)
        for name, q in (("p50", 0.5), ("p99", 0.99)):
            lo = values[max(1, min(n, int((q - 0.01) * n))) - 1]
            hi = values[max(1, min(n, -int(-(q + 0.01) * n // 1))) - 1]
            assert lo <= r[name] <= hi


def test_heavy_hitters_shares(spark):
    rows = [("A",)] * 60 + [("B",)] * 5 + [("C",)] * 4 + [(None,)] * 31
    df = spark.createDataFrame(rows, "r string")
    got = {r[0]: r[1] for r in sketches.heavy_hitters(df, "r").collect()}
    assert got == {"A": 0.6, "B": 0.05, None: 0.31}


def test_failure_risk_is_calibrated(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    jobs = Warehouse(spark, folder).queue_jobs
    cal = models.training_calibration(jobs).first()
    assert abs(cal["mean_risk"] - cal["failure_rate"]) <= 0.02
    risk = models.job_failure_risk(jobs)
    open_ids = jobs.filter(F.col("status").isin("pending", "running")).count()
    assert risk.count() == open_ids
    assert risk.filter((F.col("risk") < 0) | (F.col("risk") > 1)).count() == 0


def test_requeue_conflicts(spark):
    # Jobs made up for the test: ids 1-4 share one key; 5 is alone.
    jobs = spark.createDataFrame([
        (1, "k", "done"), (2, "k", "failed"), (3, "k", "running"), (4, "other", "failed"), (5, "k2", "failed"),
    ], "queue_id long, sys_string string, status string")
    from noticeyard.schemas import QUEUE_JOBS
    full = jobs.select(*[F.col(c) if c in jobs.columns else F.lit(None).cast(QUEUE_JOBS[c].dataType).alias(c)
                         for c in QUEUE_JOBS.fieldNames()]).withColumn(
        "source_posted_at", F.lit("2026-03-01 00:00:00").cast("timestamp_ntz")).withColumn(
        "attempt_count", F.lit(3)).withColumn("max_attempts", F.lit(3))
    requests = spark.createDataFrame([(1,), (2,), (5,), (9,)], "queue_id long")
    out = lc.requeue_jobs(full, requests)
    answers = {r["queue_id"]: r["outcome"] for r in out.messages.collect()}
    assert answers == {1: "conflict", 2: "conflict", 5: "ok", 9: "not_found"}
    after = {r["queue_id"]: (r["status"], r["attempt_count"]) for r in out.jobs.collect()}
    assert after[5] == ("pending", 0) and after[1] == ("done", 3)
