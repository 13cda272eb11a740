"""Monitoring reports over a job table (a stored snapshot or a replayed one).

Each report is a filter, projection or grouped aggregate; sorts are applied
last, on the reduced result, and top-k reports plan as a bounded
``TakeOrderedAndProject``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from noticeyard.functions.jobs import (
    SWEEP_PREFIX, effective_priority, elapsed_minutes, elapsed_seconds, retry_budget,
)
from noticeyard.functions.timezones import ntz_literal
from noticeyard.schemas import ACTIVE_STATUSES, JOB_STATUSES

STATUS_RANK = {"running": 1, "pending": 2, "failed": 3, "done": 4}
NEVER = "1900-01-01 00:00:00"


def _ts(value) -> Column:
    return value if isinstance(value, Column) else ntz_literal(value)


def status_rank(status: Column) -> Column:
    rank = None
    for name, r in STATUS_RANK.items():
        rank = F.when(status == name, F.lit(r)) if rank is None else rank.when(status == name, F.lit(r))
    return rank


def runtime_micros(df_started: str = "started_at", df_completed: str = "completed_at") -> Column:
    return F.timestamp_diff("MICROSECOND", F.col(df_started), F.col(df_completed))


def queue_health(jobs: DataFrame) -> DataFrame:
    """Per status: counts, queue ages, run times, attempts and retries.

    The average run time is taken over exact microseconds and rounded half
    away from zero; rows without both start and completion have no run time.
    """
    micros = runtime_micros()
    agg = jobs.groupBy("status").agg(
        F.count(F.lit(1)).alias("job_count"),
        F.min("queued_at").alias("oldest_queued_at"),
        F.max("queued_at").alias("newest_queued_at"),
        F.avg(micros.cast("decimal(20,0)")).alias("_avg_micros"),
        F.max(micros).alias("_max_micros"),
        F.sum("attempt_count").cast("long").alias("total_attempts"),
        F.count_if(F.col("attempt_count") > 1).alias("jobs_with_retries"),
    )
    return (agg.select(
        "status", status_rank(F.col("status")).alias("status_rank"), "job_count",
        "oldest_queued_at", "newest_queued_at",
        F.round(F.col("_avg_micros") / F.lit(1000000), 0).cast("double").alias("avg_runtime_secs"),
        (F.col("_max_micros") / F.lit(1e6)).alias("max_runtime_secs"),
        "total_attempts", "jobs_with_retries")
        .orderBy(F.col("status_rank").asc_nulls_last(), "status"))


def stuck_jobs(jobs: DataFrame, as_of, minutes: int = 10) -> DataFrame:
    """Running jobs started strictly before ``as_of - minutes``, oldest first."""
    t = _ts(as_of)
    limit = F.timestamp_add("MINUTE", F.lit(-minutes), t)
    return (jobs.filter((F.col("status") == "running") & (F.col("started_at") < limit))
            .select("queue_id", "priority", "report_name", "market_run_id", "opr_dt", "opr_hr",
                    "sys_string", "attempt_count", "max_attempts", "started_at",
                    elapsed_minutes(F.col("started_at"), t).alias("running_minutes"), "last_error")
            .orderBy("started_at", "queue_id"))


FAILED_COLUMNS = ["queue_id", "priority", "report_name", "market_run_id", "opr_dt", "opr_hr",
                  "opr_interval", "sys_string", "attempt_count", "max_attempts", "queued_at",
                  "last_error", "completed_at"]


def failed_jobs(jobs: DataFrame) -> DataFrame:
    """Failed jobs by priority, newest queued first."""
    return (jobs.filter(F.col("status") == "failed").select(*FAILED_COLUMNS)
            .orderBy(F.col("priority").asc_nulls_last(), F.col("queued_at").desc_nulls_last(), "queue_id"))


def failed_jobs_by_queued_at(legacy: DataFrame) -> DataFrame:
    """The report before priorities existed: failed jobs, newest queued first."""
    cols = [c for c in FAILED_COLUMNS if c != "priority"]
    return (legacy.filter(F.col("status") == "failed").select(*cols)
            .orderBy(F.col("queued_at").desc_nulls_last(), "queue_id"))


def queue_summary(jobs: DataFrame) -> DataFrame:
    """Counts of pending, running and failed jobs; statuses without jobs are absent."""
    return (jobs.filter(F.col("status").isin("pending", "running", "failed"))
            .groupBy("status").agg(F.count(F.lit(1)).alias("n")))


def eligible_condition(as_of) -> Column:
    retry_at = F.coalesce(F.col("rescrape_target_time"), ntz_literal(NEVER))
    return ((F.col("status") == "pending") & (F.col("attempt_count") < F.col("max_attempts"))
            & (_ts(as_of) > retry_at))


def eligible_jobs(jobs: DataFrame, as_of) -> DataFrame:
    """Jobs a worker may claim at ``as_of``: pending, budget left, past any retry time."""
    return jobs.filter(eligible_condition(as_of))


def claim_order() -> list[Column]:
    return [effective_priority(F.col("priority")), F.col("queued_at"), F.col("queue_id")]


def _ranked_top(df: DataFrame, order: list[Column], k: int, cols: list[str]) -> DataFrame:
    """First ``k`` rows in ``order`` with their 1-based rank.

    ``orderBy().limit(k)`` plans as a top-k (each task keeps k rows); the rank
    is numbered on those k rows only.
    """
    top = df.orderBy(*order).limit(k)
    w = Window.orderBy(*order)
    return top.withColumn("rank", F.row_number().over(w)).select("rank", *cols)


def next_jobs(jobs: DataFrame, as_of, k: int = 100) -> DataFrame:
    """The ``k`` jobs workers claim next: best priority, then oldest, then lowest id."""
    return _ranked_top(eligible_jobs(jobs, as_of), claim_order(), k,
                       ["queue_id", "priority", "queued_at", "sys_string"])


def next_jobs_market_first(legacy: DataFrame, k: int = 100, market: str = "DAM") -> DataFrame:
    """The older claim order: the day-ahead market first, then oldest source time."""
    ready = legacy.filter((F.col("status") == "pending") & (F.col("attempt_count") < F.col("max_attempts")))
    order = [F.when(F.col("market_run_id") == market, 0).otherwise(1), F.col("source_posted_at"),
             F.col("queue_id")]
    return _ranked_top(ready, order, k, ["queue_id", "market_run_id", "source_posted_at", "sys_string"])


def stranded_jobs(jobs: DataFrame) -> DataFrame:
    """Pending jobs whose attempts already reach their budget: never claimed, never failed."""
    return (jobs.filter((F.col("status") == "pending") & (F.col("attempt_count") >= F.col("max_attempts")))
            .select("queue_id", "priority", "attempt_count", "max_attempts", "queued_at", "last_error"))


def error_class(last_error: Column) -> Column:
    return (F.when(last_error.isNull(), F.lit("none"))
            .when(last_error.startswith(SWEEP_PREFIX), F.lit("recovered"))
            .when(last_error.startswith("Timed out after"), F.lit("timeout"))
            .when(last_error.startswith("exit="), F.lit("exit"))
            .otherwise(F.lit("exception")))


def error_class_counts(jobs: DataFrame) -> DataFrame:
    """Jobs per status and kind of stored error."""
    return (jobs.groupBy("status", error_class(F.col("last_error")).alias("error_class"))
            .agg(F.count(F.lit(1)).alias("jobs")))


def job_runtime_by_report(jobs: DataFrame) -> DataFrame:
    """Run-time profile of completed jobs per report; the median is the lower one."""
    done = (jobs.filter((F.col("status") == "done") & F.col("started_at").isNotNull()
                        & F.col("completed_at").isNotNull())
            .select("report_name", elapsed_seconds(F.col("started_at"), F.col("completed_at")).alias("secs")))
    return done.groupBy("report_name").agg(
        F.count(F.lit(1)).alias("jobs"),
        F.avg("secs").alias("avg_secs"),
        F.min("secs").alias("min_secs"),
        F.max("secs").alias("max_secs"),
        F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY secs)").alias("median_secs"),
    )


def validate_jobs(jobs: DataFrame) -> DataFrame:
    """Rows that break a rule of the queue, with every broken rule in rule order.

    Duplicate ids and duplicate active keys are counted with grouped
    aggregates (combined map-side) and joined back, so a heavily repeated key
    does not gather in one task.
    """
    required = ["queue_id", "sys_string", "report_name", "market_run_id", "source_posted_at", "status",
                "attempt_count", "max_attempts", "queued_at", "priority"]
    active = F.col("status").isin(*ACTIVE_STATUSES)
    key = ["sys_string", "source_posted_at"]
    dup_ids = (jobs.filter(F.col("queue_id").isNotNull()).groupBy("queue_id")
               .agg(F.count(F.lit(1)).alias("_n_id")).filter(F.col("_n_id") > 1))
    dup_keys = (jobs.filter(active & F.col("sys_string").isNotNull() & F.col("source_posted_at").isNotNull())
                .groupBy(*key).agg(F.count(F.lit(1)).alias("_n_key")).filter(F.col("_n_key") > 1))
    joined = jobs.join(dup_ids, "queue_id", "left").join(dup_keys, key, "left")
    checks = [
        F.when(F.greatest(*[F.col(c).isNull() for c in required]), F.lit("null_required")),
        F.when(~F.coalesce(F.col("status").isin(*JOB_STATUSES), F.lit(False)), F.lit("bad_status")),
        F.when(~F.coalesce(F.col("priority").isin(1, 2, 3), F.lit(False)), F.lit("bad_priority")),
        F.when(F.col("priority").isin(1, 2, 3)
               & ~F.coalesce(F.col("max_attempts") == retry_budget(F.col("priority")), F.lit(False)),
               F.lit("bad_budget")),
        F.when(F.col("_n_id").isNotNull(), F.lit("duplicate_id")),
        F.when(active & F.col("_n_key").isNotNull(), F.lit("duplicate_active_key")),
    ]
    return (joined.select("queue_id", F.array_compact(F.array(*checks)).alias("reasons"))
            .filter(F.size("reasons") > 0))


def active_key_conflicts(jobs: DataFrame) -> DataFrame:
    """Keys held by two or more active jobs, with the ids holding them."""
    active = jobs.filter(F.col("status").isin(*ACTIVE_STATUSES))
    return (active.groupBy("sys_string", "source_posted_at")
            .agg(F.count(F.lit(1)).alias("jobs"), F.sort_array(F.collect_list("queue_id")).alias("queue_ids"))
            .filter(F.col("jobs") >= 2))



# DuckDB SQL (tables as views under their names) stating what each
# report returns; the tests compare the Spark jobs with it.
_RUNTIME_US = "(epoch_us(completed_at) - epoch_us(started_at))"

QUEUE_HEALTH_SQL = f"""
SELECT status,
       CASE status WHEN 'running' THEN 1 WHEN 'pending' THEN 2 WHEN 'failed' THEN 3 WHEN 'done' THEN 4 END
           AS status_rank,
       count(*) AS job_count,
       min(queued_at) AS oldest_queued_at,
       max(queued_at) AS newest_queued_at,
       CAST(sign(sum({_RUNTIME_US})) * ((2 * abs(sum(CAST({_RUNTIME_US} AS HUGEINT))) + count({_RUNTIME_US}) * 1000000)
            // (2 * count({_RUNTIME_US}) * 1000000)) AS DOUBLE) AS avg_runtime_secs,
       max({_RUNTIME_US}) / 1e6 AS max_runtime_secs,
       CAST(sum(attempt_count) AS BIGINT) AS total_attempts,
       count(*) FILTER (WHERE attempt_count > 1) AS jobs_with_retries
FROM queue_jobs
GROUP BY status
"""

STUCK_JOBS_SQL = """
SELECT queue_id, priority, report_name, market_run_id, opr_dt, opr_hr, sys_string, attempt_count,
       max_attempts, started_at,
       (epoch_us(TIMESTAMP '2026-03-08 00:00:00') - epoch_us(started_at)) / 6e7 AS running_minutes,
       last_error
FROM queue_jobs
WHERE status = 'running' AND started_at < TIMESTAMP '2026-03-08 00:00:00' - INTERVAL 10 MINUTE
"""

FAILED_JOBS_SQL = """
SELECT queue_id, priority, report_name, market_run_id, opr_dt, opr_hr, opr_interval, sys_string,
       attempt_count, max_attempts, queued_at, last_error, completed_at
FROM queue_jobs WHERE status = 'failed'
"""

FAILED_JOBS_BY_QUEUED_AT_SQL = """
SELECT queue_id, report_name, market_run_id, opr_dt, opr_hr, opr_interval, sys_string,
       attempt_count, max_attempts, queued_at, last_error, completed_at
FROM legacy_jobs WHERE status = 'failed'
"""

QUEUE_SUMMARY_SQL = """
SELECT status, count(*) AS n FROM queue_jobs WHERE status IN ('pending', 'running', 'failed') GROUP BY status
"""

ELIGIBLE_JOBS_SQL = """
SELECT * FROM queue_jobs
WHERE status = 'pending' AND attempt_count < max_attempts
  AND TIMESTAMP '2026-03-08 00:00:00' > coalesce(rescrape_target_time, TIMESTAMP '1900-01-01 00:00:00')
"""

NEXT_JOBS_SQL = f"""
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY coalesce(priority, 3), queued_at, queue_id) AS INTEGER) AS rank,
         queue_id, priority, queued_at, sys_string
  FROM ({ELIGIBLE_JOBS_SQL})
) WHERE rank <= 100
"""

NEXT_JOBS_MARKET_FIRST_SQL = """
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY CASE WHEN market_run_id = 'DAM' THEN 0 ELSE 1 END,
                                         source_posted_at, queue_id) AS INTEGER) AS rank,
         queue_id, market_run_id, source_posted_at, sys_string
  FROM legacy_jobs WHERE status = 'pending' AND attempt_count < max_attempts
) WHERE rank <= 100
"""

STRANDED_JOBS_SQL = """
SELECT queue_id, priority, attempt_count, max_attempts, queued_at, last_error
FROM queue_jobs WHERE status = 'pending' AND attempt_count >= max_attempts
"""

ERROR_CLASS_COUNTS_SQL = """
SELECT status,
       CASE WHEN last_error IS NULL THEN 'none'
            WHEN starts_with(last_error, 'Recovered by stuck-job sweep') THEN 'recovered'
            WHEN starts_with(last_error, 'Timed out after') THEN 'timeout'
            WHEN starts_with(last_error, 'exit=') THEN 'exit'
            ELSE 'exception' END AS error_class,
       count(*) AS jobs
FROM queue_jobs GROUP BY ALL
"""

JOB_RUNTIME_BY_REPORT_SQL = f"""
SELECT report_name, count(*) AS jobs, avg(secs) AS avg_secs, min(secs) AS min_secs, max(secs) AS max_secs,
       quantile_disc(secs, 0.5) AS median_secs
FROM (SELECT report_name, {_RUNTIME_US} / 1e6 AS secs FROM queue_jobs
      WHERE status = 'done' AND started_at IS NOT NULL AND completed_at IS NOT NULL)
GROUP BY report_name
"""

ACTIVE_KEY_CONFLICTS_SQL = """
SELECT sys_string, source_posted_at, count(*) AS jobs, list(queue_id ORDER BY queue_id) AS queue_ids
FROM (SELECT queue_id, sys_string, source_posted_at, status FROM queue_jobs
      UNION ALL SELECT queue_id, sys_string, source_posted_at, status FROM legacy_jobs)
WHERE status IN ('pending', 'running')
GROUP BY sys_string, source_posted_at HAVING count(*) >= 2
"""
