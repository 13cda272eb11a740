"""The monitoring reports and the attempt-budget function, callable from SQL.

After :func:`register_sql`, a SQL user can run for example::

    SELECT * FROM job_queue_health;
    SELECT * FROM stuck_jobs_view;
    SELECT queue_id, retry_budget(priority) FROM job_queue;
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from noticeyard.operators import reports as rp

# SQL body of the attempt budget: 1 -> 10, 2 -> 5, anything else -> 3.
RETRY_BUDGET_FUNCTION = """
CREATE OR REPLACE TEMPORARY FUNCTION retry_budget(priority INT)
RETURNS INT
RETURN CASE priority WHEN 1 THEN 10 WHEN 2 THEN 5 ELSE 3 END
"""


def register_sql(spark: SparkSession, jobs: DataFrame, as_of: str = "2026-03-08 00:00:00") -> list[str]:
    """Register the job table, its reports as temporary views, and ``retry_budget``."""
    views = {
        "job_queue": jobs,
        "job_queue_health": rp.queue_health(jobs),
        "stuck_jobs_view": rp.stuck_jobs(jobs, as_of),
        "failed_jobs_view": rp.failed_jobs(jobs),
        "queue_summary_view": rp.queue_summary(jobs),
        "eligible_jobs_view": rp.eligible_jobs(jobs, as_of),
    }
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    spark.sql(RETRY_BUDGET_FUNCTION)
    return list(views)
