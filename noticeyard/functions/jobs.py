"""Column functions of the job queue: budgets, backoff, run times and messages."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from noticeyard.functions.parsing import strip_unicode

# Attempt budget per priority: 1 (high) gets 10 attempts, 2 gets 5, anything
# else (3, NULL or out of range) gets 3.
BUDGET_BY_PRIORITY = {1: 10, 2: 5}
DEFAULT_BUDGET = 3
DEFAULT_PRIORITY = 3

# Retries never wait beyond this time.
LAST_MINUTE = "9999-12-31 23:59:00"

# Worker wording of run results.
TIMEOUT_MESSAGE = "Timed out after 300s"
STDERR_LIMIT = 500
STORED_ERROR_LIMIT = 2000
SWEEP_PREFIX = "Recovered by stuck-job sweep"


def retry_budget(priority: Column) -> Column:
    """Attempt budget of a priority: 1 -> 10, 2 -> 5, else 3."""
    return (F.when(priority == 1, F.lit(10))
            .when(priority == 2, F.lit(5))
            .otherwise(F.lit(DEFAULT_BUDGET)))


def effective_priority(priority: Column) -> Column:
    """Priority with NULL read as the default 3."""
    return F.coalesce(priority, F.lit(DEFAULT_PRIORITY))


def valid_priority(priority: Column) -> Column:
    return priority.between(1, 3)


def backoff_minutes(attempt: Column) -> Column:
    """Retry delay after a failed attempt: floor(5 * 2^(attempt - 1)) minutes."""
    return F.floor(F.lit(5.0) * F.pow(F.lit(2.0), attempt - 1)).cast("bigint")


def add_minutes(ts: Column, minutes: Column) -> Column:
    """``ts`` plus whole minutes; the last minute that timestamps can tell where that lies beyond it."""
    end = F.lit(LAST_MINUTE).cast("timestamp_ntz")
    room = F.timestamp_diff("MINUTE", ts, end)
    return F.when(minutes < room, F.timestamp_add("MINUTE", F.least(minutes, room).cast("int"), ts)).otherwise(end)


def elapsed_seconds(start: Column, end: Column) -> Column:
    """Fractional seconds from ``start`` to ``end`` (negative when end is earlier)."""
    return F.timestamp_diff("MICROSECOND", start, end) / F.lit(1e6)


def elapsed_minutes(start: Column, end: Column) -> Column:
    return F.timestamp_diff("MICROSECOND", start, end) / F.lit(6e7)


def clip(c: Column, n: int) -> Column:
    """First ``n`` characters (Unicode code points)."""
    return F.substring(c, 1, n)


def outcome_error(exit_code: Column, stderr: Column, timed_out: Column, exception: Column) -> Column:
    """Error text of a finished run, NULL for a success.

    A timeout wins, then an exception text as is, then exit code 0 is a success;
    any other result reads ``exit=<code> | stderr=<stripped stderr, 500 chars>``.
    A result with no exit code prints ``None`` as the worker does.
    """
    stderr_text = clip(strip_unicode(F.coalesce(stderr, F.lit(""))), STDERR_LIMIT)
    code_text = F.coalesce(exit_code.cast("string"), F.lit("None"))
    return (F.when(F.coalesce(timed_out, F.lit(False)), F.lit(TIMEOUT_MESSAGE))
            .when(exception.isNotNull(), exception)
            .when(exit_code == 0, F.lit(None).cast("string"))
            .otherwise(F.concat(F.lit("exit="), code_text, F.lit(" | stderr="), stderr_text)))


def outcome_success(exit_code: Column, timed_out: Column, exception: Column) -> Column:
    return (~F.coalesce(timed_out, F.lit(False))) & exception.isNull() & F.coalesce(exit_code == 0, F.lit(False))


def format_wall_time(ts: Column) -> Column:
    """Timestamp as ``yyyy-MM-dd HH:mm:ss``; NULL prints as empty text."""
    return F.coalesce(F.date_format(ts, "yyyy-MM-dd HH:mm:ss"), F.lit(""))


def sweep_message(as_of: Column, minutes: Column, started_at: Column, attempt_count: Column,
                  max_attempts: Column, last_error: Column) -> Column:
    """Recovery text of the stuck-job sweep, nesting the previous error."""
    return F.concat(
        F.lit(f"{SWEEP_PREFIX} at "), format_wall_time(as_of),
        F.lit(" after "), minutes.cast("string"),
        F.lit(" min threshold (was running since "), format_wall_time(started_at),
        F.lit(", attempt "), F.coalesce(attempt_count.cast("string"), F.lit("")),
        F.lit("/"), F.coalesce(max_attempts.cast("string"), F.lit("")),
        F.lit("). Prior error: "), F.coalesce(last_error, F.lit("none")),
    )


def requeue_ok_message(queue_id: Column, old_status: Column) -> Column:
    return F.concat(F.lit("OK: queue_id "), queue_id.cast("string"), F.lit(" reset from "),
                    F.coalesce(old_status, F.lit("")), F.lit(" → pending"))


def requeue_not_found_message(queue_id: Column) -> Column:
    return F.concat(F.lit("ERROR: queue_id "), queue_id.cast("string"), F.lit(" not found"))


def requeue_conflict_message(queue_id: Column) -> Column:
    return F.concat(F.lit("ERROR: queue_id "), queue_id.cast("string"),
                    F.lit(" conflicts with an active job"))


def render_command(base: Column, market: Column, opr_dt: Column, opr_hr: Column,
                   opr_interval: Column, version: Column) -> Column:
    """Follow-up command ``<base> -m <market> -d <yyyy-MM-dd> -r <hr> -i <interval> -v <version>``.

    ``concat`` is NULL when any part is, so a notice missing a part gets no command.
    """
    return F.concat(base, F.lit(" -m "), market, F.lit(" -d "), F.date_format(opr_dt, "yyyy-MM-dd"),
                    F.lit(" -r "), opr_hr.cast("string"), F.lit(" -i "), opr_interval.cast("string"),
                    F.lit(" -v "), version)
