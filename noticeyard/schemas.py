"""Fixed schemas of the stored tables and of the job table's column order.

Tables are always read with these schemas, never inferred, so that a file
written with a wider or drifting layout fails loudly instead of silently
changing types.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType, BinaryType, BooleanType, DateType, IntegerType, LongType, StringType, StructField,
    StructType, TimestampNTZType, TimestampType,
)

# The five text columns that identify a notice type; unique together in the
# publication_types dimension.
TYPE_COLUMNS = ["report_name", "status", "oasis_section", "market_run_id", "atlpubversion"]

# Columns of the job table, in their stored order.
JOB_COLUMNS = [
    "queue_id", "sys_string", "report_name", "market_run_id", "opr_dt", "opr_hr",
    "opr_interval", "source_posted_at", "status", "attempt_count", "max_attempts",
    "queued_at", "started_at", "completed_at", "last_error", "priority",
    "rescrape_target_time",
]

JOB_STATUSES = ["pending", "running", "done", "failed"]
ACTIVE_STATUSES = ["pending", "running"]
EVENT_KINDS = ["start", "finish", "sweep", "requeue", "set_priority"]

_TYPES = {
    "bigint": LongType(), "int": IntegerType(), "string": StringType(), "date": DateType(),
    "timestamp": TimestampType(), "timestamp_ntz": TimestampNTZType(), "boolean": BooleanType(),
    "binary": BinaryType(),
    "fields": ArrayType(StructType([StructField("name", StringType()), StructField("value", StringType())])),
}


def _schema(*columns: tuple[str, str]) -> StructType:
    return StructType([StructField(name, _TYPES[kind]) for name, kind in columns])


FEED_RECORDS = _schema(("delivery_id", "bigint"), ("delivered_at", "timestamp"), ("member_name", "string"),
                       ("row_no", "int"), ("fields", "fields"))
FEED_ARCHIVES = _schema(("archive_id", "bigint"), ("path", "string"), ("modified_at", "timestamp"),
                        ("length", "bigint"), ("content", "binary"))
PUBLICATION_TYPES = _schema(("atl_pub_xref", "bigint"), ("report_name", "string"), ("status", "string"),
                            ("oasis_section", "string"), ("market_run_id", "string"),
                            ("atlpubversion", "string"), ("sys_string", "string"), ("priority", "int"))
PUBLICATIONS = _schema(("publication_id", "bigint"), ("atl_pub_xref", "bigint"),
                       ("publication_date", "timestamp_ntz"), ("opr_dt", "date"), ("opr_hr", "int"),
                       ("opr_interval", "int"), ("posted_at", "timestamp_ntz"), ("batch_id", "bigint"))
_JOB_TYPES = [("queue_id", "bigint"), ("sys_string", "string"), ("report_name", "string"),
              ("market_run_id", "string"), ("opr_dt", "date"), ("opr_hr", "int"), ("opr_interval", "int"),
              ("source_posted_at", "timestamp_ntz"), ("status", "string"), ("attempt_count", "int"),
              ("max_attempts", "int"), ("queued_at", "timestamp_ntz"), ("started_at", "timestamp_ntz"),
              ("completed_at", "timestamp_ntz"), ("last_error", "string"), ("priority", "int"),
              ("rescrape_target_time", "timestamp_ntz")]
QUEUE_JOBS = _schema(*_JOB_TYPES)
LEGACY_JOBS = _schema(*[c for c in _JOB_TYPES if c[0] not in ("priority", "rescrape_target_time")])
JOB_EVENTS = _schema(("event_id", "bigint"), ("queue_id", "bigint"), ("seq", "bigint"),
                     ("event_time", "timestamp_ntz"), ("recorded_at", "timestamp"), ("kind", "string"),
                     ("exit_code", "int"), ("stderr", "string"), ("timed_out", "boolean"),
                     ("exception", "string"), ("priority", "int"))

TABLE_SCHEMAS = {
    "feed_records": FEED_RECORDS,
    "feed_archives": FEED_ARCHIVES,
    "publication_types": PUBLICATION_TYPES,
    "publications": PUBLICATIONS,
    "queue_jobs": QUEUE_JOBS,
    "legacy_jobs": LEGACY_JOBS,
    "job_events": JOB_EVENTS,
}
