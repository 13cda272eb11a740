"""Loading feed deliveries into notice types, publications and follow-up jobs.

Each delivery is one load, applied in delivery order on the state left by
earlier loads.  The order-dependent rules reduce to set operations, so all
deliveries load in one distributed pass instead of a loop:

* a load stages, per type combination plus ``publication_id``, the first
  valid record of the delivery in source order (``member_name``, ``row_no``);
* a combination unknown to the dimension is new, first brought by the
  earliest delivery that staged it;
* an id not stored before is stored by the earliest delivery that staged it,
  from that delivery's first staged row: the globally first staged row by
  ``(delivered_at, delivery_id, member_name, row_no)``;
* a stored publication whose type routes to a command and whose operating
  day, hour and interval are known yields one job candidate, deduplicated on
  ``(command, posted_at)`` and against active jobs of the queue.

Replaying a delivery changes nothing: its ids are stored, its combinations known.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from noticeyard.functions.jobs import effective_priority, render_command, retry_budget, valid_priority
from noticeyard.functions.timezones import FEED_ZONE, format_local_time, next_local_midnight, ntz_literal
from noticeyard.operators.keys import assign_consecutive_ids, first_per_key, scalar
from noticeyard.operators.normalize import FEED_FIELDS, is_csv_member, normalize_with_reasons, valid_rows
from noticeyard.schemas import ACTIVE_STATUSES, TYPE_COLUMNS
from noticeyard.sources.staging import store_table

# Order of loads, and source order within a load.
LOAD_ORDER = ["delivered_at", "delivery_id"]
SOURCE_ORDER = ("member_name", "row_no")
ZIP_SOURCE_ORDER = ("member_no", "row_no")
_INT32_MIN = -(2 ** 31)


def staged_rows(records: DataFrame, source_order: tuple[str, ...] = SOURCE_ORDER) -> DataFrame:
    """Staged rows of every delivery: valid records, first per type columns + id.

    ``source_order`` orders records within a delivery.  Carries
    ``delivered_at`` and the source order columns so later steps can order loads.
    """
    return staged_valid_rows(parsed_records(records, source_order), source_order)


def parsed_records(records: DataFrame, source_order: tuple[str, ...] = SOURCE_ORDER) -> DataFrame:
    """Typed records with ``reasons``, the failed checks, and what orders them within and across loads."""
    return normalize_with_reasons(records, ("delivered_at", *[c for c in source_order if c not in ("member_name", "row_no")]))


def staged_valid_rows(parsed: DataFrame, source_order: tuple[str, ...] = SOURCE_ORDER) -> DataFrame:
    valid = parsed.filter(F.size("reasons") == 0).drop("reasons")
    return first_per_key(valid, ["delivery_id", *TYPE_COLUMNS, "publication_id"], list(source_order))


def first_valid_rows(records: DataFrame) -> DataFrame:
    """Each publication id's first valid row over all deliveries, without its type and operating time.

    It is also the first row staged, so no delivery has to be staged for it.
    """
    valid = valid_rows(records, ("delivered_at",)).select(
        "publication_id", "posted_at", "publication_date", "status", *LOAD_ORDER, *SOURCE_ORDER)
    return first_per_key(valid, ["publication_id"], [*LOAD_ORDER, *SOURCE_ORDER])


def rejected_records(parsed: DataFrame) -> DataFrame:
    """Parsed records that a load refuses, with every failed check."""
    return parsed.filter(F.size("reasons") > 0).select("delivery_id", "member_name", "row_no", "reasons")


def new_publication_types(staged: DataFrame, types: DataFrame) -> DataFrame:
    """Type combinations the loads add to the dimension, with new surrogate keys.

    Matching is exact.  ``first_delivery_id`` is the first load that staged the
    combination.  New keys continue after the largest existing key.
    """
    combos = (staged.groupBy(*TYPE_COLUMNS)
              .agg(F.min(F.struct(*LOAD_ORDER)).alias("_first"))
              .select(*TYPE_COLUMNS, F.col("_first.delivery_id").alias("first_delivery_id")))
    unseen = combos.join(types.select(*TYPE_COLUMNS), TYPE_COLUMNS, "left_anti")
    start = scalar(types, F.max("atl_pub_xref"), 0) + 1
    keyed = assign_consecutive_ids(unseen, TYPE_COLUMNS, "atl_pub_xref", start)
    return keyed.select(*TYPE_COLUMNS, "atl_pub_xref",
                        F.lit(None).cast("string").alias("sys_string"),
                        F.lit(None).cast("int").alias("priority"),
                        "first_delivery_id")


def all_publication_types(types: DataFrame, new_types: DataFrame) -> DataFrame:
    return types.unionByName(new_types.drop("first_delivery_id"))


def first_new_rows(staged: DataFrame, publications: DataFrame, source_order: tuple[str, ...] = SOURCE_ORDER) -> DataFrame:
    """The first staged row of each publication id that was not stored before."""
    fresh = staged.join(publications.select(F.col("publication_id").cast("int").alias("publication_id")),
                        "publication_id", "left_anti")
    return first_per_key(fresh, ["publication_id"], [*LOAD_ORDER, *source_order])


def stored_publications(staged: DataFrame, publications: DataFrame, all_types: DataFrame,
                        source_order: tuple[str, ...] = SOURCE_ORDER) -> DataFrame:
    """Publications the loads store, with the keys of their types."""
    keyed = first_new_rows(staged, publications, source_order).join(all_types.select("atl_pub_xref", *TYPE_COLUMNS), TYPE_COLUMNS, "inner")
    return keyed.select(
        "publication_id", "atl_pub_xref", "publication_date", "opr_dt", "opr_hr", "opr_interval",
        "posted_at", F.col("delivery_id").alias("batch_id"),
        *[F.col(c) for c in TYPE_COLUMNS], "delivered_at",
    )


def job_candidates(stored: DataFrame, types: DataFrame) -> DataFrame:
    """Routed, complete stored publications with their rendered command and priority."""
    routed = stored.join(types.select("atl_pub_xref", F.col("sys_string").alias("base"),
                                      F.col("priority").alias("type_priority")),
                         "atl_pub_xref", "inner")
    cmd = render_command(F.col("base"), F.col("market_run_id"), F.col("opr_dt"), F.col("opr_hr"),
                         F.col("opr_interval"), F.col("atlpubversion"))
    return (routed.withColumn("sys_string", cmd)
            .filter(F.col("sys_string").isNotNull())
            .withColumn("priority", effective_priority(F.col("type_priority"))))


def active_job_keys(jobs: DataFrame) -> DataFrame:
    return (jobs.filter(F.col("status").isin(*ACTIVE_STATUSES))
            .select("sys_string", "source_posted_at"))


def new_queue_id_base(jobs: DataFrame) -> int:
    """First id above the queue's ids; new job ids are this plus an offset of the publication id."""
    return scalar(jobs, F.max("queue_id"), 0) + 1


def queue_id_for_publication(base: int):
    """Unique job id from a publication id: each publication yields at most one job."""
    return F.lit(base).cast("long") + F.col("publication_id").cast("long") - F.lit(_INT32_MIN)


@dataclass
class NewJobs:
    jobs: DataFrame
    rejected: DataFrame


def new_jobs(stored: DataFrame, types: DataFrame, queue: DataFrame) -> NewJobs:
    """Follow-up jobs for newly stored, routed publications.

    Per ``(sys_string, source_posted_at)`` the best priority, then lowest id,
    survives, unless an active job of the queue already holds the key.  All
    other candidates are rejected, with the first reason that applies: a
    priority outside 1-3, an active job, or a better candidate.
    """
    key = ["sys_string", "source_posted_at"]
    cand = job_candidates(stored, types).withColumn("source_posted_at", F.col("posted_at"))
    valid = valid_priority(F.col("priority"))
    best = first_per_key(cand.filter(valid), key, ["priority", "publication_id"])
    active = active_job_keys(queue).distinct()
    kept = best.join(active, key, "left_anti")
    reason = F.when(~valid, "bad_priority").when(F.col("_active"), "active_job").otherwise("duplicate")
    rejected = (cand.join(kept.select("publication_id"), "publication_id", "left_anti")
                .join(active.withColumn("_active", F.lit(True)), key, "left"))
    base = new_queue_id_base(queue)
    out = kept.select(
        queue_id_for_publication(base).alias("queue_id"),
        "publication_id", "sys_string", "report_name", "market_run_id", "opr_dt", "opr_hr",
        "opr_interval", "source_posted_at", F.lit("pending").alias("status"),
        F.lit(0).alias("attempt_count"), retry_budget(F.col("priority")).alias("max_attempts"),
        F.col("posted_at").alias("queued_at"), F.col("priority").cast("int").alias("priority"),
        F.col("batch_id"),
    )
    return NewJobs(out, rejected.select("publication_id", *key, "priority", reason.alias("reason")))


def jobs_by_publication_date(stored: DataFrame, types: DataFrame, queue: DataFrame) -> DataFrame:
    """The older enqueue rule: jobs keyed by publication date, budget 3, no priority.

    A key is taken by the earliest load that brings it, lowest id within the
    load, and never by a key an active queue job holds.
    """
    cand = (job_candidates(stored, types)
            .filter(F.col("publication_date").isNotNull())
            .withColumn("source_posted_at", F.col("publication_date")))
    best = first_per_key(cand, ["sys_string", "source_posted_at"],
                         ["delivered_at", "batch_id", "publication_id"])
    kept = best.join(active_job_keys(queue), ["sys_string", "source_posted_at"], "left_anti")
    base = new_queue_id_base(queue)
    return kept.select(
        queue_id_for_publication(base).alias("queue_id"),
        "publication_id", "sys_string", "report_name", "market_run_id", "opr_dt", "opr_hr",
        "opr_interval", "source_posted_at", F.lit("pending").alias("status"),
        F.lit(0).alias("attempt_count"), F.lit(3).alias("max_attempts"),
        F.col("posted_at").alias("queued_at"),
    )


PUBLICATION_COLUMNS = ["publication_id", "atl_pub_xref", "publication_date", "opr_dt", "opr_hr",
                       "opr_interval", "posted_at", "batch_id"]
NEW_JOB_COLUMNS = ["queue_id", "publication_id", "sys_string", "report_name", "market_run_id",
                   "opr_dt", "opr_hr", "opr_interval", "source_posted_at", "status",
                   "attempt_count", "max_attempts", "queued_at", "priority"]


@dataclass
class LoadResult:
    """Everything one run of the loader produces."""
    staged: DataFrame
    new_types: DataFrame
    publications: DataFrame
    jobs: DataFrame
    rejected_jobs: DataFrame


def load_deliveries(records: DataFrame, types: DataFrame, publications: DataFrame,
                    queue: DataFrame, source_order: tuple[str, ...] = SOURCE_ORDER) -> LoadResult:
    """Load every delivery of ``records``, in delivery order, on the stored state.

    ``records`` has the raw record columns (``delivery_id``, ``delivered_at``,
    ``member_name``, ``row_no``, ``fields``) plus any ``source_order`` column.
    """
    return load_staged(store_table(staged_rows(records, source_order)), types, publications, queue, source_order)


def load_staged(staged: DataFrame, types: DataFrame, publications: DataFrame, queue: DataFrame,
                source_order: tuple[str, ...] = SOURCE_ORDER,
                keep: Callable[[DataFrame], DataFrame] = lambda rows: rows) -> LoadResult:
    """The load of rows that are staged, and stored, already.

    ``keep`` may store new types, publications and jobs, for callers that read several of them.
    """
    fresh_types = keep(new_publication_types(staged, types).hint("rebalance"))
    stored = keep(stored_publications(staged, publications, all_publication_types(types, fresh_types), source_order))
    jobs = new_jobs(stored, types, queue)
    return LoadResult(staged, fresh_types, stored, keep(jobs.jobs), jobs.rejected)


def load_metrics(records: DataFrame, quarantine: DataFrame, result: LoadResult) -> DataFrame:
    """Row counts per delivery at every stage of the load; 0 when nothing qualifies."""
    base = (records.groupBy("delivery_id")
            .agg(F.min("delivered_at").alias("delivered_at"),
                 F.count(F.lit(1)).alias("records"),
                 F.count_if(is_csv_member(F.col("member_name"))).alias("csv_records")))
    stages = [
        ("rejected", quarantine.select("delivery_id")),
        ("staged", result.staged.select("delivery_id")),
        ("new_types", result.new_types.select(F.col("first_delivery_id").alias("delivery_id"))),
        ("new_publications", result.publications.select(F.col("batch_id").alias("delivery_id"))),
        ("new_jobs", result.jobs.select(F.col("batch_id").alias("delivery_id"))),
    ]
    tagged = None
    for name, frame in stages:
        part = frame.select("delivery_id", F.lit(name).alias("stage"))
        tagged = part if tagged is None else tagged.unionByName(part)
    counts = tagged.groupBy("delivery_id").agg(
        *[F.count_if(F.col("stage") == name).alias(name) for name, _ in stages])
    out = base.join(counts, "delivery_id", "left")
    return out.select("delivery_id", "delivered_at", "records", "csv_records",
                      *[F.coalesce(F.col(name), F.lit(0)).cast("long").alias(name) for name, _ in stages])


__all__ = ["FEED_FIELDS", "load_deliveries", "load_metrics", "staged_rows", "new_publication_types",
           "stored_publications", "new_jobs", "jobs_by_publication_date"]


def window_start(newest: Column, as_of: Column) -> Column:
    """Two hours before the newest publication date; without one, an hour before the UTC day before ``as_of``."""
    fallback = F.timestamp_add("HOUR", F.lit(-1), F.date_sub(as_of.cast("date"), 1).cast("timestamp_ntz"))
    return F.coalesce(F.timestamp_add("HOUR", F.lit(-2), newest), fallback)


def ingest_window(publications: DataFrame, as_of_utc, zone: str = FEED_ZONE) -> DataFrame:
    """The next request window as local wall times and as text with offsets.

    Starts two hours before the newest stored publication date; with no date
    stored, one hour before the previous UTC day.  Ends at local midnight
    after the local date of ``as_of_utc`` (an instant given as UTC wall time).
    """
    as_of = ntz_literal(as_of_utc)
    newest = publications.agg(F.max("publication_date").alias("_newest"))
    start = window_start(F.col("_newest"), as_of)
    end = next_local_midnight(as_of, zone)
    return newest.select(start.alias("start_local"), end.alias("end_local")).select(
        "start_local", "end_local",
        format_local_time(F.col("start_local"), zone).alias("start_text"),
        format_local_time(F.col("end_local"), zone).alias("end_text"))
