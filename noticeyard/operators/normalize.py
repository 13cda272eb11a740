"""Header resolution, typing and validation of raw feed records.

A raw record pairs the header names of its CSV member with the record's text
values.  Headers vary between members (case, spellings without underscores, a
byte-order mark), so each of the ten fields is resolved from its own header or
its alias, then typed.  Everything is a column expression over the record's
``fields`` array: one narrow map stage, no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from noticeyard.functions.parsing import int_overflow, parse_date, parse_int, parse_timestamp
from noticeyard.functions.timezones import utc_wall

# The ten fields of a notice, in staging order.
FEED_FIELDS = [
    "report_name", "oasis_section", "market_run_id", "publication_id", "status",
    "publication_date", "opr_dt", "opr_hr", "opr_interval", "atlpubversion",
]
# Fields read from their own header only; the others fall back to an alias,
# the same name without underscores, when their own value is absent or empty.
NO_ALIAS_FIELDS = {"status", "atlpubversion"}
INT_FIELDS = ["publication_id", "opr_hr", "opr_interval"]
REQUIRED_FIELDS = ["report_name", "oasis_section", "market_run_id", "publication_id", "status",
                   "atlpubversion"]

# Validation reasons, in reporting order.
REJECT_REASONS = [f"missing_{f}" for f in REQUIRED_FIELDS] + ["int_overflow", "extra_field"]

BOM = "\ufeff"  # byte-order mark


def alias_of(field: str) -> str:
    return field.replace("_", "")


def is_csv_member(member_name: Column) -> Column:
    return F.lower(member_name).endswith(".csv")


def _normalized_name(name: Column) -> Column:
    return F.lower(F.when(name.startswith(BOM), F.substring(name, 2, 1 << 30)).otherwise(name))


def with_resolved_text(records: DataFrame) -> DataFrame:
    """Adds ``_t_<field>``, the raw text of each of the ten fields, and ``_extra``.

    Names and values are turned round once, so the first place of a name is its
    last header, which wins; each field then takes one look-up.  ``_extra``
    flags an entry without a header name.
    """
    names = F.reverse(F.transform("fields.name", _normalized_name))
    # Emitted through a one-row generator: filters on the resolved texts (such as
    # "has a failed check") then stay above it instead of being pushed down into
    # the scan with the whole resolution inlined once per reference.
    turned = F.array(F.struct(names.alias("_names"), F.reverse("fields.value").alias("_values")))
    found = records.select("*", F.inline(turned))

    def value(name: str) -> Column:
        return F.get("_values", (F.array_position("_names", name) - 1).cast("int"))

    text = {f: value(f) if f in NO_ALIAS_FIELDS else F.coalesce(F.nullif(value(f), F.lit("")), value(alias_of(f)))
            for f in FEED_FIELDS}
    extra = F.size(F.array_compact("_names")) < F.size("_names")
    return found.withColumns({**{f"_t_{f}": text[f] for f in FEED_FIELDS}, "_extra": extra}).drop("_names", "_values")


def resolved_text_columns() -> dict[str, Column]:
    return {f: F.col(f"_t_{f}") for f in FEED_FIELDS}


def typed_fields(text: dict[str, Column]) -> dict[str, Column]:
    """Typed staging values from resolved texts."""
    return {
        "report_name": text["report_name"],
        "oasis_section": text["oasis_section"],
        "market_run_id": text["market_run_id"],
        "publication_id": parse_int(text["publication_id"]),
        "status": text["status"],
        "publication_date": parse_timestamp(text["publication_date"]),
        "opr_dt": parse_date(text["opr_dt"]),
        "opr_hr": parse_int(text["opr_hr"]),
        "opr_interval": parse_int(text["opr_interval"]),
        "atlpubversion": text["atlpubversion"],
    }


def csv_records(records: DataFrame) -> DataFrame:
    """Records of CSV members only; other members (manifests) are not data."""
    return records.filter(is_csv_member(F.col("member_name")))


def _staging_columns(keep: tuple[str, ...]) -> list[Column]:
    typed = typed_fields(resolved_text_columns())
    cols = [F.col("delivery_id"), F.col("member_name"), F.col("row_no")]
    cols += [typed[f].alias(f) for f in FEED_FIELDS]
    cols += [utc_wall(F.col("delivered_at")).alias("posted_at")]
    cols += [F.col(k) for k in keep]
    return cols


def normalize_feed(records: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Staging rows of raw CSV records: resolved, typed, stamped with the load time.

    One row per CSV record, repeats included.  ``keep`` names extra input
    columns to carry along (e.g. ``delivered_at`` for ordering loads).
    """
    return with_resolved_text(csv_records(records)).select(*_staging_columns(keep))


def _reasons() -> Column:
    text = resolved_text_columns()
    typed = typed_fields(text)
    checks = [F.when(typed[f].isNull(), F.lit(f"missing_{f}")) for f in REQUIRED_FIELDS]
    overflow = int_overflow(text["publication_id"]) | int_overflow(text["opr_hr"]) | int_overflow(
        text["opr_interval"])
    checks.append(F.when(overflow, F.lit("int_overflow")))
    checks.append(F.when(F.col("_extra"), F.lit("extra_field")))
    return F.array_compact(F.array(*checks))


def _with_reasons(records: DataFrame, columns: list[Column]) -> DataFrame:
    """``columns`` of the CSV records plus ``reasons``, the failed checks (empty when valid).

    The reasons pass through a one-row generator, like the resolved texts: a
    filter on them then reads the finished column instead of being pushed down
    with every look-up, pattern and cast of a record inlined and run again.
    """
    checked = with_resolved_text(csv_records(records)).select(*columns, _reasons().alias("_reasons"))
    return checked.select("*", F.explode(F.array("_reasons")).alias("reasons")).drop("_reasons")


def normalize_with_reasons(records: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Staging rows plus ``reasons``, the failed checks (empty when valid)."""
    return _with_reasons(records, _staging_columns(keep))


def ingest_quarantine(records: DataFrame) -> DataFrame:
    """CSV records a load must refuse, with every failed check, in check order."""
    return _with_reasons(records, [F.col("delivery_id"), F.col("member_name"), F.col("row_no")]).filter(F.size("reasons") > 0)


def valid_rows(records: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Staging rows of the CSV records that pass every check."""
    rows = normalize_with_reasons(records, keep)
    return rows.filter(F.size("reasons") == 0).drop("reasons")
