"""Zipped CSV deliveries: archive bytes to raw records paired with header names.

Archives do not split, so each archive is read whole by one task; the
records come out in bounded batches and are spread over the cluster
afterwards.  The unzip and CSV split run in Python (``mapInPandas``, Arrow
batches) because Spark's readers cannot open ZIP members; everything after
the raw records is native.
"""

from __future__ import annotations

import csv
import io
import lzma
import re
import struct
import sys
import zipfile
import zlib
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StringType, StructField, StructType


# The task-side helpers below use only the standard library and pandas; ship
# them by value so executors need not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

FIELDS_TYPE = ArrayType(StructType([StructField("name", StringType()), StructField("value", StringType())]))
SCAN_SCHEMA = StructType([
    StructField("archive_id", LongType()),
    StructField("member_name", StringType()),
    StructField("member_no", IntegerType()),
    StructField("row_no", IntegerType()),
    StructField("fields", FIELDS_TYPE),
    StructField("error", StringType()),
])
BATCH_ROWS = 10_000


#: Only CRLF and LF end a record, so other carriage returns are set aside while the text is split.
LONE_RETURN, RETURN_MARK = re.compile(r"\r(?!\n)"), "\ufdd0"
#: What reading a damaged, encrypted or unknown kind of archive raises.
READ_ERRORS = (zipfile.BadZipFile, zlib.error, OSError, ValueError, EOFError, RuntimeError, csv.Error,
               lzma.LZMAError, struct.error)


def _is_csv(name: str) -> bool:
    return name.lower().endswith(".csv")


def _pair(header: list[str], values: list[str]) -> list[dict]:
    """Header names with values; a short record gets NULLs, extra values get no name."""
    out = [{"name": h, "value": values[i] if i < len(values) else None} for i, h in enumerate(header)]
    out.extend({"name": None, "value": v} for v in values[len(header):])
    return out


def _member_records(archive_id: int, member_name: str, member_no: int, data: bytes) -> Iterator[dict]:
    csv.field_size_limit(sys.maxsize)
    text = LONE_RETURN.sub(RETURN_MARK, data.decode("utf-8"))
    reader = csv.reader(io.StringIO(text, newline=""))
    header = None
    row_no = 0
    for values in reader:
        if not values:
            continue
        values = [value.replace(RETURN_MARK, "\r") for value in values]
        if header is None:
            header = values
            continue
        row_no += 1
        yield {"archive_id": archive_id, "member_name": member_name, "member_no": member_no,
               "row_no": row_no, "fields": _pair(header, values), "error": None}


def _error(archive_id: int, member_name: str | None, member_no: int | None, reason: str) -> dict:
    return {"archive_id": archive_id, "member_name": member_name, "member_no": member_no, "row_no": None,
            "fields": None, "error": reason}


def _archive_rows(archive_id: int, content: bytes) -> Iterator[dict]:
    try:
        archive = zipfile.ZipFile(io.BytesIO(content))
        members = archive.infolist()
    except READ_ERRORS as exc:
        yield _error(archive_id, None, 0, f"unreadable archive: {type(exc).__name__}: {exc}")
        return
    for member_no, info in enumerate(members, start=1):
        if info.is_dir() or not _is_csv(info.filename):
            continue
        try:
            data = archive.read(info)
            rows = list(_member_records(archive_id, info.filename, member_no, data))
        except READ_ERRORS as exc:
            yield _error(archive_id, info.filename, member_no, f"unreadable member: {type(exc).__name__}: {exc}")
            continue
        yield from rows


def _scan_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    buffer: list[dict] = []
    for batch in batches:
        for archive_id, content in zip(batch["archive_id"], batch["content"]):
            for row in _archive_rows(int(archive_id), bytes(content)):
                buffer.append(row)
                if len(buffer) >= BATCH_ROWS:
                    yield pd.DataFrame(buffer, columns=SCAN_SCHEMA.fieldNames())
                    buffer = []
    if buffer:
        yield pd.DataFrame(buffer, columns=SCAN_SCHEMA.fieldNames())


def scan_archives(archives: DataFrame) -> DataFrame:
    """Raw records and read errors of archives (``archive_id``, ``content``).

    Record rows have ``error`` NULL; an unreadable archive or member gives one
    row with the reason and no fields.
    """
    return archives.select("archive_id", "content").mapInPandas(_scan_batches, SCAN_SCHEMA)


def zip_records(scanned: DataFrame) -> DataFrame:
    return scanned.filter(F.col("error").isNull()).drop("error")


def zip_errors(scanned: DataFrame) -> DataFrame:
    return scanned.filter(F.col("error").isNotNull()).select("archive_id", "member_name", "member_no",
                                                              F.col("error").alias("reason"))
