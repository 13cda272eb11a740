"""Web archives: writing pages as WARC files with revisits, and reading captures back.

A capture is a transaction of three records: the request, the response (or a
revisit of an equal payload), and metadata.  The request and the metadata name
the response in ``WARC-Concurrent-To``; joining on it puts a capture together.

Every record is a gzip member of its own, so readers can start at any of them.
Files are written by Spark's text writer, so they appear only when complete and
may lie in any store that Spark can write to; their names end in ``.txt``.
"""

from __future__ import annotations

import gzip
import hashlib
import re
import uuid
import zlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from noticeyard.sources.staging import checkpoint_dir, materialize

RECORDS = ("record_type string, record_id string, concurrent_to string, uri string, page_id bigint, "
           "payload_bytes bigint, payload_digest string, refers_to bigint, content string")

#: What a revisit record says about the payload that it leaves out.
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def mark_revisits(pages: DataFrame, least_bytes: int = 1000) -> DataFrame:
    """Adds ``digest``, ``size`` and ``refers_to``: of equal payloads that are large enough, the page with the largest
    id is the response and the others refer to it.  Repeated rows of that page are responses too."""
    sized = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html")).withColumn(
        "size", F.octet_length("html").cast("long")).withColumn("digest", F.sha1("html"))
    shared = (sized.filter(F.col("size") >= least_bytes).groupBy("digest")
              .agg(F.max("page_id").alias("last"), F.count("*").alias("copies")).filter("copies > 1").drop("copies"))
    return sized.join(shared, "digest", "left").withColumn(
        "refers_to", F.when(~F.col("last").eqNullSafe(F.col("page_id")), F.col("last"))).drop("last")


def _record(kind: Column, identity: Column, fields: list[Column], block: Column) -> Column:
    lines = F.concat_ws("\r\n", F.lit("WARC/1.1"), F.concat(F.lit("WARC-Type: "), kind),
                        F.concat(F.lit("WARC-Record-ID: "), identity), *fields,
                        F.concat(F.lit("Content-Length: "), F.octet_length(block)))
    return F.concat(lines, F.lit("\r\n\r\n"), block, F.lit("\r\n\r\n"))


def _field(name: str, value: Column) -> Column:
    """A header line, or null (and so left out) where the value is null.  Line breaks would end the field."""
    return F.concat(F.lit(f"{name}: "), F.regexp_replace(value.cast("string"), r"[\r\n]+", " "))


def _compressed(batches):
    """Each row's records as gzip members, without the last byte: the writer adds that."""
    for batch in batches:
        rows = [b"".join(gzip.compress(part, 1, mtime=0) for part in parts)[:-1] for parts in batch["records"].to_pylist()]
        yield pa.RecordBatch.from_arrays([pa.array(rows, pa.binary())], names=["value"])


def write_archives(pages: DataFrame, folder: str, per_file: int = 1000) -> None:
    """Writes three records per page to WARC files of at most ``per_file`` captures in a new folder."""
    capture = F.concat(F.lit("<urn:capture:"), F.coalesce(F.col("page_id").cast("string"), F.lit("none")), F.lit(":"),
                       F.col("number"))
    about, uri = F.concat(capture, F.lit(":response>")), _field("WARC-Target-URI", F.col("url"))
    now = F.convert_timezone(F.current_timezone(), F.lit("UTC"), F.localtimestamp())
    date = _field("WARC-Date", F.date_format(now, "yyyy-MM-dd'T'HH:mm:ss'Z'"))
    revisit = F.col("refers_to").isNotNull()
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
                    F.col("size"), F.lit("\r\n\r\n"))
    response = _record(
        F.when(revisit, "revisit").otherwise("response"), about,
        [date, uri, _field("Content-Type", F.lit("application/http; msgtype=response")), _field("Page-ID", F.col("page_id")),
         _field("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "digest")), _field("WARC-Profile", F.when(revisit, PROFILE)),
         _field("Refers-To-Page-ID", F.col("refers_to"))],
        F.when(revisit, http).otherwise(F.concat(http, "html")))
    link = _field("WARC-Concurrent-To", about)
    request = _record(F.lit("request"), F.concat(capture, F.lit(":request>")),
                      [date, uri, _field("Content-Type", F.lit("application/http; msgtype=request")), link],
                      F.concat(F.lit("GET "), F.coalesce("url", F.lit("/")), F.lit(" HTTP/1.1\r\n\r\n")))
    metadata = _record(F.lit("metadata"), F.concat(capture, F.lit(":metadata>")),
                       [date, uri, _field("Content-Type", F.lit("application/warc-fields")), link],
                       F.concat(F.lit("payloadBytes: "), F.col("size"), F.lit("\r\n")))
    # A gzip member ends with its length in four bytes, lowest first, so that of the short metadata record ends with a
    # zero byte: the one that separates lines here.
    (mark_revisits(pages).withColumn("number", F.monotonically_increasing_id())
     .select(F.array(*(record.cast("binary") for record in (request, response, metadata))).alias("records"))
     .mapInArrow(_compressed, "value binary").select(F.col("value").cast("string"))
     .write.option("maxRecordsPerFile", per_file).option("lineSep", "\0").text(folder))


def members(content: memoryview, step: int = 1 << 14):
    """What each gzip member holds.  Reading in small steps keeps what lies behind a member from being copied."""
    at = 0
    while at < len(content):
        reader, parts = zlib.decompressobj(31), []
        while not reader.eof:
            if at >= len(content):
                raise EOFError("the last record is cut off")
            parts.append(reader.decompress(content[at:at + step]))
            at += step
        at = min(at, len(content)) - len(reader.unused_data)
        yield b"".join(parts)


def parse_records(content: bytes):
    """Yields (fields, block) of each record; block lengths come from the records, never from searching for an end."""
    at = 0
    while at < len(content):
        head = content.index(b"\r\n\r\n", at)
        lines = content[at:head].decode().split("\r\n")
        fields = dict(line.split(": ", 1) for line in lines[1:])
        end = head + 4 + int(fields["Content-Length"])
        yield fields, content[head + 4:end]
        at = end + 4


def read_records(spark: SparkSession, folder: str) -> DataFrame:
    """One row per record.  The size and digest of a response are taken from its payload as read; those of a revisit,
    which stores no payload, from its headers."""

    def run(batches):
        for batch in batches:
            for content in batch["content"]:
                rows = []
                records = (record for member in members(memoryview(content.as_buffer())) for record in parse_records(member))
                for fields, block in records:
                    kind, size, digest = fields["WARC-Type"], None, None
                    if kind in ("response", "revisit"):
                        http, _, payload = block.partition(b"\r\n\r\n")
                        size, digest = len(payload), hashlib.sha1(payload).hexdigest()
                        if kind == "revisit":
                            size = int(re.search(rb"Content-Length: (\d+)", http)[1])
                            digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
                    rows.append({
                        "record_type": kind, "record_id": fields["WARC-Record-ID"],
                        "concurrent_to": fields.get("WARC-Concurrent-To"), "uri": fields.get("WARC-Target-URI"),
                        "page_id": int(fields["Page-ID"]) if "Page-ID" in fields else None, "payload_bytes": size,
                        "payload_digest": digest,
                        "content": None if size is not None else block.decode(),
                        "refers_to": int(fields["Refers-To-Page-ID"]) if "Refers-To-Page-ID" in fields else None})
                yield pa.RecordBatch.from_pylist(rows, schema)

    schema = pa.schema([
        ("record_type", pa.string()), ("record_id", pa.string()), ("concurrent_to", pa.string()), ("uri", pa.string()),
        ("page_id", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
        ("refers_to", pa.int64()), ("content", pa.string())])
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.txt").load(folder)
    return files.select("content").mapInArrow(run, RECORDS)


def assemble_captures(records: DataFrame) -> DataFrame:
    """One row per response or revisit, with its request and metadata nested; either may be missing."""
    def linked(kind: str) -> DataFrame:
        return records.filter(F.col("record_type") == kind).select(
            F.col("concurrent_to").alias("record_id"), F.struct("record_id", "content").alias(kind))

    return (records.filter(F.col("record_type").isin("response", "revisit")).drop("concurrent_to", "content")
            .join(linked("request"), "record_id", "left").join(linked("metadata"), "record_id", "left"))


def archive_pages(pages: DataFrame, folder: str | None = None) -> DataFrame:
    """Writes all pages as WARC files, by default in a new folder beside the session's checkpoints, and reads the
    captures back: one row per page.  A null html is an empty payload; repeated rows and rows without an id stay apart."""
    spark = pages.sparkSession
    folder = folder or f"{checkpoint_dir(spark)}/warc-{uuid.uuid4()}"
    write_archives(pages, folder)
    return assemble_captures(materialize(read_records(spark, folder))).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "uri", "request", "metadata")
