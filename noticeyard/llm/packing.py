"""Packing documents into as few token sequences of a fixed length as possible.

Each partition packs its pieces by best fit, longest first.  A lower bound from
dual feasible functions tells whether fewer sequences could do: a partition
that meets its bound is done.  The others keep their full sequences, exchange
the remaining documents among each other, and pack again.
"""

from __future__ import annotations

import zlib
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from noticeyard.llm.bpe import SPLIT, ChunkCache, chunks, parse_ranks, read_ranks
from noticeyard.sources.staging import materialize

PIECES = "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint"
PACKED = PIECES + ", sequence_id bigint, offset bigint, done boolean"


@lru_cache(maxsize=2)
def encoded_chunks(content: bytes) -> ChunkCache:
    """Chunk of text to its ids as little-endian 32-bit numbers."""
    encoding = tiktoken.Encoding("ranks", pat_str=SPLIT.pattern, mergeable_ranks=parse_ranks(content), special_tokens={})
    return ChunkCache(lambda chunk: np.array(encoding.encode_ordinary(chunk), "<u4").tobytes())


def cut_documents(docs: DataFrame, rank_file: str, capacity: int = 2048, end_id: int = 0) -> DataFrame:
    """One row per piece of a document's ids, ``end_id`` added at the end.

    A document longer than ``capacity`` is cut so that only its first piece
    may be shorter.  A null text is an empty document: ``end_id`` alone.
    """
    shared = docs.sparkSession.sparkContext.broadcast(read_ranks(rank_file))
    last = np.array([end_id], "<u4").tobytes()

    def run(batches):
        cache = encoded_chunks(shared.value)
        for batch in batches:
            rows = []
            for doc, text in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist()):
                ids = (b"".join(map(cache.__getitem__, chunks(text))) if text else b"") + last
                total = len(ids) // 4
                cuts = [0, *range((total - 1) % capacity + 1, total + 1, capacity)]
                rows += [(doc, i, a, b - a, zlib.crc32(ids[4 * a:4 * b]))
                         for i, (a, b) in enumerate(zip(cuts, cuts[1:]))]
            columns = zip(*rows) if rows else [()] * 5
            types = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64())
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)],
                                             names=["doc_id", "piece", "start", "length", "ids_crc32"])

    return docs.select("doc_id", "text").mapInArrow(run, PIECES)


def lower_bound(lengths: np.ndarray, capacity: int) -> int:
    """No packing needs fewer sequences: the best bound over a family of dual feasible functions.

    For a limit up to half the capacity, pieces longer than the rest beside it
    count as a whole sequence, shorter ones than the limit as nothing, and the
    others as their length.
    """
    counts = np.bincount(lengths, minlength=capacity + 1).astype(np.int64)
    number, filled = np.cumsum(counts), np.cumsum(counts * np.arange(capacity + 1))
    limit = np.arange(1, capacity // 2 + 1)
    large = number[-1] - number[capacity - limit]
    middle = filled[capacity - limit] - filled[limit - 1]
    return int(max((large + -(-middle // capacity)).max(), -(-filled[-1] // capacity)))


def best_fit(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each piece's sequence and offset, and each sequence's filled length; longest pieces first."""
    order = np.argsort(-lengths, kind="stable")
    sequence, offset = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    room: list[list[int]] = [[] for _ in range(capacity + 1)]  # open sequences by what still fits
    open_rooms, filled = 0, []
    for i, length in zip(order.tolist(), lengths[order].tolist()):
        fitting = open_rooms >> length
        if fitting:
            left = length + (fitting & -fitting).bit_length() - 1
            at = room[left].pop()
            if not room[left]:
                open_rooms ^= 1 << left
        else:
            left, at = capacity, len(filled)
            filled.append(0)
        sequence[i], offset[i] = at, filled[at]
        filled[at] += length
        left -= length
        if left:
            room[left].append(at)
            open_rooms |= 1 << left
    return sequence, offset, np.array(filled, np.int64)


def pack(pieces: DataFrame, capacity: int = 2048, per_partition: int = 100_000, rounds: int = 3) -> DataFrame:
    """Adds ``sequence_id`` and the gapless ``offset`` to every piece; no piece may exceed ``capacity``."""

    def run_round(number: int):
        def run(batches):
            held = pd.concat([pd.DataFrame(columns=["length"]), *batches])
            if held.empty:
                return
            lengths = held["length"].to_numpy(np.int64)
            sequence, offset, filled = best_fit(lengths, capacity)
            certain = number == rounds or len(filled) == lower_bound(lengths, capacity)
            first = (number << 56) + (TaskContext.get().partitionId() << 32)
            yield held.assign(sequence_id=first + sequence, offset=offset, done=certain | (filled[sequence] == capacity))
        return run

    columns = ["doc_id", "piece", "start", "length", "ids_crc32"]
    whole = pieces.filter(F.col("length") == capacity).select(
        *columns, F.monotonically_increasing_id().alias("sequence_id"), F.lit(0).cast("long").alias("offset"))
    left, packed = pieces.filter(F.col("length") < capacity), [whole]
    for number in range(1, rounds + 1):
        count = left.count()
        if not count:
            break
        dealt = left.select(*columns).repartition(-(-count // per_partition))
        placed = materialize(dealt.mapInPandas(run_round(number), PACKED))
        packed.append(placed.filter("done").drop("done"))
        left = placed.filter("NOT done")
    result = packed[0]
    for part in packed[1:]:
        result = result.unionByName(part)
    return result


def pack_documents(docs: DataFrame, rank_file: str, capacity: int = 2048) -> DataFrame:
    """All documents cut into pieces and packed; one row per piece."""
    return pack(materialize(cut_documents(docs, rank_file, capacity)), capacity)
