"""Runs of words that repeat with a fixed period, such as a line or phrase said over and over.

A run is a stretch of words in which every word equals the one a period later.
Texts are cut into overlapping tiles, one tiling per octave of periods: the
tiles of periods B to 2B - 1 start every 2B words, so that each run of four
periods has a tile that starts well inside it.  A tile is solved on its own:
its Z-function, taken at the tile's start in both directions and only for the
octave's periods, says how far the text matches itself one period later.  It
never looks further than the tiles next to it.  The pieces found are brought
together by document and period, and overlapping ones become one run.

Matches compare 64-bit names of blocks of 2, 4, 8, ... words, each made from
the names of its halves, so a match of any length takes as many steps as its
length has digits.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from noticeyard.llm.bpe import blocks
from noticeyard.llm.scratch import Scratch
from noticeyard.llm.shingles import mix

#: A run has at least so many words and periods.
LEAST_WORDS, LEAST_PERIODS = 6, 4
#: Texts are searched in blocks of about so many characters.
BLOCK_CHARS = 1_000_000
RUN = "array<struct<start: bigint, length: bigint, period: bigint>>"


def block_names(words: np.ndarray, longest: int) -> list[np.ndarray]:
    """Per level i, a name for the 2^i words from each place on; equal blocks have equal names."""
    names = [mix(words.astype(np.uint64) + np.uint64(1))]
    while 2 << len(names) <= max(longest, 8) and 1 << len(names) <= len(words):
        half, last = 1 << len(names) - 1, names[-1]
        names.append(mix(last[:-half] * np.uint64(0x9E3779B97F4A7C15) + last[half:]))
    return names


def _reach(names: list[np.ndarray], at: np.ndarray, period: np.ndarray, levels: int, step: int) -> np.ndarray:
    """How many words from ``at`` on (or before it, for a ``step`` of -1) equal those a period later, below 2^levels."""
    found = np.zeros(len(at), np.int64)
    for level in range(min(levels, len(names)) - 1, -1, -1):
        own, size = names[level], 1 << level
        first = at + found if step > 0 else at - found - size
        inside = (first >= 0) & (first + period < len(own))
        low = np.where(inside, first, 0)
        found += size * (inside & (own[low] == own[np.where(inside, first + period, 0)]))
    return found


def matching_stretches(words: np.ndarray, longest: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Period, start and end of stretches whose words equal those a period later, tile by tile, for each octave.

    Stretches that end at the edge of what a tile sees go on in the next tile.
    Every run of up to ``longest`` words is covered whole.
    """
    names = block_names(words, longest)
    octave = 1  # periods of 1 to 3 share the first tiling
    while LEAST_PERIODS * octave <= longest and len(words) > 4:
        width, level = (2, 2) if octave == 1 else (2 * octave, octave.bit_length() - 1)
        if level >= len(names):
            return
        own = names[level]
        if octave == 1:
            hits = [np.flatnonzero(own[:-q:width] == own[q::width][:len(own[:-q:width])]) for q in (1, 2, 3) if len(own) > q]
            at = np.concatenate(hits) * width if hits else np.zeros(0, np.int64)
            period = np.repeat(np.arange(1, len(hits) + 1), [len(h) for h in hits])
        else:
            tiles = np.resize(own, -(-len(own) // width) * width).reshape(-1, width)
            at, period = np.nonzero(tiles[:, octave:] == tiles[:, :1])
            at, period = at * width, period + octave
            real = at + period < len(own)
            at, period = at[real], period[real]
        if len(at):
            levels = level + 2  # past the next tile's start, and the block that it compares
            after, before = (_reach(names, at, period, levels, step) for step in (1, -1))
            edge = (1 << min(levels, len(names))) - 1
            enough = after + before + period >= np.maximum(LEAST_WORDS, LEAST_PERIODS * period)
            kept = enough | (after == edge) | (before == edge)
            yield period[kept], (at - before)[kept], (at + after)[kept]
        octave = 4 if octave == 1 else 2 * octave


def _searched(docs: DataFrame, repetitive: bool) -> DataFrame:
    """The documents in which tiles found stretches, with these; or else the other ones, as they are."""

    def run(batches):
        for batch in batches:
            rows = zip(batch["doc_id"].to_pylist(), batch["doc_key"].to_pylist(), batch["text"].to_pylist())
            for block in blocks(rows, BLOCK_CHARS, size_of=lambda row: len(row[2] or "")):
                number = defaultdict(count().__next__)
                codes, starts = [], [0]
                for *_, text in block:
                    codes += map(number.__getitem__, (text or "").encode().split())
                    codes.append(number[len(starts)])  # ends the document: equals no other word
                    starts.append(len(codes))
                starts = np.array(starts)
                found = list(matching_stretches(np.array(codes), int(np.diff(starts).max()) - 1))
                period, start, end = (np.concatenate(x) for x in zip(*found)) if found else [np.zeros(0, np.int64)] * 3
                doc = np.searchsorted(starts, start, "right") - 1
                own = np.bincount(doc, minlength=len(block))
                chosen = np.flatnonzero((own > 0) == repetitive)
                order, shift = np.argsort(doc, kind="stable"), starts[doc]
                pieces = pa.StructArray.from_arrays([pa.array(x[order]) for x in (period, start - shift, end - shift)],
                                                    names=["period", "start", "end"])
                ends = pa.array(np.concatenate([[0], np.cumsum(own[chosen])]), pa.int32())
                columns = [pa.array([block[i][c] for i in chosen], t) for c, t in enumerate((pa.int64(), pa.int64(), pa.string()))]
                yield pa.RecordBatch.from_arrays([*columns, pa.ListArray.from_arrays(ends, pieces)],
                                                 names=["doc_id", "doc_key", "text", "pieces"])

    return docs.mapInArrow(run, "doc_id bigint, doc_key bigint, text string, "
                                "pieces array<struct<period: bigint, start: bigint, end: bigint>>")


def _runs(stretches: DataFrame) -> DataFrame:
    """One row per document with runs: stretches put together, each run under its smallest period."""
    before = Window.partitionBy("doc_key", "period").orderBy("start", "end")
    reached = F.max("end").over(before.rowsBetween(Window.unboundedPreceding, -1))
    parts = stretches.withColumn("new", F.coalesce(F.col("start") > reached, F.lit(True)).cast("int")).withColumn(
        "part", F.sum("new").over(before.rowsBetween(Window.unboundedPreceding, 0)))
    length = F.max("end") - F.min("start") + F.col("period")
    return (parts.groupBy("doc_key", "period", "part").agg(F.min("start").alias("start"), length.alias("length"))
            .filter(F.col("length") >= F.greatest(F.lit(LEAST_WORDS), LEAST_PERIODS * F.col("period")))
            .groupBy("doc_key", "start", "length").agg(F.min("period").alias("period"))
            .groupBy("doc_key").agg(F.sort_array(F.collect_list(F.struct("start", "period", "length"))).alias("found"))
            .select("doc_key", F.transform("found", lambda x: F.struct(x["start"], x["length"], x["period"])).cast(RUN)
                    .alias("runs")))


def collapse(text: str | None, runs: list[dict] | None) -> str:
    """The words joined by single blanks, each run reduced to its first period."""
    words = (text or "").encode().split()
    if runs:
        dropped = np.zeros(len(words) + 1, np.int64)
        for run in runs:
            dropped[run["start"] + run["period"]] += 1
            dropped[run["start"] + run["length"]] -= 1
        words = [words[i] for i in np.flatnonzero(np.cumsum(dropped)[:-1] == 0).tolist()]
    return b" ".join(words).decode()


def periodic_runs(docs: DataFrame) -> DataFrame:
    """One row per document: its runs by start and period, and its words without the repetitions.

    Words are what blanks, tabs and line breaks separate.  A null, empty or
    short text has no runs; a null text collapses to an empty one.  Repeated
    rows and rows with equal or null ids each get their own result.
    """
    keyed, scratch = docs.select("doc_id", F.xxhash64("text").alias("doc_key"), "text"), Scratch(docs.sparkSession)
    searched = scratch.store("repetitive", _searched(keyed, True))
    runs = scratch.store("runs", _runs(searched.select("doc_key", F.inline("pieces"))))

    def run(batches):
        for batch in batches:
            pairs = zip(batch["text"].to_pylist(), batch["runs"].to_pylist())
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["runs"], pa.array([collapse(*pair) for pair in pairs], pa.string())],
                names=["doc_id", "runs", "collapsed"])

    none = F.array().cast(RUN)
    return searched.join(runs, "doc_key", "left").select("doc_id", "text", F.coalesce("runs", none).alias("runs")).union(
        _searched(keyed, False).select("doc_id", "text", none)).mapInArrow(run, f"doc_id bigint, runs {RUN}, collapsed string")


def strongest(runs: Column) -> Column:
    """The run with the most periods, the earliest of equal ones; null without runs."""
    return F.aggregate(runs, F.get(runs, F.lit(0)), lambda best, x: F.when(
        x["length"] * best["period"] > best["length"] * x["period"], x).otherwise(best))


def run_digests(docs: DataFrame) -> DataFrame:
    """One row per document: how many runs it has, the strongest one, and digests of all runs and of the collapsed text."""
    lines = F.transform("runs", lambda x: F.format_string("%d,%d,%d\n", x["start"], x["length"], x["period"]))
    found = periodic_runs(docs).withColumn("best", strongest(F.col("runs")))
    return found.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "best.start", "best.length", "best.period",
        F.expr("1000 * best.length DIV best.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
