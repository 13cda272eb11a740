"""Removing byte strings that an earlier document has too, whatever the words are.

Every string of 50 bytes belongs to one anchor, the 20 bytes in it whose hash
is smallest, so equal strings have equal anchors and meet in one place.
Neighbouring strings with the same anchor travel together as one stretch.
Only stretches whose anchor several documents have travel at all, and their bytes
only once for each block of texts, with the smallest document there that has them.

Of documents with the same text only the first is looked at; the others lose all of it.

Suffix arrays over the stretches of some anchors at a time, built by two-stage
sorting, then put equal strings next to each other: common prefixes of 50 bytes
between neighbours tell which strings an earlier document has.

Anchors that very many texts have are chosen last.  So where a common passage
ends, the anchor lies across its end, and no anchor gathers the surroundings of
all its copies.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from noticeyard.llm.bpe import blocks
from noticeyard.llm.marks import marked, marks
from noticeyard.llm.scratch import Scratch
from noticeyard.llm.shingles import byte_runs, byte_spans, mix
from noticeyard.llm.suffix_array import adjacent_equal, suffix_array

#: Bytes of a repeated string and of an anchor.
LENGTH, ANCHOR = 50, 20
#: Texts are read in blocks of about so many characters; suffix arrays cover about so many stretches.
BLOCK_CHARS, STRETCHES = 1_000_000, 50_000
#: Anchors are counted in so many buckets, whatever the size of the corpus.
BUCKETS, SLICES = 1 << 20, 64
#: Repeated anchors are marked in so many 64-bit words; the more anchors share a mark, the more stretches travel in vain.
MARKS = 1 << 22
#: Stands for a null document id, so that all rows without one count as one document, before all others.
NO_ID = -(1 << 63)
SPANS = "array<struct<start: int, end: int>>"


def _text_blocks(batches, firsts, *columns: str):
    """Blocks of texts: their joined bytes, where each begins and the end, and the other columns as lists.

    ``firsts`` marks the documents to look at; a copy of a whole text that shares a mark does no harm.
    """
    for batch in batches:
        batch = batch.filter(pa.array(marked(batch["doc_key"].to_numpy().view(np.uint64), firsts.value)))
        rows = zip(batch["text"].to_pylist(), *(batch[c].to_pylist() for c in columns))
        for block in blocks(rows, BLOCK_CHARS, size_of=lambda row: len(row[0] or "")):
            texts, *others = zip(*block)
            data = [(text or "").encode() for text in texts]
            yield np.frombuffer(b"".join(data), np.uint8), np.cumsum([0, *map(len, data)]), others


def common_levels(docs: DataFrame, firsts) -> tuple[np.ndarray, int]:
    """Per bucket of anchor hashes 0 or, if its count is far above the mean, more the higher it is; and the mean."""

    def count(batches):
        total = np.zeros(BUCKETS, np.int64)
        for data, _, _ in _text_blocks(batches, firsts):
            total += np.bincount((byte_runs(data, ANCHOR) >> np.uint64(44)).astype(np.int64), minlength=BUCKETS)
        yield pa.RecordBatch.from_arrays(
            [pa.array(range(SLICES), pa.int32()), pa.array([x.tobytes() for x in np.split(total, SLICES)], pa.binary())],
            names=["slice", "counts"])

    def add(tables):
        total = np.zeros(BUCKETS // SLICES, np.int64)
        for part in tables["counts"].to_pylist():
            total += np.frombuffer(part, np.int64)
        return pa.table({"slice": tables["slice"][:1], "counts": pa.array([total.tobytes()], pa.binary())})

    rows = docs.select("doc_key", "text").mapInArrow(count, "slice int, counts binary").groupBy("slice").applyInArrow(
        add, "slice int, counts binary").collect()
    total = np.zeros(BUCKETS, np.int64) if not rows else np.concatenate(
        [np.frombuffer(row["counts"], np.int64) for row in sorted(rows)])
    mean = total.mean()
    excess = (total - mean) / (6 * np.sqrt(mean) + 6)
    return np.where(excess > 1, 1 + np.log2(np.maximum(excess, 1)), 0).astype(np.uint8), int(mean)


def stretches(data: np.ndarray, bounds: np.ndarray, levels: np.ndarray) -> tuple[np.ndarray, ...]:
    """Anchor hash, text number, start and end of every stretch of the joined texts; none crosses two texts."""
    hashes = byte_runs(data, ANCHOR)
    n, width = len(data) - LENGTH + 1, LENGTH - ANCHOR + 1
    if n <= 0:
        return (np.zeros(0, np.uint64), *[np.zeros(0, np.int64)] * 3)
    rank = levels[hashes >> np.uint64(44)].astype(np.uint64) << np.uint64(58) | (hashes >> np.uint64(38) << np.uint64(32))
    least = rank | np.arange(len(hashes), dtype=np.uint64)
    reach = 1
    while 2 * reach <= width:
        least = np.minimum(least[:-reach], least[reach:])
        reach *= 2
    chosen = (np.minimum(least[:n], least[width - reach:][:n]) & np.uint64(0xFFFFFFFF)).astype(np.int64)
    room = np.maximum(np.diff(bounds) - LENGTH + 1, 0)
    starts = np.repeat(bounds[:-1] - np.cumsum(room) + room, room) + np.arange(room.sum())
    text, chosen = np.repeat(np.arange(len(room)), room), chosen[starts]
    first = np.flatnonzero(np.append(True, (np.diff(chosen) != 0) | (np.diff(text) != 0))[:len(starts)])
    last = np.append(first[1:], len(starts)) - 1
    return hashes[chosen[first]], text[first], starts[first], starts[last] + LENGTH


def _repeated_anchors(docs: DataFrame, firsts, levels, parts: int) -> np.ndarray:
    """A mark for each anchor that several documents have; others may share it."""
    shift = np.uint64(64 - parts.bit_length() + 1)

    def run(batches):
        for data, bounds, _ in _text_blocks(batches, firsts):
            anchor, text, _, _ = stretches(data, bounds, levels.value)
            order = np.lexsort((text, anchor))
            anchor, text = anchor[order], text[order]
            again = np.append(False, anchor[1:] == anchor[:-1])
            other = again & np.append(False, text[1:] != text[:-1])
            own, twice = anchor[~again], np.unique(anchor[other])
            sent = np.sort(np.concatenate([own, twice]))  # at most two of each
            part = (sent >> shift).astype(np.int64)
            cuts = np.flatnonzero(np.diff(part)) + 1
            yield pa.RecordBatch.from_arrays(
                [pa.array(part[np.append(0, cuts)] if len(part) else part, pa.int64()),
                 pa.array([x.tobytes() for x in np.split((sent >> np.uint64(16)).astype("<u4"), cuts)] if len(part) else [],
                          pa.binary())], names=["part", "anchors"])

    def repeated(table: pa.Table) -> pa.Table:
        found = np.sort(np.concatenate([np.frombuffer(x, "<u4") for x in table["anchors"].to_pylist()]))
        twice = np.unique(found[1:][found[1:] == found[:-1]]).astype(np.int64)
        part = table["part"][0].as_py()
        slots, inverse = np.unique((twice + part * 0x9E3779B1) % MARKS, return_inverse=True)
        bits = np.zeros(len(slots), np.uint64)
        np.bitwise_or.at(bits, inverse, np.uint64(1) << (twice >> 26).astype(np.uint64))
        return pa.table({"slot": pa.array(slots, pa.int32()), "bits": pa.array(bits.view(np.int64))})

    rows = docs.select("doc_key", "text").mapInArrow(run, "part bigint, anchors binary").groupBy("part").applyInArrow(
        repeated, "slot int, bits bigint").groupBy("slot").agg(F.bit_or("bits").alias("bits")).toArrow()
    repeats = np.zeros(MARKS, np.uint64)
    repeats[rows["slot"].to_numpy()] = rows["bits"].to_numpy().view(np.uint64)
    return repeats


def _is_repeated(anchor: np.ndarray, repeats: np.ndarray, parts: int) -> np.ndarray:
    part = (anchor >> np.uint64(64 - parts.bit_length() + 1)).astype(np.int64)
    short = (anchor >> np.uint64(16)).astype("<u4").astype(np.int64)
    return (repeats[(short + part * 0x9E3779B1) % MARKS] >> (short >> 26).astype(np.uint64) & np.uint64(1)).astype(bool)


def _found_stretches(docs: DataFrame, firsts, levels, repeats, parts: int, groups: int = 0) -> DataFrame:
    """One row per stretch with a marked anchor: a hash of it as its name, and its document and place.

    With a number of ``groups``, one row per such stretch and block of texts instead: name, bytes, the first and last
    document there, and the group, which stretches with the same anchor share.
    """

    def run(batches):
        for data, bounds, (doc, key) in _text_blocks(batches, firsts, "doc", "doc_key"):
            anchor, text, start, end = stretches(data, bounds, levels.value)
            chosen = _is_repeated(anchor, repeats.value, parts)
            anchor, text, start, end = anchor[chosen], text[chosen], start[chosen], end[chosen]
            name, doc = mix(byte_spans(data, start, end) + anchor), np.array(doc, np.int64)[text]
            if not groups:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(name.view(np.int64)), pa.array(doc), pa.array(np.array(key, np.int64)[text]),
                     pa.array((start - bounds[text]).astype(np.int32)), pa.array((end - start).astype(np.int32))],
                    names=["name", "doc", "doc_key", "at", "size"])
            elif len(name):
                order = np.lexsort((doc, name))
                new = np.flatnonzero(np.append(True, np.diff(name[order]) != 0))
                one, last = order[new], order[np.append(new[1:], len(order)) - 1]
                whole = data.tobytes()
                yield pa.RecordBatch.from_arrays(
                    [pa.array((mix(anchor[one]) % np.uint64(groups)).astype(np.int64)), pa.array(name[one].view(np.int64)),
                     pa.array([whole[a:b] for a, b in zip(start[one].tolist(), end[one].tolist())], pa.binary()),
                     pa.array(doc[one]), pa.array(doc[last])], names=["group", "name", "stretch", "first", "last"])

    return docs.mapInArrow(run, "group bigint, name bigint, stretch binary, first bigint, last bigint" if groups else
                           "name bigint, doc bigint, doc_key bigint, at int, size int")


def earlier_strings(texts: list[bytes], docs: np.ndarray) -> list[list[tuple[int, int]]]:
    """Per text, the spans covered by strings of ``LENGTH`` bytes that a text of a smaller document has too."""
    joined = np.frombuffer(b"\xff".join([*texts, b""]), np.uint8) + np.uint8(1)  # UTF-8 has no byte 255, so only ends are 0
    sizes = np.array([len(text) + 1 for text in texts])
    bounds = np.cumsum(sizes)
    order = suffix_array(joined, LENGTH)
    owner = np.repeat(np.arange(len(texts)), sizes)[order]
    inside = bounds[owner] - 1 - order >= LENGTH
    order, owner = order[inside], owner[inside]
    found: list[list[tuple[int, int]]] = [[] for _ in texts]
    if len(order):
        first = np.flatnonzero(np.append(True, ~adjacent_equal(order, joined, LENGTH)))
        least = np.repeat(np.minimum.reduceat(docs[owner], first), np.diff(np.append(first, len(order))))
        early = np.sort(order[least < docs[owner]])
        if len(early):
            cuts = np.flatnonzero(np.diff(early) > 1)
            begin, end = early[np.append(0, cuts + 1)], early[np.append(cuts, len(early) - 1)] + LENGTH
            text = np.searchsorted(bounds, begin, "right")
            base = bounds[text] - sizes[text]
            for i, a, b in zip(text.tolist(), (begin - base).tolist(), (end - base).tolist()):
                found[i].append((a, b))
    return found


def _solve(table: pa.Table) -> pa.Table:
    """For each stretch: its smallest document, and the spans within it that a smaller document has."""
    name, first = table["name"].to_numpy(), table["first"].to_numpy()
    order = np.lexsort((first, name))
    new = np.flatnonzero(np.append(True, np.diff(name[order]) != 0))
    last, one = np.maximum.reduceat(table["last"].to_numpy()[order], new), order[new]
    name, first = name[one], first[one]
    spans = earlier_strings(table["stretch"].take(pa.array(one)).to_pylist(), first)
    needed = np.array([bool(x) for x in spans]) | (first < last)
    rows = [[{"start": a, "end": b} for a, b in own] for own, keep in zip(spans, needed) if keep]
    return pa.table({"name": name[needed], "first": first[needed],
                     "early": pa.array(rows, pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())])))})


def _merged(spans):
    """Sorted spans as an array in which overlapping and touching ones are one."""
    none = F.array().cast(SPANS)

    def add(done, x):
        last = F.element_at(done, -1)
        joined = F.struct(last["start"].alias("start"), F.greatest(last["end"], x["end"]).alias("end"))
        return F.when((F.size(done) > 0) & (x["start"] <= F.get(done, F.size(done) - 1)["end"]), F.concat(
            F.slice(done, 1, F.greatest(F.size(done) - 1, F.lit(0))), F.array(joined))).otherwise(F.concat(done, F.array(x)))

    return F.aggregate(spans, none, add)


def repeated_strings(docs: DataFrame) -> DataFrame:
    """One row per text with bytes to remove: ``doc_key``, a hash of id and text, and the spans of bytes."""
    scratch, broadcast = Scratch(docs.sparkSession), docs.sparkSession.sparkContext.broadcast
    keyed = docs.select(F.coalesce("doc_id", F.lit(NO_ID)).alias("doc"), F.xxhash64("doc_id", "text").alias("doc_key"), "text")
    texts = scratch.store("texts", keyed.select("doc", "doc_key", F.xxhash64("text").alias("text_key"), F.octet_length("text").alias("size")))
    owners = scratch.store("owners", texts.groupBy("text_key").agg(
        F.min(F.struct("doc", "doc_key")).alias("x"), F.max("doc").alias("last")).select("text_key", "x.*", "last"))
    firsts = broadcast(marks(owners.select("doc_key")))
    levels, mean = common_levels(keyed, firsts)
    levels = broadcast(levels)
    parts = 1 << max(6, (mean * BUCKETS >> 26).bit_length())
    repeats = broadcast(_repeated_anchors(keyed, firsts, levels, parts))
    groups = max(1, 2 * mean * BUCKETS // (LENGTH - ANCHOR) // STRETCHES)
    solved = scratch.store("solved", _found_stretches(keyed, firsts, levels, repeats, parts, groups).groupBy(
        "group").applyInArrow(_solve, "name bigint, first bigint, early " + SPANS))
    whole = F.array(F.struct(F.lit(0).alias("start"), F.col("size").alias("end")))
    own = _found_stretches(keyed, firsts, levels, repeats, parts).join(solved, "name").select(
        "doc_key", "at", F.explode(F.when(F.col("doc") > F.col("first"), whole).otherwise(F.col("early"))).alias("span")).select(
        "doc_key", (F.col("at") + F.col("span.start")).alias("start"), (F.col("at") + F.col("span.end")).alias("end"))
    copies = texts.filter(F.col("size") >= LENGTH).join(owners.filter("doc < last").select(
        "text_key", F.col("doc").alias("first")), "text_key").filter("doc > first").select(
        "doc_key", F.lit(0).alias("start"), F.col("size").alias("end"))
    return own.union(copies).groupBy("doc_key").agg(_merged(F.sort_array(F.collect_set(F.struct("start", "end")))).alias("spans"))


def remove_repeated_strings(docs: DataFrame) -> DataFrame:
    """One row per document: size, removed spans and what is left, all in bytes of UTF-8.

    Repetitions within one document stay, and so do texts of fewer than 50
    bytes.  A null text is an empty one.  Rows with the same id count as one
    document, and so do all rows without an id, which comes before all others.
    """
    spans = Scratch(docs.sparkSession).store("spans", repeated_strings(docs))
    keyed = docs.select("doc_id", F.xxhash64("doc_id", "text").alias("doc_key"),
                        F.coalesce(F.col("text"), F.lit("")).cast("binary").alias("data"))
    rest = F.aggregate(
        "spans", F.struct(F.lit(0).alias("at"), F.lit(b"").alias("out")),
        lambda s, x: F.struct(x["end"].alias("at"), F.concat(s["out"], F.substring(
            "data", s["at"] + 1, x["start"] - s["at"])).alias("out")),
        lambda s: F.concat(s["out"], F.substring("data", s["at"] + 1, F.octet_length("data"))))
    return keyed.join(spans, "doc_key", "left").select(
        "doc_id", F.octet_length("data").cast("long").alias("n_bytes"), F.coalesce("spans", F.array().cast(SPANS)).alias("spans"),
        F.when(F.col("spans").isNull(), F.col("data")).otherwise(rest).alias("kept"))


def removal_digests(docs: DataFrame) -> DataFrame:
    """One row per document: its size, how much of it goes, in how many spans, and a digest of the rest."""
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda total, x: total + x["end"] - x["start"])
    return remove_repeated_strings(docs).select(
        "doc_id", "n_bytes", removed.alias("n_removed"), F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"))
