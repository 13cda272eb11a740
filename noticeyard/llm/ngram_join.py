"""Exact Jaccard join of documents on word n-grams, through a token-group matrix.

Each document is a set of shingles.  Documents are partitioned into groups of
similar ones, and a sparse matrix holds which tokens each group's members have.
A document only needs comparing with a group when enough of its own tokens are
in that group's row; only those groups are opened.

Only a document's rarest tokens enter the matrix: for similarity t, two linked
sets share a token among the first n - ceil(t * n) + 1 of each, in any order
that all documents use.  Tokens that very many documents have come last in it,
so a passage shared by a third of the corpus does not bring its documents
together.  The order affects speed only, never which links are found.

The join runs twice.  First every document is a group of its own, and each
token leads only to the most copied document that has it: this gathers groups
of near copies around their model.  Then the groups found so far are the rows,
and every group that passes the bound is opened.  Links within a group are not
looked for again, so a large group of copies never yields all its pairs.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from noticeyard.llm.components import connected_components
from noticeyard.llm.shingles import shingles, words
from noticeyard.sources.staging import materialize

#: Shingles are counted in so many buckets, whatever the size of the corpus.
BUCKETS, SLICES = 1 << 20, 64
#: Up to so many rows of about 50 bytes are sent to all executors instead of shuffling the texts.
BROADCAST_ROWS = 200_000


def common_levels(docs: DataFrame, size: int) -> np.ndarray:
    """Per bucket of shingle hashes, 0 where its count is within six deviations of the mean, and higher the more
    documents share its shingles.  Counts cover all documents."""

    def count(batches):
        total = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            found = [np.unique(shingles(words(text)[0], size)) >> np.uint64(44) for text in batch["text"].to_pylist()]
            if found:
                total += np.bincount(np.concatenate(found).astype(np.int64), minlength=BUCKETS)
        parts = [part.tobytes() for part in np.split(total, SLICES)]
        yield pa.RecordBatch.from_arrays([pa.array(range(SLICES), pa.int32()), pa.array(parts, pa.binary())],
                                         names=["slice", "counts"])

    def add(table: pa.Table) -> pa.Table:
        total = sum(np.frombuffer(part, np.int64) for part in table["counts"].to_pylist())
        return pa.table({"slice": table["slice"][:1], "counts": pa.array([total.tobytes()], pa.binary())})

    schema = "slice int, counts binary"
    rows = docs.select("text").mapInArrow(count, schema).groupBy("slice").applyInArrow(add, schema).collect()
    if not rows:
        return np.zeros(BUCKETS, np.uint8)
    total = np.concatenate([np.frombuffer(r["counts"], np.int64) for r in sorted(rows, key=lambda r: r["slice"])])
    excess = (total - total.mean()) / (6 * np.sqrt(total.mean()) + 1)
    return np.where(excess > 1, 1 + np.log2(np.maximum(excess, 1)), 0).astype(np.uint8)


def token_set(text: str | None, size: int, levels: np.ndarray) -> np.ndarray:
    """The text's distinct shingles in the common order: the level, then 56 bits of the hash."""
    hashes = shingles(words(text)[0], size)
    return np.unique((levels[hashes >> np.uint64(44)].astype(np.uint64) << np.uint64(56)) | (hashes >> np.uint64(8)))


def _least(part: Column, percent: int) -> Column:
    """ceil(percent / 100 * part) in whole numbers."""
    return F.floor((part * percent + 99) / 100)


def _least_shared(n: Column, other: Column, percent: int) -> Column:
    """How many of the rare tokens two linked sets of these sizes share at least."""
    overlap = F.ceil((n + other) * percent / (100 + percent))
    return overlap - F.greatest(_least(n, percent), _least(other, percent))


class _Join:
    def __init__(self, docs: DataFrame, percent: int, size: int, per_block: int):
        self.docs = docs.select("doc_id", "text", F.xxhash64("text").alias("text_key"))
        self.percent, self.size, self.per_block = percent, size, per_block
        self.levels = docs.sparkSession.sparkContext.broadcast(common_levels(docs, size))
        self.sets = materialize(self._sets())
        copies = self.sets.filter("n > 0").groupBy("print").agg(
            F.min("doc_id").alias("first_id"), F.count("*").alias("copies"), F.min("n").alias("n"),
            F.min(F.struct("doc_id", "text_key")).alias("source"), F.first("rare").alias("rare"))
        self.nodes = materialize(copies).withColumn("node", F.monotonically_increasing_id())
        postings = self.nodes.select("node", F.explode("rare").alias("token"))
        shared = postings.groupBy("token").agg(F.count("*").alias("f")).filter("f > 1").select("token")
        self.postings = materialize(postings.join(shared, "token"))

    def _sets(self) -> DataFrame:
        percent, size, levels = self.percent, self.size, self.levels

        def run(batches):
            for batch in batches:
                counts, prints, rare = [], [], []
                for text in batch["text"].to_pylist():
                    tokens = token_set(text, size, levels.value)
                    n = len(tokens)
                    counts.append(n)
                    prints.append(hashlib.blake2b(tokens.tobytes(), digest_size=16).digest())
                    rare.append(tokens[:n + 1 + -percent * n // 100 if n else 0].view(np.int64))
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"], batch["text_key"], pa.array(counts, pa.int64()), pa.array(prints, pa.binary()),
                     pa.array(rare, pa.list_(pa.int64()))], names=["doc_id", "text_key", "n", "print", "rare"])

        return self.docs.mapInArrow(run, "doc_id bigint, text_key bigint, n bigint, print binary, rare array<bigint>")

    def links(self, groups: DataFrame, first: bool) -> DataFrame:
        """Links between documents of different groups; ``groups`` has node, n, group and the group's weight."""
        percent = self.percent
        held = self.postings.join(groups, "node")
        matrix = held.groupBy("token", F.col("group").alias("host")).agg(
            F.max("weight").alias("host_weight"), F.min("n").alias("low"), F.max("n").alias("high"))
        if first:
            matrix = matrix.groupBy("token").agg(
                F.max(F.struct("host_weight", "host", "low", "high")).alias("top")).select("token", "top.*")
        low = F.greatest("low", _least(F.col("n"), percent))
        high = F.least("high", F.floor(F.col("n") * 100 / percent))
        needed = F.least(_least_shared(F.col("n"), low, percent), _least_shared(F.col("n"), high, percent))
        visits = materialize(
            held.join(matrix, "token")
            .filter(F.struct("host_weight", "host") > F.struct("weight", "group"))
            .groupBy("node", "host").agg(F.count("*").alias("hits"), F.first("n").alias("n"), F.min("low").alias("low"),
                                         F.max("high").alias("high"))
            .filter((low <= high) & (F.col("hits") >= F.greatest(needed, F.lit(1)))).select("node", "host"))
        return self._open(visits, groups)

    def _open(self, visits: DataFrame, groups: DataFrame) -> DataFrame:
        """Compares visitors with the members of the groups they visit, in blocks of bounded size."""
        members = groups.select("node", F.col("group").alias("host"))
        sizes = members.groupBy("host").agg(F.count("*").alias("members")).join(
            visits.groupBy("host").agg(F.count("*").alias("visitors")), "host").select(
            "host", F.ceil(F.col("members") / self.per_block).alias("parts"),
            F.ceil(F.col("visitors") / self.per_block).alias("salts"))
        sizes = materialize(sizes)

        def dealt(rows: DataFrame, visitor: bool, own: str, other: str) -> DataFrame:
            mine = F.pmod(F.xxhash64("node"), F.col(own)).cast("long")
            every = F.explode(F.sequence(F.lit(0).cast("long"), F.col(other) - 1))
            spread = rows.join(sizes, "host").select("node", "host", mine.alias("mine"), every.alias("every"))
            part, salt = ("every", "mine") if visitor else ("mine", "every")
            return spread.select("node", "host", F.col(part).alias("part"), F.col(salt).alias("salt"),
                                 F.lit(visitor).alias("visitor"))

        roles = materialize(dealt(visits, True, "salts", "parts").union(dealt(members, False, "parts", "salts"))
                            .join(self.nodes.select("node", "source.doc_id", "source.text_key"), "node"))
        wanted = F.broadcast(roles) if roles.count() <= BROADCAST_ROWS else roles
        docs = self.docs.alias("d")
        found = docs.join(wanted.alias("w"), F.col("d.doc_id").eqNullSafe(F.col("w.doc_id"))
                          & F.col("d.text_key").eqNullSafe(F.col("w.text_key")))
        percent, size, levels = self.percent, self.size, self.levels

        def compare(table: pa.Table) -> pa.Table:
            rows = {(r["visitor"], r["node"]): r["text"] for r in table.select(["visitor", "node", "text"]).to_pylist()}
            sets = {key: token_set(text, size, levels.value) for key, text in rows.items()}
            hosts = [node for visitor, node in sets if not visitor]
            links = []
            if hosts:
                counts = np.array([len(sets[False, node]) for node in hosts])
                tokens = np.concatenate([sets[False, node] for node in hosts])
                order = np.argsort(tokens, kind="stable")
                tokens, owners = tokens[order], np.repeat(np.arange(len(hosts)), counts)[order]
                for visitor, node in sets:
                    if visitor:
                        own = sets[True, node]
                        left, right = np.searchsorted(tokens, own, "left"), np.searchsorted(tokens, own, "right")
                        width = right - left
                        at = np.repeat(left - np.cumsum(width) + width, width) + np.arange(width.sum())
                        both = np.bincount(owners[at], minlength=len(hosts))
                        linked = np.flatnonzero(100 * both >= percent * (len(own) + counts - both))
                        links += [(node, hosts[i]) for i in linked[:1]]  # a group's members are linked already
            return pa.table({"a": pa.array([a for a, _ in links], pa.int64()),
                             "b": pa.array([b for _, b in links], pa.int64())})

        return materialize(found.select("w.host", "w.part", "w.salt", "w.visitor", "w.node", "d.text")
                           .groupBy("host", "part", "salt").applyInArrow(compare, "a bigint, b bigint"))

    def run(self) -> DataFrame:
        nodes = self.nodes.select("node", "n", "copies", "first_id", "print")
        alone = nodes.select("node", "n", F.col("node").alias("group"), F.col("copies").alias("weight"))
        links = self.links(alone, first=True)
        named = nodes.join(connected_components(links), "node", "left").withColumn(
            "group", F.coalesce("component", "node"))
        weights = named.groupBy("group").agg(F.sum("copies").alias("weight"))
        groups = materialize(named.select("node", "n", "group").join(weights, "group"))
        links = links.union(self.links(groups, first=False))
        named = materialize(nodes.join(connected_components(links), "node", "left").select(
            "print", "first_id", F.coalesce("component", "node").alias("group")))
        smallest = named.groupBy("group").agg(F.min("first_id").alias("component_id"))
        answer = materialize(named.join(smallest, "group").select("print", "component_id", "group"))
        return self.sets.select("doc_id", "text_key", "n", "print").join(answer, "print", "left").select(
            "doc_id", F.col("n").alias("n_shingles"),
            F.when(F.col("n") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"), "text_key",
            "group")


def link_documents(docs: DataFrame, percent: int = 85, size: int = 4, per_block: int = 1000) -> DataFrame:
    """One row per document: the size of its shingle set and the smallest document id that links lead to.

    Two documents link when their sets' Jaccard similarity is ``percent`` or
    more.  A text without words is linked with nothing.  ``text_key``, a hash of
    the text, tells apart rows that share a document id.
    """
    return _Join(docs, percent, size, per_block).run().drop("group")


def keep_one_of_each_group(docs: DataFrame, percent: int = 85, size: int = 5) -> DataFrame:
    """The documents, with one of each group of linked ones: the one with the smallest id.

    Repeated rows count as one document.  Texts without words all stay.  Ids may be null or shared: groups are told
    apart by their texts.
    """
    keyed = docs.withColumn("__text_key", F.xxhash64("text"))
    linked = _Join(docs, percent, size, 1000).run()
    first = linked.filter("n_shingles > 0").groupBy("group").agg(F.min(F.struct("doc_id", "text_key")).alias("x"))
    empty = linked.filter("n_shingles = 0").select(F.struct("doc_id", "text_key").alias("x"))
    kept = materialize(first.select("x").union(empty).select(
        F.col("x.doc_id").alias("__kept_id"), F.col("x.text_key").alias("__kept_key")).distinct())
    found = keyed.join(kept, F.col("doc_id").eqNullSafe(F.col("__kept_id"))
                       & F.col("__text_key").eqNullSafe(F.col("__kept_key")))
    return found.dropDuplicates(["__kept_id", "__kept_key"]).select(*docs.columns)
