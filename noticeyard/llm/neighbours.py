"""Approximate nearest neighbours by inner product: a neighbour graph and greedy search on it.

Equal vectors are one node, so a vector that a third of all rows share costs no
more than any other.  Random projections deal the nodes into small blocks,
whose exact neighbours start the graph.  NN-descent then improves it: each node
introduces its neighbours, in both directions, to each other, and every node
keeps the best it has met.  A query starts from its own place in the graph and
moves on to the neighbours of the best nodes found so far.

Within the graph, vectors travel as one byte per component, scaled by their own
largest one, and this factor.  Final scores are computed in double precision
from the original vectors.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from noticeyard.sources.staging import materialize

DEGREE, BLOCK = 32, 400
#: Nodes that a search keeps from hop to hop.
WIDTH = 160
_EDGES = "node bigint, near array<bigint>, score array<float>"


def _groups(batches, key: str):
    """Rows of each key of batches that are sorted by it, as one table; a key may span batches."""
    held = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        table = pa.concat_tables([held, table]) if held is not None else table
        keys = table[key].to_numpy()
        cuts = [0, *(np.flatnonzero(np.diff(keys)) + 1).tolist()] if len(keys) else [0]
        for a, b in zip(cuts, cuts[1:]):
            yield table.slice(a, b - a)
        held = table.slice(cuts[-1])
    if held is not None and held.num_rows:
        yield held


def _grouped(rows: DataFrame, key: str, run, schema: str) -> DataFrame:
    """Applies ``run(table) -> rows`` to the rows of each key, many keys per call into Python."""
    names = [part.split()[0] for part in schema.split(", ")]
    types = {"bigint": pa.int64(), "array<bigint>": pa.list_(pa.int64()), "array<float>": pa.list_(pa.float32())}
    kinds = [types[part.split()[1]] for part in schema.split(", ")]

    def batch_of(out):
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), kinds)], names=names)

    def each(batches):
        out = []
        for table in _groups(batches, key):
            out += run(table)
            if len(out) >= 5000:
                yield batch_of(out)
                out = []
        if out:
            yield batch_of(out)

    return rows.repartition(key).sortWithinPartitions(key).mapInArrow(each, schema)


def _codes(column) -> tuple[np.ndarray, np.ndarray]:
    """The vectors scaled by their own largest component, and the factors that undo this."""
    data = np.stack([np.frombuffer(x, np.int8) for x in column.to_pylist()])
    return data[:, 4:].astype(np.float32), np.ascontiguousarray(data[:, :4]).view(np.float32)


def _best(nodes: np.ndarray, column, most: int) -> list:
    """For each node its ``most`` best others among ``nodes``.

    A node's own factor is left out: it changes all its scores alike.
    """
    codes, factors = _codes(column)
    scores = codes @ (codes * factors).T
    np.fill_diagonal(scores, -np.inf)
    most = min(most, len(nodes) - 1)
    if most < 1:
        return []
    top = np.argpartition(-scores, most - 1, axis=1)[:, :most]
    return [(int(node), nodes[at], row[at]) for node, at, row in zip(nodes, top, scores)]


def _merge(table: pa.Table) -> list:
    """The best distinct neighbours of one node among all that were proposed to it."""
    near, score = table["near"].combine_chunks().flatten().to_numpy(), table["score"].combine_chunks().flatten().to_numpy()
    near, at = np.unique(near, return_index=True)
    top = np.argsort(-score[at], kind="stable")[:DEGREE]
    return [(table["node"][0].as_py(), near[top], score[at][top])]


def _start(nodes: DataFrame, count: int, trees: int = 4) -> DataFrame:
    """First neighbours: exact ones within blocks of nodes on the same side of random planes."""
    planes = max(0, math.ceil(math.log2(max(count, 1) / BLOCK)))

    def place(batches):
        for batch in batches:
            if batch.num_rows:
                codes, _ = _codes(batch["code"])
                rng = np.random.default_rng(5)
                blocks = [(codes @ rng.normal(size=(codes.shape[1], planes)) > 0) @ (1 << np.arange(planes)) * trees + tree
                          if planes else np.full(len(codes), tree) for tree in range(trees)]
                for block in blocks:
                    yield pa.RecordBatch.from_arrays([pa.array(block.astype(np.int64)), batch["node"], batch["code"]],
                                                     names=["block", "node", "code"])

    placed = nodes.select("node", "code").mapInArrow(place, "block bigint, node bigint, code binary")
    sizes = materialize(placed.groupBy("block").agg(F.ceil(F.count("*") / (4 * BLOCK)).alias("parts")))
    split = placed.join(sizes, "block").select(
        F.xxhash64("block", F.pmod(F.xxhash64("node"), "parts")).alias("block"), "node", "code")
    found = _grouped(split, "block", lambda t: _best(t["node"].to_numpy(), t["code"], DEGREE), _EDGES)
    return materialize(_grouped(found, "node", _merge, _EDGES))


def _descend(graph: DataFrame, nodes: DataFrame) -> DataFrame:
    """One round: neighbours in both directions meet at each node."""
    edges = graph.select("node", F.explode("near").alias("other"))
    back = edges.select(F.col("other").alias("node"), F.col("node").alias("other")).withColumn(
        "n", F.row_number().over(Window.partitionBy("node").orderBy(F.xxhash64("node", "other")))).filter(
        F.col("n") <= DEGREE // 2).drop("n")
    met = edges.union(back).distinct().select(F.col("node").alias("at"), F.col("other").alias("node")).join(
        nodes.select("node", "code"), "node")
    proposed = _grouped(met, "at", lambda t: _best(t["node"].to_numpy(), t["code"], 6), _EDGES)
    return materialize(_grouped(graph.union(proposed), "node", _merge, _EDGES))


def build_graph(nodes: DataFrame, rounds: int = 3) -> DataFrame:
    """``nodes(node, code)`` to the best neighbours of each node found by NN-descent."""
    graph = _start(nodes, nodes.count())
    for _ in range(rounds):
        graph = _descend(graph, nodes)
    return graph


def search_graph(graph: DataFrame, nodes: DataFrame, queries: DataFrame, hops: int = 3) -> DataFrame:
    """Greedy search for ``queries(node)``: each hop visits the neighbours of the ``WIDTH`` best nodes found.

    The search keeps more nodes than it returns neighbours for: where vectors
    have no clusters, the way to a near one often leads over farther ones.
    """
    found = graph.join(queries, "node")
    passed = queries.select("node", F.array().cast("array<bigint>").alias("passed"))
    for _ in range(hops):
        seen = found.select("node", F.explode("near").alias("other"))
        ahead = (found.join(passed, "node").select("node", F.explode(F.array_except("near", "passed")).alias("other"))
                 .join(graph.select(F.col("node").alias("other"), F.col("near").alias("next")), "other")
                 .select("node", F.explode("next").alias("other")))
        new = ahead.union(seen).union(queries.select("node", F.col("node").alias("other"))).distinct()
        held = new.join(nodes.select(F.col("node").alias("other"), "code"), "other")

        def score(table: pa.Table) -> list:
            query, others, (codes, factors) = table["node"][0].as_py(), table["other"].to_numpy(), _codes(table["code"])
            scores = (codes * factors) @ codes[np.flatnonzero(others == query)[0]]
            top = [i for i in np.argsort(-scores, kind="stable")[:WIDTH + 1] if others[i] != query][:WIDTH]
            return [(query, others[top], scores[top])]

        passed = found.select("node", F.col("near").alias("passed"))
        found = materialize(_grouped(held, "node", score, _EDGES))
    return found


def nearest_vectors(vectors: DataFrame, is_query, k: int = 20) -> DataFrame:
    """The ``k`` nearest other rows of each row for which ``is_query`` holds: query_id, rank, vec_id, score.

    Nearest first, ties to the smaller id.  Rows whose vector is null, all zero, holds null or non-finite components,
    or has another length than most take no part.  ``k`` may be at most 32.
    """
    bad = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    valid = vectors.select("vec_id", "embedding").filter(
        F.col("vec_id").isNotNull() & ~bad & F.exists("embedding", lambda x: x != 0))
    length = valid.select(F.mode(F.size("embedding"))).first()[0]
    valid = valid.filter(F.size("embedding") == (length or 0)).withColumn("print", F.sha2(
        F.concat_ws(",", F.transform("embedding", lambda x: x.cast("string"))), 256))
    first = Window.partitionBy("print").orderBy("vec_id")
    holders = materialize(valid.withColumn("n", F.row_number().over(first)).filter(F.col("n") <= k + 1).select(
        "print", "vec_id", "n", "embedding"))

    def quantize(batches):
        for batch in batches:
            codes = []
            for vector in batch["embedding"].to_pylist():
                own = np.array(vector, np.float64)
                most = np.abs(own).max()
                codes.append(np.float32(most / scale).tobytes() + np.rint(own / most * 127).astype(np.int8).tobytes())
            yield pa.RecordBatch.from_arrays([batch["node"], batch["print"], batch["embedding"], pa.array(codes, pa.binary())],
                                             names=["node", "print", "embedding", "code"])

    scale = valid.select(F.max(F.array_max(F.transform("embedding", lambda x: F.abs(x))))).first()[0] or 1.0
    nodes = materialize(holders.filter("n = 1").select(F.monotonically_increasing_id().alias("node"), "print", "embedding")
                        .mapInArrow(quantize, "node bigint, print string, embedding array<float>, code binary"))
    queries = materialize(valid.filter(is_query).select("vec_id", "print").join(nodes.select("print", "node"), "print")
                          .select(F.col("vec_id").alias("query_id"), "node"))
    asked = queries.select("node").distinct()
    found = search_graph(build_graph(nodes), nodes, asked)
    near = asked.select("node", F.col("node").alias("other")).union(found.select(
        "node", F.explode(F.slice("near", 1, 2 * DEGREE)).alias("other")))
    own = nodes.select("node", F.col("embedding").alias("own"))
    theirs = nodes.select(F.col("node").alias("other"), "print", "embedding")
    product = F.aggregate(F.zip_with("own", "embedding", lambda a, b: a.cast("double") * b.cast("double")),
                          F.lit(0.0), lambda s, x: s + x)
    scored = near.join(own, "node").join(theirs, "other").select("node", "print", product.alias("score"))
    rows = queries.join(scored, "node").join(holders.select("print", "vec_id"), "print").filter("vec_id != query_id")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return rows.withColumn("rank", rank).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
