"""Nearest neighbours against a brute-force search."""

from __future__ import annotations

import os
from collections import defaultdict

import numpy as np
from noticeyard.llm import neighbours
from pyspark.sql import functions as F

SCHEMA = "vec_id bigint, embedding array<float>, label int"


def brute_force(rows, is_query, k=20):
    ids = np.array([i for i, _ in rows])
    vectors = np.array([v for _, v in rows], np.float32).astype(float)
    out = {}
    for i in np.flatnonzero([is_query(x) for x in ids]):
        scores = vectors @ vectors[i]
        out[int(ids[i])] = [(int(ids[j]), scores[j]) for j in np.lexsort((ids, -scores)) if j != i][:k]
    return out


def test_recall_on_stored_vectors(spark):
    vectors = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1", "embeddings.parquet"))
    got = defaultdict(list)
    for r in neighbours.nearest_vectors(vectors, F.col("vec_id") % 20 == 0).orderBy("query_id", "rank").collect():
        got[r["query_id"]].append((r["vec_id"], r["score"]))
    want = brute_force([(r["vec_id"], r["embedding"]) for r in vectors.collect()], lambda i: i % 20 == 0)
    assert set(got) == set(want) and all(len(x) == 20 for x in got.values())
    hits = [len({i for i, _ in got[q]} & {i for i, _ in want[q]}) / 20 for q in want]
    assert np.mean(hits) >= 0.9
    exact = {q: dict(x) for q, x in want.items()}
    assert all(abs(s - exact[q][i]) < 1e-12 for q, x in got.items() for i, s in x if i in exact[q])


def test_small_and_odd_tables(spark):
    rows = [(0, [1.0, 0.0], 0), (1, [1.0, 0.0], 0), (2, [0.5, 0.5], 0), (3, None, 0), (4, [0.0, 0.0], 0),
            (5, [float("nan"), 1.0], 0), (6, [None, 1.0], 0), (7, [1.0], 0), (20, [0.0, 2.0], 0)]
    vectors = spark.createDataFrame(rows, SCHEMA)
    got = sorted(tuple(r) for r in neighbours.nearest_vectors(vectors, F.col("vec_id") % 20 == 0).collect())
    assert got == [(0, 1, 1, 1.0), (0, 2, 2, 0.5), (0, 3, 20, 0.0), (20, 1, 2, 1.0), (20, 2, 0, 0.0), (20, 3, 1, 0.0)]
    assert neighbours.nearest_vectors(vectors.limit(0), F.col("vec_id") % 20 == 0).count() == 0


def test_many_equal_vectors(spark):
    vectors = spark.range(400).selectExpr("id vec_id", "array(float(1), float(if(id < 300, 0, id))) embedding")
    rows = neighbours.nearest_vectors(vectors, F.col("vec_id") == 40).orderBy("rank").collect()
    assert len(rows) == 20 and [r["vec_id"] for r in rows] == sorted(r["vec_id"] for r in rows)


def test_one_very_long_vector_leaves_the_others_apart(spark):
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(600, 16)).astype(np.float32)
    vectors[1] = 0
    vectors[1, 0] = 1e6
    rows = [(i, v) for i, v in enumerate(vectors.tolist())]
    got = defaultdict(set)
    for r in neighbours.nearest_vectors(spark.createDataFrame(rows, "vec_id bigint, embedding array<float>"),
                                        F.col("vec_id") % 20 == 0).collect():
        got[r["query_id"]].add(r["vec_id"])
    want = brute_force(rows, lambda i: i % 20 == 0)
    assert np.mean([len(got[q] & {i for i, _ in want[q]}) / 20 for q in want]) >= 0.9


def test_recall_on_vectors_without_clusters(spark):
    vectors = np.random.default_rng(7).normal(size=(20000, 64))
    vectors = (vectors / np.linalg.norm(vectors, axis=1, keepdims=True)).astype(np.float32)
    rows = list(enumerate(vectors.tolist()))
    got = defaultdict(set)
    for r in neighbours.nearest_vectors(spark.createDataFrame(rows, "vec_id bigint, embedding array<float>"),
                                        F.col("vec_id") % 20 == 0).collect():
        got[r["query_id"]].add(r["vec_id"])
    want = brute_force(rows, lambda i: i % 20 == 0)
    assert np.mean([len(got[q] & {i for i, _ in want[q]}) / 20 for q in want]) >= 0.9
