"""Periodic runs against a plain search over all periods.  All texts are made up for the tests."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from noticeyard.llm import periodic_runs as pr
from tests.llm.samples import documents, stored_documents


def plain_runs(words):
    """All maximal runs, by comparing every word with the one a period later, for each period."""
    found = {}
    for q in range(1, len(words) // 4 + 1):
        i = 0
        while i + q < len(words):
            if words[i] != words[i + q]:
                i += 1
                continue
            start = i
            while i + q < len(words) and words[i] == words[i + q]:
                i += 1
            if i - start + q >= max(6, 4 * q):
                found.setdefault((start, i - start + q), q)
    return sorted((s, q, n) for (s, n), q in found.items())


def plain_collapse(words, runs):
    gone = {i for s, q, n in runs for i in range(s + q, s + n)}
    return " ".join(w for i, w in enumerate(words) if i not in gone)


def repetitive(rng):
    words = []
    while len(words) < rng.choice([5, 40, 400]):
        period = rng.choice([1, 1, 2, 3, 4, 5, 7, 8, 9, 15, 16, 17, 31, 33, 60])
        unit = [rng.choice("abC") for _ in range(period)]
        words += (unit * 12)[:rng.randint(1, 7 * period)]
        words += [rng.choice("abcdefgh") for _ in range(rng.randint(0, 5))]
    return words


def check(texts, rows):
    assert len(rows) == len(texts)
    for row in rows:
        words = re.findall(r"[^ \t-\r]+", texts[row["doc_id"]] or "")
        runs = plain_runs(words)
        assert [(r["start"], r["period"], r["length"]) for r in row["runs"]] == runs, words[:50]
        assert row["collapsed"] == plain_collapse(words, runs)


def test_equals_the_plain_search(spark):
    rng = random.Random(1)
    texts = [rng.choice([" ", "\n", " \t "]).join(repetitive(rng)) for _ in range(300)]
    texts += [None, "", " \n ", "a", "a a a a a", "a a a a a a", "a a " * 9, "x\x1cy " * 8, "a " * 3000, "a b " * 1000]
    check(texts, pr.periodic_runs(documents(spark, texts)).collect())


def test_long_periods_cross_tiles(spark):
    rng = random.Random(2)
    texts = []
    for period in (127, 128, 500, 1023, 1024, 2000):
        unit = [str(rng.randrange(10**6)) for _ in range(period)]
        lead = [str(rng.randrange(10**6)) for _ in range(rng.randrange(3000))]
        texts.append(" ".join(lead + (unit * 6)[:4 * period + rng.choice([-1, 0, 1, period])] + lead[:9]))
    rows = pr.periodic_runs(documents(spark, texts)).collect()
    check(texts, rows)
    assert sum(len(r["runs"]) for r in rows) >= 3


@pytest.mark.parametrize("scale", ["odd"])
def test_odd_tables(spark, scale):
    docs = stored_documents(spark, scale).selectExpr("*", "1 AS runs", "'x' AS doc_key")
    assert pr.run_digests(docs).count() == docs.count()
    assert pr.run_digests(docs.limit(0)).count() == 0


def test_digests_name_the_strongest_run(spark):
    rows = pr.run_digests(documents(spark, ["a b " * 5 + "x " + "c " * 7 + "y " + "d " * 7, "none"])).orderBy("doc_id").collect()
    assert rows[0][:6] == (0, 3, 11, 7, 1, 7000)
    assert rows[1][1:6] == (0, None, None, None, None)


def test_block_names_tell_different_blocks_apart():
    words = np.array([bin(i).count("1") % 2 for i in range(4096)])
    names = pr.block_names(words, 4096)
    assert len(set(names[8][::256].tolist())) == 2
