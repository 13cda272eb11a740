"""Packing: ids, cuts, offsets and the number of sequences."""

from __future__ import annotations

import os
import random
import zlib
from collections import defaultdict

import numpy as np
import tiktoken
from hypothesis import given
from hypothesis import strategies as st
from noticeyard.llm import bpe, packing
from tests.llm.samples import documents, stored_documents
from tokenizers import Tokenizer

FOLDER = os.environ["TOKENIZER_DIR"]
RANK_FILE = os.path.join(FOLDER, "byte_bpe_50k.tiktoken")


def check(spark, docs, capacity):
    tokenizer = Tokenizer.from_file(os.path.join(FOLDER, "byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    want = defaultdict(int)
    for row in docs.collect():
        ids = np.array([*tokenizer.encode(row["text"] or "", add_special_tokens=False).ids, 0], "<u4")
        want[row["doc_id"], len(ids), zlib.crc32(ids[-min(len(ids), capacity):].tobytes())] += 1
    rows = packing.pack_documents(docs, RANK_FILE, capacity).collect()
    got, places = defaultdict(int), defaultdict(list)
    last = defaultdict(int)
    for r in rows:
        last[r["doc_id"]] = max(last[r["doc_id"]], r["piece"])
        places[r["sequence_id"]].append((r["offset"], r["length"]))
    for r in rows:
        if len(want) < len(rows) and r["piece"] < last[r["doc_id"]]:
            assert r["length"] == capacity or r["piece"] == 0
        else:
            got[r["doc_id"], r["start"] + r["length"], r["ids_crc32"]] += 1
    assert got == want
    for parts in places.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= capacity
    return rows, len(places)


def test_small_documents(spark):
    texts = [None, "", "one two three", "word " * 100, "x y z " * 30, "a  b\n\n c ", *["five more words stand here"] * 9]
    rows, _ = check(spark, documents(spark, texts), 32)
    assert packing.pack_documents(documents(spark, texts).limit(0), RANK_FILE).count() == 0


def test_stored_documents_reach_the_bound(spark):
    rows, used = check(spark, stored_documents(spark), 2048)
    assert used <= packing.lower_bound(np.array([r["length"] for r in rows]), 2048) + 1


def test_partitions_exchange_documents(spark):
    pieces = spark.range(4000).selectExpr("id doc_id", "0 piece", "0L start", "100 + pmod(hash(id), 900) length",
                                          "0L ids_crc32")
    packed = packing.pack(pieces, per_partition=500).collect()
    assert sorted(r["doc_id"] for r in packed) == list(range(4000))
    bound = packing.lower_bound(np.array([r["length"] for r in packed]), 2048)
    assert len({r["sequence_id"] for r in packed}) <= bound * 1.02 + 1


@given(st.lists(st.integers(1, 12), min_size=1, max_size=7))
def test_bound_never_exceeds_the_best_packing(lengths):
    def fewest(left, rooms):
        if not left:
            return len(rooms)
        found = fewest(left[1:], (*rooms, 12 - left[0]))
        for i, room in enumerate(rooms):
            if room >= left[0]:
                found = min(found, fewest(left[1:], (*rooms[:i], room - left[0], *rooms[i + 1:])))
        return found

    best = fewest(tuple(lengths), ())
    used = len(packing.best_fit(np.array(lengths), 12)[2])
    assert packing.lower_bound(np.array(lengths), 12) <= best <= used


def test_ids_around_mixed_white_space(spark):
    """Random texts of blanks, tabs, no-break spaces and line breaks against the tokenizers library."""
    rng = random.Random(9)
    texts = ["".join(rng.choices("ab  \t\n\r 　\x0b", k=rng.randint(1, 30))) for _ in range(2000)]
    library = Tokenizer.from_file(os.path.join(FOLDER, "byte_bpe_50k.json"))
    known = packing.encoded_chunks(bpe.read_ranks(RANK_FILE))
    multi_ranks = bpe.parse_ranks(bpe.read_ranks(os.path.join(FOLDER, "byte_bpe_multi_50k.tiktoken")))
    multi = tiktoken.Encoding("multi", pat_str=bpe.SPLIT.pattern, mergeable_ranks=multi_ranks, special_tokens={})
    codec = bpe.Codec(multi_ranks)
    for text, other in zip(texts, codec.encode(texts)):
        ids = np.frombuffer(b"".join(known[chunk] for chunk in bpe.chunks(text)), "<u4").tolist()
        assert ids == library.encode(text, add_special_tokens=False).ids, repr(text)
        assert [int(x) for x in other.split(",")] == multi.encode_ordinary(text), repr(text)
