"""Encoding and decoding against the tiktoken library."""

from __future__ import annotations

import hashlib
import os
import random

import pytest
import tiktoken
from noticeyard.llm import bpe
from tests.llm.samples import documents, stored_documents

RANK_FILE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
TEXTS = [None, "", " ", "  ", "a  b   c", "x\n\n y \n\tz \n", "it's we'll 'S ''re", "trailing ", "tab\t b\t\tc", "\0 nul",
         "naïve ½ ²³ Ⅷ 漢字 😀😀   x", "a" * 5000, "ab" * 3000 + "é" * 999, "<|endoftext|> x", "\x1c\x1d a\x1f b",
         "one\r\ntwo\r\n", "…\u0085 next", " 　 　x"]


@pytest.fixture(scope="module")
def library():
    ranks = bpe.parse_ranks(bpe.read_ranks(RANK_FILE))
    return tiktoken.Encoding("library", pat_str=bpe.SPLIT.pattern, mergeable_ranks=ranks, special_tokens={})


def expected(library, text):
    ids = library.encode_ordinary(text or "")
    return (len(ids), hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest(),
            hashlib.sha256((text or "").encode()).hexdigest())


def test_ids_equal_the_library(spark, library):
    for row in bpe.encode_documents(documents(spark, TEXTS), RANK_FILE).collect():
        text = TEXTS[row["doc_id"]] or ""
        assert [int(x) for x in row["ids"].split(",") if x] == library.encode_ordinary(text), repr(text[:40])
        assert bytes(row["decoded"]) == text.encode()


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_stored_documents(spark, library, scale):
    docs = stored_documents(spark, scale)
    got = sorted((tuple(r) for r in bpe.encoding_digests(docs, RANK_FILE).collect()), key=repr)
    assert got == sorted(((r["doc_id"], *expected(library, r["text"])) for r in docs.collect()), key=repr)


def test_pieces_that_share_a_queue(library):
    """Made-up words of few letters, whose pairs repeat and overlap, beside one very long word."""
    draw = random.Random(5)
    words = ["".join(draw.choices(letters, k=draw.randint(1, 25))) for letters in ("ab", "enrst", "éèñaü漢") for _ in range(3000)]
    text = " ".join([*words, "".join(draw.choices("aenr", k=60_000)), *words[:50]])
    codec = bpe.Codec(bpe.parse_ranks(bpe.read_ranks(RANK_FILE)))
    for got, own in zip(codec.encode([text, "", text[::-1]]), [text, "", text[::-1]], strict=True):
        assert [int(x) for x in got.split(",") if x] == library.encode_ordinary(own)
