"""Token alignment against a plain comparison of byte ranges, with whole texts encoded by the libraries."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter

import pytest
import sentencepiece
from tokenizers import Tokenizer

from noticeyard.llm import alignment
from tests.llm.samples import documents, stored_documents

FOLDER = os.environ["TOKENIZER_DIR"]
FILES = os.path.join(FOLDER, "byte_bpe_50k.tiktoken"), os.path.join(FOLDER, "piece_bpe_32k.model")
TEXTS = [None, "", " ", "  ", "\n", "word", " a  b\n\n c ", "x;\r\n y\r", "tab\tb\t\tc", "\0 nul \0", "naïve ½ 漢字 😀", "a ▁ b",
         "<s> </s> <|endoftext|> <0x0A>", "a     b", "é ﬁ", "nothing　  x", "it's we'll", "a\n b \n c"]


@pytest.fixture(scope="module")
def libraries():
    first = Tokenizer.from_file(os.path.join(FOLDER, "byte_bpe_50k.json"))
    first.encode_special_tokens = True
    return first, sentencepiece.SentencePieceProcessor(model_file=FILES[1]), alignment._token_lengths(
        alignment.read_ranks(FILES[0]))


def plain(text, libraries):
    """Ids of both sides, and per common end the ids since the last one."""
    first, second, lengths = libraries
    if not text:
        return [], [], []
    a, b = first.encode(" " + text, add_special_tokens=False).ids, second.encode(text)
    names = [second.id_to_piece(i) for i in b]
    spelled = [bytes([int(x[3:5], 16)]) if second.is_byte(i) else x.replace("▁", " ").encode() for i, x in zip(b, names)]
    if b"".join(spelled) != (" " + text).encode():
        return [], [], []
    groups, i, j, end_a, end_b = [], 0, 0, 0, 0
    own = [], []
    while i < len(a) or j < len(b):
        if end_a <= end_b:
            own[0].append(a[i])
            end_a += int(lengths[a[i]])
            i += 1
        else:
            own[1].append(b[j])
            end_b += len(spelled[j])
            j += 1
        if end_a == end_b:
            groups.append(own)
            own = [], []
    return a, b, groups


def check(docs, libraries):
    texts = {r["doc_id"]: plain(r["text"], libraries) for r in docs.collect()}
    counts = Counter((g[0][-1], g[1][-1]) for *_, groups in texts.values() for g in groups)
    most = {}
    for (_, b), n in counts.items():
        most[b] = max(most.get(b, 0), n)
    rows = alignment.alignment_report(docs, *FILES).collect()
    assert len(rows) == len(texts)
    for row in rows:
        a, b, groups = texts[row["doc_id"]]
        links = [(g[0][-1], g[1][-1]) for g in groups]
        text = ";".join("|".join(",".join(map(str, side)) for side in g) for g in groups)
        assert tuple(row)[1:] == (
            len(a), len(b), len(groups), len(links), sum(counts[x] == most[x[1]] for x in links),
            sum(counts[x] for x in links), hashlib.sha256(text.encode()).hexdigest() if text else "")


def test_odd_texts(spark, libraries):
    rng = random.Random(1)
    mixed = ["".join(rng.choices("ab;. \n\t\r 　", k=rng.randint(1, 40))) for _ in range(300)]
    check(documents(spark, TEXTS + mixed + ["ab" * 20_000]), libraries)


def test_stored_documents(spark, libraries):
    check(stored_documents(spark), libraries)


def test_repeated_rows_and_empty_tables(spark):
    docs = stored_documents(spark, "odd").selectExpr("*", "1 AS links", "'x' AS groups")
    assert alignment.alignment_report(docs, *FILES).count() == docs.count()
    assert alignment.alignment_report(docs.limit(0), *FILES).count() == 0


def test_links_too_many_to_broadcast(spark, monkeypatch):
    docs = documents(spark, ["one two three", "two three", "three"])
    usual = sorted(alignment.alignment_report(docs, *FILES).collect())
    monkeypatch.setattr(alignment, "BROADCAST_LINKS", 0)
    assert sorted(alignment.alignment_report(docs, *FILES).collect()) == usual
