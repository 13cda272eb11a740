"""Repeated byte strings against a table of all strings of 50 bytes.  All texts are made up for the tests."""

from __future__ import annotations

import hashlib
import os
import random

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from noticeyard.llm import substrings
from noticeyard.sources.staging import checkpoint_dir
from noticeyard.llm.suffix_array import suffix_array
from tests.llm.samples import documents, stored_documents


def plain(rows):
    """Per row: bytes, bytes removed, spans removed and a digest of the rest."""
    first = {}
    data = [(doc, (text or "").encode()) for doc, text in rows]
    for doc, text in data:
        for i in range(len(text) - 49):
            string = text[i:i + 50]
            first[string] = min(first.get(string, doc), doc)
    results = []
    for doc, text in data:
        gone = np.zeros(len(text) + 1, int)
        for i in range(len(text) - 49):
            if first[text[i:i + 50]] < doc:
                gone[i:i + 50] = 1
        kept = bytes(np.frombuffer(text, np.uint8)[gone[:-1] == 0])
        results.append((doc, len(text), int(gone.sum()), int((np.diff(gone, prepend=0) == 1).sum()),
                        hashlib.sha256(kept).hexdigest()))
    return sorted(results)


def check(docs):
    rows = [(r["doc_id"], r["text"]) for r in docs.collect()]
    assert sorted(tuple(r) for r in substrings.removal_digests(docs).collect()) == plain(rows)


def test_equals_a_table_of_all_strings(spark):
    rng = random.Random(1)
    shared = ["".join(rng.choices("abcdé漢 \n", k=n)) for n in (40, 49, 50, 51, 70, 200, 900)]
    texts = []
    for _ in range(400):
        pieces = [rng.choice(shared) if rng.random() < 0.5 else "".join(rng.choices("efghü ", k=rng.randint(0, 80)))
                  for _ in range(rng.randint(0, 6))]
        texts.append("".join(pieces)[rng.randint(0, 30):])
    texts += [None, "", "a" * 500, "a" * 49, "b" + "a" * 60, "ab" * 200, "\0" * 120, "x" + "\0" * 90, "long " * 40_000]
    rng.shuffle(texts)
    check(documents(spark, texts))


def test_keeps_no_copies_of_the_texts(spark):
    """What a run stores for itself is smaller than the texts, though each passage of them is repeated."""
    rng = random.Random(2)
    passages = ["".join(rng.choices("abcdefghijklmnop ", k=2_000)) for _ in range(100)]
    texts = [*passages, *passages, *(a + b for a, b in zip(passages, passages[1:]))]
    folder = checkpoint_dir(spark).removeprefix("file:")

    def stored():
        return sum(os.path.getsize(os.path.join(path, name)) for path, _, names in os.walk(folder) for name in names)

    before = stored()
    check(documents(spark, texts))
    assert stored() - before < sum(map(len, texts)) / 4


def test_stored_documents(spark):
    check(stored_documents(spark))


def test_odd_tables(spark):
    docs = stored_documents(spark, "odd").selectExpr("*", "1 AS spans", "'x' AS doc_key")
    assert substrings.removal_digests(docs).count() == docs.count()
    assert substrings.removal_digests(docs.limit(0)).count() == 0


@given(st.lists(st.binary(max_size=40).map(lambda x: bytes(b % 3 + 1 for b in x)), min_size=1, max_size=6))
def test_suffix_array_orders_all_suffixes(parts):
    """Bytes of 0 end the parts; what follows an end does not count."""
    text = b"\0".join([*parts, b""])
    order = suffix_array(np.frombuffer(text, np.uint8), len(text) + 1)
    assert sorted(order.tolist()) == list(range(len(text)))
    ordered = [text[i:].split(b"\0")[0] for i in order.tolist()]
    assert ordered == sorted(ordered)
