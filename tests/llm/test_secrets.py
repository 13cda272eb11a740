"""Secrets against a plain search, and the network on held-out findings.  All credentials are made up for the tests."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest
from noticeyard.llm import secrets
from tests.llm.samples import documents, stored_documents


def expected(text):
    text = text or ""
    found = [(m.start(), 0, m.end()) for m in re.finditer(
        r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", text, re.I | re.A)
        if len(m[2]) >= 8]
    found += [(m.start(), 1, m.end()) for m in re.finditer(r"AKIA[A-Z0-9]+", text) if len(m[0]) >= 16]
    found += [(m.start(), 2, m.end()) for m in re.finditer(r"[0-9a-f]+", text) if len(m[0]) >= 32]
    return sorted(found)


HEXES = "0123456789abcdef" * 3
TEXTS = [None, "", "plain", f'token = "{HEXES}"', "PASSWORD: hunter2hunter2 apikey=short API_KEY='abcdEFGH12'",
         "token=secret:abcdefgh1 token=a secret= b2b2b2b2b2", "xAKIAABCDEFGHIJKL123 AKIASHORT AKIAAKIA12345678",
         f"😀 {HEXES}g{HEXES} é{HEXES[:31]}", "ſecret=12345678 toKen=12345678", "token = " * 3000, "f" * 100_000]


def test_fixed_patterns_equal_a_plain_search(spark):
    for row in secrets.secrets_report(documents(spark, TEXTS)).collect():
        want = expected(TEXTS[row["doc_id"]])
        assert (row["n_assign"], row["n_access"], row["n_hex"]) == tuple(sum(k == i for _, k, _ in want) for i in range(3))
        assert row["base_sha256"] == secrets.digest(want)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_stored_documents(spark, scale):
    docs = stored_documents(spark, scale)
    got = sorted(((r["doc_id"], r["base_sha256"]) for r in secrets.secrets_report(docs).collect()), key=repr)
    assert got == sorted(((r["doc_id"], secrets.digest(expected(r["text"]))) for r in docs.collect()), key=repr)


def test_network_finds_unseen_secrets(spark):
    rng = random.Random(3)

    def made_up(label):
        if label:
            return 'key "' + "".join(rng.choice("0123456789abcdefABCDEFxyzXYZ") for _ in range(32)) + '"'
        return rng.choice(["order ", "see "]) + "-".join(rng.choice(["report", "page", "2024", "11"]) for _ in range(6))

    def shown(label):
        text = made_up(label)
        start, end = max((m.span() for m in secrets.TOKEN.finditer(text)), default=(0, len(text)))
        return secrets.windows(text, start, end)[0], label

    net = secrets.train([shown(i % 2) for i in range(600)])
    fresh = [shown(i % 2) for i in range(200)]
    flagged = net.scores([t for t, _ in fresh]) >= net.threshold
    truth = np.array([label for _, label in fresh]) == 1
    assert flagged[truth].mean() >= 0.85 and flagged[~truth].mean() <= 0.05
    assert secrets.train([]) is None
    found = secrets.find_secrets(documents(spark, [made_up(1), "nothing here", None]), net).orderBy("doc_id").collect()
    assert [len(r["secrets"]) for r in found] == [1, 0, 0]


def test_finds_what_the_fixed_patterns_miss(spark):
    """Made-up credentials and harmless tokens set into stored texts that the network did not learn from."""
    docs = stored_documents(spark, "sf0.01")
    net = secrets.train(secrets.labelled_findings(docs))
    rng = random.Random(11)
    words = "report page notice market interval schedule update".split()
    texts = [r["text"] for r in docs.orderBy("doc_id").limit(400).collect() if r["text"]]
    set_in, tokens = [], []
    for i, text in enumerate(texts):
        token = secrets.made_up_secret(rng) if i % 2 else secrets.harmless_token(rng, words)
        at = text.find(" ") + 1
        set_in.append(f"{text[:at]}{token} {text[at:]}")
        tokens.append((at, at + len(token)))
    hit = {True: [], False: []}
    for row in secrets.find_secrets(documents(spark, set_in), net).collect():
        start, end = tokens[row["doc_id"]]
        hit[row["doc_id"] % 2 == 1].append(any(x["kind"] == "model" and x["start"] < end and start < x["end"] for x in row["secrets"]))
    assert np.mean(hit[True]) >= 0.8 and np.mean(hit[False]) <= 0.05, (np.mean(hit[True]), np.mean(hit[False]))
    untouched = secrets.find_secrets(documents(spark, texts), net).collect()
    assert np.mean([any(x["kind"] == "model" for x in r["secrets"]) for r in untouched]) <= 0.02
