"""The document join against a brute-force join of all pairs."""

from __future__ import annotations

import random
import re

import pytest
from noticeyard.llm import ngram_join
from noticeyard.llm.components import connected_components
from tests.llm.samples import documents, stored_documents


def shingle_set(text, size):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    return {tuple(words[i:i + size]) for i in range(max(len(words) - size + 1, 1))} if words else set()


def expected(rows, percent=85, size=4):
    sets = [shingle_set(text, size) for _, text in rows]
    name = [doc for doc, _ in rows]
    holders = {}
    for i, own in enumerate(sets):
        for token in own:
            holders.setdefault(token, []).append(i)
    changed = True
    links = {(i, j) for i, own in enumerate(sets) for j in {j for token in own for j in holders[token]}
             if i < j and 100 * len(own & sets[j]) >= percent * len(own | sets[j])}
    while changed:
        changed = False
        for i, j in links:
            if name[i] != name[j]:
                name[i] = name[j] = min(name[i], name[j])
                changed = True
    return sorted((doc, len(own), component) for (doc, _), own, component in zip(rows, sets, name))


def made_up_texts():
    rng = random.Random(5)
    word = [f"w{i}" for i in range(400)]
    common = " ".join(rng.choices(word, k=60))
    texts = [None, "", " ", "one", "One", "one two three", "a b c d", "A b c D", "a b c d e"]
    for _ in range(12):
        model = rng.choices(word, k=rng.randint(20, 150))
        for _ in range(rng.randint(1, 12)):
            copy = list(model)
            for _ in range(rng.randint(0, 5)):
                copy[rng.randrange(len(copy))] = rng.choice(word)
            texts.append(" ".join(copy))
        texts.append(common + " " + " ".join(rng.choices(word, k=30)))
    chain = rng.choices(word, k=100)
    for i in range(25):
        texts.append(" ".join(chain[i * 3:] + [f"x{j}" for j in range(i * 3)]))
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize("per_block", [3, 1000])
def test_equals_brute_force(spark, per_block):
    texts = made_up_texts()
    got = ngram_join.link_documents(documents(spark, texts, 100), per_block=per_block)
    assert sorted(tuple(r)[:3] for r in got.collect()) == expected(list(enumerate(texts, 100)))


def test_stored_documents(spark):
    docs = stored_documents(spark, "sf0.01")
    got = sorted(tuple(r)[:3] for r in ngram_join.link_documents(docs).collect())
    assert got == expected([(r["doc_id"], r["text"]) for r in docs.collect()])


def test_one_of_each_group_stays(spark):
    text = " ".join(f"word{i}" for i in range(60))
    docs = documents(spark, [text + " b", text, None, "", "other text here", text + " c"]).selectExpr("*", "9 AS n")
    kept = ngram_join.keep_one_of_each_group(docs.union(docs))
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == [0, 2, 3, 4]
    assert ngram_join.link_documents(docs.limit(0)).count() == 0
    assert ngram_join.link_documents(stored_documents(spark, "odd")).count() == stored_documents(spark, "odd").count()


def test_components_of_a_long_chain(spark):
    links = spark.range(306).selectExpr("(id * 7) % 307 AS a", "((id + 1) * 7) % 307 AS b")
    assert {tuple(r) for r in connected_components(links).collect()} == {(i, 0) for i in range(307)}


def test_null_and_shared_ids_do_not_join_different_texts(spark):
    texts = [" ".join(f"{name}{i}" for i in range(60)) for name in "abcdef"]
    rows = [(None, t) for t in texts[:3]] + [(7, t) for t in texts[3:]] + [(None, texts[0] + " more"), (8, texts[3])]
    kept = ngram_join.keep_one_of_each_group(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert len(kept) == 6 and {r["text"][0] for r in kept} == set("abcdef")
