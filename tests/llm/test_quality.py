"""Quality counts against plain Python."""

from __future__ import annotations

import re
from collections import Counter

import pytest
from pyspark.sql import functions as F
from noticeyard.llm import quality
from tests.llm.samples import documents, stored_documents

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def expected(text):
    text = text or ""
    words = WORD.findall(text)
    seen, repeated = set(), 0
    for line in text.split("\n"):
        if WORD.search(line):
            repeated += line in seen
            seen.add(line)
    windows = Counter(tuple(words[i:i + 3]) for i in range(len(words) - 2))
    inside = {j for i in range(len(words) - 2) if windows[tuple(words[i:i + 3])] > 1 for j in range(i, i + 3)}
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), repeated, len(inside),
            len(words) < 50 or 100 * len(inside) > 50 * len(words))


TEXTS = [None, "", " \n\t ", "a", "a b", "a a a", "a a a a", "x y z x y z q", "one\ntwo\none\n\n \none ", "é 😀 | <b> c",
         "of " * 30_000, "a b c d " * 100 + "e", " ".join(f"w{i}" for i in range(60))]


def test_counts_equal_plain_python(spark):
    for row in quality.judge_quality(documents(spark, TEXTS)).collect():
        assert tuple(row)[1:7] == expected(TEXTS[row["doc_id"]])
        assert not (row["base_failed"] and row["kept"])


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_stored_documents(spark, scale):
    docs = stored_documents(spark, scale)
    got = sorted((tuple(r)[:7] for r in quality.judge_quality(docs).collect()), key=repr)
    assert got == sorted(((r["doc_id"], *expected(r["text"])) for r in docs.collect()), key=repr)


def test_rejects_junk_and_keeps_prose(spark):
    prose = "The keeper of the light was in the tower and it shone for all to see. " \
            "Each night a ship would pass by with its cargo of salt, bound from one harbour to the next one.\n" \
            "Nobody on board knew the name of that rock, but they were glad to have this lamp as a guide home."
    junk = [" | ".join(f"cell{i}" for i in range(80)), " ".join(f"word{i}%%%" for i in range(80)),
            " ".join(f"LOUD{i}!!" for i in range(80)), "too short"]
    docs = documents(spark, [prose, *junk]).selectExpr("*", "1 AS n_words")
    kept = quality.keep_good_documents(docs)
    assert kept.columns == docs.columns
    assert [r["doc_id"] for r in kept.collect()] == [0]


def test_a_short_repeated_line_does_not_reject_long_prose(spark):
    lines = ["The keeper of the light was in the tower and it shone for all to see, as each ship on its way would pass.",
             "Nobody on board knew the name of that rock, but they were glad to have this lamp as a guide to the harbour.",
             "In the morning a boat with bread and oil would come from the town, and with it news of the days before."]
    long = "\n".join(["Read more", lines[0], "Read more", lines[1], "Read more", lines[2]])
    repeated = "\n".join([*lines, *lines[:2]])
    docs = documents(spark, [long, repeated])
    assert [r["doc_id"] for r in quality.keep_good_documents(docs).collect()] == [0]
    assert {r["doc_id"]: "repeated_lines" in r["failed_rules"] for r in quality.judge_quality(docs).collect()} == {
        0: False, 1: True}


def test_stop_words_count_only_where_the_language_has_a_list(spark):
    prose = " ".join(f"слово{i} длинное{i}" for i in range(60))
    docs = documents(spark, [prose, prose]).withColumn("lang", F.when(F.col("doc_id") == 0, "ru").otherwise("en"))
    assert [r["kept"] for r in quality.judge_quality(docs).orderBy("doc_id").collect()] == [True, False]
    assert [r["doc_id"] for r in quality.keep_good_documents(docs).collect()] == [0]
