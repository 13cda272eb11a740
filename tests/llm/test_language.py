"""Language identification: accuracy on documents it did not learn from."""

from __future__ import annotations

import zlib

from noticeyard.llm import language
from tests.llm.samples import documents, stored_documents


def test_held_out_accuracy(spark):
    docs = stored_documents(spark, "sf0.01")
    truth = {r["doc_id"]: r["lang"] for r in docs.collect()}
    rows = language.predicted_languages(docs).collect()
    assert len(rows) == len(truth)
    assert all(r["held_out"] == (zlib.crc32(str(r["doc_id"]).encode()) % 5 == 0) for r in rows)
    tested = [r["lang_pred"] == truth[r["doc_id"]] for r in rows if r["held_out"]]
    assert sum(tested) / len(tested) > 0.95
    assert all(0 <= r["score"] <= 1 for r in rows)


def test_odd_rows(spark):
    docs = documents(spark, [None, "", "12 !!", "the words of the text", "the"])
    rows = language.predicted_languages(docs).orderBy("doc_id").collect()
    assert [r["lang_pred"] for r in rows] == ["und", "und", "und", "en", "en"]
    assert {r["lang_pred"] for r in language.predicted_languages(docs.selectExpr(
        "doc_id", "text", "CAST(NULL AS string) lang")).collect()} == {"und"}
    assert language.predicted_languages(docs.limit(0)).count() == 0
    assert language.predicted_languages(stored_documents(spark, "odd")).count() == stored_documents(spark, "odd").count()


def test_letters_and_marks():
    assert language.words_of("½ ² Ⅷ 12 _ !") == []
    assert language.words_of("हिन्दी ไทยที่ Été x2y") == ["हिन्दी", "ไทยที่", "été", "x", "y"]
