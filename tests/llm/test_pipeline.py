"""The corpus pipeline end to end on a small table.  All texts are made up for the tests."""

from __future__ import annotations

import random

import corpus_pipeline
from tests.llm.samples import documents


def test_stages_take_effect(spark, tmp_path):
    rng = random.Random(4)

    def prose(n):
        return " ".join(rng.choice(["the", "of", "and"]) if i % 4 == 0 else "".join(rng.choices("abcdefgh", k=6))
                        for i in range(n))

    texts = [prose(200) for _ in range(20)]
    shared = prose(60)
    texts[3] += " " + shared
    texts[7] = shared + " " + texts[7]
    texts += [texts[0], texts[1] + " more", "too short", None, " | ".join(["cell"] * 90)]
    texts[5] += " mail me@mail.example"
    docs = documents(spark, texts)
    kept = docs
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, kept, str(tmp_path))
        assert kept.columns == docs.columns
        assert stage(spark, docs.limit(0), str(tmp_path)).count() == 0
    rows = {r["doc_id"]: r["text"] for r in kept.collect()}
    assert set(rows) == set(range(20))
    assert shared in rows[3] and shared not in rows[7] and "<EMAIL>" in rows[5]
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    packed = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {r["doc_id"] for r in packed} == set(range(20))
