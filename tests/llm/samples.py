"""Small document tables for the tests.  All texts, names, numbers and addresses are made up for the tests."""

from __future__ import annotations

import os

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def documents(spark, texts, first_id=0):
    """One document per text; ids count up from ``first_id``."""
    rows = [(first_id + i, t, "en", "made-up", len(t) if t is not None else None) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


def stored_documents(spark, scale="sf0.001"):
    return spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], scale, "documents.parquet"))
