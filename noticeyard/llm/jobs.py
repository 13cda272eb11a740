"""Ready jobs over a folder of tables: ``fn(spark, folder) -> DataFrame``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from noticeyard.llm import alignment, bpe, language, neighbours, ngram_join, packing, passages, pii, quality, secrets, substrings, warc
from noticeyard.sources.tables import table_path


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def _tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def find_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Spans of personal data in every document."""
    return pii.personal_data_report(_table(spark, folder, "documents"))


def judge_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and verdict of the quality rules for every document."""
    return quality.judge_quality(_table(spark, folder, "documents"))


def encode_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document encoded by byte-level BPE and decoded again, as digests."""
    return bpe.encoding_digests(_table(spark, folder, "documents"), _tokenizer_file("byte_bpe_multi_50k.tiktoken"))


def pack_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens."""
    return packing.pack_documents(_table(spark, folder, "documents"), _tokenizer_file("byte_bpe_50k.tiktoken"))


def find_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials in every document."""
    return secrets.secrets_report(_table(spark, folder, "documents"))


def archive_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Pages written as web archives and read back, one row per capture."""
    return warc.archive_pages(_table(spark, folder, "pages"))


def identify_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from those that have one."""
    return language.predicted_languages(_table(spark, folder, "documents"))


def find_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Passages that documents share, with the document that keeps a copy."""
    return passages.repeated_passages(_table(spark, folder, "documents")).drop("doc_key")


def link_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose word n-grams are at least 85 percent alike."""
    return ngram_join.link_documents(_table(spark, folder, "documents")).drop("text_key")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth one."""
    return neighbours.nearest_vectors(_table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0)


def align_tokenizers(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's tokens by two tokenizers, and where they end together."""
    return alignment.alignment_report(_table(spark, folder, "documents"), _tokenizer_file("byte_bpe_50k.tiktoken"),
                                      _tokenizer_file("piece_bpe_32k.model"))


def remove_repeated_strings(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the strings of 50 bytes that an earlier one has, as a digest."""
    return substrings.removal_digests(_table(spark, folder, "documents"))
