"""Aligning the tokens of two tokenizers over the same texts.

Each batch of documents becomes two tables of tokens with their places.  An
as-of merge, keyed by document, gives every token of one side the other side's
token that covers its start; both directions together are all overlapping
pairs.  Pairs that also end together are links, and their ends cut the texts
into groups that both sides tokenize on their own.

The first side is a byte-level BPE with merge ranks, the second one a
SentencePiece model that puts a blank before the text; the first one encodes
that blank too.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import regex
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from noticeyard.llm.bpe import CACHED, blocks, chunks, parse_ranks, read_ranks
from noticeyard.llm.packing import encoded_chunks
from noticeyard.llm.scratch import Scratch

#: Texts are aligned in blocks of about so many characters.
BLOCK_CHARS = 1_000_000
#: A link table of up to so many rows of 17 bytes is sent to all executors; a larger one is joined by shuffling.
BROADCAST_LINKS = 2_000_000
BLANK = "▁"  # stands for a blank in pieces
ALIGNED = "doc_id bigint, n_a bigint, n_b bigint, groups string, links array<bigint>"


def piece_chunks(text: str) -> list[str]:
    """Cuts a text that starts with a blank where no piece can reach across: before line feeds and runs of blanks."""
    if "  " in text or "\0" in text:
        return regex.findall(r"\n[^ \n]*| +[^ \n]*", text)
    return (" " + text[1:].replace(" ", "\0 ").replace("\n", "\0\n")).split("\0")


class Pieces:
    """Ids of chunks by a SentencePiece model, and the number of bytes that each id stands for."""

    def __init__(self, model: bytes):
        self.model = sentencepiece.SentencePieceProcessor(model_proto=model)
        names = [self.model.id_to_piece(i) for i in range(self.model.get_piece_size())]
        self.bytes = [bytes([int(name[3:-1], 16)]) if self.model.is_byte(i) else name.replace(BLANK, " ").encode()
                      for i, name in enumerate(names)]
        self.lengths = np.array([len(x) for x in self.bytes])
        self.blank = self.model.piece_to_id(BLANK)
        self.known: dict[str, bytes | None] = {}

    def learn(self, found: set[str]) -> None:
        """Encodes chunks; the model puts a blank before each, so one is taken off first, or its piece afterwards."""
        if len(self.known) > CACHED:
            self.known.clear()
        new = list(found - self.known.keys())
        encoded = self.model.encode([chunk[chunk[0] == " ":] for chunk in new], num_threads=1)
        for chunk, ids in zip(new, encoded):
            ids = [self.blank] if chunk == " " else ids if chunk[0] == " " else ids[1:]
            same = b"".join(map(self.bytes.__getitem__, ids)) == chunk.encode()
            self.known[chunk] = np.array(ids, "<u4").tobytes() if same else None

    def encode(self, texts: list[str]) -> list[bytes]:
        """Each text's ids as 32-bit numbers; none where the pieces don't spell the text."""
        cut = [piece_chunks(text) if text else [] for text in texts]
        self.learn(set().union(*cut))
        ids = [[self.known[chunk] for chunk in own] for own in cut]
        return [b"" if None in own else b"".join(own) for own in ids]


@lru_cache(maxsize=2)
def _pieces(model: bytes) -> Pieces:
    return Pieces(model)


@lru_cache(maxsize=2)
def _token_lengths(ranks: bytes) -> np.ndarray:
    lengths = np.zeros(max(parse_ranks(ranks).values()) + 1, np.int64)
    for token, rank in parse_ranks(ranks).items():
        lengths[rank] = len(token)
    return lengths


def token_table(ids: list[bytes], lengths: np.ndarray) -> pd.DataFrame:
    """One row per token: its document in the batch, and where its bytes start and end in the joined texts."""
    joined = np.frombuffer(b"".join(ids), "<u4").astype(np.int64)
    ends = np.cumsum(lengths[joined])
    doc = np.repeat(np.arange(len(ids)), [len(x) // 4 for x in ids])
    return pd.DataFrame({"doc": doc, "start": ends - lengths[joined], "end": ends, "id": joined})


def overlaps(a: pd.DataFrame, b: pd.DataFrame) -> pd.DataFrame:
    """Row numbers ``a`` and ``b`` of all tokens of two tables that share bytes, and whether they end together."""
    left = pd.DataFrame({"doc": a["doc"], "start": a["start"], "a": np.arange(len(a))})
    right = pd.DataFrame({"doc": b["doc"], "start": b["start"], "b": np.arange(len(b))})
    covered = pd.merge_asof(left, right, on="start", by="doc")
    covering = pd.merge_asof(right, left, on="start", by="doc")
    later = b["start"].to_numpy()[covering["b"]] != a["start"].to_numpy()[covering["a"]]  # equal starts were found before
    first = np.concatenate([covered["a"], covering["a"][later]])
    second = np.concatenate([covered["b"], covering["b"][later]])
    return pd.DataFrame({"a": first, "b": second, "together": a["end"].to_numpy()[first] == b["end"].to_numpy()[second]})


def _joined_groups(ids: np.ndarray, last: np.ndarray) -> pa.Array:
    """The ids of each group, which ends with the token at ``last``, as text."""
    ends = pa.array(np.concatenate([[0], last + 1]), pa.int32())
    return pc.binary_join(pa.ListArray.from_arrays(ends, pa.array(ids).cast(pa.string())), ",")


def align_texts(texts: list[str | None], ranks: bytes, model: bytes) -> list[pa.Array]:
    """Per text: the numbers of tokens on both sides, the groups as text, and the links as pairs of ids."""
    pieces, known = _pieces(model), encoded_chunks(ranks)
    second = pieces.encode([" " + text if text else "" for text in texts])
    first = [b"".join(map(known.__getitem__, chunks(" " + text))) if ids else b"" for ids, text in zip(second, texts)]
    a, b = token_table(first, _token_lengths(ranks)), token_table(second, pieces.lengths)
    pairs = overlaps(a, b)
    links = pairs[pairs["together"]].sort_values("a")
    at_a, at_b = links["a"].to_numpy(), links["b"].to_numpy()
    a_ids, b_ids = a["id"].to_numpy(), b["id"].to_numpy()
    groups = pc.binary_join_element_wise(_joined_groups(a_ids, at_a), _joined_groups(b_ids, at_b), "|")
    ends = pa.array(np.concatenate([[0], np.cumsum(np.bincount(a["doc"].to_numpy()[at_a], minlength=len(texts)))]), pa.int32())
    return [pa.array([len(ids) // 4 for ids in first], pa.int64()), pa.array([len(ids) // 4 for ids in second], pa.int64()),
            pc.binary_join(pa.ListArray.from_arrays(ends, groups), ";"),
            pa.ListArray.from_arrays(ends, pa.array(a_ids[at_a] << 32 | b_ids[at_b]))]


def align_documents(docs: DataFrame, rank_file: str, piece_file: str) -> DataFrame:
    """One row per document: numbers of tokens, groups such as ``17,4|9;5|8,2`` (ids of both sides), and links.

    A link is the first side's id in the upper 32 bits and the second side's in the lower ones.  Texts that are null,
    empty or not spelled by their pieces have no tokens.
    """
    context = docs.sparkSession.sparkContext
    ranks, model = context.broadcast(read_ranks(rank_file)), context.broadcast(read_ranks(piece_file))

    def run(batches):
        for batch in batches:
            rows = zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist())
            for block in blocks(rows, BLOCK_CHARS, size_of=lambda row: len(row[1] or "")):
                ids, texts = zip(*block)
                yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), *align_texts(texts, ranks.value, model.value)],
                                                 names=["doc_id", "n_a", "n_b", "groups", "links"])

    return docs.select("doc_id", "text").mapInArrow(run, ALIGNED)


def link_table(links: DataFrame) -> DataFrame:
    """Per linked pair of ids: how many links have it, and whether no pair with the same second id has more."""
    counts = links.groupBy("link").agg(F.count("*").alias("links"))
    second = F.col("link").bitwiseAND(0xFFFFFFFF)
    most = counts.groupBy(second.alias("b")).agg(F.max("links").alias("most"))
    return counts.withColumn("b", second).join(most, "b").select("link", "links", (F.col("links") == F.col("most")).alias("best"))


def alignment_report(docs: DataFrame, rank_file: str, piece_file: str) -> DataFrame:
    """One row per document: its tokens, groups and links, and how common its links are in the whole corpus."""
    scratch = Scratch(docs.sparkSession)
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    aligned = scratch.store("aligned", align_documents(docs, rank_file, piece_file).select(
        F.expr("uuid()").alias("row"), "doc_id", "n_a", "n_b", F.size("links").cast("long").alias("n_links"),
        digest.alias("groups_sha256"), "links"))
    table = scratch.store("links", link_table(aligned.select(F.explode("links").alias("link"))))
    wanted = F.broadcast(table) if table.count() <= BROADCAST_LINKS else table
    sums = aligned.select("row", F.explode("links").alias("link")).join(wanted, "link").groupBy("row").agg(
        F.count_if("best").alias("n_best"), F.sum("links").alias("count_sum"))
    none = F.lit(0).cast("long")
    return aligned.drop("links").join(sums, "row", "left").select(
        "doc_id", "n_a", "n_b", F.col("n_links").alias("n_groups"), "n_links", F.coalesce("n_best", none).alias("n_best"),
        F.coalesce("count_sum", none).alias("count_sum"), "groups_sha256")
