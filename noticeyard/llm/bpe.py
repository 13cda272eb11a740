"""Byte-level BPE: encoding whole texts by a table of merge ranks, and decoding.

Merges are picked from a queue of rank buckets.  A two-level bitmap marks the
buckets in use, so the lowest rank is two find-first-set steps away; a bucket
holds the positions of its pairs in the linked list of parts.  Entries that a
later merge outdated are skipped when they come up.  The cost of a merge hardly
depends on the length of the text, which suits very long runs of letters, and
lets many short pieces share one queue.
"""

from __future__ import annotations

import base64
import hashlib
import heapq
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

#: The split pattern that belongs to the rank files.
SPLIT = regex.compile(r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")
#: Cached chunks and pieces per Python worker; the cache starts afresh beyond it, which changes speed only.
CACHED = 800_000
#: Texts are encoded in blocks of about so many characters, and their unseen pieces in blocks of so many bytes.
TEXT_CHARS, MERGED_BYTES = 1_000_000, 100_000


def read_ranks(path: str) -> bytes:
    """The content of a rank file: one base64 token and its rank per line."""
    with open(path, "rb") as file:
        return file.read()


@lru_cache(maxsize=4)
def parse_ranks(content: bytes) -> dict[bytes, int]:
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, content.splitlines())}


class Merges:
    """The merge ranks by pair of ids, for every way to cut a token into two others."""

    def __init__(self, ranks: dict[bytes, int]):
        self.end = max(ranks.values()) + 1  # the id that stands after the last part of a piece
        self.single = np.array([ranks[bytes([byte])] for byte in range(256)])
        self.pairs: dict[int, int] = {}
        self.of_bytes = np.full(1 << 16, -1)
        for token, rank in ranks.items():
            if len(token) == 2:
                self.of_bytes[token[0] << 8 | token[1]] = rank
            for cut in range(1, len(token)):
                left, right = ranks.get(token[:cut]), ranks.get(token[cut:])
                if left is not None and right is not None:
                    self.pairs[left * (self.end + 1) + right] = rank


def encode_pieces(pieces: list[bytes], merges: Merges) -> list[list[int]]:
    """The ids of each piece of text: its lowest-ranked pair merges first, leftmost on ties.

    All pieces lie in one linked list of parts, in which no pair spans two
    pieces, and share one queue.  No piece may be empty.
    """
    data = np.frombuffer(b"".join(pieces), np.uint8).astype(np.int64)
    n, ranked, base = len(data), merges.pairs.get, merges.end + 1
    ends = np.cumsum([len(piece) for piece in pieces])
    starts = np.concatenate([[0], ends[:-1]])
    after, before, ranks = np.arange(1, n + 1), np.arange(-1, n), np.full(n + 1, -1)
    after[ends - 1] = before[starts] = n
    ranks[:n - 1] = merges.of_bytes[data[:-1] << 8 | data[1:]]
    ranks[ends - 1] = -1  # of the pair that starts here
    order = np.argsort(ranks, kind="stable")[np.count_nonzero(ranks < 0):]
    firsts = np.flatnonzero(np.diff(ranks[order], prepend=-1))
    buckets = {int(ranks[at[0]]): at.tolist() for at in np.split(order, firsts[1:]) if len(at)}
    words: dict[int, int] = {}
    for rank in buckets:
        words[rank >> 8] = words.get(rank >> 8, 0) | 1 << (rank & 255)
    used = sum(1 << high for high in words)
    ids = [*merges.single[data].tolist(), merges.end]
    after, before, current = after.tolist(), before.tolist(), ranks.tolist()

    def offer(rank: int, at: int) -> None:
        nonlocal used
        if rank in buckets:
            heapq.heappush(buckets[rank], at)
        else:
            buckets[rank] = [at]
            words[rank >> 8] = words.get(rank >> 8, 0) | 1 << (rank & 255)
            used |= 1 << (rank >> 8)

    while used:
        high = (used & -used).bit_length() - 1
        word = words[high]
        rank = high << 8 | (word & -word).bit_length() - 1
        bucket, lower = buckets[rank], False
        while bucket and not lower:
            i = heapq.heappop(bucket)
            if current[i] != rank:
                continue
            gone = after[i]
            current[gone] = -1
            ids[i] = rank
            after[i] = right = after[gone]
            before[right] = i
            left = before[i]
            current[i] = own = ranked(rank * base + ids[right], -1)
            current[left] = other = ranked(ids[left] * base + rank, -1)
            if own >= 0:
                offer(own, i)
                lower = own < rank
            if other >= 0:
                offer(other, left)
                lower = lower or other < rank
        if not bucket:
            del buckets[rank]
            words[high] &= ~(1 << (rank & 255))
            if not words[high]:
                used &= ~(1 << high)
    encoded = []
    for i in starts.tolist():
        own = []
        while i != n:
            own.append(ids[i])
            i = after[i]
        encoded.append(own)
    return encoded


def blocks(items: Iterable, size: int, size_of=len) -> Iterator[list]:
    """The items in order, in lists that end once their lengths add up to ``size``."""
    held, total = [], 0
    for item in items:
        held.append(item)
        total += size_of(item)
        if total >= size:
            yield held
            held, total = [], 0
    if held:
        yield held


#: White space other than blanks and line feeds.
_OTHER_SPACE = [chr(c) for c in (*range(9, 14), *range(28, 32), 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029,
                                 0x202F, 0x205F, 0x3000) if c != 10]


def chunks(text: str) -> list[str]:
    """Cuts a text, which may not be empty, before blanks and line breaks, where the split pattern always cuts too.

    Only runs of several white-space characters of any kind need the pattern's
    own look-ahead; texts that have them are cut before each run instead.
    """
    if (text[0] in " \n" or text[-1] in " \n" or any(x in text for x in ("\0", "  ", "\n\n", " \n", "\n "))
            or any(x in text for x in _OTHER_SPACE) and regex.search(r"\s\s|\s$", text)):
        return regex.findall(r"\s+\S*|\S+", text)
    return text.replace(" ", "\0 ").replace("\n", "\0\n").split("\0")


class ChunkCache(dict):
    """Chunk of text to what ``encode`` makes of its pieces; filled on demand."""

    def __init__(self, encode):
        super().__init__()
        self.encode = encode

    def __missing__(self, chunk: str):
        if len(self) >= CACHED:
            self.clear()
        self[chunk] = found = self.encode(chunk)
        return found


class Codec:
    """Encodes texts to ids, written as decimal text, and decodes them."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks, self.merges = ranks, Merges(ranks)
        self.tokens = {str(rank): token for token, rank in ranks.items()}
        self.known: dict[str, str] = {}  # ids of chunks and pieces

    def _learn(self, found: set[str]) -> None:
        """Encodes the chunks that are not known yet."""
        split = {chunk: SPLIT.findall(chunk) for chunk in found}
        merged = {}
        for piece in set().union(*split.values()) - self.known.keys():
            data = piece.encode()
            if data in self.ranks:
                self.known[piece] = str(self.ranks[data])
            else:
                merged[data] = piece
        for block in blocks(merged, MERGED_BYTES):
            for data, ids in zip(block, encode_pieces(block, self.merges)):
                self.known[merged[data]] = ",".join(map(str, ids))
        for chunk, pieces in split.items():
            self.known[chunk] = ",".join(map(self.known.__getitem__, pieces))

    def encode(self, texts: Iterable[str]) -> Iterator[str]:
        """Each text's ids joined by commas; nothing for an empty text."""
        for block in blocks(texts, TEXT_CHARS):
            cut = [chunks(text) if text else [] for text in block]
            if len(self.known) > CACHED:
                self.known.clear()
            self._learn({chunk for own in cut for chunk in own if chunk not in self.known})
            for own in cut:
                yield ",".join(map(self.known.__getitem__, own))

    def decode(self, ids: str) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids.split(","))) if ids else b""


@lru_cache(maxsize=2)
def codec(content: bytes) -> Codec:
    """One codec per Python worker and rank table, so its cache outlives a task."""
    return Codec(parse_ranks(content))


def encode_documents(docs: DataFrame, rank_file: str) -> DataFrame:
    """One row per document: its ids, their number, and the bytes they decode to.  A null text counts as empty."""
    shared = docs.sparkSession.sparkContext.broadcast(read_ranks(rank_file))

    def run(batches):
        own = codec(shared.value)
        for batch in batches:
            ids = list(own.encode(text or "" for text in batch["text"].to_pylist()))
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array([x.count(",") + 1 if x else 0 for x in ids], pa.int64()),
                 pa.array(ids, pa.string()), pa.array([own.decode(x) for x in ids], pa.binary())],
                names=["doc_id", "n_tokens", "ids", "decoded"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id bigint, n_tokens bigint, ids string, decoded binary")


def encoding_digests(docs: DataFrame, rank_file: str) -> DataFrame:
    """One row per document: the number of ids and digests of the ids and of the decoded bytes."""
    shared = docs.sparkSession.sparkContext.broadcast(read_ranks(rank_file))

    def run(batches):
        own = codec(shared.value)
        for batch in batches:
            rows = []
            for ids in own.encode(text or "" for text in batch["text"].to_pylist()):
                rows.append((ids.count(",") + 1 if ids else 0, hashlib.sha256(ids.encode()).hexdigest(),
                             hashlib.sha256(own.decode(ids)).hexdigest()))
            counts, digests, decoded = zip(*rows) if rows else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(counts, pa.int64()), pa.array(digests, pa.string()),
                 pa.array(decoded, pa.string())], names=["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return docs.select("doc_id", "text").mapInArrow(
        run, "doc_id bigint, n_tokens bigint, ids_sha256 string, decoded_sha256 string")
