"""Language identification by words, with character n-grams for words the model has not seen.

A known word adds its log frequency in each language.  An unseen word falls
back to its longest known character n-grams: those of five letters, else of
four, down to single letters.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_ASCII_WORD, _WORD = re.compile(r"[a-z]+"), regex.compile(r"\p{L}[\p{L}\p{M}]*+")
UNKNOWN = "und"
LONGEST = 5


def words_of(text: str | None) -> list[str]:
    """Runs of letters and the marks that combine with them, in lower case."""
    low = (text or "").lower()
    return _ASCII_WORD.findall(low) if low.isascii() else _WORD.findall(low)


def held_out(doc_id):
    """A fifth of the documents, by a checksum of their id, is never learned from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def _grams(word: str, size: int) -> list[str]:
    padded = f"^{word}$"
    return [padded[i:i + size] for i in range(len(padded) - size + 1)]


class LanguageModel:
    """Log frequencies per language of words and of n-grams."""

    def __init__(self, counts: dict[str, Counter]):
        self.languages = sorted(language for language, seen in counts.items() if seen)
        self.words = self._table([counts[x] for x in self.languages])
        self.grams = {}
        for size in range(1, LONGEST + 1):
            seen = []
            for language in self.languages:
                found: Counter = Counter()
                for word, count in counts[language].items():
                    for gram in _grams(word, size):
                        found[gram] += count
                seen.append(found)
            self.grams[size] = self._table(seen)

    @staticmethod
    def _table(counts: list[dict[str, int]]) -> dict[str, np.ndarray]:
        keys = sorted(set().union(*counts)) if counts else []
        found = np.array([[seen.get(key, 0) for seen in counts] for key in keys]).reshape(len(keys), len(counts)) + 0.5
        return dict(zip(keys, np.log(found / found.sum(axis=0)).astype(np.float32)))

    def score(self, word: str) -> np.ndarray:
        if word in self.words:
            return self.words[word]
        for size in range(LONGEST, 0, -1):
            known = [self.grams[size][gram] for gram in _grams(word, size) if gram in self.grams[size]]
            if known:
                return np.mean(known, axis=0)
        return np.zeros(len(self.languages), np.float32)


def learn_languages(docs: DataFrame, per_language: int = 700) -> LanguageModel:
    """Learns from about ``per_language`` documents of each language, chosen by a hash of their id among those that
    have a language and are not held out."""
    known = docs.select("doc_id", "text", "lang").filter(F.col("lang").isNotNull() & ~held_out(F.col("doc_id")))
    sizes = {r["lang"]: r["count"] for r in known.groupBy("lang").count().collect()}
    share = F.lit(0.0)
    for language, count in sizes.items():
        share = F.when(F.col("lang") == language, per_language / count).otherwise(share)
    chosen = known.filter(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share * 1_000_000)

    def count(batches):
        seen: dict[str, Counter] = defaultdict(Counter)
        for batch in batches:
            for text, language in zip(batch["text"].to_pylist(), batch["lang"].to_pylist()):
                seen[language].update(words_of(text))
        rows = [(language, word, n) for language, words in seen.items() for word, n in words.items()]
        columns = zip(*rows) if rows else ((), (), ())
        yield pa.RecordBatch.from_arrays(
            [pa.array(c, t) for c, t in zip(columns, (pa.string(), pa.string(), pa.int64()))], names=["lang", "word", "n"])

    totals = (chosen.select("text", "lang").mapInArrow(count, "lang string, word string, n bigint")
              .groupBy("lang", "word").agg(F.sum("n").alias("n")))
    counts: dict[str, Counter] = defaultdict(Counter)
    for row in totals.toLocalIterator():
        counts[row["lang"]][row["word"]] = row["n"]
    return LanguageModel(counts)


class _Scores(dict):
    """Words to row numbers of their scores, filled on demand; starts afresh when large, which changes speed only."""

    def __init__(self, model: LanguageModel, most: int = 300_000):
        super().__init__()
        self.model = model
        self.rows = np.zeros((most, len(model.languages)), np.float32)

    def __missing__(self, word: str) -> int:
        self[word] = at = len(self)
        if at == len(self.rows):
            self.rows = np.concatenate([self.rows, np.zeros_like(self.rows)])
        self.rows[at] = self.model.score(word)
        return at


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """One row per document: the likeliest language and its probability.

    A text that is null or has no letter is ``und`` with score 0, and so is every text if nothing was learned.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches):
        own = shared.value
        scores = _Scores(own)
        for batch in batches:
            if len(scores) > 300_000:
                scores = _Scores(own)
            names, chances = [], []
            for text in batch["text"].to_pylist():
                words = words_of(text) if own.languages else []
                if not words:
                    names.append(UNKNOWN)
                    chances.append(0.0)
                    continue
                rows = np.fromiter(map(scores.__getitem__, words), np.int64, len(words))
                total = scores.rows[rows].sum(axis=0, dtype=np.float64)
                best = int(total.argmax())
                names.append(own.languages[best])
                chances.append(float(1 / np.exp(total - total[best]).sum()))
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(names, pa.string()), pa.array(chances, pa.float64())],
                names=["doc_id", "lang_pred", "score"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id bigint, lang_pred string, score double")


def predicted_languages(docs: DataFrame) -> DataFrame:
    """Learns from the documents that are not held out and predicts the language of all.

    A text that is null, empty or without letters is ``und``; repeated rows each get their own result.
    """
    found = identify_languages(docs, learn_languages(docs))
    return found.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")
