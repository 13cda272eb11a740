"""Finding credentials in whole texts: fixed patterns, and a small character network for what they miss.

The network reads every long token that holds a digit, with the characters
around it.  It learns from labelled findings in a random sample of the texts:
what the fixed patterns call secrets and made-up credentials of other shapes,
against other long tokens.  Half of the time the words in
front are hidden, so that it also learns what a secret itself looks like.  Its
scores are calibrated on held-out findings, and the threshold is the highest
one that still finds the required share of them.
"""

from __future__ import annotations

import hashlib
import random
import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{32,}")
TOKEN = re.compile(r"[A-Za-z0-9+/_=-]{16,}")
_HINTS = ("passw", "secret", "token", "api")
KINDS = ("assign", "access", "hex", "model")

BEFORE, INSIDE, WIDTH, FILTERS = 16, 40, 5, 16
#: Character classes the network tells apart: a-f, other lower case, upper case, digits, each kind of mark, the rest.
_CLASSES = ("abcdef", "ghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", "+/_-", "=:", "\"'", " \n\t", ".,;")
_CODE = np.full(256, len(_CLASSES), np.int64)
for _number, _members in enumerate(_CLASSES):
    _CODE[[ord(c) for c in _members]] = _number
_INPUTS = len(_CLASSES) + 1


def base_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, kind number, end) of the fixed patterns' findings, in order.

    Hexadecimal and access keys are long tokens themselves, so only those are searched.
    """
    found = []
    low = text.lower()
    if any(hint in low for hint in _HINTS):
        found += [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 8]
    for token in TOKEN.finditer(text):
        found += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text, *token.span()) if m.end() - m.start() >= 16]
        found += [(m.start(), 2, m.end()) for m in HEX.finditer(text, *token.span())]
    return sorted(found)


def candidates(text: str) -> list[tuple[int, int]]:
    """Every long token with a digit."""
    return [m.span() for m in TOKEN.finditer(text) if any(c.isdigit() for c in m[0])]


def windows(text: str, start: int, end: int) -> list[str]:
    """The token with its context, in windows that together show all of it."""
    return [text[max(0, at - BEFORE):at].rjust(BEFORE) + text[at:at + INSIDE].ljust(INSIDE)
            for at in range(start, end, INSIDE)]


def _one_hot(texts: list[str]) -> np.ndarray:
    codes = _CODE[np.frombuffer("".join(texts).encode("latin-1", "replace"), np.uint8)].reshape(len(texts), -1)
    return np.eye(_INPUTS, dtype=np.float32)[codes]


@dataclass
class Network:
    """One convolution over characters, the strongest response of each filter, and a logistic output."""

    filters: np.ndarray
    bias: np.ndarray
    weights: np.ndarray
    offset: float = 0.0
    scale: float = 1.0
    shift: float = 0.0
    threshold: float = 1.0

    def _responses(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        seen = np.lib.stride_tricks.sliding_window_view(_one_hot(texts), WIDTH, axis=1)
        seen = seen.reshape(len(texts), -1, WIDTH * _INPUTS)
        return seen, seen @ self.filters + self.bias

    def logits(self, texts: list[str]) -> np.ndarray:
        parts = [np.maximum(self._responses(texts[i:i + 512])[1].max(axis=1), 0) @ self.weights + self.offset
                 for i in range(0, len(texts), 512)]
        return np.concatenate(parts) if parts else np.zeros(0)

    def scores(self, texts: list[str]) -> np.ndarray:
        """Calibrated probabilities."""
        return 1 / (1 + np.exp(-np.clip(self.scale * self.logits(texts) + self.shift, -30, 30)))

    def learn(self, texts: list[str], labels: np.ndarray, rate: float) -> None:
        """One step down the gradient of the logistic loss."""
        seen, out = self._responses(texts)
        top = out.argmax(axis=1)
        best = np.take_along_axis(out, top[:, None], axis=1)[:, 0]
        held = np.maximum(best, 0)
        error = (1 / (1 + np.exp(-np.clip(held @ self.weights + self.offset, -30, 30))) - labels) / len(texts)
        back = error[:, None] * self.weights * (best > 0)
        where = np.take_along_axis(seen, top[:, :, None], axis=1)
        self.filters -= rate * np.einsum("nfi,nf->if", where, back)
        self.bias -= rate * back.sum(axis=0)
        self.weights -= rate * (held.T @ error)
        self.offset -= rate * error.sum()


def train(findings: list[tuple[str, int]], recall: float = 0.95, epochs: int = 30, seed: int = 7) -> Network | None:
    """Learns from (window, label) pairs; none if either label has fewer than 20 of them."""
    labels = np.array([label for _, label in findings], np.float32)
    if min((labels == 1).sum(), (labels == 0).sum()) < 20:
        return None
    rng = np.random.default_rng(seed)
    texts = [" " * BEFORE + t[BEFORE:] if hide else t for (t, _), hide in zip(findings, rng.random(len(findings)) < 0.5)]
    order = rng.permutation(len(texts))
    held, fit = order[:len(order) // 4], order[len(order) // 4:]
    net = Network(rng.normal(0, 0.3, (WIDTH * _INPUTS, FILTERS)).astype(np.float32), np.zeros(FILTERS, np.float32),
                  rng.normal(0, 0.3, FILTERS).astype(np.float32))
    for _ in range(epochs):
        rng.shuffle(fit)
        for part in np.array_split(fit, -(-len(fit) // 64)):
            net.learn([texts[i] for i in part], labels[part], 0.3)
    logits, truth = net.logits([texts[i] for i in held]), labels[held]
    for _ in range(500):
        error = 1 / (1 + np.exp(-np.clip(net.scale * logits + net.shift, -30, 30))) - truth
        net.scale -= 0.1 * float((error * logits).mean())
        net.shift -= 0.1 * float(error.mean())
    positive = np.sort(net.scores([texts[i] for i, t in zip(held, truth) if t == 1]))
    if len(positive):
        net.threshold = float(positive[int((1 - recall) * len(positive))])
    return net


_MIXED = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789"
#: Alphabet, least and greatest length, and what the secret starts with.
SHAPES = ((_MIXED, 20, 48, ("",)), (_MIXED + "+/", 32, 64, ("",)), (_MIXED + "_-", 24, 60, ("sk_", "ghp_", "key-", "eyJ")),
          ("ABCDEF0123456789", 32, 64, ("",)), ("ABCDEFGHIJKLMNOPQRSTUVWXYZ234567", 16, 40, ("",)))


def made_up_secret(rng: random.Random) -> str:
    """A random credential of a common shape.  It opens nothing."""
    letters, least, most, starts = rng.choice(SHAPES)
    return rng.choice(starts) + "".join(rng.choices(letters, k=rng.randint(least, most))) + rng.choice("0123456789")


def harmless_token(rng: random.Random, words: list[str]) -> str:
    """A long token with digits that is no secret: a number, or a name made of the text's own words."""
    if rng.random() < 0.4:
        return "".join(rng.choices("0123456789", k=rng.randint(16, 24)))
    parts = [rng.choice(words) for _ in range(6)]
    return (rng.choice("-_/").join(parts) + str(rng.randint(1, 2030)))[-rng.randint(20, 60):]


def labelled_findings(docs: DataFrame, sample: int = 3000) -> list[tuple[str, int]]:
    """Labelled windows from about ``sample`` random documents, to train on.

    Each document gives up to ten of its own long tokens, labelled by whether
    a fixed pattern calls them secrets, and is set two made-up tokens: a
    secret that no fixed pattern knows, and a harmless one.
    """

    def run(batches):
        for batch in batches:
            rows = []
            for text, key in zip(batch["text"].to_pylist(), batch["key"].to_pylist()):
                rng, spans, own = random.Random(key), base_spans(text), candidates(text)
                for start, end in rng.sample(own, min(len(own), 10)):
                    rows.append((windows(text, start, end)[0], int(any(a < end and start < b for a, _, b in spans))))
                words = re.findall(r"[A-Za-z]+", text) or ["none"]
                for label, token in ((1, made_up_secret(rng)), (0, harmless_token(rng, words))):
                    at = text.find(" ", rng.randrange(len(text))) + 1
                    rows.append((windows(f"{text[:at]}{token} {text[at:]}", at, at + len(token))[0], label))
            shown, labels = zip(*rows) if rows else ((), ())
            yield pa.RecordBatch.from_arrays([pa.array(shown, pa.string()), pa.array(labels, pa.int32())],
                                             names=["shown", "label"])

    count = max(docs.count(), 1)
    key = F.xxhash64("doc_id", "text")
    chosen = docs.filter((F.col("text") != "") & (F.pmod(key, F.lit(1 << 30)) < sample * (1 << 30) // count))
    rows = chosen.select("text", key.alias("key")).mapInArrow(run, "shown string, label int").collect()
    return sorted((row["shown"], row["label"]) for row in rows)


def find_secrets(docs: DataFrame, network: Network | None = None) -> DataFrame:
    """One row per document with its findings: kind, start, exclusive end (code points) and score.

    Findings of the fixed patterns always stay, with score 1.  The network adds
    the tokens that it scores at its threshold or higher and that no fixed
    finding overlaps.  A null text counts as empty.
    """
    shared = docs.sparkSession.sparkContext.broadcast(network)

    def run(batches):
        net = shared.value
        for batch in batches:
            texts = [text or "" for text in batch["text"].to_pylist()]
            found, shown, owners = [], [], []
            for number, text in enumerate(texts):
                spans = base_spans(text)
                found.append([(a, kind, b, 1.0) for a, kind, b in spans])
                for start, end in candidates(text) if net else ():
                    if not any(a < end and start < b for a, _, b in spans):
                        parts = windows(text, start, end)
                        shown += parts
                        owners += [(number, start, end)] * len(parts)
            if shown:
                best: dict[tuple[int, int, int], float] = {}
                for owner, score in zip(owners, net.scores(shown).tolist()):
                    best[owner] = max(score, best.get(owner, 0.0))
                for (number, start, end), score in best.items():
                    if score >= net.threshold:
                        found[number].append((start, 3, end, score))
            rows = [[{"kind": KINDS[kind], "start": a, "end": b, "score": score} for a, kind, b, score in sorted(spans)]
                    for spans in found]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(rows, kind_list)], names=["doc_id", "secrets"])

    kind_list = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()),
                                    ("score", pa.float64())]))
    return docs.select("doc_id", "text").mapInArrow(
        run, "doc_id bigint, secrets array<struct<kind:string,start:int,end:int,score:double>>")


def secrets_report(docs: DataFrame) -> DataFrame:
    """One row per document: counts of the fixed patterns, a digest of their spans, and all spans as text."""
    found = find_secrets(docs, train(labelled_findings(docs)))

    def joined(spans):
        return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")

    def count(kind):
        return F.size(F.filter("secrets", lambda x: x["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select(
        "doc_id", count("assign"), count("access"), count("hex"),
        F.sha2(joined(F.filter("secrets", lambda x: x["kind"] != "model")), 256).alias("base_sha256"),
        joined(F.col("secrets")).alias("spans"))


def digest(spans: list[tuple[int, int, int]]) -> str:
    """The digest that :func:`secrets_report` gives for these findings of the fixed patterns."""
    return hashlib.sha256(",".join(f"{KINDS[kind]}:{a}:{b}" for a, kind, b in spans).encode()).hexdigest()
