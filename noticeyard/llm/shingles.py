"""Hashes of words and word shingles of whole texts, computed as arrays.

Words are runs of bytes other than blank, tab and line breaks; A-Z count as
a-z.  A word's hash is a polynomial in its bytes, taken from running sums, so
the cost per byte is a few array operations whatever the words are.
"""

from __future__ import annotations

import numpy as np

_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_BYTES = np.random.default_rng(7).integers(0, 1 << 64, 256, dtype=np.uint64)
_BASE = 0x9E3779B97F4A7C15
_powers = {base: np.ones(1, np.uint64) for base in (_BASE, pow(_BASE, -1, 1 << 64))}


def _power(base: int, n: int) -> np.ndarray:
    """The powers 0 to n - 1 of ``base`` modulo 2^64."""
    if len(_powers[base]) < n:
        steps = np.full(max(n, 1 << 16), base, np.uint64)
        steps[0] = 1
        _powers[base] = np.cumprod(steps)
    return _powers[base][:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads every input bit over all 64 bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def words(text: str | None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, first byte and end byte of each word of the UTF-8 text."""
    data = np.frombuffer((text or "").encode().lower(), np.uint8)
    edges = np.flatnonzero(np.diff(_SPACE[data], prepend=True, append=True))
    start, end = edges[::2], edges[1::2]
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_BYTES[data] * _power(_BASE, len(data)))])
    back = _power(pow(_BASE, -1, 1 << 64), len(data) + 1)
    return mix((sums[end] - sums[start]) * back[start]), start, end


def shingles(hashes: np.ndarray, size: int) -> np.ndarray:
    """A hash for every run of ``size`` words; fewer words make one shingle, no words none."""
    if not len(hashes):
        return hashes
    n = max(len(hashes) - size + 1, 1)
    out = np.full(n, min(len(hashes), size), np.uint64)
    for i in range(min(size, len(hashes))):
        out = mix(out + hashes[i:i + n])
    return out


def byte_runs(data: np.ndarray, size: int) -> np.ndarray:
    """A hash for the ``size`` bytes from each place on."""
    if len(data) < size:
        return np.zeros(0, np.uint64)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_BYTES[data] * _power(_BASE, len(data)))])
    return mix((sums[size:] - sums[:-size]) * _power(pow(_BASE, -1, 1 << 64), len(data))[:len(data) - size + 1])


def byte_spans(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A hash for the bytes from each ``start`` to its ``end``."""
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_BYTES[data] * _power(_BASE, len(data)))])
    return mix((sums[end] - sums[start]) * _power(pow(_BASE, -1, 1 << 64), len(data) + 1)[start])
