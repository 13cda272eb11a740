"""Suffix arrays by two-stage sorting: some suffixes are sorted, and those put the others in order."""

from __future__ import annotations

import numpy as np


def eight_bytes(text: np.ndarray) -> np.ndarray:
    """For each place, its byte and the next seven as one number; zeros follow the end."""
    numbers = np.zeros(len(text) + 8, np.uint64)
    numbers[:len(text)] = text
    for width in (1, 2, 4):
        numbers[:-width] = numbers[:-width] << np.uint64(8 * width) | numbers[width:]
    return numbers


def is_smaller_than_next(text: np.ndarray) -> np.ndarray:
    """Whether each suffix is smaller than the one that starts a place later; the last one counts as smaller."""
    n = len(text)
    rises = np.append(text[:-1] < text[1:], True)
    differs = np.append(text[:-1] != text[1:], True)
    return rises[np.minimum.accumulate(np.where(differs, np.arange(n), n)[::-1])[::-1]]


def sort_directly(places: np.ndarray, numbers: np.ndarray, depth: int) -> np.ndarray:
    """``places`` in the order of the bytes that follow them, at least ``depth`` of them; equal ones stay in order."""
    order = places[np.argsort(numbers[places], kind="stable")]
    first = np.append(True, numbers[order[1:]] != numbers[order[:-1]])  # of a group that is equal so far
    for done in range(8, depth, 8):
        tied = np.flatnonzero(~(first & np.append(first[1:], True)))
        if not len(tied):
            break
        group, key = np.cumsum(first)[tied], numbers[np.minimum(order[tied] + done, len(numbers) - 1)]
        sorted_ = np.lexsort((key, group))
        order[tied], key = order[tied][sorted_], key[sorted_]
        first[tied[1:]] |= key[1:] != key[:-1]
    return order


def suffix_array(text: np.ndarray, depth: int) -> np.ndarray:
    """The places of a text, ordered by at least the ``depth`` bytes that follow.  The text ends with a 0.

    Only suffixes smaller than their successor are sorted.  A scan over the
    buckets of equal first bytes then meets the others in order: whenever a
    suffix is placed, the one before it is next in its own bucket.
    """
    smaller = is_smaller_than_next(text)
    placed = sort_directly(np.flatnonzero(smaller & (text > 0)), eight_bytes(text), depth)
    ends = np.searchsorted(text[placed], np.arange(257))
    waiting: list[list[np.ndarray]] = [[] for _ in range(256)]
    buckets = []
    for byte in range(256):
        induced = waiting[byte]
        new = np.concatenate(induced) if induced else np.zeros(0, np.int64)
        bucket = [new]
        while len(new):  # a run of one byte places its own suffixes, one after the other
            before = new[new > 0] - 1
            new = before[~smaller[before] & (text[before] == byte)]
            bucket.append(new)
        bucket.append(np.flatnonzero(text == 0) if byte == 0 else placed[ends[byte]:ends[byte + 1]])
        whole = np.concatenate(bucket)
        buckets.append(whole)
        before = whole[whole > 0] - 1
        before = before[~smaller[before] & (text[before] > byte)]
        before = before[np.argsort(text[before], kind="stable")]
        cuts = np.flatnonzero(np.diff(text[before])) + 1
        for part in np.split(before, cuts) if len(before) else []:
            waiting[text[part[0]]].append(part)
    return np.concatenate(buckets)


def adjacent_equal(order: np.ndarray, text: np.ndarray, length: int) -> np.ndarray:
    """For neighbours in ``order``, whether at least ``length`` (8 or more) bytes of both are equal."""
    numbers = eight_bytes(text)
    equal = np.ones(max(len(order) - 1, 0), bool)
    for at in (*range(0, length - 8, 8), length - 8):
        shifted = numbers[order + at]
        equal &= shifted[1:] == shifted[:-1]
    return equal
