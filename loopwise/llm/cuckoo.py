"""A cuckoo filter over 64-bit keys that takes and removes many keys at a time."""

from __future__ import annotations

import numpy as np

SLOTS = 4
FULL = 0.85


def empty(keys: int) -> np.ndarray:
    """A table with room for ``keys`` keys: one row per bucket, 0 for a free slot."""
    buckets = 1 << max(4, int(np.ceil(np.log2(max(keys, 1) / (SLOTS * FULL)))))
    return np.zeros((buckets, SLOTS), np.uint16)


def _places(table: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    marks = np.maximum(keys >> np.uint64(48), np.uint64(1)).astype(np.uint16)
    return marks, (keys & np.uint64(len(table) - 1)).astype(np.int64)


def _other(table: np.ndarray, marks: np.ndarray, buckets: np.ndarray) -> np.ndarray:
    return buckets ^ ((marks.astype(np.int64) * 0x5BD1E995) & (len(table) - 1))


def contains(table: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """True for every key put in, and for about one other key in eight thousand."""
    marks, one = _places(table, keys)
    two = _other(table, marks, one)
    return (table[one] == marks[:, None]).any(axis=1) | (table[two] == marks[:, None]).any(axis=1)


def insert(table: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Put ``keys`` into the table and return it."""
    marks, buckets = _places(table, keys)
    chance = np.random.default_rng(len(keys))
    for turn in range(500):
        if not len(marks):
            return table
        order = np.argsort(buckets, kind="stable")
        marks, buckets = marks[order], buckets[order]
        place = np.arange(len(marks)) - np.searchsorted(buckets, buckets)
        free = np.cumsum(table[buckets] == 0, axis=1)
        fits = place < free[:, -1]
        slot = (free == (place + 1)[:, None]).argmax(axis=1)
        table[buckets[fits], slot[fits]] = marks[fits]
        marks, buckets, place = marks[~fits], buckets[~fits], place[~fits]
        if turn and len(marks):
            # One key per full bucket takes the slot of an older one, which moves on.
            first = np.flatnonzero(np.append(True, buckets[1:] != buckets[:-1]))
            at = chance.integers(0, SLOTS, len(first))
            old = table[buckets[first], at].copy()
            table[buckets[first], at] = marks[first]
            marks[first] = old
        buckets = _other(table, marks, buckets)
    raise OverflowError("the filter is too full")


def remove(table: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Take out keys that were put in before, one slot for each."""
    marks, one = _places(table, keys)
    two = _other(table, marks, one)
    for mark, *buckets in zip(marks.tolist(), one.tolist(), two.tolist(), strict=True):
        for bucket in buckets:
            held = np.flatnonzero(table[bucket] == mark)
            if len(held):
                table[bucket, held[0]] = 0
                break
    return table
