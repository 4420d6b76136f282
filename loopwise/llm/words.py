"""Words and word shingles of whole texts as 64-bit hashes, for many texts at once.

A word is a run of bytes other than space, tab, newline, vertical tab, form
feed and carriage return, so words can be found in UTF-8 without decoding it.
Every function works on blocks of about a megabyte, which keeps the temporary
arrays small whatever the batch holds; a longer text forms a block by itself
and is never cut.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

WORD = r"[^\x20\x09-\x0D]+"
BLOCK_BYTES = 1 << 20

_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_SOLID = np.ones(256, bool)
_SOLID[[9, 10, 11, 12, 13, 32]] = False
LETTERS = np.zeros(256, bool)
LETTERS[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = True
_EXACT = np.arange(1, 257, dtype=np.uint64)
_LOWER = _EXACT.copy()
_LOWER[65:91] += np.uint64(32)
_POWERS: dict[str, np.ndarray] = {}


class Block(NamedTuple):
    """Consecutive texts of a column: row numbers, bytes, text offsets, and the words with their offsets per text."""

    first: int
    data: np.ndarray
    texts: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    words: np.ndarray


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 bits."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(name: str, base: np.uint64, n: int) -> np.ndarray:
    have = _POWERS.get(name)
    if have is None or len(have) < n:
        steps = np.full(max(n, BLOCK_BYTES + 1), base, np.uint64)
        steps[0] = 1
        have = np.multiply.accumulate(steps)
        if n <= BLOCK_BYTES + 1:
            _POWERS[name] = have
    return have[:n]


def blocks(column: pa.Array | pa.ChunkedArray, solid: np.ndarray = _SOLID) -> Iterator[Block]:
    """Cut a text column into blocks and find the words; a null counts as an empty text.

    ``solid`` marks the bytes that words are made of; with ``LETTERS`` these are
    ASCII letters and digits and all that lies outside ASCII.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = column.fill_null("")
    if not len(column):
        return
    kind = np.int64 if pa.types.is_large_string(column.type) else np.int32
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, kind)[column.offset:column.offset + len(column) + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        stop = max(row + 1, int(np.searchsorted(offsets, offsets[row] + BLOCK_BYTES, "right")) - 1)
        part = data[offsets[row]:offsets[stop]]
        yield _find_words(row, part, offsets[row:stop + 1] - offsets[row], solid)
        row = stop


def _find_words(first: int, data: np.ndarray, texts: np.ndarray, of: np.ndarray) -> Block:
    solid = np.zeros(len(data) + 2, bool)
    solid[1:-1] = of[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[texts] = True
    starts = np.flatnonzero(solid[1:] & (~solid[:-1] | edge))
    ends = np.flatnonzero(solid[:-1] & (~solid[1:] | edge))
    return Block(first, data, texts, starts, ends, np.searchsorted(starts, texts))


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, lower: bool = False) -> np.ndarray:
    """A 64-bit hash of each span of bytes, with A-Z read as a-z if ``lower``."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((_LOWER if lower else _EXACT)[data] * _powers("up", _BASE, len(data)), out=sums[1:])
    return mix((sums[ends] - sums[starts]) * _powers("down", _BASE_INVERSE, len(data) + 1)[starts])


def word_hashes(block: Block, lower: bool = False) -> np.ndarray:
    return span_hashes(block.data, block.starts, block.ends, lower)


def window_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """A hash of each run of ``size`` neighbours; the order of the neighbours counts."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    out = np.zeros(n, np.uint64)
    for i in range(size):
        out = out * _BASE + hashes[i:i + n]
    return mix(out)


def shingle_sets(block: Block, size: int = 5) -> Iterator[np.ndarray]:
    """Per text of the block: its distinct shingles of ``size`` lower-cased words, sorted.

    A text with fewer words has its whole sequence as the only shingle, and a
    text without words has none.
    """
    hashes = word_hashes(block, lower=True)
    windows = window_hashes(hashes, size)
    for a, b in zip(block.words[:-1].tolist(), block.words[1:].tolist(), strict=True):
        if b - a >= size:
            found = np.sort(windows[a:b - size + 1])
            keep = np.empty(len(found), bool)
            keep[0] = True
            np.not_equal(found[1:], found[:-1], out=keep[1:])
            yield found[keep]
        else:
            yield window_hashes(hashes[a:b], b - a) if b > a else np.zeros(0, np.uint64)
