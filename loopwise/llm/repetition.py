"""Quality rules on repetition inside a document, from a suffix array over its words.

The suffixes of a text in sorted order put repeats next to each other: the
longest common prefix with a neighbour is the longest repeat that starts at a
word.  The spans of all maximal repeats are united, and a document fails if
they cover too much of it or if one of them is too long.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loopwise.llm.words import Block, blocks, mix, span_hashes, word_hashes
from loopwise.llm.work import map_batches
from loopwise.sources.tables import read_table

_SYMBOL = np.zeros(256, np.int64)
_SYMBOL[list(b"#*$%&|<>")] = 1
_COLUMNS = ["id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "repeat_cover", "longest_repeat", "repeats"]
_SCHEMA = ("id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
           "repeat_cover double, longest_repeat long, repeats array<struct<first:int,end:int>>")


def longest_repeats(words: np.ndarray, texts: np.ndarray) -> np.ndarray:
    """For each word, the length of the longest run from it that also starts at another word of its text.

    ``texts`` holds the offset of each text's first word and the total.  The
    suffix array comes from prefix doubling, in which only suffixes that still
    have an equal are sorted again.
    """
    n = len(words)
    if n < 2:
        return np.zeros(n, np.int64)
    sizes = np.diff(texts)
    text = np.repeat(np.arange(len(sizes)), sizes)
    stop = np.repeat(texts[1:], sizes)
    keys = mix(words ^ mix(text.astype(np.uint64)))
    order = np.argsort(keys, kind="stable")
    fresh = np.append(True, keys[order][1:] != keys[order][:-1])
    place = np.arange(n)
    rank = np.full(n + 1, -1)
    rank[order] = np.maximum.accumulate(np.where(fresh, place, 0))
    levels, step = [rank.copy()], 1
    while True:
        open_ = np.flatnonzero(~fresh | np.append(~fresh[1:], False))
        if not len(open_):
            break
        at = order[open_]
        beyond = at + step
        second = np.where(beyond < stop[at], rank[np.minimum(beyond, n)] + 1, 0)
        key = rank[at] * (n + 1) + second
        sort = np.argsort(key, kind="stable")
        at, key = at[sort], key[sort]
        order[open_] = at
        fresh[open_] = np.append(True, key[1:] != key[:-1])
        rank[at] = np.maximum.accumulate(np.where(fresh[open_], open_, 0))
        levels.append(rank.copy())
        step *= 2
    one, two, common = order[:-1].copy(), order[1:].copy(), np.zeros(n - 1, np.int64)
    for level in range(len(levels) - 1, -1, -1):
        same = levels[level][one] == levels[level][two]
        grow = same * (1 << level)
        common += grow
        one += grow
        two += grow
    out = np.zeros(n, np.int64)
    out[order[:-1]] = common
    out[order[1:]] = np.maximum(out[order[1:]], common)
    return out


def _covered(starts: np.ndarray, lengths: np.ndarray, n: int) -> np.ndarray:
    depth = np.bincount(starts, minlength=n + 1) - np.bincount(starts + lengths, minlength=n + 1)
    return np.cumsum(depth[:n]) > 0


def _per_text(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    sums = np.append(0, np.cumsum(values))
    return sums[offsets[1:]] - sums[offsets[:-1]]


def _repeated_lines(block: Block) -> np.ndarray:
    breaks = np.flatnonzero(block.data == 10)
    starts = np.sort(np.concatenate([block.texts[:-1], breaks + 1]))
    ends = np.sort(np.concatenate([block.texts[1:], breaks]))
    text = np.searchsorted(block.texts, starts, "right") - 1
    text = np.where(ends < starts, 0, text)
    filled = np.searchsorted(block.starts, ends) > np.searchsorted(block.starts, starts)
    starts, ends, text = starts[filled], ends[filled], text[filled]
    keys = mix(span_hashes(block.data, starts, ends) ^ mix(text.astype(np.uint64)))
    _, first = np.unique(keys, return_index=True)
    n = len(block.texts) - 1
    return np.bincount(text, minlength=n) - np.bincount(text[first], minlength=n)


def measure(block: Block, min_repeat: int) -> list[pa.Array]:
    """The figures of each text of a block, in the order of the result's columns after the id."""
    n, offsets = len(block.words) and len(block.starts), block.words
    counts = np.diff(offsets)
    letters = np.append(0, np.cumsum((block.data & 0xC0) != 0x80))
    chars = _per_text(letters[block.ends] - letters[block.starts], offsets)
    repeat = longest_repeats(word_hashes(block), offsets)
    threes = np.flatnonzero(repeat >= 3)
    long_ = np.flatnonzero(repeat >= min_repeat)
    cover = _covered(long_, repeat[long_], n)
    longest = np.zeros(len(counts), np.int64)
    filled = np.flatnonzero(counts)
    if len(filled):
        longest[filled] = np.maximum.reduceat(repeat, offsets[filled])
    # Runs of covered words, cut where a text ends.
    edge = np.zeros(n + 1, bool)
    edge[offsets] = True
    begins = np.flatnonzero(cover & (~np.append(False, cover[:-1])[:n] | edge[:n]))
    stops = np.flatnonzero(cover & (~np.append(cover[1:], False)[:n] | edge[1:])) + 1
    base = offsets[np.searchsorted(offsets, begins, "right") - 1]
    spans = pa.StructArray.from_arrays([pa.array((begins - base).astype(np.int32)), pa.array((stops - base).astype(np.int32))],
                                       ["first", "end"])
    return [pa.array(x) for x in (
        counts, chars, _per_text(_SYMBOL[block.data], block.texts), _repeated_lines(block),
        _per_text(_covered(threes, np.full(len(threes), 3), n), offsets),
        _per_text(cover, offsets) / np.maximum(counts, 1), longest)] + [
        pa.ListArray.from_arrays(pa.array(np.searchsorted(begins, offsets).astype(np.int32)), spans)]


def _measured(min_repeat: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch.column(1)):
                found = measure(block, min_repeat)
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(block.first, len(found[0])), *found], _COLUMNS)
    return run


def repetition_rules(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", min_words: int = 50,
                     min_repeat: int = 8, max_cover: float = 0.4, max_repeat: int = 150) -> DataFrame:
    """Judge each document by how much of it repeats.

    Returns one row per input row: ``doc_id``, the counts ``n_words``,
    ``word_chars``, ``n_symbols``, ``n_dup_lines`` (lines equal to an earlier
    one) and ``n_repeat_words`` (words in three-word windows found twice),
    ``base_failed`` (under ``min_words`` words, or more than half of them in
    such windows), ``kept``, ``repeat_cover`` (share of words inside repeats of
    ``min_repeat`` words or more), ``longest_repeat`` in words, and ``repeats``,
    the united spans as word positions.

    ``kept`` needs a document that passes the base rules, has at most
    ``max_cover`` of its words in repeats and no repeat over ``max_repeat``.
    Null and empty texts have no words and fail.  Ids may be null or repeated.
    """
    rows = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).cast("string").alias("text"))
    found = map_batches(rows, _measured(min_repeat), _SCHEMA)
    failed = (F.col("n_words") < min_words) | (F.col("n_repeat_words") * 100 > F.col("n_words") * 50)
    return found.withColumn("base_failed", failed).select(
        F.col("id").alias("doc_id"), "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        (~F.col("base_failed") & (F.col("repeat_cover") <= max_cover) & (F.col("longest_repeat") <= max_repeat)).alias("kept"),
        "repeat_cover", "longest_repeat", "repeats")


def repetitive_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its repetition figures and the verdict."""
    return repetition_rules(read_table(spark, data_dir, "documents"))
