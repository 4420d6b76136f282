"""Find benchmark items that leaked into documents, reworded ones included.

Documents are read in overlapping passages.  A randomised singular value
decomposition of the corpus's TF-IDF passages gives a latent space, in which
passages near a benchmark item are looked up by cosine.  The longest common
subsequence of words then decides, and for loose matches the item's answer has
to be there too.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loopwise.llm.words import LETTERS, Block, blocks, word_hashes
from loopwise.llm.work import map_batches, stored
from loopwise.sources.tables import read_table

STRIDE = 20  # words; a passage spans two strides
RANK, ITEMS_PER_RANK = 48, 8  # the latent space has a dimension for so many items, and RANK at least
BITS = 20
COMMON = 1e-4  # words that make up more of the corpus than this say little about an item
RAREST = 8  # words that an item keeps however common they are
SHORT = 8  # an item with fewer words counts only if they stand together and unreworded
ITEMS_AT_ONCE = 1_000
CHUNK = 1 << 15


class Item(NamedTuple):
    """A benchmark item: its length in words, the places of each word as bits, and those of the answer."""

    item_id: int
    length: int
    places: dict[int, int]
    answer_length: int
    answer: dict[int, int]


def _places(words: list[int]) -> dict[int, int]:
    places: dict[int, int] = {}
    for i, word in enumerate(words):
        places[word] = places.get(word, 0) | 1 << i
    return places


def common_subsequence(places: dict[int, int], length: int, words: list[int]) -> int:
    """The length of the longest common subsequence, with one step of whole-number arithmetic per word."""
    full = (1 << length) - 1
    open_ = full
    for word in words:
        if word in places:
            hit = open_ & places[word]
            open_ = (open_ + hit | open_ - hit) & full
    return length - open_.bit_count()


def _stretch(length: int) -> int:
    """Words over which a copy of an item may spread: half as many again, in steps, and none to spare for a short item."""
    return length + length // SHORT * SHORT // 2


def best_stretch(item: Item, words: list[int], least: float) -> tuple[float, float]:
    """The greatest shares of an item's words, and of its answer's, that stand in order within a stretch of ``words``.

    Words that lie far apart aren't a copy, however well they fit.  Stretches
    are tried only if all ``words`` together reach ``least``.
    """
    share = common_subsequence(item.places, item.length, words) / item.length
    if share < least:
        return share, 0.0
    size, best = _stretch(item.length), (0.0, 0.0)
    last = max(0, len(words) - size)
    for start in range(last + 1):
        if start in (0, last) or words[start] in item.places:
            part = words[start:start + size]
            found = common_subsequence(item.places, item.length, part) / item.length
            if found > best[0]:
                best = found, common_subsequence(item.answer, item.answer_length, part) / item.answer_length
    return best


def _cells(block: Block, columns: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hashed words, and the stride-long cell and column of each word that the benchmark has; first cell per text."""
    hashes = word_hashes(block, lower=True)
    sizes = np.diff(block.words)
    counts = -(-sizes // STRIDE)
    first = np.append(0, np.cumsum(counts))
    column = columns[(hashes >> np.uint64(64 - BITS)).astype(np.int64)]
    known = np.flatnonzero(column >= 0)
    text = np.searchsorted(block.words, known, "right") - 1
    cell = first[text] + (known - block.words[text]) // STRIDE
    return hashes, cell, column[known], first


def _passages(cell: np.ndarray, column: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each word belongs to the passage that begins in its cell and to the one before, if that is in its text."""
    starts = np.zeros(first[-1] + 1, bool)
    starts[first] = True
    before = ~starts[cell]
    passage, column = np.concatenate([cell, cell[before] - 1]), np.concatenate([column, column[before]])
    order = np.argsort(passage, kind="stable")
    return passage[order], column[order]


def _sums(keys: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sum rows over runs of equal keys."""
    begins = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
    return keys[begins], np.add.reduceat(rows, begins, axis=0)


def _mark(column: np.ndarray) -> np.ndarray:
    return np.uint64(1) << (column % 64).astype(np.uint64)


def _totals(found: np.ndarray) -> pa.RecordBatch:
    flat = found.ravel()
    chunks = range(0, len(flat), CHUNK)
    return pa.RecordBatch.from_arrays([pa.array(range(len(chunks)), pa.int32()), pa.array([flat[i:i + CHUNK].tobytes() for i in chunks], pa.binary())],
                                      ["chunk", "sums"])


def _count_words(columns: np.ndarray, n: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros(n + 1)
        for batch in batches:
            for block in blocks(batch.column(1), LETTERS):
                column = columns[(word_hashes(block, lower=True) >> np.uint64(64 - BITS)).astype(np.int64)]
                found[:n] += np.bincount(column[column >= 0], minlength=n)
                found[n] += len(column)
        yield _totals(found)
    return run


def _sketch(columns: np.ndarray, weights: np.ndarray, probe: np.ndarray):
    """The product of the passages' Gram matrix with random vectors, in one pass."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros(probe.shape)
        for batch in batches:
            for block in blocks(batch.column(1), LETTERS):
                _, cell, column, first = _cells(block, columns)
                if not len(cell):
                    continue
                passage, column = _passages(cell, column, first)
                weight = weights[column][:, None]
                keys, seen = _sums(passage, weight * probe[column])
                order = np.argsort(column, kind="stable")
                back = seen[np.searchsorted(keys, passage[order])] * weight[order]
                at, sums = _sums(column[order], back)
                found[at] += sums
        yield _totals(found)
    return run


def _added(parts: pd.DataFrame) -> pd.DataFrame:
    total = reduce(np.add, (np.frombuffer(s) for s in parts["sums"]))
    return pd.DataFrame({"chunk": parts["chunk"].iloc[:1], "sums": [total.tobytes()]})


def _gathered(rows: DataFrame, function, shape: tuple[int, ...]) -> np.ndarray:
    """Add up what each task returns, in two steps so that no task reads the sums of all."""
    sums = map_batches(rows, function, "chunk int, sums binary").withColumn("branch", F.spark_partition_id() % 64)
    half = sums.groupBy("chunk", "branch").applyInPandas(_added, "chunk int, sums binary")
    whole = half.groupBy("chunk").applyInPandas(_added, "chunk int, sums binary").collect()
    if not whole:
        return np.zeros(shape)
    return np.concatenate([np.frombuffer(r["sums"]) for r in sorted(whole, key=lambda r: r["chunk"])]).reshape(shape)


def _searched(items: list[Item], columns: np.ndarray, space: np.ndarray, targets: np.ndarray, close: float,
              verbatim: float, reworded: float, answered: float):
    """Look passages up by cosine and confirm by common subsequence; ``space`` has a weighted row per column."""
    norms = np.linalg.norm(targets, axis=1)
    visible = np.minimum(1, 2 * STRIDE / np.array([item.length for item in items]))
    least = 0.4 * norms * norms * visible
    # The words around a short item turn its passage away from it.
    close = close * np.sqrt(np.minimum(1, np.array([item.length for item in items]) / (2 * STRIDE)))
    held_by = [columns[np.array(list(item.places), np.uint64) >> np.uint64(64 - BITS)] for item in items]
    item_marks = np.array([np.bitwise_or.reduce(_mark(c[c >= 0])) for c in held_by], np.uint64)
    enough = 0.5 * visible * np.bitwise_count(item_marks)
    # A passage that is near an item has half of the words that every item keeps.
    fewest = max(1, min(RAREST, *(int((c >= 0).sum()) for c in held_by), RAREST) // 2)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, ids, shares, answers, words_at = [], [], [], [], []
            for block in blocks(batch.column(1), LETTERS):
                hashes, cell, column, first = _cells(block, columns)
                if not len(cell):
                    continue
                passage, column = _passages(cell, column, first)
                held = np.bincount(passage)[passage] >= fewest
                if not held.any():
                    continue
                keys, seen = _sums(passage[held], space[column[held]])
                likeness = seen @ targets.T
                near = likeness >= close * np.linalg.norm(seen, axis=1)[:, None] * norms
                # A passage with a word or two of an item points its way, but holds little of it.
                near &= likeness >= least
                # One that may have all words of an item is read wherever it points.
                marks = np.bitwise_or.reduceat(_mark(column[held]), np.searchsorted(passage[held], keys))
                near |= (marks[:, None] & item_marks) == item_marks
                row, number = np.nonzero(near)
                # Of those that point the same way, most share too few words to be worth reading.
                shared = np.bitwise_count(marks[row] & item_marks[number]) >= enough[number]
                best: dict[tuple[int, int], tuple[float, float, int]] = {}
                for row, number in zip(row[shared].tolist(), number[shared].tolist(), strict=True):
                    text = int(np.searchsorted(first, keys[row], "right")) - 1
                    item = items[number]
                    low, high = int(block.words[text]), int(block.words[text + 1])
                    start = low + (int(keys[row]) - int(first[text])) * STRIDE
                    window = hashes[max(low, start - item.length // 2):min(high, start + 2 * STRIDE + item.length // 2)].tolist()
                    share, answer = best_stretch(item, window, min(verbatim, reworded))
                    if share >= verbatim or (item.length >= SHORT and share >= reworded and answer >= answered):
                        best[text, number] = max(best.get((text, number), (0.0, 0.0, 0)), (share, answer, start - low))
                for (text, number), (share, answer, start) in best.items():
                    rows.append(block.first + text)
                    ids.append(items[number].item_id)
                    shares.append(share)
                    answers.append(answer)
                    words_at.append(start)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(rows, pa.int64())), pa.array(ids, pa.int64()), pa.array(shares, pa.float64()),
                 pa.array(answers, pa.float64()), pa.array(words_at, pa.int64())],
                ["doc_id", "item_id", "common_share", "answer_share", "first_word"])
    return run


def _items(rows: list) -> list[Item]:
    """Items with words; without an answer of its own, an item's last quarter stands for it."""
    hashed = [[word_hashes(b, lower=True).tolist() for b in blocks(pa.array([r[field] or ""], pa.string()), LETTERS)][0]
              for field in ("text", "answer") for r in rows]
    out = []
    for row, words, answer in zip(rows, hashed[:len(rows)], hashed[len(rows):], strict=True):
        if words:
            answer = answer or words[-max(1, len(words) // 4):]
            out.append(Item(row["item_id"], len(words), _places(words), len(answer), _places(answer)))
    return out


def leaked_items(docs: DataFrame, benchmark: DataFrame, id_column: str = "doc_id", text_column: str = "text", close: float = 0.4,
                 verbatim: float = 0.8, reworded: float = 0.65, answered: float = 0.75) -> DataFrame:
    """Return ``doc_id, item_id, common_share, answer_share, first_word`` for every leak.

    ``benchmark`` has ``item_id``, ``text`` and perhaps ``answer``.  An item has
    leaked if ``verbatim`` of its words appear in order in a stretch of at most
    1.5 times its length, or ``reworded`` of them and ``answered`` of its answer's.  Items of fewer than
    eight words have to stand together and can't be reworded.  ``first_word``
    says where the passage begins.

    * Case and punctuation don't count.  Null and empty texts match nothing, nor
      do items without words.
    * Repeated rows and items are reported each; rows without an id with null.
    * The benchmark is taken in blocks of items, each with its own passes over
      the documents, so neither memory nor what is sent to tasks grows with it.
    """
    rows = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).cast("string").alias("text"))
    answer = F.col("answer").cast("string") if "answer" in benchmark.columns else F.lit(None).cast("string")
    wanted = benchmark.select(F.col("item_id").cast("long").alias("item_id"), F.col("text").cast("string").alias("text"), answer.alias("answer"))
    parts = -(-wanted.count() // ITEMS_AT_ONCE)
    found = rows.sparkSession.createDataFrame([], "doc_id long, item_id long, common_share double, answer_share double, first_word long")
    for part in range(parts):
        block = wanted if parts == 1 else wanted.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == part)
        items = _items(block.collect())
        if items:
            found = found.union(_leaked_block(rows, items, close, verbatim, reworded, answered))
    return found


def _leaked_block(rows: DataFrame, items: list[Item], *limits: float) -> DataFrame:
    buckets = [np.array(list(item.places), np.uint64) >> np.uint64(64 - BITS) for item in items]
    used = np.unique(np.concatenate(buckets)).astype(np.int64)
    n = len(used)
    columns = np.full(1 << BITS, -1, np.int32)
    columns[used] = np.arange(n)
    counts = _gathered(rows, _count_words(columns, n), (n + 1,))
    total = max(counts[-1], 1)
    weights = np.log((total + 1) / (counts[:-1] + 1))
    # On a handful of passages every word is common, and so are all words of an item that leaked everywhere.
    rare = counts[:-1] <= max(COMMON * total, 20)
    for bucket in buckets:
        own = np.unique(np.searchsorted(used, bucket.astype(np.int64)))
        rare[own[np.argsort(counts[own], kind="stable")[:RAREST]]] = True
    weights = np.where(rare, weights, 0)
    columns[used[~rare]] = -1

    rank = min(max(RANK, len(items) // ITEMS_PER_RANK), n)
    probe = np.random.default_rng(7).standard_normal((n, rank)).astype(np.float32)
    product = _gathered(rows, _sketch(columns, weights.astype(np.float32), probe), probe.shape)
    # Items count as passages too, as much as the whole corpus, so that none lies outside the space.
    matrix = np.zeros((len(items), n))
    for row, item in enumerate(items):
        for word, places in item.places.items():
            column = columns[word >> 64 - BITS]
            if column >= 0:
                matrix[row, column] += weights[column] * places.bit_count()
    own = matrix.T @ (matrix @ probe)
    product = product + own * max(1.0, np.linalg.norm(product) / max(np.linalg.norm(own), 1e-9))
    basis, sizes, _ = np.linalg.svd(product, full_matrices=False)
    basis = basis[:, sizes > 1e-9 * max(sizes.max(initial=0), 1e-300)]
    space = (weights[:, None] * basis).astype(np.float32)
    targets = (matrix @ basis).astype(np.float32)
    some = np.linalg.norm(targets, axis=1) > 1e-6
    kept = [item for item, use in zip(items, some, strict=True) if use]
    search = _searched(kept, columns, space, targets[some], *limits)
    return map_batches(rows, search, "doc_id long, item_id long, common_share double, answer_share double, first_word long")


def without_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no benchmark item; rows without an id stay."""
    leaked = stored(leaked_items(docs, benchmark).select("doc_id").distinct(), "leaked")
    return docs.join(leaked, "doc_id", "left_anti").select(docs.columns)


def leaked_benchmark_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document and benchmark item of which the document holds a copy or a rewording."""
    return leaked_items(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
