"""Grade documents by ordinal regression on hashed words.

Grades are ordered, so one weight per hashed word gives a document a single
score, and ordered thresholds on that score separate the grades (a cumulative
logit model).  This yields the expected grade and the chance of reaching each
grade, by which documents can be selected.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loopwise.llm.words import LETTERS, Block, blocks, mix, word_hashes
from loopwise.llm.work import map_batches
from loopwise.sources.tables import read_table

BITS = 18
# Shares of these kinds of character describe a text's form beside its words.
_KINDS = [np.isin(np.arange(256), list(chars)) for chars in (b"#*$%&<>@{}[]=+~^", b"|", b"!", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b".,;:?")]


class OrdinalModel(NamedTuple):
    """Weights by hashed feature, and the ascending thresholds between the grades."""

    weights: np.ndarray
    thresholds: np.ndarray

    def reach(self, scores: np.ndarray) -> np.ndarray:
        """The chance of each grade from 1 up, or a better one; one row per score."""
        return _chance(scores[:, None] - self.thresholds)


def _chance(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def features(block: Block) -> Iterator[np.ndarray]:
    """Per text of the block, its distinct features: words without case and marks, and its form."""
    hashes = (word_hashes(block, lower=True) >> np.uint64(64 - BITS)).astype(np.int32)
    sizes = np.maximum(np.diff(block.texts), 1)
    form = []
    for kind, members in enumerate(_KINDS):
        sums = np.append(0, np.cumsum(members[block.data]))
        share = (sums[block.texts[1:]] - sums[block.texts[:-1]]) / sizes
        step = np.ceil(np.log2(1 + 400 * share)).astype(np.uint64)
        form.append((mix(step + np.uint64(1000 * (kind + 1))) >> np.uint64(64 - BITS)).astype(np.int32))
    form = np.stack(form, axis=1)
    for i, (a, b) in enumerate(zip(block.words[:-1].tolist(), block.words[1:].tolist(), strict=True)):
        yield np.unique(np.concatenate([hashes[a:b], form[i]]))


def fit_ordinal(documents: list[np.ndarray], grades: np.ndarray, n_grades: int, rounds: int = 200,
                rate: float = 0.05, decay: float = 2e-5, least_z: float = 4.0) -> OrdinalModel:
    """Fit by full passes of Adam; ``grades`` run from 0 to ``n_grades - 1``.

    A feature gets a weight if the mean grade of the documents that have it
    lies ``least_z`` standard errors or more from that of all; of some hundred
    thousand features without meaning, only a few do so by chance.
    """
    every = np.concatenate(documents)
    holders = np.bincount(every, minlength=1 << BITS)
    sums = np.bincount(every, np.repeat(grades, [len(d) for d in documents]), 1 << BITS)
    error = max(grades.std(), 1e-9) * np.sqrt(np.maximum(holders, 1))
    telling = (holders >= 3) & (np.abs(sums - holders * grades.mean()) >= least_z * error)
    # A constant feature, which no document is without, leaves none empty.
    documents = [np.append(d[telling[d]], 0) for d in documents]
    at = np.concatenate(documents)
    sizes = np.array([len(d) for d in documents])
    starts = np.cumsum(sizes) - sizes
    n = len(documents)
    reached = np.array([(grades > k).mean() for k in range(n_grades - 1)]).clip(0.5 / n, 1 - 0.5 / n)
    cuts = np.maximum.accumulate(-np.log(reached / (1 - reached)) + 1e-3 * np.arange(n_grades - 1))
    # The first threshold and the logarithms of the gaps keep the order by themselves.
    gaps = np.append(cuts[0], np.log(np.maximum(np.diff(cuts), 1e-3)))
    values = np.zeros((1 << BITS) + len(gaps))
    values[1 << BITS:] = gaps
    mean, spread = np.zeros_like(values), np.zeros_like(values)
    for turn in range(1, rounds + 1):
        weights, gaps = values[:1 << BITS], values[1 << BITS:]
        cuts = np.cumsum(np.append(gaps[0], np.exp(gaps[1:])))
        scores = np.add.reduceat(weights[at], starts)
        edges = np.concatenate([[-np.inf], cuts, [np.inf]])
        upper, lower = _chance(edges[grades + 1] - scores), _chance(edges[grades] - scores)
        upper, lower = np.where(grades == n_grades - 1, 1, upper), np.where(grades == 0, 0, lower)
        chance = np.maximum(upper - lower, 1e-9)
        slope = np.bincount(at, np.repeat((1 - upper - lower) / n, sizes), 1 << BITS) + decay * weights
        at_cut = (np.bincount(grades, lower * (1 - lower) / chance, n_grades)[1:]
                  - np.bincount(grades, upper * (1 - upper) / chance, n_grades)[:-1]) / n
        tail = np.cumsum(at_cut[::-1])[::-1]
        slope = np.concatenate([slope, [tail[0]], tail[1:] * np.exp(gaps[1:])])
        mean = 0.9 * mean + 0.1 * slope
        spread = 0.999 * spread + 0.001 * slope * slope
        values = values - rate * (mean / (1 - 0.9 ** turn)) / (np.sqrt(spread / (1 - 0.999 ** turn)) + 1e-8)
    gaps = values[1 << BITS:]
    weights = values[:1 << BITS].astype(np.float32)
    base, weights[0] = weights[0], 0
    return OrdinalModel(weights, np.cumsum(np.append(gaps[0], np.exp(gaps[1:]))) - base)


def _featured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [f.tobytes() for block in blocks(batch.column(1), LETTERS) for f in features(block)]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.binary())], ["grade", "features"])


def _graded(model: OrdinalModel):
    weights, thresholds = model
    columns = ["doc_id", "expected_grade", "reach"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = np.array([weights[f].sum() for block in blocks(batch.column(1), LETTERS) for f in features(block)], float)
            reach = _chance(scores[:, None] - thresholds) if len(scores) else np.zeros((0, len(thresholds)))
            ends = np.arange(0, reach.size + 1, len(thresholds), dtype=np.int32)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(reach.sum(axis=1)),
                                              pa.ListArray.from_arrays(pa.array(ends), pa.array(reach.ravel()))], columns)
    return run


def train_grades(rated: DataFrame, n_grades: int, most_rows: int = 20_000) -> OrdinalModel | None:
    """Fit on ``rated(id, text, grade)``; None if it has no rows with a grade.

    At most about ``most_rows`` rows, chosen by a hash of their id, are gathered
    for fitting.
    """
    rated = rated.where(F.col("grade").isNotNull())
    total = rated.count()
    if total > most_rows:
        rated = rated.where(F.pmod(F.xxhash64("id"), F.lit(1 << 30)) < int((1 << 30) * most_rows / total))
    sample = map_batches(rated.select(F.col("grade").cast("int"), F.col("text").cast("string")), _featured, "grade int, features binary").toArrow()
    if not sample.num_rows:
        return None
    return fit_ordinal([np.frombuffer(f, np.int32) for f in sample["features"].to_pylist()], sample["grade"].to_numpy(), n_grades)


def grade_documents(docs: DataFrame, model: OrdinalModel | None, id_column: str = "doc_id", text_column: str = "text",
                    least: float = 0.5) -> DataFrame:
    """Return ``doc_id, expected_grade, reach, kept`` for every row.

    ``reach`` holds the chance of grade 1 or better, 2 or better and so on, and
    ``kept`` is true if the best grade is reached with a chance of ``least``.
    Null and empty texts are graded by their form alone.  Without a model, for
    want of rated rows, all three are null.
    """
    rows = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).cast("string").alias("text"))
    if model is None:
        return rows.select("doc_id", F.lit(None).cast("double").alias("expected_grade"),
                           F.lit(None).cast("array<double>").alias("reach"), F.lit(None).cast("boolean").alias("kept"))
    graded = map_batches(rows, _graded(model), "doc_id long, expected_grade double, reach array<double>")
    return graded.withColumn("kept", F.element_at("reach", -1) >= least)


def rated_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Labelled documents as ``id, text, grade``: 0 toxic, 1 clean but poor, 2 clean and good."""
    grade = F.when(F.col("toxic") == 1, 0).when(F.col("quality") == 0, 1).when(F.col("quality") == 1, 2)
    return docs.join(labels.select("doc_id", grade.alias("grade")), "doc_id").select(F.col("doc_id").alias("id"), "text", "grade")


def graded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its expected grade and the chance of being clean and of being good."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return grade_documents(docs, train_grades(rated_documents(docs, read_table(spark, data_dir, "labels")), 3))
