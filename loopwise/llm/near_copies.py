"""Near-duplicate documents by MinHash with tensored banding.

Plain banding needs fresh minhashes for every table.  Here a document gets two
small collections of half keys, each made of three minhashes, and every pair
of one half key from either side is the key of a table: 2 * 10 half keys give
100 tables from 60 minhashes instead of 600.  Documents that share a table key
are candidates; their whole shingle sets decide.  Keys that many documents share
chain them into crowds, in which matrix products count the overlap of all pairs.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from loopwise.llm.graph import components
from loopwise.llm.words import blocks, mix, shingle_sets
from loopwise.llm.work import map_batches, stored
from loopwise.sources.tables import read_table

SIDE = 10
PER_HALF = 3
N_HASHES = 2 * SIDE * PER_HALF
# An estimate from 60 minhashes has a standard deviation of at most 0.052 at a similarity of 0.8.
SLACK = 0.21
FULLY_PAIRED = 3  # members of a table key that are compared pair by pair; more of them form a crowd
PART_DOCUMENTS, PART_SHINGLES = 1024, 1 << 20


def _signatures(shingle_words: int):
    factors = mix(np.arange(1, N_HASHES + 1, dtype=np.uint64)) | np.uint64(1)
    salt = np.uint64(0x2545F4914F6CDD1D)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n = batch.num_rows
            sizes, keys = np.zeros(n, np.int64), np.zeros((2, n), np.uint64)
            hashes = np.zeros((n, N_HASHES), np.int32)
            row = 0
            for block in blocks(batch.column(1)):
                for found in shingle_sets(block, shingle_words):
                    if len(found):
                        sizes[row] = len(found)
                        keys[:, row] = found.sum(), mix(found ^ salt).sum()
                        hashes[row] = (np.multiply.outer(factors, found).min(axis=1) >> np.uint64(32)).astype(np.uint32).view(np.int32)
                    row += 1
            offsets = pa.array(np.arange(0, (n + 1) * N_HASHES, N_HASHES, dtype=np.int32))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes), *(pa.array(k.view(np.int64)) for k in keys),
                 pa.ListArray.from_arrays(offsets, pa.array(hashes.ravel()))],
                ["id", "n", "key1", "key2", "hashes"])
    return run


def _sets(shingle_words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            first = 0
            for block in blocks(batch.column(1)):
                found = list(shingle_sets(block, shingle_words))
                ends = np.cumsum([0, *map(len, found)]).astype(np.int32)
                values = np.concatenate(found).view(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, len(found)), pa.ListArray.from_arrays(pa.array(ends), pa.array(values))],
                    ["id", "shingles"])
                first += len(found)
    return run


def _overlaps(row: np.ndarray, shingles: np.ndarray, n: int) -> np.ndarray:
    """How many shingles each two of ``n`` documents share; ``row`` says whose each shingle is, in ascending order."""
    order = np.argsort(shingles, kind="stable")
    row, shingles = row[order], shingles[order]
    starts = np.flatnonzero(np.append(True, shingles[1:] != shingles[:-1]))
    holders = np.diff(np.append(starts, len(shingles)))
    common = np.zeros((n, n), np.float32)
    # For a shingle that many documents have, a product is cheaper than going through its pairs.
    wide = holders > n // 16
    column = np.repeat(np.where(wide, np.cumsum(wide) - 1, -1), holders)
    for first in range(0, int(wide.sum()), 1024):
        chosen = (column >= first) & (column < first + 1024)
        held = np.zeros((n, 1024), np.float32)
        held[row[chosen], column[chosen] - first] = 1
        common += held @ held.T
    pairs = np.zeros(n * n, np.float32)
    end = np.repeat(starts + holders, holders)
    at, step = np.flatnonzero(column < 0), 1
    while len(at := at[at + step < end[at]]):
        np.add.at(pairs, row[at] * n + row[at + step], np.float32(1))
        step += 1
    pairs = pairs.reshape(n, n)
    return common + pairs + pairs.T


def _spanning_links(percent: int) -> Callable[[pa.Table], pa.Table]:
    """Compare all pairs of a part and link each document with the first one that links lead to."""
    def run(part: pa.Table) -> pa.Table:
        ids, sets = part["id"].to_numpy(), part["shingles"].combine_chunks()
        sizes, n = sets.value_lengths().to_numpy(), len(ids)
        common = _overlaps(np.repeat(np.arange(n), sizes), sets.flatten().to_numpy(), n).astype(np.int64)
        linked = 100 * common >= percent * (np.add.outer(sizes, sizes) - common)
        root = np.full(n, -1)
        for first in range(n):
            reached = np.array([first]) if root[first] < 0 else np.zeros(0, int)
            while len(reached):
                root[reached] = first
                reached = np.flatnonzero(linked[reached].any(axis=0) & (root < 0))
        other = root != np.arange(n)
        return pa.table({"a": ids[root[other]], "b": ids[other]})
    return run


def _parts(tables: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Deal the documents of crowded keys into parts ``crowd, band, p, q``, so that any two that could be linked meet.

    Linked documents have similar sizes, so a band has those of one step of size
    and the step below.  A large band is cut, and each two pieces form a part.
    """
    crowded = tables.where(F.col("members") > FULLY_PAIRED)
    crowds = components(crowded.select(F.col("leader").alias("a"), F.col("id").alias("b")))
    step = F.floor(F.log("n") / (1.001 * max(math.log(100 / percent), 1e-6)))
    placed = stored(crowds.join(sets.select("id", "n"), "id").withColumn("step", step)
                          .select("id", "n", "step", F.col("component").alias("crowd"), F.explode(F.array("step", F.col("step") + 1)).alias("band")),
                    "near-bands")
    pieces = F.ceil(F.greatest(F.count("*") / PART_DOCUMENTS, F.sum("n") / PART_SHINGLES)).cast("int")
    bands = (placed.groupBy("crowd", "band").agg(pieces.alias("pieces"), F.count("*").alias("size"), F.max("step").alias("top"))
                   .where("size > 1 and top = band").select("crowd", "band", "pieces"))
    piece = F.pmod(F.xxhash64("id"), "pieces").cast("int")
    return (placed.join(bands, ["crowd", "band"]).withColumn("piece", piece)
                  .select("id", "crowd", "band", "piece", F.explode(F.sequence(F.lit(0), F.col("pieces") - 1)).alias("other"))
                  .select("id", "crowd", "band", F.least("piece", "other").alias("p"), F.greatest("piece", "other").alias("q")))


def _candidates(sets: DataFrame, least: float) -> tuple[DataFrame, DataFrame]:
    """Pairs ``a, b`` of distinct sets that share a table key and look alike by their minhashes, and the tables.

    Keys with more than ``FULLY_PAIRED`` members are left to the crowds.
    """
    half = [F.xxhash64(F.lit(i), *(F.col("hashes")[PER_HALF * i + j] for j in range(PER_HALF))) for i in range(2 * SIDE)]
    halves = sets.select("id", F.posexplode(F.array(*half)).alias("place", "half"))
    shared = halves.groupBy("half").agg(F.count("*").alias("holders")).where("holders > 1")
    left, right = F.col("place") < SIDE, F.col("place") >= SIDE
    live = (halves.join(shared, "half").groupBy("id")
                  .agg(F.collect_list(F.when(left, F.col("half"))).alias("left"),
                       F.collect_list(F.when(right, F.col("half"))).alias("right"),
                       F.sum(F.log("holders")).alias("fame"))
                  .where("size(left) > 0 and size(right) > 0"))
    live = stored(live.join(sets.select("id", "n", "hashes"), "id"), "near-live")
    keys = (live.select("id", "fame", "right", F.explode("left").alias("l"))
                .select("id", "fame", "l", F.explode("right").alias("r"))
                .select("id", "fame", F.xxhash64("l", "r").alias("key")))
    # The document whose half keys are the most common lies nearest to the middle of its group.
    leader = keys.groupBy("key").agg(F.max(F.struct("fame", "id"))["id"].alias("leader"), F.count("*").alias("members"))
    tables = stored(keys.join(leader.where("members > 1"), "key").select("key", "id", "leader", "members"), "near-tables")
    order = W.partitionBy("key").orderBy("id")
    pairs = (tables.where(F.col("members") <= FULLY_PAIRED)
                   .select(F.col("id").alias("b"), F.array(*(F.lag("id", i).over(order) for i in range(1, FULLY_PAIRED))).alias("near"))
                   .select(F.explode("near").alias("a"), "b").where("a is not null").distinct())
    look = live.select("id", "n", "hashes")
    alike = F.size(F.filter(F.zip_with("x.hashes", "y.hashes", lambda p, q: p == q), lambda same: same))
    pairs = (pairs.join(look.alias("x"), F.col("a") == F.col("x.id")).join(look.alias("y"), F.col("b") == F.col("y.id"))
                  .where(F.least("x.n", "y.n") >= least * F.greatest("x.n", "y.n"))
                  .where(alike >= (least - SLACK) * N_HASHES)
                  .select("a", "b"))
    return pairs, tables


def near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                    percent: int = 80, shingle_words: int = 5) -> DataFrame:
    """Group documents whose word shingles overlap by ``percent`` of their union or more.

    Returns ``doc_id, n_shingles, component_id, kept``, one row per input row.
    ``component_id`` is the smallest id that links lead to, and ``kept`` marks
    the document that has it.  Words are compared with A-Z in lower case.

    * Null, empty and blank texts have no shingles and are linked with nothing.
    * Equal sets are linked before any search, so thousands of copies cost one
      aggregation.  Repeated rows of one id share its component.
    * A row without an id is kept unless a document with an id has the same
      shingles; it takes part in no other link.
    * An empty table gives an empty result; further columns are ignored.
    """
    rows = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).cast("string").alias("text"))
    signed = map_batches(rows, _signatures(shingle_words), "id long, n long, key1 long, key2 long, hashes array<int>")
    signed = stored(signed, "near-signatures")
    filled = signed.where("n > 0")
    first = filled.groupBy("key1", "key2", "n").agg(F.min("id").alias("first"))
    members = stored(filled.join(first, ["key1", "key2", "n"]).select("id", "n", "first", "hashes"), "near-members")
    sets = members.where("id = first").select("id", "n", "hashes").dropDuplicates(["id"])
    pairs, tables = _candidates(sets, percent / 100)
    pairs, parts = stored(pairs, "near-pairs"), stored(_parts(tables, sets, percent), "near-parts")

    wanted = stored(pairs.select("a").union(pairs.select("b")).union(parts.select("id")).distinct().toDF("id"), "near-wanted")
    whole = stored(map_batches(rows.join(wanted, "id", "left_semi"), _sets(shingle_words), "id long, shingles array<long>")
                   .dropDuplicates(["id"]), "near-sets")
    both = (pairs.join(whole.toDF("a", "of_a"), "a").join(whole.toDF("b", "of_b"), "b")
                 .select("a", "b", F.size("of_a").alias("m"), F.size("of_b").alias("n"),
                         F.size(F.array_intersect("of_a", "of_b")).alias("common")))
    links = both.where(F.lit(100) * F.col("common") >= F.lit(percent) * (F.col("m") + F.col("n") - F.col("common")))
    crowds = parts.join(whole, "id").groupBy("crowd", "band", "p", "q").applyInArrow(_spanning_links(percent), "a long, b long")
    grouped = components(links.select("a", "b").union(crowds))

    linked = (members.join(grouped, F.col("first") == grouped["id"], "left")
                     .select(members["id"], "n", F.coalesce("component", "first").alias("component_id")))
    alone = signed.where("n = 0").select("id", "n", F.col("id").alias("component_id"))
    return linked.union(alone).select(
        F.col("id").alias("doc_id"), F.col("n").alias("n_shingles"), "component_id",
        F.col("id").eqNullSafe(F.col("component_id")).alias("kept"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its group of near copies at a similarity of 0.85."""
    return near_duplicates(read_table(spark, data_dir, "documents"), percent=85)
