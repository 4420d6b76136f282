"""Shards of nearly equal size from sampled splitters.

Records are ordered by a hash of their text, then of their id, which keeps
equal texts together.  A sample in which a record's chance grows with its size
gives quantile boundaries for many small ranges.  The ranges are then measured
exactly, overfull ones are divided again, and neighbours are joined to shards.
"""

from __future__ import annotations

import json
from bisect import bisect_right

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from loopwise.llm.work import stored
from loopwise.sources.tables import read_table

PER_RANGE = 24
LEAST = -(1 << 63)


def _sample(keys: DataFrame, step: float) -> list[tuple[int, int, float]]:
    """About one key per ``step`` bytes, each with the bytes it stands for in steps."""
    chance = F.pmod(F.xxhash64("_second", "_first"), F.lit(1 << 30)) / (1 << 30)
    rows = keys.where(chance * step < F.col("_bytes")).select("_first", "_second", F.greatest(F.col("_bytes") / step, F.lit(1.0)))
    return sorted(tuple(r) for r in rows.collect())


def _quantiles(sample: list[tuple[int, int, float]], parts: int) -> list[tuple[int, int]]:
    """Boundaries between ``parts`` runs of equal weight; a text's copies are cut only if they fill a range."""
    step, total, cuts = sum(w for *_, w in sample) / parts, 0.0, []
    for first, second, weight in sample:
        if total // step != (total + weight) // step and total:
            cuts.append((first, second))
        total += weight
    return [(a, b if i and cuts[i - 1][0] == a else LEAST) for i, (a, b) in enumerate(cuts)]


def _range_of(cuts: list[tuple[int, int]]) -> Column:
    """The number of boundaries at or before a row's key, found in two steps of about the root of their number."""
    if not cuts:
        return F.lit(0)
    width = max(1, int(len(cuts) ** 0.5))
    groups = [cuts[i:i + width] for i in range(0, len(cuts), width)]
    kind = "array<struct<_first:bigint,_second:bigint>>"
    as_rows = lambda keys: [{"_first": a, "_second": b} for a, b in keys]
    key = F.struct("_first", "_second")
    before = lambda array: F.size(F.filter(array, lambda cut: cut <= key))
    group = before(F.from_json(F.lit(json.dumps(as_rows(g[0] for g in groups))), kind))
    within = F.element_at(F.from_json(F.lit(json.dumps([as_rows(g) for g in groups])), f"array<{kind}>"), group)
    return F.when(group == 0, 0).otherwise((group - 1) * width + before(within))


def range_shards(records: DataFrame, first: Column, second: Column, size: Column, shards: int = 16,
                 ranges_per_shard: int = 64, rows_per_range: int = 1_000_000) -> DataFrame:
    """Add ``shard`` and ``slot``, a gapless number from 0 within the shard, to every record.

    ``first`` and ``second`` give the order, both long; ``size`` is above 0.
    Shards differ by about a hundredth of their size, unless one record is
    larger than that.  Equal keys share a range however many they are.  Three
    passes read only what the three expressions need, and the records
    themselves move once.  Boundaries and one count per range are all that the
    driver holds.  An empty table stays empty.
    """
    keyed = records.withColumns({"_first": first, "_second": second, "_bytes": size})
    keys = keyed.select("_first", "_second", "_bytes")
    total, rows = keys.agg(F.coalesce(F.sum("_bytes"), F.lit(0)), F.count("*")).first()
    parts = max(shards * ranges_per_shard, rows // rows_per_range)
    cuts = _quantiles(_sample(keys, total / (parts * PER_RANGE)), parts) if rows else []
    while True:
        counted = (keys.withColumn("_range", _range_of(cuts)).groupBy("_range")
                       .agg(F.sum("_bytes").alias("bytes"), F.count("*").alias("rows")).collect())
        over = {r["_range"]: r["bytes"] for r in counted if r["rows"] > 1 and r["bytes"] > 3 * total / parts}
        if not over:
            break
        tight = keys.where(_range_of(cuts).isin(list(over)))
        by_range: dict[int, list] = {}
        for key in _sample(tight, total / (parts * PER_RANGE * 4)):
            by_range.setdefault(bisect_right(cuts, key[:2]), []).append(key)
        more = {key[:2] for r, found in by_range.items()
                for key in _even_keys(found, -(-over.get(r, 0) * parts // total))} - set(cuts)
        if not more:
            break
        cuts = sorted(set(cuts) | more)
    places, done, slots = [], 0, [0] * shards
    for r in sorted(counted, key=lambda r: r["_range"]):
        shard = min(shards - 1, int((done + r["bytes"] / 2) * shards / total))
        places.append((r["_range"], shard, slots[shard]))
        done += r["bytes"]
        slots[shard] += r["rows"]
    table = records.sparkSession.createDataFrame(places, "_range int, shard int, _before long")
    order = W.partitionBy("_range").orderBy("_first", "_second")
    return (keyed.withColumn("_range", _range_of(cuts)).withColumn("_row", F.row_number().over(order))
                 .join(F.broadcast(table), "_range")
                 .withColumn("slot", F.col("_before") + F.col("_row") - 1)
                 .drop("_first", "_second", "_bytes", "_range", "_row", "_before"))


def _even_keys(keys: list[tuple[int, int, float]], parts: int) -> list[tuple[int, int]]:
    """Cut one overfull range at exact keys, through a text's copies if need be."""
    step, total, cuts = sum(w for *_, w in keys) / max(parts, 1), 0.0, []
    for first, second, weight in keys:
        if total and total // step != (total + weight) // step:
            cuts.append((first, second))
        total += weight
    return cuts


def shard_documents(docs: DataFrame, shards: int = 16, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Add ``shard`` and ``slot`` to documents so that shards hold nearly equal bytes of text.

    A document counts its UTF-8 bytes plus one; a null text counts as empty.
    Null and repeated ids are allowed.  Columns named ``shard`` or ``slot`` are
    replaced.
    """
    text = F.coalesce(F.col(text_column).cast("string"), F.lit(""))
    return range_shards(docs.drop("shard", "slot"), F.xxhash64(text), F.xxhash64(id_column),
                        F.octet_length(text).cast("long") + 1, shards)


def sharded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's shard of 16, sized by bytes, and its place there."""
    text = F.coalesce("text", F.lit(""))
    keys = stored(read_table(spark, data_dir, "documents").select(
        "doc_id", (F.octet_length(text).cast("long") + 1).alias("size"), F.crc32(text).alias("text_crc32"),
        F.xxhash64(text).alias("text_hash")), "shard-keys")
    placed = range_shards(keys, F.col("text_hash"), F.xxhash64("doc_id"), F.col("size"))
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))
