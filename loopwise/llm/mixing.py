"""Mix sources to target weights by pivotal rounding of fractional copies.

A source's target divided by its size says how often each of its documents
should appear.  The whole part is given to every document.  The fractions are
rounded in pairs: words move at random from one document to the other until
one of them is fully in or out, so that the words taken stay as planned and
every document keeps its expected share.  Blocks of documents leave one open
document each, and these meet in further blocks until one is left per source.
"""

from __future__ import annotations

import random
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loopwise.llm.words import WORD
from loopwise.llm.work import stored
from loopwise.session import ship_library_code
from loopwise.sources.tables import read_table

BLOCK = 4096


def source_targets(sizes: Sequence[int], weights: Sequence[float], most: float) -> list[float]:
    """Share out the sum of ``sizes`` by weight; no share exceeds ``most`` times its size, others take the excess."""
    targets = [0.0] * len(sizes)
    left, open_ = float(sum(sizes)), [i for i, size in enumerate(sizes) if size]
    while open_:
        unit = left / sum(weights[i] for i in open_)
        full = [i for i in open_ if unit * weights[i] > most * sizes[i]]
        for i in full or open_:
            targets[i] = float(most * sizes[i]) if full else unit * weights[i]
        if not full:
            break
        left -= sum(targets[i] for i in full)
        open_ = [i for i in open_ if i not in full]
    return targets


def round_in_pairs(shares: Sequence[float], sizes: Sequence[int], chance: random.Random) -> list[float]:
    """Move words between neighbours until at most one share is neither 0 nor 1; the sum of words stays."""
    out = list(shares)
    held = None
    for i, size in enumerate(sizes):
        if not 0 < out[i] < 1:
            continue
        if held is None:
            held = i
            continue
        p, q, a, b = out[held], out[i], sizes[held], size
        up, down = min((1 - p) * a, q * b), min(p * a, (1 - q) * b)
        move = up if chance.random() * (up + down) < down else -down
        out[held] = _settled(p + move / a)
        out[i] = _settled(q - move / b)
        held = held if 0 < out[held] < 1 else i if 0 < out[i] < 1 else None
    return out


def _settled(share: float) -> float:
    return 0.0 if share < 1e-9 else 1.0 if share > 1 - 1e-9 else share


def _round_blocks(seed: int, level: int):
    def run(key: tuple[pa.Scalar, ...], units: pa.Table) -> pa.Table:
        units = units.sort_by([("size", "descending"), ("id", "ascending"), ("text_hash", "ascending")])
        chance = random.Random(f"{seed} {level} {key[0].as_py()} {key[1].as_py()}")
        shares = round_in_pairs(units["share"].to_pylist(), units["size"].to_pylist(), chance)
        return units.set_column(units.column_names.index("share"), "share", pa.array(shares, pa.float64()))
    return run


def _unit(id_column: str, text_column: str, source_column: str) -> list:
    """What is taken or left as one: rows of an id in a source; without an id, its rows of equal text."""
    return [F.col(id_column).alias("id"), F.col(source_column).alias("source"),
            F.when(F.col(id_column).isNull(), F.xxhash64(text_column)).alias("text_hash")]


def mix_sources(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", source_column: str = "source",
                weights: Sequence[float] = (5, 2, 1), most: float = 3, seed: int = 17) -> DataFrame:
    """Say how many copies of each document bring its source to its target.

    Size is counted in words.  Sources in order of code point, null last, get
    ``weights`` in turn; together they keep the size of all ``docs``, and none
    is taken more than ``most`` times.  Returns one row per ``(id, source)``:
    ``id, source, text_hash, size`` (of all its rows), ``source_size, target, copies``.

    * Rows that repeat an id are taken or left together.  Rows without an id are
      told apart by their text, of which ``text_hash`` is a hash; it is null
      for rows with an id.
    * Null and empty texts have size 0 and get the whole part of the copies.
    * The same rows and seed give the same copies, whatever the partitioning.
    * One row per source is gathered to set the targets.
    """
    ship_library_code()
    spark = docs.sparkSession
    units = stored(docs.select(*_unit(id_column, text_column, source_column),
                               F.coalesce(F.regexp_count(text_column, F.lit(WORD)), F.lit(0)).cast("long").alias("size"))
                       .groupBy("id", "source", "text_hash").agg(F.sum("size").alias("size")), "mix-units")
    found = units.groupBy("source").agg(F.sum("size").alias("size"), F.count("*").alias("units")).collect()
    found.sort(key=lambda r: (r["source"] is None, r["source"] or ""))
    targets = source_targets([r["size"] for r in found], [weights[i % len(weights)] for i in range(len(found))], most)
    plan = [(i, r["source"], r["size"], target, -(-r["units"] // BLOCK)) for i, (r, target) in enumerate(zip(found, targets, strict=True))]
    sources = spark.createDataFrame(plan, "number int, name string, source_size long, target double, blocks long")
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    planned = (units.join(F.broadcast(sources), F.col("source").eqNullSafe(F.col("name")))
                    .withColumn("whole", F.floor(rate + 1e-9)).withColumn("share", F.greatest(rate - F.col("whole"), F.lit(0.0)))
                    .withColumn("share", F.when((F.col("size") > 0) & (F.col("share") > 1e-9), F.col("share")).otherwise(0.0)))
    columns = ["id", "source", "text_hash", "size", "source_size", "target", "number", "blocks", "whole", "share"]
    level, blocks, open_, done = 0, max([p[4] for p in plan], default=0), planned.select(columns), []
    while blocks:
        block = F.pmod(F.xxhash64("id", "text_hash", F.lit(level)), "blocks").alias("block")
        work = open_.select(*columns, block)
        rounded = stored(work.groupBy("number", "block").applyInArrow(_round_blocks(seed, level), work.schema), "mix-rounded")
        settled = F.col("share").isin(0.0, 1.0)
        if blocks == 1:
            last = F.pmod(F.xxhash64("number", F.lit(seed)), F.lit(1 << 20)) / (1 << 20) < F.col("share")
            done.append(rounded.withColumn("share", F.when(settled, F.col("share")).otherwise(last.cast("double"))))
            break
        done.append(rounded.where(settled))
        open_ = rounded.where(~settled).withColumn("blocks", F.ceil(F.col("blocks") / BLOCK)).select(columns)
        level, blocks = level + 1, -(-blocks // BLOCK)
    out = done[0] if done else planned
    for more in done[1:]:
        out = out.union(more)
    return out.select("id", "source", "text_hash", "size", "source_size", "target", (F.col("whole") + F.col("share")).cast("long").alias("copies"))


def mixed_rows(docs: DataFrame, copies: DataFrame, id_column: str = "doc_id", text_column: str = "text", source_column: str = "source") -> DataFrame:
    """Each row of ``docs`` as often as ``copies``, the result of :func:`mix_sources`, says; the columns stay."""
    rows = docs.select(*_unit(id_column, text_column, source_column), F.struct(*docs.columns).alias("row"))
    taken = copies.where("copies > 0").select(*(F.col(c).alias(f"mix_{c}") for c in ("id", "source", "text_hash", "copies")))
    same = [F.col(c).eqNullSafe(F.col(f"mix_{c}")) for c in ("id", "source", "text_hash")]
    repeats = F.sequence(F.lit(1), F.col("mix_copies").cast("int"))
    return rows.join(taken, same).select("row", F.explode(repeats)).select("row.*")


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its source's size and target and the words that the mix takes of it."""
    docs = read_table(spark, data_dir, "documents")
    # Ids are unique in this table, so a unit is a document.
    return mix_sources(docs).select(F.col("id").alias("doc_id"), "size", "source_size", "target",
                                    (F.col("copies") * F.col("size")).alias("taken"), "source", "copies")
