"""Intermediate tables in the shared work folder, global row numbers, and Arrow tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loopwise.session import new_work_folder, ship_library_code


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` as Parquet under ``spark.checkpoint.dir`` and read it back.

    Later steps then start from files that every executor can read, so a lost
    executor costs its running tasks only, and Spark knows the table's size
    when it plans a join.
    """
    path = new_work_folder(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def map_batches(df: DataFrame, function: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
                schema: str) -> DataFrame:
    """``mapInArrow`` for functions of this package, which executors need not have installed."""
    ship_library_code()
    return df.mapInArrow(function, schema)


def numbered(df: DataFrame, order: list[Column], name: str, purpose: str) -> DataFrame:
    """Add the position of each row, from 0 without gaps, in the given order over the whole table.

    Rows are sorted in range partitions and written once; one count per
    partition then gives the partition's offset.  No task sees more than its
    own range.  Rows that tie in ``order`` get neighbouring positions.
    """
    place = F.monotonically_increasing_id()
    ranged = stored(df.repartitionByRange(*order).sortWithinPartitions(*order)
                      .withColumn("_place", place), purpose)
    part = F.shiftright("_place", 33)
    counts = ranged.groupBy(part.alias("_part")).agg(F.count("*").alias("_rows")).collect()
    offsets, total = [], 0
    for row in sorted(counts, key=lambda r: r["_part"]):
        offsets.append((row["_part"], total - (row["_part"] << 33)))
        total += row["_rows"]
    table = df.sparkSession.createDataFrame(offsets, "_part long, _offset long")
    return (ranged.withColumn("_part", part).join(F.broadcast(table), "_part")
                  .withColumn(name, F.col("_place") + F.col("_offset"))
                  .drop("_part", "_place", "_offset"))
