"""Preparation: recoding, derived categories, projections and splits.

The ordered split is the one step that needs global row positions.  A
window ``row_number()`` without a partition would pull every row into one
task, so positions are built the way a distributed zip-with-index is:
range-partition on the order key, sort within partitions, number the rows
of each partition, count rows per partition, and add each partition's
cumulative offset.  The numbered rows are written once to the shared work
folder, so counting and numbering see the same rows, also after a lost
executor forces a recomputation.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loopwise.functions.columns import first_match, recode
from loopwise.roles import (DAYTYPE_DEFAULT, DAYTYPE_RULES, PREPARED_COLUMNS, SEASON_LABELS,
                            SERVING_EXCLUDED, SPLIT_CUTS, SPLITS, WEATHER_LABELS)
from loopwise.session import new_work_folder


def recode_values(df: DataFrame, mappings: Mapping[str, Mapping[object, str]]) -> DataFrame:
    """Replace codes by labels per column; unmapped codes become text, NULL stays NULL."""
    return df.withColumns({c: recode(c, m) for c, m in mappings.items()})


def derive_category(df: DataFrame, name: str, rules: Sequence[tuple[Column, str]], default: str) -> DataFrame:
    """Add ``name`` from ordered rules; the first matching rule wins, NULL conditions never match."""
    return df.withColumn(name, first_match(rules, default))


def daytype_rules() -> list[tuple[Column, str]]:
    """holiday when holiday = 1, else workingday when workingday = 1 (the default is weekend)."""
    return [(F.col(flag) == 1, label) for flag, label in DAYTYPE_RULES]


def derive_daytype(df: DataFrame, name: str = "daytype") -> DataFrame:
    return derive_category(df, name, daytype_rules(), DAYTYPE_DEFAULT)


def recode_demand(df: DataFrame) -> DataFrame:
    """Season and weather codes to their labels."""
    return recode_values(df, {"season": SEASON_LABELS, "weather": WEATHER_LABELS})


def project_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Keep ``columns`` in the given order, dropping everything else."""
    return df.select(*columns)


def project_environment(df: DataFrame, excluded: Sequence[str]) -> DataFrame:
    """Remove the columns an environment does not have (for serving: the label and its parts)."""
    drop = set(excluded)
    return df.select(*[c for c in df.columns if c not in drop])


def squeeze_singletons(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Turn length-1 lists into scalars; any other length fails the job."""
    return df.withColumns({
        c: F.when(F.col(c).isNull(), F.lit(None))
            .when(F.size(c) == 1, F.element_at(c, 1))
            .otherwise(F.raise_error(F.concat(F.lit(f"{c} holds a list whose length is not 1"))))
        for c in columns})


def _offsets(counts: dict[int, int], n_parts: int) -> list[int]:
    out, running = [], 0
    for pid in range(n_parts):
        out.append(running)
        running += counts.get(pid, 0)
    return out


def with_positions(df: DataFrame, order_by: Sequence[str], partitions: int | None = None,
                   distinct_on_order: bool = False) -> tuple[DataFrame, int]:
    """Add ``position``, the 0-based rank of each row in ``order_by`` order.

    ``order_by`` must be unique per row.  With ``distinct_on_order`` rows that
    repeat the whole order key are collapsed first, with a map-side partial
    aggregate, so even a group of copies holding a large share of the rows
    shrinks before any shuffle and never lands whole in one range.  Each row keeps its
    range partition and its index inside the sorted partition; the rows are
    written once as a Parquet work table (cutting the lineage, so a lost
    executor re-reads rather than re-samples), per-partition counts become
    offsets, and position = offset + index.  Returns the frame and its row count.
    """
    spark = df.sparkSession
    source = df.dropDuplicates(list(order_by)) if distinct_on_order else df
    # Without an explicit count, adaptive execution sizes the ranges from the shuffled bytes;
    # coalescing merges neighbouring ranges, so every partition stays one contiguous, sorted slice.
    ranged = source.repartitionByRange(partitions, *order_by) if partitions else source.repartitionByRange(*order_by)
    ranged = (ranged.sortWithinPartitions(*order_by)
              .withColumn("_pid", F.spark_partition_id())
              .withColumn("_idx", F.monotonically_increasing_id() - F.shiftleft(F.spark_partition_id().cast("long"), 33)))
    folder = new_work_folder(spark, "positions")
    ranged.write.mode("overwrite").parquet(folder)
    stored = spark.read.parquet(folder)
    counts = {r["_pid"]: r["n"] for r in stored.groupBy("_pid").agg(F.count(F.lit(1)).alias("n")).collect()}
    total = sum(counts.values())
    offsets = _offsets(counts, max(counts, default=-1) + 1)
    offset = F.element_at(F.array(*[F.lit(o).cast("long") for o in offsets]), F.col("_pid") + 1) \
        if offsets else F.lit(0).cast("long")
    positioned = stored.withColumn("position", offset + F.col("_idx"))
    return positioned.drop("_pid", "_idx"), total


def cut_keys(df: DataFrame, order_by: Sequence[str], cuts: Sequence[float], coarse: Column | None = None) -> list[list[str] | None]:
    """The order key, as text, of the first row at or beyond each cut of the distinct keys; None past the last row.

    ``coarse`` never falls as the order rises and takes few values, such as the
    hour or the day.  Its counts show in which value a cut lies, and only that
    value's keys are ranked.
    """
    bucket = coarse if coarse is not None else F.col(order_by[0])
    keys = df.select(bucket.alias("_bucket"), *order_by).distinct()
    counts = sorted(keys.groupBy("_bucket").count().collect(), key=lambda r: (r["_bucket"] is not None, r["_bucket"]))
    total, out = sum(r["count"] for r in counts), []
    for cut in cuts:
        left = math.floor(cut * total)
        for row in counts:
            if left < row["count"]:
                inside = keys.where(F.col("_bucket").eqNullSafe(F.lit(row["_bucket"])))
                ranked, _ = with_positions(inside, order_by)
                out.append(list(ranked.where(F.col("position") == left).select(*[F.col(c).cast("string") for c in order_by]).first()))
                break
            left -= row["count"]
        else:
            out.append(None)
    return out


def cut_keys_by_load(df: DataFrame, order_by: Sequence[str], cuts: Sequence[float], load: str, loads: Sequence[str]) -> dict[str, list]:
    """For each of ``loads``, the :func:`cut_keys` of the rows that had arrived with it or before, as rows of ``order_by``.

    The loads share one count of rows per load and first order column, which
    is to take few values, and one ranking of the values that hold a cut.
    """
    first = order_by[0]
    keys = df.select(load, *order_by).distinct()
    counts = keys.groupBy(load, first).count().toPandas()
    places, starts, start = [], {}, 0
    for version in loads:
        sizes = counts[counts[load] <= version].groupby(first)["count"].sum().sort_index()
        ends = sizes.cumsum()
        for cut in cuts:
            left = math.floor(cut * int(sizes.sum()))
            at = int(ends.searchsorted(left, side="right"))
            if at < len(sizes):
                starts[start + left - int(ends.iloc[at] - sizes.iloc[at])] = version
                places.append((len(places), version, sizes.index[at]))
                start += int(sizes.iloc[at])
    found: dict[str, list] = {version: [] for version in loads}
    if places:
        seats = df.sparkSession.createDataFrame(places, f"_place int, _load string, _value {df.schema[first].dataType.simpleString()}")
        inside = keys.join(F.broadcast(seats), (F.col(first) == F.col("_value")) & (F.col(load) <= F.col("_load")))
        ranked, _ = with_positions(inside.select("_place", *order_by), ["_place", *order_by])
        for row in ranked.where(F.col("position").isin(list(starts))).orderBy("position").collect():
            found[starts[row["position"]]].append([row[c] for c in order_by])
    return found


def split_ordered(df: DataFrame, order_by: Sequence[str], cuts: Sequence[float] = SPLIT_CUTS,
                  labels: Sequence[str] = SPLITS, split_column: str = "split", distinct_on_order: bool = False,
                  coarse: Column | None = None, keys: Sequence[list[str] | None] | None = None) -> DataFrame:
    """Contiguous, unshuffled split by position: positions below ``floor(cut * n)`` take each label in turn.

    Rows are compared with the keys at the cuts, so the table is neither sorted
    nor copied.  ``order_by`` must be unique per row; with ``distinct_on_order``
    repeated keys are collapsed first.  See :func:`cut_keys` for ``coarse``;
    ``keys`` are its result for these rows, if it is known.
    """
    if len(labels) != len(cuts) + 1:
        raise ValueError("need one more label than cuts")
    types = dict(df.dtypes)
    expr = F.lit(labels[-1])
    for key, label in reversed(list(zip(cut_keys(df, order_by, cuts, coarse) if keys is None else keys, labels))):
        if key is None:
            expr = F.lit(label)
            continue
        edge = [F.lit(v).cast(types[c]) for c, v in zip(order_by, key)]
        before = F.struct(*order_by) < F.struct(*[e.alias(c) for c, e in zip(order_by, edge)])
        expr = F.when(before, F.lit(label)).otherwise(expr)
    source = df.dropDuplicates(list(order_by)) if distinct_on_order else df
    return source.withColumn(split_column, expr)


def split_by_hash(df: DataFrame, key: str, ratio: Sequence[int] = (6, 2, 2),
                  labels: Sequence[str] = SPLITS, split_column: str = "split") -> DataFrame:
    """Stable split by key: bucket = first 32 bits of md5(key text) mod sum(ratio).

    A bucket goes to the first part whose cumulative ratio exceeds it.  The
    hash does not depend on the process, partitioning or engine.
    """
    total = sum(ratio)
    bucket = F.pmod(F.conv(F.substring(F.md5(F.col(key).cast("string")), 1, 8), 16, 10).cast("long"), F.lit(total))
    expr, running = None, 0
    for part, label in zip(ratio[:-1], labels[:-1]):
        running += part
        expr = F.when(bucket < running, label) if expr is None else expr.when(bucket < running, label)
    return df.withColumn("bucket", bucket.cast("int")).withColumn(
        split_column, expr.otherwise(labels[-1]) if expr is not None else F.lit(labels[-1]))


def preview(df: DataFrame, order_by: Sequence[str], n: int = 5, group_by: Sequence[str] = ()) -> DataFrame:
    """First ``n`` rows per group in ``order_by`` order, numbered from 1.

    ``row_number() <= n`` is planned with a per-partition group limit before
    the shuffle, so each group's task receives at most ``n`` rows per input
    partition.
    """
    w = Window.partitionBy(*group_by).orderBy(*order_by)
    return df.withColumn("position", F.row_number().over(w)).where(F.col("position") <= n)


def prepared_values(raw: DataFrame) -> DataFrame:
    """``row_id`` and the prepared columns of raw demand rows, copies included and without a split."""
    return derive_daytype(recode_demand(raw)).select("row_id", *PREPARED_COLUMNS)


def demand_cuts(raw: DataFrame) -> list[list[str] | None]:
    """The (datetime, row_id) at which the validation and the test rows begin."""
    return cut_keys(raw, ["datetime", "row_id"], SPLIT_CUTS)


def prepare_demand(raw: DataFrame, keys: Sequence[list[str] | None] | None = None) -> DataFrame:
    """Raw hourly demand rows to the prepared, split table.

    Re-delivered copies share ``row_id`` and ``datetime`` and are collapsed
    before the split, and before codes become labels: Spark aggregates numbers
    by hash, but sorts all rows for text.  Output columns: row_id,
    the prepared columns in their fixed order, and split.  ``keys`` are the
    rows' :func:`demand_cuts`, if known.
    """
    order = ["datetime", "row_id"]
    once = prepared_values(raw.dropDuplicates(order))
    return split_ordered(once, order, keys=demand_cuts(raw) if keys is None else keys).select("row_id", *PREPARED_COLUMNS, "split")


def serving_form(prepared: DataFrame) -> DataFrame:
    """Prepared rows without the columns that do not exist when serving, and without split."""
    return project_environment(prepared, [*SERVING_EXCLUDED, "split"])
