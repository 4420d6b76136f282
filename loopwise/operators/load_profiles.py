"""Profiles of single loads that add up to the profile of any range of loads.

Each load is read once, when it is new.  What is kept of it, one row per
feature, can be merged: counts, moments, extremes, a sketch of the distinct
values and one of the order of the numbers.  A profile of a year of loads then
takes a few rows per load and none of the data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loopwise.functions.columns import valid_double
from loopwise.operators.profile import SKETCH_SIZE
from loopwise.sources.tables import read_written

STORED = ("feature string, n_rows long, n_present long, n_nan long, n_zero long, n_valid long, mean double, squares double, min double, "
          "max double, numbers binary, distinct binary, load string")
# Distinct counts are off by about 0.8 percent with sketches of 2 ** 14 cells.
DISTINCT_CELLS = 14


class LoadProfiles:
    """Mergeable profiles of the loads of one table, stored under ``root``, a folder per load."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")

    def stored(self) -> DataFrame:
        return read_written(self.spark, self.root, STORED)

    def add(self, df: DataFrame, numeric: Sequence[str], text: Sequence[str], load: str = "data_version") -> None:
        """Profile the loads of ``df`` that aren't stored yet; only their rows are read."""
        known = [r["load"] for r in self.stored().select("load").distinct().collect()]  # one row per load
        aggs = []
        for f in [*numeric, *text]:
            number = valid_double(f) if f in numeric else F.lit(None).cast("double")
            aggs.append(F.struct(
                F.lit(f).alias("feature"), F.count(F.lit(1)).alias("n_rows"), F.count(f).alias("n_present"),
                F.count_if(F.isnan(F.col(f).cast("double")) if f in numeric else F.lit(False)).alias("n_nan"), F.count_if(number == 0).alias("n_zero"),
                F.count(number).alias("n_valid"), F.avg(number).alias("mean"), (F.var_pop(number) * F.count(number)).alias("squares"),
                F.min(number).alias("min"), F.max(number).alias("max"), F.kll_sketch_agg_double(number, F.lit(SKETCH_SIZE)).alias("numbers"),
                F.hll_sketch_agg(F.col(f).cast("string"), F.lit(DISTINCT_CELLS)).alias("distinct")).alias(f))
        new = df.where(F.col(load).isNotNull() & ~F.col(load).isin(known)).groupBy(F.col(load).alias("load")).agg(*aggs)
        (new.select("load", F.inline(F.array(*[F.col(f"`{f}`") for f in [*numeric, *text]])))
            .repartition("load").write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("load").parquet(self.root))

    def merged(self, groups: DataFrame) -> DataFrame:
        """The profile of each group of loads; ``groups`` has a row ``(name, load)`` for each load of each group.

        Counts, moments and extremes are exact.  ``median`` is one of the values,
        off by at most 0.4 percent of their number in rank, and ``n_distinct``
        an estimate, off by a few percent at most.
        """
        parts = self.stored().join(F.broadcast(groups), "load")
        total = parts.groupBy("name", "feature").agg(
            F.count("*").alias("n_loads"), *[F.sum(c).alias(c) for c in ("n_rows", "n_present", "n_nan", "n_zero", "n_valid")],
            F.try_divide(F.sum(F.col("mean") * F.col("n_valid")), F.sum("n_valid")).alias("mean"), F.min("min").alias("min"), F.max("max").alias("max"),
            F.hll_sketch_estimate(F.hll_union_agg("distinct")).alias("n_distinct"),
            F.kll_merge_agg_double(F.when(F.col("n_valid") > 0, F.col("numbers"))).alias("numbers"))
        # Squared deviations are measured from a load's own mean; moving them to the common mean adds the distance between the two.
        gap = F.col("mean") - F.col("whole")
        squares = (parts.join(total.select("name", "feature", F.col("mean").alias("whole")), ["name", "feature"]).groupBy("name", "feature")
                        .agg(F.sum(F.col("squares") + F.col("n_valid") * gap * gap).alias("squares")))
        some = F.col("n_valid") > 0
        return total.join(squares, ["name", "feature"]).select(
            "name", "feature", "n_loads", "n_rows", "n_present", "n_nan", "n_zero", "mean",
            F.when(some, F.sqrt(F.col("squares") / F.col("n_valid"))).alias("std"), "min",
            F.when(some, F.kll_sketch_get_quantile_double("numbers", F.lit(0.5))).alias("median"), "max", "n_distinct")
