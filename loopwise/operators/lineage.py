"""Which source files reached which split of each model's data."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loopwise.operators.prepare import cut_keys_by_load
from loopwise.roles import SPLIT_CUTS, SPLITS


def trace_sources(df: DataFrame, models: DataFrame, source: str, load: str, order_by: Sequence[str], key: str) -> DataFrame:
    """Rows of each ``source`` in each split of the data that a model saw; sources without rows there are left out.

    ``models`` has ``model_version`` and ``load``: a model saw that load and
    all earlier ones, split in ``order_by`` order.  Rows that share ``key`` are
    copies and count once.

    All models are served by one pass.  Their cut points together divide the
    order into intervals; rows are counted per source, load and interval, and
    only these counts meet the models.
    """
    spark = df.sparkSession
    loads = sorted(r[0] for r in models.select(load).distinct().collect())
    cuts = cut_keys_by_load(df, order_by, SPLIT_CUTS, load, loads)
    edges = sorted({tuple(k) for keys in cuts.values() for k in keys})
    passed = F.lit(0)
    if edges:
        places = F.array(*[F.struct(*[F.lit(v).cast(df.schema[c].dataType).alias(c) for c, v in zip(order_by, edge)]) for edge in edges])
        here = F.struct(*[F.col(c) for c in order_by])
        passed = F.size(F.filter(places, lambda edge: edge <= here))
    counted = (df.select(key, source, load, passed.alias("_interval")).dropDuplicates([key])
                 .groupBy(source, load, "_interval").agg(F.count(F.lit(1)).alias("_n")))
    # One row per load that a model was built on: the intervals at which its validation and test rows begin.
    begins = [(v, *[edges.index(tuple(k)) + 1 for k in cuts[v]]) for v in loads if cuts[v]]
    seen = spark.createDataFrame(begins, "_seen string, _val int, _test int")
    split = F.when(F.col("_interval") < F.col("_val"), SPLITS[0]).when(F.col("_interval") < F.col("_test"), SPLITS[1]).otherwise(SPLITS[2])
    per_load = (counted.join(F.broadcast(seen), F.col(load) <= F.col("_seen")).withColumn("_split", split)
                       .groupBy(F.col("_seen").alias(load), source)
                       .agg(*[F.coalesce(F.sum(F.when(F.col("_split") == s, F.col("_n"))), F.lit(0)).alias(f"n_{s}") for s in SPLITS]))
    return models.join(per_load, load).select("model_version", load, source, *[f"n_{s}" for s in SPLITS])
