"""How much networks rely on each feature: their error once it tells them nothing."""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loopwise.operators.model import Network, _column_arrays, stacked, stored_lots
from loopwise.session import ship_library_code

SUMS = "model_version string, n long, loss double, features array<string>, losses array<double>"
INFLUENCE = ["model_version", "feature", "example_count", "rmse", "rmse_without", "ratio"]


def _losses(df: DataFrame, networks: dict[str, Network], label: str) -> DataFrame:
    """Per task and network: examples, summed squared error, and the same without each feature in turn."""
    inputs = sorted({f for n in networks.values() for _, f, _ in n.transform.ordered()})
    ship_library_code()
    sent = df.sparkSession.sparkContext.broadcast([n.to_plain() for n in networks.values()])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        stacks = [s for s in stacked(Network.from_plain(p) for p in sent.value) if s.sound]
        # Per stack: one row per network with its examples, its loss, and its loss without each feature.
        totals = [np.zeros((len(s.versions), 2 + len(s.features()))) for s in stacks]
        for batch in batches:
            columns = _column_arrays(batch, list(dict.fromkeys([*inputs, label])))
            for stack, total in zip(stacks, totals, strict=True):
                miss = stack.predict(columns) - columns[label]
                usable = ~np.isnan(miss)
                total[:, 0] += usable.sum(axis=1)
                total[:, 1] += (np.where(usable, miss, 0.0) ** 2).sum(axis=1)
                for i, feature in enumerate(stack.features(), start=2):
                    changed = np.where(usable, stack.predict(columns, without=feature) - columns[label], 0.0)
                    total[:, i] += (changed ** 2).sum(axis=1)
        for stack, total in zip(stacks, totals, strict=True):
            yield pa.RecordBatch.from_arrays(
                [pa.array(stack.versions, pa.string()), pa.array(total[:, 0].astype(np.int64)), pa.array(total[:, 1]),
                 pa.array([stack.features()] * len(total), pa.list_(pa.string())), pa.array(total[:, 2:].tolist(), pa.list_(pa.float64()))],
                names=["model_version", "n", "loss", "features", "losses"])

    return df.select(*dict.fromkeys([*inputs, label])).mapInArrow(run, SUMS)


def feature_influence(df: DataFrame, weights: DataFrame, transforms: DataFrame, label: str) -> DataFrame:
    """Each stored network's error on ``df``, and its error without each of its features.

    Without a feature means that a number counts as its training mean and a
    category as unknown.  Examples are the rows with a label and a prediction;
    networks without any are left out.  ``ratio`` is NULL if the error is 0.
    Only sums leave the tasks.
    """
    sums = reduce(DataFrame.unionAll, [_losses(df, lot, label) for lot in stored_lots(weights, transforms)]
                  or [df.sparkSession.createDataFrame([], SUMS)])
    widest = transforms.groupBy("model_version").count().agg(F.max("count")).first()[0] or 0
    # One aggregate adds all sums in the same order, so a feature without any weight has a ratio of exactly 1.
    totals = sums.groupBy("model_version").agg(
        F.first("features").alias("features"), F.sum("n").alias("example_count"), F.sum("loss").alias("loss"),
        F.array(*[F.sum(F.get("losses", F.lit(i))) for i in range(widest)]).cast("array<double>").alias("losses"))
    each = totals.where("example_count > 0").select("*", F.posexplode("features").alias("at", "feature"))
    return (each.withColumn("rmse", F.sqrt(F.col("loss") / F.col("example_count")))
                .withColumn("rmse_without", F.sqrt(F.get("losses", F.col("at")) / F.col("example_count")))
                .withColumn("ratio", F.try_divide("rmse_without", "rmse")).select(INFLUENCE))
