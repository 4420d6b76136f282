"""Many loads checked against the frozen baselines of many pipelines, with one pass over the rows for each kind of summary."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loopwise.functions.columns import valid_double

KEYS = ["pipeline_version", "baseline_data_version", "data_version", "feature"]


def load_facts(rows: DataFrame, features: Sequence[str], ranges: Mapping[str, tuple[float | None, float | None]]) -> DataFrame:
    """``data_version, feature, n_rows, n_present, n_valid, n_outside``: one wide aggregate per load.

    ``n_outside`` counts values beyond the feature's range, for numbers that have one.
    """
    structs = []
    for f in features:
        number = F.lit(None).cast("double") if isinstance(rows.schema[f].dataType, T.StringType) else valid_double(f)
        low, high = ranges.get(f, (None, None))
        outside = F.lit(False)
        for end, beyond in ((low, number < F.lit(low)), (high, number > F.lit(high))):
            outside = outside if end is None else outside | beyond
        structs.append(F.struct(F.lit(f).alias("feature"), F.count(F.lit(1)).alias("n_rows"), F.count(f).alias("n_present"),
                                F.count(number).alias("n_valid"), F.count_if(F.coalesce(outside, F.lit(False))).alias("n_outside")).alias(f))
    return rows.groupBy("data_version").agg(*structs).select("data_version", F.inline(F.array(*[F.col(f"`{f}`") for f in features])))


def load_shares(rows: DataFrame, features: Sequence[str]) -> DataFrame:
    """``data_version, feature, value, share`` among the load's non-NULL values of each text feature."""
    counts = (rows.select("data_version", *[F.col(f).cast("string").alias(f) for f in features]).unpivot(["data_version"], list(features), "feature", "value")
                  .where("value IS NOT NULL").groupBy("data_version", "feature", "value").agg(F.count(F.lit(1)).alias("n")))
    totals = counts.groupBy("data_version", "feature").agg(F.sum("n").alias("total"))
    return counts.join(totals, ["data_version", "feature"]).select("data_version", "feature", "value", (F.col("n") / F.col("total")).alias("share"))


def load_anomalies(facts: DataFrame, shares: DataFrame, contracts: DataFrame, baseline_shares: DataFrame) -> DataFrame:
    """What is wrong with each load that is newer than a pipeline's baseline: ``pipeline_version,
    baseline_data_version, data_version, feature, kind, observed, allowed``.

    * ``presence``: a required feature has missing values; the share that is there, and 1.
    * ``range``: numbers lie outside their range; their share, and 0.
    * ``domain``: values lie outside the baseline's domain; their share, and 0.
    * ``drift``: the largest difference of a value's share from the baseline's exceeds the threshold.

    ``contracts`` and ``baseline_shares`` are those of frozen baselines.
    """
    newer = F.col("data_version") > F.col("baseline_data_version")
    of_feature = facts.join(contracts, "feature").where(newer)
    presence = of_feature.where("presence = 'required' AND n_present < n_rows").select(
        *KEYS, F.lit("presence").alias("kind"), (F.col("n_present") / F.col("n_rows")).alias("observed"), F.lit(1.0).alias("allowed"))
    outside = of_feature.where("n_outside > 0").select(*KEYS, F.lit("range"), F.col("n_outside") / F.col("n_valid"), F.lit(0.0))
    of_value = shares.join(contracts, "feature").where(newer)
    unknown = (of_value.where(F.col("domain").isNotNull() & ~F.array_contains("domain", F.col("value")))
                       .groupBy(*KEYS).agg(F.sum("share").alias("observed")).select(*KEYS, F.lit("domain"), "observed", F.lit(0.0)))
    watched = of_value.where("drift_threshold IS NOT NULL")
    known = baseline_shares.withColumnRenamed("share", "before")
    pair = ["pipeline_version", "baseline_data_version", "feature"]
    # Values of the load, with what the baseline had of them, and values of the baseline, with what the load has of them.
    here = watched.join(known, [*pair, "value"], "left").select(*KEYS, "drift_threshold", "share", "before")
    gone = (watched.select(*KEYS, "drift_threshold").distinct().join(known, pair)
                   .join(watched.select(*KEYS, "value", "share"), [*KEYS, "value"], "left").select(*KEYS, "drift_threshold", "share", "before"))
    gap = F.abs(F.coalesce("share", F.lit(0.0)) - F.coalesce("before", F.lit(0.0)))
    drift = (here.union(gone).groupBy(*KEYS, "drift_threshold").agg(F.max(gap).alias("observed"), F.count("before").alias("n_before"))
                 .where("n_before > 0 AND observed > drift_threshold").select(*KEYS, F.lit("drift"), "observed", "drift_threshold"))
    return presence.union(outside).union(unknown).union(drift)
