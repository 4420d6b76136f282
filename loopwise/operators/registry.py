"""Model store listings, trial choice, promotion and baselines.

The registry is a folder of append-only Parquet tables.  A promotion first
writes the baseline snapshot of the promoted run, and appends the promotion
rows last; the latest promotion row is the default model.  Without
transactions this order means a stop between the two writes leaves an
unreferenced baseline row, never a registration without its baseline.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loopwise.roles import VERSION_PATTERN
from loopwise.sources.tables import read_written

MAX_REGISTRATIONS = 100_000
PROMOTIONS_SCHEMA = ("sequence bigint, pipeline_version string, data_version string, "
                     "model_version string, version_name string, promoted_at timestamp_ntz")
BASELINES_SCHEMA = ("sequence bigint, pipeline_version string, baseline_data_version string, "
                    "frozen_at timestamp_ntz")


def list_models(runs: DataFrame, pattern: str = VERSION_PATTERN) -> DataFrame:
    """Complete runs with well-formed version ids, and the latest export of each trial."""
    ok = (F.coalesce(F.col("complete"), F.lit(False))
          & F.coalesce(F.col("model_version").rlike(pattern), F.lit(False))
          & F.coalesce(F.col("data_version").rlike(pattern), F.lit(False)))
    keys = ["pipeline_version", "data_version", "model_version", "trial_id"]
    latest = F.max_by(F.struct("export_id", "path"), F.struct("export_id", "path"))
    return (runs.where(ok).groupBy(*keys).agg(latest.alias("_l"))
            .select(*keys, F.col("_l.export_id").alias("export_id"), F.col("_l.path").alias("path")))


def best_trial(trials: DataFrame) -> DataFrame:
    """Per model version, the trial with the smallest usable RMSE (ties: smaller trial id).

    Failed trials (NULL or NaN RMSE) are dropped first: a NULL would otherwise
    win a minimum over structs.
    """
    params = ["hidden_units_1", "hidden_units_2", "hidden_units_3", "batch_size", "num_epochs", "learning_rate"]
    ok = trials.where(F.col("rmse").isNotNull() & ~F.isnan("rmse"))
    best = F.min_by(F.struct("trial_id", "rmse", *params), F.struct("rmse", "trial_id"))
    return (ok.groupBy("model_version").agg(best.alias("_b"))
            .select("model_version", "_b.trial_id", "_b.rmse", *[f"_b.{p}" for p in params]))


def version_name(pipeline: str = "pipeline_version", data: str = "data_version", model: str = "model_version"):
    return F.concat_ws("__", F.col(pipeline), F.col(data), F.col(model))


def new_registrations(decisions: DataFrame, existing: DataFrame | None = None) -> DataFrame:
    """Registrations made by applying ``decisions`` in decided_at order (ties: model_version).

    An OK registers its version name unless the name is already registered;
    KO and repeated OKs change nothing.  Applying a decision twice is a no-op,
    so the result is the earliest OK per new name, numbered after the existing
    registrations.
    """
    oks = decisions.where(F.col("decision") == "OK").withColumn("version_name", version_name())
    first = (oks.groupBy("version_name")
             .agg(F.min_by(F.struct("decided_at", "pipeline_version", "data_version", "model_version"),
                           F.struct("decided_at", "model_version")).alias("_f"))
             .select("version_name", "_f.*"))
    start = F.lit(0).cast("long")
    if existing is not None:
        first = first.join(existing.select("version_name"), "version_name", "left_anti")
        start = F.coalesce(F.lit(existing.agg(F.max("sequence")).first()[0]), F.lit(0)).cast("long")
    # One row per newly registered model: numbering them in a single partition is bounded by the model count.
    w = Window.orderBy("decided_at", "model_version")
    return first.select(
        (start + F.row_number().over(w)).cast("long").alias("sequence"),
        "pipeline_version", "data_version", "model_version", "version_name",
        F.col("decided_at").alias("promoted_at"))


def default_model_intervals(registrations: DataFrame) -> DataFrame:
    """``model_version, valid_from, valid_to``: when each registration was the default model.

    The registration table has one row per promoted model; its size is
    checked before it is broadcast into the as-of join.
    """
    n = registrations.limit(MAX_REGISTRATIONS + 1).count()
    if n > MAX_REGISTRATIONS:
        raise ValueError(f"more than {MAX_REGISTRATIONS} registrations; the as-of table is too large to broadcast")
    w = Window.orderBy("sequence")
    return registrations.select("model_version", F.col("promoted_at").alias("valid_from"),
                                F.lead("promoted_at").over(w).alias("valid_to"))


def with_default(promotions: DataFrame) -> DataFrame:
    """Mark the latest registration as the default model."""
    last = promotions.agg(F.max("sequence")).first()[0]
    return promotions.withColumn("is_default", F.coalesce(F.col("sequence") == F.lit(last), F.lit(False)))


class Registry:
    """Append-only promotions and baselines tables under one folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def promotions(self) -> DataFrame:
        return read_written(self.spark, f"{self.root}/promotions", PROMOTIONS_SCHEMA)

    def baselines(self) -> DataFrame:
        """Frozen baselines, one row per promotion sequence.

        A promotion stopped between its two writes and then re-run writes the
        same baseline row again; those repeats are collapsed here.
        """
        return read_written(self.spark, f"{self.root}/baselines", BASELINES_SCHEMA).dropDuplicates(["sequence"])

    def promote(self, decisions: DataFrame, freeze: Callable[[str, str], None] | None = None) -> DataFrame:
        """Apply gate decisions; returns every registration with its default flag.

        ``freeze(pipeline_version, data_version)`` stores the schema and
        statistics of each pipeline's new baseline.  It is called before the
        registrations are written, and not for runs that another one of the
        same call has already replaced.
        """
        existing = self.promotions()
        # Registrations are one row per promoted model; the cache only saves a recomputation,
        # which would give the same rows because ``existing`` is unchanged until the last write.
        added = new_registrations(decisions, existing).cache()
        if added.take(1):
            latest = added.groupBy("pipeline_version").agg(F.max_by("data_version", "sequence"))
            for pipeline, version in latest.collect() if freeze else []:  # one row per pipeline
                freeze(pipeline, version)
            # Baselines first, promotion rows last: the pointer is written after what it points to.
            (added.select("sequence", "pipeline_version",
                          F.col("data_version").alias("baseline_data_version"),
                          F.col("promoted_at").alias("frozen_at"))
             .write.mode("append").parquet(f"{self.root}/baselines"))
            added.write.mode("append").parquet(f"{self.root}/promotions")
        added.unpersist()
        return with_default(self.promotions())


def resolve_baseline(trials: DataFrame, promotions: DataFrame) -> DataFrame:
    """Per pipeline version: the data version whose frozen schema and statistics new data is checked against.

    The latest promotion of the pipeline when there is one; otherwise the
    first run freezes itself (the smallest data version of the pipeline).
    """
    pipelines = trials.groupBy("pipeline_version").agg(F.min("data_version").alias("_first"))
    last = (promotions.groupBy("pipeline_version")
            .agg(F.max_by("data_version", "sequence").alias("_promoted")))
    return (pipelines.join(last, "pipeline_version", "left")
            .select("pipeline_version",
                    F.coalesce("_promoted", "_first").alias("baseline_data_version"),
                    F.when(F.col("_promoted").isNotNull(), F.lit("promotion"))
                     .otherwise(F.lit("bootstrap")).alias("source")))
