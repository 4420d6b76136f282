"""Regression metrics, sliced evaluation, leaderboards and the deployment gate.

Metric conventions: ``example_count`` counts every row of a group and
``label_mean`` averages the label over them; the prediction-based metrics
use only rows with a non-NULL prediction (NULL when there are none), and a
NaN prediction makes them NaN.  Spark's ``avg`` has exactly these NULL and
NaN semantics, so every metric is one partial/final hash aggregate.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

METRIC_COLUMNS = ("example_count", "label_mean", "prediction_mean", "average_loss", "rmse", "mae")


def metric_rmse(label: str = "count", prediction: str = "prediction") -> Column:
    err = F.col(prediction) - F.col(label)
    return F.sqrt(F.avg(err * err))


def metric_mae(label: str = "count", prediction: str = "prediction") -> Column:
    return F.avg(F.abs(F.col(prediction) - F.col(label)))


def metric_aggregates(label: str = "count", prediction: str = "prediction",
                      extra: Mapping[str, Column] | None = None) -> list[Column]:
    """Aggregate expressions of the standard metrics, plus named user metrics."""
    err = F.col(prediction).cast("double") - F.col(label).cast("double")
    aggs = [
        F.count(F.lit(1)).alias("example_count"),
        F.avg(F.col(label).cast("double")).alias("label_mean"),
        F.avg(F.col(prediction).cast("double")).alias("prediction_mean"),
        F.avg(err * err).alias("average_loss"),
        F.sqrt(F.avg(err * err)).alias("rmse"),
        F.avg(F.abs(err)).alias("mae"),
    ]
    return aggs + [c.alias(name) for name, c in (extra or {}).items()]


def regression_metrics(scored: DataFrame, group_by: Sequence[str] = (), label: str = "count",
                       prediction: str = "prediction", extra: Mapping[str, Column] | None = None) -> DataFrame:
    """One row per group with the standard metrics (one row overall when ``group_by`` is empty)."""
    return scored.groupBy(*group_by).agg(*metric_aggregates(label, prediction, extra))


def _grouping_sets_metrics(scored: DataFrame, keys: Sequence[str], sets: Sequence[Sequence[str]],
                           label: str, prediction: str) -> DataFrame:
    """Aggregate over several grouping sets in one pass (one Expand, one shuffle)."""
    all_cols = list(dict.fromkeys([*keys, *[c for s in sets for c in s]]))
    gsets = [[F.col(c) for c in [*keys, *s]] for s in sets]
    gid_cols = [c for c in all_cols if c not in keys]
    return (scored.groupingSets(gsets, *[F.col(c) for c in all_cols])
            .agg(*metric_aggregates(label, prediction),
                 *[F.grouping(c).alias(f"_g_{c}") for c in gid_cols]))


def sliced_metrics(scored: DataFrame, slices: Sequence[str], keys: Sequence[str] = (),
                   label: str = "count", prediction: str = "prediction",
                   overall_name: str = "Overall") -> DataFrame:
    """Metrics overall and per value of each slice column, NULL being a value of its own.

    Output: ``*keys, slice_column, slice_value`` and the metrics.  The
    ``grouping`` flag tells a NULL slice value from the rolled-up column.
    """
    sets = [[]] + [[c] for c in slices]
    agg = _grouping_sets_metrics(scored, keys, sets, label, prediction)
    name, value = F.lit(overall_name), F.lit(None).cast("string")
    for c in slices:
        hit = F.col(f"_g_{c}") == 0
        name = F.when(hit, F.lit(c)).otherwise(name)
        value = F.when(hit, F.col(c).cast("string")).otherwise(value)
    return agg.select(*keys, name.alias("slice_column"), value.alias("slice_value"), *METRIC_COLUMNS)


def crossed_slice_metrics(scored: DataFrame, crosses: Sequence[Sequence[str]], keys: Sequence[str] = (),
                          label: str = "count", prediction: str = "prediction") -> DataFrame:
    """Metrics per combination of values of each cross of columns (all crosses in one pass).

    Output: ``*keys, slice_columns`` (names joined by a comma), ``value_1`` ..
    ``value_k`` for the widest cross, and the metrics.
    """
    width = max(len(c) for c in crosses)
    agg = _grouping_sets_metrics(scored, keys, [list(c) for c in crosses], label, prediction)
    all_cols = list(dict.fromkeys(c for cross in crosses for c in cross))
    name = F.lit(None).cast("string")
    values = [F.lit(None).cast("string") for _ in range(width)]
    for cross in crosses:
        hit = None
        for c in all_cols:
            cond = (F.col(f"_g_{c}") == 0) if c in cross else (F.col(f"_g_{c}") == 1)
            hit = cond if hit is None else hit & cond
        name = F.when(hit, F.lit(",".join(cross))).otherwise(name)
        for i, c in enumerate(cross):
            values[i] = F.when(hit, F.col(c).cast("string")).otherwise(values[i])
    return agg.select(*keys, name.alias("slice_columns"),
                      *[v.alias(f"value_{i + 1}") for i, v in enumerate(values)], *METRIC_COLUMNS)


def select_slice(metrics: DataFrame, slice_column: str) -> DataFrame:
    """Rows of one slicing out of stored sliced metrics (the overall rows are left out)."""
    return metrics.where(F.col("slice_column") == slice_column)


def latest_value(df: DataFrame, column: str):
    """The greatest value of a column (a single scalar brought to the driver)."""
    return df.agg(F.max(column).alias("v")).first()["v"]


def only_latest(df: DataFrame, column: str = "model_version") -> DataFrame:
    """Rows whose ``column`` equals its greatest value; the literal filter reaches the scan."""
    value = latest_value(df, column)
    return df.where(F.col(column) == F.lit(value))


def model_versions(trials: DataFrame) -> DataFrame:
    """model_version -> pipeline_version, data_version, from the trial records."""
    return (trials.groupBy("model_version")
            .agg(F.min("pipeline_version").alias("pipeline_version"),
                 F.min("data_version").alias("data_version")))


def per_model_rmse(predictions: DataFrame) -> DataFrame:
    """model_version, rmse and eval_data_version of each stored model."""
    return (predictions.groupBy("model_version")
            .agg(metric_rmse().alias("rmse"), F.min("eval_data_version").alias("eval_data_version")))


def leaderboard(predictions: DataFrame, trials: DataFrame) -> DataFrame:
    """Overall test RMSE per model with its pipeline, data and evaluation data versions."""
    scores = per_model_rmse(predictions)
    return (scores.join(model_versions(trials), "model_version", "left")
            .select("pipeline_version", "data_version", "model_version", "rmse", "eval_data_version"))


def usable(c: Column) -> Column:
    """The score itself when it is neither NULL nor NaN, else NULL."""
    return F.when(~F.isnan(c), c)


def decide(rmse: Column, best: Column) -> Column:
    """OK when the candidate's score is usable and equals the best competitor score."""
    return F.when(rmse.isNotNull() & ~F.isnan(rmse) & (rmse == best), F.lit("OK")).otherwise(F.lit("KO"))


def deployment_gate(scores: DataFrame) -> DataFrame:
    """Replay the gate for every model against the models of its pipeline built up to it.

    ``scores``: pipeline_version, model_version, rmse (one row per model).  The
    competitors of a model are the models of its pipeline whose version is not
    greater, itself and rejected models included: a running minimum over the
    per-model table, which holds one row per model and so stays small.
    """
    w = (Window.partitionBy("pipeline_version").orderBy("model_version")
         .rangeBetween(Window.unboundedPreceding, Window.currentRow))
    best = F.min(usable(F.col("rmse"))).over(w)
    return (scores.withColumn("best_rmse", best)
            .withColumn("decision", decide(F.col("rmse"), F.col("best_rmse")))
            .select("pipeline_version", "model_version", "rmse", "best_rmse", "decision"))


def deployment_gate_deployed_only(scores: DataFrame, registered: DataFrame) -> DataFrame:
    """The gate counting only the candidate and earlier models that were actually promoted.

    ``registered``: model_version of each promoted model.  Earlier promoted
    models' usable scores are summed up as a running minimum over the
    promoted models of the pipeline, strictly before the candidate.
    """
    flagged = scores.join(registered.select("model_version").distinct().withColumn("_reg", F.lit(True)),
                          "model_version", "left")
    w = (Window.partitionBy("pipeline_version").orderBy("model_version")
         .rowsBetween(Window.unboundedPreceding, -1))
    prior = F.min(F.when(F.col("_reg"), usable(F.col("rmse")))).over(w)
    own = usable(F.col("rmse"))
    best = F.least(own, prior)
    return (flagged.withColumn("best_rmse", best)
            .withColumn("decision", decide(F.col("rmse"), F.col("best_rmse")))
            .select("pipeline_version", "model_version", "rmse", "best_rmse", "decision"))


def gate_candidate(scores: DataFrame, candidate_version: str) -> DataFrame:
    """Decision for one candidate against every model of its pipeline (no version limit).

    ``scores``: pipeline_version, data_version, model_version, rmse.  Models
    without a known pipeline count as one pipeline.
    """
    cand = scores.where(F.col("model_version") == F.lit(candidate_version))
    rivals = scores.select(F.col("pipeline_version").alias("_pipeline"), usable(F.col("rmse")).alias("_rmse"))
    best = rivals.groupBy("_pipeline").agg(F.min("_rmse").alias("best_rmse"))
    return (cand.join(best, F.col("pipeline_version").eqNullSafe(F.col("_pipeline")), "left")
            .withColumn("decision", decide(F.col("rmse"), F.col("best_rmse")))
            .select("pipeline_version", "data_version", "model_version", "rmse", "best_rmse", "decision"))


def metric_history(decisions: DataFrame) -> DataFrame:
    """Each gated model's recorded RMSE, numbered in version order within its pipeline."""
    distinct = (decisions.groupBy("pipeline_version", "model_version")
                .agg(F.min("data_version").alias("data_version"),
                     F.first("rmse", ignorenulls=True).alias("rmse")))
    w = Window.partitionBy("pipeline_version").orderBy("model_version")
    return distinct.select("pipeline_version", F.row_number().over(w).cast("int").alias("seq"),
                           "model_version", "data_version", "rmse")


def compare_in_pairs(predictions: DataFrame, reference_version: str | None, slices: Sequence[str], label: str = "count",
                     prediction: str = "prediction", overall_name: str = "Overall") -> DataFrame:
    """Whether each model's squared error differs from the reference model's by more than chance.

    Models are compared on the rows for which both have a finite prediction,
    overall and per value of each slice column.  The mean difference of the
    squared errors is below 0 for a better model; ``low`` and ``high`` bound it
    with 95 percent confidence and are NULL for a single pair.  Without
    predictions of the reference there are no rows.
    """
    finite = F.col(prediction).isNotNull() & ~F.isnan(prediction) & (F.abs(prediction) < float("inf"))
    error = (F.col(prediction) - F.col(label)) ** 2
    usable_rows = predictions.where(finite & F.col(label).isNotNull())
    reference = usable_rows.where(F.col("model_version") == F.lit(reference_version)).select("row_id", error.alias("_reference"))
    pairs = usable_rows.where(F.col("model_version") != F.lit(reference_version)).join(reference, "row_id")
    parts = [F.struct(F.lit(name).alias("slice_column"), value.cast("string").alias("slice_value"))
             for name, value in [(overall_name, F.lit(None)), *((c, F.col(c)) for c in slices)]]
    found = (pairs.select("model_version", (error - F.col("_reference")).alias("_gap"), F.inline(F.array(*parts)))
                  .groupBy("model_version", "slice_column", "slice_value")
                  .agg(F.count(F.lit(1)).alias("n_pairs"), F.avg("_gap").alias("loss_difference"), F.stddev_samp("_gap").alias("_s")))
    margin = F.when(F.col("n_pairs") > 1, 1.96 * F.col("_s") / F.sqrt("n_pairs"))
    bounded = found.withColumns({"low": F.col("loss_difference") - margin, "high": F.col("loss_difference") + margin})
    return bounded.select("model_version", "slice_column", "slice_value", "n_pairs", "loss_difference", "low", "high",
                          F.when(F.col("high") < 0, "better").when(F.col("low") > 0, "worse").otherwise("undecided").alias("verdict"))
