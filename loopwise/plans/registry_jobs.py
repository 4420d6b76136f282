"""Jobs over the model store: listings, trial choice, promotion, baselines and the gate."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loopwise.operators import evaluate as E
from loopwise.operators import registry as R
from loopwise.plans.common import baseline_store, frozen_baseline
from loopwise.session import new_work_folder
from loopwise.sources.tables import read_table

SLICES = ("season", "weather", "daytype")


def list_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complete model runs with well-formed ids and the latest export of each trial."""
    return R.list_models(read_table(spark, data_dir, "model_runs"))


LIST_MODELS_SQL = """
SELECT pipeline_version, data_version, model_version, trial_id,
       max(export_id) AS export_id, arg_max(path, export_id) AS path
FROM model_runs
WHERE complete AND regexp_full_match(model_version, '[0-9]{6}_[0-9]{6}')
  AND regexp_full_match(data_version, '[0-9]{6}_[0-9]{6}')
GROUP BY pipeline_version, data_version, model_version, trial_id
"""


def best_trial(spark: SparkSession, data_dir: str) -> DataFrame:
    """Best hyperparameter trial of each model version by validation RMSE, failed trials ignored."""
    return R.best_trial(read_table(spark, data_dir, "tuning_trials"))


BEST_TRIAL_SQL = """
SELECT model_version, trial_id, rmse, hidden_units_1, hidden_units_2, hidden_units_3, batch_size, num_epochs,
       learning_rate
FROM tuning_trials WHERE rmse IS NOT NULL AND NOT isnan(rmse)
QUALIFY row_number() OVER (PARTITION BY model_version ORDER BY rmse, trial_id) = 1
"""


def promote_approved_models(spark: SparkSession, data_dir: str, registry_root: str | None = None,
                            baseline_root: str | None = None) -> DataFrame:
    """Apply the gate decisions to a model registry and return its registrations.

    Each new OK registers its version name once.  The schema and statistics of
    its data are frozen as its pipeline's baseline, where validation reads
    them, before the registration is written.  Applying the decisions again
    changes nothing.
    """
    root = registry_root or new_work_folder(spark, "registry")
    registry = R.Registry(spark, root)
    store = baseline_store(spark, data_dir, baseline_root)
    return registry.promote(read_table(spark, data_dir, "gate_decisions"),
                            lambda pipeline, version: frozen_baseline(store, pipeline, version, data_dir))


PROMOTE_APPROVED_MODELS_SQL = """
WITH ok AS (SELECT *, pipeline_version || '__' || data_version || '__' || model_version AS version_name
            FROM gate_decisions WHERE decision = 'OK'),
first AS (SELECT * FROM ok QUALIFY row_number() OVER (PARTITION BY version_name ORDER BY decided_at, model_version) = 1),
seq AS (SELECT row_number() OVER (ORDER BY decided_at, model_version) AS sequence, pipeline_version, data_version,
               model_version, version_name, decided_at AS promoted_at FROM first)
SELECT sequence, pipeline_version, data_version, model_version, version_name, promoted_at,
       sequence = (SELECT max(sequence) FROM seq) AS is_default
FROM seq
"""


def resolve_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per pipeline: the data version new data is checked against (latest promotion, else bootstrap)."""
    registrations = R.new_registrations(read_table(spark, data_dir, "gate_decisions"))
    return R.resolve_baseline(read_table(spark, data_dir, "tuning_trials"), registrations)


RESOLVE_BASELINE_SQL = """
WITH reg AS (""" + PROMOTE_APPROVED_MODELS_SQL + """),
p AS (SELECT pipeline_version, min(data_version) AS first FROM tuning_trials GROUP BY pipeline_version),
l AS (SELECT pipeline_version, arg_max(data_version, sequence) AS promoted FROM reg GROUP BY pipeline_version)
SELECT p.pipeline_version, coalesce(l.promoted, p.first) AS baseline_data_version,
       CASE WHEN l.promoted IS NOT NULL THEN 'promotion' ELSE 'bootstrap' END AS source
FROM p LEFT JOIN l USING (pipeline_version)
"""


def analyse_and_gate_candidate(spark: SparkSession, data_dir: str, output_root: str | None = None) -> DataFrame:
    """Score the newest model on today's test rows, rank it among its pipeline's models, and decide.

    Writes the candidate's sliced metrics and the leaderboard of all models
    under the output folder, and returns the one-row decision that the
    promotion step consumes.
    """
    root = output_root or new_work_folder(spark, "analysis")
    predictions = read_table(spark, data_dir, "test_predictions")
    trials = read_table(spark, data_dir, "tuning_trials")
    candidate = E.latest_value(predictions, "model_version")
    metrics = E.sliced_metrics(predictions.where(F.col("model_version") == F.lit(candidate)), SLICES)
    metrics.withColumn("model_version", F.lit(candidate)).write.mode("overwrite").parquet(f"{root}/metrics")
    board = E.leaderboard(predictions, trials)
    board.write.mode("overwrite").parquet(f"{root}/leaderboard")
    stored = spark.read.parquet(f"{root}/leaderboard")
    decision = E.gate_candidate(stored.select("pipeline_version", "data_version", "model_version", "rmse"), candidate)
    # Promotion orders decisions by the time they were taken.
    decision.withColumn("decided_at", F.current_timestamp().cast("timestamp_ntz")).write.mode("overwrite").parquet(f"{root}/decision")
    return spark.read.parquet(f"{root}/decision").select(decision.columns)


ANALYSE_AND_GATE_CANDIDATE_SQL = """
WITH s AS (SELECT model_version, sqrt(avg((prediction - "count") * (prediction - "count"))) AS rmse
           FROM test_predictions GROUP BY model_version),
v AS (SELECT model_version, min(pipeline_version) AS pipeline_version, min(data_version) AS data_version
      FROM tuning_trials GROUP BY model_version),
sc AS (SELECT v.pipeline_version, v.data_version, s.model_version, s.rmse FROM s LEFT JOIN v USING (model_version)),
c AS (SELECT * FROM sc WHERE model_version = (SELECT max(model_version) FROM test_predictions)),
b AS (SELECT min(CASE WHEN isnan(rmse) THEN NULL ELSE rmse END) AS best_rmse FROM sc
      WHERE pipeline_version IS NOT DISTINCT FROM (SELECT pipeline_version FROM c))
SELECT c.pipeline_version, c.data_version, c.model_version, c.rmse, b.best_rmse,
       CASE WHEN c.rmse IS NOT NULL AND NOT isnan(c.rmse) AND c.rmse = b.best_rmse THEN 'OK' ELSE 'KO' END AS decision
FROM c, b
"""
