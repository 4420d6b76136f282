"""Jobs that look into stored models: which files they were made from and which features they rely on."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loopwise.operators.influence import feature_influence
from loopwise.operators.lineage import trace_sources
from loopwise.plans.common import PREPARED_DEMAND_SQL, demand, split_rows
from loopwise.plans.model_jobs import forward_sql
from loopwise.roles import DEMAND_ROLES
from loopwise.sources.tables import read_table


def trace_training_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of each landing file in the train, validation and test data of every tuned model, to find what a faulty file has reached."""
    models = read_table(spark, data_dir, "tuning_trials").groupBy("model_version").agg(F.max("data_version").alias("data_version"))
    return trace_sources(demand(spark, data_dir), models, "source_uri", "data_version", ["datetime", "row_id"], "row_id")


TRACE_TRAINING_SOURCES_SQL = """
WITH models AS (SELECT model_version, max(data_version) AS data_version FROM tuning_trials GROUP BY model_version),
d AS (SELECT * FROM demand_hourly QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY ingested_at) = 1),
p AS (SELECT m.data_version, d.source_uri,
             row_number() OVER (PARTITION BY m.data_version ORDER BY d.datetime, d.row_id) - 1 AS pos,
             count(*) OVER (PARTITION BY m.data_version) AS n
      FROM (SELECT DISTINCT data_version FROM models) m JOIN d ON d.data_version <= m.data_version)
SELECT m.model_version, m.data_version, p.source_uri, count_if(pos < floor(0.6 * n)) AS n_train,
       count_if(pos >= floor(0.6 * n) AND pos < floor(0.8 * n)) AS n_val, count_if(pos >= floor(0.8 * n)) AS n_test
FROM models m JOIN p ON p.data_version = m.data_version GROUP BY ALL
"""


def measure_feature_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each stored model's test error once a feature tells it nothing, beside its error with all features."""
    return feature_influence(split_rows(spark, data_dir, "test"), read_table(spark, data_dir, "model_weights"),
                             read_table(spark, data_dir, "model_transforms"), DEMAND_ROLES.label)


# The plain forward pass is run once more for each feature, over weights in which its inputs of layer 1 are 0.
MEASURE_FEATURE_INFLUENCE_SQL = PREPARED_DEMAND_SQL + """
, te AS (SELECT * FROM prepared WHERE split = 'test' AND "count" IS NOT NULL),
places AS (SELECT model_version, feature, width, sum(width) OVER (PARTITION BY model_version ORDER BY position) - width AS before
           FROM (SELECT *, CASE kind WHEN 'zscore' THEN 1 ELSE len(vocabulary) END AS width FROM model_transforms)),
variants AS (SELECT model_version, feature, before, width FROM places
             UNION ALL SELECT DISTINCT model_version, '', 0, 0 FROM places),
own_transforms AS (SELECT * FROM model_transforms), own_weights AS (SELECT * FROM model_weights),
changed_transforms AS (SELECT t.* REPLACE (t.model_version || '|' || v.feature AS model_version)
                       FROM own_transforms t JOIN variants v ON v.model_version = t.model_version),
changed_weights AS (
  SELECT w.* REPLACE (w.model_version || '|' || v.feature AS model_version,
    CASE WHEN w.layer = 1 THEN list_transform(w.weights, lambda x, i: CASE WHEN i > v.before AND i <= v.before + v.width THEN 0.0 ELSE x END)
         ELSE w.weights END AS weights)
  FROM own_weights w JOIN variants v ON v.model_version = w.model_version),
stored AS (SELECT DISTINCT model_version FROM changed_weights)
""" + forward_sql("te", "row_id", "stored").replace("model_transforms", "changed_transforms").replace("model_weights", "changed_weights") + """
, e AS (SELECT split_part(s.model_version, '|', 1) AS model_version, split_part(s.model_version, '|', 2) AS feature,
               count(*) AS example_count, sqrt(avg((s.prediction - te."count") * (s.prediction - te."count"))) AS rmse
        FROM scored s JOIN te ON te.row_id = s.k WHERE s.prediction IS NOT NULL GROUP BY ALL)
SELECT a.model_version, b.feature, a.example_count, a.rmse, b.rmse AS rmse_without, b.rmse / nullif(a.rmse, 0) AS ratio
FROM e a JOIN e b ON b.model_version = a.model_version WHERE a.feature = '' AND b.feature <> ''
"""
