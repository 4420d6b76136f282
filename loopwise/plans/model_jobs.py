"""Jobs that fit and replay feature transforms and score rows with stored networks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loopwise.operators import evaluate as E
from loopwise.operators import features as FT
from loopwise.operators import model as M
from loopwise.plans.common import PREPARED_DEMAND_SQL, prepared_demand
from loopwise.roles import DEMAND_ROLES
from loopwise.session import checkpoint_root, new_work_folder
from loopwise.sources.splits import read_examples, write_examples
from loopwise.sources.tables import read_table

NUMERIC = list(DEMAND_ROLES.numeric)
CATEGORICAL = list(DEMAND_ROLES.categorical)


def _train(spark: SparkSession, data_dir: str) -> DataFrame:
    return prepared_demand(spark, data_dir).where(F.col("split") == "train")


def fit_zscore_moments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scaling moments of the numeric features on the training split."""
    return FT.fit_moments(_train(spark, data_dir), NUMERIC)


_VALID = "CASE WHEN isnan(CAST({c} AS DOUBLE)) THEN NULL ELSE CAST({c} AS DOUBLE) END"
FIT_ZSCORE_MOMENTS_SQL = PREPARED_DEMAND_SQL + ", t AS (SELECT * FROM prepared WHERE split = 'train')\n" + \
    "\nUNION ALL ".join(f"SELECT '{c}' AS feature, count({_VALID.format(c=c)}) AS n, avg({_VALID.format(c=c)}) AS mean, "
                        f"stddev_pop({_VALID.format(c=c)}) AS std FROM t" for c in NUMERIC)


def fit_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One vocabulary per categorical feature on the training split, most frequent value first."""
    return FT.fit_vocabulary(_train(spark, data_dir), CATEGORICAL)


VOCABULARY_SQL = PREPARED_DEMAND_SQL + """
, t AS (SELECT * FROM prepared WHERE split = 'train'),
l AS (SELECT 'season' AS feature, season AS value FROM t UNION ALL SELECT 'weather', weather FROM t
      UNION ALL SELECT 'daytype', daytype FROM t),
vc AS (SELECT feature, value, count(*) AS count FROM l WHERE value IS NOT NULL AND value <> '' GROUP BY ALL),
vocab AS (SELECT feature, value, count,
                 CAST(row_number() OVER (PARTITION BY feature ORDER BY count DESC, value DESC) - 1 AS INTEGER) AS "index"
          FROM vc)
"""
FIT_VOCABULARY_SQL = VOCABULARY_SQL + "SELECT * FROM vocab"


def fitted_transform(spark: SparkSession, data_dir: str) -> tuple[DataFrame, FT.FittedTransform]:
    prepared = prepared_demand(spark, data_dir)
    fitted = FT.FittedTransform.fit(prepared.where(F.col("split") == "train"), NUMERIC, CATEGORICAL)
    return prepared, fitted


def transform_demand_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scaling and vocabularies fitted on the training split only, applied to every split.

    Numeric features become z-scores; categories stay strings; key, label and
    split pass through (the label parts are dropped).  The fitted transform and
    the rows of each split are written under the newest data version, in place
    of earlier output; a result returned earlier keeps its own files.
    """
    prepared, fitted = fitted_transform(spark, data_dir)
    version = read_table(spark, data_dir, "demand_hourly").agg(F.max("data_version")).first()[0]
    root = f"{checkpoint_root(spark)}/loopwise/transformed/{version}"
    rows = fitted.transform(prepared).select("row_id", "split", "datetime", *CATEGORICAL, *NUMERIC, "count")
    write_examples(rows, root, fitted.to_frame(spark, version))
    return read_examples(spark, root, rows.schema)


def lookup_vocabulary_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each row's training vocabulary index of season, weather and daytype; -1 when unknown."""
    prepared, fitted = fitted_transform(spark, data_dir)
    return fitted.indices(prepared).select("row_id", "season_index", "weather_index", "daytype_index")


LOOKUP_VOCABULARY_INDEX_SQL = VOCABULARY_SQL + """
SELECT p.row_id,
  CAST(coalesce(s."index", -1) AS INTEGER) AS season_index,
  CAST(coalesce(w."index", -1) AS INTEGER) AS weather_index,
  CAST(coalesce(d."index", -1) AS INTEGER) AS daytype_index
FROM prepared p
LEFT JOIN vocab s ON s.feature = 'season' AND s.value = p.season
LEFT JOIN vocab w ON w.feature = 'weather' AND w.value = p.weather
LEFT JOIN vocab d ON d.feature = 'daytype' AND d.value = p.daytype
"""


def assemble_feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each row's feature vector: z-scored numerics then one-hot categories."""
    prepared, fitted = fitted_transform(spark, data_dir)
    return fitted.with_vector(prepared).select("row_id", "split", "features", "count")


_Z = " ".join(f"""
, m_{c} AS (SELECT avg({_VALID.format(c=c)}) AS mean, stddev_pop({_VALID.format(c=c)}) AS std
            FROM prepared WHERE split = 'train')""" for c in NUMERIC)


def _z_sql(c: str, src: str = "p") -> str:
    v = _VALID.format(c=f"{src}.{c}")
    return (f"CASE WHEN (SELECT std FROM m_{c}) = 0 OR (SELECT std FROM m_{c}) IS NULL "
            f"THEN {v} - (SELECT mean FROM m_{c}) ELSE ({v} - (SELECT mean FROM m_{c})) / (SELECT std FROM m_{c}) END")


def _onehot_sql(c: str) -> str:
    return (f"coalesce((SELECT list_transform(list(value ORDER BY \"index\"), lambda v: CASE WHEN v = p.{c} THEN 1.0 ELSE 0.0 END)"
            f" FROM vocab WHERE feature = '{c}'), CAST([] AS DOUBLE[]))")


ASSEMBLE_FEATURE_VECTORS_SQL = VOCABULARY_SQL + _Z + f"""
SELECT p.row_id, p.split,
  list_concat(list_concat(list_concat([{', '.join(_z_sql(c) for c in NUMERIC)}], {_onehot_sql('season')}),
              {_onehot_sql('weather')}), {_onehot_sql('daytype')}) AS features,
  p."count"
FROM prepared p
"""


def deployed_model_version(decisions: DataFrame, weights: DataFrame) -> str | None:
    """Model of the latest OK decision (by decided_at) that has stored weights."""
    with_weights = weights.select("model_version").distinct()
    row = (decisions.where(F.col("decision") == "OK").join(with_weights, "model_version", "left_semi")
           .agg(F.max_by("model_version", F.struct("decided_at", "model_version")).alias("v")).first())
    return row["v"]


def _distinct_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "serving_requests").dropDuplicates(["request_id"])


def apply_saved_transform(spark: SparkSession, data_dir: str) -> DataFrame:
    """The deployed model's saved transform applied to each distinct serving request, without refitting."""
    weights = read_table(spark, data_dir, "model_weights")
    version = deployed_model_version(read_table(spark, data_dir, "gate_decisions"), weights)
    fitted = FT.FittedTransform.load(read_table(spark, data_dir, "model_transforms"), version)
    scaled = fitted.indices(fitted.transform(_distinct_requests(spark, data_dir), suffix="_z"))
    return scaled.select("request_id", *[f"{c}_z" for c in NUMERIC], *[f"{c}_index" for c in CATEGORICAL])


DEPLOYED_SQL = """
WITH deployed AS (SELECT model_version FROM gate_decisions
                  WHERE decision = 'OK' AND model_version IN (SELECT model_version FROM model_weights)
                  ORDER BY decided_at DESC, model_version DESC LIMIT 1),
req AS (SELECT * FROM serving_requests QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY received_at) = 1),
tf AS (SELECT * FROM model_transforms WHERE model_version = (SELECT model_version FROM deployed))
"""


def _saved_z(c: str) -> str:
    v = _VALID.format(c=f"r.{c}")
    return (f"(SELECT CASE WHEN std = 0 OR std IS NULL THEN {v} - mean ELSE ({v} - mean) / std END "
            f"FROM tf WHERE feature = '{c}') AS {c}_z")


def _saved_index(c: str) -> str:
    return (f"CAST(coalesce((SELECT list_position(vocabulary, r.{c}) - 1 FROM tf WHERE feature = '{c}'), -1) "
            f"AS INTEGER) AS {c}_index")


APPLY_SAVED_TRANSFORM_SQL = DEPLOYED_SQL + f"""
SELECT r.request_id, {', '.join(_saved_z(c) for c in NUMERIC)}, {', '.join(_saved_index(c) for c in CATEGORICAL)}
FROM req r
"""


def forward_sql(rows: str, key: str, models: str) -> str:
    """DuckDB text of the forward pass: ``rows`` has ``key`` and the raw inputs; ``models`` lists model_version."""
    value_of = "CASE t.feature " + " ".join(f"WHEN '{c}' THEN CAST(r.{c} AS DOUBLE)" for c in NUMERIC) + " END"
    text_of = "CASE t.feature " + " ".join(f"WHEN '{c}' THEN r.{c}" for c in CATEGORICAL) + " END"
    return f"""
, x AS (
  SELECT r.{key} AS k, t.model_version,
    flatten(list(CASE WHEN t.kind = 'zscore'
                   THEN [coalesce(CASE WHEN isnan({value_of}) THEN NULL ELSE
                         CASE WHEN t.std = 0 OR t.std IS NULL THEN {value_of} - t.mean
                              ELSE ({value_of} - t.mean) / t.std END END, 0.0)]
                   ELSE list_transform(t.vocabulary, lambda v: CASE WHEN v = {text_of} THEN 1.0 ELSE 0.0 END)
                 END ORDER BY t.position)) AS v,
    bool_or(t.kind = 'zscore' AND ({value_of} IS NULL OR isnan({value_of}))) AS bad
  FROM {rows} r, model_transforms t WHERE t.model_version IN (SELECT model_version FROM {models})
  GROUP BY r.{key}, t.model_version),
h1 AS (SELECT x.k, x.model_version, x.bad, list(greatest(0.0, w.bias + list_dot_product(w.weights, x.v)) ORDER BY w.unit) AS v
       FROM x JOIN model_weights w ON w.model_version = x.model_version AND w.layer = 1 GROUP BY ALL),
h2 AS (SELECT x.k, x.model_version, x.bad, list(greatest(0.0, w.bias + list_dot_product(w.weights, x.v)) ORDER BY w.unit) AS v
       FROM h1 x JOIN model_weights w ON w.model_version = x.model_version AND w.layer = 2 GROUP BY ALL),
h3 AS (SELECT x.k, x.model_version, x.bad, list(greatest(0.0, w.bias + list_dot_product(w.weights, x.v)) ORDER BY w.unit) AS v
       FROM h2 x JOIN model_weights w ON w.model_version = x.model_version AND w.layer = 3 GROUP BY ALL),
scored AS (SELECT x.k, x.model_version,
                  CASE WHEN x.bad THEN NULL ELSE w.bias + list_dot_product(w.weights, x.v) END AS prediction
           FROM h3 x JOIN model_weights w ON w.model_version = x.model_version AND w.layer = 4 AND w.unit = 0)
"""


def score_serving_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batch predictions for each distinct serving request with the deployed model and its own transform.

    The predictions are written to a scoring output folder and read back.
    """
    weights = read_table(spark, data_dir, "model_weights")
    version = deployed_model_version(read_table(spark, data_dir, "gate_decisions"), weights)
    nets = M.load_networks(weights, read_table(spark, data_dir, "model_transforms"), [version])
    scored = M.score(_distinct_requests(spark, data_dir), nets, ["request_id"])
    out = new_work_folder(spark, "scores")
    scored.select("request_id", "model_version", "prediction").write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


SCORE_SERVING_REQUESTS_SQL = DEPLOYED_SQL + forward_sql("req", "request_id", "deployed") + """
SELECT k AS request_id, model_version, prediction FROM scored
"""


def score_test_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prepared test rows scored by every stored network through its own transform."""
    test = prepared_demand(spark, data_dir).where(F.col("split") == "test")
    scored = M.score_stored(test, read_table(spark, data_dir, "model_weights"), read_table(spark, data_dir, "model_transforms"),
                            ["row_id", "season", "weather", "daytype", "count"])
    return scored.select("row_id", "model_version", "season", "weather", "daytype", "count", "prediction")


SCORE_TEST_SQL = PREPARED_DEMAND_SQL + """
, te AS (SELECT * FROM prepared WHERE split = 'test'),
stored AS (SELECT DISTINCT model_version FROM model_weights)
""" + forward_sql("te", "row_id", "stored")

SCORE_TEST_EXAMPLES_SQL = SCORE_TEST_SQL + """
SELECT s.k AS row_id, s.model_version, te.season, te.weather, te.daytype, te."count", s.prediction
FROM scored s JOIN te ON te.row_id = s.k
"""


def rescore_registered_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overall errors of every stored network rescored on the current test split."""
    scored = score_test_examples(spark, data_dir).where(F.col("count").isNotNull())
    return E.regression_metrics(scored, ["model_version"])


RESCORE_REGISTERED_MODELS_SQL = SCORE_TEST_SQL + """
, joined AS (SELECT s.model_version, te."count", s.prediction FROM scored s JOIN te ON te.row_id = s.k
             WHERE te."count" IS NOT NULL)
SELECT model_version, count(*) AS example_count, avg("count") AS label_mean, avg(prediction) AS prediction_mean,
       avg((prediction - "count") * (prediction - "count")) AS average_loss,
       sqrt(avg((prediction - "count") * (prediction - "count"))) AS rmse,
       avg(abs(prediction - "count")) AS mae
FROM joined GROUP BY model_version
"""
