"""Jobs on models in service: repaired requests, real errors once rentals are known, and ageing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loopwise.operators import model as M
from loopwise.operators.ingest import latest_per_key
from loopwise.operators.prepare import derive_daytype, recode_demand
from loopwise.operators.registry import default_model_intervals, new_registrations
from loopwise.operators.repair import repair_categories
from loopwise.plans.common import PREPARED_DEMAND_SQL, demand
from loopwise.plans.model_jobs import forward_sql
from loopwise.roles import DAYTYPE_DEFAULT, DAYTYPE_RULES, DEMAND_ROLES, NATURAL_KEY, SEASON_LABELS, WEATHER_LABELS
from loopwise.session import new_work_folder
from loopwise.sources.tables import read_table

CATEGORY_LABELS = {"season": list(SEASON_LABELS.values()), "weather": list(WEATHER_LABELS.values()),
                   "daytype": [label for _, label in DAYTYPE_RULES] + [DAYTYPE_DEFAULT]}


def repair_serving_requests(spark: SparkSession, data_dir: str, output_root: str | None = None) -> DataFrame:
    """Serving requests with repaired categories, one row per request.

    Requests with a value that fits no label are written to
    ``destination=quarantine``, all others to ``destination=scoring``.
    """
    root = output_root or new_work_folder(spark, "repaired-requests")
    requests = read_table(spark, data_dir, "serving_requests").dropDuplicates(["request_id"])
    repaired = repair_categories(requests, CATEGORY_LABELS)
    destination = F.when(F.col("status") == "unknown", "quarantine").otherwise("scoring")
    repaired.withColumn("destination", destination).write.mode("overwrite").partitionBy("destination").parquet(root)
    return spark.read.schema(repaired.schema).parquet(root).select(repaired.columns)


_SPACE = r"[\x{9}-\x{d}\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+"
_PLAIN = {c: f"translate(trim(regexp_replace({c}, '{_SPACE}', ' ', 'g')), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', "
             f"'abcdefghijklmnopqrstuvwxyz')" for c in CATEGORY_LABELS}
_FIT = {c: f"CASE WHEN {_PLAIN[c]} IN ({', '.join(repr(v) for v in names)}) THEN {_PLAIN[c]} END"
        for c, names in CATEGORY_LABELS.items()}
REPAIR_SERVING_REQUESTS_SQL = f"""
SELECT request_id, received_at, system_code, station_id, datetime,
       {', '.join(f'coalesce({fit}, {c}) AS {c}' for c, fit in _FIT.items())}, temp, atemp, humidity, windspeed,
       CASE WHEN {' OR '.join(f'({c} IS NOT NULL AND {fit} IS NULL)' for c, fit in _FIT.items())} THEN 'unknown'
            WHEN {' OR '.join(f'coalesce({fit} <> {c}, false)' for c, fit in _FIT.items())} THEN 'repaired'
            ELSE 'clean' END AS status
FROM (SELECT * FROM serving_requests QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY received_at) = 1)
"""


def _errors(label: str, prediction: str) -> list:
    """Root mean squared and mean absolute error over rows that have both values."""
    miss = F.col(prediction) - F.col(label)
    return [F.sqrt(F.avg(miss * miss)).alias("rmse"), F.avg(F.abs(miss)).alias("mae")]


def monitor_serving_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each model's real error per month, from served predictions and the rentals that later arrived.

    Requests are scored with the model that was the default when they arrived.
    Demand is reduced to the current row per station and hour before the join.
    """
    weights = read_table(spark, data_dir, "model_weights")
    registrations = new_registrations(read_table(spark, data_dir, "gate_decisions")) \
        .join(weights.select("model_version").distinct(), "model_version", "left_semi")
    intervals = default_model_intervals(registrations)
    versions = [r[0] for r in intervals.select("model_version").collect()]
    networks = M.load_networks(weights, read_table(spark, data_dir, "model_transforms"), versions)
    requests = read_table(spark, data_dir, "serving_requests").dropDuplicates(["request_id"])
    in_force = (F.col("received_at") >= F.col("valid_from")) & (F.col("valid_to").isNull() | (F.col("received_at") < F.col("valid_to")))
    served = M.score(requests.join(F.broadcast(intervals), in_force), networks, NATURAL_KEY, assigned="model_version")
    current = latest_per_key(demand(spark, data_dir).select(*NATURAL_KEY, "count", "ingested_at", "row_id"))
    both = F.col("prediction").isNotNull() & F.col("count").isNotNull()
    matched = served.join(current.select(*NATURAL_KEY, "count"), list(NATURAL_KEY), "left").select(
        "model_version", F.substring("datetime", 1, 7).alias("month"),
        F.when(both, F.col("count")).alias("label"), F.when(both, F.col("prediction")).alias("prediction"))
    return matched.groupBy("model_version", "month").agg(
        F.count(F.lit(1)).alias("n_requests"), F.count("label").alias("n_matched"), F.avg("label").alias("label_mean"),
        F.avg("prediction").alias("prediction_mean"), *_errors("label", "prediction"))


MONITOR_SERVING_ACCURACY_SQL = """
WITH stored AS (SELECT DISTINCT model_version FROM model_weights),
ok AS (SELECT model_version, min(decided_at) AS promoted_at FROM gate_decisions
       WHERE decision = 'OK' AND model_version IN (SELECT model_version FROM stored)
       GROUP BY pipeline_version, data_version, model_version),
req AS (SELECT r.*, (SELECT arg_max(ok.model_version, (ok.promoted_at, ok.model_version)) FROM ok
                     WHERE ok.promoted_at <= r.received_at) AS served_by
        FROM serving_requests r QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY received_at) = 1)
""" + forward_sql("req", "request_id", "stored") + """
, act AS (SELECT * FROM demand_hourly
  QUALIFY row_number() OVER (PARTITION BY system_code, station_id, datetime ORDER BY ingested_at DESC, row_id DESC) = 1),
m AS (SELECT req.served_by AS model_version, req.datetime[1:7] AS month, s.prediction AS p, act."count" AS c,
             s.prediction IS NOT NULL AND act."count" IS NOT NULL AS ok
      FROM req LEFT JOIN scored s ON s.k = req.request_id AND s.model_version = req.served_by
      LEFT JOIN act ON act.system_code = req.system_code AND act.station_id = req.station_id AND act.datetime = req.datetime
      WHERE req.served_by IS NOT NULL)
SELECT model_version, month, count(*) AS n_requests, count_if(ok) AS n_matched, avg(c) FILTER (ok) AS label_mean,
       avg(p) FILTER (ok) AS prediction_mean, sqrt(avg((p - c) * (p - c)) FILTER (ok)) AS rmse,
       avg(abs(p - c)) FILTER (ok) AS mae
FROM m GROUP BY model_version, month
"""


def measure_model_staleness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each stored model's error on every weekly load that came after its training data."""
    weights = read_table(spark, data_dir, "model_weights")
    trained = (read_table(spark, data_dir, "tuning_trials").groupBy("model_version").agg(F.max("data_version").alias("trained_on"))
               .join(weights.select("model_version").distinct(), "model_version", "left_semi"))
    ages = {r["model_version"]: r["trained_on"] for r in trained.collect()}  # one row per stored model
    networks = M.load_networks(weights, read_table(spark, data_dir, "model_transforms"), list(ages))
    # Loads that no model can be tested on are left out by the scan.
    later = demand(spark, data_dir).where(F.col("count").isNotNull() & (F.col("data_version") > F.lit(min(ages.values(), default=None))))
    examples = derive_daytype(recode_demand(later)).select(
        "row_id", "data_version", *DEMAND_ROLES.numeric, *DEMAND_ROLES.categorical, "count").dropDuplicates(["row_id"])
    scored = M.score(examples, networks, ["data_version", "count"]).join(F.broadcast(trained), "model_version") \
        .where(F.col("data_version") > F.col("trained_on"))
    by_load = scored.groupBy("model_version", "trained_on", "data_version").agg(
        F.count(F.lit(1)).alias("example_count"), F.count("prediction").alias("n_scored"), *_errors("count", "prediction"))
    age = F.row_number().over(Window.partitionBy("model_version").orderBy("data_version"))
    return by_load.select("model_version", "trained_on", "data_version", age.alias("age"), "example_count", "n_scored", "rmse", "mae")


MEASURE_MODEL_STALENESS_SQL = PREPARED_DEMAND_SQL + """
, stored AS (SELECT model_version, max(data_version) AS trained_on FROM tuning_trials
             WHERE model_version IN (SELECT model_version FROM model_weights) GROUP BY model_version),
loads AS (SELECT row_id, min(data_version) AS data_version FROM demand_hourly GROUP BY row_id),
ex AS (SELECT p.*, l.data_version FROM prepared p JOIN loads l USING (row_id) WHERE p."count" IS NOT NULL)
""" + forward_sql("ex", "row_id", "stored") + """
SELECT s.model_version, s.trained_on, ex.data_version,
       CAST(row_number() OVER (PARTITION BY s.model_version ORDER BY ex.data_version) AS INTEGER) AS age,
       count(*) AS example_count, count(f.prediction) AS n_scored,
       sqrt(avg((f.prediction - ex."count") * (f.prediction - ex."count"))) AS rmse, avg(abs(f.prediction - ex."count")) AS mae
FROM scored f JOIN ex ON ex.row_id = f.k JOIN stored s ON s.model_version = f.model_version
WHERE ex.data_version > s.trained_on GROUP BY s.model_version, s.trained_on, ex.data_version
"""
