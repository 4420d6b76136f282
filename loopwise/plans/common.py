"""Table loading shared by the named jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loopwise.operators import contract as C
from loopwise.operators.baselines import FrozenBaselines
from loopwise.operators.prepare import demand_cuts, prepare_demand
from loopwise.roles import DRIFT_FEATURES, DRIFT_THRESHOLD, PREPARED_COLUMNS, SERVING_EXCLUDED
from loopwise.session import checkpoint_root, small_table, written
from loopwise.sources.cut_points import stored_cuts, table_state
from loopwise.sources.tables import read_table


def demand(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "demand_hourly")


def prepared_demand(spark: SparkSession, data_dir: str, data_version: str | None = None) -> DataFrame:
    """The prepared, split demand table (one row per distinct row_id).

    With ``data_version``, as it was when that was the newest load.  Where the
    splits meet is searched once for each state of the table and version.
    """
    rows = demand(spark, data_dir)
    if data_version is not None:
        rows = rows.where(F.col("data_version") <= data_version)
    path = f"{data_dir.rstrip('/')}/demand_hourly.parquet"
    return prepare_demand(rows, stored_cuts(spark, path, data_version or "newest", lambda: demand_cuts(rows)))


def split_rows(spark: SparkSession, data_dir: str, split: str) -> DataFrame:
    return prepared_demand(spark, data_dir).where(F.col("split") == split)


def training_rows(spark: SparkSession, data_dir: str, data_version: str) -> DataFrame:
    """The training rows as they were when ``data_version`` was the newest load."""
    return prepared_demand(spark, data_dir, data_version).where(F.col("split") == "train")


def annotated(contract: DataFrame) -> DataFrame:
    """A demand contract with its drift thresholds and the columns that are absent when serving."""
    return C.amend_contract(contract, {f: DRIFT_THRESHOLD for f in DRIFT_FEATURES}, {f: ["SERVING"] for f in SERVING_EXCLUDED})


def amended_contract(train: DataFrame) -> DataFrame:
    """The annotated contract inferred from training rows."""
    return small_table(annotated(C.infer_contract(train, PREPARED_COLUMNS, max_domain=100)))


def baseline_store(spark: SparkSession, data_dir: str, root: str | None = None) -> FrozenBaselines:
    """Where promotion freezes baselines and validation looks for them.

    Without ``root`` they are kept for the present state of the demand table
    only; name a folder to keep them while new loads arrive.
    """
    state = table_state(spark, f"{data_dir.rstrip('/')}/demand_hourly.parquet")
    return FrozenBaselines(spark, root or f"{checkpoint_root(spark)}/loopwise/baselines/{state}")


def frozen_baseline(store: FrozenBaselines, pipeline_version: str, data_version: str, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Contract and shares of a baseline; frozen from the demand rows of its time when it wasn't yet."""
    if not store.is_frozen(pipeline_version, data_version):
        train = written(training_rows(store.spark, data_dir, data_version), "baseline-rows")
        store.freeze(pipeline_version, data_version, train, amended_contract(train))
    return small_table(store.contract(pipeline_version, data_version)), store.shares_of(pipeline_version, data_version)


# DuckDB text of the prepared, split demand table, shared by the DuckDB check SQL of the jobs.
PREPARED_DEMAND_SQL = """
WITH dedup AS (
  SELECT * FROM demand_hourly
  QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY ingested_at) = 1
), recoded AS (
  SELECT row_id, datetime,
    CASE season WHEN 1 THEN 'spring' WHEN 2 THEN 'summer' WHEN 3 THEN 'fall' WHEN 4 THEN 'winter'
                ELSE CAST(season AS VARCHAR) END AS season,
    CASE weather WHEN 1 THEN 'clear' WHEN 2 THEN 'cloudy' WHEN 3 THEN 'light rain' WHEN 4 THEN 'heavy rain'
                 ELSE CAST(weather AS VARCHAR) END AS weather,
    CASE WHEN holiday = 1 THEN 'holiday' WHEN workingday = 1 THEN 'workingday' ELSE 'weekend' END AS daytype,
    temp, atemp, humidity, windspeed, casual, registered, "count",
    row_number() OVER (ORDER BY datetime, row_id) - 1 AS pos,
    count(*) OVER () AS n
  FROM dedup
), prepared AS (
  SELECT row_id, datetime, season, weather, daytype, temp, atemp, humidity, windspeed,
         casual, registered, "count",
         CASE WHEN pos < floor(0.6 * n) THEN 'train' WHEN pos < floor(0.8 * n) THEN 'val' ELSE 'test' END AS split,
         pos
  FROM recoded
)
"""
