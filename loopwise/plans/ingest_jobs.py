"""The incremental load of weekly demand files into the current hourly table, and the filling of its gaps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loopwise.operators.gaps import fill_gaps
from loopwise.operators.ingest import DemandStore
from loopwise.roles import DEMAND_ROLES
from loopwise.session import new_work_folder

# Declared schema of the weekly demand loads.
DEMAND_SCHEMA = ("row_id bigint, system_code string, station_id bigint, datetime string, season bigint, "
                 "holiday bigint, workingday bigint, weather bigint, temp double, atemp double, humidity bigint, "
                 "windspeed double, casual bigint, registered bigint, count bigint, ingested_at timestamp_ntz, "
                 "data_version string, source_uri string")


def read_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """The weekly loads, read with their declared schema (no inference)."""
    return spark.read.schema(DEMAND_SCHEMA).parquet(f"{data_dir.rstrip('/')}/demand_hourly.parquet")


def demand_store(spark: SparkSession, root: str) -> DemandStore:
    from pyspark.sql import types as T
    schema = T._parse_datatype_string(DEMAND_SCHEMA)
    return DemandStore(spark, root, schema)


def ingest_demand_batches(spark: SparkSession, data_dir: str, store_root: str | None = None,
                          max_versions_per_commit: int | None = None) -> DataFrame:
    """Merge every weekly load into the current table: one row per station and hour, latest arrival wins."""
    store = demand_store(spark, store_root or new_work_folder(spark, "demand-store"))
    store.ingest(read_loads(spark, data_dir), max_versions_per_commit=max_versions_per_commit)
    return store.current()


INGEST_DEMAND_BATCHES_SQL = """
SELECT * FROM demand_hourly
QUALIFY row_number() OVER (PARTITION BY system_code, station_id, datetime ORDER BY ingested_at DESC, row_id DESC) = 1
"""


def fill_weather_gaps(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The current hourly table with missing weather readings taken from the same bike system's latest ones.

    The filled table is written with all its columns as
    ``<out_dir>/demand_hourly.parquet``, so that ``out_dir`` can be prepared
    like any data folder.
    """
    out = out_dir or new_work_folder(spark, "filled-demand")
    filled = fill_gaps(ingest_demand_batches(spark, data_dir), DEMAND_ROLES.numeric, "system_code", "datetime")
    filled.write.mode("overwrite").parquet(f"{out}/demand_hourly.parquet")
    return (spark.read.schema(filled.schema).parquet(f"{out}/demand_hourly.parquet")
                 .select("row_id", "system_code", "station_id", "datetime", *DEMAND_ROLES.numeric, "filled"))


_READING = {c: f"CASE WHEN NOT isnan(CAST({c} AS DOUBLE)) THEN CAST({c} AS DOUBLE) END" for c in DEMAND_ROLES.numeric}
FILL_WEATHER_GAPS_SQL = f"""
WITH cur AS ({INGEST_DEMAND_BATCHES_SQL}),
v AS (SELECT row_id, system_code, station_id, datetime, {', '.join(f'{e} AS {c}' for c, e in _READING.items())} FROM cur),
m AS (SELECT system_code, datetime, {', '.join(f'avg({c}) AS {c}' for c in _READING)} FROM v GROUP BY ALL),
f AS (SELECT v.row_id, v.system_code, v.station_id, v.datetime,
  {', '.join(f"""v.{c} AS old_{c}, CASE WHEN v.{c} IS NOT NULL THEN v.{c} ELSE
    (SELECT arg_max(m.{c}, m.datetime) FROM m WHERE m.system_code = v.system_code AND m.datetime <= v.datetime
     AND m.{c} IS NOT NULL) END AS {c}""" for c in _READING)} FROM v)
SELECT row_id, system_code, station_id, datetime, {', '.join(_READING)},
  list_filter([{', '.join(f"CASE WHEN old_{c} IS NULL AND {c} IS NOT NULL THEN '{c}' END" for c in _READING)}],
              lambda x: x IS NOT NULL) AS filled
FROM f
"""
