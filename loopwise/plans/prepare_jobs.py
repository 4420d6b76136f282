"""Jobs that prepare and split the hourly demand table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loopwise.operators import prepare as P
from loopwise.plans.common import PREPARED_DEMAND_SQL, demand, prepared_demand
from loopwise.roles import PREPARED_COLUMNS, SPLITS
from loopwise.session import checkpoint_root
from loopwise.sources.splits import write_csv_splits
from loopwise.sources.tables import read_table


def prepare_demand_splits(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Prepared labelled rows, one per distinct row_id, split 60/20/20 by (datetime, row_id).

    Each split is also written as header CSV of the prepared columns under
    ``<out_dir>/<data_version>``, replacing earlier output of the same data
    version (the newest one in the input); ``read_csv_splits`` reads it.
    """
    prepared = prepared_demand(spark, data_dir)
    version = demand(spark, data_dir).agg(F.max("data_version")).first()[0]
    root = out_dir or f"{checkpoint_root(spark)}/loopwise/prepared"
    write_csv_splits(prepared, f"{root}/{version}", PREPARED_COLUMNS)
    return prepared


PREPARE_DEMAND_SPLITS_SQL = PREPARED_DEMAND_SQL + """
SELECT row_id, datetime, season, weather, daytype, temp, atemp, humidity, windspeed,
       casual, registered, "count", split FROM prepared
"""


def recode_category_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Season and weather codes replaced by labels, one row per raw row."""
    return P.recode_demand(demand(spark, data_dir)).select("row_id", "season", "weather")


RECODE_CATEGORY_CODES_SQL = """
SELECT row_id,
  CASE season WHEN 1 THEN 'spring' WHEN 2 THEN 'summer' WHEN 3 THEN 'fall' WHEN 4 THEN 'winter'
              ELSE CAST(season AS VARCHAR) END AS season,
  CASE weather WHEN 1 THEN 'clear' WHEN 2 THEN 'cloudy' WHEN 3 THEN 'light rain' WHEN 4 THEN 'heavy rain'
               ELSE CAST(weather AS VARCHAR) END AS weather
FROM demand_hourly
"""


def derive_daytype(spark: SparkSession, data_dir: str) -> DataFrame:
    """Day type from the holiday and working-day flags, one row per raw row."""
    return P.derive_daytype(demand(spark, data_dir)).select("row_id", "holiday", "workingday", "daytype")


DERIVE_DAYTYPE_SQL = """
SELECT row_id, holiday, workingday,
  CASE WHEN holiday = 1 THEN 'holiday' WHEN workingday = 1 THEN 'workingday' ELSE 'weekend' END AS daytype
FROM demand_hourly
"""


def project_serving_environment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test rows cut to the serving form: no label, no label parts, no split."""
    test = prepared_demand(spark, data_dir).where(F.col("split") == "test")
    return P.serving_form(test)


PROJECT_SERVING_ENVIRONMENT_SQL = PREPARED_DEMAND_SQL + """
SELECT row_id, datetime, season, weather, daytype, temp, atemp, humidity, windspeed
FROM prepared WHERE split = 'test'
"""


def preview_split_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first five rows of each split in (datetime, row_id) order."""
    prepared = prepared_demand(spark, data_dir)
    return (P.preview(prepared, ["datetime", "row_id"], 5, ["split"])
            .select("split", F.col("position").cast("int").alias("position"), "row_id", "datetime"))


PREVIEW_SPLIT_ROWS_SQL = PREPARED_DEMAND_SQL + """
SELECT split, CAST(position AS INTEGER) AS position, row_id, datetime FROM (
  SELECT split, row_id, datetime,
         row_number() OVER (PARTITION BY split ORDER BY datetime, row_id) AS position
  FROM prepared) WHERE position <= 5
"""


def dataset_size_and_steps(spark: SparkSession, data_dir: str, batch_size: int = 16,
                           num_epochs: int = 10) -> DataFrame:
    """Rows per split and the training step budget ceil(rows * epochs / batch size)."""
    counts = prepared_demand(spark, data_dir).groupBy("split").agg(F.count(F.lit(1)).alias("n_rows"))
    return counts.select(
        "split", "n_rows", F.lit(batch_size).cast("int").alias("batch_size"),
        F.lit(num_epochs).cast("int").alias("num_epochs"),
        F.ceil(F.col("n_rows") * num_epochs / F.lit(batch_size)).cast("long").alias("steps"))


DATASET_SIZE_AND_STEPS_SQL = PREPARED_DEMAND_SQL + """
SELECT split, count(*) AS n_rows, 16 AS batch_size, 10 AS num_epochs,
       CAST(ceil(count(*) * 10 / 16.0) AS BIGINT) AS steps
FROM prepared GROUP BY split
"""


def split_ordered_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serving requests split into contiguous 60/20/20 parts by arrival (received_at, request_id).

    Retried copies share request_id and received_at and count once.
    """
    requests = read_table(spark, data_dir, "serving_requests").select("request_id", "received_at")
    return P.split_ordered(requests, ["received_at", "request_id"], distinct_on_order=True,
                           coarse=F.to_date("received_at")).select("request_id", "split")


SPLIT_ORDERED_REQUESTS_SQL = """
WITH r AS (SELECT DISTINCT request_id, received_at FROM serving_requests),
p AS (SELECT request_id, received_at, row_number() OVER (ORDER BY received_at, request_id) - 1 AS position,
             count(*) OVER () AS n FROM r)
SELECT request_id,
       CASE WHEN position < floor(0.6 * n) THEN 'train' WHEN position < floor(0.8 * n) THEN 'val'
            ELSE 'test' END AS split
FROM p
"""


def split_by_hash(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct demand row to train/val/test by an md5 bucket of its row_id, ratio 6:2:2."""
    rows = demand(spark, data_dir).select("row_id").distinct()
    return P.split_by_hash(rows, "row_id", (6, 2, 2), SPLITS).select("row_id", "bucket", "split")


SPLIT_BY_HASH_SQL = """
WITH r AS (SELECT DISTINCT row_id FROM demand_hourly),
b AS (SELECT row_id,
        CAST(('0x' || substr(md5(CAST(row_id AS VARCHAR)), 1, 8))::BIGINT % 10 AS INTEGER) AS bucket
      FROM r)
SELECT row_id, bucket,
       CASE WHEN bucket < 6 THEN 'train' WHEN bucket < 8 THEN 'val' ELSE 'test' END AS split
FROM b
"""

