"""Jobs that profile the raw demand table and the model store's list columns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loopwise.operators import profile as PR
from loopwise.operators.load_profiles import LoadProfiles
from loopwise.plans.common import demand
from loopwise.roles import MEASURES, RAW_CODED, RAW_NUMERIC, RAW_TEXT
from loopwise.session import new_work_folder
from loopwise.sources.tables import read_table


def _union_long(columns, select_of, source="demand_hourly") -> str:
    """DuckDB text: one ``feature, value`` row per row and column."""
    return "\nUNION ALL ".join(f"SELECT '{c}' AS feature, {select_of(c)} AS value FROM {source}" for c in columns)


def _valid(c: str) -> str:
    return f"CASE WHEN isnan(CAST(\"{c}\" AS DOUBLE)) THEN NULL ELSE CAST(\"{c}\" AS DOUBLE) END"


def describe_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, sample std, min, quartiles and max of each numeric demand column."""
    return PR.describe_numeric(demand(spark, data_dir), RAW_NUMERIC)


DESCRIBE_NUMERIC_SQL = f"""
WITH l AS ({_union_long(RAW_NUMERIC, _valid)})
SELECT feature, count(value) AS count, avg(value) AS mean, stddev_samp(value) AS std, min(value) AS min,
       quantile_cont(value, 0.25) AS p25, quantile_cont(value, 0.5) AS p50, quantile_cont(value, 0.75) AS p75,
       max(value) AS max
FROM l GROUP BY feature
"""


def profile_presence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type and present/missing counts of every demand column."""
    return PR.profile_presence(demand(spark, data_dir))


_DEMAND_COLUMNS = ("row_id", "system_code", "station_id", "datetime", "season", "holiday", "workingday",
                   "weather", "temp", "atemp", "humidity", "windspeed", "casual", "registered", "count",
                   "ingested_at", "data_version", "source_uri")

PROFILE_PRESENCE_SQL = "\nUNION ALL ".join(
    f"""SELECT '{c}' AS feature,
  CASE any_value(typeof("{c}")) WHEN 'BIGINT' THEN 'bigint' WHEN 'DOUBLE' THEN 'double' WHEN 'VARCHAR' THEN 'string'
       WHEN 'TIMESTAMP' THEN 'timestamp_ntz' ELSE lower(any_value(typeof("{c}"))) END AS type,
  count(*) AS n_rows, count("{c}") AS n_present, count(*) - count("{c}") AS n_missing FROM demand_hourly"""
    for c in _DEMAND_COLUMNS)


def profile_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact profile of each numeric demand column."""
    return PR.profile_numeric(demand(spark, data_dir), RAW_NUMERIC, exact=True)


def profile_numeric_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """The numeric profile with a sketch median (exact counts and moments)."""
    return PR.profile_numeric(demand(spark, data_dir), RAW_NUMERIC, exact=False)


PROFILE_NUMERIC_SQL = f"""
WITH l AS ({_union_long(RAW_NUMERIC, lambda c: f'CAST("{c}" AS DOUBLE)')})
SELECT feature, count(value) AS n_present, count_if(isnan(value)) AS n_nan, count_if(value = 0) AS n_zero,
       avg(CASE WHEN isnan(value) THEN NULL ELSE value END) AS mean,
       stddev_pop(CASE WHEN isnan(value) THEN NULL ELSE value END) AS std,
       min(CASE WHEN isnan(value) THEN NULL ELSE value END) AS min,
       quantile_cont(CASE WHEN isnan(value) THEN NULL ELSE value END, 0.5) AS median,
       max(CASE WHEN isnan(value) THEN NULL ELSE value END) AS max
FROM l GROUP BY feature
"""


def profile_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Present and distinct counts, mean length and most frequent value of each text column."""
    return PR.profile_strings(demand(spark, data_dir), RAW_TEXT)


PROFILE_STRINGS_SQL = f"""
WITH l AS ({_union_long(RAW_TEXT, lambda c: f'"{c}"')}),
vc AS (SELECT feature, value, count(*) AS c FROM l WHERE value IS NOT NULL GROUP BY feature, value),
top AS (SELECT feature, value, c FROM vc QUALIFY row_number() OVER (PARTITION BY feature ORDER BY c DESC, value) = 1)
SELECT vc.feature, sum(vc.c) AS n_present, count(*) AS n_unique,
       sum(vc.c * length(vc.value)) / sum(vc.c) AS avg_length,
       any_value(top.value) AS top_value, any_value(top.c) AS top_count
FROM vc JOIN top USING (feature) GROUP BY vc.feature
"""


def profile_strings_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact present counts and estimated distinct counts of each text column."""
    return PR.profile_strings_approx(demand(spark, data_dir), RAW_TEXT)


CATEGORIES = ("system_code", "data_version", "datetime")


def top_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty most frequent values of each categorical demand column, with counts and shares."""
    return PR.top_values(demand(spark, data_dir), CATEGORIES, k=20)


TOP_VALUES_SQL = f"""
WITH l AS ({_union_long(CATEGORIES, lambda c: f'CAST("{c}" AS VARCHAR)')}),
vc AS (SELECT feature, value, count(*) AS c FROM l WHERE value IS NOT NULL GROUP BY feature, value),
r AS (SELECT feature, value, c, sum(c) OVER (PARTITION BY feature) AS t,
             row_number() OVER (PARTITION BY feature ORDER BY c DESC, value) AS rk FROM vc)
SELECT feature, CAST(rk AS INTEGER) AS rank, value, c AS count, c / t AS fraction FROM r WHERE rk <= 20
"""


def histogram_equal_width(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten equal-width buckets per numeric demand measure."""
    return PR.histogram_equal_width(demand(spark, data_dir), MEASURES, 10)


HISTOGRAM_EQUAL_WIDTH_SQL = f"""
WITH l AS ({_union_long(MEASURES, _valid)}),
v AS (SELECT * FROM l WHERE value IS NOT NULL),
s AS (SELECT feature, min(value) AS m, max(value) AS mx, (max(value) - min(value)) / 10.0 AS w FROM v GROUP BY feature),
b AS (SELECT v.feature, CASE WHEN s.mx = s.m THEN 0
                             ELSE least(9, CAST(floor((v.value - s.m) / s.w) AS INTEGER)) END AS bucket
      FROM v JOIN s USING (feature)),
c AS (SELECT feature, bucket, count(*) AS cnt FROM b GROUP BY feature, bucket),
g AS (SELECT feature, m, w, unnest(CASE WHEN mx = m THEN [0] ELSE range(0, 10) END) AS bucket FROM s)
SELECT g.feature, CAST(g.bucket AS INTEGER) AS bucket, g.m + g.bucket * g.w AS low, g.m + (g.bucket + 1) * g.w AS high,
       coalesce(c.cnt, 0) AS count
FROM g LEFT JOIN c ON g.feature = c.feature AND g.bucket = c.bucket
"""


def histogram_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact deciles (eleven boundaries) per numeric demand measure."""
    return PR.histogram_quantiles(demand(spark, data_dir), MEASURES, 10, exact=True)


def histogram_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketch deciles per measure, each within 0.4 percent of the count in rank."""
    return PR.histogram_quantiles(demand(spark, data_dir), MEASURES, 10, exact=False)


HISTOGRAM_QUANTILES_SQL = f"""
WITH l AS ({_union_long(MEASURES, _valid)}),
q AS (SELECT feature, quantile_cont(value, [0.0, 0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9, 1.0]) AS b
      FROM l WHERE value IS NOT NULL GROUP BY feature)
SELECT feature, CAST(i - 1 AS INTEGER) AS i, (i - 1) / 10.0 AS q, b[i] AS value
FROM q, range(1, 12) r(i)
"""


def profile_value_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per list length of the stored weights and vocabularies."""
    return PR.profile_value_lengths({
        "model_weights.weights": (read_table(spark, data_dir, "model_weights"), "weights"),
        "model_transforms.vocabulary": (read_table(spark, data_dir, "model_transforms"), "vocabulary"),
    })


PROFILE_VALUE_LENGTHS_SQL = """
SELECT 'model_weights.weights' AS feature, CAST(len(weights) AS INTEGER) AS length, count(*) AS n_rows
FROM model_weights GROUP BY 2
UNION ALL
SELECT 'model_transforms.vocabulary', CAST(len(vocabulary) AS INTEGER), count(*) FROM model_transforms GROUP BY 2
"""


def rank_non_uniformity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coded categorical columns from most unbalanced to most uniform by normalised entropy."""
    return PR.rank_non_uniformity(demand(spark, data_dir), RAW_CODED)


RANK_NON_UNIFORMITY_SQL = f"""
WITH l AS ({_union_long(RAW_CODED, lambda c: f'"{c}"')}),
vc AS (SELECT feature, value, count(*) AS c FROM l WHERE value IS NOT NULL GROUP BY feature, value),
t AS (SELECT feature, sum(c) AS n FROM vc GROUP BY feature),
e AS (SELECT vc.feature, count(*) AS n_distinct, -sum((c / n) * ln(c / n)) AS entropy
      FROM vc JOIN t USING (feature) GROUP BY vc.feature),
s AS (SELECT feature, n_distinct, entropy,
             CASE WHEN n_distinct = 1 THEN 1.0 ELSE 1 - entropy / ln(n_distinct) END AS score FROM e)
SELECT feature, n_distinct, entropy, score,
       CAST(row_number() OVER (ORDER BY score DESC NULLS LAST, feature) AS INTEGER) AS rank FROM s
"""


def rank_missing_or_zero(spark: SparkSession, data_dir: str) -> DataFrame:
    """Numeric demand columns by their share of missing or zero values."""
    return PR.rank_missing_or_zero(demand(spark, data_dir), RAW_NUMERIC)


RANK_MISSING_OR_ZERO_SQL = f"""
WITH l AS ({_union_long(RAW_NUMERIC, lambda c: f'CAST("{c}" AS DOUBLE)')}),
a AS (SELECT feature, count(*) AS n_rows, count_if(value IS NULL OR isnan(value)) AS n_missing,
             count_if(value = 0) AS n_zero FROM l GROUP BY feature)
SELECT feature, n_rows, n_missing, n_zero, (n_missing + n_zero) / n_rows AS fraction,
       CAST(row_number() OVER (ORDER BY (n_missing + n_zero) / n_rows DESC, feature) AS INTEGER) AS rank FROM a
"""


def compare_scales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Value ranges of the numeric demand columns and their ratio to the smallest positive range."""
    return PR.compare_scales(demand(spark, data_dir), RAW_NUMERIC)


COMPARE_SCALES_SQL = f"""
WITH l AS ({_union_long(RAW_NUMERIC, _valid)}),
r AS (SELECT feature, min(value) AS min, max(value) AS max, max(value) - min(value) AS range FROM l GROUP BY feature)
SELECT feature, min, max, range,
       CASE WHEN range IS NULL THEN NULL WHEN range = 0 THEN 0.0
            ELSE range / (SELECT min(range) FROM r WHERE range > 0) END AS ratio
FROM r
"""


def compare_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Statistics of the oldest and newest demand loads side by side per numeric feature."""
    df = demand(spark, data_dir)
    bounds = df.agg(F.min("data_version").alias("lo"), F.max("data_version").alias("hi")).first()
    return PR.compare_profiles(df, RAW_NUMERIC, "data_version", bounds["lo"], bounds["hi"])


def _side_sql(side: str, pick: str) -> str:
    body = f"""WITH l AS ({_union_long(RAW_NUMERIC, lambda c: f'CAST("{c}" AS DOUBLE)',
                                        source=f"(SELECT * FROM demand_hourly WHERE data_version = (SELECT {pick}(data_version) FROM demand_hourly))")})
    SELECT feature, count(value) AS {side}_present,
           avg(CASE WHEN isnan(value) THEN NULL ELSE value END) AS {side}_mean,
           stddev_pop(CASE WHEN isnan(value) THEN NULL ELSE value END) AS {side}_std,
           min(CASE WHEN isnan(value) THEN NULL ELSE value END) AS {side}_min,
           max(CASE WHEN isnan(value) THEN NULL ELSE value END) AS {side}_max
    FROM l GROUP BY feature"""
    return body


COMPARE_PROFILES_SQL = f"""
SELECT feature, left_present, right_present, left_mean, right_mean, left_std, right_std,
       left_min, right_min, left_max, right_max
FROM ({_side_sql('left', 'min')}) a JOIN ({_side_sql('right', 'max')}) b USING (feature)
"""


def late_arrival_report(spark: SparkSession, data_dir: str, grace_hours: int = 24) -> DataFrame:
    """Per weekly load: rows, rows that arrived more than ``grace_hours`` after their hour, and how late.

    Lateness is ingested_at minus the row's hour; re-delivered copies count
    as delivered.  One aggregate over the load column, no join.
    """
    return PR.late_arrivals(demand(spark, data_dir), "data_version", "datetime", "ingested_at", grace_hours)


LATE_ARRIVAL_REPORT_SQL = """
WITH l AS (SELECT data_version,
             (epoch(ingested_at) - epoch(strptime(datetime, '%Y-%m-%d %H:%M:%S'))) / 3600.0 AS late_hours
           FROM demand_hourly)
SELECT data_version, count(*) AS n_rows, count_if(late_hours > 24) AS n_late,
       count_if(late_hours > 24) / count(*) AS late_fraction, max(late_hours) AS max_late_hours
FROM l GROUP BY data_version
"""


def profile_recent_loads(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """The latest load beside the last month, quarter and year of weekly loads, merged from one small profile per load.

    With the same ``root``, only loads that came since the last call are read.
    """
    table = demand(spark, data_dir)
    profiles = LoadProfiles(spark, root or new_work_folder(spark, "load-profiles"))
    profiles.add(table, RAW_NUMERIC, RAW_TEXT)
    loads = [r["load"] for r in profiles.stored().select("load").distinct().orderBy(F.desc("load")).collect()]  # one row per load
    spans = {"latest": 1, "month": 4, "quarter": 13, "year": 52}
    groups = spark.createDataFrame([(name, load) for name, n in spans.items() for load in loads[:n]], "name string, load string")
    return profiles.merged(groups).withColumnRenamed("name", "span")
