"""Jobs that infer the data contract, render it and check data against it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loopwise.operators import contract as C
from loopwise.operators import validate as V
from loopwise.operators.prepare import prepared_values
from loopwise.plans.common import PREPARED_DEMAND_SQL, amended_contract, annotated, demand, prepared_demand
from loopwise.roles import DRIFT_FEATURES, DRIFT_THRESHOLD, PREPARED_COLUMNS, RAW_RANGES
from loopwise.sources.tables import read_table

SERVING = "SERVING"


def contract_from(prepared: DataFrame) -> DataFrame:
    """The amended contract inferred from the training rows of a prepared table."""
    return amended_contract(prepared.where(F.col("split") == "train"))


def contract_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """The contract's features, types and exclusions, which follow from the schema without a scan."""
    return annotated(C.schema_contract(prepared_values(demand(spark, data_dir)), PREPARED_COLUMNS))


def infer_contract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type, presence and string domain of each prepared feature, inferred from the training split."""
    train = prepared_demand(spark, data_dir).where(F.col("split") == "train")
    return C.infer_contract(train, PREPARED_COLUMNS, max_domain=100)


def amend_contract(spark: SparkSession, data_dir: str) -> DataFrame:
    """The inferred contract with drift thresholds and serving exclusions."""
    return contract_from(prepared_demand(spark, data_dir))


_TYPES = {"datetime": "STRING", "season": "STRING", "weather": "STRING", "daytype": "STRING",
          "temp": "FLOAT", "atemp": "FLOAT", "humidity": "INT", "windspeed": "FLOAT",
          "casual": "INT", "registered": "INT", "count": "INT"}

_FEATURES_VALUES = ", ".join(f"({i}, '{f}', '{_TYPES[f]}')" for i, f in enumerate(PREPARED_COLUMNS))
_NULLS = "\nUNION ALL ".join(f"SELECT '{f}' AS feature, count_if(\"{f}\" IS NULL) AS n_null FROM t"
                             for f in PREPARED_COLUMNS)
_STRINGS = "\nUNION ALL ".join(f"SELECT DISTINCT '{f}' AS feature, \"{f}\" AS value FROM t WHERE \"{f}\" IS NOT NULL"
                               for f in PREPARED_COLUMNS if _TYPES[f] == "STRING")

# DuckDB: the inferred contract of the prepared training split.
INFERRED_CONTRACT_SQL = PREPARED_DEMAND_SQL + f"""
, t AS (SELECT * FROM prepared WHERE split = 'train'),
f AS (SELECT * FROM (VALUES {_FEATURES_VALUES}) v(position, feature, type)),
nulls AS ({_NULLS}),
vals AS ({_STRINGS}),
dom AS (SELECT feature, list_sort(list(value)) AS domain FROM vals GROUP BY feature HAVING count(*) <= 100),
contract AS (
  SELECT CAST(f.position AS INTEGER) AS position, f.feature, f.type,
         CASE WHEN nulls.n_null = 0 THEN 'required' ELSE 'optional' END AS presence,
         CASE WHEN nulls.n_null = 0 THEN CAST(1.0 AS DOUBLE) END AS min_fraction, dom.domain
  FROM f JOIN nulls USING (feature) LEFT JOIN dom USING (feature)),
amended AS (
  SELECT *, CASE WHEN feature IN ('season', 'weather', 'daytype') THEN CAST(0.01 AS DOUBLE) END AS drift_threshold,
         CASE WHEN feature IN ('casual', 'registered', 'count') THEN ['SERVING'] ELSE CAST([] AS VARCHAR[]) END
           AS not_in_environment
  FROM contract)
"""

INFER_CONTRACT_SQL = INFERRED_CONTRACT_SQL + "SELECT * FROM contract"
AMEND_CONTRACT_SQL = INFERRED_CONTRACT_SQL + "SELECT * FROM amended"


def contract_features_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The contract as a feature table: quoted name, type, presence, valency, domain."""
    return C.contract_features(amend_contract(spark, data_dir))


CONTRACT_FEATURES_REPORT_SQL = INFERRED_CONTRACT_SQL + """
SELECT '''' || replace(feature, '''', '\\''') || '''' AS feature_name, type, presence, 'single' AS valency,
       CASE WHEN domain IS NOT NULL THEN '''' || replace(feature, '''', '\\''') || '''' ELSE '-' END AS domain
FROM amended
"""


def contract_domains_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each string domain of the contract as one line of quoted values."""
    return C.contract_domains(amend_contract(spark, data_dir))


CONTRACT_DOMAINS_REPORT_SQL = INFERRED_CONTRACT_SQL + """
SELECT '''' || replace(feature, '''', '\\''') || '''' AS domain,
       array_to_string(list_transform(domain, lambda v: '''' || replace(v, '''', '\\''') || ''''), ', ') AS "values"
FROM amended WHERE domain IS NOT NULL
"""


def raw_contract_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The contract of the raw demand table and of the stored models and transforms, one row per column."""
    parts = [C.table_contract(read_table(spark, data_dir, name), RAW_RANGES if name == "demand_hourly" else None)
             .select(F.lit(name).alias("table_name"), "*") for name in ("demand_hourly", "model_weights", "model_transforms")]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def check_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Contract features missing from the serving requests, and serving columns the contract does not know."""
    serving = read_table(spark, data_dir, "serving_requests")
    return V.check_columns(contract_columns(spark, data_dir), serving.columns, env=SERVING)


def check_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw demand columns whose type differs from the contract's."""
    return V.check_types(contract_columns(spark, data_dir), demand(spark, data_dir))


def check_presence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Features of the test split whose present fraction is below the contract minimum."""
    prepared = prepared_demand(spark, data_dir)
    contract = contract_from(prepared)
    test = prepared.where(F.col("split") == "test").drop("split")
    return V.check_presence(contract, test)


_PRESENCE = "\nUNION ALL ".join(f"SELECT '{f}' AS feature, count(\"{f}\") / count(*) AS present_fraction FROM x"
                                for f in PREPARED_COLUMNS)
CHECK_PRESENCE_SQL = INFERRED_CONTRACT_SQL + f"""
, x AS (SELECT * FROM prepared WHERE split = 'test'),
p AS ({_PRESENCE})
SELECT a.feature, p.present_fraction, a.min_fraction FROM amended a JOIN p USING (feature)
WHERE a.min_fraction IS NOT NULL AND p.present_fraction < a.min_fraction
"""


def check_string_domain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serving category values outside the contract's domains, with their share of requests."""
    contract = amend_contract(spark, data_dir)
    return V.check_string_domain(contract, read_table(spark, data_dir, "serving_requests"))


CHECK_STRING_DOMAIN_SQL = INFERRED_CONTRACT_SQL + """
, s AS (SELECT 'season' AS feature, season AS value FROM serving_requests
        UNION ALL SELECT 'weather', weather FROM serving_requests
        UNION ALL SELECT 'daytype', daytype FROM serving_requests),
n AS (SELECT count(*) AS n FROM serving_requests),
d AS (SELECT feature, unnest(domain) AS value FROM amended WHERE domain IS NOT NULL)
SELECT feature, value, count(*) AS count, count(*) / (SELECT n FROM n) AS fraction
FROM s WHERE value IS NOT NULL AND feature IN (SELECT feature FROM d)
  AND NOT EXISTS (SELECT 1 FROM d WHERE d.feature = s.feature AND d.value = s.value)
GROUP BY feature, value
"""


def check_numeric_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw demand columns whose valid values leave their declared range."""
    return V.check_numeric_range(demand(spark, data_dir), RAW_RANGES)


def _range_sql() -> str:
    parts = []
    for c, (lo, hi) in RAW_RANGES.items():
        v = f'CASE WHEN isnan(CAST("{c}" AS DOUBLE)) THEN NULL ELSE CAST("{c}" AS DOUBLE) END'
        conds = []
        if lo is not None:
            conds.append(f"{v} < {lo}")
        if hi is not None:
            conds.append(f"{v} > {hi}")
        lo_s = "NULL" if lo is None else str(lo)
        hi_s = "NULL" if hi is None else str(hi)
        parts.append(f"SELECT '{c}' AS feature, min({v}) AS observed_min, max({v}) AS observed_max, "
                     f"CAST({lo_s} AS DOUBLE) AS low, CAST({hi_s} AS DOUBLE) AS high, "
                     f"count_if({' OR '.join(conds)}) AS n_outside FROM demand_hourly")
    return "SELECT * FROM (" + "\nUNION ALL ".join(parts) + ") WHERE n_outside > 0"


CHECK_NUMERIC_RANGE_SQL = _range_sql()


def check_environment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Columns excluded when serving that appear in serving requests or in the prepared test rows."""
    serving = read_table(spark, data_dir, "serving_requests")
    return V.check_environment(contract_columns(spark, data_dir), {
        "serving_requests": serving.columns, "prepared_test": prepared_values(demand(spark, data_dir)).columns}, SERVING)


def check_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """L-infinity drift of category shares between the training and test periods."""
    prepared = prepared_demand(spark, data_dir)
    contract = contract_from(prepared)
    thresholds = {r["feature"]: r["drift_threshold"] for r in
                  contract.where(F.col("drift_threshold").isNotNull()).select("feature", "drift_threshold").collect()}
    train = prepared.where(F.col("split") == "train")
    test = prepared.where(F.col("split") == "test")
    return V.distribution_distance(train, test, thresholds)


def _distance_sql(left: str, right: str, threshold: str) -> str:
    return f"""
, lv AS (SELECT 'season' AS feature, season AS value FROM {left} UNION ALL SELECT 'weather', weather FROM {left}
         UNION ALL SELECT 'daytype', daytype FROM {left}),
rv AS (SELECT 'season' AS feature, season AS value FROM {right} UNION ALL SELECT 'weather', weather FROM {right}
         UNION ALL SELECT 'daytype', daytype FROM {right}),
lp AS (SELECT feature, value, count(*) / sum(count(*)) OVER (PARTITION BY feature) AS p
       FROM lv WHERE value IS NOT NULL GROUP BY feature, value),
rp AS (SELECT feature, value, count(*) / sum(count(*)) OVER (PARTITION BY feature) AS q
       FROM rv WHERE value IS NOT NULL GROUP BY feature, value),
j AS (SELECT coalesce(lp.feature, rp.feature) AS feature, lp.p, rp.q
      FROM lp FULL OUTER JOIN rp ON lp.feature = rp.feature AND lp.value = rp.value),
dd AS (SELECT feature, max(abs(coalesce(p, 0) - coalesce(q, 0))) AS d, count(p) AS np, count(q) AS nq
       FROM j GROUP BY feature),
f AS (SELECT * FROM (VALUES ('season'), ('weather'), ('daytype')) v(feature))
SELECT f.feature, CASE WHEN np > 0 AND nq > 0 THEN d END AS distance, CAST({threshold} AS DOUBLE) AS threshold,
       coalesce(CASE WHEN np > 0 AND nq > 0 THEN d END > {threshold}, false) AS anomaly
FROM f LEFT JOIN dd USING (feature)
"""


CHECK_DRIFT_SQL = PREPARED_DEMAND_SQL + """, tr AS (SELECT * FROM prepared WHERE split = 'train'),
te AS (SELECT * FROM prepared WHERE split = 'test')""" + _distance_sql("tr", "te", "0.01")


def check_serving_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    """L-infinity skew of category shares between training rows and distinct serving requests."""
    train = prepared_demand(spark, data_dir).where(F.col("split") == "train")
    serving = read_table(spark, data_dir, "serving_requests").dropDuplicates(["request_id"])
    return V.distribution_distance(train, serving, {f: DRIFT_THRESHOLD for f in DRIFT_FEATURES})


CHECK_SERVING_SKEW_SQL = PREPARED_DEMAND_SQL + """, tr AS (SELECT * FROM prepared WHERE split = 'train'),
sv AS (SELECT * FROM serving_requests QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY received_at) = 1)
""" + _distance_sql("tr", "sv", "0.01")


def check_valency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored weight lists whose length does not match their layer's number of inputs."""
    return V.check_weight_valency(read_table(spark, data_dir, "model_weights"),
                                  read_table(spark, data_dir, "model_transforms"))


CHECK_VALENCY_SQL = """
WITH first AS (SELECT model_version,
                 sum(CASE WHEN kind = 'zscore' THEN 1 WHEN kind = 'vocabulary' THEN coalesce(len(vocabulary), 0)
                          ELSE 0 END) AS n
               FROM model_transforms GROUP BY model_version),
units AS (SELECT model_version, layer + 1 AS layer, count(DISTINCT unit) AS n FROM model_weights GROUP BY ALL),
x AS (SELECT w.model_version, w.layer, w.unit, CAST(len(w.weights) AS INTEGER) AS n_values,
             CAST(coalesce(CASE WHEN w.layer = 1 THEN f.n ELSE u.n END, 0) AS INTEGER) AS expected
      FROM model_weights w LEFT JOIN first f USING (model_version)
      LEFT JOIN units u ON u.model_version = w.model_version AND u.layer = w.layer)
SELECT * FROM x WHERE n_values IS DISTINCT FROM expected
"""


def check_numeric_skew(spark: SparkSession, data_dir: str, threshold: float = 0.1) -> DataFrame:
    """Jensen-Shannon divergence of the numeric features between training rows and distinct serving
    requests, over ten buckets of the training range; flagged above the threshold."""
    train = prepared_demand(spark, data_dir).where(F.col("split") == "train")
    serving = read_table(spark, data_dir, "serving_requests").dropDuplicates(["request_id"])
    return V.numeric_divergence(train, serving, {f: threshold for f in ("temp", "atemp", "humidity", "windspeed")})


def _skew_sql() -> str:
    parts_l = " UNION ALL ".join(
        f"SELECT '{f}' AS feature, CAST({f} AS DOUBLE) AS value FROM tr" for f in ("temp", "atemp", "humidity", "windspeed"))
    parts_r = " UNION ALL ".join(
        f"SELECT '{f}' AS feature, CAST({f} AS DOUBLE) AS value FROM sv" for f in ("temp", "atemp", "humidity", "windspeed"))
    return PREPARED_DEMAND_SQL + f"""
, tr AS (SELECT * FROM prepared WHERE split = 'train'),
sv AS (SELECT * FROM serving_requests QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY received_at) = 1),
lv AS (SELECT * FROM ({parts_l}) WHERE value IS NOT NULL AND NOT isnan(value)),
rv AS (SELECT * FROM ({parts_r}) WHERE value IS NOT NULL AND NOT isnan(value)),
rg AS (SELECT feature, min(value) AS m, max(value) AS mx FROM lv GROUP BY feature),
lb AS (SELECT lv.feature, CASE WHEN mx = m THEN 0 ELSE least(9, greatest(0, CAST(floor((value - m) / ((mx - m) / 10.0)) AS INTEGER))) END AS b
       FROM lv JOIN rg USING (feature)),
rb AS (SELECT rv.feature, CASE WHEN mx = m THEN 0 ELSE least(9, greatest(0, CAST(floor((value - m) / ((mx - m) / 10.0)) AS INTEGER))) END AS b
       FROM rv JOIN rg USING (feature)),
ls AS (SELECT feature, b, count(*) / sum(count(*)) OVER (PARTITION BY feature) AS p FROM lb GROUP BY feature, b),
rs AS (SELECT feature, b, count(*) / sum(count(*)) OVER (PARTITION BY feature) AS q FROM rb GROUP BY feature, b),
j AS (SELECT coalesce(ls.feature, rs.feature) AS feature, coalesce(p, 0) AS p, coalesce(q, 0) AS q,
             ls.feature IS NOT NULL AS hp, rs.feature IS NOT NULL AS hq
      FROM ls FULL OUTER JOIN rs ON ls.feature = rs.feature AND ls.b = rs.b),
d AS (SELECT feature,
             0.5 * sum(CASE WHEN p > 0 THEN p * log2(p / ((p + q) / 2)) ELSE 0 END)
           + 0.5 * sum(CASE WHEN q > 0 THEN q * log2(q / ((p + q) / 2)) ELSE 0 END) AS js,
             bool_or(hp) AS hp, bool_or(hq) AS hq
      FROM j GROUP BY feature),
f AS (SELECT * FROM (VALUES ('temp'), ('atemp'), ('humidity'), ('windspeed')) t(feature))
SELECT f.feature, CASE WHEN hp AND hq THEN js END AS divergence, CAST(0.1 AS DOUBLE) AS threshold,
       coalesce(CASE WHEN hp AND hq THEN js END > 0.1, false) AS anomaly
FROM f LEFT JOIN d USING (feature)
"""


CHECK_NUMERIC_SKEW_SQL = _skew_sql()
