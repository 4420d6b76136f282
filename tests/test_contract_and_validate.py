"""Contract and validation jobs against DuckDB check SQL, and every check firing on constructed data."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from loopwise.operators import contract as C
from loopwise.operators import validate as V
from loopwise.plans import contract_jobs as J
from tests.oracle import assert_same

CASES = [
    (J.infer_contract, J.INFER_CONTRACT_SQL),
    (J.amend_contract, J.AMEND_CONTRACT_SQL),
    (J.contract_features_report, J.CONTRACT_FEATURES_REPORT_SQL),
    (J.contract_domains_report, J.CONTRACT_DOMAINS_REPORT_SQL),
    (J.check_presence, J.CHECK_PRESENCE_SQL),
    (J.check_string_domain, J.CHECK_STRING_DOMAIN_SQL),
    (J.check_numeric_range, J.CHECK_NUMERIC_RANGE_SQL),
    (J.check_drift, J.CHECK_DRIFT_SQL),
    (J.check_serving_skew, J.CHECK_SERVING_SKEW_SQL),
    (J.check_valency, J.CHECK_VALENCY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_contract_job_matches_reference_sql(spark, sf001, job, sql):
    assert_same(job(spark, sf001), sf001, sql)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_contract_job_on_odd_rows(spark, odd_dir, job, sql):
    assert_same(job(spark, odd_dir), odd_dir, sql)


def test_columns_types_and_environment(spark, sf001):
    cols = {(r["feature"], r["kind"]) for r in J.check_columns(spark, sf001).collect()}
    assert cols == {("request_id", "unexpected"), ("received_at", "unexpected"),
                    ("system_code", "unexpected"), ("station_id", "unexpected")}
    types = {(r["feature"], r["expected_type"], r["observed_type"]) for r in J.check_types(spark, sf001).collect()}
    assert types == {("season", "STRING", "INT"), ("weather", "STRING", "INT")}
    env = {(r["source"], r["feature"]) for r in J.check_environment(spark, sf001).collect()}
    assert env == {("prepared_test", "casual"), ("prepared_test", "registered"), ("prepared_test", "count")}


def _contract(spark, df, features):
    return C.amend_contract(C.infer_contract(df, features), {"c": 0.25}, {"label": ["SERVING"]})


def test_each_check_fires_and_stays_quiet(spark):
    base = spark.createDataFrame([(1, "a", 1.0, 10), (2, "b", 2.0, 20), (3, "a", 3.0, 30), (4, "b", 4.0, 40)],
                                 "id long, c string, x double, label long")
    contract = _contract(spark, base, ["c", "x", "label"])
    # missing and extra column
    dirty = base.drop("x").withColumn("extra", F.lit(1))
    kinds = {(r["feature"], r["kind"]) for r in V.check_columns(contract, dirty.columns).collect()}
    assert ("x", "missing") in kinds and ("extra", "unexpected") in kinds
    assert V.check_columns(contract, ["c", "x", "label"]).count() == 0
    # changed type; INT where FLOAT is expected passes
    assert V.check_types(contract, base.withColumn("x", F.col("x").cast("string"))).count() == 1
    assert V.check_types(contract, base.withColumn("x", F.col("x").cast("long"))).count() == 0
    # missing values
    holes = base.withColumn("x", F.when(F.col("id") == 1, None).otherwise(F.col("x")))
    pres = V.check_presence(contract, holes).collect()
    assert [(r["feature"], r["present_fraction"]) for r in pres] == [("x", 0.75)]
    assert V.check_presence(contract, base).count() == 0
    # new category
    dom = V.check_string_domain(contract, base.withColumn("c", F.lit("z"))).collect()
    assert [(r["value"], r["count"], r["fraction"]) for r in dom] == [("z", 4, 1.0)]
    assert V.check_string_domain(contract, base).count() == 0
    # out of range
    assert V.check_numeric_range(base, {"x": (0.0, 3.0)}).first()["n_outside"] == 1
    assert V.check_numeric_range(base, {"x": (0.0, 10.0)}).count() == 0
    # label leak
    assert V.check_environment(contract, {"s": base.columns}, "SERVING").count() == 1
    assert V.check_environment(contract, {"s": ["c", "x"]}, "SERVING").count() == 0


def test_drift_boundary_and_symmetry(spark):
    left = spark.createDataFrame([("a",), ("b",)], "c string")
    right = spark.createDataFrame([("a",), ("a",), ("a",), ("b",)], "c string")
    d = V.distribution_distance(left, right, {"c": 0.25}).first()
    assert d["distance"] == pytest.approx(0.25) and d["anomaly"] is False
    d2 = V.distribution_distance(right, left, {"c": 0.25}).first()
    assert d2["distance"] == pytest.approx(d["distance"])
    empty = spark.createDataFrame([(None,)], "c string")
    e = V.distribution_distance(left, empty, {"c": 0.25}).first()
    assert e["distance"] is None and e["anomaly"] is False


def test_reports_escape_quotes_and_handle_no_domain(spark):
    df = spark.createDataFrame([("it's", 1.0)], "c string, x double")
    contract = C.infer_contract(df, ["c", "x"])
    feats = {r["feature_name"]: r["domain"] for r in C.contract_features(contract).collect()}
    assert feats == {"'c'": "'c'", "'x'": "-"}
    doms = C.contract_domains(contract).collect()
    assert doms[0]["values"] == "'it\\'s'"
    assert C.contract_domains(C.infer_contract(df, ["x"])).count() == 0


def test_short_and_long_lists(spark, sf001):
    emb = spark.read.parquet(f"{sf001}/embeddings.parquet")
    cut = emb.withColumn("embedding", F.when(F.col("vec_id") % 7 == 0, F.slice("embedding", 1, 63))
                         .otherwise(F.col("embedding")))
    out = V.check_list_lengths(cut, {"embedding": (64, 64)}).collect()
    assert len(out) == 1 and out[0]["min_length"] == 63 and out[0]["n_short"] > 0 and out[0]["n_long"] == 0
    assert V.check_list_lengths(emb, {"embedding": (64, 64)}).count() == 0


def test_numeric_skew_matches_reference_sql(spark, sf001):
    assert_same(J.check_numeric_skew(spark, sf001), sf001, J.CHECK_NUMERIC_SKEW_SQL)


def test_numeric_divergence_bounds(spark):
    a = spark.createDataFrame([(float(i),) for i in range(10)], "x double")
    same = V.numeric_divergence(a, a, {"x": 0.1}).first()
    assert same["divergence"] == pytest.approx(0.0) and same["anomaly"] is False
    far = spark.createDataFrame([(100.0,)] * 5, "x double")
    apart = V.numeric_divergence(a, far, {"x": 0.1}).first()
    assert 0.0 < apart["divergence"] <= 1.0 and apart["anomaly"] is True
