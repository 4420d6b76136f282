"""Profiling jobs against their DuckDB check SQL, and bounds of the sketch-based variants."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from loopwise.operators import profile as PR
from loopwise.operators.load_profiles import LoadProfiles
from loopwise.plans import profile_jobs as J
from loopwise.roles import RAW_NUMERIC
from loopwise.session import new_work_folder
from loopwise.sources.tables import read_table
from tests.oracle import assert_same, duck

CASES = [
    (J.describe_numeric, J.DESCRIBE_NUMERIC_SQL),
    (J.profile_presence, J.PROFILE_PRESENCE_SQL),
    (J.profile_numeric, J.PROFILE_NUMERIC_SQL),
    (J.profile_strings, J.PROFILE_STRINGS_SQL),
    (J.top_values, J.TOP_VALUES_SQL),
    (J.histogram_equal_width, J.HISTOGRAM_EQUAL_WIDTH_SQL),
    (J.histogram_quantiles, J.HISTOGRAM_QUANTILES_SQL),
    (J.profile_value_lengths, J.PROFILE_VALUE_LENGTHS_SQL),
    (J.rank_non_uniformity, J.RANK_NON_UNIFORMITY_SQL),
    (J.rank_missing_or_zero, J.RANK_MISSING_OR_ZERO_SQL),
    (J.compare_scales, J.COMPARE_SCALES_SQL),
    (J.compare_profiles, J.COMPARE_PROFILES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_profile_job_matches_reference_sql(spark, sf001, job, sql):
    assert_same(job(spark, sf001), sf001, sql)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_profile_job_on_odd_rows(spark, odd_dir, job, sql):
    assert_same(job(spark, odd_dir), odd_dir, sql)


def test_approx_median_within_rank_error(spark, sf001):
    approx = {r["feature"]: r for r in J.profile_numeric_approx(spark, sf001).collect()}
    exact = {r["feature"]: r for r in J.profile_numeric(spark, sf001).collect()}
    for feature, row in approx.items():
        assert row["n_present"] == exact[feature]["n_present"]
        assert row["mean"] == pytest.approx(exact[feature]["mean"])
        _, values = duck(sf001, f'SELECT CAST("{feature}" AS DOUBLE) FROM demand_hourly')
        valid = sorted(v[0] for v in values if v[0] is not None and v[0] == v[0])
        n = len(valid)
        ranks = [i for i, v in enumerate(valid) if v == row["median"]]
        assert ranks, f"{feature}: median is not a value of the column"
        target = 0.5 * (n - 1)
        assert min(abs(r - target) for r in ranks) <= 0.01 * n


def test_approx_deciles_within_rank_error(spark, sf001):
    rows = J.histogram_quantiles_approx(spark, sf001).collect()
    assert len(rows) == 5 * 11
    for feature in {r["feature"] for r in rows}:
        _, values = duck(sf001, f'SELECT CAST("{feature}" AS DOUBLE) FROM demand_hourly')
        valid = sorted(v[0] for v in values if v[0] is not None and v[0] == v[0])
        n = len(valid)
        for r in (x for x in rows if x["feature"] == feature):
            ranks = [i for i, v in enumerate(valid) if v == r["value"]]
            assert ranks and min(abs(k - r["q"] * (n - 1)) for k in ranks) <= 0.01 * n


def test_approx_distinct_within_five_percent(spark, sf001):
    approx = {r["feature"]: r for r in J.profile_strings_approx(spark, sf001).collect()}
    exact = {r["feature"]: r for r in J.profile_strings(spark, sf001).collect()}
    for feature, row in approx.items():
        assert row["n_present"] == exact[feature]["n_present"]
        assert abs(row["n_unique_approx"] - exact[feature]["n_unique"]) <= 0.05 * exact[feature]["n_unique"]


def test_constant_and_empty_features(spark):
    df = spark.createDataFrame([(7.0, None), (7.0, None), (7.0, None)], "c double, e double")
    hist = PR.histogram_equal_width(df, ["c", "e"]).collect()
    assert [(r["feature"], r["bucket"], r["low"], r["high"], r["count"]) for r in hist] == [("c", 0, 7.0, 7.0, 3)]
    prof = {r["feature"]: r for r in PR.profile_numeric(df, ["c", "e"]).collect()}
    assert prof["c"]["std"] == 0.0 and prof["e"]["mean"] is None and prof["e"]["n_present"] == 0


def test_value_tie_and_nan_handling(spark):
    df = spark.createDataFrame([("b",), ("a",), ("c",), ("c",), (None,)], "v string")
    top = PR.top_values(df, ["v"], k=2).collect()
    assert [(r["value"], r["count"]) for r in top] == [("c", 2), ("a", 1)]
    nan = spark.createDataFrame([(float("nan"),), (0.0,), (None,), (2.0,)], "x double")
    p = PR.profile_numeric(nan, ["x"]).first()
    assert (p["n_present"], p["n_nan"], p["n_zero"], p["mean"], p["max"]) == (3, 1, 1, 1.0, 2.0)


def test_late_arrival_report(spark, sf001):
    assert_same(J.late_arrival_report(spark, sf001), sf001, J.LATE_ARRIVAL_REPORT_SQL)


@pytest.mark.parametrize("most_values", [100, 5000, 5_000_000])
def test_quantiles_are_exact_however_often_values_are_sketched(spark, most_values):
    n = 300_000
    df = spark.range(n).selectExpr("double(pmod(xxhash64(id), 1000003)) AS spread", "IF(id % 3 = 0, 5D, double(id % 7)) AS tied", "CAST(NULL AS double) AS none",
                                   "IF(id % 1000 = 0, double('NaN'), -double(id)) AS falling")
    qs = [0.0, 0.001, 0.5, 0.77, 1.0]
    found, _ = PR._quantiles(df, df.columns, qs, most_values=most_values)
    columns = df.toPandas()
    assert set(found) == {"spread", "tied", "falling"}
    for name, values in found.items():
        assert values == pytest.approx(columns[name].dropna().quantile(qs).tolist(), rel=1e-12)


def test_a_sketch_that_misses_is_made_good(spark, monkeypatch):
    monkeypatch.setattr(PR, "RANK_ERROR", -0.1)
    found, _ = PR._quantiles(spark.range(10_000).selectExpr("double(id) AS x"), ["x"], [0.25, 0.5])
    assert found == {"x": [2499.75, 4999.5]}


def test_merged_load_profiles_match_the_rows(spark, sf0001, odd_dir):
    for folder in (sf0001, odd_dir):
        table = read_table(spark, folder, "demand_hourly")
        loads = sorted(r[0] for r in table.select("data_version").distinct().collect())
        merged = {(r["span"], r["feature"]): r for r in J.profile_recent_loads(spark, folder).collect()}
        for span, n in (("latest", 1), ("quarter", 13)):
            rows = table.where(F.col("data_version").isin(loads[-n:]))
            for want in PR.profile_numeric(rows, RAW_NUMERIC).collect():
                got = merged[span, want["feature"]]
                assert all(got[k] == want[k] for k in ("n_present", "n_nan", "n_zero", "min", "max"))
                assert (got["mean"], got["std"]) == (pytest.approx(want["mean"]), pytest.approx(want["std"]))
                below, upto = rows.agg(F.count_if(F.col(want["feature"]) < got["median"]), F.count_if(F.col(want["feature"]) <= got["median"])).first()
                middle, n_valid = (got["n_present"] - got["n_nan"]) / 2, got["n_present"] - got["n_nan"]
                assert below - 0.01 * n_valid - 1 <= middle <= upto + 0.01 * n_valid + 1
            for want in PR.profile_strings(rows, ["source_uri", "datetime"]).collect():
                assert merged[span, want["feature"]]["n_distinct"] == pytest.approx(want["n_unique"], rel=0.05)


def test_a_stored_load_is_not_read_again(spark):
    store = LoadProfiles(spark, new_work_folder(spark, "test-profiles"))
    rows = lambda *loads: spark.createDataFrame([(v, float(x), "t") for v, x in loads], "data_version string, x double, t string")
    store.add(rows(("a", 1), ("a", 3)), ["x"], ["t"])
    store.add(rows(("a", 100), ("b", 8)), ["x"], ["t"])
    store.add(rows(("b", 100)), ["x"], ["t"])
    both = spark.createDataFrame([("all", "a"), ("all", "b")], "name string, load string")
    found = {r["feature"]: r for r in store.merged(both).collect()}
    assert (found["x"]["n_loads"], found["x"]["mean"], found["x"]["max"], found["t"]["n_distinct"], found["t"]["mean"]) == (2, 4.0, 8.0, 1, None)
