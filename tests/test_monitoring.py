"""Models in service and the baselines that new data is checked against."""

from __future__ import annotations

import pytest

from loopwise.operators import contract as C
from loopwise.operators.repair import repair_categories
from loopwise.plans import contract_jobs, monitoring_jobs as J
from loopwise.plans.common import annotated
from loopwise.plans.cycle import validate_against
from loopwise.sources.tables import read_table, read_written
from tests.oracle import assert_same

CASES = [(J.repair_serving_requests, J.REPAIR_SERVING_REQUESTS_SQL),
         (J.monitor_serving_accuracy, J.MONITOR_SERVING_ACCURACY_SQL),
         (J.measure_model_staleness, J.MEASURE_MODEL_STALENESS_SQL)]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_jobs_match_sql(spark, sf0001, odd_dir, job, sql):
    assert_same(job(spark, sf0001), sf0001, sql)
    assert_same(job(spark, odd_dir), odd_dir, sql)


def test_repair_changes_case_and_white_space_only(spark):
    values = ["light rain", " Light\u00a0 RAIN\u00a0", "drizzle", None, ""]
    rows = spark.createDataFrame(list(enumerate(values)), "id int, weather string")
    repaired = repair_categories(rows, {"weather": ["light rain", "clear"]})
    found = {r["id"]: (r["weather"], r["status"]) for r in repaired.collect()}
    assert found == {0: ("light rain", "clean"), 1: ("light rain", "repaired"), 2: ("drizzle", "unknown"),
                     3: (None, "clean"), 4: ("", "unknown")}
    again = repair_categories(repaired.drop("status"), {"weather": ["light rain", "clear"]})
    assert {r["id"]: r["weather"] for r in again.collect()} == {i: w for i, (w, _) in found.items()}


def test_table_contract_shows_lengths_ranges_and_domains(spark):
    rows = spark.createDataFrame([("a", 1, 2.0, ["x"], [1.0]), ("b", None, 3.0, ["x", None, "y"], None)],
                                 "t string, n long, d double, l array<string>, m array<double>")
    found = {r[0]: tuple(r)[1:] for r in C.table_contract(rows, {"n": (0, 9), "d": (0, None)}).collect()}
    assert found == {"'t'": ("STRING", "required", "single", "'t'"), "'n'": ("INT", "optional", "single", "[0,9]"),
                     "'d'": ("FLOAT", "required", "single", "[0.000000,inf)"), "'l'": ("STRING", "required", "[1,3]", "'l'"),
                     "'m'": ("FLOAT", "optional", "single", "-")}
    many = spark.range(101).selectExpr("CAST(id AS string) AS t")
    assert C.table_contract(many).first()["domain"] == "-" and C.table_contract(many.limit(100)).first()["domain"] == "'t'"


def test_every_kind_of_anomaly_is_reported(spark):
    """Made-up rows, each column breaking one rule of the contract."""
    features = "season string, daytype string, temp double, humidity long, count long"
    good = spark.createDataFrame([(1, "train", "fall", "weekend", 1.0, 5, 3)], f"row_id long, split string, {features}")
    contract = annotated(C.infer_contract(good, ["season", "daytype", "temp", "humidity", "count"]))
    shares = spark.createDataFrame([("season", "fall", 1.0), ("daytype", "weekend", 1.0)], "feature string, value string, share double")
    bad = spark.createDataFrame([(1, "train", "fog", None, "warm", 400, [1, 2], 1)],
                                "row_id long, split string, season string, daytype string, temp string, humidity long, tags array<int>, extra int")
    serving = spark.createDataFrame([("fall", 1)], "season string, count long").selectExpr("*", "'weekend' AS daytype")
    found = {(r["feature"], r["kind"]) for r in validate_against(bad, contract, shares, serving).collect()}
    assert found == {("count", "column_missing"), ("tags", "column_unexpected"), ("extra", "column_unexpected"), ("temp", "type"),
                     ("daytype", "presence"), ("season", "string_domain"), ("humidity", "range"), ("tags", "valency"),
                     ("count", "environment"), ("season", "drift"), ("season", "skew")}


def test_schema_checks_read_no_rows(spark, sf0001):
    for job in (contract_jobs.check_columns, contract_jobs.check_types, contract_jobs.check_environment):
        assert "FileScan" not in job(spark, sf0001)._jdf.queryExecution().toString()


def test_only_a_missing_table_counts_as_empty(spark, tmp_path):
    assert read_written(spark, str(tmp_path / "none"), "a long").count() == 0
    with pytest.raises(Exception, match="nosuchscheme"):
        read_written(spark, "nosuchscheme://x/y", "a long").count()
