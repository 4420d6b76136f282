"""Registry jobs against DuckDB check SQL, and the promotion and gate cases."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from loopwise.operators import evaluate as E
from loopwise.operators import registry as R
from loopwise.plans import registry_jobs as J
from tests.oracle import assert_same

CASES = [
    (J.list_models, J.LIST_MODELS_SQL),
    (J.best_trial, J.BEST_TRIAL_SQL),
    (J.promote_approved_models, J.PROMOTE_APPROVED_MODELS_SQL),
    (J.resolve_baseline, J.RESOLVE_BASELINE_SQL),
    (J.analyse_and_gate_candidate, J.ANALYSE_AND_GATE_CANDIDATE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_registry_job_matches_reference_sql(spark, sf001, job, sql):
    assert_same(job(spark, sf001), sf001, sql)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_registry_job_on_odd_rows(spark, odd_dir, job, sql):
    assert_same(job(spark, odd_dir), odd_dir, sql)


def _decisions(spark, rows):
    return spark.createDataFrame(rows, "decided_at timestamp_ntz, pipeline_version string, data_version string, "
                                       "model_version string, decision string, rmse double")


def test_promotion_is_idempotent_and_ignores_ko(spark):
    t = dt.datetime(2025, 1, 1)
    ok = ("v1", "d1", "m1")
    rows = [(t, *ok, "OK", 1.0), (t + dt.timedelta(minutes=10), *ok, "OK", 1.0),
            (t + dt.timedelta(days=1), "v1", "d2", "m2", "KO", 2.0)]
    root = tempfile.mkdtemp(prefix="registry-")
    reg = R.Registry(spark, root)
    first = reg.promote(_decisions(spark, rows)).collect()
    assert [(r["sequence"], r["version_name"], r["is_default"]) for r in first] == [(1, "v1__d1__m1", True)]
    again = reg.promote(_decisions(spark, rows)).collect()
    assert again == first
    assert reg.baselines().count() == 1
    later = [(t + dt.timedelta(days=2), "v1", "d3", "m3", "OK", 0.5)]
    out = sorted(reg.promote(_decisions(spark, later)).collect(), key=lambda r: r["sequence"])
    assert [(r["sequence"], r["model_version"], r["is_default"]) for r in out] == [(1, "m1", False), (2, "m3", True)]
    base = R.resolve_baseline(spark.createDataFrame([("v1", "d0"), ("v2", "e0")], "pipeline_version string, data_version string"),
                              reg.promotions()).orderBy("pipeline_version").collect()
    assert [(r["baseline_data_version"], r["source"]) for r in base] == [("d3", "promotion"), ("e0", "bootstrap")]


@pytest.mark.parametrize("scores,expected", [
    ([("p", "m1", 3.0)], "OK"),                       # alone
    ([("p", "m0", 4.0), ("p", "m1", 3.0)], "OK"),     # best
    ([("p", "m0", 3.0), ("p", "m1", 3.0)], "OK"),     # tied
    ([("p", "m0", 2.0), ("p", "m1", 3.0)], "KO"),     # worse
    ([("p", "m0", 2.0), ("p", "m1", float("nan"))], "KO"),  # NaN
])
def test_gate_cases(spark, scores, expected):
    df = spark.createDataFrame(scores, "pipeline_version string, model_version string, rmse double")
    gate = {r["model_version"]: r["decision"] for r in E.deployment_gate(df).collect()}
    assert gate["m1"] == expected
    cand = E.gate_candidate(df.withColumn("data_version", F.lit("d")), "m1").first()
    assert cand["decision"] == expected


def test_failed_trial_never_wins(spark):
    trials = spark.createDataFrame(
        [("m", 1, None), ("m", 2, float("nan")), ("m", 3, 5.0), ("m", 4, 5.0)],
        "model_version string, trial_id long, rmse double")
    for c in ("hidden_units_1", "hidden_units_2", "hidden_units_3", "batch_size", "num_epochs"):
        trials = trials.withColumn(c, F.lit(8).cast("long"))
    trials = trials.withColumn("learning_rate", F.lit(0.001))
    best = R.best_trial(trials).first()
    assert (best["trial_id"], best["rmse"]) == (3, 5.0)
