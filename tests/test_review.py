"""Stored models reviewed: their source files and the features they rely on."""

from __future__ import annotations

import pytest

from loopwise.operators.influence import feature_influence
from loopwise.plans import review_jobs as J
from tests.oracle import assert_same

CASES = [(J.trace_training_sources, J.TRACE_TRAINING_SOURCES_SQL),
         (J.measure_feature_influence, J.MEASURE_FEATURE_INFLUENCE_SQL)]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_jobs_match_sql(spark, sf0001, odd_dir, job, sql):
    assert_same(job(spark, sf0001), sf0001, sql)
    assert_same(job(spark, odd_dir), odd_dir, sql)


def test_a_feature_without_weight_has_no_influence(spark):
    """A made-up network that adds up x and the indicator of 'a', and ignores y."""
    transforms = spark.createDataFrame(
        [("m", "x", "zscore", 0, 1.0, 2.0, None), ("m", "y", "zscore", 1, 0.0, 1.0, None), ("m", "c", "vocabulary", 2, None, None, ["a", "b"])],
        "model_version string, feature string, kind string, position int, mean double, std double, vocabulary array<string>")
    weights = spark.createDataFrame([("m", 1, 0, [1.0, 0.0, 3.0, 0.0], 10.0), ("m", 2, 0, [1.0], 0.0)],
                                    "model_version string, layer int, unit int, weights array<double>, bias double")
    rows = spark.createDataFrame([(3.0, 5.0, "a", 14), (1.0, 2.0, "b", 9), (5.0, 1.0, None, 12), (None, 1.0, "a", 1), (1.0, 1.0, "a", None)],
                                 "x double, y double, c string, label long")
    found = {r["feature"]: r for r in feature_influence(rows, weights, transforms, "label").collect()}
    assert {r["example_count"] for r in found.values()} == {3}
    assert found["x"]["rmse"] == pytest.approx((1 / 3) ** 0.5) and found["y"]["ratio"] == 1.0
    assert found["x"]["rmse_without"] == pytest.approx((6 / 3) ** 0.5)
    assert found["c"]["rmse_without"] == pytest.approx((10 / 3) ** 0.5)
