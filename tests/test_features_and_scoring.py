"""Feature transforms and network scoring against DuckDB check SQL, plus edge cases."""

from __future__ import annotations

import numpy as np
import pytest

from loopwise.operators import features as FT
from loopwise.plans import model_jobs as J
from tests.oracle import assert_same

CASES = [
    (J.fit_zscore_moments, J.FIT_ZSCORE_MOMENTS_SQL),
    (J.fit_vocabulary, J.FIT_VOCABULARY_SQL),
    (J.lookup_vocabulary_index, J.LOOKUP_VOCABULARY_INDEX_SQL),
    (J.assemble_feature_vectors, J.ASSEMBLE_FEATURE_VECTORS_SQL),
    (J.apply_saved_transform, J.APPLY_SAVED_TRANSFORM_SQL),
    (J.score_serving_requests, J.SCORE_SERVING_REQUESTS_SQL),
    (J.score_test_examples, J.SCORE_TEST_EXAMPLES_SQL),
    (J.rescore_registered_models, J.RESCORE_REGISTERED_MODELS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_feature_job_matches_reference_sql(spark, sf001, job, sql):
    assert_same(job(spark, sf001), sf001, sql)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_feature_job_on_odd_rows(spark, odd_dir, job, sql):
    assert_same(job(spark, odd_dir), odd_dir, sql)


def test_vocabulary_tie_order_and_unknowns(spark):
    df = spark.createDataFrame([("b",), ("a",), ("c",), ("c",), ("",), (None,)], "v string")
    vocab = [(r["value"], r["index"]) for r in FT.fit_vocabulary(df, ["v"]).orderBy("index").collect()]
    assert vocab == [("c", 0), ("b", 1), ("a", 2)]
    fitted = FT.FittedTransform.fit(df, [], ["v"])
    probe = spark.createDataFrame([("c",), ("z",), (None,), ("C",)], "v string")
    idx = [r["v_index"] for r in fitted.indices(probe).collect()]
    assert idx == [0, -1, -1, -1]
    vec = [r["f"] for r in probe.select(fitted.feature_vector().alias("f")).collect()]
    assert vec[0] == [1.0, 0.0, 0.0] and vec[1] == [0.0, 0.0, 0.0]


def test_constant_column_is_only_centred(spark):
    df = spark.createDataFrame([(7.0,), (7.0,), (None,), (float("nan"),)], "x double")
    fitted = FT.FittedTransform.fit(df, ["x"], [])
    z = [r["x"] for r in fitted.transform(df).collect()]
    assert z[:2] == [0.0, 0.0] and z[2] is None and z[3] is None


def test_transform_round_trip_through_store_layout(spark, sf001):
    prepared, fitted = J.fitted_transform(spark, sf001)
    stored = fitted.to_frame(spark, "v1")
    again = FT.FittedTransform.load(stored, "v1")
    assert again.ordered() == fitted.ordered()


def test_a_large_vocabulary_is_joined(spark):
    from loopwise.operators.features import FittedTransform
    rows = spark.range(20_000).selectExpr("CAST(id AS string) AS word", "IF(id % 2 = 0, 'even', 'odd') AS parity")
    fitted = FittedTransform.fit(rows, [], ["word", "parity"])
    indexed = fitted.indices(rows.union(spark.createDataFrame([("new", None)], "word string, parity string")))
    known = indexed.where("word <> 'new'")
    assert known.select("word_index").distinct().count() == 20_000
    assert known.selectExpr("min(word_index)", "max(word_index)").first()[:] == (0, 19_999)
    assert indexed.where("word = 'new'").select("word_index", "parity_index").first()[:] == (-1, -1)


def test_vectors_of_a_large_vocabulary(spark):
    rows = spark.createDataFrame([("a", 1.0), ("b", 3.0), ("b", None), (None, 2.0)], "word string, x double")
    small, large = FT.FittedTransform.fit(rows, ["x"], ["word"]), FT.FittedTransform.fit(rows, ["x"], ["word"], max_vocabulary=1)
    assert large.large and not small.large and large.width == small.width == 3
    vectors = lambda fitted: sorted(map(str, fitted.with_vector(rows).select("word", "x", "features").collect()))
    assert vectors(large) == vectors(small)
    assert [tuple(r) for r in large.encoded(rows, ["word"]).where("word = 'a'").collect()] == [("a", [(1 - 2) / small.numeric[0][2]], [1])]
    assert [r["vocabulary"] for r in large.to_frame(spark, "m").where("kind = 'vocabulary'").collect()] == [["b", "a"]]
