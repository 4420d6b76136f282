"""Properties that must hold for any input, checked on generated small tables."""

from __future__ import annotations

import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from loopwise.operators import evaluate as E
from loopwise.operators import validate as V
from loopwise.operators.prepare import split_ordered

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


@SETTINGS
@given(st.lists(st.tuples(st.integers(0, 50), st.integers(0, 10_000)), min_size=0, max_size=60))
def test_ordered_split_is_disjoint_complete_and_layout_free(spark, rows):
    df = spark.createDataFrame(rows, "hour int, id long")
    distinct = sorted(set(rows))
    n = len(distinct)
    results = []
    for parts in (1, 7):
        out = split_ordered(df.repartition(parts), ["hour", "id"], distinct_on_order=True)
        got = sorted((r["hour"], r["id"], r["split"]) for r in out.collect())
        results.append(got)
    assert results[0] == results[1]
    got = results[0]
    assert [(h, i) for h, i, _ in got] == distinct
    train, val = math.floor(0.6 * n), math.floor(0.8 * n)
    assert [s for *_, s in got] == ["train"] * train + ["val"] * (val - train) + ["test"] * (n - val)


@SETTINGS
@given(st.lists(st.sampled_from(["a", "b", "c", None]), max_size=30),
       st.lists(st.sampled_from(["a", "b", "d", None]), max_size=30))
def test_drift_is_symmetric_and_bounded(spark, left, right):
    l_df = spark.createDataFrame([(v,) for v in left], "c string")
    r_df = spark.createDataFrame([(v,) for v in right], "c string")
    a = V.distribution_distance(l_df, r_df, {"c": 0.1}).first()
    b = V.distribution_distance(r_df, l_df, {"c": 0.1}).first()
    if a["distance"] is None:
        assert b["distance"] is None and not a["anomaly"]
    else:
        assert 0.0 <= a["distance"] <= 1.0 + 1e-12
        assert abs(a["distance"] - b["distance"]) < 1e-12


@SETTINGS
@given(st.lists(st.tuples(st.sampled_from(["x", "y", None]), st.integers(0, 100),
                          st.one_of(st.none(), st.floats(-50, 150, allow_nan=False))), min_size=1, max_size=40))
def test_slice_counts_sum_to_overall_and_mae_at_most_rmse(spark, rows):
    df = spark.createDataFrame(rows, "s string, count long, prediction double")
    out = E.sliced_metrics(df, ["s"]).collect()
    overall = [r for r in out if r["slice_column"] == "Overall"]
    assert len(overall) == 1
    assert sum(r["example_count"] for r in out if r["slice_column"] == "s") == overall[0]["example_count"]
    for r in out:
        if r["rmse"] is not None:
            assert r["mae"] <= r["rmse"] + 1e-9


@SETTINGS
@given(st.lists(st.integers(-20, 20), min_size=1, max_size=40), st.lists(st.floats(0, 1), min_size=1, max_size=4))
def test_exact_quantiles_match_linear_interpolation(spark, values, qs):
    import numpy as np

    from loopwise.operators.profile import exact_quantiles

    table = spark.createDataFrame([(float(v),) for v in values], "f double")
    got = {r["i"]: r["value"] for r in exact_quantiles(table, ["f"], qs).collect()}
    ordered = np.sort(np.asarray(values, dtype=float))
    for i, q in enumerate(qs):
        pos = q * (len(ordered) - 1)
        lo, hi = int(np.floor(pos)), int(np.ceil(pos))
        expected = ordered[lo] + (pos - lo) * (ordered[hi] - ordered[lo])
        assert abs(got[i] - expected) <= 1e-9 * max(1.0, abs(expected))
