"""Prepare and evaluation jobs against their DuckDB check SQL at sf0.01."""

from __future__ import annotations

import pytest

from loopwise.operators.prepare import prepare_demand


def test_copies_are_removed_without_sorting(spark, capsys):
    rows = [(i, f"2024-01-01 {i:02d}:00:00", 1, 0, 1, 2, 9.5, 11.0, 60, 7.5, 1, 2, 3) for i in range(10)]
    raw = spark.createDataFrame(rows + rows[:4], "row_id long, datetime string, season long, holiday long, workingday long, weather long, temp double, "
                                "atemp double, humidity long, windspeed double, casual long, registered long, count long")
    prepared = prepare_demand(raw)
    prepared.explain()
    plan = capsys.readouterr().out
    assert "HashAggregate" in plan and "SortAggregate" not in plan
    found = prepared.orderBy("row_id").select("row_id", "season", "weather", "daytype", "split").collect()
    assert [tuple(r) for r in found] == [(i, "spring", "cloudy", "workingday", "train" if i < 6 else "val" if i < 8 else "test") for i in range(10)]


def test_squeeze_singletons(spark):
    from loopwise.operators.prepare import squeeze_singletons

    df = spark.createDataFrame([([1.5],), (None,)], "x array<double>")
    assert [r["x"] for r in squeeze_singletons(df, ["x"]).collect()] == [1.5, None]
    bad = spark.createDataFrame([([1.0, 2.0],)], "x array<double>")
    import pytest as _pytest
    with _pytest.raises(Exception):
        squeeze_singletons(bad, ["x"]).collect()


def test_equal_and_single_predictions_are_undecided(spark):
    from loopwise.operators.evaluate import compare_in_pairs

    rows = [("deployed", 1, 3, 2.0), ("deployed", 2, 3, 4.0), ("deployed", 3, 3, float("nan")), ("same", 1, 3, 2.0), ("same", 2, 3, 4.0), ("same", 3, 3, 4.0),
            ("one", 1, 3, 3.0), ("worse", 1, 3, 9.0), ("worse", 2, 3, 9.0)]
    table = spark.createDataFrame(rows, "model_version string, row_id long, count long, prediction double")
    found = {r["model_version"]: (r["n_pairs"], r["loss_difference"], r["low"], r["verdict"]) for r in compare_in_pairs(table, "deployed", []).collect()}
    assert found == {"same": (2, 0.0, 0.0, "undecided"), "one": (1, -1.0, None, "undecided"), "worse": (2, 35.0, 35.0, "worse")}
    assert compare_in_pairs(table, "absent", []).count() == 0 and compare_in_pairs(table, None, []).count() == 0
