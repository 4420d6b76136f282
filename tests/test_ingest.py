"""The incremental load: matches the DuckDB check SQL and is independent of order, repeats and restarts."""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F

from loopwise.operators.gaps import fill_gaps
from loopwise.plans import ingest_jobs as J
from loopwise.plans.prepare_jobs import prepare_demand_splits
from tests.oracle import _key, _norm, assert_same


def _rows(df):
    return sorted((_norm(tuple(r)) for r in df.collect()), key=_key)


def test_ingest_matches_reference_sql(spark, sf001):
    assert_same(J.ingest_demand_batches(spark, sf001), sf001, J.INGEST_DEMAND_BATCHES_SQL)


def test_ingest_on_odd_rows(spark, odd_dir):
    assert_same(J.ingest_demand_batches(spark, odd_dir), odd_dir, J.INGEST_DEMAND_BATCHES_SQL)


def test_order_repeats_and_restart_do_not_matter(spark, sf0001):
    source = J.read_loads(spark, sf0001)
    versions = sorted(r[0] for r in source.select("data_version").distinct().collect())
    reference = J.demand_store(spark, tempfile.mkdtemp(prefix="store-a-"))
    reference.ingest(source)
    expected = _rows(reference.current())

    store = J.demand_store(spark, tempfile.mkdtemp(prefix="store-b-"))
    newest_first = list(reversed(versions))
    half = len(versions) // 2
    store.ingest(source, versions=newest_first[:half], max_versions_per_commit=7)
    # A commit stopped after writing its month folders, before recording its versions as loaded.
    stopped = newest_first[half: half + 3]
    store.write_months(source.where(F.col("data_version").isin(stopped)))
    assert not set(stopped) & store.loaded_versions()
    store.ingest(source, versions=stopped)  # the restart reloads only the unfinished versions
    store.ingest(source, versions=stopped)  # loading a version twice is a no-op
    store.ingest(source)                    # the rest
    assert _rows(store.current()) == expected
    current = store.current()
    assert current.count() == current.select("system_code", "station_id", "datetime").distinct().count()
    assert store.loaded_versions() == set(versions)


def test_filled_gaps_match_sql(spark, sf0001, odd_dir):
    assert_same(J.fill_weather_gaps(spark, sf0001), sf0001, J.FILL_WEATHER_GAPS_SQL)
    assert_same(J.fill_weather_gaps(spark, odd_dir), odd_dir, J.FILL_WEATHER_GAPS_SQL)


def test_gaps_are_filled_from_the_same_hour_first_and_never_from_later_ones(spark):
    """Made-up readings of two groups."""
    nan = float("nan")
    rows = spark.createDataFrame(
        [(1, "a", "01", None), (2, "a", "02", 4.0), (3, "a", "02", 8.0), (4, "a", "02", nan), (5, "a", "03", None),
         (6, "a", "04", 1.0), (7, "b", "03", None)], "id int, g string, t string, x double")
    found = {r["id"]: (r["x"], r["filled"]) for r in fill_gaps(rows, ["x"], "g", "t").collect()}
    assert found == {1: (None, []), 2: (4.0, []), 3: (8.0, []), 4: (6.0, ["x"]), 5: (6.0, ["x"]), 6: (1.0, []), 7: (None, [])}


def test_the_filled_table_can_be_prepared(spark, sf0001, tmp_path):
    J.fill_weather_gaps(spark, sf0001, str(tmp_path))
    prepared = prepare_demand_splits(spark, str(tmp_path))
    assert prepared.where("temp IS NULL OR isnan(windspeed)").count() == 0
    assert prepared.count() == J.ingest_demand_batches(spark, sf0001).count()
