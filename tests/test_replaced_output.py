"""Output that replaces earlier output, cut points found once, and baselines that validation finds."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from loopwise.operators import evaluate as E
from loopwise.plans import model_jobs, prepare_jobs, profile_jobs
from loopwise.plans.common import prepared_demand
from loopwise.session import new_work_folder
from loopwise.sources.tables import read_table
from loopwise.streaming.demand_streams import read_drift, read_quarantine_outputs, read_scores


@pytest.fixture
def one_load(spark, sf0001, tmp_path):
    """A data folder whose demand table can be replaced; the other tables are those given."""
    for name in os.listdir(sf0001):
        if name != "demand_hourly.parquet":
            os.symlink(os.path.join(sf0001, name), tmp_path / name)
    demand = read_table(spark, sf0001, "demand_hourly")

    def put(condition: str) -> str:
        demand.where(condition).write.mode("overwrite").parquet(str(tmp_path / "demand_hourly.parquet"))
        return str(tmp_path)
    return put


def test_a_smaller_run_replaces_a_larger_one(spark, one_load):
    newest = spark.read.parquet(one_load("true") + "/demand_hourly.parquet").agg(F.max("data_version")).first()[0]
    before = model_jobs.transform_demand_splits(spark, one_load("true"))
    n = before.count()
    row = spark.read.parquet(one_load("true") + "/demand_hourly.parquet").where(F.col("data_version") == newest).first()["row_id"]
    after = model_jobs.transform_demand_splits(spark, one_load(f"row_id = {row}"))
    assert [r["row_id"] for r in after.collect()] == [row]
    assert before.count() == n > 1


def _jobs(spark, action) -> int:
    group = new_work_folder(spark, "group")
    spark.sparkContext.setJobGroup(group, "counted")
    action()
    spark.sparkContext.setJobGroup("", "")
    return len(spark.sparkContext.statusTracker().getJobIdsForGroup(group))


def test_cuts_are_found_once_for_each_state_of_the_table(spark, one_load):
    folder = one_load("row_id % 2 = 0")
    schema_only = _jobs(spark, lambda: read_table(spark, folder, "demand_hourly"))
    assert _jobs(spark, lambda: prepared_demand(spark, folder)) > 2 * schema_only
    # Reading the schema is all that's left.
    assert _jobs(spark, lambda: prepared_demand(spark, folder)) <= 2 * schema_only
    one_load("row_id % 2 = 1")
    sizes = {r["split"]: r["count"] for r in prepared_demand(spark, folder).groupBy("split").count().collect()}
    n = sum(sizes.values())
    assert sizes["train"] == int(0.6 * n) and sizes["train"] + sizes["val"] == int(0.8 * n)


def test_a_lone_model_without_trials_passes(spark):
    scores = spark.createDataFrame([(None, None, "m", 2.0)], "pipeline_version string, data_version string, model_version string, rmse double")
    assert E.gate_candidate(scores, "m").first()["decision"] == "OK"


def test_presence_names_types_as_spark_does(spark, sf0001):
    types = {r["feature"]: r["type"] for r in profile_jobs.profile_presence(spark, sf0001).collect()}
    assert (types["ingested_at"], types["row_id"], types["temp"], types["datetime"]) == ("timestamp_ntz", "bigint", "double", "string")


def test_streams_that_wrote_nothing_are_empty(spark):
    for read in (read_drift, read_quarantine_outputs, read_scores):
        assert read(spark, new_work_folder(spark, "never-written")).count() == 0


def test_prepared_files_hold_the_prepared_columns(spark, sf0001):
    assert "row_id" in prepare_jobs.prepare_demand_splits(spark, sf0001).columns
