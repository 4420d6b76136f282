"""Jobs return exactly the columns that their readers rely on."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from loopwise.plans import model_jobs, prepare_jobs, profile_jobs, training_jobs
from loopwise.sources.csv import infer_column_types, read_csv_with_contract
from loopwise.session import new_work_folder

COLUMNS = [
    (prepare_jobs.split_ordered_requests, "request_id bigint, split string"),
    (prepare_jobs.split_by_hash, "row_id bigint, bucket int, split string"),
    (profile_jobs.top_values, "feature string, rank int, value string, count bigint, fraction double"),
    (model_jobs.transform_demand_splits, "row_id bigint, split string, datetime string, season string, weather string, daytype string, "
     "temp double, atemp double, humidity double, windspeed double, count bigint"),
    (training_jobs.training_batches, "epoch int, batch bigint, row_id bigint"),
]


@pytest.mark.parametrize("job,columns", COLUMNS, ids=lambda x: getattr(x, "__name__", ""))
def test_columns(spark, sf0001, job, columns):
    assert ", ".join(f"{name} {kind}" for name, kind in job(spark, sf0001).dtypes) == columns


def test_every_labelled_test_row_gets_a_prediction(spark, sf0001):
    from loopwise.plans.common import split_rows
    found = training_jobs.train_demand_regressor(spark, sf0001)
    assert found.columns == ["row_id", "prediction"]
    rows = found.collect()
    assert len(rows) == split_rows(spark, sf0001, "test").where("count IS NOT NULL").count()
    assert all(r["prediction"] == r["prediction"] and r["prediction"] is not None for r in rows)


def test_numbers_with_a_type_letter_stay_text(spark):
    text = spark.createDataFrame([("10d", "1e3", "7"), ("2f", "NaN", None)], "a string, b string, c string")
    assert infer_column_types(text) == {"a": "string", "b": "double", "c": "bigint"}


def test_a_bad_field_fails_the_read(spark):
    path = new_work_folder(spark, "test-csv")
    spark.createDataFrame([("1", "x"), ("2", "3")], "id string, n string").write.option("header", True).csv(path)
    schema = spark.createDataFrame([], "id long, n long").schema
    with pytest.raises(Exception, match="(?i)malformed|parse"):
        read_csv_with_contract(spark, path, schema)


def test_the_ordered_split_neither_sorts_nor_copies_the_table(spark, sf0001):
    plan = prepare_jobs.prepared_demand(spark, sf0001).where(F.col("split") == "test")._jdf.queryExecution().toString()
    assert "rangepartitioning" not in plan and "positions" not in plan
