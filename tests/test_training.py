"""Trainer: gradients, repeatability, resume, and beating the group-mean baseline."""

from __future__ import annotations

import math
import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F
from loopwise.operators.features import FittedTransform
from loopwise.plans import training_jobs as J


def test_rows_are_prepared_once_for_fitting_training_and_testing(spark, sf0001):
    prepared, _, rows = J.training_inputs(spark, sf0001)
    assert prepared.inputFiles() == rows.inputFiles() and not any(f.startswith(f"file://{sf0001}") for f in rows.inputFiles())


def test_batches_are_complete_and_repeatable(spark, sf0001):
    a = J.training_batches(spark, sf0001, batch_size=16, epochs=2, seed=3)
    b = J.training_batches(spark, sf0001, batch_size=16, epochs=2, seed=3)
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))
    per_epoch = a.groupBy("epoch").agg(F.count_distinct("row_id").alias("n"), F.count(F.lit(1)).alias("r")).collect()
    assert all(r["n"] == r["r"] for r in per_epoch)
    sizes = {(r["epoch"], r["batch"]): r["count"] for r in a.groupBy("epoch", "batch").count().collect()}
    last = max(b for _, b in sizes)
    assert len(sizes) == 2 * (last + 1) and all(n == 16 for (_, b), n in sizes.items() if b < last)
