"""Retraining cycle: stages commit in order, a stopped cycle resumes, the baseline check runs."""

from __future__ import annotations

import tempfile
from loopwise.plans.cycle import STAGES, TrainingCycle


def test_cycle_runs_every_stage_and_resumes(spark, sf0001):
    root = tempfile.mkdtemp(prefix="cycle-")
    stopped = TrainingCycle(spark, sf0001, root).run(stop_after=2).collect()
    assert [r["stage"] for r in stopped] == ["validate", "transform"]
    resumed = TrainingCycle(spark, sf0001, root).resume().collect()
    assert [r["stage"] for r in resumed] == list(STAGES)
    assert resumed[2]["model_version"] == resumed[3]["model_version"]
    again = TrainingCycle(spark, sf0001, root).run().collect()
    assert len(again) == len(STAGES)
