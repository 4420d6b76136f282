"""New loads against frozen baselines, compared with a plain version over the same rows."""

from __future__ import annotations

import math

import pandas as pd
import pytest

from loopwise.operators.load_checks import load_anomalies, load_facts, load_shares
from loopwise.operators.prepare import derive_daytype, recode_demand
from loopwise.roles import RAW_RANGES


def _plain(rows: pd.DataFrame, contracts: list, shares: pd.DataFrame) -> dict:
    found = {}
    for rule in contracts:
        mine = rows[rows["data_version"] > rule["baseline_data_version"]]
        for version, load in mine.groupby("data_version"):
            key = (rule["pipeline_version"], version, rule["feature"])
            values = [v for v in load[rule["feature"]].tolist() if v is not None and v is not pd.NA]
            if rule["presence"] == "required" and len(values) < len(load):
                found[*key, "presence"] = (len(values) / len(load), 1.0)
            if rule["type"] != "STRING":
                low, high = RAW_RANGES.get(rule["feature"], (None, None))
                valid = [v for v in values if not math.isnan(v)]
                outside = [v for v in valid if low is not None and v < low or high is not None and v > high]
                if outside:
                    found[*key, "range"] = (len(outside) / len(valid), 0.0)
                continue
            outside = [v for v in values if rule["domain"] is not None and v not in rule["domain"]]
            if outside:
                found[*key, "domain"] = (len(outside) / len(values), 0.0)
            if rule["drift_threshold"] is not None and values:
                of = shares[(shares["pipeline_version"] == rule["pipeline_version"]) & (shares["baseline_data_version"] == rule["baseline_data_version"])
                            & (shares["feature"] == rule["feature"])]
                before, now = dict(zip(of["value"], of["share"])), pd.Series(values).value_counts(normalize=True).to_dict()
                distance = max(abs(before.get(v, 0) - now.get(v, 0)) for v in {*before, *now})
                if distance > rule["drift_threshold"]:
                    found[*key, "drift"] = (distance, rule["drift_threshold"])
    return found


def test_each_kind_of_anomaly(spark):
    """Made-up loads: the first is clean, the second breaks every rule, and the third is older than the baseline."""
    nan = float("nan")
    rows = spark.createDataFrame([("b2", "dry", 5.0), ("b2", "wet", 10.0), ("b3", "fog", 11.0), ("b3", "dry", nan), ("b3", None, 2.0), ("b0", "fog", -1.0)],
                                 "data_version string, sky string, x double")
    contracts = spark.createDataFrame([("p", "b1", "sky", "required", ["dry", "wet"], 0.3), ("p", "b1", "x", "required", None, None)],
                                      "pipeline_version string, baseline_data_version string, feature string, presence string, domain array<string>, drift_threshold double")
    shares = spark.createDataFrame([("p", "b1", "sky", "dry", 0.5), ("p", "b1", "sky", "wet", 0.5)],
                                   "pipeline_version string, baseline_data_version string, feature string, value string, share double")
    found = load_anomalies(load_facts(rows, ["sky", "x"], {"x": (0, 10)}), load_shares(rows, ["sky"]), contracts, shares).collect()
    assert {tuple(r)[2:] for r in found} == {("b3", "sky", "presence", 2 / 3, 1.0), ("b3", "sky", "domain", 0.5, 0.0), ("b3", "sky", "drift", 0.5, 0.3),
                                             ("b3", "x", "range", 0.5, 0.0)}
