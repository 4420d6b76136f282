"""Column roles and code tables of the hourly demand data.

Operators take column lists as arguments; these constants describe the
demand tables the named jobs run on.
"""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class Roles:
    """Which prepared columns are numeric features, categorical features, the key and the label."""

    numeric: tuple[str, ...]
    categorical: tuple[str, ...]
    key: str
    label: str
    passthrough: tuple[str, ...] = ()


# Season and weather codes of the raw feed and the labels they stand for.
SEASON_LABELS = {1: "spring", 2: "summer", 3: "fall", 4: "winter"}
WEATHER_LABELS = {1: "clear", 2: "cloudy", 3: "light rain", 4: "heavy rain"}

# Day type: first matching flag wins, otherwise the default.
DAYTYPE_RULES = (("holiday", "holiday"), ("workingday", "workingday"))
DAYTYPE_DEFAULT = "weekend"

# Prepared columns in their fixed order (flags replaced by daytype).
PREPARED_COLUMNS = ("datetime", "season", "weather", "daytype", "temp", "atemp",
                    "humidity", "windspeed", "casual", "registered", "count")

DEMAND_ROLES = Roles(numeric=("temp", "atemp", "humidity", "windspeed"),
                     categorical=("season", "weather", "daytype"),
                     key="datetime", label="count",
                     passthrough=("casual", "registered"))

# Numeric columns of the raw feed, profiled as measures.
RAW_NUMERIC = ("season", "holiday", "workingday", "weather", "temp", "atemp",
               "humidity", "windspeed", "casual", "registered", "count")
# Text columns of the raw feed.
RAW_TEXT = ("system_code", "datetime", "data_version", "source_uri")
# Continuous measures that get histograms.
MEASURES = ("temp", "atemp", "humidity", "windspeed", "count")
# Coded categorical columns of the raw feed.
RAW_CODED = ("season", "weather", "holiday", "workingday")

# Columns that exist only in training data, never when serving.
SERVING_EXCLUDED = ("casual", "registered", "count")
# Features whose category shares are watched for drift, and the threshold.
DRIFT_FEATURES = ("season", "weather", "daytype")
DRIFT_THRESHOLD = 0.01

# Declared value ranges of the raw feed (low, high); None is an open end.
RAW_RANGES = {
    "season": (1.0, 4.0), "weather": (1.0, 4.0),
    "holiday": (0.0, 1.0), "workingday": (0.0, 1.0),
    "humidity": (0.0, 100.0), "windspeed": (0.0, None),
    "casual": (0.0, None), "registered": (0.0, None), "count": (0.0, None),
}

# Natural key of the hourly table: one row per station and hour.
NATURAL_KEY = ("system_code", "station_id", "datetime")

# Version ids are sortable UTC stamps yymmdd_HHMMSS.
VERSION_PATTERN = r"^[0-9]{6}_[0-9]{6}$"

SPLITS = ("train", "val", "test")
SPLIT_CUTS = (0.6, 0.8)
