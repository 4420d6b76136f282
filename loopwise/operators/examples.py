"""Raw examples, whose features are lists of values: checked against a contract and flattened."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loopwise.sources.snapshots import Snapshots


def _named(breaks: dict[str, Column]) -> Column:
    """The names whose condition holds, in order."""
    return F.array_compact(F.array(*[F.when(broken, F.lit(f)) for f, broken in breaks.items()])).cast("array<string>")


def _beyond(value: Column, low: float | None, high: float | None) -> Column:
    """Below ``low`` or above ``high``, where given; false for NULL."""
    out = F.lit(False)
    for end, broken in ((low, value < F.lit(low)), (high, value > F.lit(high))):
        if end is not None:
            out = out | F.coalesce(broken, F.lit(False))
    return out


def decode_examples(examples: DataFrame, contract: DataFrame) -> DataFrame:
    """Replace each feature's list by its value and say what is wrong with the example.

    ``contract`` has ``feature, min_count, max_count, low, high``; columns that
    it doesn't name pass unchanged.  A list with one value gives that value,
    any other gives NULL.  ``bad_count`` names the features with too few or too
    many values, ``bad_range`` those with a value out of range, and ``valid``
    is true if both are empty.  A NULL list is a missing value and NaN a value
    without a place in any range; neither breaks a rule.
    """
    rules = {r["feature"]: r for r in contract.orderBy("position").collect()}  # one row per feature
    wrong_count, out_of_range = {}, {}
    for f, r in rules.items():
        n, number = F.size(f), lambda v: F.when(~F.isnan(v.cast("double")), v.cast("double"))
        wrong_count[f] = F.col(f).isNotNull() & _beyond(n, r["min_count"], r["max_count"])
        out_of_range[f] = F.exists(f, lambda v: _beyond(number(v), r["low"], r["high"]))
    flat = {f: F.when(F.size(f) == 1, F.element_at(f, 1)) for f in rules}
    found = examples.withColumns({"bad_count": _named(wrong_count), "bad_range": _named(out_of_range)})
    return found.withColumns(flat).withColumn("valid", (F.size("bad_count") == 0) & (F.size("bad_range") == 0))


def store_examples(decoded: DataFrame, out_dir: str) -> DataFrame:
    """Write valid and invalid examples to tables of their own, replacing earlier output, and return both."""
    store = Snapshots(decoded.sparkSession, out_dir)
    folder = store.new_folder()
    decoded.write.partitionBy("valid").parquet(folder)
    store.publish(folder)
    return decoded.sparkSession.read.schema(decoded.schema).parquet(folder).select(decoded.columns)
