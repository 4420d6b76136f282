"""Missing readings filled from the latest readings of the same group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _present(name: str) -> Column:
    """The reading as a double; NaN counts as missing."""
    value = F.col(name).cast("double")
    return F.when(~F.isnan(value), value)


def fill_gaps(df: DataFrame, readings: Sequence[str], group: str, time: str) -> DataFrame:
    """Replace missing ``readings`` by their group's mean at the latest ``time`` that has any, never a later one.

    Each reading is filled on its own, from present readings only; one without
    a source becomes NULL.  Readings turn into doubles, the other columns stay,
    and ``filled`` lists the readings that received a value.  ``group`` and
    ``time`` must not be NULL.

    Only rows with a gap are shuffled, to meet one row of means per group and
    time.  ``df`` is read several times, so pass a stored table.
    """
    values = df.withColumns({c: _present(c) for c in readings})
    carried = Window.partitionBy(group).orderBy(time)
    means = (values.groupBy(group, time).agg(*[F.avg(c).alias(f"_mean_{c}") for c in readings])
                   .select(group, time, *[F.last(f"_mean_{c}", ignorenulls=True).over(carried).alias(f"_mean_{c}") for c in readings]))
    gap = F.array_contains(F.array(*[F.col(c).isNull() for c in readings]), True)
    received = [F.when(F.col(c).isNull() & F.col(f"_mean_{c}").isNotNull(), F.lit(c)) for c in readings]
    mended = (values.where(gap).join(means, [group, time], "left")
                    .withColumn("filled", F.array_compact(F.array(*received)))
                    .withColumns({c: F.coalesce(c, f"_mean_{c}") for c in readings}))
    whole = values.where(~gap).withColumn("filled", F.array().cast("array<string>"))
    return whole.unionByName(mended.select(whole.columns))
