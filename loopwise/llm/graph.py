"""Connected components of a graph that is given as links between long ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loopwise.llm.work import stored


def components(links: DataFrame) -> DataFrame:
    """Return ``id, component`` for every id in ``links(a, b)``; the component is its smallest id.

    Each pass points the neighbours of every node at the smallest id among
    them, first the larger neighbours, then the smaller ones, until nothing
    changes.  Long chains halve in each pass.  A node with very many links
    costs no task more than its share: minima are combined before the shuffle,
    and Spark splits skewed joins.  No links give an empty table.
    """
    edges = stored(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                        .distinct(), "components")
    before = None
    while True:
        both = edges.union(edges.select("b", "a")).toDF("a", "b")
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        wide = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        wide = stored(wide, "components")
        least = wide.groupBy("a").agg(F.min("b").alias("least"))
        near = wide.join(least, "a")
        edges = stored(near.where("b <> least").select("b", "least")
                           .union(least.select("a", "least")).toDF("a", "b").distinct(), "components")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    return edges.select(F.col("a").alias("id"), F.col("b").alias("component")).union(
        edges.select("b", "b").distinct())
