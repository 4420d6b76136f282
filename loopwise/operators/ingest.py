"""Incremental, restartable upsert of weekly loads into the current hourly table.

Layout under the store root (all append-only):

* ``data/commit=<c>/hour_month=<YYYY-MM>/`` - merged rows of a month, written by commit ``c``;
* ``months/`` - ``(commit_id, hour_month)``: the month folders a commit wrote;
* ``loads/``  - ``(commit_id, data_version)``: the data versions a commit made current.

The current table is, for every month, the folder of the latest commit that
wrote it.  A commit reads only the months its new rows touch, merges them
with the stored rows of those months, writes new month folders, and then
appends to ``months`` and finally to ``loads``.  The merge keeps, per
natural key, the row with the latest ``ingested_at`` (ties: larger
``row_id``); that choice is commutative, associative and idempotent, so the
result does not depend on load order, and re-running a version that a
stopped commit had partly written only repeats work.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loopwise.roles import NATURAL_KEY
from loopwise.sources.tables import read_written

MONTH = "hour_month"


def latest_per_key(rows: DataFrame, key: Sequence[str] = NATURAL_KEY, order: Sequence[str] = ("ingested_at", "row_id")) -> DataFrame:
    """One row per key: the greatest by ``order``; identical copies count once."""
    cols = [c for c in rows.columns]
    winner = F.max_by(F.struct(*[F.col(f"`{c}`") for c in cols]), F.struct(*order))
    return rows.groupBy(*key).agg(winner.alias("_w")).select("_w.*")


class DemandStore:
    """The current hourly table and its load history under one folder."""

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema

    def _read(self, name: str, ddl: str) -> DataFrame:
        return read_written(self.spark, f"{self.root}/{name}", ddl)

    def loads(self) -> DataFrame:
        return self._read("loads", "commit_id long, data_version string")

    def months(self) -> DataFrame:
        return self._read("months", "commit_id long, hour_month string")

    def loaded_versions(self) -> set[str]:
        return {r["data_version"] for r in self.loads().select("data_version").distinct().collect()}

    def _latest_commits(self, months: Sequence[str] | None = None) -> dict[str, int]:
        m = self.months()
        if months is not None:
            m = m.where(F.col(MONTH).isin(list(months)))
        return {r[MONTH]: r["c"] for r in m.groupBy(MONTH).agg(F.max("commit_id").alias("c")).collect()}

    def current(self, months: Sequence[str] | None = None) -> DataFrame:
        """The current table (optionally only some months), columns as in the declared schema."""
        latest = self._latest_commits(months)
        if not latest:
            return self.spark.createDataFrame([], self.schema)
        paths = [f"{self.root}/data/commit={c}/{MONTH}={m}" for m, c in sorted(latest.items())]
        full = T.StructType(list(self.schema.fields))
        return self.spark.read.schema(full).parquet(*paths).select(*self.schema.fieldNames())

    def commit(self, new_rows: DataFrame, versions: Sequence[str]) -> int:
        """Merge ``new_rows`` (the rows of ``versions``) into the store; returns the commit id."""
        commit_id = self.write_months(new_rows)
        self.record_loads(commit_id, versions)
        return commit_id

    def write_months(self, new_rows: DataFrame) -> int:
        """First half of a commit: merged month folders and their manifest rows."""
        rows = new_rows.select(*self.schema.fieldNames()).withColumn(MONTH, F.substring("datetime", 1, 7))
        touched = [r[MONTH] for r in rows.select(MONTH).distinct().collect()]
        last = self.months().agg(F.max("commit_id")).first()[0]
        last_load = self.loads().agg(F.max("commit_id")).first()[0]
        commit_id = max(last or 0, last_load or 0) + 1
        if touched:
            stored = self.current(touched).withColumn(MONTH, F.substring("datetime", 1, 7))
            merged = latest_per_key(stored.unionByName(rows))
            # Range partitions on (month, key): a busy month spreads over several tasks and
            # each task writes to few month folders.
            (merged.repartitionByRange(MONTH, *NATURAL_KEY).write.mode("overwrite").partitionBy(MONTH)
             .parquet(f"{self.root}/data/commit={commit_id}"))
            (self.spark.createDataFrame([(commit_id, m) for m in touched], "commit_id long, hour_month string")
             .write.mode("append").parquet(f"{self.root}/months"))
        return commit_id

    def record_loads(self, commit_id: int, versions: Sequence[str]) -> None:
        """Second half of a commit, written last: until it exists the versions count as not loaded."""
        (self.spark.createDataFrame([(commit_id, v) for v in versions], "commit_id long, data_version string")
         .write.mode("append").parquet(f"{self.root}/loads"))

    def ingest(self, source: DataFrame, versions: Sequence[str] | None = None,
               max_versions_per_commit: int | None = None, version_column: str = "data_version") -> list[int]:
        """Load every version of ``source`` not yet loaded (or the given ones), in commits of bounded size."""
        available = versions if versions is not None else \
            [r[0] for r in source.select(version_column).distinct().collect()]
        pending = sorted(set(available) - self.loaded_versions())
        step = max_versions_per_commit or max(len(pending), 1)
        commits = []
        for i in range(0, len(pending), step):
            chunk = pending[i:i + step]
            commits.append(self.commit(source.where(F.col(version_column).isin(chunk)), chunk))
        return commits
