"""Cut points of ordered splits, found once for each state of a table and stored."""

from __future__ import annotations

import hashlib
from collections.abc import Callable

from pyspark.sql import SparkSession

from loopwise.session import checkpoint_root
from loopwise.sources.tables import read_written

CUTS_SCHEMA = "place int, key array<string>"
Cuts = list[list[str] | None]
_READ: dict[str, Cuts] = {}


def table_state(spark: SparkSession, path: str) -> str:
    """A checksum that changes when files of a table are added, removed or rewritten; it takes a listing and no job."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    system = folder.getFileSystem(spark._jsc.hadoopConfiguration())
    found = [system.getFileStatus(folder).getModificationTime(), system.getContentSummary(folder).getLength(),
             *sorted(spark.read.parquet(path).inputFiles())]
    return hashlib.sha256("\n".join(map(str, found)).encode()).hexdigest()


def stored_cuts(spark: SparkSession, path: str, purpose: str, find: Callable[[], Cuts]) -> Cuts:
    """The cut points that ``find`` yields for the table at ``path``, which it is asked for once per state and purpose.

    They are kept under ``spark.checkpoint.dir``, so later applications find
    them too; one application reads them once.
    """
    where = f"{checkpoint_root(spark)}/loopwise/cut-points/{table_state(spark, path)}/{purpose}"
    if where not in _READ:
        rows = read_written(spark, where, CUTS_SCHEMA).dropDuplicates(["place"]).orderBy("place").collect()
        if not rows:
            cuts = find()
            spark.createDataFrame(list(enumerate(cuts)), CUTS_SCHEMA).coalesce(1).write.mode("append").parquet(where)
        _READ[where] = [row["key"] for row in rows] if rows else cuts
    return _READ[where]
