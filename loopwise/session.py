"""Session construction and the shared work folder.

Jobs that must cut lineage or keep state (ordered splits, training rounds,
the registry, incremental loads) write into the folder named by the
session's ``spark.checkpoint.dir`` setting, which on a cluster points at
shared storage.  Nothing here invents a machine-local folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"


def build_session(master: str | None = None, app_name: str = "loopwise",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Return a session with the settings the jobs rely on.

    Adaptive execution re-plans joins and coalesces shuffle partitions from
    measured sizes; that is what turns a shuffle join against a small
    aggregate into a broadcast join without an unchecked ``broadcast`` hint.
    Shuffle partitions are coalesced towards 128 MB and input splits are
    128 MB, so a large initial ``shuffle_partitions`` (thousands on a big
    cluster) keeps every task within executor memory while small inputs
    still end up in few partitions.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
        "spark.sql.files.maxPartitionBytes": "128m",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.sql.sources.partitionOverwriteMode": "dynamic",
        "spark.ui.enabled": "false",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written work tables.

    Reads ``spark.checkpoint.dir`` (or a directory already given to the
    SparkContext).  Raises when neither is set: a cluster job must be told
    where its shared storage is.
    """
    root = spark.conf.get(CHECKPOINT_KEY, None)
    if not root:
        current = spark.sparkContext.getCheckpointDir()
        if current:
            return current.rstrip("/")
        raise RuntimeError(
            f"{CHECKPOINT_KEY} is not set; point it at shared storage so that "
            "checkpoints and work tables survive the loss of an executor")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession, default: str) -> str:
    """Use ``default`` only when the session names no checkpoint folder."""
    if not spark.conf.get(CHECKPOINT_KEY, None) and spark.sparkContext.getCheckpointDir() is None:
        spark.conf.set(CHECKPOINT_KEY, default)
    return checkpoint_root(spark)


def new_work_folder(spark: SparkSession, purpose: str) -> str:
    """A fresh folder under the checkpoint root, unique to this call."""
    return f"{checkpoint_root(spark)}/loopwise/{purpose}/{uuid.uuid4().hex}"


def written(df, purpose: str):
    """``df`` as a table in the shared work folder: computed once, however many jobs read it."""
    folder = new_work_folder(df.sparkSession, purpose)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def reliable_checkpoint(df):
    """Materialise ``df`` in the checkpoint folder and cut its lineage.

    Used where later steps need a stable partition layout and row order
    (for example positions derived from partition offsets) and where a
    recomputation after an executor loss must see identical rows.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


_SHIPPED = False


def ship_library_code() -> None:
    """Pickle this package's functions and classes by value in Python tasks.

    Executors then need only NumPy and PyArrow, not an installed copy of
    the package; the closures sent with ``mapInArrow`` carry the code.
    """
    global _SHIPPED
    if _SHIPPED:
        return
    import sys

    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[__name__.split(".")[0]])
    _SHIPPED = True


def small_table(df, max_rows: int = 10_000):
    """Materialise a table known to be small (one row per feature, per model, ...) once.

    The row count is checked first; the rows come back as a local relation,
    so later joins broadcast it and no later action recomputes it.
    """
    rows = df.limit(max_rows + 1).collect()
    if len(rows) > max_rows:
        raise ValueError(f"expected at most {max_rows} rows, got more")
    return df.sparkSession.createDataFrame(rows, df.schema)
