"""Structured Streaming jobs over arriving demand loads and serving requests.

All three write through ``foreachBatch`` into folders keyed by the batch id,
overwriting that folder when a batch is replayed after a failure, so each
batch lands exactly once.  Progress lives in the checkpoint location on
shared storage.  Running with ``availableNow`` processes what has arrived
and stops; the same code runs continuously with a processing-time trigger.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from loopwise.functions.columns import is_missing
from loopwise.operators import model as M
from loopwise.operators.prepare import derive_daytype, recode_demand
from loopwise.roles import DRIFT_FEATURES, DRIFT_THRESHOLD
from loopwise.sources.tables import read_written


def demand_rules() -> list[tuple[str, Column]]:
    """Quarantine rules for raw demand rows, in the order they are tried (the first broken one is reported)."""
    def outside(c, lo, hi):
        return F.col(c).isNull() | (F.col(c) < lo) | (F.col(c) > hi)
    return [
        ("season", outside("season", 1, 4)),
        ("weather", outside("weather", 1, 4)),
        ("temp", is_missing("temp") | is_missing("atemp")),
        ("humidity", outside("humidity", 0, 100)),
        ("windspeed", is_missing("windspeed") | (F.col("windspeed") < 0)),
        ("label", F.col("casual").isNull() | F.col("registered").isNull() | F.col("count").isNull()
         | (F.col("count") != F.col("casual") + F.col("registered"))),
    ]


def first_broken_rule(rules: Sequence[tuple[str, Column]]) -> Column:
    expr = None
    for name, cond in rules:
        cond = F.coalesce(cond, F.lit(False))
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr if expr is not None else F.lit(None).cast("string")


def start_quarantine(stream: DataFrame, out_dir: str, checkpoint: str,
                     rules: Sequence[tuple[str, Column]] | None = None, available_now: bool = True) -> StreamingQuery:
    """Split arriving rows into ``clean/`` and ``quarantine/`` (with the first rule each breaks)."""
    rule = first_broken_rule(rules or demand_rules())

    def write(batch: DataFrame, batch_id: int) -> None:
        tagged = batch.withColumn("rule", rule).persist()
        tagged.where(F.col("rule").isNull()).drop("rule").write.mode("overwrite") \
            .parquet(f"{out_dir}/clean/batch_id={batch_id}")
        tagged.where(F.col("rule").isNotNull()).write.mode("overwrite") \
            .parquet(f"{out_dir}/quarantine/batch_id={batch_id}")
        tagged.unpersist()

    writer = stream.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_quarantine_outputs(spark: SparkSession, out_dir: str) -> DataFrame:
    """``row_id, data_version, status, reason`` of every row so far; copies that came in several batches count once."""
    keys = "row_id long, data_version string"
    clean = read_written(spark, f"{out_dir}/clean", keys).select(
        "row_id", "data_version", F.lit("accepted").alias("status"), F.lit(None).cast("string").alias("reason"))
    held = read_written(spark, f"{out_dir}/quarantine", f"{keys}, rule string").select(
        "row_id", "data_version", F.lit("quarantined").alias("status"), F.col("rule").alias("reason"))
    return clean.union(held).dropDuplicates(["row_id"])


COUNTS_SCHEMA = "data_version string, feature string, value string, count long, batch_id long"
ROWS_SCHEMA = "data_version string, row_id long, batch_id long"
DRIFT_SCHEMA = ("data_version string, previous_version string, feature string, distance double, "
                "threshold double, anomaly boolean, batch_id long")


def drift_between_loads(counts: DataFrame, pairs: DataFrame, thresholds: dict[str, float]) -> DataFrame:
    """L-infinity drift of category shares for every ``(data_version, previous_version)`` pair at once.

    ``counts``: data_version, feature, value, count (several rows per value
    are summed).  ``pairs`` is small: one row per load being (re)computed.
    """
    summed = counts.groupBy("data_version", "feature", "value").agg(F.sum("count").alias("c"))
    totals = summed.groupBy("data_version", "feature").agg(F.sum("c").alias("n"))
    shares = summed.join(totals, ["data_version", "feature"]).select(
        "data_version", "feature", "value", (F.col("c") / F.col("n")).alias("share"))
    small = F.broadcast(pairs)
    cur = shares.join(small, "data_version").select("data_version", "previous_version", "feature", "value",
                                                    F.col("share").alias("q"))
    prev = shares.withColumnRenamed("data_version", "previous_version").join(small, "previous_version") \
        .select("data_version", "previous_version", "feature", "value", F.col("share").alias("p"))
    keys = ["data_version", "previous_version", "feature"]
    both = cur.join(prev, [*keys, "value"], "full_outer")
    per = both.groupBy(*keys).agg(
        F.max(F.abs(F.coalesce("p", F.lit(0.0)) - F.coalesce("q", F.lit(0.0)))).alias("_d"),
        F.count("p").alias("_np"), F.count("q").alias("_nq"))
    base = pairs.select("*", F.inline(F.array(*[
        F.struct(F.lit(f).alias("feature"), F.lit(float(t)).alias("threshold")) for f, t in thresholds.items()])))
    distance = F.when((F.col("_np") > 0) & (F.col("_nq") > 0), F.col("_d"))
    return base.join(per, keys, "left").select(
        *keys, distance.alias("distance"), "threshold",
        F.coalesce(distance > F.col("threshold"), F.lit(False)).alias("anomaly"))


def start_drift_monitor(stream: DataFrame, out_dir: str, checkpoint: str,
                        thresholds: dict[str, float] | None = None, available_now: bool = True) -> StreamingQuery:
    """Per arriving load: category shares, and their L-infinity drift from the previous load.

    Each batch stores its per-load value counts, then recomputes the drift of
    the loads it brought and of the loads right after them, so the final
    table does not depend on the order in which loads arrive.  The ids of
    counted rows are kept, so that a copy in a later batch isn't counted again.
    """
    thresholds = thresholds or {f: DRIFT_THRESHOLD for f in DRIFT_FEATURES}
    features = list(thresholds)

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        (batch.select("data_version", "row_id").distinct().write.mode("overwrite")
              .parquet(f"{out_dir}/rows/batch_id={batch_id}"))
        before = spark.read.schema(ROWS_SCHEMA).parquet(f"{out_dir}/rows").where(F.col("batch_id") < batch_id)
        fresh = batch.dropDuplicates(["row_id"]).join(before.select("row_id"), "row_id", "left_anti")
        prepared = derive_daytype(recode_demand(fresh))
        long = prepared.select("data_version", *[F.col(f).cast("string").alias(f) for f in features]) \
            .unpivot(["data_version"], features, "feature", "value").where(F.col("value").isNotNull())
        counts = long.groupBy("data_version", "feature", "value").agg(F.count(F.lit(1)).alias("count"))
        counts.withColumn("batch_id", F.lit(batch_id).cast("long")).write.mode("overwrite") \
            .parquet(f"{out_dir}/counts/batch_id={batch_id}")
        all_counts = spark.read.schema(COUNTS_SCHEMA).parquet(f"{out_dir}/counts")
        versions = sorted(r[0] for r in all_counts.select("data_version").distinct().collect())
        mine = {r[0] for r in spark.read.parquet(f"{out_dir}/counts/batch_id={batch_id}")
                .select("data_version").distinct().collect()}
        affected = set()
        for i, v in enumerate(versions):
            if v in mine:
                affected.add(i)
                if i + 1 < len(versions):
                    affected.add(i + 1)
        pairs = [(versions[i], versions[i - 1]) for i in sorted(affected) if i > 0]
        if pairs:
            frame = spark.createDataFrame(pairs, "data_version string, previous_version string")
            drift_between_loads(all_counts, frame, thresholds) \
                .withColumn("batch_id", F.lit(batch_id).cast("long")).write.mode("overwrite") \
                .parquet(f"{out_dir}/drift/batch_id={batch_id}")

    writer = stream.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_drift(spark: SparkSession, out_dir: str) -> DataFrame:
    """The latest drift row of every load and feature; none while there is a single load."""
    rows = read_written(spark, f"{out_dir}/drift", DRIFT_SCHEMA)
    w = Window.partitionBy("data_version", "feature").orderBy(F.col("batch_id").desc())
    return rows.withColumn("_r", F.row_number().over(w)).where("_r = 1").select(
        "data_version", "feature", "previous_version", "distance", "anomaly")


def read_scores(spark: SparkSession, out_dir: str) -> DataFrame:
    """``request_id, received_at, model_version, prediction`` of every request scored so far."""
    return read_written(spark, out_dir, SCORED_SCHEMA).drop("batch_id")


SCORED_SCHEMA = "request_id long, received_at timestamp_ntz, model_version string, prediction double, batch_id long"


def start_request_scoring(stream: DataFrame, intervals: DataFrame, networks: dict[str, M.Network], out_dir: str,
                          checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Score each request once, however late it comes, with the model that was the default when it arrived.

    Retried copies share their id and time of receipt.  Those that an earlier
    batch has scored are found in the output, of which only files that cover
    the batch's times are read.
    """
    small = F.broadcast(intervals)

    def write(batch: DataFrame, batch_id: int) -> None:
        cond = (F.col("received_at") >= F.col("valid_from")) & \
               (F.col("valid_to").isNull() | (F.col("received_at") < F.col("valid_to")))
        fresh = batch.dropDuplicates(["request_id"])
        if batch_id:
            first, last = batch.agg(F.min("received_at").cast("string"), F.max("received_at").cast("string")).first()
            scored = (batch.sparkSession.read.schema(SCORED_SCHEMA).parquet(out_dir)
                           .where((F.col("batch_id") < batch_id) & F.col("received_at").between(
                               F.lit(first).cast("timestamp_ntz"), F.lit(last).cast("timestamp_ntz"))))
            fresh = fresh.join(scored.select("request_id"), "request_id", "left_anti")
        scores = M.score(fresh.join(small, cond, "left"), networks, ["request_id", "received_at"], assigned="model_version")
        scores.write.mode("overwrite").parquet(f"{out_dir}/batch_id={batch_id}")

    writer = stream.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
