"""Prepare a text corpus for training: filter, deduplicate, decontaminate, mix and shard.

``STAGES`` lists the steps in order.  Each takes ``(spark, docs, data_dir)`` and
returns a DataFrame that is written before the next one reads it.  All but the
last keep the columns of ``documents``.  A row without an id is never taken for
another one: it passes the filters and is mixed with its like.  If rows repeat
an id, what is decided for one of them holds for all.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loopwise.llm.decontaminate import without_leaks
from loopwise.llm.mixing import mix_sources, mixed_rows
from loopwise.llm.near_copies import near_duplicates
from loopwise.llm.repetition import repetition_rules
from loopwise.llm.sharding import shard_documents
from loopwise.llm.work import stored
from loopwise.sources.tables import read_table


def _without(docs: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Drop the documents whose verdict isn't to keep them; only their ids are joined."""
    rejected = stored(verdicts.where("not kept").select("doc_id").distinct(), "rejected")
    return docs.join(rejected, "doc_id", "left_anti").select(docs.columns)


def drop_repetitive(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that are too short or repeat themselves go."""
    return _without(docs, repetition_rules(docs))


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Of each group of near copies, the document with the smallest id stays."""
    return _without(docs, near_duplicates(docs))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold a benchmark item go."""
    return without_leaks(docs, read_table(spark, data_dir, "benchmark"))


def mix_to_targets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents appear as often as their source's target asks for, some not at all."""
    return mixed_rows(docs, mix_sources(docs))


def assign_shards(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents with their shard of 16 and their slot in it."""
    return shard_documents(docs)


STAGES = [
    ("quality rules", drop_repetitive),
    ("near duplicates", drop_near_copies),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("source mixing", mix_to_targets),
    ("sharding", assign_shards),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of ``data_dir``."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
