"""Data contract: inferred per-feature type, presence and string domain, plus annotations.

The contract is a small table with one row per feature.  Inference reads
only summaries: a one-scan NULL count and distributed value counts; a
string domain is collected only for features whose distinct count is at
most ``max_domain``, so a high-cardinality key never builds a large list.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loopwise.functions.columns import quote_text, type_label
from loopwise.operators.profile import value_counts

CONTRACT_COLUMNS = ("position", "feature", "type", "presence", "min_fraction", "domain")


def infer_contract(df: DataFrame, features: Sequence[str], max_domain: int = 100) -> DataFrame:
    """Infer ``position, feature, type, presence, min_fraction, domain`` from data.

    A feature never NULL is required (min_fraction 1.0), otherwise optional.
    STRING features with at most ``max_domain`` distinct values get their
    values, sorted by code point, as the domain.
    """
    spark = df.sparkSession
    types = {f: type_label(df.schema[f].dataType) for f in features}
    nulls = df.agg(*[F.count_if(F.col(f).isNull()).alias(f) for f in features])
    nulls = nulls.select(F.inline(F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).alias("n_null"))
                                            for f in features])))
    base = spark.createDataFrame([(i, f, types[f]) for i, f in enumerate(features)],
                                 "position int, feature string, type string")
    out = base.join(nulls, "feature", "left")
    strings = [f for f in features if types[f] == "STRING"]
    if strings:
        vc = value_counts(df, strings)
        small = (vc.groupBy("feature").agg(F.count(F.lit(1)).alias("n_unique"))
                 .where(F.col("n_unique") <= max_domain).select("feature"))
        domains = (vc.join(F.broadcast(small), "feature", "left_semi")
                   .groupBy("feature").agg(F.array_sort(F.collect_list("value")).alias("domain")))
        out = out.join(domains, "feature", "left")
    else:
        out = out.withColumn("domain", F.lit(None).cast("array<string>"))
    required = F.col("n_null") == 0
    return out.select(
        "position", "feature", "type",
        F.when(required, F.lit("required")).otherwise(F.lit("optional")).alias("presence"),
        F.when(required, F.lit(1.0)).alias("min_fraction"), "domain").orderBy("position")


def schema_contract(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """``position, feature, type`` from the schema alone, for checks that need no values; no data is read."""
    return df.sparkSession.createDataFrame([(i, f, type_label(df.schema[f].dataType)) for i, f in enumerate(features)],
                                           "position int, feature string, type string")


def surely_more_distinct(df: DataFrame, columns: Sequence[str], limit: int) -> list[str]:
    """Text columns proven in one scan, without a shuffle of values, to have more than ``limit`` distinct ones.

    The values' hashes mark bits of a small bitmap; there are at least as many
    distinct values as bits.  Columns not named here have few values, save for
    unlikely hash collisions, and are then counted exactly.
    """
    bits = [F.bitmap_count(F.bitmap_construct_agg(F.when(F.col(c).isNotNull(), F.pmod(F.xxhash64(c), F.lit(32768))))).alias(c)
            for c in columns]
    found = df.agg(*bits).first() if columns else {}
    return [c for c in columns if found[c] > limit]


def table_contract(df: DataFrame, ranges: Mapping[str, tuple[float | None, float | None]] | None = None,
                   max_domain: int = 100) -> DataFrame:
    """``feature_name, type, presence, valency, domain`` of every column of a stored table, lists included.

    A list has its elements' type, the range of its lengths as valency, and its
    elements' values as domain.  Columns in ``ranges`` show their range instead.
    """
    ranges, fields = ranges or {}, df.schema.fields
    lists = {f.name for f in fields if isinstance(f.dataType, T.ArrayType)}
    element = {f.name: f.dataType.elementType if f.name in lists else f.dataType for f in fields}
    texts = [f.name for f in fields if isinstance(element[f.name], T.StringType)]
    many = surely_more_distinct(df, [c for c in texts if c not in lists], max_domain)
    with_domain = set()
    for c in texts:
        if c not in many:
            values = df.select((F.explode(c) if c in lists else F.col(c)).alias("v")).where("v IS NOT NULL").distinct()
            if 1 <= values.limit(max_domain + 1).count() <= max_domain:
                with_domain.add(c)
    length = {c: F.when(F.col(c).isNotNull(), F.size(c)) for c in lists}
    wide = df.agg(*[F.struct(F.count_if(F.col(f.name).isNull()).alias("nulls"), F.min(length.get(f.name, F.lit(1))).alias("low"),
                             F.max(length.get(f.name, F.lit(1))).alias("high")).alias(f.name) for f in fields])

    def row(name: str) -> Column:
        low, high = F.col(f"`{name}`.low"), F.col(f"`{name}`.high")
        bounds = F.when(low.isNull(), "").when((low == 1) & (high == 1), "single").otherwise(F.format_string("[%d,%d]", low, high))
        kind = type_label(element[name])
        domain = quote_text(F.lit(name)) if name in with_domain else F.lit("-")
        if name in ranges:
            ends = [None if v is None else f"{v:.6f}" if kind == "FLOAT" else f"{v:.0f}" for v in ranges[name]]
            domain = F.lit(f"{'(-inf' if ends[0] is None else '[' + ends[0]},{'inf)' if ends[1] is None else ends[1] + ']'}")
        return F.struct(quote_text(F.lit(name)).alias("feature_name"), F.lit(kind).alias("type"),
                        F.when(F.col(f"`{name}`.nulls") == 0, "required").otherwise("optional").alias("presence"),
                        (bounds if name in lists else F.lit("single")).alias("valency"), domain.alias("domain"))

    return wide.select(F.inline(F.array(*[row(f.name) for f in fields])))


def amend_contract(contract: DataFrame, drift_thresholds: Mapping[str, float],
                   not_in_environment: Mapping[str, Sequence[str]],
                   value_counts: Mapping[str, tuple[int | None, int | None]] | None = None,
                   ranges: Mapping[str, tuple[float | None, float | None]] | None = None) -> DataFrame:
    """Add drift thresholds and environment exclusions per feature (NULL / empty elsewhere).

    ``value_counts`` and ``ranges``, if given, add how many values a feature's
    list must have (``min_count, max_count``) and between which bounds they must
    lie (``low, high``); None is an open end.
    """
    def of_feature(values: Mapping[str, object], kind: str) -> Column:
        out = F.lit(None).cast(kind)
        for feature, value in values.items():
            out = F.when(F.col("feature") == feature, F.lit(value).cast(kind)).otherwise(out)
        return out

    envs = F.array().cast("array<string>")
    for feature, names in not_in_environment.items():
        envs = F.when(F.col("feature") == feature, F.array(*[F.lit(n) for n in names])).otherwise(envs)
    bounds = [of_feature({f: pair[end] for f, pair in limits.items()}, kind).alias(name)
              for limits, kind, names in ((value_counts, "int", ("min_count", "max_count")), (ranges, "double", ("low", "high")))
              if limits is not None for end, name in enumerate(names)]
    return contract.select(*[c for c in CONTRACT_COLUMNS if c in contract.columns],
                           of_feature(drift_thresholds, "double").alias("drift_threshold"), envs.alias("not_in_environment"), *bounds)


def contract_features(contract: DataFrame) -> DataFrame:
    """Feature table: quoted name, type, presence, valency and domain ('-' when none)."""
    quoted = quote_text(F.col("feature"))
    return contract.orderBy("position").select(
        quoted.alias("feature_name"), "type",
        F.coalesce(F.col("presence"), F.lit("")).alias("presence"),
        F.lit("single").alias("valency"),
        F.when(F.col("domain").isNotNull(), quoted).otherwise(F.lit("-")).alias("domain"))


def contract_domains(contract: DataFrame) -> DataFrame:
    """One line per string domain: the quoted feature name and its quoted values joined by ', '."""
    return (contract.where(F.col("domain").isNotNull()).orderBy("position")
            .select(quote_text(F.col("feature")).alias("domain"),
                    F.array_join(F.transform("domain", lambda v: quote_text(v)), ", ").alias("values")))
