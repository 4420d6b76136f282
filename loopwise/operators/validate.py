"""Checks of data against a contract and against earlier data.

Every check compares summaries (present counts, value counts, ranges) with
the small contract table; only the summaries scan the data.  Each check
returns its own table; :func:`anomalies` folds them into one report.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loopwise.functions.columns import names_frame, quote_text, type_label, valid_double
from loopwise.operators.profile import profile_presence, value_counts


def _features_for(contract: DataFrame, env: str | None) -> DataFrame:
    feats = contract
    if env is not None:
        feats = feats.where(~F.coalesce(F.array_contains("not_in_environment", env), F.lit(False)))
    return feats


def check_columns(contract: DataFrame, columns: Sequence[str], env: str | None = None) -> DataFrame:
    """``missing`` contract features (expected in ``env``) and ``unexpected`` data columns."""
    spark = contract.sparkSession
    cols = names_frame(spark, list(columns))
    expected = _features_for(contract, env).select("feature")
    missing = expected.join(cols, "feature", "left_anti").withColumn("kind", F.lit("missing"))
    known = contract.select("feature")
    unexpected = cols.join(known, "feature", "left_anti").withColumn("kind", F.lit("unexpected"))
    return missing.unionByName(unexpected)


def observed_types(spark: SparkSession, df: DataFrame) -> DataFrame:
    """``feature, observed_type`` of every column, in contract type labels."""
    return spark.createDataFrame([(f.name, type_label(f.dataType)) for f in df.schema.fields],
                                 "feature string, observed_type string")


def check_types(contract: DataFrame, df: DataFrame) -> DataFrame:
    """Features whose observed type differs from the contract; INT passes where FLOAT is expected."""
    obs = observed_types(contract.sparkSession, df)
    joined = contract.select("feature", F.col("type").alias("expected_type")).join(obs, "feature")
    allowed = (F.col("expected_type") == "FLOAT") & (F.col("observed_type") == "INT")
    return joined.where((F.col("expected_type") != F.col("observed_type")) & ~allowed)


def check_presence(contract: DataFrame, df: DataFrame) -> DataFrame:
    """Features whose present fraction (NaN counts as present) is below the contract minimum."""
    presence = profile_presence(df.select(*[c for c in df.columns]))
    frac = presence.select("feature", F.try_divide(F.col("n_present"), F.col("n_rows")).alias("present_fraction"))
    return (contract.where(F.col("min_fraction").isNotNull()).select("feature", "min_fraction")
            .join(frac, "feature")
            .where(F.col("present_fraction") < F.col("min_fraction"))
            .select("feature", "present_fraction", "min_fraction"))


def check_string_domain(contract: DataFrame, df: DataFrame) -> DataFrame:
    """Values outside each feature's domain (exact comparison), with their count and share of rows."""
    with_domain = [r["feature"] for r in contract.where(F.col("domain").isNotNull()).select("feature").collect()
                   if r["feature"] in df.columns]
    if not with_domain:
        return contract.sparkSession.createDataFrame([], "feature string, value string, count bigint, fraction double")
    vc = value_counts(df, with_domain, keep_null=True)
    totals = vc.groupBy("feature").agg(F.sum("count").alias("_rows"))
    domain = contract.select("feature", F.explode("domain").alias("value"))
    outside = (vc.where(F.col("value").isNotNull())
               .join(F.broadcast(domain), ["feature", "value"], "left_anti"))
    return (outside.join(F.broadcast(totals), "feature")
            .select("feature", "value", "count", (F.col("count") / F.col("_rows")).alias("fraction")))


def check_numeric_range(df: DataFrame, ranges: Mapping[str, tuple[float | None, float | None]]) -> DataFrame:
    """Features whose valid values leave ``[low, high]`` (None is an open end), with the count outside."""
    features = list(ranges)
    aggs = []
    for c in features:
        v = valid_double(c)
        low, high = ranges[c]
        out = F.lit(False)
        if low is not None:
            out = out | (v < F.lit(float(low)))
        if high is not None:
            out = out | (v > F.lit(float(high)))
        aggs += [F.min(v).alias(f"{c}__min"), F.max(v).alias(f"{c}__max"),
                 F.count_if(F.coalesce(out, F.lit(False))).alias(f"{c}__out")]
    wide = df.agg(*aggs)
    structs = [F.struct(F.lit(c).alias("feature"), F.col(f"{c}__min").alias("observed_min"),
                        F.col(f"{c}__max").alias("observed_max"),
                        F.lit(ranges[c][0]).cast("double").alias("low"),
                        F.lit(ranges[c][1]).cast("double").alias("high"),
                        F.col(f"{c}__out").cast("long").alias("n_outside")) for c in features]
    long = wide.select(F.inline(F.array(*structs)))
    return long.where(F.col("n_outside") > 0)


def check_list_lengths(df: DataFrame, bounds: Mapping[str, tuple[int | None, int | None]]) -> DataFrame:
    """List columns whose lengths leave ``[min, max]`` (None is open): rows too short or too long.

    Output: feature, min_length, max_length, n_short, n_long, over the non-NULL
    lists of each column, one row per column with at least one violation.
    """
    aggs = []
    for c, (lo, hi) in bounds.items():
        n = F.size(c)
        present = F.col(c).isNotNull()
        aggs += [F.min(F.when(present, n)).alias(f"{c}__min"), F.max(F.when(present, n)).alias(f"{c}__max"),
                 F.count_if(present & (n < F.lit(lo if lo is not None else -1))).alias(f"{c}__short"),
                 F.count_if(present & (F.lit(hi is not None) & (n > F.lit(hi if hi is not None else 0))))
                 .alias(f"{c}__long")]
    wide = df.agg(*aggs)
    structs = [F.struct(F.lit(c).alias("feature"), F.col(f"{c}__min").cast("int").alias("min_length"),
                        F.col(f"{c}__max").cast("int").alias("max_length"),
                        F.col(f"{c}__short").cast("long").alias("n_short"),
                        F.col(f"{c}__long").cast("long").alias("n_long")) for c in bounds]
    return wide.select(F.inline(F.array(*structs))).where((F.col("n_short") > 0) | (F.col("n_long") > 0))


def check_environment(contract: DataFrame, sources: Mapping[str, Sequence[str]], env: str) -> DataFrame:
    """Per source: features excluded from ``env`` that are nevertheless columns of it (label leaks)."""
    spark = contract.sparkSession
    cols = spark.createDataFrame([(s, c) for s, columns in sources.items() for c in columns],
                                 "source string, feature string")
    excluded = contract.where(F.coalesce(F.array_contains("not_in_environment", env), F.lit(False))).select("feature")
    return cols.join(excluded, "feature", "left_semi").select("source", "feature")


def category_shares(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """``feature, value, share`` among each feature's non-NULL values."""
    vc = value_counts(df, features)
    totals = vc.groupBy("feature").agg(F.sum("count").alias("_n"))
    return vc.join(F.broadcast(totals), "feature").select("feature", "value", (F.col("count") / F.col("_n")).alias("share"))


def distribution_distance(left: DataFrame, right: DataFrame, thresholds: Mapping[str, float]) -> DataFrame:
    """L-infinity distance of category shares between two data sets, per feature, and the anomaly flag.

    A value missing on one side has share 0 there.  When a side has no
    values the distance is NULL and no anomaly is raised.
    """
    features = list(thresholds)
    return shares_distance(category_shares(left, features), category_shares(right, features), thresholds)


def shares_distance(left: DataFrame, right: DataFrame, thresholds: Mapping[str, float]) -> DataFrame:
    """As :func:`distribution_distance`, from ``feature, value, share`` tables such as a frozen baseline's."""
    spark = left.sparkSession
    l_sh = left.withColumnRenamed("share", "p")
    r_sh = right.withColumnRenamed("share", "q")
    both = l_sh.join(r_sh, ["feature", "value"], "full_outer")
    per = both.groupBy("feature").agg(
        F.max(F.abs(F.coalesce("p", F.lit(0.0)) - F.coalesce("q", F.lit(0.0)))).alias("_d"),
        F.count("p").alias("_np"), F.count("q").alias("_nq"))
    base = spark.createDataFrame([(f, float(t)) for f, t in thresholds.items()], "feature string, threshold double")
    out = base.join(per, "feature", "left")
    distance = F.when((F.col("_np") > 0) & (F.col("_nq") > 0), F.col("_d"))
    return out.select("feature", distance.alias("distance"), "threshold",
                      F.coalesce(distance > F.col("threshold"), F.lit(False)).alias("anomaly"))


def numeric_divergence(left: DataFrame, right: DataFrame, thresholds: Mapping[str, float],
                       buckets: int = 10) -> DataFrame:
    """Jensen-Shannon divergence (base 2, in [0, 1]) of numeric features between two data sets.

    Buckets are equal-width over the left side's range; values beyond it go
    to the edge buckets.  Only values neither NULL nor NaN count.  The range
    table has one row per feature, so broadcasting it is bounded.  Divergence
    is NULL, and no anomaly is raised, when a side has no values.
    """
    features = list(thresholds)
    spark = left.sparkSession

    def valid_long(df):
        long = df.select(*[valid_double(f).alias(f) for f in features]).unpivot([], features, "feature", "value")
        return long.where(F.col("value").isNotNull())

    lv, rv = valid_long(left), valid_long(right)
    ranges = lv.groupBy("feature").agg(F.min("value").alias("m"), F.max("value").alias("mx"))
    width = (F.col("mx") - F.col("m")) / F.lit(float(buckets))
    bucket = F.when(F.col("mx") == F.col("m"), F.lit(0)).otherwise(
        F.least(F.lit(buckets - 1), F.greatest(F.lit(0), F.floor((F.col("value") - F.col("m")) / width).cast("int"))))

    def shares(df, name):
        counts = df.join(F.broadcast(ranges), "feature").groupBy("feature", bucket.alias("bucket")) \
            .agg(F.count(F.lit(1)).alias("c"))
        totals = counts.groupBy("feature").agg(F.sum("c").alias("n"))
        return counts.join(F.broadcast(totals), "feature").select("feature", "bucket", (F.col("c") / F.col("n")).alias(name))

    both = shares(lv, "p").join(shares(rv, "q"), ["feature", "bucket"], "full_outer") \
        .select("feature", F.coalesce("p", F.lit(0.0)).alias("p"), F.coalesce("q", F.lit(0.0)).alias("q"),
                F.col("p").isNotNull().alias("_hp"), F.col("q").isNotNull().alias("_hq"))
    m = (F.col("p") + F.col("q")) / 2

    def kl(x):
        return F.when(x > 0, x * F.log2(x / m)).otherwise(F.lit(0.0))

    per = both.groupBy("feature").agg((0.5 * F.sum(kl(F.col("p"))) + 0.5 * F.sum(kl(F.col("q")))).alias("_js"),
                                      F.max(F.col("_hp").cast("int")).alias("_np"),
                                      F.max(F.col("_hq").cast("int")).alias("_nq"))
    base = spark.createDataFrame([(f, float(t)) for f, t in thresholds.items()], "feature string, threshold double")
    divergence = F.when((F.col("_np") == 1) & (F.col("_nq") == 1), F.col("_js"))
    return base.join(per, "feature", "left").select(
        "feature", divergence.alias("divergence"), "threshold",
        F.coalesce(divergence > F.col("threshold"), F.lit(False)).alias("anomaly"))


def check_weight_valency(weights: DataFrame, transforms: DataFrame) -> DataFrame:
    """Weight lists whose length differs from the number of inputs of their layer.

    Layer 1 takes one input per z-scored feature plus one per vocabulary
    entry; layer l > 1 takes one input per unit of layer l - 1.
    """
    inputs = (transforms.groupBy("model_version").agg(
        F.sum(F.when(F.col("kind") == "zscore", F.lit(1))
              .when(F.col("kind") == "vocabulary", F.coalesce(F.size("vocabulary"), F.lit(0)))
              .otherwise(F.lit(0))).alias("_first")))
    units = (weights.groupBy("model_version", "layer").agg(F.count_distinct("unit").alias("_units"))
             .select("model_version", (F.col("layer") + 1).alias("layer"), "_units"))
    joined = (weights.join(inputs, "model_version", "left").join(units, ["model_version", "layer"], "left"))
    expected = F.when(F.col("layer") == 1, F.col("_first")).otherwise(F.col("_units"))
    n_values = F.when(F.col("weights").isNull(), F.lit(None)).otherwise(F.size("weights"))
    return (joined.select("model_version", "layer", "unit", n_values.cast("int").alias("n_values"),
                          F.coalesce(expected, F.lit(0)).cast("int").alias("expected"))
            .where(~F.col("n_values").eqNullSafe(F.col("expected"))))


ANOMALY_SCHEMA = ("feature string, kind string, short_description string, description string, "
                  "observed double, threshold double")


def anomalies(spark: SparkSession, *, columns: DataFrame | None = None, types: DataFrame | None = None,
              presence: DataFrame | None = None, domain: DataFrame | None = None,
              ranges: DataFrame | None = None, environment: DataFrame | None = None,
              valency: DataFrame | None = None, drift: DataFrame | None = None,
              skew: DataFrame | None = None) -> DataFrame:
    """All check results as one table with short and long descriptions; empty means no anomaly.

    Each value outside a domain has its own row, so none is left out and no
    task gathers a feature's values.
    """
    parts = []
    if columns is not None:
        parts.append(columns.select(
            "feature", F.concat(F.lit("column_"), F.col("kind")).alias("kind"),
            F.when(F.col("kind") == "missing", F.lit("Column dropped")).otherwise(F.lit("New column")).alias("short_description"),
            F.when(F.col("kind") == "missing", F.lit("The feature is in the contract but absent from the data."))
             .otherwise(F.lit("The column is in the data but not in the contract.")).alias("description"),
            F.lit(None).cast("double").alias("observed"), F.lit(None).cast("double").alias("threshold")))
    if types is not None:
        parts.append(types.select(
            "feature", F.lit("type").alias("kind"), F.lit("Unexpected data type").alias("short_description"),
            F.format_string("Expected data of type %s but got %s.", "expected_type", "observed_type").alias("description"),
            F.lit(None).cast("double").alias("observed"), F.lit(None).cast("double").alias("threshold")))
    if presence is not None:
        parts.append(presence.select(
            "feature", F.lit("presence").alias("kind"), F.lit("Column has missing values").alias("short_description"),
            F.format_string("The feature is present in %.4f of rows, below the minimum %.4f.",
                            "present_fraction", "min_fraction").alias("description"),
            F.col("present_fraction").alias("observed"), F.col("min_fraction").alias("threshold")))
    if domain is not None:
        parts.append(domain.select(
            "feature", F.lit("string_domain").alias("kind"), F.lit("Unexpected string value").alias("short_description"),
            F.format_string("The value %s is outside the domain (%d rows, %.4f of all).", quote_text(F.col("value")),
                            "count", "fraction").alias("description"),
            F.col("fraction").alias("observed"), F.lit(0.0).alias("threshold")))
    if ranges is not None:
        parts.append(ranges.select(
            "feature", F.lit("range").alias("kind"), F.lit("Out-of-range values").alias("short_description"),
            F.format_string("%d values outside [%s, %s]; observed [%s, %s].", "n_outside",
                            F.coalesce(F.col("low").cast("string"), F.lit("-inf")),
                            F.coalesce(F.col("high").cast("string"), F.lit("inf")),
                            F.col("observed_min").cast("string"), F.col("observed_max").cast("string")).alias("description"),
            F.col("n_outside").cast("double").alias("observed"), F.lit(0.0).alias("threshold")))
    if environment is not None:
        parts.append(environment.select(
            "feature", F.lit("environment").alias("kind"), F.lit("Column not expected in environment").alias("short_description"),
            F.format_string("The feature is excluded from this environment but present in %s.", "source").alias("description"),
            F.lit(None).cast("double").alias("observed"), F.lit(None).cast("double").alias("threshold")))
    if valency is not None:
        parts.append(valency.select(
            "feature", F.lit("valency").alias("kind"), F.lit("Unexpected number of values").alias("short_description"),
            F.format_string("%d lists are too short and %d too long; lengths are %d to %d.", "n_short", "n_long",
                            "min_length", "max_length").alias("description"),
            (F.col("n_short") + F.col("n_long")).cast("double").alias("observed"), F.lit(0.0).alias("threshold")))
    for kind, other, distances in (("drift", "the frozen baseline", drift), ("skew", "serving data", skew)):
        if distances is None:
            continue
        parts.append(distances.where("anomaly").select(
            "feature", F.lit(kind).alias("kind"), F.lit("High L-infinity distance").alias("short_description"),
            F.format_string(f"The L-infinity distance %.4f from {other} is above the threshold %.4f.", "distance",
                            "threshold").alias("description"),
            F.col("distance").alias("observed"), F.col("threshold").alias("threshold")))
    out = spark.createDataFrame([], ANOMALY_SCHEMA)
    for p in parts:
        out = out.unionByName(p)
    return out
