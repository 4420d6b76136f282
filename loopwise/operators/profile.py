"""Profiling: per-feature statistics, value counts, histograms and rankings.

Every statistic over many columns is computed by one wide aggregate, so the
number of scans does not grow with the number of columns; the wide row is
then turned into one row per feature with ``inline``.  Value counts stay
distributed (partial aggregation before the shuffle absorbs hot values) and
only per-feature summaries are combined afterwards.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from loopwise.functions.columns import long_form, names_frame, valid_double

# A sketch of this size places a value within 0.13 percent of its rank; three times that is allowed for.
SKETCH_SIZE = 4096
RANK_ERROR = 0.004
# Values that a feature's brackets may hold when they are counted one by one.
MOST_VALUES = 5_000_000


def _wide_to_long(wide: DataFrame, features: Sequence[str], fields: dict[str, str]) -> DataFrame:
    """Turn ``<feature>__<field>`` columns of a one-row aggregate into one row per feature."""
    structs = [F.struct(F.lit(f).alias("feature"),
                        *[F.col(f"`{f}__{k}`").cast(t).alias(k) for k, t in fields.items()])
               for f in features]
    return wide.select(F.inline(F.array(*structs)))


def _place(v: Column, brackets: list[tuple[float, float]]) -> Column:
    """The bracket a value lies in, counted by odd numbers, or the gap before, between or after them, by even ones."""
    place = F.lit(2 * len(brackets))
    for i, (low, high) in reversed(list(enumerate(brackets))):
        place = F.when(v < low, 2 * i).when(v <= high, 2 * i + 1).otherwise(place)
    return place


def _joined(brackets: list[tuple[float, float]]) -> list[tuple[float, float]]:
    """The same values in brackets that don't overlap."""
    out: list[tuple[float, float]] = []
    for low, high in sorted(brackets):
        if out and low <= out[-1][1]:
            out[-1] = (out[-1][0], max(high, out[-1][1]))
        else:
            out.append((low, high))
    return out


def _values_at(df: DataFrame, ranks: dict[str, list[int]], brackets: dict[str, list[tuple[float, float]]]) -> dict[tuple[str, int], float | None]:
    """The value at each 0-based rank of each feature, None where it lies outside the brackets.

    Each column is read once; values in the brackets are counted one by one,
    those between them together.
    """
    parts = []
    for f in ranks:
        v = F.col(f).cast("double")
        place = _place(v, brackets[f])
        parts.append(df.where(v.isNotNull() & ~F.isnan(v)).select(F.lit(f).alias("feature"), place.alias("place"), F.when(place % 2 == 1, v).alias("value"))
                       .groupBy("feature", "place", "value").agg(F.count(F.lit(1)).alias("n")))
    counts = reduce(DataFrame.unionAll, parts)
    wanted = F.create_map(*[x for f, r in ranks.items() for x in (F.lit(f), F.array(*[F.lit(k).cast("long") for k in r]))])
    # A feature has no more rows here than its brackets have values, which is bounded.
    upto = F.sum("n").over(Window.partitionBy("feature").orderBy("place", "value"))
    hits = F.filter(wanted[F.col("feature")], lambda r: (r < F.col("upto")) & (r >= F.col("upto") - F.col("n")))
    found = counts.withColumn("upto", upto).select("feature", "value", F.explode(hits).alias("rank"))
    return {(r["feature"], r["rank"]): r["value"] for r in found.collect()}


def _narrowed(df: DataFrame, ranks: dict[str, list[int]], brackets: dict[str, list[tuple[float, float]]]) -> tuple[dict[str, list[tuple[float, float]]], float]:
    """Sketch what the brackets hold to draw closer ones around the ranks; and about how many values those hold."""
    aggs = []
    for f in brackets:
        v = valid_double(f)
        for i, (low, high) in enumerate(brackets[f]):
            inside = F.when((v >= low) & (v <= high), v)
            aggs += [F.count_if(v < low).alias(f"{f}__{i}__below"), F.count(inside).alias(f"{f}__{i}__inside"),
                     F.kll_sketch_agg_double(inside, F.lit(SKETCH_SIZE)).alias(f"{f}__{i}__sketch")]
    found = df.agg(*aggs).first()
    asked, held = [], dict.fromkeys(ranks, 0.0)
    for f in ranks:
        for i in range(len(brackets[f])):
            below, n, sketch = (found[f"{f}__{i}__{x}"] for x in ("below", "inside", "sketch"))
            near = RANK_ERROR + 2 / max(n, 1)
            for at in [(r - below + 0.5) / n for r in ranks[f] if below <= r < below + n]:
                ends = F.array(F.lit(max(0.0, at - near)), F.lit(min(1.0, at + near)))
                asked.append((f, F.kll_sketch_get_quantile_double(F.lit(bytes(sketch)), ends)))
                held[f] += 2 * near * n
    edges = df.sparkSession.range(1).select(*[c.alias(str(i)) for i, (_, c) in enumerate(asked)]).first()
    return {f: _joined([tuple(edges[i]) for i, (g, _) in enumerate(asked) if g == f]) for f in ranks}, max(held.values())


def _quantiles(df: DataFrame, features: Sequence[str], qs: Sequence[float], also: Sequence[Column] = (),
               most_values: int = MOST_VALUES) -> tuple[dict[str, list[float]], Row]:
    """Exact quantiles of each feature that has values, and the result of the aggregates ``also``.

    Quantile q is the value at position q (n - 1), interpolated linearly.  A
    sketch of all values brackets each position; while too many values are
    left in the brackets, they are sketched in turn.  A last scan counts what
    the brackets hold, so the result is exact, and nothing is sorted but that.
    """
    everything = [(-math.inf, math.inf)]
    ends = F.array(*[F.lit(min(1.0, max(0.0, q + side * RANK_ERROR))) for q in qs for side in (-1, 1)])
    aggs = [x for f in features for x in (F.count(valid_double(f)).alias(f"{f}__n_valid"),
                                          F.kll_sketch_agg_double(valid_double(f), F.lit(SKETCH_SIZE)).alias(f"{f}__sketch"))]
    edges = [F.when(F.col(f"{f}__n_valid") > 0, F.kll_sketch_get_quantile_double(f"{f}__sketch", ends)).alias(f"{f}__edges") for f in features]
    first = df.agg(*aggs, *also).select("*", *edges).drop(*[f"{f}__sketch" for f in features]).first()
    sizes = {f: first[f"{f}__n_valid"] for f in features if first[f"{f}__n_valid"]}
    if not sizes:
        return {}, first
    ranks = {f: sorted({r for q in qs for r in (math.floor(q * (n - 1)), math.ceil(q * (n - 1)))}) for f, n in sizes.items()}
    # A few values lie closer together than the margin, and then all of them are counted.
    brackets = {f: _joined([*zip(first[f"{f}__edges"][::2], first[f"{f}__edges"][1::2])]) if n * RANK_ERROR > 2 else everything for f, n in sizes.items()}
    held = max(2 * RANK_ERROR * n * len(qs) for n in sizes.values())
    while held > most_values:
        brackets, now = _narrowed(df, ranks, brackets)
        if now > held / 2:  # repeated values, which no bracket can part
            break
        held = now
    values = _values_at(df, ranks, brackets)
    missed = [f for f, wanted in ranks.items() if any(values.get((f, r)) is None for r in wanted)]
    if missed:  # a sketch may err by more than its margin, if rarely
        values |= _values_at(df, {f: ranks[f] for f in missed}, {f: everything for f in missed})
    out = {}
    for f in ranks:
        places = [q * (sizes[f] - 1) for q in qs]
        ends = [(values[f, math.floor(p)], values[f, math.ceil(p)], p - math.floor(p)) for p in places]
        out[f] = [low if part == 0 or low == high else (1 - part) * low + part * high for low, high, part in ends]
    return out, first


def exact_quantiles(df: DataFrame, features: Sequence[str], qs: Sequence[float]) -> DataFrame:
    """``feature, i, q, value``: exact quantiles of the values neither NULL nor NaN, interpolated linearly."""
    found, _ = _quantiles(df, features, qs)
    return df.sparkSession.createDataFrame([(f, i, float(q), float(v)) for f, values in found.items() for i, (q, v) in enumerate(zip(qs, values))],
                                           "feature string, i int, q double, value double")


def describe_numeric(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Count, mean, sample std, min, interpolated quartiles and max over values neither NULL nor NaN."""
    aggs = [agg(valid_double(f)).alias(f"{f}__{name}") for f in features for name, agg in
            (("mean", F.avg), ("std", F.stddev_samp), ("min", F.min), ("max", F.max))]
    quartiles, row = _quantiles(df, features, (0.25, 0.5, 0.75), aggs)
    return df.sparkSession.createDataFrame(
        [(f, row[f"{f}__n_valid"], row[f"{f}__mean"], row[f"{f}__std"], row[f"{f}__min"], *quartiles.get(f, (None,) * 3), row[f"{f}__max"])
         for f in features], "feature string, count long, mean double, std double, min double, p25 double, p50 double, p75 double, max double")


def profile_presence(df: DataFrame) -> DataFrame:
    """Type and present/missing counts of every column (NaN counts as present)."""
    cols = df.columns
    wide = df.agg(F.count(F.lit(1)).alias("_n"), *[F.count(F.col(f"`{c}`")).alias(f"{c}__n_present") for c in cols])
    wide = wide.select("*", *[F.col("_n").alias(f"{c}__n_rows") for c in cols],
                       *[F.lit(df.schema[c].dataType.simpleString()).alias(f"{c}__type") for c in cols])
    long = _wide_to_long(wide, cols, {"type": "string", "n_rows": "long", "n_present": "long"})
    return long.withColumn("n_missing", F.col("n_rows") - F.col("n_present"))


def profile_numeric(df: DataFrame, features: Sequence[str], exact: bool = True) -> DataFrame:
    """Present, NaN and zero counts; mean, population std, min, median and max of valid values.

    One wide aggregate yields everything but the exact median, which takes a
    second scan.  With ``exact=False`` the median comes from a sketch: it is one
    of the values, and its rank is off by at most 0.4 percent of their number.
    """
    aggs: list[Column] = []
    for c in features:
        x = F.col(c).cast("double")
        v = valid_double(c)
        aggs += [F.count(x).alias(f"{c}__n_present"), F.count_if(F.isnan(x)).alias(f"{c}__n_nan"),
                 F.count_if(x == 0).alias(f"{c}__n_zero"), F.avg(v).alias(f"{c}__mean"),
                 F.stddev_pop(v).alias(f"{c}__std"), F.min(v).alias(f"{c}__min"), F.max(v).alias(f"{c}__max")]
    fields = {"n_present": "long", "n_nan": "long", "n_zero": "long", "mean": "double", "std": "double", "min": "double",
              "median": "double", "max": "double"}
    if not exact:
        sketches = [F.kll_sketch_agg_double(valid_double(c), F.lit(SKETCH_SIZE)).alias(f"{c}__sketch") for c in features]
        medians = [F.when(F.col(f"{c}__min").isNotNull(), F.kll_sketch_get_quantile_double(f"{c}__sketch", F.lit(0.5))).alias(f"{c}__median") for c in features]
        return _wide_to_long(df.agg(*aggs, *sketches).select("*", *medians), features, fields)
    medians, row = _quantiles(df, features, (0.5,), aggs)
    return df.sparkSession.createDataFrame(
        [(f, *[medians.get(f, (None,))[0] if k == "median" else row[f"{f}__{k}"] for k in fields]) for f in features],
        "feature string, " + ", ".join(f"{k} {t}" for k, t in fields.items()))


def value_counts(df: DataFrame, features: Sequence[str], keep_null: bool = False) -> DataFrame:
    """``feature, value, count`` over the text of each feature's values."""
    long = long_form(df, features, "string")
    if not keep_null:
        long = long.where(F.col("value").isNotNull())
    return long.groupBy("feature", "value").agg(F.count(F.lit(1)).alias("count"))


def profile_strings(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Present and distinct counts, mean length in code points and the most frequent value (ties: smallest)."""
    vc = value_counts(df, features)
    per = (vc.groupBy("feature").agg(
        F.sum("count").alias("n_present"), F.count(F.lit(1)).alias("n_unique"),
        (F.sum(F.col("count") * F.char_length("value")) / F.sum("count")).alias("avg_length"),
        F.min(F.struct((-F.col("count")).alias("neg"), F.col("value").alias("value"))).alias("_top")))
    base = names_frame(df.sparkSession, list(features), with_order=True)
    return (base.join(per, "feature", "left").orderBy("ordinal")
            .select("feature", F.coalesce("n_present", F.lit(0)).cast("long").alias("n_present"),
                    F.coalesce("n_unique", F.lit(0)).cast("long").alias("n_unique"),
                    F.col("avg_length").cast("double").alias("avg_length"),
                    F.col("_top.value").alias("top_value"), (-F.col("_top.neg")).cast("long").alias("top_count")))


def profile_strings_approx(df: DataFrame, features: Sequence[str], rsd: float = 0.01) -> DataFrame:
    """Exact present counts and HyperLogLog++ distinct estimates (relative std ``rsd``) in one scan."""
    aggs = []
    for c in features:
        aggs += [F.count(c).alias(f"{c}__n_present"),
                 F.approx_count_distinct(c, rsd).alias(f"{c}__n_unique_approx")]
    return _wide_to_long(df.agg(*aggs), features, {"n_present": "long", "n_unique_approx": "long"})


def top_values(df: DataFrame, features: Sequence[str], k: int = 20) -> DataFrame:
    """The ``k`` most frequent non-NULL values per feature (count descending, then value), with shares."""
    vc = value_counts(df, features)
    totals = vc.groupBy("feature").agg(F.sum("count").alias("_total"))
    w = Window.partitionBy("feature").orderBy(F.col("count").desc(), F.col("value"))
    ranked = vc.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return (ranked.join(F.broadcast(totals), "feature")
            .select("feature", F.col("rank").cast("int").alias("rank"), "value", "count",
                    (F.col("count") / F.col("_total")).alias("fraction")))


def _valid_long(df: DataFrame, features: Sequence[str]) -> DataFrame:
    long = long_form(df, features, "double")
    return long.where(F.col("value").isNotNull() & ~F.isnan("value"))


def histogram_equal_width(df: DataFrame, features: Sequence[str], buckets: int = 10) -> DataFrame:
    """Counts in ``buckets`` equal-width ranges between each feature's min and max.

    The last bucket includes the maximum; empty buckets are reported with
    count 0; a constant feature gives a single bucket.  The per-feature range
    table has one row per requested feature, so broadcasting it is bounded.
    """
    long = _valid_long(df, features)
    stats = long.groupBy("feature").agg(F.min("value").alias("m"), F.max("value").alias("mx"))
    stats = stats.withColumn("w", (F.col("mx") - F.col("m")) / F.lit(float(buckets)))
    bucket = F.when(F.col("mx") == F.col("m"), F.lit(0)).otherwise(
        F.least(F.lit(buckets - 1), F.floor((F.col("value") - F.col("m")) / F.col("w")).cast("int")))
    counts = (long.join(F.broadcast(stats), "feature").groupBy("feature", bucket.alias("bucket"))
              .agg(F.count(F.lit(1)).alias("count")))
    grid = stats.select("feature", "m", "w", F.explode(
        F.when(F.col("mx") == F.col("m"), F.array(F.lit(0))).otherwise(F.sequence(F.lit(0), F.lit(buckets - 1))))
        .alias("bucket"))
    return (grid.join(counts, ["feature", "bucket"], "left")
            .select("feature", F.col("bucket").cast("int").alias("bucket"),
                    (F.col("m") + F.col("bucket") * F.col("w")).alias("low"),
                    (F.col("m") + (F.col("bucket") + 1) * F.col("w")).alias("high"),
                    F.coalesce("count", F.lit(0)).cast("long").alias("count")))


def histogram_quantiles(df: DataFrame, features: Sequence[str], buckets: int = 10, exact: bool = True) -> DataFrame:
    """``buckets + 1`` equal-frequency boundaries per feature (deciles by default).

    Exact boundaries interpolate linearly at position q (n - 1); approximate
    ones are values whose rank is off by at most 0.4 percent of their number.
    """
    qs = [i / buckets for i in range(buckets + 1)]
    if exact:
        return exact_quantiles(df, features, qs)
    sketches = df.agg(*[F.count(valid_double(f)).alias(f"{f}__n") for f in features],
                      *[F.kll_sketch_agg_double(valid_double(f), F.lit(SKETCH_SIZE)).alias(f"{f}__sketch") for f in features])
    ranks = F.array(*map(F.lit, qs))
    bounds = [F.when(F.col(f"{f}__n") > 0, F.kll_sketch_get_quantile_double(f"{f}__sketch", ranks)).alias(f"{f}__bounds") for f in features]
    return (_wide_to_long(sketches.select("*", *bounds), features, {"bounds": "array<double>"})
            .select("feature", F.posexplode("bounds").alias("i", "value"))
            .select("feature", F.col("i").cast("int").alias("i"), (F.col("i") / F.lit(float(buckets))).alias("q"), "value"))


def profile_value_lengths(tables: dict[str, tuple[DataFrame, str]]) -> DataFrame:
    """Rows per list length of each ``name -> (frame, list column)``; a NULL list has length NULL."""
    parts = []
    for name, (df, col) in tables.items():
        length = F.when(F.col(col).isNull(), F.lit(None).cast("int")).otherwise(F.size(col))
        parts.append(df.groupBy(length.alias("length")).agg(F.count(F.lit(1)).alias("n_rows"))
                     .select(F.lit(name).alias("feature"), F.col("length").cast("int").alias("length"), "n_rows"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def rank_non_uniformity(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Features from most unbalanced to most uniform: score = 1 - H / ln k (1 when k = 1).

    H = ln n - sum(c ln c) / n is the entropy of the value shares, computed
    from the distributed value counts in one more aggregate.
    """
    vc = value_counts(df, features)
    per = vc.groupBy("feature").agg(F.count(F.lit(1)).alias("n_distinct"), F.sum("count").alias("_n"),
                                    F.sum(F.col("count") * F.log(F.col("count"))).alias("_s"))
    entropy = F.log(F.col("_n")) - F.col("_s") / F.col("_n")
    base = names_frame(df.sparkSession, list(features))
    scored = (base.join(per, "feature", "left")
              .select("feature", F.coalesce("n_distinct", F.lit(0)).cast("long").alias("n_distinct"),
                      entropy.alias("entropy"))
              .withColumn("score", F.when(F.col("n_distinct") == 0, F.lit(None).cast("double"))
                          .when(F.col("n_distinct") == 1, F.lit(1.0))
                          .otherwise(1 - F.col("entropy") / F.log(F.col("n_distinct")))))
    w = Window.orderBy(F.col("score").desc_nulls_last(), F.col("feature"))  # one row per feature
    return scored.withColumn("rank", F.rank().over(w).cast("int"))


def rank_missing_or_zero(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Features by their share of missing (NULL or NaN) or zero values, largest first."""
    aggs = [F.count(F.lit(1)).alias("_n")]
    for c in features:
        x = F.col(c).cast("double")
        aggs += [F.count_if(x.isNull() | F.isnan(x)).alias(f"{c}__n_missing"),
                 F.count_if(x == 0).alias(f"{c}__n_zero")]
    wide = df.agg(*aggs)
    wide = wide.select("*", *[F.col("_n").alias(f"{c}__n_rows") for c in features])
    long = _wide_to_long(wide, features, {"n_rows": "long", "n_missing": "long", "n_zero": "long"})
    long = long.withColumn("fraction", F.try_divide(F.col("n_missing") + F.col("n_zero"), F.col("n_rows")))
    w = Window.orderBy(F.col("fraction").desc_nulls_last(), F.col("feature"))  # one row per feature
    return long.withColumn("rank", F.rank().over(w).cast("int"))


def numeric_ranges(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """min and max of valid values per feature (one scan)."""
    aggs = []
    for c in features:
        v = valid_double(c)
        aggs += [F.min(v).alias(f"{c}__min"), F.max(v).alias(f"{c}__max")]
    return _wide_to_long(df.agg(*aggs), features, {"min": "double", "max": "double"})


def compare_scales(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Range of each feature and its ratio to the smallest positive range among them."""
    ranges = numeric_ranges(df, features).withColumn("range", F.col("max") - F.col("min"))
    smallest = F.min(F.when(F.col("range") > 0, F.col("range"))).over(Window.partitionBy())  # one row per feature
    return ranges.withColumn("ratio", F.when(F.col("range").isNull(), F.lit(None).cast("double"))
                             .when(F.col("range") == 0, F.lit(0.0))
                             .otherwise(F.col("range") / smallest))


def side_statistics(df: DataFrame, features: Sequence[str], group: str) -> DataFrame:
    """Per group value and feature: present count, mean, population std, min and max of valid values."""
    aggs = []
    for c in features:
        x = F.col(c).cast("double")
        v = valid_double(c)
        aggs += [F.count(x).alias(f"{c}__present"), F.avg(v).alias(f"{c}__mean"),
                 F.stddev_pop(v).alias(f"{c}__std"), F.min(v).alias(f"{c}__min"), F.max(v).alias(f"{c}__max")]
    wide = df.groupBy(group).agg(*aggs)
    structs = [F.struct(F.lit(f).alias("feature"), *[F.col(f"{f}__{k}").alias(k)
                                                     for k in ("present", "mean", "std", "min", "max")])
               for f in features]
    return wide.select(group, F.inline(F.array(*structs)))


def compare_profiles(df: DataFrame, features: Sequence[str], version_column: str, left: str, right: str) -> DataFrame:
    """Statistics of two versions side by side, one row per feature (left_ and right_ columns).

    Only rows of the two versions are read; the equality filters reach the
    Parquet scan.
    """
    stats = side_statistics(df.where(F.col(version_column).isin(left, right)), features, version_column)
    base = names_frame(df.sparkSession, list(features), with_order=True)
    cols = ("present", "mean", "std", "min", "max")

    def side(version: str, prefix: str) -> DataFrame:
        return stats.where(F.col(version_column) == version).select(
            "feature", *[F.col(k).alias(f"{prefix}_{k}") for k in cols])

    out = base.join(side(left, "left"), "feature", "left").join(side(right, "right"), "feature", "left")
    return out.orderBy("ordinal").select(
        "feature", *[F.coalesce(F.col(f"{s}_present"), F.lit(0)).cast("long").alias(f"{s}_present")
                     for s in ("left", "right")],
        *[F.col(f"{s}_{k}") for k in ("mean", "std", "min", "max") for s in ("left", "right")])


def late_arrivals(df: DataFrame, load_column: str, hour_column: str, arrival_column: str,
                  grace_hours: int = 24) -> DataFrame:
    """Per load: rows, late rows (arrival more than ``grace_hours`` after the hour), their share, worst lateness."""
    hour = F.to_timestamp_ntz(F.col(hour_column), F.lit("yyyy-MM-dd HH:mm:ss"))
    # Wall-clock difference of two zone-less timestamps: no session time zone or DST shift involved.
    late = F.timestamp_diff("MICROSECOND", hour, F.col(arrival_column).cast("timestamp_ntz")) / 3.6e9
    return (df.groupBy(load_column).agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_if(late > grace_hours).alias("n_late"),
        (F.count_if(late > grace_hours) / F.count(F.lit(1))).alias("late_fraction"),
        F.max(late).alias("max_late_hours")))
