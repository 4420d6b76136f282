"""Allow or block URLs by rules, and by boosted trees where no rule fits.

The trees read only the URL itself: its length and depth, its digits, entropy
and parameters, and how often labelled URLs of the same host suffix were to be
blocked.  All of it is column expressions, joins and Spark's own tree learner.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loopwise.llm.work import stored
from loopwise.sources.tables import read_table

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
SUFFIXES = "suffix string, block_share double, examples double"
MEASURES = ["url_length", "host_length", "host_labels", "hyphens", "depth", "digit_ratio", "entropy", "parameters",
            "zone_share", "zone_examples", "site_share", "site_examples"]


class Rule(NamedTuple):
    """Holds for a host and its subdomains where the path starts as given; ``place`` is host and path, as in ``example.org/en/``."""

    place: str
    verdict: str


def url_parts(url: Column) -> tuple[Column, Column]:
    """Lower-cased host and path: what follows the first ``://``; both empty without one."""
    part = lambda group: F.coalesce(F.regexp_extract(url, r"://([^/?#]*)([^?#]*)", group), F.lit(""))
    return F.translate(part(1), UPPER, LOWER), part(2)


def deciding_rule(host: Column, path: Column, rules: list[Rule]) -> tuple[Column, Column]:
    """Place and verdict of the longest rule that fits, the first in ``rules`` of several as long; null if none does."""
    place = verdict = F.lit(None).cast("string")
    for rule in sorted(reversed(rules), key=lambda r: len(r.place)):
        name, slash, start = rule.place.partition("/")
        fits = F.endswith(F.concat(F.lit("."), host), F.lit(f".{name}")) & F.startswith(path, F.lit(slash + start))
        place, verdict = F.when(fits, rule.place).otherwise(place), F.when(fits, rule.verdict).otherwise(verdict)
    return place, verdict


def _entropy(text: Column) -> Column:
    """Bits per character; 0 for an empty text."""
    n = F.length(text)
    times = lambda c: n - F.length(F.replace(text, c, F.lit("")))
    each = F.transform(F.filter(F.array_distinct(F.split(text, "")), lambda c: c != ""), times)
    bits = F.aggregate(each, F.lit(0.0), lambda total, k: total + k * F.log2(k.cast("double")))
    return F.when(n > 0, F.log2(n.cast("double")) - bits / n).otherwise(0.0)


def _measured(urls: DataFrame, suffixes: DataFrame) -> DataFrame:
    """Add the measures of ``url``; a host suffix that isn't among ``suffixes`` has no share and no examples."""
    url = F.coalesce(F.col("url"), F.lit(""))
    host, path = url_parts(url)
    query = F.regexp_extract(url, r"^[^?#]*\?([^#]*)", 1)
    filled = lambda text, separator: F.size(F.filter(F.split(text, separator), lambda x: x != ""))
    measured = (urls.withColumns({
        "url_length": F.length(url), "host_length": F.length(host), "host_labels": filled(host, r"\."),
        "hyphens": F.length(host) - F.length(F.replace(host, F.lit("-"), F.lit(""))), "depth": filled(path, "/"),
        "digit_ratio": F.length(F.regexp_replace(url, "[^0-9]", "")) / F.greatest(F.length(url), F.lit(1)),
        "entropy": _entropy(url), "parameters": filled(query, "[&;]"),
        "zone": F.substring_index(host, ".", -1), "site": F.substring_index(host, ".", -3)}))
    for name in ("zone", "site"):
        known = suffixes.select(F.col("suffix").alias(name), F.col("block_share").alias(f"{name}_share"), F.col("examples").alias(f"{name}_examples"))
        measured = measured.join(known, name, "left").fillna({f"{name}_share": -1.0, f"{name}_examples": 0.0})
    return measured.drop("zone", "site")


def _suffix_shares(labelled: DataFrame) -> DataFrame:
    """Per last label of a host and per last three: labelled URLs, and the share to block, drawn towards a half if they are few."""
    host, _ = url_parts(F.col("url"))
    ends = F.array_distinct(F.array(F.substring_index(host, ".", -1), F.substring_index(host, ".", -3)))
    return (labelled.select(F.explode(ends).alias("suffix"), "blocked").groupBy("suffix")
                    .agg(((F.count_if("blocked") + 1) / (F.count("*") + 2)).alias("block_share"), F.log2(F.count("*") + 1.0).alias("examples")))


class UrlFilter(NamedTuple):
    """Fitted trees and the suffix table they rely on; without trees every URL gets ``usual``."""

    trees: GBTClassificationModel | None
    suffixes: DataFrame
    usual: bool

    def judged(self, urls: DataFrame) -> DataFrame:
        """Add ``blocked`` to a table with a column ``url``; its other columns must not bear names of measures."""
        if self.trees is None:
            return urls.withColumn("blocked", F.lit(self.usual))
        ready = VectorAssembler(inputCols=MEASURES, outputCol="measures").transform(_measured(urls, self.suffixes))
        return self.trees.transform(ready).withColumn("blocked", F.col("prediction") == 1).select(*urls.columns, "blocked")


def train_url_filter(labelled: DataFrame, most_rows: int = 10_000, trees: int = 20, depth: int = 4) -> UrlFilter:
    """Fit on ``labelled(url, blocked)``; rows without a label are passed over, and repeats of a URL count once, by their majority.

    About ``most_rows`` URLs, but at most half, chosen by their hash, train the
    trees.  All others yield the suffix table, so no URL's own label is among
    its measures.  With labels of one kind only, that kind is what all URLs get;
    without any, all are allowed.
    """
    each = (labelled.where(F.col("blocked").isNotNull()).groupBy(F.coalesce("url", F.lit("")).alias("url"))
                    .agg((F.avg(F.col("blocked").cast("int")) > 0.5).alias("blocked")))
    each = stored(each, "labelled-urls")
    total, blocked = each.agg(F.count("*"), F.count_if("blocked")).first()
    if blocked in (0, total):
        return UrlFilter(None, each.sparkSession.createDataFrame([], SUFFIXES), blocked > 0)
    for_trees = F.pmod(F.xxhash64("url"), F.lit(1 << 30)) < int((1 << 30) * min(0.5, most_rows / total))
    suffixes = stored(_suffix_shares(each.where(~for_trees)), "suffix-shares")
    sample = _measured(each.where(for_trees), suffixes).withColumn("label", F.col("blocked").cast("double"))
    # One ordered partition of bounded size adds up in the same order each time, so the same URLs give the same trees.
    sample = stored(sample.select("url", "label", *MEASURES).coalesce(1).sortWithinPartitions("url"), "tree-sample")
    if sample.select("label").distinct().count() < 2:
        return UrlFilter(None, suffixes, 2 * blocked > total)
    ready = VectorAssembler(inputCols=MEASURES, outputCol="measures").transform(sample).coalesce(1)
    learner = GBTClassifier(featuresCol="measures", labelCol="label", maxIter=trees, maxDepth=depth, seed=7)
    return UrlFilter(learner.fit(ready), suffixes, 2 * blocked > total)


def filter_urls(pages: DataFrame, rules: list[Rule], id_column: str = "page_id", url_column: str = "url") -> DataFrame:
    """Return ``page_id, host, path, rule, verdict`` for every row.

    The longest fitting rule gives the verdict.  The URLs that a rule decides
    are the labelled ones from which the trees learn to judge the rest.  A null
    URL, or one without ``://``, has an empty host and path and is judged by its
    characters.  Rows may repeat; other columns are left out.
    """
    host, path = url_parts(F.col("url"))
    parts = (pages.select(F.col(id_column).cast("long").alias("page_id"), F.col(url_column).cast("string").alias("url"))
                  .withColumns({"host": host, "path": path}))
    rule, verdict = deciding_rule(F.col("host"), F.col("path"), rules)
    ruled = parts.withColumns({"rule": rule, "verdict": verdict})
    model = train_url_filter(ruled.select("url", (F.col("verdict") == "block").alias("blocked")))
    return model.judged(ruled).select("page_id", "host", "path", "rule",
                                      F.coalesce("verdict", F.when(F.col("blocked"), "block").otherwise("allow")).alias("verdict"))


PAGE_RULES = [Rule("org/", "allow"), Rule("example.org/es/", "block"), Rule("example.org/en/1", "block"), Rule("com/fr/", "allow"), Rule("com/de/", "block")]


def judged_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page's host, path, deciding rule if any, and verdict."""
    return filter_urls(read_table(spark, data_dir, "pages"), PAGE_RULES)
