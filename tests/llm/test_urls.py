"""URL rules and trees against a plain reading of the rules and held-out labels."""

from __future__ import annotations

import math
import re
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from loopwise.llm import url_filter
from loopwise.llm.url_filter import Rule
from loopwise.sources.tables import read_table

SCHEMA = "page_id long, url string, host string, verdict int"


def _parts(url):
    if not url or "://" not in url:
        return "", ""
    rest = url.split("://", 1)[1]
    host = re.split("[/?#]", rest)[0]
    return re.sub("[A-Z]", lambda c: c[0].lower(), host), re.split("[?#]", rest[len(host):])[0]


def _rule(host, path, rules):
    fitting = [r for r in rules if f".{host}".endswith("." + r.place.split("/")[0]) and path.startswith(r.place[r.place.index("/"):])]
    return max(fitting, key=lambda r: len(r.place), default=None)


def _expect(rows, urls, rules):
    assert len(rows) == len(urls)
    for row in rows:
        host, path = _parts(urls[row["page_id"]])
        rule = _rule(host, path, rules)
        assert (row["host"], row["path"], row["rule"]) == (host, path, rule and rule.place), row
        assert row["verdict"] == rule.verdict if rule else row["verdict"] in ("allow", "block")


def test_every_page_gets_its_longest_rule(spark, sf001, odd_dir):
    for folder in (sf001, odd_dir):
        urls = {r["page_id"]: r["url"] for r in read_table(spark, folder, "pages").select("page_id", "url").collect()}
        found = url_filter.judged_pages(spark, folder).collect()
        _expect(found, urls, url_filter.PAGE_RULES)


def test_odd_urls_and_clashing_columns(spark):
    urls = {1: None, 2: "", 3: "no scheme/org/", 4: "https://A.ORG", 5: "https://a.org/", 6: "x://É.org/É?://b.com/de/", 7: "http://org/#", 8: "http://xorg/",
            9: "http://a.com/de/" + "x" * 200_000, 10: "http://a.com/fr\n/", 11: "https://a.com/de/?a=1&&b;c#d?e=1", 12: "://example.org/en/1/2"}
    pages = spark.createDataFrame([(i, url, "mine", 1) for i, url in urls.items()], SCHEMA)
    found = url_filter.filter_urls(pages, url_filter.PAGE_RULES).collect()
    _expect(found, urls, url_filter.PAGE_RULES)
    assert url_filter.filter_urls(pages.unionAll(pages), url_filter.PAGE_RULES).count() == 2 * len(urls)
    assert url_filter.filter_urls(pages.limit(0), url_filter.PAGE_RULES).count() == 0


def test_without_labels_or_with_one_kind(spark):
    pages = spark.createDataFrame([(1, "http://a.net/", "", 0), (None, "http://b.org/", "", 0)], SCHEMA)
    verdicts = lambda rules: {r["host"]: r["verdict"] for r in url_filter.filter_urls(pages, rules).collect()}
    assert verdicts([]) == {"a.net": "allow", "b.org": "allow"}
    assert verdicts([Rule("org/", "block")]) == {"a.net": "block", "b.org": "block"}


def test_measures(spark):
    url = "https://a-b.Example.org/x//y1?p=1&q#z"
    host = "a-b.example.org"
    shares = spark.createDataFrame([("org", 0.25, 2.0)], url_filter.SUFFIXES)
    row = url_filter._measured(spark.createDataFrame([(url,), (None,)], "url string"), shares).orderBy(F.desc("url_length")).first()
    counts = np.array(list(Counter(url).values())) / len(url)
    assert [row[m] for m in url_filter.MEASURES if m not in ("entropy", "digit_ratio")] == [len(url), len(host), 3, 1, 2, 2, 0.25, 2.0, -1.0, 0.0]
    assert math.isclose(row["digit_ratio"], 2 / len(url)) and math.isclose(row["entropy"], -(counts * np.log2(counts)).sum())


def test_trees_learn_from_labelled_urls(spark):
    """Made-up URLs are to be blocked on two hosts, and anywhere with three parameters or more."""
    chance = np.random.default_rng(5)
    rows = []
    for i in range(3000):
        host, n = ["shop.net", "win.net", "news.com", "bets.com", "blog.org"][chance.integers(5)], int(chance.integers(6))
        rows.append((i, f"http://www.{host}/{i}?" + "&".join(f"k{j}={i}" for j in range(n)), "", int(host in ("win.net", "bets.com") or n >= 3)))
    table = spark.createDataFrame(rows, SCHEMA)
    model = url_filter.train_url_filter(table.where("page_id % 3 > 0").select("url", (F.col("verdict") == 1).alias("blocked")))
    right = model.judged(table.where("page_id % 3 = 0")).agg(F.avg((F.col("blocked") == (F.col("verdict") == 1)).cast("int"))).first()[0]
    assert right > 0.97
