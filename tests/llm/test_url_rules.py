"""URL verdicts against plain string comparison, on URLs made up here."""

from __future__ import annotations

import random
import re

import pytest
from pyspark.sql import functions as F

from shoplens.llm import queries, url_rules


def judged(url, rules):
    rest = url.split("://", 1)[1] if url and "://" in url else ""
    host, path = re.fullmatch(r"([^/?#]*)([^?#]*).*", rest, re.S).groups()
    host = re.sub("[A-Z]", lambda m: m[0].lower(), host)
    fits = [(len(h + p), len(h), verdict, h + p) for verdict, h, p in rules
            if (host == h or host.endswith("." + h)) and path.startswith(p)]
    return (host, path, *((max(fits)[3], max(fits)[2]) if fits else (None, "allow")))


@pytest.fixture(scope="module")
def urls():
    choose = random.Random(3)
    hosts = ["org", "example.org", "a.example.org", "notexample.org", "shop.com", "COM", "x.de", "example.com:80", "..", "É.org"]
    paths = ["", "/", "/es/", "/es", "/en/1", "/en/12?x=/de/", "/fr/a#b", "/de/", "/de/://x", "?q=http://a.org/", "#/es/", "/\n/es/"]
    made = [f"{choose.choice(['http', 'HTTPS', ''])}://{h}{p}" for h in hosts for p in paths]
    return [*made, None, "", "org/es/", "://", made[0], "http://" + "a." * 3000 + "org/" + "x" * 50_000]


def test_verdicts_equal_plain_comparison(spark, urls):
    rules = queries.URL_RULES + [("block", "Example.org", "/es/"), ("allow", "example.org", "/es/"), ("block", "a.example.org", "")]
    plain = [(v, h.lower(), p) for v, h, p in rules]
    pages = spark.createDataFrame([(i, u, "x", "y") for i, u in enumerate(urls)], "page_id long, url string, host string, rest string")
    found = url_rules.judge_urls(pages, spark.createDataFrame(rules, "verdict string, host string, path string"))
    assert "Python" not in found._jdf.queryExecution().toString()
    assert {r.page_id: tuple(r)[1:] for r in found.collect()} == {i: judged(u, plain) for i, u in enumerate(urls)}


def test_cascade_is_exact_over_many_keys(spark):
    universe = spark.range(60_000).select(F.concat(F.lit("k"), "id").alias("key"))
    listed = spark.range(0, 60_000, 7).union(spark.range(70_000, 71_000)).select(F.concat(F.lit("k"), "id").alias("key"))
    levels = url_rules.cascade(listed, universe.union(universe), 120_000)
    wrong = universe.where(url_rules.is_listed(levels, F.col("key")) != (F.substr("key", F.lit(2)).cast("int") % 7 == 0))
    assert len(levels) > 1 and wrong.count() == 0


def test_no_rules_no_pages_and_too_many_rules(spark, monkeypatch):
    pages = spark.createDataFrame([(1, "http://a.org/")], "page_id long, url string")
    rules = spark.createDataFrame([("block", "org", None), (None, "a", "/")], "verdict string, host string, path string")
    assert [tuple(r) for r in url_rules.judge_urls(pages, rules.limit(0), "block").collect()] == [(1, "a.org", "/", None, "block")]
    assert [tuple(r) for r in url_rules.judge_urls(pages, rules).collect()] == [(1, "a.org", "/", "org", "block")]
    assert url_rules.judge_urls(pages.where("page_id = 2"), rules).count() == 0
    monkeypatch.setattr(url_rules, "RULES", 0)
    with pytest.raises(ValueError):
        url_rules.judge_urls(pages, rules)
