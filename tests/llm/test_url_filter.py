from __future__ import annotations

import re

from ecoshelf.llm.url_filter import RULES, build_cascade, judge_urls

URLS = [
    "https://Blog.Example.org/en/12#top", "http://example.org/es/", "http://example.org/es", "http://xexample.org/es/1",
    "https://a.com/de/1?x=/fr/", "https://a.com?x=://b.org/", "http://a.com/fr/de/", "ftp://org/", "org/", None, "",
    "://", "http://", "http://free-casino.net/a", "http://casino.org/a", "http://a.net/p?q", "http://a.net/p\nq#r",
    "http://a.org/1", "http://a.org/1",
]


def plain_verdict(url):
    """The same decision, written as a loop over the rules."""
    m = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", url or "")
    host, path = (m[1].translate({c: c + 32 for c in range(65, 91)}), m[2]) if m else ("", "")
    fits = [
        (len(d + p), d + p, v) for v, d, p in RULES if (host == d or host.endswith("." + d)) and path.startswith(p)
    ]
    if fits:
        return host, path, max(fits)[1], max(fits)[2]
    return host, path, None, "allow"


def test_verdicts_equal_a_loop_over_the_rules(spark, work_dir):
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate(URLS)], "page_id long, url string, host string")
    for shard_keys in (1000, 2):
        rows = judge_urls(pages, f"{work_dir}/{shard_keys}", shard_keys=shard_keys).collect()
        assert {r.page_id: tuple(r)[1:] for r in rows} == {i: plain_verdict(u) for i, u in enumerate(URLS)}
        assert len(rows) == len(URLS)
    assert judge_urls(pages.limit(0), f"{work_dir}/none").count() == 0


def test_cascade_is_exact_for_its_universe(spark, work_dir):
    universe = spark.range(20_000).selectExpr("cast(id as string) as key", "id % 7 = 3 as listed")
    cascade = build_cascade(universe, work_dir, shard_keys=1500)
    assert cascade.shards == 2 and len(cascade.levels) > 1
    marked = cascade.mark(universe, universe["key"], "found")
    assert marked.count() == 20_000 and marked.where("found != listed").count() == 0
