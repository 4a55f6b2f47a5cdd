"""Search jobs against BM25 and keyword counts written in SQL, and hand-worked searches."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from ecoshelf.functions.text import tokens
from ecoshelf.operators import search as ops
from ecoshelf.operators import search_index
from ecoshelf.operators.search_index import best_rows, read_index, reachable_levels, scored_texts, weighted_texts, write_index
from ecoshelf.plans import search as jobs

CATALOG = {"clean_listings": "clean_listings", "catalog": "cheapest_offer_catalog", "search_docs": "search_docs"}

CASES = {
    "term_statistics": (CATALOG, jobs.term_statistics),
    "search_catalog": (CATALOG, jobs.search_catalog),
    "zero_hit_keywords": (CATALOG, jobs.zero_hit_keywords),
    "keyword_catalog_gaps": (CATALOG, jobs.keyword_catalog_gaps),
    "keyword_daily_counts": ({}, jobs.keyword_daily_counts),
    "approx_top_keywords": ({}, jobs.approx_top_keywords),
}


def test_tokens(spark):
    df = spark.createDataFrame([("탄산수 1.5L, 500ml! a.b 3.",), (None,)], "t string")
    got = [r[0] for r in df.select(tokens(F.col("t"))).collect()]
    assert got == [["탄산수", "1.5l", "500ml", "a", "b", "3"], []]


def test_hand_worked_searches(spark, tmp_path):
    # A made-up four-row catalog and query log for the test.
    catalog = spark.createDataFrame(
        [("602", "GREEN T", "350ML"), ("702", "깊은물", "2L"), ("302", "맑은샘", "500ML"), ("403", "산들 탄산수", "1.5L")],
        "id string, title string, volume string",
    )
    queries = spark.createDataFrame(
        [(1, "맑은샘"), (2, "500ml"), (3, "탄산수 2l"), (4, "맑은"), (5, ""), (6, None)], "query_id long, keyword string"
    )
    hits, refused = ops.search_catalog(queries, write_index(spark, catalog, str(tmp_path)))
    found = {}
    for r in hits.collect():
        found.setdefault(r.query_id, set()).add(r.id)
    assert found == {1: {"302"}, 2: {"302"}, 3: {"403", "702"}}
    assert sorted(r.query_id for r in refused.collect()) == [5, 6]


def test_bounded_search_finds_the_best_of_all_rows(spark, tmp_path):
    # A made-up catalog in which common words and volumes repeat, so that ties run far beyond the best k.
    rng = random.Random(5)
    words = ["water"] * 40 + ["tea"] * 12 + [f"w{i}" for i in range(30)]
    made = [(" ".join(rng.choices(words, k=rng.randint(1, 5))), rng.choice(["500ml", "500ml", "2l", "500ml 20", "x", None]), str(i)) for i in range(900)]
    catalog = spark.createDataFrame(made + [(None, "500ml", "n")], "title string, volume string, id string")
    sets = [("a", ["water"]), ("b", ["500ml", "water"]), ("c", ["tea", "w1", "w2"]), ("d", ["w3"]), ("e", ["none"]), ("f", ["2l", "500ml", "tea", "water"])]
    term_sets = spark.createDataFrame(sets, "qkey string, terms array<string>")
    index = write_index(spark, catalog, str(tmp_path), k=7)
    docs = {r.doc: r for r in index.docs.collect()}
    weights = defaultdict(dict)
    for r in weighted_texts(index.docs).collect():
        weights[r.field, docs[r.text][r.field]][r.term] = r.w
    expected = {}
    for key, terms in sets:
        scored = []
        for doc, row in docs.items():
            sums = [sum(weights[f, row[f]].get(t, 0.0) for t in terms) for f in ("title", "volume") if not weights[f, row[f]].keys().isdisjoint(terms)]
            if sums:
                scored.append((-round(max(sums), 6), doc))
        expected |= {(key, rank): pair for rank, pair in enumerate(sorted(scored)[:7], 1)}
    got = {(r.qkey, r["rank"]): (-round(r.score, 6), r.doc) for r in best_rows(term_sets, read_index(spark, str(tmp_path)), 7).collect()}
    assert {key: doc for key, (_, doc) in got.items()} == {key: doc for key, (_, doc) in expected.items()}
    assert all(got[key][0] == pytest.approx(expected[key][0], abs=2e-6) for key in got)
    assert reachable_levels(term_sets, index).join(index.postings, ["field", "term", "level"]).count() < index.postings.count()


def test_search_deals_candidates_by_their_number(spark, tmp_path, monkeypatch):
    # Made-up rows: every title holds "water", and most volumes are the same.
    catalog = spark.createDataFrame([(str(i), f"water {i % 90} {'x ' * (i % 7)}", f"{i % 3}l") for i in range(400)], "id string, title string, volume string")
    term_sets = spark.createDataFrame([(t, t.split()) for t in ("water", "water 1l", "1l", "7 2l", "none")], "qkey string, terms array<string>")
    index = write_index(spark, catalog, str(tmp_path), k=9)
    as_rows = lambda df: sorted((r.qkey, r["rank"], r.doc, round(r.score, 6)) for r in df.collect())
    whole = as_rows(best_rows(term_sets, index, 9))
    monkeypatch.setattr(search_index, "CANDIDATES_PER_TASK", 10)
    spread_out = best_rows(term_sets, index, 9)
    assert spread_out.rdd.getNumPartitions() > 40 and as_rows(spread_out) == whole and len(whole) == 36


def test_texts_below_the_goal_of_a_search_are_not_ranked(spark, tmp_path):
    # Made-up rows: "tea" is rare, "water" is in every title, so titles with both beat all others.
    catalog = spark.createDataFrame([(str(i), f"water {'tea' if i < 12 else 'x'} {i}", None) for i in range(200)], "id string, title string, volume string")
    index = write_index(spark, catalog, str(tmp_path), k=5)
    term_sets = spark.createDataFrame([("both", ["tea", "water"]), ("few", ["7", "water"]), ("one", ["199"])], "qkey string, terms array<string>")
    ranked = scored_texts(reachable_levels(term_sets, index), index, 3).groupBy("qkey").count()
    assert {r["qkey"]: r["count"] for r in ranked.collect()} == {"both": 12, "few": 200, "one": 1}
    found = best_rows(term_sets, index, 5).groupBy("qkey").count()
    assert {r["qkey"]: r["count"] for r in found.collect()} == {"both": 5, "few": 5, "one": 1}


def test_texts_of_a_search_are_scored_together_unless_too_many(spark, tmp_path, monkeypatch):
    # Made-up rows: every title holds "water".
    catalog = spark.createDataFrame([(str(i), f"water {i % 9} {i}", None) for i in range(300)], "id string, title string, volume string")
    index = write_index(spark, catalog, str(tmp_path), k=5)
    term_sets = spark.createDataFrame([(t, t.split()) for t in ("water", "3 water", "7")], "qkey string, terms array<string>")
    levels = reachable_levels(term_sets, index)

    def tasks():
        found = scored_texts(levels, index, 20).select("qkey", "text", F.spark_partition_id().alias("task"))
        return {r["qkey"]: (r.texts, r.tasks) for r in found.groupBy("qkey").agg(F.count("text").alias("texts"), F.countDistinct("task").alias("tasks")).collect()}

    together = tasks()
    assert {t for _, t in together.values()} == {1}
    monkeypatch.setattr(search_index, "CANDIDATES_PER_BLOCK", 20)
    apart = tasks()
    assert apart["water"][1] > 5 and {q: n for q, (n, _) in apart.items()} == {q: n for q, (n, _) in together.items()}
