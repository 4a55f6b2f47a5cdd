"""Catalog reports: SQL statements, laws, approximation bounds, components and the classifier's accuracy."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from ecoshelf.operators import catalog as ops
from ecoshelf.plans import catalog as jobs
from tests.conftest import assert_same_rows

CLEAN = {"clean_listings": "clean_listings"}
OFFERS = {**CLEAN, "offers": "catalog_offers"}
CATALOG = {**CLEAN, "catalog": "cheapest_offer_catalog"}

CASES = {
    "listing_measures": ({}, jobs.listing_measures),
    "shop_price_comparison": (OFFERS, jobs.shop_price_comparison),
    "match_products_across_shops": (OFFERS, jobs.match_products_across_shops),
    "cheapest_by_volume": (CATALOG, jobs.cheapest_by_volume),
    "catalog_price_history": ({}, jobs.catalog_price_history),
    "catalog_freshness": ({**CLEAN, "full_offers": "catalog_offers_full"}, jobs.catalog_freshness),
    "catalog_drop_reasons": ({**CLEAN, "full_offers": "catalog_offers_full"}, jobs.catalog_drop_reasons),
}


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_drop_reasons_add_up(spark, request, tables):
    base = request.getfixturevalue(tables)
    reasons = jobs.catalog_drop_reasons(spark, base)
    raw = jobs.raw_listings(spark, base).groupBy("source").count()
    per_source = reasons.groupBy("source").agg(F.sum("rows").alias("rows"))
    assert per_source.join(raw, "source").where(F.col("rows") != F.col("count")).count() == 0
    assert per_source.count() == raw.count()
    kept = reasons.where(F.col("reason") == "kept").agg(F.sum("rows")).first()[0]
    assert kept == jobs.catalog_frame(spark, base).count()
    dups = reasons.where(F.col("reason") == "duplicate_title").agg(F.sum("rows")).first()[0] or 0
    folded = ops.fold_titles(jobs.raw_listings(spark, base)).where(F.col("title").isNotNull())
    assert dups == folded.count() - folded.select("source", "title").distinct().count()


def _within_rank_bound(values_by_key, estimates, qs):
    for key, values in values_by_key.items():
        values = sorted(values)
        n = len(values)
        for q, est in zip(qs, estimates[key]):
            target = math.ceil(q * n)
            positions = [i + 1 for i, v in enumerate(values) if v == est]
            assert positions, (key, est)
            assert min(abs(p - target) for p in positions) <= max(1, 0.01 * n), (key, q, est)


def test_unit_price_quantiles_within_bound(spark, sf001):
    offers = jobs.offers_frame(spark, sf001).where(F.col("price_unit").isNotNull())
    values = {}
    for r in offers.select("volume", "price_unit").collect():
        values.setdefault(r.volume, []).append(r.price_unit)
    got = {r.volume: (r.p25, r.p50, r.p75) for r in jobs.approx_unit_price_quantiles(spark, sf001).collect()}
    assert got.keys() == values.keys()
    _within_rank_bound(values, got, (0.25, 0.5, 0.75))


def test_distinct_titles_within_two_percent(spark, sf001):
    clean = ops.clean_listings(jobs.raw_listings(spark, sf001))
    exact = {r.source: r[1] for r in clean.groupBy("source").agg(F.countDistinct("title")).collect()}
    for r in jobs.approx_distinct_titles(spark, sf001).collect():
        assert abs(r.titles - exact[r.source]) <= 0.02 * exact[r.source]


def test_publish_catalog_index_merges_to_the_new_build(spark, sf001):
    changes = jobs.publish_catalog_index(spark, sf001)
    actions = {r.action for r in changes.collect()}
    assert actions <= {"insert", "update", "delete", "same"} and "insert" in actions
    new = jobs.catalog_frame(spark, sf001)
    survivors = changes.where(F.col("action") != "delete").drop("action")
    assert_same_rows(survivors.select(*new.columns), [tuple(r) for r in new.collect()])
    again = ops.diff_catalogs(new, new)
    assert {r.action for r in again.collect()} == {"same"}


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_category_model_meets_held_out_accuracy(spark, request, tables):
    from ecoshelf.operators import classify
    from ecoshelf.sources.tables import read_table

    base = request.getfixturevalue(tables)
    wide = read_table(spark, base, "listings_wide")
    labelled = wide.where((F.col("source") == "naver") & F.col("category3").isNotNull()).select(
        "link", "title", F.col("category3").alias("label"))
    model = classify.fit_category_model(labelled.where(~classify.held_out(F.col("link"))))
    report = classify.evaluate(model, labelled.where(classify.held_out(F.col("link")))).first()
    assert report.accuracy >= 0.75 and report.accuracy >= report.majority_share + 0.15
    predictions = jobs.learn_listing_category(spark, base)
    labels = {r.label for r in labelled.select("label").distinct().collect()}
    assert {r.predicted for r in predictions.collect()} <= labels
    assert predictions.count() == predictions.select("source", "link").distinct().count()
