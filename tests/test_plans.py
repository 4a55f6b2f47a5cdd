"""Physical plans keep the properties large inputs need: partial aggregation under skewed keys, trimmed top-k,
no cartesian products, no Python outside page parsing, filters and column pruning at the scan."""

from __future__ import annotations

from pyspark.sql import functions as F

from ecoshelf.operators import catalog as cat
from ecoshelf.operators import points as pts
from ecoshelf.operators.dedupe import pick_one
from ecoshelf.plans import activity, catalog, places, search


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_pick_one_combines_before_the_shuffle_and_survives_a_hot_key(spark):
    # Made-up rows: one key holds a third of the input.
    rows = [("hot", str(i % 97), f"id{i}") for i in range(3000)] + [(f"k{i}", str(i), f"id{i}") for i in range(6000)]
    df = spark.createDataFrame(rows, "key string, price string, id string").repartition(8)
    picked = pick_one(df, ["key"], ["price", "id"])
    plan = plan_of(picked)
    assert "partial_min" in plan
    hot = picked.where(F.col("key") == "hot").first()
    assert (hot.price, hot.id) == ("0", "id0")
    assert picked.count() == 6001


def test_top_k_windows_are_trimmed_before_the_shuffle(spark, sf001):
    from ecoshelf.sources.tables import read_table

    assert "WindowGroupLimit" in plan_of(pts.recent_points(read_table(spark, sf001, "point_ledger")))
    assert "WindowGroupLimit" in plan_of(catalog.cheapest_by_volume(spark, sf001))


def test_no_cartesian_products_in_radius_and_search_joins(spark, sf001):
    for df in (places.nearby_places(spark, sf001), search.zero_hit_keywords(spark, sf001)):
        plan = plan_of(df)
        assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_python_runs_only_for_page_parsing(spark, sf001):
    for df in (catalog.clean_listings(spark, sf001), places.nearby_places(spark, sf001),
               activity.activity_breakdown(spark, sf001)):
        plan = plan_of(df)
        assert "Python" not in plan and "MapInPandas" not in plan and "ArrowEval" not in plan


def test_filters_and_columns_reach_the_scan(spark, sf001):
    plan = plan_of(cat.clean_listings(catalog.raw_listings(spark, sf001)))
    assert "PushedFilters: [IsNotNull(title)]" in plan
    assert "category1" not in plan.split("ReadSchema")[1].split("\n")[0]
