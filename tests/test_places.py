"""Place jobs against brute-force SQL over all (lookup, place) pairs, and hand-worked edge positions."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from ecoshelf.functions import geo
from ecoshelf.operators import places as ops
from ecoshelf.plans import places as jobs

BASE_VIEWS = {"resolve_probes": "resolve_probes", "place_markers": "place_markers"}
PAIRS = {**BASE_VIEWS, "nearby_pairs": "nearby_pairs"}

CASES = {
    "resolve_probes": ({}, jobs.resolve_probes),
    "place_markers": ({}, jobs.place_markers),
    "places_within_radius": ({"place_markers": "place_markers"}, jobs.places_within_radius),
    "nearby_places": (BASE_VIEWS, jobs.nearby_places),
    "nearest_places": (PAIRS, jobs.nearest_places),
    "nearby_place_counts": (PAIRS, jobs.nearby_place_counts),
    "place_demand": (PAIRS, jobs.place_demand),
    "dedupe_places": ({}, jobs.dedupe_places),
    "place_coverage_gaps": (PAIRS, jobs.place_coverage_gaps),
}


def _pairs(spark, probes, places, km=10.0):
    pr = spark.createDataFrame(probes, "probe_id long, user_nb long, lat double, lng double")
    pl = spark.createDataFrame(
        [(pid, "recyclebox", pid, lat, lng, [lat, lng]) for pid, lat, lng in places],
        "place_id string, kind string, title string, lat double, lng double, latlng array<double>",
    )
    return {(r.probe_id, r.place_id) for r in ops.radius_join(pr, pl, km).collect()}


def test_radius_limit_uses_the_service_earth_radius(spark):
    lat, lng = geo.DEFAULT_LAT, geo.DEFAULT_LNG
    places = [("centre", lat, lng), ("in", lat + 0.0898, lng), ("out", lat + 0.0899, lng)]
    assert _pairs(spark, [(1, None, lat, lng)], places) == {(1, "centre"), (1, "in")}


def test_antimeridian_and_poles(spark):
    places = [("east", 0.0, 179.99), ("pole", 89.99, 10.0), ("far", 0.0, 0.0)]
    probes = [(1, None, 0.0, -179.99), (2, None, 89.995, -170.0), (3, None, -0.01, 179.999)]
    assert _pairs(spark, probes, places) == {(1, "east"), (2, "pole"), (3, "east")}


def test_grid_join_equals_brute_force_on_random_points(spark):
    import random

    rnd = random.Random(7)
    places = [(f"p{i}", rnd.uniform(-90, 90), rnd.uniform(-180, 180)) for i in range(150)]
    probes = []
    for i, (_, lat, lng) in enumerate(places):
        probes.append((i, None, max(-90.0, min(90.0, lat + rnd.uniform(-0.12, 0.12))),
                       ((lng + rnd.uniform(-0.3, 0.3) + 180) % 360) - 180))
    import math

    def angle(a, b, c, d):
        h = math.sin((math.radians(c) - math.radians(a)) / 2) ** 2 + math.cos(math.radians(a)) * math.cos(
            math.radians(c)) * math.sin((math.radians(d) - math.radians(b)) / 2) ** 2
        return 2 * math.asin(min(1.0, math.sqrt(h)))

    limit = geo.radius_angle(25.0)
    expected = {(p[0], q[0]) for p in probes for q in places if angle(p[2], p[3], q[1], q[2]) <= limit}
    assert _pairs(spark, probes, places, km=25.0) == expected


def _crowd(spark, lookups, places):
    """Made-up lookups and places within a few kilometres of the home centre, several lookups per member."""
    near = lambda n, seed: [F.lit(geo.DEFAULT_LAT) + F.rand(seed) * 0.15, F.lit(geo.DEFAULT_LNG) + F.rand(seed + 1) * 0.15]
    lat, lng = near(lookups, 1)
    resolved = spark.range(lookups).select(
        F.col("id").alias("probe_id"), F.when(F.col("id") % 7 > 0, F.col("id") % 40).alias("user_nb"), lat.alias("lat"), lng.alias("lng"),
        F.lit(False).alias("defaulted"),
    )
    lat, lng = near(places, 3)
    ident, kind = F.format_string("p%05d", "id"), F.when(F.col("id") % 2 == 0, ops.KINDS[0]).otherwise(ops.KINDS[1])
    markers = spark.range(places).select(ident.alias("place_id"), kind.alias("kind"), ident.alias("title"), lat.alias("lat"), lng.alias("lng"))
    return resolved.localCheckpoint(), markers.withColumn("latlng", F.array("lat", "lng")).localCheckpoint()


def test_crowded_cell_is_shared_out_and_loses_no_pair(spark, monkeypatch):
    resolved, markers = _crowd(spark, 400, 300)
    angle = geo.central_angle(F.col("a.lat"), F.col("a.lng"), F.col("b.lat"), F.col("b.lng"))
    pairs = resolved.alias("a").crossJoin(markers.alias("b")).where(angle <= geo.radius_angle(10.0))
    expected = sorted(map(tuple, pairs.select("a.probe_id", "b.place_id").collect()))
    for small in (True, False):
        monkeypatch.setattr(ops, "TASK_PAIRS", 2000)
        monkeypatch.setattr(ops, "BLOCK_ROWS", 50)
        if not small:
            monkeypatch.setattr(ops, "broadcast_if_small", lambda df: df)
        found = ops.radius_join(resolved, markers)
        assert sorted((r.probe_id, r.place_id) for r in found.collect()) == expected
        per_task = [r["count"] for r in found.groupBy(F.spark_partition_id()).count().collect()]
        assert max(per_task) < len(expected) / 8


def test_reports_equal_a_count_of_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(ops, "BLOCK_ROWS", 50)
    monkeypatch.setattr(ops, "broadcast_if_small", lambda df: df)
    resolved, markers = _crowd(spark, 400, 300)
    pairs = ops.radius_join(resolved, markers).collect()
    users, lookups, nearest = {}, {}, {}
    for r in pairs:
        users.setdefault(r.place_id, set()).add(r.user_nb)
        lookups[r.place_id] = lookups.get(r.place_id, 0) + 1
        nearest[r.probe_id, r.kind] = min(nearest.get((r.probe_id, r.kind), (99.0, "")), (r.distance_km, r.place_id))
    demand = ops.place_demand(markers, resolved).collect()
    assert {r.place_id: (r.probes, r.members) for r in demand} == {
        p.place_id: (lookups.get(p.place_id, 0), len(users.get(p.place_id, set()) - {None})) for p in markers.collect()
    }
    got = ops.nearest_places(resolved, markers).collect()
    assert {(r.probe_id, r.kind): (r.distance_km, r.place_id) for r in got} == nearest and len(got) == len(nearest)


def test_nearest_places_deals_positions_out_once(spark):
    resolved, markers = _crowd(spark, 60, 40)
    plan = ops.nearest_places(resolved, markers)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("REPARTITION_BY_NUM") == 1
    assert plan.count("ENSURE_REQUIREMENTS") == 3  # tells apart the positions and, for each search, the cells of places


def test_nearest_places_with_repeated_and_incomplete_rows(spark, monkeypatch):
    # Made-up rows: a lookup that comes twice, one without an id, one out of reach, places that come twice or have no kind.
    resolved = spark.createDataFrame(
        [(1, 0.0, 10.0), (1, 0.0, 10.0), (None, -0.0, 10.0), (2, 50.0, 50.0), (3, 0.0, 10.05)], "probe_id long, lat double, lng double"
    )
    places = [("b", "shop", 0.01, 10.0), ("a", "shop", -0.01, 10.0), ("a", "shop", -0.01, 10.0), ("c", None, 0.0, 10.0), ("d", "box", 0.0, 10.06)]
    markers = spark.createDataFrame(places, "place_id string, kind string, lat double, lng double").select(
        "*", F.col("place_id").alias("title"), F.array("lat", "lng").alias("latlng")
    )
    expected = sorted([("1", "a"), ("1", "a"), ("None", "a"), ("1", "d"), ("1", "d"), ("None", "d"), ("3", "a"), ("3", "d")])
    found = lambda: sorted((str(r.probe_id), r.place_id) for r in ops.nearest_places(resolved, markers).collect())
    assert found() == expected
    monkeypatch.setattr(ops, "broadcast_if_small", lambda df: df)
    assert found() == expected
