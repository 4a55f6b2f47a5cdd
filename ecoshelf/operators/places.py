"""Places near user locations: probe resolution, map markers and a grid-cell radius join.

A radius search is not an equi-join, and a cross join of lookups and places grows with their product. Instead the
sphere is cut into cells of about the radius: each place lists every cell its radius cap touches (a fixed, small
number, widening with latitude and wrapping at 180 degrees), each position falls in exactly one cell, and an
equi-join on the cell yields the candidate pairs, which the exact haversine test then filters. Reports match each
position once, however many lookups have it.

Where both lookups and places are dense, one cell holds very many pairs. Such a cell is cut into blocks of a few thousand
rows on either side, and there are as many tasks as the counted pairs need. Reports reduce the pairs in the task that
finds them, so that pairs are never sent on.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ecoshelf.functions import geo
from ecoshelf.operators.dedupe import pick_one
from ecoshelf.operators.joins import broadcast_if_small

KINDS = ("zerowasteshop", "recyclebox")
CELL = ["cell_lat", "cell_lng"]
BLOCK_ROWS = 3000  # of either side of a cell that are compared together
TASK_PAIRS = 20_000_000  # pairs that a task compares, about
TASK_ROWS = 10_000  # rows that a task finds pairs for, about; reports keep what they find for each row in memory


def resolve_probes(probes: DataFrame) -> DataFrame:
    """Each lookup's position; unusable or out-of-range text falls back to the home centre (both coordinates)."""
    lat = geo.parse_coordinate(F.col("userLat"))
    lng = geo.parse_coordinate(F.col("userLng"))
    ok = geo.valid_position(F.col("_lat"), F.col("_lng"))
    staged = probes.withColumn("_lat", lat).withColumn("_lng", lng)
    return staged.select(
        "probe_id", "user_nb",
        F.when(ok, F.col("_lat")).otherwise(F.lit(geo.DEFAULT_LAT)).alias("lat"),
        F.when(ok, F.col("_lng")).otherwise(F.lit(geo.DEFAULT_LNG)).alias("lng"),
        (~ok).alias("defaulted"),
    )


def place_markers(places: DataFrame) -> DataFrame:
    """Places with a usable ``[lng, lat]`` position, as markers with ``latlng = [lat, lng]``."""
    coords = F.col("location.coordinates")
    lng = F.get(coords, 0)
    lat = F.get(coords, 1)
    usable = (F.size(coords) >= 2) & geo.valid_position(lat, lng)
    return places.where(F.coalesce(usable, F.lit(False))).select(
        F.col("_id").alias("place_id"), "kind", F.col("name").alias("title"), lat.alias("lat"), lng.alias("lng"),
        F.array(lat, lng).alias("latlng"),
    )


def within_radius(markers: DataFrame, lat: float, lng: float, km: float = geo.DEFAULT_KM) -> DataFrame:
    """Markers within ``km`` of one point, with their distance; a bounding box prunes before the haversine test."""
    limit = geo.radius_angle(km)
    deg = math.degrees(limit) * (1 + 1e-9)
    box = F.col("lat").between(lat - deg, lat + deg)
    angle = geo.central_angle(F.lit(lat), F.lit(lng), F.col("lat"), F.col("lng"))
    return (
        markers.where(box)
        .withColumn("_angle", angle)
        .where(F.col("_angle") <= limit)
        .select("place_id", "kind", "title", "lat", "lng", geo.angle_to_km(F.col("_angle")).alias("distance_km"))
    )


def _grid(km: float) -> tuple[int, int, float, float]:
    """Cell counts and edges in degrees: about the radius, dividing 180 and 360 exactly so cells wrap cleanly."""
    target = math.degrees(geo.radius_angle(km))
    n_lat = max(1, math.ceil(180.0 / target))
    n_lng = max(1, math.ceil(360.0 / target))
    return n_lat, n_lng, 180.0 / n_lat, 360.0 / n_lng


def reached_cells(located: DataFrame, km: float) -> DataFrame:
    """``located`` (with ``lat, lng``) once for every grid cell that the radius cap around it touches."""
    n_lat, n_lng, lat_size, lng_size = _grid(km)
    cover = math.degrees(geo.radius_angle(km)) * (1 + 1e-6) + 1e-9
    lat, lng = F.col("lat"), F.col("lng")
    lat_lo = F.greatest(F.lit(0), F.floor((lat - cover + 90.0) / lat_size)).cast("int")
    lat_hi = F.least(F.lit(n_lat - 1), F.floor((lat + cover + 90.0) / lat_size)).cast("int")
    # Longitude half-width of the cap at this latitude; a cap reaching a pole spans every longitude.
    sin_r = math.sin(min(math.pi / 2, geo.radius_angle(km) * (1 + 1e-6)))
    near_pole = F.abs(lat) + cover >= 90.0
    half = F.when(near_pole, F.lit(180.0)).otherwise(
        F.degrees(F.asin(F.least(F.lit(1.0), F.lit(sin_r) / F.cos(F.radians(lat))))) * (1 + 1e-6) + 1e-9
    )
    full = half >= 180.0
    lng_lo = F.when(full, F.lit(0)).otherwise(F.floor((lng - half + 180.0) / lng_size)).cast("int")
    lng_hi = F.when(full, F.lit(n_lng - 1)).otherwise(F.floor((lng + half + 180.0) / lng_size)).cast("int")
    lng_hi = F.least(lng_hi, lng_lo + F.lit(n_lng - 1))  # each cell once where the cap goes round the whole circle
    cells = located.select("*", F.explode(F.sequence(lat_lo, lat_hi)).alias("cell_lat"))
    cells = cells.select("*", F.explode(F.sequence(lng_lo, lng_hi)).alias("_lng_i"))
    return cells.withColumn("cell_lng", F.pmod(F.col("_lng_i"), F.lit(n_lng))).drop("_lng_i")


def place_cells(markers: DataFrame, km: float) -> DataFrame:
    """Every grid cell that a place's radius cap touches, one row per (place, cell)."""
    return reached_cells(markers, km).dropDuplicates(["place_id", *CELL])


def probe_cell(lat, lng, km: float):
    """The one grid cell a position falls in."""
    n_lat, n_lng, lat_size, lng_size = _grid(km)
    cell_lat = F.least(F.lit(n_lat - 1), F.floor((lat + 90.0) / lat_size)).cast("int")
    cell_lng = F.pmod(F.floor((lng + 180.0) / lng_size).cast("int"), F.lit(n_lng))
    return cell_lat, cell_lng


def same_cell(left: DataFrame, right: DataFrame, searched: DataFrame | None = None) -> DataFrame:
    """All pairs of rows of the same grid cell, in blocks over as many tasks as their number needs.

    If ``left`` was itself found by searching the rows ``searched``, those are counted in its place, since counting ``left``
    would repeat that search. Where ``right`` goes to every task, ``left`` stays in the tasks that found it.
    """
    rows = lambda df, name: df.groupBy(*CELL).agg(F.count(F.lit(1)).alias(name))
    blocks = lambda name: F.ceil(F.col(name) / BLOCK_ROWS).cast("int")
    small = broadcast_if_small(right)
    if small is not right and searched is not None:
        return left.join(small, CELL)
    load = rows(left if searched is None else searched, "_left").join(rows(right, "_right"), CELL)
    size = load.agg(F.sum(F.col("_left").cast("double") * F.col("_right")).alias("pairs"), F.sum("_left").alias("rows")).first()
    needed = max((size.pairs or 0) / TASK_PAIRS, (size.rows or 0) / TASK_ROWS)
    tasks = max(left.sparkSession.sparkContext.defaultParallelism, math.ceil(needed))
    if small is not right:
        return left.repartition(tasks, *left.columns).join(small, CELL)
    crowded = load.where(F.greatest("_left", "_right") > BLOCK_ROWS).select(*CELL, blocks("_left").alias("_m"), blocks("_right").alias("_n"))

    def dealt(df: DataFrame, own: str, of: str, other: str, others: str) -> DataFrame:
        """Each row in one block of its own side, once for every block of the other side."""
        placed = df.join(crowded, CELL, "left").withColumn(own, F.coalesce(F.pmod(F.xxhash64(*df.columns), F.col(of)).cast("int"), F.lit(0)))
        spots = placed.withColumn(other, F.explode(F.sequence(F.lit(0), F.coalesce(F.col(others), F.lit(1)) - 1)))
        return spots.drop("_m", "_n").repartition(tasks, *CELL, "_i", "_j")

    return dealt(left, "_i", "_m", "_j", "_n").join(dealt(right, "_j", "_n", "_i", "_m"), [*CELL, "_i", "_j"]).drop("_i", "_j")


def in_cells(located: DataFrame, km: float) -> DataFrame:
    """``located`` (with ``lat, lng``) and the grid cell of each row."""
    cell_lat, cell_lng = probe_cell(F.col("lat"), F.col("lng"), km)
    return located.select("*", cell_lat.alias("cell_lat"), cell_lng.alias("cell_lng"))


def places_in_reach(located: DataFrame, markers: DataFrame, km: float, searched: DataFrame | None = None) -> DataFrame:
    """``located`` (from ``in_cells``) and every place within ``km``: grid-cell equi-join, then the exact haversine test.

    ``searched`` are the rows of an earlier search that found ``located``, if there was one.
    """
    cells = place_cells(
        markers.select(
            "place_id", "kind", "title", "latlng", F.col("lat").alias("p_lat"), F.col("lng").alias("p_lng"),
            F.col("lat"), F.col("lng"),
        ),
        km,
    ).drop("lat", "lng")
    angle = geo.central_angle(F.col("lat"), F.col("lng"), F.col("p_lat"), F.col("p_lng"))
    return (
        same_cell(located, cells, searched)
        .withColumn("_angle", angle)
        .where(F.col("_angle") <= geo.radius_angle(km))
        .select(*located.columns, "place_id", "kind", "title", "latlng", geo.angle_to_km(F.col("_angle")).alias("distance_km"))
    )


def positions(resolved: DataFrame, km: float) -> DataFrame:
    """Each different position of the lookups, with its grid cell."""
    return in_cells(resolved.select("lat", "lng").distinct(), km)


def near_positions(resolved: DataFrame, markers: DataFrame, km: float = geo.DEFAULT_KM) -> DataFrame:
    """All places within ``km`` of each different position, for reports that need no single lookups.

    Very many lookups share a position (all that fell back to the home centre do), so each position is matched once.
    """
    return places_in_reach(positions(resolved, km), markers, km)


def radius_join(resolved: DataFrame, markers: DataFrame, km: float = geo.DEFAULT_KM) -> DataFrame:
    """All (lookup, place) pairs within ``km``; lookups stay spread by their id, also those with the same position."""
    lookups = in_cells(resolved.select("probe_id", "user_nb", "lat", "lng"), km)
    return places_in_reach(lookups, markers, km).drop("lat", "lng", *CELL)


def nearest_places(resolved: DataFrame, markers: DataFrame, km: float = geo.DEFAULT_KM) -> DataFrame:
    """The nearest place of each kind per lookup, ties by place id.

    The least distance of each position is a plain number, which every task keeps while it compares. A second search then
    finds only the places at that distance. Positions are dealt to tasks with their cells, so grouping by both leaves them
    there from the first search to the choice.
    """
    spot = ["lat", "lng", *CELL]
    least = near_positions(resolved, markers, km).groupBy(*spot, "kind").agg(F.min("distance_km").alias("least"))
    tied = places_in_reach(least.withColumnRenamed("kind", "nearest_kind"), markers, km, positions(resolved, km)).where(
        (F.col("kind") == F.col("nearest_kind")) & (F.col("distance_km") == F.col("least"))
    )
    picked = pick_one(tied.select(*spot, "kind", "distance_km", "place_id"), [*spot, "kind"], ["distance_km", "place_id"])
    return resolved.join(picked, ["lat", "lng"]).select("probe_id", "kind", "place_id", "distance_km")


def nearby_place_counts(resolved: DataFrame, near: DataFrame) -> DataFrame:
    counts = near.groupBy("lat", "lng").agg(
        *[F.count_if(F.col("kind") == k).alias(k) for k in KINDS]
    )
    return resolved.join(counts, ["lat", "lng"], "left").select(
        "probe_id", "defaulted", *[F.coalesce(F.col(k), F.lit(0)).cast("long").alias(k) for k in KINDS]
    )


def place_demand(markers: DataFrame, resolved: DataFrame, km: float = geo.DEFAULT_KM) -> DataFrame:
    """Lookups and members that had each place in range.

    Here lookups are listed in every cell they reach and a place in its own cell only. A cell then has all positions from
    which a member can reach its places in one row, so members are counted without collecting pairs to tell them apart.
    """
    users = resolved.groupBy("lat", "lng", "user_nb").agg(F.count(F.lit(1)).alias("lookups"))
    alone = F.when(F.col("user_nb").isNull(), F.struct("lat", "lng"))  # lookups without a member have nothing in common
    members = reached_cells(users, km).groupBy(*CELL, "user_nb", alone.alias("alone")).agg(
        F.collect_list(F.struct("lat", "lng", "lookups")).alias("spots")
    ).drop("alone")
    cell_lat, cell_lng = probe_cell(F.col("lat"), F.col("lng"), km)
    placed = markers.dropDuplicates(["place_id"]).select(
        "place_id", F.col("lat").alias("p_lat"), F.col("lng").alias("p_lng"), cell_lat.alias("cell_lat"), cell_lng.alias("cell_lng")
    )

    def in_reach(total, spot):
        angle = geo.central_angle(spot["lat"], spot["lng"], F.col("p_lat"), F.col("p_lng"))
        return total + F.when(angle <= geo.radius_angle(km), spot["lookups"]).otherwise(F.lit(0))

    found = same_cell(members, placed).select("place_id", "user_nb", F.aggregate("spots", F.lit(0).cast("long"), in_reach).alias("n"))
    demand = found.groupBy("place_id").agg(
        F.sum("n").alias("probes"), F.count_if((F.col("n") > 0) & F.col("user_nb").isNotNull()).alias("members")
    )
    return markers.select("place_id", "kind").join(demand, "place_id", "left").select(
        "place_id", "kind", F.coalesce("probes", F.lit(0)).alias("probes"),
        F.coalesce("members", F.lit(0)).alias("members"),
    )


def dedupe_places(places: DataFrame) -> DataFrame:
    """Per document, the id to keep among documents equal in name, kind and location (nulls equal)."""
    keys = ["name", "kind", "location"]
    groups = places.groupBy(*keys).agg(F.min("_id").alias("keep_id"), F.count(F.lit(1)).alias("duplicates"))
    g = groups.select(*[F.col(k).alias(f"_g_{k}") for k in keys], "keep_id", "duplicates")
    cond = [places[k].eqNullSafe(g[f"_g_{k}"]) for k in keys]
    return places.join(g, cond).select(F.col("_id").alias("place_id"), "keep_id", "duplicates")


# Edge of the areas that coverage gaps are reported in, in degrees (about 11 km north-south).
GAP_AREA_DEGREES = 0.1


def coverage_gaps(resolved: DataFrame, near: DataFrame, kind: str = "recyclebox",
                  area: float = GAP_AREA_DEGREES) -> DataFrame:
    """Areas whose lookups found no place of ``kind`` in range: lookups, members and the areas' corner.

    Lookups that fell back to the home centre are left out, since they say nothing about where users are.
    """
    served = near.where(F.col("kind") == kind).select("lat", "lng").distinct()
    unserved = resolved.where(~F.col("defaulted")).join(served, ["lat", "lng"], "left_anti")
    cell_lat = (F.floor(F.col("lat") / area) * area)
    cell_lng = (F.floor(F.col("lng") / area) * area)
    return unserved.groupBy(F.round(cell_lat, 6).alias("area_lat"), F.round(cell_lng, 6).alias("area_lng")).agg(
        F.count(F.lit(1)).alias("lookups"), F.countDistinct("user_nb").alias("members")
    )
