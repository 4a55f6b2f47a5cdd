"""Place jobs: resolved lookups, map markers and radius searches over places and probes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ecoshelf.functions import geo
from ecoshelf.operators import places as ops
from ecoshelf.sources.tables import read_table


def _markers(spark, tables_dir):
    return ops.place_markers(read_table(spark, tables_dir, "places"))


def _near(spark, tables_dir):
    """The lookups, and the places within reach of their positions."""
    resolved = resolve_probes(spark, tables_dir)
    return resolved, ops.near_positions(resolved, _markers(spark, tables_dir))


def resolve_probes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each location lookup's usable position, falling back to the home centre."""
    return ops.resolve_probes(read_table(spark, tables_dir, "probes"))


def place_markers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _markers(spark, tables_dir)


def places_within_radius(
    spark: SparkSession, tables_dir: str, lat: float = geo.DEFAULT_LAT, lng: float = geo.DEFAULT_LNG,
    km: float = geo.DEFAULT_KM,
) -> DataFrame:
    return ops.within_radius(_markers(spark, tables_dir), lat, lng, km)


def nearby_places(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every lookup, all shops and recycling boxes within 10 km, as map markers."""
    pairs = ops.radius_join(resolve_probes(spark, tables_dir), _markers(spark, tables_dir))
    return pairs.select("probe_id", "place_id", "kind", "title", "latlng", "distance_km")


def nearest_places(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.nearest_places(resolve_probes(spark, tables_dir), _markers(spark, tables_dir))


def nearby_place_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.nearby_place_counts(*_near(spark, tables_dir))


def place_demand(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.place_demand(_markers(spark, tables_dir), resolve_probes(spark, tables_dir))


def dedupe_places(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.dedupe_places(read_table(spark, tables_dir, "places"))


def place_coverage_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Areas (0.1 degree squares) where lookups found no recycling box within 10 km, by lookups and members."""
    return ops.coverage_gaps(*_near(spark, tables_dir))
