"""Spherical distance and coordinate parsing as column expressions.

The service measures distance as the haversine central angle on a sphere and compares it with
``km * 0.621371 / 3963.2`` radians (kilometres to miles over an Earth radius of 3963.2 miles), which implies an
Earth radius of about 6378.1 km.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# The service's home centre, used when a lookup's position is unusable.
DEFAULT_LAT = 37.483568434
DEFAULT_LNG = 126.912583627
DEFAULT_KM = 10.0
# Kilometres to miles, and the Earth radius in miles.
MILES_PER_KM = 0.621371
EARTH_RADIUS_MILES = 3963.2

# A finite decimal number: optional sign, digits with an optional fraction, optional exponent.
DECIMAL_TEXT = r"^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$"


def radius_angle(km: float) -> float:
    """The central angle in radians that ``km`` kilometres subtend."""
    return km * MILES_PER_KM / EARTH_RADIUS_MILES


def angle_to_km(angle: Column) -> Column:
    return angle * F.lit(EARTH_RADIUS_MILES / MILES_PER_KM)


def central_angle(lat1: Column, lng1: Column, lat2: Column, lng2: Column) -> Column:
    """Haversine central angle in radians; longitude differences wrap across 180 degrees by periodicity."""
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dlat = p2 - p1
    dlng = F.radians(lng2) - F.radians(lng1)
    a = F.pow(F.sin(dlat / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlng / 2), 2)
    return F.lit(2.0) * F.asin(F.least(F.lit(1.0), F.sqrt(a)))


def parse_coordinate(text: Column) -> Column:
    """Trim surrounding white space and read a finite decimal number; null for anything else."""
    trimmed = F.regexp_replace(text, r"^\s+|\s+$", "")
    value = F.when(trimmed.rlike(DECIMAL_TEXT), trimmed.try_cast("double"))
    return F.when(~F.isnan(value) & (F.abs(value) < F.lit(math.inf)), value)


def valid_position(lat: Column, lng: Column) -> Column:
    return lat.isNotNull() & lng.isNotNull() & lat.between(-90.0, 90.0) & lng.between(-180.0, 180.0)
