"""Geographic expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Sphere radius in metres used for every great-circle distance.
EARTH_RADIUS_M = 6_370_986.0

# Default campus centre (longitude, latitude) and radius in metres for attendance.
CAMPUS_CENTRE = (-80.544076, 43.470612)
CAMPUS_RADIUS_M = 440.0


def e7_to_degrees(value: Column) -> Column:
    return value / F.lit(1e7)


def make_point(lon: Column, lat: Column) -> Column:
    """The ``loc`` column: longitude first, then latitude."""
    return F.struct(lon.alias("lon"), lat.alias("lat"))


def sphere_distance(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Great-circle distance in metres (haversine); NULL when a coordinate is NULL."""
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dlat = p2 - p1
    dlon = F.radians(lon2) - F.radians(lon1)
    h = F.pow(F.sin(dlat / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlon / 2), 2)
    return F.lit(2 * EARTH_RADIUS_M) * F.asin(F.sqrt(F.least(F.lit(1.0), h)))
