"""Location-history pings and geofences with declared types."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termlens.functions.geo import e7_to_degrees, make_point
from termlens.functions.time import from_epoch_millis, parse_instant

ISO_UTC_FORMATS = ("yyyy-MM-dd'T'HH:mm:ss.SSSXXX", "yyyy-MM-dd'T'HH:mm:ssXXX",
                   "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX")

PING_COLUMNS = ["person_id", "deviceTag", "datetime", "latitude", "longitude", "loc",
                "accuracy", "altitude", "verticalAccuracy", "velocity", "heading"]


def location_history(pings: DataFrame) -> DataFrame:
    """UTC time from epoch milliseconds (or ISO-8601 text when that is missing),
    degrees from fixed-point coordinates and a point column; one row per ping."""
    iso = F.coalesce(*[parse_instant(F.col("timestamp"), f) for f in ISO_UTC_FORMATS])
    lat = e7_to_degrees(F.col("latitudeE7"))
    lon = e7_to_degrees(F.col("longitudeE7"))
    return pings.select(
        "person_id", "deviceTag",
        F.coalesce(from_epoch_millis(F.col("timestampMs")), iso).alias("datetime"),
        lat.alias("latitude"), lon.alias("longitude"), make_point(lon, lat).alias("loc"),
        "accuracy", "altitude", "verticalAccuracy", "velocity", "heading",
    )


def geofences(places: DataFrame) -> DataFrame:
    """The person's named geofences with the point column of the labelling join."""
    return places.select(
        "person_id", "name", "latitude", "longitude", "radius",
        make_point(F.col("longitude"), F.col("latitude")).alias("loc"),
    )
