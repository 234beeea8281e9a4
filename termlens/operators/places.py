"""Label points with the name of the geofence that contains them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termlens.functions.geo import EARTH_RADIUS_M, sphere_distance


#: Parts that each person's points are dealt into, so a very busy person isn't one task.
PARTS = 32


def _on_earth(latitude: str) -> Column:
    return F.abs(latitude) <= 90


def place_sets(places: DataFrame) -> DataFrame:
    """Each person's geofences as one small array for every part of the person's
    points, the build side of the labelling join. ``reach`` is how many degrees of
    latitude a point in the geofence can be away from its centre, a little more for rounding."""
    reach = F.degrees(F.col("radius") / EARTH_RADIUS_M) * (1 + 1e-9) + 1e-9
    return places.groupBy(F.col("person_id").alias("_g_person")).agg(
        F.collect_list(F.struct("latitude", "longitude", "radius", "name", F.when(_on_earth("latitude"), reach).alias("reach")))
        .alias("_fences")).withColumn(
        "_g_part", F.explode(F.sequence(F.lit(0), F.lit(PARTS - 1))))


def label_places(points: DataFrame, places: DataFrame) -> DataFrame:
    """Add ``name``: the person's geofence whose centre lies strictly within its
    radius of the point, nearest centre first, then smallest name.

    The point rows are joined once to their person's geofence array, so every
    point keeps exactly one row and no per-point shuffle is needed; the nearest
    fence is picked with higher-order functions inside the same stage. Distances
    are computed only to geofences near the point's latitude.
    """
    g = place_sets(places)
    part = F.pmod(F.xxhash64(points["latitude"], points["longitude"]), F.lit(PARTS))
    j = points.join(g, (points["person_id"] == g["_g_person"]) & (part == g["_g_part"]), "left").withColumn(
        "_level", F.when(_on_earth("latitude"), F.col("latitude")))
    lat, lon = F.col("latitude"), F.col("longitude")
    near = F.filter(F.col("_fences"), lambda f: F.coalesce(F.abs(f["latitude"] - F.col("_level")) <= f["reach"], F.lit(True)))
    hits = F.filter(
        F.transform(near, lambda f: F.named_struct(
            F.lit("d"), sphere_distance(lat, lon, f["latitude"], f["longitude"]),
            F.lit("name"), f["name"], F.lit("radius"), f["radius"])),
        lambda h: h["d"] < h["radius"])
    best = F.array_min(F.transform(hits, lambda h: F.named_struct(
        F.lit("d"), h["d"], F.lit("name"), h["name"])))
    return j.withColumn("name", best["name"]).drop("_g_person", "_g_part", "_fences", "_level")
