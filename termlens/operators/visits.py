"""Stays at named places, and places that a person keeps returning to."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from termlens.functions.geo import sphere_distance
from termlens.functions.time import minutes_between

#: Side of a cell in units of 1e-7 degrees.
CELL_E7 = 20_000


def place_visits(loc: DataFrame, max_gap_hours: float = 12) -> DataFrame:
    """One row per stay of a device at a named place.

    Successive times at one name are one stay while they are at most
    ``max_gap_hours`` apart and the device was nowhere else in between. Pings
    without a name end a stay and start none.

    A device's pings are chained day by day, so a busy device is many tasks.
    Only the stays of a day, not its pings, are then chained across days.
    """
    device = ["person_id", "deviceTag"]
    times = (loc.where(F.col("datetime").isNotNull()).groupBy(*device, "datetime", "name")
             .agg(F.count(F.lit(1)).alias("pings")).withColumn("_day", F.to_date("datetime")))
    days = times.groupBy(*device, "_day").agg(F.min("datetime").alias("_first"), F.max("datetime").alias("_last"))
    before = days.select(
        *[F.col(c).alias(f"_d_{c}") for c in device], F.col("_first"),
        F.lag("_last").over(Window.partitionBy(*device).orderBy("_day")).alias("_before"))

    def joined(previous, arrival):
        return minutes_between(previous, arrival) <= max_gap_hours * 60

    at_name = Window.partitionBy(*device, "_day", "name").orderBy("datetime")
    step = F.dense_rank().over(Window.partitionBy(*device, "_day").orderBy("datetime"))
    marked = times.withColumn("_step", step).where(F.col("name").isNotNull()).withColumn(
        "_goes_on", (F.col("_step") - F.lag("_step").over(at_name) == 1) & joined(F.lag("datetime").over(at_name), F.col("datetime")))
    parts = _chains(marked, at_name, [*device, "_day", "name"], "datetime", "datetime")
    # The first time of a day goes on from the device's last time before that day.
    linked = parts.join(before, F.col("person_id").eqNullSafe(F.col("_d_person_id"))
                        & F.col("deviceTag").eqNullSafe(F.col("_d_deviceTag")) & (F.col("arrival") == F.col("_first")), "left")
    over_days = Window.partitionBy(*device, "name").orderBy("arrival")
    linked = linked.withColumn("_goes_on", (F.lag("departure").over(over_days) == F.col("_before"))
                               & joined(F.col("_before"), F.col("arrival")))
    stays = _chains(linked, over_days, [*device, "name"], "arrival", "departure")
    return stays.select(*device, "name", "arrival", "departure",
                        minutes_between(F.col("arrival"), F.col("departure")).alias("minutes"), "pings")


def _chains(rows: DataFrame, order, keys: list[str], start: str, end: str) -> DataFrame:
    """Rows in ``order`` merged into chains; a row whose ``_goes_on`` isn't true starts one."""
    fresh = F.when(F.coalesce(F.col("_goes_on"), F.lit(False)), 0).otherwise(1)
    return (rows.withColumn("_chain", F.sum(fresh).over(order)).groupBy(*keys, "_chain")
            .agg(F.min(start).alias("arrival"), F.max(end).alias("departure"), F.sum("pings").alias("pings")).drop("_chain"))


def suggest_places(loc: DataFrame, min_days: int = 10) -> DataFrame:
    """Areas outside all geofences that a person was in on many days.

    Pings fall in cells of CELL_E7. Cells with pings on ``min_days`` different
    days are busy, and busy cells that touch, also at a corner, are one area.
    Only the numbers of a person's busy cells meet in one task, never the pings.
    """
    lat, lon = (F.round(F.col(c) * 1e7).cast("long") for c in ("latitude", "longitude"))
    pings = loc.where(F.col("name").isNull() & F.col("datetime").isNotNull()).select(
        "person_id", lat.alias("lat"), lon.alias("lon"), F.to_date("datetime").alias("day")).where(
        "lat is not null and lon is not null and (lat != 0 or lon != 0)").withColumns(
        {"y": F.floor(F.col("lat") / CELL_E7), "x": F.floor(F.col("lon") / CELL_E7)})
    busy = (pings.groupBy("person_id", "y", "x").agg(F.count_distinct("day").alias("days"))
            .where(F.col("days") >= min_days).select("person_id", "y", "x"))
    areas = busy.groupBy("person_id").applyInArrow(_touching, "person_id long, y long, x long, area long")
    inside = pings.join(areas, ["person_id", "y", "x"])
    centres = inside.groupBy("person_id", "area").agg(
        F.count(F.lit(1)).alias("pings"), F.count_distinct("day").cast("long").alias("days"),
        (F.sum("lat") / F.count(F.lit(1)) / 1e7).alias("latitude"), (F.sum("lon") / F.count(F.lit(1)) / 1e7).alias("longitude"))
    spots = inside.groupBy("person_id", "area", "lat", "lon").agg(F.lit(1).alias("_one"))
    distance = sphere_distance(F.col("latitude"), F.col("longitude"), F.col("lat") / 1e7, F.col("lon") / 1e7)
    found = spots.join(centres, ["person_id", "area"]).groupBy(
        "person_id", "area", "latitude", "longitude", "days", "pings").agg(F.max(distance).alias("radius"))
    order = Window.partitionBy("person_id").orderBy(F.desc("days"), F.desc("pings"), "latitude", "longitude")
    return found.select("person_id", F.row_number().over(order).alias("place_no"),
                        "latitude", "longitude", "radius", "days", "pings")


def _touching(cells: pa.Table) -> pa.Table:
    """Number each cell with the group of touching cells that it belongs to."""
    y, x = cells.column("y").to_pylist(), cells.column("x").to_pylist()
    number = {cell: k for k, cell in enumerate(zip(y, x, strict=True))}
    area = np.full(len(number), -1)

    def around(cell: tuple[int, int]) -> Iterator[int]:
        for dy in (-1, 0, 1):
            for dx in (-1, 0, 1):
                near = number.get((cell[0] + dy, cell[1] + dx))
                if near is not None and area[near] < 0:
                    yield near

    for cell, first in number.items():
        if area[first] < 0:
            area[first], waiting = first, [cell]
            while waiting:
                for near in around(waiting.pop()):
                    area[near] = first
                    waiting.append((y[near], x[near]))
    return cells.append_column("area", pa.array(area, pa.int64()))
