"""Location tables and measures: labelled pings, class attendance, daily
places and days at home."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termlens.functions.geo import CAMPUS_CENTRE, CAMPUS_RADIUS_M, sphere_distance
from termlens.functions.time import day_start, weekday, weekday_name
from termlens.operators.intervals import assign_period, points_in_meetings
from termlens.operators.places import label_places
from termlens.operators.stats import bootstrap_mean_interval, mean_with_interval
from termlens.schemas import LOCATION
from termlens.sources.location import PING_COLUMNS

HOME_PREFIX = "home"


def location(pings: DataFrame, fences: DataFrame) -> DataFrame:
    """Every ping with the name of the geofence it lies in (or NULL)."""
    return label_places(pings, fences).select(*[f.name for f in LOCATION.fields])


def pings_during_classes(pings: DataFrame, schedule_df: DataFrame,
                         centre=CAMPUS_CENTRE, radius=CAMPUS_RADIUS_M) -> DataFrame:
    """Every (ping, meeting) pair of a person with the ping inside the meeting,
    with the ping's distance to campus and whether it was within the radius."""
    meetings = schedule_df.select("person_id", "course", "type", "start", "end")
    pts = pings.select("person_id", "datetime", "latitude", "longitude", "accuracy")
    pairs = points_in_meetings(pts, meetings, "datetime")
    lon0, lat0 = centre
    dist = sphere_distance(F.col("latitude"), F.col("longitude"), F.lit(lat0), F.lit(lon0))
    return pairs.select(
        "person_id", "datetime", "course", "type", "start", "end", "latitude", "longitude",
        "accuracy", dist.alias("distance"),
        F.when(dist < radius, 1).otherwise(0).cast("int").alias("present"))


def event_attendance(pairs: DataFrame) -> DataFrame:
    """Per person and meeting start with pings: smallest course and type, and
    whether any ping was on campus."""
    return pairs.groupBy("person_id", "start").agg(
        F.min("course").alias("course"), F.min("type").alias("type"),
        F.max("present").cast("int").alias("present"))


def term_attendance(attendance: DataFrame, dates: DataFrame) -> DataFrame:
    m = assign_period(attendance, dates, "start")
    return m.groupBy("person_id", "term", "semester").agg(
        F.avg(F.col("present").cast("double")).alias("attendance"))


def daily_places(loc: DataFrame) -> DataFrame:
    """Distinct named places per person and UTC day."""
    return (loc.where(F.col("name").isNotNull())
            .select("person_id", F.to_date("datetime").alias("date"), "name").distinct())


def home_visits(daily: DataFrame, dates: DataFrame, prefix: str = HOME_PREFIX) -> DataFrame:
    """Days at a place named ``home…`` per person and term, minus one travel day."""
    d = daily.withColumn("_at", day_start(F.col("date")))
    m = assign_period(d, dates, "_at")
    home = F.lower(F.col("name")).startswith(prefix.lower())
    return m.groupBy("person_id", "term", "semester").agg(
        (F.sum(F.when(home, 1)) - 1).cast("bigint").alias("days_at_home"))


def course_attendance(transcript: DataFrame, pairs: DataFrame, dates: DataFrame) -> DataFrame:
    """Every transcript row with the share of the course's meetings in its term that
    the person was seen at; meetings without any ping are unknown and don't count."""
    meetings = pairs.groupBy("person_id", F.lower("course").alias("_course"), "start").agg(F.max("present").alias("present"))
    dated = assign_period(meetings, dates, "start", keep=("term",)).where(F.col("period_start").isNotNull())
    seen = dated.groupBy("person_id", "_course", "term", "start").agg(F.max("present").alias("present"))
    counts = seen.groupBy("person_id", "_course", "term").agg(
        F.count(F.lit(1)).alias("_meetings"), F.sum("present").alias("_attended"))
    rows = transcript.withColumn("_course", F.lower("course")).join(counts, ["person_id", "_course", "term"], "left")
    return rows.select("person_id", "term", "course", "grade", "in_gpa",
                       F.coalesce("_meetings", F.lit(0)).cast("bigint").alias("meetings"),
                       F.coalesce("_attended", F.lit(0)).cast("bigint").alias("attended"),
                       (F.col("_attended") / F.col("_meetings")).alias("attendance"))


def attendance_by_weekday(attendance: DataFrame) -> DataFrame:
    a = attendance.withColumn("weekday", weekday(F.col("start")).cast("int"))
    s = mean_with_interval(a, ["person_id", "weekday"], "present")
    return s.select("person_id", "weekday", weekday_name(F.col("weekday")).alias("day"),
                    "n", "mean", F.when(F.col("n") >= 2, F.col("half_width")).alias("half_width"))


def bootstrap_weekday_attendance(attendance: DataFrame) -> DataFrame:
    a = attendance.withColumn("weekday", weekday(F.col("start")).cast("int"))
    return bootstrap_mean_interval(a, ["person_id", "weekday"], "present")


__all__ = ["PING_COLUMNS", "location", "pings_during_classes", "event_attendance",
           "term_attendance", "daily_places", "home_visits", "attendance_by_weekday",
           "bootstrap_weekday_attendance"]


# Reference SQL (DuckDB, over the raw input tables) for the location jobs.
PLACES_SQL = """
SELECT person_id, name, latitude, longitude, radius,
       {'lon': longitude, 'lat': latitude} AS loc
FROM places
"""

PINGS_SQL = """
SELECT person_id, "deviceTag",
       coalesce(make_timestamp(TRY_CAST("timestampMs" AS BIGINT) * 1000),
                CAST(TRY_CAST("timestamp" AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS TIMESTAMP))
         AS datetime,
       "latitudeE7" / 1e7 AS latitude, "longitudeE7" / 1e7 AS longitude,
       {'lon': "longitudeE7" / 1e7, 'lat': "latitudeE7" / 1e7} AS loc,
       accuracy, altitude, "verticalAccuracy", velocity, heading
FROM location_pings
"""

_LABELLED_CTE = "WITH pings AS (" + PINGS_SQL + """),
numbered AS (SELECT row_number() OVER () AS rid, * FROM pings),
hits AS (
  SELECT n.rid, p.name,
         2 * 6370986.0 * asin(sqrt(least(1.0,
           pow(sin(radians(p.latitude - n.latitude) / 2), 2)
           + cos(radians(n.latitude)) * cos(radians(p.latitude))
             * pow(sin(radians(p.longitude - n.longitude) / 2), 2)))) AS d,
         p.radius
  FROM numbered n JOIN places p ON n.person_id = p.person_id),
best AS (SELECT rid, arg_min(name, (d, name)) AS name FROM hits WHERE d < radius GROUP BY rid),
labelled AS (
  SELECT n.* EXCLUDE (rid), b.name FROM numbered n LEFT JOIN best b USING (rid))
"""

LABELLED_PINGS_SQL = _LABELLED_CTE + "SELECT * FROM labelled"

DAILY_PLACES_SQL = _LABELLED_CTE + """
SELECT DISTINCT person_id, CAST(datetime AS DATE) AS date, name
FROM labelled WHERE name IS NOT NULL
"""

HOME_VISITS_SQL = _LABELLED_CTE + """
, daily AS (SELECT DISTINCT person_id, CAST(datetime AS DATE) AS date, name
            FROM labelled WHERE name IS NOT NULL),
dates AS (
  SELECT person_id, term, semester,
         CASE WHEN regexp_full_match(start, '\\d{4}-\\d{2}-\\d{2}')
              THEN CAST(TRY_CAST(start AS DATE) AS TIMESTAMP) END AS start,
         CASE WHEN regexp_full_match("end", '\\d{4}-\\d{2}-\\d{2}')
              THEN CAST(TRY_CAST("end" AS DATE) AS TIMESTAMP) + INTERVAL 86399 SECOND END AS "end"
  FROM term_periods)
SELECT d.person_id, p.term, p.semester,
       CAST(sum(CASE WHEN lower(d.name) LIKE 'home%' THEN 1 END) - 1 AS BIGINT) AS days_at_home
FROM daily d LEFT JOIN dates p
  ON d.person_id = p.person_id AND CAST(d.date AS TIMESTAMP) BETWEEN p.start AND p."end"
GROUP BY ALL
"""

PINGS_BY_DAY_SQL = _LABELLED_CTE + "SELECT *, CAST(datetime AS DATE) AS day FROM labelled"
