"""Runtime catalogues: rebuild them from viewing pages and fill unknown film
runtimes from recorded lookup responses."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import MapType, StringType


def refresh_series(pages: DataFrame, old: DataFrame) -> DataFrame:
    """Distinct series of episode rows; known runtimes carried over, new ones 0."""
    seen = pages.where(~F.col("movie") & F.col("series").isNotNull()).select("series").distinct()
    known = old.groupBy("series").agg(F.max("runtime").alias("_rt"))
    return seen.join(known, "series", "left").select(
        "series", F.coalesce(F.col("_rt"), F.lit(0)).cast("int").alias("runtime"))


def refresh_movies(pages: DataFrame, old: DataFrame) -> DataFrame:
    """Distinct film titles; the largest known runtime of a title, else 0."""
    seen = pages.where(F.col("movie") & F.col("title").isNotNull()).select("title").distinct()
    known = old.groupBy("title").agg(F.max("runtime").alias("_rt"))
    return seen.join(known, "title", "left").select(
        "title", F.coalesce(F.col("_rt"), F.lit(0)).cast("int").alias("runtime"))


def runtime_from_response(body):
    """Minutes from a lookup response: 0 with an ``Error`` key, else the integer
    before the first ``min`` of ``Runtime``, 0 when that does not parse."""
    m = F.from_json(body, MapType(StringType(), StringType()))
    has_error = F.coalesce(F.map_contains_key(m, F.lit("Error")), F.lit(False))
    rt = F.trim(F.substring_index(F.element_at(m, F.lit("Runtime")), "min", 1))
    return F.when(has_error, F.lit(0)).otherwise(F.coalesce(rt.try_cast("int"), F.lit(0)))


def latest_responses(lookups: DataFrame) -> DataFrame:
    """One found runtime per title: the latest fetch, ties to the larger value."""
    v = lookups.select("title", "fetched_at", runtime_from_response(F.col("body")).alias("_v"))
    return v.groupBy("title").agg(
        F.max_by(F.col("_v"), F.struct("fetched_at", "_v")).alias("found"))


def backfill_runtimes(movies: DataFrame, lookups: DataFrame) -> DataFrame:
    """Fill runtimes still 0 from the responses; other rows unchanged. Idempotent:
    only 0 rows are looked up, and a found 0 stays 0."""
    return fill_runtimes(movies, latest_responses(lookups))


def fill_runtimes(movies: DataFrame, found: DataFrame) -> DataFrame:
    """The catalogue with runtimes found, (title, found), in place of those still 0."""
    j = movies.join(found, "title", "left")
    return j.select("title", F.when(F.col("runtime") == 0, F.coalesce(F.col("found"), F.lit(0)))
                    .otherwise(F.col("runtime")).cast("int").alias("runtime"))


# Reference SQL (DuckDB, over the raw input tables) for ``backfill_runtimes``.
BACKFILL_RUNTIMES_SQL = """
WITH found AS (
  SELECT title, fetched_at,
         CASE WHEN json_exists(body, '$.Error') THEN 0
              ELSE coalesce(TRY_CAST(trim(split_part(json_extract_string(body, '$.Runtime'),
                                                     'min', 1)) AS INTEGER), 0) END AS v
  FROM title_lookups),
latest AS (SELECT title, arg_max(v, (fetched_at, v)) AS found FROM found GROUP BY title)
SELECT m.title,
       CAST(CASE WHEN m.runtime = 0 THEN coalesce(l.found, 0) ELSE m.runtime END AS INTEGER)
         AS runtime
FROM movie_runtimes m LEFT JOIN latest l USING (title)
"""
