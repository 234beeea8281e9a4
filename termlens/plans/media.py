"""Media tables and measures: viewings with catalogue runtimes, per-term
consumption, and the runtime catalogues themselves."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from termlens.functions.time import weekday, weekday_name
from termlens.operators.dedup import keep_first
from termlens.operators.intervals import assign_period

VIEWING_COLUMNS = ["person_id", "date", "netflix_id", "title", "movie", "episode", "season",
                   "series", "hbo_id"]
MEDIA_COLUMNS = VIEWING_COLUMNS + ["runtime"]


def watch_history(visits: DataFrame) -> DataFrame:
    """Per person the first visit of each service id, by file and line."""
    return keep_first(visits, ["person_id", "hbo_id"], ["file_id", "line_no"]).select(
        "person_id", "file_id", "line_no", "date", "series", "hbo_id", "movie")


def viewings(pages: DataFrame, history: DataFrame) -> DataFrame:
    """Viewings of both services in one shape; ``service`` tells them apart."""
    a = pages.select(*[F.col(c) for c in VIEWING_COLUMNS if c != "hbo_id"], F.lit("page").alias("service"))
    b = history.select("person_id", "date", "series", "hbo_id", "movie", F.lit("history").alias("service"))
    return a.unionByName(b, allowMissingColumns=True).select(*VIEWING_COLUMNS, "service")


def catalog_only(view: DataFrame, movies: DataFrame, series: DataFrame) -> DataFrame:
    """Catalogue rows whose key no viewing has, as the full outer joins emit
    them: no person, date or flag, just the key and the runtime in hours."""
    keys = view.select(F.inline(F.array(
        F.struct(F.lit("title").alias("_kind"), F.col("title").alias("_key")),
        F.struct(F.lit("series").alias("_kind"), F.col("series").alias("_key")),
    ))).where(F.col("_key").isNotNull()).distinct()
    m = movies.join(keys.where(F.col("_kind") == "title"),
                    movies["title"] == F.col("_key"), "left_anti").select(
        F.col("title"), (F.col("runtime") / F.lit(60.0)).alias("runtime"))
    s = series.join(keys.where(F.col("_kind") == "series"),
                    series["series"] == F.col("_key"), "left_anti").select(
        F.col("series"), (F.col("runtime") / F.lit(60.0)).alias("runtime"))
    types = {f.name: f.dataType for f in view.schema.fields}
    types["runtime"] = DoubleType()
    both = m.unionByName(s, allowMissingColumns=True)
    return both.select(*[F.col(c).cast(types[c]) if c in both.columns
                         else F.lit(None).cast(types[c]).alias(c) for c in MEDIA_COLUMNS])


def timed_viewings(view: DataFrame, movies: DataFrame, series: DataFrame) -> DataFrame:
    """Viewings with their runtime in hours: the film's when known, else the series'.

    The small catalogues are joined from the left (broadcast when small enough),
    so NULL or popular titles never gather in one partition.
    """
    mv = movies.select(F.col("title").alias("_mt"), F.col("runtime").alias("_movie_rt"))
    sr = series.select(F.col("series").alias("_ss"), F.col("runtime").alias("_series_rt"))
    joined = (view.join(mv, view["title"] == mv["_mt"], "left")
              .join(sr, F.col("series") == sr["_ss"], "left"))
    runtime = F.coalesce(F.col("_movie_rt"), F.col("_series_rt")) / F.lit(60.0)
    return joined.select(*view.columns, runtime.alias("runtime"))


def media(view: DataFrame, movies: DataFrame, series: DataFrame) -> DataFrame:
    """Viewings full-outer-joined with the film catalogue on title, then with the
    series catalogue on series; runtime in hours is the film runtime when
    present, else the series runtime. Catalogue rows matching nothing become
    rows with NULL person.

    Written as left joins plus the catalogue rows that no viewing key matches. A
    repeated catalogue key multiplies its matches, as in the full joins.
    """
    return timed_viewings(view, movies, series).select(*MEDIA_COLUMNS).unionByName(catalog_only(view, movies, series))


def screen_time_by_service(timed: DataFrame, dates: DataFrame) -> DataFrame:
    """Hours watched per person, term and service, and how many viewings have a known runtime."""
    m = assign_period(timed, dates, "date")
    return m.groupBy("person_id", "term", "semester", "service").agg(
        F.sum("runtime").alias("hours_watched"), F.count(F.lit(1)).alias("viewings"),
        F.count(F.when(F.col("runtime") != 0, 1)).alias("timed_viewings"))


def media_consumption(med: DataFrame, dates: DataFrame) -> DataFrame:
    m = assign_period(med, dates, "date")
    return m.groupBy("person_id", "term", "semester").agg(
        F.sum("runtime").alias("hours_watched"),
        F.sum(F.when(F.col("movie"), F.lit(1))).cast("bigint").alias("movie_count"),
        F.sum(F.when(~F.col("movie"), F.lit(1))).cast("bigint").alias("shows_count"),
        F.avg("runtime").alias("average_runtime"))


def media_by_weekday(med: DataFrame) -> DataFrame:
    rows = med.where(F.col("person_id").isNotNull() & F.col("date").isNotNull())
    g = rows.groupBy("person_id", weekday(F.col("date")).cast("int").alias("weekday")).agg(
        F.count(F.lit(1)).alias("viewings"))
    return g.select("person_id", "weekday", weekday_name(F.col("weekday")).alias("day"), "viewings")


def preview_consumption(consumption: DataFrame, n: int = 5) -> DataFrame:
    """The first ``n`` rows of each person's consumption by term, then semester."""
    from pyspark.sql import Window

    w = Window.partitionBy("person_id").orderBy(F.asc_nulls_last("term"),
                                                F.asc_nulls_last("semester"))
    ranked = consumption.where(F.col("person_id").isNotNull()).withColumn(
        "rank", F.row_number().over(w).cast("int"))
    return ranked.where(F.col("rank") <= n).select(
        "person_id", "rank", "term", "semester", "hours_watched", "movie_count", "shows_count",
        "average_runtime")
