"""Viewing-activity pages (HTML) and browser watch histories (CSV) to viewing rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termlens.functions.text import first_match, html_unescape, py_strip, strip_tags
from termlens.functions.time import parse_wall_time
from termlens.sources.exports import (
    accepted_files, csv_fields, history_layout, history_rows, nth,
)

ITEM_RE = (r"(?is)<li\b[^>]*\sclass\s*=\s*[\"'][^\"']*(?<![^\s\"'])retableRow(?![^\s\"'])"
           r"[^\"']*[\"'][^>]*>(.*?)</li\s*>")
DIV_RE = r"(?is)<div\b[^>]*>(.*?)</div\s*>"
LINK_RE = r"(?is)(<a\b[^>]*>.*?</a\s*>)"
HREF_RE = r"(?is)^<a\b[^>]*?\shref\s*=\s*[\"']([^\"']*)[\"']"
LINK_TEXT_RE = r"(?is)^<a\b[^>]*>(.*?)</a\s*>$"
# Words that mark a viewing title as an episode rather than a film (case-sensitive).
EPISODE_WORDS = ("Season", "Series", "Chapter")
HISTORY_DATE_FORMAT = "yyyy-MM-dd HH:mm:ss"
SEP = "\u0001"


def is_episode(title: Column) -> Column:
    word = F.lit(False)
    for w in EPISODE_WORDS:
        word = word | title.contains(w)
    return word | (F.regexp_count(title, F.lit(":")) >= 2)


def episode_fields(title: Column) -> Column:
    """Series, season and episode of an episode title, as a struct.

    Quotes are removed and the title split on ':'. Three parts are series,
    season and episode. Otherwise the first part holding an episode word splits
    the title: series is everything before it, episode that part and the rest.
    Season keeps only the last space-separated token of its part. With no such
    part all three are NULL.
    """
    parts = F.split(F.regexp_replace(title, '"', ""), ":")
    pattern = "|".join(EPISODE_WORDS)
    marked = F.array_position(F.transform(parts, lambda p: p.rlike(pattern)), F.lit(True))
    n = F.size(parts)
    three = n == 3
    idx = F.when(three, F.lit(2)).otherwise(marked).cast("int")
    found = three | (marked > 0)
    series = F.when(three, F.get(parts, 0)).otherwise(
        F.array_join(F.slice(parts, 1, F.greatest(idx - 1, F.lit(0))), ":"))
    episode = F.when(three, F.get(parts, 2)).otherwise(
        F.array_join(F.slice(parts, F.greatest(idx, F.lit(1)), F.greatest(n - idx + 1, F.lit(0))),
                     ":"))
    season = F.element_at(F.split(F.element_at(parts, F.greatest(idx, F.lit(1))), " "), -1)
    return F.struct(
        F.when(found, py_strip(series)).alias("series"),
        F.when(found, py_strip(season)).alias("season"),
        F.when(found, py_strip(episode)).alias("episode"),
    )


def _viewing_date(text: Column) -> Column:
    m = r"^(\d{1,2})/(\d{1,2})/(\d{2})$"
    ok = text.rlike(m)
    return F.when(ok, F.try_make_timestamp_ntz(
        F.lit(2000) + F.regexp_extract(text, m, 3).cast("int"),
        F.regexp_extract(text, m, 1).cast("int"),
        F.regexp_extract(text, m, 2).cast("int"),
        F.lit(0), F.lit(0), F.lit(0)))


def viewing_pages(files: DataFrame) -> DataFrame:
    """One row per viewing item of each accepted viewing-activity page."""
    pages = accepted_files(files, "viewing_page")
    items = pages.select("person_id", "file_id",
                         F.posexplode(F.regexp_extract_all(F.col("content"), F.lit(ITEM_RE), 1)))
    it = F.col("col")
    link = first_match(it, LINK_RE)
    raw = F.array(
        F.coalesce(strip_tags(first_match(it, DIV_RE)), F.lit("")),
        F.coalesce(F.regexp_extract(link, HREF_RE, 1), F.lit("")),
        F.coalesce(strip_tags(F.regexp_extract(link, LINK_TEXT_RE, 1)), F.lit("")),
    )
    decoded = F.split(html_unescape(F.array_join(raw, SEP)), SEP)
    v = items.select(
        "person_id", "file_id", (F.col("pos") + 1).cast("int").alias("item_no"),
        decoded.alias("d"), link.isNotNull().alias("has_link"))
    title = F.when(F.col("has_link"), F.get(F.col("d"), 2))
    href = F.when(F.col("has_link"), F.get(F.col("d"), 1))
    v = v.select(
        "person_id", "file_id", "item_no",
        _viewing_date(py_strip(F.get(F.col("d"), 0))).alias("date"),
        F.substring_index(href, "/", -1).alias("netflix_id"),
        title.alias("title"),
    )
    episode = is_episode(F.col("title"))
    fields = episode_fields(F.col("title"))
    return v.select(
        "person_id", "file_id", "item_no", "date", "netflix_id", "title",
        (~episode).alias("movie"),
        F.when(episode, fields["series"]).alias("series"),
        F.when(episode, fields["season"]).alias("season"),
        F.when(episode, fields["episode"]).alias("episode"),
    )


def history_visits(files: DataFrame) -> DataFrame:
    """Every data row of each accepted watch-history export, before dedup."""
    hist = accepted_files(files, "watch_history")
    rows = hist.select("person_id", "file_id", history_layout(F.col("content")).alias("layout"),
                       F.posexplode(history_rows(F.col("content"))).alias("pos", "line"))
    f = csv_fields(F.col("line"))
    lay = F.col("layout")
    url = nth(f, lay["sUrl"])
    return rows.select(
        "person_id", "file_id", (F.col("pos") + 1).cast("int").alias("line_no"),
        parse_wall_time(nth(f, lay["dtVisit"]), HISTORY_DATE_FORMAT).alias("date"),
        nth(f, lay["sTitle"]).alias("series"),
        F.when(url.contains("episode:"), F.substring_index(url, "episode:", -1))
        .otherwise(url).alias("hbo_id"),
        url.contains("feature").alias("movie"),
    )
