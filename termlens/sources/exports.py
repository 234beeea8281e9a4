"""Guards that decide whether an uploaded export file can be used.

A file that fails its kind's guard is reported with a reason instead of
stopping the run. Every check is a per-row expression over the file's own text,
so validation needs no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termlens.functions import bind
from termlens.functions.text import first_match, html_unescape

TITLE_RE = r"(?is)<title\b[^>]*>(.*?)</title\s*>"

# The exact page titles that mark a campus-card statement and a viewing-activity page.
CARD_TITLE = "Transactions"
VIEWING_TITLE = "Netflix"
# Columns a watch-history export must name, and the text each of its URLs must contain.
HISTORY_COLUMNS = ("dtVisit", "sUrl", "sTitle")
HISTORY_URL_MARK = "hbonow"

# A CSV field: quoted text, if a quote is its first character, or all up to the next comma or line end.
# Nothing here backtracks, so a field may have any length.
CSV_FIELD = r'(?:"[^"]*+(?:""[^"]*+)*+"[^,\n]*+|[^,\n]*+)'


def page_title(content: Column) -> Column:
    """Text of the page's first title element, unescaped; NULL without one."""
    return html_unescape(first_match(content, TITLE_RE))


def csv_records(content: Column) -> Column:
    """The records of a CSV text with double-quote quoting, for ``csv_fields``.

    A quote opens a quoted text only at the start of a field. Anywhere else it is
    a character like any other, so it can't swallow the lines after it.
    """
    records = F.regexp_extract_all(F.concat(F.lit("\n"), content), F.lit(rf"\n({CSV_FIELD}(?:,{CSV_FIELD})*+)"), 1)
    return F.transform(records, lambda r: F.regexp_replace(r, r"\r\z", ""))


def csv_fields(record: Column, empty=None) -> Column:
    """The fields of one of the ``csv_records``, as an array. ``empty`` replaces fields without even quotes."""
    fields = F.regexp_extract_all(F.concat(F.lit(","), record), F.lit(f",({CSV_FIELD})"), 1)
    bare = F.lit("") if empty is None else empty
    return F.transform(fields, lambda f: F.when(f == "", bare).when(
        f.startswith('"') & f.endswith('"') & (F.length(f) >= 2),
        F.replace(F.substring(f, F.lit(2), F.length(f) - 2), F.lit('""'), F.lit('"'))).otherwise(f))


def nth(arr: Column, pos: Column) -> Column:
    """The 1-based ``pos``-th element, NULL when ``pos`` is NULL, 0 or past the end."""
    return F.try_element_at(arr, F.when(pos > 0, pos))


def history_layout(content: Column) -> Column:
    """Header positions (1-based) of the used watch-history columns."""
    header = csv_fields(F.get(csv_records(content), 0))
    return F.struct(*[F.array_position(header, F.lit(c)).cast("int").alias(c)
                      for c in HISTORY_COLUMNS])


def history_rows(content: Column) -> Column:
    """Non-empty data records of a watch-history export (the header excluded)."""
    lines = csv_records(content)
    return F.filter(F.slice(lines, 2, F.greatest(F.size(lines) - 1, F.lit(0))), lambda l: l != "")


def _history_reason(content: Column) -> Column:
    layout = history_layout(content)
    has_header = F.lit(True)
    for c in HISTORY_COLUMNS:
        has_header = has_header & (layout[c] > 0)
    foreign = bind(
        lambda p: F.exists(p["rows"], lambda l: ~F.coalesce(
            nth(csv_fields(l), p["url_pos"]).contains(HISTORY_URL_MARK), F.lit(False))),
        rows=history_rows(content), url_pos=layout["sUrl"])
    return (F.when(~has_header, F.lit("no_header"))
            .when(foreign, F.lit("foreign_url")))


def kind_reason(kind: str, content: Column, title: Column | None = None) -> Column:
    """Why a file of ``kind`` fails its guard, or NULL when it passes."""
    if kind in ("card_statement", "viewing_page"):
        expected = CARD_TITLE if kind == "card_statement" else VIEWING_TITLE
        t = page_title(content) if title is None else title
        return F.when(~F.coalesce(t == expected, F.lit(False)), F.lit("bad_title"))
    if kind == "watch_history":
        return _history_reason(content)
    return F.lit(None).cast("string")


def validate_exports(files: DataFrame) -> DataFrame:
    """One verdict per export file: accepted, or rejected with a reason.

    The page title is extracted once per file as its own column; it is used by
    two guards, so Spark keeps it computed once instead of inlining it twice.
    """
    paged = F.col("kind").isin("card_statement", "viewing_page")
    with_title = files.select("file_id", "person_id", "kind", "content",
                              F.when(paged, page_title(F.col("content"))).alias("_title"))
    c, t, kind = F.col("content"), F.col("_title"), F.col("kind")
    reason = (F.when(kind == "card_statement", kind_reason("card_statement", c, t))
              .when(kind == "viewing_page", kind_reason("viewing_page", c, t))
              .when(kind == "watch_history", kind_reason("watch_history", c)))
    return with_title.select(
        "file_id", "person_id", "kind",
        reason.isNull().alias("accepted"),
        reason.alias("reject_reason"),
    )


def accepted_files(files: DataFrame, kind: str) -> DataFrame:
    """Files of one kind that pass their guard."""
    return files.where(F.col("kind") == kind).where(kind_reason(kind, F.col("content")).isNull())


# Reference SQL (DuckDB, over the raw input tables) for ``validate_exports``.
VALIDATE_EXPORTS_SQL = r"""
WITH f AS (
  SELECT file_id, person_id, kind,
         CASE WHEN regexp_matches(content, '(?is)<title\b[^>]*>.*?</title\s*>')
              THEN regexp_extract(content, '(?is)<title\b[^>]*>(.*?)</title\s*>', 1) END AS title,
         list_transform(string_split(content, chr(10)), lambda l: rtrim(l, chr(13))) AS lines
  FROM export_files),
h AS (
  SELECT *, list_transform(
           regexp_extract_all(lines[1], '(?:^|,)("(?:[^"]|"")*"|[^,]*)', 1),
           lambda x: regexp_replace(x, '^"(.*)"$', '\1')) AS hdr,
         list_filter(lines[2:], lambda l: l <> '') AS rows
  FROM f),
r AS (
  SELECT *, CASE
    WHEN kind = 'card_statement' AND title IS DISTINCT FROM 'Transactions' THEN 'bad_title'
    WHEN kind = 'viewing_page' AND title IS DISTINCT FROM 'Netflix' THEN 'bad_title'
    WHEN kind = 'watch_history' AND NOT (list_contains(hdr, 'dtVisit') AND list_contains(hdr, 'sUrl')
                                         AND list_contains(hdr, 'sTitle')) THEN 'no_header'
    WHEN kind = 'watch_history' AND list_bool_or(list_transform(rows, lambda l: NOT coalesce(contains(
           regexp_replace(regexp_extract_all(l, '(?:^|,)("(?:[^"]|"")*"|[^,]*)', 1)
                          [list_position(hdr, 'sUrl')], '^"(.*)"$', '\1'), 'hbonow'), false)))
      THEN 'foreign_url'
  END AS reason FROM h)
SELECT file_id, person_id, kind, reason IS NULL AS accepted, reason AS reject_reason FROM r
"""
