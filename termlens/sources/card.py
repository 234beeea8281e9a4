"""Campus-card statement pages (HTML) to typed transaction rows.

The statement table, its rows and cells are found with JVM regular
expressions; only the cell texts are sent, joined into one string per row, to
the Python decoder of HTML character references.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termlens.functions.text import first_match, html_unescape, py_strip, strip_tags
from termlens.functions.time import parse_wall_time
from termlens.schemas import MONEY
from termlens.sources.exports import accepted_files

# Class attribute of the statement table; other tables on the page are decoys.
STATEMENT_TABLE_CLASS = "table table-striped ow-table-responsive"
TABLE_RE = (r"(?is)<table\b[^>]*\sclass\s*=\s*(?:\"" + STATEMENT_TABLE_CLASS + r"\"|'"
            + STATEMENT_TABLE_CLASS + r"')[^>]*>(.*?)</table\s*>")
# End tags of rows and cells are optional: either ends where the next one begins.
ROW_RE = r"(?is)<tr\b[^>]*>(.*?)(?=</?tr\b|</?t(?:head|body|foot)\b|\z)"
CELL_RE = r"(?is)<t[dh]\b[^>]*>(.*?)(?=</?t[dh]\b|\z)"
CARD_DATE_FORMAT = "MM/dd/yyyy h:mm:ss a"
SEP = "\u0001"


def cell_texts(row_html):
    """Tag-free, unescaped and stripped texts of a table row's cells."""
    cells = F.regexp_extract_all(row_html, F.lit(CELL_RE), 1)
    joined = F.array_join(F.transform(cells, strip_tags), SEP)
    return F.transform(F.split(html_unescape(joined), SEP), py_strip)


def parse_money(text):
    return F.regexp_replace(text, r"\$", "").try_cast(MONEY)


def card_statements(files: DataFrame) -> DataFrame:
    """One row per data row of each accepted statement's transaction table."""
    pages = accepted_files(files, "card_statement")
    table = first_match(F.col("content"), TABLE_RE)
    rows = pages.select("person_id", "file_id",
                        F.posexplode(F.regexp_extract_all(table, F.lit(ROW_RE), 1)))
    data = rows.where(F.col("pos") > 0).select(
        "person_id", "file_id", F.col("pos").cast("int").alias("row_no"),
        cell_texts(F.col("col")).alias("c"))
    c = F.col("c")
    return data.select(
        "person_id", "file_id", "row_no",
        parse_wall_time(F.get(c, 0), CARD_DATE_FORMAT).alias("date"),
        parse_money(F.get(c, 1)).alias("amount"),
        parse_money(F.get(c, 2)).alias("balance"),
        F.get(c, 3).try_cast("int").alias("units"),
        F.get(c, 4).alias("memo"),
        F.get(c, 5).alias("description"),
    )
