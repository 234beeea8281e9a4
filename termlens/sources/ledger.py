"""Bank-ledger exports (sectioned, tab-separated) to typed rows.

A file is one row. Its lines are exploded with their positions, and windows
partitioned by file find each line's section and transaction.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from termlens.schemas import MONEY

# The line that opens every account section of a ledger export.
SECTION_MARKER = "#Account\tAccount ID\tAccount Type\tCurrency\tStart Balance\t"
# A section is kept when its account line contains one of these (case-sensitive).
PRIMARY_ACCOUNT_MARKERS = ("Checking", "Visa")
# Field names of the ten tab-separated fields of a ledger row.
LEDGER_FIELDS = ("date", "tax_date", "entered_date", "check_num", "description", "status",
                 "account", "memo", "amount", "unnamed")
PLACEHOLDER = "-"


def ledger_lines(files: DataFrame, markers=PRIMARY_ACCOUNT_MARKERS) -> DataFrame:
    """Rows of the kept account sections with ``-`` as NULL and running transaction ids.

    Lines are exploded with their numbers; windows over each file then give
    every line its section (a running count of markers), the section's
    account line and the file's kept accounts. ``tid`` counts the dated rows
    from the section's first row to this row, so the undated split rows that
    follow a dated row share its ``tid``. All windows are partitioned by file,
    so the file's lines are shuffled once.
    """
    led = files.where(F.col("kind") == "ledger")
    lines = led.select("person_id", "file_id", F.posexplode(F.split("content", "\n")).alias("pos", "raw"))
    # A marker opens a section wherever it stands, also behind a byte-order mark; what is before it is a part of its own.
    lines = lines.select("person_id", "file_id", (F.col("pos") + 1).cast("int").alias("line_no"),
                         F.posexplode(F.split(F.regexp_replace("raw", "\r$", ""), f"(?={SECTION_MARKER})")).alias("part", "line"))
    is_marker = F.col("line").startswith(SECTION_MARKER)
    running = (Window.partitionBy("file_id").orderBy("line_no", "part")
               .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    lines = lines.select(
        "*",
        F.sum(is_marker.cast("int")).over(running).cast("int").alias("section_no"),
        F.max(F.when(is_marker, F.col("line_no"))).over(running).alias("marker_line"))
    section = Window.partitionBy("file_id", "section_no")
    is_account = F.col("line_no") == F.col("marker_line") + 1
    lines = lines.withColumn(
        "account_line", F.first(F.when(is_account, F.col("line")), ignorenulls=True).over(section))
    kept = F.lit(False)
    for mk in markers:
        kept = kept | F.coalesce(F.col("account_line").contains(mk), F.lit(False))
    name = F.get(F.split(F.col("account_line"), "\t"), 0)
    lines = lines.withColumn("section_account", name).withColumn(
        "own_accounts",
        F.collect_set(F.when(kept & is_account, F.col("section_account"))).over(
            Window.partitionBy("file_id")))
    data = lines.where((F.col("section_no") > 0) & kept
                       & (F.col("line_no") > F.col("marker_line") + 2) & (F.col("line") != ""))
    f = F.split(F.col("line"), "\t")

    def field(name):
        return F.nullif(F.get(f, LEDGER_FIELDS.index(name)), F.lit(PLACEHOLDER))

    typed = data.select(
        "person_id", "file_id", "section_no", "section_account", "line_no", "own_accounts",
        field("date").alias("date"), field("description").alias("description"),
        field("account").alias("account"), field("memo").alias("memo"),
        field("amount").try_cast(MONEY).alias("amount"),
    )
    w = (Window.partitionBy("file_id", "section_no").orderBy("line_no")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return typed.withColumn("tid", F.count("date").over(w))


LEDGER_LINE_COLUMNS = ["person_id", "file_id", "section_no", "section_account", "line_no", "tid",
                       "date", "description", "account", "memo", "amount"]
