"""Mailbox exports (mbox) to one header row per message; bodies are ignored."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termlens.functions.text import decode_mail_header, first_match
from termlens.functions.time import parse_mail_date


def _header(headers: Column, name: str) -> Column:
    return first_match(headers, rf"(?im)^{name}:[ \t]*([^\r\n]*)")


def mail_headers(files: DataFrame) -> DataFrame:
    """Split every mailbox at its ``From `` lines and read Date, From and Subject.

    Header names match case-insensitively and the first occurrence counts;
    folded header lines are joined. The date is converted to UTC.
    """
    box = files.where(F.col("kind") == "mailbox")
    parts = F.split(F.col("content"), r"(?:^|\n)From ")
    msgs = box.select(
        "person_id", "file_id",
        F.posexplode(F.slice(parts, 2, F.greatest(F.size(parts) - 1, F.lit(0)))),
    )
    block = F.element_at(F.split(F.col("col"), r"\r?\n\r?\n", 2), 1)
    headers = F.regexp_replace(F.regexp_replace(block, r"^[^\n]*(\n|$)", ""), r"\r?\n(?=[ \t])", "")
    h = msgs.select("person_id", "file_id", (F.col("pos") + 1).cast("int").alias("msg_no"),
                    headers.alias("headers"))
    hc = F.col("headers")
    return h.select(
        "person_id", "file_id", "msg_no",
        parse_mail_date(_header(hc, "date")).alias("date"),
        decode_mail_header(_header(hc, "from")).alias("from"),
        decode_mail_header(_header(hc, "subject")).alias("subject"),
    )
