"""Calendar exports (iCalendar) to event rows.

Each file is one row; its events are found with JVM regular expressions and
exploded, so the work spreads over files and stays inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termlens.functions import select_once
from termlens.functions.text import first_match
from termlens.functions.time import parse_wall_time, to_utc
from termlens.operators.recurrence import is_readable_rule

EVENT_RE = r"(?ms)^BEGIN:VEVENT\r?$(.*?)^END:VEVENT\r?$"
NESTED_RE = r"(?ms)^BEGIN:([^\r\n]+?)\r?$.*?^END:\1\r?$"


def unfold(content: Column) -> Column:
    """Join folded lines: a line break followed by one space or tab is removed with it."""
    return F.regexp_replace(content, r"\r?\n[ \t]", "")


def _prop(block: Column, name: str, group: int) -> Column:
    return first_match(block, rf"(?m)^{name}((?:;[^:\r\n]*)?):([^\r\n]*)", group)


def _zone(params: Column) -> Column:
    return F.nullif(F.regexp_replace(F.regexp_extract(params, r"(?i);TZID=([^;]*)", 1), '"', ""), F.lit(""))


def _unknown_zone(tzid: Column) -> Column:
    noon = F.make_timestamp_ntz(*map(F.lit, (2000, 1, 1, 12, 0, 0)))
    return tzid.isNotNull() & to_utc(noon, tzid).isNull()


def _time_value(tzid: Column, value: Column) -> Column:
    """A DTSTART or DTEND value as UTC: TZID means wall time there, Z or nothing means UTC."""
    v = F.trim(value)
    wall = parse_wall_time(F.substring(v, 1, 15), "yyyyMMdd'T'HHmmss")
    return F.when(v.endswith("Z") | tzid.isNull(), wall).otherwise(to_utc(wall, tzid))


def calendar_events(files: DataFrame) -> DataFrame:
    """One row per VEVENT block of every calendar file, with a reject reason
    (``all_day``, ``no_summary``, ``no_end``, ``unknown_zone``, ``bad_rule``) for
    events that cannot be used."""
    cal = files.where(F.col("kind") == "calendar")
    blocks = cal.select(
        "person_id", "file_id",
        F.posexplode(F.regexp_extract_all(unfold(F.col("content")), F.lit(EVENT_RE), 1)),
    )
    ev = blocks.select(
        "person_id", "file_id", (F.col("pos") + 1).cast("int").alias("event_no"),
        F.regexp_replace(F.col("col"), NESTED_RE, "").alias("block"),
    )
    b = F.col("block")
    parts = ev.select(
        "person_id", "file_id", "event_no", _prop(b, "SUMMARY", 2).alias("summary"), _prop(b, "RRULE", 2).alias("rrule"),
        *[_prop(b, name, group).alias(f"{name}_{part}")
          for name in ("DTSTART", "DTEND") for group, part in ((1, "params"), (2, "value"))])
    parts = parts.select("*", _zone(F.col("DTSTART_params")).alias("start_zone"), _zone(F.col("DTEND_params")).alias("end_zone"))
    start_zone, start_value, end_zone, end_value, summary, rrule = map(
        F.col, ("start_zone", "DTSTART_value", "end_zone", "DTEND_value", "summary", "rrule"))
    all_day = F.coalesce(F.col("DTSTART_params").rlike(r"(?i);VALUE=DATE(;|$)"), F.lit(False))
    reason = (F.when(all_day, F.lit("all_day"))
              .when(summary.isNull(), F.lit("no_summary"))
              .when(end_value.isNull(), F.lit("no_end"))
              .when(_unknown_zone(start_zone) | _unknown_zone(end_zone), F.lit("unknown_zone"))
              .when(~is_readable_rule(rrule), F.lit("bad_rule")))
    return select_once(
        parts, ["person_id", "file_id", "event_no"],
        summary.alias("summary"),
        F.when(~all_day, _time_value(start_zone, start_value)).alias("start"),
        F.when(~all_day, _time_value(end_zone, end_value)).alias("end"),
        start_zone.alias("tzid"),
        rrule.alias("rrule"),
        reason.alias("reject_reason"),
    )
