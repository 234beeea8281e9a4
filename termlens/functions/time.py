"""Time expressions.

Every result is a ``timestamp_ntz`` holding UTC wall time. The expressions do
not depend on the session time zone: instants are turned into UTC wall time
through epoch arithmetic, and zoned wall times through ``convert_timezone``
with explicit zones.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def epoch() -> Column:
    """1970-01-01 00:00:00 as ``timestamp_ntz``."""
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")

# English three-letter weekday names, Sunday first, matching dayofweek 1..7.
WEEKDAY_NAMES = ["Sun", "Mon", "Tue", "Wed", "Thu", "Fri", "Sat"]


def from_epoch_millis(text: Column) -> Column:
    """Epoch milliseconds written as decimal text, as a UTC timestamp."""
    ms = text.try_cast("bigint")
    return F.timestamp_add("MILLISECOND", ms, epoch())


def instant_to_utc(ts: Column) -> Column:
    """A zoned timestamp (an instant) as UTC wall time."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(ts), epoch())


def parse_instant(text: Column, fmt: str) -> Column:
    """Text with an explicit zone or offset, parsed by ``fmt``, as UTC wall time."""
    return instant_to_utc(F.try_to_timestamp(text, F.lit(fmt)))


def parse_wall_time(text: Column, fmt: str) -> Column:
    """Zoneless text parsed by ``fmt`` as it is written; NULL when it does not parse."""
    ok = F.try_to_timestamp(text, F.lit(fmt)).isNotNull()
    return F.when(ok, F.to_timestamp_ntz(text, F.lit(fmt)))


def parse_date(text: Column) -> Column:
    """A strict ``YYYY-MM-DD`` date; NULL for anything else."""
    strict = text.rlike(r"^\d{4}-\d{2}-\d{2}$")
    return F.when(strict, F.try_to_date(text, "yyyy-MM-dd"))


def day_start(date: Column) -> Column:
    """00:00:00 on a date."""
    return date.cast("timestamp_ntz")


def day_end(date: Column) -> Column:
    """23:59:59 on a date."""
    return F.timestamp_add("SECOND", F.lit(86399), date.cast("timestamp_ntz"))


def to_utc(wall: Column, zone: Column) -> Column:
    """Wall time in ``zone`` (an IANA name) as UTC wall time; NULL for an unknown zone."""
    known = F.try_to_timestamp(F.concat(F.lit("2000-01-01 "), zone), F.lit("yyyy-MM-dd VV")).isNotNull()
    return F.when(known, F.convert_timezone(F.when(known, zone).otherwise("UTC"), F.lit("UTC"), wall))


def whole_seconds(ts: Column) -> Column:
    """A ``timestamp_ntz`` cut to whole seconds, without passing through a zone."""
    seconds = F.floor(F.timestamp_diff("MICROSECOND", epoch(), ts) / F.lit(1_000_000))
    return F.timestamp_add("SECOND", seconds, epoch())


def minutes_between(start: Column, end: Column) -> Column:
    return F.timestamp_diff("MICROSECOND", start, end) / F.lit(60_000_000.0)


def weekday(ts: Column) -> Column:
    """Day of week, 1 for Sunday to 7 for Saturday."""
    return F.dayofweek(ts)


def weekday_name(number: Column) -> Column:
    """English three-letter name of a weekday number from ``weekday``."""
    return F.element_at(F.array(*[F.lit(n) for n in WEEKDAY_NAMES]), number)


def whole_days(start: Column, end: Column) -> Column:
    """Whole days elapsed from ``start`` to ``end``."""
    return F.timestamp_diff("DAY", start, end)


# RFC 2822 obsolete zone names, with their offsets.
MAIL_ZONES = {
    "UT": "+0000", "GMT": "+0000", "UTC": "+0000", "Z": "+0000",
    "EST": "-0500", "EDT": "-0400", "CST": "-0600", "CDT": "-0500",
    "MST": "-0700", "MDT": "-0600", "PST": "-0800", "PDT": "-0700",
}


def parse_mail_date(text: Column) -> Column:
    """An RFC 2822 date (weekday optional, trailing comment ignored) as UTC.

    The text is normalised by one linear chain of replacements (obsolete zone
    names become offsets, missing seconds become ``:00``) and parsed once.
    """
    t = F.regexp_replace(text, r"\([^()]*\)\s*$", "")
    t = F.regexp_replace(t, r"^\s*[A-Za-z]{3},", "")
    t = F.trim(F.regexp_replace(t, r"\s+", " "))
    for name, offset in MAIL_ZONES.items():
        t = F.regexp_replace(t, rf"(?i) {name}$", f" {offset}")
    t = F.regexp_replace(t, r"^(.* \d{1,2}:\d{2}) ([+-]\d{4})$", "$1:00 $2")
    return parse_instant(t, "d MMM yyyy HH:mm:ss Z")
