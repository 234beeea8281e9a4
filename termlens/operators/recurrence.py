"""Expand calendar events into occurrences.

Daily and weekly rules (FREQ, INTERVAL, BYDAY, WKST, COUNT, UNTIL) are expanded
natively: candidate day offsets are generated with ``sequence``, filtered and
sliced with higher-order functions, then exploded. Rules with any other part are
expanded by ``dateutil`` in an Arrow-batched pandas UDF that receives only those
rules. Rules are evaluated on the start already converted to UTC, so BYDAY names
UTC weekdays and the UTC time of day stays fixed across daylight-saving changes.
"""

from __future__ import annotations

import datetime as _dt

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, TimestampNTZType

from termlens.functions import bind
from termlens.functions.time import parse_wall_time

# Two-letter weekday codes of RFC 5545, Sunday first (index 0 is Sunday).
DAY_CODES = ["SU", "MO", "TU", "WE", "TH", "FR", "SA"]
NATIVE_PARTS = {"FREQ", "INTERVAL", "BYDAY", "WKST", "COUNT", "UNTIL"}
DEFAULT_HORIZON_DAYS = 730


FREQUENCIES = "SECONDLY|MINUTELY|HOURLY|DAILY|WEEKLY|MONTHLY|YEARLY"
DAY, NUMBER = f"(?:{'|'.join(DAY_CODES)})", r"[+-]?\d{1,4}"
#: What a part of a rule looks like.
RULE_PART = (rf"^(?:FREQ=(?:{FREQUENCIES})|(?:INTERVAL|COUNT)=\d{{1,9}}|UNTIL=\d{{8}}(?:T\d{{6}}Z?)?|WKST={DAY}"
             rf"|BYDAY=(?:{NUMBER})?{DAY}(?:,(?:{NUMBER})?{DAY})*"
             rf"|BY(?:SECOND|MINUTE|HOUR|MONTHDAY|YEARDAY|WEEKNO|MONTH|SETPOS|EASTER)={NUMBER}(?:,{NUMBER})*)$")


def clean_rule(rule: Column) -> Column:
    """A rule in upper case, without blanks and without separators at its ends."""
    return F.nullif(F.regexp_replace(F.upper(rule), r"\s+|^[\s;]+|[\s;]+$", ""), F.lit(""))


def is_readable_rule(rule: Column) -> Column:
    """Whether the rule names how often it repeats, and no part of it would have to be guessed."""
    return bind(lambda b: F.exists(b["parts"], lambda p: p.startswith("FREQ=")) & F.forall(b["parts"], lambda p: p.rlike(RULE_PART)),
                parts=F.split(clean_rule(rule), ";+"))


def _part(rule: Column, name: str) -> Column:
    return F.nullif(F.regexp_extract(rule, rf"(?:^|;){name}=([^;]*)", 1), F.lit(""))


def _day_index(code: Column) -> Column:
    return F.array_position(F.array(*[F.lit(c) for c in DAY_CODES]), F.upper(F.trim(code))) - 1


def _until(text: Column) -> Column:
    t = F.regexp_replace(text, "Z$", "")
    return F.when(F.length(t) == 8, parse_wall_time(t, "yyyyMMdd")).otherwise(
        parse_wall_time(F.substring(t, 1, 15), "yyyyMMdd'T'HHmmss"))


def is_native_rule(rule: Column) -> Column:
    names = F.transform(F.split(rule, ";"), lambda p: F.upper(F.get(F.split(p, "="), 0)))
    known = F.forall(names, lambda n: n.isin(*NATIVE_PARTS))
    byday_plain = F.coalesce(
        F.forall(F.split(_part(rule, "BYDAY"), ","), lambda c: F.trim(c).rlike("^[A-Za-z]{2}$")),
        F.lit(True))
    return known & _part(rule, "FREQ").isin("WEEKLY", "DAILY") & byday_plain


def native_starts(start: Column, rule: Column, horizon_days: int) -> Column:
    """Occurrence starts of a daily or weekly rule, in time order."""
    freq = _part(rule, "FREQ")
    count = _part(rule, "COUNT").try_cast("int")
    byday_text = _part(rule, "BYDAY")
    w0 = F.dayofweek(start) - 1
    interval = F.greatest(F.coalesce(_part(rule, "INTERVAL").try_cast("int"), F.lit(1)), F.lit(1))
    weekly = freq == "WEEKLY"
    k_until = F.floor(F.timestamp_diff("SECOND", start, _until(_part(rule, "UNTIL"))) / 86400)
    # Enough candidate days for COUNT occurrences: a week per occurrence when
    # BYDAY thins the days out, one interval per occurrence otherwise.
    k_count = F.when(weekly | byday_text.isNotNull(), count * 7 * interval + 7).otherwise(
        count * interval)
    wkst = F.coalesce(_day_index(_part(rule, "WKST")), F.lit(1))

    def expand(p):
        k_max = p["k_max"]
        off = (p["w0"] - p["wkst"] + 7) % 7
        weeks = F.sequence(F.lit(0), F.greatest(F.floor((k_max + off) / 7).cast("int"), F.lit(0)),
                           p["interval"])
        weekly_ks = F.array_sort(F.flatten(F.transform(
            weeks, lambda w: F.transform(p["bydays"],
                                         lambda b: w * 7 + (b - p["wkst"] + 7) % 7 - off))))
        daily_ks = F.filter(F.sequence(F.lit(0), F.greatest(k_max, F.lit(0)), p["interval"]),
                            lambda k: ~p["byday_given"]
                            | F.array_contains(p["bydays"], (p["w0"] + k) % 7))
        ks = F.filter(F.when(p["weekly"], weekly_ks).otherwise(daily_ks),
                      lambda k: (k >= 0) & (k <= k_max))
        ks = F.when(p["count"].isNotNull(),
                    F.slice(ks, 1, F.greatest(p["count"], F.lit(0)))).otherwise(ks)
        return F.transform(ks, lambda k: F.timestamp_add("DAY", k, p["start"]))

    return bind(
        expand,
        start=start, w0=w0, wkst=wkst, interval=interval, count=count, weekly=weekly,
        byday_given=byday_text.isNotNull(),
        bydays=F.when(byday_text.isNull(), F.array(w0)).otherwise(
            F.array_distinct(F.transform(F.split(byday_text, ","), _day_index))),
        k_max=F.coalesce(F.least(k_until, k_count), k_until, k_count,
                         F.lit(horizon_days)).cast("int"),
    )


@F.pandas_udf(ArrayType(TimestampNTZType()))
def _general_occurrences(start: pd.Series, rule: pd.Series, horizon: pd.Series) -> pd.Series:
    from dateutil.rrule import rrulestr

    out = []
    for s, r, h in zip(start, rule, horizon):
        if r is None or pd.isna(s):
            out.append(None)
            continue
        s = pd.Timestamp(s).to_pydatetime().replace(tzinfo=None)
        text = r.upper()
        try:
            rr = rrulestr("RRULE:" + r, dtstart=s, ignoretz=True)
            if "COUNT=" in text or "UNTIL=" in text:
                occ = list(rr)
            else:
                occ = rr.between(s, s + _dt.timedelta(days=int(h)), inc=True)
        except Exception:
            occ = []
        out.append([o for o in occ if o >= s])
    return pd.Series(out)


def expand_recurrences(events: DataFrame, horizon_days: int = DEFAULT_HORIZON_DAYS) -> DataFrame:
    """One row per occurrence; ``occurrence_no`` counts from 1 in time order.

    An event without a rule has one occurrence at its start. A start that does
    not fit the rule is not itself an occurrence. EXDATE, RDATE and overrides
    are ignored. Rules with neither COUNT nor UNTIL stop ``horizon_days`` after
    the start. Each occurrence lasts as long as the event.
    """
    rule = F.col("rrule")
    events = events.withColumn("rrule", clean_rule(rule))
    native = rule.isNull() | is_native_rule(rule)
    starts_native = F.when(rule.isNull(), F.array(F.col("start"))).otherwise(
        native_starts(F.col("start"), rule, horizon_days))
    general = _general_occurrences(F.col("start"), F.when(~native, rule), F.lit(horizon_days))
    starts = F.when(native, starts_native).otherwise(general)
    occ = events.select("person_id", "file_id", "event_no", "summary", "start", "end",
                        starts.alias("occ"))
    length = F.timestamp_diff("MICROSECOND", F.col("start"), F.col("end"))
    # The outer form, since Spark tests beforehand whether there is anything to explode, and expands the rule again for that.
    ex = occ.select("person_id", "file_id", "event_no", "summary", length.alias("length"),
                    F.posexplode_outer("occ").alias("pos", "occ_start")).where(F.col("pos").isNotNull())
    return ex.select(
        "person_id", "file_id", "event_no", (F.col("pos") + 1).cast("int").alias("occurrence_no"),
        "summary", F.col("occ_start").alias("start"),
        F.timestamp_add("MICROSECOND", F.col("length"), F.col("occ_start")).alias("end"),
    )
