"""Interval joins: facts to the periods that contain them.

A plain ``ts BETWEEN start AND end`` join has no equality key, which Spark can
only run as a nested-loop join. Both joins here add a bucket key: the period
(or meeting) is exploded into the buckets it overlaps and joined on
``(person_id, bucket)`` with the range test as a residual. A fact lies in
exactly one bucket, so no pair is produced twice, and a person with many facts
is spread over many keys instead of one hot key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termlens.functions.time import whole_seconds


PERIOD_COLUMNS = ("term", "semester", "period")


def _month(ts: Column) -> Column:
    return F.trunc(F.to_date(ts), "month")


def period_buckets(periods: DataFrame) -> DataFrame:
    """Each period once per calendar month it overlaps, keyed ``(person_id, bucket)``."""
    ok = periods.where(F.col("start").isNotNull() & F.col("end").isNotNull()
                       & (F.col("start") <= F.col("end")))
    return ok.select(
        "*",
        F.explode(F.sequence(_month(F.col("start")), _month(F.col("end")),
                             F.expr("INTERVAL 1 MONTH"))).alias("bucket"))


def assign_period(facts: DataFrame, periods: DataFrame, ts: str,
                  keep: tuple[str, ...] = ("term", "semester")) -> DataFrame:
    """Left interval join of facts to the person's periods.

    A fact matches every period with ``start <= t <= end``, ``t`` being its time
    cut to whole seconds, once per match; a fact in no period keeps one row with
    NULL in the ``keep`` columns. ``periods`` needs ``person_id, start, end``.
    The bound columns come back as ``period_start`` and ``period_end``.
    """
    # The period side always carries the same columns, so every view that joins
    # the same periods shares one build side (Spark reuses the exchange).
    carried = [c for c in PERIOD_COLUMNS if c in periods.columns]
    p = period_buckets(periods).select(
        F.col("person_id").alias("_p_person"), F.col("bucket").alias("_p_bucket"),
        F.col("start").alias("period_start"), F.col("end").alias("period_end"),
        *[F.col(c) for c in carried])
    t = whole_seconds(F.col(ts))
    f = facts.withColumn("_t", t).withColumn("_bucket", _month(F.col("_t")))
    cond = ((f["person_id"] == p["_p_person"]) & (f["_bucket"] == p["_p_bucket"])
            & (f["_t"] >= p["period_start"]) & (f["_t"] <= p["period_end"]))
    unused = [c for c in carried if c not in keep]
    return f.join(p, cond, "left").drop("_t", "_bucket", "_p_person", "_p_bucket", *unused)


def meeting_days(meetings: DataFrame) -> DataFrame:
    """Each meeting once per UTC day it touches, keyed ``(person_id, day)``."""
    ok = meetings.where(F.col("start").isNotNull() & F.col("end").isNotNull()
                        & (F.col("start") <= F.col("end")))
    return ok.select("*", F.explode(F.sequence(F.to_date("start"), F.to_date("end"))).alias("day"))


def points_in_meetings(points: DataFrame, meetings: DataFrame, ts: str) -> DataFrame:
    """Inner interval join: every (point, meeting) of one person with
    ``start <= t <= end``, ``t`` being the point's time cut to whole seconds."""
    m = meeting_days(meetings).withColumnRenamed("person_id", "_m_person").withColumnRenamed(
        "day", "_m_day")
    pt = points.where(F.col(ts).isNotNull()).withColumn("_t", whole_seconds(F.col(ts)))
    pt = pt.withColumn("_day", F.to_date("_t"))
    cond = ((pt["person_id"] == m["_m_person"]) & (pt["_day"] == m["_m_day"])
            & (pt["_t"] >= m["start"]) & (pt["_t"] <= m["end"]))
    return pt.join(m, cond, "inner").drop("_t", "_day", "_m_person", "_m_day")
