"""The per-term profile and the statistics computed over it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termlens.operators.stats import (
    correlation_pairs, linear_fit, mean_with_interval, minmax_scale, within_group_fit, zscore,
)

PROFILE_COLUMNS = [
    "person_id", "term", "gpa", "semester", "interviews", "academic_hours", "class_hours",
    "avg_lec_len", "tut_hours", "lab_hours", "length_days", "coffee_spend", "coffee_events",
    "attendance", "days_at_home", "hours_watched", "movie_count", "shows_count", "average_runtime",
]
# Measures correlated pairwise within each person's profile.
CORRELATED = ["semester", "gpa", "interviews", "academic_hours", "class_hours", "avg_lec_len",
              "tut_hours", "lab_hours", "length_days", "coffee_events", "attendance",
              "days_at_home", "hours_watched"]
# Headline measures scaled per person, with their reported names.
HEADLINE = {"gpa": "gpa", "interviews": "interviews", "coffee_events": "coffee_purchases",
            "hours_watched": "netflix_hours_watched"}
# Measures summarised across people per semester.
COHORT_MEASURES = ["gpa", "interviews", "class_hours", "coffee_events", "attendance",
                   "days_at_home", "hours_watched"]


def term_profile(gpa, interviews, hours, coffee, attendance, home, consumption) -> DataFrame:
    """GPA terms left-joined to interviews on (person, term), taking its
    semester, then to the other term views on (person, term, semester) with
    ordinary equality, so a NULL semester matches nothing."""
    p = gpa.join(interviews, ["person_id", "term"], "left")
    keys = ["person_id", "term", "semester"]
    for view in (hours, coffee, attendance, home, consumption):
        p = p.join(view, keys, "left")
    return p.select(*PROFILE_COLUMNS)


def profile_correlations(profile: DataFrame) -> DataFrame:
    return correlation_pairs(profile, "person_id", CORRELATED)


# Relationships fitted on the term profile, as (y, x).
PROFILE_FITS = [("hours_watched", "gpa"), ("gpa", "coffee_events"), ("gpa", "class_hours"),
                ("gpa", "interviews")]


def term_trends(attendance: DataFrame, gpa_series: DataFrame, profile: DataFrame) -> DataFrame:
    """Least-squares lines per person for the six plotted relationships.

    The four fits on the term profile are one aggregation over profile rows
    unpivoted into (relationship, y, x) triples, so the profile is read once.
    """
    pairs = profile.select("person_id", F.inline(F.array(*[
        F.struct(F.lit(y).alias("y"), F.lit(x).alias("x"),
                 F.col(y).cast("double").alias("yv"), F.col(x).cast("double").alias("xv"))
        for y, x in PROFILE_FITS])))
    parts = [
        linear_fit(attendance.where(F.col("semester").isNotNull())
                   .select("person_id", F.lit("attendance").alias("y"),
                           F.lit("semester").alias("x"), F.col("attendance").alias("yv"),
                           F.col("semester").alias("xv")), ["person_id", "y", "x"], "yv", "xv"),
        linear_fit(gpa_series.select("person_id", F.lit("gpa").alias("y"),
                                     F.lit("semester").alias("x"), F.col("gpa").alias("yv"),
                                     F.col("semester_no").alias("xv")),
                   ["person_id", "y", "x"], "yv", "xv"),
        linear_fit(pairs, ["person_id", "y", "x"], "yv", "xv"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("person_id", "y", "x", "n", "slope", "intercept", "r2")


# Measures that a term's GPA is explained by.
GPA_DRIVERS = ["interviews", "class_hours", "coffee_events", "hours_watched"]


def gpa_drivers(profile: DataFrame) -> DataFrame:
    """How a term's GPA moves with each measure, over all people at once. Every
    person has a constant, so only changes within a person count."""
    return within_group_fit(profile, "person_id", "gpa", GPA_DRIVERS).withColumnRenamed("groups", "people")


def profile_minmax(profile: DataFrame) -> DataFrame:
    return profile.select("person_id", "term", "semester",
                          *minmax_scale(profile, "person_id", HEADLINE))


def profile_zscores(scaled: DataFrame) -> DataFrame:
    return scaled.select("person_id", "term", "semester",
                         *zscore(scaled, "person_id", list(HEADLINE.values())))


def cohort_semester_profile(profile: DataFrame, measures=COHORT_MEASURES) -> DataFrame:
    """Across people: mean and spread of each headline measure per semester."""
    rows = profile.where(F.col("semester") > 0)
    long = rows.select("person_id", "semester", F.inline(F.array(*[
        F.struct(F.lit(m).alias("measure"), F.col(m).cast("double").alias("value"))
        for m in measures])))
    long = long.where(F.col("value").isNotNull())
    g = long.groupBy("semester", "measure").agg(
        F.count_distinct("person_id").alias("people"), F.count("value").alias("n"),
        F.avg("value").alias("mean"), F.stddev_samp("value").alias("_sd"))
    return g.select("semester", "measure", "people", "n", "mean",
                    F.when(F.col("n") >= 2, F.col("_sd")).alias("sd"))


def metric_by_semester(view: DataFrame, metric: str, where=None) -> DataFrame:
    """Mean of a term measure per person and semester with a 95% normal interval."""
    rows = view if where is None else view.where(where)
    return mean_with_interval(rows, ["person_id", "semester"], metric)
