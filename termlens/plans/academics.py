"""Academic tables and measures: periods, transcript, schedule, mail and the
per-term workload, grade and interview views."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from termlens.functions.time import day_end, day_start, minutes_between, parse_date, whole_days
from termlens.operators.dedup import keep_first
from termlens.operators.intervals import assign_period

# Summaries containing any of these strings are not course meetings.
DEFAULT_EXCLUDE = ("PSYCH 256",)
# Meeting types counted as classes, and all types counted as academic hours.
CLASS_TYPES = ("LEC", "PRJ", "SEM")
ACADEMIC_TYPES = ("LEC", "PRJ", "SEM", "TUT", "LAB")
# Subject of a co-op interview invitation (compared ignoring case).
INTERVIEW_SUBJECT = "uW Pick Interview Slot"
WORK_PERIOD = "coop"


def important_dates(term_periods: DataFrame) -> DataFrame:
    """Every period widened to a closed range, 00:00:00 on its first day to
    23:59:59 on its last; invalid dates give NULL bounds."""
    return term_periods.select(
        "person_id", "term", "semester", "period",
        day_start(parse_date(F.col("start"))).alias("start"),
        day_end(parse_date(F.col("end"))).alias("end"),
    )


def transcript(transcript_rows: DataFrame) -> DataFrame:
    return transcript_rows.select("person_id", "term", "course", "grade", "in_gpa")


def schedule(occurrences: DataFrame, exclude=DEFAULT_EXCLUDE) -> DataFrame:
    """Course meetings from calendar occurrences.

    Summaries with an excluded string, or with fewer than three tokens after
    ``' - '`` becomes a space and the text is split on single spaces, are
    dropped. Per person the first row of each ``(course, start)`` is kept,
    first meaning lowest file, event and occurrence number.
    """
    s = F.col("summary")
    keep = F.lit(True)
    for x in exclude:
        keep = keep & ~s.contains(x)
    tokens = F.split(F.replace(s, F.lit(" - "), F.lit(" ")), " ")
    rows = occurrences.withColumn("_tok", tokens).where(keep & (F.size("_tok") >= 3))
    t = F.col("_tok")
    meetings = rows.select(
        "person_id",
        F.concat_ws(" ", F.get(t, 0), F.get(t, 1)).alias("course"),
        F.upper(F.get(t, 0)).alias("faculty"),
        F.upper(F.get(t, 2)).alias("type"),
        "start", "end",
        minutes_between(F.col("start"), F.col("end")).alias("duration"),
        "file_id", "event_no", "occurrence_no",
    )
    first = keep_first(meetings, ["person_id", "course", "start"],
                       ["file_id", "event_no", "occurrence_no"])
    return first.select("person_id", "course", "faculty", "type", "start", "end", "duration")


def email(headers: DataFrame) -> DataFrame:
    """One row per person and distinct ``(date, subject)``, the first by file and message."""
    first = keep_first(headers.select("person_id", "date", "subject", "from", "file_id", "msg_no"),
                       ["person_id", "date", "subject"], ["file_id", "msg_no"])
    return first.select("person_id", "date", "from", "subject")


def term_gpa(transcript_df: DataFrame) -> DataFrame:
    """Unweighted mean grade per person and term over courses counted in the average."""
    return (transcript_df.where(F.col("in_gpa") == 1)
            .groupBy("person_id", "term").agg(F.avg("grade").alias("gpa")))


def class_hours(schedule_df: DataFrame, dates: DataFrame) -> DataFrame:
    """Scheduled hours per person and term; each hours column is NULL, not 0,
    when no meeting of its types exists. ``length_days`` spans the smallest
    matched period start to the smallest matched period end."""
    m = assign_period(schedule_df, dates, "start")
    t, d = F.col("type"), F.col("duration")
    return m.groupBy("person_id", "term", "semester").agg(
        (F.sum(F.when(t.isin(*ACADEMIC_TYPES), d)) / 60).alias("academic_hours"),
        (F.sum(F.when(t.isin(*CLASS_TYPES), d)) / 60).alias("class_hours"),
        (F.avg(F.when(t.isin(*CLASS_TYPES), d)) / 60).alias("avg_lec_len"),
        (F.sum(F.when(t == "TUT", d)) / 60).alias("tut_hours"),
        (F.sum(F.when(t == "LAB", d)) / 60).alias("lab_hours"),
        F.datediff(F.min("period_end"), F.min("period_start")).cast("int").alias("length_days"),
    )


def interview_counts(email_df: DataFrame, dates: DataFrame,
                     subject: str = INTERVIEW_SUBJECT) -> DataFrame:
    """Invitation mails per person and non-work term; 0 for terms with none."""
    periods = dates.where(F.lower(F.col("period")) != WORK_PERIOD)
    mails = email_df.where(F.lower(F.col("subject")) == subject.lower()).select(
        "person_id", F.col("date").alias("_mail_date"), F.lit(1).alias("_hit"))
    matched = assign_period(mails, periods, "_mail_date", keep=("term", "semester", "period"))
    hits = (matched.where(F.col("period_start").isNotNull())
            .groupBy("person_id", "term", "semester").agg(F.count("_hit").alias("_n")))
    terms = periods.select("person_id", "term", "semester").distinct()
    keys = ["person_id", "term", "semester"]
    j = terms.join(hits, [terms[k].eqNullSafe(hits[k]) for k in keys], "left")
    return j.select(*[terms[k] for k in keys],
                    F.coalesce(hits["_n"], F.lit(0)).cast("bigint").alias("interviews"))


def total_academic_hours(hours: DataFrame) -> DataFrame:
    return hours.groupBy("person_id").agg(F.sum("academic_hours").alias("total_hours"))


def distinct_courses(transcript_df: DataFrame) -> DataFrame:
    return transcript_df.groupBy("person_id").agg(F.count_distinct("course").alias("courses"))


def calendar_span(dates: DataFrame) -> DataFrame:
    """Whole days from each person's earliest period start to the latest end."""
    g = dates.groupBy("person_id").agg(F.min("start").alias("_lo"), F.max("end").alias("_hi"))
    return g.where(F.col("_lo").isNotNull() | F.col("_hi").isNotNull()).select(
        "person_id", whole_days(F.col("_lo"), F.col("_hi")).cast("int").alias("span_days"))


def period_composition(dates: DataFrame) -> DataFrame:
    """Days per period kind (class and exam counted together as academic),
    plus an ``off`` row holding the rest of the calendar span."""
    kind = F.when(F.col("period").isin("class", "exam"), F.lit("academic")).otherwise(F.col("period"))
    per_term = (dates.withColumn("_kind", kind)
                .groupBy("person_id", "term", "_kind")
                .agg(whole_days(F.min("start"), F.max("end")).alias("_days")))
    by_kind = per_term.groupBy("person_id", F.col("_kind").alias("period")).agg(
        F.sum("_days").cast("bigint").alias("days"))
    used = by_kind.groupBy("person_id").agg(F.sum("days").alias("_used"))
    span = calendar_span(dates)
    off = span.join(used, "person_id", "left").select(
        "person_id", F.lit("off").alias("period"),
        (F.col("span_days") - F.coalesce(F.col("_used"), F.lit(0))).cast("bigint").alias("days"))
    return by_kind.unionByName(off)


def weekly_class_load(hours: DataFrame) -> DataFrame:
    """Hours per week of classes, tutorials and labs for numbered semesters."""
    weeks = F.col("length_days") / F.lit(7.0)
    rows = hours.where(F.col("semester").isNotNull())
    return rows.select(
        "person_id", "term", "semester",
        *[F.when(F.col("length_days") != 0, F.try_divide(F.col(h), weeks)).alias(o)
          for h, o in (("class_hours", "class_per_week"), ("tut_hours", "tut_per_week"),
                       ("lab_hours", "lab_per_week"))])


def peak_weekly_load(load: DataFrame) -> DataFrame:
    """Each person's largest weekly load; ties go to the smallest semester, then term."""
    parts = [F.col(c) for c in ("class_per_week", "tut_per_week", "lab_per_week")]
    any_part = F.coalesce(*parts).isNotNull()
    total = F.when(any_part, sum(F.coalesce(p, F.lit(0.0)) for p in parts))
    rows = load.withColumn("_load", total).where(F.col("_load").isNotNull())
    best = rows.groupBy("person_id").agg(F.min_by(
        F.struct("term", "semester", "_load"),
        F.struct((-F.col("_load")).alias("a"), F.col("semester").alias("b"),
                 F.col("term").alias("c"))).alias("_b"))
    return best.select("person_id", F.col("_b.term").alias("term"),
                       F.col("_b.semester").alias("semester"),
                       F.col("_b._load").alias("hours_per_week"))


def gpa_by_semester(gpa: DataFrame, dates: DataFrame) -> DataFrame:
    """GPA terms numbered 1..n per person by their earliest period start;
    terms without periods come last, by term text."""
    first = dates.groupBy("person_id", "term").agg(F.min("start").alias("_first"))
    j = gpa.join(first, ["person_id", "term"], "left")
    w = Window.partitionBy("person_id").orderBy(F.asc_nulls_last("_first"), F.asc("term"))
    return j.select("person_id", "term", F.row_number().over(w).cast("int").alias("semester_no"),
                    "gpa")


# Reference SQL (DuckDB, over the raw input tables) for the jobs above.
_DATES_CTE = """
WITH important_dates AS (
  SELECT person_id, term, semester, period,
         CASE WHEN regexp_full_match(start, '\\d{4}-\\d{2}-\\d{2}')
              THEN CAST(TRY_CAST(start AS DATE) AS TIMESTAMP) END AS start,
         CASE WHEN regexp_full_match("end", '\\d{4}-\\d{2}-\\d{2}')
              THEN CAST(TRY_CAST("end" AS DATE) AS TIMESTAMP) + INTERVAL 86399 SECOND END AS "end"
  FROM term_periods)
"""

IMPORTANT_DATES_SQL = _DATES_CTE + "SELECT * FROM important_dates"

TRANSCRIPT_SQL = "SELECT person_id, term, course, grade, in_gpa FROM transcript_rows"

TERM_GPA_SQL = """
SELECT person_id, term, avg(grade) AS gpa
FROM transcript_rows WHERE in_gpa = 1 GROUP BY person_id, term
"""

DISTINCT_COURSES_SQL = """
SELECT person_id, count(DISTINCT course) AS courses FROM transcript_rows GROUP BY person_id
"""

CALENDAR_SPAN_SQL = _DATES_CTE + """
SELECT person_id, CAST(floor(epoch(max("end") - min(start)) / 86400) AS INTEGER) AS span_days
FROM important_dates GROUP BY person_id
HAVING min(start) IS NOT NULL OR max("end") IS NOT NULL
"""

PERIOD_COMPOSITION_SQL = _DATES_CTE + """
, per_term AS (
  SELECT person_id, term,
         CASE WHEN period IN ('class', 'exam') THEN 'academic' ELSE period END AS period,
         floor(epoch(max("end") - min(start)) / 86400) AS days
  FROM important_dates GROUP BY ALL),
by_kind AS (SELECT person_id, period, CAST(sum(days) AS BIGINT) AS days FROM per_term GROUP BY ALL),
span AS (
  SELECT person_id, floor(epoch(max("end") - min(start)) / 86400) AS span_days
  FROM important_dates GROUP BY person_id
  HAVING min(start) IS NOT NULL OR max("end") IS NOT NULL)
SELECT * FROM by_kind
UNION ALL
SELECT s.person_id, 'off', CAST(s.span_days - coalesce(u.used, 0) AS BIGINT)
FROM span s LEFT JOIN (SELECT person_id, sum(days) AS used FROM by_kind GROUP BY ALL) u
  USING (person_id)
"""

GPA_BY_SEMESTER_SQL = _DATES_CTE + """
, gpa AS (SELECT person_id, term, avg(grade) AS gpa
          FROM transcript_rows WHERE in_gpa = 1 GROUP BY ALL),
first AS (SELECT person_id, term, min(start) AS first_start FROM important_dates GROUP BY ALL)
SELECT g.person_id, g.term,
       CAST(row_number() OVER (PARTITION BY g.person_id
                               ORDER BY f.first_start ASC NULLS LAST, g.term) AS INTEGER)
         AS semester_no,
       g.gpa
FROM gpa g LEFT JOIN first f USING (person_id, term)
"""
