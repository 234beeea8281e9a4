"""One entry point per job, each taking ``(spark, root)``: ``root`` is the
folder holding the input tables as ``<name>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termlens.operators import visits
from termlens.plans import academics, finance, location, media, profile
from termlens.plans.catalogs import backfill_runtimes
from termlens.plans.loads import parsed_model
from termlens.plans.model import ActivityModel
from termlens.sinks import TableStore
from termlens.sources.ledger import LEDGER_LINE_COLUMNS


def _m(spark: SparkSession, root: str) -> ActivityModel:
    return ActivityModel(spark, root)


def _parsed(spark: SparkSession, root: str) -> ActivityModel:
    """For jobs on several kinds of export: each export is parsed once, into the shared folder."""
    return parsed_model(TableStore.for_inputs(spark, root), root)


# Exports and academics
def validate_exports(spark: SparkSession, root: str) -> DataFrame:
    return _m(spark, root).verdicts


def ingest_calendar_events(spark, root):
    return _m(spark, root).calendar_events


def expand_calendar_events(spark, root):
    return _m(spark, root).occurrences


def build_schedule(spark, root):
    return _m(spark, root).schedule


def build_important_dates(spark, root):
    return _m(spark, root).important_dates


def build_transcript(spark, root):
    return _m(spark, root).transcript


def ingest_mail_headers(spark, root):
    return _m(spark, root).mail_headers


def build_email(spark, root):
    return _m(spark, root).email


def term_gpa(spark, root):
    return _m(spark, root).term_gpa


def class_hours(spark, root):
    return _m(spark, root).class_hours


def interview_counts(spark, root):
    return _m(spark, root).interview_counts


def total_academic_hours(spark, root):
    return academics.total_academic_hours(_m(spark, root).class_hours)


def distinct_courses(spark, root):
    return academics.distinct_courses(_m(spark, root).transcript)


def calendar_span(spark, root):
    return academics.calendar_span(_m(spark, root).important_dates)


def period_composition(spark, root):
    return academics.period_composition(_m(spark, root).important_dates)


def weekly_class_load(spark, root):
    return _m(spark, root).weekly_class_load


def peak_weekly_load(spark, root):
    return academics.peak_weekly_load(_m(spark, root).weekly_class_load)


def gpa_by_semester(spark, root):
    return _m(spark, root).gpa_by_semester


# Location
def ingest_location_history(spark, root):
    return _m(spark, root).pings


def build_places(spark, root):
    return _m(spark, root).places


def label_pings(spark, root):
    return _m(spark, root).location


def pings_during_classes(spark, root):
    return _m(spark, root).pings_during_classes


def event_attendance(spark, root):
    return _m(spark, root).event_attendance


def term_attendance(spark, root):
    return _m(spark, root).term_attendance


def daily_places(spark, root):
    return _m(spark, root).daily_places


def home_visits(spark, root):
    return _m(spark, root).home_visits


def course_attendance(spark, root):
    m = _m(spark, root)
    return location.course_attendance(m.transcript, m.pings_during_classes, m.important_dates)


def place_visits(spark, root, max_gap_hours: float = 12):
    return visits.place_visits(_m(spark, root).location, max_gap_hours)


def suggest_places(spark, root, min_days: int = 10):
    return visits.suggest_places(_m(spark, root).location, min_days)


def attendance_by_weekday(spark, root):
    return location.attendance_by_weekday(_m(spark, root).event_attendance)


def bootstrap_weekday_attendance(spark, root):
    return location.bootstrap_weekday_attendance(_m(spark, root).event_attendance)


# Finance
def ingest_ledger_lines(spark, root):
    return _m(spark, root).ledger_lines.select(*LEDGER_LINE_COLUMNS)


def collapse_ledger_transactions(spark, root):
    return _m(spark, root).ledger_transactions


def ingest_card_statements(spark, root):
    return _m(spark, root).card_rows


def classify_card_transactions(spark, root):
    return _m(spark, root).card_transactions


def categorize_coffee(spark, root):
    return finance.coffee_updates(_m(spark, root).finance_rows)


def finances(spark, root):
    return _m(spark, root).finances


def coffee_spend(spark, root):
    return _m(spark, root).coffee_spend


def coffee_purchases_by_weekday(spark, root):
    return finance.coffee_purchases_by_weekday(_m(spark, root).finances)


def weekday_spend_by_category(spark, root):
    return finance.weekday_spend(_m(spark, root).finances)


def monday_coffee_uplift(spark, root, day: int = 2):
    return finance.weekday_uplift(_m(spark, root).finances, day)


def coffee_events_by_semester(spark, root):
    cs = _m(spark, root).coffee_spend
    return profile.metric_by_semester(cs, "coffee_events", F.col("semester").isNotNull())


def interviews_by_semester(spark, root, max_semester: int = 6):
    ic = _m(spark, root).interview_counts
    return profile.metric_by_semester(
        ic, "interviews", F.col("semester").isNotNull() & (F.col("semester") <= max_semester))


# Media
def ingest_viewing_pages(spark, root):
    return _m(spark, root).viewing_pages


def ingest_watch_history(spark, root):
    return _m(spark, root).watch_history


def media_table(spark, root):
    return _parsed(spark, root).media


def media_consumption(spark, root):
    return _parsed(spark, root).media_consumption


def term_screen_time_by_service(spark, root):
    m = _parsed(spark, root)
    return media.screen_time_by_service(m.timed_viewings, m.important_dates)


def media_by_weekday(spark, root):
    return media.media_by_weekday(_parsed(spark, root).media)


def hours_watched_by_semester(spark, root):
    mc = _parsed(spark, root).media_consumption
    return profile.metric_by_semester(mc, "hours_watched", F.col("semester") > 0)


def preview_media_consumption(spark, root, n: int = 5):
    return media.preview_consumption(_parsed(spark, root).media_consumption, n)


def refresh_series_catalog(spark, root):
    return _m(spark, root).series_catalog


def refresh_movie_catalog(spark, root):
    return _m(spark, root).movie_catalog


def backfill_movie_runtimes(spark, root):
    m = _m(spark, root)
    return backfill_runtimes(m.inputs["movie_runtimes"], m.inputs["title_lookups"])


# Profile and statistics
def term_profile(spark, root):
    return _parsed(spark, root).term_profile


def profile_correlations(spark, root):
    return profile.profile_correlations(_parsed(spark, root).term_profile)


def term_trends(spark, root):
    m = _parsed(spark, root)
    return profile.term_trends(m.term_attendance, m.gpa_by_semester, m.term_profile)


def gpa_drivers(spark, root):
    return profile.gpa_drivers(_parsed(spark, root).term_profile)


def profile_minmax(spark, root):
    return _parsed(spark, root).profile_minmax


def profile_zscores(spark, root):
    return profile.profile_zscores(_parsed(spark, root).profile_minmax)


def cohort_semester_profile(spark, root):
    return profile.cohort_semester_profile(_parsed(spark, root).term_profile)
