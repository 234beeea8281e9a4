"""DuckDB SQL that states the result of the jobs expressible over the raw
input tables (each registered as a view under its table name). Each constant
lives beside the job it describes; this module gathers them by job name."""

from termlens.plans.academics import (
    CALENDAR_SPAN_SQL, DISTINCT_COURSES_SQL, GPA_BY_SEMESTER_SQL, IMPORTANT_DATES_SQL,
    PERIOD_COMPOSITION_SQL, TERM_GPA_SQL, TRANSCRIPT_SQL,
)
from termlens.plans.catalogs import BACKFILL_RUNTIMES_SQL
from termlens.plans.location import (
    DAILY_PLACES_SQL, HOME_VISITS_SQL, LABELLED_PINGS_SQL, PINGS_BY_DAY_SQL, PINGS_SQL, PLACES_SQL,
)
from termlens.sources.exports import VALIDATE_EXPORTS_SQL

REFERENCE_SQL = {
    "build_important_dates": IMPORTANT_DATES_SQL,
    "build_transcript": TRANSCRIPT_SQL,
    "term_gpa": TERM_GPA_SQL,
    "distinct_courses": DISTINCT_COURSES_SQL,
    "calendar_span": CALENDAR_SPAN_SQL,
    "period_composition": PERIOD_COMPOSITION_SQL,
    "gpa_by_semester": GPA_BY_SEMESTER_SQL,
    "build_places": PLACES_SQL,
    "ingest_location_history": PINGS_SQL,
    "load_location": LABELLED_PINGS_SQL,
    "daily_places": DAILY_PLACES_SQL,
    "home_visits": HOME_VISITS_SQL,
    "backfill_movie_runtimes": BACKFILL_RUNTIMES_SQL,
    "validate_exports": VALIDATE_EXPORTS_SQL,
    "write_pings_by_day": PINGS_BY_DAY_SQL,
}
