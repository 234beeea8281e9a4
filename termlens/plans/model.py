"""All derived tables over one folder of input tables.

``ActivityModel`` builds each derived DataFrame once and hands the same object
to every job that needs it, so a job such as the term profile is one plan in
which Spark can reuse shared scans and exchanges.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from termlens.operators.recurrence import DEFAULT_HORIZON_DAYS, expand_recurrences
from termlens.plans import academics, catalogs, finance, location, media, profile
from termlens.session import dealt_out
from termlens.sources.exports import validate_exports
from termlens.sources.location import geofences, location_history
from termlens.sources.parsed import PARSERS, ParsedExports
from termlens.sources.tables import Inputs
from pyspark.sql import functions as F


class ActivityModel:
    """Derived tables of the inputs below ``root``, built lazily and once.

    With ``parsed``, the rows of export files come from there instead of being
    parsed in each plan that needs them.
    """

    def __init__(self, spark: SparkSession, root: str, horizon_days: int = DEFAULT_HORIZON_DAYS,
                 inputs: Inputs | None = None, parsed: ParsedExports | None = None):
        self.spark = spark
        self.root = root
        self.inputs = inputs or Inputs(spark, root)
        self.horizon_days = horizon_days
        self.parsed = parsed
        self.validated_for: set[str] = set()  # stores that have the rejected files

    # Exports
    @cached_property
    def files(self) -> DataFrame:
        # Parsing costs far more than moving the text, so files are dealt out evenly, large ones included.
        return dealt_out(self.inputs["export_files"], "file_id")

    @cached_property
    def verdicts(self) -> DataFrame:
        return validate_exports(self.files) if self.parsed is None else self.parsed.verdicts

    def export_rows(self, kind: str) -> DataFrame:
        return PARSERS[kind](self.files) if self.parsed is None else self.parsed.rows(kind)

    # Academics
    @cached_property
    def calendar_events(self) -> DataFrame:
        return self.export_rows("calendar")

    @cached_property
    def occurrences(self) -> DataFrame:
        usable = self.calendar_events.where(F.col("reject_reason").isNull())
        return expand_recurrences(usable, self.horizon_days)

    @cached_property
    def schedule(self) -> DataFrame:
        return academics.schedule(self.occurrences)

    @cached_property
    def important_dates(self) -> DataFrame:
        return academics.important_dates(self.inputs["term_periods"])

    @cached_property
    def transcript(self) -> DataFrame:
        return academics.transcript(self.inputs["transcript_rows"])

    @cached_property
    def mail_headers(self) -> DataFrame:
        return self.export_rows("mailbox")

    @cached_property
    def email(self) -> DataFrame:
        return academics.email(self.mail_headers)

    @cached_property
    def term_gpa(self) -> DataFrame:
        return academics.term_gpa(self.transcript)

    @cached_property
    def class_hours(self) -> DataFrame:
        return academics.class_hours(self.schedule, self.important_dates)

    @cached_property
    def interview_counts(self) -> DataFrame:
        return academics.interview_counts(self.email, self.important_dates)

    @cached_property
    def weekly_class_load(self) -> DataFrame:
        return academics.weekly_class_load(self.class_hours)

    @cached_property
    def gpa_by_semester(self) -> DataFrame:
        return academics.gpa_by_semester(self.term_gpa, self.important_dates)

    # Location
    @cached_property
    def pings(self) -> DataFrame:
        return location_history(self.inputs["location_pings"])

    @cached_property
    def places(self) -> DataFrame:
        return geofences(self.inputs["places"])

    @cached_property
    def location(self) -> DataFrame:
        return location.location(self.pings, self.places)

    @cached_property
    def pings_during_classes(self) -> DataFrame:
        return location.pings_during_classes(self.pings, self.schedule)

    @cached_property
    def event_attendance(self) -> DataFrame:
        return location.event_attendance(self.pings_during_classes)

    @cached_property
    def term_attendance(self) -> DataFrame:
        return location.term_attendance(self.event_attendance, self.important_dates)

    @cached_property
    def daily_places(self) -> DataFrame:
        return location.daily_places(self.location)

    @cached_property
    def home_visits(self) -> DataFrame:
        return location.home_visits(self.daily_places, self.important_dates)

    # Finance
    @cached_property
    def ledger_lines(self) -> DataFrame:
        return self.export_rows("ledger")

    @cached_property
    def ledger_transactions(self) -> DataFrame:
        return finance.collapse_transactions(self.ledger_lines)

    @cached_property
    def card_rows(self) -> DataFrame:
        return self.export_rows("card_statement")

    @cached_property
    def card_transactions(self) -> DataFrame:
        return finance.classify_card(self.card_rows)

    @cached_property
    def finance_rows(self) -> DataFrame:
        return finance.finance_rows(self.ledger_transactions, self.card_transactions)

    @cached_property
    def finances(self) -> DataFrame:
        return finance.finances(self.finance_rows)

    @cached_property
    def coffee_spend(self) -> DataFrame:
        return finance.coffee_spend(self.finances, self.important_dates)

    # Media
    @cached_property
    def viewing_pages(self) -> DataFrame:
        return self.export_rows("viewing_page")

    @cached_property
    def watch_history(self) -> DataFrame:
        return media.watch_history(self.export_rows("watch_history"))

    @cached_property
    def viewings(self) -> DataFrame:
        return media.viewings(self.viewing_pages, self.watch_history)

    @cached_property
    def media(self) -> DataFrame:
        return media.media(self.viewings, self.inputs["movie_runtimes"],
                           self.inputs["series_runtimes"])

    @cached_property
    def timed_viewings(self) -> DataFrame:
        return media.timed_viewings(self.viewings, self.inputs["movie_runtimes"], self.inputs["series_runtimes"])

    @cached_property
    def media_consumption(self) -> DataFrame:
        return media.media_consumption(self.media, self.important_dates)

    @cached_property
    def series_catalog(self) -> DataFrame:
        return catalogs.refresh_series(self.viewing_pages, self.inputs["series_runtimes"])

    @cached_property
    def movie_catalog(self) -> DataFrame:
        return catalogs.refresh_movies(self.viewing_pages, self.inputs["movie_runtimes"])

    # Profile
    @cached_property
    def term_profile(self) -> DataFrame:
        return profile.term_profile(self.term_gpa, self.interview_counts, self.class_hours,
                                    self.coffee_spend, self.term_attendance, self.home_visits,
                                    self.media_consumption)

    @cached_property
    def profile_minmax(self) -> DataFrame:
        return profile.profile_minmax(self.term_profile)

    # Stored tables written by each load job.
    def tables_of(self, job: str) -> dict[str, DataFrame]:
        if job == "academics":
            return {"schedule": self.schedule, "important_dates": self.important_dates,
                    "transcript": self.transcript, "email": self.email}
        if job == "location":
            return {"location": self.location, "important_locations": self.places}
        if job == "finances":
            return {"finances": self.finances}
        if job == "media":
            return {"media": self.media}
        raise ValueError(f"unknown load job {job!r}")

