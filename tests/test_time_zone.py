"""Results do not depend on the session time zone."""

import pytest

from conftest import export_files, table
from fixtures import CALENDAR, CARD_ROWS, MAILBOX_2, PERIODS, PINGS, card_page
from termlens.operators.recurrence import expand_recurrences
from termlens.plans import academics, finance, location
from termlens.sources.calendar import calendar_events
from termlens.sources.card import card_statements
from termlens.sources.location import location_history
from termlens.sources.mailbox import mail_headers

P = 7


def _results(spark):
    files = export_files(spark, [(1, P, "calendar", CALENDAR), (2, P, "mailbox", MAILBOX_2),
                                 (3, P, "card_statement", card_page(CARD_ROWS))])
    dates = academics.important_dates(table(spark, "term_periods", [(P, *r) for r in PERIODS]))
    sched = academics.schedule(expand_recurrences(calendar_events(files).where("reject_reason IS NULL")))
    pings = location_history(table(spark, "location_pings", [
        (P, 1, ms, None, lat, lon, acc, None, None, None, None) for ms, lat, lon, acc in PINGS]))
    att = location.event_attendance(location.pings_during_classes(pings, sched))
    return [
        sorted(sched.collect()), sorted(mail_headers(files).collect()),
        sorted(card_statements(files).collect()), sorted(att.collect()),
        sorted(academics.class_hours(sched, dates).collect(), key=str),
    ]


@pytest.mark.parametrize("zone", ["America/Toronto", "Asia/Kolkata"])
def test_same_results_in_any_session_zone(spark, zone):
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
        utc = _results(spark)
        spark.conf.set("spark.sql.session.timeZone", zone)
        other = _results(spark)
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert utc == other
