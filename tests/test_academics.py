import datetime as dt

import pytest
from pyspark.sql import functions as F

from conftest import export_files, table
from fixtures import CALENDAR, MAILBOX_1, MAILBOX_2, MAILBOX_3, PERIODS, TRANSCRIPT
from termlens.operators.recurrence import expand_recurrences
from termlens.plans import academics
from termlens.sources.calendar import calendar_events
from termlens.sources.mailbox import mail_headers

P = 7


@pytest.fixture(scope="module")
def files(spark):
    return export_files(spark, [
        (1, P, "calendar", CALENDAR),
        (2, P, "mailbox", MAILBOX_1),
        (3, P, "mailbox", MAILBOX_2),
        (4, P, "mailbox", MAILBOX_3),
    ])


@pytest.fixture(scope="module")
def dates(spark):
    return academics.important_dates(table(spark, "term_periods", [(P, *r) for r in PERIODS]))


def test_calendar_events_reasons_and_unfolding(files):
    ev = {r.event_no: r for r in calendar_events(files).collect()}
    assert len(ev) == 9
    assert ev[1].start == dt.datetime(2024, 3, 4, 14, 30) and ev[1].tzid == "America/Toronto"
    assert ev[1].summary == "ECE 101 - LEC 001"
    assert ev[1].rrule == "FREQ=WEEKLY;BYDAY=MO;COUNT=3"
    assert ev[6].summary == "ECE 101 - TST"
    assert ev[7].reject_reason == "all_day" and ev[7].start is None
    assert ev[8].reject_reason == "no_summary"
    assert ev[9].reject_reason == "no_end"
    assert all(ev[i].reject_reason is None for i in range(1, 7))


def test_events_are_parsed_and_expanded_once(files, dates):
    """No filter behind them repeats the parsing of an event or the expansion of its rule."""
    occurrences = expand_recurrences(calendar_events(files).where("reject_reason IS NULL"))
    load = academics.weekly_class_load(academics.class_hours(academics.schedule(occurrences), dates))
    plan = load._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("ArrowEvalPython") == 1


def test_weekly_rule_keeps_utc_time_across_dst(files):
    occ = expand_recurrences(calendar_events(files).where("reject_reason IS NULL"))
    first = [r for r in occ.orderBy("occurrence_no").collect() if r.event_no == 1]
    assert [r.start for r in first] == [dt.datetime(2024, 3, d, 14, 30) for d in (4, 11, 18)]
    assert all(r.end - r.start == dt.timedelta(minutes=50) for r in first)
    assert [r.occurrence_no for r in first] == [1, 2, 3]


def test_rule_parts(spark):
    events = spark.createDataFrame(
        [(1, 1, i, "x y z", dt.datetime(2024, 1, 3, 9), dt.datetime(2024, 1, 3, 10), rule)
         for i, rule in enumerate([
             "FREQ=WEEKLY;BYDAY=MO,FR;COUNT=3",        # start (Wed) does not fit BYDAY
             "FREQ=WEEKLY;INTERVAL=2;BYDAY=WE;UNTIL=20240131T090000Z",
             "FREQ=DAILY;COUNT=2",
             "FREQ=MONTHLY;COUNT=2",
         ], start=1)],
        "person_id bigint, file_id bigint, event_no int, summary string, start timestamp_ntz, "
        "`end` timestamp_ntz, rrule string")
    occ = expand_recurrences(events).collect()
    by = {}
    for r in occ:
        by.setdefault(r.event_no, []).append(r.start.date())
    d = dt.date
    assert sorted(by[1]) == [d(2024, 1, 5), d(2024, 1, 8), d(2024, 1, 12)]
    assert sorted(by[2]) == [d(2024, 1, 3), d(2024, 1, 17), d(2024, 1, 31)]
    assert sorted(by[3]) == [d(2024, 1, 3), d(2024, 1, 4)]
    assert sorted(by[4]) == [d(2024, 1, 3), d(2024, 2, 3)]


def test_schedule_and_class_hours(files, dates):
    occ = expand_recurrences(calendar_events(files).where("reject_reason IS NULL"))
    sched = academics.schedule(occ)
    rows = {(r.course, r.start): r for r in sched.collect()}
    assert ("math 117", dt.datetime(2024, 3, 5, 15)) in rows
    tut = rows[("math 117", dt.datetime(2024, 3, 5, 15))]
    assert (tut.faculty, tut.type, tut.duration) == ("MATH", "TUT", 60.0)
    assert not any(c.startswith("PSYCH") or c.startswith("Lunch") for c, _ in rows)
    assert len(rows) == 5
    hours = {r.term: r for r in academics.class_hours(sched, dates).collect()}
    w = hours["2024W"]
    assert w.academic_hours == pytest.approx(3.5)
    assert w.class_hours == pytest.approx(2.5)
    assert w.avg_lec_len == pytest.approx(50 / 60)
    assert w.tut_hours == pytest.approx(1.0)
    assert w.lab_hours is None
    assert w.length_days == 70
    load = {r.term: r for r in academics.weekly_class_load(academics.class_hours(sched, dates)).collect()}
    assert load["2024W"].class_per_week == pytest.approx(0.25)
    assert load["2024W"].tut_per_week == pytest.approx(0.1)
    assert load["2024W"].lab_per_week is None


def test_mail_headers_email_and_interviews(files, dates):
    hdr = mail_headers(files)
    by = {(r.file_id, r.msg_no): r for r in hdr.collect()}
    assert by[(2, 1)].date == dt.datetime(2024, 2, 6, 15)
    assert by[(3, 3)].subject == "Caf hours"
    mail = academics.email(hdr)
    assert mail.count() == 4
    kept = [r for r in mail.collect() if r.date == dt.datetime(2024, 2, 6, 15)]
    assert [r["from"] for r in kept] == ["a@example.com"]
    counts = {r.term: r.interviews for r in academics.interview_counts(mail, dates).collect()}
    assert counts == {"2024W": 2, "2024F": 0}


def test_header_variants(spark):
    # A made-up mailbox with unusual header forms.
    box = "\n".join([
        "preamble line",
        "From x Mon Jan  1 00:00:00 2024",
        "SUBJECT: Weekly digest: a,",
        "\tb",
        "date: 7 Feb 2024 10:00:00 -0500",
        "Subject: second subject is ignored",
        "",
        "From inside the body is a new message",
        "",
    ])
    rows = mail_headers(export_files(spark, [(1, 1, "mailbox", box)])).orderBy("msg_no").collect()
    assert len(rows) == 2
    assert rows[0].subject == "Weekly digest: a,\tb"
    assert rows[0].date == dt.datetime(2024, 2, 7, 15)
    assert rows[1].subject is None and rows[1].date is None


def test_term_measures(spark, dates):
    tr = academics.transcript(table(spark, "transcript_rows", [(P, *r) for r in TRANSCRIPT]))
    gpa = {r.term: r.gpa for r in academics.term_gpa(tr).collect()}
    assert gpa == {"2024W": 85.0, "2024F": 70.0}
    assert academics.distinct_courses(tr).first().courses == 3
    assert academics.calendar_span(dates).first().span_days == 315
    comp = {r.period: r.days for r in academics.period_composition(dates).collect()}
    assert comp == {"academic": 153, "coop": 114, "off": 48}
    order = {r.term: r.semester_no for r in
             academics.gpa_by_semester(academics.term_gpa(tr), dates).collect()}
    assert order == {"2024W": 1, "2024F": 2}


def test_bad_period_dates_give_null(spark):
    # A made-up period line with an impossible and a badly padded date.
    d = academics.important_dates(table(spark, "term_periods", [
        (1, "T", 1, "class", "2024-02-30", "2024-3-01")])).first()
    assert d.start is None and d.end is None
