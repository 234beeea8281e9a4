import datetime as dt

import pytest
from pyspark.sql import functions as F

from conftest import export_files, table
from fixtures import CALENDAR, PERIODS, PINGS, PLACES
from termlens.operators.recurrence import expand_recurrences
from termlens.operators.places import label_places, place_sets
from termlens.plans import academics, location
from termlens.sources.calendar import calendar_events
from termlens.sources.location import geofences, location_history

P = 7


@pytest.fixture(scope="module")
def pings(spark):
    rows = [(P, 1, ms, None, lat, lon, acc, None, None, None, None) for ms, lat, lon, acc in PINGS]
    rows.append((P, 1, None, "2024-03-04T14:30:00.000Z", 434745120, -805440760, 5, None, None, None, None))
    # Made-up pings: one with only ISO text time, one with unreadable time at (0, 0).
    rows.append((P, 1, "junk", None, 0, 0, None, None, None, None, None))
    return location_history(table(spark, "location_pings", rows))


@pytest.fixture(scope="module")
def places(spark):
    return geofences(table(spark, "places", [(P, *r) for r in PLACES]))


@pytest.fixture(scope="module")
def dates(spark):
    return academics.important_dates(table(spark, "term_periods", [(P, *r) for r in PERIODS]))


@pytest.fixture(scope="module")
def schedule(spark):
    files = export_files(spark, [(1, P, "calendar", CALENDAR)])
    return academics.schedule(expand_recurrences(calendar_events(files).where("reject_reason IS NULL")))


def test_ping_parsing(pings):
    rows = pings.collect()
    assert rows[0].datetime == dt.datetime(2024, 3, 4, 14, 30)
    assert rows[0].latitude == pytest.approx(43.474512)
    assert (rows[0].loc.lon, rows[0].loc.lat) == (rows[0].longitude, rows[0].latitude)
    assert rows[-2].datetime == dt.datetime(2024, 3, 4, 14, 30)
    assert rows[-1].datetime is None and rows[-1].latitude == 0.0


def test_labels_nearest_fence(pings, places):
    loc = location.location(pings, places)
    assert loc.count() == pings.count()
    names = [r.name for r in loc.collect()]
    assert names[2] == "home-a" and names[4] == "home-b" and names[0] is None


def test_attendance(pings, schedule, dates, places):
    pairs = location.pings_during_classes(pings, schedule)
    got = sorted((r.start, r.present, round(r.distance, 2)) for r in pairs.collect())
    assert got[0][:2] == (dt.datetime(2024, 3, 4, 14, 30), 1)
    assert got[0][2] == pytest.approx(433.66, abs=0.01)
    assert (dt.datetime(2024, 3, 11, 14, 30), 0) in [g[:2] for g in got]
    att = location.event_attendance(pairs)
    assert {r.start: r.present for r in att.collect()} == {
        dt.datetime(2024, 3, 4, 14, 30): 1, dt.datetime(2024, 3, 11, 14, 30): 0}
    term = {r.term: r.attendance for r in location.term_attendance(att, dates).collect()}
    assert term == {"2024W": 0.5}
    daily = location.daily_places(location.location(pings, places))
    assert daily.count() == 3
    home = {r.term: r.days_at_home for r in location.home_visits(daily, dates).collect()}
    assert home == {"2024W": 2}
    wk = {r.day: (r.n, r.mean, r.half_width) for r in location.attendance_by_weekday(att).collect()}
    assert wk["Mon"][0] == 2 and wk["Mon"][1] == 0.5


def test_pairs_equal_plain_range_join(pings, schedule):
    fast = location.pings_during_classes(pings, schedule)
    p, s = pings.alias("p"), schedule.alias("s")
    t = F.date_trunc("second", F.col("p.datetime"))
    slow = p.join(s, (F.col("p.person_id") == F.col("s.person_id")) & (t >= F.col("s.start"))
                  & (t <= F.col("s.end"))).select("p.datetime", "s.course", "s.start")
    assert sorted(fast.select("datetime", "course", "start").collect()) == sorted(slow.collect())


def test_no_nested_loop_join(pings, schedule):
    plan = location.pings_during_classes(pings, schedule)._jdf.queryExecution().executedPlan().toString()
    assert "NestedLoop" not in plan and "Cartesian" not in plan


def test_geofences_are_told_apart_by_latitude_first(spark):
    """``reach`` spares distances to far geofences and loses none; coordinates beyond the poles are made up for the test."""
    places = [("north", 43.5, -80.5, 400.0), ("south", 43.0, -80.5, 400.0), ("beyond", 136.0, 99.5, 400.0), ("unknown", None, -80.5, 400.0)]
    fences = geofences(table(spark, "places", [(P, *place) for place in places]))
    reach = {f.name: f.reach for f in place_sets(fences).first()["_fences"]}
    assert 0.003597 < reach["north"] < 0.003598 and reach["beyond"] is None
    points = [(P, k, lat, lon) for k, (lat, lon) in enumerate(
        [(43.503596, -80.5), (43.503599, -80.5), (43.0, -80.5), (403.5, -80.5), (None, -80.5), (44.0, -80.5)])]
    labelled = label_places(spark.createDataFrame(points, "person_id long, k int, latitude double, longitude double"), fences)
    near = dict(labelled.select("k", "name").collect())
    assert near == {0: "north", 1: None, 2: "south", 3: "north", 4: None, 5: "beyond"}
