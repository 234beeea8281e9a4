"""Stays, suggested places, course attendance and shared regressions on small made-up rows."""

import datetime as dt
import math
import random

import numpy as np
import pytest

from termlens.operators.stats import within_group_fit
from termlens.operators.visits import place_visits, suggest_places
from termlens.plans import finance, location

T0 = dt.datetime(2024, 3, 1, 20)
PINGS = "person_id long, deviceTag long, datetime timestamp_ntz, name string, latitude double, longitude double"


def _visits(rows, gap):
    """Every stay, found by walking through each device's distinct times."""
    out = set()
    for device in {r[:2] for r in rows}:
        own = [r for r in rows if r[:2] == device and r[2] is not None]
        times = sorted({r[2] for r in own})
        for name in {r[3] for r in own} - {None}:
            stay = None
            for t in times:
                here = sum(r[2] == t and r[3] == name for r in own)
                if here and stay and t - stay[1] <= gap:
                    stay = [stay[0], t, stay[2] + here]
                else:
                    if stay:
                        out.add((*device, name, *stay))
                    stay = [t, t, here] if here else None
            if stay:
                out.add((*device, name, *stay))
    return out


def test_stays_equal_a_walk_through_the_pings(spark):
    rng = random.Random(5)
    rows = [(rng.choice([1, 2]), rng.choice([10, None]), T0 + dt.timedelta(hours=rng.randrange(200)),
             rng.choice(["home", "home", "home", "gym", None]), 0.0, 0.0) for _ in range(260)]
    rows += rows[:20] + [(1, 10, None, "home", 0.0, 0.0)]
    got = {(r.person_id, r.deviceTag, r.name, r.arrival, r.departure, r.pings)
           for r in place_visits(spark.createDataFrame(rows, PINGS), max_gap_hours=5).collect()}
    assert got == _visits(rows, dt.timedelta(hours=5))
    assert any(a.date() != b.date() for *_, a, b, _ in got)


def test_suggested_places_are_touching_busy_cells(spark):
    def days(lat, n, name=None, lon=10.001):
        return [(1, 1, T0 + dt.timedelta(days=k), name, lat, lon) for k in range(n)]

    rows = (days(50.001, 3) + days(50.003, 4) + days(50.003, 1) + days(50.009, 3) + days(50.02, 2)
            + days(60.0, 9, "home") + days(0.0, 9, lon=0.0) + [(1, 1, T0, None, None, 10.0)])
    first, second = suggest_places(spark.createDataFrame(rows, PINGS), min_days=3).collect()
    assert (first.place_no, first.days, first.pings) == (1, 4, 8)
    assert first.latitude == pytest.approx((3 * 50.001 + 5 * 50.003) / 8)
    assert first.radius == pytest.approx(math.radians(50.003 - 50.001) * 5 / 8 * 6370986.0, rel=1e-6)
    assert (second.place_no, second.days, second.pings, second.radius) == (2, 3, 3, pytest.approx(0, abs=0.1))


def test_shared_fit_equals_least_squares_with_a_constant_per_person(spark):
    rng = np.random.default_rng(1)
    person, x = rng.integers(0, 4, 30), rng.normal(size=(30, 2))
    y = 3 * x[:, 0] - x[:, 1] + 100 * person + rng.normal(size=30)
    rows = [(int(p), float(a), *map(float, b)) for p, a, b in zip(person, y, x, strict=True)]
    frame = spark.createDataFrame([*rows, (1, None, 1.0, 1.0)], "person_id long, y double, a double, b double")
    design = np.column_stack([x, *[(person == p).astype(float) for p in range(4)]])
    want, rest, *_ = np.linalg.lstsq(design, y, rcond=None)
    errors = np.sqrt(rest[0] / (30 - 4 - 2) * np.diag(np.linalg.inv(design.T @ design)))
    got = within_group_fit(frame, "person_id", "y", ["a", "b"]).collect()
    assert [(r.measure, r.n, r.groups) for r in got] == [("a", 30, 4), ("b", 30, 4)]
    assert [r.coefficient for r in got] == pytest.approx(want[:2])
    assert [r.std_error for r in got] == pytest.approx(errors[:2])
    for none in (frame.where("false"), frame.withColumn("b", frame.a * 2)):
        assert [(r.coefficient, r.std_error) for r in within_group_fit(none, "person_id", "y", ["a", "b"]).collect()] == [(None, None)] * 2


def test_course_attendance_counts_each_meeting_once(spark):
    day = dt.timedelta(days=1)
    courses = spark.createDataFrame([(1, "W", "ECE 1", 80.0, 1), (1, "W", "ECE 1", 80.0, 1), (1, "W", "ART 2", None, 0)],
                                    "person_id long, term string, course string, grade double, in_gpa int")
    pairs = spark.createDataFrame(
        [(1, "ece 1", T0, 0), (1, "ECE 1", T0, 1), (1, "ECE 1", T0 + day, 0), (1, "ECE 1", T0 + 90 * day, 1)],
        "person_id long, course string, start timestamp_ntz, present int")
    dates = spark.createDataFrame([(1, "W", 1, "class", T0 - day, T0 + 9 * day), (1, "W", 1, "exam", T0 - day, T0 + 3 * day)],
                                  "person_id long, term string, semester int, period string, start timestamp_ntz, end timestamp_ntz")
    got = sorted(tuple(r)[2:] for r in location.course_attendance(courses, pairs, dates).collect())
    assert got == [("ART 2", None, 0, 0, 0, None)] + [("ECE 1", 80.0, 1, 2, 1, 0.5)] * 2


def test_weekday_spend_nets_refunds(spark):
    friday = dt.datetime(2024, 3, 1)
    rows = spark.createDataFrame([(1, friday, "-2.50", "food"), (1, friday, "1.00", "food"), (1, friday, None, None), (1, None, "-9", "food")],
                                 "person_id long, date timestamp_ntz, amount string, category string")
    got = finance.weekday_spend(rows.withColumn("amount", rows.amount.cast("decimal(18,2)"))).collect()
    assert sorted(((r.category, r.day, r.transactions, r.spend and float(r.spend)) for r in got), key=str) == [
        ("food", "Fri", 2, 1.5), (None, "Fri", 1, None)]
