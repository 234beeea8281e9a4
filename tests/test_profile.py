import pytest
from pyspark.sql import functions as F

from termlens.plans import profile


@pytest.fixture(scope="module")
def prof(spark):
    cols = profile.PROFILE_COLUMNS
    rows = []
    for i, (gpa, iv, coffee, hours) in enumerate([(70.0, 2, 10, 5.0), (80.0, 4, 20, 3.0),
                                                  (90.0, 6, None, 1.0), (85.0, 5, 25, None)]):
        r = dict.fromkeys(cols)
        r.update(person_id=1, term=f"T{i}", gpa=gpa, semester=i + 1, interviews=iv,
                 coffee_events=coffee, hours_watched=hours, class_hours=10.0 + i)
        rows.append(tuple(r[c] for c in cols))
    schema = ("person_id bigint, term string, gpa double, semester int, interviews bigint, "
              "academic_hours double, class_hours double, avg_lec_len double, tut_hours double, "
              "lab_hours double, length_days int, coffee_spend decimal(28,2), coffee_events bigint, "
              "attendance double, days_at_home bigint, hours_watched double, movie_count bigint, "
              "shows_count bigint, average_runtime double")
    return spark.createDataFrame(rows, schema)


def test_trends(spark, prof):
    att = spark.createDataFrame([(1, "T0", 1, 0.5), (1, "T1", 2, 0.7), (1, "T2", None, 0.1)],
                                "person_id bigint, term string, semester int, attendance double")
    gpa = spark.createDataFrame([(1, "T0", 1, 70.0), (1, "T1", 2, 80.0)],
                                "person_id bigint, term string, semester_no int, gpa double")
    t = {(r.y, r.x): r for r in profile.term_trends(att, gpa, prof).collect()}
    assert len(t) == 6
    assert t[("attendance", "semester")].slope == pytest.approx(0.2)
    assert t[("gpa", "semester")].slope == pytest.approx(10.0)
    g = t[("gpa", "interviews")]
    assert g.n == 4 and g.slope == pytest.approx(5.0) and g.r2 == pytest.approx(1.0)
    h = t[("hours_watched", "gpa")]
    assert h.n == 3 and h.slope == pytest.approx(-0.2)
    assert t[("gpa", "coffee_events")].n == 3


def test_correlations_minmax_zscores_cohort(prof):
    r = {(a.x, a.y): a for a in profile.profile_correlations(prof).collect()}
    assert len(r) == 13 * 13
    assert r[("gpa", "interviews")].r == pytest.approx(1.0)
    assert r[("gpa", "hours_watched")].r == r[("hours_watched", "gpa")].r
    assert r[("attendance", "gpa")].n == 0 and r[("attendance", "gpa")].r is None
    mm = {x.term: x for x in profile.profile_minmax(prof).collect()}
    assert mm["T0"].gpa == 0.0 and mm["T2"].gpa == 1.0 and mm["T3"].netflix_hours_watched is None
    assert mm["T1"].coffee_purchases == pytest.approx(2 / 3)
    z = profile.profile_zscores(profile.profile_minmax(prof))
    assert z.agg(F.sum("gpa")).first()[0] == pytest.approx(0.0, abs=1e-9)
    c = {(x.semester, x.measure): x for x in profile.cohort_semester_profile(prof).collect()}
    assert c[(1, "gpa")].people == 1 and c[(1, "gpa")].sd is None
    assert (1, "attendance") not in c
