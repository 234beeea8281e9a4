import datetime as dt

import pytest
from pyspark.sql import functions as F

from conftest import export_files, table
from fixtures import HISTORY, PERIODS, VIEW_TITLES, viewing_page
from termlens.plans import academics, catalogs, media
from termlens.sources.exports import validate_exports
from termlens.sources.viewing import history_visits, viewing_pages

P = 7


@pytest.fixture(scope="module")
def files(spark):
    # Made-up exports: a page with a wrong title, a history with a foreign URL, a headerless CSV.
    foreign = HISTORY + "2024-02-13 20:00:00,https://other.example/watch?v=1,X,Chrome,1\n"
    return export_files(spark, [
        (1, P, "viewing_page", viewing_page(VIEW_TITLES)),
        (2, P, "watch_history", HISTORY),
        (3, P, "viewing_page", viewing_page(["Other"], title="Netflix - Sign In")),
        (4, P, "watch_history", foreign),
        (5, P, "watch_history", "a,b,c\n1,2,3\n"),
    ])


def test_validation(files):
    v = {r.file_id: (r.accepted, r.reject_reason) for r in validate_exports(files).collect()}
    assert v == {1: (True, None), 2: (True, None), 3: (False, "bad_title"),
                 4: (False, "foreign_url"), 5: (False, "no_header")}


def test_episode_fields(files):
    rows = {r.title: r for r in viewing_pages(files).collect()}
    assert len(rows) == 6
    assert rows["Quiet Harbor"].movie and rows["Quiet Harbor"].series is None
    o = rows['Orbit: Season 2: "Dawn"']
    assert (o.movie, o.series, o.season, o.episode) == (False, "Orbit", "2", "Dawn")
    n = rows["Orbit: Next: Season 1: Pilot"]
    assert (n.series, n.season, n.episode) == ("Orbit: Next", "1", "Season 1: Pilot")
    assert (rows["Night Run: Chapter 2"].series, rows["Night Run: Chapter 2"].season) == ("Night Run", "2")
    s = rows["Season of Rain"]
    assert (s.series, s.season, s.episode) == ("", "Rain", "Season of Rain")
    a = rows["A: B: C: D"]
    assert (a.movie, a.series, a.season, a.episode) == (False, None, None, None)
    assert rows["Quiet Harbor"].date == dt.datetime(2024, 2, 9)
    assert rows["Quiet Harbor"].netflix_id == "100"


def test_history_first_visit(files):
    h = media.watch_history(history_visits(files)).collect()
    by = {r.hbo_id: r for r in h}
    assert set(by) == {"E1", "https://hbonow.example/feature:F1"}
    assert by["E1"].date == dt.datetime(2024, 2, 11, 20) and by["E1"].line_no == 1
    assert by["https://hbonow.example/feature:F1"].movie
    assert by["https://hbonow.example/feature:F1"].series == "Quiet, Harbor"


def test_media_runtimes_and_consumption(spark, files):
    movies = table(spark, "movie_runtimes", [("Quiet Harbor", 120), ("Unseen Film", 90)])
    series = table(spark, "series_runtimes", [("Orbit", 30), ("Dragons", 60), ("Night Run", 0)])
    view = media.viewings(viewing_pages(files), media.watch_history(history_visits(files)))
    med = media.media(view, movies, series)
    assert med.count() == 6 + 2 + 1
    lonely = med.where(F.col("person_id").isNull()).collect()
    assert [(r.title, r.runtime) for r in lonely] == [("Unseen Film", 1.5)]
    dates = academics.important_dates(table(spark, "term_periods", [(P, *r) for r in PERIODS]))
    mc = {(r.person_id, r.term): r for r in media.media_consumption(med, dates).collect()}
    w = mc[(P, "2024W")]
    assert w.hours_watched == pytest.approx(3.5)
    assert (w.movie_count, w.shows_count) == (2, 6)
    assert w.average_runtime == pytest.approx(0.875)
    n = mc[(None, None)]
    assert (n.hours_watched, n.movie_count, n.shows_count, n.average_runtime) == (1.5, None, None, 1.5)


def test_catalogs(spark, files):
    pages = viewing_pages(files)
    series = table(spark, "series_runtimes", [("Orbit", 30), ("Dragons", 60), ("Night Run", 0)])
    got = {r.series: r.runtime for r in catalogs.refresh_series(pages, series).collect()}
    assert got == {"Orbit": 30, "Night Run": 0, "Orbit: Next": 0, "": 0}
    movies = table(spark, "movie_runtimes", [("Quiet Harbor", 120), ("Quiet Harbor", 100),
                                             ("Unseen Film", 90)])
    got = {r.title: r.runtime for r in catalogs.refresh_movies(pages, movies).collect()}
    assert got == {"Quiet Harbor": 120}


def test_backfill(spark):
    movies = table(spark, "movie_runtimes", [("A", 0), ("B", 0), ("C", 0), ("D", 77), ("E", 0)])
    t1, t2 = dt.datetime(2024, 1, 1), dt.datetime(2024, 2, 1)
    lookups = table(spark, "title_lookups", [
        ("A", '{"Runtime": "95 min"}', t1), ("B", '{"Error": "x"}', t1),
        ("C", '{"Runtime": "N/A"}', t1), ("D", '{"Runtime": "5 min"}', t1),
        ("E", '{"Runtime": "1 h 42 min"}', t1), ("A", '{"Runtime": "97 min"}', t2)])
    once = catalogs.backfill_runtimes(movies, lookups)
    assert {r.title: r.runtime for r in once.collect()} == {"A": 97, "B": 0, "C": 0, "D": 77, "E": 0}
    twice = catalogs.backfill_runtimes(once, lookups)
    assert sorted(once.collect()) == sorted(twice.collect())
