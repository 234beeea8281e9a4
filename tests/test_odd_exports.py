"""Valid but unusual export files, all made up for the tests."""

import datetime as dt

import pytest
from conftest import export_files
from scipy_free_binom import binom_quantile

from termlens.operators.recurrence import expand_recurrences
from termlens.operators.stats import bootstrap_mean_interval
from termlens.plans import loads
from termlens.sinks import TableStore, write_csv_catalog, CATALOG_CSV
from termlens.sources.calendar import calendar_events
from termlens.sources.card import card_statements
from termlens.sources.exports import validate_exports
from termlens.sources.ledger import SECTION_MARKER, ledger_lines
from termlens.sources.viewing import history_visits


def test_quoted_history_fields_of_any_content(spark):
    long = 'a ""quoted"" title, ' * 3000
    history = ("sBrowser,dtVisit,sUrl,sTitle\n"
               ',2020-01-01 10:00:00,https://play.hbonow.com/episode:1,"two\nlines, one title"\r\n'
               f'x,2020-01-02 10:00:00,https://play.hbonow.com/feature:2,"{long}"\n')
    files = export_files(spark, [(1, 7, "watch_history", history)])
    assert [tuple(r)[3:] for r in validate_exports(files).collect()] == [(True, None)]
    rows = {r.line_no: r for r in history_visits(files).collect()}
    assert rows[1].series == "two\nlines, one title" and rows[1].date == dt.datetime(2020, 1, 1, 10)
    assert rows[2].series == long.replace('""', '"') and rows[2].movie


def test_quotes_inside_titles_keep_every_row(spark):
    url = "https://play.hbonow.com/episode:"
    rows = [f'2020-01-0{k} 10:00:00,{url}{k},{title}' for k, title in enumerate(['The 5" Floppy', '"Quoted, in full"', '"Half" quoted', "", '""'], 1)]
    good = "dtVisit,sUrl,sTitle\r\n" + "\r\n".join(rows)
    foreign = good.replace(f"{url}3", "https://example.org/3")
    files = export_files(spark, [(1, 7, "watch_history", good), (2, 8, "watch_history", foreign)])
    assert {r.file_id: r.reject_reason for r in validate_exports(files).collect()} == {1: None, 2: "foreign_url"}
    got = {r.line_no: r.series for r in history_visits(files).collect()}
    assert got == {1: 'The 5" Floppy', 2: "Quoted, in full", 3: '"Half" quoted', 4: "", 5: ""}


def test_statement_rows_without_end_tags(spark):
    cells = [["Date", "Amount", "Balance", "Units", "Memo", "Description"],
             ["01/02/2020 9:05:00 AM", "$-1.80", "$20.00", "1", "", "CAFE <b>A</b>"], ["01/03/2020 9:05:00 AM", "$-2.10", "$17.90", "1", "x", "CAFE B"]]
    table = '<title>Transactions</title><table class="table table-striped ow-table-responsive"><thead>{}</table>'
    closed = "".join("<tr>" + "".join(f"<td>{c}</td>" for c in row) + "</tr>" for row in cells)
    opened = "<tbody>".join(["<tr>" + "".join(f"<th>{c}" for c in cells[0]), "".join("<tr>" + "".join(f"\n<td>{c}" for c in row) for row in cells[1:])])
    files = export_files(spark, [(k, 7, "card_statement", table.format(x)) for k, x in ((1, closed), (2, opened))])
    rows = {f: [tuple(r)[2:] for r in card_statements(files).where(f"file_id = {f}").orderBy("row_no").collect()] for f in (1, 2)}
    assert rows[1] == rows[2] and [r[-1] for r in rows[1]] == ["CAFE A", "CAFE B"]


def event(start_zone, rule):
    return (f"BEGIN:VEVENT\nSUMMARY:ECE 250 - LEC 001\nDTSTART{start_zone}:20200106T100000\n"
            f"DTEND{start_zone}:20200106T110000\nRRULE:{rule}\nEND:VEVENT\n")


def test_unknown_zones_and_rules_are_reported(spark):
    content = (event(";TZID=Eastern Standard Time", "FREQ=DAILY;COUNT=2") + event("", "freq=weekly; count=3;")
               + event("", "COUNT=3") + event(";TZID=America/Toronto", "FREQ=MONTHLY;COUNT=2;"))
    events = calendar_events(export_files(spark, [(1, 7, "calendar", content)]))
    got = {r.event_no: r for r in events.collect()}
    assert [got[k].reject_reason for k in range(1, 5)] == ["unknown_zone", None, "bad_rule", None]
    assert got[4].start == dt.datetime(2020, 1, 6, 15)
    starts = {}
    for r in expand_recurrences(events.where("reject_reason is null")).collect():
        starts.setdefault(r.event_no, []).append(r.start)
    assert sorted(starts[2]) == [dt.datetime(2020, 1, d, 10) for d in (6, 13, 20)]
    assert len(starts[4]) == 2


def test_rules_with_an_unreadable_part_are_reported(spark):
    rules = ["FREQ=WEEKLY;BYDAY=XX;COUNT=3", "FREQ=WEEKLY;UNTIL=soon", "FREQ=MONTHLY;BYDAY=1XX", "FREQ=WEEKLY;COUNT=many", "FREQ=WEEKLY;COLOUR=1",
             "FREQ=WEEKLY;INTERVAL=2;BYDAY=MO,WE;WKST=SU;UNTIL=20200301T000000Z", "FREQ=MONTHLY;BYDAY=-1FR;COUNT=2", "FREQ=YEARLY;BYMONTH=1,2;BYMONTHDAY=-1"]
    events = calendar_events(export_files(spark, [(1, 7, "calendar", "".join(event("", rule) for rule in rules))]))
    assert [r.reject_reason for r in events.orderBy("event_no").collect()] == ["bad_rule"] * 5 + [None] * 3


def test_ledger_section_behind_a_byte_order_mark(spark):
    row = "\t".join(["1/2/2020", "-", "-", "-", "Coffee", "-", "-", "-", "-2.50", "-"])
    content = f"﻿{SECTION_MARKER}\nChecking\t1\tBank\tCAD\t0\nDate\tTax\n{row}\n"
    rows = ledger_lines(export_files(spark, [(1, 7, "ledger", content)])).collect()
    assert [(r.line_no, r.description) for r in rows] == [(4, "Coffee")]


def test_interval_bounds_for_every_group_size(spark):
    rows = [(n * 100 + k, int(i < k)) for n in range(1, 51) for k in range(0, n + 1, max(1, n // 4)) for i in range(n)]
    for r in bootstrap_mean_interval(spark.createDataFrame(rows, "g int, v int"), ["g"], "v").collect():
        n, p = r.g // 100, r["mean"]
        assert r.n == n
        assert r.lower == pytest.approx(min(p, binom_quantile(n, p, 0.025) / n), abs=0.05)
        assert r.upper == pytest.approx(max(p, binom_quantile(n, p, 0.975) / n), abs=0.05)


def test_catalogue_names_survive_the_csv(spark, tmp_path):
    names = [" Heat ", "Heat", 'The "Office"', "two\nlines", "a,b"]
    write_csv_catalog(spark.createDataFrame([(n, 1) for n in names], "title string, runtime int"), f"{tmp_path}/c")
    back = spark.read.schema("title string, runtime int").options(**CATALOG_CSV).csv(f"{tmp_path}/c")
    assert sorted(r.title for r in back.collect()) == sorted(names)


def test_loads_and_views_in_any_order(spark, data_dir, tmp_path):
    root, store = f"{data_dir}/sf0.001", TableStore(spark, f"{tmp_path}/store")
    assert loads.run_loads(spark, root, ["-x"], store=store).collect() == []
    loads.run_loads(spark, root, ["-f", "-a", "-f"], store=store)
    spend = spark.table("coffee_spend").count()
    loads.run_loads(spark, root, ["-a"], store=store)
    assert spark.table("coffee_spend").count() == spend > 0
    loads.upsert_person_exports(spark, root, since="2100-01-01 00:00:00", store=store).collect()
    full = TableStore(spark, f"{tmp_path}/full")
    loads.run_loads(spark, root, store=full)
    for names in loads.UPSERT_TABLES.values():
        for name in names:
            assert sorted(store.read(name).collect(), key=str) == sorted(full.read(name).collect(), key=str), name
