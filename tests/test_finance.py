import datetime as dt
from decimal import Decimal

import pytest

from conftest import export_files, table
from fixtures import CARD_ROWS, LEDGER, PERIODS, card_page
from termlens.plans import academics, finance
from termlens.sources.card import card_statements
from termlens.sources.ledger import ledger_lines

P = 7


@pytest.fixture(scope="module")
def files(spark):
    return export_files(spark, [
        (1, P, "ledger", LEDGER),
        (2, P, "card_statement", card_page(CARD_ROWS)),
        (3, P, "card_statement", card_page(CARD_ROWS, title="Transactions - Session expired")),
    ])


@pytest.fixture(scope="module")
def fin(files):
    ledger = finance.collapse_transactions(ledger_lines(files))
    card = finance.classify_card(card_statements(files))
    return finance.finances(finance.finance_rows(ledger, card))


def test_ledger_lines(files):
    rows = ledger_lines(files).collect()
    assert {r.section_account for r in rows} == {"Main Checking", "My Visa"}
    assert {r.section_no for r in rows} == {1, 2}
    first = min(rows, key=lambda r: r.line_no)
    assert (first.line_no, first.tid, first.date, first.memo) == (5, 1, "2024-01-08", None)
    assert first.amount == Decimal("-4.50")
    split = [r for r in rows if r.line_no == 11][0]
    assert (split.tid, split.date, split.account) == (3, None, "Groceries")


def test_collapse_transactions(files):
    tx = {r.description: r for r in finance.collapse_transactions(ledger_lines(files)).collect()}
    assert set(tx) == {"STARBUCKS 12", "MARKET", "Coffee refund", "COFFEE BAR"}
    assert tx["MARKET"].amount == Decimal("-30.00") and tx["MARKET"].category == "Household"
    assert tx["MARKET"].date == dt.datetime(2024, 1, 10)
    assert tx["MARKET"].line_no == 9


def test_card_rows_and_rules(files):
    rows = card_statements(files).orderBy("row_no").collect()
    assert len(rows) == 4 and {r.file_id for r in rows} == {2}
    assert rows[0].date == dt.datetime(2024, 1, 9, 8, 5) and rows[0].amount == Decimal("-1.80")
    assert rows[0].memo == "PURCHASE" and rows[3].description == "CAFETERIA & GRILL"
    cls = {r.row_no: r for r in finance.classify_card(card_statements(files)).collect()}
    assert (cls[1].description, cls[1].category) == ("UW TIM HORTONS", "Personal:Dining")
    assert cls[2].category == "Education"
    assert cls[3].category is None
    assert cls[4].category == "Personal:Dining" and cls[4].account == "Watcard"


def test_substring_rules_are_bare(spark):
    # A made-up card row whose terminal name only contains a coffee marker.
    rows = spark.createDataFrame(
        [(1, 1, 1, None, "MATH-CAFE", None, Decimal("-1.00"))],
        "person_id bigint, file_id bigint, row_no int, date timestamp_ntz, description string, "
        "memo string, amount decimal(18,2)")
    r = finance.classify_card(rows).first()
    assert (r.description, r.category) == ("UW TIM HORTONS", "Personal:Dining")


def test_coffee_spend_and_weekdays(spark, fin):
    dates = academics.important_dates(table(spark, "term_periods", [(P, *r) for r in PERIODS]))
    spend = {r.term: (r.coffee_spend, r.coffee_events)
             for r in finance.coffee_spend(fin, dates).collect()}
    assert spend == {"2024W": (Decimal("-6.30"), 2), None: (Decimal("-3.00"), 1)}
    days = {r.day: r.purchases for r in finance.coffee_purchases_by_weekday(fin).collect()}
    assert days == {"Mon": 2, "Tue": 1, "Wed": 1}
    up = finance.weekday_uplift(fin).first()
    assert up.monday == 2 and up.uplift_pct == pytest.approx(50.0)
    ledger_only = export_files(spark, [(1, P, "ledger", LEDGER)])
    changed = finance.coffee_updates(finance.finance_rows(
        finance.collapse_transactions(ledger_lines(ledger_only)),
        finance.classify_card(card_statements(ledger_only))))
    assert {r.description for r in changed.collect()} == {"STARBUCKS 12", "Coffee refund",
                                                          "COFFEE BAR"}
