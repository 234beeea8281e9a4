"""Finance tables and measures: ledger transactions, campus-card rows, coffee
categories and the per-term and weekday spending views."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termlens.functions.time import day_start, parse_date, weekday, weekday_name
from termlens.operators.intervals import assign_period

# Merchant rules for campus-card rows, applied in order as case-sensitive substring tests.
COFFEE_TERMINALS = ("TH-", "THX-", "TIM")
COFFEE_TERMINAL_NAME = "UW TIM HORTONS"
DINING = "Personal:Dining"
PRINTING_MARK = "UPRINT"
EDUCATION = "Education"
PREPAYMENT_MARK = "PREPAYMENT"
CARD_ACCOUNT = "Watcard"
# Description keywords that mark a coffee purchase (lower-cased), and the category given.
COFFEE_KEYWORDS = ("hortons", "starbucks", "settlement", "coffee")
COFFEE_CATEGORY = "Personal:Dining:Coffee"

FINANCE_COLUMNS = ["person_id", "file_id", "source", "line_key", "date", "description",
                   "account", "memo", "amount", "category"]


def collapse_transactions(lines: DataFrame) -> DataFrame:
    """One row per ledger transaction: its first row plus a category.

    The category is the first non-NULL account, in line order, that is not one
    of the file's kept accounts; groups without one (transfers between kept
    accounts) and groups whose first row has no date are dropped.
    """
    acct = F.col("account")
    foreign = acct.isNotNull() & ~F.coalesce(F.array_contains("own_accounts", acct), F.lit(False))
    g = lines.groupBy("person_id", "file_id", "section_no", "tid").agg(
        F.min("line_no").alias("line_no"),
        F.min_by(F.struct("date", "description", "account", "memo", "amount"),
                 F.col("line_no")).alias("_first"),
        F.min_by(acct, F.when(foreign, F.col("line_no"))).alias("category"),
    )
    g = g.where(F.col("category").isNotNull() & F.col("_first.date").isNotNull())
    return g.select(
        "person_id", "file_id", "section_no", "tid", "line_no",
        day_start(parse_date(F.col("_first.date"))).alias("date"),
        F.col("_first.description").alias("description"),
        F.col("_first.account").alias("account"),
        F.col("_first.memo").alias("memo"),
        F.col("_first.amount").alias("amount"),
        "category",
    )


def classify_card(rows: DataFrame) -> DataFrame:
    """Merchant categories for campus-card rows, shaped like ledger transactions."""
    d, memo = F.col("description"), F.col("memo")
    coffee = F.lit(False)
    for mark in COFFEE_TERMINALS:
        coffee = coffee | F.coalesce(d.contains(mark), F.lit(False))
    desc = F.when(coffee, F.lit(COFFEE_TERMINAL_NAME)).otherwise(d)
    cat = F.when(coffee, F.lit(DINING)).otherwise(F.lit(None).cast("string"))
    cat = F.when(F.coalesce(desc.contains(PRINTING_MARK), F.lit(False)), F.lit(EDUCATION)).otherwise(cat)
    cat = F.when(cat.isNull() & ~F.coalesce(memo.contains(PREPAYMENT_MARK), F.lit(False)),
                 F.lit(DINING)).otherwise(cat)
    return rows.select("person_id", "file_id", "row_no", "date", desc.alias("description"),
                       F.lit(CARD_ACCOUNT).alias("account"), "memo", "amount",
                       cat.alias("category"))


def finance_rows(ledger: DataFrame, card: DataFrame) -> DataFrame:
    """Ledger transactions and card rows in one shape, before coffee marking."""
    a = ledger.select("person_id", "file_id", F.lit("ledger").alias("source"),
                      F.col("line_no").cast("bigint").alias("line_key"), "date", "description",
                      "account", "memo", "amount", "category")
    b = card.select("person_id", "file_id", F.lit("card").alias("source"),
                    F.col("row_no").cast("bigint").alias("line_key"), "date", "description",
                    "account", "memo", "amount", "category")
    return a.unionByName(b)


def _coffee_match(description, keywords):
    low = F.lower(description)
    hit = F.lit(False)
    for k in keywords:
        hit = hit | F.coalesce(low.contains(k.lower()), F.lit(False))
    return hit


def coffee_updates(rows: DataFrame, keywords=COFFEE_KEYWORDS, category=COFFEE_CATEGORY) -> DataFrame:
    """The rows whose description names a coffee seller, with old and new category."""
    return rows.where(_coffee_match(F.col("description"), keywords)).select(
        "person_id", "file_id", "source", "line_key", "description",
        F.col("category").alias("old_category"), F.lit(category).alias("category"))


def finances(rows: DataFrame, keywords=COFFEE_KEYWORDS, category=COFFEE_CATEGORY) -> DataFrame:
    """The finances table: every row, coffee purchases re-categorised."""
    hit = _coffee_match(F.col("description"), keywords)
    return rows.withColumn("category", F.when(hit, F.lit(category)).otherwise(F.col("category"))
                           ).select(*FINANCE_COLUMNS)


def coffee_spend(fin: DataFrame, dates: DataFrame, keyword: str = "coffee") -> DataFrame:
    """Signed total and count of coffee purchases per person and term, refunds excluded."""
    buys = fin.where((F.col("amount") < 0)
                     & F.coalesce(F.lower(F.col("category")).contains(keyword.lower()), F.lit(False)))
    m = assign_period(buys.select("person_id", "date", "amount"), dates, "date")
    return m.groupBy("person_id", "term", "semester").agg(
        F.sum("amount").alias("coffee_spend"), F.count(F.lit(1)).alias("coffee_events"))


def _weekday_coffee(fin: DataFrame, keyword: str) -> DataFrame:
    rows = fin.where(F.coalesce(F.lower(F.col("category")).contains(keyword), F.lit(False))
                     & F.col("date").isNotNull())
    rows = rows.withColumn("weekday", weekday(F.col("date")))
    return rows.where(~F.col("weekday").isin(1, 7))


def coffee_purchases_by_weekday(fin: DataFrame, keyword: str = "coffee") -> DataFrame:
    """Coffee rows per person and weekday, Monday to Friday, refunds included."""
    g = _weekday_coffee(fin, keyword).groupBy("person_id", "weekday").agg(
        F.count(F.lit(1)).alias("purchases"))
    return g.select("person_id", F.col("weekday").cast("int").alias("weekday"),
                    weekday_name(F.col("weekday")).alias("day"), "purchases")


def weekday_spend(fin: DataFrame) -> DataFrame:
    """Net spending per person, weekday and category; refunds and income count against it."""
    g = fin.where(F.col("date").isNotNull()).groupBy(
        "person_id", weekday(F.col("date")).cast("int").alias("weekday"), "category").agg(
        F.count(F.lit(1)).alias("transactions"), (-F.sum("amount")).cast("decimal(28,2)").alias("spend"))
    return g.select("person_id", "weekday", weekday_name(F.col("weekday")).alias("day"), "category",
                    "transactions", "spend")


def weekday_uplift(fin: DataFrame, day: int = 2, keyword: str = "coffee") -> DataFrame:
    """How much more often coffee is bought on ``day`` (2 is Monday) than on an
    average weekday, in percent, counting rows with an amount."""
    per_day = _weekday_coffee(fin, keyword).groupBy("person_id", "weekday").agg(
        F.count("amount").alias("_c"))
    g = per_day.groupBy("person_id").agg(
        F.max(F.when(F.col("weekday") == day, F.col("_c"))).alias("monday"),
        F.avg("_c").alias("mean"))
    return g.select("person_id", "monday", "mean",
                    (F.try_divide(F.col("monday") - F.col("mean"), F.col("mean")) * 100
                     ).alias("uplift_pct"))
