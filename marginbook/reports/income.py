"""USD income reports by currency, branch, salesperson and day.

Totals ignore null income. Reports on the banded ledger exclude lines with a null grouping key,
while reports on the flat ledger keep them as a separate group.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    collect_list,
    count,
    date_format,
    map_from_entries,
    row_number,
    struct,
    when,
)

from marginbook.books import Books
from marginbook.functions import measures, periods
from marginbook.functions.aggregates import (
    LINE_COUNT_CONDITIONS,
    order_by_amount_desc,
    count_ledger_lines,
    total,
    sum_where,
)
from marginbook.functions.cells import all_not_null
from marginbook.operators.ordered import number_rows
from marginbook.plans.flat_ledger import weighted_income
from marginbook.rules import HALF_CENT, STANDARD, Rules
from marginbook.sources.inputs import Source


def preaggregate_ledger(ledger: DataFrame) -> DataFrame:
    """Pre-aggregate the ledger by day, branch, salesperson and currency.

    Reports on these dimensions can use the result in place of the ledger and share a single scan.
    """
    return ledger.groupBy("sale_date", "location", "salesperson", "currency").agg(
        total("line_income").alias("line_income"),
        total("real_gross_profit").alias("real_gross_profit"),
        *(count_ledger_lines(ledger, name) for name in LINE_COUNT_CONDITIONS),
    )


def totals_per(ledger: DataFrame, *keys: str) -> DataFrame:
    """Aggregate ``income`` and ``line_count`` for each combination of non-null keys."""
    grouped = ledger.filter(all_not_null(*keys)).groupBy(*keys)
    return grouped.agg(
        total("line_income").alias("income"), count_ledger_lines(ledger, "line_count")
    )


def by_currency(ledger: DataFrame) -> DataFrame:
    """Rank the two currencies by total income."""
    rank_window = Window.orderBy(*order_by_amount_desc("income", "currency"))
    totals = totals_per(ledger, "currency").drop("line_count")
    return totals.withColumn("rank_no", row_number().over(rank_window))


def by_location(ledger: DataFrame) -> DataFrame:
    """Rank branches by income, with line counts. There are few enough for a global window."""
    rank_window = Window.orderBy(*order_by_amount_desc("income", "location"))
    return totals_per(ledger, "location").withColumn(
        "rank_no", row_number().over(rank_window)
    )


def by_salesperson(ledger: DataFrame) -> DataFrame:
    """Rank salespeople by total income."""
    totals = totals_per(ledger, "salesperson").drop("line_count")
    return number_rows(totals, order_by_amount_desc("income", "salesperson"), "rank_no")


def by_day(ledger: DataFrame) -> DataFrame:
    """Sum income for each day with sales, sorted by date and labelled with the day of the month."""
    day_label = date_format("sale_date", "dd").alias("day_label")
    daily_totals = totals_per(ledger, "sale_date")
    return daily_totals.select("sale_date", day_label, "income").orderBy("sale_date")


def documents_by_currency(flat_ledger: DataFrame) -> DataFrame:
    """Count documents and sum income per currency; null ``txn_no`` lines count as one document."""
    documents = flat_ledger.groupBy("currency", "txn_no").agg(
        weighted_income().alias("income")
    )
    return (
        documents.groupBy("currency", measures.currency_sort_order().alias("level_no"))
        .agg(count("*").alias("document_count"), F.sum("income").alias("income"))
        .orderBy("level_no")
    )


def flat_by_location(flat_ledger: DataFrame) -> DataFrame:
    """Sum branch income weighted by duplicate count, alongside unweighted row count and income."""
    branch_totals = flat_ledger.groupBy("location").agg(
        weighted_income().alias("income"),
        count("*").alias("written_lines"),
        total("line_income").alias("written_income"),
    )
    return branch_totals.orderBy(asc_nulls_last("location"))


def monthly_trend(ledger: DataFrame) -> DataFrame:
    """Compute each branch's monthly income by currency and growth over the prior calendar month."""
    monthly_totals = (
        ledger.filter(all_not_null("location", "sale_date"))
        .groupBy("location", periods.month_start().alias("month"))
        .agg(
            sum_where(measures.is_usd(), "line_income").alias("usd_income"),
            sum_where(~measures.is_usd(), "line_income").alias("rtgs_income"),
        )
        .withColumn("income", col("usd_income") + col("rtgs_income"))
    )
    branch_window = Window.partitionBy("location").orderBy(periods.month_index("month"))
    previous_month_total = F.sum("income").over(branch_window.rangeBetween(-1, -1))
    previous_income = col("previous_income")
    return monthly_totals.withColumn("previous_income", previous_month_total).select(
        "location",
        periods.month_label("month").alias("sale_month"),
        "usd_income",
        "rtgs_income",
        "income",
        "previous_income",
        when(previous_income > HALF_CENT, col("income") / previous_income).alias(
            "growth_factor"
        ),
    )


def daily_series(ledger: DataFrame, start_date: date, end_date: date) -> DataFrame:
    """Return zero-filled daily ``income`` and ``line_count`` per branch with sales in the range.

    Each branch's daily totals are collected into a map, whose size is bounded by the date range,
    and then looked up for every date in the range.
    """
    lines_in_range = ledger.filter(col("sale_date").between(start_date, end_date))
    map_entry = struct("sale_date", struct("income", "line_count"))
    return (
        totals_per(lines_in_range, "location", "sale_date")
        .groupBy("location")
        .agg(map_from_entries(collect_list(map_entry)).alias("days"))
        .withColumn("sale_date", periods.explode_date_range(start_date, end_date))
        .selectExpr(
            "location",
            "sale_date",
            "coalesce(days[sale_date].income, 0) AS income",
            "coalesce(days[sale_date].line_count, 0) AS line_count",
        )
    )


def rolling_totals(ledger: DataFrame, year: int) -> DataFrame:
    """Compute a year's daily income per branch with 7-day, 28-day and month-to-date totals."""
    daily_totals = daily_series(ledger, date(year, 1, 1), date(year, 12, 31)).drop(
        "line_count"
    )
    branch_window = Window.partitionBy("location").orderBy("sale_date")
    month_window = Window.partitionBy("location", periods.month_start()).orderBy(
        "sale_date"
    )
    return daily_totals.withColumns(
        {
            "income_7d": F.sum("income").over(branch_window.rowsBetween(-6, 0)),
            "income_28d": F.sum("income").over(branch_window.rowsBetween(-27, 0)),
            "month_to_date": F.sum("income").over(month_window),
        }
    )


def income_by_currency(
    spark: SparkSession, source: Source, rules: Rules = STANDARD
) -> DataFrame:
    """Rank payment currencies by USD income."""
    return by_currency(Books(spark, source, rules).income_ledger)


def income_by_location(
    spark: SparkSession, source: Source, rules: Rules = STANDARD
) -> DataFrame:
    """Rank branches by USD income, with the number of sale lines for each."""
    return by_location(Books(spark, source, rules).income_ledger)


def income_by_salesperson(
    spark: SparkSession, source: Source, rules: Rules = STANDARD
) -> DataFrame:
    """Rank all salespeople by USD income, net of credit notes."""
    return by_salesperson(Books(spark, source, rules).income_ledger)


def daily_income(
    spark: SparkSession, source: Source, rules: Rules = STANDARD
) -> DataFrame:
    """Report USD income per trading day, formatted for the daily chart."""
    return by_day(Books(spark, source, rules).income_ledger)


def transactions_by_currency(
    spark: SparkSession, source: Source, rules: Rules = STANDARD
) -> DataFrame:
    """Count the flat ledger's documents and sum its income for each currency."""
    return documents_by_currency(Books(spark, source, rules).flat_ledger)


def branch_currency_trend(
    spark: SparkSession, source: Source, rules: Rules = STANDARD
) -> DataFrame:
    """Report the month-over-month trend in each branch's income and currency mix."""
    return monthly_trend(Books(spark, source, rules).income_ledger)


def rolling_branch_income(
    spark: SparkSession, source: Source, rules: Rules = STANDARD
) -> DataFrame:
    """Report gap-filled daily income per branch, with 7-day and 28-day rolling totals."""
    return rolling_totals(Books(spark, source, rules).income_ledger, rules.year)
