"""Aggregation, sorting and CSV export steps for the period-close reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from marginbook.books import Books
from marginbook.functions import measures
from marginbook.functions.aggregates import total
from marginbook.functions.cells import all_not_null
from marginbook.jobs.flat import NULL_TEXT
from marginbook.operators.digests import compare_rows
from marginbook.operators.ordered import number_rows
from marginbook.reports import income, products, profit
from marginbook.rules import STANDARD, Rules
from marginbook.sources.inputs import Source
from marginbook.storage.outputs import OutputFolder
from marginbook.storage.scratch import materialize


def total_income(
    spark: SparkSession, source: Source, rules: Rules = STANDARD
) -> DataFrame:
    """Return the ledger's total income in USD."""
    return Books(spark, source, rules).income_ledger.agg(
        total("line_income").alias("income")
    )


def total_gross_profit(
    spark: SparkSession, source: Source, rules: Rules = STANDARD
) -> DataFrame:
    """Return the ledger's total gross profit."""
    ledger_df = Books(spark, source, rules).profit_ledger
    return ledger_df.agg(total("real_gross_profit").alias("gross_profit"))


def line_count_by_location(
    spark: SparkSession, source: Source, rules: Rules = STANDARD
) -> DataFrame:
    """Count ledger lines per branch."""
    lines_df = Books(spark, source, rules).unvalued_ledger.filter(
        all_not_null("location")
    )
    return lines_df.groupBy("location").agg(count("*").alias("line_count"))


def currency_levels(
    spark: SparkSession, source: Source, rules: Rules = STANDARD
) -> DataFrame:
    """Return the ledger line count per currency, in report sort order."""
    totals_df = income.totals_per(Books(spark, source, rules).income_ledger, "currency")
    sort_order = measures.currency_sort_order().alias("level_no")
    return totals_df.select("currency", sort_order, "line_count").orderBy("level_no")


def day_of_month_labels(
    spark: SparkSession, source: Source, rules: Rules = STANDARD
) -> DataFrame:
    """Return trading days with their day-of-month chart labels, which repeat across months."""
    return income.by_day(Books(spark, source, rules).income_ledger).drop("income")


def sort_by_measure(
    spark: SparkSession, source: Source, rules: Rules = STANDARD
) -> DataFrame:
    """Return branches sorted by income in descending order."""
    ranked_df = income.by_location(Books(spark, source, rules).income_ledger)
    return ranked_df.selectExpr("rank_no AS position", "location", "income").orderBy(
        "position"
    )


def sort_by_key(
    spark: SparkSession, source: Source, rules: Rules = STANDARD
) -> DataFrame:
    """Return gross profit per branch, sorted by branch code."""
    totals_df = profit.branch_totals(Books(spark, source, rules).profit_ledger)
    numbered_df = number_rows(totals_df, ["location"], "position")
    return numbered_df.select("position", *totals_df.columns).orderBy("position")


def missing_cost_by_product(
    spark: SparkSession, source: Source, rules: Rules = STANDARD
) -> DataFrame:
    """Count ledger lines with a missing cost per product, without writing any output."""
    return products.missing_cost_counts(Books(spark, source, rules).cost_ledger)


def write_missing_costs_csv(
    spark: SparkSession,
    source: Source,
    rules: Rules = STANDARD,
    output: str | None = None,
) -> DataFrame:
    """Write the flat ledger's missing-cost report as CSV, without running the full close."""
    counts_df = products.missing_cost_counts(
        Books(spark, source, rules).flat_ledger, keep_unnamed=True
    )
    return OutputFolder(spark, output).csv("flat_missing_costs", counts_df, NULL_TEXT)


def write_ledger_csv(
    spark: SparkSession,
    source: Source,
    rules: Rules = STANDARD,
    output: str | None = None,
) -> DataFrame:
    """Write the ledger as CSV, read it back, and count the written, read and mismatched rows."""
    ledger_df = materialize(
        Books(spark, source, rules).ledger_to_write, "ledger", dense=True
    )
    reloaded_df = OutputFolder(spark, output).csv("ledger", ledger_df)
    return compare_rows(ledger_df, reloaded_df).toDF(
        "written_lines", "read_lines", "differing_lines"
    )
