"""Gross profit and VAT reports: control totals, branch ranking, profit cube and VAT summary."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    grouping,
    grouping_id,
    lit,
    row_number,
)

from marginbook.books import Books
from marginbook.functions import measures, periods
from marginbook.functions.aggregates import (
    count_nulls,
    order_by_amount_desc,
    count_ledger_lines,
    total,
)
from marginbook.functions.cells import all_not_null
from marginbook.rules import STANDARD, Rules
from marginbook.sources.inputs import Source


def control_totals(ledger: DataFrame) -> DataFrame:
    """Aggregate line counts, income, profit and missing-value counts by month.

    The result always includes a 'total' row, even for an empty ledger.
    """
    monthly_totals = ledger.groupBy(periods.partition_month().alias("sale_month")).agg(
        count_ledger_lines(ledger, "line_count"),
        total("line_income").alias("income"),
        total("real_gross_profit").alias("gross_profit"),
        count_ledger_lines(ledger, "lines_without_income"),
        count_ledger_lines(ledger, "lines_without_cost"),
    )
    sum_exprs = [total(name).alias(name) for name in monthly_totals.columns[1:]]
    grand_total = monthly_totals.agg(lit("total").alias("sale_month"), *sum_exprs)
    return monthly_totals.unionByName(grand_total).orderBy(
        col("sale_month") == "total", "sale_month"
    )


def branch_totals(ledger: DataFrame) -> DataFrame:
    """Sum gross profit by branch. Lines with a missing cost or income do not contribute."""
    by_branch = ledger.filter(all_not_null("location")).groupBy("location")
    return by_branch.agg(total("real_gross_profit").alias("gross_profit"))


def by_location(ledger: DataFrame) -> DataFrame:
    """Rank branches by gross profit. There are few branches, so an unpartitioned window is safe."""
    rank_window = Window.orderBy(*order_by_amount_desc("gross_profit", "location"))
    return branch_totals(ledger).withColumn("rank_no", row_number().over(rank_window))


def cube(ledger: DataFrame) -> DataFrame:
    """Aggregate the ledger over all 16 grouping sets of month, branch, category and currency.

    ``level_no`` is a bitmask of the rolled-up dimensions (8, 4, 2 and 1 respectively), which
    distinguishes a subtotal from a true null. Exact distinct counts expand each document into
    every grouping set. A document has only one currency, so that dimension is rolled up in a
    second step, which halves the shuffle.
    """
    dimensions = ["sale_month", "location", "category"]
    sum_exprs = [
        F.sum(name).alias(name) for name in ("line_count", "income", "gross_profit")
    ]
    per_document = ledger.groupBy(
        periods.month_label().alias("sale_month"),
        "location",
        measures.product_category().alias("category"),
        "currency",
        "txn_no",
    ).agg(
        count("*").alias("line_count"),
        total("line_income").alias("income"),
        total("real_gross_profit").alias("gross_profit"),
    )
    grouping_sets = [
        [*(name for bit, name in enumerate(dimensions) if mask >> bit & 1), "currency"]
        for mask in range(2 ** len(dimensions))
    ]
    per_currency = per_document.groupingSets(
        grouping_sets, *dimensions, "currency"
    ).agg(
        grouping_id().alias("level"),
        count_distinct("txn_no").alias("documents"),
        *sum_exprs,
    )
    keys = ["level", *dimensions]
    rolled_up = per_currency.groupingSets(
        [keys, [*keys, "currency"]], *keys, "currency"
    ).agg(
        (col("level") + grouping("currency")).cast("int").alias("level_no"),
        F.sum("documents").alias("document_count"),
        *sum_exprs,
    )
    measure_columns = ["line_count", "document_count", "income", "gross_profit"]
    return rolled_up.select("level_no", *dimensions, "currency", *measure_columns)


def vat_by_month(ledger: DataFrame) -> DataFrame:
    """Sum VAT and taxable amounts by month, branch and currency, without currency conversion."""
    return ledger.groupBy(
        periods.month_label().alias("sale_month"), "location", "currency"
    ).agg(
        total(measures.taxable_amount()).alias("taxable"),
        total("vat").alias("vat"),
        count("*").alias("line_count"),
        count_nulls("vat").alias("lines_without_vat"),
    )


def gross_profit_by_location(
    spark: SparkSession, source: Source, rules: Rules = STANDARD
) -> DataFrame:
    """Rank the branches in ``source`` by gross profit."""
    return by_location(Books(spark, source, rules).profit_ledger)


def profit_cube(
    spark: SparkSession, source: Source, rules: Rules = STANDARD
) -> DataFrame:
    """Break income and profit down by month, branch, category and currency, with all subtotals."""
    return cube(Books(spark, source, rules).profit_ledger)


def vat_summary(
    spark: SparkSession, source: Source, rules: Rules = STANDARD
) -> DataFrame:
    """Sum the ledger's VAT for the tax return, separately for each currency."""
    return vat_by_month(Books(spark, source, rules).income_ledger)
