"""Audits that compare ledger figures under alternative costing and valuation methods."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, expr

from marginbook.books import Books
from marginbook.functions import measures, periods
from marginbook.functions.aggregates import count_nulls, total, sum_where
from marginbook.functions.cells import all_not_null
from marginbook.operators.columns import cast_decimals_to_double
from marginbook.operators.lookup import lookup, lookup_as_of
from marginbook.plans.lines import lines_with_booked_cost
from marginbook.plans.lookups import with_usable_rate
from marginbook.rules import STANDARD, Rules
from marginbook.sources.inputs import Source
from marginbook.storage.scratch import materialize
from marginbook.upkeep.costs import cost_periods


def compare_ledger_totals(ledger: DataFrame, flat_ledger: DataFrame) -> DataFrame:
    """Compare line counts, income and profit per branch between the two ledgers."""
    common_cols = ["location", "line_income"]
    combined = ledger.selectExpr(
        *common_cols, "real_gross_profit AS profit", "true AS banded"
    ).union(
        flat_ledger.selectExpr(
            *common_cols, "gross_profit AS profit", "false AS banded"
        )
    )
    filters = {"report": col("banded"), "flat": ~col("banded")}
    return combined.groupBy("location").agg(
        *(count_if(cond).alias(f"{name}_lines") for name, cond in filters.items()),
        *(
            sum_where(cond, "line_income").alias(f"{name}_income")
            for name, cond in filters.items()
        ),
        *(
            sum_where(cond, "profit").alias(f"{name}_profit")
            for name, cond in filters.items()
        ),
    )


def compare_booked_and_actual_costs(
    booked_lines: DataFrame, usable_rates: DataFrame, costs: DataFrame, rules: Rules
) -> DataFrame:
    """Compare the booked and actual cost of goods in USD per month and category."""
    goods = booked_lines.filter(measures.is_invoice(rules) & ~measures.is_labour(rules))
    enriched = lookup(
        with_usable_rate(goods, usable_rates), costs, ["product_id"], "inner"
    )
    return (
        cast_decimals_to_double(enriched)
        .filter("usable_rate > 0 AND booked_cost > 0 AND quantity > 0 AND cost > 0")
        .groupBy(
            periods.month_label().alias("sale_month"),
            measures.product_category().alias("category"),
        )
        .agg(
            count("*").alias("line_count"),
            expr("sum(booked_cost / usable_rate) AS booked_usd"),
            expr("sum(cost * quantity) AS real_usd"),
        )
        .selectExpr("*", "booked_usd / real_usd AS cost_ratio")
    )


def compute_point_in_time_profit(
    ledger: DataFrame, cost_history: DataFrame, rules: Rules
) -> DataFrame:
    """Compute invoice profit per month and branch using the cost as of each sale date."""
    required_cols = [
        "product_id",
        "sale_date",
        "location",
        "quantity",
        "line_income",
        "real_gross_profit",
    ]
    invoice_lines = ledger.filter(measures.is_invoice(rules)).filter(
        all_not_null("sale_date")
    )
    sales = materialize(invoice_lines.select(*required_cols), "sales")
    cost_changes = cast_decimals_to_double(
        cost_history.select("product_id", "valid_from", "cost")
    )
    return (
        lookup_as_of(sales, cost_changes, ["product_id"], "sale_date", "valid_from")
        .withColumn("cost", measures.cost_of_goods(rules))
        .groupBy(periods.month_label().alias("sale_month"), "location")
        .agg(
            count("*").alias("line_count"),
            count_nulls("cost").alias("uncosted_lines"),
            total("real_gross_profit").alias("ledger_profit"),
            total(measures.margin()).alias("dated_profit"),
            total(expr("line_income - cost * quantity")).alias("dated_unit_profit"),
        )
    )


def rule_set_comparison(
    spark: SparkSession, source: Source, rules: Rules = STANDARD
) -> DataFrame:
    """Value the report lines under the banded and flat ledger rules and compare by branch."""
    books = Books(spark, source, rules)
    return compare_ledger_totals(
        books.profit_ledger, books.post_leniently(books.stored_lines)
    )


def booked_cost_variance(
    spark: SparkSession, source: Source, rules: Rules = STANDARD
) -> DataFrame:
    """Report how much the accounting system understates the cost of sales due to inflation."""
    books = Books(spark, source, rules)
    booked_lines = lines_with_booked_cost(books.report_rows, rules)
    return compare_booked_and_actual_costs(
        booked_lines, books.usable_rates, books.costs, rules
    )


def profit_at_dated_cost(
    spark: SparkSession, source: Source, rules: Rules = STANDARD
) -> DataFrame:
    """Compare ledger profit with profit at point-in-time cost, applied per line and per unit."""
    books = Books(spark, source, rules)
    cost_history = cost_periods(books.product_costs, books.cost_updates)
    return compute_point_in_time_profit(books.profit_ledger, cost_history, rules)
