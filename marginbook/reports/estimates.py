"""Approximate reports using fixed-size sketches that can be merged across tasks and groups."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    inline,
    percentile_approx,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    to_date,
)

from marginbook.books import Books
from marginbook.functions import measures, periods
from marginbook.functions.cells import all_not_null
from marginbook.plans.lines import typed_flat_sales
from marginbook.rules import STANDARD, Rules
from marginbook.sources.inputs import Source
from marginbook.sources.layouts import FLAT_SALES
from marginbook.storage.outputs import OutputFolder

# A theta sketch of 2**14 hashes is exact up to that count and has a standard error of 0.8% beyond.
THETA_BITS = 14

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000

# Tracking this many products keeps the count error under 0.1% of the month's lines.
TRACKED_PRODUCTS = 3_000

# Given that error, all products with at least 1% of a month's lines are reported, none below 0.5%.
BEST_SELLER_SHARE = 0.0075


def branch_month_sketches(lines: DataFrame) -> DataFrame:
    """Build document and customer sketches per branch and month; duplicates have no effect."""
    return (
        lines.filter(all_not_null("location", "sale_date"))
        .groupBy("location", periods.month_label().alias("sale_month"))
        .agg(
            theta_sketch_agg("txn_no", THETA_BITS).alias("documents"),
            theta_sketch_agg("account_no", THETA_BITS).alias("customers"),
        )
    )


def distinct_estimates(sketches: DataFrame) -> DataFrame:
    """Merge sketches to estimate distinct counts per branch-month, branch, month and overall."""

    def estimate_distinct(sketch_column: str) -> Column:
        return theta_sketch_estimate(theta_union_agg(sketch_column, THETA_BITS))

    return sketches.cube("location", "sale_month").agg(
        estimate_distinct("documents").alias("document_estimate"),
        estimate_distinct("customers").alias("customer_estimate"),
    )


def invoice_quantiles(ledger: DataFrame, rules: Rules) -> DataFrame:
    """Estimate the median, 90th and 99th percentile of invoice income per branch and currency."""
    quantiles = percentile_approx("value", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return (
        ledger.filter(measures.is_invoice(rules))
        .filter(all_not_null("location", "line_income"))
        .groupBy("location", "currency", "txn_no")
        .agg(F.sum("line_income").alias("value"))
        .groupBy("location", "currency")
        .agg(count("*").alias("invoice_count"), quantiles.alias("q"))
        .selectExpr("* EXCEPT (q)", "q[0] AS p50", "q[1] AS p90", "q[2] AS p99")
    )


def best_sellers(
    flat_sales: DataFrame, min_share: float = BEST_SELLER_SHARE
) -> DataFrame:
    """Return products estimated to make up at least ``min_share`` of a month's received rows."""
    top_k = expr(
        f"approx_top_k(product_id, {math.ceil(2 / min_share)}, {TRACKED_PRODUCTS})"
    )
    return (
        flat_sales.filter(all_not_null("product_id"))
        .groupBy(periods.month_label(to_date("received_at")).alias("received_month"))
        .agg(count("*").alias("month_lines"), top_k.alias("leaders"))
        .select("*", inline("leaders").alias("product_id", "line_estimate"))
        .filter(col("line_estimate") >= min_share * col("month_lines"))
        .select("received_month", "product_id", "month_lines", "line_estimate")
    )


def approx_distinct_customers(
    spark: SparkSession,
    source: Source,
    rules: Rules = STANDARD,
    output: str | None = None,
) -> DataFrame:
    """Write sketches per branch and month, and estimate distinct documents and customers."""
    lines = typed_flat_sales(Books(spark, source, rules).flat_sales, rules)
    sketches = OutputFolder(spark, output).parquet(
        "sketches", branch_month_sketches(lines)
    )
    return distinct_estimates(sketches)


def approx_invoice_quantiles(
    spark: SparkSession, source: Source, rules: Rules = STANDARD
) -> DataFrame:
    """Estimate percentiles of USD invoice income for each branch and currency."""
    return invoice_quantiles(Books(spark, source, rules).income_ledger, rules)


def approx_best_sellers(
    spark: SparkSession, source: Source, rules: Rules = STANDARD
) -> DataFrame:
    """Estimate each month's most frequently sold products from raw rows, using bounded memory."""
    books = Books(spark, source, rules)
    books.require_arrival_times(FLAT_SALES)
    return best_sellers(books.flat_sales)
