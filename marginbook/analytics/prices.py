"""Local-currency price analysis: data entry errors and inflation's share of sales growth."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from marginbook.books import Books
from marginbook.functions import periods
from marginbook.functions.aggregates import total, sum_where
from marginbook.functions.cells import all_not_null
from marginbook.operators.columns import cast_decimals_to_double
from marginbook.operators.fixed_effects import fit_period_effects
from marginbook.operators.lookup import lookup
from marginbook.operators.medians import exact_medians
from marginbook.rules import STANDARD, Rules
from marginbook.sources.inputs import Source
from marginbook.storage.scratch import materialize


def filter_priced_lines(lines: DataFrame) -> DataFrame:
    """Keep lines with a positive quantity and amount, and a non-null product and sale date."""
    positive_lines = lines.filter("quantity > 0 AND sales_amount > 0")
    return positive_lines.filter(all_not_null("product_id", "sale_date"))


def aggregate_monthly_sales(lines: DataFrame) -> DataFrame:
    """Aggregate priced lines into total ``units`` and ``amount`` per product and ``month``."""
    by_product_month = filter_priced_lines(lines).groupBy(
        "product_id", periods.month_start().alias("month")
    )
    return by_product_month.agg(
        F.sum("quantity").alias("units"), F.sum("sales_amount").alias("amount")
    )


def find_price_outliers(lines: DataFrame, factor: float, min_peers: int) -> DataFrame:
    """Return lines priced more than ``factor`` times above or below the product's monthly median."""
    group_keys = ["product_id", "month"]
    priced_lines = cast_decimals_to_double(filter_priced_lines(lines)).withColumns(
        {"unit_price": expr("sales_amount / quantity"), "month": periods.month_start()}
    )
    priced_lines = materialize(priced_lines, "priced-lines")
    median_prices = (
        exact_medians(priced_lines, group_keys, "unit_price")
        .filter(col("value_count") >= min_peers)
        .selectExpr(*group_keys, "median AS median_price", "value_count AS peer_count")
    )
    price = col("unit_price")
    median = col("median_price")
    # Add a tolerance so floating-point rounding cannot flag a price exactly at the threshold.
    threshold = factor * (1 + 1e-12)
    is_outlier = (price > median * threshold) | (price < median / threshold)
    return (
        lookup(priced_lines, median_prices, group_keys, "inner")
        .filter(is_outlier)
        .drop("month")
    )


def build_sales_bridge(lines: DataFrame) -> DataFrame:
    """Decompose month-over-month sales changes into price, volume and assortment effects.

    For products sold in both months, the price factor reprices last month's units at this
    month's prices, and the volume factor captures the remaining growth.
    """
    # Emit each product-month twice: as the current period and as the next month's base period.
    stacked_sales = aggregate_monthly_sales(lines).selectExpr(
        "product_id",
        """stack(2, month, amount, units, NULL, NULL,
                    add_months(month, 1), NULL, NULL, amount, units)
           AS (month, amount, units, base_amount, base_units)""",
    )
    metric_cols = ("amount", "units", "base_amount", "base_units")
    product_months = stacked_sales.groupBy("product_id", "month").agg(
        *(F.max(c).alias(c) for c in metric_cols)
    )
    in_both_months = col("amount").isNotNull() & col("base_amount").isNotNull()
    repriced_amount = expr("double(amount) / double(units) * double(base_units)")
    monthly_totals = product_months.groupBy(
        periods.month_label("month").alias("sale_month")
    ).agg(
        F.sum("base_amount").alias("previous_sales"),
        F.sum("amount").alias("current_sales"),
        sum_where(~in_both_months, "amount").alias("new_sales"),
        sum_where(~in_both_months, "base_amount").alias("lost_sales"),
        sum_where(in_both_months, "base_amount").alias("base_sales"),
        total(repriced_amount).alias("repriced_sales"),
        sum_where(in_both_months, "amount").alias("common_sales"),
    )
    return cast_decimals_to_double(monthly_totals.dropna()).selectExpr(
        "* EXCEPT (common_sales)",
        "try_divide(repriced_sales, base_sales) AS price_factor",
        "try_divide(common_sales, repriced_sales) AS volume_factor",
    )


def compute_price_index(lines: DataFrame) -> DataFrame:
    """Compute a monthly price index, with base 100 in the month with the most products.

    Log prices are fitted with product and month fixed effects, so changes in product mix do not
    affect the index. A month that shares no product with the other months has no index.
    """
    log_prices = aggregate_monthly_sales(lines).select(
        col("product_id").alias("subject"),
        periods.month_label("month").alias("period"),
        expr("ln(double(amount) / double(units))").alias("value"),
    )
    return fit_period_effects(log_prices).selectExpr(
        "period AS sale_month",
        "subjects AS product_count",
        "100 * exp(effect) AS price_index",
    )


def price_outliers(
    spark: SparkSession,
    source: Source,
    rules: Rules = STANDARD,
    factor: float = 4.0,
    min_peers: int = 5,
) -> DataFrame:
    """Find outliers such as misplaced decimal points or USD prices entered as local currency."""
    return find_price_outliers(
        Books(spark, source, rules).flat_lines, factor, min_peers
    )


def price_volume_bridge(
    spark: SparkSession, source: Source, rules: Rules = STANDARD
) -> DataFrame:
    """Split each month's change in sales into inflation, volume, and products gained or lost."""
    return build_sales_bridge(Books(spark, source, rules).flat_lines)


def local_price_index(
    spark: SparkSession, source: Source, rules: Rules = STANDARD
) -> DataFrame:
    """Measure local-currency inflation from the business's own prices."""
    return compute_price_index(Books(spark, source, rules).flat_lines)
