"""Product reports: profitability, top products, missing costs and below-cost sales."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, grouping, row_number, when

from marginbook.books import Books
from marginbook.functions import measures, periods
from marginbook.functions.aggregates import (
    most_frequent,
    order_by_amount_desc,
    total,
    sum_where,
)
from marginbook.functions.cells import all_not_null
from marginbook.rules import HALF_CENT, STANDARD, Rules
from marginbook.sources.inputs import Source


def missing_cost_counts(ledger: DataFrame, keep_unnamed: bool = False) -> DataFrame:
    """Count ledger lines with a null cost for each product, sorted by ``product_id``.

    ``keep_unnamed`` adds a final row for lines whose ``product_id`` is also null.
    """
    lines = ledger.filter("cost IS NULL")
    if not keep_unnamed:
        lines = lines.filter(all_not_null("product_id"))
    counts = lines.groupBy("product_id").agg(F.count("*").alias("line_count"))
    return counts.orderBy(asc_nulls_last("product_id"))


def profitability(ledger: DataFrame, rules: Rules) -> DataFrame:
    """Compute each product's most frequent name, units, income, returns, profit and customer count.

    Grouping sets count a product's lines by name and, separately, by buyer in a single pass, so
    a product with many buyers is never collected in a single task.
    """
    is_sale = measures.is_invoice(rules)
    buyer = when(is_sale, col("account_no"))
    lines = ledger.filter(all_not_null("product_id")).withColumn("buyer", buyer)
    grouping_sets = [["product_id", "product_name"], ["product_id", "buyer"]]
    subtotals = lines.groupingSets(
        grouping_sets, "product_id", "product_name", "buyer"
    ).agg(
        (grouping("buyer") == 1).alias("by_name"),
        F.count("*").alias("lines"),
        sum_where(is_sale, "quantity").alias("units_sold"),
        sum_where(is_sale, "line_income").alias("sales_income"),
        (0 - sum_where(~is_sale, "line_income")).alias("returned_income"),
        total("real_gross_profit").alias("gross_profit"),
    )
    metrics = ("units_sold", "sales_income", "returned_income", "gross_profit")
    products = subtotals.groupBy("product_id").agg(
        most_frequent("product_name", "lines").alias("product_name"),
        *(sum_where(col("by_name"), name).alias(name) for name in metrics),
        F.count("buyer").alias("customer_count"),
    )
    income = col("sales_income")
    return_share = when(income > HALF_CENT, col("returned_income") / income)
    return products.select(
        "product_id",
        "product_name",
        *metrics,
        return_share.alias("return_share"),
        "customer_count",
    )


def most_profitable(ledger: DataFrame, count: int) -> DataFrame:
    """Return the top ``count`` products by profit for each branch and month.

    Spark applies the rank filter in every task before the shuffle, so only each task's top rows
    are shuffled, even for a large branch.
    """
    profits = (
        ledger.filter(
            all_not_null("location", "sale_date", "product_id", "real_gross_profit")
        )
        .groupBy("location", periods.month_label().alias("sale_month"), "product_id")
        .agg(
            F.sum("real_gross_profit").alias("gross_profit"),
            F.count("*").alias("line_count"),
        )
    )
    rank_window = Window.partitionBy("location", "sale_month").orderBy(
        *order_by_amount_desc("gross_profit", "product_id")
    )
    return (
        profits.withColumn("rank_no", row_number().over(rank_window))
        .filter(col("rank_no") <= count)
        .select(
            "location",
            "sale_month",
            "rank_no",
            "product_id",
            "gross_profit",
            "line_count",
        )
    )


def sold_below_cost(ledger: DataFrame, rules: Rules) -> DataFrame:
    """Return salesperson-product pairs with any line's income below unit cost times quantity."""
    shortfall = col("cost") * col("quantity") - col("line_income")
    return (
        ledger.filter(measures.is_invoice(rules))
        .filter("quantity > 0 AND cost > 0 AND line_income IS NOT NULL")
        .withColumn("loss", when(shortfall > HALF_CENT, shortfall))
        .groupBy("salesperson", "product_id")
        .agg(
            F.count("*").alias("line_count"),
            F.count("loss").alias("below_cost_lines"),
            F.sum("loss").alias("shortfall"),
            F.max("loss").alias("worst_shortfall"),
        )
        .filter("below_cost_lines > 0")
    )


def product_profitability(
    spark: SparkSession, source: Source, rules: Rules = STANDARD
) -> DataFrame:
    """Report sales, profit and returns for each product."""
    return profitability(Books(spark, source, rules).ledger, rules)


def top_products_by_location(
    spark: SparkSession, source: Source, rules: Rules = STANDARD, count: int = 10
) -> DataFrame:
    """List the most profitable products for each branch and month."""
    return most_profitable(Books(spark, source, rules).profit_ledger, count)


def below_cost_sales(
    spark: SparkSession, source: Source, rules: Rules = STANDARD
) -> DataFrame:
    """Report below-cost sales and losses by salesperson and product, accounting for quantity."""
    return sold_below_cost(Books(spark, source, rules).profit_ledger, rules)
