"""Unit cost imputation for products that procurement has not priced yet."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    expr,
    greatest,
    least,
    lit,
    log,
    struct,
    try_divide,
    when,
)

from marginbook.books import Books
from marginbook.functions import measures
from marginbook.functions.aggregates import total
from marginbook.functions.cells import all_not_null
from marginbook.operators.lookup import lookup
from marginbook.operators.medians import exact_medians
from marginbook.plans.ledger import post_income
from marginbook.plans.lines import lines_with_booked_cost
from marginbook.rules import STANDARD, Rules
from marginbook.sources.inputs import Source
from marginbook.storage.outputs import OutputFolder
from marginbook.storage.scratch import materialize

# Cost-to-price ratios beyond this factor in either direction are clipped as data entry errors.
MAX_COST_RATIO = 8.0

# Prior weight, in products, for shrinking category statistics towards the global statistics.
PRIOR_PRODUCTS = 1

# Variance floor, so that no predictor is assumed to have an error below about 1%.
MIN_VARIANCE = 1e-4


def _log_ratio(cost: Column, price: Column, max_ratio: float) -> Column:
    """Return the clipped log of cost over price, or null unless both are positive."""
    limit = math.log(max_ratio)
    ratio = log(try_divide(cost, price))
    return when(
        (cost > 0) & (price > 0), greatest(least(ratio, lit(limit)), lit(-limit))
    )


def build_cost_features(
    booked_ledger: DataFrame,
    costs: DataFrame,
    rules: Rules,
    max_ratio: float = MAX_COST_RATIO,
) -> DataFrame:
    """Return each product's median ``unit_price``, ``known_cost`` and mean log ``booked_share``."""
    product_lines = booked_ledger.filter(
        measures.is_invoice(rules) & ~measures.is_labour(rules)
    )
    sales = product_lines.filter("quantity > 0 AND line_income > 0").select(
        "product_id",
        expr("line_income / quantity AS unit_price"),
        _log_ratio(col("booked_cost"), col("sales_amount"), max_ratio).alias(
            "booked_share"
        ),
    )
    sales = materialize(sales, "unit-prices")
    booked_ratios = sales.groupBy("product_id").agg(
        avg("booked_share").alias("booked_share")
    )
    return (
        exact_medians(sales, ["product_id"], "unit_price")
        .selectExpr("product_id", "median AS unit_price")
        .join(
            costs.selectExpr("product_id", "double(cost) AS known_cost"),
            "product_id",
            "left",
        )
        .join(booked_ratios, "product_id")
    )


def _with_peer_errors(products: DataFrame, predictor: str) -> DataFrame:
    """Add the leave-one-out ``bias`` and ``variance`` of a predictor of ``true_share``.

    Errors are summed globally and per category. Each product's own contribution is then
    subtracted, so its known cost does not leak into its estimate.
    """
    error = col("true_share") - col(predictor)
    terms = {
        "n": error.isNotNull().cast("double"),
        "sum": error,
        "squares": error * error,
    }
    sums = struct(*(total(term).alias(name) for name, term in terms.items()))
    category_sums = products.groupBy("category").agg(sums.alias("kin"))
    df = lookup(products, category_sums, ["category"]).withColumn(
        "all", products.agg(sums).scalar()
    )

    def leave_one_out(scope: str, name: str) -> Column:
        return col(scope)[name] - coalesce(terms[name], lit(0))

    def smoothed_mean(name: str) -> Column:
        global_mean = leave_one_out("all", name) / greatest(
            leave_one_out("all", "n"), lit(1)
        )
        smoothed_sum = leave_one_out("kin", name) + PRIOR_PRODUCTS * global_mean
        return smoothed_sum / (leave_one_out("kin", "n") + PRIOR_PRODUCTS)

    bias = smoothed_mean("sum")
    variance = greatest(smoothed_mean("squares") - bias * bias, lit(MIN_VARIANCE))
    return df.withColumns({"bias": bias, "variance": variance}).drop("kin", "all")


def estimated_costs(
    products: DataFrame, max_ratio: float = MAX_COST_RATIO
) -> DataFrame:
    """Estimate every product's cost without using its own known cost.

    Two predictors of the cost-to-price ratio are combined: the price alone, since each category
    has a typical markup, and the ratio booked by the accounting system, which is understated due
    to inflation. Each is bias-corrected and inverse-variance weighted using its errors on the
    other products.
    """
    features = products.withColumns(
        {
            "category": measures.product_category(),
            "true_share": _log_ratio(col("known_cost"), col("unit_price"), max_ratio),
            "whole_price": lit(0.0),
        }
    )
    features = materialize(features, "goods")
    markup_estimates, booked_estimates = (
        _with_peer_errors(features, predictor).withColumn(
            "guess", col(predictor) + col("bias")
        )
        for predictor in ("whole_price", "booked_share")
    )
    cost_ratio = expr("exp(sum(guess / variance) / sum(1 / variance))")
    return (
        markup_estimates.unionByName(booked_estimates.filter(all_not_null("guess")))
        .groupBy("product_id", "unit_price", "known_cost")
        .agg((col("unit_price") * cost_ratio).alias("estimated_cost"))
    )


def missing_cost_estimates(
    spark: SparkSession,
    source: Source,
    rules: Rules = STANDARD,
    output: str | None = None,
    max_ratio: float = MAX_COST_RATIO,
) -> DataFrame:
    """Estimate each product's unit cost from other products and write estimates for missing costs.

    The result also includes products with a known cost, so that accuracy can be evaluated.
    """
    books = Books(spark, source, rules)
    booked_lines = lines_with_booked_cost(books.report_rows, rules)
    lines = materialize(
        booked_lines.drop("account_name", "product_name"), "booked-lines"
    )
    ledger = post_income(lines, books.payments, rules)
    products = build_cost_features(ledger, books.costs, rules, max_ratio)
    estimates = materialize(estimated_costs(products, max_ratio), "estimates")
    imputed_costs = estimates.filter("known_cost IS NULL").selectExpr(
        "product_id", "unit_price", "estimated_cost", "true AS is_estimate"
    )
    OutputFolder(spark, output).csv("estimated_costs", imputed_costs)
    return estimates
