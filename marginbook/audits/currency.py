"""Reconciliation of the USD register and exchange rates against sales."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    broadcast,
    col,
    count,
    count_if,
    date_add,
    expr,
    last_day,
    when,
)

from marginbook.books import Books
from marginbook.functions import measures, periods
from marginbook.functions.aggregates import total, sum_where
from marginbook.functions.cells import all_not_null
from marginbook.operators.columns import cast_decimals_to_double
from marginbook.operators.lookup import lookup
from marginbook.operators.medians import exact_medians
from marginbook.plans import lookups
from marginbook.plans.ledger import PaymentLookups, attach_payments, with_income
from marginbook.plans.lines import combined_lines, document_totals
from marginbook.rules import HALF_CENT, STANDARD, Rules
from marginbook.sources.inputs import Source

# Flag a rate that rises or falls by more than this factor relative to the previous rate.
RATE_JUMP_FACTOR = 2

# Maps each check name to the (sales column, register column) pair that it compares.
_REGISTER_CHECKS = {
    "account_agrees": ("account_no", "usd_account_no"),
    "date_agrees": ("sale_date", "usd_date"),
    "location_agrees": ("location", "usd_location"),
}


def reconcile_register_entries(register: DataFrame, lines: DataFrame) -> DataFrame:
    """Check each register entry's account, date and location against its sales lines.

    A check passes if any line matches. It is null if the entry has no lines or that field is null.
    """
    entries = register.filter(all_not_null("invoice_no"))
    sales = lines.withColumnRenamed("txn_no", "invoice_no")
    checks = [
        expr(
            f"bool_or({sales_col} <=> {register_col}) FILTER (WHERE {register_col} IS NOT NULL) AS {name}"
        )
        for name, (sales_col, register_col) in _REGISTER_CHECKS.items()
    ]
    check_results = (
        lookup(sales, entries, ["invoice_no"], "inner")
        .groupBy("invoice_no")
        .agg(
            count("*").alias("line_count"),
            F.sum("sales_amount").alias("local_amount"),
            *checks,
        )
    )
    reconciled = entries.select("invoice_no", "usd_amount").join(
        check_results, "invoice_no", "left"
    )
    return cast_decimals_to_double(reconciled.fillna({"line_count": 0}))


def find_unbalanced_invoices(
    lines: DataFrame, payments: PaymentLookups, rules: Rules
) -> DataFrame:
    """Return USD invoices whose posted line income does not sum to their net amount."""
    lines_with_payments = attach_payments(
        lines.filter(measures.is_invoice(rules)), payments
    )
    is_posted = measures.has_quantity()
    return (
        with_income(lines_with_payments.filter("usd_amount IS NOT NULL"), rules)
        .groupBy("txn_no")
        .agg(
            F.max("income").alias("net_usd"),
            sum_where(is_posted, "line_income").alias("posted_income"),
            count_if(~is_posted).alias("dropped_lines"),
            bool_or(col("invoice_total") == 0).alias("zero_total"),
        )
        .withColumn("lost_income", col("net_usd") - col("posted_income"))
        .filter(F.abs("lost_income") > HALF_CENT)
        .select(
            "txn_no",
            "net_usd",
            "posted_income",
            "lost_income",
            "dropped_lines",
            "zero_total",
        )
    )


def check_rate_coverage(
    exchange_rates: DataFrame, lines: DataFrame, year: int
) -> DataFrame:
    """Return the exchange rate status and sales totals for each day of ``year``."""
    usable_rates = lookups.usable_rates(exchange_rates)
    rates_by_date = lookups.listed_rates(exchange_rates).groupBy("rate_date")
    previous_rates = lookups.rate_calendar(usable_rates).select(
        date_add("day", 1).alias("rate_date"),
        col("carried_rate").alias("previous_rate"),
    )
    daily_sales = lines.groupBy(col("sale_date").alias("rate_date")).agg(
        count("*").alias("line_count"), total("sales_amount").alias("local_amount")
    )
    date_col = periods.explode_date_range(date(year, 1, 1), date(year, 12, 31)).alias(
        "rate_date"
    )
    date_spine = lines.sparkSession.range(0, 1, numPartitions=1).select(date_col)
    for daily_df in (
        rates_by_date.agg(count("*").alias("rate_count")),
        usable_rates,
        previous_rates,
        daily_sales,
    ):
        date_spine = date_spine.join(broadcast(daily_df), "rate_date", "left")

    rate = col("usable_rate")
    prev_rate = col("previous_rate")
    finding = (
        when(col("rate_count") == 0, "absent")
        .when(col("rate_count") > 1, "conflict")
        .when(rate.isNull(), "unusable")
        .when(
            (rate > prev_rate * RATE_JUMP_FACTOR)
            | (rate * RATE_JUMP_FACTOR < prev_rate),
            "jump",
        )
        .otherwise("ok")
    )
    sales_cols = ["line_count", "local_amount"]
    coverage = date_spine.fillna(0, ["rate_count", *sales_cols]).withColumn(
        "finding", finding
    )
    return cast_decimals_to_double(
        coverage.select(
            "rate_date", "rate_count", rate, prev_rate, "finding", *sales_cols
        )
    )


def compute_income_at_filled_rates(
    ledger: DataFrame, usable_rates: DataFrame, rules: Rules
) -> DataFrame:
    """Compute income per day and branch for lines missing a rate, using forward-filled rates."""
    is_credit_note = measures.is_credit_note(rules)
    missing_rate_lines = ledger.filter(
        "sale_date IS NOT NULL AND coalesce(rate, 0) = 0"
    ).filter(is_credit_note | ~measures.is_usd())
    calendar = lookups.rate_calendar(usable_rates).withColumnRenamed("day", "sale_date")
    converted_amount = when(
        is_credit_note, measures.converted_return("carried_rate")
    ).otherwise(measures.converted_sale("carried_rate"))
    recovered_income = when(col("rate_date").isNotNull(), total(converted_amount))
    return cast_decimals_to_double(
        missing_rate_lines.join(broadcast(calendar), "sale_date", "left")
        .groupBy("sale_date", "location", "rate_date", "carried_rate")
        .agg(count("*").alias("line_count"), recovered_income.alias("recovered_income"))
    )


def compute_month_end_values(
    lines: DataFrame, usd_invoices: DataFrame, usable_rates: DataFrame, rules: Rules
) -> DataFrame:
    """Convert local-currency receipts to USD at sale-date and month-end rates, per month and branch.

    Both conversions use the latest usable rate as of their date. Lines that are undated or predate
    the first usable rate count towards ``local_takings`` but neither USD value; they are also
    reported as unvalued.
    """
    calendar = broadcast(lookups.rate_calendar(usable_rates).drop("rate_date"))
    is_credit_note = measures.is_credit_note(rules)
    signed_amount = when(is_credit_note, -col("sales_returns")).otherwise(
        col("sales_amount")
    )
    is_rate_missing = col("sale_rate").isNull()
    usd_at_sale = total(expr("taken / sale_rate"))
    usd_at_month_end = total(when(~is_rate_missing, expr("taken / closing_rate")))
    return (
        lookup(
            lines.filter(measures.has_quantity()), usd_invoices, ["txn_no"], "left_anti"
        )
        .groupBy("sale_date", "location")
        .agg(
            total(signed_amount).cast("double").alias("taken"),
            count("*").alias("lines"),
        )
        .withColumn("month_end", last_day("sale_date"))
        .join(calendar.toDF("sale_date", "sale_rate"), "sale_date", "left")
        .join(calendar.toDF("month_end", "closing_rate"), "month_end", "left")
        .groupBy(periods.partition_month().alias("sale_month"), "location")
        .agg(
            F.sum("taken").alias("local_takings"),
            usd_at_sale.alias("usd_at_sale"),
            usd_at_month_end.alias("usd_at_month_end"),
            (usd_at_sale - usd_at_month_end).alias("usd_lost"),
            sum_where(is_rate_missing, "lines").alias("unvalued_lines"),
            sum_where(is_rate_missing, "taken").alias("unvalued_takings"),
        )
    )


def compute_implied_rates(
    lines: DataFrame, usd_invoices: DataFrame, usable_rates: DataFrame, rules: Rules
) -> DataFrame:
    """Summarise the daily exchange rates implied by USD invoices, alongside the listed rate."""
    invoices = (
        document_totals(lines.filter(measures.is_invoice(rules)))
        .filter("invoice_total > 0 AND invoice_date IS NOT NULL")
        .join(usd_invoices.filter("usd_amount > 0"), "txn_no")
        .withColumns(
            {"sale_date": col("invoice_date"), "rate": measures.implied_rate(rules)}
        )
    )
    daily_stats = exact_medians(invoices, ["sale_date"], "rate")
    return cast_decimals_to_double(
        lookups.with_usable_rate(daily_stats, usable_rates)
    ).selectExpr(
        "sale_date",
        "value_count AS invoice_count",
        "lowest AS lowest_rate",
        "median AS median_rate",
        "highest AS highest_rate",
        "usable_rate AS listed_rate",
        "median / usable_rate AS rate_ratio",
    )


def usd_register_reconciliation(
    spark: SparkSession, source: Source, rules: Rules = STANDARD
) -> DataFrame:
    """Flag register entries with no matching sale, or with a mismatched account, date or branch."""
    books = Books(spark, source, rules)
    lines = combined_lines(books.report_rows, books.flat_sales, rules)
    return reconcile_register_entries(books.register, lines)


def usd_allocation_leakage(
    spark: SparkSession, source: Source, rules: Rules = STANDARD
) -> DataFrame:
    """List USD invoices that lose income because of lines with no quantity or a zero total."""
    books = Books(spark, source, rules)
    return find_unbalanced_invoices(books.stored_lines, books.payments, rules)


def rate_coverage_audit(
    spark: SparkSession, source: Source, rules: Rules = STANDARD
) -> DataFrame:
    """Check each day of the year for missing, conflicting or unusable rates and rate jumps."""
    books = Books(spark, source, rules)
    return check_rate_coverage(books.exchange_rates, books.lines, rules.year)


def carried_rate_income(
    spark: SparkSession, source: Source, rules: Rules = STANDARD
) -> DataFrame:
    """Estimate the income missing from the ledger on days without an exchange rate."""
    books = Books(spark, source, rules)
    return compute_income_at_filled_rates(
        books.income_ledger, books.usable_rates, rules
    )


def devaluation_loss(
    spark: SparkSession, source: Source, rules: Rules = STANDARD
) -> DataFrame:
    """Compute each branch's USD loss from holding local-currency receipts until month end."""
    books = Books(spark, source, rules)
    return compute_month_end_values(
        books.lines, books.payments.invoices, books.usable_rates, rules
    )


def implied_exchange_rates(
    spark: SparkSession, source: Source, rules: Rules = STANDARD
) -> DataFrame:
    """Compare the effective rate paid by USD customers each day with the listed rate."""
    books = Books(spark, source, rules)
    return compute_implied_rates(
        books.lines, books.payments.invoices, books.usable_rates, rules
    )
