"""Valuation steps that show each ledger lookup and measure alongside its inputs.

These views cover all cleaned lines, including those with no quantity, which the ledger drops last.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession

from marginbook.books import Books
from marginbook.functions import measures
from marginbook.operators.columns import cast_decimals_to_double
from marginbook.operators.lookup import lookup
from marginbook.plans.ledger import (
    attach_costs,
    attach_payments,
    with_income,
    with_profit,
)
from marginbook.rules import STANDARD, Rules
from marginbook.sources.inputs import Source


def _select_output(lines_df: DataFrame, *columns: Column | str) -> DataFrame:
    return cast_decimals_to_double(
        lines_df.select("txn_no", "sale_date", "product_id", *columns)
    )


def _lines_with_income(books: Books) -> DataFrame:
    return with_income(attach_payments(books.stored_lines, books.payments), books.rules)


def _costed(books: Books) -> DataFrame:
    return with_profit(
        attach_costs(_lines_with_income(books), books.costs), books.rules
    )


def join_usd_invoices(
    spark: SparkSession, source: Source, rules: Rules = STANDARD
) -> DataFrame:
    """Left join lines to the USD register on transaction number."""
    books = Books(spark, source, rules)
    return _select_output(
        lookup(books.lines, books.payments.invoices, ["txn_no"]),
        "currency",
        "usd_amount",
    )


def default_currency(
    spark: SparkSession, source: Source, rules: Rules = STANDARD
) -> DataFrame:
    """Return each line's currency, defaulting to local if its invoice is not in the register."""
    currency = measures.paid_currency().alias("currency")
    return _select_output(join_usd_invoices(spark, source, rules), currency)


def join_daily_rates(
    spark: SparkSession, source: Source, rules: Rules = STANDARD
) -> DataFrame:
    """Join each line to every exchange rate listed for its sale date."""
    books = Books(spark, source, rules)
    return _select_output(
        lookup(books.lines, books.payments.rates, ["sale_date"]), "rate"
    )


def join_product_costs(
    spark: SparkSession, source: Source, rules: Rules = STANDARD
) -> DataFrame:
    """Join each line to its product's cost in the cost master."""
    books = Books(spark, source, rules)
    return _select_output(attach_costs(books.lines, books.costs), "cost")


def zero_labour_cost(
    spark: SparkSession, source: Source, rules: Rules = STANDARD
) -> DataFrame:
    """Return each line's listed cost and its charged cost, which is zero for labour."""
    costs_df = join_product_costs(spark, source, rules)
    return costs_df.withColumn("charged_cost", measures.cost_of_goods(rules))


def attach_invoice_totals(
    spark: SparkSession, source: Source, rules: Rules = STANDARD
) -> DataFrame:
    """Return each line's local-currency amount and its invoice total."""
    books = Books(spark, source, rules)
    joined_df = attach_payments(books.stored_lines, books.payments, local_totals=True)
    return _select_output(joined_df, "sales_amount", "invoice_total")


def income_in_usd(
    spark: SparkSession, source: Source, rules: Rules = STANDARD
) -> DataFrame:
    """Compute USD income by removing VAT from USD invoices and converting local-currency lines."""
    columns = ("currency", "usd_amount", "sales_amount", "rate", "income")
    return _select_output(_lines_with_income(Books(spark, source, rules)), *columns)


def allocate_invoice_income(
    spark: SparkSession, source: Source, rules: Rules = STANDARD
) -> DataFrame:
    """Allocate each USD invoice's income to its lines, pro rata by local-currency amount."""
    share = measures.allocated_income().alias("allocated_income")
    return _select_output(
        _lines_with_income(Books(spark, source, rules)),
        "currency",
        "sales_amount",
        "income",
        share,
    )


def credit_note_income(
    spark: SparkSession, source: Source, rules: Rules = STANDARD
) -> DataFrame:
    """Return each line's final income, with returns on credit notes treated as refunds."""
    return _select_output(
        _lines_with_income(Books(spark, source, rules)),
        "sales_returns",
        "rate",
        "line_income",
    )


def line_vat(spark: SparkSession, source: Source, rules: Rules = STANDARD) -> DataFrame:
    """Return each line's taxable amount and VAT in its payment currency."""
    taxable = measures.taxable_amount().alias("taxable")
    return _select_output(
        _lines_with_income(Books(spark, source, rules)), "currency", taxable, "vat"
    )


def gross_profit(
    spark: SparkSession, source: Source, rules: Rules = STANDARD
) -> DataFrame:
    """Return each line's gross profit (income minus cost)."""
    margin = measures.margin().alias("gross_profit")
    return _select_output(
        _costed(Books(spark, source, rules)), "line_income", "cost", margin
    )


def real_gross_profit(
    spark: SparkSession, source: Source, rules: Rules = STANDARD
) -> DataFrame:
    """Return each line's margin and its recognized gross profit, which is zero for credit notes."""
    margin = measures.margin().alias("gross_profit")
    return _select_output(
        _costed(Books(spark, source, rules)), margin, "real_gross_profit"
    )


def drop_zero_quantity(
    spark: SparkSession, source: Source, rules: Rules = STANDARD
) -> DataFrame:
    """Return the cleaned lines to be posted: those with a non-zero (possibly negative) quantity."""
    return _select_output(
        Books(spark, source, rules).lines.filter(measures.has_quantity()), "quantity"
    )


def filter_missing_cost(
    spark: SparkSession, source: Source, rules: Rules = STANDARD
) -> DataFrame:
    """Return ledger lines with a null cost, and therefore unknown profit, with their income."""
    return _select_output(
        Books(spark, source, rules).profit_ledger.filter("cost IS NULL"), "line_income"
    )
