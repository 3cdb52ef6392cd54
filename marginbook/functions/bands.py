"""Expressions that classify the rows of a banded sales report by the ``year_text`` column."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import col, expr, when

from marginbook.functions.cells import quote_literal
from marginbook.rules import Rules

CONTEXT_COLUMNS = ("account_no", "account_name", "product_id", "product_name")


def is_customer_header(rules: Rules) -> Column:
    """Return true for the header row that starts a customer band."""
    return expr(f"year_text = {quote_literal(rules.customer_marker)}")


def is_product_header() -> Column:
    """Return true for a product header, whose ID starts with a three-character category and a slash."""
    return expr("substring(year_text, 4, 1) = '/'")


def is_subtotal(rules: Rules) -> Column:
    """Return true for the subtotal row that ends a customer band."""
    return expr(f"year_text = {quote_literal(rules.subtotal_marker)}")


def is_detail() -> Column:
    """Return true for a sale or credit line from any posting year."""
    return expr(r"year_text RLIKE r'\A[0-9]{4}\z'")


def is_ledger_detail(rules: Rules) -> Column:
    """Return true for a sale or credit line posted in the ledger year."""
    return expr(f"year_text = '{rules.year:d}'")


def header_context(rules: Rules) -> dict[str, Column]:
    """Extract the context columns that headers set for the rows below; null on non-header rows."""
    is_customer = is_customer_header(rules)
    is_product = is_product_header()
    return {
        "account_no": when(is_customer, col("period_text")),
        "account_name": when(is_customer, col("date_text")),
        "product_id": when(is_product, col("year_text")),
        "product_name": when(is_product, col("period_text")),
    }
