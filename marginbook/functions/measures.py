"""Monetary measures and predicates computed from the columns of enriched sale lines.

Measures are unrounded doubles: decimals are cast before division to avoid rounding to a fixed
scale. A null operand or division by zero returns null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import array_position, col, expr, lit, try_divide, when

from marginbook.functions.cells import quote_literal
from marginbook.rules import CURRENCIES, LOCAL_CURRENCY, USD, Rules

_IS_USD = f"currency = {quote_literal(USD)}"


def is_credit_note(rules: Rules) -> Column:
    """Return true for credit notes, identified solely by a number below the invoice range."""
    return expr(f"txn_no < {rules.first_invoice_no:d}")


def is_invoice(rules: Rules) -> Column:
    """Return true for documents with a number in the invoice range."""
    return expr(f"txn_no >= {rules.first_invoice_no:d}")


def is_labour(rules: Rules) -> Column:
    """Return true for hourly labour lines, as opposed to goods."""
    return expr(f"startswith(product_id, {quote_literal(rules.labour_prefix)})")


def is_usd() -> Column:
    """Return true if the line's document was paid in USD."""
    return expr(_IS_USD)


def has_quantity() -> Column:
    """Return true if the quantity is non-null and non-zero."""
    return expr("quantity IS NOT NULL AND quantity != 0")


def product_category() -> Column:
    """Extract the category from the first three characters of the product ID."""
    return expr("left(product_id, 3)")


def paid_currency() -> Column:
    """Return the payment currency, defaulting to local for documents not in the USD register."""
    return expr(f"IF({_IS_USD}, {quote_literal(USD)}, {quote_literal(LOCAL_CURRENCY)})")


def currency_sort_order() -> Column:
    """Return the currency's 1-based sort position in reports."""
    return array_position(lit(list(CURRENCIES)), col("currency")).cast("int")


def net_usd(rules: Rules) -> Column:
    """Return the invoice-level USD amount from the register, excluding VAT."""
    return expr("double(usd_amount)") / rules.vat_factor


def implied_rate(rules: Rules) -> Column:
    """Return the exchange rate implied by a USD invoice, in local currency per USD."""
    gross = expr("double(invoice_total)") * rules.vat_factor
    return try_divide(gross, expr("double(usd_amount)"))


def converted_sale(rate_col: str = "rate") -> Column:
    """Convert the line's local amount to USD. The source amount already excludes VAT."""
    return expr(f"try_divide(double(sales_amount), double({rate_col}))")


def converted_return(rate_col: str = "rate") -> Column:
    """Convert the line's returns to USD, negated as lost income and so usually negative."""
    return expr(f"try_divide(double(-sales_returns), double({rate_col}))")


def document_income(rules: Rules) -> Column:
    """Return the net invoice total for USD lines, or the converted line amount otherwise."""
    return when(is_usd(), net_usd(rules)).otherwise(converted_sale())


def allocated_income() -> Column:
    """Return the line's share of ``income``, prorating USD invoices by local line amount."""
    share = "try_divide(double(sales_amount), double(invoice_total))"
    return expr(f"IF({_IS_USD}, {share} * income, income)")


def income_net_of_credits(rules: Rules) -> Column:
    """Return allocated income, or negated returns at the daily rate for credit notes."""
    return when(is_credit_note(rules), converted_return()).otherwise(allocated_income())


def cost_of_goods(rules: Rules, cost_col: str = "cost") -> Column:
    """Return the listed cost, or zero for labour because it is paid as salary."""
    return when(is_labour(rules), 0).otherwise(col(cost_col))


def margin() -> Column:
    """Return line income minus cost. The cost is applied once per line, regardless of quantity."""
    return expr("line_income - double(cost)")


def realised_profit(rules: Rules) -> Column:
    """Return the margin, or zero for credit notes."""
    return when(is_credit_note(rules), 0.0).otherwise(margin())


def taxable_amount() -> Column:
    """Return the amount subject to VAT, in the line's payment currency."""
    return expr(f"IF({_IS_USD}, line_income, double(sales_amount))")


def vat_due(rules: Rules) -> Column:
    """Return the VAT due in the line's payment currency. Do not sum it across currencies."""
    return taxable_amount() * rules.vat_rate
