"""The ledger of flat sale lines, under the lenient rules.

Conflicting lookup matches are not resolved: a line fans out for every register amount of its
invoice, every exchange rate for its date and every cost of its product. No rules are applied for
years, credit notes, quantities or VAT.

Copies that end up identical, such as a labour line with two listed costs, form one ledger row
but count separately in totals. They are merged in the small lookup tables and recorded as the
row's ``weight``, which avoids an extra shuffle to deduplicate the wide ledger.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from marginbook.functions import cells, measures
from marginbook.functions.aggregates import sum_if_complete, total
from marginbook.operators.columns import cast_decimals_to_double
from marginbook.operators.lookup import lookup
from marginbook.plans.ledger import LOOKUP_COLUMNS, PaymentLookups, attach_costs
from marginbook.plans.lookups import cost_entries, register_entries
from marginbook.rules import Rules
from marginbook.storage.scratch import materialize

FLAT_MEASURE_COLUMNS = ("invoice_total", "income", "line_income", "gross_profit")


def lenient_payments(
    usd_register: DataFrame, exchange_rates: DataFrame, rules: Rules
) -> PaymentLookups:
    """Build lookups of all distinct amounts per invoice and all distinct rates per day.

    Each amount is weighted by its number of distinct raw text representations.
    """
    entries = register_entries(usd_register, rules).select(
        col("invoice_no").alias("txn_no"), "currency", "usd_amount", "usd_text"
    )
    invoices = (
        entries.distinct()
        .groupBy("txn_no", "currency", "usd_amount")
        .agg(count("*").alias("usd_weight"))
    )
    rates = exchange_rates.select(
        cells.parse_loose_date("date_text").alias("sale_date"),
        cells.parse_decimal("rate_text").alias("rate"),
    )
    return PaymentLookups(materialize(invoices, "register-amounts"), rates.distinct())


def lenient_costs(product_costs: DataFrame, rules: Rules) -> DataFrame:
    """Return all distinct costs per product, merging labour costs into one weighted zero-cost row."""
    return (
        cost_entries(product_costs)
        .select("product_id", "cost")
        .distinct()
        .groupBy("product_id", measures.cost_of_goods(rules).alias("cost"))
        .agg(count("*").alias("cost_weight"))
    )


def _document_invoice_totals(costed_lines: DataFrame, invoices: DataFrame) -> DataFrame:
    """Return one row per document and register amount, with the document's ``invoice_total``."""
    weighted_amount = expr("sales_amount * coalesce(cost_weight, 1)")
    totals = costed_lines.groupBy("txn_no").agg(
        sum_if_complete(weighted_amount).alias("amount")
    )
    # The whole document fans out once per register entry, which multiplies its total.
    entry_counts = invoices.groupBy("txn_no").agg(F.sum("usd_weight").alias("entries"))
    totals = lookup(totals, entry_counts, ["txn_no"]).selectExpr(
        "txn_no",
        "amount * coalesce(entries, 1) AS invoice_total",
        "entries IS NULL AS is_local",
    )
    totals = materialize(totals, "document-totals")
    # Inner joins allow skew splitting on either side, which handles invoices with very many amounts.
    usd_totals = lookup(totals, invoices, ["txn_no"], "inner")
    return usd_totals.unionByName(totals.filter("is_local"), allowMissingColumns=True)


def post_flat_lines(
    lines: DataFrame, payments: PaymentLookups, costs: DataFrame, rules: Rules
) -> DataFrame:
    """Build the lenient ledger from distinct sale lines, including each row's ``weight``."""
    costed_lines = attach_costs(lookup(lines, payments.rates, ["sale_date"]), costs)
    weight = expr("coalesce(usd_weight, 1) * coalesce(cost_weight, 1)")
    with_measures = (
        lookup(
            costed_lines,
            _document_invoice_totals(costed_lines, payments.invoices),
            ["txn_no"],
            "inner",
        )
        .withColumns(
            {
                "currency": measures.paid_currency(),
                "cost": measures.cost_of_goods(rules),
            }
        )
        .withColumn("income", measures.document_income(rules))
        .withColumn("line_income", measures.allocated_income())
        .withColumns({"gross_profit": measures.margin(), "weight": weight})
    )
    return cast_decimals_to_double(
        with_measures.select(
            *lines.columns, *LOOKUP_COLUMNS, *FLAT_MEASURE_COLUMNS, "weight"
        )
    )


def weighted_income() -> Column:
    """Return an aggregate that sums flat ledger ``line_income``, weighted by ``weight``."""
    return total(col("line_income") * col("weight"))
