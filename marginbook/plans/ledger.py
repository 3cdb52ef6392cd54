"""Build the banded report's ledger: USD income, gross profit and VAT for each sale line."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, when

from marginbook.functions import measures
from marginbook.operators.columns import cast_decimals_to_double
from marginbook.operators.lookup import lookup
from marginbook.plans.lines import REPORT_LINE_COLUMNS, document_totals
from marginbook.rules import Rules

LOOKUP_COLUMNS = ("currency", "usd_amount", "rate", "cost")
MEASURE_COLUMNS = ("income", "line_income", "real_gross_profit", "vat")
LEDGER_COLUMNS = (*REPORT_LINE_COLUMNS, *LOOKUP_COLUMNS, *MEASURE_COLUMNS)

# Skew threshold: documents with more lines than this are split across tasks.
MAX_GATHERED_LINES = 1 << 16


@dataclass(frozen=True)
class PaymentLookups:
    """Lookup tables for converting sales to USD, keyed by sale line columns.

    Attributes:
        invoices: ``txn_no``, ``currency`` and ``usd_amount`` of the documents paid in USD.
        rates: ``sale_date`` and ``rate``, used for all other documents.
    """

    invoices: DataFrame
    rates: DataFrame


def can_partition_by_document(lines: DataFrame) -> bool:
    """Return whether ``txn_no`` is never null and every document fits in a single task."""
    line_counts = lines.groupBy("txn_no").count()
    return line_counts.filter(
        f"txn_no IS NULL OR count > {MAX_GATHERED_LINES}"
    ).isEmpty()


def _attach_payments_colocated(
    lines_with_rates: DataFrame,
    invoices: DataFrame,
    scope: Sequence[str],
    local_totals: bool,
) -> DataFrame:
    """Add document payments and totals without reshuffling lines partitioned by document."""
    aliases = {
        name: f"_paid_{name}" for name in ("txn_no", *scope) if name in invoices.columns
    }
    # Use BETWEEN because an equality would make the scope a join key and shuffle the lines by it.
    in_scope = [
        expr(f"{n} BETWEEN {aliases[n]} AND {aliases[n]}")
        for n in scope
        if n in aliases
    ]
    has_invoice = col("txn_no") == col(aliases["txn_no"])
    joined = lines_with_rates.join(
        invoices.withColumnsRenamed(aliases), [has_invoice, *in_scope], "left"
    )
    amount = coalesce(
        F.sum("sales_amount").over(Window.partitionBy("txn_no", *scope)), lit(0)
    )
    with_totals = joined.withColumn(
        "invoice_total", when(has_invoice | lit(local_totals), amount)
    )
    return with_totals.drop(*aliases.values())


def attach_payments(
    lines: DataFrame,
    payments: PaymentLookups,
    scope: Sequence[str] = (),
    local_totals: bool = False,
    gathered: bool = False,
) -> DataFrame:
    """Add ``currency``, ``usd_amount``, ``rate`` and ``invoice_total`` to distinct sale lines.

    A date with two rates duplicates its lines, and the duplicates count toward the invoice total.
    By default, totals are aggregated and joined back instead of computed over a window, to avoid
    skew from large documents. They are joined to the USD register first, so the lines need only
    one join by document.

    Args:
        lines: The sale lines.
        payments: The lookup tables, with one row per invoice, or per invoice and scope.
        scope: Additional grouping columns for invoice totals.
        local_totals: Whether to also total documents paid in local currency. The ledger does not
            need these totals, and omitting them makes the join smaller.
        gathered: Whether ``can_partition_by_document`` holds and no scope value is null. If so,
            totals are computed over a window, so lines are read once and shuffled at most once.
    """
    lines_with_rates = lookup(lines, payments.rates, ["sale_date"])
    if gathered:
        joined = _attach_payments_colocated(
            lines_with_rates, payments.invoices, scope, local_totals
        )
    else:
        totals = document_totals(lines_with_rates, scope).select(
            *scope, "txn_no", "invoice_total"
        )
        join_keys = [
            name for name in (*scope, "txn_no") if name in payments.invoices.columns
        ]
        documents = totals.join(
            payments.invoices, join_keys, "left" if local_totals else "inner"
        )
        joined = lookup(lines_with_rates, documents, [*scope, "txn_no"])
    return joined.withColumn("currency", measures.paid_currency())


def attach_costs(lines: DataFrame, costs: DataFrame) -> DataFrame:
    """Look up each line's ``cost`` by ``product_id``."""
    return lookup(lines, costs, ["product_id"])


def with_income(lines_with_payments: DataFrame, rules: Rules) -> DataFrame:
    """Add ``income``, ``line_income`` and ``vat`` to lines that have the payment columns."""
    return (
        lines_with_payments.withColumn("income", measures.document_income(rules))
        .withColumn("line_income", measures.income_net_of_credits(rules))
        .withColumn("vat", measures.vat_due(rules))
    )


def with_profit(lines_with_costs: DataFrame, rules: Rules) -> DataFrame:
    """Set labour cost to zero and add ``real_gross_profit`` to lines with income and cost."""
    adjusted = lines_with_costs.withColumn("cost", measures.cost_of_goods(rules))
    return adjusted.withColumn("real_gross_profit", measures.realised_profit(rules))


def post_income(
    lines: DataFrame,
    payments: PaymentLookups,
    rules: Rules,
    scope: Sequence[str] = (),
    gathered: bool = False,
) -> DataFrame:
    """Build the ledger without cost and profit, so income reports can skip the cost join.

    Lines without a quantity are filtered out after a USD invoice is allocated across its lines,
    so the remaining allocations can sum to less than the invoice amount.
    """
    income_lines = with_income(
        attach_payments(lines, payments, scope, gathered=gathered), rules
    )
    return cast_decimals_to_double(income_lines.filter(measures.has_quantity()))


def unvalued_ledger_rows(lines: DataFrame, rates: DataFrame) -> DataFrame:
    """Return the base ledger rows: each line with a quantity, once per rate on its sale date."""
    return lookup(lines.filter(measures.has_quantity()), rates, ["sale_date"])


def post_costs(rows: DataFrame, costs: DataFrame, rules: Rules) -> DataFrame:
    """Add the ledger's cost of goods as ``cost``; ``costs`` must have one row per product."""
    return attach_costs(rows, cast_decimals_to_double(costs)).withColumn(
        "cost", measures.cost_of_goods(rules)
    )


def post_profit(income_ledger: DataFrame, costs: DataFrame, rules: Rules) -> DataFrame:
    """Add cost and profit to the income ledger; ``costs`` must have one row per product."""
    return with_profit(
        attach_costs(income_ledger, cast_decimals_to_double(costs)), rules
    )
