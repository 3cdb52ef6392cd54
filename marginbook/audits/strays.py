"""Match register entries with an unknown invoice number to their most likely invoices."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_add,
    date_sub,
    explode,
    expr,
    isnotnull,
    sequence,
    struct,
)

from marginbook.books import Books
from marginbook.functions import cells, measures
from marginbook.functions.cells import all_not_null
from marginbook.operators.columns import cast_decimals_to_double
from marginbook.operators.lookup import lookup
from marginbook.operators.ordered import running_totals
from marginbook.plans import lines
from marginbook.plans.delivered import DeliveredSales
from marginbook.plans.lookups import with_usable_rate
from marginbook.rules import STANDARD, Rules
from marginbook.sources.inputs import Source
from marginbook.storage.scratch import materialize

_ACCOUNT_DAY_KEYS = ["account_no", "sale_date"]


def compute_invoice_usd_totals(
    sale_lines: DataFrame, usable_rates: DataFrame, rules: Rules
) -> DataFrame:
    """Return the earliest date and gross USD total per invoice and account, for positive totals."""
    invoices = (
        sale_lines.filter(measures.is_invoice(rules) & all_not_null("account_no"))
        .groupBy("txn_no", "account_no")
        .agg(
            F.min("sale_date").alias("sale_date"), F.sum("sales_amount").alias("amount")
        )
    )
    gross_usd = rules.vat_factor * expr("double(amount)") / expr("double(usable_rate)")
    usd_totals = with_usable_rate(invoices, usable_rates).withColumn(
        "dollars", gross_usd
    )
    return usd_totals.filter("dollars > 0").select(
        "txn_no", *_ACCOUNT_DAY_KEYS, "dollars"
    )


def match_nearest_invoices(
    entries: DataFrame, invoices: DataFrame, within_days: int, tolerance: float
) -> DataFrame:
    """Match each entry to the closest invoice by USD amount in its account and date range, if any.

    Joining entries to every candidate would be expensive, as invoices are skewed towards the cash
    account. Instead, both are sorted by amount within each account and day, and each entry is
    compared only with the two adjacent invoices.
    """
    invoice_amounts = invoices.groupBy(*_ACCOUNT_DAY_KEYS, "dollars").agg(
        F.min("txn_no").alias("txn_no")
    )
    date_range = sequence(
        date_sub("usd_date", within_days), date_add("usd_date", within_days)
    )
    entry_amounts = entries.filter(all_not_null("usd_account_no", "usd_amount")).select(
        "invoice_no",
        col("usd_account_no").alias("account_no"),
        explode(date_range).alias("sale_date"),
        col("usd_amount").alias("dollars"),
    )
    combined = materialize(
        invoice_amounts.unionByName(entry_amounts, allowMissingColumns=True), "amounts"
    )
    sort_cols = ["dollars", "invoice_no"]
    is_invoice = isnotnull("txn_no")
    ranked = running_totals(
        combined, _ACCOUNT_DAY_KEYS, sort_cols, {"rank": is_invoice.cast("long")}
    )
    neighbours = ranked.filter(~is_invoice).selectExpr(
        "invoice_no",
        *_ACCOUNT_DAY_KEYS,
        "dollars AS paid",
        "explode(array(rank, rank + 1)) AS rank",
    )
    candidates = ranked.filter(is_invoice).drop("invoice_no")
    difference = F.abs(col("paid") - col("dollars"))
    return (
        lookup(neighbours, candidates, [*_ACCOUNT_DAY_KEYS, "rank"], "inner")
        .filter(difference <= col("dollars") * tolerance)
        .groupBy("invoice_no")
        .agg(F.min(struct(difference, "txn_no", "sale_date", "dollars")).alias("best"))
        .selectExpr(
            "invoice_no",
            "best.txn_no AS matched_txn_no",
            "best.sale_date AS matched_date",
            "best.dollars AS expected_usd",
        )
    )


def stray_register_matching(
    spark: SparkSession,
    source: Source,
    rules: Rules = STANDARD,
    within_days: int = 3,
    tolerance: float = 0.2,
) -> DataFrame:
    """Find the most likely invoice for each register entry that has no matching sale.

    Candidates have the same account and are dated at most ``within_days`` from the entry. The
    closest by USD amount is chosen, within ``tolerance`` as a fraction of the invoice total. An
    entry whose number appears on any banded row, even a rejected row or one from another year,
    is not considered unmatched.
    """
    books = Books(spark, source, rules)
    delivered = DeliveredSales.read(books.csv_exports)
    typed_dfs = (
        lines.typed_report_details(books.report_rows, rules),
        lines.typed_flat_sales(books.flat_sales, rules),
        delivered.sale_lines(rules),
    )
    all_lines = reduce(
        DataFrame.union, (df.select(*lines.FLAT_LINE_COLUMNS) for df in typed_dfs)
    )
    invoices = compute_invoice_usd_totals(
        all_lines.distinct(), books.usable_rates, rules
    )

    raw_dfs = (
        books.report_rows,
        books.flat_sales,
        delivered.banded.records,
        delivered.flat.records,
    )
    invoice_no = cells.parse_document_number("txn_text", rules).alias("invoice_no")
    known_numbers = reduce(
        DataFrame.union, (df.select(invoice_no) for df in raw_dfs)
    ).distinct()
    register = cast_decimals_to_double(books.register).filter(
        all_not_null("invoice_no")
    )
    unmatched_entries = materialize(
        register.join(known_numbers, "invoice_no", "left_anti"), "strays"
    )
    registered = register.selectExpr(
        "invoice_no AS matched_txn_no", "true AS already_registered"
    )
    matches = match_nearest_invoices(
        unmatched_entries, invoices, within_days, tolerance
    )
    matches = lookup(matches, registered, ["matched_txn_no"]).fillna(False)
    return unmatched_entries.select("invoice_no", "usd_amount").join(
        matches, "invoice_no", "left"
    )
