"""Invoice and credit note audits: number collisions, gaps, duplicates, returns and sampling."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    col,
    count,
    count_if,
    datediff,
    expr,
    isnull,
    lit,
    shiftright,
    when,
    xxhash64,
)

from marginbook.books import Books
from marginbook.functions import bands, cells, measures
from marginbook.functions.cells import all_not_null
from marginbook.operators.columns import cast_decimals_to_double
from marginbook.operators.lookup import lookup, lookup_as_of
from marginbook.operators.ordered import number_rows, running_totals
from marginbook.operators.repeats import last_row_aggs
from marginbook.plans.lines import document_totals
from marginbook.rules import STANDARD, Rules
from marginbook.sources.inputs import Source


def _parse_document_numbers(df: DataFrame, rules: Rules) -> DataFrame:
    """Parse ``txn_text`` into ``txn_no`` and a ``printed_as_invoice`` flag."""
    return df.select(
        cells.parse_document_number("txn_text", rules).alias("txn_no"),
        col("txn_text").startswith(rules.invoice_prefix).alias("printed_as_invoice"),
    )


def find_document_number_conflicts(report_rows: DataFrame, rules: Rules) -> DataFrame:
    """Return numbers shared by an invoice and a credit note, or in the other type's range."""
    has_invoice_prefix = col("printed_as_invoice")
    has_invoice = col("invoice_lines") > 0
    has_credit_note = col("note_lines") > 0
    conflict_type = (
        when(has_invoice & has_credit_note, "shared")
        .when(has_invoice & measures.is_credit_note(rules), "short_invoice")
        .when(has_credit_note & measures.is_invoice(rules), "long_note")
    )
    return (
        _parse_document_numbers(
            report_rows.filter(bands.is_ledger_detail(rules)), rules
        )
        .groupBy("txn_no")
        .agg(
            count_if(has_invoice_prefix).alias("invoice_lines"),
            count_if(~has_invoice_prefix).alias("note_lines"),
        )
        .withColumn("problem", conflict_type)
        .filter(all_not_null("txn_no", "problem"))
    )


def find_sequence_gaps(df: DataFrame, rules: Rules) -> DataFrame:
    """Return the ranges of invoice numbers missing from ``txn_text`` (gaps and islands).

    Each used number n emits +1 at n and -1 at n + 1. These cancel within a consecutive run, so
    only run boundaries need sorting. Each -1 then pairs with the next +1 to delimit a gap.
    """
    used_numbers = (
        _parse_document_numbers(df, rules)
        .filter(col("printed_as_invoice") & measures.is_invoice(rules))
        .select("txn_no")
        .distinct()
    )
    boundaries = (
        used_numbers.selectExpr("stack(2, txn_no, 1, txn_no + 1, -1) AS (number, step)")
        .groupBy("number")
        .agg(F.sum("step").alias("step"))
        .filter("step != 0")
    )
    return (
        number_rows(boundaries, ["number"], "edge_no")
        .groupBy(shiftright("edge_no", 1))
        .agg(F.min("number").alias("gap_start"), (F.max("number") - 1).alias("gap_end"))
        .filter("gap_end >= gap_start")
        .selectExpr("gap_start", "gap_end", "gap_end - gap_start + 1 AS missing_count")
    )


def find_duplicate_invoices(
    lines: DataFrame, rules: Rules, within_days: int
) -> DataFrame:
    """Return invoices with the same account and lines as an earlier one within ``within_days``.

    Line sets are compared by size and a 128-bit fingerprint. The fingerprint is an
    order-independent aggregate of line hashes, so an invoice's lines are never collected.
    """
    invoice_keys = ["txn_no", "account_no"]
    line_cols = ["product_id", "quantity", "sales_amount"]
    # xxhash64 skips nulls, so add flags that record which columns were null.
    hash_inputs = [*line_cols, *(isnull(name) for name in line_cols)]
    hash_aggs = {
        f"half_{seed}": bit_xor(xxhash64(lit(seed), *hash_inputs)) for seed in (1, 2)
    }
    invoices = (
        lines.filter(measures.is_invoice(rules))
        .filter(all_not_null("account_no"))
        .groupBy(*invoice_keys, *line_cols)
        .agg(F.min("sale_date").alias("sale_date"))
        .groupBy(*invoice_keys)
        .agg(
            F.min("sale_date").alias("invoice_date"),
            count("*").alias("content_size"),
            *(hash_agg.alias(name) for name, hash_agg in hash_aggs.items()),
        )
        .filter(all_not_null("invoice_date"))
    )
    with_previous = running_totals(
        invoices,
        keys=["account_no", "content_size", *hash_aggs],
        order=["invoice_date", "txn_no"],
        previous={"earlier_txn_no": col("txn_no"), "earlier_date": col("invoice_date")},
    )
    return (
        with_previous.withColumn("days_apart", datediff("invoice_date", "earlier_date"))
        .filter(col("days_apart") <= within_days)
        .select(
            *invoice_keys,
            "invoice_date",
            "earlier_txn_no",
            "days_apart",
            "content_size",
        )
    )


def match_returns_to_invoices(lines: DataFrame, rules: Rules) -> DataFrame:
    """As-of join each return to the latest invoice for the same account and product, if any."""
    join_keys = ["account_no", "product_id"]
    valid_lines = lines.filter(all_not_null(*join_keys, "sale_date"))
    returns = (
        valid_lines.filter(measures.is_credit_note(rules) & (col("sales_returns") > 0))
        .groupBy("txn_no", *join_keys, "sale_date")
        .agg(F.sum("sales_returns").alias("returned_amount"))
    )
    sales = valid_lines.filter(measures.is_invoice(rules) & (col("sales_amount") > 0))
    last_invoice_per_day = (
        lookup(sales, returns.select(*join_keys).distinct(), join_keys, "left_semi")
        .withColumnsRenamed({"txn_no": "invoice_no", "sale_date": "invoice_date"})
        .groupBy(*join_keys, "invoice_date", "invoice_no")
        .agg(F.sum("sales_amount").alias("invoiced_amount"))
        .groupBy(*join_keys, "invoice_date")
        .agg(*last_row_aggs("invoice_no", ["invoiced_amount"]))
    )
    matched = lookup_as_of(
        returns, last_invoice_per_day, join_keys, "sale_date", "invoice_date"
    )
    days_since_sale = datediff("sale_date", "invoice_date").alias("days_since_sale")
    invoice_cols = ["invoice_no", "invoice_date", "invoiced_amount"]
    return cast_decimals_to_double(
        matched.select(*returns.columns, *invoice_cols, days_since_sale)
    )


def sample_invoices_by_amount(lines: DataFrame, rules: Rules, points: int) -> DataFrame:
    """Sample invoices at fixed intervals of the cumulative amount, starting at the first cent."""
    invoices = (
        document_totals(lines.filter(measures.is_invoice(rules)))
        .selectExpr(
            "txn_no", "CAST(round(invoice_total * 100) AS bigint) AS amount_cents"
        )
        .filter("amount_cents > 0")
    )
    cents = col("amount_cents")
    with_totals = running_totals(
        invoices,
        [],
        ["txn_no"],
        running={"cumulative_cents": cents},
        overall={"all_cents": cents},
    )

    def ceil_div_sql(dividend: str, divisor: str | int) -> str:
        return f"({dividend} + {divisor} - 1) DIV {divisor}"

    cumulative_points = ceil_div_sql("cumulative_cents", "step")
    preceding_points = ceil_div_sql("cumulative_cents - amount_cents", "step")
    return (
        with_totals.withColumn("step", expr(ceil_div_sql("all_cents", int(points))))
        .withColumn("hits", expr(f"{cumulative_points} - {preceding_points}"))
        .filter("hits > 0")
        .select("txn_no", "amount_cents", "cumulative_cents", "hits")
    )


def document_number_collisions(
    spark: SparkSession, source: Source, rules: Rules = STANDARD
) -> DataFrame:
    """Find document numbers that cause the ledger to misclassify invoices and credit notes."""
    return find_document_number_conflicts(
        Books(spark, source, rules).report_rows, rules
    )


def invoice_number_gaps(
    spark: SparkSession, source: Source, rules: Rules = STANDARD
) -> DataFrame:
    """Check the invoice number sequence for gaps across the banded and flat exports."""
    books = Books(spark, source, rules)
    raw_numbers = books.report_rows.select("txn_text").union(
        books.flat_sales.select("txn_text")
    )
    return find_sequence_gaps(raw_numbers, rules)


def suspected_double_invoices(
    spark: SparkSession, source: Source, rules: Rules = STANDARD, within_days: int = 7
) -> DataFrame:
    """Find likely duplicate invoices: same customer and lines, at most ``within_days`` apart."""
    return find_duplicate_invoices(
        Books(spark, source, rules).flat_lines, rules, within_days
    )


def credit_note_matching(
    spark: SparkSession, source: Source, rules: Rules = STANDARD
) -> DataFrame:
    """Match each return to its original sale, keeping unmatched returns in the output."""
    return match_returns_to_invoices(Books(spark, source, rules).stored_lines, rules)


def monetary_unit_sample(
    spark: SparkSession, source: Source, rules: Rules = STANDARD, points: int = 500
) -> DataFrame:
    """Sample invoices for audit with probability proportional to their amount."""
    return sample_invoices_by_amount(Books(spark, source, rules).lines, rules, points)
