"""Row-level lineage from each ledger line back to its source rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, struct, when

from marginbook.books import Books
from marginbook.functions import measures
from marginbook.functions.bands import CONTEXT_COLUMNS
from marginbook.plans import lines, lookups
from marginbook.plans.ledger import PaymentLookups, post_income, post_profit
from marginbook.rules import STANDARD, Rules
from marginbook.sources.inputs import Source
from marginbook.storage.outputs import OutputFolder
from marginbook.storage.scratch import materialize

# Maps each header line number column to the context column that the header populates.
_HEADER_LINE_COLUMNS = {
    "account_line_no": "account_no",
    "product_line_no": "product_id",
}


def build_line_lineage(report_rows: DataFrame, rules: Rules) -> DataFrame:
    """Return deduplicated sale lines with their first source row and its header line numbers."""
    marked_rows = lines.mark_headers(
        lines.validate_report_rows(report_rows, rules), rules
    ).withColumns(
        {
            line_col: when(isnotnull(context_col), col("line_no"))
            for line_col, context_col in _HEADER_LINE_COLUMNS.items()
        }
    )
    return (
        lines.forward_fill_context(
            marked_rows, [*CONTEXT_COLUMNS, *_HEADER_LINE_COLUMNS]
        )
        .filter("NOT rejected")
        .groupBy(*lines.REPORT_LINE_COLUMNS)
        .agg(
            F.min(struct("export_id", "line_no", *_HEADER_LINE_COLUMNS)).alias("origin")
        )
        .select(*lines.SALE_COLUMNS, "product_id", "origin.*")
    )


def ledger_lineage(
    spark: SparkSession,
    source: Source,
    rules: Rules = STANDARD,
    output: str | None = None,
) -> DataFrame:
    """Write each ledger line's lineage: source row, headers, and register, rate and cost entries.

    Entry numbers are carried through the same joins that build the ledger, so the two always agree.
    """
    books = Books(spark, source, rules)
    payments = PaymentLookups(
        books.register.selectExpr(
            "invoice_no AS txn_no",
            "currency",
            "usd_amount",
            "entry_no AS register_entry_no",
        ),
        lookups.first_rate_entries(books.exchange_rates).toDF(
            "sale_date", "rate", "rate_entry_no"
        ),
    )
    costs = lookups.latest_costs(books.product_costs).select(
        "product_id", "cost", "entry_no"
    )
    traced_lines = materialize(
        build_line_lineage(books.report_rows, rules), "traced-lines"
    )
    cost_entry_no = when(measures.is_labour(rules), None).otherwise(col("entry_no"))
    lineage = post_profit(
        post_income(traced_lines, payments, rules), costs, rules
    ).select(
        *(
            "export_id",
            "line_no",
            "txn_no",
            *_HEADER_LINE_COLUMNS,
            "register_entry_no",
            "rate_entry_no",
        ),
        cost_entry_no.alias("cost_entry_no"),
        "line_income",
        "real_gross_profit",
    )
    return OutputFolder(spark, output).parquet("ledger_lineage", lineage)
