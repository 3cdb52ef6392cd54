"""Jobs that build the ledger and month-end close from the banded sales report."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from marginbook.books import Books
from marginbook.functions.bands import CONTEXT_COLUMNS
from marginbook.jobs.quarantine import validate_inputs, quarantine_rejected_lines
from marginbook.operators.columns import cast_decimals_to_double
from marginbook.operators.repeats import find_duplicate_rows
from marginbook.plans.ledger import LOOKUP_COLUMNS, attach_costs, attach_payments
from marginbook.plans.lines import (
    DETAIL_CELLS,
    REPORT_LINE_COLUMNS,
    document_totals,
    report_details,
)
from marginbook.reports import income, products, profit
from marginbook.rules import STANDARD, Rules
from marginbook.session import run_concurrently
from marginbook.sources.inputs import Csv, Source
from marginbook.sources.layouts import LEDGER_INPUTS, REPORT_ROWS
from marginbook.storage.outputs import OutputFolder
from marginbook.storage.scratch import materialize

# Summary reports written by the month-end close, each built from the pre-aggregated ledger.
CLOSING_SUMMARIES = {
    "reports/income_by_currency": income.by_currency,
    "reports/income_by_location": income.by_location,
    "reports/income_by_salesperson": income.by_salesperson,
    "reports/daily_income": income.by_day,
    "reports/gross_profit_by_location": profit.by_location,
}


def _build_validated_ledger(
    books: Books, folder: OutputFolder, strict: bool
) -> DataFrame:
    """Validate the inputs, quarantine lines that cannot be posted, and return the ledger."""
    validate_inputs(books, LEDGER_INPUTS, folder, strict)
    write_quarantine = partial(quarantine_rejected_lines, books, folder, strict)
    if strict:
        write_quarantine()
        return books.ledger_to_write
    return run_concurrently(
        books.spark, lambda: books.ledger_to_write, write_quarantine
    )[0]


def flatten_sales_report(
    spark: SparkSession, source: Source, rules: Rules = STANDARD
) -> DataFrame:
    """Return the report's distinct raw sale lines, each with its customer and product."""
    details = report_details(Books(spark, source, rules).report_rows, rules)
    return details.select(*DETAIL_CELLS, *CONTEXT_COLUMNS).distinct()


def clean_report_lines(
    spark: SparkSession, source: Source, rules: Rules = STANDARD
) -> DataFrame:
    """Return the report's valid sale lines, typed and deduplicated after cleaning."""
    return cast_decimals_to_double(Books(spark, source, rules).lines)


def rejected_report_lines(
    spark: SparkSession,
    source: Source,
    rules: Rules = STANDARD,
    output: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Quarantine the invalid cells of rejected lines. In strict mode, fail if there are any."""
    books = Books(spark, source, rules)
    folder = OutputFolder(spark, output)
    validate_inputs(books, [REPORT_ROWS], folder, strict)
    return quarantine_rejected_lines(books, folder, strict)


def invoice_totals(
    spark: SparkSession, source: Source, rules: Rules = STANDARD
) -> DataFrame:
    """Return each document's local-currency total, the basis for allocating USD invoices."""
    return cast_decimals_to_double(
        document_totals(Books(spark, source, rules).lines).drop("invoice_date")
    )


def enrich_sale_lines(
    spark: SparkSession, source: Source, rules: Rules = STANDARD
) -> DataFrame:
    """Enrich each clean line with its USD invoice, rate, listed cost and invoice total."""
    books = Books(spark, source, rules)
    with_payments = attach_payments(
        books.named_lines, books.payments, local_totals=True
    )
    enriched = attach_costs(with_payments, books.costs)
    return cast_decimals_to_double(
        enriched.select(*REPORT_LINE_COLUMNS, *LOOKUP_COLUMNS, "invoice_total")
    )


def sales_ledger(
    spark: SparkSession,
    source: Source,
    rules: Rules = STANDARD,
    output: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Write the ledger of USD income, gross profit and VAT per sale line as CSV.

    Unparseable lines go to ``quarantine`` instead. The result is read back from the written files.
    """
    books = Books(spark, source, rules)
    folder = OutputFolder(spark, output)
    return folder.csv("ledger", _build_validated_ledger(books, folder, strict))


def ledger_from_csv_folder(
    spark: SparkSession,
    source: str,
    rules: Rules = STANDARD,
    output: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Write the ledger from a folder that has one subfolder of CSV files for each input.

    Line order alone determines a sale's customer and product, an invoice's first entry and a
    product's latest cost. Each report file is treated as a separate export.
    """
    csv_sources = {
        layout.name: Csv(f"{source}/{layout.name}") for layout in LEDGER_INPUTS
    }
    return sales_ledger(spark, csv_sources, rules, output, strict)


def missing_costs_export(
    spark: SparkSession,
    source: Source,
    rules: Rules = STANDARD,
    output: str | None = None,
) -> DataFrame:
    """Write the products that were sold without a known cost, for procurement to price."""
    missing_costs = products.missing_cost_counts(
        Books(spark, source, rules).cost_ledger
    )
    return OutputFolder(spark, output).csv("missing_costs", missing_costs)


def month_end_close(
    spark: SparkSession,
    source: Source,
    rules: Rules = STANDARD,
    output: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Write the ledger, the quarantine and all standard reports, and return the control totals.

    The ledger is materialized once and every report is derived from it, so the outputs are
    consistent. A rerun overwrites every output, including after an interrupted run.
    """
    books = Books(spark, source, rules)
    folder = OutputFolder(spark, output)
    ledger = materialize(_build_validated_ledger(books, folder, strict), "ledger")

    def write_summaries() -> DataFrame:
        aggregated = materialize(income.preaggregate_ledger(ledger), "condensed-ledger")
        folder.csvs(
            {
                name: partial(report, aggregated)
                for name, report in CLOSING_SUMMARIES.items()
            }
        )
        return aggregated

    detail_outputs = {
        "ledger": lambda: ledger,
        "missing_costs": partial(products.missing_cost_counts, ledger),
        "reports/repeated_ledger_rows": partial(find_duplicate_rows, ledger),
    }
    aggregated, _ = run_concurrently(
        spark, write_summaries, partial(folder.csvs, detail_outputs)
    )
    return folder.csv("control_totals", profit.control_totals(aggregated))
