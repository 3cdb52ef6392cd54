"""Jobs that build the lenient ledger and its month-end close from flat sale lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marginbook.books import Books
from marginbook.jobs.quarantine import validate_inputs
from marginbook.operators.columns import cast_decimals_to_double
from marginbook.operators.repeats import find_duplicate_rows
from marginbook.reports import income, products
from marginbook.rules import STANDARD, Rules
from marginbook.sources.inputs import Source
from marginbook.sources.layouts import FLAT_LEDGER_INPUTS, FLAT_SALES
from marginbook.storage.outputs import OutputFolder
from marginbook.storage.scratch import materialize

# String written for null values in the CSV outputs of the flat close.
NULL_TEXT = "NA"


def _find_duplicate_rows(books: Books) -> DataFrame:
    return find_duplicate_rows(books.flat_sales.select(*FLAT_SALES.text_columns))


def clean_flat_lines(
    spark: SparkSession, source: Source, rules: Rules = STANDARD
) -> DataFrame:
    """Return the distinct flat sale lines, cast leniently so that invalid values become null."""
    return cast_decimals_to_double(Books(spark, source, rules).flat_lines)


def duplicate_rows(
    spark: SparkSession, source: Source, rules: Rules = STANDARD
) -> DataFrame:
    """Return exact duplicates among the flat rows, excluding one occurrence of each."""
    return _find_duplicate_rows(Books(spark, source, rules))


def flat_sales_ledger(
    spark: SparkSession,
    source: Source,
    rules: Rules = STANDARD,
    output: str | None = None,
) -> DataFrame:
    """Write the lenient ledger of the flat lines as CSV, and return the written data."""
    books = Books(spark, source, rules)
    folder = OutputFolder(spark, output)
    validate_inputs(books, FLAT_LEDGER_INPUTS, folder)
    return folder.csv("flat_ledger", books.flat_ledger.drop("weight"), NULL_TEXT)


def flat_month_end_close(
    spark: SparkSession,
    source: Source,
    rules: Rules = STANDARD,
    output: str | None = None,
) -> DataFrame:
    """Write the flat ledger, its reports and the duplicate rows, and return income by location.

    A rerun overwrites every output, including after an interrupted run.
    """
    books = Books(spark, source, rules)
    folder = OutputFolder(spark, output)
    validate_inputs(books, FLAT_LEDGER_INPUTS, folder)
    ledger = materialize(books.flat_ledger, "flat-ledger")
    written_outputs = folder.csvs(
        {
            "duplicate_rows": lambda: _find_duplicate_rows(books),
            "flat_ledger": lambda: ledger.drop("weight"),
            "flat_missing_costs": lambda: products.missing_cost_counts(
                ledger, keep_unnamed=True
            ),
            "reports/transactions_by_currency": lambda: income.documents_by_currency(
                ledger
            ),
            "reports/flat_income_by_location": lambda: income.flat_by_location(ledger),
        },
        NULL_TEXT,
    )
    return written_outputs["reports/flat_income_by_location"]
