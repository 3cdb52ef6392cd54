"""Steps that flatten the banded report into detail rows with customer and product columns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marginbook.books import Books
from marginbook.functions import bands, cells
from marginbook.functions.bands import CONTEXT_COLUMNS
from marginbook.functions.cells import all_not_null
from marginbook.operators.ordered import fill_forward
from marginbook.plans.lines import DETAIL_CELLS, report_details
from marginbook.rules import STANDARD, Rules
from marginbook.sources.inputs import Source
from marginbook.sources.layouts import REPORT_ROWS

POSITION_COLUMNS = ("export_id", "line_no")


def blank_to_null(
    spark: SparkSession, source: Source, rules: Rules = STANDARD
) -> DataFrame:
    """Return the raw report with empty and ``NA`` values converted to null."""
    cleaned_columns = (
        cells.null_if_missing(name).alias(name) for name in REPORT_ROWS.text_columns
    )
    return Books(spark, source, rules).report_rows.select(
        *POSITION_COLUMNS, *cleaned_columns
    )


def drop_subtotal_rows(
    spark: SparkSession, source: Source, rules: Rules = STANDARD
) -> DataFrame:
    """Filter out customer subtotal rows. Rows with a blank first column are kept."""
    return blank_to_null(spark, source, rules).filter(
        ~bands.is_subtotal(rules).eqNullSafe(True)
    )


def keep_detail_rows(
    spark: SparkSession, source: Source, rules: Rules = STANDARD
) -> DataFrame:
    """Return the detail rows posted in the ledger year."""
    return blank_to_null(spark, source, rules).filter(bands.is_ledger_detail(rules))


def _header_values(books: Books, column: str) -> DataFrame:
    header_value = bands.header_context(books.rules)[column].alias(column)
    return books.report_rows.select(*POSITION_COLUMNS, header_value).filter(
        all_not_null(column)
    )


def extract_account_number(
    spark: SparkSession, source: Source, rules: Rules = STANDARD
) -> DataFrame:
    """Extract the account number from customer header rows."""
    return _header_values(Books(spark, source, rules), "account_no")


def extract_account_name(
    spark: SparkSession, source: Source, rules: Rules = STANDARD
) -> DataFrame:
    """Extract the account name from customer header rows."""
    return _header_values(Books(spark, source, rules), "account_name")


def extract_product_id(
    spark: SparkSession, source: Source, rules: Rules = STANDARD
) -> DataFrame:
    """Extract the product ID from product header rows."""
    return _header_values(Books(spark, source, rules), "product_id")


def extract_product_name(
    spark: SparkSession, source: Source, rules: Rules = STANDARD
) -> DataFrame:
    """Extract the product name from product header rows."""
    return _header_values(Books(spark, source, rules), "product_name")


def forward_fill_context(
    spark: SparkSession, source: Source, rules: Rules = STANDARD
) -> DataFrame:
    """Forward-fill customer and product header values within each export, in line order."""
    report_df = blank_to_null(spark, source, rules).withColumns(
        bands.header_context(rules)
    )
    context_df = report_df.select(*POSITION_COLUMNS, "year_text", *CONTEXT_COLUMNS)
    return fill_forward(context_df, ["export_id"], "line_no", CONTEXT_COLUMNS)


def drop_named_columns(
    spark: SparkSession, source: Source, rules: Rules = STANDARD
) -> DataFrame:
    """Return detail rows with only their position and deduplication key columns."""
    details_df = report_details(Books(spark, source, rules).report_rows, rules)
    return details_df.select(*POSITION_COLUMNS, *DETAIL_CELLS, *CONTEXT_COLUMNS)
