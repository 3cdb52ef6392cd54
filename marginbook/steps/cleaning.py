"""Cleaning steps that show raw text columns alongside their parsed values."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, expr, lit

from marginbook.books import Books
from marginbook.functions import bands, cells, measures
from marginbook.operators.columns import cast_decimals_to_double
from marginbook.plans.lines import typed_flat_sales, typed_sale_columns
from marginbook.plans.lookups import cost_entries, register_entries
from marginbook.rules import STANDARD, Rules
from marginbook.sources.inputs import Source
from marginbook.sources.layouts import FLAT_SALES, USD_REGISTER

# The register's leading columns hold manual notes (date, branch, account) that no ledger uses.
REGISTER_NOTE_POSITIONS = (0, 1, 2)


def _typed_details(books: Books, *columns: str) -> DataFrame:
    details_df = books.report_rows.filter(bands.is_ledger_detail(books.rules))
    typed_df = details_df.withColumns(
        typed_sale_columns(books.rules, cells.parse_strict_date)
    )
    return cast_decimals_to_double(typed_df.select("export_id", "line_no", *columns))


def _raw_register_entries(books: Books) -> DataFrame:
    return books.usd_register.select("entry_no", *USD_REGISTER.text_columns)


def _typed_entries(books: Books, *columns: str) -> DataFrame:
    entries_df = register_entries(books.usd_register, books.rules)
    return cast_decimals_to_double(entries_df.select("entry_no", *columns))


def clean_amounts(
    spark: SparkSession, source: Source, rules: Rules = STANDARD
) -> DataFrame:
    """Return the raw and parsed sales amount and returns for each detail row."""
    columns = ("amount_text", "sales_amount", "returns_text", "sales_returns")
    return _typed_details(Books(spark, source, rules), *columns)


def clean_dates_strict(
    spark: SparkSession, source: Source, rules: Rules = STANDARD
) -> DataFrame:
    """Return the raw and strictly parsed date for each detail row."""
    return _typed_details(Books(spark, source, rules), "date_text", "sale_date")


def clean_transaction_numbers(
    spark: SparkSession, source: Source, rules: Rules = STANDARD
) -> DataFrame:
    """Return each detail row's raw transaction text and its number with the prefix stripped."""
    return _typed_details(Books(spark, source, rules), "txn_text", "txn_no")


def flag_credit_notes(
    spark: SparkSession, source: Source, rules: Rules = STANDARD
) -> DataFrame:
    """Return each detail row's document type and a credit note flag derived from ``txn_no``."""
    documents_df = _typed_details(Books(spark, source, rules), "doc_type", "txn_no")
    return documents_df.withColumn("is_credit_note", measures.is_credit_note(rules))


def fill_missing_quantity(
    spark: SparkSession, source: Source, rules: Rules = STANDARD
) -> DataFrame:
    """Return the raw and parsed quantity for each detail row, filling blanks with zero.

    A malformed quantity stays null, since the ledger rejects its line.
    """
    quantities_df = _typed_details(
        Books(spark, source, rules), "quantity_text", "quantity"
    )
    return quantities_df.withColumn(
        "quantity", expr("IF(quantity_text IS NULL, 0, quantity)")
    )


def clean_dates_lenient(
    spark: SparkSession, source: Source, rules: Rules = STANDARD
) -> DataFrame:
    """Count flat sales rows by raw date string and leniently parsed date."""
    typed_df = typed_flat_sales(Books(spark, source, rules).flat_sales, rules)
    return typed_df.groupBy("date_text", "sale_date").agg(count("*").alias("row_count"))


def recode_locations(
    spark: SparkSession, source: Source, rules: Rules = STANDARD
) -> DataFrame:
    """Count sales and register rows by source table, raw branch code and normalized branch."""
    books = Books(spark, source, rules)
    inputs = {
        "report_rows": (books.report_rows, rules.sale_branch_aliases),
        "flat_sales": (books.flat_sales, rules.sale_branch_aliases),
        "usd_register": (books.usd_register, rules.register_branch_aliases),
    }
    report, flat, register = (
        df.select(lit(name), "location_code", cells.recode("location_code", aliases))
        for name, (df, aliases) in inputs.items()
    )
    codes_df = (
        report.union(flat)
        .union(register)
        .toDF("table_name", "location_code", "location")
    )
    return (
        codes_df.dropna().groupBy(*codes_df.columns).agg(count("*").alias("row_count"))
    )


def distinct_rows(
    spark: SparkSession, source: Source, rules: Rules = STANDARD
) -> DataFrame:
    """Deduplicate flat sales rows on all raw text columns, before any type casting."""
    return (
        Books(spark, source, rules)
        .flat_sales.select(*FLAT_SALES.text_columns)
        .distinct()
    )


def scan_usd_invoices(
    spark: SparkSession, source: Source, rules: Rules = STANDARD
) -> DataFrame:
    """Return all USD register entries with typed columns and their entry numbers."""
    columns = ("invoice_no", "usd_amount", "usd_date", "usd_location", "usd_account_no")
    return _typed_entries(Books(spark, source, rules), *columns)


def coerce_usd_amounts(
    spark: SparkSession, source: Source, rules: Rules = STANDARD
) -> DataFrame:
    """Return raw and parsed register amounts. Unlike in sales, values with commas fail to parse."""
    return _typed_entries(Books(spark, source, rules), "usd_text", "usd_amount")


def tag_usd_currency(
    spark: SparkSession, source: Source, rules: Rules = STANDARD
) -> DataFrame:
    """Return the currency that each register entry assigns to its invoice lines."""
    return _typed_entries(Books(spark, source, rules), "invoice_no", "currency")


def rename_columns(
    spark: SparkSession, source: Source, rules: Rules = STANDARD
) -> DataFrame:
    """Add a ``usd_`` prefix to register columns whose names collide with sales columns."""
    common_columns = set(USD_REGISTER.text_columns) & set(FLAT_SALES.text_columns)
    entries_df = _raw_register_entries(Books(spark, source, rules))
    return entries_df.withColumnsRenamed(
        {name: f"usd_{name}" for name in common_columns}
    )


def drop_positional_columns(
    spark: SparkSession, source: Source, rules: Rules = STANDARD
) -> DataFrame:
    """Drop the register's leading note columns by position."""
    note_columns = [
        USD_REGISTER.text_columns[position] for position in REGISTER_NOTE_POSITIONS
    ]
    entries_df = _raw_register_entries(Books(spark, source, rules))
    return entries_df.drop(*note_columns)


def scan_product_costs(
    spark: SparkSession, source: Source, rules: Rules = STANDARD
) -> DataFrame:
    """Return all cost master entries with typed columns and their entry numbers."""
    return cast_decimals_to_double(
        cost_entries(Books(spark, source, rules).product_costs)
    )
