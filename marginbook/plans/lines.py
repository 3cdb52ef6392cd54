"""Parse sale lines from the two export formats: the banded report and flat lines.

Numeric columns stay exact decimals here, so that equality comparisons are reliable and totals do
not depend on summation order.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    expr,
    inline,
    lit,
    min_by,
    struct,
    when,
)

from marginbook.functions import bands, cells
from marginbook.functions.aggregates import sum_if_complete, total
from marginbook.functions.bands import CONTEXT_COLUMNS
from marginbook.operators.ordered import fill_forward
from marginbook.rules import Rules

DETAIL_CELLS = (
    "date_text",
    "txn_text",
    "location_code",
    "salesperson",
    "quantity_text",
    "amount_text",
    "returns_text",
)
SALE_COLUMNS = (
    "txn_no",
    "sale_date",
    "location",
    "salesperson",
    "quantity",
    "sales_amount",
    "sales_returns",
)
REPORT_LINE_COLUMNS = (*SALE_COLUMNS, *CONTEXT_COLUMNS)
FLAT_LINE_COLUMNS = (*SALE_COLUMNS, "account_no", "product_id", "product_name")

# Maps each raw column that requires format validation to its parsed column.
TYPED_CELLS = {
    "txn_text": "txn_no",
    "date_text": "sale_date",
    "quantity_text": "quantity",
    "amount_text": "sales_amount",
    "returns_text": "sales_returns",
}


def typed_sale_columns(
    rules: Rules, parse_date: Callable[[str], Column]
) -> dict[str, Column]:
    """Return expressions for a sale line's typed columns; unparseable values become null."""
    return {
        "txn_no": cells.parse_document_number("txn_text", rules),
        "sale_date": parse_date("date_text"),
        "location": cells.recode("location_code", rules.sale_branch_aliases),
        "quantity": cells.parse_formatted_decimal("quantity_text"),
        "sales_amount": cells.parse_formatted_decimal("amount_text"),
        "sales_returns": cells.parse_formatted_decimal("returns_text"),
    }


def _invalid_cell_sql(cell: str) -> str:
    """Return a SQL predicate that matches a malformed cell or a missing document number."""
    parsed_is_null = f"{TYPED_CELLS[cell]} IS NULL"
    return (
        parsed_is_null
        if cell == "txn_text"
        else f"({parsed_is_null} AND {cell} IS NOT NULL)"
    )


def mark_headers(report_rows: DataFrame, rules: Rules) -> DataFrame:
    """Keep headers and the reporting year's detail rows, adding header context and ``is_detail``.

    Subtotals, page markers and other years provide no context and are dropped before the shuffle.
    """
    is_detail = bands.is_ledger_detail(rules)
    is_relevant = (
        is_detail | bands.is_customer_header(rules) | bands.is_product_header()
    )
    new_columns = {"is_detail": is_detail, **bands.header_context(rules)}
    return report_rows.filter(is_relevant).withColumns(new_columns)


def forward_fill_context(
    marked_rows: DataFrame, columns: Sequence[str] = CONTEXT_COLUMNS
) -> DataFrame:
    """Forward-fill customer and product from headers into the detail rows of each export.

    The four context columns are filled independently and never reset: a blank name inherits the
    previous name, and a product carries over into the next customer's band.
    """
    filled = fill_forward(marked_rows, ["export_id"], "line_no", columns)
    return filled.filter("is_detail").drop("is_detail")


def report_details(report_rows: DataFrame, rules: Rules) -> DataFrame:
    """Return the reporting year's raw detail rows with their position, customer and product."""
    return forward_fill_context(mark_headers(report_rows, rules))


def validate_report_rows(report_rows: DataFrame, rules: Rules) -> DataFrame:
    """Add the typed sale columns and a ``rejected`` flag for rows that fail validation."""
    parsed = report_rows.withColumns(typed_sale_columns(rules, cells.parse_strict_date))
    return parsed.withColumn(
        "rejected", expr(" OR ".join(map(_invalid_cell_sql, TYPED_CELLS)))
    )


def typed_report_details(report_rows: DataFrame, rules: Rules) -> DataFrame:
    """Return valid detail rows with their typed columns, without deduplicating."""
    # Parse first so that numeric values are shuffled instead of raw strings.
    details = report_details(validate_report_rows(report_rows, rules), rules)
    return details.filter("NOT rejected").drop("rejected")


def report_lines(
    report_rows: DataFrame,
    rules: Rules,
    scope: Sequence[str] = (),
    gathered: bool = False,
) -> DataFrame:
    """Return valid sale lines, deduplicated within ``scope`` (globally by default).

    If ``gathered`` is true, the deduplication shuffle also partitions the lines by document.
    """
    details = typed_report_details(report_rows, rules).select(
        *scope, *REPORT_LINE_COLUMNS
    )
    return (details.repartition("txn_no") if gathered else details).distinct()


def report_document_numbers(report_rows: DataFrame, rules: Rules) -> DataFrame:
    """Return the ``txn_no`` of each detail row in the reporting year, excluding nulls."""
    details = report_rows.filter(bands.is_ledger_detail(rules))
    return details.select(
        cells.parse_document_number("txn_text", rules).alias("txn_no")
    ).dropna()


def lines_with_booked_cost(report_rows: DataFrame, rules: Rules) -> DataFrame:
    """Deduplicate sale lines, keeping the ``booked_cost`` of each line's first occurrence."""
    first_booked_cost = min_by(
        cells.parse_formatted_decimal("booked_cost_text"),
        struct("export_id", "line_no"),
    )
    details = typed_report_details(report_rows, rules)
    return details.groupBy(*REPORT_LINE_COLUMNS).agg(
        first_booked_cost.alias("booked_cost")
    )


def rejected_cells(
    report_rows: DataFrame,
    rules: Rules,
    position_columns: Sequence[str] = ("source_file", "export_id", "line_no"),
) -> DataFrame:
    """Return one row per detail cell that fails validation, with its source position."""
    details = report_rows.filter(bands.is_ledger_detail(rules))
    error_structs = [
        expr(
            f"IF({_invalid_cell_sql(cell)}, struct('{cell}' AS column_name, {cell} AS cell_text), NULL)"
        )
        for cell in TYPED_CELLS
    ]
    position_columns = [name for name in position_columns if name in details.columns]
    reason = when(col("cell_text").isNull(), "missing").otherwise("malformed")
    # A filter on ``rejected`` would be pushed down to the scan and parse rows a join later drops.
    return (
        validate_report_rows(details, rules)
        .select(*position_columns, inline(when(col("rejected"), array(*error_structs))))
        .filter(col("column_name").isNotNull())
        .select(*position_columns, "column_name", reason.alias("problem"), "cell_text")
    )


def typed_flat_sales(flat_sales: DataFrame, rules: Rules) -> DataFrame:
    """Add typed columns to flat rows. Dates are parsed leniently, and no rows are rejected."""
    return flat_sales.withColumns(typed_sale_columns(rules, cells.parse_loose_date))


def flat_lines(flat_sales: DataFrame, rules: Rules) -> DataFrame:
    """Parse and deduplicate flat sale lines."""
    return typed_flat_sales(flat_sales, rules).select(*FLAT_LINE_COLUMNS).distinct()


def combined_lines(
    report_rows: DataFrame, flat_sales: DataFrame, rules: Rules
) -> DataFrame:
    """Union and deduplicate both exports, setting ``origin`` to 'report', 'flat' or 'both'."""
    banded = typed_report_details(report_rows, rules).withColumn("banded", lit(True))
    flat = typed_flat_sales(flat_sales, rules).withColumn("banded", lit(False))
    columns = [*FLAT_LINE_COLUMNS, "banded"]
    origin = (
        when(F.min("banded"), "report").when(F.max("banded"), "both").otherwise("flat")
    )
    combined = banded.select(*columns).unionByName(flat.select(*columns))
    return combined.groupBy(*FLAT_LINE_COLUMNS).agg(origin.alias("origin"))


def document_totals(lines: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Aggregate the line count, earliest date and local currency amount per document number.

    ``invoice_total`` ignores null amounts, while ``strict_total`` is null if any amount is null.
    """
    return lines.groupBy(*scope, "txn_no").agg(
        count("*").alias("line_count"),
        total("sales_amount").alias("invoice_total"),
        sum_if_complete("sales_amount").alias("strict_total"),
        F.min("sale_date").alias("invoice_date"),
    )
