"""Checks that the exports are complete, well formed and posted in the correct period."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_distinct,
    count_if,
    element_at,
    lag,
    length,
    lit,
    posexplode,
    struct,
    when,
)

from marginbook.books import Books
from marginbook.functions import bands, cells, measures, periods
from marginbook.functions.aggregates import most_frequent, total, sum_where
from marginbook.operators.columns import cast_decimals_to_double
from marginbook.operators.lookup import lookup
from marginbook.operators.ordered import fill_forward
from marginbook.plans.lines import (
    REPORT_LINE_COLUMNS,
    validate_report_rows,
    typed_report_details,
)
from marginbook.plans.lookups import listed_rates
from marginbook.rules import STANDARD, Rules
from marginbook.sources import layouts
from marginbook.sources.inputs import Source

PROFILED_INPUTS = (layouts.REPORT_ROWS, layouts.FLAT_SALES, *layouts.LOOKUP_INPUTS)

WATERFALL_STEPS = (
    "printed",
    "in_year",
    "readable",
    "distinct",
    "once_per_rate",
    "with_quantity",
)
_TOTALS_SCHEMA = "struct<row_count: bigint, local_amount: decimal(28, 6)>"


def reconcile_subtotals(report_rows: DataFrame, rules: Rules) -> DataFrame:
    """Compare each reported subtotal with the exact sums of the detail rows in its band.

    A band starts after the preceding customer header or subtotal, or at the start of the export.
    The sums include detail rows from all years, as well as duplicates.
    """
    is_header = bands.is_customer_header(rules)
    is_subtotal = bands.is_subtotal(rules)
    band_start = struct(
        "line_no", when(is_header, col("period_text")).alias("account_no")
    )
    parsed_rows = report_rows.filter(
        is_header | is_subtotal | bands.is_detail()
    ).select(
        "export_id",
        "line_no",
        is_subtotal.alias("is_subtotal"),
        bands.is_detail().alias("is_detail"),
        cells.parse_formatted_decimal("amount_text").alias("amount"),
        cells.parse_formatted_decimal("returns_text").alias("returns"),
        when(is_header | is_subtotal, band_start).alias("band"),
    )
    subtotal_flag = col("is_subtotal")
    detail_flag = col("is_detail")
    band_totals = (
        fill_forward(parsed_rows, ["export_id"], "line_no", ["band"], inclusive=False)
        .groupBy("export_id", col("band.line_no").alias("opened_at"), "band.account_no")
        .agg(
            F.max(when(subtotal_flag, col("line_no"))).alias("line_no"),
            count_if(detail_flag).alias("line_count"),
            sum_where(detail_flag, "amount").alias("line_amount"),
            sum_where(detail_flag, "returns").alias("line_returns"),
            F.max(when(subtotal_flag, col("amount"))).alias("printed_amount"),
            F.max(when(subtotal_flag, col("returns"))).alias("printed_returns"),
        )
        .filter("line_no IS NOT NULL")
    )
    metric_cols = [
        "line_count",
        "line_amount",
        "line_returns",
        "printed_amount",
        "printed_returns",
    ]
    balanced_expr = "line_amount <=> printed_amount AND line_returns <=> printed_returns AS balanced"
    return cast_decimals_to_double(
        band_totals.selectExpr(
            "export_id", "line_no", "account_no", *metric_cols, balanced_expr
        )
    )


def summarise_export_structure(report_rows: DataFrame, rules: Rules) -> DataFrame:
    """Count each export's rows by type, and its detail rows with year or header issues."""
    row_types = {
        "customer_headers": bands.is_customer_header(rules),
        "product_headers": bands.is_product_header(),
        "details": bands.is_detail(),
        "subtotals": bands.is_subtotal(rules),
    }
    marked_rows = report_rows.select(
        "export_id",
        "line_no",
        "year_text",
        when(row_types["customer_headers"], col("line_no")).alias("customer_at"),
        when(row_types["product_headers"], col("line_no")).alias("product_at"),
    )
    detail_checks = {
        "other_year_details": ~bands.is_ledger_detail(rules),
        "without_customer": col("customer_at").isNull(),
        "without_product": col("product_at").isNull(),
        "inherited_product": col("product_at") < col("customer_at"),
    }
    counts = {name: count_if(condition) for name, condition in row_types.items()}
    filled_rows = fill_forward(
        marked_rows, ["export_id"], "line_no", ["customer_at", "product_at"]
    )
    return filled_rows.groupBy("export_id").agg(
        F.count("*").alias("row_count"),
        *(count.alias(name) for name, count in counts.items()),
        (F.count("*") - sum(counts.values())).alias("other_rows"),
        *(
            count_if(row_types["details"] & condition).alias(name)
            for name, condition in detail_checks.items()
        ),
    )


def find_collapsed_duplicates(report_rows: DataFrame, rules: Rules) -> DataFrame:
    """Return duplicated detail lines with their counts and the amount dropped by deduplication."""
    duplicates = (
        typed_report_details(report_rows, rules)
        .groupBy(*REPORT_LINE_COLUMNS)
        .agg(
            F.count("*").alias("copies"),
            count_distinct("export_id").alias("export_count"),
        )
        .filter("copies > 1")
    )
    return cast_decimals_to_double(
        duplicates.selectExpr("*", "sales_amount * (copies - 1) AS dropped_amount")
    )


def build_posting_waterfall(
    report_rows: DataFrame, lines: DataFrame, rates: DataFrame, rules: Rules
) -> DataFrame:
    """Compute the row count and local-currency amount after each step from export to ledger.

    ``row_change`` and ``amount_change`` show what each step removed or, for the rate join, added.
    """

    def aggregate_steps(df: DataFrame, *conditions: Column) -> DataFrame:
        step_aggs = (
            struct(count_if(condition), sum_where(condition, "sales_amount")).cast(
                _TOTALS_SCHEMA
            )
            for condition in conditions
        )
        return df.agg(array(*step_aggs).alias("left")).select(posexplode("left"))

    include_all = lit(True)
    in_year = bands.is_ledger_detail(rules)
    details = validate_report_rows(report_rows.filter(bands.is_detail()), rules)
    step_totals = [
        (1, aggregate_steps(details, include_all, in_year, in_year & ~col("rejected"))),
        (4, aggregate_steps(lines, include_all)),
        (
            5,
            aggregate_steps(
                lookup(lines, rates, ["sale_date"]),
                include_all,
                measures.has_quantity(),
            ),
        ),
    ]
    steps = reduce(
        DataFrame.union,
        (
            totals.selectExpr(f"pos + {first_step} AS step_no", "col.*")
            for first_step, totals in step_totals
        ),
    )
    step_window = Window.orderBy("step_no")

    def compute_delta(col_name: str) -> Column:
        return col(col_name) - lag(col_name).over(step_window)

    return cast_decimals_to_double(
        steps.select(
            "step_no",
            element_at(lit(list(WATERFALL_STEPS)), col("step_no")).alias("step"),
            "row_count",
            "local_amount",
            compute_delta("row_count").alias("row_change"),
            compute_delta("local_amount").alias("amount_change"),
        )
    )


def compute_posting_delays(report_rows: DataFrame) -> DataFrame:
    """Aggregate detail rows from all years by sale month and posting delay in months."""
    posting_month_index = col("year_text").try_cast("int") * 12 + col("period")
    delays = (
        report_rows.filter(bands.is_detail())
        .withColumn("period", cells.parse_long("period_text"))
        .withColumn("sale_date", cells.parse_strict_date("date_text"))
        .filter("period BETWEEN 1 AND 12 AND sale_date IS NOT NULL")
        .groupBy(
            periods.month_label().alias("sale_month"),
            (posting_month_index - periods.month_index())
            .cast("int")
            .alias("months_late"),
        )
        .agg(
            F.count("*").alias("line_count"),
            count_distinct("txn_text").alias("document_count"),
            total(cells.parse_formatted_decimal("amount_text")).alias("local_amount"),
        )
    )
    return cast_decimals_to_double(delays)


def _unpivot_cells(df: DataFrame, layout: layouts.Layout) -> DataFrame:
    """Unpivot text columns, adding a zero-weight row per column so empty inputs still appear."""
    text_cols = layout.text_columns
    placeholder_row = df.sparkSession.range(0, 1, numPartitions=1).select(
        lit(0).alias("weight")
    )
    weighted_rows = df.select(*text_cols, lit(1).alias("weight"))
    return (
        weighted_rows.unionByName(placeholder_row, allowMissingColumns=True)
        .unpivot("weight", text_cols, "column_name", "value")
        .withColumn("table_name", lit(layout.name))
    )


def profile_text_columns(
    books: Books, inputs: Sequence[layouts.Layout] = PROFILED_INPUTS
) -> DataFrame:
    """Profile each text column for missing values, space padding, cardinality and mode.

    Each input is scanned once, and all metrics are derived from the value counts.
    """
    books.open(*inputs)
    all_cells = reduce(
        DataFrame.unionByName,
        (_unpivot_cells(books.input(layout).rows, layout) for layout in inputs),
    )
    value = col("value")
    return (
        all_cells.groupBy(
            "table_name", "column_name", cells.null_if_missing("value").alias("value")
        )
        .agg(F.sum("weight").alias("cells"))
        .groupBy("table_name", "column_name")
        .agg(
            F.sum("cells").alias("row_count"),
            sum_where(value.isNull(), "cells").alias("missing_count"),
            sum_where(value.startswith(" ") | value.endswith(" "), "cells").alias(
                "padded_count"
            ),
            F.count(value).alias("distinct_count"),
            F.max(length(value)).alias("max_length"),
            most_frequent("value", "cells").alias("top_value"),
            F.max(when(value.isNotNull(), col("cells")).otherwise(0)).alias(
                "top_count"
            ),
        )
    )


def subtotal_reconciliation(
    spark: SparkSession, source: Source, rules: Rules = STANDARD
) -> DataFrame:
    """Verify export completeness by reconciling each reported subtotal with its detail rows."""
    return reconcile_subtotals(Books(spark, source, rules).report_rows, rules)


def report_structure_audit(
    spark: SparkSession, source: Source, rules: Rules = STANDARD
) -> DataFrame:
    """Count each export's rows by type, and its detail rows with missing or inherited headers."""
    return summarise_export_structure(Books(spark, source, rules).report_rows, rules)


def collapsed_lines_audit(
    spark: SparkSession, source: Source, rules: Rules = STANDARD
) -> DataFrame:
    """Report what deduplication drops from the ledger, since identical lines may be legitimate."""
    return find_collapsed_duplicates(Books(spark, source, rules).report_rows, rules)


def ledger_waterfall(
    spark: SparkSession, source: Source, rules: Rules = STANDARD
) -> DataFrame:
    """Reconcile the ledger to the exports, showing each step's change in row count and amount."""
    books = Books(spark, source, rules)
    rates = listed_rates(books.exchange_rates).withColumnRenamed(
        "rate_date", "sale_date"
    )
    return build_posting_waterfall(books.report_rows, books.stored_lines, rates, rules)


def late_postings(
    spark: SparkSession, source: Source, rules: Rules = STANDARD
) -> DataFrame:
    """Check period cut-off: show how much of each month's sales was posted in another month."""
    return compute_posting_delays(Books(spark, source, rules).report_rows)


def input_column_profile(
    spark: SparkSession, source: Source, rules: Rules = STANDARD
) -> DataFrame:
    """Profile all text columns in the ledger inputs as a data quality check before period close."""
    return profile_text_columns(Books(spark, source, rules))
