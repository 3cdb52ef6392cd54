"""Jobs that validate, parse and post exports delivered as whole CSV files."""

from __future__ import annotations

import math
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    lit,
    nullif,
    when,
)

from marginbook.books import Books
from marginbook.functions.aggregates import total
from marginbook.functions.cells import all_not_null
from marginbook.operators.columns import cast_decimals_to_double
from marginbook.operators.lookup import lookup
from marginbook.operators.slices import split_by_range
from marginbook.plans import lines
from marginbook.plans.delivered import as_report_rows
from marginbook.plans.ledger import LEDGER_COLUMNS, post_income, post_profit
from marginbook.rules import STANDARD, Rules
from marginbook.session import run_concurrently
from marginbook.sources.deliveries import LOADABLE, Deliveries, read_deliveries
from marginbook.sources.inputs import Source
from marginbook.storage.outputs import OutputFolder
from marginbook.storage.scratch import materialize
from marginbook.storage.table import range_partition

PROCESSED_FILES_SCHEMA = (
    "file_id bigint, layout string, load_no int, rejected_lines bigint, line_count bigint, "
    "income double, gross_profit double"
)


def profile_input_files(deliveries: Deliveries) -> DataFrame:
    """Return each file's layout, record counts and, for a duplicate, the first identical file."""
    record_counts = (
        deliveries.records.selectExpr("file_id", "true AS sound")
        .union(deliveries.ragged.selectExpr("file_id", "false"))
        .groupBy("file_id")
        .agg(count_if("sound").alias("good"), count_if(~col("sound")).alias("ragged"))
    )
    by_digest = deliveries.files.filter(all_not_null("digest")).groupBy("digest")
    is_loadable = col("layout").isin(*LOADABLE)
    return (
        lookup(
            deliveries.files,
            by_digest.agg(F.min("file_id").alias("first_id")),
            ["digest"],
        )
        .join(record_counts, "file_id", "left")
        .select(
            "file_id",
            "layout",
            when(is_loadable, coalesce("good", lit(0))).alias("good_records"),
            when(is_loadable, coalesce("ragged", lit(0))).alias("ragged_records"),
            nullif("first_id", "file_id").alias("copy_of"),
        )
    )


def export_intake_check(
    spark: SparkSession,
    source: Source,
    rules: Rules = STANDARD,
    output: str | None = None,
) -> DataFrame:
    """Check delivered files for layout, quoting, ragged records and duplicate deliveries.

    Files that cannot be loaded are copied to the quarantine.
    """
    deliveries = read_deliveries(Books(spark, source, rules).csv_exports)
    OutputFolder(spark, output).parquet(
        "quarantine/unusable_files", deliveries.unusable
    )
    return profile_input_files(deliveries)


def scan_sales_report(
    spark: SparkSession,
    source: Source,
    rules: Rules = STANDARD,
    output: str | None = None,
) -> DataFrame:
    """Parse the delivered banded files using their headers, and quarantine ragged records."""
    deliveries = read_deliveries(Books(spark, source, rules).csv_exports, "report")
    OutputFolder(spark, output).parquet(
        "quarantine/ragged_report_records", deliveries.ragged
    )
    return deliveries.records


def scan_flat_sales(
    spark: SparkSession,
    source: Source,
    rules: Rules = STANDARD,
    output: str | None = None,
) -> DataFrame:
    """Parse the delivered flat files into typed lines, and quarantine ragged records."""
    deliveries = read_deliveries(Books(spark, source, rules).csv_exports, "flat")
    OutputFolder(spark, output).parquet(
        "quarantine/ragged_flat_records", deliveries.ragged
    )
    typed = lines.typed_flat_sales(deliveries.records, rules)
    return cast_decimals_to_double(
        typed.select("file_id", "record_no", *lines.FLAT_LINE_COLUMNS)
    )


def post_files(
    csv_exports: DataFrame, books: Books, folder: OutputFolder, load_dir: str
) -> DataFrame:
    """Post each banded file as a separate ledger, and return one row of totals per file.

    All files are processed in one query plan, with ``file_id`` as part of every key. The ledger
    and the three quarantine outputs are each written to a ``load_dir`` subdirectory.
    """
    rules, scope_cols = books.rules, ["file_id"]
    deliveries = read_deliveries(csv_exports, "report")
    report_rows = as_report_rows(deliveries.records)
    rejected = lines.rejected_cells(report_rows, rules, ["file_id", "record_no"])
    clean_lines = materialize(
        lines.report_lines(report_rows, rules, scope_cols), "file-lines"
    )
    income_ledger = post_income(clean_lines, books.payments, rules, scope_cols)
    ledger = post_profit(income_ledger, books.costs, rules).select(
        *scope_cols, *LEDGER_COLUMNS
    )

    quarantine_outputs = {
        "rejected_lines": rejected,
        "ragged_records": deliveries.ragged,
        "unusable_files": deliveries.unusable,
    }
    ledger, rejected, *_ = run_concurrently(
        books.spark,
        partial(folder.csv, f"file_ledger/{load_dir}", ledger),
        *(
            partial(folder.parquet, f"quarantine/{name}_by_load/{load_dir}", invalid_df)
            for name, invalid_df in quarantine_outputs.items()
        ),
    )

    rejected_counts = rejected.groupBy("file_id").agg(
        count_distinct("record_no").alias("rejected_lines")
    )
    totals = ledger.groupBy("file_id").agg(
        count("*").alias("line_count"),
        total("line_income").alias("income"),
        total("real_gross_profit").alias("gross_profit"),
    )
    files = deliveries.files.select("file_id", "layout")
    return (
        files.join(rejected_counts, "file_id", "left")
        .join(totals, "file_id", "left")
        .fillna(0)
    )


def ledger_per_export_file(
    spark: SparkSession,
    source: Source,
    rules: Rules = STANDARD,
    output: str | None = None,
    files_per_load: int = 1_000_000,
) -> DataFrame:
    """Post each delivered banded file separately, skipping files processed by earlier runs.

    Files are marked as processed only after all outputs of their load are written. An interrupted
    load reuses its number on retry, so its outputs are overwritten and nothing is posted twice.
    """
    books = Books(spark, source, rules)
    folder = OutputFolder(spark, output)
    processed = folder.table(
        "finished_files", PROCESSED_FILES_SCHEMA, range_partition("file_id")
    )
    pending = books.csv_exports.join(
        processed.read().select("file_id"), "file_id", "left_anti"
    )
    if pending_count := pending.count():
        for batch in split_by_range(
            pending, "file_id", math.ceil(pending_count / files_per_load)
        ):
            load_no = processed.last_commit().version + 1
            totals = post_files(batch, books, folder, f"load_no={load_no}")
            processed.append(totals.withColumn("load_no", lit(load_no)))
    return processed.read().filter("layout = 'report'").drop("layout", "load_no")
