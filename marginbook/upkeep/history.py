"""Stored sales history: monthly ledger backfill, combined exports and late-entry adjustments."""

from __future__ import annotations

from collections.abc import Collection
from itertools import batched

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct

from marginbook.books import Books
from marginbook.functions import measures, periods
from marginbook.functions.aggregates import total
from marginbook.operators.columns import cast_decimals_to_double
from marginbook.plans.lines import combined_lines
from marginbook.rules import STANDARD, Rules
from marginbook.sources.inputs import Source
from marginbook.sources.layouts import USD_REGISTER
from marginbook.storage.outputs import OutputFolder
from marginbook.storage.scratch import unique_path
from marginbook.upkeep.documents import merge_documents
from marginbook.upkeep.staging import MONTHLY_LEDGER, StagedLedger

ADJUSTMENTS = (
    "txn_no bigint, sale_month string, received_date date, line_count bigint, "
    "closed_income double, restated_income double"
)


class Backfill:
    """Resumable backfill of ``monthly_ledger`` that tracks completed months in commit metadata.

    Invoice totals span months, so the full ledger is computed and staged in the output folder.
    Later backfills with the same inputs reuse the staged files. If the inputs change, the ledger
    is restaged and the affected months become pending again.
    """

    def __init__(self, books: Books, folder: OutputFolder) -> None:
        self.table = folder.table("monthly_ledger", MONTHLY_LEDGER, col("sale_month"))
        self._staged = StagedLedger(books, folder)

    def pending(self) -> list[str]:
        """Return the months that are missing or stale in the table, in sorted order."""
        return self._staged.months_unlike(self.table.last_commit().notes)

    def load(self, months: Collection[str]) -> None:
        """Load or overwrite the given month partitions, leaving all others untouched."""
        if months:
            self.table.replace(self._staged.rows, months, self._staged.notes_on(months))

    def resume(self, months_per_load: int) -> None:
        """Load pending months in batches of ``months_per_load``. A failure loses at most one batch."""
        for months in batched(self.pending(), months_per_load):
            self.load(months)

    def summary(self) -> DataFrame:
        """Return line and document counts, income and gross profit by month and currency."""
        return (
            self.table.read()
            .groupBy("sale_month", "currency")
            .agg(
                count("*").alias("line_count"),
                count_distinct("txn_no").alias("document_count"),
                total("line_income").alias("income"),
                total("real_gross_profit").alias("gross_profit"),
            )
        )


def late_entry_adjustments(
    ledger: DataFrame, register: DataFrame, rules: Rules
) -> DataFrame:
    """Return local-currency income at close and as restated by the register, per invoice and month.

    Includes only USD invoice lines whose register entry arrived in a later month than the sale.
    """
    received_dates = register.selectExpr(
        "invoice_no AS txn_no", "date(received_at) AS received_date"
    )
    return (
        ledger.filter(measures.is_usd() & measures.is_invoice(rules))
        .groupBy("txn_no", periods.month_label().alias("sale_month"))
        .agg(
            count("*").alias("line_count"),
            total(measures.converted_sale()).alias("closed_income"),
            total("line_income").alias("restated_income"),
        )
        .join(received_dates, "txn_no")
        .filter(periods.month_label("received_date") > col("sale_month"))
    )


def ledger_backfill(
    spark: SparkSession,
    source: Source,
    rules: Rules = STANDARD,
    output: str | None = None,
    rebuild: Collection[str] = (),
    months_per_load: int = 6,
) -> DataFrame:
    """Backfill missing or stale months of the stored ledger, and reload those in ``rebuild``."""
    backfill = Backfill(Books(spark, source, rules), OutputFolder(spark, output))
    backfill.load(rebuild)
    backfill.resume(months_per_load)
    return backfill.summary()


def rehearse_backfill(
    spark: SparkSession,
    source: Source,
    rules: Rules = STANDARD,
    output: str | None = None,
    months_per_load: int = 6,
) -> DataFrame:
    """Exercise backfill recovery on a file system: interrupt, resume, then reload one month.

    The three runs share only the output folder. The final table must be identical to the result
    of a single ``ledger_backfill`` run.
    """
    output = output or unique_path(spark, "output")
    interrupted_backfill = Backfill(
        Books(spark, source, rules), OutputFolder(spark, output)
    )
    first_batch = interrupted_backfill.pending()[:months_per_load]
    interrupted_backfill.load(first_batch)
    ledger_backfill(spark, source, rules, output, months_per_load=months_per_load)
    return ledger_backfill(
        spark, source, rules, output, first_batch[:1], months_per_load
    )


def combined_sales_history(
    spark: SparkSession,
    source: Source,
    rules: Rules = STANDARD,
    output: str | None = None,
) -> DataFrame:
    """Write banded and flat lines to one month-partitioned history, deduplicated across formats."""
    books = Books(spark, source, rules)
    lines = cast_decimals_to_double(
        combined_lines(books.report_rows, books.flat_sales, rules)
    )
    lines_with_month = lines.withColumn("sale_month", periods.partition_month())
    history = OutputFolder(spark, output).parquet(
        "sales_history", lines_with_month, "sale_month"
    )
    return history.drop("sale_month")


def late_register_restatement(
    spark: SparkSession,
    source: Source,
    rules: Rules = STANDARD,
    output: str | None = None,
) -> DataFrame:
    """Record an adjustment for each sale that was closed before its USD register entry arrived.

    Later runs replace the adjustments of every input invoice, deleting any that no longer apply.
    """
    books = Books(spark, source, rules)
    books.require_arrival_times(USD_REGISTER)
    table = OutputFolder(spark, output).table(
        "adjustments", ADJUSTMENTS, col("sale_month")
    )
    adjustments = late_entry_adjustments(books.income_ledger, books.register, rules)
    merge_documents(table, adjustments, books.stored_lines)
    return table.read()
