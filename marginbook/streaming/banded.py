"""Streaming jobs that process the banded report."""

from __future__ import annotations

from abc import abstractmethod
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, count, lit, when

from marginbook.books import Books
from marginbook.errors import InputError
from marginbook.functions import measures, periods
from marginbook.functions.aggregates import total
from marginbook.functions.bands import CONTEXT_COLUMNS
from marginbook.functions.cells import DECIMAL_TYPE, all_not_null
from marginbook.operators.lookup import lookup
from marginbook.operators.ordered import last_non_null_aggs
from marginbook.plans import lines, schemas
from marginbook.plans.ledger import (
    PaymentLookups,
    can_partition_by_document,
    post_income,
    post_profit,
)
from marginbook.rules import STANDARD, Rules
from marginbook.session import run_concurrently
from marginbook.sources.inputs import Source
from marginbook.sources.layouts import LOOKUP_INPUTS, REPORT_ROWS, Layout
from marginbook.storage.scratch import materialize, scratch_path
from marginbook.storage.table import StoredTable, range_partition
from marginbook.streaming.base import StreamJob, document_range

_POSITION_SCHEMA = "export_id bigint, line_no bigint"
_CELLS_SCHEMA = ", ".join(f"{name} string" for name in lines.DETAIL_CELLS)
FLATTENED_LINE = f"{_POSITION_SCHEMA}, {_CELLS_SCHEMA}, {schemas.CONTEXT}"
CONTEXT_STATE = f"{_POSITION_SCHEMA}, first_line_no bigint, {schemas.CONTEXT}"
USD_INVOICE = f"txn_no bigint, currency string, usd_amount {DECIMAL_TYPE}"
REJECTED_CELL = (
    f"{_POSITION_SCHEMA}, column_name string, problem string, cell_text string"
)

# A partition holds 2**8 consecutive exports.
_EXPORT_BITS = 8


def _last_context_per_export(rows: DataFrame) -> DataFrame:
    """Return each export's first and last line number in ``rows``, and its latest context."""
    return rows.groupBy("export_id").agg(
        F.max("line_no").alias("line_no"),
        F.min("first_line_no").alias("first_line_no"),
        *last_non_null_aggs(CONTEXT_COLUMNS, "line_no"),
    )


class _ExportStreamJob(StreamJob):
    """Base class for jobs that need header context for exports arriving in parts, in line order.

    The context at the end of a batch is stored as one row per export and added to the next batch
    as a header row. Each batch is then forward-filled in parallel blocks, even if it is skewed to
    one export. An export that is redelivered from its first line adds only the lines beyond those
    already processed. Any other overlapping or out-of-order part fails the job.
    """

    def __init__(
        self, books: Books, output: str | None, context_table_name: str
    ) -> None:
        super().__init__(books, output)
        self.by_export = range_partition("export_id", _EXPORT_BITS)
        self.context = self.table(context_table_name, CONTEXT_STATE, self.by_export)

    @abstractmethod
    def absorb_rows(self, rows: DataFrame, batch_id: int) -> None:
        """Process a batch's new header and detail rows, including context from earlier batches."""

    def prepare(self, report_rows: DataFrame) -> DataFrame:
        marked = lines.mark_headers(report_rows, self.rules)
        return marked.select(
            "export_id",
            "line_no",
            "year_text",
            "is_detail",
            *lines.DETAIL_CELLS,
            *CONTEXT_COLUMNS,
        )

    def comes_too_late(self, layout: Layout, rows: DataFrame) -> bool:
        offsets = self.context.read().selectExpr("export_id", "line_no AS known_until")
        return (
            not lookup(rows, offsets, ["export_id"])
            .filter("line_no <= known_until")
            .isEmpty()
        )

    def absorb(self, batch: DataFrame, batch_id: int) -> None:
        if self.context.has_applied(batch_id):
            return
        end_context = _last_context_per_export(
            batch.withColumn("first_line_no", col("line_no"))
        )
        end_context = materialize(end_context, "context")
        if self.context.partitions():
            batch = self._continued(batch, end_context)
        # Commit the context last: a replayed batch needs the context it originally started from.
        self.absorb_rows(batch, batch_id)
        self.context.accumulate(end_context, _last_context_per_export, batch_id)

    def _continued(self, batch: DataFrame, end_context: DataFrame) -> DataFrame:
        starts = end_context.selectExpr("export_id", "first_line_no AS resumed_at")
        state = self.context.read(self.context.partitions_of(end_context)).join(
            starts, "export_id"
        )
        if overlap := state.filter(
            "resumed_at <= line_no AND resumed_at != first_line_no"
        ).first():
            raise InputError(
                f"export {overlap.export_id} goes on at line {overlap.resumed_at}, "
                f"but line {overlap.line_no} has arrived already"
            )
        offsets = state.selectExpr("export_id", "line_no AS known_until")
        is_new = "known_until IS NULL OR line_no > known_until"
        new_rows = (
            lookup(batch, offsets, ["export_id"]).filter(is_new).drop("known_until")
        )
        headers = state.select("export_id", "line_no", *CONTEXT_COLUMNS)
        return new_rows.unionByName(headers, allowMissingColumns=True)


class ReportFlattener(_ExportStreamJob):
    """Appends detail rows with their forward-filled header context."""

    streams = ((REPORT_ROWS, "line_no"),)

    def __init__(self, books: Books, output: str | None = None) -> None:
        super().__init__(books, output, "carried_context")
        self.lines = self.table("flattened_lines", FLATTENED_LINE, self.by_export)

    def absorb_rows(self, rows: DataFrame, batch_id: int) -> None:
        self.lines.append(lines.forward_fill_context(rows), batch_id)

    def result(self) -> DataFrame:
        return self.lines.read()


class LedgerUpdater(_ExportStreamJob):
    """Incrementally maintains the ledger for all exports received so far.

    A new line affects existing lines only on a USD invoice, where it changes the allocation. Such
    an invoice is reposted from all its lines, including those without a quantity; everything else
    is appended. Credit notes reuse a few numbers indefinitely, so they are partitioned by month
    instead of by document range.
    """

    streams = ((REPORT_ROWS, "export_id"),)
    lookups = LOOKUP_INPUTS

    def __init__(self, books: Books, output: str | None = None) -> None:
        super().__init__(books, output, "ledger_context")
        credit_key = concat(lit("credit-"), periods.partition_month())
        partition = when(measures.is_credit_note(self.rules), credit_key).otherwise(
            document_range()
        )
        self.lines = self.table("clean_lines", schemas.REPORT_LINE, partition)
        self.ledger = self.table("live_ledger", schemas.LEDGER, partition)
        self.rejected = self.table(
            "quarantine/rejected_arrivals", REJECTED_CELL, self.by_export
        )
        # The lookups are static, so compute them once rather than in every batch.
        books.open(*LOOKUP_INPUTS)
        path = scratch_path(books.spark, "register")
        self._register = StoredTable(books.spark, path, USD_INVOICE, document_range())
        self._rates, self._costs, _ = run_concurrently(
            books.spark,
            partial(materialize, books.daily_rates, "rates"),
            partial(materialize, books.costs, "costs"),
            partial(
                self._register.append,
                books.payments.invoices.filter(all_not_null("txn_no")),
            ),
        )

    def absorb_rows(self, rows: DataFrame, batch_id: int) -> None:
        def insert_new_lines() -> DataFrame:
            details = lines.forward_fill_context(
                lines.validate_report_rows(rows, self.rules)
            )
            valid_df = (
                details.filter("NOT rejected")
                .select(*lines.REPORT_LINE_COLUMNS)
                .distinct()
            )
            return self.lines.insert_new(valid_df, lines.REPORT_LINE_COLUMNS, batch_id)

        def quarantine_rejected() -> None:
            self.rejected.append(lines.rejected_cells(rows, self.rules), batch_id)

        new_lines, _ = run_concurrently(
            rows.sparkSession, insert_new_lines, quarantine_rejected
        )
        partitions = self._register.partitions_of(new_lines)
        invoices = self._register.read(partitions)
        changed_keys = (
            new_lines.filter(measures.is_invoice(self.rules))
            .select("txn_no")
            .distinct()
        )
        existing_lines = self.lines.read_before_batch(partitions)
        changed_keys = changed_keys.join(
            existing_lines.select("txn_no"), "txn_no", "left_semi"
        )
        repost_keys = materialize(
            changed_keys.join(invoices, "txn_no", "left_semi"), "reshared"
        )
        to_post = new_lines.union(
            lookup(existing_lines, repost_keys, ["txn_no"], "left_semi")
        )
        if not (partition_by_document := can_partition_by_document(to_post)):
            # Materialize so that the invoice totals do not inherit the join's skewed partition.
            to_post = materialize(to_post, "lines-to-post")
        payments = PaymentLookups(invoices, self._rates)
        income_ledger = post_income(
            to_post, payments, self.rules, gathered=partition_by_document
        )
        posted = post_profit(income_ledger, self._costs, self.rules)
        self.ledger.amend(posted, repost_keys, partitions, batch_id)

    def result(self) -> DataFrame:
        return (
            self.ledger.read()
            .groupBy("txn_no", "currency")
            .agg(
                count("*").alias("line_count"),
                total("line_income").alias("income"),
                total("real_gross_profit").alias("gross_profit"),
                total("vat").alias("vat"),
            )
        )


def stream_flatten_report(
    spark: SparkSession,
    source: Source,
    rules: Rules = STANDARD,
    output: str | None = None,
    deliveries: int = 3,
) -> DataFrame:
    """Flatten exports incrementally as they arrive, preserving header context across batches."""
    return ReportFlattener(Books(spark, source, rules), output).replay(deliveries)


def stream_sales_ledger(
    spark: SparkSession,
    source: Source,
    rules: Rules = STANDARD,
    output: str | None = None,
    deliveries: int = 3,
) -> DataFrame:
    """Update the ledger as exports arrive, and return the totals for each document."""
    return LedgerUpdater(Books(spark, source, rules), output).replay(deliveries)
