"""Shared access to a business's input datasets and the derived tables that most jobs use."""

from __future__ import annotations

import hashlib
from collections.abc import Callable
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession

from marginbook.errors import InputError
from marginbook.operators.digests import compute_digest
from marginbook.plans import lines, lookups
from marginbook.plans.flat_ledger import (
    lenient_costs,
    lenient_payments,
    post_flat_lines,
)
from marginbook.plans.ledger import (
    LEDGER_COLUMNS,
    PaymentLookups,
    can_partition_by_document,
    post_costs,
    post_income,
    post_profit,
    unvalued_ledger_rows,
)
from marginbook.rules import STANDARD, Rules
from marginbook.session import run_concurrently
from marginbook.sources import layouts
from marginbook.sources.inputs import Input, Source, open_inputs
from marginbook.sources.layouts import Layout
from marginbook.storage.scratch import materialize


class Books:
    """The input datasets at ``source`` and the tables derived from them using ``rules``.

    Inputs are opened lazily, so a job requires only the ones it reads. Reports that share a
    ``Books`` instance reuse its cleaned lines.
    """

    def __init__(
        self, spark: SparkSession, source: Source, rules: Rules = STANDARD
    ) -> None:
        self.spark = spark
        self.source = source
        self.rules = rules
        self._opened: dict[str, Input] = {}

    def open(self, *input_layouts: Layout) -> None:
        """Open the given inputs eagerly, reading all CSV inputs in a single pass."""
        unopened = [
            layout for layout in input_layouts if layout.name not in self._opened
        ]
        self._opened |= open_inputs(self.spark, self.source, unopened)

    def input(self, layout: Layout) -> Input:
        """Return the input for ``layout``, opening it if needed."""
        self.open(layout)
        return self._opened[layout.name]

    def require_arrival_times(self, layout: Layout) -> None:
        """Raise ``InputError`` if the input lacks its arrival time column, optional for most jobs."""
        if not self.input(layout).timed:
            raise InputError(
                f"this job needs the column {layout.arrival!r} in {layout.name}"
            )

    def version(self, *input_layouts: Layout) -> str:
        """Return a fingerprint of the rules and the contents of the given inputs."""
        self.open(*input_layouts)
        digest_tasks = (
            partial(compute_digest, self.input(layout).rows) for layout in input_layouts
        )
        payload = repr([self.rules, run_concurrently(self.spark, *digest_tasks)])
        return hashlib.sha256(payload.encode()).hexdigest()[:32]

    @property
    def report_rows(self) -> DataFrame:
        """The raw banded sales report, one row per report line."""
        return self.input(layouts.REPORT_ROWS).rows

    @property
    def flat_sales(self) -> DataFrame:
        """Raw sale lines from the flat export."""
        return self.input(layouts.FLAT_SALES).rows

    @property
    def usd_register(self) -> DataFrame:
        """The register of invoices paid in USD."""
        return self.input(layouts.USD_REGISTER).rows

    @property
    def exchange_rates(self) -> DataFrame:
        """Daily exchange rates, in local currency per USD."""
        return self.input(layouts.EXCHANGE_RATES).rows

    @property
    def product_costs(self) -> DataFrame:
        """The product cost master table."""
        return self.input(layouts.PRODUCT_COSTS).rows

    @property
    def cost_updates(self) -> DataFrame:
        """Cost updates confirmed by procurement after the master table was created."""
        return self.input(layouts.COST_UPDATES).rows

    @property
    def csv_exports(self) -> DataFrame:
        """Delivered export files, one row per file."""
        return self.input(layouts.CSV_EXPORTS).rows

    @cached_property
    def register(self) -> DataFrame:
        """The first register entry for each invoice."""
        return lookups.first_register_entries(self.usd_register, self.rules)

    @cached_property
    def costs(self) -> DataFrame:
        """The latest cost for each product."""
        return lookups.latest_costs(self.product_costs).select("product_id", "cost")

    @cached_property
    def usable_rates(self) -> DataFrame:
        """One positive exchange rate per day, where available."""
        return lookups.usable_rates(self.exchange_rates)

    @cached_property
    def daily_rates(self) -> DataFrame:
        """All distinct exchange rates for each ``sale_date``."""
        return lookups.listed_rates(self.exchange_rates).withColumnRenamed(
            "rate_date", "sale_date"
        )

    @cached_property
    def payments(self) -> PaymentLookups:
        """The USD invoice and daily rate lookup tables for the banded ledger."""
        invoices = self.register.selectExpr(
            "invoice_no AS txn_no", "currency", "usd_amount"
        )
        return PaymentLookups(invoices, self.daily_rates)

    @cached_property
    def lines(self) -> DataFrame:
        """The cleaned banded report lines, as a lazy plan for jobs that read them once."""
        return lines.report_lines(self.report_rows, self.rules)

    @cached_property
    def stored_lines(self) -> DataFrame:
        """The cleaned lines, materialized on first access for jobs that read them repeatedly.

        Account and product names are dropped: they make up half the data and no measure uses them.
        """
        return materialize(
            self.lines.drop("account_name", "product_name"), "report-lines"
        )

    @cached_property
    def named_lines(self) -> DataFrame:
        """The materialized lines, including account and product names."""
        return materialize(self.lines, "named-report-lines")

    @cached_property
    def flat_lines(self) -> DataFrame:
        """The cleaned flat lines, as a lazy plan."""
        return lines.flat_lines(self.flat_sales, self.rules)

    @cached_property
    def ledger(self) -> DataFrame:
        """The full ledger built from the banded report."""
        self.open(*layouts.LEDGER_INPUTS)
        income_ledger = self._post_income(lambda: self.named_lines)
        return post_profit(income_ledger, self.costs, self.rules).select(
            *LEDGER_COLUMNS
        )

    @cached_property
    def ledger_to_write(self) -> DataFrame:
        """The full ledger, optimized for jobs that read it once.

        Skips materializing the lines and uses a single shuffle to deduplicate them, compute invoice
        totals and join the register. Falls back to ``ledger`` if any document is too large to
        partition by document.
        """
        self.open(*layouts.LEDGER_INPUTS)
        if not can_partition_by_document(
            lines.report_document_numbers(self.report_rows, self.rules)
        ):
            return self.ledger
        partitioned_lines = lines.report_lines(
            self.report_rows, self.rules, gathered=True
        )
        income_ledger = post_income(
            partitioned_lines, self.payments, self.rules, gathered=True
        )
        return post_profit(income_ledger, self.costs, self.rules).select(
            *LEDGER_COLUMNS
        )

    @cached_property
    def profit_ledger(self) -> DataFrame:
        """The ledger without account and product names, for profit reports."""
        self.open(*layouts.LEDGER_INPUTS)
        return post_profit(self.income_ledger, self.costs, self.rules)

    @cached_property
    def income_ledger(self) -> DataFrame:
        """The ledger without name, cost and profit columns, for income reports."""
        self.open(layouts.REPORT_ROWS, layouts.USD_REGISTER, layouts.EXCHANGE_RATES)
        return self._post_income(lambda: self.stored_lines)

    @cached_property
    def unvalued_ledger(self) -> DataFrame:
        """The ledger rows without measures, for row counts; avoids the join on document number."""
        self.open(layouts.REPORT_ROWS, layouts.EXCHANGE_RATES)
        return unvalued_ledger_rows(self.lines, self.daily_rates)

    @cached_property
    def cost_ledger(self) -> DataFrame:
        """The ledger rows with cost as the only measure."""
        self.open(layouts.REPORT_ROWS, layouts.EXCHANGE_RATES, layouts.PRODUCT_COSTS)
        return post_costs(self.unvalued_ledger, self.costs, self.rules)

    @cached_property
    def flat_payments(self) -> PaymentLookups:
        """The USD invoice and daily rate lookup tables for the flat ledger."""
        return lenient_payments(self.usd_register, self.exchange_rates, self.rules)

    @cached_property
    def flat_ledger(self) -> DataFrame:
        """The ledger built from the flat lines, including the ``weight`` column."""
        self.open(*layouts.FLAT_LEDGER_INPUTS)
        materialize_lines = partial(materialize, self.flat_lines, "flat-lines")
        return self.post_leniently(
            run_concurrently(self.spark, materialize_lines, lambda: self.flat_payments)[
                0
            ]
        )

    def post_leniently(self, sale_lines: DataFrame) -> DataFrame:
        """Apply the flat ledger's valuation rules to any deduplicated sale lines."""
        costs = lenient_costs(self.product_costs, self.rules)
        return post_flat_lines(sale_lines, self.flat_payments, costs, self.rules)

    def _post_income(self, materialize_lines: Callable[[], DataFrame]) -> DataFrame:
        sale_lines, payments = run_concurrently(
            self.spark, materialize_lines, lambda: self.payments
        )
        return post_income(sale_lines, payments, self.rules)
