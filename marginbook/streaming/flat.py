"""Streaming jobs that process flat sale lines, which arrive in ``received_at`` order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count_if,
    datediff,
    expr,
    to_date,
    year,
)

from marginbook.books import Books
from marginbook.functions import periods
from marginbook.functions.aggregates import sum_where
from marginbook.functions.cells import all_not_null
from marginbook.operators.columns import cast_decimals_to_double
from marginbook.operators.lookup import lookup
from marginbook.plans import schemas
from marginbook.plans.lines import FLAT_LINE_COLUMNS, typed_flat_sales
from marginbook.plans.lookups import with_usable_rate
from marginbook.rules import STANDARD, Rules
from marginbook.session import run_concurrently
from marginbook.sources.inputs import Source
from marginbook.sources.layouts import EXCHANGE_RATES, FLAT_SALES, Layout
from marginbook.storage.scratch import materialize
from marginbook.streaming.base import StreamJob, document_range

ARRIVED_LINE = f"{schemas.FLAT_LINE}, first_received_at timestamp_ntz"
DAILY_REVENUE = (
    "sale_date date, location string, line_count bigint, local_amount decimal(38, 6), "
    "late_lines bigint, late_amount decimal(38, 6), usd_value double"
)


class DeduplicationState:
    """Stores distinct lines, partitioned by month and document range to co-locate duplicates."""

    def __init__(self, job: StreamJob, table_name: str) -> None:
        partition = concat_ws("-", periods.partition_month(), document_range())
        self.table = job.table(table_name, ARRIVED_LINE, partition)

    def has_later_copy(self, typed_rows: DataFrame) -> bool:
        """Return whether any row predates the ``first_received_at`` of its stored duplicate."""
        stored = self.table.read(self.table.partitions_of(typed_rows))
        duplicates = lookup(typed_rows, stored, FLAT_LINE_COLUMNS, "inner")
        return not duplicates.filter("received_at < first_received_at").isEmpty()

    def admit(self, typed_rows: DataFrame, batch_id: int) -> DataFrame:
        """Deduplicate a batch, then insert and return the lines that are not already stored."""
        deduplicated = typed_rows.groupBy(*FLAT_LINE_COLUMNS).agg(
            F.min("received_at").alias("first_received_at")
        )
        return self.table.insert_new(deduplicated, FLAT_LINE_COLUMNS, batch_id)


def typed_arrivals(flat_sales: DataFrame, rules: Rules) -> DataFrame:
    """Return typed flat sale lines with their arrival timestamp."""
    return typed_flat_sales(flat_sales, rules).select(*FLAT_LINE_COLUMNS, "received_at")


class _FirstArrivalJob(StreamJob):
    """Base class for jobs whose result depends on when each distinct line first arrived."""

    streams = ((FLAT_SALES, "received_at"),)
    seen: DeduplicationState

    def prepare(self, flat_sales: DataFrame) -> DataFrame:
        return typed_arrivals(flat_sales, self.rules)

    def comes_too_late(self, layout: Layout, rows: DataFrame) -> bool:
        return self.seen.has_later_copy(self.prepare(rows))


class LineDeduplicator(_FirstArrivalJob):
    """Deduplicates cleaned lines, storing each with its first arrival timestamp."""

    def __init__(self, books: Books, output: str | None = None) -> None:
        super().__init__(books, output)
        self.seen = DeduplicationState(self, "distinct_lines")

    def absorb(self, batch: DataFrame, batch_id: int) -> None:
        self.seen.admit(batch, batch_id)

    def result(self) -> DataFrame:
        return cast_decimals_to_double(self.seen.table.read())


class DailyRevenueAggregator(_FirstArrivalJob):
    """Aggregates revenue by day and branch, allowing lines to be ``max_delay_days`` days late.

    Later lines are aggregated separately and written to ``set_aside_lines`` with the undated ones.
    """

    lookups = (EXCHANGE_RATES,)

    def __init__(
        self, books: Books, output: str | None = None, max_delay_days: int = 7
    ) -> None:
        super().__init__(books, output)
        self.open_days = max_delay_days
        self.seen = DeduplicationState(self, "counted_lines")
        self.takings = self.table("daily_takings", DAILY_REVENUE, year("sale_date"))
        arrival_year = year("first_received_at")
        self.set_aside = self.table("set_aside_lines", ARRIVED_LINE, arrival_year)
        self._rates = materialize(books.usable_rates, "rates")

    def absorb(self, batch: DataFrame, batch_id: int) -> None:
        new_lines = self.seen.admit(batch, batch_id)
        is_late = datediff(to_date("first_received_at"), "sale_date") > self.open_days
        late_or_undated = new_lines.filter(is_late | col("sale_date").isNull())
        batch_totals = (
            new_lines.filter(all_not_null("sale_date"))
            .groupBy("sale_date", "location")
            .agg(
                count_if(~is_late).alias("line_count"),
                sum_where(~is_late, "sales_amount").alias("local_amount"),
                count_if(is_late).alias("late_lines"),
                sum_where(is_late, "sales_amount").alias("late_amount"),
            )
        )
        run_concurrently(
            batch.sparkSession,
            lambda: self.set_aside.append(late_or_undated, batch_id),
            lambda: self.takings.accumulate(batch_totals, self._added_up, batch_id),
        )

    def _added_up(self, revenue: DataFrame) -> DataFrame:
        metrics = ("line_count", "local_amount", "late_lines", "late_amount")
        daily = revenue.groupBy("sale_date", "location").agg(
            *(F.sum(c).alias(c) for c in metrics)
        )
        with_rate = with_usable_rate(daily, self._rates)
        return with_rate.withColumn(
            "usd_value", expr("double(local_amount) / double(usable_rate)")
        )

    def result(self) -> DataFrame:
        return cast_decimals_to_double(self.takings.read())


def stream_distinct_lines(
    spark: SparkSession,
    source: Source,
    rules: Rules = STANDARD,
    output: str | None = None,
    deliveries: int = 3,
) -> DataFrame:
    """Clean and deduplicate flat lines on arrival, however late a duplicate is delivered."""
    return LineDeduplicator(Books(spark, source, rules), output).replay(deliveries)


def stream_daily_takings(
    spark: SparkSession,
    source: Source,
    rules: Rules = STANDARD,
    output: str | None = None,
    deliveries: int = 3,
) -> DataFrame:
    """Aggregate daily revenue by branch, counting lines more than a week late separately."""
    return DailyRevenueAggregator(Books(spark, source, rules), output).replay(
        deliveries
    )
