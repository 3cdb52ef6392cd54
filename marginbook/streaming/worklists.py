"""Streaming jobs that match sales with a second stream, regardless of which arrives first.

The two streams are unioned and aggregated to one row per key, so there is no limit on how far one
may lag behind the other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, make_dt_interval, when

from marginbook.books import Books
from marginbook.functions import cells, measures
from marginbook.functions.aggregates import total
from marginbook.operators.columns import cast_decimals_to_double
from marginbook.operators.lookup import lookup
from marginbook.operators.repeats import last_row_aggs
from marginbook.plans.lookups import typed_cost_updates
from marginbook.rules import STANDARD, Rules
from marginbook.sources.inputs import Source
from marginbook.sources.layouts import (
    COST_UPDATES,
    FLAT_SALES,
    PRODUCT_COSTS,
    USD_REGISTER,
)
from marginbook.storage.scratch import materialize
from marginbook.storage.table import hash_partition
from marginbook.streaming.base import StreamJob, document_range
from marginbook.streaming.flat import DeduplicationState, typed_arrivals

USD_MATCHES = (
    "txn_no bigint, sale_received_at timestamp_ntz, entry_received_at timestamp_ntz, "
    "match_state string"
)
COST_WORKLIST = (
    "product_id string, line_count bigint, first_sale_date date, update_id bigint, "
    f"confirmed_cost {cells.DECIMAL_TYPE}, still_open boolean"
)


class RegisterMatcher(StreamJob):
    """Tracks each invoice's first arrival in the sales stream and in the USD register."""

    streams = ((FLAT_SALES, "received_at"), (USD_REGISTER, "received_at"))

    def __init__(
        self, books: Books, output: str | None = None, within_days: int = 14
    ) -> None:
        super().__init__(books, output)
        self.within_days = within_days
        self.matches = self.table("usd_matches", USD_MATCHES, document_range())

    def prepare(self, flat_sales: DataFrame, usd_register: DataFrame) -> DataFrame:
        sales = flat_sales.select(
            cells.parse_document_number("txn_text", self.rules).alias("txn_no"),
            col("received_at").alias("sale_received_at"),
        )
        entries = usd_register.select(
            cells.parse_long("invoice_text").alias("txn_no"),
            col("received_at").alias("entry_received_at"),
        )
        events = sales.unionByName(entries, allowMissingColumns=True)
        return events.filter(measures.is_invoice(self.rules))

    def absorb(self, batch: DataFrame, batch_id: int) -> None:
        self.matches.accumulate(
            self._first_sightings(batch), self._first_sightings, batch_id
        )

    def _first_sightings(self, events: DataFrame) -> DataFrame:
        sale_ts = F.min("sale_received_at")
        entry_ts = F.min("entry_received_at")
        match_state = (
            when(entry_ts.isNull(), "sale_only")
            .when(sale_ts.isNull(), "entry_only")
            .when(
                F.abs(sale_ts - entry_ts) <= make_dt_interval(lit(self.within_days)),
                "matched",
            )
            .otherwise("matched_late")
        )
        return events.groupBy("txn_no").agg(
            sale_ts.alias("sale_received_at"),
            entry_ts.alias("entry_received_at"),
            match_state.alias("match_state"),
        )

    def result(self) -> DataFrame:
        return self.matches.read()


class CostWorklist(StreamJob):
    """Tracks products sold without a cost in the cost master, and their confirmed costs.

    A cost that arrives before the product's first sale is stored with a line count of zero.
    """

    streams = ((FLAT_SALES, "received_at"), (COST_UPDATES, "received_at"))
    lookups = (PRODUCT_COSTS,)

    def __init__(self, books: Books, output: str | None = None) -> None:
        super().__init__(books, output)
        self.seen = DeduplicationState(self, "uncosted_lines")
        self.worklist = self.table(
            "cost_worklist", COST_WORKLIST, hash_partition("product_id")
        )
        self._costed = materialize(books.costs.dropna().select("product_id"), "costed")

    def prepare(self, flat_sales: DataFrame, cost_updates: DataFrame) -> DataFrame:
        valid_updates = typed_cost_updates(cost_updates).filter("problem IS NULL")
        updates = valid_updates.selectExpr(
            "product_id", "update_id", "cost AS confirmed_cost"
        )
        events = typed_arrivals(flat_sales, self.rules).unionByName(
            updates, allowMissingColumns=True
        )
        return events.filter(~measures.is_labour(self.rules))

    def absorb(self, batch: DataFrame, batch_id: int) -> None:
        dedup_cols = [name for name in batch.columns if name != "received_at"]
        deduped = batch.groupBy(*dedup_cols).agg(
            F.min("received_at").alias("received_at")
        )
        uncosted = materialize(
            lookup(deduped, self._costed, ["product_id"], "left_anti"), "news"
        )
        new_lines = self.seen.admit(uncosted.filter("update_id IS NULL"), batch_id)
        sales = new_lines.selectExpr(
            "product_id", "1L AS line_count", "sale_date AS first_sale_date"
        )
        updates = uncosted.select("product_id", "update_id", "confirmed_cost").dropna()
        batch_items = self._items(sales.unionByName(updates, allowMissingColumns=True))
        self.worklist.accumulate(batch_items, self._items, batch_id)

    @staticmethod
    def _items(rows: DataFrame) -> DataFrame:
        items = rows.groupBy("product_id").agg(
            total("line_count").alias("line_count"),
            F.min("first_sale_date").alias("first_sale_date"),
            *last_row_aggs("update_id", ["confirmed_cost"]),
        )
        return items.withColumn("still_open", col("confirmed_cost").isNull())

    def result(self) -> DataFrame:
        return cast_decimals_to_double(
            self.worklist.read().filter("line_count > 0").drop("update_id")
        )


def stream_usd_matching(
    spark: SparkSession,
    source: Source,
    rules: Rules = STANDARD,
    output: str | None = None,
    deliveries: int = 3,
) -> DataFrame:
    """Match invoices to register entries, flagging pairs that arrive over two weeks apart."""
    return RegisterMatcher(Books(spark, source, rules), output).replay(deliveries)


def stream_missing_costs(
    spark: SparkSession,
    source: Source,
    rules: Rules = STANDARD,
    output: str | None = None,
    deliveries: int = 3,
) -> DataFrame:
    """Maintain the procurement worklist: uncosted sales open items and cost updates close them."""
    return CostWorklist(Books(spark, source, rules), output).replay(deliveries)
