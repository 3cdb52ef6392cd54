"""Incremental month-end closes on one stored ledger, as exports, register entries and costs arrive.

Each export is flattened once, by the first run that reads it. A run may close several months
without reposting the ledger for each: a line is valued once per validity interval, from ``since``
(inclusive) to ``until`` (exclusive), in which neither its document nor its product's cost changes.
"""

from __future__ import annotations

import math
import re
from functools import partial
from itertools import batched

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    expr,
    greatest,
    lag,
    lead,
    least,
    lit,
    struct,
)

from marginbook.books import Books
from marginbook.errors import InputError
from marginbook.functions import measures, periods
from marginbook.functions.aggregates import total
from marginbook.functions.cells import all_not_null
from marginbook.jobs.quarantine import validate_inputs
from marginbook.operators.lookup import lookup
from marginbook.plans import lines, lookups, schemas
from marginbook.plans.ledger import (
    LEDGER_COLUMNS,
    PaymentLookups,
    can_partition_by_document,
    post_income,
    post_profit,
)
from marginbook.rules import STANDARD, Rules
from marginbook.session import run_concurrently
from marginbook.sources.inputs import Source
from marginbook.sources.layouts import (
    COST_UPDATES,
    LEDGER_INPUTS,
    REPORT_ROWS,
    USD_REGISTER,
)
from marginbook.storage.outputs import OutputFolder
from marginbook.storage.scratch import materialize, scratch_scope
from marginbook.storage.table import StoredTable
from marginbook.upkeep.documents import merge_documents

CLOSE_FIGURES = (
    "close_month string, sale_month string, line_count bigint, usd_lines bigint, income double, "
    "gross_profit double, previous_income double, previous_profit double"
)

_INPUTS = (*LEDGER_INPUTS, COST_UPDATES)
_EXPORT_SCHEMA = "export_name string, exported_at timestamp_ntz, row_count bigint"
_REJECTED_CELL = "export_name string, line_no bigint, column_name string, problem string, cell_text string"
_REJECTED_UPDATE = (
    "update_id bigint, product_id string, cost_text string, problem string"
)

# Months are compared as strings, and this sentinel sorts after every close month.
_SENTINEL_MONTH = "9999-99"


def _with_export_name(report_rows: DataFrame) -> DataFrame:
    """Add ``export_name``. Unlike export IDs, file names stay stable when files are added."""
    name_col = "source_file" if "source_file" in report_rows.columns else "export_id"
    return report_rows.withColumn("export_name", col(name_col).cast("string"))


def _exports(report_rows: DataFrame) -> DataFrame:
    """Return one row per export, using its latest ``exported_at`` as the whole export's arrival."""
    aggs = F.max("exported_at").alias("exported_at"), count("*").alias("row_count")
    return _with_export_name(report_rows).groupBy("export_name").agg(*aggs)


def _has_arrived_by(timestamp_col: str, month: str) -> Column:
    """Return whether a row arrived by the end of ``month``. Null timestamps count as arrived."""
    return col(timestamp_col).isNull() | (periods.month_label(timestamp_col) <= month)


def _arrival_months(books: Books, exports: DataFrame) -> list[str]:
    timestamps = exports.select("exported_at").union(
        books.usd_register.select("received_at")
    )
    timestamps = timestamps.union(books.cost_updates.select("received_at")).dropna()
    months = timestamps.select(periods.month_label("exported_at")).distinct().collect()
    return sorted(month for (month,) in months)


def inputs_as_of(books: Books, month: str) -> Books:
    """Return a point-in-time view of the close inputs as of the end of ``month``."""
    inputs = {layout.name: books.input(layout).rows for layout in _INPUTS}
    for layout in (USD_REGISTER, COST_UPDATES):
        inputs[layout.name] = inputs[layout.name].filter(
            _has_arrived_by("received_at", month)
        )
    exports = _exports(books.report_rows).filter(_has_arrived_by("exported_at", month))
    names = materialize(exports.select("export_name"), "arrived-exports")
    inputs[REPORT_ROWS.name] = lookup(
        _with_export_name(books.report_rows), names, names.columns, "left_semi"
    )
    return Books(books.spark, inputs, books.rules)


def _validity_intervals(events: DataFrame, key: str) -> DataFrame:
    """Return the intervals between each key's event months, with the running max of ``claim``."""
    window = Window.partitionBy(key).orderBy("since")
    monthly = events.groupBy(key, "since").agg(F.max("claim").alias("claim"))
    return monthly.withColumns(
        {
            "claim": F.max("claim").over(window),
            "until": lead("since", 1, _SENTINEL_MONTH).over(window),
        }
    )


def _valuations_by_interval(
    books: Books, sale_lines: DataFrame, first_close: str
) -> DataFrame:
    """Compute ledger rows for each validity interval from lines tagged with ``close_month``."""
    start_month = lit(first_close)
    arrival_month = greatest(periods.month_label("received_at"), start_month).alias(
        "since"
    )

    entries = lookups.register_entries(books.usd_register, books.rules).filter(
        all_not_null("invoice_no")
    )
    ranked_entry = struct(-col("entry_no"), "currency", "usd_amount").alias("claim")
    events = entries.select(
        col("invoice_no").alias("txn_no"), arrival_month, ranked_entry
    ).unionByName(
        sale_lines.select(
            "txn_no", greatest("close_month", start_month).alias("since")
        ),
        allowMissingColumns=True,
    )
    documents = materialize(_validity_intervals(events, "txn_no"), "document-stretches")
    if partition_by_document := can_partition_by_document(sale_lines):
        versions = sale_lines.join(documents.drop("claim"), "txn_no").filter(
            "close_month <= since"
        )
    else:
        versions = lookup(sale_lines, documents.drop("claim"), ["txn_no"], "inner")
        versions = materialize(
            versions.filter("close_month <= since"), "line-versions", dense=True
        )
    invoices = documents.filter(all_not_null("claim")).select(
        "txn_no", "since", "claim.currency", "claim.usd_amount"
    )
    payments = PaymentLookups(invoices, books.daily_rates)
    income = post_income(
        versions, payments, books.rules, ["since"], partition_by_document
    )

    def rank_costs(
        df: DataFrame, since: Column, rank: int, order: str, cost: str
    ) -> DataFrame:
        ranked_cost = expr(
            f"struct({rank} AS rank, {order} AS place, double({cost}) AS cost) AS claim"
        )
        return df.select("product_id", since.alias("since"), ranked_cost)

    # A product missing from the cost master has a null cost until its first update arrives.
    updates = lookups.typed_cost_updates(books.cost_updates).filter("problem IS NULL")
    cost_events = (
        rank_costs(updates, start_month, 0, "0L", "NULL")
        .union(
            rank_costs(
                lookups.cost_entries(books.product_costs),
                start_month,
                1,
                "entry_no",
                "cost",
            )
        )
        .union(rank_costs(updates, arrival_month, 2, "update_id", "cost"))
    )
    costs = _validity_intervals(cost_events, "product_id").selectExpr(
        "product_id", "claim.cost", "since AS cost_since", "until AS cost_until"
    )
    overlap = {
        "since": greatest("since", "cost_since"),
        "until": least("until", "cost_until"),
    }
    valuations = (
        post_profit(income, costs, books.rules)
        .withColumns(overlap)
        .filter("since < until")
    )
    return valuations.select(*LEDGER_COLUMNS, "since", "until")


def _close_totals(
    valuations: DataFrame, months: list[str], prior_totals: DataFrame
) -> DataFrame:
    """Return each close's totals by sale month, alongside those of the previous close."""
    sale_month = periods.partition_month().alias("sale_month")
    interval_totals = valuations.groupBy("since", "until", sale_month).agg(
        count("*").alias("line_count"),
        count_if(measures.is_usd()).alias("usd_lines"),
        total("line_income").alias("income"),
        total("real_gross_profit").alias("gross_profit"),
    )
    window = Window.partitionBy("sale_month").orderBy("close_month")
    return (
        interval_totals.withColumn("close_month", explode(lit(months)))
        .filter("since <= close_month AND close_month < until")
        .groupBy("close_month", "sale_month")
        .agg(*(F.sum(name).alias(name) for name in interval_totals.columns[3:]))
        .unionByName(prior_totals, allowMissingColumns=True)
        .withColumn("previous_income", lag("income").over(window))
        .withColumn("previous_profit", lag("gross_profit").over(window))
    )


class MonthlyCloses:
    """Manages an output folder's close totals and its ledger as of the latest close.

    The totals are committed last and record the ledger version. Until that commit, a run has no
    effect: readers see the previous close, and the next run overwrites any partial output.
    """

    def __init__(self, folder: OutputFolder) -> None:
        def open_monthly_table(
            name: str, schema: str, rebalance: bool = True
        ) -> StoredTable:
            full_schema = f"{schema}, close_month string"
            return folder.table(name, full_schema, col("close_month"), rebalance)

        self.figures = folder.table("close_figures", CLOSE_FIGURES, col("close_month"))
        self.rejected_lines = open_monthly_table(
            "quarantine/lines_by_close", _REJECTED_CELL
        )
        self.rejected_updates = open_monthly_table(
            "quarantine/updates_by_close", _REJECTED_UPDATE
        )
        self._exports = open_monthly_table("closed_exports", _EXPORT_SCHEMA)
        self._lines = open_monthly_table(
            "closed_lines", schemas.REPORT_LINE, rebalance=False
        )
        self._ledger = folder.table(
            "closed_ledger", schemas.LEDGER, periods.partition_month(), rebalance=False
        )

    def last_month(self) -> str:
        """Return the month of the last completed close, or an empty string if there is none."""
        return self.figures.last_commit().notes.get("closed", "")

    def ledger(self) -> DataFrame:
        """Return the ledger as of the last completed close."""
        return self._ledger.read_version(
            int(self.figures.last_commit().notes.get("ledger", 0))
        )

    def close(self, books: Books, month: str) -> None:
        """Close ``month``, preceded by any earlier open months in which data arrived.

        Later arrivals are deferred to their own close. Late data dated in a closed month is
        included in this run's first close. Closing an already closed month is a no-op.
        """
        if not re.fullmatch(r"[0-9]{4}-(0[1-9]|1[0-2])", month):
            raise InputError(f"a month is written like 2020-11, not {month!r}")
        last_closed = self.last_month()
        if month <= last_closed:
            return
        with scratch_scope():
            books = inputs_as_of(books, month)
            exports = materialize(_exports(books.report_rows), "exports")
            due_months = sorted(
                {
                    month,
                    *(m for m in _arrival_months(books, exports) if m > last_closed),
                }
            )
            self._take_in(books, exports, due_months)
            valuations = _valuations_by_interval(
                books, self._lines.read(), due_months[0]
            )
            valuations = materialize(valuations, "valuations", dense=True)
            merge_documents(
                self._ledger,
                valuations.filter(col("until") == _SENTINEL_MONTH),
                covered=None,
            )
            metadata = {
                "closed": month,
                "ledger": str(self._ledger.last_commit().version),
            }
            self.figures.replace(
                _close_totals(valuations, due_months, self.figures.read([last_closed])),
                due_months,
                metadata,
            )

    def _take_in(self, books: Books, exports: DataFrame, due_months: list[str]) -> None:
        """Ingest lines from unprocessed exports, and quarantine newly rejected records."""
        last_closed = self.last_month()

        def with_close_month(df: DataFrame, timestamp_col: str) -> DataFrame:
            close_month = greatest(
                periods.month_label(timestamp_col), lit(due_months[0])
            )
            return df.withColumn("close_month", close_month)

        def insert_new(table: StoredTable, df: DataFrame) -> None:
            closed_months = [
                month for month in table.partitions() if month <= last_closed
            ]
            existing = table.read(closed_months).drop("close_month")
            # Struct equality is null-safe, so a plain join works and reuses the preceding shuffle.
            join_key = struct(*existing.columns).alias("row")
            deduplicated = df.groupBy(join_key).agg(
                F.min("close_month").alias("close_month")
            )
            new_rows = deduplicated.join(existing.select(join_key), "row", "left_anti")
            incomplete_months = set(table.partitions()).difference(closed_months)
            table.replace(
                new_rows.select("row.*", "close_month"),
                incomplete_months.union(due_months),
            )

        insert_new(self._exports, with_close_month(exports, "exported_at"))
        new_exports = self._exports.read(due_months).select(
            "export_name", "close_month"
        )
        rows = lookup(
            _with_export_name(books.report_rows), new_exports, ["export_name"], "inner"
        )
        rejected = lines.rejected_cells(
            rows, books.rules, ["export_name", "line_no", "close_month"]
        )
        invalid_updates = lookups.typed_cost_updates(books.cost_updates).filter(
            all_not_null("problem")
        )
        run_concurrently(
            books.spark,
            lambda: insert_new(
                self._lines, lines.report_lines(rows, books.rules, ["close_month"])
            ),
            partial(insert_new, self.rejected_lines, rejected),
            partial(
                insert_new,
                self.rejected_updates,
                with_close_month(invalid_updates, "received_at"),
            ),
        )


def next_month_close(
    spark: SparkSession,
    source: Source,
    rules: Rules = STANDARD,
    output: str | None = None,
    month: str | None = None,
    runs: int = 3,
) -> DataFrame:
    """Close the stored ledger through a month, and report how each close restated earlier months.

    ``month`` uses the YYYY-MM format, e.g. 2020-11. If omitted, all months with arrivals are closed
    in up to ``runs`` separate runs, so that a failure loses only part of a long catch-up. This
    requires inputs with arrival timestamps, which CSV files do not provide.
    """
    books = Books(spark, source, rules)
    folder = OutputFolder(spark, output)
    validate_inputs(books, _INPUTS, folder)
    end_months = [month]
    if month is None:
        books.require_arrival_times(REPORT_ROWS)
        months = _arrival_months(books, _exports(books.report_rows))
        end_months = [
            chunk[-1] for chunk in batched(months, math.ceil(len(months) / runs) or 1)
        ]
    for end_month in end_months:
        MonthlyCloses(folder).close(books, end_month)
    return MonthlyCloses(folder).figures.read()
