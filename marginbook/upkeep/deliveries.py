"""Consolidate sale lines from all delivered files into one table, preserving extra columns."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, map_entries, map_from_entries

from marginbook.books import Books
from marginbook.functions import periods
from marginbook.operators.columns import cast_decimals_to_double
from marginbook.operators.slices import split_by_range
from marginbook.plans import schemas
from marginbook.plans.delivered import DeliveredSales
from marginbook.plans.lines import REPORT_LINE_COLUMNS
from marginbook.rules import STANDARD, Rules
from marginbook.session import run_concurrently
from marginbook.sources.csv_records import header_key
from marginbook.sources.inputs import Source
from marginbook.storage.outputs import OutputFolder
from marginbook.storage.scratch import scratch_scope
from marginbook.storage.table import range_partition

DELIVERED_LINE = (
    f"{schemas.REPORT_LINE}, extras map<string, string>, first_file_id bigint"
)


def _deduplicate_lines(rows: DataFrame) -> DataFrame:
    """Deduplicate sale lines, keeping the minimum ``first_file_id`` for each.

    Relies on the entries of ``extras`` always being sorted by key.
    """
    grouped = rows.groupBy(*REPORT_LINE_COLUMNS, map_entries("extras").alias("extras"))
    deduplicated_df = grouped.agg(F.min("first_file_id").alias("first_file_id"))
    return deduplicated_df.withColumn("extras", map_from_entries("extras"))


class DeliveredLines:
    """The ``delivered_lines`` table. Stores extra columns in a map to avoid schema migrations."""

    def __init__(self, folder: OutputFolder) -> None:
        self._folder = folder
        self.table = folder.table(
            "delivered_lines", DELIVERED_LINE, periods.partition_month()
        )
        self._loaded = folder.table(
            "consolidated_files", "file_id bigint", range_partition("file_id")
        )

    def read(self, *headers: str) -> DataFrame:
        """Read the sale lines, extracting each requested header from ``extras`` as a column.

        The value is null where the source file did not have that header.
        """
        extra_columns = (
            col("extras")[header_key(header)].alias(header) for header in headers
        )
        return cast_decimals_to_double(self.table.read()).select("*", *extra_columns)

    def pending(self, csv_exports: DataFrame) -> DataFrame:
        """Return the files not yet processed by a completed load."""
        return csv_exports.join(self._loaded.read(), "file_id", "left_anti")

    def load(self, csv_exports: DataFrame, rules: Rules) -> None:
        """Merge the files' sale lines in one commit. An interrupted load is safe to retry."""
        load_partition = f"load_no={self._loaded.last_commit().version + 1}"
        with scratch_scope():
            sales = DeliveredSales.read(csv_exports)
            quarantine_dfs = {
                "unusable_files": sales.banded.unusable,
                "ragged_records": sales.banded.ragged.union(sales.flat.ragged),
                "rejected_lines": sales.rejected_cells(rules),
            }
            incoming_df = sales.sale_lines(rules).withColumns(
                {"extras": map_from_entries("extras"), "first_file_id": col("file_id")}
            )
            run_concurrently(
                csv_exports.sparkSession,
                partial(
                    self.table.accumulate,
                    _deduplicate_lines(incoming_df),
                    _deduplicate_lines,
                ),
                *(
                    partial(
                        self._folder.parquet,
                        f"quarantine/delivered_{name}/{load_partition}",
                        df,
                    )
                    for name, df in quarantine_dfs.items()
                ),
            )
            self._loaded.append(sales.banded.files)


def consolidate_deliveries(
    spark: SparkSession,
    source: Source,
    rules: Rules = STANDARD,
    output: str | None = None,
    loads: int = 2,
) -> DataFrame:
    """Merge all delivered files into one table of distinct sale lines, preserving extra columns.

    Files not processed by earlier runs are split into ``loads`` batches by ``file_id`` range.
    """
    delivered_lines = DeliveredLines(OutputFolder(spark, output))
    pending_df = delivered_lines.pending(Books(spark, source, rules).csv_exports)
    if not pending_df.isEmpty():
        for batch_df in split_by_range(pending_df, "file_id", loads):
            delivered_lines.load(batch_df, rules)
    extra_cells_expr = "transform(map_entries(extras), cell -> cell.key || '=' || cell.value) AS extra_cells"
    return delivered_lines.read().selectExpr(
        *REPORT_LINE_COLUMNS, extra_cells_expr, "first_file_id"
    )
