"""Upsert and diff exports that are reissued with corrections.

Documents are keyed by transaction number and account. The highest ``export_id`` takes precedence.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    bool_or,
    col,
    desc,
    lit,
    row_number,
    struct,
    when,
)

from marginbook.books import Books
from marginbook.functions.cells import all_not_null
from marginbook.operators.columns import cast_decimals_to_double
from marginbook.operators.lookup import lookup
from marginbook.operators.slices import split_by_range
from marginbook.plans import schemas
from marginbook.plans.lines import REPORT_LINE_COLUMNS, report_lines
from marginbook.rules import STANDARD, Rules
from marginbook.sources.inputs import Source
from marginbook.storage.outputs import OutputFolder
from marginbook.storage.scratch import materialize
from marginbook.storage.table import StoredTable, range_partition

DOCUMENT_KEY = ("txn_no", "account_no")
EXPORTED_LINE = f"export_id bigint, {schemas.REPORT_LINE}"


def merge_exports(
    sale_lines: StoredTable, report_rows: DataFrame, rules: Rules
) -> None:
    """Merge complete exports, keeping only the lines from each document's latest export."""

    def keep_latest_export(existing: DataFrame, incoming: DataFrame) -> DataFrame:
        # Incoming rows win ties on export_id, so reloading an export replaces its stored lines.
        combined = existing.withColumn("fresh", lit(False)).unionByName(
            incoming.withColumn("fresh", lit(True))
        )
        version = struct("export_id", "fresh")
        latest_versions = combined.groupBy(*DOCUMENT_KEY).agg(
            F.max(version).alias("winner")
        )
        return lookup(combined, latest_versions, DOCUMENT_KEY).filter(
            version == col("winner")
        )

    sale_lines.merge(
        report_lines(report_rows, rules, ["export_id"]), keep_latest_export
    )


def changed_lines(exported_lines: DataFrame) -> DataFrame:
    """Return the lines added or removed between each document's two latest exports."""
    newest_first = Window.partitionBy(*DOCUMENT_KEY).orderBy(desc("export_id"))
    reissued = (
        exported_lines.select(*DOCUMENT_KEY, "export_id")
        .distinct()
        .withColumn("age", row_number().over(newest_first))
        .filter("age <= 2")
        .groupBy(*DOCUMENT_KEY)
        .agg(
            F.min("export_id").alias("old_export_id"),
            F.max("export_id").alias("new_export_id"),
        )
        .filter("old_export_id < new_export_id")
    )
    in_new_export = col("export_id") == col("new_export_id")
    change_type = when(bool_and(in_new_export), "added").when(
        ~bool_or(in_new_export), "removed"
    )
    version_cols = ["old_export_id", "new_export_id"]
    return (
        lookup(exported_lines, reissued, DOCUMENT_KEY, "inner")
        .filter("export_id >= old_export_id")
        .groupBy(*version_cols, *REPORT_LINE_COLUMNS)
        .agg(change_type.alias("change_type"))
        .filter(all_not_null("change_type"))
        .select(*version_cols, "change_type", *REPORT_LINE_COLUMNS)
    )


def reissued_export_upsert(
    spark: SparkSession,
    source: Source,
    rules: Rules = STANDARD,
    output: str | None = None,
    loads: int = 2,
) -> DataFrame:
    """Upsert exports into the sale lines table, replacing documents that were reissued.

    Each of the ``loads`` batches commits atomically, so a failed batch leaves the table unchanged.
    """
    table = OutputFolder(spark, output).table(
        "sale_lines", EXPORTED_LINE, range_partition("txn_no")
    )
    for exports in split_by_range(
        Books(spark, source, rules).report_rows, "export_id", loads
    ):
        merge_exports(table, exports, rules)
    return cast_decimals_to_double(table.read())


def reissue_changes(
    spark: SparkSession, source: Source, rules: Rules = STANDARD
) -> DataFrame:
    """Return the lines that a reissue added to or removed from each document."""
    lines = report_lines(Books(spark, source, rules).report_rows, rules, ["export_id"])
    return cast_decimals_to_double(changed_lines(materialize(lines, "exported-lines")))
