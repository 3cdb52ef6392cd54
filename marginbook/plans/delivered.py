"""Sale lines parsed from delivered files in the banded or flat layout."""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame

from marginbook.plans import lines
from marginbook.rules import Rules
from marginbook.session import run_concurrently
from marginbook.sources.deliveries import Deliveries, read_deliveries


def as_report_rows(records: DataFrame) -> DataFrame:
    """Convert banded file records to report rows, treating each file as a separate export."""
    return records.selectExpr("*", "file_id AS export_id", "record_no AS line_no")


@dataclass(frozen=True)
class DeliveredSales:
    """The results of reading the same files with the ``banded`` and ``flat`` layouts."""

    banded: Deliveries
    flat: Deliveries

    @classmethod
    def read(cls, csv_exports: DataFrame) -> DeliveredSales:
        """Read all files that match either layout, keeping the values of any extra columns."""
        readers = (
            partial(read_deliveries, csv_exports, layout, True)
            for layout in ("report", "flat")
        )
        return cls(*run_concurrently(csv_exports.sparkSession, *readers))

    def sale_lines(self, rules: Rules) -> DataFrame:
        """Return the typed lines with their ``file_id`` and ``extras``, without deduplicating."""
        banded = lines.typed_report_details(as_report_rows(self.banded.records), rules)
        flat = lines.typed_flat_sales(self.flat.records, rules)
        return banded.select(
            *lines.REPORT_LINE_COLUMNS, "extras", "file_id"
        ).unionByName(
            flat.select(*lines.FLAT_LINE_COLUMNS, "extras", "file_id"),
            allowMissingColumns=True,
        )

    def rejected_cells(self, rules: Rules) -> DataFrame:
        """Return the cells that cause banded lines to be rejected, by ``file_id`` and ``record_no``."""
        return lines.rejected_cells(
            self.banded.records, rules, ["file_id", "record_no"]
        )
