"""Quarantine records that cannot be posted, so that they can be corrected."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame

from marginbook.books import Books
from marginbook.errors import RejectedLinesError
from marginbook.plans.lines import rejected_cells
from marginbook.session import run_concurrently
from marginbook.sources.layouts import Layout
from marginbook.storage.outputs import OutputFolder


def validate_inputs(
    books: Books, layouts: Sequence[Layout], folder: OutputFolder, strict: bool = False
) -> None:
    """Open all of a job's inputs before it writes anything, and quarantine ragged CSV records.

    Raises:
        InputError: An input is missing or lacks a required column.
        RejectedLinesError: ``strict`` is set and a ragged record is found.
    """
    books.open(*layouts)
    ragged = {
        f"quarantine/ragged_{layout.name}": books.input(layout).ragged
        for layout in layouts
    }
    write_tasks = [
        partial(_write_quarantine, folder, name, records, strict)
        for name, records in ragged.items()
        if records is not None
    ]
    run_concurrently(books.spark, *write_tasks)


def quarantine_rejected_lines(
    books: Books, folder: OutputFolder, strict: bool
) -> DataFrame:
    """Quarantine and return the invalid cells that exclude report lines from the ledger.

    Raises:
        RejectedLinesError: ``strict`` is set and an invalid cell is found.
    """
    rejected = rejected_cells(books.report_rows, books.rules)
    return _write_quarantine(folder, "quarantine/rejected_lines", rejected, strict)


def _write_quarantine(
    folder: OutputFolder, name: str, findings: DataFrame, strict: bool
) -> DataFrame:
    quarantined = folder.parquet(name, findings)
    if strict and (example := quarantined.first()):
        raise RejectedLinesError(
            f"{quarantined.count()} findings are in {folder.path(name)}, such as {example.asDict()}"
        )
    return quarantined
