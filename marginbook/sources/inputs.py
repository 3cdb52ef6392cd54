"""Resolve a job's inputs and conform them to their declared layouts."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial
from os import PathLike

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, shiftleft

from marginbook.errors import InputError
from marginbook.functions.cells import null_if_missing
from marginbook.session import run_concurrently
from marginbook.sources.csv_files import CsvScan, scan_csv_files
from marginbook.sources.layouts import Layout
from marginbook.storage.files import Folder

# Positions in a multi-file input pack the line number into this many low bits, with the file
# index in the high bits.
_LINE_BITS = 40


@dataclass(frozen=True)
class Csv:
    """A CSV file or a folder of CSV files.

    Attributes:
        path: Path to the file or folder.
        headers: Overrides for the layout's header names, keyed by column.
    """

    path: str
    headers: Mapping[str, str] = field(default_factory=dict)


@dataclass(frozen=True)
class SourceFolder:
    """A folder of inputs with optional CSV header overrides.

    Attributes:
        path: Path to the folder.
        headers: Header name overrides, keyed by input name and then by column.
    """

    path: str | PathLike
    headers: Mapping[str, Mapping[str, str]] = field(default_factory=dict)


# A path that ends in ".csv" is read as CSV, and any other path as Parquet.
Location = DataFrame | Csv | str | PathLike

# Either a folder containing "<input>.parquet", "<input>.csv" or a subfolder "<input>" of CSV
# files, or a mapping of input names to locations.
Source = str | PathLike | SourceFolder | Mapping[str, Location]


@dataclass(frozen=True)
class Input:
    """A loaded input.

    Attributes:
        rows: The input's rows, conformed to its layout.
        timed: Whether the input provides arrival timestamps. If not, that column is null.
        ragged: For CSV, the records rejected for having too few or too many cells.
    """

    rows: DataFrame
    timed: bool = False
    ragged: DataFrame | None = None


def open_inputs(
    spark: SparkSession, source: Source, layouts: Sequence[Layout]
) -> dict[str, Input]:
    """Load inputs from ``source``, converting missing values to nulls.

    Raises:
        InputError: An input does not exist or is missing a required column.
    """

    def resolve(layout: Layout) -> Input | Csv:
        location = _resolve_input(spark, source, layout.name)
        if isinstance(location, Csv):
            return location
        return Input(
            conform(location, layout), timed=layout.arrival in location.columns
        )

    resolved = run_concurrently(
        spark, *(partial(resolve, layout) for layout in layouts)
    )
    inputs = {
        layout.name: result for layout, result in zip(layouts, resolved, strict=True)
    }
    csv_inputs = [
        (layout.with_headers(result.headers), str(result.path))
        for layout, result in zip(layouts, resolved, strict=True)
        if isinstance(result, Csv)
    ]
    if csv_inputs:
        scans = scan_csv_files(spark, csv_inputs)
        inputs |= {
            layout.name: _with_position_columns(scans[layout.name], layout)
            for layout, _ in csv_inputs
        }
    return inputs


def conform(df: DataFrame, layout: Layout) -> DataFrame:
    """Select and cast the columns of ``layout``, keeping ``source_file`` if present."""
    available = set(df.columns)
    required = [*layout.order_columns, *layout.required_headers]
    if missing := [name for name in required if name not in available]:
        names = ", ".join(repr(name) for name in missing)
        raise InputError(f"{layout.name} lacks the required column {names}")
    columns = []
    for column in layout.schema:
        source_sql = column.name if column.name in available else "NULL"
        if column.name in layout.headers and column.name != layout.selector:
            value = null_if_missing(source_sql)
        else:
            value = expr(f"CAST({source_sql} AS {column.dataType.simpleString()})")
        columns.append(value)
    passthrough = available.intersection({"source_file"})
    return df.select(*columns, *passthrough).toDF(*layout.schema.names, *passthrough)


def _resolve_input(spark: SparkSession, source: Source, name: str) -> DataFrame | Csv:
    if not isinstance(source, Mapping):
        folder = source if isinstance(source, SourceFolder) else SourceFolder(source)
        stem = f"{folder.path}/{name}"
        headers = folder.headers.get(name, {})
        is_csv_by_path = {f"{stem}.parquet": False, f"{stem}.csv": True, stem: True}
    elif name not in source:
        raise InputError(f"this job needs the input {name}")
    elif isinstance(source[name], DataFrame | Csv):
        return source[name]
    else:
        path, headers = str(source[name]).rstrip("/"), {}
        is_csv_by_path = {path: path.lower().endswith(".csv")}
    for path in is_csv_by_path:
        if Folder(spark, path).exists():
            return (
                Csv(path, headers) if is_csv_by_path[path] else spark.read.parquet(path)
            )
    raise InputError(f"{name}: there is nothing at {' or '.join(is_csv_by_path)}")


def _with_position_columns(scan: CsvScan, layout: Layout) -> Input:
    """Convert a CSV scan to an ``Input``, deriving its order columns from file and line numbers."""
    file_no = col("file_no")
    line_no = col("line_no")
    if layout.file_column:
        order_columns = {layout.file_column: file_no, layout.position: line_no}
    elif layout.position:
        order_columns = {layout.position: shiftleft(file_no - 1, _LINE_BITS) + line_no}
    else:
        order_columns = {}
    return Input(
        conform(scan.rows.withColumns(order_columns), layout), ragged=scan.ragged
    )
