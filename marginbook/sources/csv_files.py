"""Parallel reader for CSV files of any size that preserves each record's line number.

Spark reads a multiline CSV file in a single task. This module reads files as plain text instead,
which is splittable. A line with an odd number of quotes opens or closes a multiline cell, so
pairing those few lines gives the record boundaries. Single-line data records need no shuffle to
be assembled.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    dense_rank,
    expr,
    left,
    length,
    lit,
    monotonically_increasing_id,
    row_number,
    shiftright,
    size,
    sort_array,
    struct,
    when,
)

from marginbook.errors import InputError
from marginbook.operators.lookup import lookup
from marginbook.operators.repeats import repeat_rows
from marginbook.sources import csv_records
from marginbook.sources.layouts import Layout
from marginbook.storage.files import Folder
from marginbook.storage.scratch import materialize, materialize_by_value

CSV_FILE_PATTERN = "*.[cC][sS][vV]{,.gz,.bz2}"

_FILE_COLUMNS = ("input", "source_file", "file_no")


@dataclass(frozen=True)
class CsvScan:
    """The result of scanning one input's CSV files.

    Attributes:
        rows: ``source_file``, ``file_no`` (1-based, in name order), ``line_no`` (the line on which
            the record starts) and the layout's text columns.
        ragged: ``source_file``, ``line_no`` and ``record`` of malformed records whose cell count
            does not match the header.
    """

    rows: DataFrame
    ragged: DataFrame


def scan_csv_files(
    spark: SparkSession, inputs: Sequence[tuple[Layout, str]]
) -> dict[str, CsvScan]:
    """Read several inputs in one pass, mapping each file's columns by its own header.

    Args:
        spark: The Spark session.
        inputs: A (layout, path) pair per input. The path is a CSV file or a folder to search
            recursively.

    Raises:
        InputError: A file is empty, is missing a required column or has malformed quoting, which
            makes its record boundaries ambiguous.
    """
    layouts = {layout.name: layout for layout, _ in inputs}
    raw_lines = {
        layout.name: _read_lines(spark, layout.name, path) for layout, path in inputs
    }
    header_records, records = _assemble_records(
        _number_lines(reduce(DataFrame.union, raw_lines.values()))
    )
    headers = _read_headers(header_records, layouts)
    _check_headers(
        headers, layouts, {name: len(df.inputFiles()) for name, df in raw_lines.items()}
    )

    max_columns = max(len(layout.headers) for layout in layouts.values())
    cell_names = [f"cell_{index}" for index in range(max_columns)]
    column_mappings = headers.select("input", "file_no", "width", "slots")
    data_records = lookup(records, column_mappings, ["input", "file_no"])
    parsed = data_records.withColumn(
        "cells", csv_records.split_cells(col("record"))
    ).select(
        "input",
        "file_no",
        "line_no",
        csv_records.is_well_quoted(col("record")).alias("sound"),
        expr("IF(size(cells) = width, NULL, record) AS record"),
        *csv_records.cells_to_columns("cells", "slots", cell_names),
    )
    exports = [name for name, layout in layouts.items() if layout.file_column]
    materialized = materialize_by_value(
        parsed, "csv-records", "input", layouts, dense=exports
    )
    by_input = {
        name: _with_source_file(df, headers.filter(col("input") == name))
        for name, df in materialized.items()
    }
    _check_quoting(reduce(DataFrame.union, by_input.values()))

    scans = {}
    for name, layout in layouts.items():
        df = by_input[name]
        renamed = df.withColumnsRenamed(
            dict(zip(cell_names, layout.text_columns, strict=False))
        )
        columns = ["source_file", "file_no", "line_no", *layout.text_columns]
        scans[name] = CsvScan(
            rows=renamed.filter("record IS NULL").select(*columns),
            ragged=df.filter("record IS NOT NULL").select(
                "source_file", "line_no", "record"
            ),
        )
    return scans


def _with_source_file(df: DataFrame, headers: DataFrame) -> DataFrame:
    """Add ``source_file``. The long paths are joined last; Spark prunes the join if unused."""
    paths = headers.groupBy("file_no").agg(F.min("source_file").alias("source_file"))
    return df.join(paths, "file_no", "left")


def _read_lines(spark: SparkSession, name: str, path: str) -> DataFrame:
    """Read one input as text lines, each with its source file, split offset and a row id."""
    if not Folder(spark, path).exists():
        raise InputError(f"{name}: {path} does not exist")
    raw_lines = spark.read.text(
        path, lineSep="\n", recursiveFileLookup=True, pathGlobFilter=CSV_FILE_PATTERN
    )
    if not raw_lines.inputFiles():
        raise InputError(f"{name}: there is no CSV file at {path}")
    return raw_lines.select(
        lit(name).alias("input"),
        expr("_metadata.file_path AS source_file"),
        expr("_metadata.file_block_start AS split"),
        monotonically_increasing_id().alias("row_id"),
        expr("value AS line"),
    )


def _number_lines(raw_lines: DataFrame) -> DataFrame:
    """Assign file and line numbers, and flag each file's first non-empty line as its header.

    Row ids are consecutive within a file split, so a table of per-split offsets converts them to
    line numbers without sorting the lines. The lines are materialized first because a second scan
    might produce different split boundaries.
    """
    flags = {
        "blank": col("line").isin("", "\r"),
        "unbalanced": expr(
            """(octet_length(line) - octet_length(replace(line, '"'))) & 1 = 1"""
        ),
    }
    lines = materialize(raw_lines.withColumns(flags), "csv-lines", dense=True)

    split_keys = ["input", "source_file", "split"]
    file_window = Window.partitionBy("input", "source_file")
    file_no = dense_rank().over(Window.partitionBy("input").orderBy("source_file"))

    def sum_preceding_splits(count_column: str) -> Column:
        return F.sum(count_column).over(file_window.orderBy("split")) - col(
            count_column
        )

    split_offsets = (
        lines.groupBy(*split_keys)
        .agg(
            count("*").alias("lines"),
            count_if("unbalanced").alias("turns"),
            F.min("row_id").alias("first_id"),
            expr("min(row_id) FILTER (WHERE NOT blank) AS first_filled_id"),
        )
        .withColumn("file_no", file_no.cast("long"))
        .withColumn("shift", sum_preceding_splits("lines") + 1 - col("first_id"))
        .withColumn("earlier_turns", sum_preceding_splits("turns"))
        .withColumn(
            "header_no", F.min(expr("first_filled_id + shift")).over(file_window)
        )
        .select(*split_keys, "file_no", "shift", "earlier_turns", "header_no")
    )
    return (
        lookup(lines, materialize(split_offsets, "csv-splits"), split_keys)
        .withColumn("line_no", expr("row_id + shift"))
        .withColumn("is_header", expr("line_no = header_no"))
    )


def _multiline_record_lines(lines: DataFrame) -> DataFrame:
    """Map each line of a multiline record to that record's start and end line numbers.

    Within a file, lines with unbalanced quotes alternately open and close a multiline record.
    """
    split_window = Window.partitionBy("input", "file_no", "split").orderBy("line_no")
    boundary_no = col("earlier_turns") + row_number().over(split_window)
    spans = (
        lines.filter("unbalanced")
        .withColumn("opens", csv_records.ends_in_open_cell(col("line")))
        .withColumn("span_no", shiftright(boundary_no + 1, 1))
        .groupBy(*_FILE_COLUMNS, "span_no")
        .agg(
            F.min("line_no").alias("start_no"),
            F.max("line_no").alias("end_no"),
            expr("count(*) = 2 AND min_by(opens, line_no) AS sound"),
        )
    )
    spans = materialize(spans, "csv-spans")
    _check_quoting(spans.withColumnRenamed("start_no", "line_no"))
    span_lines = repeat_rows(spans, expr("end_no - start_no + 1"), "place").selectExpr(
        "input", "file_no", "start_no + place - 1 AS line_no", "start_no", "end_no"
    )
    return materialize(span_lines, "csv-span-lines")


def _assemble_records(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Assemble lines into header records and data records, skipping empty lines between them."""
    tagged = lookup(
        lines, _multiline_record_lines(lines), ["input", "file_no", "line_no"]
    )
    needs_assembly = expr("is_header OR start_no IS NOT NULL")
    sorted_lines = sort_array(collect_list(struct("line_no", "line")))["line"]
    # Validate each line before collect_list, since two stray quotes may be very far apart.
    is_continuation = csv_records.continues_open_cell(
        col("line"), expr("line_no = end_no")
    )
    is_valid = when(expr("line_no > start_no"), is_continuation).otherwise(True)
    parts = materialize(
        tagged.filter(needs_assembly).withColumn("sound", is_valid), "csv-record-parts"
    )
    _check_quoting(parts.withColumn("line_no", col("start_no")))
    assembled = parts.groupBy(
        *_FILE_COLUMNS, coalesce("start_no", "line_no").alias("line_no")
    ).agg(
        F.max("is_header").alias("is_header"),
        array_join(sorted_lines, "\n").alias("line"),
    )
    assembled = materialize(assembled, "csv-rejoined")

    line = col("line")
    record = when(line.endswith("\r"), left(line, length(line) - 1)).otherwise(line)
    columns = [*_FILE_COLUMNS, "line_no", record.alias("record")]
    single_line = tagged.filter(~needs_assembly & ~col("blank")).select(*columns)
    multiline = assembled.filter("NOT is_header").select(*columns)
    return assembled.filter("is_header").select(*columns), single_line.union(multiline)


def _read_headers(
    header_records: DataFrame, layouts: Mapping[str, Layout]
) -> DataFrame:
    """Return each file's column count, layout column indices and missing required header keys."""
    keys = col("keys")

    def apply_per_layout(build_expr: Callable[[Column, Layout], Column]) -> Column:
        cases = (
            when(col("input") == name, build_expr(keys, layout))
            for name, layout in layouts.items()
        )
        return coalesce(*cases)

    headers = header_records.withColumn(
        "keys", csv_records.header_keys(col("record"))
    ).select(
        *_FILE_COLUMNS,
        size(keys).alias("width"),
        apply_per_layout(csv_records.column_indices).alias("slots"),
        apply_per_layout(csv_records.missing_header_keys).alias("lacking"),
    )
    return materialize(headers, "csv-headers")


def _check_headers(
    headers: DataFrame, layouts: Mapping[str, Layout], file_counts: Mapping[str, int]
) -> None:
    invalid, *header_counts = headers.agg(
        expr(
            "min(struct(input, source_file, lacking)) FILTER (WHERE size(lacking) > 0)"
        ),
        *(count_if(col("input") == name) for name in file_counts),
    ).first()
    if invalid:
        expected = layouts[invalid.input].headers.values()
        names = ", ".join(
            repr(n) for n in expected if csv_records.header_key(n) in invalid.lacking
        )
        raise InputError(
            f"{invalid.input}: {invalid.source_file} lacks the required column {names}"
        )
    for (name, file_count), header_count in zip(
        file_counts.items(), header_counts, strict=True
    ):
        if header_count < file_count:
            raise InputError(
                f"{name}: {file_count - header_count} of its {file_count} files are empty"
            )


def _check_quoting(df: DataFrame) -> None:
    sort_keys = ["source_file", "line_no"]
    if (
        malformed := df.filter("NOT sound")
        .select(*sort_keys)
        .orderBy(*sort_keys)
        .first()
    ):
        raise InputError(
            f"{malformed.source_file} has broken quotes on line {malformed.line_no}"
        )
