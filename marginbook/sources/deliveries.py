"""Reader for CSV exports delivered in a table, with one entire file per row."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    expr,
    lit,
    posexplode,
    sha2,
    size,
    substr,
    when,
)

from marginbook.functions.cells import NULL_TOKENS, null_if_missing
from marginbook.sources import csv_records
from marginbook.sources.layouts import FLAT_SALES, REPORT_ROWS
from marginbook.storage.scratch import materialize

# Supported layouts, in the order they are matched against a header.
LOADABLE = {"report": REPORT_ROWS, "flat": FLAT_SALES}

_BYTE_ORDER_MARK = "\ufeff"


@dataclass(frozen=True)
class Deliveries:
    """The result of one pass over the delivered files. Every DataFrame includes ``file_id``.

    Attributes:
        files: Each file's ``layout`` and the ``digest`` of its text. The layout is 'empty',
            'bad_quotes', one of ``LOADABLE`` or 'unknown'.
        unusable: Files that cannot be loaded, with ``file_name``, ``layout`` and ``csv_text``.
        records: Valid records from the parsed files, with a 1-based ``record_no``.
        ragged: Records whose cell count does not match the header, with ``record_no`` and the
            raw ``record``.
    """

    files: DataFrame
    unusable: DataFrame
    records: DataFrame
    ragged: DataFrame


def _classify_files(csv_exports: DataFrame) -> DataFrame:
    """Add each file's BOM-stripped ``text``, header ``keys`` and detected ``layout``."""
    raw_text = col("csv_text")
    text = col("text")
    keys = col("keys")
    without_bom = when(raw_text.startswith(_BYTE_ORDER_MARK), substr(raw_text, lit(2)))
    layout = when(col("header") == "", "empty")
    layout = layout.when(~csv_records.is_well_quoted(text), "bad_quotes")
    for name, candidate in LOADABLE.items():
        layout = layout.when(
            size(csv_records.missing_header_keys(keys, candidate)) == 0, name
        )
    return (
        csv_exports.withColumn("text", coalesce(without_bom, raw_text, lit("")))
        .withColumn("header", csv_records.first_record(text))
        .withColumn("keys", csv_records.header_keys(col("header")))
        .withColumn("layout", layout.otherwise("unknown"))
    )


def _extra_cells() -> Column:
    """Return the non-missing cells of a record's extra columns as ``key``/``value`` structs."""
    cell_sql = """replace(get(cells, int(extra.slot)), '""', '"')"""
    entries = expr(
        f"transform(extra_slots, extra -> struct(extra.key, {cell_sql} AS value))"
    )
    return F.filter(entries, lambda entry: ~entry["value"].isin(*NULL_TOKENS))


def read_deliveries(
    csv_exports: DataFrame, layout_name: str | None = None, extras: bool = False
) -> Deliveries:
    """Classify all files and parse those matching ``layout_name`` into its text columns.

    Without a layout, records from all loadable files are validated but their cells are discarded.
    Malformed text never raises, so a bad file cannot block the others. Records are rebalanced
    before being split into cells, so large files are parsed in parallel. If ``extras`` is set,
    cells from columns not in the layout are collected in an ``extras`` column.
    """
    is_loadable = col("layout").isin(*LOADABLE)
    should_parse, indices, columns = is_loadable, lit(None).cast("array<int>"), []
    if layout_name:
        should_parse = col("layout") == layout_name
        indices = csv_records.column_indices(col("keys"), LOADABLE[layout_name])
        columns = LOADABLE[layout_name].text_columns
    extra_index_cols, extra_cell_cols = [], []
    if extras:
        extra_indices = csv_records.extra_column_indices(
            col("keys"), LOADABLE[layout_name]
        )
        extra_index_cols = [extra_indices.alias("extra_slots")]
        extra_cell_cols = [_extra_cells().alias("extras")]

    # Element 0 becomes the file-level row: it holds the header, or an unusable file's full text.
    unparsed = array(when(~is_loadable, col("csv_text")))
    raw_records = when(should_parse, csv_records.split_records(col("text"))).otherwise(
        unparsed
    )
    raw_records = raw_records.alias("pieces")
    metadata_cols = ("file_name", "layout", "digest")
    classified = _classify_files(csv_exports).withColumns(
        {"digest": sha2("csv_text", 256), "width": size("keys"), "slots": indices}
    )
    is_file_row = col("record_no") == 0
    parsed = (
        classified.select(
            "file_id", *metadata_cols, "width", "slots", *extra_index_cols, raw_records
        )
        .select("*", posexplode("pieces").alias("place", "piece"))
        .withColumn("record_no", col("place").cast("long"))
        .withColumns({name: when(is_file_row, col(name)) for name in metadata_cols})
        .hint("rebalance")
        .withColumn("cells", when(~is_file_row, csv_records.split_cells(col("piece"))))
        .select(
            "file_id",
            "record_no",
            *metadata_cols,
            expr("IF(array_size(cells) = width, NULL, piece) AS record"),
            *csv_records.cells_to_columns("cells", "slots", columns),
            *extra_cell_cols,
        )
    )
    cleaned = materialize(
        parsed.withColumns({name: null_if_missing(name) for name in columns}),
        "deliveries",
    )
    files = cleaned.filter(is_file_row)
    data_records = cleaned.filter(~is_file_row)
    unusable = files.filter(~is_loadable).withColumnRenamed("record", "csv_text")
    return Deliveries(
        files=files.select("file_id", "layout", "digest"),
        unusable=unusable.select("file_id", "file_name", "layout", "csv_text"),
        records=data_records.filter("record IS NULL").drop(*metadata_cols, "record"),
        ragged=data_records.filter("record IS NOT NULL").select(
            "file_id", "record_no", "record"
        ),
    )
