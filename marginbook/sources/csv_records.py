"""Column expressions for parsing CSV exports whose headers differ from file to file.

Spark's CSV reader applies one header to all files, does not expose record positions and tolerates
malformed quoting. These exports need per-file headers, record positions and strict validation.

Cells are comma-delimited, and records are terminated by LF, CRLF or the end of the text. A cell
either contains no quotes or is fully quoted, with inner quotes escaped by doubling. The patterns
use possessive quantifiers, so they run in linear time and constant stack space on any input.
"""

from __future__ import annotations

import re
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_except,
    array_position,
    concat,
    expr,
    lit,
    lower,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from marginbook.sources.layouts import Layout

_INSIDE_QUOTES = '(?:[^"]++|"")*+'
_OPENING_QUOTE = r'(?<![^,\n])"'
_WELL_QUOTED_TEXT = rf'\A(?:[^"]++|{_OPENING_QUOTE}{_INSIDE_QUOTES}"(?=,|\r?\n|\z))*+'
_RECORD = r'(?:[^"\r\n]++|"[^"]*+"|\r(?!\n))++'
_CELL_AND_COMMA = f'"?+((?<="){_INSIDE_QUOTES}|[^,]*+)"?+,'
_NOT_A_LETTER = "[^A-Za-z]"


def is_well_quoted(text: Column) -> Column:
    """Check whether every cell in a record or an entire file has valid quoting."""
    return ~text.contains('"') | text.rlike(rf"{_WELL_QUOTED_TEXT}\z")


def ends_in_open_cell(line: Column) -> Column:
    """Check whether a line is a valid start of a record and ends inside a quoted cell."""
    return line.rlike(rf"{_WELL_QUOTED_TEXT}{_OPENING_QUOTE}{_INSIDE_QUOTES}\z")


def continues_open_cell(line: Column, is_last: Column) -> Column:
    """Check whether a line validly continues a quoted cell, ending the record iff ``is_last``."""
    with_opening_quote = concat(lit('"'), line)
    return when(
        is_last, is_well_quoted(concat(with_opening_quote, lit("\n")))
    ).otherwise(ends_in_open_cell(with_opening_quote))


def first_record(text: Column) -> Column:
    """Extract the first record, or an empty string if the text contains only empty lines."""
    return regexp_extract(text, f'{_RECORD}|"', 0)


def split_records(text: Column) -> Column:
    """Split well-quoted text into records, dropping record terminators and empty lines."""
    return regexp_extract_all(text, lit(_RECORD), 0)


def split_cells(record: Column) -> Column:
    """Split a well-quoted record into cells and strip outer quotes. Inner quotes stay escaped."""
    cells = regexp_extract_all(concat(record, lit(",")), lit(_CELL_AND_COMMA), 1)
    return when(record.contains('"'), cells).otherwise(split(record, ","))


def header_keys(record: Column) -> Column:
    """Normalize the names in a header record to lowercase ASCII letters for matching."""
    return transform(
        split_cells(record), lambda name: lower(regexp_replace(name, _NOT_A_LETTER, ""))
    )


def header_key(header_name: str) -> str:
    """Normalize a single header name the same way as ``header_keys``."""
    return re.sub(_NOT_A_LETTER, "", header_name).lower()


def _keys(header_names: Iterable[str]) -> Column:
    return lit([header_key(name) for name in header_names])


def missing_header_keys(keys: Column, layout: Layout) -> Column:
    """Return the header keys required by ``layout`` that are missing from ``keys``."""
    return array_except(_keys(layout.required_headers.values()), keys)


def column_indices(keys: Column, layout: Layout) -> Column:
    """Return the first index in ``keys`` of each text column of ``layout``, or -1 if absent."""
    expected_keys = _keys(layout.headers.values())
    return transform(
        expected_keys, lambda key: (array_position(keys, key) - 1).cast("int")
    )


def extra_column_indices(keys: Column, layout: Layout) -> Column:
    """Return the ``key`` and first index (``slot``) of each named column not in ``layout``.

    The result is sorted by key.
    """
    extra_keys = array_except(keys, _keys(["", *layout.headers.values()]))
    return transform(
        sort_array(extra_keys),
        lambda key: struct(
            key.alias("key"), (array_position(keys, key) - 1).alias("slot")
        ),
    )


def cells_to_columns(
    cells_col: str, indices_col: str, names: Iterable[str]
) -> list[Column]:
    """Project a record's cells into named columns by its file's indices, unescaping quotes."""
    return [
        expr(
            f"""replace(get({cells_col}, get({indices_col}, {index})), '""', '"') AS {name}"""
        )
        for index, name in enumerate(names)
    ]
