"""Helpers for comparing job results with expected rows and with their SQL definitions."""

from __future__ import annotations

import math
import os
from pathlib import Path

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from marginbook.definitions import build_query
from marginbook.sources.layouts import LAYOUTS


def sample_data(scale: str) -> str:
    """Return the sample data directory for the given scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            returncode=4,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def make_df(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    """Create a small DataFrame via Arrow to avoid starting a Python worker."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [dict(zip(arrow_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, arrow_schema))


def run_sql(folder: str, sql: str) -> pa.Table:
    """Run DuckDB SQL over the Parquet inputs in ``folder``."""
    with duckdb.connect() as connection:
        for layout in LAYOUTS:
            path = Path(folder) / f"{layout.name}.parquet"
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.read_parquet(str(files)).create_view(layout.name)
        return connection.sql(sql).to_arrow_table()


def run_sql_definition(folder: str, name: str) -> pa.Table:
    """Run the named SQL definition over the inputs in ``folder``."""
    return run_sql(folder, build_query(name))


def collect_rows(table: DataFrame | pa.Table | list) -> list[tuple]:
    """Collect the rows of a table as tuples."""
    if isinstance(table, pa.Table):
        return list(zip(*(column.to_pylist() for column in table.columns), strict=True))
    return [
        tuple(row)
        for row in (table.collect() if isinstance(table, DataFrame) else table)
    ]


def _sort_key(row: tuple) -> tuple:
    """Build a sort key with non-float columns first, so rounding error cannot reorder rows."""
    exact_values = [("" if isinstance(value, float) else repr(value)) for value in row]
    return exact_values, [
        float(f"{value:.9g}") for value in row if isinstance(value, float)
    ]


def _values_match(actual, expected) -> bool:
    if isinstance(actual, float) and expected is not None:
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-7)
    return actual == expected


def assert_rows_equal(actual, expected) -> None:
    """Assert that two tables have the same rows, in any order and within float tolerance."""
    actual, expected = (
        sorted(collect_rows(table), key=_sort_key) for table in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected, strict=False):
        rows_match = len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        )
        assert rows_match, f"found {actual_row}, expected {expected_row}"
    assert len(actual) == len(
        expected
    ), f"found {len(actual)} rows, expected {len(expected)}"


def assert_matches_definition(result_df: DataFrame, folder: str, name: str) -> None:
    """Assert that a job's result has the columns, types and rows of its SQL definition."""
    actual = result_df.toArrow()
    expected = run_sql_definition(folder, name)
    assert actual.column_names == expected.column_names, actual.column_names
    assert actual.schema.types == expected.schema.types, (
        actual.schema,
        expected.schema,
    )
    assert_rows_equal(actual, expected)
