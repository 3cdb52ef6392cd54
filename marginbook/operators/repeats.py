"""Row deduplication and replication helpers. Duplicates are combined before the shuffle."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    least,
    lit,
    max_by,
    min_by,
    sequence,
)

# Maximum number of copies of a row per chunk; chunks are redistributed across tasks.
FAN_OUT = 10_000


def first_row_aggs(position: str, columns: Sequence[str]) -> list[Column]:
    """Return aggregates that select a group's first row by unique ``position``, nulls included."""
    return [
        F.min(position).alias(position),
        *(min_by(c, position).alias(c) for c in columns),
    ]


def last_row_aggs(position: str, columns: Sequence[str]) -> list[Column]:
    """Return aggregates that select a group's last row by unique ``position``, nulls included."""
    return [
        F.max(position).alias(position),
        *(max_by(c, position).alias(c) for c in columns),
    ]


def repeat_rows(
    rows: DataFrame, times: Column, output_column: str, fan_out: int = FAN_OUT
) -> DataFrame:
    """Repeat each row ``times`` times, numbering its copies from 1 in ``output_column``.

    Each row is first exploded into chunks, which are then shuffled, so that a row with a very high
    repeat count is spread across many tasks.
    """
    rows_to_repeat = rows.withColumn("_times", times.cast("long")).filter(
        col("_times") > 0
    )
    chunk_starts = sequence(lit(1).cast("long"), "_times", lit(fan_out).cast("long"))
    # Set the partition count explicitly, as the chunk rows are small and would be coalesced by size.
    num_partitions = rows.sparkSession.sparkContext.defaultParallelism
    chunks = rows_to_repeat.withColumn("_start", explode(chunk_starts)).repartition(
        num_partitions
    )
    chunk_end = least(col("_start") + (fan_out - 1), col("_times"))
    return chunks.select(
        *rows.columns, explode(sequence("_start", chunk_end)).alias(output_column)
    )


def find_duplicate_rows(rows: DataFrame) -> DataFrame:
    """Return n - 1 copies of every row that occurs n times, treating nulls as equal."""
    row_counts = rows.groupBy(*rows.columns).agg(count("*").alias("_copies"))
    return repeat_rows(row_counts, col("_copies") - 1, "_copy").select(*rows.columns)
