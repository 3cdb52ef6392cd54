"""Order-dependent operations that avoid sending a whole group to one task.

Each group is split into consecutive blocks. A window runs within each block in parallel, and one
summary row per block carries the state of all preceding blocks across block boundaries.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    desc,
    expr,
    last,
    lit,
    max_by,
    monotonically_increasing_id,
    shiftright,
    try_subtract,
    when,
)

from marginbook.operators.lookup import lookup
from marginbook.storage.scratch import materialize

# Each forward-fill block spans 2**14 positions.
BLOCK_BITS = 14

# A span of up to this many blocks is not worth splitting.
_MAX_UNSPLIT_BLOCKS = 4

# Maximum number of long groups to select by key. Above this, all groups are split into blocks.
_MAX_NAMED_GROUPS = 256

# Number of low bits that monotonically_increasing_id() uses for the row index within a partition.
_INDEX_BITS = 33


def _preceding_rows_window(
    partition_keys: Sequence[str], order: str, inclusive: bool = False
) -> WindowSpec:
    window = Window.partitionBy(*partition_keys).orderBy(order)
    return window.rowsBetween(Window.unboundedPreceding, 0 if inclusive else -1)


def last_non_null_aggs(columns: Sequence[str], position: str) -> list[Column]:
    """Return aggregates that select each column's last non-null value, ordered by ``position``."""
    return [
        expr(
            f"max_by(`{name}`, `{position}`) FILTER (WHERE `{name}` IS NOT NULL) AS `{name}`"
        )
        for name in columns
    ]


def fill_forward(
    df: DataFrame,
    keys: Sequence[str],
    position: str,
    columns: Sequence[str],
    inclusive: bool = True,
    block_bits: int = BLOCK_BITS,
) -> DataFrame:
    """Forward-fill each of ``columns`` with its last non-null value within the group.

    Block summaries are filled recursively in the same way as the rows, until their span is short.
    Each group's span of positions is measured first, and only long groups are split. No window
    holds more than four blocks' worth of rows, however long or sparse a group is.

    Args:
        df: The DataFrame to fill.
        keys: Non-null grouping columns. Values are never carried between groups.
        position: Integer ordering column; unique within a group, but may have gaps.
        columns: The columns to fill, each independently.
        inclusive: Whether to include the current row's value, or only those of preceding rows.
        block_bits: Each block spans ``2**block_bits`` positions; must be at least 1.
    """
    span_expr = coalesce(try_subtract(F.max(position), F.min(position)), lit(2**63 - 1))
    spans = df.groupBy(*keys).agg(span_expr.alias("_span"))
    long_spans = spans.filter(
        col("_span") >= _MAX_UNSPLIT_BLOCKS << block_bits
    ).orderBy(desc("_span"))
    long_groups = long_spans.select(keys[0], "_span").take(_MAX_NAMED_GROUPS + 1)
    is_long = col(keys[0]).isin([key for key, _ in long_groups])
    if len(long_groups) > _MAX_NAMED_GROUPS:
        is_long = lit(True)

    def fill(
        table: DataFrame, order: str, include_current: bool, span: int
    ) -> DataFrame:
        def fill_within(table: DataFrame, partition_keys: Sequence[str]) -> DataFrame:
            window = _preceding_rows_window(partition_keys, order, include_current)
            return table.withColumns(
                {name: last(name, True).over(window) for name in columns}
            )

        if span >> block_bits < _MAX_UNSPLIT_BLOCKS:
            return fill_within(table, keys)
        block_column = f"_block_of_{order}"
        block_keys = [*keys, block_column]
        block_id = when(is_long, shiftright(order, block_bits)).otherwise(0)
        blocked = table.withColumn(block_column, block_id)
        summaries = (
            blocked.filter(is_long)
            .groupBy(*block_keys)
            .agg(*last_non_null_aggs(columns, order))
        )
        if span >> 2 * block_bits >= _MAX_UNSPLIT_BLOCKS:
            summaries = materialize(summaries, "block-summaries")
        carry_aliases = {name: f"_carried_{name}" for name in columns}
        carry_values = fill(
            summaries, block_column, False, span >> block_bits
        ).withColumnsRenamed(carry_aliases)
        # A plain equi-join on the block keys reuses the window's partitioning and sort order.
        return (
            fill_within(blocked, block_keys)
            .join(carry_values, block_keys, "left")
            .withColumns(
                {name: coalesce(name, carry_aliases[name]) for name in columns}
            )
            .select(*table.columns)
        )

    return fill(
        df, position, inclusive, max((span for _, span in long_groups), default=0)
    )


def _sort_into_blocks(df: DataFrame, order: Sequence[Column | str]) -> DataFrame:
    """Sort ``df`` into evenly sized blocks, adding ``_block`` and an increasing ``_position``.

    Range boundaries are sampled and would change on recomputation, so the result is materialized.
    """
    positioned = df.orderBy(*order).withColumn(
        "_position", monotonically_increasing_id()
    )
    materialized = materialize(positioned, "sorted")
    return materialized.withColumn(
        "_block", shiftright("_position", _INDEX_BITS).cast("int")
    )


def number_rows(
    df: DataFrame, order: Sequence[Column | str], output_column: str
) -> DataFrame:
    """Number all rows from 1 in ``order``. Only one count per sort partition is collected."""
    blocked = _sort_into_blocks(df, order)
    sizes = dict(blocked.groupBy("_block").count().collect())
    starts = accumulate(
        (sizes.get(block, 0) for block in range(max(sizes, default=0))), initial=1
    )
    block_start = expr(f"array({', '.join(f'{start}L' for start in starts)})")[
        col("_block")
    ]
    index_in_block = col("_position").bitwiseAND(2**_INDEX_BITS - 1)
    return blocked.select(
        *df.columns, (block_start + index_in_block).alias(output_column)
    )


def running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    running: Mapping[str, Column] | None = None,
    overall: Mapping[str, Column] | None = None,
    previous: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Add running totals, group totals and lagged values within each group.

    Args:
        df: The input DataFrame.
        keys: Grouping columns. If empty, the whole DataFrame is one group.
        order: Sort order within a group; it should leave no ties.
        running: New columns that sum a non-null value up to and including the current row.
        overall: New columns that sum a non-null value over the row's whole group.
        previous: New columns that lag a non-null value by one row; null on a group's first row.
    """
    running, overall, previous = running or {}, overall or {}, previous or {}
    block_keys = [*keys, "_block"]
    blocked = _sort_into_blocks(df, [*keys, *order])
    summaries = blocked.groupBy(*block_keys).agg(
        *(F.sum(value).alias(name) for name, value in {**running, **overall}.items()),
        *(max_by(value, "_position").alias(name) for name, value in previous.items()),
    )
    preceding_blocks = _preceding_rows_window(keys, "_block")
    all_blocks = Window.partitionBy(*keys)
    carry_values = summaries.select(
        *block_keys,
        count("*").over(all_blocks).alias("_blocks"),
        *(F.sum(name).over(preceding_blocks).alias(name) for name in running),
        *(F.sum(name).over(all_blocks).alias(name) for name in overall),
        *(last(name).over(preceding_blocks).alias(name) for name in previous),
    )
    # Only groups that cross a block boundary need a carry, so there are at most two rows per block.
    carry_values = broadcast(carry_values.filter("_blocks > 1").drop("_blocks"))
    partitioned = blocked.repartitionById(len(blocked.inputFiles()) + 1, "_block")

    running_window = _preceding_rows_window(block_keys, "_position", True)
    lag_window = _preceding_rows_window(block_keys, "_position")
    block_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    output_columns = {
        **{
            n: coalesce(n, lit(0)) + F.sum(value).over(running_window)
            for n, value in running.items()
        },
        **{
            n: coalesce(n, F.sum(value).over(block_window))
            for n, value in overall.items()
        },
        **{
            n: coalesce(last(value).over(lag_window), n)
            for n, value in previous.items()
        },
    }
    return (
        lookup(partitioned, carry_values, block_keys)
        .withColumns(output_columns)
        .drop("_block", "_position")
    )
