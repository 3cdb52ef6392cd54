"""Null-safe and as-of joins from a large table to a lookup table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import asc_nulls_first, col, expr, last, lit, struct


def lookup(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``lookup_df`` to ``df`` on the shared ``keys`` using null-safe equality.

    No join strategy is forced: Spark broadcasts ``lookup_df`` if it is under the size threshold
    and shuffles otherwise. The null-safe condition also matters for hot keys. Adaptive execution
    splits a skewed partition only when both sides come straight from the join's own shuffle and
    nothing downstream relies on its partitioning. With plain equality, an aggregate on the same
    key before or after the join would share that shuffle and prevent the split. Consecutive lookups
    on the same keys do share a shuffle, so materialize between them where a key may be hot.
    """
    aliases = {key: f"_fact_{key}" for key in keys}
    condition = expr(
        " AND ".join(f"`{key}` <=> `{alias}`" for key, alias in aliases.items())
    )
    return df.join(lookup_df.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


def lookup_as_of(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    date_column: str,
    lookup_date_column: str,
) -> DataFrame:
    """Join each row to the latest lookup record for its key dated on or before the row's date.

    ``lookup_df`` must have at most one row per key and date; a record with a null date applies
    from the beginning. Only a key's distinct dates are sorted, so its window size is bounded by
    the date range regardless of its row count. Unmatched rows get nulls.
    """
    value_columns = [name for name in lookup_df.columns if name not in keys]
    versions = lookup_df.select(
        *keys,
        col(lookup_date_column).alias(date_column),
        struct(*value_columns).alias("_fact"),
    )
    probes = df.select(*keys, date_column).distinct().withColumn("_wanted", lit(True))
    as_of_window = (
        Window.partitionBy(*keys)
        .orderBy(asc_nulls_first(date_column), asc_nulls_first("_wanted"))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    matched = (
        versions.unionByName(probes, allowMissingColumns=True)
        .withColumn("_fact", last("_fact", ignorenulls=True).over(as_of_window))
        .filter("_wanted")
        .select(*keys, date_column, "_fact.*")
    )
    return lookup(df, matched, [*keys, date_column])
