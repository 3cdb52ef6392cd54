"""Exact medians of groups that may be too large for one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, shiftright, when

from marginbook.operators.ordered import running_totals


def exact_medians(df: DataFrame, keys: Sequence[str], value_column: str) -> DataFrame:
    """Return one row per group with ``value_count``, ``lowest``, ``median`` and ``highest``.

    Nulls are ignored, and an even count gives the mean of the middle two values. Spark's built-in
    ``median`` collects all distinct values of a group in one buffer; here they are counted and
    sorted across tasks, and the median is located from the cumulative count.
    """
    weight = col("_weight")
    non_null = df.filter(col(value_column).isNotNull())
    value_counts = non_null.groupBy(*keys, value_column).agg(
        count("*").alias("_weight")
    )
    ranked = running_totals(
        value_counts, keys, [value_column], {"_through": weight}, {"_size": weight}
    )

    def value_at(rank):
        contains_rank = (col("_through") - weight < rank) & (rank <= col("_through"))
        return F.max(when(contains_rank, col(value_column)))

    lower_middle = value_at(shiftright(col("_size") + 1, 1))
    upper_middle = value_at(shiftright(col("_size") + 2, 1))
    return ranked.groupBy(*keys).agg(
        F.sum(weight).alias("value_count"),
        F.min(value_column).alias("lowest"),
        ((lower_middle + upper_middle) / 2).alias("median"),
        F.max(value_column).alias("highest"),
    )
