"""Range splitting of a DataFrame into consecutive batches that together cover every row."""

from __future__ import annotations

from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, percentile_approx


def split_by_range(df: DataFrame, column: str, num_slices: int) -> list[DataFrame]:
    """Split ``df`` into up to ``num_slices`` similarly sized slices by ascending ``column``.

    Nulls go in the first slice. Rows with the same value stay together, and each slice is a range
    filter on the scan.
    """
    if num_slices < 2:
        return [df]
    quantiles = percentile_approx(
        column, [step / num_slices for step in range(1, num_slices)], 1000
    )
    # Collect the bounds as strings to avoid time zone conversion of timestamps.
    bound_strings = df.select(quantiles.cast("array<string>")).first()[0]
    if not bound_strings:
        return [df]
    value = col(column)
    bounds = [
        lit(text).cast(df.schema[column].dataType)
        for text in dict.fromkeys(bound_strings)
    ]
    first_range = value.isNull() | (value <= bounds[0])
    last_range = value > bounds[-1]
    middle_ranges = [(value > low) & (value <= high) for low, high in pairwise(bounds)]
    return [
        df.filter(in_range) for in_range in (first_range, *middle_ranges, last_range)
    ]
