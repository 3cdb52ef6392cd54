"""Aggregates with accounting null semantics. All support partial aggregation before the shuffle."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    coalesce,
    col,
    count,
    count_if,
    expr,
    lit,
    struct,
    when,
)

# Maps each line count shown in reports to the SQL predicate for the ledger lines it includes.
LINE_COUNT_CONDITIONS = {
    "line_count": "true",
    "lines_without_income": "line_income IS NULL",
    "lines_without_cost": "cost IS NULL",
}


def total(column: Column | str) -> Column:
    """Sum the non-null values, returning zero if there are none."""
    return coalesce(F.sum(column), lit(0))


def sum_where(condition: Column, column: str) -> Column:
    """Sum a column over the rows that match ``condition``, defaulting to zero."""
    return total(when(condition, col(column)))


def sum_if_complete(column: Column | str) -> Column:
    """Sum a column, returning null if any value is null."""
    return when(count(column) == count("*"), F.sum(column))


def count_nulls(column: str) -> Column:
    """Count the null values in a column."""
    return count("*") - count(column)


def count_ledger_lines(ledger: DataFrame, name: str) -> Column:
    """Count lines matching ``LINE_COUNT_CONDITIONS[name]``, or sum the counts if pre-aggregated."""
    line_count = (
        total(name)
        if name in ledger.columns
        else count_if(expr(LINE_COUNT_CONDITIONS[name]))
    )
    return line_count.alias(name)


def most_frequent(value_col: str, frequency_col: str) -> Column:
    """Return the most frequent non-null value, breaking ties by ascending code point order.

    Expects rows that are already counted per value, so unlike ``mode`` it never holds all of a
    group's values in memory.
    """
    sort_key = struct(
        (-col(frequency_col)).alias("rarity"), col(value_col).alias("value")
    )
    return F.min(when(col(value_col).isNotNull(), sort_key))["value"]


def order_by_amount_desc(amount_col: str, tie_breaker: str) -> list[Column]:
    """Return sort keys for descending amount, rounded to cents to ignore floating-point error."""
    return [F.round(amount_col, 2).desc(), asc(tie_breaker)]
