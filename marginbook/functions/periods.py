"""Column expressions for calendar months and date ranges.

Parsed dates fall between 1900 and 2099, so there are at most 2,400 months and 73,049 days.
DataFrames with one row per day or month are therefore small enough for a window or a broadcast.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    date_format,
    explode,
    lit,
    month,
    sequence,
    trunc,
    year,
)

MAX_DATE = date(2099, 12, 31)
UNDATED = "undated"


def month_label(date_col: Column | str = "sale_date") -> Column:
    """Format a date as ``yyyy-MM``."""
    return date_format(date_col, "yyyy-MM")


def partition_month() -> Column:
    """Return the line's month partition value; null dates go to the ``UNDATED`` partition."""
    return coalesce(month_label(), lit(UNDATED))


def month_start(date_col: Column | str = "sale_date") -> Column:
    """Truncate a date to the first day of its month."""
    return trunc(date_col, "month")


def month_index(date_col: Column | str = "sale_date") -> Column:
    """Return a sequential index that increases by one per calendar month."""
    return year(date_col) * 12 + month(date_col)


def explode_date_range(start_date: date, end_date: date) -> Column:
    """Generate one row per day from ``start_date`` to ``end_date``, inclusive."""
    return explode(sequence(lit(start_date), lit(end_date)))
