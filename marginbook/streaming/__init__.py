"""Structured Streaming jobs that update tables incrementally as new files arrive."""

from marginbook.streaming.banded import stream_flatten_report, stream_sales_ledger
from marginbook.streaming.flat import stream_daily_takings, stream_distinct_lines
from marginbook.streaming.worklists import stream_missing_costs, stream_usd_matching

__all__ = [
    "stream_daily_takings",
    "stream_distinct_lines",
    "stream_flatten_report",
    "stream_missing_costs",
    "stream_sales_ledger",
    "stream_usd_matching",
]
