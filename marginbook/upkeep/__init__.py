"""Table maintenance jobs: month-end closes, backfills, merges and restatements."""

from marginbook.upkeep.closes import next_month_close
from marginbook.upkeep.costs import (
    cost_history,
    cost_master_upsert,
    ledger_cost_restatement,
)
from marginbook.upkeep.deliveries import consolidate_deliveries
from marginbook.upkeep.history import (
    combined_sales_history,
    late_register_restatement,
    ledger_backfill,
    rehearse_backfill,
)
from marginbook.upkeep.reissues import reissue_changes, reissued_export_upsert
from marginbook.upkeep.star import sales_star_schema

__all__ = [
    "combined_sales_history",
    "consolidate_deliveries",
    "cost_history",
    "cost_master_upsert",
    "late_register_restatement",
    "ledger_backfill",
    "ledger_cost_restatement",
    "next_month_close",
    "rehearse_backfill",
    "reissue_changes",
    "reissued_export_upsert",
    "sales_star_schema",
]
