"""Jobs for month-end closes, the banded and flat ledgers, and export file ingestion."""

from marginbook.jobs.banded import (
    clean_report_lines,
    enrich_sale_lines,
    flatten_sales_report,
    invoice_totals,
    ledger_from_csv_folder,
    missing_costs_export,
    month_end_close,
    rejected_report_lines,
    sales_ledger,
)
from marginbook.jobs.flat import (
    clean_flat_lines,
    duplicate_rows,
    flat_month_end_close,
    flat_sales_ledger,
)
from marginbook.jobs.intake import (
    export_intake_check,
    ledger_per_export_file,
    scan_flat_sales,
    scan_sales_report,
)
from marginbook.jobs.lists import (
    keep_first_per_invoice,
    keep_last_per_product,
    scan_exchange_rates,
)

__all__ = [
    "clean_flat_lines",
    "clean_report_lines",
    "duplicate_rows",
    "enrich_sale_lines",
    "export_intake_check",
    "flat_month_end_close",
    "flat_sales_ledger",
    "flatten_sales_report",
    "invoice_totals",
    "keep_first_per_invoice",
    "keep_last_per_product",
    "ledger_from_csv_folder",
    "ledger_per_export_file",
    "missing_costs_export",
    "month_end_close",
    "rejected_report_lines",
    "sales_ledger",
    "scan_exchange_rates",
    "scan_flat_sales",
    "scan_sales_report",
]
