"""Step-by-step views of the ledger pipeline, for tracing how a value is derived.

Each view runs over an entire dataset and shows the input and output of a single transformation.
The views are built from the same expressions and plans as the ledgers.
"""

from marginbook.steps.cleaning import (
    clean_amounts,
    clean_dates_lenient,
    clean_dates_strict,
    clean_transaction_numbers,
    coerce_usd_amounts,
    distinct_rows,
    drop_positional_columns,
    fill_missing_quantity,
    flag_credit_notes,
    recode_locations,
    rename_columns,
    scan_product_costs,
    scan_usd_invoices,
    tag_usd_currency,
)
from marginbook.steps.flattening import (
    blank_to_null,
    drop_named_columns,
    drop_subtotal_rows,
    extract_account_name,
    extract_account_number,
    extract_product_id,
    extract_product_name,
    forward_fill_context,
    keep_detail_rows,
)
from marginbook.steps.summing import (
    currency_levels,
    day_of_month_labels,
    line_count_by_location,
    missing_cost_by_product,
    sort_by_key,
    sort_by_measure,
    total_gross_profit,
    total_income,
    write_ledger_csv,
    write_missing_costs_csv,
)
from marginbook.steps.valuing import (
    allocate_invoice_income,
    attach_invoice_totals,
    credit_note_income,
    default_currency,
    drop_zero_quantity,
    filter_missing_cost,
    gross_profit,
    income_in_usd,
    join_daily_rates,
    join_product_costs,
    join_usd_invoices,
    line_vat,
    real_gross_profit,
    zero_labour_cost,
)

__all__ = [
    "allocate_invoice_income",
    "attach_invoice_totals",
    "blank_to_null",
    "clean_amounts",
    "clean_dates_lenient",
    "clean_dates_strict",
    "clean_transaction_numbers",
    "coerce_usd_amounts",
    "credit_note_income",
    "currency_levels",
    "day_of_month_labels",
    "default_currency",
    "distinct_rows",
    "drop_named_columns",
    "drop_positional_columns",
    "drop_subtotal_rows",
    "drop_zero_quantity",
    "extract_account_name",
    "extract_account_number",
    "extract_product_id",
    "extract_product_name",
    "fill_missing_quantity",
    "filter_missing_cost",
    "flag_credit_notes",
    "forward_fill_context",
    "gross_profit",
    "income_in_usd",
    "join_daily_rates",
    "join_product_costs",
    "join_usd_invoices",
    "keep_detail_rows",
    "line_count_by_location",
    "line_vat",
    "missing_cost_by_product",
    "real_gross_profit",
    "recode_locations",
    "rename_columns",
    "scan_product_costs",
    "scan_usd_invoices",
    "sort_by_key",
    "sort_by_measure",
    "tag_usd_currency",
    "total_gross_profit",
    "total_income",
    "write_ledger_csv",
    "write_missing_costs_csv",
    "zero_labour_cost",
]
