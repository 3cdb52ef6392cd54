"""Reports on income, profit, tax, products and customers."""

from marginbook.reports.customers import (
    customer_abc_classes,
    customer_cohorts,
    customer_profiles,
    customer_statements,
)
from marginbook.reports.estimates import (
    approx_best_sellers,
    approx_distinct_customers,
    approx_invoice_quantiles,
)
from marginbook.reports.income import (
    branch_currency_trend,
    daily_income,
    income_by_currency,
    income_by_location,
    income_by_salesperson,
    rolling_branch_income,
    transactions_by_currency,
)
from marginbook.reports.products import (
    below_cost_sales,
    product_profitability,
    top_products_by_location,
)
from marginbook.reports.profit import gross_profit_by_location, profit_cube, vat_summary

__all__ = [
    "approx_best_sellers",
    "approx_distinct_customers",
    "approx_invoice_quantiles",
    "below_cost_sales",
    "branch_currency_trend",
    "customer_abc_classes",
    "customer_cohorts",
    "customer_profiles",
    "customer_statements",
    "daily_income",
    "gross_profit_by_location",
    "income_by_currency",
    "income_by_location",
    "income_by_salesperson",
    "product_profitability",
    "profit_cube",
    "rolling_branch_income",
    "top_products_by_location",
    "transactions_by_currency",
    "vat_summary",
]
