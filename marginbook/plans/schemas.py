"""DDL schemas for the sale line and ledger tables."""

from marginbook.functions.cells import DECIMAL_TYPE


def _sale_schema(numeric_type: str) -> str:
    return (
        "txn_no bigint, sale_date date, location string, salesperson string, "
        f"quantity {numeric_type}, sales_amount {numeric_type}, sales_returns {numeric_type}"
    )


CONTEXT = (
    "account_no string, account_name string, product_id string, product_name string"
)
REPORT_LINE = f"{_sale_schema(DECIMAL_TYPE)}, {CONTEXT}"
FLAT_LINE = f"{_sale_schema(DECIMAL_TYPE)}, account_no string, product_id string, product_name string"
LEDGER = (
    f"{_sale_schema('double')}, {CONTEXT}, currency string, usd_amount double, rate double, cost double, "
    "income double, line_income double, real_gross_profit double, vat double"
)
