"""The columns of each input, and the names that they have in CSV headers."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field, replace

from pyspark.sql.types import (
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from marginbook.errors import InputError


@dataclass(frozen=True)
class Layout:
    """One kind of input.

    Attributes:
        name: The input's name, which is also its name in a source folder.
        headers: Its text columns, each with its CSV header name.
        file_column: Integer column that tells one export from another, if any.
        position: Integer column that orders the rows, if their order means something.
        arrival: Timestamp column that says when a row came in, if any. Inputs may lack it.
        optional: Text columns that an input may lack; they are then null.
        selector: Text column that rows are picked by, if any. Its blanks are not turned into
            nulls on reading, so that a comparison with it is pushed down into the scan.
    """

    name: str
    headers: Mapping[str, str]
    file_column: str | None = None
    position: str | None = None
    arrival: str | None = None
    optional: frozenset[str] = field(default_factory=frozenset)
    selector: str | None = None

    @property
    def text_columns(self) -> list[str]:
        """The columns that hold cells as they were printed."""
        return list(self.headers)

    @property
    def order_columns(self) -> list[str]:
        """The columns that say where a row stands."""
        return [name for name in (self.file_column, self.position) if name]

    @property
    def required_headers(self) -> dict[str, str]:
        """The text columns that no input of this kind may lack, with their header names."""
        return {
            name: text
            for name, text in self.headers.items()
            if name not in self.optional
        }

    @property
    def schema(self) -> StructType:
        """The declared schema of the input as a table."""
        fields = [StructField(name, LongType()) for name in self.order_columns]
        fields += [StructField(name, StringType()) for name in self.headers]
        if self.arrival:
            fields.append(StructField(self.arrival, TimestampNTZType()))
        return StructType(fields)

    def with_headers(self, headers: Mapping[str, str]) -> Layout:
        """The same layout for files that head some columns differently."""
        unknown = sorted(set(headers) - set(self.headers))
        if unknown:
            raise InputError(f"{self.name} has no column {', '.join(unknown)}")
        return replace(self, headers={**self.headers, **headers})


REPORT_ROWS = Layout(
    "report_rows",
    {
        "year_text": "Year",
        "period_text": "Prd.",
        "date_text": "Date",
        "doc_type": "Type",
        "txn_text": "Transaction Number",
        "location_code": "Location",
        "salesperson": "Salesprsn",
        "quantity_text": "Quantity",
        "amount_text": "Sales Amount",
        "returns_text": "Sales Returns",
        "booked_cost_text": "Cost of Sales",
        "percent_text": "Percent",
    },
    file_column="export_id",
    position="line_no",
    arrival="exported_at",
    selector="year_text",
)

FLAT_SALES = Layout(
    "flat_sales",
    {
        "txn_text": "Transaction Number",
        "date_text": "Date",
        "location_code": "Location",
        "salesperson": "Salesprsn",
        "quantity_text": "Quantity",
        "amount_text": "Sales Amount",
        "returns_text": "Sales Returns",
        "account_no": "Acc num",
        "product_id": "Product id",
        "product_name": "Product name",
    },
    arrival="received_at",
    optional=frozenset({"salesperson", "quantity_text", "account_no", "product_name"}),
)

USD_REGISTER = Layout(
    "usd_register",
    {
        "date_text": "Date",
        "location_code": "Location",
        "account_no": "Acc_num",
        "invoice_text": "Inv_num",
        "usd_text": "usd",
    },
    position="entry_no",
    arrival="received_at",
)

EXCHANGE_RATES = Layout(
    "exchange_rates", {"date_text": "Date", "rate_text": "Rate"}, position="entry_no"
)

PRODUCT_COSTS = Layout(
    "product_costs",
    {"product_id": "Product_id", "cost_text": "real_cost"},
    position="entry_no",
)

COST_UPDATES = Layout(
    "cost_updates",
    {"product_id": "Product_id", "cost_text": "real_cost", "date_text": "Date"},
    position="update_id",
    arrival="received_at",
)

CSV_EXPORTS = Layout(
    "csv_exports",
    {"file_name": "File name", "csv_text": "CSV text"},
    position="file_id",
    arrival="received_at",
)

LOOKUP_INPUTS = (USD_REGISTER, EXCHANGE_RATES, PRODUCT_COSTS)
LEDGER_INPUTS = (REPORT_ROWS, *LOOKUP_INPUTS)
FLAT_LEDGER_INPUTS = (FLAT_SALES, *LOOKUP_INPUTS)
LAYOUTS = (REPORT_ROWS, FLAT_SALES, *LOOKUP_INPUTS, COST_UPDATES, CSV_EXPORTS)
