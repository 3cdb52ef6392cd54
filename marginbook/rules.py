"""The accounting conventions that every job takes as a parameter."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from decimal import Decimal

USD = "USD"
LOCAL_CURRENCY = "RTGS"
# Display order of currencies in reports.
CURRENCIES = (USD, LOCAL_CURRENCY)

# Tolerance: amounts of at most half a cent are treated as rounding error.
HALF_CENT = 0.005


@dataclass(frozen=True)
class Rules:
    """Business rules for parsing exports and valuing their lines.

    Attributes:
        year: Posting year whose detail lines are included in the banded ledger.
        vat_factor: Ratio of gross price to net price.
        first_invoice_no: Lower document numbers are credit notes, regardless of prefix.
        labour_prefix: Product id prefix for labour, which has zero cost.
        invoice_prefix: Prefix of an exported invoice number.
        invoice_prefix_width: Number of characters before the number on an invoice.
        note_prefix_width: Number of characters before the number on any other document.
        customer_marker: First cell of the report row that starts a customer band.
        subtotal_marker: First cell of the report row that ends a customer band.
        sale_branch_aliases: Mapping of legacy to current branch codes for sale lines.
        register_branch_aliases: Equivalent mapping for the USD register, which uses its own codes.
    """

    year: int = 2020
    vat_factor: float = 1.145
    first_invoice_no: int = 10_000
    labour_prefix: str = "LAB"
    invoice_prefix: str = "IN"
    invoice_prefix_width: int = 7
    note_prefix_width: int = 9
    customer_marker: str = "Customer Number:"
    subtotal_marker: str = "Customer Total:"
    sale_branch_aliases: Mapping[str, str] = field(
        default_factory=lambda: {"118ENT": "RET118"}
    )
    register_branch_aliases: Mapping[str, str] = field(
        default_factory=lambda: {"BYO": "SCBYO"}
    )

    def __post_init__(self) -> None:
        if not 1900 <= self.year <= 2099:
            raise ValueError(f"year must lie between 1900 and 2099, got {self.year}")
        if not self.vat_factor >= 1:
            raise ValueError(
                f"vat_factor is gross over net, such as 1.145; got {self.vat_factor}"
            )

    @property
    def vat_rate(self) -> float:
        """VAT as a fraction of the net price, using Decimal to avoid floating-point error."""
        return float(Decimal(str(self.vat_factor)) - 1)


STANDARD = Rules()
