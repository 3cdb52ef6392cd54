"""Data quality and reconciliation checks for export completeness and ledger accuracy."""

from marginbook.audits.accounts import linked_customer_accounts, similar_customer_names
from marginbook.audits.currency import (
    carried_rate_income,
    devaluation_loss,
    implied_exchange_rates,
    rate_coverage_audit,
    usd_allocation_leakage,
    usd_register_reconciliation,
)
from marginbook.audits.documents import (
    credit_note_matching,
    document_number_collisions,
    invoice_number_gaps,
    monetary_unit_sample,
    suspected_double_invoices,
)
from marginbook.audits.exports import (
    collapsed_lines_audit,
    input_column_profile,
    late_postings,
    ledger_waterfall,
    report_structure_audit,
    subtotal_reconciliation,
)
from marginbook.audits.lineage import ledger_lineage
from marginbook.audits.strays import stray_register_matching
from marginbook.audits.valuation import (
    booked_cost_variance,
    profit_at_dated_cost,
    rule_set_comparison,
)

__all__ = [
    "booked_cost_variance",
    "carried_rate_income",
    "collapsed_lines_audit",
    "credit_note_matching",
    "devaluation_loss",
    "document_number_collisions",
    "implied_exchange_rates",
    "input_column_profile",
    "invoice_number_gaps",
    "late_postings",
    "ledger_lineage",
    "ledger_waterfall",
    "linked_customer_accounts",
    "monetary_unit_sample",
    "profit_at_dated_cost",
    "rate_coverage_audit",
    "report_structure_audit",
    "rule_set_comparison",
    "similar_customer_names",
    "stray_register_matching",
    "subtotal_reconciliation",
    "suspected_double_invoices",
    "usd_allocation_leakage",
    "usd_register_reconciliation",
]
