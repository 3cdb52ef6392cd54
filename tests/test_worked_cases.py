"""Test job edge cases on small inputs against hand-calculated expected results."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, datetime

import pyarrow.parquet as pq
import pytest

from marginbook import reports
from marginbook.cli import JOBS
from tests import samples
from tests.samples import (
    cost,
    credit,
    customer,
    register_entry,
    export,
    product,
    rate,
    sale,
    subtotal,
)
from tests.support import assert_rows_equal

HEADER_ROWS = (customer("C1", "Acme"), product("HWR/1"))
PARITY_RATES = [rate("02/11/2020", "1")]


@dataclass
class Case:
    """A job's inputs, the output columns to check, and the expected rows after the ``where`` filter."""

    inputs: dict[str, list[dict]]
    columns: str
    rows: list[tuple]
    where: str = "true"


def date_cell(day: int, month: int = 11) -> dict:
    return {"date_text": f"{day}/{month}/2020"}


CASES = {
    "fill_missing_quantity": Case(
        {
            "report_rows": export(
                1, *(sale(10_001, quantity_text=q) for q in ("5 ea", "", "-2"))
            )
        },
        "quantity_text quantity",
        [("5 ea", None), (None, 0.0), ("-2", -2.0)],
    ),
    # One sale has no date, one predates the first rate, and one loses half its USD value by month end.
    "devaluation_loss": Case(
        {
            "report_rows": export(
                1,
                sale(10_001, "7", date_text=None),
                sale(10_002, "30", **date_cell(1)),
                sale(10_003),
            ),
            "exchange_rates": [rate("02/11/2020", "10"), rate("29/11/2020", "20")],
        },
        "sale_month local_takings usd_at_sale usd_lost unvalued_lines unvalued_takings",
        [("undated", 7.0, 0.0, 0.0, 1, 7.0), ("2020-11", 130.0, 10.0, 5.0, 1, 30.0)],
    ),
    "line_count_by_location": Case(
        {
            "report_rows": export(
                1, sale(10_001), sale(10_002, quantity_text="0"), credit(7, "1")
            ),
            "exchange_rates": [*PARITY_RATES, *PARITY_RATES, rate("02/11/2020", "2")],
        },
        "location line_count",
        [("HQ", 4)],
    ),
    "missing_cost_by_product": Case(
        {
            "report_rows": export(
                1, *HEADER_ROWS, sale(10_001), product("LAB/1"), sale(10_001)
            ),
            "exchange_rates": [*PARITY_RATES, rate("02/11/2020", "2")],
            "product_costs": [cost("HWR/1", "3"), cost("HWR/1", None)],
        },
        "product_id line_count",
        [("HWR/1", 2)],
    ),
    "suspected_double_invoices": Case(
        {
            "flat_sales": [
                sale(10_001, **date_cell(1)),
                sale(10_002, **date_cell(8)),
                sale(10_003, **date_cell(16)),
            ]
        },
        "txn_no earlier_txn_no days_apart",
        [(10_002, 10_001, 7)],
    ),
    # The cumulative share of higher-ranked accounts is exactly 80% for B and exactly 95% for C.
    "customer_abc_classes": Case(
        {
            "report_rows": export(
                1,
                *(
                    customer("A", "A"),
                    sale(10_001, "80"),
                    customer("B", "B"),
                    sale(10_002, "15"),
                ),
                *(
                    customer("C", "C"),
                    sale(10_003, "5"),
                    customer("D", "D"),
                    sale(10_004, "0"),
                ),
            ),
            "exchange_rates": PARITY_RATES,
        },
        "account_no rank_no cumulative_share abc_class",
        [("A", 1, 0.8, "A"), ("B", 2, 0.95, "B"), ("C", 3, 1.0, "C")],
    ),
    "price_outliers": Case(
        {
            "flat_sales": [
                sale(10_001 + i, amount)
                for i, amount in enumerate(["24.99", "25", "100", "400", "400.01"])
            ]
        },
        "sales_amount median_price peer_count",
        [(24.99, 100.0, 5), (400.01, 100.0, 5)],
    ),
    "cost_history": Case(
        {
            "product_costs": [cost("HWR/1", "4")],
            "cost_updates": [
                cost("HWR/1", "5", "9/11/2020"),
                cost("HWR/1", "9", "3/11/2020"),
                cost("HWR/1", "5", "3/11/2020"),
            ],
        },
        "version_no cost valid_from valid_to",
        [(1, 4.0, None, date(2020, 11, 3)), (2, 5.0, date(2020, 11, 3), None)],
    ),
    # A sale on the update's effective date uses the new cost.
    "profit_at_dated_cost": Case(
        {
            "report_rows": export(
                1, *HEADER_ROWS, sale(10_001), sale(10_002, **date_cell(3))
            ),
            "exchange_rates": [*PARITY_RATES, rate("03/11/2020", "1")],
            "product_costs": [cost("HWR/1", "4")],
            "cost_updates": [cost("HWR/1", "50", "3/11/2020")],
        },
        "ledger_profit dated_profit",
        [(192.0, 146.0)],
    ),
    # A 5,000-cent total gives sampling points 1, 11, 21, etc.; 11 is the first invoice's last cent.
    "monetary_unit_sample": Case(
        {
            "report_rows": export(
                1, *map(sale, range(10_001, 10_005), ["0.11", "0.09", "0.01", "49.79"])
            )
        },
        "txn_no cumulative_cents hits",
        [(10_001, 11, 2), (10_003, 21, 1), (10_004, 5000, 497)],
    ),
    "profit_cube": Case(
        {
            "report_rows": export(
                1, sale(10_001), sale(10_001, "7", location_code=None)
            ),
            "exchange_rates": PARITY_RATES,
        },
        "level_no location line_count document_count income",
        [(11, "HQ", 1, 1, 100.0), (11, None, 1, 1, 7.0), (15, None, 2, 1, 107.0)],
        where="level_no IN (11, 15)",
    ),
    "vat_summary": Case(
        {
            "report_rows": export(
                1, sale(10_001), sale(10_002, "1000"), sale(10_003, None)
            ),
            "usd_register": [register_entry(10_001, "229")],
        },
        "currency taxable vat line_count lines_without_vat",
        [("USD", 200.0, 29.0, 1, 0), ("RTGS", 1000.0, 145.0, 2, 1)],
    ),
    "customer_cohorts": Case(
        {
            "flat_sales": [
                sale(10_001, **date_cell(31, 1)),
                sale(10_002, **date_cell(1, 3)),
                sale(10_003, **date_cell(1, 1), account_no="C2"),
                credit(7, "1", **date_cell(1, 2)),
            ]
        },
        "cohort_month months_since active_customers retention",
        [("2020-01", 0, 2, 1.0), ("2020-01", 2, 1, 0.5)],
    ),
    "price_volume_bridge": Case(
        {
            "flat_sales": [
                sale(10_001, "10", **date_cell(1, 10)),
                sale(10_002, "7", **date_cell(1, 10), product_id="OLD/1"),
                sale(10_003, "60", quantity_text="2"),
                sale(10_004, "5", product_id="NEW/1"),
            ]
        },
        "sale_month new_sales lost_sales price_factor volume_factor",
        [("2020-11", 5.0, 7.0, 3.0, 2.0)],
    ),
    "credit_note_matching": Case(
        {
            "report_rows": export(
                1,
                *(
                    *HEADER_ROWS,
                    sale(10_001),
                    sale(10_002, "40"),
                    sale(10_003, **date_cell(3)),
                ),
                *(credit(7, "5"), credit(8, "5", **date_cell(1))),
            )
        },
        "txn_no invoice_no invoiced_amount days_since_sale",
        [(7, 10_002, 40.0, 0), (8, None, None, None)],
    ),
    "invoice_number_gaps": Case(
        {
            "report_rows": export(1, sale(9_998), sale(10_001), sale(10_006)),
            "flat_sales": [sale(10_002)],
        },
        "gap_start gap_end missing_count",
        [(10_003, 10_005, 3)],
    ),
    # The line is duplicated and follows a customer header with a null account number.
    "ledger_lineage": Case(
        {
            "report_rows": export(
                1, *HEADER_ROWS, customer(None, "X"), sale(10_001), sale(10_001)
            ),
            "usd_register": [
                register_entry(10_009, "1"),
                register_entry(10_001, "oops"),
                register_entry(10_001, "2"),
            ],
            "exchange_rates": [*PARITY_RATES, *PARITY_RATES, rate("02/11/2020", "2")],
            "product_costs": [cost("HWR/1", "3"), cost("HWR/1", "4")],
        },
        "line_no account_line_no product_line_no register_entry_no rate_entry_no cost_entry_no",
        [(4, 1, 2, 2, 1, 2), (4, 1, 2, 2, 3, 2)],
    ),
    # The invoice totals are 114.5 and 229 USD. Match tolerances are 3 days and 20% of the total.
    "stray_register_matching": Case(
        {
            "flat_sales": [sale(10_001), sale(10_002), sale(10_003, "200")],
            "exchange_rates": PARITY_RATES,
            "usd_register": [
                register_entry(10_003, "229"),
                register_entry(20_001, "137", account_no="C1", **date_cell(5)),
                register_entry(20_002, "138", account_no="C1", **date_cell(5)),
                register_entry(20_003, "229", account_no="C1", **date_cell(6)),
                register_entry(20_004, "190", account_no="C1", **date_cell(30, 10)),
            ],
        },
        "invoice_no matched_txn_no already_registered",
        [
            (20_001, 10_001, False),
            (20_002, None, None),
            (20_003, None, None),
            (20_004, 10_003, True),
        ],
    ),
    # Late-arriving data reclassifies November's sale as USD in December and adds its cost in February.
    "next_month_close": Case(
        {
            "report_rows": export(1, *HEADER_ROWS, sale(10_001)),
            "exchange_rates": PARITY_RATES,
            "usd_register": [
                register_entry(10_001, "229", received_at=datetime(2020, 12, 31, 23))
            ],
            "cost_updates": [
                {**cost("HWR/1", "30"), "received_at": datetime(2021, 2, 1)}
            ],
        },
        "close_month usd_lines income gross_profit previous_income previous_profit",
        [
            ("2020-11", 0, 100.0, 0.0, None, None),
            ("2020-12", 1, 200.0, 0.0, 100.0, 0.0),
            ("2021-02", 1, 200.0, 170.0, 200.0, 0.0),
        ],
    ),
    # Unit cost is 10. Sales at cost, or less than half a cent below it, do not count as shortfalls.
    "below_cost_sales": Case(
        {
            "report_rows": export(
                1,
                *(
                    *HEADER_ROWS,
                    sale(10_001, "10"),
                    sale(10_002, "9.996"),
                    sale(10_003, "9"),
                ),
                *(sale(10_004, "25", quantity_text="3"), credit(7, "1")),
            ),
            "exchange_rates": PARITY_RATES,
            "product_costs": [cost("HWR/1", "10")],
        },
        "line_count below_cost_lines shortfall worst_shortfall",
        [(4, 2, 6.0, 5.0)],
    ),
    "late_postings": Case(
        {
            "report_rows": export(
                1,
                *(sale(10_001), sale(10_001), sale(10_002, "(12)", period_text="10")),
                sale(10_003, "5", year_text="2021", period_text="1"),
                sale(10_004, period_text="13"),
            )
        },
        "months_late line_count document_count local_amount",
        [(0, 2, 1, 200.0), (-1, 1, 1, 0.0), (2, 1, 1, 5.0)],
    ),
    # The Nov 2 rate is forward-filled past the zero rate on Nov 3; the Nov 5 rate is not backfilled.
    "carried_rate_income": Case(
        {
            "report_rows": export(
                1,
                *(
                    sale(10_001, **date_cell(1)),
                    sale(10_002),
                    sale(10_003, **date_cell(3)),
                ),
                *(credit(7, "30", **date_cell(4)), sale(10_004, **date_cell(4))),
            ),
            "usd_register": [register_entry(10_004, "229")],
            "exchange_rates": [
                rate("2/11/2020", "10"),
                rate("3/11/2020", "0"),
                rate("5/11/2020", "50"),
            ],
        },
        "sale_date carried_rate line_count recovered_income",
        [
            (date(2020, 11, 1), None, 1, None),
            (date(2020, 11, 3), 10.0, 1, 10.0),
            (date(2020, 11, 4), 10.0, 1, -3.0),
        ],
    ),
    # 0.1 + 0.2 must equal exactly 0.3. Later subtotal groups have no header, and the last is empty.
    "subtotal_reconciliation": Case(
        {
            "report_rows": export(
                1,
                *(
                    *HEADER_ROWS,
                    sale(10_001, "0.1"),
                    sale(10_002, "0.2", year_text="2019"),
                ),
                *(subtotal("0.3"), sale(10_003), subtotal("100.01"), subtotal(None)),
            )
        },
        "line_no account_no line_count balanced",
        [(5, "C1", 2, True), (7, None, 1, False), (8, None, 0, False)],
    ),
    "document_number_collisions": Case(
        {
            "report_rows": export(
                1,
                *(sale(7), credit(7, "1"), credit(7, "1"), credit(8, "1")),
                *(sale(9_999), credit(10_000, "1"), sale(10_001)),
            )
        },
        "txn_no invoice_lines note_lines problem",
        [
            (7, 1, 2, "shared"),
            (9_999, 1, 0, "short_invoice"),
            (10_000, 0, 1, "long_note"),
        ],
    ),
    # Both invoices are 100 USD net. The second is grouped under the date of its earliest line.
    "implied_exchange_rates": Case(
        {
            "report_rows": export(
                1,
                sale(10_001, "1000"),
                sale(10_002, "1000"),
                sale(10_002, "2000", **date_cell(9)),
            ),
            "usd_register": [
                register_entry(10_001, "114.5"),
                register_entry(10_002, "114.5"),
            ],
            "exchange_rates": [rate("02/11/2020", "8")],
        },
        "sale_date invoice_count lowest_rate median_rate highest_rate rate_ratio",
        [(date(2020, 11, 2), 2, 10.0, 20.0, 30.0, 2.5)],
    ),
    "usd_allocation_leakage": Case(
        {
            "report_rows": export(
                1,
                *(sale(10_001, "75"), sale(10_001, "25", quantity_text="0")),
                *(sale(10_002, "5"), sale(10_002, "-5"), sale(10_003)),
            ),
            "usd_register": [
                register_entry(invoice_no, "229")
                for invoice_no in (10_001, 10_002, 10_003)
            ],
        },
        "txn_no posted_income lost_income dropped_lines zero_total",
        [(10_001, 150.0, 50.0, 1, False), (10_002, 0.0, 200.0, 0, True)],
    ),
    # September has no sales, so October's month-over-month growth is null.
    "branch_currency_trend": Case(
        {
            "report_rows": export(
                1,
                sale(10_001, **date_cell(1, 8)),
                sale(10_002, **date_cell(1, 10)),
                sale(10_003),
                sale(10_004),
            ),
            "usd_register": [
                register_entry(invoice_no, "229")
                for invoice_no in (10_001, 10_002, 10_003)
            ],
            "exchange_rates": PARITY_RATES,
        },
        "sale_month usd_income rtgs_income previous_income growth_factor",
        [
            ("2020-08", 200.0, 0.0, None, None),
            ("2020-10", 200.0, 0.0, None, None),
            ("2020-11", 200.0, 100.0, 200.0, 1.5),
        ],
    ),
    # The only sale is on Nov 2, so the last 7- and 28-day windows to include it end on Nov 8 and 29.
    "rolling_branch_income": Case(
        {"report_rows": export(1, sale(10_001)), "exchange_rates": PARITY_RATES},
        "sale_date income_7d income_28d month_to_date",
        [
            (date(2020, 11, 8), 100.0, 100.0, 100.0),
            (date(2020, 11, 9), 0.0, 100.0, 100.0),
            (date(2020, 11, 29), 0.0, 100.0, 100.0),
            (date(2020, 11, 30), 0.0, 0.0, 100.0),
        ],
        where="month(sale_date) = 11 AND day(sale_date) IN (8, 9, 29, 30)",
    ),
    # C1's branches tie for home location, and its later credit note does not count as a purchase.
    "customer_profiles": Case(
        {
            "report_rows": export(
                1,
                *(*HEADER_ROWS, sale(10_001), sale(10_002, location_code="ZZ")),
                *(
                    credit(7, "1", **date_cell(30)),
                    customer("C2", "Bolt"),
                    sale(10_003, **date_cell(12)),
                ),
            ),
            "usd_register": [register_entry(10_001, "229")],
            "exchange_rates": PARITY_RATES,
        },
        "account_no recency_days invoice_count income usd_share home_location",
        [("C1", 10, 2, 300.0, 0.5, "HQ"), ("C2", 0, 1, 0.0, 0.0, "HQ")],
    ),
    "product_profitability": Case(
        {
            "report_rows": export(
                1,
                *(
                    *HEADER_ROWS,
                    sale(10_001, quantity_text="3"),
                    product("HWR/1", "Gadget"),
                ),
                *(credit(7, "25"), product("OLD/1"), credit(8, "5")),
            ),
            "exchange_rates": PARITY_RATES,
        },
        "product_id product_name units_sold returned_income return_share customer_count",
        [
            ("HWR/1", "Gadget", 3.0, 25.0, 0.25, 1),
            ("OLD/1", "Thing", 0.0, 5.0, None, 0),
        ],
    ),
    # The line is duplicated with different booked costs; deduplication keeps the first.
    "booked_cost_variance": Case(
        {
            "report_rows": export(
                1,
                *HEADER_ROWS,
                *(
                    sale(10_001, quantity_text="2", booked_cost_text=c)
                    for c in ("1,000", "7")
                ),
                *(product("LAB/1"), sale(10_001, booked_cost_text="5")),
            ),
            "exchange_rates": [rate("02/11/2020", "100")],
            "product_costs": [cost("HWR/1", "20"), cost("LAB/1", "1")],
        },
        "category line_count booked_usd real_usd cost_ratio",
        [("HWR", 1, 10.0, 40.0, 0.25)],
    ),
    # A rate exactly twice the previous rate is not flagged as a jump.
    "rate_coverage_audit": Case(
        {
            "exchange_rates": [
                *(
                    rate("31/12/2019", "10"),
                    rate("1/1/2020", "20"),
                    rate("2/1/2020", "0"),
                ),
                *(
                    rate("4/1/2020", "9.99"),
                    rate("5/1/2020", "10"),
                    rate("5/1/2020", "11"),
                ),
            ]
        },
        "rate_count previous_rate finding",
        [
            (1, 10.0, "ok"),
            (1, 20.0, "unusable"),
            (0, 20.0, "absent"),
            (1, 20.0, "jump"),
            (2, 9.99, "conflict"),
        ],
        where="rate_date <= '2020-01-05'",
    ),
    "usd_register_reconciliation": Case(
        {
            "flat_sales": [sale(10_001), sale(10_001, "5", **date_cell(3))],
            "usd_register": [
                register_entry(10_001, "1", account_no="C2", **date_cell(3)),
                register_entry(10_002, "1", account_no="C1"),
            ],
        },
        "invoice_no line_count local_amount account_agrees date_agrees location_agrees",
        [(10_001, 2, 105.0, False, True, None), (10_002, 0, None, None, None, None)],
    ),
    "collapsed_lines_audit": Case(
        {
            "report_rows": [
                *export(
                    1, sale(10_001, "1,000"), sale(10_001, "1000.00"), sale(10_002)
                ),
                *export(2, sale(10_001, "1000", percent_text="9")),
            ]
        },
        "txn_no copies export_count dropped_amount",
        [(10_001, 3, 2, 2000.0)],
    ),
    # Only a document's two latest exports are compared.
    "reissue_changes": Case(
        {
            "report_rows": [
                *export(1, sale(10_001, "1"), sale(10_002), sale(10_003)),
                *export(2, sale(10_001, "2")),
                *export(5, sale(10_001, "3"), sale(10_002)),
            ]
        },
        "old_export_id new_export_id change_type txn_no sales_amount",
        [(2, 5, "removed", 10_001, 2.0), (2, 5, "added", 10_001, 3.0)],
    ),
    "combined_sales_history": Case(
        {
            "report_rows": export(
                1, *HEADER_ROWS, sale(10_001, None), sale(10_001, "2")
            ),
            "flat_sales": [
                sale(10_001, amount, product_name="Thing") for amount in (None, "3")
            ],
        },
        "sales_amount origin",
        [(None, "both"), (2.0, "report"), (3.0, "flat")],
    ),
    "report_structure_audit": Case(
        {
            "report_rows": export(
                1,
                *(sale(10_001, year_text="2019"), product("HWR/1"), sale(10_002)),
                *(
                    customer(None, None),
                    sale(10_003),
                    product("HWR/2"),
                    sale(10_004),
                    {},
                ),
            )
        },
        "details other_rows other_year_details without_customer without_product inherited_product",
        [(4, 1, 1, 2, 1, 1)],
    ),
}


@pytest.fixture(scope="module")
def results(request, spark, pool, tmp_path_factory):
    """Submit all selected cases to run concurrently and return their futures by job name."""

    def run_case(name: str, source: str) -> list:
        case = CASES[name]
        return (
            JOBS[name](spark, source)
            .filter(case.where)
            .select(case.columns.split())
            .collect()
        )

    selected_items = (
        item
        for item in request.session.items
        if item.originalname == "test_worked_case"
    )
    return {
        name: pool.submit(
            run_case,
            name,
            samples.write_inputs(tmp_path_factory.mktemp(name), **CASES[name].inputs),
        )
        for name in (item.callspec.params["name"] for item in selected_items)
    }


@pytest.mark.parametrize("name", CASES)
def test_worked_case(name, results):
    assert_rows_equal(results[name].result(), CASES[name].rows)


def test_customer_statements_are_sorted_by_account_and_date(
    spark, tmp_path, many_tasks
):
    rows = export(
        1,
        *(
            customer("B", "B"),
            sale(10_009, **date_cell(1)),
            credit(7, "30", **date_cell(4)),
            sale(10_001, "5"),
        ),
        *(customer("A", "A"), sale(10_005, "2"), sale(10_004, "1")),
    )
    source = samples.write_inputs(tmp_path / "in", report_rows=rows)
    reports.customer_statements(spark, source, output=str(tmp_path))
    actual_rows = [
        (
            row["account_no"],
            row["txn_no"],
            row["running_total"],
            row["days_since_previous"],
        )
        for file in sorted(tmp_path.glob("customer_statements/*.parquet"))
        for row in pq.read_table(file).to_pylist()
    ]
    assert actual_rows == [
        ("A", 10_004, 1, None),
        ("A", 10_005, 3, 0),
        ("B", 10_009, 100, None),
        ("B", 10_001, 105, 1),
        ("B", 7, 75, 2),
    ]
