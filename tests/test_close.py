"""Tests for the banded and flat month-end closes against hand-calculated results."""

from __future__ import annotations

import csv
from pathlib import Path

import pytest
from hypothesis import example, given
from hypothesis import strategies as st

from marginbook import Books, RejectedLinesError, Rules, jobs
from marginbook.cli import JOBS, build_parser, main
from tests import samples
from tests.samples import cost, credit, register_entry, export, product, rate, sale
from tests.support import assert_rows_equal


def _read_csv_output(folder: Path, *columns: str) -> list[tuple]:
    """Read the given columns of a CSV output in file order, without Spark."""

    def parse_value(text: str) -> float | str | None:
        return float(text) if "." in text else text or None

    rows = []
    for part_file in sorted(folder.glob("*.csv")):
        with part_file.open(newline="") as file:
            rows += [
                tuple(parse_value(row[name]) for name in columns)
                for row in csv.DictReader(file)
            ]
    return rows


@pytest.fixture(scope="module")
def closed(spark, tmp_path_factory) -> Path:
    """Close the example month via the CLI, overwriting stale output; return the output path."""
    source = samples.write_example_month(tmp_path_factory.mktemp("exports"))
    output = tmp_path_factory.mktemp("close")
    (output / "ledger").mkdir()
    (output / "ledger/stale.csv").write_text("txn_no\n1\n")
    assert main(["month_end_close", "--source", source, "--output", str(output)]) == 0
    return output


def test_example_month_ledger_matches_expected_rows(closed):
    keys = ("txn_no", "account_no", "product_id", "location", "currency")
    measures = ("income", "line_income", "cost", "real_gross_profit", "vat")
    assert_rows_equal(
        _read_csv_output(closed / "ledger", *keys, *measures),
        [
            (
                "10001",
                "C001",
                "HWR/001",
                "RET118",
                "USD",
                100.0,
                75.0,
                48.0,
                27.0,
                10.875,
            ),
            (
                "10001",
                "C001",
                "LAB/001",
                "RET118",
                "USD",
                100.0,
                12.5,
                0.0,
                12.5,
                1.8125,
            ),
            (
                "10002",
                "C001",
                "HWR/001",
                "SCBYO",
                "RTGS",
                100.0,
                100.0,
                48.0,
                52.0,
                1450.0,
            ),
            ("123", "C001", "HWR/001", "SCBYO", "RTGS", 0.0, -50.0, 48.0, 0.0, 0.0),
            ("10003", "C002", "ACC/001", "HQ", "RTGS", 10.0, 10.0, None, None, 116.0),
            (
                "10004",
                "C002",
                "HWR/001",
                "RET118",
                "RTGS",
                None,
                None,
                48.0,
                None,
                130.5,
            ),
            ("42", "C002", "HWR/001", "RET118", "RTGS", 7.0, 0.0, 48.0, 0.0, 101.5),
        ],
    )
    assert set(_read_csv_output(closed / "ledger", "account_name")) == {("Acme Ltd",)}


@pytest.mark.parametrize(
    ("output", "columns", "expected"),
    [
        (
            "reports/income_by_currency",
            ("currency", "income"),
            {"USD": 87.5, "RTGS": 60},
        ),
        (
            "reports/income_by_salesperson",
            ("salesperson", "income"),
            {"S1": 75, "S2": 62.5},
        ),
        (
            "reports/daily_income",
            ("day_label", "income"),
            {"02": 97.5, "03": 50, "04": 0},
        ),
        (
            "reports/income_by_location",
            ("location", "income"),
            {"RET118": 87.5, "SCBYO": 50, "HQ": 10},
        ),
        (
            "reports/gross_profit_by_location",
            ("location", "gross_profit"),
            {"SCBYO": 52, "RET118": 39.5, "HQ": 0},
        ),
        ("reports/repeated_ledger_rows", ("txn_no", "income"), {}),
        ("missing_costs", ("product_id", "line_count"), {"ACC/001": "1"}),
        (
            "control_totals",
            ("sale_month", "income"),
            {"2020-11": 147.5, "total": 147.5},
        ),
        (
            "control_totals",
            ("sale_month", "gross_profit"),
            {"2020-11": 91.5, "total": 91.5},
        ),
    ],
)
def test_example_month_reports_are_written_in_order(closed, output, columns, expected):
    rows = _read_csv_output(closed / output, *columns)
    assert (closed / output / "_SUCCESS").exists()
    assert [key for key, _ in rows] == list(expected)
    assert dict(rows) == pytest.approx(expected)


def test_malformed_lines_are_quarantined_with_source_file(spark, closed):
    rejected_df = spark.read.parquet(str(closed / "quarantine/rejected_lines"))
    lineage_exprs = ["endswith(source_file, 'report_rows.csv')", "line_no"]
    assert_rows_equal(
        rejected_df.selectExpr(*lineage_exprs, "column_name", "cell_text"),
        [(True, 20, "date_text", "31/11/2020"), (True, 20, "amount_text", "(12)")],
    )
    ragged_df = spark.read.parquet(str(closed / "quarantine/ragged_report_rows"))
    assert_rows_equal(
        ragged_df.selectExpr(*lineage_exprs, "record"),
        [(True, 21, "2020,11,03/11/2020")],
    )


def test_strict_mode_fails_before_writing_ledger(spark, tmp_path):
    source = samples.write_inputs(
        tmp_path / "in", report_rows=export(1, sale(10_001, "1d"))
    )
    with pytest.raises(RejectedLinesError, match="amount_text"):
        jobs.sales_ledger(spark, source, output=str(tmp_path), strict=True)
    assert not (tmp_path / "ledger").exists()


@pytest.fixture(scope="module")
def conflicting_books(spark, tmp_path_factory) -> Books:
    """Return Books with the same sales in both exports and conflicting lookup entries."""
    sales = [
        sale(10_001, "300", date_text="1/1/2021"),
        sale(10_001, "100", date_text="1/1/2021", quantity_text="0"),
        sale(10_002, "100", date_text="1/1/2021"),
        sale(10_002, None, date_text="1/1/2021"),
        sale(10_003, "100", date_text="2/1/2021"),
        credit(7, "50", date_text="1/1/2021"),
    ]
    source = samples.write_inputs(
        tmp_path_factory.mktemp("conflicts"),
        report_rows=export(
            1, product("HWR/1"), *({**row, "year_text": "2021"} for row in sales)
        ),
        flat_sales=sales,
        usd_register=[
            register_entry(10_001, "120"),
            register_entry(10_001, "240"),
            register_entry(10_002, "12"),
        ],
        exchange_rates=[
            rate("1/1/2021", "10"),
            rate("2/1/2021", "0"),
            rate("2/1/2021", "20"),
        ],
        product_costs=[cost("HWR/1", "1")],
    )
    return Books(spark, source, Rules(year=2021, vat_factor=1.2))


def test_banded_ledger_resolves_lookup_conflicts(conflicting_books):
    assert_rows_equal(
        conflicting_books.ledger.select(
            "txn_no", "line_income", "real_gross_profit", "vat"
        ),
        [
            (10_001, 75.0, 74.0, 15.0),
            (10_002, 10.0, 9.0, 2.0),
            (10_002, None, None, None),
            (10_003, 5.0, 4.0, 20.0),
            (10_003, None, None, 20.0),
            (7, -5.0, 0.0, 0.0),
        ],
    )


def test_flat_ledger_fans_out_on_lookup_conflicts(conflicting_books):
    assert_rows_equal(
        conflicting_books.flat_ledger.select("txn_no", "invoice_total", "line_income"),
        [
            *((10_001, 800.0, income) for income in (37.5, 12.5, 75.0, 25.0)),
            *[(10_002, None, None)] * 2,
            (10_003, 200.0, 5.0),
            (10_003, 200.0, None),
            (7, 0.0, 0.0),
        ],
    )


def test_flat_close_writes_nulls_as_na_and_double_counts_merged_rows(spark, tmp_path):
    labour_sale = sale(10_001, product_id="LAB/1")
    unmatched_sale = sale(10_002, "50", location_code=None)
    source = samples.write_inputs(
        tmp_path / "in",
        flat_sales=[labour_sale, unmatched_sale, unmatched_sale],
        exchange_rates=[rate("2 Nov 20", "10")],
        product_costs=[cost("LAB/1", "1"), cost("LAB/1", "2")],
    )
    branches_df = jobs.flat_month_end_close(spark, source, output=str(tmp_path))
    assert_rows_equal(branches_df, [("HQ", 20.0, 1, 10.0), (None, 5.0, 1, 5.0)])
    assert_rows_equal(
        _read_csv_output(tmp_path / "flat_ledger", "location", "cost"),
        [("HQ", 0.0), ("NA", "NA")],
    )
    assert _read_csv_output(tmp_path / "duplicate_rows", "amount_text") == [("50",)]
    assert _read_csv_output(
        tmp_path / "flat_missing_costs", "product_id", "line_count"
    ) == [("HWR/1", "1")]
    document_counts = _read_csv_output(
        tmp_path / "reports/transactions_by_currency", "document_count"
    )
    assert document_counts == [("2",)]


@given(
    st.dictionaries(
        st.integers(10_000, 10_020), st.lists(st.integers(-500, 500), min_size=1)
    )
)
@example({10_000: [10, 20, -30], 10_001: [7, 7, 1]})
def test_usd_invoice_allocations_sum_to_net_amount(spark, tmp_path_factory, invoices):
    rows = [
        sale(number, f"{cents / 100:.2f}")
        for number in invoices
        for cents in invoices[number]
    ]
    source = samples.write_inputs(
        tmp_path_factory.mktemp("shares"),
        report_rows=export(1, *rows),
        usd_register=[register_entry(number, "114.5") for number in invoices],
    )
    totals_df = Books(spark, source).income_ledger.groupBy("txn_no").sum("line_income")
    expected = [
        (number, 100.0 if sum(set(cents)) else None)
        for number, cents in invoices.items()
    ]
    assert_rows_equal(totals_df, expected)


def test_cli_exposes_every_job():
    parser = build_parser()
    assert all(parser.parse_args([name]).command == name for name in JOBS)
    assert all(name in parser.format_help() for name in JOBS)
    assert parser.parse_args(["ledger_backfill", "--rebuild", "2020-01"]).rebuild == [
        "2020-01"
    ]


def test_cli_reads_tables_and_saves_results(spark, tmp_path):
    query = "SELECT 1 AS entry_no, 'P' AS product_id, 2.5 AS cost_text"
    spark.sql(query).createOrReplaceTempView("listed_costs")
    options = ["--table", "product_costs=listed_costs", "--output", str(tmp_path)]
    assert main(["keep_last_per_product", *options, "--save-as", "csv"]) == 0
    saved_rows = _read_csv_output(
        tmp_path / "results/keep_last_per_product", "product_id", "cost"
    )
    assert saved_rows == [("P", 2.5)]


def test_cli_loads_rules_from_file(spark, tmp_path, capsys):
    source = samples.write_inputs(
        tmp_path, usd_register=[register_entry(1, "5", location_code="OLD")]
    )
    rules_path = tmp_path / "rules.json"
    rules_path.write_text('{"register_branch_aliases": {"OLD": "RENAMED"}}')
    assert (
        main(["scan_usd_invoices", "--source", source, "--rules", str(rules_path)]) == 0
    )
    assert "RENAMED" in capsys.readouterr().out


def test_cli_reports_missing_input(spark, tmp_path, capsys):
    assert main(["month_end_close", "--source", str(tmp_path)]) == 1
    assert "report_rows: there is nothing at" in capsys.readouterr().err


def _write_subfolders(folder: Path, files: dict[str, str]) -> str:
    for name, text in files.items():
        (folder / name).mkdir(parents=True)
        (folder / name / "november.csv").write_text(text)
    return str(folder)


def test_csv_subfolders_produce_same_ledger(spark, closed, tmp_path):
    ledger_df = jobs.ledger_from_csv_folder(
        spark, _write_subfolders(tmp_path, samples.EXAMPLE_MONTH)
    )
    columns = ("account_no", "product_id", "line_income", "real_gross_profit")
    assert_rows_equal(
        ledger_df.select(*columns), _read_csv_output(closed / "ledger", *columns)
    )


def test_incremental_close_reads_csv_with_header_override(spark, tmp_path):
    rates_csv = samples.EXAMPLE_MONTH["exchange_rates"].replace("Rate", "Shop rate")
    lookup_files = {
        "exchange_rates": rates_csv,
        "cost_updates": "Product_id,real_cost,Date\n",
    }
    source = _write_subfolders(
        tmp_path / "in", {**samples.EXAMPLE_MONTH, **lookup_files}
    )
    options = ["--source", source, "--output", str(tmp_path / "out")]
    options += ["--header", "exchange_rates.rate_text=Shop rate"]
    assert main(["next_month_close", *options, "--month", "2020-11"]) == 0
    late_sale = (
        f"{samples.REPORT_HEADER}\n2020,12,03/11/2020,IN,IN0000010077,HQ,S2,1,500,0,,\n"
    )
    (tmp_path / "in/report_rows/december.csv").write_text(late_sale)
    assert (
        main(["next_month_close", *options, "--month", "2020-12", "--save-as", "csv"])
        == 0
    )
    income_by_close = _read_csv_output(
        tmp_path / "out/results/next_month_close", "close_month", "income"
    )
    assert_rows_equal(income_by_close, [("2020-11", 147.5), ("2020-12", 152.5)])
