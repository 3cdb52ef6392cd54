"""Tests for parsing text cells. The malformed values are synthetic."""

from __future__ import annotations

from datetime import date, timedelta
from decimal import Decimal

import pyarrow as pa
import pytest

from marginbook import STANDARD, Rules
from marginbook.functions import cells
from tests.samples import EDGE_CASE_NUMBERS


@pytest.fixture
def check(spark):
    def assert_parses_to(parse, expected: dict) -> None:
        input_df = spark.createDataFrame(
            pa.table({"cell": pa.array(list(expected), pa.string())})
        )
        assert (
            dict(input_df.repartition(2).select("cell", parse("cell")).collect())
            == expected
        )

    return assert_parses_to


def test_only_empty_string_and_na_become_null(check):
    check(
        cells.null_if_missing,
        {None: None, "": None, "NA": None, "na": "na", " ": " ", "NA ": "NA "},
    )


def test_parse_long_accepts_unsigned_integers_up_to_18_digits(check):
    valid_cases = {"0": 0, " 0042 ": 42, "9" * 18: 10**18 - 1}
    check(
        cells.parse_long,
        valid_cases | dict.fromkeys(["9" * 19, "-1", "+1", "1.0", "1 2", ""]),
    )


def test_parse_decimal_preserves_precision(check):
    valid_cases = {
        text: Decimal(text) for text in ("0", " -1.5 ", "+2", "999999999999.999999")
    }
    check(
        cells.parse_decimal,
        valid_cases | dict.fromkeys([*EDGE_CASE_NUMBERS, "1,200", "1" * 13]),
    )


def test_parse_formatted_decimal_accepts_commas(check):
    valid_cases = {"1,200.50": Decimal("1200.5"), " -1,2,3 ": Decimal(-123)}
    check(
        cells.parse_formatted_decimal,
        valid_cases | dict.fromkeys([*EDGE_CASE_NUMBERS, ",", "$1,200"]),
    )


def test_parse_document_number_strips_prefix_by_document_type(check):
    valid_cases = {
        "IN0000010001": 10001,
        "CN0000000123": 123,
        "in0000012160": 160,
        "IN00000171 ": 171,
    }
    invalid_cases = dict.fromkeys(["IN1", "VOID", "IN0000011121A", None])
    check(
        lambda column: cells.parse_document_number(column, STANDARD),
        valid_cases | invalid_cases,
    )


def test_document_prefixes_are_configurable(check):
    rules = Rules(invoice_prefix="F'\\", invoice_prefix_width=3, note_prefix_width=1)
    check(
        lambda column: cells.parse_document_number(column, rules),
        {"F'\\12": 12, "G345": 345},
    )


def test_parse_strict_date_validates_format_and_range(check):
    valid_cases = {"1/2/2020": date(2020, 2, 1), " 29/02/2020 ": date(2020, 2, 29)}
    invalid_dates = [
        "29/02/2019",
        "0/1/2020",
        "1/13/2020",
        "1/1/1899",
        "1/1/2100",
        "1/1/20",
        "1-1-2020",
    ]
    check(
        cells.parse_strict_date,
        valid_cases | dict.fromkeys([*invalid_dates, "2020-01-01", "1/1/2020\n", ""]),
    )


def test_parse_loose_date_handles_all_formats_and_months(check):
    formats = (
        "%d/%m/%Y",
        "%-d-%-m-%y",
        "%d.%m.%y",
        " %-d %B %Y ",
        "%d - %b/%y",
        "%d%m%Y",
    )
    dates = [date(1969, 1, 1) + timedelta(offset) for offset in range(0, 36_500, 97)]
    valid_cases = {day.strftime(fmt): day for day in dates for fmt in formats}
    check(
        cells.parse_loose_date,
        valid_cases | {text.swapcase(): day for text, day in valid_cases.items()},
    )


def test_parse_loose_date_returns_null_for_invalid_dates(check):
    invalid_dates = [
        "31 Apr 2020",
        "1 Sept 2020",
        "1 MayMay 20",
        "1/1/020",
        "010120",
        "01011899",
    ]
    invalid_dates += ["1Aug20", "2020-01-01", "1/1/2020.", "1 ſep 2020"]
    check(cells.parse_loose_date, dict.fromkeys(invalid_dates))


def test_recode_replaces_exact_matches_only(check):
    codes = {"118ENT": "RET118", "118ENT ": "118ENT ", "BYO": "BYO", None: None}
    check(lambda column: cells.recode(column, STANDARD.sale_branch_aliases), codes)
    check(lambda column: cells.recode(column, {}), {"118ENT": "118ENT"})


def test_normalise_name_changes_only_ascii_case_and_spaces(check):
    check(cells.normalise_name, {"  CAFÉ   Uno\t ": "cafÉ uno\t", "   ": None})


def test_rules_reject_vat_rate_passed_as_vat_factor():
    assert STANDARD.vat_rate == 0.145
    with pytest.raises(ValueError, match="gross over net"):
        Rules(vat_factor=0.145)
