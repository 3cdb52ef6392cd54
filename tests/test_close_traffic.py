"""Tests that a close limits shuffles and rewrites only the month partitions that changed."""

from __future__ import annotations

import re
from datetime import datetime

import pytest

from marginbook import upkeep
from marginbook.plans import ledger
from marginbook.storage.outputs import OutputFolder
from marginbook.upkeep.closes import MonthlyCloses
from tests import samples
from tests.samples import customer, register_entry, export, product, sale
from tests.support import (
    assert_matches_definition,
    assert_rows_equal,
    run_sql_definition,
)


@pytest.fixture
def source(tmp_path) -> str:
    """Write an October sale and a November invoice whose register entry arrives in January."""
    sales = [sale(10_001), sale(10_001, "300"), sale(10_002, date_text="02/10/2020")]
    return samples.write_inputs(
        tmp_path / "in",
        report_rows=export(1, customer("C1", None), product("HWR/1"), *sales),
        usd_register=[
            register_entry(10_001, "114.5", received_at=datetime(2021, 1, 1))
        ],
    )


def test_incremental_close_merges_without_shuffling_ledger(
    spark, source, tmp_path, line_shuffles
):
    output = str(tmp_path / "out")
    closes = MonthlyCloses(OutputFolder(spark, output))
    upkeep.next_month_close(spark, source, output=output, month="2020-12")
    previous_files = set(closes.ledger().inputFiles())
    line_shuffles.clear()
    upkeep.next_month_close(spark, source, output=output, month="2021-01")

    shuffle_keys = [re.search(r"(\w+)#", shuffle)[1] for shuffle in line_shuffles]
    # Rows are joined on export name twice: to the received exports, then to the new ones.
    assert shuffle_keys == [
        "export_name",
        "export_name",
        "export_id",
        "txn_no",
        "product_id",
    ]
    unchanged_files = previous_files.intersection(closes.ledger().inputFiles())
    assert {path.split("/")[-2] for path in unchanged_files} == {"part=2020-10"}
    assert_rows_equal(closes.ledger(), run_sql_definition(source, "sales_ledger"))


def test_close_matches_definition_when_document_exceeds_task_limit(
    spark, source, monkeypatch
):
    monkeypatch.setattr(ledger, "MAX_GATHERED_LINES", 1)
    assert_matches_definition(
        upkeep.next_month_close(spark, source, runs=1), source, "next_month_close"
    )
