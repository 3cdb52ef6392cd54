"""Test that a streaming ledger micro-batch reposts only the USD invoices it adds lines to."""

from __future__ import annotations

import pytest

from marginbook import streaming
from marginbook.plans import ledger
from marginbook.storage.table import StoredTable
from tests import samples
from tests.samples import register_entry, export, sale
from tests.support import assert_matches_definition, collect_rows


@pytest.mark.parametrize("largest", [ledger.MAX_GATHERED_LINES, 1])
def test_retracts_only_existing_invoices_with_new_lines(
    spark, tmp_path, monkeypatch, largest
):
    retractions = []
    original_amend = StoredTable.amend

    def amend_spy(table, df, retracted_df, *args):
        retractions.append(collect_rows(retracted_df))
        original_amend(table, df, retracted_df, *args)

    monkeypatch.setattr(StoredTable, "amend", amend_spy)
    monkeypatch.setattr(ledger, "MAX_GATHERED_LINES", largest)
    first_batch = export(1, sale(10_001), sale(10_002), sale(10_003))
    second_batch = export(2, sale(10_001, "300"), sale(10_002), sale(10_004))
    register = [register_entry(txn_no, "114.5") for txn_no in range(10_001, 10_005)]
    source = samples.write_inputs(
        tmp_path, report_rows=first_batch + second_batch, usd_register=register
    )
    totals_df = streaming.stream_sales_ledger(spark, source, deliveries=2)
    assert_matches_definition(totals_df, source, "stream_sales_ledger")
    assert retractions == [[], [(10_001,)]]
