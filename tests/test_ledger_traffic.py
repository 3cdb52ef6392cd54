"""Test that writing a ledger shuffles its lines only by export, document and product."""

from __future__ import annotations

from marginbook import jobs
from marginbook.plans import ledger
from tests.support import assert_matches_definition


def test_deduplication_totals_and_register_join_share_one_shuffle(
    spark, awkward_source, line_shuffles
):
    assert_matches_definition(
        jobs.sales_ledger(spark, awkward_source), awkward_source, "sales_ledger"
    )
    assert len(line_shuffles) == 3, line_shuffles


def test_oversized_document_disables_repartitioning(
    spark, awkward_source, line_shuffles, monkeypatch
):
    monkeypatch.setattr(ledger, "MAX_GATHERED_LINES", 2)
    assert_matches_definition(
        jobs.sales_ledger(spark, awkward_source), awkward_source, "sales_ledger"
    )
    assert line_shuffles and not any(
        "REPARTITION" in shuffle for shuffle in line_shuffles
    )
