"""Test that ledger read-back validation counts all mismatches and shuffles no rows on a match."""

from __future__ import annotations

from marginbook import steps
from marginbook.operators.digests import compare_rows
from tests.support import assert_rows_equal, run_sql_definition, make_df


def test_matching_ledger_is_validated_without_extra_shuffle(
    spark, awkward_source, line_shuffles
):
    counts_df = steps.write_ledger_csv(spark, awkward_source)
    counts_df.write.mode("append").format("noop").save()
    # Posting the ledger accounts for all three shuffles: by export, document and product.
    assert len(line_shuffles) == 3, line_shuffles
    assert_rows_equal(counts_df, run_sql_definition(awkward_source, "write_ledger_csv"))


def test_missing_changed_and_duplicated_rows_are_counted(spark):
    common_rows = [(str(n), "same") for n in range(9_000)]
    left_rows = [*common_rows, ("lost", None), ("moved", None), (None, None)]
    right_rows = [
        *common_rows,
        (None, "moved"),
        (None, None),
        (None, None),
        (None, None),
    ]
    dfs = (
        make_df(spark, rows, "name string, note string")
        for rows in (left_rows, right_rows)
    )
    assert_rows_equal(compare_rows(*dfs), [(9_003, 9_004, 4)])
