"""Document-level upserts for stored tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from marginbook.operators.digests import find_differing_keys
from marginbook.operators.lookup import lookup
from marginbook.storage.scratch import materialize, scratch_scope
from marginbook.storage.table import StoredTable


def merge_documents(
    table: StoredTable,
    incoming: DataFrame,
    covered: DataFrame | None,
    ignoring: Sequence[str] = (),
) -> None:
    """Replace the stored rows of each ``txn_no`` in ``covered`` with its rows from ``incoming``.

    Covered documents with no incoming rows are deleted, and other documents are left unchanged.
    Only documents that differ outside the ``ignoring`` columns are written, so a rerun is a no-op.

    If ``covered`` is None, ``incoming`` is treated as a full snapshot. Each partition containing a
    changed document is then overwritten from it, including all columns, which avoids a join.
    """
    if not table.partitions():
        table.append(incoming)
        return
    if covered is None:
        if stale_partitions := table.partitions_unlike(incoming):
            table.replace(incoming, stale_partitions)
        return
    with scratch_scope():
        existing = table.read()
        incoming = materialize(
            incoming.select(existing.columns).to(existing.schema), "documents"
        )
        differing_keys = find_differing_keys(
            existing.drop(*ignoring), incoming, "txn_no"
        )
        changed_keys = differing_keys.join(
            covered.select("txn_no").distinct(), "txn_no", "left_semi"
        )
        changed_keys = materialize(changed_keys, "changed-documents")
        if not changed_keys.isEmpty():
            table.amend(
                lookup(incoming, changed_keys, ["txn_no"], "left_semi"), changed_keys
            )
