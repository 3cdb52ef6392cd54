"""Stage the ledger once per input version for reuse by incremental monthly loads."""

from __future__ import annotations

import json
from collections.abc import Collection, Mapping

from pyspark.sql import DataFrame

from marginbook.books import Books
from marginbook.functions import periods
from marginbook.operators.digests import compute_digests_by
from marginbook.plans import schemas
from marginbook.sources.layouts import LEDGER_INPUTS
from marginbook.storage.files import Folder
from marginbook.storage.outputs import OutputFolder

MONTHLY_LEDGER = f"{schemas.LEDGER}, sale_month string"

_STAGED_LEDGER_NAME = "staged_ledger"
_MONTH_KEY_PREFIX = "month "


class StagedLedger:
    """The ledger of ``books``, staged in the output folder and partitioned by month.

    A manifest with a digest per month is written last and named after the input version. The
    ledger is computed only if that manifest does not exist.
    """

    def __init__(self, books: Books, folder: OutputFolder) -> None:
        self._spark = books.spark
        self._files = Folder(books.spark, folder.path(_STAGED_LEDGER_NAME))
        manifest_name = f"_months-{books.version(*LEDGER_INPUTS)}.json"
        if not self._files.exists(manifest_name):
            ledger = books.ledger.withColumn("sale_month", periods.partition_month())
            digests = compute_digests_by(
                folder.parquet(_STAGED_LEDGER_NAME, ledger, "sale_month"), "sale_month"
            )
            self._files.create_text(manifest_name, json.dumps(digests))
        self._digests: dict[str, str] = json.loads(self._files.read_text(manifest_name))

    @property
    def rows(self) -> DataFrame:
        """The staged ledger rows. Filtering on ``sale_month`` enables partition pruning."""
        return self._spark.read.schema(MONTHLY_LEDGER).parquet(self._files.path)

    def notes_on(self, months: Collection[str]) -> dict[str, str]:
        """Build commit metadata recording the staged digest of each given month."""
        return {
            _MONTH_KEY_PREFIX + month: self._digests.get(month, "") for month in months
        }

    def months_unlike(self, metadata: Mapping[str, str]) -> list[str]:
        """Return a table's missing, stale or obsolete months, based on its commit metadata."""
        loaded_months = {
            key.removeprefix(_MONTH_KEY_PREFIX)
            for key in metadata
            if key.startswith(_MONTH_KEY_PREFIX)
        }
        return [
            month
            for month in sorted(loaded_months | self._digests.keys())
            if metadata.get(_MONTH_KEY_PREFIX + month, "")
            != self._digests.get(month, "")
        ]
