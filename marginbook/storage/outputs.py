"""Publish job results to an output folder."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Mapping
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from marginbook.session import run_concurrently
from marginbook.storage.files import Folder, write_parquet
from marginbook.storage.scratch import unique_path
from marginbook.storage.table import StoredTable

# Escape quotes by doubling them, as spreadsheets expect, and preserve surrounding whitespace.
CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# Limit file size, since most readers cannot split a multiline CSV file.
CSV_ROWS_PER_FILE = 1_000_000


def read_written_csv(
    spark: SparkSession,
    path: str | list[str],
    schema: StructType | str,
    null_value: str = "",
) -> DataFrame:
    """Read CSV files written by ``OutputFolder.csv`` using the given schema."""
    reader = spark.read.schema(schema).options(**CSV_OPTIONS)
    return reader.csv(path, multiLine=True, nullValue=null_value, mode="FAILFAST")


class OutputFolder:
    """Named outputs under ``path``, or under a unique path in the shared folder if it is None.

    An existing output is replaced only after the new version is fully written. The old version is
    archived in ``_superseded``, so previously reported figures are retained and nothing is deleted.
    """

    def __init__(self, spark: SparkSession, path: str | None) -> None:
        self.spark = spark
        self._folder = Folder(spark, path or unique_path(spark, "output"))

    def path(self, name: str) -> str:
        """Return the path of the named output."""
        return self._folder.child(name)

    def publish(self, name: str, write_fn: Callable[[str], None]) -> str:
        """Write a new folder with ``write_fn``, publish it as ``name``, and return its path."""
        if not self._folder.exists(name):
            write_fn(self.path(name))
        else:
            staging_name = f"_drafts/{uuid.uuid4().hex}"
            write_fn(self.path(staging_name))
            self.supersede(name)
            self._folder.rename(staging_name, name)
        return self.path(name)

    def supersede(self, name: str) -> None:
        """Archive the named output in ``_superseded`` if it exists."""
        if self._folder.exists(name):
            run_id = f"{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
            self._folder.rename(name, f"_superseded/{name}/{run_id}")

    def csv(self, name: str, df: DataFrame, null_value: str = "") -> DataFrame:
        """Publish ``df`` as CSV with a header and read it back."""
        writer = df.write.options(**CSV_OPTIONS, maxRecordsPerFile=CSV_ROWS_PER_FILE)
        path = self.publish(name, writer.option("nullValue", null_value).csv)
        return read_written_csv(self.spark, path, df.schema, null_value)

    def csvs(
        self, builders: Mapping[str, Callable[[], DataFrame]], null_value: str = ""
    ) -> dict[str, DataFrame]:
        """Build and publish several tables as CSV concurrently, and read each one back."""

        def publish_csv(name: str) -> DataFrame:
            return self.csv(name, builders[name](), null_value)

        results = run_concurrently(
            self.spark, *(partial(publish_csv, name) for name in builders)
        )
        return dict(zip(builders, results, strict=True))

    def parquet(
        self, name: str, df: DataFrame, partition_by: str | None = None
    ) -> DataFrame:
        """Publish ``df`` as Parquet and read it back."""
        path = self.publish(
            name, lambda target: write_parquet(df, target, partition_by)
        )
        return self.spark.read.schema(df.schema).parquet(path)

    def table(
        self, name: str, schema: str, partition: Column, rebalance: bool = True
    ) -> StoredTable:
        """Return the named table, which persists across runs that use this folder."""
        return StoredTable(self.spark, self.path(name), schema, partition, rebalance)
