"""Materialize intermediate results in shared storage so that they survive executor loss."""

from __future__ import annotations

import atexit
import functools
import tempfile
import uuid
from collections.abc import Container, Iterable, Iterator
from contextlib import contextmanager, suppress
from contextvars import ContextVar

from py4j.protocol import Py4JError
from pyspark.sql import DataFrame, SparkSession

from marginbook.session import run_concurrently
from marginbook.storage.files import Folder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

# Small row groups allow a large file written by a single task to be read in parallel.
_PARQUET_OPTIONS = {"parquet.block.size": 8 << 20}

# Delta encoding and stronger compression for full copies of wide tables. Not used for lookup
# tables, because Spark would underestimate their size and broadcast them.
_HIGH_COMPRESSION_OPTIONS = {
    **_PARQUET_OPTIONS,
    "compression": "zstd",
    "parquet.writer.version": "v2",
}


class _ScratchFolder(Folder):
    """A uniquely named folder whose contents belong exclusively to the current run."""

    def __init__(self, spark: SparkSession, purpose: str) -> None:
        app_folder = f"marginbook-{spark.sparkContext.applicationId}"
        name = f"{purpose}-{uuid.uuid4().hex}"
        super().__init__(spark, f"{shared_folder(spark)}/{app_folder}/{name}")

    def discard(self) -> None:
        self._fs.delete(self._entry(""), True)


_scoped_folders: ContextVar[list[_ScratchFolder]] = ContextVar("scratch_folders")
_unscoped_folders: list[_ScratchFolder] = []


@functools.cache
def _local_temp_dir() -> tempfile.TemporaryDirectory:
    """Return a per-process temporary directory that is deleted on exit."""
    return tempfile.TemporaryDirectory(prefix="marginbook-", ignore_cleanup_errors=True)


def shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory, falling back to a temporary one in local mode only."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors can reach"
        )
    return f"file://{_local_temp_dir().name}"


def unique_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path in this application's shared folder, exempt from scratch cleanup."""
    return _ScratchFolder(spark, purpose).path


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path that is deleted on scope exit, or on process exit if unscoped."""
    folder = _ScratchFolder(spark, purpose)
    _scoped_folders.get(_unscoped_folders).append(folder)
    return folder.path


@atexit.register
def _cleanup_unscoped_folders() -> None:
    with suppress(Py4JError, OSError):
        for folder in _unscoped_folders:
            folder.discard()


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the scratch folders created inside the block when it exits.

    DataFrames that read them must not be used afterwards.
    """
    created_folders: list[_ScratchFolder] = []
    token = _scoped_folders.set(created_folders)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for folder in created_folders:
            folder.discard()


def write_and_reload(rows: DataFrame, path: str, dense: bool = False) -> DataFrame:
    """Write ``rows`` as Parquet to a new folder and read them back."""
    rows.write.options(
        **(_HIGH_COMPRESSION_OPTIONS if dense else _PARQUET_OPTIONS)
    ).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize(rows: DataFrame, purpose: str, dense: bool = False) -> DataFrame:
    """Eagerly evaluate ``rows`` once and return a DataFrame with truncated lineage.

    Storing it as Parquet gives later steps column pruning and accurate sizes for join planning.
    ``dense`` enables higher compression, which saves space but takes slightly longer.
    """
    return write_and_reload(rows, scratch_path(rows.sparkSession, purpose), dense)


def materialize_by_value(
    rows: DataFrame,
    purpose: str,
    column: str,
    values: Iterable[str],
    dense: Container[str] = (),
) -> dict[str, DataFrame]:
    """Materialize one DataFrame per given value of ``column``, each with its own size statistics.

    Each subset uses a filter that should be pushed down to the scan; a partitioned write would
    require a sort. Subsets whose value is in ``dense`` use higher compression.
    """

    def materialize_subset(value: str) -> DataFrame:
        return materialize(
            rows.filter(rows[column] == value).drop(column), purpose, value in dense
        )

    tasks = {value: functools.partial(materialize_subset, value) for value in values}
    return dict(
        zip(tasks, run_concurrently(rows.sparkSession, *tasks.values()), strict=True)
    )
