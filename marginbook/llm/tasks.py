"""Helpers for running Python on executors and limiting scratch space in long-running jobs."""

from __future__ import annotations

import functools
import io
import math
import uuid
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import ExitStack, contextmanager
from importlib import resources
from importlib.resources.abc import Traversable
from itertools import batched, chain

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from marginbook.storage.files import Folder
from marginbook.storage.scratch import (
    scratch_path,
    scratch_scope,
    write_and_reload,
    unique_path,
)

# Approximate number of bytes of an Arrow batch converted to Python objects at a time.
SLICE_BYTES = 1 << 20

# Text slices are larger because words are deduplicated across the texts in a slice.
TEXT_SLICE_BYTES = 8 << 20

_PACKAGE = "marginbook"
_WORKSPACE_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": str(TEXT_SLICE_BYTES),
}


def _iter_source_files(folder: Traversable, prefix: str) -> Iterator[tuple[str, bytes]]:
    for entry in folder.iterdir():
        if entry.is_dir():
            yield from _iter_source_files(entry, f"{prefix}/{entry.name}")
        elif entry.name.endswith(".py"):
            yield f"{prefix}/{entry.name}", entry.read_bytes()


@functools.cache
def ship_library(spark: SparkSession) -> None:
    """Make this package importable on current and future executors, wherever the job is launched."""
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, source in _iter_source_files(resources.files(_PACKAGE), _PACKAGE):
            archive.writestr(name, source)
    folder = Folder(spark, unique_path(spark, "library"))
    name = f"{_PACKAGE}-{uuid.uuid4().hex}.zip"
    folder.create_file(name, buffer.getvalue())
    spark.sparkContext.addPyFile(folder.child(name))


def _rows_per_slice(batch: pa.RecordBatch | pa.Array, slice_bytes: int) -> int:
    return max(1, math.ceil(len(batch) / max(round(batch.nbytes / slice_bytes), 1)))


def map_rows(
    df: DataFrame,
    func: Callable[..., Iterable[tuple]],
    schema: str,
    transform_texts: Callable[[pa.Array], Iterable] | None = None,
) -> DataFrame:
    """Flat-map ``func`` over the rows, passing each row's values as positional arguments.

    Rows arrive as Arrow batches, which are processed in slices to bound worker memory. If given,
    ``transform_texts`` converts each slice of the ``text`` column into the values ``func`` receives.
    """
    ship_library(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def iter_values(batch: pa.RecordBatch, name: str) -> Iterator:
        use_transform = name == "text" and transform_texts
        step = _rows_per_slice(
            batch, TEXT_SLICE_BYTES if use_transform else SLICE_BYTES
        )
        for start in range(0, len(batch), step):
            values = batch[name].slice(start, step)
            yield from transform_texts(values) if use_transform else values.to_pylist()

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            results = map(
                func, *(iter_values(batch, name) for name in batch.schema.names)
            )
            for result_slice in batched(results, _rows_per_slice(batch, SLICE_BYTES)):
                if columns := list(
                    zip(*chain.from_iterable(result_slice), strict=True)
                ):
                    yield pa.record_batch(
                        list(map(pa.array, columns, arrow_schema.types)),
                        schema=arrow_schema,
                    )
        pa.default_memory_pool().release_unused()

    return df.mapInArrow(process_batches, schema)


def iter_slices[T: (pa.RecordBatch, pa.Array)](
    batch: T, slice_bytes: int = SLICE_BYTES
) -> Iterator[T]:
    """Split an Arrow batch or array into slices of roughly ``slice_bytes`` bytes."""
    step = _rows_per_slice(batch, slice_bytes)
    return (batch.slice(start, step) for start in range(0, len(batch), step))


def map_slices(
    df: DataFrame, func: Callable[[pa.RecordBatch], Iterable[Sequence]], schema: str
) -> DataFrame:
    """Like ``map_rows``, but ``func`` takes a slice of rows and yields whole columns."""
    ship_library(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for columns in chain.from_iterable(map(func, iter_slices(batch))):
                yield pa.record_batch(
                    list(map(pa.array, columns, arrow_schema.types)),
                    schema=arrow_schema,
                )
        pa.default_memory_pool().release_unused()

    return df.mapInArrow(process_batches, schema)


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def workspace(
    spark: SparkSession, purpose: str
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Open a scope with eager scratch cleanup and yield a function that saves its single result.

    Each step's shuffle files are deleted once its table is written, and intermediate tables are
    deleted on exit. Arrow batches are kept small within the scope because Python workers share
    executor memory with a busy JVM.
    """
    result_path = scratch_path(spark, purpose)
    with ExitStack() as stack, scratch_scope():
        for key, value in _WORKSPACE_SETTINGS.items():
            stack.callback(spark.conf.set, key, spark.conf.get(key))
            spark.conf.set(key, value)
        yield lambda df: write_and_reload(df, result_path)
