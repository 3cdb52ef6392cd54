"""Shared streaming logic: reading landing folders, checkpointing and replaying history.

Exports can arrive months late or be redelivered after any delay, and no line may be lost. A
watermark would drop late data, and without one, executor state would grow unbounded. The jobs
therefore keep their state in partitioned tables and read only the partitions that a batch touches.
Every table records its last committed batch, which gives exactly-once semantics across restarts.
"""

from __future__ import annotations

import uuid
from abc import ABC, abstractmethod
from collections.abc import Mapping
from functools import partial
from itertools import groupby
from operator import itemgetter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit
from pyspark.sql.streaming import StreamingQuery

from marginbook.books import Books
from marginbook.errors import InputError
from marginbook.operators.slices import split_by_range
from marginbook.session import run_concurrently
from marginbook.sources.inputs import conform
from marginbook.sources.layouts import Layout
from marginbook.storage.files import Folder
from marginbook.storage.outputs import OutputFolder
from marginbook.storage.scratch import materialize, scratch_scope
from marginbook.storage.table import StoredTable, range_partition

# By default, Spark silently skips files that are more than a week older than the newest one.
_LANDING_OPTIONS = {"recursiveFileLookup": "true", "maxFileAge": "36500d"}

# A partition holds 2**16 consecutive documents.
_DOCUMENT_BITS = 16


def document_range() -> Column:
    """Return the partition key that groups rows into ranges of consecutive document numbers."""
    return coalesce(
        range_partition("txn_no", _DOCUMENT_BITS).cast("string"), lit("none")
    )


class StreamJob(ABC):
    """Base class for jobs that update tables in ``output`` as Parquet files land.

    Args:
        books: The rules and static input tables.
        output: The folder for the job's tables and checkpoint. A job restarted with the same
            folder resumes from the checkpoint.
    """

    # The streaming inputs, each paired with the column that defines its arrival order.
    streams: tuple[tuple[Layout, str], ...]

    # The static lookup inputs.
    lookups: tuple[Layout, ...] = ()

    def __init__(self, books: Books, output: str | None = None) -> None:
        self.books = books
        self.rules = books.rules
        self.folder = OutputFolder(books.spark, output)
        self._tables: list[StoredTable] = []
        self._checkpoint = f"checkpoints/{type(self).__name__}"
        self._replay_name = f"replay/{type(self).__name__}"
        self._replayed = Folder(books.spark, self.folder.path(self._replay_name))

    def table(self, name: str, schema: str, partition: Column) -> StoredTable:
        """Register and return a table maintained by this job."""
        self._tables.append(self.folder.table(name, schema, partition))
        return self._tables[-1]

    def prepare(self, *streams: DataFrame) -> DataFrame:
        """Statelessly transform the streaming inputs into a single stream for ``absorb``."""
        return streams[0]

    @abstractmethod
    def absorb(self, batch: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch to the tables. Reapplying the last batch is a no-op."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current result from the job's tables."""

    def comes_too_late(self, layout: Layout, rows: DataFrame) -> bool:
        """Return whether new rows precede processed rows in a way that affects the result."""
        return False

    def start(
        self,
        landing_dirs: Mapping[str, str],
        interval: str | None = None,
        max_files: int | None = None,
    ) -> StreamingQuery:
        """Start the streaming query.

        Args:
            landing_dirs: The landing folder for each streaming input, keyed by input name.
            interval: The trigger interval, such as "5 minutes". If omitted, the job processes
                the available files and stops.
            max_files: The maximum number of files per input in a batch. Set it only if files land
                one by one in the order the job expects, since a batch may then end after any file.
        """
        streams = []
        for layout, _ in self.streams:
            if layout.name not in landing_dirs:
                raise InputError(
                    f"this stream needs a landing folder for {layout.name}"
                )
            reader = self.books.spark.readStream.schema(layout.schema)
            if max_files:
                reader = reader.option("maxFilesPerTrigger", max_files)
            raw_stream = reader.options(**_LANDING_OPTIONS).parquet(
                landing_dirs[layout.name]
            )
            streams.append(conform(raw_stream, layout))
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        process_batch = scratch_scope()(self.absorb)
        writer = (
            self.prepare(*streams)
            .writeStream.foreachBatch(process_batch)
            .trigger(**trigger)
        )
        return writer.option(
            "checkpointLocation", self.folder.path(self._checkpoint)
        ).start()

    def replay(self, deliveries: int) -> DataFrame:
        """Replay the historical inputs in ``books`` through the job, and return its result.

        The rows are split into deliveries in arrival order. The stream stops after each delivery
        and restarts from its checkpoint, like a scheduled job.

        A later replay in the same folder delivers only rows that have not landed yet. If the result
        could differ from a fresh run, because a static table or the rules changed, or rows were
        deleted or arrived out of order, the tables are rebuilt from the full history.
        """
        version = f"version-{self.books.version(*self.lookups)}"
        for layout, order_col in self.streams:
            if order_col == layout.arrival:
                self.books.require_arrival_times(layout)
        with scratch_scope():
            pending = self._still_to_land() if self._replayed.exists(version) else None
            if pending is None:
                self._start_over(version)
                pending = {
                    layout.name: self._history(layout) for layout, _ in self.streams
                }
            self._deliver(pending, deliveries)
        return self.result()

    def _history(self, layout: Layout) -> DataFrame:
        return self.books.input(layout).rows.select(layout.schema.names)

    def _landing(self) -> dict[str, str]:
        names = (layout.name for layout, _ in self.streams)
        return {name: self._replayed.child(f"landing/{name}") for name in names}

    def _still_to_land(self) -> dict[str, DataFrame] | None:
        """Return the new rows of each input that has any, or None if a full rebuild is needed."""
        # An earlier run may have stopped after a delivery landed but before processing it.
        self.start(self._landing()).awaitTermination()
        pending = {}
        for layout, _ in self.streams:
            reader = self.books.spark.read.schema(layout.schema).options(
                **_LANDING_OPTIONS
            )
            landed = reader.parquet(self._landing()[layout.name]).withColumn(
                "_new", lit(False)
            )
            symmetric_diff = (
                landed.union(self._history(layout).withColumn("_new", lit(True)))
                .groupBy(layout.schema.names)
                .agg(F.min("_new").alias("_new"), F.max("_new").alias("_given"))
                .filter("_new = _given")
            )
            changes = materialize(symmetric_diff, "history-changes")
            if changes.isEmpty():
                continue
            if not changes.filter("NOT _new").isEmpty() or self.comes_too_late(
                layout, changes
            ):
                return None
            pending[layout.name] = changes.select(layout.schema.names)
        return pending

    def _start_over(self, version: str) -> None:
        """Reset an earlier replay's tables and checkpoint. If interrupted, the next run retries."""
        if self._replayed.exists():
            for marker in self._replayed.names("version-*"):
                self._replayed.rename(marker, f"former-{marker}")
            for table in self._tables:
                table.clear()
            self.folder.supersede(self._checkpoint)
            self.folder.supersede(self._replay_name)
        for name in self._landing():
            self._replayed.create_folder(f"landing/{name}")
        self._replayed.create_text(version, "")

    def _deliver(self, pending: Mapping[str, DataFrame], deliveries: int) -> None:
        order_cols = {layout.name: col for layout, col in self.streams}
        run_id = uuid.uuid4().hex
        chunks = {
            (index, f"{name}/{run_id}-{index}"): chunk
            for name, rows in pending.items()
            for index, chunk in enumerate(
                split_by_range(rows, order_cols[name], deliveries)
            )
        }
        writes = (
            partial(chunk.write.parquet, self._replayed.child(f"staged/{name}"))
            for (_, name), chunk in chunks.items()
        )
        run_concurrently(self.books.spark, *writes)
        for _, delivery in groupby(sorted(chunks), key=itemgetter(0)):
            for _, name in delivery:
                self._replayed.rename(f"staged/{name}", f"landing/{name}")
            self.start(self._landing()).awaitTermination()
