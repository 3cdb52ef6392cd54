"""A partitioned Parquet table with atomic commits.

Merging into plain Parquet is unsafe: a job that fails during an overwrite leaves a partial
table. Here each change writes new data files, then adds a small commit file listing the active
folders of each partition. Readers use the latest commit, so they never see uncommitted data, and
unaffected partitions are neither read nor rewritten. Concurrent writers are not supported.
Files are never deleted; ``superseded_paths`` lists the paths that a retention job can remove.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import asdict, dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import pmod, shiftright, xxhash64
from pyspark.sql.types import StructType

from marginbook.operators.digests import compute_digests_by
from marginbook.operators.lookup import lookup
from marginbook.storage.files import Folder, write_parquet
from marginbook.storage.scratch import materialize, scratch_scope

# Compaction threshold: a partition is rewritten once it spans more than this many data folders.
MAX_FOLDERS = 64


def range_partition(column: str, bits: int = 20, num_partitions: int = 4096) -> Column:
    """Partition by ranges of ``2**bits`` consecutive IDs, so each load touches few partitions."""
    return pmod(shiftright(column, bits), num_partitions)


def hash_partition(column: str, num_partitions: int = 16) -> Column:
    """Partition by hash, for keys that have no useful ordering."""
    return pmod(xxhash64(column), num_partitions)


def _commit_name(version: int) -> str:
    return f"commits/{version:012d}.json"


@dataclass(frozen=True)
class Commit:
    """A snapshot of the table's state after a commit.

    Attributes:
        version: The table version, incremented on each commit.
        batch: The ID of the last applied micro-batch, or -1 if there is none.
        batch_folder: The data folder written by that batch.
        folders: The active data folders of each partition.
        notes: Metadata that the writer committed along with its changes.
    """

    version: int = 0
    batch: int = -1
    batch_folder: str = ""
    folders: dict[str, list[str]] = field(default_factory=dict)
    notes: dict[str, str] = field(default_factory=dict)


class StoredTable:
    """A versioned table at ``path``, empty until its first commit.

    Writes may pass a micro-batch ID as ``batch``. The write is skipped if that batch was the last
    one applied, which makes replays after a crash idempotent.

    Args:
        spark: The Spark session.
        path: The table's root folder.
        schema: The table schema as a DDL string.
        partition: The partition expression. Its values must be low-cardinality, non-null, and
            contain only letters, digits and hyphens.
        rebalance: Whether to shuffle to avoid small files; unnecessary for a few large partitions.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        partition: Column,
        rebalance: bool = True,
    ) -> None:
        self._spark = spark
        self._folder = Folder(spark, path)
        self._schema = StructType.fromDDL(schema)
        self._partition = partition.cast("string")
        self._rebalance = rebalance
        self._last = Commit()

    def last_commit(self) -> Commit:
        """Return the latest commit. Versions are contiguous, so no directory listing is needed."""
        version, stride = self._last.version, 1
        while stride:
            if self._folder.exists(_commit_name(version + stride)):
                version, stride = version + stride, stride * 2
            else:
                stride //= 2
        if version > self._last.version:
            self._last = self._commit_at(version)
        return self._last

    def partitions(self) -> list[str]:
        """Return the partitions that contain committed rows."""
        return sorted(self.last_commit().folders)

    def partitions_of(self, df: DataFrame) -> list[str]:
        """Return the distinct partition values of ``df``."""
        return sorted(row[0] for row in df.select(self._partition).distinct().collect())

    def partitions_unlike(self, df: DataFrame) -> list[str]:
        """Return the partitions where the table differs from ``df``. Only digests are shuffled."""
        stored, incoming = (
            compute_digests_by(self._placed(side), "part") for side in (self.read(), df)
        )
        return sorted({name for name, _ in stored.items() ^ incoming.items()})

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the latest snapshot, optionally limited to ``partitions``."""
        folders = self.last_commit().folders
        selected_partitions = folders if partitions is None else partitions
        return self._scan({name: folders.get(name, []) for name in selected_partitions})

    def read_before_batch(self, partitions: Collection[str]) -> DataFrame:
        """Read ``partitions``, excluding the data folder written by the last micro-batch."""
        last = self.last_commit()
        prior = {
            name: set(last.folders.get(name, ())) - {last.batch_folder}
            for name in partitions
        }
        return self._scan({name: sorted(folders) for name, folders in prior.items()})

    def read_version(self, version: int) -> DataFrame:
        """Read the table as of ``version`` (time travel)."""
        return self._scan(self._commit_at(version).folders)

    def append(self, df: DataFrame, batch: int | None = None) -> None:
        """Append ``df`` after compacting any fragmented partitions."""
        if not self.has_applied(batch):
            self.compact()
            self._commit(df, (), batch)

    def replace(
        self,
        df: DataFrame,
        partitions: Collection[str],
        notes: Mapping[str, str] | None = None,
    ) -> None:
        """Overwrite ``partitions`` with ``df``, ignoring rows that belong to other partitions."""
        self._commit(
            df.filter(self._partition.isin(list(partitions))), partitions, None, notes
        )

    def amend(
        self,
        df: DataFrame,
        deletes_df: DataFrame,
        partitions: Collection[str] | None = None,
        batch: int | None = None,
    ) -> None:
        """Delete the stored rows that match a key in ``deletes_df``, and insert ``df``.

        Only partitions with a match are rewritten. If given, ``partitions`` limits the search.
        """
        if self.has_applied(batch):
            return
        self.compact()
        keys, affected = deletes_df.columns, []
        if to_scan := [
            name
            for name in self.partitions()
            if partitions is None or name in partitions
        ]:
            affected = self.partitions_of(
                lookup(self.read(to_scan), deletes_df, keys, "left_semi")
            )
        retained_df = lookup(self.read(affected), deletes_df, keys, "left_anti")
        self._commit(
            retained_df.unionByName(df.select(self._schema.names)), affected, batch
        )

    def clear(self) -> None:
        """Truncate the table and reset its micro-batch progress."""
        self._record(Commit(self.last_commit().version + 1))

    def merge(
        self,
        changes_df: DataFrame,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
        batch: int | None = None,
    ) -> None:
        """Rewrite the affected partitions with ``merge_fn(stored rows, changes_df)``."""
        if not self.has_applied(batch):
            with scratch_scope():
                changes_df = materialize(changes_df, "changes")
                affected = self.partitions_of(changes_df)
                self._commit(merge_fn(self.read(affected), changes_df), affected, batch)

    def accumulate(
        self,
        df: DataFrame,
        agg_fn: Callable[[DataFrame], DataFrame],
        batch: int | None = None,
    ) -> None:
        """Merge by applying ``agg_fn`` to the union of the stored rows and ``df``."""

        def union_and_aggregate(
            stored_df: DataFrame, changes_df: DataFrame
        ) -> DataFrame:
            return agg_fn(stored_df.unionByName(changes_df, allowMissingColumns=True))

        self.merge(df, union_and_aggregate, batch)

    def insert_new(self, df: DataFrame, keys: Sequence[str], batch: int) -> DataFrame:
        """Insert the rows of ``df`` whose key is not already in the table, and return them.

        Both sides are prefiltered on the first key column to keep the full-key join small.
        Replaying the last batch inserts nothing but returns the same rows, so that downstream
        processing can complete.
        """
        if not self.has_applied(batch):
            with scratch_scope():
                if self.partitions():
                    df = materialize(df, "changes")
                    stored_df = self.read(self.partitions_of(df)).select(*keys)
                    stored_keys, incoming_keys = (
                        side.select(keys[0]).distinct() for side in (stored_df, df)
                    )
                    common_keys = materialize(
                        lookup(stored_keys, incoming_keys, keys[:1], "left_semi"),
                        "common-keys",
                    )
                    stored_overlap_df = lookup(
                        stored_df, common_keys, keys[:1], "left_semi"
                    )
                    overlap_df = lookup(df, common_keys, keys[:1], "left_semi")
                    new_df = lookup(df, common_keys, keys[:1], "left_anti")
                    df = new_df.union(
                        lookup(overlap_df, stored_overlap_df, keys, "left_anti")
                    )
                self.append(df, batch)
        last = self.last_commit()
        batch_partitions = (
            self._partitions_in(last.batch_folder) if last.batch == batch else []
        )
        return self._scan(
            {partition: [last.batch_folder] for partition in batch_partitions}
        )

    def compact(self, max_folders: int = MAX_FOLDERS) -> None:
        """Rewrite the partitions that span more than ``max_folders`` data folders."""
        folders = self.last_commit().folders
        if fragmented := [
            name for name, active in folders.items() if len(active) > max_folders
        ]:
            self.replace(self.read(fragmented), fragmented)

    def superseded_paths(self) -> list[str]:
        """Return the data folders the table no longer references. Do not call during a write."""
        last = self.last_commit()
        active = {
            (name, part) for part, names in last.folders.items() for name in names
        }
        unreferenced = []
        for name in sorted(set(self._folder.names("data/*")) - {last.batch_folder}):
            partitions = self._partitions_in(name)
            stale = [
                f"{name}/part={part}"
                for part in partitions
                if (name, part) not in active
            ]
            unreferenced += [name] if len(stale) == len(partitions) else stale
        return [self._folder.child(f"data/{name}") for name in unreferenced]

    def has_applied(self, batch: int | None) -> bool:
        """Return whether ``batch`` is the last applied micro-batch. Raise if it is older."""
        last_batch = self.last_commit().batch
        if batch is not None and batch < last_batch:
            raise RuntimeError(
                f"{self._folder.path} is at batch {last_batch}, but the stream offers batch {batch}; "
                "its checkpoint was lost or belongs to another table"
            )
        return batch == last_batch

    def _placed(self, df: DataFrame) -> DataFrame:
        conformed_df = df.select(self._schema.names).to(self._schema)
        return conformed_df.withColumn("part", self._partition)

    def _partitions_in(self, data_folder: str) -> list[str]:
        entries = self._folder.names(f"data/{data_folder}/part=*")
        return [entry.removeprefix("part=") for entry in entries]

    def _scan(self, folders: dict[str, list[str]]) -> DataFrame:
        paths = [
            self._folder.child(f"data/{name}/part={partition}")
            for partition, names in folders.items()
            for name in names
        ]
        return self._spark.read.schema(self._schema).parquet(*paths)

    def _commit_at(self, version: int) -> Commit:
        if not version:
            return Commit()
        return Commit(**json.loads(self._folder.read_text(_commit_name(version))))

    def _record(self, commit: Commit) -> None:
        self._folder.create_text(
            _commit_name(commit.version), json.dumps(asdict(commit))
        )

    def _commit(
        self,
        df: DataFrame,
        replaced: Collection[str],
        batch: int | None,
        notes: Mapping[str, str] | None = None,
    ) -> None:
        last = self.last_commit()
        data_folder = uuid.uuid4().hex
        output_df = self._placed(df)
        write_parquet(
            output_df,
            self._folder.child(f"data/{data_folder}"),
            "part",
            self._rebalance,
        )

        folders = {
            name: list(active)
            for name, active in last.folders.items()
            if name not in replaced
        }
        for partition in self._partitions_in(data_folder):
            folders.setdefault(partition, []).append(data_folder)
        progress = (
            (last.batch, last.batch_folder) if batch is None else (batch, data_folder)
        )
        self._record(
            Commit(
                last.version + 1, *progress, folders, {**last.notes, **(notes or {})}
            )
        )
