"""A sharded index of live digests, with a cuckoo filter in front of each shard's stored keys.

See Fan, Andersen, Kaminsky and Mitzenmacher, "Cuckoo filter: practically better than Bloom",
CoNEXT 2014.
"""

from __future__ import annotations

import random
from array import array
from collections.abc import Collection, Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, lit, pmod, xxhash64
from pyspark.sql.pandas.types import from_arrow_schema
from xxhash import xxh3_64_intdigest

from marginbook.llm.tasks import ship_library, shuffle_partitions
from marginbook.storage.scratch import materialize

# The index is resharded before the expected number of digests per shard exceeds this limit.
SHARD_KEYS = 1 << 18

_CHANGES_SCHEMA = pa.schema({"digest": pa.string(), "copies": pa.int64()})
_SHARDS_SCHEMA = pa.schema(
    {
        "shard": pa.int64(),
        "fingerprints": pa.binary(),
        "digests": pa.list_(pa.string()),
        "copies": pa.list_(pa.int64()),
        "hits": pa.list_(pa.string()),
    }
)


class CuckooFilter:
    """Stores a 16-bit fingerprint of each key in one of the key's two candidate buckets."""

    BUCKET_SLOTS = 4
    MAX_KICKS = 500

    def __init__(self, content: bytes) -> None:
        self.slots = array("H", content)
        self.n_buckets = len(self.slots) // self.BUCKET_SLOTS

    @classmethod
    def holding(cls, keys: Collection[str] = (), n_buckets: int = 64) -> CuckooFilter:
        """Build a filter from the keys, doubling ``n_buckets`` (a power of two) until they fit."""
        while True:
            cuckoo = cls(bytes(2 * cls.BUCKET_SLOTS * n_buckets))
            if all(map(cuckoo.insert, keys)):
                return cuckoo
            n_buckets *= 2

    def __contains__(self, key: str) -> bool:
        fingerprint, buckets = self._home(key)
        return self._find(fingerprint, buckets) is not None

    def insert(self, key: str) -> bool:
        """Add a key. Return False on overflow, which loses a key and requires a rebuild."""
        fingerprint, buckets = self._home(key)
        rng = None
        for _ in range(self.MAX_KICKS):
            if (free_slot := self._find(0, buckets)) is not None:
                self.slots[free_slot] = fingerprint
                return True
            rng = rng or random.Random(fingerprint)
            bucket = rng.choice(buckets)
            slot = bucket * self.BUCKET_SLOTS + rng.randrange(self.BUCKET_SLOTS)
            fingerprint, self.slots[slot] = self.slots[slot], fingerprint
            buckets = (self._other(bucket, fingerprint),)
        return False

    def delete(self, key: str) -> None:
        """Remove a previously inserted key."""
        self.slots[self._find(*self._home(key))] = 0

    def _home(self, key: str) -> tuple[int, tuple[int, ...]]:
        key_hash = xxh3_64_intdigest(key.encode())
        fingerprint = key_hash >> 48 or 1
        bucket = key_hash % self.n_buckets
        return fingerprint, (bucket, self._other(bucket, fingerprint))

    def _other(self, bucket: int, fingerprint: int) -> int:
        return (bucket ^ xxh3_64_intdigest(b"", fingerprint)) % self.n_buckets

    def _find(self, fingerprint: int, buckets: tuple[int, ...]) -> int | None:
        for bucket in buckets:
            start = bucket * self.BUCKET_SLOTS
            if fingerprint in self.slots[start : start + self.BUCKET_SLOTS]:
                return self.slots.index(fingerprint, start)
        return None


@dataclass
class Shard:
    """An index shard: a cuckoo filter, exact digest counts, and the filter hits since loading."""

    cuckoo: CuckooFilter = field(default_factory=CuckooFilter.holding)
    stored: dict[str, int] = field(default_factory=dict)
    hits: set[str] = field(default_factory=set)

    @classmethod
    def load(cls, table: pa.Table) -> Shard:
        """Deserialize a shard from a single-row table. An empty table gives an empty shard."""
        for row in table.to_pylist():
            counts = dict(zip(row["digests"], row["copies"], strict=True))
            return cls(CuckooFilter(row["fingerprints"]), counts)
        return cls()

    def copies(self, digest: str) -> int:
        """Return a digest's current count. Stored keys are only checked on a filter hit."""
        return self.stored.get(digest, 0) if digest in self.cuckoo else 0

    def insert(self, digest: str, count: int) -> None:
        """Increment a digest's count. Record a hit if it matches the filter or ``count`` > 1."""
        in_filter = digest in self.cuckoo
        if in_filter or count > 1:
            self.hits.add(digest)
        if in_filter and digest in self.stored:
            self.stored[digest] += count
            return
        self.stored[digest] = count
        if not self.cuckoo.insert(digest):
            self.cuckoo = CuckooFilter.holding(self.stored, 2 * self.cuckoo.n_buckets)

    def delete(self, digest: str, count: int) -> None:
        """Decrement a digest's count, removing its fingerprint at zero. Ignore unknown digests."""
        current_count = self.copies(digest)
        if current_count > count:
            self.stored[digest] = current_count - count
        elif current_count:
            del self.stored[digest]
            self.cuckoo.delete(digest)


def _to_changes_batch(counts: dict[str, int]) -> pa.RecordBatch:
    return pa.record_batch(
        [list(counts), list(counts.values())], schema=_CHANGES_SCHEMA
    )


def _combine_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Combine digest counts map-side to avoid shuffling every occurrence of a hot digest."""
    shard = Shard()
    for batch in batches:
        for digest in batch["digest"].to_pylist():
            shard.insert(digest, 1)
        if len(shard.stored) >= SHARD_KEYS:
            yield _to_changes_batch(shard.stored)
            shard = Shard()
    yield _to_changes_batch(shard.stored)


def _preaggregate_digests(df: DataFrame) -> DataFrame:
    ship_library(df.sparkSession)
    return (
        df.select("digest")
        .dropna()
        .mapInArrow(_combine_partition, from_arrow_schema(_CHANGES_SCHEMA))
    )


@dataclass(frozen=True)
class DigestIndex:
    """A multiset of digests, stored as a table with one row per shard.

    Methods take a DataFrame with a string column ``digest`` and skip nulls. The index is
    immutable: each update materializes a new one, so failed tasks can safely be retried.
    """

    shards: DataFrame
    n_shards: int
    shard_keys: int = SHARD_KEYS

    @classmethod
    def empty(
        cls,
        spark: SparkSession,
        n_shards: int | None = None,
        shard_keys: int = SHARD_KEYS,
    ) -> DigestIndex:
        """Create an empty index, with one shard per shuffle partition by default."""
        shards = spark.createDataFrame(_SHARDS_SCHEMA.empty_table())
        return cls(shards, n_shards or shuffle_partitions(spark), shard_keys)

    @classmethod
    def load(
        cls, spark: SparkSession, path: str, shard_keys: int = SHARD_KEYS
    ) -> DigestIndex:
        """Load a saved index from a folder."""
        saved = spark.read.parquet(path)
        n_shards = saved.agg(F.max("n_shards")).first()[0]
        return cls(
            saved.drop("n_shards"), n_shards or shuffle_partitions(spark), shard_keys
        )

    def save(self, path: str) -> None:
        """Write the index to a new folder."""
        self.shards.withColumn("n_shards", lit(self.n_shards)).write.parquet(path)

    def live(self) -> DataFrame:
        """Return each ``digest`` in the index with its count in ``copies``."""
        return self.shards.selectExpr(
            "inline(arrays_zip(digests, copies)) AS (digest, copies)"
        )

    def hits(self) -> DataFrame:
        """Return each ``digest`` hit by the last insert: all duplicates, plus false positives."""
        return self.shards.select(explode("hits").alias("digest"))

    def insert(self, df: DataFrame) -> DigestIndex:
        """Add one occurrence per row, resharding the index first if needed."""
        index = self
        required_shards = (self.live().count() + df.count()) // self.shard_keys + 1
        if required_shards > self.n_shards:
            resized = DigestIndex.empty(
                df.sparkSession, 2 * required_shards, self.shard_keys
            )
            index = resized._change(self.live(), Shard.insert)
        return index._change(_preaggregate_digests(df), Shard.insert)

    def delete(self, df: DataFrame) -> DigestIndex:
        """Remove one occurrence per row."""
        return self._change(_preaggregate_digests(df), Shard.delete)

    def lookup(self, df: DataFrame) -> DataFrame:
        """Return each distinct input ``digest`` with its ``copies`` in the index (0 if absent)."""

        def probe(state: pa.Table, queries: pa.Table) -> pa.Table:
            shard = Shard.load(state)
            counts = {
                digest: shard.copies(digest) for digest in queries["digest"].to_pylist()
            }
            return pa.Table.from_batches([_to_changes_batch(counts)])

        return self._beside(_preaggregate_digests(df)).applyInArrow(
            probe, from_arrow_schema(_CHANGES_SCHEMA)
        )

    def _beside(self, changes: DataFrame):
        sharded = changes.withColumn(
            "shard", pmod(xxhash64("digest"), lit(self.n_shards))
        )
        return self.shards.groupBy("shard").cogroup(sharded.groupBy("shard"))

    def _change(self, changes: DataFrame, operation) -> DigestIndex:
        def update_shard(key: tuple, state: pa.Table, updates: pa.Table) -> pa.Table:
            shard = Shard.load(state)
            for change in updates.sort_by("digest").to_pylist():
                operation(shard, change["digest"], change["copies"])
            digests_and_counts = list(shard.stored), list(shard.stored.values())
            row = (
                key[0].as_py(),
                shard.cuckoo.slots.tobytes(),
                *digests_and_counts,
                sorted(shard.hits),
            )
            return pa.table([[value] for value in row], schema=_SHARDS_SCHEMA)

        ship_library(changes.sparkSession)
        shards = self._beside(changes).applyInArrow(
            update_shard, from_arrow_schema(_SHARDS_SCHEMA)
        )
        return DigestIndex(
            materialize(shards, "digest-index"), self.n_shards, self.shard_keys
        )
