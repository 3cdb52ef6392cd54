"""Bloom filters for selective joins on tables whose rows are too wide for a full shuffle."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    col,
    expr,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

from marginbook.operators.lookup import lookup

# Maximum bitmap size in 64-bit words, regardless of the number of keys.
BLOOM_FILTER_WORDS = 1 << 19

# Bitmap size for HashBloomFilter, which uses a dense array and needs far less memory per word.
HASH_BLOOM_FILTER_WORDS = 1 << 21
_CHUNK_WORDS = 1 << 12

# Offsets of the 6-bit hash fields that select the bits to set; the upper 32 bits select the word.
_BIT_FIELDS = (8, 14, 20, 26)


class BloomFilter:
    """A broadcast bitmap of hashed keys that filters out most non-matching rows before a shuffle.

    There are no false negatives. False positives increase with the number of keys, so an exact
    join must follow; if the filter is saturated, that join simply shuffles every row.
    """

    def __init__(self, keys: DataFrame, column: str) -> None:
        self._word = pmod(shiftright(xxhash64(column), 6), lit(BLOOM_FILTER_WORDS))
        self._bit = expr(f"shiftleft(1L, int(xxhash64(`{column}`) & 63))")
        words = keys.groupBy(self._word.alias("_word")).agg(
            bit_or(self._bit).alias("_bits")
        )
        self._bitmap = broadcast(words)

    def passing(self, df: DataFrame) -> DataFrame:
        """Return the rows that may match a key."""
        return self._probe(df, "left_semi")

    def blocked(self, df: DataFrame) -> DataFrame:
        """Return the rows that definitely match no key."""
        return self._probe(df, "left_anti")

    def _probe(self, df: DataFrame, how: str) -> DataFrame:
        is_set = (self._word == col("_word")) & (
            self._bit.bitwiseAND(col("_bits")) != 0
        )
        return df.join(self._bitmap, is_set, how)


class HashBloomFilter:
    """A Bloom filter that lets tasks drop most non-matching 64-bit hashes before emitting rows.

    As with ``BloomFilter``, there are no false negatives and an exact join must follow.
    """

    def __init__(self, hashes: DataFrame, column: str) -> None:
        def build_dense_chunk(words: pa.Table) -> pa.Table:
            chunk = np.zeros(_CHUNK_WORDS, np.int64)
            chunk[words["word"].to_numpy() % _CHUNK_WORDS] = words["bits"].to_numpy()
            return pa.table({"piece": words["piece"][:1], "words": [chunk.tobytes()]})

        word_index = (
            shiftright(column, 32).bitwiseAND(HASH_BLOOM_FILTER_WORDS - 1).alias("word")
        )
        mask_sql = " | ".join(
            f"shiftleft(1L, int((`{column}` >> {n}) & 63))" for n in _BIT_FIELDS
        )
        chunks = (
            hashes.groupBy(word_index)
            .agg(bit_or(expr(mask_sql)).alias("bits"))
            .withColumn("piece", expr(f"word div {_CHUNK_WORDS}"))
            .groupBy("piece")
            .applyInArrow(build_dense_chunk, "piece long, words binary")
        )
        bitmap = np.zeros(HASH_BLOOM_FILTER_WORDS, np.int64)
        for chunk_index, words in chunks.collect():
            bitmap.reshape(-1, _CHUNK_WORDS)[chunk_index] = np.frombuffer(
                words, np.int64
            )
        self._bitmap = hashes.sparkSession.sparkContext.broadcast(bitmap)

    def passing(self, hashes: np.ndarray) -> np.ndarray:
        """Return the indices of the hashes that may be in the filter."""
        bitmap = self._bitmap.value
        words = bitmap.take((hashes >> 32) & (len(bitmap) - 1))
        indices = np.flatnonzero(words)
        for shift in _BIT_FIELDS:
            indices = indices[
                (words[indices] >> ((hashes[indices] >> shift) & 63)) & 1 == 1
            ]
        return indices


def bloom_join(df: DataFrame, lookup_df: DataFrame, key: str) -> DataFrame:
    """Inner join on ``key``, using a Bloom filter to avoid shuffling most non-matching rows."""
    return lookup(BloomFilter(lookup_df, key).passing(df), lookup_df, [key], "inner")


def bloom_left_join(df: DataFrame, lookup_df: DataFrame, key: str) -> DataFrame:
    """Left join on ``key``, scanning ``df`` twice to avoid shuffling most non-matching rows."""
    bloom_filter = BloomFilter(lookup_df, key)
    joined = lookup(bloom_filter.passing(df), lookup_df, [key])
    return joined.unionByName(bloom_filter.blocked(df), allowMissingColumns=True)
