"""Order-independent digests for comparing tables without shuffling or sorting their rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    expr,
    isnull,
    lit,
    pmod,
    xxhash64,
)

from marginbook.functions.aggregates import total
from marginbook.storage.scratch import materialize

# Number of hash buckets used to compare two tables.
_NUM_BUCKETS = 4096


def _row_hash(columns: Sequence[str]) -> Column:
    """Return a row hash wide enough to sum. Hashing skips nulls, so null flags are included."""
    return xxhash64(*columns, *map(isnull, columns)).cast("decimal(28, 0)")


def _digest_expr(rows: DataFrame) -> Column:
    return concat_ws(":", count("*"), F.sum(_row_hash(rows.columns)))


def compute_digest(rows: DataFrame) -> str:
    """Return a short digest that depends on the content of the rows but not on their order."""
    return rows.agg(_digest_expr(rows)).first()[0]


def compute_digests_by(rows: DataFrame, column: str) -> dict[str, str]:
    """Return a digest of the rows for each value of ``column``, which must have low cardinality."""
    return dict(rows.groupBy(column).agg(_digest_expr(rows)).collect())


def find_differing_keys(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Return the values of ``key`` whose rows differ between two tables with the same columns."""
    row_hash = _row_hash(left.columns)
    signed_hashes = left.select(key, row_hash.alias("hash")).union(
        right.select(key, -row_hash)
    )
    return (
        signed_hashes.groupBy(key)
        .agg(F.sum("hash").alias("balance"))
        .filter("balance != 0")
        .select(key)
    )


def compare_rows(left: DataFrame, right: DataFrame) -> DataFrame:
    """Count the rows in ``left`` (``in_one``) and ``right`` (``in_other``), and their mismatches.

    ``differing`` is the number of distinct rows whose occurrence counts differ. Rows are bucketed
    by hash, and only buckets whose digests differ are shuffled.
    """
    sides = ["in_one", "in_other"]
    combined = left.withColumn("in_one", lit(1)).unionByName(
        right.withColumn("in_other", lit(1)), allowMissingColumns=True
    )
    hashed = combined.withColumn("_hash", _row_hash(left.columns))
    rows = hashed.withColumn("_bucket", pmod(col("_hash").cast("long"), _NUM_BUCKETS))
    count_aggs = [total(side).alias(side) for side in sides]
    hash_diff = expr("sum(IF(in_one = 1, _hash, -_hash)) AS balance")
    bucket_digests = materialize(
        rows.groupBy("_bucket").agg(*count_aggs, hash_diff), "bucket-digests"
    )
    mismatched_buckets = bucket_digests.filter(
        "in_one != in_other OR balance != 0"
    ).select("_bucket")
    partial_counts = bucket_digests.select(*sides, lit(0).alias("differing"))
    if not mismatched_buckets.isEmpty():
        candidates = (
            rows.join(mismatched_buckets, "_bucket", "left_semi")
            .groupBy(left.columns)
            .agg(*count_aggs)
        )
        differing = candidates.filter("in_one != in_other").select(
            lit(1).alias("differing")
        )
        partial_counts = partial_counts.unionByName(differing, allowMissingColumns=True)
    return partial_counts.agg(*count_aggs, total("differing").alias("differing"))
