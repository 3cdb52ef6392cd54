"""Shared conventions and helpers for document tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    first,
    inline,
    length,
    lit,
    sha2,
    struct,
    when,
)

from marginbook.llm.sieve import BloomFilter, bloom_left_join
from marginbook.llm.spans import let, replace_spans


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the named Parquet table from a folder."""
    return spark.read.parquet(f"{str(folder).rstrip('/')}/{name}.parquet")


def text_or_empty(column: str = "text") -> Column:
    """Return the text column, replacing null with an empty string."""
    return coalesce(col(column).cast("string"), lit(""))


def select_texts(docs: DataFrame) -> DataFrame:
    """Select only ``doc_id`` and ``text`` to avoid name collisions with intermediate columns."""
    return docs.select(
        col("doc_id").cast("long").alias("doc_id"), text_or_empty().alias("text")
    )


def sha256(text: Column) -> Column:
    """Return the SHA-256 digest of the text's UTF-8 bytes as lowercase hex."""
    return sha2(text, 256)


def apply_text_edits(
    docs: DataFrame, edits: DataFrame, join_key: str, doc_key: Column
) -> DataFrame:
    """Apply the replacement ``spans`` in ``edits``, which has one row per ``join_key``.

    All rows and columns are preserved. If ``n_chars`` exists, it is recomputed for edited texts.
    """
    keyed_docs = docs.select(struct("*").alias("row"), doc_key.alias(join_key))
    row, spans = col("row"), col("spans")

    def with_text(text: Column) -> Column:
        updated = row.withField("text", text)
        if "n_chars" not in docs.columns:
            return updated
        return updated.withField(
            "n_chars", length(text).cast(docs.schema["n_chars"].dataType)
        )

    edited_row = let(replace_spans(row["text"], spans), with_text)
    output_row = when(spans.isNull(), row).otherwise(edited_row)
    return bloom_left_join(keyed_docs, edits, join_key).select(
        inline(array(output_row))
    )


def filter_kept_documents(docs: DataFrame, decisions: DataFrame) -> DataFrame:
    """Return the rows of ``docs`` marked as ``kept``, with all their columns.

    ``decisions`` has one row per document, keyed by ``doc_id`` and ``text_sha256``. Among rows with
    the same key, one is retained if any is kept. A Bloom filter lets ids with no rows to drop
    bypass the shuffle.
    """
    affected_keys = (
        decisions.groupBy("doc_id", "text_sha256")
        .agg(bool_or("kept").alias("kept"), count("*").alias("rows"))
        .filter("rows > 1 OR NOT kept")
        .select("doc_id", struct("doc_id", "text_sha256").alias("key"), "kept")
    )
    bloom = BloomFilter(affected_keys, "doc_id")
    keyed_docs = docs.select(
        struct("*").alias("row"), col("doc_id").cast("long").alias("doc_id")
    )
    join_key = struct("doc_id", sha256(text_or_empty("row.text")).alias("text_sha256"))
    retained = (
        bloom.passing(keyed_docs)
        .groupBy(join_key.alias("key"))
        .agg(first("row").alias("row"))
        .join(affected_keys, "key", "left")
        .filter("kept IS NOT FALSE")
    )
    return (
        bloom.blocked(keyed_docs)
        .select("row")
        .union(retained.select("row"))
        .select("row.*")
    )
