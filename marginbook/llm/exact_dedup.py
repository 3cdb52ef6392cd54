"""Exact deduplication using a cuckoo-filter index, with candidates verified by content."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, monotonically_increasing_id, struct

from marginbook.llm.corpus import filter_kept_documents, sha256, select_texts
from marginbook.llm.cuckoo import DigestIndex
from marginbook.llm.sieve import bloom_join
from marginbook.llm.tasks import workspace
from marginbook.operators.lookup import lookup
from marginbook.storage.scratch import materialize


def _verify_candidates(candidates: DataFrame) -> DataFrame:
    """Compare texts that share a digest. Duplicates are combined map-side, before the shuffle."""
    content = materialize(
        candidates.withColumn("row", monotonically_increasing_id()), "content"
    )
    groups = content.groupBy("digest", "text").agg(
        F.max(struct("doc_id", "row")).alias("keeper"), count("*").alias("group_size")
    )
    return lookup(content, groups, ["digest", "text"]).selectExpr(
        "doc_id",
        "keeper.doc_id AS keep_id",
        "group_size",
        "row = keeper.row AS kept",
        "digest",
    )


def find_exact_duplicates(
    docs: DataFrame, digest: Callable[[Column], Column] = sha256
) -> DataFrame:
    """Group documents with identical text and mark the one with the largest id as kept.

    All digests are inserted into a ``DigestIndex``. A document whose digest has no filter hit is
    unique, so its text is not shuffled. Hits are verified by comparing the texts, so neither a
    false positive nor a ``digest`` collision can merge different texts.

    Returns:
        One row per input row: ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and the digest as
        ``text_sha256``. Null and empty texts are treated as equal. Null ids sort lowest, and
        exactly one of any duplicate rows is kept. Other columns are ignored, and empty input
        returns an empty DataFrame.
    """
    spark = docs.sparkSession
    texts = select_texts(docs).withColumn("digest", digest(col("text")))
    with workspace(spark, "copies") as save_result:
        digests = materialize(texts.drop("text"), "digests")
        hits = DigestIndex.empty(spark).insert(digests).hits()
        unique_docs = lookup(digests, hits, ["digest"], "left_anti").selectExpr(
            "doc_id", "doc_id AS keep_id", "1L AS group_size", "true AS kept", "digest"
        )
        result = unique_docs.union(
            _verify_candidates(bloom_join(texts, hits, "digest"))
        )
        return save_result(result.withColumnRenamed("digest", "text_sha256"))


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Keep one row per distinct text, as chosen by ``find_exact_duplicates``, with all columns."""
    return filter_kept_documents(docs, find_exact_duplicates(docs))
