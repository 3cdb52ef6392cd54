"""Similarity join for strings at edit distance 1 that avoids an all-pairs comparison."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, xxhash64

from marginbook.operators.lookup import lookup
from marginbook.storage.scratch import materialize


def _candidate_segments(texts: DataFrame) -> DataFrame:
    """Return the segments of each string whose surrounding prefix and suffix match another string.

    A string of length n is split into about sqrt(n) segments, and one edit changes only one of
    them. Each string is split twice: for its own length (``full``), and to align with a string one
    character longer, in which case the segment is one character short. The blocking key
    ``context`` is a hash of everything outside the segment.
    """
    segments = (
        texts.selectExpr("*", "length(text) AS length")
        .selectExpr("*", "explode(array(length, length + 1)) AS size")
        .selectExpr("*", "int(ceil(sqrt(size))) AS width")
        .selectExpr("*", "explode(sequence(0, size - 1, width)) AS start")
        .selectExpr("*", "least(width, size - start) - (size - length) AS taken")
        .selectExpr(
            "id",
            "start",
            "size = length AS full",
            "substr(text, start + 1, taken) AS piece",
            "xxhash64(size, start, left(text, start), substr(text, start + taken + 1)) AS context",
        )
    )
    segments = materialize(segments, "pieces")
    contexts = segments.groupBy("context").agg(
        expr("count(*) > 1 AND bool_or(full) AS shared")
    )
    return lookup(
        segments, contexts.filter("shared").select("context"), ["context"], "left_semi"
    )


def one_edit_pairs(texts: DataFrame) -> DataFrame:
    """Return all pairs of ``text`` values that differ by one insertion, deletion or substitution.

    The strings must be distinct and non-empty. Two segments with the same context differ by a
    substitution if and only if deleting the same position makes them equal, and by an insertion if
    deleting some position of one gives the other. Joining on those deletions therefore yields all
    matching pairs and, hash collisions aside, no others. Each pair is verified and returned once,
    with ``text_a`` sorting before ``text_b``.
    """
    texts = texts.select("text", xxhash64("text").alias("id"))
    segments = materialize(_candidate_segments(texts), "suspect-pieces")
    deletions = (
        segments.filter("full")
        .selectExpr("*", "explode(sequence(1, length(piece))) AS at")
        .selectExpr(
            "id",
            "context",
            "start + at AS position",
            "overlay(piece, '', at, 1) AS piece",
        )
    )
    partner_aliases = {"id": "partner_id"}
    substitutions = deletions.join(
        deletions.withColumnsRenamed(partner_aliases).hint("merge"),
        ["context", "position", "piece"],
    )
    short_segments = segments.filter("NOT full").withColumnsRenamed(partner_aliases)
    insertions = deletions.join(short_segments.hint("merge"), ["context", "piece"])
    edit_columns = ["id", "partner_id", "position"]
    # With the edit position known, this check takes linear time, whereas levenshtein is quadratic.
    is_one_edit = (
        "overlay(text, '', position, 1) IN (partner, overlay(partner, '', position, 1))"
    )
    return (
        substitutions.filter("id < partner_id")
        .select(*edit_columns)
        .union(insertions.select(*edit_columns))
        .groupBy("id", "partner_id")
        .agg(F.min("position").alias("position"))
        .join(texts, "id")
        .join(texts.toDF("partner", "partner_id"), "partner_id")
        .filter(is_one_edit)
        .selectExpr(
            "least(text, partner) AS text_a", "greatest(text, partner) AS text_b"
        )
    )
