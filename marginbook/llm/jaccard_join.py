"""An exact Jaccard self-join on word n-grams, implemented as a blocked sparse matrix product.

If A is the incidence matrix of distinct texts by shingles, A times its transpose gives all pairwise
overlaps. Pruning avoids computing most of that product:

1. Columns with a single entry cannot contribute to an overlap and are dropped, along with any row
   left with too few entries for its size.
2. Prefix filtering: columns are sorted by ascending frequency. Sufficiently similar rows must share
   a column in their prefixes, whose lengths depend on the row sizes. Only the prefixes are
   multiplied, block by block.
3. Positional filtering: each block discards pairs with too few remaining columns to reach the
   required overlap. The other pairs accumulate overlap counts, and their suffix overlap is added.

Shingles are compared by 64-bit hashes. The bounds come from Xiao, Wang, Lin and Yu, "Efficient
similarity joins for near duplicate detection", WWW 2008.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    call_function,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    expr,
    first,
    isnull,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
)

from marginbook.llm.components import find_connected_components
from marginbook.llm.corpus import filter_kept_documents, sha256, select_texts
from marginbook.llm.sieve import bloom_join
from marginbook.llm.tasks import map_rows, workspace
from marginbook.llm.words import hash_ngrams, hash_words
from marginbook.operators.lookup import lookup
from marginbook.storage.scratch import materialize


@dataclass(frozen=True)
class JaccardConfig:
    """Similarity and tuning settings. ``block_rows`` and ``crowd`` do not affect the results.

    Attributes:
        words: Words per shingle. A shorter text yields one shingle, or none if it has no words.
        percent: Minimum Jaccard similarity for two texts to match, as a percentage.
        block_rows: Approximate number of a column's entries on each side of a block.
        crowd: Columns with more entries than this first compare them all with one centre node.
    """

    words: int = 5
    percent: int = 80
    block_rows: int = 512
    crowd: int = 8

    def __post_init__(self) -> None:
        if (
            not 0 < self.percent <= 100
            or min(self.words, self.block_rows, self.crowd) < 1
        ):
            raise ValueError("percent must be from 1 to 100, and all sizes positive")

    def shingles(self, text: str) -> np.ndarray:
        """Return the sorted, distinct shingle hashes of a text."""
        words = hash_words(text)
        hashes = np.sort(hash_ngrams(words, min(self.words, len(words))))
        return np.concatenate([hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]]])

    def least_overlap(self, size: Column, other_size: Column | None = None) -> Column:
        """Return the minimum overlap for sets of these sizes to meet the similarity threshold.

        If ``other_size`` is omitted, return the lower bound over all possible sizes.
        """
        total, divisor = size, 100
        if other_size is not None:
            total = size + other_size
            divisor = 100 + self.percent
        return call_function("div", total * self.percent + divisor - 1, lit(divisor))


STANDARD = JaccardConfig()


def _build_text_nodes(texts: DataFrame, config: JaccardConfig) -> DataFrame:
    """Give each distinct text a ``node`` id, shingle count (``size``) and sample (``band``).

    The band is a hash range covering 1.5 times the fraction of shingles that can be unique to a
    text that still has a match.
    """
    band_fraction = min(1.0, 1.5 * (101 - config.percent) / 100)
    band_end = int((band_fraction - 0.5) * 2**64) - 1

    def sample_shingles(doc_id: int | None, text: str, digest: str) -> Iterator[tuple]:
        shingles = config.shingles(text)
        yield doc_id, digest, len(shingles), shingles[shingles <= band_end]

    samples = map_rows(
        texts,
        sample_shingles,
        "doc_id long, digest string, size long, band array<long>",
    )
    distinct = samples.groupBy("digest", "size").agg(
        F.min("doc_id").alias("first_id"), first("band").alias("band")
    )
    return materialize(
        distinct.withColumn("node", monotonically_increasing_id()), "texts"
    )


def _find_prunable_nodes(nodes: DataFrame, config: JaccardConfig) -> DataFrame:
    """Find nodes whose band alone has too many unique shingles to allow a match, as most do."""
    entries = nodes.select("node", explode("band").alias("column"))
    frequencies = entries.groupBy("column").agg(
        F.min("node").alias("node"), count("*").alias("n")
    )
    unique_counts = (
        frequencies.filter("n = 1").groupBy("node").agg(count("*").alias("own"))
    )
    is_prunable = col("size") - col("own") < config.least_overlap(col("size"))
    return (
        nodes.select("node", "size")
        .join(unique_counts, "node")
        .filter(is_prunable)
        .select("node")
    )


def _build_incidence_matrix(
    texts: DataFrame, nodes: DataFrame, config: JaccardConfig
) -> DataFrame:
    """Build the matrix rows for candidate nodes: ``node``, ``size`` and the shared ``columns``."""

    def extract_shingles(node: int, size: int, text: str) -> Iterator[tuple]:
        yield node, size, config.shingles(text)

    candidates = nodes.filter("size > 0").join(
        _find_prunable_nodes(nodes, config), "node", "left_anti"
    )
    candidates = materialize(candidates.select("digest", "node", "size"), "linkable")
    candidate_texts = (
        bloom_join(texts, candidates, "digest")
        .select("node", "size", "text")
        .distinct()
    )
    rows = map_rows(
        candidate_texts, extract_shingles, "node long, size long, columns array<long>"
    )
    entries = materialize(rows, "rows").select(
        "node", "size", explode("columns").alias("column")
    )
    shared_columns = entries.groupBy("column").count().filter("count > 1")
    columns_by_frequency = sort_array(collect_list(struct("count", "column")))["column"]
    matrix = (
        lookup(entries, shared_columns, ["column"], "inner")
        .groupBy("node", "size")
        .agg(columns_by_frequency.alias("columns"))
        .filter(F.size("columns") >= config.least_overlap(col("size")))
    )
    return materialize(matrix, "matrix")


def _build_prefix_entries(matrix: DataFrame, config: JaccardConfig) -> DataFrame:
    """Explode each row's prefix into entries, with the number of remaining columns as ``rest``.

    The first column a row shares with any match is in its prefix. If the matching row is at least
    as large, that column is one of this row's ``early`` entries.
    """
    size, n_shared = col("size"), F.size("columns")
    prefix = F.slice(
        "columns", 1, (n_shared - config.least_overlap(size) + 1).cast("int")
    )
    return (
        matrix.select("node", "size", n_shared.alias("shared"), posexplode(prefix))
        .selectExpr(
            "node", "size", "shared", "col AS column", "shared - pos - 1 AS rest"
        )
        .withColumn("early", col("rest") + 1 >= config.least_overlap(size, size))
    )


def _blocks(entries: DataFrame, config: JaccardConfig) -> tuple[DataFrame, DataFrame]:
    """Partition each column's early entries (left) and all entries (right) into bounded blocks.

    To avoid self-joining the column's largest ``group``, the join is split in two: that group's
    early entries against other groups' entries, and other groups' early entries against all entries.
    """
    size = col("size")
    in_main = col("group") == col("main")
    group_stats = entries.groupBy("column", "group").agg(
        count("*").alias("n"),
        count_if("early").alias("n_early"),
        F.min(when(col("early"), size)).alias("least_size"),
    )
    column_stats = group_stats.groupBy("column").agg(
        F.sum("n").alias("n"),
        F.sum("n_early").alias("n_early"),
        F.min("least_size").alias("least_size"),
        F.max(struct("n", "n_early", "group")).alias("main"),
    )
    splits = column_stats.filter("n > main.n").selectExpr(
        "column",
        "least_size",
        "main.group AS main",
        "stack(2, true, main.n_early, n - main.n, false, n_early - main.n_early, n)"
        " AS (of_main, n_left, n_right)",
    )
    candidates = lookup(entries, splits.filter("n_left > 0"), ["column"], "inner")
    can_match = col("rest") + 1 >= config.least_overlap(size, col("least_size"))
    candidates = materialize(candidates.filter(can_match), "blocks")

    def assign_blocks(rows: DataFrame, side: str, other: str) -> DataFrame:
        n_side, n_other = (
            ceil(col(f"n_{name}") / config.block_rows) for name in (side, other)
        )
        return rows.select(
            "column",
            "of_main",
            pmod(xxhash64("node"), n_side).alias(f"{side}_block"),
            explode(sequence(lit(0), n_other - 1)).alias(f"{other}_block"),
            struct("size", "node", "rest", "group").alias(side),
        )

    return (
        assign_blocks(
            candidates.filter(col("early") & (in_main == col("of_main"))),
            "left",
            "right",
        ),
        assign_blocks(candidates.filter(~(in_main & col("of_main"))), "right", "left"),
    )


def _compute_prefix_overlaps(entries: DataFrame, config: JaccardConfig) -> DataFrame:
    """Count the prefix overlap between nodes ``a`` and ``b`` from different groups.

    A pair joins on a column only if that column and those after it could reach the required overlap
    on their own. These are the pair's first shared columns, so the count is exact up to each row's
    suffix of ``rest`` columns.
    """
    left_blocks, right_blocks = _blocks(entries, config)
    left, right = col("left"), col("right")
    min_overlap = config.least_overlap(left["size"], right["size"])
    return (
        left_blocks.join(
            right_blocks, ["column", "of_main", "left_block", "right_block"]
        )
        .filter((left["group"] != right["group"]) & (left < right))
        .filter(least(left["rest"], right["rest"]) + 1 >= min_overlap)
        .groupBy(
            left["node"].alias("a"),
            right["node"].alias("b"),
            min_overlap.alias("needed"),
        )
        .agg(
            count("*").alias("overlap"),
            F.min(left["rest"]).alias("a_rest"),
            F.min(right["rest"]).alias("b_rest"),
        )
    )


def _pair_with_centres(entries: DataFrame, config: JaccardConfig) -> DataFrame:
    """Pair each hot column's nodes with its centre, the node with the fewest rarer columns."""
    node = struct("node", "size", "shared")
    centre_score = struct((col("rest") + 1) / col("size"), node.alias("node"))
    hot_columns = (
        entries.groupBy("column")
        .agg(count("*").alias("n"), F.max(centre_score)["node"].alias("centre"))
        .filter(col("n") > config.crowd)
    )
    pairs = lookup(entries, hot_columns, ["column"], "inner").select(
        col("node").alias("a"),
        col("centre.node").alias("b"),
        config.least_overlap(col("size"), col("centre.size")).alias("needed"),
        lit(0).alias("overlap"),
        col("shared").alias("a_rest"),
        col("centre.shared").alias("b_rest"),
    )
    return pairs.filter("a != b AND least(a_rest, b_rest) >= needed").distinct()


def _links(pairs: DataFrame, matrix: DataFrame) -> DataFrame:
    """Add each candidate pair's suffix overlap and keep the pairs that meet the threshold."""
    for side in "ab":
        rows = matrix.selectExpr(f"node AS {side}", f"size AS {side}_size", "columns")
        suffix = expr(f"slice(columns, size(columns) - {side}_rest + 1, {side}_rest)")
        pairs = (
            lookup(pairs, rows, [side], "inner")
            .withColumn(f"{side}_tail", suffix)
            .drop("columns")
        )
    overlap = col("overlap") + F.size(array_intersect("a_tail", "b_tail"))
    verified_pairs = pairs.withColumn("overlap", overlap.cast("long")).filter(
        "overlap >= needed"
    )
    return verified_pairs.selectExpr(
        "a", "b", "overlap", "a_size + b_size - overlap AS union_size"
    )


def _with_digests(docs: DataFrame) -> DataFrame:
    return select_texts(docs).withColumn("digest", sha256(col("text")))


def similar_pairs(docs: DataFrame, config: JaccardConfig = STANDARD) -> DataFrame:
    """Return all similar pairs of distinct texts, identifying each text by its smallest id.

    The result has ``doc_id``, the larger ``other_id``, ``overlap`` and ``union_size``. It grows
    quadratically with the size of a near-duplicate group. See ``group_near_duplicates``, which
    avoids this growth and documents how null, empty and duplicate rows are handled.
    """
    texts = _with_digests(docs)
    with workspace(docs.sparkSession, "similar-pairs") as save_result:
        nodes = _build_text_nodes(texts, config)
        matrix = _build_incidence_matrix(texts, nodes, config)
        entries = _build_prefix_entries(matrix, config).withColumn("group", col("node"))
        edges = _links(_compute_prefix_overlaps(entries, config), matrix)
        for side in "ab":
            doc_ids = nodes.selectExpr(f"node AS {side}", f"first_id AS {side}_id")
            edges = lookup(edges, doc_ids, [side])
        ids = sort_array(array("a_id", "b_id"))
        id_columns = ids[0].alias("doc_id"), ids[1].alias("other_id")
        return save_result(edges.select(*id_columns, "overlap", "union_size"))


def _label_components(matrix: DataFrame, config: JaccardConfig) -> DataFrame:
    """Label each matched ``node`` with its connected ``component``.

    Near duplicates that match the same centre need no pairwise comparison. This keeps the cost
    linear for very large groups, while every pair that could merge two groups is still checked.
    """
    entries = _build_prefix_entries(matrix, config)
    groups = find_connected_components(
        _links(_pair_with_centres(entries, config), matrix)
    )
    groups = materialize(groups, "groups")
    grouped = lookup(entries, groups, ["node"]).withColumn(
        "group", coalesce("component", "node")
    )
    cross_edges = _links(
        _compute_prefix_overlaps(grouped.drop("component"), config), matrix
    )
    return find_connected_components(
        cross_edges.select("a", "b").union(groups.select("node", "component"))
    )


def group_near_duplicates(
    docs: DataFrame, config: JaccardConfig = STANDARD
) -> DataFrame:
    """Group documents into the connected components of their similarity graph.

    Returns:
        One row per input row, including duplicate rows: ``doc_id``, ``n_shingles``,
        ``component_id`` (the smallest id in the component), ``kept`` (whether the document is its
        group's representative) and ``text_sha256``. Null texts and texts without words match
        nothing. Rows with null ids are matched normally, but ``component_id`` is null only if every
        id in the group is null. Other columns are ignored, and empty input returns an empty
        DataFrame.
    """
    texts = _with_digests(docs)
    with workspace(docs.sparkSession, "near-duplicates") as save_result:
        nodes = _build_text_nodes(texts, config)
        components = _label_components(
            _build_incidence_matrix(texts, nodes, config), config
        )
        labelled = nodes.drop("band").join(components, "node", "left")
        labelled = labelled.withColumn("component", coalesce("component", "node"))
        labelled = materialize(labelled, "labels")
        sort_key = struct(isnull("first_id"), "first_id", "digest", "node")
        representatives = labelled.groupBy("component").agg(
            F.min(sort_key).alias("head")
        )
        members = lookup(
            texts.drop("text"),
            lookup(labelled, representatives, ["component"]),
            ["digest"],
        )
        return save_result(
            members.selectExpr(
                "doc_id",
                "size AS n_shingles",
                "if(size > 0, head.first_id, doc_id) AS component_id",
                "size = 0 OR (node = head.node AND doc_id <=> head.first_id) AS kept",
                "digest AS text_sha256",
            )
        )


def drop_near_duplicates(
    docs: DataFrame, config: JaccardConfig = STANDARD
) -> DataFrame:
    """Keep the row with the smallest id per group, with all columns, breaking ties by digest.

    Documents without words belong to no group and are all kept, apart from duplicate rows.
    """
    return filter_kept_documents(docs, group_near_duplicates(docs, config))
