"""Tests that the Jaccard similarity join exactly matches a brute-force all-pairs comparison."""

from __future__ import annotations

import random
from itertools import combinations

import pytest

from marginbook.llm import definitions, jaccard_join, queries
from marginbook.llm.jaccard_join import (
    JaccardConfig,
    group_near_duplicates,
    similar_pairs,
)
from tests.llm.corpora import (
    run_reference_sql,
    make_documents_df,
    apply_random_edits,
    edge_case_rows,
    random_words,
)
from tests.support import assert_rows_equal


def reference_shingles(text: str, size: int) -> set[tuple]:
    words = text.encode().lower().split()
    return {
        tuple(words[n : n + size]) for n in range(max(len(words) - size + 1, 1))
    } - {()}


def reference_similar_pairs(rows: list[tuple], config: JaccardConfig) -> list[tuple]:
    shingle_sets = [
        (doc_id, reference_shingles(text, config.words)) for doc_id, text in rows
    ]
    pairs = (
        (i, j, len(a & b), len(a | b))
        for (i, a), (j, b) in combinations(shingle_sets, 2)
    )
    return [
        pair for pair in pairs if pair[2] and 100 * pair[2] >= config.percent * pair[3]
    ]


def reference_clusters(rows: list[tuple], config: JaccardConfig) -> list[tuple]:
    clusters = {doc_id: {doc_id} for doc_id, _ in rows}
    for left_id, right_id, *_ in reference_similar_pairs(rows, config):
        merged = clusters[left_id] | clusters[right_id]
        clusters.update(dict.fromkeys(merged, merged))
    return [
        (i, len(reference_shingles(text, config.words)), min(clusters[i]))
        for i, text in rows
    ]


def near_duplicate_rows() -> list[tuple]:
    """Build distinct texts in dense clusters and a chain, with similarities above and below any threshold."""
    rng = random.Random(0)
    long_text = random_words(1, 400)
    passage = random_words(2, 60)
    texts = [
        apply_random_edits(random_words(n % 4 + 3, 90), n, n % 5 + 1)
        for n in range(120)
    ]
    texts += [long_text[start : start + 100] for start in range(0, 300, 9)]
    texts += [passage + random_words(100 + n, n) for n in range(25)]
    texts += [rng.choices("ab", k=rng.randint(1, 40)) for _ in range(80)]
    distinct_texts = sorted({" ".join(words) for words in texts})
    rng.shuffle(distinct_texts)
    return list(enumerate(distinct_texts))


@pytest.mark.parametrize(
    "rule", [JaccardConfig(block_rows=4, crowd=3), JaccardConfig(2, 35, crowd=40)]
)
def test_clusters_match_brute_force(spark, rule):
    rows = near_duplicate_rows()
    result_df = group_near_duplicates(make_documents_df(spark, rows), rule)
    assert_rows_equal(
        result_df.select("doc_id", "n_shingles", "component_id"),
        reference_clusters(rows, rule),
    )


def test_matrix_product_computes_exact_overlap_counts(spark):
    rows = near_duplicate_rows()
    config = JaccardConfig(block_rows=3)
    assert_rows_equal(
        similar_pairs(make_documents_df(spark, rows), config),
        reference_similar_pairs(rows, config),
    )


def test_threshold_is_inclusive_and_case_folding_is_ascii_only(spark):
    words = random_words(1, 104)
    texts = [words, words[:84], words[21:], ["Été", "A"], ["Été\n\ta "], ["été", "a"]]
    result_df = similar_pairs(make_documents_df(spark, enumerate(map(" ".join, texts))))
    assert_rows_equal(result_df, [(0, 1, 80, 100), (3, 4, 1, 1)])


def test_large_near_duplicate_cluster_avoids_all_pairs_comparison(spark, monkeypatch):
    pair_counts = []
    original_links = jaccard_join._links

    def spy_links(pairs, matrix):
        pair_counts.append(pairs.count())
        return original_links(pairs, matrix)

    monkeypatch.setattr(jaccard_join, "_links", spy_links)
    rows = [
        (n, " ".join(apply_random_edits(random_words(1, 200), n, 1)))
        for n in range(1500)
    ]
    result_df = group_near_duplicates(make_documents_df(spark, rows))
    assert_rows_equal(result_df.groupBy("component_id").count(), [(0, 1500)])
    assert sum(pair_counts) < 10 * len(rows)


def test_edge_case_rows_each_get_a_cluster(odd_docs):
    result_df = group_near_duplicates(odd_docs).select(
        "doc_id", "n_shingles", "component_id"
    )
    assert_rows_equal(
        result_df,
        [
            (i, len(reference_shingles(text or "", 5)), i)
            for i, text in edge_case_rows()
        ],
    )


def test_deduplication_keeps_one_row_per_cluster_and_preserves_schema(odd_docs):
    same_id_df = odd_docs.filter("doc_id = 3").withColumn(
        "text", odd_docs.text.substr(1, 400)
    )
    same_text_df = odd_docs.filter("doc_id = 3").withColumn(
        "doc_id", odd_docs.doc_id + 1
    )
    deduplicated_df = jaccard_join.drop_near_duplicates(
        odd_docs.union(same_text_df).union(same_id_df)
    )
    assert deduplicated_df.dtypes == odd_docs.dtypes
    assert_rows_equal(deduplicated_df.drop("text"), odd_docs.distinct().drop("text"))


def test_empty_input_returns_empty_output(no_docs):
    assert jaccard_join.drop_near_duplicates(no_docs).isEmpty()


def test_sample_corpus_clusters_match_reference_sql(spark, corpus_folder):
    expected = run_reference_sql(corpus_folder, definitions.NEAR_DUPLICATES_SQL)
    assert_rows_equal(queries.near_duplicates(spark, corpus_folder), expected)
