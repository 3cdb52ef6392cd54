"""Tests for the cuckoo filter, digest index and exact deduplication."""

from __future__ import annotations

from collections import Counter

from pyspark.sql.functions import length

from marginbook.llm import definitions, queries
from marginbook.llm.cuckoo import CuckooFilter, DigestIndex, Shard
from marginbook.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates
from tests.llm.corpora import run_reference_sql, make_documents_df, edge_case_rows
from tests.support import assert_rows_equal, make_df


def test_full_filter_reports_overflow():
    cuckoo = CuckooFilter.holding(n_buckets=64)
    n_inserted = next(n for n in range(1000) if not cuckoo.insert(str(n)))
    assert 0.9 * len(cuckoo.slots) < n_inserted <= len(cuckoo.slots)


def test_shard_resizes_from_stored_keys_and_removes_deleted_keys():
    shard = Shard()
    keys = [f"key {n}" for n in range(20_000)]
    for key in keys:
        shard.insert(key, 1)
    assert all(key in shard.cuckoo for key in keys)
    assert len(shard.hits) < 20
    for key in keys[::2]:
        shard.delete(key, 1)
    assert [shard.copies(key) for key in keys] == [0, 1] * 10_000
    assert sum(key in shard.cuckoo for key in keys[::2]) < 20


def test_deleting_false_positive_preserves_stored_keys():
    shard = Shard()
    for n in range(200):
        shard.insert(f"key {n}", 1)
    false_positive = next(key for key in map(str, range(10**6)) if key in shard.cuckoo)
    shard.delete(false_positive, 1)
    assert shard.copies(false_positive) == 0
    assert all(shard.copies(f"key {n}") == 1 for n in range(200))


def test_index_stays_consistent_across_inserts_deletes_and_resharding(spark, tmp_path):
    def make_digests_df(values):
        return make_df(
            spark, [(value,) for value in values], "digest string"
        ).repartition(3)

    first_batch = ["a", "b", "b", None]
    second_batch = ["a", *map(str, range(300))]
    DigestIndex.empty(spark, 2, shard_keys=50).insert(
        make_digests_df(first_batch)
    ).save(str(tmp_path / "index"))
    initial_index = DigestIndex.load(spark, str(tmp_path / "index"), shard_keys=50)
    resharded_index = initial_index.insert(make_digests_df(second_batch))
    assert resharded_index.n_shards > initial_index.n_shards == 2
    assert_rows_equal(resharded_index.hits().filter("digest >= 'a'"), [("a",)])
    final_index = resharded_index.delete(
        make_digests_df(["a", "b", "b", "b", "unknown"])
    )
    assert_rows_equal(final_index.live(), list(Counter(second_batch).items()))
    assert_rows_equal(
        final_index.lookup(make_digests_df(["a", "a", "b", "7"])),
        [("a", 1), ("b", 0), ("7", 1)],
    )
    assert_rows_equal(initial_index.live(), [("a", 1), ("b", 2)])


def test_digest_collisions_do_not_merge_different_texts(spark, many_tasks):
    rows = [(n, "hot" if n % 3 == 0 else f"t{n % 40}") for n in range(150)]
    result = find_exact_duplicates(
        make_documents_df(spark, rows), digest=lambda text: length(text).cast("string")
    )
    canonical_ids = {text: n for n, text in rows}
    group_sizes = Counter(text for _, text in rows)
    expected = [
        (n, canonical_ids[text], group_sizes[text], n == canonical_ids[text])
        for n, text in rows
    ]
    assert_rows_equal(result.drop("text_sha256"), expected)


def test_find_duplicates_labels_every_edge_case_row(odd_docs):
    result = find_exact_duplicates(odd_docs).drop("text_sha256")
    assert result.count() == len(edge_case_rows())
    empty_text_group = [(100, 100, 3, True), (1, 100, 3, False), (None, 100, 3, False)]
    assert_rows_equal(
        result.filter("group_size > 1"),
        [*empty_text_group, (2, 2, 2, True), (2, 2, 2, False)],
    )


def test_drop_duplicates_keeps_one_row_per_text_and_preserves_schema(odd_docs):
    deduplicated = drop_exact_duplicates(odd_docs)
    assert deduplicated.dtypes == odd_docs.dtypes
    assert_rows_equal(deduplicated, odd_docs.dropna(subset="text").distinct())


def test_drop_duplicates_handles_empty_input(no_docs):
    assert drop_exact_duplicates(no_docs).isEmpty()


def test_sample_corpus_duplicates_match_reference_sql(spark, corpus_folder):
    expected = run_reference_sql(corpus_folder, definitions.EXACT_DUPLICATES_SQL)
    assert_rows_equal(queries.exact_copies(spark, corpus_folder), expected)
