"""Tests that the attention model learns from document-level labels and generalises to held-out data."""

from __future__ import annotations

import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import length, when

from marginbook.llm import attention, quality, queries
from marginbook.llm.attention import TrainingConfig
from marginbook.llm.corpus import read_table
from tests.llm.corpora import make_documents_df, edge_case_rows, random_words
from tests.support import assert_rows_equal, make_df

N_PASSAGES = 8


def corrupted_rows() -> list[tuple]:
    """Build synthetic documents, corrupting one passage in each document with an odd ID."""
    rows = []
    for n in range(240):
        words = random_words(n, N_PASSAGES * quality.PASSAGE_WORDS)
        if n % 2:
            start = n // 2 % N_PASSAGES * quality.PASSAGE_WORDS
            words[start : start + 40] = [
                f"{word}$$$" for word in words[start : start + 40]
            ]
        rows.append((n, " ".join(words)))
    return rows


@pytest.fixture(scope="module")
def labels(spark):
    edge_cases = [(0, 1), (None, 1), (200, None), (999, 0)]
    return make_df(
        spark,
        [*((n, 1 - n % 2) for n in range(160)), *edge_cases],
        "doc_id long, label int",
    )


@pytest.fixture(scope="module")
def model(spark, labels):
    return quality.fit_quality_model(make_documents_df(spark, corrupted_rows()), labels)


def test_gradients_agree_with_finite_differences():
    rng = np.random.default_rng(0)
    initial_weights = attention.init_weights(
        5, TrainingConfig(hidden_units=4, attention_units=3)
    )
    weights = {
        name: rng.normal(size=values.shape) for name, values in initial_weights.items()
    }
    passages = rng.normal(size=(8, 5))
    sizes = np.array([1, 4, 3])
    labels = np.array([1, 0, 1])

    def loss(name: str, step: np.ndarray) -> float:
        scores = attention.forward(
            {**weights, name: weights[name] + step}, passages, sizes
        ).scores
        return -np.log(np.where(labels, scores, 1 - scores)).mean()

    for name, gradient in attention.compute_gradients(
        weights, passages, sizes, labels
    ).items():
        step = 1e-6 * rng.normal(size=gradient.shape)
        assert (loss(name, step) - loss(name, -step)) / 2 == pytest.approx(
            (gradient * step).sum()
        )


def test_attention_locates_corrupted_passage_in_unseen_documents(spark, model):
    for row in quality.score_quality(
        make_documents_df(spark, corrupted_rows()[160:]), model
    ).collect():
        assert (row.score < 0.3) == bool(row.doc_id % 2)
        if row.doc_id % 2:
            assert np.argmax(row.attention) == row.doc_id // 2 % N_PASSAGES


def test_training_is_independent_of_row_order_and_partitioning(spark, labels, model):
    retrained = quality.fit_quality_model(
        make_documents_df(spark, corrupted_rows()[::-1]).repartition(7), labels
    )
    assert all(
        np.array_equal(retrained.weights[name], model.weights[name])
        for name in model.weights
    )


def test_training_sample_respects_row_count_and_text_size_limits(spark, labels):
    docs = make_documents_df(spark, corrupted_rows())
    assert quality._sample_training_documents(docs, labels, 30, 10**9).count() == 30
    sample_df = quality._sample_training_documents(docs, labels, 30, 20_000)
    assert 15_000 < sample_df.agg(F.sum(length("text"))).first()[0] <= 20_000


def test_edge_case_row_scores_depend_only_on_text(odd_docs, model):
    scores = [
        (i, model.judge(quality.encode_passages(text or ""))[0])
        for i, text in edge_case_rows()
    ]
    assert all(0 <= score <= 1 for _, score in scores)
    assert_rows_equal(quality.score_quality(odd_docs, model).drop("attention"), scores)
    filtered_df = quality.drop_low_quality_documents(odd_docs, model, 0.3)
    assert filtered_df.dtypes == odd_docs.dtypes
    assert_rows_equal(
        filtered_df.select("doc_id"), [(i,) for i, score in scores if score >= 0.3]
    )


def test_scores_default_to_one_half_without_training_data(odd_docs, no_docs, labels):
    untrained_model = quality.fit_quality_model(no_docs, labels)
    assert_rows_equal(
        quality.score_quality(odd_docs, untrained_model).select("score").distinct(),
        [(0.5,)],
    )
    assert quality.score_quality(no_docs, untrained_model).isEmpty()


def test_held_out_predictions_are_accurate_without_label_leakage(
    spark, corpus_folder, tmp_path
):
    labels_df = read_table(spark, corpus_folder, "labels")
    flipped_label = when(
        quality.is_held_out(labels_df.doc_id), 1 - labels_df.quality
    ).otherwise(labels_df.quality)
    labels_df.withColumn("quality", flipped_label).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    (tmp_path / "documents.parquet").symlink_to(f"{corpus_folder}/documents.parquet")
    scored_df = queries.quality_scores(spark, corpus_folder)
    assert_rows_equal(queries.quality_scores(spark, str(tmp_path)), scored_df)
    rows = scored_df.join(labels_df, "doc_id").collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in rows
    )
    assert (
        np.mean([row.predicted == row.quality for row in rows if row.held_out]) > 0.97
    )
