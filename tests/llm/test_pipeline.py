"""Tests that each corpus pipeline stage transforms the data and handles edge-case and empty input."""

from __future__ import annotations

from functools import partial

import corpus_pipeline
from marginbook.llm.corpus import read_table
from marginbook.storage.scratch import materialize
from tests.llm.corpora import read_sample_documents
from tests.llm.test_sanitise import reference_spans
from tests.support import make_df, sample_data


def stage_outputs(spark, docs, folder: str) -> list:
    outputs = [docs]
    for name, stage in corpus_pipeline.STAGES:
        outputs.append(materialize(stage(spark, outputs[-1], folder), name))
    assert all(output.dtypes == docs.dtypes for output in outputs[:-1])
    return outputs[1:]


def test_each_stage_applies_its_transformation(spark, corpus_folder, monkeypatch):
    stage_inputs = []

    def spy_stage(stage, spark, docs, folder):
        stage_inputs.append(dict(docs.select("doc_id", "text").collect()))
        return stage(spark, docs, folder)

    stages = [
        (name, partial(spy_stage, stage)) for name, stage in corpus_pipeline.STAGES
    ]
    monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
    chunks = corpus_pipeline.run(spark, corpus_folder).collect()
    _, high_quality, exact_deduped, near_deduped, masked = stage_inputs
    labels = read_table(spark, corpus_folder, "labels").collect()
    assert sum(
        (label.doc_id in high_quality) != label.quality for label in labels
    ) <= 0.01 * len(labels)
    assert exact_deduped == {
        i: text for text, i in {t: i for i, t in sorted(high_quality.items())}.items()
    }
    assert near_deduped.items() < exact_deduped.items()
    assert masked.keys() == near_deduped.keys() and masked != near_deduped
    for doc_id, text in masked.items():
        assert not reference_spans(text)
        assert (text == near_deduped[doc_id]) == (
            not reference_spans(near_deduped[doc_id])
        )
    assert {chunk.doc_id for chunk in chunks} == masked.keys()


def test_all_stages_handle_edge_case_rows(spark, odd_docs):
    folder = sample_data("sf0.001")
    labels = (
        read_table(spark, folder, "labels")
        .filter("quality = 1")
        .orderBy("doc_id")
        .head(2)
    )
    duplicate_text, null_id_text = (
        dict(read_sample_documents(folder))[label.doc_id] for label in labels
    )
    extra_docs = make_df(
        spark,
        [(50, duplicate_text), (50, duplicate_text), (None, null_id_text)],
        "doc_id long, text string",
    )
    chunks_df = stage_outputs(spark, odd_docs.unionByName(extra_docs, True), folder)[-1]
    assert chunks_df.filter("piece = 0 AND doc_id = 50").count() == 1
    assert not chunks_df.filter("doc_id IS NULL").isEmpty()


def test_all_stages_handle_empty_input(spark, no_docs):
    assert stage_outputs(spark, no_docs, sample_data("sf0.001"))[-1].isEmpty()
