"""Tests that sequence packing preserves all tokens, keeps chunks contiguous and wastes little capacity."""

from __future__ import annotations

import itertools
import math
import random
import zlib
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from marginbook.llm import packing, queries
from marginbook.llm.vocabulary import ID_TYPE, get_tokenizer_path
from tests.llm.corpora import make_documents_df, edge_case_rows, read_sample_documents
from tests.support import assert_rows_equal, make_df


@pytest.fixture
def tokenizer() -> str:
    return get_tokenizer_path(queries.TRAINING_TOKENIZER)


def reference_chunks(
    tokenizer_path: str, rows: list[tuple], capacity: int
) -> list[tuple]:
    reference_tokenizer = Tokenizer.from_file(tokenizer_path)
    chunks = []
    for doc_id, text in rows:
        ids = [*reference_tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        for n, batch in enumerate(itertools.batched(ids, capacity)):
            chunks.append(
                (
                    doc_id,
                    n,
                    n * capacity,
                    len(batch),
                    np.array(batch, ID_TYPE).tobytes(),
                )
            )
    return chunks


def sequence_lengths(chunks: list) -> Counter:
    """Return each sequence's length, asserting that its chunks are contiguous from offset 0."""
    lengths = Counter()
    for chunk in sorted(chunks, key=lambda chunk: chunk.offset):
        assert chunk.offset == lengths[chunk.sequence_id]
        lengths[chunk.sequence_id] += chunk.length
    return lengths


@settings(max_examples=300)
@given(st.lists(st.integers(1, 30), min_size=1, max_size=9))
def test_finds_fullest_bin_containing_longest_chunk(lengths):
    length_counts, (*others, longest) = Counter(lengths), sorted(lengths)
    subsets = (itertools.combinations(others, n) for n in range(len(lengths)))
    totals = {longest + sum(subset) for subset in itertools.chain(*subsets)}
    pattern = packing.find_fullest_bin(length_counts, sorted(length_counts), 30)
    assert pattern <= length_counts and pattern[longest]
    assert sum(pattern.elements()) == max(total for total in totals if total <= 30)


def test_plan_for_billions_of_chunks_is_compact_and_assigns_each_once():
    rng = random.Random(0)
    length_counts = {
        length: rng.randrange(10**9) // length + 1 for length in range(1, 513)
    }
    plan = list(packing.plan_bins(length_counts, 512))
    assigned_counts = Counter()
    for pattern, repeats in plan:
        assigned_counts.update({length: n * repeats for length, n in pattern.items()})
    assert assigned_counts == length_counts and len(plan) < 2000
    assert (
        sum(repeats for _, repeats in plan)
        < 1.001 * sum(map(math.prod, length_counts.items())) / 512
    )


def test_edge_case_rows_are_packed_without_token_loss(odd_docs, tokenizer, many_tasks):
    packed_df = packing.pack_documents(odd_docs, tokenizer, capacity=128)
    chunks = packed_df.collect()
    assert_rows_equal(
        [chunk[:5] for chunk in chunks],
        reference_chunks(tokenizer, edge_case_rows(), 128),
    )
    assert max(sequence_lengths(chunks).values()) == 128
    sequences = {
        row.sequence_id: row.ids
        for row in packing.assemble_sequences(packed_df).collect()
    }
    for chunk in chunks:
        assert sequences[chunk.sequence_id][4 * chunk.offset :].startswith(chunk.ids)


def test_splits_only_documents_exceeding_capacity(spark, tokenizer):
    chunks_df = packing.chunk_documents(
        make_documents_df(spark, [(1, "a " * 7), (2, "a " * 8)]), tokenizer, 8
    )
    assert_rows_equal(chunks_df.drop("ids"), [(1, 0, 0, 8), (2, 0, 0, 8), (2, 1, 8, 1)])


def test_rejects_oversized_and_null_length_chunks(spark):
    chunks_df = make_df(
        spark, [(1, 0, 9), (2, 0, None)], "doc_id long, piece int, length long"
    )
    with pytest.raises(ValueError, match="2 pieces"):
        packing.pack_pieces(chunks_df, 8)


def test_empty_input_produces_no_sequences(no_docs, tokenizer):
    assert packing.assemble_sequences(
        packing.pack_documents(no_docs, tokenizer)
    ).isEmpty()


def test_sample_corpus_packs_into_minimum_number_of_sequences(
    spark, corpus_folder, tokenizer
):
    chunks = queries.packed_sequences(spark, corpus_folder).collect()
    expected = reference_chunks(tokenizer, read_sample_documents(corpus_folder), 4096)
    assert_rows_equal(
        [c[:5] for c in chunks], [(*c[:4], zlib.crc32(c[4])) for c in expected]
    )
    lengths = sequence_lengths(chunks)
    assert max(lengths.values()) <= 4096
    assert len(lengths) == math.ceil(lengths.total() / 4096)
