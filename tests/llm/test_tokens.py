"""Tests that token counting, encoding and decoding match the tokenizers library."""

from __future__ import annotations

import hashlib
import json
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from marginbook.llm import bpe, queries
from marginbook.llm.token_counts import count_tokens, find_single_token_strings
from marginbook.llm.vocabulary import ID_TYPE, MemoCache, Vocabulary, get_tokenizer_path
from tests.llm.corpora import EDGE_CASE_TEXTS, edge_case_rows, read_sample_documents
from tests.support import assert_rows_equal, make_df

PARAMETRIZE_TOKENIZERS = pytest.mark.parametrize(
    "name", ["byte_bpe_50k.json", "word_bpe_49k.json"]
)
FRAGMENTS = [
    *EDGE_CASE_TEXTS,
    " ",
    "\n",
    "'",
    "'ll",
    "aaaaaaa",
    "=" * 37,
    "international",
    "7",
]
TEXTS = st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=6), max_size=12).map(
    "".join
)


@cache
def load_tokenizers(name: str) -> tuple[Vocabulary, Tokenizer]:
    tokenizer_json = Path(get_tokenizer_path(name)).read_text(encoding="utf-8")
    return Vocabulary(tokenizer_json), Tokenizer.from_str(tokenizer_json)


def reference_encode(name: str, text: str | None) -> list[int]:
    return load_tokenizers(name)[1].encode(text or "", add_special_tokens=False).ids


def reference_decode(name: str, ids: list[int]) -> str:
    return load_tokenizers(name)[1].decode(ids, skip_special_tokens=False)


@PARAMETRIZE_TOKENIZERS
@settings(max_examples=300)
@given(text=TEXTS, leaf_bytes=st.integers(2, 40))
def test_concatenated_leaves_match_full_encoding_for_any_leaf_size(
    name, text, leaf_bytes
):
    vocabulary, _ = load_tokenizers(name)
    leaves = bpe.split_into_leaves(vocabulary, text, leaf_bytes)
    parts = bpe.concatenate_leaves(
        vocabulary, [bpe.encode_leaf(vocabulary, leaf) for leaf in leaves]
    )
    assert np.frombuffer(b"".join(parts), ID_TYPE).tolist() == reference_encode(
        name, text
    )


@PARAMETRIZE_TOKENIZERS
@settings(max_examples=300)
@given(texts=st.lists(TEXTS, min_size=2, max_size=4))
def test_batch_encoding_matches_per_text_encoding(name, texts):
    encoded = load_tokenizers(name)[0].encode(pa.array(texts).slice(1))
    assert [ids.tolist() for ids in encoded] == [
        reference_encode(name, text) for text in texts[1:]
    ]


@PARAMETRIZE_TOKENIZERS
def test_encoding_matches_reference_across_unicode_scripts(name):
    code_points = [
        *range(0x600),
        0x1680,
        *range(0x1FF0, 0x2070),
        *range(0x3000, 0xA000, 17),
    ]
    text = " ".join(
        f"a{char}{char}1{char}!{char} \n{char}\n\n" for char in map(chr, code_points)
    )
    assert load_tokenizers(name)[0].encode(pa.array([text]))[
        0
    ].tolist() == reference_encode(name, text)


@PARAMETRIZE_TOKENIZERS
def test_edge_case_token_counts_match_reference(odd_docs, name):
    counts_df = count_tokens(odd_docs, get_tokenizer_path(name)).drop("n_whole")
    expected = [
        (i, len((t or "").encode()), len(reference_encode(name, t)))
        for i, t in edge_case_rows()
    ]
    assert_rows_equal(counts_df, expected)


@PARAMETRIZE_TOKENIZERS
def test_edge_case_round_trip_matches_reference(odd_docs, name, many_tasks):
    encoded_df = bpe.encode_documents(
        odd_docs, get_tokenizer_path(name), leaf_bytes=64, round_trip=True
    )
    expected = [
        (doc_id, reference_encode(name, text)) for doc_id, text in edge_case_rows()
    ]
    assert_rows_equal(
        encoded_df,
        [(doc_id, ids, reference_decode(name, ids)) for doc_id, ids in expected],
    )


def test_byte_level_decoding_restores_every_text(spark, odd_docs):
    tokenizer_path = get_tokenizer_path("byte_bpe_50k.json")
    invalid_df = make_df(
        spark, [(7, None), (8, [64, None, -1, 10**6])], "doc_id long, ids array<int>"
    )
    encoded_df = bpe.encode_documents(odd_docs, tokenizer_path).union(invalid_df)
    expected = [(doc_id, text or "") for doc_id, text in edge_case_rows()]
    assert_rows_equal(
        bpe.decode_documents(encoded_df, tokenizer_path), [*expected, (7, ""), (8, "a")]
    )


def test_single_token_strings_exclude_entries_unreachable_by_merges():
    spec = json.loads(load_tokenizers("byte_bpe_50k.json")[1].to_str())
    spec["added_tokens"] = []
    spec["model"]["vocab"] = {"a": 0, "b": 1, "c": 2, "bc": 3, "ab": 4, "abc": 5}
    spec["model"]["merges"] = [["b", "c"], ["a", "b"], ["ab", "c"]]
    assert find_single_token_strings(Vocabulary(json.dumps(spec))) == {
        "a",
        "b",
        "c",
        "bc",
        "ab",
    }


@pytest.mark.parametrize(
    "texts", [[""], ["\0"], ["a \0 b", "", "it's\0. <|endoftext|> it 's"]]
)
def test_null_character_is_not_treated_as_end_of_word(texts):
    tokenizer_path = get_tokenizer_path("word_bpe_49k.json")
    expected = Tokenizer.from_file(tokenizer_path).encode_batch(
        texts, add_special_tokens=False
    )
    actual = Vocabulary(Path(tokenizer_path).read_text(encoding="utf-8")).encode(
        pa.array(texts)
    )
    assert [ids.tolist() for ids in actual] == [encoding.ids for encoding in expected]


def test_rejects_unsupported_tokenizer_config():
    spec = json.loads(load_tokenizers("byte_bpe_50k.json")[1].to_str())
    spec["pre_tokenizer"]["add_prefix_space"] = True
    with pytest.raises(ValueError, match="byte-level BPE"):
        Vocabulary(json.dumps(spec))


def test_memo_cache_respects_entry_and_key_length_limits(monkeypatch):
    monkeypatch.setattr(MemoCache, "MAX_ENTRIES", 10)
    length_cache = MemoCache(len)
    assert [length_cache["x" * n] for n in range(200)] == list(range(200))
    assert (
        len(length_cache) <= 10
        and max(length_cache.values()) <= MemoCache.MAX_KEY_LENGTH
    )


def test_empty_input_returns_empty_output(no_docs):
    tokenizer_path = get_tokenizer_path("word_bpe_49k.json")
    assert count_tokens(no_docs, tokenizer_path).isEmpty()
    assert bpe.decode_documents(
        bpe.encode_documents(no_docs, tokenizer_path), tokenizer_path
    ).isEmpty()


def test_sample_corpus_counts_and_encodings_match_reference(spark, corpus_folder):
    counts, digests = [], []
    for doc_id, text in read_sample_documents(corpus_folder):
        n_tokens = len(reference_encode(queries.COUNTING_TOKENIZER, text))
        counts.append((doc_id, len(text.encode()), n_tokens, n_tokens > 1024))
        ids = reference_encode(queries.TRAINING_TOKENIZER, text)
        hash_inputs = " ".join(map(str, ids)), reference_decode(
            queries.TRAINING_TOKENIZER, ids
        )
        digests.append(
            (
                doc_id,
                len(ids),
                *(hashlib.sha256(s.encode()).hexdigest() for s in hash_inputs),
            )
        )
    assert_rows_equal(
        queries.token_counts(spark, corpus_folder).drop("n_whole"), counts
    )
    assert_rows_equal(queries.token_round_trip(spark, corpus_folder), digests)
