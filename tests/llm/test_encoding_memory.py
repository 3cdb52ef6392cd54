"""Tests that encoding yields the same token IDs in bounded memory, even with many distinct words."""

from __future__ import annotations

import random
import string
import tracemalloc
from pathlib import Path

import pyarrow as pa

from marginbook.llm import vocabulary
from tests.llm.corpora import EDGE_CASE_TEXTS
from tests.llm.test_tokens import PARAMETRIZE_TOKENIZERS, reference_encode


def load_fresh_vocabulary(name: str) -> vocabulary.Vocabulary:
    return vocabulary.Vocabulary(
        Path(vocabulary.get_tokenizer_path(name)).read_text(encoding="utf-8")
    )


def rare_words(n_words: int) -> list[str]:
    # Synthetic words built from random letters.
    rng = random.Random(0)
    return [
        "".join(rng.choices(string.ascii_lowercase, k=6)) + "," for _ in range(n_words)
    ]


@PARAMETRIZE_TOKENIZERS
def test_python_memory_is_bounded_with_many_distinct_words(name):
    encoder = load_fresh_vocabulary(name)
    text = " ".join(rare_words(60_000))
    encoder.encode(pa.array(["first use"]))
    texts = pa.array([text])
    tracemalloc.start()
    try:
        (ids,) = encoder.encode(texts)
        retained_bytes, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert ids.tolist() == reference_encode(name, text)
    assert retained_bytes < 1 << 20 and peak_bytes < 4 << 20


@PARAMETRIZE_TOKENIZERS
def test_small_slices_and_cache_eviction_preserve_token_ids(name, monkeypatch):
    monkeypatch.setattr(vocabulary, "ENCODING_SLICE_BYTES", 500)
    monkeypatch.setattr(vocabulary.ArrayMemoCache, "MAX_BYTES", 3000)
    words = rare_words(300)
    texts = [
        "",
        *(" ".join(words[n : n + 30]) for n in range(0, 300, 5)),
        *EDGE_CASE_TEXTS,
        " ",
        "",
    ]
    encoded = load_fresh_vocabulary(name).encode_in_slices(pa.array(texts))
    assert [ids.tolist() for ids in encoded] == [
        reference_encode(name, text) for text in texts
    ]


def test_large_batch_keeps_only_one_slice_in_memory(monkeypatch):
    monkeypatch.setattr(vocabulary, "ENCODING_SLICE_BYTES", 10_000)
    encoder = load_fresh_vocabulary("word_bpe_49k.json")
    texts = pa.array(["one two three " * 100] * 1000)
    baseline_bytes = pa.total_allocated_bytes()
    allocated_bytes = [
        pa.total_allocated_bytes() - baseline_bytes
        for _ in encoder.encode_in_slices(texts)
    ]
    assert (
        len(allocated_bytes) == len(texts) and max(allocated_bytes) < texts.nbytes / 20
    )


def test_full_cache_evicts_least_recently_used_keys(monkeypatch):
    monkeypatch.setattr(vocabulary.ArrayMemoCache, "MAX_BYTES", 60)
    cache_misses = []

    def to_uppercase(keys: pa.Array) -> pa.Array:
        cache_misses.extend(keys.to_pylist())
        return pa.array([key.upper() for key in keys.to_pylist()], pa.large_binary())

    cache = vocabulary.ArrayMemoCache(to_uppercase)
    for keys in ["abc", "dc", "", "adc", "b", "vwxyz"]:
        result = cache(pa.array(list(keys), pa.large_string()))
        assert result.to_pylist() == [key.upper().encode() for key in keys]
    assert "".join(cache_misses) == "abcdbvwxyz"
