"""A byte-level BPE tokenizer file, taken apart into splitting, merging and decoding."""

from __future__ import annotations

import codecs
import functools
import json
import os
import re
import struct
from collections.abc import Callable, Iterable
from itertools import chain
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from marginbook.llm.tasks import iter_slices

# Token ids are packed as little-endian unsigned 32-bit integers.
ID_TYPE = np.dtype("<u4")

# Split patterns for byte-level BPE and for BPE with an end-of-word suffix, which drops whitespace.
_SPACE_KEEPING_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
_SPACE_DROPPING_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"

# Unicode whitespace. Neither pattern extends a match from non-whitespace into whitespace.
_SPACES = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_SPACED_WORD = re.compile(f"[{_SPACES}]*+[^{_SPACES}]+|[{_SPACES}]+")

# Latin, basic Cyrillic, punctuation and CJK ideographs are safe for the regex fast path: they never
# compose, and their category and case are the same in every Unicode version. Words with any other
# character fall back to the tokenizers library.
_UNSAFE_CHAR = re.compile(
    "[^\t\n\r -~\xa1-\u024f\u0400-\u045f\u2010-\u2027\u4e00-\u9fa5]"
)

# Delimiter for concatenated words. It never occurs in a word that takes the fast path.
_WORD_MARKER = "\0"

# Approximate input size per slice. Encoding needs over ten times the memory of its input.
ENCODING_SLICE_BYTES = 4 << 20

# Maximum words or pre-tokens converted to Python objects at once, regardless of text length.
_STRING_BATCH_SIZE = 4096

_PRETOKENS_TYPE = pa.large_list(pa.large_string())

# Byte-level vocabularies map printable bytes to themselves and the rest to U+0100 onwards.
_NON_PRINTABLE_BYTES = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
_BYTE_TO_SYMBOL = {
    byte: 0x100 + index for index, byte in enumerate(_NON_PRINTABLE_BYTES)
}
_SYMBOLS = "".join(map(chr, range(256))).translate(_BYTE_TO_SYMBOL)
_SYMBOL_TO_BYTE = {symbol: byte for byte, symbol in _BYTE_TO_SYMBOL.items()}


class MemoCache(dict):
    """A memoization cache for short string keys that is cleared when full."""

    MAX_ENTRIES = 300_000
    MAX_KEY_LENGTH = 48

    def __init__(self, function: Callable[[str], object]) -> None:
        super().__init__()
        self._function = function

    def __missing__(self, key: str):
        value = self._function(key)
        if len(key) <= self.MAX_KEY_LENGTH:
            if len(self) >= self.MAX_ENTRIES:
                self.clear()
            self[key] = value
        return value


class ArrayMemoCache:
    """An LRU cache for a vectorized function, limited to ``MAX_BYTES``.

    The function maps a string array to a binary array. Keys and values are stored in Arrow
    arrays, which use a fraction of the memory of a dict.
    """

    MAX_BYTES = 8 << 20
    _SCHEMA = pa.schema({"key": pa.large_string(), "value": pa.large_binary()})
    _OFFSET_BYTES = 16

    def __init__(self, function: Callable[[pa.Array], pa.Array]) -> None:
        self._function = function
        self._entries = pa.record_batch([[], []], schema=self._SCHEMA)

    def __call__(self, keys: pa.Array) -> pa.Array:
        """Return the value for each key, computing any cache misses. Keys must be distinct."""
        entries = self._entries
        key_indices = pc.index_in(entries["key"], keys)
        hits = key_indices.drop_null().to_numpy()
        misses = np.delete(np.arange(len(keys)), hits)
        chunks = entries["value"].filter(key_indices.is_valid()), self._function(
            keys.take(misses)
        )
        values = pa.concat_arrays(chunks).take(np.concatenate([hits, misses]).argsort())
        latest = self._fitting(
            pa.record_batch([keys, values], schema=self._SCHEMA), self.MAX_BYTES
        )
        older = self._fitting(
            entries.filter(key_indices.is_null()), self.MAX_BYTES - latest.nbytes
        )
        self._entries = pa.concat_batches([latest, older])
        return values

    def _fitting(self, entries: pa.RecordBatch, max_bytes: int) -> pa.RecordBatch:
        sizes = sum(pc.binary_length(column).to_numpy() for column in entries.columns)
        return entries.slice(
            0, (sizes + self._OFFSET_BYTES).cumsum().searchsorted(max_bytes, "right")
        )


def _apply_in_batches(
    function: Callable[[pa.Array], pa.Array], strings: pa.Array, kind: pa.DataType
) -> pa.Array:
    """Apply a function to a string array in batches and concatenate the results."""
    starts = range(0, len(strings), _STRING_BATCH_SIZE)
    chunks = [function(strings.slice(start, _STRING_BATCH_SIZE)) for start in starts]
    return pa.chunked_array(chunks, kind).combine_chunks()


class WordBatch(NamedTuple):
    """A batch of texts as a dictionary-encoded sequence of words with their leading whitespace.

    Pre-tokens and special tokens never span words, so each distinct word is split only once.

    Attributes:
        distinct: The distinct words.
        indices: The index into ``distinct`` of each word in the sequence.
        bounds: The start offset of each text in the sequence, followed by the final end offset.
    """

    distinct: pa.Array
    indices: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> WordBatch:
        """Split non-null texts before each space or line feed not preceded by whitespace."""
        _, text_offsets, buffer = (
            pa.concat_arrays([texts]).cast(pa.large_string()).buffers()
        )
        text_offsets = np.frombuffer(text_offsets, np.int64)[: len(texts) + 1]
        data = np.frombuffer(buffer, np.uint8)[: text_offsets[-1]]
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = ((data[1:] == 0x20) | (data[1:] == 0x0A)) & (
            data[:-1] > 0x20
        )
        # All non-ASCII whitespace characters start with one of these UTF-8 lead bytes.
        is_boundary[2:] &= data[:-1] != 0xC2
        is_boundary[3:] &= (data[:-2] < 0xE1) | (data[:-2] > 0xE3)
        is_boundary[text_offsets] = True
        offsets = np.flatnonzero(is_boundary)
        words = pa.LargeStringArray.from_buffers(
            len(offsets) - 1, pa.py_buffer(offsets), buffer
        )
        encoded = words.dictionary_encode()
        return cls(
            encoded.dictionary,
            encoded.indices.to_numpy(),
            offsets.searchsorted(text_offsets),
        )

    def totals(self, word_values: np.ndarray) -> np.ndarray:
        """Sum values over the words of each text, given one value per distinct word."""
        prefix_sums = np.concatenate([[0], word_values[self.indices]])
        return np.diff(prefix_sums.cumsum(out=prefix_sums)[self.bounds])


def _extract_settings(definition: str) -> dict:
    """Parse tokenizer JSON, dropping the vocab and merges, which only the library needs."""
    spec = json.loads(definition)
    return spec | {"model": spec["model"] | {"vocab": None, "merges": None}}


def _get_pipeline_steps(component: dict | None, steps_key: str) -> list[dict]:
    return [] if component is None else component.get(steps_key, [component])


def _get_split_pattern(spec: dict) -> str:
    """Return the tokenizer's split pattern, rejecting settings that would give inexact results."""
    *splits, last_step = _get_pipeline_steps(
        spec["pre_tokenizer"], "pretokenizers"
    ) or [{}]
    expected_split = {
        "pattern": {"Regex": _SPACE_DROPPING_PATTERN},
        "behavior": "Removed",
        "invert": True,
    }
    drops_spaces = splits == [{"type": "Split", **expected_split}]
    allowed_normalizers = [{"type": "NFC"}, {"type": "Lowercase"}]
    if drops_spaces:
        allowed_normalizers.append(
            {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}
        )
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "ignore_merges",
        "unk_token",
    )
    unsupported_flags = ("single_word", "lstrip", "rstrip", "normalized")
    is_supported = (
        spec["model"].get("type") == "BPE"
        and not any(map(spec["model"].get, unsupported_options))
        and (last_step.get("type"), last_step.get("add_prefix_space"))
        == ("ByteLevel", False)
        and (not splits if last_step.get("use_regex", True) else drops_spaces)
        and all(
            step in allowed_normalizers
            for step in _get_pipeline_steps(spec["normalizer"], "normalizers")
        )
        and not any(
            token[flag] for token in spec["added_tokens"] for flag in unsupported_flags
        )
        and all(
            token["content"].split() == [token["content"]]
            for token in spec["added_tokens"]
        )
    )
    if not is_supported:
        raise ValueError(
            "only plain byte-level BPE files, with or without word ends, can be used"
        )
    return _SPACE_DROPPING_PATTERN if drops_spaces else _SPACE_KEEPING_PATTERN


class Vocabulary:
    """A tokenizer's individual steps, which together match the tokenizers library exactly."""

    def __init__(self, definition: str) -> None:
        spec = _extract_settings(definition)
        self._pattern = regex.compile(_get_split_pattern(spec))
        self._lowers = {"type": "Lowercase"} in _get_pipeline_steps(
            spec["normalizer"], "normalizers"
        )
        self._word_end = spec["model"].get("end_of_word_suffix") or ""
        self._library = Tokenizer.from_str(definition)
        self._model = self._library.model
        self.specials = {
            token["content"]: token["id"] for token in spec["added_tokens"]
        }
        special_patterns = list(
            map(re.escape, sorted(self.specials, key=len, reverse=True))
        )
        self._special = re.compile(f"({'|'.join(special_patterns) or '(?!)'})")
        self._needs_care = re.compile(
            "|".join([_UNSAFE_CHAR.pattern, *special_patterns])
        )
        self._packed = MemoCache(self._pack)
        self._recent = ArrayMemoCache(
            lambda keys: _apply_in_batches(self._pack_each, keys, pa.large_binary())
        )

    @functools.cached_property
    def tokens(self) -> np.ndarray:
        """Token strings indexed by id, with None for unassigned ids."""
        size = max(self._library.get_vocab().values()) + 1
        return np.array(list(map(self._library.id_to_token, range(size))), object)

    def pretokens(self, text: str) -> list[str]:
        """Split text into normalised pre-tokens, which BPE merges never cross.

        Each special token is a separate pre-token.
        """
        if not self._needs_care.search(text):
            return self._split_settled(text)
        pieces = []
        for index, part in enumerate(self._special.split(text)):
            if index % 2:
                pieces.append(part)
            else:
                pieces += chain.from_iterable(
                    map(self._split_word, _SPACED_WORD.findall(part))
                )
        return pieces

    def merge(self, piece: str, ends_word: bool = True) -> list[int]:
        """Apply BPE merges to a whole or partial pre-token and return the token ids.

        Bytes of incomplete UTF-8 characters are represented as surrogate escapes.
        """
        symbols, _ = codecs.charmap_decode(
            piece.encode("utf-8", "surrogateescape"), None, _SYMBOLS
        )
        model = self._model if ends_word else self._open_model
        return [token.id for token in model.tokenize(symbols)]

    def spell(self, ids: Iterable[int]) -> str:
        """Reconstruct the string that ``merge`` encoded as these ids."""
        symbols = "".join(
            self.tokens[token_id].removesuffix(self._word_end) for token_id in ids
        )
        return (
            symbols.translate(_SYMBOL_TO_BYTE)
            .encode("latin-1")
            .decode(errors="surrogateescape")
        )

    def pack(self, pretokens: Iterable[str]) -> bytes:
        """Encode whole pre-tokens and concatenate their packed token ids."""
        return b"".join(map(self._packed.__getitem__, pretokens))

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        """Encode each text as token ids without adding special tokens, truncating or padding."""
        words = WordBatch.of(texts)
        _, offsets, buffer = (
            self._pack_words(words.distinct).take(words.indices).buffers()
        )
        bounds = np.frombuffer(offsets, np.int64)[words.bounds] // ID_TYPE.itemsize
        return np.split(np.frombuffer(buffer, ID_TYPE, bounds[-1]), bounds[1:-1])

    def encode_in_slices(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Yield the results of ``encode``, with memory use independent of the number of texts."""
        for batch in iter_slices(texts, ENCODING_SLICE_BYTES):
            yield from self.encode(batch)
            pa.default_memory_pool().release_unused()

    def decode(self, ids: np.ndarray) -> str:
        """Decode token ids to text, keeping special tokens and skipping unknown ids."""
        valid_ids = ids[(ids >= 0) & (ids < len(self.tokens))]
        if self._library.decoder is None:
            return " ".join(filter(None, self.tokens[valid_ids].tolist()))
        return self._library.decode(valid_ids.tolist(), skip_special_tokens=False)

    @functools.cached_property
    def _open_model(self):
        """The BPE model without its end-of-word suffix, for pieces that do not end a word."""
        if not self._word_end:
            return self._model
        model = Tokenizer.from_str(self._library.to_str()).model
        model.end_of_word_suffix = None
        return model

    def _pack_each(self, pretokens: pa.Array) -> pa.Array:
        strings = pretokens.to_numpy(zero_copy_only=False)
        return pa.array(map(self._pack, strings), pa.large_binary())

    def _pack_words(self, words: pa.Array) -> pa.Array:
        """Return each word's packed ids. Case and punctuation variants share pre-tokens."""
        pretokens = _apply_in_batches(self._split_words, words, _PRETOKENS_TYPE)
        encoded = pretokens.values.dictionary_encode()
        packed = self._recent(encoded.dictionary).take(encoded.indices)
        packed_by_word = pa.LargeListArray.from_arrays(pretokens.offsets, packed)
        return pc.binary_join(packed_by_word, pa.scalar(b"", packed.type))

    def _split_each(self, words: np.ndarray) -> pa.Array:
        return pa.array(map(self.pretokens, words), _PRETOKENS_TYPE)

    def _split_words(self, words: pa.Array) -> pa.Array:
        """Pre-tokenize each word. If whitespace is dropped, split fast-path words in one pass."""
        strings = words.to_numpy(zero_copy_only=False)
        if self._pattern.pattern != _SPACE_DROPPING_PATTERN:
            return self._split_each(strings)
        needs_fallback = pc.match_substring_regex(words, self._needs_care.pattern)
        fallback_mask = needs_fallback.to_numpy(zero_copy_only=False)
        joined_text = f" {_WORD_MARKER} ".join([*strings[~fallback_mask], ""])
        pieces = pa.array(self._split_settled(joined_text), pa.large_string())
        is_marker = pc.equal(pieces, _WORD_MARKER).to_numpy(zero_copy_only=False)
        offsets = np.append(0, np.cumsum(~is_marker)[is_marker])
        fast_splits = pa.LargeListArray.from_arrays(offsets, pieces.filter(~is_marker))
        all_splits = pa.concat_arrays(
            [fast_splits, self._split_each(strings[fallback_mask])]
        )
        return all_splits.take(fallback_mask.argsort(kind="stable").argsort())

    def _split_settled(self, text: str) -> list[str]:
        return self._pattern.findall(
            text.lower() if self._lowers else text, concurrent=False
        )

    def _split_word(self, word: str) -> list[str]:
        if not _UNSAFE_CHAR.search(word):
            return self._split_settled(word)
        if self._library.normalizer is not None:
            word = self._library.normalizer.normalize_str(word)
        pieces = self._library.pre_tokenizer.pre_tokenize_str(word)
        return [word[start:end] for _, (start, end) in pieces]

    def _pack(self, pretoken: str) -> bytes:
        ids = (
            [self.specials[pretoken]]
            if pretoken in self.specials
            else self.merge(pretoken)
        )
        return struct.pack(f"<{len(ids)}I", *ids)


@functools.lru_cache(maxsize=1)
def _loaded(definition: str) -> Vocabulary:
    return Vocabulary(definition)


def get_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in ``directory``, which defaults to $TOKENIZER_DIR."""
    return str(Path(directory or os.environ["TOKENIZER_DIR"]) / name)


def broadcast_vocabulary(spark: SparkSession, path: str) -> Callable[[], Vocabulary]:
    """Return a vocabulary loader for use in tasks. Each worker loads the vocabulary once.

    The tokenizer file is broadcast, so it only needs to exist on the driver.
    """
    text = Path(path).read_text(encoding="utf-8")
    _loaded(text)
    definition = spark.sparkContext.broadcast(text)
    return lambda: _loaded(definition.value)
