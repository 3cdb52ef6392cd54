"""64-bit hashing of words and word n-grams.

Text is split on ASCII whitespace, and only ASCII letters are lowercased for comparison.
"""

from __future__ import annotations

import functools

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from marginbook.llm.hashing import piece_hashes


def split_words(text: str) -> list[bytes]:
    """Split text into UTF-8 encoded words with ASCII letters lowercased."""
    return text.encode().lower().split()


def find_word_bounds(codes: np.ndarray) -> np.ndarray:
    """Return a (start, end) row for each word in an array of bytes or code points."""
    in_word = np.zeros(len(codes) + 2, bool)
    in_word[1:-1] = (codes != 0x20) & ((codes < 0x09) | (codes > 0x0D))
    return np.flatnonzero(in_word[1:] != in_word[:-1]).reshape(-1, 2)


def hash_words(text: str) -> np.ndarray:
    """Hash each word in a text."""
    words = split_words(text)
    return np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words)).view(
        np.int64
    )


def hash_words_batch(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated ``hash_words`` results and the offsets that delimit each text."""
    lowered = pc.ascii_lower(texts).cast(pa.large_binary())
    content = b" ".join(lowered.to_numpy(zero_copy_only=False))
    starts, ends = find_word_bounds(np.frombuffer(content, np.uint8)).T.copy()
    offsets = np.append(0, (pc.binary_length(lowered).to_numpy() + 1).cumsum())
    return piece_hashes(content, starts, ends), starts.searchsorted(offsets)


@functools.cache
def _position_multipliers(size: int) -> np.ndarray:
    multipliers = [
        xxh3_64_intdigest(b"", seed=position) | 1 for position in range(size)
    ]
    return np.array(multipliers, np.uint64).view(np.int64)


def hash_ngrams(word_hashes: np.ndarray, size: int) -> np.ndarray:
    """Return the hash of each n-gram of ``size`` words, indexed by start position."""
    if not 0 < size <= len(word_hashes):
        return word_hashes[:0]
    return np.correlate(word_hashes, _position_multipliers(size), "valid")
