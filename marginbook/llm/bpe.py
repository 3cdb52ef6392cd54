"""Distributed BPE encoding by tree concatenation, and decoding.

A long text is recursively split in half, ignoring word and character boundaries. The leaves are
encoded in separate tasks and then concatenated bottom-up along the same tree. Each concatenation
re-encodes a growing window around the split point until its outermost tokens match the originals.

The result is exact: a token sequence is the BPE encoding of its text if every adjacent pair is the
encoding of its own text, and each pair lies within the left side, the window or the right side.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_compact,
    col,
    collect_list,
    explode,
    lit,
    octet_length,
    sequence,
    sort_array,
    struct,
)

from marginbook.llm.corpus import sha256, select_texts
from marginbook.llm.tasks import map_rows
from marginbook.llm.vocabulary import ID_TYPE, Vocabulary, broadcast_vocabulary

LEAF_BYTES = 1 << 15

# Marks the end of a pre-token within a leaf. This byte never occurs in valid UTF-8.
_END_MARKER = b"\xff"
_END_MARKER_TEXT = _END_MARKER.decode(errors="surrogateescape")

_LEAF_KEY_SCHEMA = "doc_id long, digest string, place int"


def split_into_leaves(
    vocabulary: Vocabulary, text: str, leaf_bytes: int
) -> list[bytes]:
    """Recursively split the normalized text until each leaf is at most about ``leaf_bytes``."""
    delimited = _END_MARKER_TEXT.join([*vocabulary.pretokens(text), ""]).encode(
        errors="surrogateescape"
    )
    special_tokens = {token.encode() for token in vocabulary.specials}

    def split(chunk: bytes) -> list[bytes]:
        if len(chunk) <= leaf_bytes:
            return [chunk]
        mid = len(chunk) // 2
        start = chunk.rfind(_END_MARKER, 0, mid) + 1
        end = chunk.find(_END_MARKER, mid)
        # Never separate a pre-token's last byte from its end marker, or split a special token.
        if end == mid or (end > 0 and chunk[start:end] in special_tokens):
            mid = end + 1
        return split(chunk[:mid]) + split(chunk[mid:]) if mid < len(chunk) else [chunk]

    return split(delimited)


def encode_leaf(vocabulary: Vocabulary, leaf: bytes) -> list[bytes]:
    """Encode a leaf into segments of packed token ids.

    Concatenation can only change the first segment and the last, which holds an incomplete word.
    """
    *complete, incomplete = leaf.decode(errors="surrogateescape").split(
        _END_MARKER_TEXT
    )
    tail = np.array(vocabulary.merge(incomplete, ends_word=False), ID_TYPE).tobytes()
    return (
        [vocabulary.pack(complete[:1]), vocabulary.pack(complete[1:]), tail]
        if complete
        else [tail]
    )


def merge_at_boundary(
    vocabulary: Vocabulary, left: bytes, right: bytes, ends_word: bool
) -> bytes:
    """Merge the token ids of two adjacent, separately encoded parts of one pre-token."""
    if not left or not right:
        return left + right
    left_ids = np.frombuffer(left, ID_TYPE)
    right_ids = np.frombuffer(right, ID_TYPE)
    radius = 1
    while True:
        at_start = radius >= len(left_ids)
        at_end = radius >= len(right_ids)
        original = [*left_ids[-radius:].tolist(), *right_ids[:radius].tolist()]
        window = vocabulary.merge(vocabulary.spell(original), ends_word and at_end)
        if (at_start or window[0] == original[0]) and (
            at_end or window[-1] == original[-1]
        ):
            segments = left_ids[:-radius], np.array(window, ID_TYPE), right_ids[radius:]
            return b"".join(segment.tobytes() for segment in segments)
        radius *= 2


def concatenate_leaves(
    vocabulary: Vocabulary, leaves: Sequence[list[bytes]]
) -> list[bytes]:
    """Recursively concatenate encoded leaves into segments in the same format as a single leaf."""
    if len(leaves) == 1:
        return leaves[0]
    mid = len(leaves) // 2
    left = concatenate_leaves(vocabulary, leaves[:mid])
    right = concatenate_leaves(vocabulary, leaves[mid:])
    return [
        *left[:-1],
        merge_at_boundary(vocabulary, left[-1], right[0], len(right) > 1),
        *right[1:],
    ]


def encode_documents(
    docs: DataFrame,
    tokenizer: str,
    leaf_bytes: int = LEAF_BYTES,
    round_trip: bool = False,
) -> DataFrame:
    """Encode each text exactly as the tokenizers library does without adding special tokens.

    A text of up to ``leaf_bytes`` is a single leaf and is encoded in its input partition. Only
    longer texts are shuffled, and no aggregated row holds more than the token ids of one text.

    Returns:
        One row per input row, including duplicate rows and null ids, with ``doc_id``, ``ids`` and,
        if ``round_trip`` is set, the ``decoded`` text. Null or empty text produces no token ids.
        Other columns are ignored, and empty input produces an empty result.
    """
    if leaf_bytes < 2:
        raise ValueError("a leaf must hold at least two bytes")
    get_vocab = broadcast_vocabulary(docs.sparkSession, tokenizer)
    schema = "doc_id long, ids array<int>" + (", decoded string" if round_trip else "")

    def build_row(doc_id: int | None, ids: np.ndarray) -> tuple:
        row = doc_id, ids.astype(np.int32)
        return (*row, get_vocab().decode(ids)) if round_trip else row

    def emit_row(doc_id: int | None, ids: np.ndarray) -> Iterator[tuple]:
        yield build_row(doc_id, ids)

    def split_document(doc_id: int | None, text: str, digest: str) -> Iterator[tuple]:
        for index, leaf in enumerate(split_into_leaves(get_vocab(), text, leaf_bytes)):
            yield doc_id, digest, index, leaf

    def encode(
        doc_id: int | None, digest: str, index: int, leaf: bytes, count: int
    ) -> Iterator:
        yield doc_id, digest, index, encode_leaf(get_vocab(), leaf), count

    def merge_leaves(
        doc_id: int | None, count: int, leaves: list[list[bytes]]
    ) -> Iterator[tuple]:
        ids = np.frombuffer(b"".join(concatenate_leaves(get_vocab(), leaves)), ID_TYPE)
        yield *build_row(doc_id, ids), count

    texts = select_texts(docs)
    is_long = octet_length("text") > leaf_bytes
    long_texts = texts.filter(is_long).withColumn("digest", sha256(col("text")))
    leaves = map_rows(long_texts, split_document, f"{_LEAF_KEY_SCHEMA}, leaf binary")
    # This shuffle distributes each text's leaves across tasks and deduplicates identical rows.
    leaf_counts = leaves.groupBy(*leaves.columns).count()
    encoded = map_rows(
        leaf_counts, encode, f"{_LEAF_KEY_SCHEMA}, parts array<binary>, copies long"
    )
    sorted_leaves = sort_array(collect_list(struct("place", "parts")))["parts"].alias(
        "leaves"
    )
    grouped = (
        encoded.groupBy("doc_id", "digest", "copies").agg(sorted_leaves).drop("digest")
    )
    merged = map_rows(grouped, merge_leaves, f"{schema}, copies long")
    short_encoded = map_rows(
        texts.filter(~is_long),
        emit_row,
        schema,
        lambda batch: get_vocab().encode_in_slices(batch),
    )
    long_encoded = merged.withColumn("copy", explode(sequence(lit(1), "copies")))
    return short_encoded.union(long_encoded.select(*short_encoded.columns))


def decode_documents(encoded: DataFrame, tokenizer: str) -> DataFrame:
    """Decode each row's ``ids`` to ``text`` as the tokenizers library does, keeping special tokens.

    Null and unknown ids are skipped, and a null array decodes to an empty string. Every row keeps
    its ``doc_id``, and other columns are ignored.
    """
    get_vocab = broadcast_vocabulary(encoded.sparkSession, tokenizer)

    def decode(doc_id: int | None, ids: list[int] | None) -> Iterator[tuple]:
        yield doc_id, get_vocab().decode(np.array(ids or [], np.int64))

    ids_df = encoded.select(
        col("doc_id").cast("long"), array_compact("ids").alias("ids")
    )
    return map_rows(ids_df, decode, "doc_id long, text string")
