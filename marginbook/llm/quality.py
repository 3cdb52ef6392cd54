"""Score document quality with multiple-instance learning: bags of passages, labelled by document."""

from __future__ import annotations

import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    avg,
    broadcast,
    col,
    crc32,
    octet_length,
    xxhash64,
)

from marginbook.llm.attention import GatedAttention, TrainingConfig
from marginbook.llm.corpus import select_texts, text_or_empty
from marginbook.llm.tasks import map_rows, ship_library
from marginbook.llm.words import hash_ngrams, find_word_bounds, hash_words
from marginbook.storage.scratch import materialize, scratch_scope

PASSAGE_WORDS = 64

# Training sample limits: number of documents and total text size in bytes.
MAX_TRAINING_DOCUMENTS = 8_000
MAX_TRAINING_BYTES = 20 << 20

# ASCII character classes. Two extra classes cover the remaining ASCII and all non-ASCII bytes.
_CHARACTER_KINDS = (
    "aeiou",
    "bcdfghjklmnpqrstvwxyz",
    string.ascii_uppercase,
    string.digits,
    " ",
    "\t\n\r",
    ".",
    ",;:",
    "!?",
    "\"'()-",
)
_N_KINDS = len(_CHARACTER_KINDS) + 2
_WORD_BUCKETS = 64
_N_METRICS = 5
N_FEATURES = _N_KINDS**2 + _WORD_BUCKETS + _N_METRICS


def _build_byte_kind_table() -> np.ndarray:
    kinds = np.repeat(np.array([_N_KINDS - 2, _N_KINDS - 1], np.uint8), 128)
    for kind, chars in enumerate(_CHARACTER_KINDS):
        kinds[list(chars.encode())] = kind
    return kinds


_KIND_OF_BYTE = _build_byte_kind_table()


def _duplicate_mask(hashes: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking every occurrence of a value after its first."""
    is_duplicate = np.ones(len(hashes), bool)
    is_duplicate[np.unique(hashes, return_index=True)[1]] = False
    return is_duplicate


def _sqrt_histograms(
    passage_ids: np.ndarray, bin_ids: np.ndarray, n_bins: int, totals: np.ndarray
) -> np.ndarray:
    """Return a normalised histogram per passage, square-rooted to give rare bins more weight."""
    counts = np.bincount(passage_ids * n_bins + bin_ids, minlength=len(totals) * n_bins)
    return np.sqrt(counts.reshape(-1, n_bins) / np.maximum(totals, 1)[:, None])


def encode_passages(text: str) -> np.ndarray:
    """Split a text into evenly sized passages and return one feature vector per passage.

    Features are character-class bigrams, hashed word frequencies, and repetition and length
    metrics. A text with no words is treated as a single passage.
    """
    data = np.frombuffer(text.encode(), np.uint8)
    words = hash_words(text)
    n_passages = max(1, -(-len(words) // PASSAGE_WORDS))
    word_offsets = np.arange(n_passages + 1) * len(words) // n_passages
    byte_offsets = np.concatenate(
        [[0], find_word_bounds(data)[word_offsets[1:-1], 0], [len(data)]]
    )
    n_words = np.diff(word_offsets)
    n_bytes = np.diff(byte_offsets)
    word_passage_ids = np.arange(n_passages).repeat(n_words)
    byte_passage_ids = np.arange(n_passages).repeat(n_bytes)

    def word_fraction(mask: np.ndarray) -> np.ndarray:
        return np.bincount(
            word_passage_ids[: len(mask)], mask, n_passages
        ) / np.maximum(n_words, 1)

    kinds = _KIND_OF_BYTE[data]
    features = (
        _sqrt_histograms(
            byte_passage_ids[1:],
            kinds[:-1] * _N_KINDS + kinds[1:],
            _N_KINDS**2,
            n_bytes,
        ),
        _sqrt_histograms(
            word_passage_ids, words % _WORD_BUCKETS, _WORD_BUCKETS, n_words
        ),
        word_fraction(words[1:] == words[:-1]),
        word_fraction(_duplicate_mask(words + word_passage_ids)),
        word_fraction(_duplicate_mask(hash_ngrams(words, 4))),
        n_words / PASSAGE_WORDS,
        np.log1p(n_bytes / np.maximum(n_words, 1)) / 2,
    )
    return np.column_stack(features).astype(np.float32)


def is_held_out(doc_id: Column, folds: int = 5) -> Column:
    """Return whether a document is in the holdout set, one of ``folds`` hash-based folds."""
    return crc32(doc_id.cast("string").cast("binary")) % folds == 0


def _sample_training_documents(
    docs: DataFrame, labels: DataFrame, max_documents: int, max_bytes: int
) -> DataFrame:
    """Sample labelled texts in ``doc_id`` hash order until either limit is reached."""
    texts = select_texts(docs)
    valid_labels = labels.filter(col("label").between(0, 1))
    sampled_labels = (
        valid_labels.groupBy(col("doc_id").cast("long").alias("doc_id"))
        .agg(avg("label").alias("label"))
        .join(texts.select("doc_id"), "doc_id", "left_semi")
        .withColumn("draw", xxhash64("doc_id"))
        .orderBy("draw")
        .limit(max_documents)
    )
    labelled = texts.join(broadcast(sampled_labels), "doc_id").filter(
        octet_length("text") <= max_bytes
    )
    sample = materialize(
        labelled.groupBy("draw", "label").agg(F.max("text").alias("text")), "sample"
    )
    total_bytes = 0
    for id_hash, n_bytes in sorted(
        sample.select("draw", octet_length("text")).collect()
    ):
        total_bytes += n_bytes
        if total_bytes > max_bytes:
            return sample.filter(col("draw") < id_hash)
    return sample


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int = MAX_TRAINING_DOCUMENTS,
    max_bytes: int = MAX_TRAINING_BYTES,
    config: TrainingConfig | None = None,
) -> GatedAttention:
    """Train a quality model on ``labels``, which maps each ``doc_id`` to a ``label`` of 0 or 1.

    The network is fitted on a sample of whole documents, limited to ``max_documents`` and
    ``max_bytes`` of total text. The sample is independent of row order and partitioning. Null ids
    and null labels are skipped. For duplicate ids, labels are averaged and the lexicographically
    greatest text is used. With no labelled documents, the model scores every text as 0.5.
    """

    def encode(id_hash: int, label: float, text: str) -> Iterator[tuple]:
        yield id_hash, label, encode_passages(text).tobytes()

    with scratch_scope():
        sample = _sample_training_documents(docs, labels, max_documents, max_bytes)
        encoded = map_rows(sample, encode, "draw long, label double, bag binary")
        rows = sorted(encoded.collect())
    bags = [np.frombuffer(row.bag, np.float32).reshape(-1, N_FEATURES) for row in rows]
    targets = np.array([row.label for row in rows], np.float32)
    return GatedAttention.fit(bags, targets, N_FEATURES, config or TrainingConfig())


def score_quality(docs: DataFrame, model: GatedAttention) -> DataFrame:
    """Score each text independently using all of its passages, without a shuffle.

    Returns:
        One row per input row, including duplicates and null ids: ``doc_id``, the ``score`` for
        label 1 (from 0 to 1), and the ``attention`` weight of each passage. A null or empty text
        is scored as one empty passage. Other columns are ignored, and empty input produces empty
        output.
    """

    def score(doc_id: int | None, text: str) -> Iterator[tuple]:
        yield doc_id, *model.judge(encode_passages(text))

    return map_rows(
        select_texts(docs), score, "doc_id long, score double, attention array<float>"
    )


def drop_low_quality_documents(
    docs: DataFrame, model: GatedAttention, threshold: float
) -> DataFrame:
    """Keep rows whose ``score_quality`` score is at least ``threshold``, preserving all columns."""
    ship_library(docs.sparkSession)

    @arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        scores = (model.judge(encode_passages(text.as_py()))[0] for text in texts)
        return pa.array(scores, pa.float64())

    return docs.filter(score(text_or_empty()) >= threshold)
