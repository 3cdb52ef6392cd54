"""Count tokens, skipping BPE merges for pre-tokens known to encode as a single token."""

from __future__ import annotations

import functools
from collections.abc import Iterator
from itertools import chain, filterfalse

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from marginbook.llm.corpus import select_texts
from marginbook.llm.tasks import map_rows
from marginbook.llm.vocabulary import (
    MemoCache,
    Vocabulary,
    WordBatch,
    broadcast_vocabulary,
)


def find_single_token_strings(vocabulary: Vocabulary) -> frozenset[str]:
    """Return the strings that encode to exactly one token on their own.

    Vocabulary membership is not sufficient, because the merge order may segment a string's bytes
    differently. Every entry is therefore verified once, before any document is read.
    """
    entries = (
        vocabulary.spell([index])
        for index, token in enumerate(vocabulary.tokens)
        if token is not None and token not in vocabulary.specials
    )
    verified = {entry for entry in entries if len(vocabulary.merge(entry)) == 1}
    return frozenset(verified.union(vocabulary.specials))


@functools.lru_cache(maxsize=1)
def _make_token_count_cache(vocabulary: Vocabulary) -> MemoCache:
    return MemoCache(lambda pretoken: len(vocabulary.merge(pretoken)))


def count_tokens(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Count the tokens in each text, matching the tokenizers library, without a shuffle.

    Pre-tokens verified to be single tokens count as one; only the rest go through BPE merging.

    Returns:
        One row per input row, including duplicates and null ids: ``doc_id``, ``n_bytes``,
        ``n_tokens``, and ``n_whole``, the number of tokens that needed no merging. All counts are
        zero for a null or empty text. Other columns are ignored, and empty input produces empty
        output.
    """
    get_vocab = broadcast_vocabulary(docs.sparkSession, tokenizer)
    single_tokens = docs.sparkSession.sparkContext.broadcast(
        find_single_token_strings(get_vocab())
    )

    def count_batch(texts: pa.Array) -> Iterator[tuple]:
        vocabulary = get_vocab()
        words = WordBatch.of(texts)
        is_single_token = single_tokens.value.__contains__
        merged_length = _make_token_count_cache(vocabulary).__getitem__

        def count_word_tokens(pretokens: list[str]) -> tuple[int, int]:
            to_merge = list(filterfalse(is_single_token, pretokens))
            return len(pretokens) - len(to_merge), sum(map(merged_length, to_merge))

        distinct_words = words.distinct.to_numpy(zero_copy_only=False)
        counts = chain.from_iterable(
            map(count_word_tokens, map(vocabulary.pretokens, distinct_words))
        )
        n_whole, n_merged = map(
            words.totals, np.fromiter(counts, np.int64).reshape(-1, 2).T
        )
        return zip(
            pc.binary_length(texts).to_numpy(), n_whole + n_merged, n_whole, strict=True
        )

    schema = "doc_id long, n_bytes long, n_tokens long, n_whole long"
    return map_rows(
        select_texts(docs),
        lambda doc_id, counts: [(doc_id, *counts)],
        schema,
        count_batch,
    )
