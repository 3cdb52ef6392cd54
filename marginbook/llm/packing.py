"""Pack documents into training sequences with the minimum bin slack heuristic.

Chunks of equal length are interchangeable, so the packing plan is built from a histogram of chunk
lengths, which has at most ``capacity`` entries regardless of corpus size. The plan is therefore
global and independent of partitioning. See Fleszar and Hindi, "New heuristics for
one-dimensional bin-packing", Computers & Operations Research 29, 2002.
"""

from __future__ import annotations

from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, collect_list, sort_array, struct, when

from marginbook.llm.corpus import select_texts
from marginbook.llm.tasks import map_rows, workspace
from marginbook.llm.vocabulary import ID_TYPE, broadcast_vocabulary
from marginbook.operators.ordered import number_rows
from marginbook.storage.scratch import materialize

SEQUENCE_LENGTH = 4096
EOS_TOKEN_ID = 1


def find_fullest_bin(
    counts: Mapping[int, int], lengths: list[int], capacity: int
) -> Counter[int]:
    """Return the combination of available lengths that best fills a bin and includes the longest.

    Solves subset sum with a bitset: bit n of ``sums`` is set if a total of n is reachable. Lengths
    are added in descending order until the remaining capacity can be filled exactly, which saves
    short chunks for the bins that need them.
    """
    pattern = Counter({lengths[-1]: 1})
    free_space = capacity - lengths[-1]
    capacity_mask = (2 << free_space) - 1
    sums, history = 1, []
    for length in reversed(lengths[: bisect_right(lengths, free_space)]):
        for _ in range(counts[length] - pattern[length]):
            new_sums = (sums | sums << length) & capacity_mask
            if new_sums == sums:
                break
            history.append((length, sums))
            sums = new_sums
        if sums >> free_space:
            break
    total = sums.bit_length() - 1
    for length, prev_sums in reversed(history):
        if not prev_sums >> total & 1:
            pattern[length] += 1
            total -= length
    return pattern


def plan_bins(
    counts: Mapping[int, int], capacity: int
) -> Iterator[tuple[Counter[int], int]]:
    """Greedily pack all chunks, yielding each fullest bin pattern with its repeat count."""
    remaining, lengths = dict(counts), sorted(counts)
    while lengths:
        pattern = find_fullest_bin(remaining, lengths, capacity)
        repeats = min(
            remaining[length] // per_bin for length, per_bin in pattern.items()
        )
        yield pattern, repeats
        for length, per_bin in pattern.items():
            remaining[length] -= per_bin * repeats
            if not remaining[length]:
                lengths.remove(length)


def _plan_runs(counts: Mapping[int, int], capacity: int) -> np.ndarray:
    """Build the packing plan as a lookup table of runs over chunks sorted by length.

    A run is the set of equal-length chunks assigned to one bin pattern. Each row holds the run's
    first index in sort order, chunk length, first sequence id, offset, and chunks per sequence.
    """
    runs, sequence_id = [], 0
    for pattern, repeats in plan_bins(counts, capacity):
        offset = 0
        for length, per_bin in sorted(pattern.items(), reverse=True):
            runs.append((length, sequence_id, offset, per_bin, per_bin * repeats))
            offset += length * per_bin
        sequence_id += repeats
    table = np.array(sorted(runs), np.int64).reshape(-1, 5)
    return np.column_stack([table[:, -1].cumsum() - table[:, -1], table[:, :-1]])


def chunk_documents(
    docs: DataFrame,
    tokenizer: str,
    capacity: int = SEQUENCE_LENGTH,
    eos_id: int = EOS_TOKEN_ID,
) -> DataFrame:
    """Tokenize each text, append ``eos_id``, and split it only if it exceeds ``capacity``.

    Returns:
        One row per chunk: ``doc_id``, the zero-based chunk index ``piece``, the token offset
        ``start``, ``length``, and ``ids`` as little-endian 32-bit integers. A null or empty text
        produces one chunk containing only the EOS token. Duplicate rows and null ids are chunked
        like any other row, and other columns are ignored.
    """
    get_vocab = broadcast_vocabulary(docs.sparkSession, tokenizer)

    def split_into_chunks(doc_id: int | None, encoded: np.ndarray) -> Iterator[tuple]:
        ids = np.append(encoded, eos_id).astype(ID_TYPE)
        for chunk_index, start in enumerate(range(0, len(ids), capacity)):
            chunk = ids[start : start + capacity]
            yield doc_id, chunk_index, start, len(chunk), chunk.tobytes()

    schema = "doc_id long, piece int, start long, length long, ids binary"
    return map_rows(
        select_texts(docs),
        split_into_chunks,
        schema,
        lambda texts: get_vocab().encode_in_slices(texts),
    )


def pack_pieces(chunks: DataFrame, capacity: int = SEQUENCE_LENGTH) -> DataFrame:
    """Assign each chunk a ``sequence_id`` and an ``offset``, both zero-based and without gaps.

    ``chunks`` must have ``doc_id``, ``piece`` and a ``length`` from 1 to ``capacity``; other
    columns are preserved. Chunks of equal length are assigned in document order, duplicate rows
    each get their own slot, and empty input produces empty output.
    """
    with workspace(chunks.sparkSession, "packed") as save_result:
        rows = chunks.drop("sequence_id", "offset").select(
            struct("*").alias("row"), "length"
        )
        rows = materialize(rows, "pieces")
        valid_length = when(col("length").between(1, capacity), col("length"))
        counts = dict(rows.groupBy(valid_length).count().collect())
        if None in counts:
            raise ValueError(
                f"{counts[None]} pieces have no length from 1 to {capacity}"
            )
        runs = chunks.sparkSession.sparkContext.broadcast(_plan_runs(counts, capacity))

        @arrow_udf("struct<sequence_id: long, offset: long>")
        def assign_slot(ranks: pa.Array) -> pa.Array:
            indices = ranks.to_numpy() - 1
            run = runs.value[np.searchsorted(runs.value[:, 0], indices, "right") - 1]
            first_index, length, sequence_id, offset, per_bin = run.T
            bin_index, index_in_bin = np.divmod(indices - first_index, per_bin)
            columns = sequence_id + bin_index, offset + index_in_bin * length
            return pa.StructArray.from_arrays(columns, ["sequence_id", "offset"])

        ranked = number_rows(rows, ["length", "row.doc_id", "row.piece"], "rank")
        return save_result(
            ranked.withColumn("slot", assign_slot("rank")).select("row.*", "slot.*")
        )


def pack_documents(
    docs: DataFrame,
    tokenizer: str,
    capacity: int = SEQUENCE_LENGTH,
    eos_id: int = EOS_TOKEN_ID,
) -> DataFrame:
    """Split documents with ``chunk_documents`` and assign the chunks with ``pack_pieces``."""
    return pack_pieces(chunk_documents(docs, tokenizer, capacity, eos_id), capacity)


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return each ``sequence_id`` with its concatenated ``ids``, ``doc_ids`` and ``offsets``."""
    sorted_chunks = sort_array(collect_list(struct("offset", "doc_id", "ids")))
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_chunks.alias("pieces"))
        .selectExpr(
            "sequence_id",
            "aggregate(pieces.ids, X'', (so_far, ids) -> concat(so_far, ids)) AS ids",
            "pieces.doc_id AS doc_ids",
            "pieces.offset AS offsets",
        )
    )
