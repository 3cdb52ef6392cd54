"""Small test corpora. All texts are synthetic."""

from __future__ import annotations

import random

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import make_df

# Column names that operators use internally, plus one that requires quoting.
CONFLICTING_COLUMN_NAMES = (
    *(
        "row",
        "digest",
        "key",
        "kept",
        "size",
        "node",
        "count",
        "length",
        "spans",
        "score",
        "ids",
    ),
    *(
        "term",
        "place",
        "seed",
        "start",
        "document",
        "text_sha256",
        "_word",
        "_bits",
        "a.b c",
    ),
)

EDGE_CASE_TEXTS = (
    "",
    " \t\n ",
    "one",
    "It's  THEY'LL we've 'd!!!'s\n\n\n  x \r\n",
    "a<|endoftext|>b <|startoftext|> <|ENDOFTEXT|><|endoftext|",
    "ΟΔΟΣ İstanbul Straße e\N{COMBINING ACUTE ACCENT}te\N{COMBINING ACUTE ACCENT} ½ ² 12,5",
    "漢字かな 한글 привет مرحبا 👩\N{ZERO WIDTH JOINER}💻🫨 \N{NO-BREAK SPACE}\x1c\x00\x85 end",
)


def random_words(seed: int, n_words: int) -> list[str]:
    """Generate random words with very few duplicates."""
    rng = random.Random(seed)
    syllables = [
        consonant + vowel for consonant in "bdfgklmnprstvz" for vowel in "aeiou"
    ]
    return [
        "".join(rng.choices(syllables, k=rng.randint(2, 4))) for _ in range(n_words)
    ]


def random_text(seed: int, n_words: int) -> str:
    """Generate a string of space-separated random words."""
    return " ".join(random_words(seed, n_words))


def apply_random_edits(words: list[str], seed: int, n_edits: int) -> list[str]:
    """Return a copy of ``words`` with random substitutions, deletions and insertions."""
    rng, result = random.Random(seed), list(words)
    for edit_index in range(n_edits):
        position = rng.randrange(len(result))
        n_deleted, n_inserted = rng.choice([(1, 1), (1, 0), (0, 1)])
        result[position : position + n_deleted] = [f"x{seed}y{edit_index}"] * n_inserted
    return result


def make_documents_df(spark: SparkSession, rows) -> DataFrame:
    """Create a multi-partition DataFrame from ``(doc_id, text)`` rows."""
    return make_df(spark, list(rows), "doc_id long, text string").repartition(3)


def with_conflicting_columns(docs: DataFrame) -> DataFrame:
    """Add the ``CONFLICTING_COLUMN_NAMES`` columns and an all-null ``lang`` column."""
    conflicting_cols = (lit(name).alias(name) for name in CONFLICTING_COLUMN_NAMES)
    return docs.select("*", lit(None).cast("string").alias("lang"), *conflicting_cols)


def edge_case_rows() -> list[tuple]:
    """Return edge-case ``(doc_id, text)`` rows.

    Covers null and extreme IDs; null, empty and very long texts; and duplicate rows and IDs.
    """
    duplicate_text = random_text(1, 70)
    return [
        *enumerate(EDGE_CASE_TEXTS, 100),
        (1, None),
        (2, duplicate_text),
        (2, duplicate_text),
        (3, random_text(3, 60)),
        (3, random_text(4, 60)),
        (None, random_text(5, 60)),
        (None, None),
        (-(2**63), random_text(6, 30_000)),
        (2**63 - 1, "ab" * 40_000),
    ]


def read_sample_documents(folder: str) -> list[tuple]:
    """Read ``(doc_id, text)`` rows from the sample documents table."""
    table = pq.read_table(f"{folder}/documents.parquet", columns=["doc_id", "text"])
    return [(row["doc_id"], row["text"]) for row in table.to_pylist()]


def run_reference_sql(folder: str, query: str) -> pa.Table:
    """Run a reference query in DuckDB against the sample documents table."""
    with duckdb.connect() as connection:
        connection.read_parquet(f"{folder}/documents.parquet").create_view("documents")
        return connection.sql(query).to_arrow_table()
