"""Queries that run each operator with production settings on a folder's ``documents`` table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col, concat_ws, crc32, size, transform

from marginbook.llm.attention import GatedAttention
from marginbook.llm.bpe import encode_documents
from marginbook.llm.corpus import read_table, sha256
from marginbook.llm.entities import PII_KINDS
from marginbook.llm.exact_dedup import find_exact_duplicates
from marginbook.llm.fingerprints import fingerprint_documents
from marginbook.llm.jaccard_join import group_near_duplicates
from marginbook.llm.licences import scan_licences
from marginbook.llm.packing import chunk_documents, pack_pieces
from marginbook.llm.quality import fit_quality_model, is_held_out, score_quality
from marginbook.llm.sanitise import TERM_KIND, find_personal_data
from marginbook.llm.token_counts import count_tokens
from marginbook.llm.vocabulary import get_tokenizer_path

COUNTING_TOKENIZER = "byte_bpe_50k.json"
TRAINING_TOKENIZER = "word_bpe_49k.json"
TOKEN_LIMIT = 1024
QUALITY_THRESHOLD = 0.3


def _read_documents(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "documents")


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count bytes and tokens per document, and flag documents that exceed the context limit."""
    counts = count_tokens(
        _read_documents(spark, folder), get_tokenizer_path(COUNTING_TOKENIZER)
    )
    over_limit = (col("n_tokens") > TOKEN_LIMIT).alias("over_limit")
    return counts.select("doc_id", "n_bytes", "n_tokens", over_limit, "n_whole")


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Count and locate the PII entities and quasi-identifying terms in each document."""

    def count_spans(kind: str) -> Column:
        matching_spans = F.filter("spans", lambda span: span["kind"] == kind)
        return size(matching_spans).cast("long").alias(f"n_{kind}")

    def format_spans(spans: Column) -> Column:
        formatted = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(formatted, ",")

    entities = F.filter("spans", lambda span: span["kind"] != TERM_KIND)
    return find_personal_data(_read_documents(spark, folder)).select(
        "doc_id",
        *(count_spans(kind.name) for kind in PII_KINDS),
        sha256(format_spans(entities)).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
        count_spans(TERM_KIND),
    )


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Compute an I-Match fingerprint for each document using a corpus-wide lexicon."""
    return fingerprint_documents(_read_documents(spark, folder))


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Group exact duplicates and mark the document to keep in each group."""
    return find_exact_duplicates(_read_documents(spark, folder))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Group documents whose five-word shingles have a Jaccard similarity of at least 0.8."""
    return group_near_duplicates(_read_documents(spark, folder)).drop("text_sha256")


def build_packing_plan(docs: DataFrame) -> DataFrame:
    """Assign each chunk to a training sequence, replacing its token ids with a checksum."""
    chunks = chunk_documents(docs, get_tokenizer_path(TRAINING_TOKENIZER))
    return pack_pieces(chunks.withColumn("ids_crc32", crc32("ids")).drop("ids"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all documents into as few training sequences as possible."""
    return build_packing_plan(_read_documents(spark, folder))


def stated_licences(spark: SparkSession, folder: str) -> DataFrame:
    """List the licences declared in each document and their most restrictive terms."""
    return scan_licences(_read_documents(spark, folder))


def train_quality_model(spark: SparkSession, folder: str) -> GatedAttention:
    """Train a model to predict ``labels.quality``, excluding held-out documents."""
    labels = read_table(spark, folder, "labels").filter(~is_held_out(col("doc_id")))
    return fit_quality_model(
        _read_documents(spark, folder), labels.selectExpr("doc_id", "quality AS label")
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's quality and flag the documents held out from training."""
    return score_quality(
        _read_documents(spark, folder), train_quality_model(spark, folder)
    ).select(
        "doc_id",
        is_held_out(col("doc_id")).alias("held_out"),
        "score",
        (col("score") >= QUALITY_THRESHOLD).cast("int").alias("predicted"),
        size("attention").alias("n_passages"),
    )


def token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Encode and decode each document, returning digests of its token ids and decoded text."""
    tokenizer = get_tokenizer_path(TRAINING_TOKENIZER)
    return encode_documents(
        _read_documents(spark, folder), tokenizer, round_trip=True
    ).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha256(array_join(col("ids").cast("array<string>"), " ")).alias("ids_sha256"),
        sha256(col("decoded")).alias("decoded_sha256"),
    )
