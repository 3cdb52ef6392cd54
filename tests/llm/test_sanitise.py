"""Tests for pattern-based PII detection, statistical quasi-identifier detection and masking.

All names, addresses and numbers in this module are synthetic.
"""

from __future__ import annotations

import hashlib
import math
import random
import re

from pyspark.sql.functions import col, concat, inline, length, lit

from marginbook.llm import queries, sanitise
from marginbook.llm.entities import EntityKind, find_entities
from marginbook.llm.sanitise import SanitisationPolicy, sanitise_documents
from marginbook.llm.spans import replace_spans
from tests.llm.corpora import (
    make_documents_df,
    edge_case_rows,
    random_text,
    read_sample_documents,
)
from tests.support import assert_rows_equal, make_df

REFERENCE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([ -]?[0-9])+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}


def is_valid(kind: str, value: str) -> bool:
    digits = [int(digit) for digit in re.findall("[0-9]", value)][::-1]
    if kind == "ip":
        return all(int(octet) <= 255 for octet in value.split("."))
    if kind == "card":
        luhn_sum = sum(digits[::2]) + sum(
            sum(divmod(2 * digit, 10)) for digit in digits[1::2]
        )
        return 16 <= len(digits) <= 19 and luhn_sum % 10 == 0
    return kind == "email" or 8 <= len(digits) <= 15


def reference_spans(text: str) -> list[tuple]:
    return [
        (kind, *match.span())
        for kind, pattern in REFERENCE_PATTERNS.items()
        for match in re.finditer(pattern, text)
        if is_valid(kind, match[0])
    ]


def quasi_identifier_rows() -> list[tuple]:
    """Build texts where an email address co-occurs with a rare surname and town, plus texts without it."""
    with_email = [
        f"{random_text(n, 5)} Ask Quorble of Xyton at jq@example.org" for n in range(6)
    ]
    without_email = [
        f"{random_text(n, 8)} ask of quiet people at home" for n in range(10, 103)
    ]
    return list(enumerate([*with_email, "Quorble wrote nothing down", *without_email]))


def test_entities_match_reference_patterns(spark):
    fragments = [
        *(
            "a@b.co",
            "_x@y.z",
            "@",
            ".",
            "-",
            " ",
            "+",
            "(",
            "😀",
            "é",
            "\n",
            "7",
            "0255",
            "256",
        ),
        *(
            "1.2.3.4",
            "10.0.0",
            "4111 1111 1111 1111",
            "4111-1111-1111-1112",
            "+1 (202) 555-0100",
        ),
    ]
    rng = random.Random(0)
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 14))) for _ in range(4000)]
    result_df = make_documents_df(spark, enumerate(texts)).select(
        "text", find_entities(col("text"))
    )
    for text, entities in result_df.collect():
        assert [(e.kind, e.start, e.end) for e in entities] == reference_spans(
            text
        ), text


def test_handles_long_character_runs_and_many_entities(spark):
    texts = ["a" * 500_000 + "@", "1 " * 200_000, "7" * 500_000, "x@y" + ".z" * 100_000]
    many_emails = "é a@b.co " * 20_000
    sanitised_df = sanitise_documents(
        make_documents_df(spark, enumerate([*texts, many_emails]))
    )
    assert_rows_equal(
        sanitised_df, list(enumerate([*texts[:3], "[EMAIL]", "é [EMAIL] " * 20_000]))
    )


def test_overlapping_and_nested_spans_are_fully_replaced(spark):
    spans = [(6, 9, "c"), (1, 3, "x"), (1, 5, "a"), (4, 7, "b"), (2, 4, "y")]
    schema = (
        "text string, spans array<struct<start: int, end: int, replacement: string>>"
    )
    df = make_df(spark, [("😀123456789", spans), ("same", [])], schema)
    assert_rows_equal(
        df.select(replace_spans(col("text"), col("spans"))), [("😀abc9",), ("same",)]
    )


def test_disclosure_is_mutual_information_over_information_content(spark):
    risks_df = sanitise.compute_disclosure_risks(
        make_documents_df(spark, quasi_identifier_rows())
    )
    information_content = math.log(100 / 6)
    expected = [
        (term, 6, n_term, 6, math.log(6 / n_term * 100 / 6) / information_content)
        for term, n_term in (("xyton", 6), ("quorble", 7), ("ask", 99))
    ]
    result_df = risks_df.filter("term IN ('xyton', 'quorble', 'ask')")
    assert_rows_equal(
        result_df.select("term", "n_entity", "n_term", "n_both", "disclosure"), expected
    )


def test_quasi_identifiers_are_generalised_when_safe_and_otherwise_redacted(
    spark, many_tasks
):
    rows = quasi_identifier_rows()
    docs = make_documents_df(spark, rows).withColumn("n_chars", length("text"))
    masked_email_rows = [
        (n, f"{random_text(n, 5)} Ask qu* of [REMOVED] at [EMAIL]") for n in range(6)
    ]
    masked_rows = [*masked_email_rows, (6, "qu* wrote nothing down")]
    expected = [(doc_id, text, len(text)) for doc_id, text in masked_rows + rows[7:]]
    assert_rows_equal(sanitise_documents(docs), expected)


def test_detects_quasi_identifiers_in_text_without_entities(spark):
    result_df = sanitise.find_personal_data(
        make_documents_df(spark, [*quasi_identifier_rows(), (100, "XYTON, xyton")])
    )
    spans_df = (
        result_df.filter("doc_id > 5").select("doc_id", inline("spans")).drop("kind")
    )
    assert_rows_equal(
        spans_df,
        [(6, 0, 7, "qu*"), (100, 0, 5, "[REMOVED]"), (100, 7, 12, "[REMOVED]")],
    )


def test_policy_supports_custom_entities_taxonomy_and_scope(spark):
    policy = SanitisationPolicy(
        kinds=(EntityKind("town", "Xyton"),),
        generalise=sanitise.make_taxonomy_generaliser(
            {"quorble": "somebody", "people": "somebody"}
        ),
        everywhere=True,
    )
    sanitised_df = sanitise_documents(
        make_documents_df(spark, quasi_identifier_rows()), policy
    )
    assert_rows_equal(
        sanitised_df.filter("doc_id = 6"), [(6, "somebody wrote nothing down")]
    )


def test_duplicate_texts_do_not_create_quasi_identifiers(spark):
    rows = [
        (n, "Quorble at jq@example.org" if n % 3 else random_text(n, 9))
        for n in range(30)
    ]
    result_df = sanitise.find_personal_data(make_documents_df(spark, rows))
    assert_rows_equal(
        result_df.select(inline("spans")), [("email", 11, 25, "[EMAIL]")] * 20
    )


def test_preserves_edge_case_rows_and_masks_only_pii(odd_docs):
    def append_suffix(suffix: str):
        return odd_docs.withColumn("text", concat("text", lit(suffix)))

    assert_rows_equal(sanitise_documents(odd_docs), odd_docs)
    assert sanitise.find_personal_data(odd_docs).filter(
        "size(spans) = 0"
    ).count() == len(edge_case_rows())
    sanitised_df = sanitise_documents(
        append_suffix(" at 10.0.0.1"), SanitisationPolicy(min_support=99)
    )
    assert_rows_equal(sanitised_df, append_suffix(" at [IP]"))


def test_empty_input_returns_empty_output(no_docs):
    assert sanitise_documents(no_docs).isEmpty()


def test_sample_corpus_spans_match_reference(spark, corpus_folder):
    rows_by_id = {
        row.doc_id: row for row in queries.personal_data(spark, corpus_folder).collect()
    }
    for doc_id, text in read_sample_documents(corpus_folder):
        spans = reference_spans(text)
        serialised_spans = ",".join(":".join(map(str, span)) for span in spans)
        counts = [sum(span[0] == kind for span in spans) for kind in REFERENCE_PATTERNS]
        assert rows_by_id[doc_id][1:6] == (
            *counts,
            hashlib.sha256(serialised_spans.encode()).hexdigest(),
        )
        assert rows_by_id[doc_id].spans.split(",term:")[0] == serialised_spans
