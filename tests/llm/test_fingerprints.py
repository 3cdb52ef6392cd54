"""Tests that I-Match fingerprints depend only on the terms within the lexicon's IDF range."""

from __future__ import annotations

import math
import random
import re
from collections import Counter
from statistics import mean

from pyspark.sql.functions import col, lit

from marginbook.llm import queries
from marginbook.llm.fingerprints import (
    IMatchConfig,
    build_lexicon,
    fingerprint_documents,
    fingerprint_similarity,
)
from tests.llm.corpora import (
    make_documents_df,
    edge_case_rows,
    random_words,
    read_sample_documents,
)
from tests.support import assert_rows_equal, make_df

VOCABULARY = sorted(set(random_words(0, 6000)))


def sample_topic_words(seed: int) -> list[str]:
    return random.Random(seed).sample(VOCABULARY, 200)


def test_similarity_decreases_as_lexicon_terms_change(spark):
    corpus = make_documents_df(
        spark, [(n, " ".join(["the", *sample_topic_words(n)])) for n in range(200)]
    )
    words = sample_topic_words(0)
    other_words = sample_topic_words(1)
    variants = [
        words,
        ["the", "unheard,", *(word.upper() for word in reversed(words)), *words],
        words[:198] + other_words[:2],
        other_words,
        # A term subset survives a change this large only by chance, so average over 20 variants.
        *(words[start : start + 100] + other_words[:100] for start in range(0, 100, 5)),
    ]
    docs = make_documents_df(spark, enumerate(map(" ".join, variants)))
    fingerprints_df = fingerprint_documents(docs, build_lexicon(corpus)).orderBy(
        "doc_id"
    )
    original = lit(fingerprints_df.first().fingerprint)
    scores = [
        row[0]
        for row in fingerprints_df.select(
            fingerprint_similarity(col("fingerprint"), original)
        ).collect()
    ]
    assert scores[0] == scores[1] == 1
    assert 1 > scores[2] > 0.4 > mean(scores[4:]) > 0.03 > scores[3] == 0


def test_similarity_ignores_subsets_empty_on_both_sides(spark):
    pairs_df = make_df(
        spark, [("a:b::c:", "x:b:::"), ("a::", "a::")], "one string, other string"
    )
    assert_rows_equal(
        pairs_df.select(fingerprint_similarity(col("one"), col("other"))),
        [(1 / 3,), (1.0,)],
    )


def test_similarity_compares_only_parts_covered_by_both_fingerprints(spark):
    rows = [("a/001x:002y:009z", "b/001x:003y:004z"), ("a/", "a/"), ("a/", "b/001x")]
    pairs_df = make_df(spark, rows, "one string, other string")
    assert_rows_equal(
        pairs_df.select(fingerprint_similarity(col("one"), col("other"))),
        [(1 / 4,), (1.0,), (0.0,)],
    )


def test_half_term_overlap_is_detected_in_short_and_long_texts(spark):
    terms = [f"t{n}" for n in range(3000)]
    corpus = make_documents_df(spark, [(0, " ".join(terms))])
    lexicon = build_lexicon(corpus, IMatchConfig(min_idf=0, min_documents=1))
    rows = [
        (size, shift, " ".join(terms[shift * size // 2 :][:size]))
        for size in (8, 40, 200, 1000)
        for shift in range(3)
    ]
    docs = make_df(spark, rows, "size int, shift int, text string")
    fingerprints_df = fingerprint_documents(docs, lexicon, keys=("size", "shift"))
    originals_df = fingerprints_df.filter("shift = 0").selectExpr(
        "size", "fingerprint AS original"
    )
    score = fingerprint_similarity(col("fingerprint"), col("original"))
    result_df = fingerprints_df.join(originals_df, "size").select(
        "size", "shift", score > 0, score == 1
    )
    assert_rows_equal(
        result_df, [(size, shift, shift < 2, shift == 0) for size, shift, _ in rows]
    )


def test_edge_case_rows_share_fingerprints_only_for_equal_texts(odd_docs):
    fingerprints = fingerprint_documents(odd_docs).collect()
    assert_rows_equal(
        [row[:2] for row in fingerprints],
        [(i, len(text or "")) for i, text in edge_case_rows()],
    )
    n_distinct_texts = len({text or "" for _, text in edge_case_rows()})
    assert len({row.fingerprint for row in fingerprints}) == n_distinct_texts
    assert (
        len({(row.fingerprint, row.text_sha256) for row in fingerprints})
        == n_distinct_texts
    )


def test_empty_input_returns_empty_output(no_docs):
    assert fingerprint_documents(no_docs).isEmpty()


def test_sample_corpus_fingerprints_match_reference_term_sets(
    spark, corpus_folder, monkeypatch, configure
):
    rows = read_sample_documents(corpus_folder)
    terms = {doc_id: set(re.findall(r"[^\W_]+", text.lower())) for doc_id, text in rows}
    doc_freqs = Counter(term for doc_terms in terms.values() for term in doc_terms)
    lexicon = {
        term for term, n in doc_freqs.items() if 2 <= n <= math.floor(len(rows) / 10)
    }
    fingerprints = queries.document_fingerprints(spark, corpus_folder).collect()
    assert {row.doc_id: row.n_terms for row in fingerprints} == {
        i: len(t & lexicon) for i, t in terms.items()
    }
    term_set_signatures = {
        (frozenset(terms[row.doc_id] & lexicon), row.fingerprint)
        for row in fingerprints
        if row.n_terms
    }
    assert (
        len(term_set_signatures)
        == len(dict(term_set_signatures))
        == len({signature for _, signature in term_set_signatures})
    )

    monkeypatch.setattr("marginbook.llm.fingerprints.MAX_BROADCAST_TERMS", 0)
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    assert_rows_equal(queries.document_fingerprints(spark, corpus_folder), fingerprints)
