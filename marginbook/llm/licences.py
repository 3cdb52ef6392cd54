"""Licence detection by matching sequences of legal sentences.

See German, Manabe and Inoue, "A sentence-matching method for automatic license identification of
source code files", ASE 2010.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    array_max,
    array_position,
    array_remove,
    col,
    concat,
    flatten,
    get,
    inline,
    lit,
    lower,
    map_from_arrays,
    regexp_extract_all,
    regexp_instr,
    regexp_replace,
    replace,
    size,
    sort_array,
    split,
    struct,
    transform,
    trim,
    when,
)

from marginbook.llm.corpus import select_texts
from marginbook.llm.licence_rules import CATALOGUE, CATEGORIES, Catalogue, LicenceRule
from marginbook.llm.spans import let

# Identifier for legal sentences that match no catalogue pattern.
UNKNOWN = "unknown"

# A single newline is not a sentence boundary, since licence texts are usually hard-wrapped.
_SENTENCE_END = r"[.!?](?=\s)(?<!\b[vV]\.)|\n[^\p{L}\p{N}\n]*+\n"


def normalise(sentence: Column) -> Column:
    """Strip punctuation, comment markers and line wrapping from a lowercase sentence.

    The British spelling "licence" is also converted to "license".
    """
    spaced = regexp_replace(sentence, r"(?<![0-9])\.|\.(?![0-9])", " ")
    words = trim(regexp_replace(spaced, r"[^\p{L}\p{N}.]+", " "))
    return replace(words, lit("licenc"), lit("licens"))


def _match_sentence(sentence: Column, catalogue: Catalogue) -> Column:
    """Return the identifiers matched in a normalised sentence, ordered by position.

    There can be several, because headings get merged with the text that follows them.
    """
    patterns = (
        lit(rf"(?<![^ ])(?:{pattern})\b") for pattern in catalogue.sentences.values()
    )
    sentence_ids = lit(list(catalogue.sentences))

    def resolve_ids(positions: Column) -> Column:
        starts = sort_array(array_distinct(array_remove(positions, 0)))
        matched = transform(
            starts, lambda pos: sentence_ids[array_position(positions, pos) - 1]
        )
        return when(array_max(positions) > 0, matched).otherwise(array(lit(UNKNOWN)))

    return let(
        array(*(regexp_instr(sentence, pattern) for pattern in patterns)), resolve_ids
    )


def extract_sentence_identifiers(
    text: Column, catalogue: Catalogue = CATALOGUE
) -> Column:
    """Return the identifiers of a text's legal sentences, in order of appearance."""
    sentences = split(lower(text), _SENTENCE_END)
    legal_sentences = F.filter(
        sentences, lambda sentence: sentence.rlike(catalogue.legal_stems)
    )
    normalised = transform(legal_sentences, lambda sentence: normalise(sentence))
    return flatten(
        transform(normalised, lambda sentence: _match_sentence(sentence, catalogue))
    )


def _rule_pattern(rule: LicenceRule) -> str:
    tokens = (token.partition("?") for token in rule.sentences.split())
    return "".join(
        f"(?:<{re.escape(name)}>){quantifier}" for name, quantifier, _ in tokens
    )


def match_rules(sentence_ids: Column, catalogue: Catalogue = CATALOGUE) -> Column:
    """Return the distinct licences in text order. Each rule consumes the sentences it matches."""
    sequence = concat(lit("<"), array_join(sentence_ids, "><"), lit(">"))
    patterns = lit([_rule_pattern(rule) for rule in catalogue.rules])
    tags = lit([f"[{rule.licence}]" for rule in catalogue.rules])
    tagged = aggregate(
        F.sequence(lit(0), lit(len(catalogue.rules) - 1)),
        sequence,
        lambda acc, i: regexp_replace(acc, patterns[i], tags[i]),
    )
    licences = array_distinct(regexp_extract_all(tagged, lit(r"\[([^\]]+)\]"), 1))
    return when(size(sentence_ids) > 0, licences).otherwise(array())


def scan_licences(docs: DataFrame, catalogue: Catalogue = CATALOGUE) -> DataFrame:
    """Detect the licences declared in each text, without a shuffle.

    Passing mentions and negated statements are not declarations. "All rights reserved" is reported
    only if no licence is granted, since many open-source licences also begin with that phrase.

    Returns:
        One row per input row, including duplicate rows and null ids: ``doc_id``, all ``licenses``,
        the most restrictive ``license`` (the first in a tie) and its ``category``,
        ``sentence_ids``, and ``n_unknown``, the number of legal sentences that need manual review.
        A text with no licence, such as a null or empty one, gets an empty list and nulls. Other
        columns are ignored, and empty input returns an empty DataFrame.
    """
    categories = map_from_arrays(
        lit(list(catalogue.categories)), lit(list(catalogue.categories.values()))
    )

    def get_strictness(licence: Column) -> Column:
        return array_position(lit(list(CATEGORIES)), categories[licence])

    def get_effective_licences(declared: Column) -> Column:
        granted = F.filter(declared, lambda licence: categories[licence] != "reserved")
        return when(size(granted) > 0, granted).otherwise(declared)

    def build_result(sentence_ids: Column, licences: Column) -> Column:
        max_rank = array_max(transform(licences, get_strictness))
        strictest = get(
            F.filter(licences, lambda licence: get_strictness(licence) == max_rank), 0
        )
        return struct(
            licences.alias("licenses"),
            strictest.alias("license"),
            categories[strictest].alias("category"),
            sentence_ids.alias("sentence_ids"),
            size(F.filter(sentence_ids, lambda name: name == UNKNOWN)).alias(
                "n_unknown"
            ),
        )

    def detect_licences(sentence_ids: Column) -> Column:
        licences = let(match_rules(sentence_ids, catalogue), get_effective_licences)
        return let(licences, lambda effective: build_result(sentence_ids, effective))

    wrapped_ids = array(extract_sentence_identifiers(col("text"), catalogue))
    return select_texts(docs).select(
        "doc_id", inline(transform(wrapped_ids, detect_licences))
    )
