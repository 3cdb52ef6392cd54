"""I-Match fingerprints over randomised lexicons, with built-in functions only.

A document is reduced to its distinct terms within a band of inverse document frequency (IDF):
common words say nothing about it, and the rarest are mostly noise. One changed term changes the
hash of those terms, so random subsets of the lexicon are hashed too, some of which miss the change.
See Kolcz, Chowdhury and Alspector, "Improved robustness of signature-based near-replica detection
via lexicon randomization", KDD 2004.

Large subsets only recognise near copies. For texts that merely overlap, the lexicon is also dealt
at random into many small subsets, its parts. A text has no term in most of them, so it signs the
first few in which it has any.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_intersect,
    array_join,
    array_position,
    array_remove,
    broadcast,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    count_if,
    explode,
    expr,
    flatten,
    greatest,
    length,
    lit,
    log,
    lower,
    lpad,
    posexplode_outer,
    regexp_extract_all,
    sequence,
    shiftright,
    shiftrightunsigned,
    size,
    sort_array,
    split,
    split_part,
    struct,
    substring,
    transform,
    unhex,
    when,
    xxhash64,
    zip_with,
)

from marginbook.llm.corpus import sha256, select_texts, text_or_empty
from marginbook.llm.spans import let
from marginbook.operators.lookup import lookup
from marginbook.storage.scratch import materialize

# A lexicon with more terms than this is joined by a shuffle instead of being broadcast.
MAX_BROADCAST_TERMS = 1_000_000

_TERM_PATTERN = r"[\p{L}\p{M}\p{N}]+"
_SEPARATOR = ":"
_SECTION_SEPARATOR = "/"

# The leading bits of a term's code name its part. A part's signature starts with that number.
_PART_BITS = 10
_PART_DIGITS = 3


@dataclass(frozen=True)
class IMatchConfig:
    """Which terms count, and which subsets of them are hashed.

    Attributes:
        min_idf: The least natural IDF of a term; by default it is in at most a tenth of the rows.
        max_idf: The greatest; by default it is in at least one row of 20,000.
        min_documents: A term is also in at least this many rows, which matters in a small corpus.
        shares: The large subsets' shares of the lexicon, falling.
        draws: The number of independent subsets of each share.
        parts: The most parts of the lexicon that a text signs.
    """

    min_idf: float = math.log(10)
    max_idf: float = math.log(20_000)
    min_documents: int = 2
    shares: tuple[float, ...] = (1 / 2, 1 / 8)
    draws: int = 8
    parts: int = 24


STANDARD = IMatchConfig()


def _hash_terms(text: Column) -> Column:
    """The hashes of a text's distinct terms, which are runs of letters and digits in lower case."""
    words = regexp_extract_all(lower(text), lit(_TERM_PATTERN), 0)
    return array_distinct(transform(words, lambda word: xxhash64(word)))


def build_lexicon(docs: DataFrame, rule: IMatchConfig = STANDARD) -> DataFrame:
    """Each hashed ``term`` within the IDF band, counted over all rows; repeated rows all count."""
    texts = select_texts(docs)
    counts = (
        texts.select(explode(_hash_terms(col("text"))).alias("term"))
        .groupBy("term")
        .count()
    )
    idf = log(lit(texts.count()) / col("count"))
    in_band = idf.between(rule.min_idf, rule.max_idf) & (
        col("count") >= rule.min_documents
    )
    return materialize(counts.filter(in_band).select("term"), "lexicon")


def _signature(value: Column, bits: int = 64) -> Column:
    return lower(F.hex(shiftrightunsigned(xxhash64(value), 64 - bits)))


def _subset_signatures(terms: Column, draw: Column, shares: Sequence[float]) -> Column:
    """One draw's signatures, empty where no term is left. Each subset is cut from the last."""

    def signed(subset: Column) -> Column:
        own = array(when(size(subset) > 0, _signature(subset, 32)).otherwise(""))
        return (
            concat(own, _subset_signatures(subset, draw, shares[1:]))
            if shares[1:]
            else own
        )

    limit = int((shares[0] - 0.5) * 2**64) - 1
    return let(F.filter(terms, lambda term: xxhash64(draw, term) <= limit), signed)


def _part_signatures(terms: Column, count: int) -> Column:
    """The numbered signatures of the first parts with terms; sorted terms come part by part."""

    def part_of(term: Column) -> Column:
        return shiftright(term, 32 - _PART_BITS) + (1 << (_PART_BITS - 1))

    def signed(parts: Column) -> Column:
        def sign(part: Column, following: Column) -> Column:
            start = array_position(parts, part)
            end = coalesce(array_position(parts, following), size(parts) + 1)
            members = F.slice(terms, start.cast("int"), (end - start).cast("int"))
            number = lpad(lower(F.hex(part)), _PART_DIGITS, "0")
            return concat(number, _signature(members, 20))

        return let(
            array_distinct(parts),
            lambda used: zip_with(
                F.slice(used, 1, count), F.slice(used, 2, count), sign
            ),
        )

    return let(transform(terms, part_of), signed)


def fingerprint_documents(
    docs: DataFrame,
    lexicon: DataFrame | None = None,
    rule: IMatchConfig = STANDARD,
    keys: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Fingerprint each text with a ``lexicon``, by default that of these documents.

    Returns:
        One row for each input row, also for repeated rows and null keys: the ``keys``, ``n_chars``,
        ``text_sha256``, the ``n_terms`` in the band, and the ``fingerprint``, which joins the
        signatures of the whole lexicon and of every subset with colons, and after a slash those of
        the parts. A text without such terms, as a null or empty one is, has the hash of its content
        as its only signature, and so resembles only itself. Other columns are ignored, and an empty
        table gives an empty one.
    """
    lexicon = build_lexicon(docs, rule) if lexicon is None else lexicon
    known = lexicon.select("term", lit(True).alias("known"))
    if lexicon.count() <= MAX_BROADCAST_TERMS:
        known = broadcast(known)
    texts = docs.select(struct(*keys).alias("key"), text_or_empty().alias("text"))
    described = texts.select(
        "key",
        length("text").alias("n_chars"),
        unhex(sha256(col("text"))).alias("digest"),
        _hash_terms(col("text")).alias("terms"),
    )
    # A row's first term always goes on, so that the row is counted even if none is in the band.
    occurrences = described.select(
        "*", posexplode_outer("terms").alias("place", "term")
    )
    occurrences = occurrences.withColumn("is_first", expr("coalesce(place, 0) = 0"))
    # Half a hash tells the terms of one document apart, and halves the shuffle.
    code = shiftright("term", 32).cast("int")
    in_band = (
        lookup(occurrences.drop("terms", "place"), known, ["term"])
        .filter("known OR is_first")
        .groupBy("key", "n_chars", "digest")
        .agg(
            count_if("is_first").alias("copies"),
            sort_array(collect_set(when(col("known"), code))).alias("terms"),
        )
    )
    terms = col("terms")
    whole = when(size(terms) > 0, _signature(terms)).otherwise(
        _signature(col("digest"))
    )
    draws = sequence(lit(1), lit(rule.draws))
    subsets = flatten(
        transform(draws, lambda n: _subset_signatures(terms, n, rule.shares))
    )
    parts = array_join(_part_signatures(terms, rule.parts), _SEPARATOR)
    fingerprint = concat_ws(
        _SECTION_SEPARATOR, concat_ws(_SEPARATOR, whole, subsets), parts
    )
    return in_band.withColumn("copy", explode(sequence(lit(1), "copies"))).select(
        "key.*",
        col("n_chars").cast("long"),
        lower(F.hex("digest")).alias("text_sha256"),
        size(terms).alias("n_terms"),
        fingerprint.alias("fingerprint"),
    )


def _parse_signatures(fingerprint: Column, section: int) -> Column:
    return split(
        split_part(fingerprint, lit(_SECTION_SEPARATOR), lit(section)), _SEPARATOR
    )


def _subset_matches(own: Column, theirs: Column) -> Column:
    """Whether the signatures agree, for each subset in which either text has terms."""
    agreements = zip_with(own, theirs, lambda a, b: when((a != "") | (b != ""), a == b))
    return F.filter(agreements, lambda agrees: agrees.isNotNull())


def _part_matches(own: Column, theirs: Column) -> Column:
    """The same for the first parts; of a later one, a text may have terms that it did not sign."""

    def numbers(signatures: Column) -> Column:
        return transform(
            signatures, lambda signature: substring(signature, 1, _PART_DIGITS)
        )

    own = array_remove(own, "")
    theirs = array_remove(theirs, "")
    either = sort_array(array_distinct(numbers(concat(own, theirs))))
    compared = F.slice(either, 1, greatest(size(own), size(theirs)))
    return let(
        numbers(array_intersect(own, theirs)),
        lambda agreeing: transform(
            compared, lambda part: array_contains(agreeing, part)
        ),
    )


def fingerprint_similarity(fingerprint: Column, other: Column) -> Column:
    """The share of agreeing signatures, from 0 to 1, among those that either fingerprint has."""
    agreements = concat(
        _subset_matches(_parse_signatures(fingerprint, 1), _parse_signatures(other, 1)),
        _part_matches(_parse_signatures(fingerprint, 2), _parse_signatures(other, 2)),
    )
    return let(agreements, lambda flags: size(array_remove(flags, False)) / size(flags))
