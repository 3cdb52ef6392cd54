"""Removing personal data and the terms that give it away, with built-in functions only.

Masking an address is of little use if its owner's rare surname stands next to it. The corpus tells
which terms are like that: an entity carries ``-log p(entity)`` of information, and a term discloses
``log p(entity | term) - log p(entity)`` of it, their pointwise mutual information. A term that
discloses too large a share is generalised, or removed if its general form still does. See Sanchez
and Batet, "C-sanitized: a privacy model for document redaction and sanitization", JASIST 67, 2016.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_union,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    create_map,
    explode,
    floor,
    lit,
    log,
    lower,
    posexplode,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    struct,
    substring,
    transform,
    try_divide,
    upper,
    when,
)

from marginbook.llm.corpus import apply_text_edits, sha256, select_texts, text_or_empty
from marginbook.llm.entities import PII_KINDS, EntityKind, find_entities
from marginbook.llm.sieve import bloom_join, bloom_left_join
from marginbook.llm.spans import let, matches, drop_nested_spans
from marginbook.llm.tasks import workspace
from marginbook.operators.lookup import lookup
from marginbook.storage.scratch import materialize

TERM_KIND = "term"
REMOVED = "[REMOVED]"

_TERM_PATTERN = r"[\p{L}\p{M}\p{N}]+"


def generalise_to_prefix(term: Column) -> Column:
    """Generalise a term to its first two characters, which needs no knowledge of the language."""
    return concat(substring(term, 1, 2), lit("*"))


def make_taxonomy_generaliser(broader: Mapping[str, str]) -> Callable[[Column], Column]:
    """Generalise the listed lower-case terms to broader ones, and the rest to their initials."""

    def generalise(term: Column) -> Column:
        listed = create_map(*map(lit, chain.from_iterable(broader.items())))
        return coalesce(listed[term], generalise_to_prefix(term))

    return generalise


@dataclass(frozen=True)
class SanitisationPolicy:
    """What is protected, and how much a term may reveal of it.

    Attributes:
        kinds: The protected entities, which are always masked.
        max_disclosure: A term is risky from this share of one entity's information upwards.
        min_support: A term must be near the entity in this many different texts; copies of one
            text are no evidence.
        context_terms: A term is near an entity if it is at most this many terms away.
        generalise: Gives the broader form of a lower-case term.
        everywhere: Whether to mask risky terms also in texts that hold no protected entity.
    """

    kinds: tuple[EntityKind, ...] = PII_KINDS
    max_disclosure: float = 0.9
    min_support: int = 2
    context_terms: int = 25
    generalise: Callable[[Column], Column] = generalise_to_prefix
    everywhere: bool = True


STANDARD = SanitisationPolicy()


def _extract_tokens(texts: DataFrame, policy: SanitisationPolicy) -> DataFrame:
    """The entities and terms of each distinct text, one in a row.

    Each has its ``place`` in the text, and the text has a ``digest`` and a number of ``copies``.
    """
    text = col("text")
    entities = find_entities(text, policy.kinds)
    terms = transform(
        matches(text, _TERM_PATTERN),
        lambda term: term.withField("kind", lit(TERM_KIND)),
    )
    in_order = posexplode(sort_array(concat(entities, terms)))
    tokens = (
        texts.groupBy(sha256(text).alias("digest"), "text")
        .agg(count("*").alias("copies"))
        .select("digest", "copies", in_order.alias("place", "token"))
        .select("digest", "copies", "place", "token.*")
    )
    return materialize(tokens.withColumn("value", lower("value")), "tokens")


def _tokenize_texts_with_entities(
    texts: DataFrame, policy: SanitisationPolicy
) -> DataFrame:
    """The tokens of the texts with an entity; in no other can a term be near one."""
    return _extract_tokens(
        texts.filter(size(find_entities(col("text"), policy.kinds)) > 0), policy
    )


def _lowercase_terms() -> Column:
    """The lower-case terms of a text, without their places."""
    words = array_distinct(regexp_extract_all("text", lit(_TERM_PATTERN), 0))
    return transform(words, lambda word: lower(word))


def _score_disclosures(
    texts: DataFrame, tokens: DataFrame, policy: SanitisationPolicy
) -> DataFrame:
    """How much each term, or general form, reveals of each entity that it is often enough near."""
    reach = policy.context_terms
    mentions = tokens.filter(col("kind") != TERM_KIND).withColumnRenamed(
        "value", "entity"
    )

    def counted(rows: DataFrame, keys: list[str], name: str) -> DataFrame:
        once_per_text = rows.select(*keys, "digest", "copies").distinct().groupBy(*keys)
        totals = once_per_text.agg(
            F.sum("copies").alias(name), count("*").alias("support")
        )
        return totals.filter(col("support") >= policy.min_support).drop("support")

    entities = counted(mentions, ["kind", "entity"], "n_entity")
    # A mention meets only the terms of three stretches of the text, so pairs grow linearly.
    stretch = floor(col("place") / reach)
    around = lookup(mentions, entities, ["kind", "entity"], "inner").select(
        *("digest", "kind", "entity", "n_entity", col("place").alias("mention")),
        explode(sequence(stretch - 1, stretch + 1)).alias("stretch"),
    )
    terms = (
        tokens.filter(col("kind") == TERM_KIND)
        .drop("kind")
        .withColumn("stretch", stretch)
    )
    near = (
        terms.join(around, ["digest", "stretch"])
        .filter(F.abs(col("place") - col("mention")) <= reach)
        .withColumn("term", explode(array("value", policy.generalise(col("value")))))
    )
    pairs = counted(near, ["kind", "entity", "n_entity", "term"], "n_both")

    forms = let(
        _lowercase_terms(),
        lambda own: array_union(
            own, transform(own, lambda term: policy.generalise(term))
        ),
    )
    occurrences = texts.select(explode(forms).alias("term"))
    frequencies = occurrences.groupBy("term").agg(count("*").alias("n_term"))
    information = log(lit(texts.count()) / col("n_entity"))
    mutual = information + log(col("n_both") / col("n_term"))
    return lookup(pairs, frequencies, ["term"]).withColumn(
        "disclosure", coalesce(try_divide(mutual, information), lit(0.0))
    )


def compute_disclosure_risks(
    docs: DataFrame, policy: SanitisationPolicy = STANDARD
) -> DataFrame:
    """The evidence behind a sanitisation, for choosing a policy. It holds personal data itself.

    For each ``kind``, ``entity`` and ``term`` with enough support: the rows with the entity
    (``n_entity``), with the term (``n_term``) and with both near each other (``n_both``), and the
    share of the entity's information that the term reveals (``disclosure``, at most 1). An entity
    that is in every row carries no information, and so nothing discloses it.
    """
    texts = select_texts(docs)
    with workspace(docs.sparkSession, "disclosures") as keep:
        return keep(
            _score_disclosures(
                texts, _tokenize_texts_with_entities(texts, policy), policy
            )
        )


def _build_replacements(
    disclosures: DataFrame, policy: SanitisationPolicy
) -> DataFrame:
    """Each risky term as ``value``, with its general form if that is safe as ``replacement``."""
    risky = disclosures.filter(col("disclosure") >= policy.max_disclosure).select(
        "term"
    )
    risky = materialize(risky.distinct(), "risky-terms")
    offers = risky.select(
        col("term").alias("value"), policy.generalise(col("term")).alias("term")
    )
    judged = lookup(offers, risky.withColumn("unsafe", lit(True)), ["term"])
    replacement = when(col("unsafe"), REMOVED).otherwise(col("term"))
    return judged.select("value", replacement.alias("replacement"))


def _find_texts_with_only_risky_terms(
    texts: DataFrame, evidence: DataFrame, replacements: DataFrame
) -> DataFrame:
    """Search all texts for risky terms, and give those that have one but no entity."""
    named = texts.select(sha256(col("text")).alias("digest"), "text")
    terms = named.select("digest", explode(_lowercase_terms()).alias("value"))
    holders = bloom_join(terms, replacements, "value").select("digest").distinct()
    with_entity = evidence.filter(col("kind") != TERM_KIND).select("digest").distinct()
    others = materialize(
        holders.join(with_entity, "digest", "left_anti"), "term-holders"
    )
    return bloom_join(named, others, "digest").select("text")


def _collect_spans_by_digest(docs: DataFrame, policy: SanitisationPolicy) -> DataFrame:
    """The ``spans`` of each distinct text that has any, by kind and then by start."""
    texts = select_texts(docs)
    names = [*(kind.name for kind in policy.kinds), TERM_KIND]
    with workspace(docs.sparkSession, "personal-data") as keep:
        tokens = _tokenize_texts_with_entities(texts, policy)
        replacements = _build_replacements(
            _score_disclosures(texts, tokens, policy), policy
        )
        if policy.everywhere and not replacements.isEmpty():
            tokens = tokens.union(
                _extract_tokens(
                    _find_texts_with_only_risky_terms(texts, tokens, replacements),
                    policy,
                )
            )
        is_entity = col("kind") != TERM_KIND
        placeholder = when(is_entity, concat(lit("["), upper("kind"), lit("]")))
        masked = bloom_left_join(tokens, replacements, "value").withColumn(
            "replacement", coalesce(placeholder, "replacement")
        )
        gathered = sort_array(
            collect_list(struct("kind", "start", "end", "replacement"))
        )
        found = (
            masked.dropna(subset="replacement")
            .groupBy("digest")
            .agg(gathered.alias("spans"))
        )

        def of_kind(name: str) -> Column:
            # A term inside an entity is masked with it, and needs no span.
            spans = (
                drop_nested_spans(col("spans")) if name == TERM_KIND else col("spans")
            )
            return F.filter(spans, lambda span: span["kind"] == name)

        return keep(found.select("digest", concat(*map(of_kind, names)).alias("spans")))


def find_personal_data(
    docs: DataFrame, policy: SanitisationPolicy = STANDARD
) -> DataFrame:
    """Locate the protected entities of each text, and the terms that would reveal any entity.

    Returns:
        One row for each input row, also for repeated rows and null ids: ``doc_id`` and ``spans``
        of ``kind``, ``start``, ``end`` and ``replacement``, in code points. They are ordered by
        kind, terms last, and then by start; spans of different kinds may overlap. A null or empty
        text has none. Other columns are ignored, and an empty table gives an empty one.
    """
    digests = select_texts(docs).select("doc_id", sha256(col("text")).alias("digest"))
    found = lookup(digests, _collect_spans_by_digest(docs, policy), ["digest"])
    return found.select("doc_id", coalesce("spans", array()).alias("spans"))


def sanitise_documents(
    docs: DataFrame, policy: SanitisationPolicy = STANDARD
) -> DataFrame:
    """All rows and columns, with the spans of ``find_personal_data`` replaced in each text.

    ``n_chars`` follows a changed text. A row without spans, even with a null text, stays as it is.
    """
    return apply_text_edits(
        docs, _collect_spans_by_digest(docs, policy), "digest", sha256(text_or_empty())
    )
