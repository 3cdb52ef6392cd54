"""Regex-based detection of personally identifiable information (PII)."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    concat,
    isnotnull,
    length,
    lit,
    regexp_replace,
    reverse,
    split,
    transform,
    translate,
    when,
)

from marginbook.llm.spans import let, matches


@dataclass(frozen=True)
class EntityKind:
    """Detection settings for one type of sensitive entity.

    Attributes:
        name: The ``kind`` assigned to matching spans.
        pattern: A Java regular expression for the entity. Must not match the empty string.
        cue: A cheaper prefilter regex that must match every text that ``pattern`` matches.
        is_valid: A validator for the matched text. Invalid matches are dropped and not retried.
    """

    name: str
    pattern: str
    cue: str = ""
    is_valid: Callable[[Column], Column] = isnotnull


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]", "")


def _is_ip_address(value: Column) -> Column:
    return value.rlike(r"^(0*(25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])(\.|$)){4}")


def _is_card(value: Column) -> Column:
    def weight_digit(digit: Column, position: Column) -> Column:
        doubled = translate(digit, "0123456789", "0246813579")
        return when(position % 2 == 0, digit).otherwise(doubled).cast("int")

    def passes_luhn(digits: Column) -> Column:
        weighted_digits = transform(split(reverse(digits), ""), weight_digit)
        checksum = aggregate(weighted_digits, lit(0), lambda acc, x: acc + x)
        return when(length(digits).between(16, 19), checksum % 10 == 0).otherwise(False)

    return let(_extract_digits(value), passes_luhn)


def _is_phone(value: Column) -> Column:
    return length(_extract_digits(value)).between(8, 15)


# The lookbehinds and possessive quantifiers do not affect what matches. They prevent quadratic
# backtracking and stack overflows on long runs of letters or digits.
EMAIL = EntityKind(
    "email",
    r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "@",
)
IP = EntityKind("ip", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", "[0-9]", _is_ip_address)
CARD = EntityKind("card", r"[0-9](?:[ -]?[0-9])++", "[0-9]", _is_card)
PHONE = EntityKind("phone", r"\+[0-9][ ().0-9-]+[0-9]", r"\+", _is_phone)

PII_KINDS = (EMAIL, IP, CARD, PHONE)


def find_entities(text: Column, kinds: Sequence[EntityKind] = PII_KINDS) -> Column:
    """Return entity spans as structs of ``kind``, ``start``, ``end`` and ``value``.

    Spans follow the order of ``kinds``, then start offset.
    """

    def find_spans(kind: EntityKind) -> Column:
        valid = F.filter(
            matches(text, kind.pattern), lambda match: kind.is_valid(match["value"])
        )
        labelled = transform(
            valid, lambda match: match.withField("kind", lit(kind.name))
        )
        return when(text.rlike(kind.cue), labelled).otherwise(array())

    return concat(*map(find_spans, kinds))
