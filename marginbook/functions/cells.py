"""Parsers that convert the text cells of an accounting export to typed values.

Every parser takes a column name, returns null for missing or malformed values, and never raises.
Values are validated against a regex first, because Spark's casts accept strings such as ``1d``,
``nan`` and ``1e3``, which are typos in an export. Leading and trailing spaces around a number or
date are ignored.
"""

from __future__ import annotations

from collections.abc import Mapping
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, expr

from marginbook.rules import Rules

NULL_TOKENS = ("", "NA")

# Represents every value matching _DECIMAL_PATTERN exactly and still fits in a long.
DECIMAL_TYPE = "decimal(18, 6)"

_MONTH_NAMES = (
    "january february march april may june july august september october november december"
).split()

_INTEGER_PATTERN = "[0-9]{1,18}"
_DECIMAL_PATTERN = r"[+-]?[0-9]{1,12}(?:\.[0-9]{1,6})?"
_YEAR_PATTERN = "(?:19|20)[0-9]{2}"
_DATE_SEPARATOR = "[-/. ]+"
_MONTH_PATTERN = "|".join(
    ["[0-9]{1,2}", *_MONTH_NAMES, *(name[:3] for name in _MONTH_NAMES)]
)
_STRICT_DATE_PATTERN = f"([0-9]{{1,2}})/([0-9]{{1,2}})/({_YEAR_PATTERN})"
_LOOSE_DATE_PATTERN = f"[0-9]{{1,2}}{_DATE_SEPARATOR}(?i:{_MONTH_PATTERN}){_DATE_SEPARATOR}(?:{_YEAR_PATTERN}|[0-9]{{2}})|[0-9]{{4}}{_YEAR_PATTERN}"


def quote_literal(text: str) -> str:
    """Escape and quote ``text`` as a Spark SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _anchor_pattern(pattern: str) -> str:
    return rf"\A *+(?:{pattern}) *+\z"


def _cast_if_matches(text: str, pattern: str, data_type: str) -> Column:
    matches_pattern = f"{text} RLIKE r'{_anchor_pattern(pattern)}'"
    return expr(f"CASE WHEN {matches_pattern} THEN try_cast({text} AS {data_type}) END")


def null_if_missing(cell: str) -> Column:
    """Cast the cell to a string, replacing empty strings and ``NA`` with null."""
    text = f"CAST({cell} AS string)"
    return expr(
        f"IF({text} IN ({', '.join(map(quote_literal, NULL_TOKENS))}), NULL, {text})"
    )


def all_not_null(*columns: str) -> Column:
    """Return true if all columns are non-null. Unlike ``dropna``, supports predicate pushdown."""
    return expr(" AND ".join(f"{name} IS NOT NULL" for name in columns))


def parse_long(cell: str) -> Column:
    """Parse an unsigned integer of up to 18 digits as a long."""
    return _cast_if_matches(cell, _INTEGER_PATTERN, "bigint")


def parse_decimal(cell: str) -> Column:
    """Parse an optionally signed number without thousands separators as an exact decimal."""
    return _cast_if_matches(cell, _DECIMAL_PATTERN, DECIMAL_TYPE)


def parse_formatted_decimal(cell: str) -> Column:
    """Parse a decimal that may contain thousands separators, such as ``1,250.00``."""
    return _cast_if_matches(f"replace({cell}, ',')", _DECIMAL_PATTERN, DECIMAL_TYPE)


def parse_document_number(cell: str, rules: Rules) -> Column:
    """Parse the number after the document prefix, which is shorter for invoices than for notes."""
    is_invoice = f"startswith({cell}, {quote_literal(rules.invoice_prefix)})"
    prefix_width = (
        f"IF({is_invoice}, {rules.invoice_prefix_width:d}, {rules.note_prefix_width:d})"
    )
    return _cast_if_matches(
        f"substr({cell}, {prefix_width} + 1)", _INTEGER_PATTERN, "bigint"
    )


def parse_strict_date(cell: str) -> Column:
    """Parse a valid ``d/M/yyyy`` date between 1900 and 2099."""
    # The second alternative replaces any other text with "--", which casts to null.
    pattern = rf"{_anchor_pattern(_STRICT_DATE_PATTERN)}|(?s:\A.+)"
    return expr(f"try_cast(regexp_replace({cell}, r'{pattern}', '$3-$2-$1') AS date)")


def parse_loose_date(cell: str) -> Column:
    """Parse a manually entered day-first date in any of several formats.

    Accepts slashes, hyphens, dots or spaces as separators, and English month names. Two-digit
    years 69 to 99 map to the 1900s and the rest to the 2000s. Eight digits are read as ``ddMMyyyy``.
    """
    slash_separated = f"regexp_replace(trim({cell}), '{_DATE_SEPARATOR}', '/')"
    with_century = rf"regexp_replace({slash_separated}, r'/(69|[7-9][0-9])\z', '/19$1')"
    parsed = f"try_to_date({with_century}, '[d/[M][MMMM][MMM]/[yyyy][yy]][ddMMyyyy]')"
    matches_pattern = f"{cell} RLIKE r'{_anchor_pattern(_LOOSE_DATE_PATTERN)}'"
    return coalesce(
        parse_strict_date(cell), expr(f"CASE WHEN {matches_pattern} THEN {parsed} END")
    )


def recode(cell: str, aliases: Mapping[str, str]) -> Column:
    """Replace values that exactly match a key in ``aliases``, leaving others unchanged."""
    cases = " ".join(
        f"WHEN {quote_literal(old)} THEN {quote_literal(new)}"
        for old, new in aliases.items()
    )
    return expr(f"CASE {cell} {cases} ELSE {cell} END" if aliases else cell)


def normalise_name(cell: str) -> Column:
    """Lowercase ASCII letters, trim and collapse spaces, and return null if the result is empty."""
    lowercased = f"translate({cell}, '{ascii_uppercase}', '{ascii_lowercase}')"
    return expr(f"nullif(trim(regexp_replace({lowercased}, '  +', ' ')), '')")
