"""Licence sentence patterns and the rules that map sentence sequences to licences.

Patterns are Java regular expressions applied to normalised sentences: lowercased, with each run of
characters other than letters, digits and version dots collapsed to one space, and "licence" spelt
"license". Licences use their SPDX identifiers where available.
"""

from __future__ import annotations

from dataclasses import dataclass

# Licence categories, ordered from least to most restrictive.
CATEGORIES = (
    "public_domain",
    "permissive",
    "weak_copyleft",
    "copyleft",
    "restricted",
    "reserved",
)


@dataclass(frozen=True)
class LicenceRule:
    """A licence and its ordered sentence identifiers. A trailing "?" marks one as optional."""

    licence: str
    sentences: str


@dataclass(frozen=True)
class Catalogue:
    """The patterns, rules and categories used for licence detection.

    Attributes:
        legal_stems: A cheap prefilter regex for lowercase sentences. Non-matches are skipped.
        sentences: Patterns by sentence identifier. If two match at one position, the first wins.
        rules: Licence rules, in order of precedence.
        categories: Maps each licence to one of ``CATEGORIES``.
    """

    legal_stems: str
    sentences: dict[str, str]
    rules: tuple[LicenceRule, ...]
    categories: dict[str, str]


def _version_pattern(number: str) -> str:
    """Build a regex for the version after a licence name, such as "2.0", "v2" or "version 2"."""
    digits = number.removesuffix(".0").replace(".", r"\.")
    return rf" ?(?:version |v ?)?{digits}(?:\.0)?(?![0-9.])"


def _gnu_pattern(variant: str, abbreviation: str, number: str = "") -> str:
    fsf_clause = "(?: as published by the free software foundation(?: either)?)?"
    name_pattern = f"(?:gnu )?(?:{variant}general public license(?: {abbreviation})?|{abbreviation})"
    return (
        name_pattern + fsf_clause + _version_pattern(number) if number else name_pattern
    )


def _creative_commons_pattern(*terms: str) -> str:
    """Build a regex for a CC BY licence with exactly the given additional terms."""
    long_forms = {
        "nc": "non ?commercial",
        "nd": "no ?deriv(?:ative)?s",
        "sa": "share ?alike",
    }
    terms_pattern = "".join(f" (?:{term}|{long_forms[term]})" for term in terms)
    return f"(?:cc by|creative commons attribution){terms_pattern}"


# Maps each licence to its category and name pattern. If several match, the first wins.
_LICENCE_NAMES = {
    "MIT": ("permissive", "mit"),
    "ISC": ("permissive", "isc"),
    "Zlib": ("permissive", "zlib"),
    "BSD-4-Clause": ("permissive", "bsd 4 clause|4 clause bsd|original bsd"),
    "BSD-3-Clause": (
        "permissive",
        "bsd 3 clause|3 clause bsd|(?:new|modified|revised) bsd",
    ),
    "BSD-2-Clause": ("permissive", "bsd 2 clause|2 clause bsd|simplified bsd"),
    "BSD": ("permissive", "bsd"),
    "Apache-2.0": (
        "permissive",
        "apache(?: software)?(?: license)?" + _version_pattern("2.0"),
    ),
    "BSL-1.0": (
        "permissive",
        "(?:boost software license|bsl)" + _version_pattern("1.0"),
    ),
    "MPL-2.0": (
        "weak_copyleft",
        "(?:mozilla public license|mpl)" + _version_pattern("2.0"),
    ),
    "EPL-1.0": (
        "weak_copyleft",
        "(?:eclipse public license|epl)" + _version_pattern("1.0"),
    ),
    "EPL-2.0": (
        "weak_copyleft",
        "(?:eclipse public license|epl)" + _version_pattern("2.0"),
    ),
    "LGPL-2.1": ("weak_copyleft", _gnu_pattern("lesser ", "lgpl", "2.1")),
    "LGPL-3.0": ("weak_copyleft", _gnu_pattern("lesser ", "lgpl", "3.0")),
    "LGPL": ("weak_copyleft", _gnu_pattern("(?:lesser|library) ", "lgpl")),
    "AGPL-3.0": ("copyleft", _gnu_pattern("affero ", "agpl", "3.0")),
    "AGPL": ("copyleft", _gnu_pattern("affero ", "agpl")),
    "GPL-2.0": ("copyleft", _gnu_pattern("", "gpl", "2.0")),
    "GPL-3.0": ("copyleft", _gnu_pattern("", "gpl", "3.0")),
    "GPL": ("copyleft", _gnu_pattern("", "gpl")),
    "CC0-1.0": (
        "public_domain",
        f"(?:cc0|creative commons (?:zero|cc0))(?:{_version_pattern('1.0')})?",
    ),
    "Unlicense": ("public_domain", "unlicense"),
    **{
        "-".join(["CC", "BY", *terms, *versions]).upper(): (
            category,
            _creative_commons_pattern(*terms)
            + "".join(map(_version_pattern, versions)),
        )
        for category, *terms in (
            ("restricted", "nc", "nd"),
            ("restricted", "nc", "sa"),
            ("restricted", "nc"),
            ("restricted", "nd"),
            ("copyleft", "sa"),
            ("permissive",),
        )
        for versions in (["4.0"], ["3.0"], [])
    },
}

# Phrases declaring that the named licence applies to the text itself, unless negated.
_GRANT_PATTERN = (
    "(?:(?<!not |never |no longer |not be )"
    "(?:licensed|licenses this file to you|released|distributed|available|published|provided"
    "|shared|modify it) under|subject to|governed by|spdx license identifier|^license)"
    "(?: the terms(?: and conditions)? of)?(?: the| an?)? "
)

# Match short names only when standalone, since in prose they are usually part of something else.
# Bare "MIT" and "ISC" are excluded: both are organisation names, and "mit" is a German word.
_SHORT_NAME_PATTERN = (
    r"^\P{L}*+(?:(?:the|gnu|new|modified|revised|simplified|original|clause)\P{L}++)*+"
    r"(?:zlib|bsd|apache|bsl|[me]pl|[al]?gpl)(?:\P{L}*+(?:clause|version|v))?\P{L}*+$"
)

# Patterns for sentences from licence texts and standard headers.
_CLAUSE_PATTERNS = {
    "copyright": "copyright (?:c )?[0-9]{4}",
    "rights_reserved": "all rights reserved",
    "public_domain": "(?<!not )(?:dedicated|released|placed) (?:in|into|to) the public domain",
    "unlicense_grant": "this is free and unencumbered software",
    "mit_grant": "permission is hereby granted free of charge to any person obtaining a copy",
    "mit_notice": "the above copyright notice and this permission notice shall be included",
    "boost_grant": "permission is hereby granted free of charge to any person or organization",
    "boost_notice": "the copyright notices in the software and this entire statement",
    "isc_grant": "permission to use copy modify and(?: or)? distribute this software for any",
    "zlib_grant": "permission is granted to anyone to use this software for any purpose",
    "zlib_origin": "the origin of this software must not be misrepresented",
    "bsd_grant": "redistribution and use in source and binary forms with or without modification",
    "bsd_source": "redistributions of source code must retain the above copyright",
    "bsd_binary": "redistributions in binary form must reproduce the above copyright",
    "bsd_advertising": "all advertising materials mentioning features or use of this software",
    "bsd_endorsement": "be used to endorse or promote products derived from this software",
    "apache_terms": "terms and conditions for use reproduction and distribution",
    "apache_title": r"apache license version 2\.0 january 2004",
    "gpl_2_title": "gnu general public license version 2 june 1991",
    "gpl_3_title": "gnu general public license version 3 29 june 2007",
    "gnu_verbatim": "everyone is permitted to copy and distribute verbatim copies",
    "compliance": "you may not use this file except in compliance with the license",
    "obtain_copy": "you may obtain a copy of the license|you should have received a copy of the",
    "see_licence": "see the .{0,40}license for (?:more details|the specific language)",
    "no_warranty": "is provided (?:by .{1,80} )?as is|on an as is basis|without any warranty",
    "no_liability": "in no event (?:shall|will) .{1,120} liable",
}

CATALOGUE = Catalogue(
    legal_stems=(
        "licen[sc]|copyright|rights|permi(?:ssion|tted)|warrant|liable|software|distribut|domain"
        r"|commons|cc\W?(?:by|0)|subject\W++to|governed"
        r"|(?:released|available|published|provided|shared|it)\W++under"
        f"|{_SHORT_NAME_PATTERN}"
    ),
    sentences={
        # Also match a licence name as a standalone sentence, such as a heading or caption.
        **{
            f"under_{licence}": f"{_GRANT_PATTERN}(?:{names})|^(?:the )?(?:{names})(?: licensed?)?$"
            for licence, (_, names) in _LICENCE_NAMES.items()
        },
        **_CLAUSE_PATTERNS,
    },
    rules=(
        LicenceRule(
            "BSD-4-Clause",
            "bsd_grant bsd_source bsd_binary bsd_advertising bsd_endorsement",
        ),
        LicenceRule("BSD-3-Clause", "bsd_grant bsd_source bsd_binary bsd_endorsement"),
        LicenceRule("BSD-2-Clause", "bsd_grant bsd_source bsd_binary"),
        LicenceRule("MIT", "mit_grant mit_notice"),
        LicenceRule("BSL-1.0", "boost_grant boost_notice"),
        LicenceRule("ISC", "isc_grant no_warranty"),
        LicenceRule("Zlib", "zlib_grant zlib_origin"),
        LicenceRule("Apache-2.0", "apache_title apache_terms"),
        LicenceRule("GPL-2.0", "gpl_2_title copyright? gnu_verbatim"),
        LicenceRule("GPL-3.0", "gpl_3_title copyright? gnu_verbatim"),
        LicenceRule("Unlicense", "unlicense_grant public_domain"),
        *(LicenceRule(licence, f"under_{licence}") for licence in _LICENCE_NAMES),
        LicenceRule("Public-Domain", "public_domain"),
        LicenceRule("All-Rights-Reserved", "rights_reserved"),
    ),
    categories={
        **{licence: category for licence, (category, _) in _LICENCE_NAMES.items()},
        "Public-Domain": "public_domain",
        "All-Rights-Reserved": "reserved",
    },
)
