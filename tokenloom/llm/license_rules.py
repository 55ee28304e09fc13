"""Licence sentence patterns, and the rules that map sentence sequences to licences.

Patterns match normalised sentences: lower-cased, with "license" in its American spelling, a plus
after a version replaced by "or later", and each run of characters other than ASCII letters and
digits collapsed to one space. Licences use their SPDX identifiers where available.
"""

from dataclasses import dataclass, field


@dataclass(frozen=True)
class Rule:
    """A licence, its category, and the ordered sentence IDs that identify it."""

    license: str
    category: str
    sentences: tuple[str, ...]


@dataclass(frozen=True)
class RuleSet:
    """The patterns and rules used by a licence scan.

    Attributes:
        sentences: regex for each sentence ID. The first match wins.
        rules: in order of precedence. A rule consumes its sentences, so longer rules come first.
        cues: lower-case substrings for prefiltering. Every known sentence contains at least one.
        names: additional IDs and their regexes, which match only inside a ``grant``.
        grant: regex for a statement that licenses a work under a list of those names.
    """

    sentences: dict[str, str]
    rules: tuple[Rule, ...]
    cues: tuple[str, ...]
    names: dict[str, str] = field(default_factory=dict)
    grant: str | None = None


# Grant wording that must precede the licence names. A bare mention of a licence is not a grant.
_LICENSED_UNDER_PATTERN = (
    r"(?:(?<!not )(?<!n t )(?<!never )(?<!no longer )(?<!not be )(?<!n t be )"
    r"(?:(?:licensed|released|distributed|published|provided|available|modify it|file to you) under"
    # MIT and ISC are also organisations, so here they must be followed by "license".
    r"|(?:governed by|subject to)(?!(?: the)? (?:mit|isc)\b(?! licens)))"
    r"|spdx license identifier|^licenses?)"
    r"(?: either(?: of)?| both)?(?: the terms(?: and conditions)? of)?(?: the| an?)? "
)
# Text allowed between two licence names in a list.
_CONJUNCTION_PATTERN = (
    r"(?: only| or later| licenses?| international| unported){0,2}"
    r"(?: with(?: [a-z0-9]+){1,5}?(?= and | or ))?(?: and)?(?: or)?(?: at your option)?"
    r"(?: under)?(?: the terms of)?(?: the| an?)? "
)
_VERSION_PATTERN = (
    r"(?: license)?(?: as published by the free software foundation)?(?: either)?"
    r" ?(?:version |v ?)?"
)

# Licences granted by name in a single sentence: (category, name pattern).
_NAMED_LICENSES = {
    "MPL-2.0": ("weak-copyleft", f"(?:mozilla public|mpl){_VERSION_PATTERN}2(?: 0)?"),
    "MPL-1.1": ("weak-copyleft", f"(?:mozilla public|mpl){_VERSION_PATTERN}1 1"),
    "EPL-2.0": ("weak-copyleft", f"(?:eclipse public|epl){_VERSION_PATTERN}2(?: 0)?"),
    "EPL-1.0": ("weak-copyleft", f"(?:eclipse public|epl){_VERSION_PATTERN}1(?: 0)?"),
    "Apache-2.0": ("permissive", f"apache(?: software)?{_VERSION_PATTERN}2(?: 0)?"),
    "BSD-3-Clause": ("permissive", "(?:bsd 3 clause|(?:3 clause|new|modified) bsd)"),
    "BSD-2-Clause": ("permissive", "(?:bsd 2 clause|(?:2 clause|simplified) bsd)"),
    "BSL-1.0": ("permissive", "(?:boost software license|bsl 1 0)"),
    "MIT": ("permissive", "mit"),
    "ISC": ("permissive", "isc"),
    "Zlib": ("permissive", "zlib"),
    "CC0-1.0": (
        "public-domain",
        "(?:creative commons )?(?:cc0|cc zero)|creative commons zero",
    ),
    "Unlicense": ("public-domain", "unlicense"),
}
# GNU licence families: (category, name pattern, versions).
_GNU_LICENSES = {
    "AGPL": ("copyleft", "affero general public license|agpl", ("3.0",)),
    "GPL": ("copyleft", "general public license|gpl", ("3.0", "2.0", "1.0")),
    "GFDL": ("copyleft", "free documentation license|g?fdl", ("1.3", "1.2")),
    "LGPL": (
        "weak-copyleft",
        "(?:lesser|library) general public license|lgpl",
        ("3.0", "2.1", "2.0"),
    ),
}
# Creative Commons licences: category by conditions, pattern for each condition, and versions.
_CC_LICENSES = {
    "BY-NC-ND": "non-commercial",
    "BY-NC-SA": "non-commercial",
    "BY-NC": "non-commercial",
    "BY-ND": "no-derivatives",
    "BY-SA": "copyleft",
    "BY": "permissive",
}
_CC_CONDITION_PATTERNS = {
    "BY": "by|attribution",
    "NC": "nc|non ?commercial",
    "ND": "nd|no ?deriv(?:ative)?s",
    "SA": "sa|share ?alike",
}
_CC_VERSIONS = ("4.0", "3.0", "2.0")

# Key phrases that identify sentences in licence texts and notices.
_CLAUSE_PATTERNS = {
    "or-later": "(?:or|and) (?:at your option )?(?:any )?later(?: version|$)|(?<=[0-9] )or later",
    "gnu-verbatim": "everyone is permitted to copy and distribute verbatim copies",
    "mpl-1.1-title": "^mozilla public license version 1 1$",
    "mpl-2.0-title": "^mozilla public license version 2 0$",
    "definitions": "^definitions$",
    "apache-title": "apache license version 2 0 january 2004",
    "apache-terms": "terms and conditions for use reproduction and distribution",
    "cc0-title": "cc0 1 0 universal",
    "commons-disclaimer": "creative commons corporation is not a law firm",
    "mit-grant": "permission is hereby granted free of charge to any person obtaining a copy",
    "mit-notice": "the above copyright notice and this permission notice shall be included",
    "isc-grant": "permission to use copy modify and(?: or)? distribute this software for any",
    "isc-notice": "copyright notice and this permission notice appear in all copies",
    "bsd-grant": "redistribution and use in source and binary forms",
    "bsd-source": "redistributions of source code must retain",
    "bsd-binary": "redistributions in binary form must reproduce",
    "bsd-advertising": "all advertising materials mentioning features or use",
    "bsd-endorsement": "be used to endorse or promote products derived",
    "zlib-grant": "permission is granted to anyone to use this software for any purpose",
    "zlib-origin": "the origin of this software must not be misrepresented",
    "unlicense-grant": "free and unencumbered software released into the public domain",
    "public-domain": "(?<!not )(?:dedicated to|released into|placed in(?:to)?) the public domain",
    "all-rights": "all rights reserved",
}
_BSD_CLAUSES = ("bsd-grant", "bsd-source", "bsd-binary")
# The date in the title of a full GNU licence text.
_DATE_PATTERN = "(?: [0-9]{1,2})? [a-z]+ [0-9]{4}"
_TEXT_RULES = (
    Rule("MPL-2.0", "weak-copyleft", ("mpl-2.0-title", "definitions")),
    Rule("MPL-1.1", "weak-copyleft", ("mpl-1.1-title", "definitions")),
    Rule("Apache-2.0", "permissive", ("apache-title", "apache-terms")),
    Rule(
        "BSD-4-Clause",
        "permissive",
        (*_BSD_CLAUSES, "bsd-advertising", "bsd-endorsement"),
    ),
    Rule("BSD-3-Clause", "permissive", (*_BSD_CLAUSES, "bsd-endorsement")),
    Rule("BSD-2-Clause", "permissive", _BSD_CLAUSES),
    Rule("MIT", "permissive", ("mit-grant", "mit-notice")),
    Rule("ISC", "permissive", ("isc-grant", "isc-notice")),
    Rule("Zlib", "permissive", ("zlib-grant", "zlib-origin")),
    Rule("CC0-1.0", "public-domain", ("cc0-title", "commons-disclaimer")),
    Rule("Unlicense", "public-domain", ("unlicense-grant",)),
    Rule("Public-Domain", "public-domain", ("public-domain",)),
    # Lowest precedence, because many notices start with this phrase and then grant a licence.
    Rule("All-Rights-Reserved", "proprietary", ("all-rights",)),
)
_PREFILTER_KEYWORDS = (
    "licen",
    "under",
    "terms",
    "governed",
    "subject",
    "verbatim",
    "definitions",
    "cc0",
    "commons",
    "permission",
    "redistribution",
    "advertising",
    "endorse",
    "misrepresented",
    "domain",
    "reserved",
)


def _version_pattern(version: str) -> str:
    major, minor = version.split(".")
    return f"{major}(?: 0)?" if minor == "0" else f"{major} {minor}"


def _build_standard_rules() -> RuleSet:
    """Build the default rule set.

    Restrictive licences come first, so they are the primary match in a multi-licence document.
    """
    name_patterns, title_patterns, rules = {}, {}, []

    def add_license(name: str, category: str, pattern: str) -> None:
        name_patterns[f"under-{name.lower()}"] = pattern
        rules.append(Rule(name, category, (f"under-{name.lower()}",)))

    for conditions, category in _CC_LICENSES.items():
        conditions_pattern = " ".join(
            f"(?:{_CC_CONDITION_PATTERNS[part]})" for part in conditions.split("-")
        )
        pattern = f"(?:cc|creative commons) {conditions_pattern}"
        for version in _CC_VERSIONS:
            add_license(
                f"CC-{conditions}-{version}",
                category,
                pattern + _VERSION_PATTERN + _version_pattern(version),
            )
        add_license(f"CC-{conditions}", category, pattern)
    for family, (category, pattern, versions) in _GNU_LICENSES.items():
        pattern = f"(?:gnu )?(?:{pattern})"
        for version in versions:
            name = f"{family}-{version}"
            rules.append(
                Rule(
                    f"{name}-or-later", category, (f"under-{name.lower()}", "or-later")
                )
            )
            add_license(
                name, category, pattern + _VERSION_PATTERN + _version_pattern(version)
            )
            title_patterns[f"{name.lower()}-title"] = (
                f"{pattern} version {_version_pattern(version)}{_DATE_PATTERN}"
            )
            rules.append(
                Rule(name, category, (f"{name.lower()}-title", "gnu-verbatim"))
            )
        add_license(family, category, pattern)
    for name, (category, pattern) in _NAMED_LICENSES.items():
        add_license(name, category, pattern)
    category_order = [
        "non-commercial",
        "no-derivatives",
        "copyleft",
        "weak-copyleft",
        "permissive",
    ]
    category_order += ["public-domain", "proprietary"]
    sorted_rules = sorted(
        [*rules, *_TEXT_RULES], key=lambda rule: category_order.index(rule.category)
    )
    any_name = rf"(?:{'|'.join(name_patterns.values())})\b"
    grant_pattern = (
        f"{_LICENSED_UNDER_PATTERN}{any_name}(?:{_CONJUNCTION_PATTERN}{any_name})*+"
    )
    return RuleSet(
        title_patterns | _CLAUSE_PATTERNS,
        tuple(sorted_rules),
        _PREFILTER_KEYWORDS,
        name_patterns,
        grant_pattern,
    )


STANDARD_RULES = _build_standard_rules()
