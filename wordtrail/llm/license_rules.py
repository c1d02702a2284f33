"""Sentence patterns and matching rules used by the license scanner."""

from collections.abc import Mapping, Sequence
from typing import NamedTuple


class LicenseRule(NamedTuple):
    """A license, its category of terms, and the sentence sequence that identifies it.

    ``sentences`` lists sentence IDs that must appear consecutively and in order. A trailing ``?``
    marks an ID as optional.
    """

    license: str
    terms: str
    sentences: str


class LicenseRuleSet(NamedTuple):
    """Sentence patterns keyed by ID, and rules over those IDs. Both are in priority order.

    Only sentences that mention a license or match the ``keywords`` pattern are checked.
    """

    keywords: str
    sentences: Mapping[str, str]
    rules: Sequence[LicenseRule]


# License categories, from least to most restrictive.
TERMS = (
    "public_domain",
    "permissive",
    "copyleft",
    "no_derivatives",
    "non_commercial",
    "reserved",
)

KEYWORDS = r"copyright|©|rights|permission|redistribut|warrant|domain|under\s"

# Regex fragments for license declarations and versions in a normalized sentence.
LICENSED_UNDER = (
    r"(?:(?<!not )(?<!never )(?<!no longer )"
    r"(?:licensed|released|distributed|published|provided|available|modify it)"
    r" under (?:the terms of )?(?:the |an? )?|spdx license identifier |^license )"
)
VERSION = (
    r"(?: license)?(?: as published by the free software foundation)?(?: either)?"
    + (r"(?: version | v | ?v| )")
)
OR_LATER = (
    r"(?: of the license)?(?:\+| or (?:at your option )?(?:any )?later(?: version)?)"
)
GPL = rf"{LICENSED_UNDER}(?:gnu )?(?:general public license|gpl)"
LGPL = rf"{LICENSED_UNDER}(?:gnu )?(?:(?:lesser|library) general public license|lgpl)"
AGPL = rf"{LICENSED_UNDER}(?:gnu )?(?:affero general public license|agpl)"
CC_BY = rf"{LICENSED_UNDER}(?:cc by|creative commons attribution)"
NC = " (?:nc|non ?commercial)"
ND = " (?:nd|no ?deriv(?:ative)?s)"
SA = " (?:sa|share ?alike)"

# License families identified by a single sentence, as (name, terms, pattern, versions).
GNU_FAMILIES = (
    ("AGPL", "copyleft", AGPL, ("3.0",)),
    ("LGPL", "copyleft", LGPL, ("2.0", "2.1", "3.0")),
    ("GPL", "copyleft", GPL, ("2.0", "3.0")),
)
CC_VERSIONS = ("2.0", "3.0", "4.0")
OTHER_FAMILIES = (
    ("CC-BY-NC-ND", "non_commercial", CC_BY + NC + ND, CC_VERSIONS),
    ("CC-BY-NC-SA", "non_commercial", CC_BY + NC + SA, CC_VERSIONS),
    ("CC-BY-NC", "non_commercial", CC_BY + NC, CC_VERSIONS),
    ("CC-BY-ND", "no_derivatives", CC_BY + ND, CC_VERSIONS),
    ("CC-BY-SA", "copyleft", CC_BY + SA, CC_VERSIONS),
    ("CC-BY", "permissive", CC_BY, CC_VERSIONS),
    (
        "CC0",
        "public_domain",
        rf"{LICENSED_UNDER}(?:creative commons (?:cc0|zero)|cc0)",
        ("1.0",),
    ),
    ("Apache", "permissive", rf"{LICENSED_UNDER}apache", ("1.1", "2.0")),
    ("EPL", "copyleft", rf"{LICENSED_UNDER}(?:eclipse public|epl)", ("1.0", "2.0")),
    (
        "MPL",
        "copyleft",
        rf"(?:{LICENSED_UNDER}|to the terms of the )(?:mozilla public|mpl)",
        ("1.1", "2.0"),
    ),
    (
        "BSD-2-Clause",
        "permissive",
        rf"{LICENSED_UNDER}(?:bsd 2 clause|(?:2 clause|simplified) bsd)",
        (),
    ),
    (
        "BSD-3-Clause",
        "permissive",
        rf"{LICENSED_UNDER}(?:bsd 3 clause|(?:3 clause|new|modified) bsd)",
        (),
    ),
    ("ISC", "permissive", rf"{LICENSED_UNDER}isc", ()),
    ("MIT", "permissive", rf"{LICENSED_UNDER}mit", ()),
)

# Patterns for the opening words of sentences in full license texts.
TEXT_SENTENCES = {
    "mit_grant": "permission is hereby granted free of charge to any person obtaining a copy",
    "mit_notice": "the above copyright notice and this permission notice shall be included",
    "mit_as_is": "the software is provided as is without warranty of any kind",
    "isc_grant": "permission to use copy modify and(?: or)? distribute this software for any",
    "isc_notice": "provided that the above copyright notice and this permission notice appear",
    "isc_as_is": "the software is provided as is and the authors? disclaims? all warranties",
    "bsd_grant": "redistribution and use in source and binary forms with or without modification",
    "bsd_source": "redistributions of source code must retain the above copyright notice",
    "bsd_binary": "redistributions in binary form must reproduce the above copyright notice",
    "bsd_no_endorsement": "be used to endorse or promote products derived from this software",
    "bsd_as_is": "this software is provided by .{1,120}? as is and any express(?:ed)? or implied",
    "unlicense": "this is free and unencumbered software released into the public domain",
    "public_domain": "(?<!not )(?:released into|dedicated to|placed in(?:to)?) the public domain",
    "rights_reserved": "all rights reserved",
}

TEXT_RULES = (
    LicenseRule("MIT", "permissive", "mit_grant mit_notice mit_as_is?"),
    LicenseRule("MIT-0", "permissive", "mit_grant mit_as_is"),
    LicenseRule("ISC", "permissive", "isc_grant isc_notice isc_as_is?"),
    LicenseRule("0BSD", "permissive", "isc_grant isc_as_is"),
    LicenseRule(
        "BSD-3-Clause",
        "permissive",
        "bsd_grant bsd_source bsd_binary bsd_no_endorsement",
    ),
    LicenseRule(
        "BSD-2-Clause", "permissive", "bsd_grant bsd_source bsd_binary bsd_as_is"
    ),
    LicenseRule("Unlicense", "public_domain", "unlicense"),
    LicenseRule("public-domain", "public_domain", "public_domain"),
)


def build_default_rule_set() -> LicenseRuleSet:
    """Build rules for common software and content licenses, with SPDX IDs where versioned."""
    sentences, rules = dict(TEXT_SENTENCES), []
    # Full license texts often follow "all rights reserved", so consume it in the same match.
    for rule in TEXT_RULES:
        rules.append(rule._replace(sentences=f"rights_reserved? {rule.sentences}"))

    def add_rule(name: str, terms: str, pattern: str) -> None:
        sentence_id = "under_" + name.lower().replace("-", "_").replace(".", "_")
        sentences[sentence_id] = pattern
        rules.append(LicenseRule(name, terms, sentence_id))

    for family in GNU_FAMILIES + OTHER_FAMILIES:
        name, terms, base_pattern, versions = family
        for version in versions:
            version_pattern = version.replace(".", r"\.").replace(r"\.0", r"(?:\.0)?")
            if family in GNU_FAMILIES:
                add_rule(
                    f"{name}-{version}-or-later",
                    terms,
                    base_pattern + VERSION + version_pattern + OR_LATER,
                )
            add_rule(
                f"{name}-{version}", terms, base_pattern + VERSION + version_pattern
            )
        add_rule(name, terms, base_pattern)
    rules.append(LicenseRule("all-rights-reserved", "reserved", "rights_reserved"))
    return LicenseRuleSet(KEYWORDS, sentences, rules)
