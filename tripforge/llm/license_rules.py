"""Signature rules for licence texts and notices.

A rule has a label, a keyword, a pattern, a priority and a confidence. Patterns run
over words in lower case that single spaces separate, and match whole words. Rules
are tried only where their keyword stands in the text. Lower priorities win where two
rules find the same words.
"""

from __future__ import annotations

from typing import NamedTuple


class Rule(NamedTuple):
    label: str
    keyword: str
    pattern: str
    priority: int
    confidence: float


#: Phrases that always count, whatever else stands around them.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

#: label: (keyword, name as a pattern, versions or "")
FAMILIES = {
    "agpl": ("affero", "gnu affero general public licen[sc]e", "3"),
    "lgpl": ("lesser", "gnu lesser general public licen[sc]e", "2 2.1 3"),
    "gpl": ("gnu", "gnu general public licen[sc]e", "1 2 3"),
    "gfdl": ("documentation", "gnu free documentation licen[sc]e", "1.1 1.2 1.3"),
    "apache": ("apache", "apache (?:software )?licen[sc]e", "1.0 1.1 2.0"),
    "mpl": ("mozilla", "mozilla public licen[sc]e", "1.0 1.1 2.0"),
    "epl": ("eclipse", "eclipse public licen[sc]e", "1.0 2.0"),
    "eupl": ("european", "european union public licen[sc]e", "1.0 1.1 1.2"),
    "cddl": ("distribution", "common development and distribution licen[sc]e", "1.0 1.1"),
    "cpl": ("common", "common public licen[sc]e", "1.0"),
    "osl": ("open", "open software licen[sc]e", "1.0 2.0 2.1 3.0"),
    "afl": ("academic", "academic free licen[sc]e", "1.1 1.2 2.0 2.1 3.0"),
    "artistic": ("artistic", "artistic licen[sc]e", "1.0 2.0"),
    "bsl": ("boost", "boost software licen[sc]e", "1.0"),
    "busl": ("business", "business source licen[sc]e", "1.0 1.1"),
    "ms-pl": ("microsoft", "microsoft public licen[sc]e", ""),
    "ms-rl": ("microsoft", "microsoft reciprocal licen[sc]e", ""),
    "isc": ("isc", "isc licen[sc]e", ""),
    "zlib": ("zlib", "zlib(?: libpng)? licen[sc]e", ""),
    "mit": ("mit", "mit licen[sc]e", ""),
    "bsd": ("bsd", "bsd licen[sc]e", ""),
    "wtfpl": ("want", "do what the fuck you want to public licen[sc]e", "1 2"),
    "unlicense": ("unlicense", "the unlicense", ""),
    "ofl": ("font", "(?:sil )?open font licen[sc]e", "1.0 1.1"),
    "odbl": ("database", "open (?:data commons open )?database licen[sc]e", "1.0"),
    "psf": ("python", "python software foundation licen[sc]e", "2"),
    "php": ("php", "php licen[sc]e", "3.0 3.01"),
    "postgresql": ("postgresql", "postgresql licen[sc]e", ""),
    "ruby": ("ruby", "ruby licen[sc]e", ""),
    "openssl": ("openssl", "openssl licen[sc]e", ""),
    "ncsa": ("ncsa", "(?:university of illinois )?ncsa open source licen[sc]e", ""),
    "upl": ("universal", "universal permissive licen[sc]e", "1.0"),
    "sspl": ("server", "server side public licen[sc]e", "1"),
    "elastic": ("elastic", "elastic licen[sc]e", "1.0 2.0"),
    "cecill": ("cecill", "cecill(?: free software)? licen[sc]e", "1.0 2.0 2.1"),
    "ecl": ("educational", "educational community licen[sc]e", "1.0 2.0"),
    "vim": ("vim", "vim licen[sc]e", ""),
    "w3c": ("w3c", "w3c software notice and licen[sc]e", ""),
}

#: Further names of a family: label: [(keyword, name as a pattern)]
OTHER_NAMES = {
    "lgpl": [("library", "gnu library general public licen[sc]e")],
    "mit": [("expat", "expat licen[sc]e"), ("x11", "x11 licen[sc]e")],
}

#: Forms of a Creative Commons licence after "cc" or its full name.
CREATIVE_COMMONS = {
    "cc-by": ("by", "attribution"),
    "cc-by-sa": ("by sa", "attribution share ?alike"),
    "cc-by-nd": ("by nd", "attribution no ?deriv(?:ative)?s?"),
    "cc-by-nc": ("by nc", "attribution non ?commercial"),
    "cc-by-nc-sa": ("by nc sa", "attribution non ?commercial share ?alike"),
    "cc-by-nc-nd": ("by nc nd", "attribution non ?commercial no ?deriv(?:ative)?s?"),
}

#: (label, keyword, sentences that only this licence holds)
SENTENCES = [
    ("mit", "hereby", ["permission is hereby granted free of charge to any person obtaining a copy of this software"]),
    ("mit", "deal", ["to deal in the software without restriction"]),
    ("bsd", "redistributions", [
        "redistributions of source code must retain the above copyright notice",
        "redistributions in binary form must reproduce the above copyright notice",
    ]),
    ("bsd-3-clause", "endorse", ["may be used to endorse or promote products derived from this software"]),
    ("isc", "modify", ["permission to use copy modify and or distribute this software for any purpose"]),
    ("zlib", "misrepresented", ["the origin of this software must not be misrepresented"]),
    ("gpl", "redistribute", ["you can redistribute it and or modify it under the terms of the gnu general"]),
    ("apache", "except", ["you may not use this file except in compliance with the license"]),
    ("mpl", "mpl", ["if a copy of the mpl was not distributed with this file"]),
    ("unlicense", "unencumbered", ["free and unencumbered software released into the public domain"]),
    ("public-domain", "domain", ["dedicated to the public domain", "placed in the public domain"]),
    ("cc0", "cc0", ["cc0 1 0 universal", "cc0"]),
    ("all-rights-reserved", "reserved", ["all rights reserved"]),
]


def _spoken(version: str) -> str:
    """A version as words: the dot ends a word."""
    return version.replace(".", " ")


def _in_context(tag: str, versioned: str) -> str:
    """A short name with its version; but for the GPL family, only next to the word licence.

    Other short names are words of their own: "EPL 1-0" may be a football score.
    """
    if tag.endswith("gpl"):
        return versioned
    return f"(?:licen[sc]e[sd]?(?: is| under| under the)? {versioned}|{versioned} licen[sc]e)"


def signature_rules() -> list[Rule]:
    """All rules in order: tagged identifiers, versions, sentences, names, phrases."""
    rules = []
    for label, (keyword, name, versions) in FAMILIES.items():
        tag = _spoken(label.replace("-", " "))
        names = [(keyword, name), *OTHER_NAMES.get(label, [])]
        rules.append(Rule(label, "spdx", f"spdx license identifier {tag}", 1, 1.0))
        for version in versions.split():
            full, said = f"{label}-{version}", _spoken(version)
            later = r"(?: or (?:any )?later)?"
            rules += [
                Rule(full, "spdx", f"spdx license identifier {tag} {said}(?: only| or later)?", 0, 1.0),
                *[Rule(full, word, f"{one} (?:version |v ?)?{said}{later}", 2, 0.98) for word, one in names],
                Rule(full, label.split("-")[0], _in_context(tag, f"{tag} (?:version |v ?)?{said}{later}"), 3, 0.8),
            ]
        for word, one in names:
            rules += [
                Rule(label, word, f"(?:licensed|released|distributed) under the (?:terms of the )?{one}", 4, 0.95),
                Rule(label, word, one, 6, 0.9),
            ]
    for label, (short, full) in CREATIVE_COMMONS.items():
        rules.append(Rule(label, "cc", f"cc {short}", 5, 0.9))
        rules.append(Rule(label, "creative", f"creative commons {full}(?: licen[sc]e)?", 5, 0.95))
        for version in ("1.0", "2.0", "2.5", "3.0", "4.0"):
            said = _spoken(version)
            rules.append(Rule(f"{label}-{version}", "cc", f"cc {short} {said}", 2, 0.98))
            rules.append(Rule(f"{label}-{version}", "creative", f"creative commons {full}(?: licen[sc]e)? {said}", 2, 0.98))
            rules.append(Rule(f"{label}-{version}", "creativecommons",
                              f"creativecommons org licenses {short} {said}", 1, 1.0))
    for label, keyword, sentences in SENTENCES:
        rules += [Rule(label, keyword, sentence, 3, 0.97) for sentence in sentences]
    return rules
