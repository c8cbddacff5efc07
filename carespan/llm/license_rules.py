"""Signature rules for licence texts and notices.

Texts are matched as lower-case words with one blank between them, so
``Apache License, Version 2.0`` reads ``apache license version 2 0``.  Every match
of a rule holds its keyword and its sign, with a blank at either end of the match,
so a rule is tried only on texts that hold both.  Rules are ordered: passages that
only one licence has come before notices, notices before mere mentions.
"""

from __future__ import annotations

from typing import NamedTuple

FULL_TEXT, NOTICE, IDENTIFIER, MENTION = 4, 3, 2, 1
CONFIDENCE = {FULL_TEXT: 1.0, NOTICE: 0.9, IDENTIFIER: 0.8, MENTION: 0.5}


class Rule(NamedTuple):
    label: str
    priority: int
    keyword: str
    pattern: str
    sign: str = ""


# How each licence is called: label, keyword, name.
NAMES = [
    ("mit", " mit ", r"mit(?: expat)?"),
    ("mit", " expat ", r"expat"),
    ("mit-0", " mit ", r"mit (?:no attribution|0)"),
    ("x11", "x11", r"x11"),
    ("isc", " isc ", r"isc"),
    ("apache-1.1", "apache", r"apache (?:software )?(?:license )?(?:version )?1 1"),
    ("apache-2", "apache", r"apache (?:software )?(?:license )?(?:version |v)?2(?: 0)?"),
    ("bsd-2-clause", "bsd", r"(?:bsd 2 clause|2 clause bsd|two clause bsd|simplified bsd|freebsd)"),
    ("bsd-3-clause", "bsd", r"(?:bsd 3 clause|3 clause bsd|three clause bsd|new bsd|modified bsd|revised bsd)"),
    ("bsd-4-clause", "bsd", r"(?:bsd 4 clause|4 clause bsd|original bsd|old bsd)"),
    ("0bsd", "bsd", r"(?:0bsd|zero clause bsd|bsd zero clause)"),
    ("gpl-1", " gnu ", r"gnu (?:general public license|gpl) (?:version |v)?1(?: 0)?"),
    ("gpl-2", " gnu ", r"gnu (?:general public license|gpl) (?:version |v)?2(?: 0)?"),
    ("gpl-3", " gnu ", r"gnu (?:general public license|gpl) (?:version |v)?3(?: 0)?"),
    ("gpl-2", "gpl", r"gpl ?(?:version |v)?2(?: 0)?"),
    ("gpl-3", "gpl", r"gpl ?(?:version |v)?3(?: 0)?"),
    ("lgpl-2", "library general", r"gnu library general public license (?:version |v)?2(?: 0)?"),
    ("lgpl-2.1", "lesser", r"gnu lesser general public license (?:version |v)?2 1"),
    ("lgpl-3", "lesser", r"gnu lesser general public license (?:version |v)?3(?: 0)?"),
    ("lgpl-2.1", "lgpl", r"lgpl ?(?:version |v)?2 1"),
    ("lgpl-3", "lgpl", r"lgpl ?(?:version |v)?3(?: 0)?"),
    ("agpl-3", "affero", r"gnu affero general public license (?:version |v)?3(?: 0)?"),
    ("agpl-3", "agpl", r"agpl ?(?:version |v)?3(?: 0)?"),
    ("gfdl", "documentation license", r"gnu free documentation license"),
    ("mpl-1.1", "mozilla", r"mozilla public license (?:version |v)?1 1"),
    ("mpl-2", "mozilla", r"mozilla public license (?:version |v)?2(?: 0)?"),
    ("mpl-2", "mpl", r"mpl ?(?:version |v)?2(?: 0)?"),
    ("epl-1", "eclipse", r"eclipse public license (?:version |v)?1(?: 0)?"),
    ("epl-2", "eclipse", r"eclipse public license (?:version |v)?2(?: 0)?"),
    ("edl-1", "eclipse", r"eclipse distribution license (?:version |v)?1(?: 0)?"),
    ("cddl-1", "cddl", r"cddl(?: (?:version |v)?1(?: [01])?)?"),
    ("cddl-1", "common development", r"common development and distribution license"),
    ("cpl-1", "common public", r"common public license(?: (?:version |v)?1(?: 0)?)?"),
    ("eupl-1.2", "european union", r"european union public licen[cs]e(?: (?:version |v)?1 2)?"),
    ("artistic-1", "artistic", r"artistic license(?: (?:version |v)?1(?: 0)?)?"),
    ("artistic-2", "artistic", r"artistic license (?:version |v)?2(?: 0)?"),
    ("perl", "perl", r"same terms as perl(?: itself)?"),
    ("python-2", "python", r"python (?:software foundation )?license(?: (?:version |v)?2)?"),
    ("ruby", "ruby", r"ruby license"),
    ("php-3", "php", r"php license(?: (?:version |v)?3(?: 0?1)?)?"),
    ("zlib", "zlib", r"zlib(?: libpng)?"),
    ("libpng", "libpng", r"libpng"),
    ("openssl", "openssl", r"openssl"),
    ("curl", "curl", r"curl"),
    ("boost-1", "boost", r"boost software license(?: (?:version |v)?1(?: 0)?)?"),
    ("unlicense", "unlicense", r"unlicense"),
    ("wtfpl", "wtfpl", r"wtfpl"),
    ("beerware", "beer", r"beer ?ware"),
    ("postgresql", "postgresql", r"postgresql"),
    ("ofl-1.1", "open font", r"(?:sil )?open font license(?: (?:version |v)?1 1)?"),
    ("afl-3", "academic free", r"academic free license(?: (?:version |v)?3(?: 0)?)?"),
    ("osl-3", "open software license", r"open software license(?: (?:version |v)?3(?: 0)?)?"),
    ("ms-pl", "microsoft", r"microsoft public license"),
    ("ms-rl", "microsoft", r"microsoft reciprocal license"),
    ("ncsa", "illinois", r"university of illinois ncsa(?: open source)?"),
    ("w3c", "w3c", r"w3c(?: software)?"),
    ("odbl-1", "open database", r"open (?:data commons open )?database license"),
    ("odc-by-1", "open data commons", r"open data commons attribution license"),
    ("pddl-1", "public domain dedication", r"public domain dedication and license"),
    ("bsl-1.1", "business source", r"business source license(?: (?:version |v)?1 1)?"),
    ("sspl-1", "server side", r"server side public license(?: (?:version |v)?1)?"),
    ("elastic-2", "elastic", r"elastic license(?: (?:version |v)?2(?: 0)?)?"),
    ("cc0", "cc0", r"cc0(?: 1 0)?"),
    ("cc0", "creative commons", r"creative commons zero"),
    ("cc-by-nc-nd", "cc by", r"cc by nc nd(?: [1-4] [05])?"),
    ("cc-by-nc-sa", "cc by", r"cc by nc sa(?: [1-4] [05])?"),
    ("cc-by-nc", "cc by", r"cc by nc(?: [1-4] [05])?"),
    ("cc-by-nd", "cc by", r"cc by nd(?: [1-4] [05])?"),
    ("cc-by-sa", "cc by", r"cc by sa(?: [1-4] [05])?"),
    ("cc-by", "cc by", r"cc by(?: [1-4] [05])?"),
    ("cc-by-nc-nd", "creative commons", r"creative commons attribution non ?commercial no ?deriv(?:ative)?s?(?: works)?"),
    ("cc-by-nc-sa", "creative commons", r"creative commons attribution non ?commercial share ?alike"),
    ("cc-by-nc", "creative commons", r"creative commons attribution non ?commercial"),
    ("cc-by-nd", "creative commons", r"creative commons attribution no ?deriv(?:ative)?s?(?: works)?"),
    ("cc-by-sa", "creative commons", r"creative commons attribution share ?alike"),
    ("cc-by", "creative commons", r"creative commons attribution"),
]

# How a licence is granted or named in running text, with the sign of each form.
GRANTED = r"(?:released |distributed |available |provided |licensed |published |is )"
UNDER = r"under (?:the )?(?:terms of )?(?:the )?{name}(?: public)?"
FORMS = [
    (NOTICE, "under ", GRANTED + "?" + UNDER + r"(?: licen[cs]e)?"),
    (NOTICE, "licen", r"licen[cs]e (?:is |type )?(?:the )?{name}"),
    (IDENTIFIER, "spdx", r"spdx license identifier {name}(?: only| or later)?"),
    (MENTION, "licen", r"{name} licen[cs]ed?"),
]
# Things also run under these, which is no notice.
PROGRAMS = {"x11", "zlib", "libpng", "openssl", "curl", "postgresql", "w3c"}
PROGRAM_NOTICE = f"(?:{GRANTED.replace('|is ', '')}{UNDER}(?: licen[cs]e)?|{UNDER} licen[cs]e)"

# Names that stand for the licence wherever they occur.
UNMISTAKABLE = ("license", "licen[cs]e", "gpl", "cc by", "cc0", "wtfpl", "unlicense", "creative commons")

# Passages of licence texts and common notices.
PASSAGES = [
    Rule("mit", FULL_TEXT, "permission is hereby granted",
         r"permission is hereby granted free of charge to any person obtaining a copy of this software"),
    Rule("isc", FULL_TEXT, "permission to use",
         r"permission to use copy modify and or distribute this software for any purpose with or without fee"),
    Rule("bsd", FULL_TEXT, "redistribution and use",
         r"redistribution and use in source and binary forms with or without modification are permitted"),
    Rule("bsd-3-clause", FULL_TEXT, "endorse or promote",
         r"may be used to endorse or promote products derived from this software"),
    Rule("bsd-4-clause", FULL_TEXT, "advertising materials",
         r"all advertising materials mentioning features or use of this software"),
    Rule("apache-2", FULL_TEXT, "apache license",
         r"licensed under the apache license version 2 0 the license"),
    Rule("gpl", FULL_TEXT, "free software foundation",
         r"under the terms of the gnu general public license as published by the free software foundation"),
    Rule("lgpl", FULL_TEXT, "free software foundation",
         r"under the terms of the gnu lesser general public license as published by the free software foundation"),
    Rule("agpl-3", FULL_TEXT, "free software foundation",
         r"under the terms of the gnu affero general public license as published by the free software foundation"),
    Rule("mpl-2", FULL_TEXT, "mozilla public license",
         r"this source code form is subject to the terms of the mozilla public license v 2 0"),
    Rule("boost-1", FULL_TEXT, "boost software license",
         r"distributed under the boost software license version 1 0"),
    Rule("zlib", FULL_TEXT, "as is without any express",
         r"this software is provided as is without any express or implied warranty"),
    Rule("unlicense", FULL_TEXT, "unencumbered",
         r"this is free and unencumbered software released into the public domain"),
    Rule("public-domain", NOTICE, "public domain",
         r"(?:released|dedicated|placed|is) (?:in|into|to|in to) the public domain"),
    Rule("gpl", MENTION, "public license", r"gnu general public license"),
    Rule("lgpl", MENTION, "lesser", r"gnu lesser general public license"),
    Rule("all-rights-reserved", MENTION, "all rights reserved", r"all rights reserved"),
    Rule("proprietary", NOTICE, "proprietary", r"(?:proprietary and confidential|confidential and proprietary)"),
    Rule("non-commercial", MENTION, "commercial use", r"(?:for )?non ?commercial use only"),
]


def license_rules() -> list[Rule]:
    """All rules, those with the higher priority first."""
    rules = list(PASSAGES)
    for label, keyword, name in NAMES:
        if any(part in name for part in UNMISTAKABLE):
            rules.append(Rule(label, MENTION, keyword, name))
        for priority, sign, form in FORMS:
            if sign == "under " and label in PROGRAMS:
                form = PROGRAM_NOTICE
            rules.append(Rule(label, priority, keyword, form.replace("{name}", name), sign))
    return sorted(rules, key=lambda rule: -rule.priority)


def gates() -> dict[str, list[str]]:
    """Keywords of the rules by sign; a text without any such pair matches no rule."""
    found: dict[str, set[str]] = {}
    for rule in license_rules():
        found.setdefault(rule.sign, set()).add(rule.keyword)
    return {sign: sorted(keywords) for sign, keywords in found.items()}
