"""Licence scan by sentence rules.

Known licence sentences are found in a text however it wraps, punctuates or comments
them out. Their identifiers, in text order, are then matched against ordered rules: a
licence is reported where a rule's identifiers follow each other.
"""

from __future__ import annotations

import re

import pyarrow as pa
from pyspark.sql import Column, functions as F


def _pattern(words: str) -> re.Pattern:
    """A pattern in which a space stands for white space and punctuation that end no sentence."""
    between = r"(?:(?![.!?]\s)[\W_])"
    return re.compile(r"(?<!\w)(?:" + words.replace(" ?", between + "*").replace(" ", between + "+") + r")(?!\w|\.\d)", re.I)


#: Licences without versions, as notices name them.
_LICENCE = r"(?: licen[sc]e|(?=[.,;)\"'\n]|$|\s+(?:or|and)\s))"
PLAIN = {
    "MIT": _pattern(rf"(?:mit|expat){_LICENCE}"),
    "ISC": _pattern(rf"isc{_LICENCE}"),
    "BSD-2-Clause": _pattern(r"(?:bsd (?:2|two) clause|(?:2|two) clause bsd|(?:simplified|freebsd) bsd)(?: licen[sc]e)?"),
    "BSD-3-Clause": _pattern(r"(?:bsd (?:3|three) clause|(?:3|three) clause bsd|(?:new|modified|revised) bsd)(?: licen[sc]e)?"),
}
_NUMBER = r"(?:version |v\.? ?)?(\d(?:\.\d)?)"
#: Licences with versions, as notices name them, and the one meant when none is given.
#: The GNU licences let the user choose any version then.
VERSIONED = {
    "Apache": (_pattern(rf"apache(?: software)?(?: licen[sc]e)?(?: ?{_NUMBER})?(?: licen[sc]e)?"), "Apache-2.0"),
    "MPL": (_pattern(rf"(?:mozilla public licen[sc]e|mpl)(?: mpl)?(?: ?{_NUMBER})?"), "MPL-2.0"),
    "CC0": (_pattern(rf"(?:(?:cc|creative commons) )?(?:cc0|zero)(?: ?{_NUMBER})?(?: universal)?"), "CC0-1.0"),
}
_GNU = (r"(?:(?:version |v)(\d(?:\.\d)?)(?: of)? (?:the )?)?(?:gnu )?(?:%s)(?: l?a?gpl)?(?: as published by the free software foundation)?"
        rf"(?:(?: either)? ?{_NUMBER}(?: of the (?:gnu (?:\w+ )?general public )?licen[sc]e)?)?"
        r"( or (?:at your option )?(?:any )?(?:later|newer)(?: versions?)?|\+)?")
GNU = {
    "GPL": (_pattern(_GNU % r"general public licen[sc]e|gpl"), "GPL-1.0-or-later"),
    "LGPL": (_pattern(_GNU % r"(?:lesser|library) general public licen[sc]e|lgpl"), "LGPL-2.0-or-later"),
    "AGPL": (_pattern(_GNU % r"affero general public licen[sc]e|agpl"), "AGPL-1.0-or-later"),
}
_CREATIVE_COMMONS = _pattern(
    r"(?:cc|creative commons) (?:by|attribution)( nc| non ?commercial)?( sa| share ?alike)?( nd| no ?deriv\w+)?"
    rf"(?: ?{_NUMBER}| international {_NUMBER})?(?: international)?(?: licen[sc]e)?(?: ?{_NUMBER})?")

#: What comes before the name of a licence in a notice, and between two names.
_UNDER = re.compile(
    r"(?<!\bnot\s)(?<!\bnever\s)(?<!\blonger\s)" + _pattern(
        r"(?:licen[sc]ed|licen[sc]es (?:this (?:file|work|software)|it)|released|distributed|modify it|available|published|provided|shared)"
        r"(?: to you)? under(?: the terms(?: and conditions)? of)?(?: either)?(?: the| an?)?").pattern
    + r"[\W_]+|\blicen[sc]e[ \t]*[:=][\s\"']*", re.I)
_NEXT = re.compile(r"[\s,]+(?:and|or)(?:\s+the)?\s+", re.I)

#: Other known sentences: identifier, a word that every text with the sentence has, and the sentence.
SENTENCES = tuple((name, word, _pattern(words)) for name, word, words in (
    ("public-domain-notice", "domain", r"(?:is|are|been|released|placed|dedicated)(?: in| to| into)* the public domain"),
    ("rights-reserved", "reserved", r"all rights reserved"),
    ("apache-compliance", "compliance", r"you may not use this file except in compliance with the license"),
    ("apache-copy", "obtain", r"you may obtain a copy of the license at"),
    ("mit-grant", "sublicense",
     r"permission is hereby granted free of charge to any person obtaining a copy of this software and associated"
     r" documentation files the software to deal in the software without restriction including without limitation the"
     r" rights to use copy modify merge publish distribute sublicense and or sell copies of the software and to permit"
     r" persons to whom the software is furnished to do so subject to the following conditions"),
    ("mit-condition", "substantial",
     r"the above copyright notice and this permission notice(?: including the next paragraph)? shall be included in all"
     r" copies or substantial portions of the software"),
    ("isc-grant", "permission",
     r"permission to use copy modify and(?: or)? distribute this software for any purpose with or without fee is hereby"
     r" granted provided that the above copyright notice and this permission notice appear in all copies"),
    ("bsd-grant", "redistribution",
     r"redistribution and use in source and binary forms with or without modification are permitted provided that the"
     r" following conditions are met"),
    ("bsd-source", "redistributions",
     r"redistributions of source code must retain the above copyright notice this list of conditions and the following disclaimer"),
    ("bsd-binary", "redistributions",
     r"redistributions in binary form must reproduce the above copyright notice this list of conditions and the following"
     r" disclaimer in the documentation and or other materials provided with the distribution"),
    ("bsd-endorsement", "endorse",
     r"neither the names? of (?:(?!neither the name)[^;])+? may be used to endorse or promote products derived from this software without"
     r" specific prior written permission"),
    ("mpl-2.0-grant", "mozilla", r"this source code form is subject to the terms of the mozilla public license v\.? ?2\.0"),
    ("cc0-waiver", "waived", r"to the extent possible under law (?:(?!to the extent possible)[^;])+? waived all copyright and related or neighbou?ring rights"),
))

#: Licence rules: the identifiers that must follow each other, and the licence they
#: show. Earlier rules win, so whole licence texts come before single notices. The
#: identifier of a notice that names a licence is that licence.
RULES = (
    (("Apache-2.0", "apache-compliance", "apache-copy"), "Apache-2.0"),
    (("Apache-2.0", "apache-compliance"), "Apache-2.0"),
    (("bsd-grant", "bsd-source", "bsd-binary", "bsd-endorsement"), "BSD-3-Clause"),
    (("bsd-grant", "bsd-source", "bsd-binary"), "BSD-2-Clause"),
    (("MIT", "mit-grant", "mit-condition"), "MIT"),
    (("mit-grant", "mit-condition"), "MIT"),
    (("isc-grant",), "ISC"),
    (("mpl-2.0-grant",), "MPL-2.0"),
    (("cc0-waiver",), "CC0-1.0"),
    (("public-domain-notice",), "public-domain"),
    (("rights-reserved",), "all-rights-reserved"),
)
_PARTS = {name for name, _, _ in SENTENCES}

#: The licence expression of a file, reported as it stands.
_SPDX = re.compile(r"SPDX-License-Identifier:[ \t]*(\(*[\w.+-]*[\w+]\)*(?:[ \t]+(?:OR|AND|WITH)[ \t]+\(*[\w.+-]*[\w+]\)*)*)", re.I)

KIND = "array<struct<licence:string,start:int,end:int>>"


def _full(version: str) -> str:
    return version if "." in version else f"{version}.0"


def _named(text: str, at: int) -> tuple[str, int] | None:
    """The licence whose name starts at a place of a text, and the end of the name."""
    for licence, pattern in PLAIN.items():
        if m := pattern.match(text, at):
            return licence, m.end()
    for family, (pattern, usual) in VERSIONED.items():
        if m := pattern.match(text, at):
            return f"{family}-{_full(m[1])}" if m[1] else usual, m.end()
    for family, (pattern, usual) in GNU.items():
        if m := pattern.match(text, at):
            version = m[1] or m[2]
            return f"{family}-{_full(version)}-{'or-later' if m[3] else 'only'}" if version else usual, m.end()
    if m := _CREATIVE_COMMONS.match(text, at):
        terms = [term for term, given in zip(("NC", "SA", "ND"), m.groups()) if given]
        version = next(filter(None, m.groups()[3:]), None)
        return "-".join(["CC-BY", *terms, *([_full(version)] if version else [])]), m.end()
    return None


def _found(text: str | None) -> list[dict]:
    if not text:
        return []
    known, lower = [], text.lower()
    if "licen" in lower or "under" in lower:
        known += [(m[1], m.start(), m.end()) for m in _SPDX.finditer(text)]
        for m in _UNDER.finditer(text):
            start, at = m.start(), m.end()
            while name := _named(text, at):
                known.append((name[0], start, name[1]))
                following = _NEXT.match(text, name[1])
                if not following:
                    break
                start = at = following.end()
    known += [(name, *m.span()) for name, word, pattern in SENTENCES if word in lower for m in pattern.finditer(text)]
    known.sort(key=lambda k: k[1:])
    licences, at = [], 0
    while at < len(known):
        rule, licence = next(((r, x) for r, x in RULES if tuple(k[0] for k in known[at:at + len(r)]) == r), (known[at][:1], known[at][0]))
        if licence not in _PARTS:
            licences.append({"licence": licence, "start": known[at][1], "end": known[at + len(rule) - 1][2]})
        at += len(rule)
    return licences


def licences(text: str | Column = "text") -> Column:
    """The licences stated in a whole text, in order, with the stretch (code points) that states each.

    A text without a known sentence, an empty one and null have an empty list. Each
    statement is listed, also one that repeats an earlier one.
    """
    kind = pa.list_(pa.struct([("licence", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
    scan = F.arrow_udf(lambda texts: pa.array([_found(t) for t in texts.to_pylist()], kind), KIND)
    return scan.asNondeterministic()(text)
