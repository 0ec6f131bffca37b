"""Recognise licences in texts by the sentences they consist of.

Texts are cut into sentences, which are normalised to words and looked up among known
licence sentences: those of the licences' own texts and notices, and statements that name
licences ("released under the MIT License"). The identifiers found, in order, form a
sequence that ordered rules match: a rule names the sentences a licence needs, in their
order, with others allowed in between.
"""

from __future__ import annotations

import re
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_LICENCE = "(?: public)?(?: licen[sc]e)?"
_V = "(?: licen[sc]e)?(?: version| v)? ?"
_LATER = "(?: of the licen[sc]e)?(?: or(?: at your option)? any later version| or later| only)?"


def _gnu(kind: str, short: str, version: str) -> str:
    """Names of a licence of the GNU family; a version may follow who published it."""
    named = f"(?:gnu )?(?:{kind}general public licen[sc]e|{short})(?: {short})?(?: as published by the free software foundation)?"
    return named + (f"(?: either)?{_V}{version}{_LATER}" if version else "")


_GNU = {"AGPL": ("affero ", "agpl"), "LGPL": ("(?:lesser|library) ", "lgpl"), "GPL": ("", "gpl")}
_CC_PARTS = {"BY": "(?:by|attribution)", "NC": "(?:nc|non ?commercial)", "SA": "(?:sa|share ?alike)", "ND": "(?:nd|no ?deriv(?:ative)?s?)"}
_CC_KINDS = ("BY-NC-SA", "BY-NC-ND", "BY-NC", "BY-SA", "BY-ND", "BY")

#: Expressions for the names of licences in normalised text. Where several fit, the first holds.
NAMES = {
    "Apache-2.0": f"apache(?: software)?{_V}2(?: 0)?{_LICENCE}",
    "MIT": f"(?:mit|expat){_LICENCE}(?: mit)?",
    "BSD-3-Clause": f"(?:bsd 3 clause|3 clause bsd|(?:new|revised|modified) bsd){_LICENCE}",
    "BSD-2-Clause": f"(?:bsd 2 clause|2 clause bsd|simplified bsd){_LICENCE}",
    **{f"{name}-3.0": _gnu(*words, "3(?: 0)?") for name, words in _GNU.items()},
    "LGPL-2.1": _gnu(*_GNU["LGPL"], "2 1"),
    "GPL-2.0": _gnu(*_GNU["GPL"], "2(?: 0)?"),
    **{name: _gnu(*words, "") for name, words in _GNU.items()},
    "MPL-2.0": f"(?:mozilla public licen[sc]e|mpl)(?: mpl)?{_V}2(?: 0)?",
    "EPL-2.0": f"(?:eclipse public licen[sc]e|epl)(?: epl)?{_V}2(?: 0)?",
    "EPL-1.0": f"(?:eclipse public licen[sc]e|epl)(?: epl)?{_V}1(?: 0)?",
    "CC0-1.0": f"(?:creative commons )?(?:cc0|cc zero|zero)(?: v?1 0)?(?: universal)?{_LICENCE}",
    **{
        f"CC-{kind}-{version}": "(?:creative commons|cc)(?: cc)? "
        + " ".join(_CC_PARTS[part] for part in kind.split("-"))
        + f"{_V}{version.replace('.', ' ')}(?: international| unported)?{_LICENCE}"
        for kind, version in product(_CC_KINDS, ("4.0", "3.0", "2.0"))
    },
    "BSL-1.0": f"(?:boost software licen[sc]e|bsl){_V}1(?: 0)?",
    "ISC": f"isc{_LICENCE}",
    "Zlib": f"zlib{_LICENCE}",
    "Unlicense": "unlicen[sc]e",
}
#: Expressions for sentences of licence texts in normalised form, or for their telling part.
SENTENCES = {
    "mit-grant": "permission is hereby granted free of charge to any person obtaining a copy of this software",
    "mit-notice": "the above copyright notice and this permission notice shall be included in all copies",
    "as-is": "the software is provided as is without warranty of any kind",
    "bsd-use": "redistribution and use in source and binary forms with or without modification are permitted",
    "bsd-source": "redistributions of source code must retain the above copyright notice",
    "bsd-binary": "redistributions in binary form must reproduce the above copyright notice",
    "bsd-names": "neither the names? of",
    "isc-grant": "permission to use copy modify and (?:or )?distribute this software for any purpose with or without fee is hereby granted",
    "boost-grant": "permission is hereby granted free of charge to any person or organization obtaining a copy of the software and accompanying documentation",
    "zlib-grant": "permission is granted to anyone to use this software for any purpose including commercial applications",
    "zlib-altered": "altered source versions must be plainly marked as such",
    "public-domain": "this is free and unencumbered software released into the public domain",
    "cc0-deed": "has dedicated the work to the public domain by waiving all",
}
#: Licences with the sentences they need, in order. A statement that names a licence has its name as identifier.
LICENSE_RULES = (
    ("BSD-3-Clause", ("bsd-use", "bsd-source", "bsd-binary", "bsd-names")),
    ("BSD-2-Clause", ("bsd-use", "bsd-source", "bsd-binary")),
    ("MIT", ("mit-grant", "mit-notice", "as-is")),
    ("ISC", ("isc-grant",)),
    ("BSL-1.0", ("boost-grant",)),
    ("Zlib", ("zlib-grant", "zlib-altered")),
    ("Unlicense", ("public-domain",)),
    ("CC0-1.0", ("cc0-deed",)),
    *((name, (name,)) for name in NAMES),
)
#: Every known sentence has one of these, so other texts are not cut into sentences.
SIGNALS = (
    r"(?i)licen[sc]e|permission|redistribut|neither the name|free and unencumbered|public domain|gpl|apache|bsd|creative commons|zlib"
    r"|\b(?:cc|cc0|mpl|epl|bsl|isc)\b|\bunder\s+(?:the\s+)?mit\b"
)
#: Sentences end at full stops and the like before white space, except after "v." of a version, and at empty lines.
SENTENCE_END = r"(?<!\b[vV])[.!?]+[\"')\]]*(?=\s)|\n[^\p{L}\p{N}\n]*(?=\n)"

_ANY_NAME = f"(?:{'|'.join(NAMES.values())})(?![^ ])"
_LEAD = (
    "(?:(?:licen[sc]ed|released|distributed|available|published|provided|offered|covered|modify it)(?: \\w+)? (?:under|by)"
    "|subject to|spdx licen[sc]e identifier|^licen[sc]e(?: is)?)"
    "(?: the terms(?: and conditions)? of)?(?: either| both)?(?: of)?(?: the| an?)?"
)
_AND = "(?: and or| and| or)?(?: under)?(?: the terms of)?(?: the| an?)?"
#: A licence text begins with its name, followed by nothing, a date, a copyright line or an address.
_HEADING = f"^(?:the )?(?=[^$]*?licen[sc]e){_ANY_NAME}(?=(?: \\d+)?(?: \\w+ \\d{{4}})?(?: copyright.*| https? .*)?$)"
_STATEMENT = f"(?<!\\bnot )(?<!\\bnot be ){_LEAD} {_ANY_NAME}(?:{_AND} {_ANY_NAME})*"


def _first_that_fits(part: Column, expressions: dict[str, str]) -> Column:
    return F.coalesce(*(F.when(part.rlike(f"^(?:{expression})$"), F.lit(name)) for name, expression in expressions.items()))


def sentence_ids(text: Column) -> Column:
    """Identifiers of the known licence sentences in a text, in order, repeats included.

    Case, punctuation and line breaks within a sentence are ignored. A statement gives one
    identifier for each licence it names, and none if "not" comes right before it.
    """
    sentences = F.transform(
        F.split(text, SENTENCE_END), lambda s: F.trim(F.regexp_replace(F.lower(s), r"[^\p{L}\p{N}]+", " "))
    )
    known = F.lit(rf"(?<![^ ])({_STATEMENT}|{_HEADING}|(?:{'|'.join(SENTENCES.values())})(?![^ ]))")
    parts = F.flatten(F.transform(sentences, lambda s: F.regexp_extract_all(s, known, F.lit(1))))

    def identifiers(part: Column) -> Column:
        names = F.regexp_extract_all(part, F.lit(f"(?<![^ ])({_ANY_NAME})"), F.lit(1))
        own = _first_that_fits(part, SENTENCES)
        return F.when(own.isNotNull(), F.array(own)).otherwise(F.transform(names, lambda name: _first_that_fits(name, NAMES)))

    return F.when(text.rlike(SIGNALS), F.flatten(F.transform(parts, identifiers))).otherwise(F.array().cast("array<string>"))


def _in_order(names: tuple[str, ...]) -> str:
    return f" {' (.* )?'.join(map(re.escape, names))} "


def find_licenses(docs: DataFrame, rules: tuple = LICENSE_RULES) -> DataFrame:
    """docs with license_sentences (known sentences in order) and licenses (distinct, in rule order).

    A rule does not add a licence if an earlier one has claimed all its sentences, and a
    licence without a version gives way to one of the same kind with a version. Null and
    empty texts have neither; other columns and repeated rows stay as they are. Columns of
    docs that already have one of the two names are replaced.
    """
    found = docs.withColumn("license_sentences", sentence_ids(F.coalesce(F.col("text").cast("string"), F.lit(""))))
    sequence = F.concat(F.lit(" "), F.array_join("license_sentences", " "), F.lit(" "))
    names = []
    for i, (name, needed) in enumerate(rules):
        fits = sequence.rlike(_in_order(needed))
        for _, wider in rules[:i]:
            if set(needed) < set(wider):
                fits = fits & ~sequence.rlike(_in_order(wider))
        names.append(F.when(fits, F.lit(name)))
    licenses = F.array_distinct(F.array_compact(F.array(*names)))
    exact = F.filter(licenses, lambda a: ~F.exists(licenses, lambda b: F.startswith(b, F.concat(a, F.lit("-")))))
    return found.withColumn("licenses", F.when(F.size("license_sentences") > 0, exact).otherwise(F.array().cast("array<string>")))
