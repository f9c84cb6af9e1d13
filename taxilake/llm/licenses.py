"""Recognises licences in texts by their sentences.

A text is cut into sentences, and those that read like legal text are
normalised and mapped to identifiers of known licence sentences.  Licences are
then rules over the sequence of identifiers, tried in order; a rule uses up
the sentences it matches, so a full licence text isn't also reported as the
shorter notice it contains.  All steps are built-in SQL expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from taxilake.llm.rows import held, released

#: Sentences without one of these words are never legal text.
LEGAL = ("licen[cs]|copyright|warrant|redistribut|permission|permitted|liable|endorse|unencumbered|rights reserved"
         r"|creative\s+commons|\bcc[\s-]+by\b|under\s[^.]*gpl")
#: Ends of sentences; not the point of "v. 2.0", nor marks inside a licence's usual notice.
ENDS = r"(?<=[.!?;:])(?<!(?i:\bv\.|\bver\.|license-identifier:|software foundation;))\s+|\n\s*\n"

_UNDER = r"(?:.* )?(?:licensed|released|distributed|available|published|provided) under (?:the )?(?:terms of the )?"
_SPDX = r".*spdx license identifier "
_VERSION = r"(?:version |v(?:er)?\.? ?)?"
_GNU = r".*under the terms of the gnu {} ?public license as published by the free software foundation.*"
_CREATIVE = [f"by{kind}" for kind in ("", " sa", " nc", " nd", " nc sa", " nc nd")]
_TERMS = {"by": "(?:by|attribution)", "sa": "(?:sa|share ?alike)", "nc": "(?:nc|non ?commercial)",
          "nd": "(?:nd|no ?deriv(?:ative)?s?(?: works)?)"}

#: Known sentences: identifier, and pattern of the whole normalised sentence
#: (lower case; letters, digits and points; single spaces).
SENTENCES: list[tuple[str, str]] = [
    ("mit-named", _UNDER + r"(?:mit|expat) licen[cs]e.*|" + _SPDX + "mit(?: .*)?"),
    ("mit-grant", r".*permission is hereby granted free of charge to any person obtaining a copy of this software.*"),
    ("mit-notice", r".*copyright notice and this permission notice.* shall be included in all copies.*"),
    ("mit-no-warranty", r".*the software is provided as is without warranty of any kind.*"),
    ("mit-no-liability", r".*in no event shall the authors or copyright holders be liable.*"),
    ("isc-grant", r".*permission to use copy modify and (?:or )?distribute this software for any purpose with or without fee is hereby granted.*"),
    ("isc-no-warranty", r".*the software is provided as is and the author disclaims all warranties.*"),
    ("isc-named", _UNDER + r"isc licen[cs]e.*|" + _SPDX + "isc(?: .*)?"),
    ("apache-2.0-named", _UNDER + r"apache (?:(?:software )?licen[cs]e " + _VERSION + r"2|2(?:\.0)? licen[cs]e).*|"
     + _SPDX + r"apache 2\.0.*"),
    ("apache-comply", r".*you may not use this file except in compliance with the license.*"),
    ("apache-no-warranty", r".*unless required by applicable law or agreed to in writing software distributed under the license.*"),
    ("bsd-grant", r".*redistribution and use in source and binary forms with or without modification are permitted.*"),
    ("bsd-source", r".*redistributions of source code must retain the above copyright notice.*"),
    ("bsd-binary", r".*redistributions in binary form must reproduce the above copyright notice.*"),
    ("bsd-endorse", r".*neither the names? of .* may be used to endorse or promote products.*"),
    ("bsd-3-named", _UNDER + r"(?:3 clause bsd|bsd 3 clause|new bsd|modified bsd) licen[cs]e.*|" + _SPDX + "bsd 3 clause(?: .*)?"),
    ("bsd-2-named", _UNDER + r"(?:2 clause bsd|bsd 2 clause|simplified bsd) licen[cs]e.*|" + _SPDX + "bsd 2 clause(?: .*)?"),
    ("mpl-2.0-named", r".*mozilla public licen[cs]e " + _VERSION + r"2(?:\.0)?.*|" + _SPDX + r"mpl 2\.0.*"),
    ("unlicense", r".*this is free and unencumbered software released into the public domain.*|" + _SPDX + "unlicense(?: .*)?"),
    ("all-rights", r".*all rights reserved\.?"),
    ("copyright", r".*copyright (?:c )?[0-9]{4}.*"),
]
#: GNU licences by family and version, as named in a sentence or its header.
for _family, _words in (("lgpl", "(?:lesser|library) general"), ("agpl", "affero general"), ("gpl", "general")):
    for _version in ("2", "2.1", "3"):
        _number = _version.replace(".", r"\.") + (r"(?:\.0)?" if len(_version) == 1 else "") + r"(?![0-9.]*[0-9])"
        _named = (rf"(?:{_UNDER}|{_SPDX})(?:gnu {_words} public licen[cs]e|(?:gnu )?{_family}(?: licen[cs]e)?) ?"
                  rf"{_VERSION}{_number}")
        SENTENCES += [
            (f"{_family}-{_version}-later", _GNU.format(_words) + rf"version {_number}.*any later version.*"),
            (f"{_family}-{_version}-only", _GNU.format(_words) + rf"version {_number}.*"),
            (f"{_family}-{_version}-later", _named + " or (?:any )?later.*"),
            (f"{_family}-{_version}-only", _named + ".*"),
            (f"{_family}-{_version}-only", rf".*under the terms of the gnu {_words} public licen[cs]e {_VERSION}{_number}"
             " (?:only )?as published by the free software foundation.*"),
        ]
#: Creative Commons licences by terms and version.
SENTENCES += [(f"cc-{kind.replace(' ', '-')}-{version}",
               rf".*(?:cc|creative commons) {' '.join(_TERMS[term] for term in kind.split())} (?:licen[cs]e )?"
               rf"{_VERSION}{version.replace('.', chr(92) + '.')}(?![0-9]).*")
              for kind in _CREATIVE for version in ("1.0", "2.0", "2.5", "3.0", "4.0")]

#: Licences in the order they are tried: name, and the identifiers that show
#: it, in order; others may stand between them.
RULES: list[tuple[str, tuple[str, ...]]] = [
    ("MIT", ("mit-grant", "mit-notice", "mit-no-warranty", "mit-no-liability")),
    ("MIT", ("mit-grant", "mit-notice", "mit-no-warranty")),
    ("BSD-3-Clause", ("bsd-grant", "bsd-source", "bsd-binary", "bsd-endorse")),
    ("BSD-2-Clause", ("bsd-grant", "bsd-source", "bsd-binary")),
    ("ISC", ("isc-grant", "isc-no-warranty")),
    ("Apache-2.0", ("apache-2.0-named", "apache-comply", "apache-no-warranty")),
    ("Apache-2.0", ("apache-2.0-named",)),
    ("MIT", ("mit-named",)),
    ("ISC", ("isc-named",)),
    ("BSD-3-Clause", ("bsd-3-named",)),
    ("BSD-2-Clause", ("bsd-2-named",)),
    ("MPL-2.0", ("mpl-2.0-named",)),
    ("Unlicense", ("unlicense",)),
]
for _name in dict.fromkeys(name for name, _ in SENTENCES):
    _family, _, _rest = _name.partition("-")
    if _family.endswith("gpl"):
        _version, _, _later = _rest.partition("-")
        RULES.append((f"{_family.upper()}-{_version if '.' in _version else _version + '.0'}"
                      f"-{'or-later' if _later == 'later' else 'only'}", (_name,)))
    elif _family == "cc":
        RULES.append((_name.upper(), (_name,)))
RULES.append(("Proprietary", ("all-rights",)))


def _sentences(text: Column) -> Column:
    """Sentences that may be legal text, normalised, in order."""
    parts = F.split(text, ENDS)
    # "GPL-2.0+" stands for version 2.0 or later.
    plain = F.transform(F.filter(parts, lambda s: F.lower(s).rlike(LEGAL)), lambda s: F.trim(
        F.regexp_replace(F.regexp_replace(F.regexp_replace(F.lower(s), r"(?<=[0-9])\+", " or later"), r"[^\p{L}\p{N}.]+|\.(?![0-9])", " "), " +", " ")))
    return plain


def _identifiers(sentences: Column) -> Column:
    """The known identifier of each sentence; ``unknown`` for the others."""
    def identifier(sentence: Column) -> Column:
        known = None
        for name, pattern in SENTENCES:
            test = sentence.rlike(f"^(?:{pattern})$")
            known = F.when(test, name) if known is None else known.when(test, name)
        return known.otherwise("unknown")
    return F.transform(sentences, identifier)


def _licences(identifiers: Column) -> Column:
    """Apply the rules in order to the identifiers, each using up what it matches."""
    gap = "(.*?)"  # a repeated group here would take a stack frame for each sentence
    rules = F.array(*[F.struct(
        F.lit(name).alias("name"),
        F.lit(gap.join(f" {part.replace('.', chr(92) + '.')}(?= |$)" for part in parts)).alias("shows"),
        F.lit("".join(f"${n}" for n in range(1, len(parts)))).alias("rest")) for name, parts in RULES])
    start = F.struct(F.concat(F.lit(" "), F.array_join(identifiers, " ")).alias("left"),
                     F.array().cast("array<string>").alias("found"))
    done = F.aggregate(rules, start, lambda state, rule: F.struct(
        F.regexp_replace(state["left"], rule["shows"], rule["rest"]).alias("left"),
        F.when(F.regexp_like(state["left"], rule["shows"]),
               F.array_append(state["found"], rule["name"])).otherwise(state["found"]).alias("found")))
    return F.array_sort(F.array_distinct(done["found"]))


def with_licences(docs: DataFrame) -> DataFrame:
    """Add ``licences`` and ``licence_sentences`` to each document.

    ``licences`` holds the sorted SPDX names found in the whole ``text``
    ("Proprietary" for all rights reserved), and ``licence_sentences`` the
    identifiers of its legal sentences in order, ``unknown`` for those that no
    pattern knows.  Sentences are read both line by line and across line
    breaks, as licence texts are often wrapped.  Both are empty for null and
    blank texts and texts without legal sentences.  Other columns stay as they
    are; existing columns of the two names are replaced.
    """
    nothing = F.array().cast("array<string>")
    legal = F.lower("text").rlike(LEGAL)
    # Comment marks at the start of lines are no part of a wrapped sentence.
    joined = F.regexp_replace("text", r"(?<=\S)[ \t]*\n[ \t]*(?:[*#/;-]+[ \t]+)?(?=[^\s*#/;-])", " ")
    by_line = F.flatten(F.transform(F.split("text", "\n"), _sentences))
    found = held(docs, wrapped=F.when(legal, _identifiers(_sentences(joined))).otherwise(nothing),
                 lines=F.when(legal, _identifiers(by_line)).otherwise(nothing))
    # Whichever reading knows more of the sentences tells what they are.
    known = {c: F.size(F.filter(c, lambda s: s != "unknown")) for c in ("wrapped", "lines")}
    sentences = F.when(known["wrapped"] > known["lines"], F.col("wrapped")).otherwise(F.col("lines"))
    licences = F.when(F.size("wrapped") + F.size("lines") > 0, F.array_sort(F.array_union(
        _licences(F.col("wrapped")), _licences(F.col("lines"))))).otherwise(nothing)
    return released(found, docs.columns, licences=licences, licence_sentences=sentences)
