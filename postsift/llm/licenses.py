"""Licence notices recognised from their sentences.

A sentence is normalised and mapped to the identifier of a known licence
sentence. Runs of identifiers in a text are then matched against rules, each an
ordered sequence of identifiers that names a licence. The first rule that fits
at a place wins, so longer rules come before the short ones they contain.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from postsift.llm.arrow import string_values

#: Free text before a licence's own words. It has no tab, which marks the cuts in a notice made of many parts.
BEFORE = r"[^\t]*"
#: What may stand before a licence's name, and between its name and version.
GIVEN = rf"(or |and )?(((this|the|all|our) {BEFORE} (is|are) )?(dual )?(released|licensed|distributed|available|published) under |licen[sc]e )?(either )?(the )?(terms of )?(the |a )?"
#: What may follow a licence's name.
MORE = r"( see .*| for details| as well)?"
VERSION = r"[ ,]*(version |v )?v?"
GNU = rf"({BEFORE}is free software )?you can redistribute it and or modify it under the terms of the gnu "
#: Known sentences as patterns over normalised text (lower case, words and numbers separated by one space).
SENTENCES = {
    "copyright": r"(portions )?copyright (c )?.*",
    "all-rights": r"all rights reserved",
    "number": r"\d{1,2}",
    "apache-2": rf"(this (work|file|software|project) is )?{GIVEN}apache (software )?(licen[sc]e)?{VERSION}2 0( the license| january 2004| licen[sc]e)?{MORE}",
    "apache-comply": r"you may not use this file except in compliance with the license",
    "apache-as-is": r"unless required by applicable law or agreed to in writing software distributed under the license is distributed on an as is basis.*",
    "mit-name": rf"{GIVEN}(mit|expat) licen[sc]e( mit)?{MORE}|licen[sc]e mit",
    "bsd-3-name": rf"{GIVEN}(bsd 3 clause|3 clause bsd|new bsd|revised bsd|modified bsd)( new or revised)? licen[sc]e{MORE}|licen[sc]e bsd 3 clause",
    "bsd-2-name": rf"{GIVEN}(bsd 2 clause|2 clause bsd|simplified bsd)( simplified)? licen[sc]e{MORE}|licen[sc]e bsd 2 clause",
    "isc-name": rf"{GIVEN}isc licen[sc]e( isc)?{MORE}|licen[sc]e isc",
    "isc-grant": r"permission to use copy modify and (or )?distribute this software for any purpose with or without fee is hereby granted provided that the above copyright notice and this permission notice appear in all copies",
    "mpl": rf"(.* subject to (the terms of )?the |{GIVEN})mozilla public licen[sc]e{VERSION}(?P<version>1 1|2 0)( the license)?",
    "epl": rf"(.* made available under the terms of the |{GIVEN})eclipse public licen[sc]e{VERSION}(?P<version>[12] 0)( which .*)?",
    "zlib-name": rf"{GIVEN}zlib( libpng)? licen[sc]e{MORE}|licen[sc]e zlib",
    "zlib-grant": r"permission is granted to anyone to use this software for any purpose including commercial applications and to alter it and redistribute it freely.*",
    "boost": rf"{GIVEN}boost software licen[sc]e{VERSION}1 0( .*)?",
    "artistic": rf"{GIVEN}(perl )?artistic licen[sc]e{VERSION}(?P<version>[12] 0){MORE}",
    "postgresql-name": rf"{GIVEN}postgresql licen[sc]e{MORE}|licen[sc]e postgresql",
    "postgresql-grant": r"permission to use copy modify and distribute this software and its documentation for any purpose without fee and without a written agreement is hereby granted.*",
    "gfdl": rf"({BEFORE} under the terms of the |{GIVEN})gnu free documentation licen[sc]e{VERSION}(?P<version>1 [123])( .*)?",
    "unlicense": rf"this is free and unencumbered software released into the public domain|{GIVEN}unlicense",
    "mit-grant": r"permission is hereby granted free of charge to any person obtaining a copy of this software.*",
    "mit-notice": r"the above copyright notice and this permission notice .*shall be included in all copies.*",
    "as-is": r"(the|this) software is provided (by .* )?as is .*",
    "no-liability": r"in no event shall .* be liable for any .*",
    "bsd-grant": r"redistribution and use in source and binary forms with or without modification are permitted.*",
    "bsd-source": r"(1 )?redistributions of source code must retain the above copyright notice.*",
    "bsd-binary": r"(2 )?redistributions in binary form must reproduce the above copyright notice.*",
    "bsd-endorse": r"(3 )?neither the name of .* may be used to endorse or promote products.*",
    "gpl-free": rf"{GNU}general public licen[sc]e.*? version (?P<version>[123])( .*)?",
    "lgpl-free": rf"{GNU}(lesser|library) general public licen[sc]e.*? version (?P<version>2 1|[23])( .*)?",
    "agpl-free": rf"{GNU}affero general public licen[sc]e.*? version (?P<version>3)( .*)?",
    "gpl-name": rf"{GIVEN}(gnu general public licen[sc]e|(gnu )?gpl){VERSION} ?(?P<version>[123])( 0)?( or (any )?later( version)?| only)?( \d+ \w+ \d{{4}})?",
    "lgpl-name": rf"{GIVEN}(gnu (lesser|library) general public licen[sc]e|(gnu )?lgpl){VERSION} ?(?P<version>2 1|[23])( 0)?( or (any )?later( version)?| only)?( \d+ \w+ \d{{4}})?",
    "agpl-name": rf"{GIVEN}(gnu affero general public licen[sc]e|(gnu )?agpl){VERSION} ?(?P<version>3)( 0)?( or (any )?later( version)?| only)?( \d+ \w+ \d{{4}})?",
    "gpl-warranty": rf"{BEFORE}without any warranty without even the implied warranty of merchantability.*",
    "cc": rf"(this {BEFORE} is )?(released|licensed) under (a |the )?(cc|creative commons) (?P<version>(?:by|attribution)(?: (?:nc|sa|nd|noncommercial|sharealike|noderivatives|noderivs))*( [1-4] [05])?)( international| unported| public| license)*",
    "cc0": rf"{BEFORE}(cc0 1 0|dedicated to the public domain).*",
}
#: Ordered rules: sequences of sentence identifiers and the licence each one names.
RULES = (
    (("bsd-grant", "bsd-source", "bsd-binary", "bsd-endorse"), "BSD-3-Clause"),
    (("bsd-grant", "bsd-source", "bsd-binary"), "BSD-2-Clause"),
    (("mit-grant", "mit-notice", "as-is"), "MIT"),
    (("mit-grant", "mit-notice"), "MIT"),
    (("mit-name",), "MIT"),
    (("apache-2", "apache-comply", "apache-as-is"), "Apache-2.0"),
    (("apache-2",), "Apache-2.0"),
    (("gpl-free", "gpl-warranty"), "GPL-{version}.0"),
    (("gpl-free",), "GPL-{version}.0"),
    (("gpl-name",), "GPL-{version}.0"),
    (("lgpl-free",), "LGPL-{number}"),
    (("lgpl-name",), "LGPL-{number}"),
    (("agpl-free",), "AGPL-{number}"),
    (("agpl-name",), "AGPL-{number}"),
    (("bsd-3-name",), "BSD-3-Clause"),
    (("bsd-2-name",), "BSD-2-Clause"),
    (("isc-grant",), "ISC"),
    (("isc-name",), "ISC"),
    (("mpl",), "MPL-{version}"),
    (("epl",), "EPL-{version}"),
    (("zlib-name",), "Zlib"),
    (("zlib-grant",), "Zlib"),
    (("boost",), "BSL-1.0"),
    (("artistic",), "Artistic-{version}"),
    (("postgresql-name",), "PostgreSQL"),
    (("postgresql-grant",), "PostgreSQL"),
    (("gfdl",), "GFDL-{version}"),
    (("unlicense",), "Unlicense"),
    (("cc",), "CC-{version}"),
    (("cc0",), "CC0-1.0"),
)
#: Full names of the parts of Creative Commons licences.
PARTS = {"attribution": "by", "noncommercial": "nc", "sharealike": "sa", "noderivatives": "nd", "noderivs": "nd"}
#: A tag that declares licences by their identifiers, and the identifiers in it.
TAG = re.compile(r"SPDX-License-Identifier:[ \t]*(\(*[\w.+-]+\)*(?:[ \t]+(?:AND|OR|WITH)[ \t]+\(*[\w.+-]+\)*)*)")
TAGGED = re.compile(r"(?<!WITH )(?<![\w.+-])(?!(?:AND|OR|WITH)\b)[\w.+-]+")
#: Line ends and punctuation can cut a notice that starts like this. Its parts are put together again: so many whatever
#: they hold, then all up to the end of the paragraph or the next sentence that names or grants a licence.
STARTS = re.compile(r"free software|you can redistribute|gnu|apache|mozilla|source code form|contents of this file|eclipse|accompanying materials|permission to use|permission is granted|free and unencumbered|(licensed|released|distributed|available|published) under")
NEAR_PARTS = 8
#: Identifiers that may stand between the sentences of a rule.
BETWEEN = {"copyright", "all-rights", "number"}
#: A text without any of these holds no known sentence.
HINT = re.compile(r"licen[sc]e|copyright|redistribut|permission|warranty|domain|creative|gpl|\bcc\b|cc0", re.I)
#: Marks of comments at the start of a line.
COMMENT = re.compile(r"^[ \t]*(?:/\*+|\*+/|\*+(?=\s)|//+|#+|;+|--+)", re.M)
#: Sentences end at a line with nothing on it, at a full stop before white space, at the end of a line before one
#: that starts a new sentence, or before a second licence. The colon of "License: MIT" ends none.
END = re.compile(r"(?:[.!?;]|(?<!icense)(?<!icence):)(?=\s)|\n(?=\s*(?:\n|[A-ZÀ-Ý0-9(]))|\s(?=(?:or|and) (?:under )?(?:the )?\w+ [Ll]icen[sc]e)")
PLAIN = re.compile(r"[^\w]+")
PARAGRAPH = re.compile(r"\n[ \t\r]*\n")


def _uncommented(text: str) -> str:
    """The text with spaces for the marks of comments, so that all places stay."""
    return COMMENT.sub(lambda mark: " " * len(mark[0]), text)


def sentences(text: str) -> Iterator[tuple[int, int]]:
    """Start and end of each sentence, without white space around it."""
    start = 0
    for end in [*(m.end() for m in END.finditer(text)), len(text)]:
        part = text[start:end]
        if body := part.strip():
            first = start + len(part) - len(part.lstrip())
            yield first, first + len(body)
        start = end


def across_cuts(known: dict[str, re.Pattern]) -> dict[str, tuple[re.Pattern, re.Pattern | None]]:
    """The patterns for notices whose parts are joined by tabs. They match from the start of a part to the end of one.

    With each comes the pattern of what stands before its first free text, if it has any.
    """
    spaced = {name: pattern.pattern.replace(" ", r"\s") for name, pattern in known.items()}
    whole = {name: re.compile(rf"(?:{re.sub(r'[.][*](?![?])', '.*?', p)})(?=\t|$)") for name, p in spaced.items()}
    first = {name: p.partition(".*")[0] if ".*" in p else "" for name, p in spaced.items()}
    return {name: (whole[name], re.compile(p + ")" * (p.count("(") - p.count(")"))) if p else None) for name, p in first.items()}


class _Stretch:
    """Parts ``first`` to ``stop`` of a text, any number of which may be one notice."""

    def __init__(self, plains: list[str], first: int, stop: int, cut: dict[str, tuple[re.Pattern, re.Pattern | None]]):
        self.stop, self.cut, self.parts, self.starts, at = stop, dict(cut), [], {}, 0
        for i in range(first, stop):
            if plains[i]:
                self.parts.append(i)
                self.starts[i] = at
                at += len(plains[i]) + 1
        self.joined = "\t".join(plains[i] for i in self.parts)

    def notice(self, part: int) -> tuple[str, int] | None:
        """Name and last part of the known sentence that starts with ``part`` and ends first."""
        start, end, best = self.starts[part], len(self.joined), None
        for name, (whole, opening) in [*self.cut.items()]:
            while end > start and (match := whole.match(self.joined, start, end)):
                best, last = name, match.end()
                end = self.joined.rfind("\t", start, last)
            if not best and opening and opening.match(self.joined, start):
                del self.cut[name]  # what should follow its free text comes nowhere below
        return (best, self.parts[bisect_right(self.parts, last, key=self.starts.get) - 1]) if best else None


def identify(text: str, known: dict[str, re.Pattern], cut: dict[str, tuple[re.Pattern, re.Pattern | None]]) -> list[tuple[str | None, int, int, str]]:
    """Identifier (or none), place and version of the sentences of a text.

    ``known`` has the patterns of sentences and ``cut`` the same ones :func:`across_cuts`.
    """
    def known_as(start: int, end: int) -> tuple[str | None, str, str]:
        plain = PLAIN.sub(" ", text[start:end].lower()).strip()
        for name, pattern in known.items():
            if plain and (match := pattern.fullmatch(plain)):
                return name, match.groupdict().get("version") or "", plain
        return None, "", plain

    text = _uncommented(text)
    parts = list(sentences(text))
    alone = [known_as(start, end) for start, end in parts]
    found, at, stretch = [], 0, None
    while at < len(parts):
        start, end = parts[at]
        name, version, plain = alone[at]
        at += 1
        if not name and STARTS.search(plain):
            for more in range(at, min(at + NEAR_PARTS, len(parts))):
                joined, version, _ = known_as(start, parts[more][1])
                if joined:
                    name, end, at = joined, parts[more][1], more + 1
                    break
            else:
                if not stretch or stretch.stop < at:
                    stop = at
                    while stop < len(parts) and alone[stop][0] in {None, *BETWEEN} and not PARAGRAPH.search(text, parts[stop - 1][1], parts[stop][0]):
                        stop += 1
                    stretch = _Stretch([x[2] for x in alone], at - 1, stop, cut)
                if stretch.stop > at + NEAR_PARTS and (notice := stretch.notice(at - 1)):
                    name, end, at = notice[0], parts[notice[1]][1], notice[1] + 1
                    version = known[name].fullmatch(PLAIN.sub(" ", text[start:end].lower()).strip()).groupdict().get("version") or ""
        found.append((name, start, end, version))
    return found


def declared(text: str) -> list[dict]:
    """Licences that tags in a text declare by their identifiers."""
    return [
        {"license": name[0], "start": tag.start(1) + name.start(), "end": tag.start(1) + name.end(), "sentences": ["tag"]}
        for tag in TAG.finditer(text)
        for name in TAGGED.finditer(tag[1])
    ]


def recognise(found: list[tuple[str | None, int, int, str]], rules=RULES) -> list[dict]:
    """Licences named by runs of sentence identifiers, from first to last, none overlapping."""
    named, at = [], 0
    while at < len(found):
        for sequence, licence in rules:
            used, i = [], at
            while i < len(found) and len(used) < len(sequence):
                if found[i][0] == sequence[len(used)]:
                    used.append(found[i])
                elif not used or found[i][0] not in BETWEEN:
                    break
                i += 1
            if len(used) == len(sequence):
                version = next((u[3] for u in used if u[3]), "")
                version = re.sub(r"(\d) (\d)$", r"\1.\2", version)
                version = "-".join(PARTS.get(part, part) for part in version.split()).upper()
                number = version if "." in version else f"{version}.0"
                named.append({"license": licence.format(version=version, number=number), "start": used[0][1], "end": used[-1][2], "sentences": list(sequence)})
                at = i - 1
                break
        at += 1
    return named


def find_licenses(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id, licenses`` for every row of ``docs``.

    ``licenses`` lists the notices of a text in order: ``license, start, end``
    (characters, end exclusive) and the identifiers of their ``sentences``. It
    is empty for null and empty texts and where no rule fits. An empty table
    gives an empty result.
    """
    item = "array<struct<license:string,start:bigint,end:bigint,sentences:array<string>>>"
    schema = T.StructType([T.StructField("id", docs.schema[id_col].dataType), T.StructField("licenses", T.DataType.fromDDL(item))])
    arrow = pa.list_(pa.struct([("license", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("sentences", pa.list_(pa.string()))]))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = {name: re.compile(pattern) for name, pattern in SENTENCES.items()}
        cut = across_cuts(known)
        for batch in batches:
            found = [
                sorted(recognise(identify(t, known, cut)) + declared(t), key=lambda x: x["start"]) if t and HINT.search(t) else []
                for t in string_values(batch.column(1))
            ]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, arrow)], names=["id", "licenses"])

    found = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(scan, schema)
    return found.withColumnRenamed("id", id_col)


def document_licenses(spark: SparkSession, root: str) -> DataFrame:
    """Licence notices in the whole ``documents`` table."""
    return find_licenses(spark.read.parquet(f"{root}/documents.parquet"))
