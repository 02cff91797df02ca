"""Which software and content licences a text names, by sentence rules.

A text is split into sentences, without the comment signs of source code, and each is
normalised. Notices say that something is under one or more licences, which are found by
name. A table maps the sentences of full licence texts to identifiers. Ordered rules then
say which sequences of identifiers stand for which licence; longer rules come first, so a
full licence text counts once and not again for the sentences that it shares with others.
"""

from __future__ import annotations

import re

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType

#: Identifier and pattern of each sentence of a licence text, in normalised form.
SENTENCES = [
    ("mit-grant", r"permission is hereby granted, free of charge, to any person obtaining a copy of this software .*"),
    ("mit-notice", r"the above copyright notice and this permission notice .*shall be included in all copies.*"),
    ("as-is", r"(the|this) software is provided (by .{1,200} )?as is,? .*"),
    ("bsd-grant", r"redistribution and use in source and binary forms, with or without modification, are permitted .*"),
    ("bsd-source", r"redistributions of source code must retain the above copyright notice.*"),
    ("bsd-binary", r"redistributions in binary form must reproduce the above copyright notice.*"),
    ("bsd-names", r"neither the name .* may be used to endorse or promote products derived from this software .*"),
    ("isc-grant", r"permission to use, copy, modify, and( or)? distribute this software for any purpose with or without fee is hereby granted, provided that .*"),
    ("cc0-waiver", r"to the extent possible under law, .* waived all copyright and related or neighbou?ring rights to .*"),
    ("spdx", r"spdx-licen[cs]e-identifier \S+( (with|or|and) \S+)*"),
]
#: Licence and the identifiers that must follow each other, longest rules first.
RULES = [
    ("BSD-3-Clause", ("bsd-grant", "bsd-source", "bsd-binary", "bsd-names", "as-is")),
    ("BSD-2-Clause", ("bsd-grant", "bsd-source", "bsd-binary", "as-is")),
    ("MIT", ("mit-grant", "mit-notice", "as-is")),
    ("ISC", ("isc-grant",)), ("CC0-1.0", ("cc0-waiver",)),
]
_VERSION = r"[ ,-]*(?:version|v\.?)? ?"
_GNU_VERSION = rf"(?: l?a?gpl)?(?:,? as published by the free software foundation)?(?:,? either)?{_VERSION}(\d(?:\.\d)?)\b"
#: Licence and pattern of its name in a notice. A version in the name fills the braces.
NAMES = [
    ("AGPL-{}", rf"(?:affero general public licen[cs]e|agpl){_GNU_VERSION}"),
    ("LGPL-{}", rf"(?:(?:lesser|library) general public licen[cs]e|lgpl){_GNU_VERSION}"),
    ("GPL-{}", rf"(?:general public licen[cs]e|gpl){_GNU_VERSION}"),
    ("AGPL-{}", r"version (\d(?:\.\d)?) of the gnu affero general public licen[cs]e"),
    ("LGPL-{}", r"version (\d(?:\.\d)?) of the gnu (?:lesser|library) general public licen[cs]e"),
    ("GPL-{}", r"version (\d(?:\.\d)?) of the gnu general public licen[cs]e"),
    ("Apache-2.0", rf"apache(?: software)?(?: licen[cs]e)?{_VERSION}2(?:\.0)?\b"),
    ("MIT", r"(?:mit|expat)(?= licen[cs]e|,| or | and | apache|$)"),
    ("BSD-3-Clause", r"(?:(?:3-clause|three-clause|new|modified|revised) bsd|bsd[ -]3-clause)\b"),
    ("BSD-2-Clause", r"(?:(?:2-clause|two-clause|simplified) bsd|bsd[ -]2-clause)\b"),
    ("MPL-{}", rf"(?:mozilla public licen[cs]e|mpl)(?: mpl)?{_VERSION}(\d\.\d)\b"),
    ("ISC", r"isc(?= licen[cs]e|,| or | and |$)"),
    ("CC0-1.0", r"(?:cc0|creative commons (?:zero|cc0))\b"),
]
_CC = re.compile(
    r"(?:cc|creative commons)[ -](?:by|attribution)\b((?:[ -](?:nc|non-?commercial|nd|no-?deriv(?:ative)?s|sa|share-?alike)\b)*)"
    rf"(?: licen[cs]e)?(?: international)?{_VERSION}(\d\.\d)?"
)
_LICENCES = [(name, re.compile(pattern)) for name, pattern in NAMES]
#: How a notice begins, and the words that may stand before and between the licences.
_NOTICE = re.compile(
    r"(?<!not )(?<!never )\b(?:(?:(?:re-?)?(?:released|licen[cs]ed|distributed)|available|published|provided|offered|"
    r"(?:modify|redistribute|distribute|copy|use) (?:it|them))(?: \w+){0,3}? under|covered by|subject to) "
)
_BETWEEN = re.compile(r"(?:(?:an?|the|terms|conditions|of|either|both|and|or|gnu|licen[cs]es?|international|public)\b[ ,]*|[ ,]+)*")
#: The most lines that a notice is wrapped over.
_LINES = 12
#: Signs that mark a line as a comment, and ends of comments.
_COMMENT = re.compile(r"^[ \t]*(?:/\*+!?|\*+(?!/)|//+!?|#+|;+|--+|<!--|%+|>+|dnl\b|rem\b)|\*+/|-->", re.IGNORECASE | re.MULTILINE)
#: A sentence ends at a stop before white space, at an empty line or where a list item begins.
_STOP = re.compile(r"(?<=[.!?])(?<!\bv\.)\s+(?=\S)|\n\s*\n|:[ \t]*\n|\n(?=\s*(?:[-*(]|\d+[.)]|spdx))", re.IGNORECASE)
#: Every licence sentence holds one of these, so a text without them is passed over.
_HINT = re.compile(r"licen[cs]e|permission|redistribut|copyright|provided|neither the name|\bunder\b|covered by|subject to", re.IGNORECASE)
_KNOWN = re.compile("|".join(f"(?P<s{i}>{pattern})" for i, (_, pattern) in enumerate(SENTENCES)))
_NAMES = {f"s{i}": name for i, (name, _) in enumerate(SENTENCES)}


def normalised(sentence: str) -> str:
    """Lower case, one space between words, without quotes, comment signs, brackets and the final stop."""
    text = re.sub(r"""["'“”‘’()\[\]#*/:;]+""", " ", sentence.lower())
    return re.sub(r"\s+", " ", text).strip(" .!?,-")


def _licence_at(text: str, at: int) -> tuple[str, int] | None:
    """The licence whose name begins at a place of a normalised text, and where the name ends."""
    if match := _CC.match(text, at):
        parts = re.sub(r"non-?commercial", "nc", match[1])
        parts = re.sub(r"no-?deriv(?:ative)?s", "nd", re.sub(r"share-?alike", "sa", parts))
        return "-".join(["CC-BY", *parts.upper().replace("-", " ").split(), match[2] or "4.0"]), match.end()
    for name, pattern in _LICENCES:
        if match := pattern.match(text, at):
            version = match[1] if match.re.groups else ""
            return name.format(version if "." in version else f"{version}.0"), match.end()
    return None


def noticed_licences(text: str) -> list[str]:
    """The licences that a part of a text says something is under."""
    text, found, done = normalised(text), [], 0
    for notice in _NOTICE.finditer(text):
        at = max(done, notice.end())
        while licence := _licence_at(text, _BETWEEN.match(text, at).end()) or _licence_at(text, at):
            found.append(licence[0])
            at = done = licence[1]
    return found


def _notices(sentence: str) -> list[tuple[str, int]]:
    """The licences in the notices of a sentence, each with the start of the last line that it can be read from."""
    lines = [(m.start(), m.end()) for m in re.finditer(r"[^\n]*\S[^\n]*", sentence)]
    found = []
    for i, (start, _) in enumerate(lines):
        end = lines[min(i + _LINES, len(lines)) - 1][1]
        here = noticed_licences(sentence[start:end])
        later = noticed_licences(sentence[lines[i + 1][0] : end]) if here and i + 1 < len(lines) else []
        found += [(name, start) for name in here[: len(here) - len(later)]]
    return found


def sentence_ids(text: str) -> list[tuple[str, int]]:
    """The licence sentences of a text in order: identifier, or ``=`` and a licence, and start (in characters)."""
    if not _HINT.search(text):
        return []
    text = _COMMENT.sub(lambda signs: " " * len(signs[0]), text)  # all else keeps its place
    found, start = [], 0
    for stop in [*_STOP.finditer(text), None]:
        sentence = text[start : stop.start() if stop else len(text)]
        if not _HINT.search(sentence):
            start = stop.end() if stop else start
            continue
        here = [(f"={name}", start + at) for name, at in _notices(sentence)]
        # A sentence may stand on a line of its own after text that has no stop.
        for at, part in ((start, sentence), *((start + m.start(), m[0]) for m in re.finditer(r"[^\n]+", sentence) if "\n" in sentence)):
            if _HINT.search(part) and (match := _KNOWN.fullmatch(normalised(part))):
                name = next(_NAMES[k] for k, v in match.groupdict().items() if v)
                here.append(("=" + part.split(":", 1)[-1].strip() if name == "spdx" else name, at))
                if part is sentence:
                    break
        found += sorted(((name, at + len(text[at:]) - len(text[at:].lstrip())) for name, at in here), key=lambda known: known[1])
        start = stop.end() if stop else start
    return found


def licences(text: str) -> list[tuple[str, int]]:
    """The licences that a text names, in order: name and start (in characters)."""
    ids, found, i = sentence_ids(text), [], 0
    while i < len(ids):
        name, start = ids[i]
        if name.startswith("="):
            found.append((name[1:], start))
            i += 1
            continue
        following = tuple(n for n, _ in ids[i : i + 5])
        rule = next(((licence, rule) for licence, rule in RULES if following[: len(rule)] == rule), None)
        if rule:
            found.append((rule[0], start))
        i += len(rule[1]) if rule else 1
    return found


@F.pandas_udf(ArrayType(StructType([StructField("licence", StringType()), StructField("start", IntegerType())])))
def _licences(texts: pd.Series) -> pd.Series:
    return pd.Series([[{"licence": name, "start": start} for name, start in licences(text)] for text in texts], dtype=object)


def licence_mentions(text: Column | str) -> Column:
    """An array of ``licence, start`` for a text column; empty for null texts and those that name none."""
    return _licences(F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit("")))


def corpus_licences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per document, the licences that it names, where, and how many different ones."""
    docs: DataFrame = spark.read.parquet(f"{sf_dir}/documents.parquet")
    found = docs.select("doc_id", licence_mentions("text").alias("mentions"))
    names = F.array_sort(F.array_distinct(F.col("mentions.licence")))
    return found.select("doc_id", names.alias("licences"), F.size(names).alias("n_licences"), "mentions")
