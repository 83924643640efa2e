"""Recognising licence texts by a digest of their normal form."""

from __future__ import annotations

from functools import reduce
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

TEXTS = Path(__file__).parent / "licence_texts"

def _gnu_notices(work: str, kind: str, version: str) -> list[str]:
    """The notices that the GNU licences ask for, with and without later versions."""
    start = f"This {work} is free software; you can redistribute it and/or modify it under the terms of the GNU {kind} Public License "
    return [
        f"{start}as published by the Free Software Foundation; either version {version} of the License, or (at your option) any later version.",
        f"{start}as published by the Free Software Foundation; version {version} of the License.",
        f"{start}version {version} as published by the Free Software Foundation.",
    ]


#: Notices that name a licence: the official ones, and short ones in common use.
NOTICES = {
    "Apache-2.0": [
        "Licensed under the Apache License, Version 2.0.",
        'Licensed under the Apache License, Version 2.0 (the "License");',
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License.',
    ],
    "CC-BY-4.0": ["Licensed under CC BY 4.0.", "This work is licensed under a Creative Commons Attribution 4.0 International License."],
    "CC-BY-NC-4.0": ["Licensed under CC BY-NC 4.0.", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."],
    "CC-BY-SA-4.0": ["Licensed under CC BY-SA 4.0.", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."],
    "GPL-2.0": [*_gnu_notices("program", "General", "2"), "Licensed under the GNU General Public License, version 2."],
    "GPL-3.0": [
        *_gnu_notices("program", "General", "3"),
        "This work is licensed under the GNU General Public License, version 3.",
        "Licensed under the GNU General Public License, version 3.",
    ],
    "LGPL-2.1": [notice for work in ("library", "program") for notice in _gnu_notices(work, "Lesser General", "2.1")],
    "LGPL-3.0": [notice for work in ("library", "program") for notice in _gnu_notices(work, "Lesser General", "3")],
    "MIT": ["Released under the MIT License.", "Licensed under the MIT License."],
    "MPL-2.0": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. "
        "If a copy of the MPL was not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/."
    ],
    "all-rights-reserved": ["All rights reserved."],
}
#: Words that tell where a wrapped notice may start.
HEAD_WORDS = 4
#: Many copies of a licence end here, without the advice on how to apply it.
END_OF_TERMS = "END OF TERMS AND CONDITIONS"

#: Spellings that count as equal, in lower case: the second stands for both.
SPELLINGS = [
    ("licence", "license"),
    ("copyright owner", "copyright holder"),
    ("acknowledgement", "acknowledgment"),
    ("authorisation", "authorization"),
    ("authorised", "authorized"),
    ("organisation", "organization"),
    ("favour", "favor"),
    ("whilst", "while"),
    ("wilful", "willful"),
    ("non commercial", "noncommercial"),
    ("sub license", "sublicense"),
    ("per cent", "percent"),
    ("https", "http"),
    ("59 temple place suite 330 boston ma 02111 1307 usa", "51 franklin street fifth floor boston ma 02110 1301 usa"),
]


#: Lines that begin like a copyright line, and those that surely are one. A long text can be wrapped before the word
#: "copyright" or a point "(c)"; a short one may have a copyright line without a year.
COPYRIGHT_LINES = r"copyright\b(?! holder| owner)|\(c\)|©"
DATED_COPYRIGHT_LINES = r"copyright\s*(?:\(c\)|©|\d{4}|[<\[{])|\(c\)\s*(?:copyright|\d{4}|[<\[{])|©"


def normal_lines(text: str | Column, left_out: str = COPYRIGHT_LINES) -> Column:
    """The lines of a text without case, punctuation, copyright lines and differences of spelling.

    Empty lines go. A null text has no lines.
    """
    lowered = F.lower(F.coalesce(text, F.lit("")))
    written = F.regexp_replace(lowered, rf"(?m)^[^\p{{L}}\p{{N}}\n]*(?:{left_out})[^\n]*", "")
    plain = F.regexp_replace(written, r"[^\p{L}\p{N}\n]+", " ")
    spelled = reduce(lambda t, pair: F.replace(t, F.lit(pair[0]), F.lit(pair[1])), SPELLINGS, plain)
    return F.filter(F.transform(F.split(spelled, "\n"), lambda line: F.trim(line)), lambda line: line != "")


def digest(lines: Column) -> Column:
    """SHA-256 of lines joined into one; the same text wrapped otherwise has the same digest."""
    return F.sha2(F.array_join(lines, " "), 256)


def known_licences(spark: SparkSession) -> DataFrame:
    """``licence`` and ``text`` of the licence texts and notices that come with the library.

    Whole texts: Apache 2.0, Artistic 1.0, BSD with two and three clauses, CC0,
    GFDL 1.2 and 1.3, GPL 1 to 3, ISC, LGPL 2 to 3, MIT, MPL 1.1 and 2.0, and
    Zlib. Of the other Creative Commons licences only notices are known.
    """
    texts = [(file.stem, file.read_text(encoding="utf-8")) for file in sorted(TEXTS.glob("*.txt"))]
    texts += [(licence, notice) for licence, notices in NOTICES.items() for notice in notices]
    for licence, text in list(texts):
        terms, end, _ = text.partition(END_OF_TERMS)
        texts += [(licence, terms), (licence, terms + end)] if end else []
    return spark.createDataFrame(pa.table({"licence": [name for name, _ in texts], "text": [text for _, text in texts]}))


def licence_matches(docs: DataFrame, known: DataFrame) -> DataFrame:
    """``doc_id``, ``licence`` and ``notices`` for every row of ``docs``.

    ``licence`` names the known text that the whole document equals in normal
    form, null if none. ``notices`` lists, by name and without repeats, the
    known texts that a line of it equals; known texts of one line may also be
    wrapped, at any width. ``known`` has ``licence`` and ``text``; of entries with the same normal form the first by name counts.

    Null and empty texts match nothing. Rows that share a ``doc_id``, null
    included, are parts of one document and share their matches.
    """
    lines, undated, whole = F.col("lines"), F.col("undated"), F.col("unit.whole")
    forms = normal_lines("text", DATED_COPYRIGHT_LINES).alias("lines"), normal_lines("text").alias("undated")
    digests = known.select("licence", *forms).select("licence", F.explode(F.filter(F.array(lines, undated), lambda form: F.size(form) > 0)).alias("lines"))
    single = digests.where(F.size("lines") == 1).select(F.split(F.col("lines")[0], " ").alias("words"))
    heads = single.select(F.array_join(F.slice("words", 1, HEAD_WORDS), " ")).distinct().toArrow().column(0).to_pylist()
    # A notice takes at most as many lines as it has words.
    longest = single.agg(F.max(F.size("words"))).first()[0] or 1
    digests = digests.groupBy(digest(lines).alias("digest")).agg(F.min("licence").alias("licence"))

    unit = lambda is_whole, value: F.struct(F.lit(is_whole).alias("whole"), value.alias("digest"))
    begins = lambda i: F.array_join(F.slice(lines, i + 1, HEAD_WORDS), " ").rlike(rf"^(?:{'|'.join(heads)})\b")
    starts = F.filter(F.transform(lines, lambda line, i: F.when(begins(i), i + 1)), F.isnotnull)
    lengths = F.sequence(F.lit(2), F.lit(max(longest, 2)))
    wrapped = F.flatten(F.transform(starts, lambda i: F.transform(lengths, lambda n: unit(False, digest(F.slice(lines, i, n))))))
    units = F.concat(F.array(unit(True, digest(lines)), unit(True, digest(undated))), F.transform(lines, lambda line: unit(False, F.sha2(line, 256))), wrapped)
    probes = docs.select("doc_id", *forms).select("doc_id", F.explode(units).alias("unit"))
    found = (
        probes.join(digests, F.col("unit.digest") == digests["digest"])
        .groupBy(F.col("doc_id").alias("_id"))
        .agg(F.min(F.when(whole, F.col("licence"))).alias("licence"), F.sort_array(F.collect_set(F.when(~whole, F.col("licence")))).alias("notices"))
    )
    none = F.array().cast("array<string>")
    return docs.select("doc_id").join(found, F.col("doc_id").eqNullSafe(F.col("_id")), "left").select(
        "doc_id", "licence", F.coalesce("notices", none).alias("notices")
    )
