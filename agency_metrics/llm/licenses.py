"""Recognise licences in documents by their sentences.

A text is cut into sentences, each is normalised (lower case, signs to
spaces) and looked up among known licence sentences, in which the names of holders may
vary; the identifiers found,
in text order, are then matched against ordered rules.  A rule matches when
its sentences occur in its order, whatever stands between them; the first rule
that matches names the document's licence.

Everything is built-in column functions on one pass over the texts, and only
texts with a licence word are cut.  NULL and empty texts hold no sentence and
have a NULL licence; every row is judged on its own, so repeats, NULL ids and
other columns change nothing.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from agency_metrics.sources.tables import read_table

FOUNDATION = "as published by the free software foundation"
OR_LATER = "of the license or at your option any later version"
#: The GNU licences, by the start of their short names: what their notices call them, and versions as normalised texts have them.
GNU = {
    "GPL": ("gnu general public license", {"2": "2.0", "3": "3.0"}),
    "LGPL": ("gnu lesser general public license", {"2 1": "2.1", "3": "3.0"}),
    "AGPL": ("gnu affero general public license", {"3": "3.0"}),
}
#: The Creative Commons licences and their long names, and the versions in use with what follows them.
CREATIVE_COMMONS = {
    "BY": "attribution", "BY-SA": "attribution sharealike", "BY-NC": "attribution noncommercial", "BY-ND": "attribution noderivatives",
    "BY-NC-SA": "attribution noncommercial sharealike", "BY-NC-ND": "attribution noncommercial noderivatives",
}
CC_VERSIONS = {"3.0": "unported", "4.0": "international"}


def plain(name: str) -> str:
    return name.lower().replace("-", " ").replace(".", " ")


def gnu_sentences(short: str, long: str, versions: Iterable[str]) -> dict[str, str]:
    """The sentences of a GNU licence's notices, whole and as they are cut."""
    short, grant = short.lower(), f"you can redistribute it and or modify it under the terms of the {long}"
    known = {f"{grant} {FOUNDATION}": f"{short}-grant"}
    for v in versions:
        number = v.replace(" ", "-")
        known |= {f"{start}{grant} {FOUNDATION} either version {v} {OR_LATER}": f"{short}-{number}-grant" for start in ("", "this program is free software ")}
        known |= {f"{grant} {terms}": f"{short}-{number}-notice" for terms in (f"version {v} {FOUNDATION}", f"{FOUNDATION} version {v} of the license")}
        known |= {f"this work is licensed under the {long} version {v}": f"{short}-{number}-notice",
                  f"either version {v} {OR_LATER}": f"version-{number}-or-later", f"version {v} of the license": f"version-{number}"}
    return known


def cc_sentences(short: str, long: str, version: str, region: str) -> dict[str, str]:
    """The ways to name a Creative Commons licence."""
    v = plain(version)
    names = [f"cc {plain(short)} {v}", *(f"{article} creative commons {long} {v} {end}" for article in ("a", "the") for end in (f"{region} license", "license"))]
    return {f"{start}licensed under {name}": f"cc-{short.lower()}-{v.replace(' ', '-')}-notice" for name in names for start in ("", "this work is ")}


#: Known licence sentences, normalised, and their identifiers.  They stand as they are cut: a colon or semicolon ends one.
SENTENCES = {
    "licensed under the apache license version 2 0": "apache-2-notice",
    "licensed under the apache license version 2 0 the license": "apache-2-notice",
    "you may not use this file except in compliance with the license": "apache-compliance",
    "unless required by applicable law or agreed to in writing software distributed under the license is distributed on an as is basis": "apache-as-is",
    "unless required by applicable law or agreed to in writing software distributed under the license is distributed on an as is basis without warranties or conditions of any kind either express or implied": "apache-as-is",
    "released under the mit license": "mit-notice",
    "licensed under the mit license": "mit-notice",
    "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files the software to deal in the software without restriction including without limitation the rights to use copy modify merge publish distribute sublicense and or sell copies of the software and to permit persons to whom the software is furnished to do so subject to the following conditions": "mit-grant",
    "the above copyright notice and this permission notice shall be included in all copies or substantial portions of the software": "mit-condition",
    "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met": "bsd-grant",
    "neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission": "bsd-no-endorsement",
    "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted provided that the above copyright notice and this permission notice appear in all copies": "isc-grant",
    **{sentence: known for short, (long, versions) in GNU.items() for sentence, known in gnu_sentences(short, long, versions).items()},
    "this source code form is subject to the terms of the mozilla public license v 2 0": "mpl-2-notice",
    **{sentence: known for short, long in CREATIVE_COMMONS.items() for version, region in CC_VERSIONS.items()
       for sentence, known in cc_sentences(short, long, version, region).items()},
    "to the extent possible under law the author has waived all copyright and related or neighboring rights to this work": "cc0-waiver",
    "this is free and unencumbered software released into the public domain": "unlicense-notice",
    "all rights reserved": "rights-reserved",
}

#: Licences and the sentences that show them, in order; an earlier rule wins.
RULES = [
    ("Apache-2.0", ["apache-compliance", "apache-as-is"]),
    ("Apache-2.0", ["apache-2-notice"]),
    ("BSD-3-Clause", ["bsd-grant", "bsd-no-endorsement"]),
    ("BSD-2-Clause", ["bsd-grant"]),
    ("MIT", ["mit-grant", "mit-condition"]),
    ("MIT", ["mit-notice"]),
    ("ISC", ["isc-grant"]),
    *[(f"{short}-{version}-{use}", [part.format(short.lower(), v.replace(" ", "-")) for part in parts])
      for use, parts in (("or-later", ["{0}-{1}-grant"]), ("or-later", ["{0}-grant", "version-{1}-or-later"]),
                         ("only", ["{0}-{1}-notice"]), ("only", ["{0}-grant", "version-{1}"]))
      for short, (_, versions) in GNU.items() for v, version in versions.items()],
    ("MPL-2.0", ["mpl-2-notice"]),
    *[(f"CC-{short}-{version}", [f"cc-{short.lower()}-{version.replace('.', '-')}-notice"]) for short in CREATIVE_COMMONS for version in CC_VERSIONS],
    ("CC0-1.0", ["cc0-waiver"]),
    ("Unlicense", ["unlicense-notice"]),
    ("All rights reserved", ["rights-reserved"]),
]

#: A line may also name the licence by its identifier.
SENTENCES |= {f"spdx {plain(name)}": f"spdx-{plain(name).replace(' ', '-')}" for name, _ in RULES[:-1]}
RULES = [(name, [f"spdx-{plain(name).replace(' ', '-')}"]) for name in dict.fromkeys(name for name, _ in RULES[:-1])] + RULES

#: Names in known sentences, and what stands for them; each is replaced before a text is cut.
NAMES = [
    (r"(?is)neither the name of .{1,200}? nor the names of", "neither the name of the copyright holder nor the names of"),
    (r"(?is)to the extent possible under law,? .{1,200}? has waived all copyright and related or neighbou?ring rights to [^.\n]{1,200}",
     "to the extent possible under law the author has waived all copyright and related or neighboring rights to this work"),
    (r"(?i)spdx-license-identifier:", "\n\nspdx"),
]
#: Every known sentence holds one of these.
LICENCE_WORDS = "(?i)licen[sc]e|permi(ssion|tted)|rights reserved|redistribut|public domain|copyright"
#: A sentence ends at a stop before white space, but for "v. 2.0", or at a line without words, also within a comment;
#: notices also stand on lines of their own.
SENTENCE_END = r"(?<!\b[vV])[.!?:;]+(?=\s|$)|\n[^\w\n]*\n"


def sentence_ids(text: Column) -> Column:
    """Identifiers of the known licence sentences of a text, in text order.

    A sentence may wrap over lines; one that is not known as a whole is looked
    up line by line.
    """
    known = F.create_map(*[F.lit(x) for pair in SENTENCES.items() for x in pair])
    look_up = lambda s: known[F.trim(F.regexp_replace(F.lower(s), "[^a-z0-9]+", " "))]
    named = reduce(lambda t, name: F.regexp_replace(t, *name), NAMES, text)
    cut = F.transform(F.split(named, SENTENCE_END), lambda s: F.when(
        look_up(s).isNotNull(), F.array(look_up(s))).otherwise(F.transform(F.split(s, "\n"), look_up)))
    found = F.filter(F.flatten(cut), lambda x: x.isNotNull())
    return F.when(text.rlike(LICENCE_WORDS), found).otherwise(F.array().cast("array<string>"))


def matching_licences(ids: Column) -> Column:
    """The licences whose rules match a list of sentence identifiers, first rule first."""
    line = F.concat(F.lit(" "), F.array_join(ids, "  "), F.lit(" "))
    rules = [F.when(line.rlike(" " + " .* ".join(sentences) + " "), F.lit(name)) for name, sentences in RULES]
    return F.when(F.size(ids) > 0, F.array_distinct(F.filter(F.array(*rules), lambda x: x.isNotNull()))).otherwise(
        F.array().cast("array<string>"))


def licences(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``doc_id, licence, licences, sentences``."""
    found = docs.select(F.col(id_col).alias("doc_id"), sentence_ids(F.col(text_col)).alias("sentences"))
    return found.withColumn("licences", matching_licences(F.col("sentences"))).select(
        "doc_id", F.get("licences", F.lit(0)).alias("licence"), "licences", "sentences")


def document_licences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The licence of every document, with the sentences that show it."""
    return licences(read_table(spark, tables_dir, "documents", ["doc_id", "text"]))
