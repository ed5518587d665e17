"""Find the licence of every file: from its own notice, or from the nearest licence file above it.

An ``SPDX-License-Identifier`` tag says what the licence is. Else each sentence of a text is a
sparse vector of its words, weighted by how often they stand in it and by how few licence
notices hold them, and is compared with notice templates by cosine. One telling word in
common is not enough: "mit" is also German for "with"; and a template's version must be that
of the sentence. Sentences are read across wrapped lines, as file headers and licence texts
are wrapped, and line by line, as a notice may stand on a line of its own between others.

Files without a notice of their own take the licence of the licence file (``LICENSE``,
``COPYING``, ...) in their folder or in the nearest folder above. A notice that no template
matches is an unknown licence, and such a file inherits none. Everything is DataFrame
expressions and joins on folder names.

Templates are few, so their words and weights stand in the expressions. A sentence can only
reach the least cosine if it holds one of a template's heaviest words; texts without any
are passed over before they are taken apart.

Defined results: a null or empty text has no notice of its own; a null path has no folder
and inherits nothing; equal scores go to the licence first in the alphabet; if a folder has
several licence files, the best match counts; "all rights reserved" stands beside many
licences and counts only where no other is found; repeated rows get equal results; a column
named like one of the added ones gives way to it.
"""

from __future__ import annotations

import json
import re
from collections import Counter
from math import log, sqrt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gradeline.llm.frames import without

_GNU_HEADER = (
    "This program is free software: you can redistribute it and/or modify it under the terms of the GNU {} as published by "
    "the Free Software Foundation, either version {} of the License, or (at your option) any later version."
)
_GNU_ONLY_HEADER = (
    "This program is free software; you can redistribute it and/or modify it under the terms of the GNU {} version {} "
    "as published by the Free Software Foundation."
)


def _gnu(name: str, version: str, date: str) -> tuple[str, ...]:
    """The notice, both file headers and the title of a GNU licence."""
    notice = f"This work is licensed under the GNU {name}, version {version}."
    return notice, _GNU_HEADER.format(name, version), _GNU_ONLY_HEADER.format(name, version), f"GNU {name} Version {version}, {date}"


def _creative_commons(code: str, name: str) -> tuple[str, ...]:
    return f"Licensed under CC {code} 4.0.", f"This work is licensed under a Creative Commons {name} 4.0 International License."


#: Notices by which licences are known, from the licences' own texts and usual file headers.
TEMPLATES = {
    "AGPL-3.0": _gnu("Affero General Public License", "3", "19 November 2007"),
    "Apache-2.0": (
        "Licensed under the Apache License, Version 2.0.",
        "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in compliance with the License.",
        "The ASF licenses this file to you under the Apache License, Version 2.0 (the License); you may not use this file except in compliance with the License.",
        "Apache License Version 2.0, January 2004",
        "Apache License Version 2.0, January 2004 http://www.apache.org/licenses/",
    ),
    "BSD-3-Clause": (
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met.",
        "Use of this source code is governed by a BSD-style license.",
        "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file.",
    ),
    "CC-BY-4.0": _creative_commons("BY", "Attribution"),
    "CC-BY-NC-4.0": _creative_commons("BY-NC", "Attribution-NonCommercial"),
    "CC-BY-NC-ND-4.0": _creative_commons("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"),
    "CC-BY-NC-SA-4.0": _creative_commons("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
    "CC-BY-ND-4.0": _creative_commons("BY-ND", "Attribution-NoDerivatives"),
    "CC-BY-SA-4.0": _creative_commons("BY-SA", "Attribution-ShareAlike"),
    "EPL-2.0": (
        "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0.",
        "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0 which is available at",
        "Eclipse Public License - v 2.0",
    ),
    "GPL-2.0": _gnu("General Public License", "2", "June 1991"),
    "GPL-3.0": _gnu("General Public License", "3", "29 June 2007"),
    "ISC": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, "
        "provided that the above copyright notice and this permission notice appear in all copies.",
        "ISC License",
    ),
    "LGPL-2.0": _gnu("Library General Public License", "2", "June 1991"),
    "LGPL-2.1": _gnu("Lesser General Public License", "2.1", "February 1999"),
    "LGPL-3.0": _gnu("Lesser General Public License", "3", "29 June 2007"),
    "MIT": (
        "Released under the MIT License.",
        "The MIT License",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files "
        "(the Software), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, "
        "publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do "
        "so, subject to the following conditions:",
    ),
    "MPL-2.0": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        "Mozilla Public License Version 2.0",
    ),
    "Unlicense": ("This is free and unencumbered software released into the public domain.",),
    "Proprietary": ("All rights reserved.",),
}
#: Stands beside many licences and so gives way to any other.
RESERVED = "Proprietary"
#: Licences that begin alike: where a text has the first passage but not the second, it is the other licence.
ALIKE = {"BSD-3-Clause": (r"binary\W+form\W+must\W+reproduce", r"endorse\W+or\W+promote", "BSD-2-Clause")}
TAG = r"SPDX-License-Identifier:\s*(\(?[A-Za-z0-9.+-]+\)?(?:[ \t]+(?:AND|OR|WITH)[ \t]+\(?[A-Za-z0-9.+-]+\)?)*)"
#: A notice of some licence, and one that says what does not hold.
ANY_NOTICE = r"(?:licen[cs]ed|released|distributed|available|provided)\W+under\b(?:[^.]|\.\d){0,120}?\blicen[cs]e\b"
DENIED = r"\bnot\W+(?:be\W+)?(?:licen[cs]ed|released|distributed|available|provided)\b"
#: A number that tells versions of a licence apart.
VERSION = r"(?:version|\bv\.?|license|\bby[a-z-]*|attribution[a-z-]*) (\d+(?:\.\d+)*)"
LICENSE_FILES = r"(?i)^(un)?licen[cs]e|^copying|^notice"
#: Words of any prose. They say little about a licence and weigh accordingly.
EVERYDAY_WORDS = frozenset(
    """a all and any are at available be by can except file following for form in is may met not of or person source subject terms that the this
    to under use v version with without work you""".split()
)
EVERYDAY_WEIGHT = 0.3
WORD = r"[a-z0-9]+(?:[.-][a-z0-9]+)*"
#: Where a sentence ends if every line is read by itself.
LINE_SENTENCE_END = r"\n|(?<=[.!?;])\s+"
#: Where it ends across wrapped lines: at a line without words, after a full stop (not that of "v. 2.0"), and at a colon before a list.
SENTENCE_END = r"\n[^\p{L}\p{N}\n]*\n|(?<=[.!?])(?<!\bv\.)\s+|(?<=:)\s*\n"
#: Who holds the copyright, often on the line above a notice.
HOLDER = r"(?m)^[^\p{L}\p{N}\n]*(?:copyright|©|\(c\))[ \t]*(?:\(c\)|©|\d|by |the )(?:(?!\.\s).)*"


def _constant(value, kind: str) -> Column:
    """Python data as one constant of a plan, however large it is."""
    return F.from_json(F.lit(json.dumps({"value": value})), f"value {kind}")["value"]


class NoticeMatcher:
    """Word weights of notice templates, as Spark expressions."""

    def __init__(self, templates: dict[str, tuple[str, ...]] = TEMPLATES, least: float = 0.7):
        self.least = least
        texts = [(name, text.lower()) for name, found in templates.items() for text in found]
        self.notices = [(name, Counter(re.findall(WORD, text)), re.findall(VERSION, text)) for name, text in texts]
        held = Counter(w for _, words, _ in self.notices for w in words)
        n = len(self.notices)
        rare = lambda w: 1 + log((1 + n) / (1 + held[w]))
        self.weight = {w: EVERYDAY_WEIGHT if w in EVERYDAY_WORDS else rare(w) for w in sorted(set(held) | EVERYDAY_WORDS)}
        self.other = 1 + log(1 + n)

    def norm(self, words: Counter) -> float:
        return sqrt(sum((n * self.weight[w]) ** 2 for w, n in words.items()))

    def key_words(self) -> list[str]:
        """Parts of words of which any sentence close enough to a notice has one.

        The words left out of a notice's share weigh too little to reach the least
        cosine by themselves, or are a single telling word. Words of many notices are taken first.
        """
        keys: set[str] = set()
        while True:
            rests = [(Counter({w: n for w, n in words.items() if not any(k in w for k in keys)}), words) for _, words, _ in self.notices]
            rests = [r for r, words in rests if len(r.keys() - EVERYDAY_WORDS) > 1 and self.norm(r) >= self.least * self.norm(words)]
            if not rests:
                return sorted(k for k in keys if not any(other in k for other in keys - {k}))
            gain = lambda w: (w not in EVERYDAY_WORDS, len(w) > 5 or w[0].isdigit() and "." in w, sum(w in rest for rest in rests), len(w), w)
            keys.add(max(set().union(*rests), key=gain))

    def best_notice(self, text: Column) -> Column:
        """The best-matching licence of a text as ``(reserved, loss, license)``, or null.

        The licence is null if the text has a notice that no template matches.
        """
        keys = _constant(self.key_words(), "array<string>")
        has_key = lambda s: F.exists(keys, lambda key: F.contains(s, key))
        vocabulary = _constant(list(self.weight), "array<string>")
        squares = _constant({w: x**2 for w, x in self.weight.items()}, "map<string,double>")
        notices = _constant(
            [
                {
                    "license": name,
                    "reserved": name == RESERVED,
                    "norm": self.norm(words),
                    "telling": sorted(words.keys() - EVERYDAY_WORDS),
                    "versions": [[v, v.removesuffix(".0"), v if "." in v else f"{v}.0"] for v in versions],
                    "shares": {w: n * self.weight[w] ** 2 for w, n in words.items()},
                }
                for name, words, versions in self.notices
            ],
            "array<struct<license:string,reserved:boolean,norm:double,telling:array<string>,versions:array<array<string>>,shares:map<string,double>>>",
        )
        square = lambda w: F.coalesce(F.try_element_at(squares, w), F.lit(self.other**2))

        def norm(words: Column) -> Column:
            """Equal words lie together once sorted; the nth of them adds ``n * n - (n - 1) * (n - 1)`` squares."""
            again = lambda a, w: F.when(a["word"] == w, a["n"] + 1).otherwise(1)
            step = lambda a, w: F.struct(w.alias("word"), again(a, w).alias("n"), (a["sum"] + square(w) * (2 * again(a, w) - 1)).alias("sum"))
            none = F.struct(F.lit("").alias("word"), F.lit(0).alias("n"), F.lit(0.0).alias("sum"))
            return F.sqrt(F.aggregate(F.array_sort(words), none, step, lambda a: a["sum"]))

        def measure(words: Column) -> Column:
            known = F.array_intersect(words, vocabulary)
            counted = F.transform(known, lambda k: F.struct(k.alias("word"), F.size(F.filter(words, lambda w: w == k)).alias("n")))
            return F.struct(known.alias("known"), counted.alias("counted"), norm(words).alias("norm"), words.alias("words"))

        def compare(sentence: Column) -> Column:
            def score(notice: Column) -> Column:
                telling = F.size(F.array_intersect(sentence["known"], notice["telling"])) > 1
                same = telling & F.forall(notice["versions"], lambda forms: F.arrays_overlap(sentence["words"], forms))
                share = lambda a, c: a + c["n"] * F.coalesce(F.try_element_at(notice["shares"], c["word"]), F.lit(0.0))
                dot = F.when(same, F.aggregate(sentence["counted"], F.lit(0.0), share)).otherwise(0.0)
                loss = -F.round(dot / sentence["norm"] / notice["norm"], 6)
                return F.struct(notice["reserved"].alias("reserved"), loss.alias("loss"), notice["license"].alias("license"))

            return F.array_min(F.filter(F.transform(notices, score), lambda s: s["loss"] <= -self.least))

        def closest(lower: Column) -> Column:
            wrapped = F.split(F.regexp_replace(lower, HOLDER, "\n\n"), SENTENCE_END)
            sentences = F.filter(F.array_union(F.split(lower, LINE_SENTENCE_END), wrapped), lambda s: has_key(s) & ~s.rlike(DENIED))
            words = F.transform(sentences, lambda s: F.regexp_extract_all(s, F.lit(f"({WORD})")))
            return F.array_min(F.transform(F.transform(words, measure), compare))

        result = lambda license, loss: F.struct(F.lit(False).alias("reserved"), F.lit(loss).alias("loss"), license.alias("license"))

        def settle(lower: Column, best: Column) -> Column:
            name = best["license"]
            for longer, (first, second, shorter) in ALIKE.items():
                name = F.when((name == longer) & lower.rlike(first) & ~lower.rlike(second), F.lit(shorter)).otherwise(name)
            known = F.struct(best["reserved"].alias("reserved"), best["loss"].alias("loss"), name.alias("license"))
            unknown = F.contains(lower, F.lit("licen")) & lower.rlike(ANY_NOTICE)
            return F.when(~best["reserved"], known).when(unknown, result(F.lit(None).cast("string"), 0.0)).when(best.isNotNull(), known)

        # One-element arrays and steps of their own bind a value once; else it is worked out anew for every use.
        once = lambda value, use: F.transform(F.array(value), use)[0]
        found = once(F.lower(text), lambda lower: once(F.when(has_key(lower), closest(lower)), lambda best: settle(lower, best)))
        return F.when(F.contains(text, F.lit("SPDX-License-Identifier")) & text.rlike(TAG), result(F.regexp_extract(text, TAG, 1), -1.0)).otherwise(found)


def folder_of(path: Column) -> Column:
    """The folder of a path without a slash at its end; the top folder is an empty string."""
    return F.regexp_replace(path, r"/?[^/]*$", "")


def inherit_licenses(folders: DataFrame, licensed: DataFrame) -> DataFrame:
    """For every ``folder`` the ``license`` of the nearest folder at or above it in ``licensed``."""
    steps = F.split("folder", "/")
    above = F.transform(F.sequence(F.lit(0), F.size(steps)), lambda n: F.array_join(F.slice(steps, 1, n), "/"))
    tried = folders.select("folder", F.explode(F.array_distinct(above)).alias("above"))
    found = tried.join(licensed.withColumnRenamed("folder", "above"), "above")
    return found.groupBy("folder").agg(F.max_by(F.struct("license", "above"), F.length("above")).alias("from_above"))


def scan_licenses(files: DataFrame, carry: list[str] | None = None, matcher: NoticeMatcher | None = None) -> DataFrame:
    """The licence of every file of ``files`` (``path``, ``text``).

    Adds to the ``carry`` columns (all but the text by default): ``license`` (null if none is
    known), ``found_in`` (``notice`` for the file's own, ``folder`` for an inherited one,
    ``unknown`` for a notice of an unknown licence), ``score`` of an own notice, and
    ``license_folder`` for an inherited one.
    """
    carry = without(files, ["text"]) if carry is None else carry
    carry = [c for c in without(files, ["license", "found_in", "score", "license_folder"]) if c in carry]
    kept = [F.struct(*carry).alias("row"), F.col("path").alias("at")]
    own = files.select(*kept, (matcher or NoticeMatcher()).best_notice(F.col("text")).alias("own"))
    own = own.withColumn("folder", folder_of(F.col("at")))
    named = own.where(F.regexp_extract("at", r"([^/]*)$", 1).rlike(LICENSE_FILES) & F.col("own").isNotNull())
    licensed = named.groupBy("folder").agg(F.min("own")["license"].alias("license"))
    inherited = inherit_licenses(own.select("folder").where("folder is not null").distinct(), licensed)
    joined = own.join(inherited, "folder", "left")
    has_own = F.col("own").isNotNull()
    name = F.when(has_own, F.col("own.license")).otherwise(F.col("from_above.license"))
    where = F.when(name.isNull() & (has_own | F.col("from_above").isNotNull()), "unknown").when(has_own, "notice")
    return joined.select(
        "row.*",
        name.alias("license"),
        where.when(F.col("from_above").isNotNull(), "folder").alias("found_in"),
        F.when(F.col("own.license").isNotNull(), -F.col("own.loss")).alias("score"),
        F.when(~has_own, F.col("from_above.above")).alias("license_folder"),
    )
