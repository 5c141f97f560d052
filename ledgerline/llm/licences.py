"""Licence scan of a file tree.

Two steps. First, every line, every paragraph and every run of words as long as
a notice is compared with licence notices by TF-IDF cosine, over the words the
notices use, so a notice is found whatever stands beside it. An SPDX line names
its licence itself and needs no comparison. Then a file
without a notice of its own takes the licence of the nearest directory above
it that has a licence file. A licence file that names no known licence is
``unknown``, and so is what lies below it: its terms replace those from above.

Related licences share most of their words. A match therefore counts only if
the words that tell them apart (names, versions, qualifiers such as Lesser or
ShareAlike, the clauses of the BSD family) are those of the notice. A notice
that resembles a known one but agrees with none is ``unknown``.

Most text is never weighed. Each notice has key words, its rarest ones, without
which no passage can reach the least similarity; texts without any are passed
over, exactly. So are runs of words whose cosine can't reach it.

Directories are resolved once each, by joining their ancestors' paths with the
directories of licence files, and files join their directory. Document
frequencies are counted over all files.

Defined results: null and empty texts carry no notice; a null path has no
directory and inherits nothing; of several notices a named licence counts
before an unknown one and that before reserved rights, then the most similar,
then the first; an SPDX line counts before all of them; of several licence files in one directory a known
licence counts first, then the most similar, then the first path; repeated rows get the same result; an empty table gives
no rows; columns named like a result are replaced.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.columns import send_small_batches, sets_aside, text_or_empty, with_results
from ledgerline.session import checkpoint_dir

UNKNOWN = "unknown"
RESERVED = "all-rights-reserved"

# SPDX-style names and the notices that stand for them: the short statement and the usual header.
_GNU = (
    ("GPL-3.0", "GNU General Public License", "3", "29 June 2007"),
    ("GPL-2.0", "GNU General Public License", "2", "June 1991"),
    ("LGPL-3.0", "GNU Lesser General Public License", "3", "29 June 2007"),
    ("LGPL-2.1", "GNU Lesser General Public License", "2.1", "February 1999"),
    ("LGPL-2.0", "GNU Library General Public License", "2", "June 1991"),
    ("AGPL-3.0", "GNU Affero General Public License", "3", "19 November 2007"),
)
_CREATIVE_COMMONS = (
    ("BY", "Attribution"), ("BY-SA", "Attribution-ShareAlike"), ("BY-ND", "Attribution-NoDerivatives"),
    ("BY-NC", "Attribution-NonCommercial"), ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
    ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"),
)
_BSD_OPENING = ("Redistribution and use in source and binary forms, with or without modification, are permitted "
                "provided that the following conditions are met")
_BSD_SOURCE_BINARY = (
    f"{_BSD_OPENING}: Redistributions of source code must retain the above copyright notice, this list of conditions and "
    "the following disclaimer. Redistributions in binary form must reproduce the above copyright notice, this list of "
    "conditions and the following disclaimer in the documentation and/or other materials provided with the distribution.")
_BSD_ADVERTISING = ("All advertising materials mentioning features or use of this software must display the following "
                    "acknowledgement: This product includes software developed by the organization.")
_BSD_NAMES = ("Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote "
              "products derived from this software without specific prior written permission.")
_BSD_DISCLAIMER = ("This software is provided by the copyright holders and contributors \"as is\" and any express or implied "
                   "warranties, including, but not limited to, the implied warranties of merchantability and fitness for a "
                   "particular purpose are disclaimed.")
# What "under the ..." commonly ends with.
_USUAL_NAMES = (
    ("Apache-2.0", "Apache License 2.0"), ("MIT", "MIT License"), ("ISC", "ISC License"),
    ("BSD-2-Clause", "BSD 2-Clause License"), ("BSD-3-Clause", "BSD 3-Clause License"), ("BSL-1.0", "Boost Software License 1.0"),
    ("MPL-2.0", "Mozilla Public License 2.0"), ("MPL-2.0", "MPL 2.0"), ("EPL-2.0", "Eclipse Public License 2.0"),
    ("CC0-1.0", "CC0 1.0"), ("Unlicense", "Unlicense"),
    *((name, wording) for name in ("GPL-3.0", "GPL-2.0", "LGPL-3.0", "LGPL-2.1", "AGPL-3.0") for short, version in [name.split("-")]
      for plain in [version.removesuffix(".0")] for wording in (f"{short} {version}", f"{short} {plain}", f"{short} v{plain}", f"{short}v{plain}")),
    *((name, f"{title} v{number}") for name, title, version, _ in _GNU for number in {version, name.split("-")[1]}),
)
NOTICES = (
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in "
                   "compliance with the License. You may obtain a copy of the License at"),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
            "documentation files (the \"Software\"), to deal in the Software without restriction"),
    ("BSL-1.0", "Distributed under the Boost Software License, Version 1.0."),
    ("BSL-1.0", "Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software "
                "and accompanying documentation covered by this license (the \"Software\") to use, reproduce, display"),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
            "granted, provided that the above copyright notice and this permission notice appear in all copies."),
    ("0BSD", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
             "granted. The software is provided \"as is\" and the author disclaims all warranties"),
    ("BSD-2-Clause", f"{_BSD_SOURCE_BINARY} {_BSD_DISCLAIMER}"),
    ("BSD-3-Clause", f"{_BSD_SOURCE_BINARY} {_BSD_NAMES} {_BSD_DISCLAIMER}"),
    ("BSD-4-Clause", f"{_BSD_SOURCE_BINARY} {_BSD_ADVERTISING} {_BSD_NAMES} {_BSD_DISCLAIMER}"),
    (UNKNOWN, _BSD_OPENING),  # shared by several licences; what follows tells which
    *((name, notice) for name, title, version, date in _GNU for notice in (
        f"This work is licensed under the {title}, version {version}.",
        f"This program is free software: you can redistribute it and/or modify it under the terms of the {title} as published "
        f"by the Free Software Foundation, either version {version} of the License",
        f"{title} Version {version}, {date}",
    )),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("MPL-1.1", "The contents of this file are subject to the Mozilla Public License Version 1.1"),
    ("EPL-2.0", "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0"),
    ("EPL-1.0", "This program and the accompanying materials are made available under the terms of the Eclipse Public License v1.0"),
    *((f"CC-{code}-{version}", notice) for version, scope in (("4.0", "International"), ("3.0", "Unported"))
      for code, title in _CREATIVE_COMMONS for notice in (
        f"Licensed under CC {code} {version}.",
        f"This work is licensed under a Creative Commons {title} {version} {scope} License.",
    )),
    ("CC0-1.0", "To the extent possible under law, the author has waived all copyright and related rights to this work."),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
    *((name, f"under the {wording}") for name, wording in _USUAL_NAMES),
    (RESERVED, "All rights reserved."),
)
# Words that tell related licences apart. A passage must have the same ones as the notice.
_QUALIFIERS = {
    "sharealike": r"sa|share ?alike", "noderivatives": r"nd|no ?deriv\w*", "noncommercial": r"nc|non ?commercial",
    "lesser": r"lesser|lgpl\w*", "affero": r"affero|agpl\w*", "library": r"library general",
}
_NAMES = {
    "apache": r"apache", "mit": r"mit", "isc": r"isc", "boost": r"boost", "bsd": r"bsd", "gnu": r"gnu|[al]?gpl\w*",
    "mozilla": r"mozilla|mplv?", "eclipse": r"eclipse|eplv?", "cc": r"cc|creative commons",
    "binary_clause": r"must reproduce", "names_clause": r"endorse", "advertising_clause": r"advertising",
    "acknowledgement_clause": r"acknowledge?ments?",
}
_QUALIFIER, _NAME = (re.compile("|".join(rf"(?P<{key}>\b(?:{words})\b)" for key, words in group.items()))
                     for group in (_QUALIFIERS, _NAMES))
_VERSION = re.compile(r"\b(?:version|v|licen[cs]e|[al]?gpl|mpl|epl|apache|bsd|by|sa|nd|nc|attribution|alike|sharealike|commercial|"
                      r"noncommercial|\w*deriv\w*) ?v?([0-9]{1,2}(?:\.[0-9]+)*)\b|\b([0-9]) clause\b")
LEAST_SIMILARITY = 0.7
LICENCE_FILE = r"(?i)^(licen[cs]e|copying|notice)([-._].*)?$"
# Program text may bear such a name too; without a notice it is no licence file.
PROGRAM_FILE = (r"(?i)\.(py|pyi|ipynb|[cm]?jsx?|tsx?|vue|java|kt|scala|groovy|go|rs|[ch]|cc|[ch]pp|cxx|cs|swift|m|rb|php|pl|r|jl|lua|sh|"
                r"ps1|bat|sql|s?css|json|ya?ml|toml|xml|proto)$")
_SPDX = re.compile(r"(?i:SPDX-Licen[cs]e-Identifier):\s*(\(*[\w.+-]*[\w+]\)*(?:[ \t]+(?:AND|OR|WITH)[ \t]+\(*[\w.+-]*[\w+]\)*)*)")
_WORD = re.compile(r"[a-z0-9]+(?:\.[0-9]+)*")


def words(text: str) -> list[str]:
    return _WORD.findall(text.lower())


def stated_licence(text: str) -> str | None:
    """The licence expression of the first SPDX line, without "only" and "or later", which other notices don't tell apart."""
    if not (stated := _SPDX.search(text)):
        return None
    expression = re.sub(r"-(?:only|or-later)(?![\w-])|\+", "", stated[1])
    return UNKNOWN if expression in ("NONE", "NOASSERTION") else _SPELLING.get(expression.lower(), expression)


def distinguishing_words(passage: list[str], before: list[str], after: list[str]) -> set[str]:
    """What tells a passage's licence from related ones: names, versions, and qualifiers, also right beside the passage."""
    text = " ".join(passage)
    versions = {re.sub(r"(\.0)+$", "", a or b) for a, b in _VERSION.findall(text)}
    beside = " ".join([*before[-1:], *passage, *after[:1]])
    return versions | {found.lastgroup for found in (*_NAME.finditer(text), *_QUALIFIER.finditer(beside))}


_SPELLING = {name.lower(): name for name, _ in NOTICES}
VOCABULARY = {word: number for number, word in enumerate(sorted({w for _, notice in NOTICES for w in words(notice)}))}


class NoticeMatcher:
    """Finds the notice most like any passage of a text."""

    def __init__(self, idf: np.ndarray) -> None:
        self.idf = idf
        # Names and years say nothing about the licence, and weigh like an average word.
        self.other = float(idf.mean())
        self.vectors = [self._weights(Counter(words(notice))) for _, notice in NOTICES]
        self.keys = set().union(*map(self._key_words, self.vectors))
        self.telling = [distinguishing_words(words(notice), [], []) for _, notice in NOTICES]
        self.squares = np.zeros((len(NOTICES), len(VOCABULARY)))
        for number, vector in enumerate(self.vectors):
            self.squares[number, [VOCABULARY[w] for w in vector]] = [x * x for x in vector.values()]
        self.sizes = [len(words(notice)) for _, notice in NOTICES]
        # By word number; the last place stands for all other words.
        self.rarity = np.append(idf, self.other)
        self.gains = np.append(np.sqrt(self.squares), np.zeros((len(NOTICES), 1)), axis=1) * self.rarity

    def _weights(self, counts: Counter) -> dict[str, float]:
        raw = {w: n * (self.idf[VOCABULARY[w]] if w in VOCABULARY else self.other) for w, n in counts.items()}
        length = math.sqrt(sum(x * x for x in raw.values())) or 1.0
        return {w: x / length for w, x in raw.items()}

    @staticmethod
    def _key_words(vector: dict[str, float]) -> set[str]:
        """The heaviest words, down to where the others alone stay below the least similarity."""
        rest, keys = 1.0, set()
        for word, weight in sorted(vector.items(), key=lambda x: (-x[1], x[0])):
            if rest < LEAST_SIMILARITY**2:
                break
            keys.add(word)
            rest -= weight * weight
        return keys

    def _within_reach(self, present: set[str]) -> list[int]:
        """The notices that some passage of these words could be similar enough to."""
        known = [VOCABULARY[w] for w in present if w in VOCABULARY]
        return np.nonzero(self.squares[:, known].sum(axis=1) >= LEAST_SIMILARITY**2 - 1e-9)[0].tolist()

    def match(self, text: str) -> tuple[str | None, float | None]:
        """The licence and similarity of the best matching passage."""
        tokens = words(text)
        present = set(tokens)
        if "spdx" in present and (stated := stated_licence(text)):
            return stated, 1.0
        if self.keys.isdisjoint(present) or not (notices := self._within_reach(present)):
            return None, None
        best: tuple = ()
        for start, end in _lines_and_paragraphs(text):
            counts = Counter(tokens[start:end])
            if self.keys.isdisjoint(counts):
                continue
            weights = self._weights(counts)
            for number in notices:
                best = max(best, self._judge(tokens, start, end, weights, number))
        numbers = np.array([VOCABULARY.get(w, len(VOCABULARY)) for w in tokens])
        for number in notices:
            for start in self._similar_runs(numbers, number):
                end = start + self.sizes[number]
                best = max(best, self._judge(tokens, start, end, self._weights(Counter(tokens[start:end])), number))
        return (best[-1], best[1]) if best else (None, None)

    def _similar_runs(self, numbers: np.ndarray, number: int) -> list[int]:
        """Where runs of words as long as a notice start that may be similar enough to it."""
        size = self.sizes[number]
        if len(numbers) < size:
            return []
        shared, squares = (np.append(0.0, np.cumsum(x)) for x in (self.gains[number, numbers], self.rarity[numbers] ** 2))
        # Repeated words only lengthen a vector further, so this is the most that the cosine can be.
        most = (shared[size:] - shared[:-size]) / np.sqrt(squares[size:] - squares[:-size])
        return np.nonzero(most >= LEAST_SIMILARITY - 1e-5)[0].tolist()

    def _judge(self, tokens: list[str], start: int, end: int, weights: dict[str, float], number: int) -> tuple:
        """How well a passage stands for a notice, to be compared, and the licence it names; empty if they differ too much."""
        similarity = round(float(sum(x * weights.get(w, 0.0) for w, x in self.vectors[number].items())), 6)
        if similarity < LEAST_SIMILARITY:
            return ()
        telling = distinguishing_words(tokens[start:end], tokens[max(0, start - 1):start], tokens[end:end + 1])
        name = NOTICES[number][0] if telling == self.telling[number] else UNKNOWN
        return {RESERVED: 0, UNKNOWN: 1}.get(name, 2), similarity, -start, -number, name


def _lines_and_paragraphs(text: str) -> set[tuple[int, int]]:
    """Where the lines and paragraphs of a text start and end, counted in words."""
    places, start = set(), 0
    for paragraph in re.split(r"\n[^\w\n]*\n", text):
        first = start
        for line in paragraph.split("\n"):
            end = start + len(words(line))
            places.add((start, end))
            start = end
        places.add((first, start))
    return places


def _word_weights(files: DataFrame) -> np.ndarray:
    """Smoothed inverse document frequencies of the notices' words over all files."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen: Counter = Counter()
        for rows in batches:
            for text in rows["text"]:
                seen.update({VOCABULARY[w] for w in set(words(text)) if w in VOCABULARY})
                seen[-1] += 1
        yield pd.DataFrame({"word": list(seen), "n": list(seen.values())}, dtype="int64")

    rows = files.select(text_or_empty(F.col("text")).alias("text")).mapInPandas(count, "word long, n long")
    counts = dict(rows.groupBy("word").agg(F.sum("n")).collect())
    total = counts.get(-1, 0)
    return np.array([math.log((1 + total) / (1 + counts.get(n, 0))) + 1 for n in VOCABULARY.values()])


def _directory(path: Column) -> Column:
    """The path up to its last slash; the top directory is empty."""
    return F.regexp_replace(path, r"/?[^/]*$", "")


def _nearest_licences(scanned: DataFrame) -> DataFrame:
    """For every directory below a licence file: ``directory, above`` with the nearest one's licence and path."""
    directories = scanned.select("directory").distinct()
    parts = F.when(F.col("directory") == "", F.array().cast("array<string>")).otherwise(F.split("directory", "/"))
    ancestors = directories.select("directory", F.explode(F.transform(
        F.sequence(F.lit(0), F.size(parts)),
        lambda depth: F.struct(depth.alias("depth"), F.array_join(F.slice(parts, F.lit(1), depth), "/").alias("ancestor"))
    )).alias("up")).select("directory", "up.depth", "up.ancestor")
    named = scanned.filter(F.col("licence").isNotNull() & F.regexp_extract("path", r"[^/]*$", 0).rlike(LICENCE_FILE))
    found = F.struct((F.col("licence") == UNKNOWN).alias("unknown"), (-F.coalesce("similarity", F.lit(0.0))).alias("unlike"),
                     "path", "licence", "similarity")
    licensed = named.groupBy(F.col("directory").alias("ancestor")).agg(F.min(found).alias("above"))
    return ancestors.join(licensed, "ancestor").groupBy("directory").agg(F.max_by("above", "depth").alias("above"))


@sets_aside("directory", "above", "_match")
def scan_licences(files: DataFrame) -> DataFrame:
    """Licences of files with ``path`` and ``text``: other columns stay, the text goes.

    Adds ``licence, similarity, origin, licence_path``. ``origin`` is ``own``
    for a notice in the file, ``inherited`` for one from a directory above,
    and ``none``; ``licence_path`` is the file that holds the notice. A licence
    file without a known notice has no similarity.
    """
    checkpoint_dir(files.sparkSession)
    send_small_batches(files.sparkSession)
    matcher = NoticeMatcher(_word_weights(files))

    @F.pandas_udf("licence string, similarity double")
    def match(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            yield pd.DataFrame([matcher.match(text) for text in texts], columns=["licence", "similarity"])

    matched = files.withColumn("_match", match(text_or_empty(F.col("text")))).drop("text")
    name = F.regexp_extract("path", r"[^/]*$", 0)
    unnamed = F.when(name.rlike(LICENCE_FILE) & ~name.rlike(PROGRAM_FILE), UNKNOWN)
    scanned = with_results(matched, {
        "licence": F.coalesce("_match.licence", unnamed), "similarity": F.col("_match.similarity"), "directory": _directory(F.col("path")),
    }).drop("_match").checkpoint()
    # Written once, so that the join below shuffles both sides itself and can split a large directory.
    nearest = _nearest_licences(scanned).checkpoint()
    own = F.col("licence").isNotNull()
    return with_results(scanned.join(nearest, "directory", "left"), {
        "licence": F.coalesce("licence", "above.licence"),
        "similarity": F.when(own, F.col("similarity")).otherwise(F.col("above.similarity")),
        "origin": F.when(own, "own").when(F.col("above").isNotNull(), "inherited").otherwise("none"),
        "licence_path": F.when(own, F.col("path")).otherwise(F.col("above.path")),
    }).drop("directory", "above")
