"""Finding the licence of files from their notices, or else from the nearest licensed directory above.

Three things tell a licence: an ``SPDX-License-Identifier``, a notice anywhere in the text, and the text as a
whole if it is a licence's full text.  Notices and texts are compared by the cosine of TF-IDF vectors: a notice
with as many words of the file, wherever its lines break, and a full text with the whole file by pairs of words.
A directory has the licence of the licence files that lie in it.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from importlib import resources

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_GNU_HEADER = ("This program is free software; you can redistribute it and/or modify it under the terms of the GNU {} "
               "as published by the Free Software Foundation; either version {} of the License, or (at your option) "
               "any later version.")
_CC = "This work is licensed under a Creative Commons Attribution{} 4.0 International License"
#: Usual notices by SPDX identifier.
TEMPLATES = {
    "Apache-2.0": ["Licensed under the Apache License, Version 2.0", "Licensed under the Apache License",
                   "Apache License Version 2.0, January 2004"],
    "Apache-2.0 OR MIT": ["Licensed under either of Apache License, Version 2.0 or MIT license at your option",
                          "Licensed under either of Apache License, Version 2.0 (LICENSE-APACHE or "
                          "http://www.apache.org/licenses/LICENSE-2.0) MIT license (LICENSE-MIT or "
                          "http://opensource.org/licenses/MIT) at your option",
                          "Licensed under the MIT license or the Apache License, Version 2.0, at your option"],
    "EPL-1.0": ["Eclipse Public License - v 1.0", "made available under the terms of the Eclipse Public License v1.0"],
    "EPL-2.0": ["Eclipse Public License - v 2.0", "made available under the terms of the Eclipse Public License 2.0"],
    "ISC": ["Licensed under the ISC License"],
    "MIT": ["Released under the MIT License", "Licensed under the MIT License", "The MIT License (MIT)"],
    "BSD-2-Clause": ["Licensed under the BSD 2-Clause License"],
    "BSD-3-Clause": ["Licensed under the BSD 3-Clause License"],
    "GPL-2.0": ["Licensed under the GNU General Public License, version 2", "Licensed under the GPLv2",
                "GNU GENERAL PUBLIC LICENSE Version 2, June 1991", _GNU_HEADER.format("General Public License", 2)],
    "GPL-3.0": ["This work is licensed under the GNU General Public License, version 3", "Licensed under the GPLv3",
                "GNU GENERAL PUBLIC LICENSE Version 3, 29 June 2007", _GNU_HEADER.format("General Public License", 3)],
    "LGPL-2.1": ["Licensed under the GNU Lesser General Public License, version 2.1",
                 "GNU LESSER GENERAL PUBLIC LICENSE Version 2.1, February 1999",
                 _GNU_HEADER.format("Lesser General Public License", 2.1)],
    "LGPL-3.0": ["Licensed under the GNU Lesser General Public License, version 3",
                 "GNU LESSER GENERAL PUBLIC LICENSE Version 3, 29 June 2007",
                 _GNU_HEADER.format("Lesser General Public License", 3)],
    "AGPL-3.0": ["Licensed under the GNU Affero General Public License, version 3",
                 "GNU AFFERO GENERAL PUBLIC LICENSE Version 3, 19 November 2007",
                 _GNU_HEADER.format("Affero General Public License", 3)],
    "MPL-2.0": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
                "Mozilla Public License Version 2.0"],
    "CC-BY-4.0": ["Licensed under CC BY 4.0", _CC.format("")],
    "CC-BY-SA-4.0": ["Licensed under CC BY-SA 4.0", _CC.format("-ShareAlike")],
    "CC-BY-ND-4.0": ["Licensed under CC BY-ND 4.0", _CC.format("-NoDerivatives")],
    "CC-BY-NC-4.0": ["Licensed under CC BY-NC 4.0", _CC.format("-NonCommercial")],
    "CC-BY-NC-SA-4.0": ["Licensed under CC BY-NC-SA 4.0", _CC.format("-NonCommercial-ShareAlike")],
    "CC-BY-NC-ND-4.0": ["Licensed under CC BY-NC-ND 4.0", _CC.format("-NonCommercial-NoDerivatives")],
    "CC0-1.0": ["Dedicated to the public domain under CC0 1.0 Universal"],
    "Unlicense": ["This is free and unencumbered software released into the public domain"],
}
#: Full texts that files also carry in their header; they are looked for like notices.
_SHORT_TEXTS = {"MIT": "permission is hereby", "ISC": "permission to use", "BSD-2-Clause": "redistribution and use", "BSD-3-Clause": "redistribution and use"}
#: A notice has one of these words, and so has a passage that is compared with it.
_ANCHORS = {"license", "licensed", "hereby", "redistribution", "domain"}
_NOTICE = r"(?i)licen[sc]|hereby|redistribution|domain"
#: Words that tell licences apart; a passage must have those of the notice, and the notice's first number.
_NAMES = {"apache", "mit", "bsd", "gnu", "gplv", "lesser", "affero", "mozilla", "eclipse", "isc", "cc", "creative", "sa", "nd", "nc",
          "sharealike", "noderivatives", "noncommercial", "unencumbered"}
_TERM = re.compile(r"[a-z]+|\d+(?:\.\d+)*")
_IDENTIFIER = re.compile(r"SPDX-License-Identifier:[ \t]*(\(*[\w.+-]+\)*(?:[ \t]+(?:AND|OR|WITH)[ \t]+\(*[\w.+-]+\)*)*)")
#: A field that names a licence by its identifier, as package descriptions have it.
_FIELD = re.compile(r"(?im)^\W*licen[sc]e[\"']?:[ \t]*[\"']?((?:(?:[AL]?GPL|MPL|EPL|BSD|Apache|CC|CC0)-\d?[\w.-]*\w|MIT|ISC|Zlib|Unlicense))"
                    r"[\"',]*[ \t]*$")
#: One of the first words before one of the others tells that a notice doesn't hold, or no more.
_DENIALS = {"not", "never", "longer", "previously", "formerly", "originally"}
_GRANTS = {"licensed", "released", "distributed", "published", "available", "covered", "under"}
#: Two matches whose cosines differ by no more than this are equally good.
_NEARLY = 0.05
_LICENCE_FILE = r"(?i)(?:^|/)(?:licen[sc]e|copying|unlicense)(?:[.-][^/]*)?$"


def _terms(text: str) -> list[str]:
    """Words and numbers; 2.0 is 2, and both spellings of a licence are one."""
    return _TERM.findall(re.sub(r"(?<=\d)\.0(?!\.?\d)", "", text.lower()).replace("licence", "license"))


class _Vectors:
    """TF-IDF vectors of unit length for some named lists of terms."""

    def __init__(self, named: list[tuple[str, list]]):
        held = Counter(term for _, terms in named for term in set(terms))
        self.idf = {term: math.log((1 + len(named)) / (1 + n)) + 1 for term, n in held.items()}
        self.unseen = math.log(1 + len(named)) + 1
        self.rows = [(name, self.vector(terms)) for name, terms in named]

    def vector(self, terms) -> dict:
        weights = {term: n * self.idf.get(term, self.unseen) for term, n in Counter(terms).items()}
        norm = math.hypot(*weights.values())
        return {term: weight / norm for term, weight in weights.items()}


def _cosine(a: dict, b: dict) -> float:
    return round(sum(weight * b[term] for term, weight in a.items() if term in b), 9)


def _is_denied(terms: list[str]) -> bool:
    return any(word in _DENIALS and after in _GRANTS for word, after in zip(terms, terms[1:]))


class LicenceFinder:
    """Finds the licence that a text names or is."""

    def __init__(self):
        folder = resources.files(__package__) / "licence_texts"
        texts = {file.name.removesuffix(".txt"): _terms(file.read_text("utf-8"))
                 for file in sorted(folder.iterdir(), key=lambda file: file.name) if file.name.endswith(".txt")}
        self._texts = _Vectors([(name, list(zip(terms, terms[1:]))) for name, terms in texts.items()])
        notices = [(name, _terms(text)) for name, notices in TEMPLATES.items() for text in notices]
        for name, opening in _SHORT_TEXTS.items():
            first = " ".join(texts[name]).index(opening)
            notices.append((name, " ".join(texts[name])[first:].split(" ")))
        self._notices = _Vectors(notices)
        #: By anchor word: licence, vector, words before the anchor, words in all, and the words that must be there.
        self._by_anchor: dict[str, list] = {}
        for (name, terms), (_, vector) in zip(notices, self._notices.rows):
            places = [i for i, term in enumerate(terms) if term in _ANCHORS]
            telling = {terms[places[0]]}
            if len(terms) < 100:
                telling |= _NAMES.intersection(terms) | set([t for t in terms if t[0].isdigit()][:1])
            for at in places if len(terms) < 20 else places[:1]:
                self._by_anchor.setdefault(terms[at], []).append((name, vector, at, len(terms), telling))

    def find(self, text: str, least: float) -> tuple[str, float] | None:
        """The licence and the cosine of its match.

        A file may name the licences of parts that it includes after its own, so of matches that are nearly as
        good as the best one the first in the text counts.
        """
        terms = _terms(text)
        found = []  # (start, -score, licence)
        identifier = _IDENTIFIER.search(text) or _FIELD.search(text)
        if identifier:
            found.append((len(_terms(text[:identifier.start()])), -1.0, identifier[1]))
        seen = set()
        for place, word in enumerate(terms):
            for name, vector, before, size, telling in self._by_anchor.get(word, ()):
                start = max(0, place - before)
                passage = terms[start:start + size]
                if telling.issubset(passage) and not _is_denied(terms[max(0, place - 6):place + 1]) and not (
                        # Another version than the one that a notice without a number stands for.
                        name == "Apache-2.0" and "2" not in telling and terms[start + size:start + size + 1] == ["version"]):
                    key = (name, size, *passage)
                    if key not in seen:
                        seen.add(key)
                        found.append((start, -_cosine(self._notices.vector(passage), vector), name))
        whole = self._texts.vector(zip(terms, terms[1:])) if len(terms) > 1 else {}
        found += [(0, -_cosine(vector, whole), name) for name, vector in self._texts.rows]
        best = max(-score for _, score, _ in found)
        if best < least:
            return None
        _, score, name = min(match for match in found if -match[1] >= max(least, best - _NEARLY))
        return name, -score


def notices(files: DataFrame, least: float = 0.7) -> DataFrame:
    """The best matching licence of each file's text: ``path``, ``licence`` and the cosine ``score``.

    Files without a match that reaches ``least`` are left out.  An SPDX identifier or expression is taken as it
    is written, with score 1.
    """
    finder = LicenceFinder()

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(path.as_py(), *match) for path, text in zip(batch["path"], batch["text"])
                     if (match := finder.find(text.as_py(), least))]
            yield pa.record_batch({"path": pa.array([f[0] for f in found], pa.string()),
                                   "licence": pa.array([f[1] for f in found], pa.string()),
                                   "score": pa.array([f[2] for f in found], pa.float64())})

    return (files.select("path", "text").where(F.col("text").rlike(_NOTICE))
            .mapInArrow(find, "path string, licence string, score double")
            .groupBy("path").agg(F.min(F.struct((-F.col("score")).alias("rank"), "licence")).alias("best"))
            .select("path", "best.licence", (-F.col("best.rank")).alias("score")))


def _directory(path: Column) -> Column:
    return F.when(path.contains("/"), F.regexp_replace(path, "/[^/]*$", "")).when(path.isNotNull(), "")


def scan_licences(files: DataFrame, least: float = 0.7) -> DataFrame:
    """Give every row of ``files`` (``path``, ``text``) its licence.

    Adds ``licence`` (SPDX identifier, or null), ``score`` (the cosine of its notice) and ``inherited_from``
    (null for a file's own notice, or else the nearest directory above with a licence file; "" is the root).
    Columns of these names are replaced.  Of several licence files in a directory the best match counts.  A
    null text has no notice; a row without a path inherits nothing and gets no licence.
    """
    files = files.drop("licence", "score", "inherited_from")
    own = notices(files.where("path is not null"), least)
    directories = (own.where(F.col("path").rlike(_LICENCE_FILE)).groupBy(_directory(F.col("path")).alias("directory"))
                   .agg(F.min(F.struct((-F.col("score")).alias("rank"), "licence")).alias("found")))
    # Every directory above a directory that has files, itself included; one row for each level.
    places = files.where("path is not null").select(_directory(F.col("path")).alias("home")).distinct()
    parts = F.filter(F.split("home", "/"), lambda part: part != "")
    above = places.select("home", F.explode(F.transform(
        F.sequence(F.lit(0), F.size(parts)), lambda n: F.array_join(F.slice(parts, F.lit(1), n), "/"))).alias("directory"))
    nearest = (above.join(directories, "directory")
               .groupBy("home").agg(F.max(F.struct(F.length("directory").alias("depth"), "directory", "found")).alias("up"))
               .select("home", F.col("up.directory").alias("_from"), F.col("up.found.licence").alias("_licence"),
                       (-F.col("up.found.rank")).alias("_score")))
    return (files.withColumn("home", _directory(F.col("path"))).join(own, "path", "left").join(nearest, "home", "left")
            .withColumns({"inherited_from": F.when(F.col("licence").isNull(), F.col("_from")),
                          "score": F.coalesce("score", "_score"), "licence": F.coalesce("licence", "_licence")})
            .drop("home", "_from", "_licence", "_score"))
