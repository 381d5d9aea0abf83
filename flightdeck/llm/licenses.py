"""Find the licence of every file from its notices and from the licence files above it.

Passages of a text are compared with licence notices, and whole licence files
with full licence texts if some are given, by the cosine of their TF-IDF
vectors.  Word counts cover all files.  A file without a notice takes the
licence of the nearest directory above it that has a licence file.
"""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from flightdeck.llm.line_dedup import COUNT_SLOTS, count_words
from flightdeck.llm.words import Slice, map_texts, slices

PROPRIETARY = "proprietary"

# Usual notices of licences, by SPDX identifier where there is one.
_NOTICES = {
    "Apache-2.0": ["Licensed under the Apache License, Version 2.0", "Apache License Version 2.0, January 2004", "Apache 2.0 License"],
    "MIT": ["MIT License", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"],
    "ISC": ["ISC License", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"],
    "BSD-2-Clause": ["BSD 2-Clause License", "Redistribution and use in source and binary forms, with or without modification, are permitted"],
    "BSD-3-Clause": ["BSD 3-Clause License", "may be used to endorse or promote products derived from this software without specific prior written permission"],
    "MPL-2.0": ["Mozilla Public License Version 2.0", "subject to the terms of the Mozilla Public License, v. 2.0"],
    "EPL-2.0": ["Eclipse Public License v2.0", "Eclipse Public License v. 2.0", "Eclipse Public License 2.0"],
    "Unlicense": ["This is free and unencumbered software released into the public domain"],
    "CC0-1.0": ["CC0 1.0 Universal", "Creative Commons Zero 1.0"],
    PROPRIETARY: ["All rights reserved"],
}

# The GNU licences: their names and versions.
_GNU = {"GPL": ("General", ["2.0", "3.0"]), "LGPL": ("Lesser General", ["2.1", "3.0"]), "AGPL": ("Affero General", ["3.0"])}

# The Creative Commons licences, which exist in versions 3.0 and 4.0.
_CREATIVE_COMMONS = {
    "BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-ND": "Attribution-NoDerivatives", "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike", "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}

# A text with notices of both has the second: it holds the first and one more clause.
_EXTENDED = ("BSD-2-Clause", "BSD-3-Clause")

LICENSE_FILE = r"(?i)^(licen[cs]e|copying)(\.[a-z]+)?$"

SIMILARITY = 0.8

# Templates of so many words need no single word.
_LONG_TEMPLATE = 50

# Passages compared at once; each takes a few kilobytes.
_BLOCK = 4096


def known_notices() -> dict[str, list[str]]:
    """Notices by licence: titles, file headers and SPDX lines."""
    notices = {name: list(texts) for name, texts in _NOTICES.items()}
    for short, (title, versions) in _GNU.items():
        for version in versions:
            number, license = version.removesuffix(".0"), f"GNU {title} Public License"
            notices[f"{short}-{version}"] = [
                f"{license} version {number}", f"{license} v{number}", f"version {number} of the {license}", f"{short}v{number}",
                f"under the terms of the {license} as published by the Free Software Foundation, either version {number} of the License",
                f"under the terms of the {license} as published by the Free Software Foundation, version {number}"]
    for short, title in _CREATIVE_COMMONS.items():
        for version in ("3.0", "4.0"):
            notices[f"CC-{short}-{version}"] = [f"CC {short} {version}", f"Creative Commons {title} {version}"]
    for name, texts in notices.items():
        if name != PROPRIETARY:
            texts.append(f"SPDX-License-Identifier: {name}")
    return notices


class Templates:
    """TF-IDF vectors of texts over the words that occur in them, and the name that each stands for."""

    def __init__(self, counts: np.ndarray, templates: Mapping[str, Sequence[str]]):
        self.idf = np.log(1 + counts.sum() / (1 + counts))
        self.names, texts = zip(*((name, text) for name, texts in templates.items() for text in texts))
        part = Slice(0, [t.encode() for t in texts])
        self.words = np.unique(part.hash)
        at = np.searchsorted(self.words, part.hash)
        self.vectors = np.zeros((len(self.words), len(texts)))
        np.add.at(self.vectors, (at, part.row), self.weight(part.hash))
        self.vectors /= np.maximum(np.linalg.norm(self.vectors, axis=0), 1e-9)

        # What tells one licence from the next: short notices match only with all their numbers and words of the identifier.
        self.needed = np.zeros((len(self.words), len(texts)), dtype=np.int32)
        length = part.words_per_text()
        self.places: list[tuple[int, int, int]] = []  # a rare word of a notice, its place there, and the notice's length
        for i, name in enumerate(self.names):
            mine = np.flatnonzero(part.row == i)
            own = set(re.findall(r"\w+", name.lower()))
            for k in mine if length[i] < _LONG_TEMPLATE else []:
                word = part.data[part.start[k] : part.end[k]].tobytes().decode().lower()
                self.needed[at[k], i] |= word in own or any(c.isdigit() for c in word)
            for k in np.argsort(-self.weight(part.hash[mine]), kind="stable")[:2]:
                self.places.append((int(part.hash[mine[k]]), int(k), len(mine)))
        self.places = sorted(set(self.places))
        self.rare = np.unique(np.array([word for word, _, _ in self.places], dtype=np.uint64))

    def weight(self, hashes: np.ndarray) -> np.ndarray:
        return self.idf[hashes >> np.uint64(64 - COUNT_SLOTS.bit_length() + 1)]

    def passages(self, part: Slice) -> tuple[np.ndarray, np.ndarray]:
        """First word and end of the passages that have a rare word of a notice where the notice has it."""
        seen = np.flatnonzero(np.isin(part.hash, self.rare))
        if not len(seen):
            return seen, seen
        found = []
        for word, place, length in self.places:
            at = seen[part.hash[seen] == np.uint64(word)]
            first, last = (np.searchsorted(part.row, part.row[at], side) for side in ("left", "right"))
            found.append(np.stack((np.maximum(at - place, first), np.minimum(at - place + length, last))))
        return tuple(np.unique(np.concatenate(found, axis=1), axis=1))

    def closest(self, hashes: np.ndarray, begin: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Cosine and number of the closest template for each passage of the words."""
        size, n = end - begin, len(begin)
        passage = np.repeat(np.arange(n), size)
        hashes = hashes[np.repeat(end - np.cumsum(size), size) + np.arange(size.sum())]
        order = np.lexsort((hashes, passage))
        passage, hashes = passage[order], hashes[order]
        first = np.flatnonzero((np.diff(passage, prepend=-1) != 0) | (np.diff(hashes, prepend=~hashes[:1]) != 0))
        weight = np.diff(first, append=len(hashes)) * self.weight(hashes[first])
        passage, hashes = passage[first], hashes[first]
        norm = np.sqrt(np.bincount(passage, weight**2, minlength=n))
        at = np.minimum(np.searchsorted(self.words, hashes), len(self.words) - 1)
        known = self.words[at] == hashes
        dot, has = np.zeros((n, len(self.names))), np.zeros((n, len(self.names)), dtype=np.int32)
        np.add.at(dot, passage[known], weight[known, None] * self.vectors[at[known]])
        np.add.at(has, passage[known], self.needed[at[known]])
        dot[has < self.needed.sum(0)] = 0
        return np.round(dot.max(1) / np.maximum(norm, 1e-9), 6), dot.argmax(1)

    def name(self, part: Slice, begin: np.ndarray, end: np.ndarray, similarity: float) -> dict[int, tuple[str, float]]:
        """Licence and score of each text of a slice that has one, by its number there."""
        found: dict[int, dict[str, float]] = {}
        for low in range(0, len(begin), _BLOCK):
            block = slice(low, low + _BLOCK)
            score, template = self.closest(part.hash, begin[block], end[block])
            for i in np.flatnonzero(score >= similarity):
                names, name = found.setdefault(int(part.row[begin[low + i]]), {}), self.names[template[i]]
                names[name] = max(names.get(name, 0.0), float(score[i]))
        best = {}
        for row, names in found.items():
            if names.keys() >= set(_EXTENDED):
                del names[_EXTENDED[0]]
            best[row] = max(names.items(), key=lambda x: (x[0] != PROPRIETARY, x[1]))  # the first in the text of equals
        return best


def scan_licenses(files: DataFrame, *, path: str = "path", text: str = "text", similarity: float = SIMILARITY,
                  full_texts: Mapping[str, str] | None = None) -> DataFrame:
    """``path``, ``license``, ``score`` and ``inherited_from`` of each file.

    A file's own notice wins; of several, the closest, then the first in the
    text, and "all rights reserved" only if there is no other.  A notice counts
    wherever it stands in the text, but only with the version numbers and
    abbreviations of its licence, so an unknown version has no name.  "Or later"
    is not part of a name.  ``full_texts`` maps names to further licence texts,
    with which whole licence files are compared.

    Otherwise the licence comes from the nearest directory at or above the file
    whose licence file is recognised, and ``inherited_from`` names it ("" is
    the top).  Without either, or with a NULL path and no notice, ``license``
    is NULL.  Repeated paths keep their rows; of several licence files in one
    directory the closest match counts, then the first name.
    """
    counts = count_words(files.select(F.col(text).cast("string")))
    context = files.sparkSession.sparkContext
    notices = context.broadcast(Templates(counts, known_notices()))
    whole_texts = context.broadcast(Templates(counts, {name: [x] for name, x in full_texts.items()})) if full_texts else None

    def best_match(templates, whole: bool):
        def best(texts: pa.Array) -> list[pa.Array]:
            names, scores = [], []
            for part in slices(texts):
                if whole:
                    ends = np.cumsum(part.words_per_text())
                    begins = np.concatenate(([0], ends[:-1]))
                    begins, ends = begins[begins < ends], ends[begins < ends]
                else:
                    begins, ends = templates.value.passages(part)
                found = templates.value.name(part, begins, ends, similarity)
                both = [found.get(i, (None, None)) for i in range(len(part.texts))]
                names += [name for name, _ in both]
                scores += [score for _, score in both]
            return [pa.array(names, pa.string()), pa.array(scores, pa.float64())]
        return best

    added = StructType.fromDDL("license string, score double")
    rows = files.select(F.col(path).alias("path"), F.col(text).alias("text"))
    own = map_texts(rows, "text", ["path"], added, best_match(notices, False)).withColumn("directory", F.regexp_replace("path", "/?[^/]*$", ""))
    named = F.regexp_extract("path", "[^/]*$", 0).rlike(LICENSE_FILE)
    granted = own.where(named).select("path", "license", "score")
    if whole_texts:
        granted = granted.union(map_texts(rows.where(named), "text", ["path"], added, best_match(whole_texts, True)))
    granted = granted.where("license is not null").groupBy(F.regexp_replace("path", "/?[^/]*$", "").alias("above")).agg(
        F.min(F.struct((-F.col("score")).alias("order"), "path", "license")).alias("granted"))

    parts = F.split("directory", "/")
    above = F.transform(F.sequence(F.lit(0), F.size(parts)), lambda n: F.array_join(F.slice(parts, 1, n), "/"))
    directories = own.where("directory is not null").select("directory").distinct().withColumn("above", F.explode(F.array_distinct(above)))
    nearest = directories.join(granted, "above").groupBy("directory").agg(F.max_by(F.struct("above", "granted"), F.length("above")).alias("near"))
    out = own.join(nearest, "directory", "left")
    mine = F.col("license").isNotNull()
    return out.select(F.col("path").alias(path), F.coalesce("license", "near.granted.license").alias("license"), "score",
                      F.when(~mine, F.col("near.above")).alias("inherited_from"))
