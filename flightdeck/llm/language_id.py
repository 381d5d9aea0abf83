"""Identify the language of a text with hyperdimensional letter profiles.

Every letter has a random vector of +1 and -1.  Three letters in a row are
bound into one vector: the first is permuted twice, the second once, and all
three are multiplied.  A text's profile is the sum of these vectors, a
language's prototype the sum of the profiles of its texts, and a text belongs
to the language whose prototype is closest by cosine.
"""

from __future__ import annotations

import sys
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from flightdeck.llm.words import map_texts

DIMENSIONS = 512

# Most texts of one language that the prototypes are learned from.
TEXTS_PER_LANGUAGE = 5_000

UNDETERMINED = "und"

# The least share of a language's letters for a script that it is written in; fewer may be quotes or wrong labels.
SCRIPT_SHARE = 0.1

_SLOTS = 64


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """The slot of each character: 0 for all that are no letters, 1 to 26 for a to z; other letters share the rest."""
    slots = np.zeros(sys.maxunicode + 1, dtype=np.int32)
    alpha = np.fromiter((chr(c).isalpha() for c in range(sys.maxunicode + 1)), dtype=bool)
    code = np.flatnonzero(alpha)
    slots[code] = 27 + code * 40503 % (_SLOTS - 27)
    slots[97:123] = np.arange(1, 27)
    return slots


@lru_cache(maxsize=1)
def _scripts() -> tuple[np.ndarray, int]:
    """The number of each character's script, which its Unicode name begins with, and how many numbers there are.

    Characters that are no letters have number 0.
    """
    scripts, known = np.zeros(sys.maxunicode + 1, dtype=np.int16), {}
    for code in np.flatnonzero(_letters()).tolist():
        scripts[code] = known.setdefault(unicodedata.name(chr(code), "").split(" ")[0], len(known) + 1)
    return scripts, len(known) + 1


def script_shares(text: str) -> np.ndarray:
    """The share of a text's letters in each script; all are 0 if it has no letter."""
    scripts, size = _scripts()
    counts = np.bincount(scripts[np.frombuffer(text.encode("utf-32-le", "replace"), dtype=np.uint32)], minlength=size)
    counts[0] = 0
    return counts / max(int(counts.sum()), 1)


@lru_cache(maxsize=1)
def _vectors() -> tuple[np.ndarray, np.ndarray]:
    """The vectors of bound pairs of letters, and of single letters."""
    letter = np.random.default_rng(7).choice(np.array([-1, 1], dtype=np.float32), (_SLOTS, DIMENSIONS))
    pairs = np.roll(letter, 2, 1)[:, None] * np.roll(letter, 1, 1)[None]
    return pairs.reshape(-1, DIMENSIONS), letter


def profile(text: str | None) -> np.ndarray | None:
    """The unit vector of a text, or None if it has no letter."""
    slot = _letters()[np.frombuffer(f" {text or ''} ".lower().encode("utf-32-le", "replace"), dtype=np.uint32)]
    slot = slot[1:][(slot[1:] > 0) | (slot[:-1] > 0)]
    if not slot.any():
        return None
    slot = np.concatenate(([0], slot))
    codes = np.sort((slot[:-2] * _SLOTS + slot[1:-1]) * _SLOTS + slot[2:])
    first = np.flatnonzero(np.diff(codes, prepend=-1))
    pairs, letter = _vectors()
    total = np.zeros(DIMENSIONS, dtype=np.float32)
    counts = np.diff(first, append=len(codes)).astype(np.float32)
    codes = codes[first]
    for i in range(0, len(codes), 256):
        part = codes[i : i + 256]
        bound = pairs[part // _SLOTS]
        bound *= letter[part % _SLOTS]
        total += counts[i : i + 256] @ bound
    return total / max(float(np.linalg.norm(total)), 1e-9)


@dataclass(frozen=True)
class Prototypes:
    """The languages that were learned, in order, the unit vector of each, and whether any is written in each script."""

    languages: list[str]
    vectors: np.ndarray
    scripts: np.ndarray


def learn_languages(labelled: DataFrame, *, text: str = "text", lang: str = "lang",
                    texts_per_language: int = TEXTS_PER_LANGUAGE) -> Prototypes:
    """Learn a prototype for each language of the rows that have one.

    Of a language with more rows than ``texts_per_language``, about that many
    are drawn at random.  Texts without letters add nothing.
    """
    labelled = labelled.select(F.col(text).cast("string").alias("text"), F.col(lang).cast("string").alias("lang")).where("lang is not null")
    counts = {r.lang: r["count"] for r in labelled.groupBy("lang").count().collect()}
    drawn = labelled.sampleBy("lang", {k: min(1.0, texts_per_language / n) for k, n in counts.items()}, seed=1)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[str, np.ndarray] = {}
        for batch in batches:
            for text, lang in zip(*(x.to_pylist() for x in batch.columns)):
                if (found := profile(text)) is not None:
                    total[lang] = total.get(lang, 0) + np.concatenate((found, script_shares(text)))
        yield pa.RecordBatch.from_arrays([pa.array(list(total), pa.string()), pa.array([x.tolist() for x in total.values()], pa.list_(pa.float64()))], names=["lang", "vector"])

    parts = drawn.mapInArrow(add, "lang string, vector array<double>").select("lang", F.posexplode("vector"))
    sums = parts.groupBy("lang", "pos").agg(F.sum("col").alias("value")).collect()
    languages = sorted({r.lang for r in sums})
    vectors = np.zeros((len(languages), DIMENSIONS + _scripts()[1]))
    for row in sums:
        vectors[languages.index(row.lang), row.pos] = row.value
    vectors, scripts = np.split(vectors, [DIMENSIONS], axis=1)
    written = (scripts >= SCRIPT_SHARE * scripts.sum(1, keepdims=True)) & (scripts > 0)
    return Prototypes(languages, vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9), written.any(0))


def identify_language(documents: DataFrame, prototypes: Prototypes, *, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """The columns of ``keep`` (all by default) with ``lang_pred`` and ``score``.

    The score is the cosine with the closest prototype, 0 at least; of equal
    ones the first language in order wins.  A text that is NULL or has no
    letter is ``und`` with a score of 0, as is every text if no language was
    learned.  Columns with these names are replaced.
    """
    def work(texts: pa.Array) -> list[pa.Array]:
        names, scores = [], []
        for value in texts:
            found = profile(value.as_py()) if prototypes.languages else None
            near = None if found is None else prototypes.vectors @ found
            names.append(UNDETERMINED if near is None else prototypes.languages[int(near.argmax())])
            scores.append(0.0 if near is None else float(np.clip(near.max(), 0, 1)))
        return [pa.array(names, pa.string()), pa.array(scores, pa.float64())]

    return map_texts(documents, text, documents.columns if keep is None else keep, StructType.fromDDL("lang_pred string, score double"), work)


def texts_in_a_language(documents: DataFrame, prototypes: Prototypes, least_score: float, *, text: str = "text") -> DataFrame:
    """The documents whose text may be in a language, known or not.

    A text without letters is in none.  If most of its letters are in a script
    that was learned, its cosine with a prototype must reach ``least_score``.
    The prototypes say nothing about other scripts, so texts in these stay.
    """
    def work(texts: pa.Array) -> list[pa.Array]:
        good = []
        for value in texts.to_pylist():
            found = profile(value)
            far = found is not None and bool(prototypes.languages) and (prototypes.vectors @ found).max() < least_score
            good.append(found is not None and not (far and prototypes.scripts[script_shares(value).argmax()]))
        return [pa.array(good, pa.bool_())]

    kept = map_texts(documents, text, documents.columns, StructType.fromDDL("in_a_language boolean"), work)
    return kept.where("in_a_language").select(documents.columns)
