"""Words of many texts at once, as 64-bit hashes.

A word is a longest run of ASCII letters, digits and non-ASCII characters;
ASCII capitals count as small letters.  Hashing works on whole arrays of
bytes, so the cost per word is a few nanoseconds and no Python object is made
for it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructField, StructType

# Bytes of text that are hashed together.  Work arrays take about 40 times as much.
SLICE_BYTES = 1 << 18

_BASE = 0x9E3779B97F4A7C15
_random = np.random.default_rng(20240501)
_byte = np.arange(256)
IS_WORD = ((_byte >= 48) & (_byte < 58)) | ((_byte >= 97) & (_byte < 123)) | ((_byte >= 65) & (_byte < 91)) | (_byte >= 128)
_VALUE = _random.integers(1, 2**63, 256).astype(np.uint64) * np.uint64(2) + np.uint64(1)
BYTE_VALUES = _VALUE.copy()
_VALUE[65:91] = _VALUE[97:123]


def powers(base: int, n: int) -> np.ndarray:
    """``base ** i`` for i below n, modulo 2**64."""
    factors = np.full(n, base % 2**64, dtype=np.uint64)
    factors[:1] = 1
    return np.multiply.accumulate(factors)


_POWER = powers(_BASE, SLICE_BYTES)
_INVERSE = powers(pow(_BASE, -1, 2**64), SLICE_BYTES)


def mix(x: np.ndarray) -> np.ndarray:
    """Scatter 64-bit values evenly (one-to-one)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def hash_spans(values: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hash of each stretch of 64-bit values; equal stretches have equal hashes wherever they lie."""
    n = len(values)
    power, inverse = (_POWER, _INVERSE) if n <= SLICE_BYTES else (powers(_BASE, n), powers(pow(_BASE, -1, 2**64), n))
    total = np.zeros(n + 1, dtype=np.uint64)
    np.multiply(values, power[:n], out=total[1:])
    np.cumsum(total, out=total)
    return mix((total[end] - total[start]) * inverse[np.minimum(start, n - 1)]) if n else np.empty(0, dtype=np.uint64)


def _hash_piece(data: np.ndarray, kinds: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    kind = np.zeros(len(data) + 2, dtype=kinds.dtype)
    np.take(kinds, data, out=kind[1:-1], mode="clip")
    edges = np.flatnonzero(kind[1:] != kind[:-1])
    start, end = edges[:-1], edges[1:]
    inside = kind[start + 1] != 0
    start, end = start[inside], end[inside]
    return start, end, hash_spans(np.take(values, data, mode="clip"), start, end)


def hash_words(data: np.ndarray, kinds: np.ndarray = IS_WORD, values: np.ndarray = _VALUE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First byte, end and hash of each word in an array of UTF-8 bytes.

    Long inputs are hashed piece by piece; a piece ends between two words.
    ``kinds`` and ``values`` may define other tokens: longest runs of bytes of
    one kind, kind 0 being left out.
    """
    if len(data) <= SLICE_BYTES:
        return _hash_piece(data, kinds, values)
    found, at = [], 0
    while at < len(data):
        stop = min(at + SLICE_BYTES, len(data))
        if stop < len(data):
            gaps = np.flatnonzero(kinds[data[at:stop]] == 0)
            if len(gaps):
                stop = at + int(gaps[-1]) + 1
            else:
                while stop < len(data) and kinds[data[stop]]:
                    stop += 1
        start, end, hashes = _hash_piece(data[at:stop], kinds, values)
        found.append((start + at, end + at, hashes))
        at = stop
    return tuple(np.concatenate(x) for x in zip(*found))


def groups(start: np.ndarray, offset: np.ndarray) -> np.ndarray:
    """Which group each word is in, given where words and groups begin."""
    first = np.searchsorted(start, offset)
    return np.repeat(np.arange(len(offset)), np.diff(first, append=len(start)))


class Slice:
    """Consecutive texts of one batch, joined by line feeds.

    ``start``, ``end`` and ``hash`` describe the words, ``row`` the text that
    each word is in, counted from ``first``; ``offset`` is where each text
    begins in ``data``.
    """

    def __init__(self, first: int, texts: list[bytes], kinds: np.ndarray = IS_WORD, values: np.ndarray = _VALUE):
        self.first, self.texts = first, texts
        self.data = np.frombuffer(b"\n".join(texts), dtype=np.uint8)
        length = np.fromiter(map(len, texts), dtype=np.int64, count=len(texts))
        self.offset = np.cumsum(length + 1) - length - 1
        self.start, self.end, self.hash = hash_words(self.data, kinds, values)
        self.row = groups(self.start, self.offset)

    def words_per_text(self) -> np.ndarray:
        return np.bincount(self.row, minlength=len(self.texts))


def slices(texts: pa.Array, *tokens: np.ndarray) -> Iterator[Slice]:
    """Cut a column of texts into slices of about SLICE_BYTES; NULL counts as empty."""
    values, size = [], 0
    for i, text in enumerate(texts):  # one by one, so that no second copy of the batch is held
        value = text.as_buffer().to_pybytes() if text.is_valid else b""
        if size and size + len(value) >= SLICE_BYTES:
            yield Slice(i - len(values), values, *tokens)
            values, size = [], 0
        values.append(value)
        size += len(value) + 1
    if values:
        yield Slice(len(texts) - len(values), values, *tokens)


def runs(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash of each run of ``length`` consecutive words, by its first word."""
    if len(hashes) < length:
        return np.empty(0, dtype=np.uint64)
    total = np.zeros(len(hashes) - length + 1, dtype=np.uint64)
    for k, factor in enumerate(powers(_BASE, length)):
        total += hashes[k : len(hashes) - length + 1 + k] * factor
    return mix(total)


def map_texts(documents: DataFrame, text: str, keep: list[str], added: StructType,
              work: Callable[[pa.Array], list[pa.Array]]) -> DataFrame:
    """The kept columns with the columns that ``work`` makes from each batch of texts.

    An added column replaces a kept one of the same name.  A missing text
    reaches ``work`` as NULL.
    """
    keep = [c for c in keep if c not in added.names]
    fields = [documents.schema[c] for c in keep]
    schema = StructType(fields + [StructField(f.name, f.dataType, True) for f in added.fields])
    names = schema.fieldNames()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                columns = [batch.column(i) for i in range(len(keep))]
                yield pa.RecordBatch.from_arrays(columns + work(batch.column(len(keep))), names=names)

    rows = documents.select(*[documents[c] for c in keep], documents[text].cast("string"))
    return rows.toDF(*(f"c{i}" for i in range(len(keep) + 1))).mapInArrow(run, schema)
