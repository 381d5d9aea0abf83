"""Find and remove benchmark passages in training documents.

Every run of ten consecutive words of a benchmark item is a window; an item
with fewer words is one window.  The windows' hashes are broadcast, documents
are scanned for them where they lie, and each hit is verified word by word.

Only benchmarks of a known size are broadcast: a larger one is cut into
blocks by text, and the documents are scanned once for each block.
"""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from flightdeck.llm.words import Slice, map_texts, runs, slices

WINDOW_WORDS = 10

# Most bytes of benchmark text that one scan takes along.  Its index needs about 30 times as much.
BLOCK_BYTES = 8 << 20

_SPANS = "array<struct<first_word:int,end_word:int,first_char:int,end_char:int>>"
_FILTER_BITS = np.uint64(22)


class Windows:
    """The windows of some benchmark items, by hash."""

    def __init__(self, items: list[tuple[str | None, str]], length: int):
        self.by_length: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        self.meaning: dict[int, dict[bytes, set[str | None]]] = defaultdict(lambda: defaultdict(set))
        for item, text in items:
            part = Slice(0, [text.encode()])
            n = min(length, len(part.hash))
            for i, value in enumerate(runs(part.hash, n) if n else ()):
                self.meaning[int(value)][_words(part, i, n)].add(item)
                self.by_length.setdefault(n, ([], None))[0].append(int(value))
        for n, (values, _) in self.by_length.items():
            hashes = np.unique(np.array(values, dtype=np.uint64))
            likely = np.zeros(1 << int(_FILTER_BITS), dtype=bool)
            likely[hashes >> (np.uint64(64) - _FILTER_BITS)] = True
            self.by_length[n] = (hashes, likely)
        self.meaning = {k: dict(v) for k, v in self.meaning.items()}

    def hits(self, part: Slice):
        """(row, first word, number of words, items) of each window found in a slice."""
        for n, (hashes, likely) in self.by_length.items():
            found = runs(part.hash, n)
            at = np.flatnonzero(likely[found >> (np.uint64(64) - _FILTER_BITS)])
            at = at[np.isin(found[at], hashes) & (part.row[at] == part.row[at + n - 1])]
            for i in at.tolist():
                if items := self.meaning[int(found[i])].get(_words(part, i, n)):
                    yield int(part.row[i]), i, n, items


def _words(part: Slice, first: int, n: int) -> bytes:
    return b" ".join(part.data[part.start[i] : part.end[i]].tobytes().lower() for i in range(first, first + n))


def _joined(ranges: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Ranges in order, those that overlap or touch made one."""
    out: list[tuple[int, int]] = []
    for first, end in sorted(ranges):
        if out and first <= out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((first, end))
    return out


def _scan(windows: Windows, texts: pa.Array) -> list[pa.Array]:
    counts, spans, items = [], [], []
    for part in slices(texts):
        words = part.words_per_text()
        first_word = np.cumsum(words) - words
        ranges, named = defaultdict(list), defaultdict(set)
        for row, i, n, which in windows.hits(part):
            ranges[row].append((i, i + n))
            named[row] |= which - {None}
        for row in range(len(part.texts)):
            base, begin, found = int(first_word[row]), int(part.offset[row]), []
            for i, j in _joined(ranges[row]) if row in ranges else ():
                chars = [len(part.data[begin : int(x)].tobytes().decode()) for x in (part.start[i], part.end[j - 1])]
                found.append({"first_word": i - base, "end_word": j - base, "first_char": chars[0], "end_char": chars[1]})
            spans.append(found)
            items.append(sorted(named[row]) if row in named else [])
        counts.append(words)
    kind = pa.struct([(x, pa.int32()) for x in ("first_word", "end_word", "first_char", "end_char")])
    return [pa.array(np.concatenate(counts), pa.int64()), pa.array(spans, pa.list_(kind)), pa.array(items, pa.list_(pa.string()))]


def scan_for_benchmarks(documents: DataFrame, benchmark: DataFrame, *, text: str = "text", item: str = "item_id",
                        item_text: str = "text", keep: list[str] | None = None, window_words: int = WINDOW_WORDS,
                        block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Mark the benchmark passages in every document.

    Returns the columns of ``keep`` (all by default) with ``n_words``,
    ``spans`` (ranges of words and of characters that benchmark windows
    cover, in order), ``n_hit`` (words in them) and ``items`` (ids, as
    strings, of the items that occur, sorted).

    A document or item without words, or with a NULL text, has no windows.  An
    item whose id is NULL still marks words but is not listed.  Repeated items
    all count.  With an empty benchmark nothing is marked.  Columns of the
    documents with these names are replaced.
    """
    keep = documents.columns if keep is None else keep
    texts = benchmark.select(F.col(item).cast("string").alias("item"), F.col(item_text).alias("text")).where("text is not null").distinct()
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = -(-size // block_bytes) or 1
    added = StructType.fromDDL(f"n_words bigint, __spans {_SPANS}, __items array<string>")
    out, found = documents, []
    for k in range(blocks):
        rows = texts.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == k).collect()
        windows = documents.sparkSession.sparkContext.broadcast(Windows([(r.item, r.text) for r in rows], window_words))
        more = list(dict.fromkeys([*keep, *([text] if k + 1 < blocks else []), *found]))
        out = map_texts(out, text, more, added, lambda column, w=windows: _scan(w.value, column))
        out = out.withColumnsRenamed({"__spans": f"__spans{k}", "__items": f"__items{k}"})
        found += [f"__spans{k}", f"__items{k}"]
        if blocks > 1:
            out = out.checkpoint()  # one block at a time in an executor's memory
    words = F.flatten(F.transform("spans", lambda s: F.sequence(s.first_word, s.end_word - 1)))
    return out.select(
        *[out[c] for c in keep if c not in ("n_words", "spans", "n_hit", "items")], "n_words",
        F.array_sort(F.concat(*found[::2])).alias("spans"), F.array_sort(F.array_distinct(F.concat(*found[1::2]))).alias("items"),
    ).withColumn("n_hit", F.size(F.array_distinct(words)).cast("long"))


def without_spans(text: str | Column, spans: str | Column) -> Column:
    """The text without the marked passages."""
    text, spans = (F.col(x) if isinstance(x, str) else x for x in (text, spans))
    start = F.struct(F.lit("").alias("kept"), F.lit(0).alias("at"))
    done = F.aggregate(spans, start, lambda done, s: F.struct(
        F.concat(done["kept"], F.substring(text, done["at"] + 1, F.greatest(s["first_char"] - done["at"], F.lit(0)))).alias("kept"),
        F.greatest(done["at"], s["end_char"]).alias("at")))
    return F.when(F.size(spans) > 0, F.concat(done["kept"], F.substring(text, done["at"] + 1, F.length(text)))).otherwise(text)
