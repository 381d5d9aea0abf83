"""Remove passages that repeat an earlier passage of the corpus.

The shortest run of sentences with a number of words that starts with a
sentence is a span, as is the shortest that ends with it.  Spans are joined over
all documents by the hash of their words, and the sentences of every span but
the first of its kind go.  Spans overlap and reach both ends of a longer
passage, so it goes as a whole.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightdeck.llm.cutting import without_parts
from flightdeck.llm.storage import stored
from flightdeck.llm.words import hash_spans, mix, slices

# The fewest words of a span.
SPAN_WORDS = 25


def sentence_starts(data: np.ndarray) -> np.ndarray:
    """Where sentences begin in UTF-8 bytes: after a line feed, and after white space that follows one of ``.!?``."""
    stop = np.isin(data, (33, 46, 63))
    space = np.isin(data, (9, 13, 32))
    return np.concatenate(([0], np.flatnonzero((data == 10) | (space & np.concatenate(([False], stop[:-1])))) + 1))


def _spans(documents: DataFrame, id: str, text: str, span_words: int) -> DataFrame:
    key = documents.schema[id].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch.column(1)):
                starts = sentence_starts(part.data)
                word = np.searchsorted(part.start, starts)  # the first word of each sentence
                sentence = np.arange(len(starts))
                row = np.searchsorted(part.offset, starts, side="right") - 1
                number = sentence - np.searchsorted(starts, part.offset)[row]
                end = np.append(word[1:], len(part.start))
                last = np.searchsorted(word, word + span_words - 1, side="right") - 1
                good = (end > word) & (end[last] - word >= span_words) & (row[last] == row)
                first = np.maximum(np.searchsorted(word, end - span_words, side="right") - 1, 0)
                # Without those that are also the shortest from their first sentence.
                back = (end > word) & (end - word[first] >= span_words) & (row[first] == row) & ~(good[first] & (last[first] == sentence))
                first, last = np.concatenate((sentence[good], first[back])), np.concatenate((last[good], sentence[back]))
                hashes = [hash_spans(mix(part.hash + np.uint64(k)), word[first], end[last]).view(np.int64) for k in (1, 2)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(hashes[0]), pa.array(hashes[1]), batch.column(0).take(pa.array(row[first] + part.first)),
                     pa.array(number[first], pa.int32()), pa.array(number[last], pa.int32())],
                    names=["hash_a", "hash_b", "id", "first", "last"])

    return documents.where(F.col(id).isNotNull()).select(id, F.col(text).cast("string")).mapInArrow(run, f"hash_a bigint, hash_b bigint, id {key}, first int, last int")


def remove_repeated_passages(documents: DataFrame, *, id: str = "doc_id", text: str = "text", span_words: int = SPAN_WORDS) -> DataFrame:
    """The documents without sentences that an earlier document, or an earlier place in the same one, already has.

    Only repeats of at least ``span_words`` words count.  ``removed`` is the
    number of sentences that went.  Documents are ordered by id.  A text may
    become empty but no row goes; NULL texts, and documents without an id,
    stay as they are.  Rows that repeat an id are one document.  Columns named
    ``removed`` or ``gone`` are replaced.
    """
    spans = stored(_spans(documents, id, text, span_words), "spans")
    key = ["hash_a", "hash_b"]
    repeated = spans.groupBy(key).agg(F.min("id").alias("first_id"), F.count("*").alias("n")).where("n > 1")
    hits = stored(spans.join(repeated.drop("n"), key), "repeated-spans")
    original = hits.where("id = first_id").groupBy(key).agg(F.min("first").alias("first_place"))
    later = hits.join(original, key).where("id <> first_id or first <> first_place")
    gone = later.groupBy(F.col("id").alias(id)).agg(F.collect_set(F.struct("first", "last")).alias("gone"))
    return without_parts(documents.drop("gone", "removed").join(gone, id, "left"), text, sentence_starts)
