"""Score text quality with a hashed word n-gram logistic regression.

Tokens are runs of word characters and runs of other marks, as written; single
tokens and pairs of neighbours are hashed into a table of weights.  Training
follows the regularised leader: each step takes the weights that minimise the
losses so far plus a penalty that keeps most of them at zero.  Parts of the
training rows are learned in parallel, and their weights are averaged.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from flightdeck.llm.words import BYTE_VALUES, IS_WORD, Slice, map_texts, runs, slices

WEIGHT_BITS = 18

# Most labelled rows that are learned from, and the parts they are learned in.
TRAINING_ROWS, PARTS = 24_000, 4

PASSES, RATE, SMOOTH, L1, L2 = 4, 0.5, 1.0, 0.02, 0.1

_KINDS = np.where(IS_WORD, 1, np.where(np.isin(np.arange(256), (9, 10, 11, 12, 13, 32)), 0, 2)).astype(np.uint8)


def _features(part: Slice) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text, slot and value of each feature; the values of a text have a length of 1."""
    shift = np.uint64(64 - WEIGHT_BITS)
    pair = np.flatnonzero(part.row[1:] == part.row[:-1])
    row = np.concatenate((part.row, part.row[pair]))
    slot = np.concatenate((part.hash, runs(part.hash, 2)[pair])) >> shift
    key = np.sort((row.astype(np.uint64) << np.uint64(WEIGHT_BITS)) | slot)
    first = np.flatnonzero(np.diff(key, prepend=~key[:1]))
    value = np.log1p(np.diff(first, append=len(key)).astype(np.float64))
    row, slot = (key[first] >> np.uint64(WEIGHT_BITS)).astype(np.int64), (key[first] & np.uint64((1 << WEIGHT_BITS) - 1)).astype(np.int64)
    norm = np.sqrt(np.bincount(row, value**2, minlength=len(part.texts)))
    return row, slot, value / norm[row] if len(row) else value


def follow_leader(texts: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray) -> np.ndarray:
    """Weights learned from the features (slots, values) of some texts; the last one is the bias.

    Both labels count alike in total, however rare one of them is.
    """
    z, n = np.zeros((1 << WEIGHT_BITS) + 1), np.zeros((1 << WEIGHT_BITS) + 1)

    def weights(at):
        return np.where(np.abs(z[at]) <= L1, 0.0, -(z[at] - np.sign(z[at]) * L1) / ((SMOOTH + np.sqrt(n[at])) / RATE + L2))

    share = np.where(labels > 0.5, np.mean(labels > 0.5), np.mean(labels <= 0.5))
    order = np.random.default_rng(3)
    for _ in range(PASSES):
        for i in order.permutation(len(texts)):
            slot, value = texts[i]
            weight = weights(slot)
            loss = (1 / (1 + np.exp(-np.clip(weight @ value, -30, 30))) - labels[i]) * value * 0.5 / share[i]
            more = loss**2
            z[slot] += loss - (np.sqrt(n[slot] + more) - np.sqrt(n[slot])) / RATE * weight
            n[slot] += more
    return weights(slice(None))


def draw_labels(labels: DataFrame, rows: int = TRAINING_ROWS) -> DataFrame:
    """About ``rows`` of the labels at random, or all if there are fewer: small enough to broadcast."""
    count = labels.count()
    return labels.sample(rows / count, seed=2) if count > rows else labels


def learn_quality(labelled: DataFrame, *, text: str = "text", label: str = "quality", training_rows: int = TRAINING_ROWS) -> np.ndarray:
    """Weights for ``score_quality`` from rows with a label of 0 or 1.

    If there are more than ``training_rows``, about that many are drawn at
    random.  Rows without a label are left out; a NULL text counts as empty.
    """
    labelled = labelled.where(F.col(label).isNotNull())
    count = labelled.select(label).count()
    # A few more than asked for are what a random draw brings.
    drawn = labelled.sample(training_rows / count, seed=3) if count > 1.1 * training_rows else labelled

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts, labels = [], []
        for batch in batches:
            for part in slices(batch.column(0), _KINDS, BYTE_VALUES):
                row, slot, value = _features(part)
                ends = np.searchsorted(row, np.arange(len(part.texts) + 1))
                texts += [(np.append(slot[a:b], 1 << WEIGHT_BITS).astype(np.int32), np.append(value[a:b], 1.0).astype(np.float32)) for a, b in zip(ends, ends[1:])]
            labels += batch.column(1).to_pylist()
        if texts:
            found = follow_leader(texts, np.array(labels, dtype=np.float64))
            slot = np.flatnonzero(found)
            yield pa.RecordBatch.from_arrays([pa.array(slot, pa.int32()), pa.array(found[slot])], names=["slot", "weight"])

    rows = drawn.select(F.col(text).cast("string"), F.col(label).cast("double")).repartition(PARTS)
    sums = rows.mapInArrow(learn, "slot int, weight double").groupBy("slot").agg((F.sum("weight") / PARTS).alias("weight")).toPandas()
    weights = np.zeros((1 << WEIGHT_BITS) + 1)
    weights[sums["slot"].to_numpy()] = sums["weight"].to_numpy()
    return weights


def score_quality(documents: DataFrame, weights: np.ndarray, *, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """The columns of ``keep`` (all by default) with ``score``, from 0 to 1: how likely the label is 1.

    Empty and NULL texts get the score of the bias alone.  A column named ``score`` is replaced.
    """
    shared = documents.sparkSession.sparkContext.broadcast(weights.astype(np.float32))

    def work(texts: pa.Array) -> list[pa.Array]:
        scores = []
        for part in slices(texts, _KINDS, BYTE_VALUES):
            row, slot, value = _features(part)
            scores.append(np.bincount(row, shared.value[slot] * value, minlength=len(part.texts)) + shared.value[-1])
        return [pa.array(1 / (1 + np.exp(-np.clip(np.concatenate(scores), -30, 30))))]

    return map_texts(documents, text, documents.columns if keep is None else keep, StructType.fromDDL("score double"), work)
