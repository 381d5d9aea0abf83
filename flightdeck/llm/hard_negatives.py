"""Mine hard negatives: vectors of another label that score close to a query's positives.

Every vector is rotated and stored as a few one-bit codes.  Each code has the
signs of what the codes before it left over, with its alignment: how far the
vector reaches along the code.  For a query in bit planes, popcounts then
estimate the score, and the lengths of both leftovers bound the error (Cauchy
and Schwarz).  Only vectors whose interval reaches the results so far are
scored, in whole numbers, so results are exact.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, LongType, StructField, StructType

from flightdeck.llm.storage import stored
from flightdeck.session import new_run_dir

# One-bit codes for each vector, and bit planes for each query.
CODES, PLANES = 6, 5

# Queries that are sent to all tasks at a time.  The driver and each task hold this many.
QUERY_BLOCK = 8192

# Components from here on, in either direction, are out of range: scores must fit a long.
LIMIT = 1 << 24

# Pairs are compared in tiles that fit the processor's cache.
_TILE_QUERIES, _TILE_ROWS, _PAIRS = 16, 4096, 1 << 17


def rotation(size: int) -> np.ndarray:
    """A fixed random rotation, which spreads every vector evenly over all components."""
    q, r = np.linalg.qr(np.random.default_rng(size).normal(size=(size, size)))
    return q * np.sign(np.diag(r))


def _packed(bits: np.ndarray) -> np.ndarray:
    """Bits along the last axis as 64-bit words."""
    padded = np.zeros((*bits.shape[:-1], -(-bits.shape[-1] // 64) * 64), dtype=np.uint8)
    padded[..., : bits.shape[-1]] = bits
    return np.packbits(padded, axis=-1).view(np.uint64)


def encode_vectors(x: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Codes (rows, codes, words), their alignments (rows, codes) and the length of the rest (rows) of each vector."""
    rest, codes, alignments = x @ rotation(x.shape[1]), [], []
    for _ in range(CODES):
        signs = np.where(rest >= 0, 1.0, -1.0)
        alignments.append((rest * signs).mean(1))
        codes.append(_packed(signs > 0))
        rest -= alignments[-1][:, None] * signs
    return np.stack(codes, 1), np.stack(alignments, 1), np.linalg.norm(rest, axis=1)


class Queries:
    """Query vectors in bit planes: a lowest value, a step for each level, and the length of what that leaves over."""

    def __init__(self, x: np.ndarray):
        rotated, self.size = x @ rotation(x.shape[1]), x.shape[1]
        self.low = rotated.min(1)
        self.step = np.maximum(rotated.max(1) - self.low, 1e-300) / (2**PLANES - 1)
        levels = np.rint((rotated - self.low[:, None]) / self.step[:, None]).astype(np.int64)
        self.planes, self.levels = _packed((levels[:, None, :] >> np.arange(PLANES)[:, None]) & 1), levels.sum(1)
        self.length = np.linalg.norm(x, axis=1)
        self.rest = np.linalg.norm(rotated - self.low[:, None] - self.step[:, None] * levels, axis=1)

    def intervals(self, part: slice, codes: np.ndarray, alignments: np.ndarray, rest: np.ndarray, length: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The middle and half the width of an interval that holds the score of each query in ``part`` with each vector."""
        ones = np.bitwise_count(codes).sum(2, dtype=np.int64)
        middle = self.low[part, None] * (alignments * (2 * ones - self.size)).sum(1)
        both, bits = np.empty(middle.shape, dtype=np.uint64), np.empty(middle.shape, dtype=np.uint8)
        for code in range(codes.shape[1]):
            shared = np.zeros(middle.shape, dtype=np.int32)  # levels of the query where the code is +1
            for plane in reversed(range(PLANES)):
                shared <<= 1
                for word in range(codes.shape[2]):
                    np.bitwise_and(self.planes[part, plane, word, None], codes[:, code, word], out=both)
                    shared += np.bitwise_count(both, out=bits)
            middle += self.step[part, None] * alignments[:, code] * (2 * shared - self.levels[part, None])
        width = self.length[part, None] * rest + self.rest[part, None] * length
        return middle, width + 1e-9 * self.length[part, None] * length


def _best(group: np.ndarray, score: np.ndarray, id: np.ndarray, most: int) -> np.ndarray:
    """Places of the ``most`` highest scores of each group, equal scores by smaller id."""
    order = np.lexsort((id, -score, group))
    first = np.searchsorted(group[order], group[order])
    return order[np.arange(len(order)) - first < most]


def _search(index: DataFrame, queries: pd.DataFrame, same_label: bool, floors: np.ndarray, ceilings: np.ndarray, most: int) -> DataFrame:
    """The ``most`` highest scores of each query (by its place) in each of its bands.

    ``floors`` and ``ceilings`` (queries, bands) bound the bands.  Every task
    keeps the best of its own rows, and raises the floors as it goes.
    """
    x, labels, ids = np.stack(queries["x"].to_list()), queries["label"].to_numpy(), queries["id"].to_numpy()
    bands, size = floors.shape[1], x.shape[1]

    def compare(coded: Queries, rows: pa.RecordBatch, least: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
        """Query, band, id and score of rows that reach a band."""
        row_id, row_label = (rows.column(name).to_numpy(zero_copy_only=False) for name in ("id", "label"))
        row_x, codes, alignments = (rows.column(name).flatten().to_numpy() for name in ("x", "codes", "alignments"))
        row_x, codes = row_x.reshape(-1, size), codes.view(np.uint64).reshape(len(row_id), CODES, -1)
        length = np.linalg.norm(row_x.astype(np.float64), axis=1)
        for start in range(0, len(x), _TILE_QUERIES):
            part = slice(start, start + _TILE_QUERIES)
            middle, width = coded.intervals(part, codes, alignments.reshape(-1, CODES), rows.column("rest").to_numpy(), length)
            reach = (middle + width >= least[part].min(1)[:, None]) & (middle - width <= ceilings[part].max(1)[:, None])
            reach &= ((labels[part, None] == row_label) == same_label) & (ids[part, None] != row_id)
            query, row = np.nonzero(reach)
            for i in range(0, len(query), _PAIRS):
                q, r = query[i : i + _PAIRS] + start, row[i : i + _PAIRS]
                score = np.einsum("ij,ij->i", x[q], row_x[r])
                for band in range(bands):
                    fits = np.flatnonzero((score >= least[q, band]) & (score <= ceilings[q, band]))
                    fits = fits[_best(q[fits], score[fits], row_id[r[fits]], most)]
                    yield q[fits], np.full(len(fits), band), row_id[r[fits]], score[fits]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coded, least, found = Queries(x.astype(np.float64)), floors.copy(), None
        for batch in batches:
            for at in range(0, batch.num_rows, _TILE_ROWS):
                new = list(compare(coded, batch.slice(at, _TILE_ROWS), least))
                found = [np.concatenate(column) for column in zip(*([found] if found else []), *new)]
                best = _best(found[0] * bands + found[1], found[3], found[2], most)
                found = [column[best] for column in found]
                group = found[0] * bands + found[1]
                full = np.flatnonzero(np.arange(len(group)) - np.searchsorted(group, group) == most - 1)
                least.reshape(-1)[group[full]] = found[3][full]
        if found:
            yield pa.RecordBatch.from_arrays([pa.array(column) for column in found], names=["query", "band", "id", "score"])

    best = Window.partitionBy("query", "band").orderBy(F.desc("score"), "id")
    schema = f"query long, band long, id {index.schema['id'].dataType.simpleString()}, score long"
    return index.mapInArrow(run, schema).withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= most)


def _coded(rows: DataFrame, size: int) -> DataFrame:
    """Vectors of one length with their codes, stored."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if n := batch.num_rows:
                codes, alignments, rest = encode_vectors(batch.column("x").flatten().to_numpy().reshape(n, size).astype(np.float64))
                lists = [pa.ListArray.from_arrays(np.arange(n + 1, dtype=np.int32) * (v.size // n), v.ravel()) for v in (codes.view(np.int64), alignments)]
                yield pa.RecordBatch.from_arrays([*batch.columns, *lists, pa.array(rest)], names=schema.fieldNames())

    codes = [StructField("codes", ArrayType(LongType())), StructField("alignments", ArrayType(DoubleType())), StructField("rest", DoubleType())]
    schema = StructType([*rows.schema.fields, *codes])
    return stored(rows.mapInArrow(run, schema), "codes")


def hard_negatives(vectors: DataFrame, anchors: Column, *, id: str = "vec_id", vector: str = "vector", label: str = "label", positives: int = 5,
                   negatives: int = 10, percent: tuple[int, int] = (30, 90), query_block: int = QUERY_BLOCK) -> DataFrame:
    """Hard negatives of every row that fulfils ``anchors``, for vectors of whole numbers (``array<bigint>``).

    The score of two rows is their inner product; of equal ones, the smaller id
    comes first.  An anchor's positives are the best other rows of its label.
    For each, the negatives are the best rows of other labels that score between
    ``percent`` of the positive's score.  Returns ``anchor_id``, ``positive_id``,
    ``rank`` (from 1), ``negative_id``, ``positive_score`` and ``negative_score``.

    Rows with a NULL id or label, and vectors that are NULL or empty or hold NULL
    or values out of range, take no part.  Vectors are only compared with those of
    their own length.  If an id is repeated, one of its rows is the anchor, and
    none of them is its own match.  All rows are read once for each block of
    anchors, of which the driver holds one at a time.
    """
    spark, key = vectors.sparkSession, vectors.schema[id].dataType.simpleString()
    rows = vectors.select(F.col(id).alias("id"), F.col(label).alias("label"), F.col(vector).alias("x"), F.coalesce(anchors, F.lit(False)).alias("asks"))
    rows = rows.where("id IS NOT NULL AND label IS NOT NULL").where((F.size("x") > 0) & F.forall("x", lambda v: v.isNotNull() & v.between(-LIMIT, LIMIT)))
    schema = f"anchor_id {key}, positive_id {key}, rank int, negative_id {key}, positive_score long, negative_score long"
    path = new_run_dir(spark, "negatives")
    spark.createDataFrame([], schema).write.parquet(path)
    for size, count in rows.where("asks").groupBy(F.size("x")).count().collect():
        index = _coded(rows.where(F.size("x") == size), size)
        blocks = -(-count // query_block)
        for block in range(blocks):
            mine = F.pmod(F.xxhash64("id"), F.lit(blocks)) == block
            queries = index.where(F.col("asks") & mine).select("id", "label", "x").toPandas()
            queries = queries.sort_values(["id", "label"], kind="stable").drop_duplicates("id", ignore_index=True)
            if len(queries):
                _mine(index, queries, positives, negatives, percent).select([F.col(c).cast(t) for c, t in (f.split() for f in schema.split(", "))]).write.mode("append").parquet(path)
    return spark.read.schema(schema).parquet(path)


def _mine(index: DataFrame, queries: pd.DataFrame, positives: int, negatives: int, percent: tuple[int, int]) -> DataFrame:
    """The hard negatives of one block of queries."""
    unbounded = np.full((len(queries), 1), np.inf)
    best = _search(index, queries, True, -unbounded, unbounded, positives).toPandas()
    floors, ceilings = np.full((len(queries), positives), np.inf), np.full((len(queries), positives), -np.inf)
    place = best["query"].to_numpy(), best["rank"].to_numpy() - 1
    floors[place], ceilings[place] = -(-percent[0] * best["score"] // 100), percent[1] * best["score"] // 100
    pairs = pd.DataFrame({"query": place[0], "band": place[1].astype(np.int64), "anchor_id": queries["id"].to_numpy()[place[0]], "positive_id": best["id"], "positive_score": best["score"]})
    found = _search(index, queries, False, floors, ceilings, negatives).withColumnsRenamed({"id": "negative_id", "score": "negative_score"})
    return found.join(F.broadcast(index.sparkSession.createDataFrame(pairs)), ["query", "band"])  # no more than the queries of a block have positives
