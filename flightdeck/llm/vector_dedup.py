"""Link near-duplicate vectors with a robust-pruned search graph.

Vectors go to the shards of their closest pivots, so shards overlap.  Each
shard links its vectors to near and to far ones and prunes links that a closer
neighbour already covers.  The lists of neighbours that a vector has in all its
shards are united.  A greedy search from the medoid then finds the region of
every vector, and spreads from there while neighbours are similar enough.
Cosines are taken in double precision.  A brute-force audit measures recall;
if it is too low, shards are made to overlap more.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightdeck.llm.links import components
from flightdeck.llm.storage import stored

SIMILARITY = 0.95

# Vectors that a shard should hold, and how many shards a vector is in at first.
SHARD_ROWS, OVERLAP = 2_000, 8

# Queries of the audit, and the share of its links that a query must find on average.
AUDIT_ROWS, LEAST_RECALL = 1_000, 0.99

_NEAR, _FAR, _DEGREE, _BEAM, _SPREAD = 32, 16, 16, 24, 1.2
_BLOCK = 256


def _unit(vectors: pd.Series) -> np.ndarray:
    rows = np.stack(vectors.to_list()).astype(np.float64)
    rows /= np.abs(rows).max(1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def pruned_neighbours(x: np.ndarray) -> list[np.ndarray]:
    """Neighbours of each unit vector: near and far ones, without those that a closer neighbour covers."""
    n, random, out = len(x), np.random.default_rng(len(x)), []
    for a in range(0, n, _BLOCK):
        cosine = x[a : a + _BLOCK] @ x.T
        cosine[np.arange(len(cosine)), np.arange(a, a + len(cosine))] = -2
        near = np.argpartition(-cosine, min(_NEAR, n - 1), axis=1)[:, :_NEAR]
        candidates = np.concatenate((near, random.integers(0, n, (len(cosine), _FAR))), axis=1)
        distance = 1 - np.take_along_axis(cosine, candidates, 1)
        distance[distance > 2.5] = np.inf
        kept = []
        for _ in range(_DEGREE):
            best = distance.argmin(1)
            chosen = np.where(np.isfinite(distance[np.arange(len(best)), best]), candidates[np.arange(len(best)), best], -1)
            kept.append(chosen)
            between = 1 - np.einsum("qcd,qd->qc", x[candidates], x[chosen])
            distance[(_SPREAD * between <= distance) | (candidates == chosen[:, None])] = np.inf
        out += [row[row >= 0] for row in np.stack(kept, 1)]
    return out


def search_range(x: np.ndarray, links: list[np.ndarray], queries: np.ndarray, similarity: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of a query (a row of x) and another row that is similar enough and that the graph leads to.

    ``links`` has the neighbours of each row.  The pairs come in blocks of
    queries, as a dense group has too many to hold at once.
    """
    medoid = int((x @ x.mean(0)).argmax())
    degree = np.array([len(row) for row in links])
    begin, neighbours = np.cumsum(degree) - degree, np.concatenate(links).astype(int)
    for a in range(0, len(queries), _BLOCK):
        query = queries[a : a + _BLOCK]
        each = np.arange(len(query))
        cosine = np.full((len(query), len(x)), -np.inf)  # of rows seen so far
        closed = np.zeros(cosine.shape, dtype=bool)
        cosine[:, medoid] = x[query] @ x[medoid]

        def open_rows(q: np.ndarray, row: np.ndarray) -> None:
            closed[q, row] = True
            new, n = np.zeros(cosine.shape, dtype=bool), degree[row]
            at = np.repeat(begin[row] - np.cumsum(n) + n, n) + np.arange(n.sum())
            new[np.repeat(q, n), neighbours[at]] = True
            q, row = np.nonzero(new & np.isneginf(cosine))
            for i in range(0, len(q), 1 << 16):
                part = slice(i, i + (1 << 16))
                cosine[q[part], row[part]] = np.einsum("ij,ij->i", x[query[q[part]]], x[row[part]])

        while len(each):  # walk towards the query while one of the closest rows is unopened
            best = np.where(closed[each], -np.inf, cosine[each]).argmax(1)
            value = cosine[each, best]
            better = (cosine[each] > value[:, None]).sum(1) < _BEAM
            go = better & ~closed[each, best] & np.isfinite(value)
            each = each[go]
            if len(each):
                open_rows(each, best[go])
        while True:  # spread over everything in range
            q, row = np.nonzero((cosine >= similarity) & ~closed)
            if not len(q):
                break
            open_rows(q[: 1 << 15], row[: 1 << 15])
        found = cosine >= similarity
        found[np.arange(len(query)), query] = False
        q, row = np.nonzero(found)
        yield query[q], row


def unite(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Add links (a, b) to components, each of which has its smallest row as root."""
    while len(a := a[apart := root[a] != root[b]]):
        b = b[apart]
        x, y = root[a], root[b]
        np.minimum.at(root, np.maximum(x, y), np.minimum(x, y))
        while (root[root] != root).any():
            root[:] = root[root]


def near_vectors(vectors: DataFrame, *, id: str = "vec_id", vector: str = "embedding", similarity: float = SIMILARITY,
                 shard_rows: int = SHARD_ROWS) -> DataFrame:
    """``id``, ``n_links`` and ``component_id`` of every row.

    ``n_links`` counts the other rows with a cosine of at least ``similarity``,
    and ``component_id`` is the smallest id that links lead to.  A vector that
    is NULL or zero, or has NULL or non-finite components, has no links, nor has
    one of another length than most.  Copies are compared once.
    """
    values = F.col(vector).cast("array<double>")
    sound = F.forall(values, lambda x: x.isNotNull() & (F.abs(x) < float("inf"))) & F.exists(values, lambda x: x != 0)
    rows = vectors.select(F.col(id).alias("id"), F.when(sound, values).alias("vector"))
    size = rows.where("vector IS NOT NULL").groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), "size").first()
    if size is None:
        return vectors.select(F.col(id), F.lit(0).cast("long").alias("n_links"), F.col(id).alias("component_id"))
    usable, keys = F.size("vector") == size["size"], ["hash_a", "hash_b"]
    rows = rows.withColumns({key: F.when(usable, F.xxhash64(F.lit(seed), "vector")) for seed, key in enumerate(keys)})
    copies = rows.where(usable).groupBy(keys).agg(F.min("id").alias("id"), F.count("*").alias("n"), F.any_value("vector").alias("vector"))
    copies = stored(copies, "vectors")
    count = copies.count()
    # One pivot for each shard, none within reach of another: a dense group stays together.
    pivots = _unit(copies.select("vector").sample(min(1.0, 2 * math.ceil(count / shard_rows) / count), seed=4).union(copies.select("vector").limit(1)).toPandas()["vector"])
    apart = [0]
    for i in range(1, len(pivots)):
        if (pivots[apart] @ pivots[i]).max() < 0.8:
            apart.append(i)
    pivots = pivots[apart]

    overlap = OVERLAP
    while True:
        found = _searched(copies, pivots, min(overlap, len(pivots)), similarity)
        if overlap >= len(pivots) or _recall(copies, found, similarity) >= LEAST_RECALL:
            break
        overlap *= 2
    links = found.select(F.col("id").alias("a"), F.explode("to").alias("b"))
    linked = found.join(components(links), "id", "left").select("id", "near", F.coalesce("component", "id").alias("component_id"))
    linked = copies.select("id", "n", *keys).join(linked, "id").select(*keys, (F.col("near") + F.col("n") - 1).alias("n_links"), "component_id")
    linked = rows.select("id", *keys).join(linked, keys, "left")
    return linked.select(F.col("id").alias(id), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component_id", "id").alias("component_id"))


def _searched(copies: DataFrame, pivots: np.ndarray, overlap: int, similarity: float) -> DataFrame:
    """For each distinct vector: ``near`` (rows in range) and ``to`` (vectors that it shares a component with)."""
    key = copies.schema["id"].dataType.simpleString()

    @F.pandas_udf("array<int>")
    def closest(vectors: pd.Series) -> pd.Series:
        return pd.Series(list(np.argsort(-(_unit(vectors) @ pivots.T), axis=1, kind="stable")[:, :overlap].astype(np.int32)))

    members = stored(copies.select("id", "n", "vector", F.posexplode(closest("vector")).alias("rank", "shard")), "shards")

    def build(shard: pd.DataFrame) -> pd.DataFrame:
        ids = shard["id"].to_numpy()
        lists = pruned_neighbours(_unit(shard["vector"])) if len(shard) > 1 else [[]]
        return pd.DataFrame({"id": np.repeat(ids, list(map(len, lists))), "other": ids[np.concatenate(lists).astype(int)]})

    edges = members.select("id", "vector", "shard").groupBy("shard").applyInPandas(build, f"id {key}, other {key}")
    edges = edges.union(edges.select("other", "id")).groupBy("id").agg(F.collect_set("other").alias("others"))

    def search(shard: pd.DataFrame) -> pd.DataFrame:
        ids, x = shard["id"].to_numpy(), _unit(shard["vector"])
        index = pd.Index(ids)
        lists = [np.empty(0, dtype=int) if o is None else (at := index.get_indexer(o))[at >= 0] for o in shard["others"]]
        queries = np.flatnonzero(shard["rank"].to_numpy() == 0)
        weight, near = shard["n"].to_numpy(), np.zeros(len(ids), dtype=np.int64)
        root, finder = np.arange(len(ids)), np.full(len(ids), -1)
        for a, b in search_range(x, lists, queries, similarity):
            near += np.bincount(a, weight[b], len(ids)).astype(np.int64)
            finder[b] = a
            unite(root, a, b)
        # A link to the first row of its component for each query, and one link to each other row found, stand for all.
        to = {i: [ids[root[i]]] for i in queries.tolist()}
        finder[queries] = -1
        for row in np.flatnonzero(finder >= 0).tolist():
            to[finder[row]].append(ids[row])
        return pd.DataFrame({"id": ids[queries], "near": near[queries], "to": [*to.values()]})

    return stored(members.join(edges, "id", "left").groupBy("shard").applyInPandas(search, f"id {key}, near long, to array<{key}>"), "found")


def _recall(copies: DataFrame, found: DataFrame, similarity: float) -> float:
    """The share of its true links that a vector found, averaged over sampled vectors that have any, by brute force.

    Each vector counts once, so a dense group doesn't hide what small ones lose.
    """
    some = copies.select("id", "vector", "n").join(found.select("id", "near"), "id").orderBy(F.xxhash64("id")).limit(AUDIT_ROWS).toPandas()
    queries = _unit(some["vector"])

    def hits(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                n = batch["n"].to_numpy() @ (_unit(batch["vector"]) @ queries.T >= similarity)
                yield pd.DataFrame({"query": np.flatnonzero(n), "n": n[n > 0]})

    true = copies.select("vector", "n").mapInPandas(hits, "query int, n long").groupBy("query").agg(F.sum("n").alias("n")).toPandas().set_index("query")["n"]
    expected = true.reindex(range(len(some)), fill_value=0).to_numpy() - some["n"].to_numpy()
    linked = expected > 0
    return float(np.minimum(some["near"][linked] / expected[linked], 1).mean()) if linked.any() else 1.0
