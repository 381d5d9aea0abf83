"""Source mixes, whitening and hard negatives against plain versions, with odd rows (all made up for the test)."""

from __future__ import annotations

import heapq
import os
import re
import time

import numpy as np
import pytest
from pyspark.sql import functions as F

from flightdeck.llm.hard_negatives import CODES, Queries, encode_vectors, hard_negatives
from flightdeck.llm.mixing import WORD, block_quotas, mix_sources, mixed_texts, source_targets
from flightdeck.llm.sentencepiece_codec import Codec
from flightdeck.llm.vector_dedup import near_vectors
from flightdeck.llm.whitening import whiten

VECTORS = "vec_id bigint, vector array<bigint>, label int, x string"


def test_targets_stop_at_three_times_a_source():
    sizes, weights = np.array([10, 1000, 0, 50, 900]), np.array([5, 2, 1, 5, 1])
    assert source_targets(sizes, weights) == pytest.approx([30, (1960 - 180) * 2 / 3, 0, 150, (1960 - 180) / 3])
    assert source_targets(np.array([0, 0]), np.array([1, 2])).tolist() == [0, 0]


def test_quotas_follow_the_highest_quotients():
    targets, blocks = np.array([500.0, 333.0, 100.0, 3.0, 0.0, 64.0]), 317
    queue = [(-t, i, 0) for i, t in enumerate(targets) if t]
    heapq.heapify(queue)
    order = []
    for _ in range(blocks):
        _, i, given = heapq.heappop(queue)
        order.append(i)
        heapq.heappush(queue, (-targets[i] / (2 * given + 3), i, given + 1))
    expected = [np.bincount(order[blocks * s // 7 : blocks * (s + 1) // 7], minlength=6).tolist() for s in range(7)]
    assert block_quotas(targets, blocks, 7).tolist() == expected


def test_mix(spark):
    random = np.random.default_rng(3)
    sources = ["b", "a", None, "tiny", "hot", "hot", "hot"]
    rows = [(i, " ".join(f"w{i}.{k}" for k in range(random.integers(1, 90))), sources[i % 7]) for i in range(210) if sources[i % 7] != "tiny" or i < 10]
    rows += [(900, None, "a"), (901, "", "b"), (902, " \t\n", "hot"), (903, "long " * 5000, "hot"), (904, "no weight", "new")]
    docs = spark.createDataFrame([(*r, 1, 2) for r in rows], "doc_id long, text string, source string, size int, begin int").repartition(3)
    weights = {"a": 2, "b": 1, "hot": 1, None: 3, "tiny": 9}
    mix = mix_sources(docs, weights, shards=5, range_rows=20)
    out = {r.doc_id: r for r in mix.collect()}
    again = mix_sources(docs.repartition(1).orderBy(F.desc("doc_id")), weights, shards=5, range_rows=20).collect()
    assert {r.doc_id: r for r in again} == out and len(out) == len(rows)

    size = {i: len(re.findall(WORD, text or "")) for i, text, _ in rows}
    assert {i: r["size"] for i, r in out.items()} == size
    assert all(r.taken <= 3 * r["size"] for r in out.values()) and out[904].taken == 0
    for source in {s for _, _, s in rows}:
        mine = [out[i] for i, _, s in rows if s == source]
        assert all(r.source_size == sum(m["size"] for m in mine) for r in mine)
        assert abs(sum(r.taken for r in mine) - mine[0].target) <= 16
    parts = mixed_texts(docs, mix).collect()
    by_doc, by_shard = dict.fromkeys(size, 0), [0] * 5
    for part in parts:
        by_doc[part.doc_id] += len(re.findall(WORD, part.text))
        by_shard[part.shard] += len(re.findall(WORD, part.text))
    assert by_doc == {i: r.taken for i, r in out.items()}
    assert max(by_shard) - min(by_shard) <= 32
    texts = {i: text for i, text, _ in rows}
    assert all(part.text in texts[part.doc_id] for part in parts)
    assert mix_sources(docs.limit(0), weights).isEmpty()
    assert {r.taken for r in mix_sources(docs.where("size(split(text, 'w')) = 1"), {}).collect()} == {0}


@pytest.fixture(scope="module")
def vectors(spark):
    """Whole-number vectors with copies, ties, and rows that can't be used."""
    random = np.random.default_rng(8)
    x = np.rint(random.normal(size=(700, 12)) * 40 + 10 * np.arange(12)).astype(int)
    x[100:300] = x[99]
    x[400] = 0
    rows = [(i, v.tolist(), int(random.integers(4)), "x") for i, v in enumerate(x)]
    rows += [(800, None, 1, "x"), (801, [None] * 12, 1, "x"), (802, [1 << 60] * 12, 1, "x"), (803, [], 1, "x"), (804, [1, 2], 1, "x"), (810, [5] * 12, None, "x")]
    return rows


def test_whitening(spark, vectors):
    frame = spark.createDataFrame([*vectors, vectors[5]], VECTORS).repartition(5)
    out = whiten(frame, components=7, block_rows=64).collect()
    used = [v for v in [*vectors, vectors[5]] if v[1] and len(v[1]) == 12 and None not in v[1] and v[1][0] < 1 << 50]
    x = np.array([v[1] for v in used])
    n, centred = len(x), x - x.mean(0)
    variance, directions = np.linalg.eigh(centred.T @ centred / n)
    top = np.argsort(-variance)[:7]
    expected = {v[0]: row for v, row in zip(used, np.abs(centred @ directions[:, top] / np.sqrt(variance[top])))}
    deviation = {v[0]: int(d) for v, d in zip(used, ((n * x - x.sum(0)) ** 2).sum(1))}
    assert sorted(r.vec_id for r in out) == sorted(v[0] for v in used)
    for row in out:
        assert np.abs(row.whitened) == pytest.approx(expected[row.vec_id], abs=1e-9)
        assert (row.n, row.deviation) == (n, deviation[row.vec_id])
        assert row.explained == pytest.approx(variance[top] / variance.sum()) and row.identity_error < 1e-9


def test_whitening_of_equal_or_no_vectors(spark):
    equal = spark.createDataFrame([(i, [3, 4], 1, "x") for i in range(4)], VECTORS)
    assert [(r.n, r.deviation, r.whitened) for r in whiten(equal).collect()] == [(4, 0, [])] * 4
    assert whiten(equal.limit(0)).isEmpty()


@pytest.mark.parametrize("size", [3, 64, 100])
def test_intervals_hold_the_scores(size):
    x = np.rint(np.random.default_rng(size).normal(size=(200, size)) * 50)
    x[7] = 0
    codes, alignments, rest = encode_vectors(x)
    middle, width = Queries(x).intervals(slice(0, 200), codes, alignments, rest, np.linalg.norm(x, axis=1))
    assert codes.shape[1] == CODES and (np.abs(middle - x @ x.T) <= width).all()
    assert width.mean() < 0.3 * (np.linalg.norm(x, axis=1).mean() ** 2)


@pytest.mark.parametrize("query_block", [5, 8192])
def test_hard_negatives(spark, vectors, query_block):
    out = hard_negatives(spark.createDataFrame(vectors, VECTORS).repartition(4), F.col("vec_id") % 20 == 0, query_block=query_block)
    rows = [v for v in vectors if v[2] is not None and v[1] and None not in v[1] and v[1][0] < 1 << 50]
    expected = set()
    for i, x, label, _ in rows:
        if i % 20 == 0:
            scored = sorted((-int(np.dot(x, y)), j, other) for j, y, other, _ in rows if j != i and len(x) == len(y))
            for p, positive, _ in [s for s in scored if s[2] == label][:5]:
                fits = [s for s in scored if s[2] != label and -30 * p <= -100 * s[0] <= -90 * p][:10]
                expected |= {(i, positive, rank, j, -p, -s) for rank, (s, j, _) in enumerate(fits, 1)}
    found = [tuple(r) for r in out.collect()]
    assert set(found) == expected and len(found) == len(expected) > 100


def test_no_anchors(spark, vectors):
    frame = spark.createDataFrame(vectors, VECTORS)
    assert hard_negatives(frame, F.lit(False)).isEmpty() and hard_negatives(frame.limit(0), F.lit(True)).isEmpty()


def test_rare_pairs_beside_a_dense_group(spark):
    random = np.random.default_rng(6)

    def near(x, noise):
        return x + noise * random.normal(size=x.shape) * np.linalg.norm(x, axis=-1, keepdims=True) / np.sqrt(x.shape[-1])

    lone, dense = random.normal(size=(4000, 32)), near(np.repeat(random.normal(size=(1, 32)), 400, 0), 0.2)
    x = np.concatenate((lone, near(lone[:150], 0.2), dense))
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    expected = (unit @ unit.T >= 0.95).sum(1) - 1
    found = near_vectors(spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id bigint, embedding array<double>"), shard_rows=150)
    rows = {r.vec_id: r for r in found.collect()}
    pairs = [i for i in range(150) if expected[i]]
    assert len(pairs) > 100 and np.mean([rows[i].n_links >= 1 for i in pairs]) >= 0.99
    assert np.mean([rows[4000 + i].component_id == i for i in pairs]) >= 0.99
    assert all(rows[i].n_links <= expected[i] for i in rows)


def test_a_long_word_is_encoded_as_by_the_library():
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    with open(model, "rb") as file:
        codec = Codec(file.read())
    random = np.random.default_rng(1)
    long = "".join(random.choice(list("etaoinshrdlu"), 1_000_000))
    texts = [long, "aaa" * 400, "é漢\U0001f600e" * 300 + " end", "x" * 257]
    begin = time.process_time()
    ids, counts = codec.encode(texts)
    assert time.process_time() - begin < 60  # a merge that moved the rest of the word would take hours
    assert ids.tolist() == [i for t in texts for i in codec.library.encode(t)] and len(counts) == len(texts)
