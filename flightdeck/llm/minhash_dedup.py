"""Group near-duplicate documents by weighted MinHash sketches.

A document is the multiset of its runs of five words.  Each occurrence of a
run is a region that hashed darts hit at random times, one per unit of time on
average; the same occurrence has the same darts in every document.  A dart
falls on one coordinate of the sketch, and the earliest dart of each
coordinate stays.  Two documents agree in a coordinate with the probability of
their weighted Jaccard similarity.  The longer a document, the shorter the time
in which its darts fill the sketch, so the cost hardly depends on its length.

Documents that agree in a whole band of coordinates are candidates.  Copies
are one document from here on, and each candidate pair is verified from the
whole multisets.  Members of a bucket are compared with its smallest id first.
Those that are still in different groups are then compared with each other,
unless they have too many runs that no other group has.  Tasks compare blocks of
bounded size and return only links that join groups, never all pairs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightdeck.llm.links import components, hash_filter, similar_pairs
from flightdeck.llm.storage import stored
from flightdeck.llm.words import Slice, mix, runs, slices

RUN_WORDS = 5
SIMILARITY = 0.8

# A pair at a similarity of 0.8 shares no band with a probability of 0.00008.
BANDS, BAND_SIZE = 24, 5

# Runs of words in one block of documents.
BLOCK_RUNS = 1 << 20

_STEP = np.uint64(0xD1B54A32D192ED03)


def _occurrences(part: Slice, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Text and hash of each occurrence of a run of words; a text with fewer words is one run."""
    words = part.words_per_text()
    row = part.row[: max(0, len(part.row) - length + 1)]
    inside = row == part.row[length - 1 :]
    rows, found = [row[inside]], [runs(part.hash, length)[inside]]
    for n in range(1, length):
        short = np.flatnonzero(words == n)
        if len(short):
            rows.append(short)
            found.append(runs(part.hash, n)[np.searchsorted(part.row, short)])
    row, found = np.concatenate(rows), np.concatenate(found)
    order = np.lexsort((found, row))
    row, found = row[order], found[order]
    new = np.ones(len(row), dtype=bool)
    new[1:] = (row[1:] != row[:-1]) | (found[1:] != found[:-1])
    begin = np.flatnonzero(new)
    again = np.arange(len(row)) - np.repeat(begin, np.diff(begin, append=len(row)))
    return row, mix(found + again.astype(np.uint64) * _STEP)


def dart_sketches(row: np.ndarray, unit: np.ndarray, texts: int, size: int) -> np.ndarray:
    """The time of the earliest dart on each coordinate, for each text (infinite if it has no words)."""
    sketch = np.full((texts, size), np.inf)
    weight = np.bincount(row, minlength=texts)
    darts = size * (np.log(size) + 2)
    todo = weight > 0
    while todo.any():
        until = np.where(todo, darts / np.maximum(weight, 1), 0)
        at, seed, time, thrown, block = row, unit, np.zeros(len(row)), 0, 2
        at, seed, time = (x[todo[row]] for x in (at, seed, time))
        while len(at):
            hashes = mix(seed[:, None] + np.arange(thrown + 1, thrown + block + 1, dtype=np.uint64) * _STEP)
            times = time[:, None] + np.cumsum(-np.log((hashes >> np.uint64(11)).astype(np.float64) * 2.0**-53 + 2.0**-54), axis=1)
            hit = times <= until[at][:, None]
            coordinate = (mix(hashes[hit]) % np.uint64(size)).astype(np.int64)
            np.minimum.at(sketch.reshape(-1), np.repeat(at, hit.sum(1)) * size + coordinate, times[hit])
            go = hit[:, -1]
            at, seed, time, thrown, block = at[go], seed[go], times[go, -1], thrown + block, min(2 * block, 256)
        todo &= np.isinf(sketch).any(1)
        darts *= 2
    return sketch


def _sketched(documents: DataFrame, id: str, text: str, length: int, wanted: np.ndarray | None = None) -> DataFrame:
    """For each document with words: its copies' common hashes and its bands.

    With ``wanted``, a table of hashed ids: all members of the wanted documents.
    """
    whole = wanted is not None
    shared = documents.sparkSession.sparkContext.broadcast(wanted)
    key = documents.schema[id].dataType.simpleString()
    schema = f"id {key}, members array<bigint>" if whole else f"id {key}, hash_a bigint, hash_b bigint, bands array<bigint>"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if whole:
                batch = batch.filter(pa.array(shared.value[batch.column(2).to_numpy() % len(shared.value)]))
            for part in slices(batch.column(1)):
                row, unit = _occurrences(part, length)
                order = np.argsort(row, kind="stable")
                row, unit = row[order], unit[order]
                begin = np.flatnonzero(np.diff(row, prepend=-1))
                if not len(begin):
                    continue
                ids = batch.column(0).take(pa.array(row[begin] + part.first))
                if whole:
                    members = pa.ListArray.from_arrays(pa.array(np.append(begin, len(row)), pa.int32()), pa.array(unit.view(np.int64)))
                    yield pa.RecordBatch.from_arrays([ids, members], names=["id", "members"])
                    continue
                sketch = dart_sketches(row, unit, len(part.texts), BANDS * BAND_SIZE)[row[begin]].view(np.uint64)
                band = np.zeros((len(begin), BANDS), dtype=np.uint64) + np.arange(BANDS, dtype=np.uint64)
                for i in range(BAND_SIZE):
                    band = mix(band * _STEP + sketch[:, i::BAND_SIZE])
                hashes = [np.add.reduceat(mix(unit + np.uint64(k)), begin).view(np.int64) for k in (1, 2)]
                bands = pa.ListArray.from_arrays(pa.array(np.arange(len(begin) + 1) * BANDS, pa.int32()), pa.array(band.reshape(-1).view(np.int64)))
                yield pa.RecordBatch.from_arrays([ids, *map(pa.array, hashes), bands], names=["id", "hash_a", "hash_b", "bands"])

    return documents.where(F.col(id).isNotNull()).select(id, F.col(text).cast("string"), F.xxhash64(id)).mapInArrow(run, schema)


def _shared_members(members: Callable[[DataFrame], DataFrame], placed: DataFrame, similarity: float) -> DataFrame:
    """``id``, ``component`` and ``members`` of documents that can be similar to one of another component.

    Others have too few members that occur in other components, so an edited
    copy with many runs of its own needs no comparison.
    """
    sets = stored(members(placed.select("id")).dropDuplicates(["id"]).join(placed, "id"), "members")
    runs_of = sets.select("id", "component", F.explode("members").alias("member"))
    common = runs_of.groupBy("member").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low <> high")
    counted = runs_of.join(common, "member").groupBy("id").agg(F.count("*").alias("common"))
    able = sets.join(counted, "id").where(F.col("common") >= similarity * F.size("members") - 1e-9)
    return stored(able.select("id", "component", "members"), "shared")


def joining_links(component: np.ndarray, members: np.ndarray, begin: np.ndarray, side: np.ndarray, similarity: float) -> list[tuple[int, int]]:
    """Links between similar sets of different components, as few as join the same groups.

    ``members`` holds all sets in a row, the first member of each at ``begin``.
    If there are two sides, only sets of different sides are compared.
    """
    order = np.argsort(side, kind="stable")
    size = np.diff(begin, append=len(members))
    members = np.unique(members, return_inverse=True)[1]
    members = np.concatenate([members[begin[i] : begin[i] + size[i]] for i in order])
    component, size, found = np.unique(component[order], return_inverse=True)[1], size[order], []
    begin, first = np.cumsum(size) - size, int((side == side.min()).sum())
    one_side = first == len(order)
    mine = np.zeros(int(members.max()) + 1, dtype=bool)
    for a in range(first):
        low = a + 1 if one_side else first
        if low == len(order) or (component == component[0]).all():
            break
        own = members[begin[a] : begin[a] + size[a]]
        mine[own] = True
        common = np.add.reduceat(mine[members[begin[low] :]], begin[low:] - begin[low], dtype=np.int64)
        mine[own] = False
        for b in np.flatnonzero(common >= similarity * (size[a] + size[low:] - common) - 1e-9) + low:
            if component[a] != component[b]:
                component[component == component[b]] = component[a]
                found.append((order[a], order[b]))
    return found


def _compared_in_blocks(buckets: DataFrame, similarity: float) -> DataFrame:
    """Links (a, b) that join components, from rows of ``band``, ``id``, ``component`` and ``members``.

    A bucket is dealt to blocks by size, and each two of its blocks meet in one task.
    """
    mixed = buckets.groupBy("band").agg(F.sum(F.size("members")).alias("runs"), F.min("component").alias("low"), F.max("component").alias("high")).where("low <> high")
    rows = buckets.join(mixed.select("band", F.ceil(F.col("runs") / BLOCK_RUNS).cast("int").alias("blocks")), "band")
    rows = rows.withColumn("side", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    rows = rows.select("band", F.least("side", "other").alias("low"), F.greatest("side", "other").alias("high"), "side", "id", "component", "members")

    def compare(batch: pa.RecordBatch) -> list[pa.RecordBatch]:
        """Links of all groups in a batch that is sorted by group."""
        keys = [batch.column(i).to_numpy() for i in range(3)]
        start = np.flatnonzero(np.any([np.diff(k, prepend=k[:1] - 1) != 0 for k in keys], axis=0))
        side, component = batch.column(3).to_numpy(), batch.column(5).to_numpy(zero_copy_only=False)
        pairs = []
        for i, j in zip(start, np.append(start[1:], batch.num_rows)):
            lists = batch.column(6).slice(i, j - i)
            begin = lists.offsets.to_numpy()[:-1] - lists.offsets[0].as_py()
            if keys[1][i] == keys[2][i] or (side[i:j] != side[i]).any():
                pairs += [(i + a, i + b) for a, b in joining_links(component[i:j], lists.flatten().to_numpy(), begin, side[i:j], similarity)]
        if not pairs:
            return []
        return [pa.RecordBatch.from_arrays([batch.column(4).take(pa.array(x)) for x in zip(*pairs)], names=["a", "b"])]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            if not batch.num_rows:
                continue
            keys = [batch.column(i).to_numpy() for i in range(3)]
            last = np.flatnonzero(np.any([k != k[-1] for k in keys], axis=0))
            cut = int(last[-1]) + 1 if len(last) else 0  # the last group may go on
            if cut or (held and any(held[-1].column(i)[-1] != batch.column(i)[0] for i in range(3))):
                yield from compare(pa.concat_batches([*held, batch.slice(0, cut)]))
                held = []
            held.append(batch.slice(cut))
        if held:
            yield from compare(pa.concat_batches(held))

    key = buckets.schema["id"].dataType.simpleString()
    order = rows.repartition("band", "low", "high").sortWithinPartitions("band", "low", "high")
    return order.mapInArrow(run, f"a {key}, b {key}")


def near_duplicates(documents: DataFrame, *, id: str = "doc_id", text: str = "text", similarity: float = SIMILARITY,
                    run_words: int = RUN_WORDS) -> DataFrame:
    """``id`` and ``group_id`` of every document that has words: the smallest id of its group.

    A group holds copies, and documents that links of at least ``similarity``
    connect.  Documents without words, a text or an id have no row.  Rows that
    repeat an id are one document.
    """
    sketches = stored(_sketched(documents, id, text, run_words), "sketches")
    copies = ["hash_a", "hash_b"]
    first = sketches.groupBy(copies).agg(F.min("id").alias("first"), F.any_value("bands").alias("bands"))
    first = stored(first, "copies")
    entries = first.select(F.col("first").alias("id"), F.explode("bands").alias("band"))
    leaders = entries.groupBy("band").agg(F.min("id").alias("leader"), F.count("*").alias("n")).where("n > 1")
    led = stored(entries.join(leaders, "band").select("band", "id", "leader"), "buckets")

    def members(ids: DataFrame) -> DataFrame:
        return _sketched(documents, id, text, run_words, hash_filter(ids.select(F.xxhash64("id"))))

    def mixed_buckets(links: DataFrame) -> DataFrame:
        """Members of buckets that have several components, with their component."""
        placed = led.join(components(links), "id", "left").withColumn("component", F.coalesce("component", "id"))
        mixed = placed.groupBy("band").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low <> high")
        return stored(placed.join(mixed.select("band"), "band"), "mixed-buckets")

    # First the smallest id that a document meets in most buckets, then all smallest ids, then everyone.
    meetings = led.where("id <> leader").groupBy("id", "leader").agg(F.count("*").alias("n"))
    pairs = meetings.groupBy(F.col("id").alias("a")).agg(F.max_by("leader", "n").alias("b"))
    checked = stored(similar_pairs(pairs, members, similarity), "checked")
    placed = mixed_buckets(checked.where("near"))
    heads = placed.where("id = leader").select("band", F.col("component").alias("head"))
    pairs = placed.join(heads, "band").where("component <> head").select(F.col("id").alias("a"), F.col("leader").alias("b"))
    pairs = pairs.distinct().join(checked, ["a", "b"], "left_anti")
    links = checked.union(stored(similar_pairs(pairs, members, similarity), "checked")).where("near").select("a", "b")
    placed = mixed_buckets(links)
    able = _shared_members(members, placed.select("id", "component").distinct(), similarity)
    links = links.union(stored(_compared_in_blocks(placed.select("band", "id").join(able, "id"), similarity), "links"))
    groups = components(links)
    first = first.join(groups, first["first"] == groups["id"], "left").select(*copies, F.coalesce("component", "first").alias("group_id"))
    return sketches.select("id", *copies).join(first, copies).select(F.col("id").alias(id), "group_id")
