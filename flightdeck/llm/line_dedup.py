"""Remove lines that repeat an earlier line, word for word or nearly so.

An exact set-similarity join over the sets of words of all lines:

1. Count words over all documents into a table of fixed size and order words
   by rarity.  Words that share a slot of the table only order less well.
2. Two sets with a Jaccard similarity of at least t share a word among their
   rarest words (the prefix), so lines meet at these words only.
3. Of the lines that meet, drop pairs by length, by the position of the shared
   word, and by a parity sketch: each word flips one bit of 128, so two sets
   differ in at least as many words as their sketches differ in bits.
4. Verify the Jaccard similarity of what is left from the whole sets.

A later line goes if any earlier line matches it.  So each line brings back
a few earlier candidates for each word of its prefix, never all pairs of a
group.  Lines that have more candidates, and whose first ones all fail the last
step, are compared with every other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightdeck.llm.cutting import without_parts
from flightdeck.llm.links import hash_filter, may_be_in, similar_pairs
from flightdeck.llm.storage import stored
from flightdeck.llm.words import Slice, groups, mix, slices

SIMILARITY = 0.8

# Earlier lines that a line brings back for each word at first.
CANDIDATES = 4

# Rows that are compared at once, unless one word has more.
_MEETING_ROWS = 1 << 17

# Slots of a word-count table.
COUNT_SLOTS = 1 << 18
_PARTS = 16

# Slots of the table that orders the words of lines: one byte each in every task.  In a smaller table the rare
# words of a large corpus share their slots with common ones, and then many more lines meet.
_RARITY_BITS = 20


def count_words(texts: DataFrame, slots: int = COUNT_SLOTS) -> np.ndarray:
    """How often words occur, summed by slot (the top bits of their hash); ``slots`` is a power of two."""
    shift = np.uint64(65 - slots.bit_length())

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(slots, dtype=np.int64)
        for batch in batches:
            for part in slices(batch.column(0)):
                np.add.at(total, part.hash >> shift, 1)
        blocks = [x.tobytes() for x in total.reshape(_PARTS, -1)]
        yield pa.RecordBatch.from_arrays([pa.array(range(_PARTS), pa.int32()), pa.array(blocks, pa.binary())], names=["part", "counts"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, counts in zip(*(batch.column(i).to_pylist() for i in (0, 1))):
                total[part] = total.get(part, 0) + np.frombuffer(counts, dtype=np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(list(total), pa.int32()), pa.array([x.tobytes() for x in total.values()], pa.binary())], names=["part", "counts"])

    parts = texts.mapInArrow(count, "part int, counts binary").repartition(_PARTS, "part").mapInArrow(add, "part int, counts binary").collect()
    total = np.zeros((_PARTS, slots // _PARTS), dtype=np.int64)
    for row in parts:
        total[row.part] = np.frombuffer(row.counts, dtype=np.int64)
    return total.reshape(-1)


def _line_sets(part: Slice, rarity: np.ndarray):
    """For each line with words: its text, its number there, its first word's place, and the distinct words of all lines.

    A word is 46 bits of its hash below 6 bits of rarity; each line's words go from rare to common.
    """
    line_start = line_starts(part.data)
    line = groups(part.start, line_start)
    key = (rarity[part.hash >> np.uint64(64 - _RARITY_BITS)].astype(np.uint64) << np.uint64(46)) | (part.hash >> np.uint64(18))
    found = []
    for low in range(0, len(line_start), 1 << 12):  # 12 bits are left for the line
        a, b = np.searchsorted(line, (low, low + (1 << 12)))
        both = np.sort(((line[a:b] - low).astype(np.uint64) << np.uint64(52)) | key[a:b])
        both = both[np.diff(both, prepend=~both[:1]) != 0]
        found.append(((both >> np.uint64(52)).astype(np.int64) + low, both & np.uint64((1 << 52) - 1)))
    line, word = (np.concatenate(x) for x in zip(*found))
    begin = np.flatnonzero(np.diff(line, prepend=-1))
    line = line[begin]
    row = np.searchsorted(part.offset, line_start[line], side="right") - 1
    return row, line - np.searchsorted(line_start, part.offset[row]), begin, word


def _set_hash(word: np.ndarray, begin: np.ndarray) -> np.ndarray:
    """A hash of each line's words, whatever their order."""
    return mix(np.add.reduceat(mix(word + np.uint64(1)), begin)).view(np.int64)


def _lines(documents: DataFrame, id: str, text: str, rarity: np.ndarray, similarity: float, wanted: tuple[np.ndarray, np.ndarray] | None = None) -> DataFrame:
    """One row for each line with words.

    Its place, size, sketch and prefix; the latter only if the batch holds no
    line with the same words that comes earlier by id and place.  With ``wanted``, tables of set hashes and
    of hashed ids: the hash of each wanted set in the wanted documents, and all
    its words, once for each batch.
    """
    whole = wanted is not None
    shared = documents.sparkSession.sparkContext.broadcast((rarity, wanted))
    key = documents.schema[id].dataType.simpleString()
    schema = "id bigint, members array<bigint>" if whole else f"id {key}, line int, set bigint, size int, sketch_a bigint, sketch_b bigint, prefix array<int>"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seen = np.empty(0, dtype=np.int64)
            if whole:
                _, (_, holders) = shared.value
                batch = batch.filter(pa.array(holders[batch.column(2).to_numpy() % len(holders)]))
            elif (np.diff(order := pc.sort_indices(batch.column(0)).to_numpy().astype(np.int64)) < 0).any():
                batch = batch.take(pa.array(order))
            ids = batch.column(2).to_numpy()
            again = np.diff(ids, prepend=~ids[:1]) == 0  # rows that repeat an id: their lines may come before those seen
            for part in slices(batch.column(1)):
                row, line, begin, word = _line_sets(part, shared.value[0])
                if not len(begin):
                    continue
                size = np.diff(begin, append=len(word))
                sets = _set_hash(word, begin)
                _, first = np.unique(sets, return_index=True)
                first = first[~np.isin(sets[first], seen)]
                new = np.zeros(len(sets), dtype=bool)
                new[first] = shared.value[1][0][sets[first] % len(shared.value[1][0])] if whole else True
                if not whole:
                    new |= again[row + part.first]
                seen = np.concatenate((seen, sets[first]))
                length = size if whole else size - np.ceil(similarity * size - 1e-9).astype(np.int64) + 1
                length = np.where(new, length, 0)
                inside = np.arange(len(word)) - np.repeat(begin, size) < np.repeat(length, size)
                ends = pa.array(np.concatenate(([0], np.cumsum(length))), pa.int32())
                if whole:
                    keep = pa.array(new)
                    words = pa.ListArray.from_arrays(ends, pa.array(word[inside].view(np.int64)))
                    yield pa.RecordBatch.from_arrays([pa.array(sets).filter(keep), words.filter(keep)], names=["id", "members"])
                else:
                    # Lines that meet only because 32 bits of two words agree don't pass the later steps.
                    words = pa.ListArray.from_arrays(ends, pa.array((word[inside] >> np.uint64(6)).astype(np.uint32).view(np.int32)))
                    flip = np.uint64(1) << (word & np.uint64(63))
                    half = (word & np.uint64(64)) != 0
                    sketch = [np.bitwise_xor.reduceat(np.where(x, flip, np.uint64(0)), begin).view(np.int64) for x in (half, ~half)]
                    yield pa.RecordBatch.from_arrays(
                        [batch.column(0).take(pa.array(row + part.first)), pa.array(line, pa.int32()), pa.array(sets), pa.array(size, pa.int32()), *map(pa.array, sketch), words],
                        names=["id", "line", "set", "size", "sketch_a", "sketch_b", "prefix"])

    return documents.where(F.col(id).isNotNull()).select(id, F.col(text).cast("string"), F.xxhash64(id)).mapInArrow(run, schema)


def _meetings(entries: DataFrame, similarity: float, asking: np.ndarray | None = None) -> DataFrame:
    """Pairs (a, b) of sets that pass the filters, b being the earlier one.

    ``entries`` has a row for each line and word of its prefix.  Each set gets
    up to ``CANDIDATES`` pairs for each word; ``more`` marks the last one if the
    search ended there.  With ``asking``, a table of set hashes, only the sets
    in it get pairs, but all of them.
    """
    shared, every = entries.sparkSession.sparkContext.broadcast(asking), asking is not None

    def group(columns: list[np.ndarray]) -> pa.RecordBatch:
        word, sets, size, position, *sketch = columns
        ask = shared.value[sets % len(shared.value)] if every else True
        begin = np.flatnonzero(np.diff(word, prepend=word[:1] - 1))
        begin = np.repeat(begin, np.diff(begin, append=len(word)))
        index = np.arange(len(word)) - begin
        # Those with the most earlier lines come first, so that the ones with lines left are always at the front.
        active = np.flatnonzero((index > 0) & ask)
        active = active[np.argsort(-index[active])]
        # Sets of similar sizes differ in at most so many words, and the first half of the sketch in no more bits.
        most = np.minimum((1 - similarity) / similarity * size[active] + 1e-6, 64).astype(np.uint8)
        searches = [active, -index[active], begin[active], sketch[0][active], most]
        hits, over, dead, step, found = np.zeros(len(word), dtype=np.int64), np.zeros(len(word), dtype=bool), 0, 0, []
        while n := int(np.searchsorted(searches[1], -step)):
            active, _, start, bits, most = (x[:n] for x in searches)
            close = np.flatnonzero(np.bitwise_count((bits ^ sketch[0][start + step]).view(np.uint64)) <= most)
            close = close[~over[active[close]]]
            active, other = active[close], start[close] + step
            step += 1
            if not len(close):
                continue
            a, b = size[active], size[other]
            least = np.ceil(similarity / (1 + similarity) * (a + b) - 1e-9)
            copy = sets[active] == sets[other]
            apart = sum(np.bitwise_count((x[active] ^ x[other]).view(np.uint64)).astype(np.int64) for x in sketch)
            hit = ~copy & (least <= np.minimum(a - position[active], b - position[other])) & (np.minimum(a, b) >= similarity * np.maximum(a, b) - 1e-9)
            hit &= apart <= a + b - 2 * least
            hits[active[hit]] += 1
            full = (hits[active] == CANDIDATES) & (not every)
            found.append((sets[active[hit]], sets[other[hit]], (full & (index[active] > step))[hit]))
            over[active[copy | full]] = True
            dead += int((copy | full).sum())
            if 4 * dead > n:
                searches, dead = [x[:n][~over[searches[0][:n]]] for x in searches], 0
        pairs = [np.concatenate([x[i] for x in found]) if found else np.empty(0, dtype=t) for i, t in enumerate((np.int64, np.int64, bool))]
        return pa.RecordBatch.from_arrays([pa.array(x) for x in pairs], names=["a", "b", "more"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[list[np.ndarray]] = []
        rows, enough = 0, _MEETING_ROWS
        for batch in batches:
            held.append([x.to_numpy(zero_copy_only=False) for x in batch.columns])
            rows += batch.num_rows
            if rows < enough:
                continue
            columns = [np.concatenate(x) for x in zip(*held)]
            cut = int(np.searchsorted(columns[0], columns[0][-1]))  # the last word's lines may go on
            if cut:
                yield group([x[:cut] for x in columns])
            held, rows = [[x[cut:].copy() for x in columns]], rows - cut
            enough = max(_MEETING_ROWS, 2 * rows)
        if rows:
            yield group([np.concatenate(x) for x in zip(*held)])

    order = entries.repartition("word").sortWithinPartitions("word", "id", "line")
    return order.select("word", "set", "size", "position", "sketch_a", "sketch_b").mapInArrow(run, "a bigint, b bigint, more boolean")


def repeated_lines(documents: DataFrame, *, id: str = "doc_id", text: str = "text", similarity: float = SIMILARITY) -> DataFrame:
    """The lines to remove: ``id``, ``line`` (from 0) and ``near`` (false if an earlier line has the same words).

    Lines are ordered by document id, then by place.  A line goes if the
    Jaccard similarity of its words with those of any earlier line is at least
    ``similarity``.  Lines without words stay, as do documents without an id.
    Rows that repeat an id count as one document.
    """
    counts = count_words(documents.select(F.col(text).cast("string")), 1 << _RARITY_BITS)
    rarity = np.minimum(2 * np.log2(np.maximum(counts, 1)), 63).astype(np.uint8)
    lines = stored(_lines(documents, id, text, rarity, similarity), "lines")
    entries = lines.select("id", "line", "set", "size", "sketch_a", "sketch_b", F.posexplode("prefix").alias("position", "word"))

    def verified(pairs: DataFrame) -> DataFrame:
        def members(sets: DataFrame) -> DataFrame:
            wanted = hash_filter(sets)
            holders = lines.where(F.size("prefix") > 0).where(may_be_in(wanted, F.col("set")))
            return _lines(documents, id, text, rarity, similarity, (wanted, hash_filter(holders.select(F.xxhash64("id")))))

        return similar_pairs(pairs.select("a", "b").distinct(), members, similarity).groupBy(F.col("a").alias("set")).agg(F.max("near").alias("near"))

    met = stored(_meetings(entries, similarity), "line-meetings")
    first = stored(verified(met), "line-pairs")
    near = first.where("near").select("set")
    open_sets = first.where(~F.col("near")).join(met.where("more").select(F.col("a").alias("set")), "set", "left_semi").select("set")
    if not open_sets.isEmpty():
        asking = hash_filter(open_sets)
        words = hash_filter(entries.where(may_be_in(asking, F.col("set"))).select(F.col("word").cast("long")))
        near = near.union(verified(_meetings(entries.where(may_be_in(words, F.col("word"))), similarity, asking)).where("near").select("set")).distinct()
    place = F.struct("id", "line")
    sets = lines.groupBy("set").agg(F.min(place).alias("first"), F.count("*").alias("n")).join(near.withColumn("near", F.lit(True)), "set", "left")
    sets = sets.where("n > 1 or near").select("set", "first", F.coalesce("near", F.lit(False)).alias("near"))
    gone = lines.select("id", "line", "set").join(sets, "set").where((place > F.col("first")) | F.col("near"))
    return gone.select(F.col("id").alias(id), "line", (F.col("near") & (place == F.col("first"))).alias("near"))


def line_starts(data: np.ndarray) -> np.ndarray:
    """Where lines begin in UTF-8 bytes."""
    return np.concatenate(([0], np.flatnonzero(data == 10) + 1))


def remove_repeated_lines(documents: DataFrame, *, id: str = "doc_id", text: str = "text", similarity: float = SIMILARITY) -> DataFrame:
    """The documents without the lines that ``repeated_lines`` finds; ``removed`` counts them.

    A text may become empty but no row goes.  Columns named ``removed`` or
    ``gone`` are replaced.
    """
    lines = repeated_lines(documents, id=id, text=text, similarity=similarity)
    gone = lines.groupBy(id).agg(F.collect_set(F.struct(F.col("line").alias("first"), F.col("line").alias("last"))).alias("gone"))
    return without_parts(documents.drop("gone", "removed").join(gone, id, "left"), text, line_starts)
