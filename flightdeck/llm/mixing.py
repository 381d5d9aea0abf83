"""Mix sources of documents in given proportions.

The mix consists of equal blocks of words.  Highest quotients (the method of
Sainte-Laguë) decide which source gives the next block, so every shard holds a
whole number of blocks of each source, and what one shard rounds off another
makes up for.  Within a source, documents come in a seeded order.  Its blocks
are taken along this order, and again from the start after each whole pass.
"""

from __future__ import annotations

import re
from collections.abc import Mapping
from itertools import islice

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from flightdeck.llm.storage import stored

WORD = r"[^\x20\x09-\x0D]+"

# Words in a block, and documents that one sorted range should hold.
BLOCK_WORDS, RANGE_ROWS = 16, 250_000

# How often a document may be in the mix.
MOST_PASSES = 3


def source_targets(sizes: np.ndarray, weights: np.ndarray, most_passes: int = MOST_PASSES) -> np.ndarray:
    """Words to take from each source: all words shared out by weight, but none above ``most_passes`` times its own.

    What a source can't give is shared among the others, again by weight.
    """
    target, limit = np.zeros(len(sizes)), most_passes * sizes.astype(float)
    open_, rest = weights > 0, float(sizes.sum())
    while open_.any():
        share = np.where(open_, rest * weights / weights[open_].sum(), 0)
        full = open_ & (share > limit)
        if not full.any():
            return np.where(open_, share, target)
        target[full] = limit[full]
        rest -= limit[full].sum()
        open_ &= ~full
    return target


def block_quotas(targets: np.ndarray, blocks: int, shards: int) -> np.ndarray:
    """Blocks of each source (column) in each shard (row), by highest quotients.

    The next block goes to the source with the highest target / (2 x blocks so
    far + 1), the first of equal ones.  Shards differ by one block at most.
    """
    given, quotas, active = np.zeros(len(targets), dtype=np.int64), [], np.flatnonzero(targets > 0)
    for shard in range(1, shards + 1):
        before, wanted = given.copy(), blocks * shard // shards
        if len(active) and wanted > len(active):
            # All blocks down to this quotient are given in one step; fewer than two for each source remain.
            quotient = targets.sum() / (wanted - len(active) / 2) * (1 + 1e-12)
            given = np.maximum(given, np.floor(targets / quotient + 0.5).astype(np.int64))
        while len(active) and given.sum() < wanted:
            given[active[np.argmax(targets[active] / (2 * given[active] + 1))]] += 1
        quotas.append(given - before)
    return np.array(quotas)


def mix_sources(documents: DataFrame, weights: Mapping[str | None, float], *, id: str = "doc_id", text: str = "text", source: str = "source",
                shards: int = 24, block_words: int = BLOCK_WORDS, most_passes: int = MOST_PASSES, seed: int = 11, range_rows: int = RANGE_ROWS) -> DataFrame:
    """How much of each document a mix as large as all documents takes.

    Returns for every row ``id``, ``size`` (its words; a NULL text has none),
    ``source_size``, ``target`` (words to take from its source), ``taken``
    (words the mix takes, repeats counted) and ``parts`` (for each shard that
    has words of it: ``shard``, its ``first`` word and the ``end``).  Documents
    stay whole unless a shard or the run of their source ends in them.  Sources
    without a weight are left out of the mix.  NULL is a source like others.
    The same rows and seed give the same mix in any row order.  The driver holds
    one row for each source, as ``weights`` does.
    """
    order = F.xxhash64(F.lit(seed), F.col(id), F.col(text))
    rows = stored(documents.select(F.col(id).alias("id"), F.col(source).alias("source"), order.alias("order"),
                                   F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("long").alias("size")), "sizes")
    sources = rows.groupBy("source").agg(F.sum("size").alias("size"), F.count("*").alias("rows")).collect()
    sources.sort(key=lambda r: (r.source is None, r.source))
    sizes = np.array([r["size"] for r in sources], dtype=np.int64)
    targets = source_targets(sizes, np.array([weights.get(r.source, 0) for r in sources], dtype=float), most_passes)
    ends = block_words * np.cumsum(block_quotas(targets, round(targets.sum() / block_words), shards), axis=0)
    ends = np.minimum(ends, most_passes * sizes)  # the last block of a source may be short
    plan = documents.sparkSession.createDataFrame(
        [(r.source, r["size"], float(t), e.tolist()) for r, t, e in zip(sources, targets, ends.T)],
        f"source {documents.schema[source].dataType.simpleString()}, source_size long, target double, ends array<long>")

    bits = max(0, sum(r["rows"] for r in sources) // range_rows).bit_length()
    rows = rows.withColumn("range", F.shiftright("order", 63 - bits))
    before = rows.groupBy("source", "range").agg(F.sum("size").alias("words"))
    before = before.select(F.col("source").alias("of"), F.col("range").alias("at"),
                           (F.sum("words").over(Window.partitionBy("source").orderBy("range")) - F.col("words")).alias("before"))
    running = Window.partitionBy("source", "range").orderBy("order", "id", "size").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rows = rows.withColumn("within", F.sum("size").over(running) - F.col("size"))
    rows = rows.join(before, F.col("source").eqNullSafe(F.col("of")) & (F.col("range") == F.col("at")))
    rows = rows.select("id", F.col("source").alias("of"), "size", (F.col("before") + F.col("within")).alias("begin"))
    rows = rows.join(plan, F.col("of").eqNullSafe(F.col("source")))

    # The blocks taken from a source are the first ``run`` words of its documents in order, pass after pass.
    run, copy_begin = F.element_at("ends", -1), lambda copy: copy * F.col("source_size") + F.col("begin")
    copies = F.when((F.col("size") > 0) & (run > F.col("begin")), F.ceil((run - F.col("begin")) / F.col("source_size"))).otherwise(0).cast("int")

    def part(copy: Column, shard: Column) -> Column:
        """The words of one copy that fall in one shard, numbered within the document."""
        shard_begin = F.when(shard > 0, F.get("ends", shard - 1)).otherwise(0)
        first, end = F.greatest(shard_begin, copy_begin(copy)), F.least(F.get("ends", shard), copy_begin(copy) + F.col("size"))
        return F.struct(shard.alias("shard"), (first - copy_begin(copy)).alias("first"), (end - copy_begin(copy)).alias("end"))

    every_shard = F.sequence(F.lit(0), F.lit(shards - 1))
    parts = F.flatten(F.transform(F.sequence(F.lit(0), copies - 1), lambda copy: F.filter(
        F.transform(every_shard, lambda shard: part(copy, shard)), lambda p: p["first"] < p["end"])))
    rows = rows.withColumn("parts", F.when(copies > 0, parts).otherwise(F.array().cast("array<struct<shard:int,first:bigint,end:bigint>>")))
    taken = F.aggregate("parts", F.lit(0).cast("long"), lambda words, p: words + p["end"] - p["first"])
    return rows.select(F.col("id").alias(id), "size", "source_size", "target", taken.alias("taken"), "parts")


@F.pandas_udf(StringType())
def words_between(text: pd.Series, first: pd.Series, end: pd.Series) -> pd.Series:
    """Each text from its word ``first`` (from 0) up to before its word ``end``, with the white space between them."""
    def cut(value: str, first: int, end: int) -> str:
        spans = [word.span() for word in islice(re.finditer(WORD, value), first, end)]
        return value[spans[0][0] : spans[-1][1]] if spans else ""

    return pd.Series([cut(*row) for row in zip(text, first, end)], dtype=object)


def mixed_texts(documents: DataFrame, mix: DataFrame, *, id: str = "doc_id", text: str = "text") -> DataFrame:
    """``shard``, ``id`` and ``text`` of every part in a mix of documents with unique ids.  Whole documents keep their text as it is."""
    parts = mix.select(id, "size", F.inline("parts")).join(documents.select(id, text), id)
    whole = (F.col("first") == 0) & (F.col("end") == F.col("size"))
    return parts.select("shard", id, F.when(whole, F.col(text)).otherwise(words_between(text, "first", "end")).alias(text))
