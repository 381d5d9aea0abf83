"""Pairs of similar rows: exact verification, and the groups that links form."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flightdeck.llm.storage import stored


_FILTER_BITS = 1 << 23


def hash_filter(hashes: DataFrame) -> np.ndarray:
    """A table of fixed size that is true at ``hash % len(table)`` for every value of the only column."""
    bit = F.pmod(F.col(hashes.columns[0]), F.lit(_FILTER_BITS)) + 1
    blocks = hashes.groupBy(F.bitmap_bucket_number(bit).alias("block")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(bit)).alias("bits")).collect()
    table = np.zeros((_FILTER_BITS >> 15, 1 << 15), dtype=bool)
    for row in blocks:
        table[row.block - 1] = np.unpackbits(np.frombuffer(row.bits, dtype=np.uint8), bitorder="little")
    return table.reshape(-1)


def may_be_in(table: np.ndarray, hashes: Column) -> Column:
    """Whether a hash may be among those that the table was made from."""
    shared = SparkSession.active().sparkContext.broadcast(table)

    @F.pandas_udf("boolean")
    def look_up(values: pd.Series) -> pd.Series:
        return pd.Series(shared.value[values.to_numpy() % len(shared.value)])

    return look_up(hashes)


def similar_pairs(pairs: DataFrame, members_of: Callable[[DataFrame], DataFrame], similarity: float) -> DataFrame:
    """``pairs`` (a, b) with ``near``: whether the Jaccard similarity of their sets is high enough.

    ``members_of`` takes the distinct ids that occur in pairs, and returns each
    ``id`` with its distinct ``members``; it may return more ids.
    """
    pairs = stored(pairs, "pairs")
    needed = pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct()
    sets = stored(members_of(needed).join(needed, "id", "left_semi").dropDuplicates(["id"]), "members")
    both = pairs.join(sets.select(F.col("id").alias("a"), F.col("members").alias("x")), "a")
    both = both.join(sets.select(F.col("id").alias("b"), F.col("members").alias("y")), "b")
    common = F.size(F.array_intersect("x", "y"))
    return both.select("a", "b", (common >= similarity * (F.size("x") + F.size("y") - common) - 1e-9).alias("near"))


def components(links: DataFrame) -> DataFrame:
    """``id`` and ``component``, the smallest id that links (a, b) lead to, for each linked id.

    Each round takes the smallest root among the neighbours and then follows
    that root to its own root, so long chains shorten by half or more.
    """
    links = links.where("a <> b").select("a", "b")
    edges = stored(links.union(links.select("b", "a")).distinct(), "edges")
    roots = stored(edges.groupBy(F.col("a").alias("id")).agg(F.min(F.least("a", "b")).alias("component")), "roots")
    while True:
        near = edges.join(roots, edges["b"] == roots["id"]).select(F.col("a").alias("id"), "component")
        best = near.union(roots).groupBy("id").agg(F.min("component").alias("component"))
        above = roots.select(F.col("id").alias("component"), F.col("component").alias("top"))
        best = best.join(above, "component", "left").select("id", F.least("component", "top").alias("component"))
        old, roots = roots, stored(best, "roots")
        if roots.join(old, ["id", "component"], "left_anti").isEmpty():
            return roots
