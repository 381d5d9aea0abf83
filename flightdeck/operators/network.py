"""Reachability over the directional route network of one month.

Breadth-first expansion as repeated joins: the frontier of (hub, airport)
pairs meets the edge list on airport = origin, already reached pairs are
removed with an anti join, and each level is checkpointed to the shared
checkpoint folder so lineage stays short and a lost executor only redoes
one level.  Edges are distinct (origin, dest) pairs, bounded by the route
network, not by flights.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightdeck.functions import in_month


def route_edges(staged_flights: DataFrame, month: str) -> DataFrame:
    """Distinct flown (origin, dest) pairs of the month starting at ``month``."""
    return (
        staged_flights.where(
            in_month("fl_date", month) & (F.col("cancelled") == 0)
        )
        .select("origin", "dest")
        .distinct()
    )


def route_reachability(edges: DataFrame, hubs: DataFrame, k: int = 3) -> DataFrame:
    """(hub, airport, legs): airports reachable from each hub in 1..k legs, fewest legs."""
    edges = edges.select(F.col("origin").alias("_from"), F.col("dest").alias("_to")).persist()
    sources = hubs.select(F.col("iata_code").alias("hub")).distinct()
    frontier = sources.join(edges, sources["hub"] == edges["_from"]).select(
        "hub", F.col("_to").alias("airport")
    ).where(F.col("airport") != F.col("hub")).distinct()
    reached = frontier.withColumn("legs", F.lit(1)).checkpoint()
    frontier = reached.select("hub", "airport")
    for level in range(2, k + 1):
        step = frontier.join(edges, frontier["airport"] == edges["_from"]).select(
            "hub", F.col("_to").alias("airport")
        ).where(F.col("airport") != F.col("hub")).distinct()
        new = step.join(reached.select("hub", "airport"), ["hub", "airport"], "left_anti").checkpoint()
        reached = reached.unionByName(new.withColumn("legs", F.lit(level))).checkpoint()
        frontier = new
    edges.unpersist()
    return reached.select("hub", "airport", F.col("legs").cast("int").alias("legs"))
