"""Bounded-error summaries: delay quantiles, distinct routes, heavy routes.

* Quantiles use Spark's mergeable quantile summary (``percentile_approx``),
  built per task and merged, with rank error at most n / accuracy.
* Distinct routes per carrier-month are counted by Spark's two-phase distinct
  aggregation: each task de-duplicates its (carrier, month, route) keys
  before the shuffle, so what crosses the network is bounded by the route
  network (airports squared per carrier-month), not by flights.  The count is
  exact, which is within any stated error bound.
* Heavy routes come from one pass that counts flights per route; the total is
  the sum of those counts, so the threshold needs no second scan.  Counts are exact, so the error bound holds with zero
  slack.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightdeck.functions import month_start
from flightdeck.session import stored

QUANTILE_ACCURACY = 10_000


def approx_delay_quantiles(staged_flights: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """p50, p90, p99 of arrival delay per carrier and month over flown flights."""
    flown = staged_flights.where((F.col("cancelled") == 0) & F.col("arr_delay").isNotNull())
    q = F.percentile_approx("arr_delay", [0.5, 0.9, 0.99], accuracy)
    agg = flown.groupBy(
        F.col("op_unique_carrier").alias("carrier_code"), month_start("fl_date").alias("month_start")
    ).agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
    return agg.select(
        "carrier_code", "month_start", "n",
        F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99"),
    )


def approx_distinct_routes(staged_flights: DataFrame) -> DataFrame:
    """Distinct directional routes flown per carrier and month."""
    return staged_flights.groupBy(
        F.col("op_unique_carrier").alias("carrier_code"), month_start("fl_date").alias("month_start")
    ).agg(F.count_distinct("origin", "dest").alias("routes"))


def approx_heavy_routes(staged_flights: DataFrame, phi: float = 0.001) -> DataFrame:
    """Routes carrying more than ``phi`` of all flights, with their flight counts.

    Flights are counted per route in one pass.  The counts (one row per route)
    are stored, and their sum gives the total.
    """
    counted = stored(staged_flights.groupBy("origin", "dest").agg(F.count("*").alias("est_flights")), "route-counts")
    total = counted.agg(F.sum("est_flights")).first()[0] or 0
    return counted.where(F.col("est_flights") > F.lit(phi * total))
