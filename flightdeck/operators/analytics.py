"""Operational analytics over the fact and staged flights.

All are grouped aggregates with map-side partial aggregation; joins only
ever meet pre-aggregated or dimension-sized inputs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flightdeck.functions import flown_mean, month_start

CAUSE_COLUMNS = {
    "carrier_delay": "carrier_min",
    "weather_delay": "weather_min",
    "nas_delay": "nas_min",
    "security_delay": "security_min",
    "late_aircraft_delay": "late_aircraft_min",
}


def hourly_departure_delay(staged_flights: DataFrame) -> DataFrame:
    """Per origin, month and scheduled hour (hhmm div 100): flights and mean departure delay."""
    return (
        staged_flights.where(F.col("crs_dep_time").isNotNull())
        .groupBy(
            "origin",
            month_start("fl_date").alias("month_start"),
            F.floor(F.col("crs_dep_time") / 100).cast("int").alias("hour"),
        )
        .agg(F.count(F.lit(1)).alias("flight_count"), flown_mean("dep_delay").alias("avg_dep_delay_min"))
    )


def delay_cause_breakdown(fact: DataFrame) -> DataFrame:
    """Minutes of delay by cause per carrier and month, and flights with any cause."""
    any_cause = F.coalesce(*[F.col(c) for c in CAUSE_COLUMNS]).isNotNull()
    return fact.groupBy("carrier_code", month_start("fl_date").alias("month_start")).agg(
        *[F.sum(c).alias(out) for c, out in CAUSE_COLUMNS.items()],
        F.count_if(any_cause).alias("delayed_flights"),
    )


def weather_uplift_by_carrier(fact: DataFrame) -> DataFrame:
    """Per carrier: mean arrival delay on fair and severe origin days, and the gap."""
    flown = (F.col("cancelled") == 0)
    bucket = F.col("origin_weather_bucket")
    agg = fact.groupBy("carrier_code").agg(
        F.avg(F.when(flown & (bucket == "fair"), F.col("arr_delay"))).alias("fair_avg"),
        F.avg(F.when(flown & (bucket == "severe"), F.col("arr_delay"))).alias("severe_avg"),
        F.count_if(bucket == "severe").alias("severe_flights"),
    )
    return agg.select(
        "carrier_code", "fair_avg", "severe_avg",
        (F.col("severe_avg") - F.col("fair_avg")).alias("uplift_min"),
        "severe_flights",
    )


def weather_coverage_by_origin(fact: DataFrame) -> DataFrame:
    """Share of each origin's monthly flights that found weather for their day."""
    agg = fact.groupBy("origin_airport", month_start("fl_date").alias("month_start")).agg(
        F.count(F.lit(1)).alias("flight_count"),
        F.count_if(F.col("origin_weather_bucket") != "unknown").alias("with_weather"),
    )
    return agg.withColumn("coverage", F.col("with_weather") / F.col("flight_count"))


def weather_gap_report(staged_airports: DataFrame, staged_weather: DataFrame,
                       staged_flights: DataFrame) -> DataFrame:
    """Hub-days inside the flight date range without a stored weather row.

    The date range is one global min/max aggregate; each hub row then expands
    to its calendar days with ``sequence``, so hub-days are built without a
    join.  Both factors are bounded (tens of hubs, hundreds of days a year)
    and independent of flight volume.  Flights are counted per (origin, day)
    before they meet the gaps.
    """
    bounds = staged_flights.agg(F.min("fl_date").alias("_lo"), F.max("fl_date").alias("_hi")).first()
    hubs = staged_airports.where(F.col("is_hub")).select("iata_code").distinct()
    if bounds is None or bounds["_lo"] is None:
        return hubs.select("iata_code", F.lit(None).cast("date").alias("date_day"),
                           F.lit(0).cast("bigint").alias("flights")).limit(0)
    hub_days = hubs.select(
        "iata_code", F.explode(F.sequence(F.lit(bounds["_lo"]), F.lit(bounds["_hi"]))).alias("date_day")
    )
    have = staged_weather.select(
        F.col("airport_iata").alias("_w_code"), F.col("weather_date").alias("_w_date")
    ).distinct()
    gaps = hub_days.join(
        have, (hub_days["iata_code"] == have["_w_code"]) & (hub_days["date_day"] == have["_w_date"]), "left_anti"
    )
    per_day = staged_flights.groupBy(
        F.col("origin").alias("_origin"), F.col("fl_date").alias("_day")
    ).agg(F.count(F.lit(1)).alias("_flights"))
    joined = gaps.join(
        per_day, (gaps["iata_code"] == per_day["_origin"]) & (gaps["date_day"] == per_day["_day"]), "left"
    )
    return joined.select(
        "iata_code", "date_day", F.coalesce(F.col("_flights"), F.lit(0)).cast("bigint").alias("flights")
    )


def hub_vs_regional_performance(fact: DataFrame, airport_dim: DataFrame) -> DataFrame:
    """Monthly on-time and cancellation rates of flights leaving hubs versus others."""
    dim = airport_dim.select(F.col("iata_code").alias("_code"), "is_hub")
    # The airport dimension holds one row per airport code (hundreds), so it
    # is broadcast; the planner cannot see that bound through its distinct.
    joined = fact.join(dim, fact["origin_airport"] == dim["_code"], "inner")
    return joined.groupBy("is_hub", month_start("fl_date").alias("month_start")).agg(
        F.count(F.lit(1)).alias("flight_count"),
        (F.count_if(F.col("cancelled") == 1) / F.count(F.lit(1))).alias("cancel_rate"),
        flown_mean("is_on_time").alias("on_time_rate"),
    )


def cancellation_by_weather(fact: DataFrame) -> DataFrame:
    """Cancellation rate per origin weather bucket and month."""
    return fact.groupBy(
        F.col("origin_weather_bucket").alias("weather_bucket"), month_start("fl_date").alias("month_start")
    ).agg(
        F.count(F.lit(1)).alias("flight_count"),
        F.count_if(F.col("cancelled") == 1).alias("cancelled_flights"),
    ).withColumn("cancel_rate", F.col("cancelled_flights") / F.col("flight_count"))


def airport_day_weather_ops(fact: DataFrame) -> DataFrame:
    """Daily departures and mean departure delay per origin next to that day's weather."""
    return (
        fact.where(F.col("origin_weather_bucket") != "unknown")
        .groupBy(
            "origin_airport",
            "fl_date",
            F.col("origin_weather_bucket").alias("weather_bucket"),
            F.col("origin_precip_mm").alias("precip_mm"),
            F.col("origin_wind_max_kmh").alias("wind_kmh"),
        )
        .agg(F.count(F.lit(1)).alias("flight_count"), flown_mean("dep_delay").alias("avg_dep_delay_min"))
    )


def route_carrier_share(staged_flights: DataFrame) -> DataFrame:
    """Each carrier's share of a route's flights in a month.

    Flights are first counted per (route, month, carrier); the share's
    denominator is a window over those counts, whose partitions hold one
    route-month's carriers (a handful of rows), never raw flights.
    """
    counts = staged_flights.groupBy(
        "origin", "dest", month_start("fl_date").alias("month_start"),
        F.col("op_unique_carrier").alias("carrier_code"),
    ).agg(F.count(F.lit(1)).alias("flights"))
    route_month = Window.partitionBy("origin", "dest", "month_start")
    return counts.withColumn("share", F.col("flights") / F.sum("flights").over(route_month))


def diversion_by_route(fact: DataFrame) -> DataFrame:
    """Monthly diverted-flight rate per directional route (``diverted = 1`` over all rows)."""
    agg = fact.groupBy("origin_airport", "dest_airport", month_start("fl_date").alias("month_start")).agg(
        F.count(F.lit(1)).alias("flight_count"),
        F.count_if(F.col("diverted") == 1).alias("diverted_flights"),
    )
    return agg.withColumn("diversion_rate", F.col("diverted_flights") / F.col("flight_count"))


def taxi_times_by_airport(staged_flights: DataFrame) -> DataFrame:
    """Monthly mean taxi-out of departures and taxi-in of arrivals per airport.

    Each flight contributes its taxi-out to its origin and its taxi-in to its
    destination: one row per flight end from ``explode``, then one grouped
    aggregate, so the flights are scanned and shuffled once.
    """
    ends = staged_flights.select(
        month_start("fl_date").alias("month_start"),
        F.explode(F.array(
            F.struct(F.col("origin").alias("airport_iata"), F.col("taxi_out").alias("taxi_out"),
                     F.lit(None).cast("double").alias("taxi_in")),
            F.struct(F.col("dest").alias("airport_iata"), F.lit(None).cast("double").alias("taxi_out"),
                     F.col("taxi_in").alias("taxi_in")),
        )).alias("e"),
    )
    return ends.groupBy(F.col("e.airport_iata").alias("airport_iata"), "month_start").agg(
        F.count(F.col("e.taxi_out")).alias("departures_timed"),
        F.avg("e.taxi_out").alias("avg_taxi_out_min"),
        F.count(F.col("e.taxi_in")).alias("arrivals_timed"),
        F.avg("e.taxi_in").alias("avg_taxi_in_min"),
    )
