"""The four monthly marts, each one grouped aggregate over the flight fact.

Each mart is a single ``groupBy().agg()``: Spark computes a partial aggregate
per task before the shuffle, so a hot key (the busiest hub, the largest
carrier) is reduced map-side to one row per task and never concentrates rows
in one reducer.  ``month_start`` always comes from ``fl_date``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightdeck.functions import flown_mean, month_start, reliability_measures


def mart_carrier_reliability(fact: DataFrame) -> DataFrame:
    """Per carrier and month: flights, cancellations, mean arrival delay, on-time rate."""
    return fact.groupBy(
        "carrier_code", month_start("fl_date").alias("month_start")
    ).agg(
        *reliability_measures(),
        flown_mean("arr_delay").alias("avg_arr_delay_min"),
        flown_mean("is_on_time").alias("on_time_rate"),
    )


def mart_airport_ops(fact: DataFrame) -> DataFrame:
    """Per origin airport and month; arrival measures describe departing flights."""
    return fact.groupBy(
        F.col("origin_airport").alias("airport_iata"), month_start("fl_date").alias("month_start")
    ).agg(
        *reliability_measures(),
        flown_mean("dep_delay").alias("avg_dep_delay_min"),
        flown_mean("arr_delay").alias("avg_arr_delay_min"),
        flown_mean("is_on_time").alias("on_time_rate"),
    )


def mart_weather_impact(fact: DataFrame) -> DataFrame:
    """Per origin weather bucket (``unknown`` included) and month.

    Weather means include cancelled flights, so they are weighted by flights.
    """
    return fact.where(F.col("origin_weather_bucket").isNotNull()).groupBy(
        F.col("origin_weather_bucket").alias("weather_bucket"),
        month_start("fl_date").alias("month_start"),
    ).agg(
        F.count(F.lit(1)).alias("flight_count"),
        flown_mean("arr_delay").alias("avg_arr_delay_min"),
        flown_mean("dep_delay").alias("avg_dep_delay_min"),
        flown_mean("is_on_time").alias("on_time_rate"),
        flown_mean("weather_delay").alias("avg_weather_delay_min"),
        F.avg("origin_precip_mm").alias("avg_precip_mm"),
        F.avg("origin_wind_max_kmh").alias("avg_wind_kmh"),
    )


def mart_route_performance(fact: DataFrame, min_flights: int = 1) -> DataFrame:
    """Per directional route and month; routes under ``min_flights`` are left out."""
    return fact.groupBy(
        "origin_airport", "dest_airport", month_start("fl_date").alias("month_start")
    ).agg(
        F.count(F.lit(1)).alias("flight_count"),
        flown_mean("arr_delay").alias("avg_arr_delay_min"),
        flown_mean("is_on_time").alias("on_time_rate"),
        F.avg("distance").alias("avg_distance_miles"),
    ).where(F.col("flight_count") >= min_flights)
