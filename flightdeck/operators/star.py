"""Star schema: the enriched flight view, the flight fact and three dimensions.

Dimensions are built from staged flights, not from the weather join, so the
join is never evaluated for them.  The weather side of the enrichment join is
bounded by hubs x days; Spark broadcasts it when its measured size is under
the broadcast threshold and falls back to a sort-merge join otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightdeck.operators.staging import (
    STAGED_FLIGHT_COLUMNS,
)

ORIGIN_WEATHER_COLUMNS = {
    "temp_max_c": "origin_temp_max_c",
    "temp_min_c": "origin_temp_min_c",
    "precip_mm": "origin_precip_mm",
    "wind_max_kmh": "origin_wind_max_kmh",
    "weather_code": "origin_weather_code",
}

FACT_COLUMNS: list[tuple[str, str]] = [
    ("fl_date", "fl_date"),
    ("year", "year"),
    ("month", "month"),
    ("op_unique_carrier", "carrier_code"),
    ("op_carrier_fl_num", "flight_number"),
    ("origin", "origin_airport"),
    ("dest", "dest_airport"),
    ("dep_delay", "dep_delay"),
    ("arr_delay", "arr_delay"),
    ("cancelled", "cancelled"),
    ("diverted", "diverted"),
    ("distance", "distance"),
    ("is_on_time", "is_on_time"),
    ("carrier_delay", "carrier_delay"),
    ("weather_delay", "weather_delay"),
    ("nas_delay", "nas_delay"),
    ("security_delay", "security_delay"),
    ("late_aircraft_delay", "late_aircraft_delay"),
    ("origin_temp_max_c", "origin_temp_max_c"),
    ("origin_precip_mm", "origin_precip_mm"),
    ("origin_wind_max_kmh", "origin_wind_max_kmh"),
    ("origin_weather_bucket", "origin_weather_bucket"),
]

UNKNOWN_BUCKET = "unknown"


def flights_enriched(staged_flights: DataFrame, staged_weather: DataFrame) -> DataFrame:
    """Every staged flight with its origin's weather for the flight day.

    A left equi-join on (origin, fl_date) = (airport_iata, weather_date).  A
    flight without weather keeps NULL measures and bucket ``unknown``; a
    repeated normalised weather key repeats the flight.
    """
    w = staged_weather.select(
        F.col("airport_iata").alias("_w_airport"),
        F.col("weather_date").alias("_w_date"),
        *[F.col(src).alias(dst) for src, dst in ORIGIN_WEATHER_COLUMNS.items()],
        F.col("weather_bucket").alias("_w_bucket"),
    )
    joined = staged_flights.join(
        w,
        (staged_flights["origin"] == w["_w_airport"]) & (staged_flights["fl_date"] == w["_w_date"]),
        "left",
    )
    return joined.select(
        *[staged_flights[c] for c in STAGED_FLIGHT_COLUMNS],
        *[F.col(dst) for dst in ORIGIN_WEATHER_COLUMNS.values()],
        F.coalesce(F.col("_w_bucket"), F.lit(UNKNOWN_BUCKET)).alias("origin_weather_bucket"),
    )


def fact_flights(enriched: DataFrame) -> DataFrame:
    """The flight fact: enriched flights with renamed keys, in fact column order."""
    return enriched.select(*[F.col(src).alias(dst) for src, dst in FACT_COLUMNS])


def seen_airports(staged_flights: DataFrame) -> DataFrame:
    """Distinct codes used as an origin or a destination (one scan, one shuffle)."""
    return (
        staged_flights.select(F.explode(F.array("origin", "dest")).alias("iata_code"))
        .distinct()
    )


def dim_carrier(staged_flights: DataFrame, carrier_seed: DataFrame) -> DataFrame:
    """Carriers that fly, named from the seed or by their own code.

    Distinct carriers first, then the join, so the join sees one row per
    carrier.  A code with several seed rows appears once per seed row.
    """
    carriers = staged_flights.select(F.col("op_unique_carrier").alias("carrier_code")).distinct()
    seed = carrier_seed.select(F.col("carrier_code").alias("_s_code"), "carrier_name")
    joined = carriers.join(seed, carriers["carrier_code"] == seed["_s_code"], "left")
    return joined.select(
        "carrier_code",
        F.coalesce(F.col("carrier_name"), F.col("carrier_code")).alias("carrier_name"),
    )


def dim_airport(staged_flights: DataFrame, staged_airports: DataFrame) -> DataFrame:
    """Airports seen in flights with stored details where known.

    The name falls back to the code and ``is_hub`` to false; other details
    stay NULL for unlisted airports.
    """
    seen = seen_airports(staged_flights)
    a = staged_airports.withColumnRenamed("iata_code", "_a_code")
    joined = seen.join(a, seen["iata_code"] == a["_a_code"], "left")
    return joined.select(
        "iata_code",
        F.coalesce(F.col("airport_name"), F.col("iata_code")).alias("airport_name"),
        "city",
        "state",
        "latitude",
        "longitude",
        F.coalesce(F.col("is_hub"), F.lit(False)).alias("is_hub"),
    )


def dim_date(staged_flights: DataFrame) -> DataFrame:
    """Every day from the first to the last flight date, gaps filled.

    The bounds come from one global aggregate (partial per task, then one
    row), so the scan is never gathered; the day list is bounded by the date
    range, not by the data volume.
    """
    bounds = staged_flights.agg(F.min("fl_date").alias("lo"), F.max("fl_date").alias("hi"))
    days = bounds.where(F.col("lo").isNotNull()).select(
        F.explode(F.sequence("lo", "hi")).alias("date_day")
    )
    return days.select(
        "date_day",
        F.year("date_day").alias("year"),
        F.month("date_day").alias("month"),
        (F.dayofweek("date_day") - 1).alias("day_of_week"),
        F.date_format("date_day", "yyyy-MM").alias("year_month"),
    )
