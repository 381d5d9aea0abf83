"""Staging: clean raw tables for modelling.

Each function is a narrow transformation (no shuffle); filters are plain
column predicates, so they are pushed into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightdeck.functions import norm_code, on_time_flag, weather_bucket
from flightdeck.schemas import TARGET_COLUMNS

STAGED_FLIGHT_COLUMNS: list[str] = TARGET_COLUMNS + ["is_on_time"]


def stage_flights(flight_rows: DataFrame) -> DataFrame:
    """Flights with all required codes, normalised codes, defaulted flags and is_on_time.

    Rows missing the date, carrier, origin or destination are dropped (empty
    strings are kept); repeated rows stay repeated.  ``cancelled`` and
    ``diverted`` default to 0 when NULL; other values (such as 2) pass through.
    """
    kept = flight_rows.where(
        F.col("fl_date").isNotNull()
        & F.col("op_unique_carrier").isNotNull()
        & F.col("origin").isNotNull()
        & F.col("dest").isNotNull()
    )
    cols = []
    for name in TARGET_COLUMNS:
        if name in ("op_unique_carrier", "origin", "dest"):
            cols.append(norm_code(name).alias(name))
        elif name in ("cancelled", "diverted"):
            cols.append(F.coalesce(F.col(name), F.lit(0.0)).alias(name))
        else:
            cols.append(F.col(name))
    staged = kept.select(*cols)
    return staged.withColumn("is_on_time", on_time_flag("cancelled", "arr_delay"))


def stage_weather_daily(weather_daily: DataFrame) -> DataFrame:
    """Weather with normalised airport codes, zeroed missing precipitation and
    wind, and the day's weather bucket.  No rows are dropped."""
    staged = weather_daily.select(
        norm_code("airport_iata").alias("airport_iata"),
        "weather_date",
        "temp_max_c",
        "temp_min_c",
        F.coalesce(F.col("precip_mm"), F.lit(0.0)).alias("precip_mm"),
        F.coalesce(F.col("wind_max_kmh"), F.lit(0.0)).alias("wind_max_kmh"),
        "weather_code",
    )
    return staged.withColumn("weather_bucket", weather_bucket("precip_mm", "wind_max_kmh"))


def stage_airports(airports: DataFrame) -> DataFrame:
    """Airports with trimmed, upper-cased codes; two stored codes may coincide."""
    return airports.select(
        norm_code("iata_code").alias("iata_code"),
        "airport_name", "city", "state", "latitude", "longitude", "is_hub",
    )


def stage_load_runs(load_runs: DataFrame) -> DataFrame:
    """Audit rows with a source and a status, both trimmed and lower-cased."""
    return load_runs.where(
        F.col("source_name").isNotNull() & F.col("status").isNotNull()
    ).select(
        "run_id",
        F.lower(F.trim("source_name")).alias("source_name"),
        "started_at",
        "finished_at",
        F.lower(F.trim("status")).alias("status"),
        "row_count",
        "notes",
    )
