"""Merges that replace rows by key: weather by (airport, date), airports by code.

Both inputs are small, bounded tables (hubs x days, tens of airports), so
each merge is an anti join plus a union; "last row wins" is an explicit
``max_by`` over the input position, never an assumption about row order.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WEATHER_MEASURES = ["temp_max_c", "temp_min_c", "precip_mm", "wind_max_kmh", "weather_code"]
AIRPORT_DETAILS = ["airport_name", "city", "state", "latitude", "longitude"]


def latest_by_position(rows: DataFrame, key: list[str], values: list[str], position: list[str]) -> DataFrame:
    """One row per key holding the values of its last row in ``position`` order."""
    picked = rows.groupBy(*key).agg(
        F.max_by(F.struct(*values), F.struct(*position)).alias("_v")
    )
    return picked.select(*key, *[F.col(f"_v.{v}").alias(v) for v in values])


def weather_year_upsert(existing: DataFrame, incoming: DataFrame, year: int,
                        load_time: _dt.datetime) -> DataFrame:
    """Drop ``year`` for all airports, then upsert incoming days, last row winning.

    ``incoming`` carries block_pos and day_pos (its file order).  Incoming
    rows dated outside ``year`` are upserted too; keys compare as stored.
    """
    keep = existing.where(F.coalesce(F.year("weather_date") != year, F.lit(True)))
    latest = latest_by_position(
        incoming, ["airport_iata", "weather_date"], WEATHER_MEASURES, ["block_pos", "day_pos"]
    ).withColumn("loaded_at", F.lit(load_time).cast("timestamp"))
    keys = latest.select(F.col("airport_iata").alias("_k_code"), F.col("weather_date").alias("_k_date"))
    kept = keep.join(
        keys, (keep["airport_iata"] == keys["_k_code"]) & (keep["weather_date"] == keys["_k_date"]), "left_anti"
    )
    cols = ["airport_iata", "weather_date", *WEATHER_MEASURES, "loaded_at"]
    return kept.select(*cols).unionByName(latest.select(*cols))


def hub_airport_upsert(airports: DataFrame, hub_list: DataFrame) -> DataFrame:
    """Listed hubs overwrite stored airports (latest list position wins) as hubs;
    unlisted airports keep every value.  Codes compare as stored."""
    hubs = latest_by_position(hub_list, ["iata_code"], AIRPORT_DETAILS, ["list_pos"]).withColumn(
        "is_hub", F.lit(True)
    )
    codes = hubs.select(F.col("iata_code").alias("_code"))
    kept = airports.join(codes, airports["iata_code"] == codes["_code"], "left_anti")
    cols = ["iata_code", *AIRPORT_DETAILS, "is_hub"]
    return kept.select(*cols).unionByName(hubs.select(*cols))


# Expected-result SQL (DuckDB dialect) over the stored tables, used by the tests.
HUB_AIRPORT_UPSERT_SQL = """
WITH hubs AS (SELECT iata_code, arg_max_null(airport_name, list_pos) AS airport_name, arg_max_null(city, list_pos) AS city,
                     arg_max_null(state, list_pos) AS state, arg_max_null(latitude, list_pos) AS latitude,
                     arg_max_null(longitude, list_pos) AS longitude
              FROM hub_list GROUP BY iata_code)
SELECT iata_code, airport_name, city, state, latitude, longitude, is_hub FROM airports
WHERE iata_code NOT IN (SELECT iata_code FROM hubs)
UNION ALL
SELECT iata_code, airport_name, city, state, latitude, longitude, true FROM hubs
"""
