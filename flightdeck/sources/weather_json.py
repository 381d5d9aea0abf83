"""Fetched weather files: JSON arrays of airport blocks with parallel daily arrays.

A file is parsed with ``from_json`` under a fixed schema (only the fields the
loader reads), exploded by position so later blocks and days can win a
repeated key, and the measure arrays are read with ``get``, which gives NULL
past the end of a short or missing array.  A file is one JSON document, so
it is parsed by one task; fetch files per year keep that bounded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightdeck.functions.codes import strip_ws
from flightdeck.schemas import WEATHER_PAYLOAD

MEASURE_ARRAYS = {
    "temp_max_c": "temperature_2m_max",
    "temp_min_c": "temperature_2m_min",
    "precip_mm": "precipitation_sum",
    "wind_max_kmh": "wind_speed_10m_max",
    "weather_code": "weather_code",
}


def weather_blocks(payloads: DataFrame, body: str = "body") -> DataFrame:
    """One row per airport block: path, block_pos and the parsed block.

    A body that is not a JSON array fails the job, naming nothing but the
    rule (the body may be large).
    """
    is_array = strip_ws(body).startswith("[")
    checked = F.when(is_array, F.col(body)).otherwise(
        F.raise_error(F.lit("weather file is not a JSON array"))
    )
    parsed = F.from_json(checked, WEATHER_PAYLOAD, {"mode": "FAILFAST"})
    return payloads.select("path", F.posexplode(parsed).alias("block_pos", "block")).select(
        "path", F.col("block_pos").cast("int").alias("block_pos"), "block"
    )


def weather_json_scan(payloads: DataFrame) -> DataFrame:
    """One row per block: code as written, whether it has daily data, and its day count."""
    blocks = weather_blocks(payloads)
    times = F.col("block.daily.time")
    return blocks.select(
        "path",
        "block_pos",
        F.col("block.airport_iata").alias("airport_iata"),
        F.col("block.daily").isNotNull().alias("has_daily"),
        F.when(times.isNotNull(), F.size(times)).cast("int").alias("n_days"),
    )


def unnest_weather_days(payloads: DataFrame) -> DataFrame:
    """One row per (block, day) with the day's measures read by position."""
    blocks = weather_blocks(payloads)
    days = blocks.select(
        "path", "block_pos", "block", F.posexplode(F.col("block.daily.time")).alias("day_pos", "_time")
    )
    return days.select(
        "path",
        "block_pos",
        F.col("day_pos").cast("int").alias("day_pos"),
        F.col("block.airport_iata").alias("airport_iata"),
        F.try_to_date(F.col("_time"), "yyyy-MM-dd").alias("weather_date"),
        *[
            F.get(F.col(f"block.daily.{src}"), F.col("day_pos")).alias(dst)
            for dst, src in MEASURE_ARRAYS.items()
        ],
    )
