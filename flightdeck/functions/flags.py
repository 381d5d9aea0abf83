"""Business flags: on-time arrival and the daily weather bucket."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Arrival delay in minutes up to which a flight counts as on time (inclusive).
ON_TIME_THRESHOLD_MIN = 15.0

# Weather bucket thresholds: precipitation in mm, wind in km/h (inclusive).
SEVERE_PRECIP_MM = 10.0
SEVERE_WIND_KMH = 40.0
ADVERSE_PRECIP_MM = 1.0
ADVERSE_WIND_KMH = 25.0


def on_time_flag(cancelled: str | Column = "cancelled", arr_delay: str | Column = "arr_delay",
                 threshold: float = ON_TIME_THRESHOLD_MIN) -> Column:
    """1 if the arrival delay is at most ``threshold``, 0 if later.

    NULL when the flight is cancelled (``cancelled = 1``) or the delay is
    unknown.  Diversion is not consulted.
    """
    c = F.col(cancelled) if isinstance(cancelled, str) else cancelled
    d = F.col(arr_delay) if isinstance(arr_delay, str) else arr_delay
    return (
        F.when((c == 1) | d.isNull(), F.lit(None))
        .when(d <= threshold, F.lit(1))
        .otherwise(F.lit(0))
        .cast("int")
    )


def weather_bucket(precip_mm: str | Column = "precip_mm",
                   wind_kmh: str | Column = "wind_max_kmh") -> Column:
    """``severe``, ``adverse`` or ``fair`` from a day's precipitation and wind.

    Inputs are expected to be non-NULL (staging zeroes missing values).
    """
    p = F.col(precip_mm) if isinstance(precip_mm, str) else precip_mm
    w = F.col(wind_kmh) if isinstance(wind_kmh, str) else wind_kmh
    return (
        F.when((p >= SEVERE_PRECIP_MM) | (w >= SEVERE_WIND_KMH), F.lit("severe"))
        .when((p >= ADVERSE_PRECIP_MM) | (w >= ADVERSE_WIND_KMH), F.lit("adverse"))
        .otherwise(F.lit("fair"))
    )
