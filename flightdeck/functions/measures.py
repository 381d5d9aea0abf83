"""Aggregate measures shared by the marts.

Denominators differ by measure: counts use every row, delay and on-time means
use flown rows (``cancelled = 0``) with a non-NULL value.  A ``cancelled``
value other than 0 or 1 counts in ``flight_count`` only.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def flown_mean(value: str, cancelled: str = "cancelled") -> Column:
    """Mean of ``value`` over flown rows with a non-NULL value (NULL if none)."""
    return F.avg(F.when(F.col(cancelled) == 0, F.col(value)))


def flight_count() -> Column:
    return F.count(F.lit(1))


def cancelled_flights(cancelled: str = "cancelled") -> Column:
    return F.count_if(F.col(cancelled) == 1)


def cancel_rate(cancelled: str = "cancelled") -> Column:
    """Cancelled rows over all rows, as a double."""
    return F.count_if(F.col(cancelled) == 1) / F.count(F.lit(1))


def reliability_measures() -> list[Column]:
    """flight_count, cancelled_flights, cancel_rate."""
    return [
        flight_count().alias("flight_count"),
        cancelled_flights().alias("cancelled_flights"),
        cancel_rate().cast("double").alias("cancel_rate"),
    ]
