"""Column expressions shared by the operators.

All are built from ``pyspark.sql.functions``, so they stay inside whole-stage
code generation and never call into Python per row.
"""

from flightdeck.functions.codes import in_month, month_start, norm_code, strip_ws, year_month_label
from flightdeck.functions.flags import on_time_flag, weather_bucket
from flightdeck.functions.measures import flown_mean, reliability_measures
from flightdeck.functions.parsing import parse_decimal, parse_flight_date, parse_rounded_int

__all__ = [
    "flown_mean",
    "in_month",
    "month_start",
    "norm_code",
    "on_time_flag",
    "parse_decimal",
    "parse_flight_date",
    "parse_rounded_int",
    "reliability_measures",
    "strip_ws",
    "weather_bucket",
    "year_month_label",
]
