"""Keep the fact and the marts current by rebuilding only the months that new loads touched.

The stored fact and marts are partitioned by the calendar month of the flight
date.  A refresh looks for rows loaded since the last one, rebuilds the months
of their dates from all rows, and replaces just those partitions.  The load time
it reached is stored last, so a refresh that stops part-way is simply repeated.
"""

from __future__ import annotations

import datetime as _dt
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from flightdeck.functions import in_month, month_start
from flightdeck.operators import marts, staging, star
from flightdeck.plans.warehouse import Warehouse

MARTS = (marts.mart_carrier_reliability, marts.mart_airport_ops, marts.mart_weather_impact, marts.mart_route_performance)


def _progress(wh: Warehouse) -> str:
    return f"{wh.root}/analytics/_refreshes"


def loaded_up_to(wh: Warehouse) -> tuple[_dt.datetime | None, _dt.datetime | None]:
    """The load times of flights and of weather that refreshes have reached; None before the first."""
    try:
        return tuple(wh.spark.read.parquet(_progress(wh)).agg(F.max("flights"), F.max("weather")).first())
    except AnalysisException:  # no refresh has ended yet
        return None, None


def _touched(rows: DataFrame, day: str, since: _dt.datetime | None) -> set[_dt.date]:
    """First days of the months with a row loaded after ``since``."""
    new = rows.where(F.col("loaded_at") > F.lit(since)) if since else rows
    return {r.month for r in new.where(F.col(day).isNotNull()).select(month_start(day).alias("month")).distinct().collect()}


def read_months(wh: Warehouse, name: str) -> DataFrame:
    """The stored fact or a mart, with the month of each row in ``month_start``."""
    return wh.spark.read.parquet(wh.analytics_path(name)).withColumn("month_start", F.col("month_start").cast("date"))


def refresh(wh: Warehouse, flights: DataFrame, weather: DataFrame) -> list[_dt.date]:
    """Bring the fact and the four marts up to date; returns the months that were rebuilt.

    Afterwards they equal a full build.  Months are found by the load times of
    rows that exist now, so removing rows alone touches no month.
    """
    # Taken before any row is read for the rebuild, so that rows which arrive meanwhile are left to the next run.
    reached = [rows.agg(F.max("loaded_at")).first()[0] for rows in (flights, weather)]
    since = loaded_up_to(wh)
    months = sorted(_touched(flights, "fl_date", since[0]) | _touched(weather, "weather_date", since[1]))
    if not months:
        return []

    def within(day: str) -> Column:
        return reduce(or_, [in_month(day, str(month)) for month in months])

    staged = staging.stage_flights(flights.where(within("fl_date")))
    flown = {r.month for r in staged.select(month_start("fl_date").alias("month")).distinct().collect()}

    def replace(name: str, rows: DataFrame) -> None:
        """Replace the touched months of a table; others are not written."""
        path = wh.analytics_path(name)
        if flown:
            writer = rows.hint("rebalance", "month_start").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
            writer.partitionBy("month_start").parquet(path)
        for month in set(months) - flown:
            rows.drop("month_start").limit(0).write.mode("overwrite").parquet(f"{path}/month_start={month}")

    fact = star.fact_flights(star.flights_enriched(staged, staging.stage_weather_daily(weather.where(within("weather_date")))))
    replace("fact_flights", fact.withColumn("month_start", month_start("fl_date")))
    rebuilt = read_months(wh, "fact_flights").where(F.col("month_start").isin(months)).drop("month_start")
    for mart in MARTS:
        replace(mart.__name__, mart(rebuilt))
    wh.spark.createDataFrame([tuple(reached)], "flights timestamp, weather timestamp").write.mode("append").parquet(_progress(wh))
    return months
