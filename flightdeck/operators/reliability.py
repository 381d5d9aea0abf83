"""Airport disruptions and fair comparisons of carriers."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flightdeck.functions import month_start

# A day is compared with the days before it, if enough of them had flights.
BASELINE_DAYS, LEAST_DAYS, DEVIATIONS = 28, 7, 2.0


def airport_disruption_episodes(staged_flights: DataFrame, staged_weather: DataFrame) -> DataFrame:
    """Runs of days on which far more of an airport's departures failed than usual.

    A flight fails if it is cancelled or late; flights with neither a
    cancellation nor an arrival delay are left out.  A day is disrupted if its
    share of failures exceeds the mean of the 28 days before it by more than two
    standard deviations.  Flights are reduced to one row per airport and day
    first, so the windows stay small for the busiest airport.
    """
    known = staged_flights.where((F.col("cancelled") == 1) | F.col("is_on_time").isNotNull())
    failed = F.count_if((F.col("cancelled") == 1) | (F.col("is_on_time") == 0))
    days = known.groupBy("origin", "fl_date").agg(F.count("*").alias("flights"), failed.alias("failed_flights"))
    days = days.withColumns({"day": F.unix_date("fl_date"), "rate": F.col("failed_flights") / F.col("flights")})

    before = Window.partitionBy("origin").orderBy("day").rangeBetween(-BASELINE_DAYS, -1)
    usual = F.avg("rate").over(before) + DEVIATIONS * F.stddev_samp("rate").over(before)
    varies = F.max("rate").over(before) > F.min("rate").over(before)
    days = days.withColumn("disrupted", (F.count("rate").over(before) >= LEAST_DAYS) & varies & (F.col("rate") > usual)).where("disrupted")

    severe = staged_weather.where("weather_bucket = 'severe'").select(F.col("airport_iata").alias("origin"), F.col("weather_date").alias("fl_date")).distinct()
    days = days.join(severe.withColumn("severe", F.lit(1)), ["origin", "fl_date"], "left")
    # Days in a row keep the same distance to their number within the airport.
    episode = F.col("day") - F.row_number().over(Window.partitionBy("origin").orderBy("day"))
    return days.withColumn("episode", episode).groupBy(F.col("origin").alias("airport_iata"), "episode").agg(
        F.min("fl_date").alias("start_date"), F.max("fl_date").alias("end_date"), F.count("*").alias("days"), F.sum("flights").alias("flights"),
        F.sum("failed_flights").alias("failed_flights"), F.count("severe").alias("severe_days")).drop("episode")


def like_for_like_carrier_reliability(fact: DataFrame) -> DataFrame:
    """Each carrier's on-time rate next to the rate that all carriers reach under the same conditions.

    Conditions are the origin, the month and its weather bucket.  Flights are
    counted per carrier and condition first; the rest works on those counts.
    """
    conditions = ["origin_airport", "month", "origin_weather_bucket"]
    flown = fact.where((F.col("cancelled") == 0) & F.col("is_on_time").isNotNull()).withColumn("month", month_start("fl_date"))
    cells = flown.groupBy("carrier_code", *conditions).agg(F.count("*").alias("flights"), F.sum("is_on_time").alias("on_time"))
    alike = Window.partitionBy(*conditions)
    cells = cells.withColumn("expected", F.col("flights") * F.sum("on_time").over(alike) / F.sum("flights").over(alike))
    carriers = cells.groupBy("carrier_code").agg(F.sum("flights").alias("flights"), F.sum("on_time").alias("on_time"), F.sum("expected").alias("expected"))
    rate, expected = F.col("on_time") / F.col("flights"), F.col("expected") / F.col("flights")
    return carriers.select("carrier_code", "flights", rate.alias("on_time_rate"), expected.alias("expected_rate"),
                           F.when(expected > 0, rate / expected).alias("relative_rate"))
