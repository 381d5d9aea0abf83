"""Reports over the marts and the audit log: rankings, top-k lists and trends.

Top-k lists use ``orderBy().limit(k)``, which Spark plans as a per-task top-k
followed by one merge of k rows per task (``TakeOrderedAndProject``); the rank
column is then numbered over those k rows only.  Rankings over a whole mart
run over the mart, whose size is bounded by entities x months, not by flights.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F



def _ranked_top(df: DataFrame, order: list[Column], k: int | None) -> DataFrame:
    """Rows in ``order`` with a 1-based ``rank``; the first ``k`` when given."""
    top = df.orderBy(*order).limit(k) if k is not None else df
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def recent_runs(load_runs: DataFrame, n: int | None = 10) -> DataFrame:
    """Latest load attempts: unfinished first, then by finish time, newest first."""
    order = [F.col("finished_at").desc_nulls_first(), F.col("run_id").desc()]
    ranked = _ranked_top(load_runs, order, n)
    return ranked.select(
        "rank", "run_id", "source_name", "started_at", "finished_at", "status", "row_count", "notes"
    )


def carrier_ranking(carrier_mart: DataFrame, month: str | None = None) -> DataFrame:
    """Carriers by on-time rate (NULLs last) for one month, or every carrier-month."""
    rows = carrier_mart
    if month is not None:
        rows = rows.where(F.col("month_start") == F.to_date(F.lit(month)))
    order = [
        F.col("on_time_rate").desc_nulls_last(),
        F.col("carrier_code").asc(),
        F.col("month_start").asc(),
    ]
    ranked = _ranked_top(rows, order, None)
    return ranked.select("rank", "carrier_code", "month_start", "on_time_rate", "cancel_rate")


def weather_delay_summary(fact: DataFrame) -> DataFrame:
    """Mean arrival delay per origin weather bucket over the whole period."""
    flown = F.col("cancelled") == 0
    return (
        fact.groupBy(F.col("origin_weather_bucket").alias("weather_bucket"))
        .agg(
            F.count(F.lit(1)).alias("flight_count"),
            F.avg(F.when(flown, F.col("arr_delay"))).alias("avg_arr_delay_min"),
            F.avg(F.when(flown, F.col("is_on_time"))).alias("on_time_rate"),
        )
        .orderBy(F.col("avg_arr_delay_min").desc_nulls_last(), "weather_bucket")
    )


def top_delay_airports(airport_mart: DataFrame, month: str, k: int = 10) -> DataFrame:
    """The k origins with the highest mean departure delay in a month."""
    rows = airport_mart.where(F.col("month_start") == F.to_date(F.lit(month)))
    order = [F.col("avg_dep_delay_min").desc_nulls_last(), F.col("airport_iata").asc()]
    return _ranked_top(rows, order, k).select("rank", "airport_iata", "avg_dep_delay_min", "flight_count")


def busiest_routes(route_mart: DataFrame, k: int = 10) -> DataFrame:
    """The k directional routes with the most flights over all months."""
    totals = route_mart.groupBy("origin_airport", "dest_airport").agg(
        F.sum("flight_count").cast("bigint").alias("flight_count")
    )
    order = [F.col("flight_count").desc(), F.col("origin_airport").asc(), F.col("dest_airport").asc()]
    return _ranked_top(totals, order, k).select("rank", "origin_airport", "dest_airport", "flight_count")


def carrier_monthly_rank(carrier_mart: DataFrame) -> DataFrame:
    """Each carrier's on-time standing within its month (ties share a rank).

    The window is partitioned by month, so each partition holds at most the
    carriers of one month.
    """
    by_month = Window.partitionBy("month_start")
    ordered = by_month.orderBy(F.col("on_time_rate").desc_nulls_last())
    return carrier_mart.select(
        "carrier_code",
        "month_start",
        "on_time_rate",
        F.rank().over(ordered).cast("int").alias("rank_in_month"),
        F.count(F.lit(1)).over(by_month).cast("int").alias("carriers_in_month"),
    )


def on_time_trend(carrier_mart: DataFrame) -> DataFrame:
    """Change of each carrier's on-time rate from the calendar month before.

    ``lag`` looks at the carrier's previous mart row; it only counts when that
    row is exactly one month earlier, so a missing month yields NULL.
    """
    w = Window.partitionBy("carrier_code").orderBy("month_start")
    prev_month = F.lag("month_start").over(w)
    prev_rate = F.lag("on_time_rate").over(w)
    with_prev = carrier_mart.select(
        "carrier_code",
        "month_start",
        "on_time_rate",
        F.when(prev_month == F.add_months("month_start", -1), prev_rate).alias("prev_on_time_rate"),
    )
    return with_prev.withColumn("change", F.col("on_time_rate") - F.col("prev_on_time_rate"))


# Expected-result SQL (DuckDB dialect) over the stored tables, used by the tests.
RECENT_RUNS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY finished_at DESC NULLS FIRST, run_id DESC) AS INTEGER) AS rank,
       run_id, source_name, started_at, finished_at, status, row_count, notes
FROM load_runs
ORDER BY finished_at DESC NULLS FIRST, run_id DESC
LIMIT 10
"""
