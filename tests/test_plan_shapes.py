"""Physical plans: pruning, pushdown, join strategy and shuffle counts."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from flightdeck import queries
from flightdeck.operators import network
from flightdeck.plans.warehouse import Warehouse
from flightdeck.session import new_run_dir


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def shuffles(plan: str) -> int:
    return plan.count("Exchange hashpartitioning") + plan.count("Exchange rangepartitioning")


@pytest.mark.parametrize("name", ["mart_carrier_reliability", "mart_airport_ops", "mart_weather_impact",
                                  "mart_route_performance"])
def test_marts_shuffle_once_and_broadcast_weather(spark, sf001, name):
    plan = plan_of(getattr(queries, name)(spark, sf001))
    assert shuffles(plan) == 1
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
    assert "PythonUDF" not in plan and "EvalPython" not in plan


def test_scan_reads_only_needed_columns_and_pushes_filters(spark, sf001):
    df = queries.mart_carrier_reliability(spark, sf001)
    text = df._jdf.queryExecution().executedPlan().toString()
    flights_scan = [line for line in text.splitlines() if "flight_rows.parquet" in line][0]
    assert "PushedFilters: [IsNotNull(fl_date), IsNotNull(op_unique_carrier)" in flights_scan
    assert "loaded_at" not in flights_scan and "taxi_out" not in flights_scan


def test_month_read_prunes_partitions(spark, sf001):
    wh = Warehouse(spark, new_run_dir(spark, "test-prune"))
    flights = spark.read.parquet(f"{sf001}/flight_rows.parquet").where(F.col("year") == 2024)
    wh.seed_flights(flights.where(F.col("month").isin(1, 2)))
    df = wh.flights().where((F.col("year") == 2024) & (F.col("month") == 2))
    plan = plan_of(df)
    assert "PartitionFilters: [isnotnull(year" in plan and "(month#" in plan
    assert df.select("month").distinct().collect()[0][0] == 2


def test_no_python_outside_file_decoding(spark, sf001):
    for name in ["fact_flights", "coerce_flight_fields", "unnest_weather_days", "weather_delay_regression",
                 "route_carrier_share", "approx_delay_quantiles"]:
        plan = plan_of(getattr(queries, name)(spark, sf001))
        assert "EvalPython" not in plan and "MapInArrow" not in plan and "MapInPandas" not in plan, name


def test_top_k_uses_per_task_top_k(spark, sf001):
    plan = plan_of(queries.busiest_routes(spark, sf001))
    assert "TakeOrderedAndProject" in plan


def test_one_month_reads_a_date_range(spark, sf001):
    spark.conf.set("spark.sql.maxMetadataStringLength", 2000)  # plans cut long filter lists short
    try:
        flights = queries.Model(spark, sf001).staged_flights()
        for df in (queries.top_delay_airports(spark, sf001, "2024-02-01"), network.route_edges(flights, "2024-02-01")):
            scan = next(line for line in plan_of(df).splitlines() if "flight_rows.parquet" in line)
            pushed = scan.split("PushedFilters")[1]
            assert "GreaterThanOrEqual(fl_date,2024-02-01)" in pushed and "LessThan(fl_date,2024-03-01)" in pushed
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")


def test_duplicate_rows_are_grouped_by_short_keys(spark, sf001):
    plan = plan_of(queries.duplicate_flight_rows(spark, sf001))
    keys = re.findall(r"HashAggregate\(keys=\[(.*?)\], functions", plan)
    assert keys and all(k.count("#") <= 3 for k in keys)
