"""Reports on a few made-up mart rows and flights, with results worked out by hand."""

from __future__ import annotations

import datetime as dt

from flightdeck.operators import marts, reports, staging
from flightdeck.schemas import LOAD_RUNS

JANUARY, FEBRUARY, APRIL = dt.date(2024, 1, 1), dt.date(2024, 2, 1), dt.date(2024, 4, 1)
CARRIERS = "carrier_code string, month_start date, on_time_rate double, cancel_rate double"


def rows_of(frame):
    return [tuple(r) for r in frame.collect()]


def carriers(spark):
    return spark.createDataFrame([("BB", JANUARY, 0.5, 0.1), ("AA", JANUARY, 0.5, 0.0), ("CC", JANUARY, None, 1.0), ("DD", JANUARY, 0.25, 0.0),
                                  ("AA", FEBRUARY, 0.75, 0.0), ("AA", APRIL, 0.25, 0.0)], CARRIERS)


def test_carrier_ranking(spark):
    assert rows_of(reports.carrier_ranking(carriers(spark), "2024-01-01").orderBy("rank")) == [
        (1, "AA", JANUARY, 0.5, 0.0), (2, "BB", JANUARY, 0.5, 0.1), (3, "DD", JANUARY, 0.25, 0.0), (4, "CC", JANUARY, None, 1.0)]
    assert [r[1:3] for r in rows_of(reports.carrier_ranking(carriers(spark)).orderBy("rank"))][:2] == [("AA", FEBRUARY), ("AA", JANUARY)]


def test_carrier_monthly_rank(spark):
    found = {(r.carrier_code, r.month_start): (r.rank_in_month, r.carriers_in_month) for r in reports.carrier_monthly_rank(carriers(spark)).collect()}
    assert found == {("AA", JANUARY): (1, 4), ("BB", JANUARY): (1, 4), ("DD", JANUARY): (3, 4), ("CC", JANUARY): (4, 4), ("AA", FEBRUARY): (1, 1), ("AA", APRIL): (1, 1)}


def test_on_time_trend_skips_missing_months(spark):
    found = reports.on_time_trend(carriers(spark)).where("carrier_code = 'AA'").orderBy("month_start")
    assert rows_of(found) == [("AA", JANUARY, 0.5, None, None), ("AA", FEBRUARY, 0.75, 0.5, 0.25), ("AA", APRIL, 0.25, None, None)]


def test_top_delay_airports(spark):
    mart = spark.createDataFrame([("BBB", JANUARY, 9.0, 3), ("AAA", JANUARY, 9.0, 1), ("CCC", JANUARY, None, 5), ("DDD", JANUARY, 4.0, 2), ("EEE", FEBRUARY, 99.0, 2)],
                                 "airport_iata string, month_start date, avg_dep_delay_min double, flight_count bigint")
    assert rows_of(reports.top_delay_airports(mart, "2024-01-01", 3).orderBy("rank")) == [(1, "AAA", 9.0, 1), (2, "BBB", 9.0, 3), (3, "DDD", 4.0, 2)]


def test_busiest_routes_sum_all_months(spark):
    mart = spark.createDataFrame([("A", "B", JANUARY, 2), ("A", "B", FEBRUARY, 3), ("B", "A", JANUARY, 4), ("A", "C", JANUARY, 5)],
                                 "origin_airport string, dest_airport string, month_start date, flight_count bigint")
    assert rows_of(reports.busiest_routes(mart, 2).orderBy("rank")) == [(1, "A", "B", 5), (2, "A", "C", 5)]


def test_weather_reports(spark):
    rows = [("severe", JANUARY, 0.0, 30.0, 10.0, 0, 5.0, 12.0, 50.0), ("severe", JANUARY, 0.0, 10.0, None, 1, None, 14.0, 30.0),
            ("severe", JANUARY, 1.0, None, None, None, None, 40.0, 10.0), ("unknown", FEBRUARY, 0.0, -2.0, 0.0, 1, None, None, None)]
    fact = spark.createDataFrame(rows, "origin_weather_bucket string, fl_date date, cancelled double, arr_delay double, dep_delay double, is_on_time int, "
                                       "weather_delay double, origin_precip_mm double, origin_wind_max_kmh double")
    assert rows_of(reports.weather_delay_summary(fact)) == [("severe", 3, 20.0, 0.5), ("unknown", 1, -2.0, 1.0)]
    impact = marts.mart_weather_impact(fact).orderBy("month_start")
    assert rows_of(impact) == [("severe", JANUARY, 3, 20.0, 10.0, 0.5, 5.0, 22.0, 30.0), ("unknown", FEBRUARY, 1, -2.0, 0.0, 1.0, None, None, None)]


def test_staged_load_runs(spark):
    begin = dt.datetime(2024, 1, 1)
    runs = spark.createDataFrame([(1, " BTS_Flights ", begin, None, "OK ", None, "2024-01"), (2, None, begin, None, "ok", 3, None), (3, "x", begin, None, None, 3, None)], LOAD_RUNS)
    assert rows_of(staging.stage_load_runs(runs)) == [(1, "bts_flights", begin, None, "ok", None, "2024-01")]
