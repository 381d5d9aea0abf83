"""Analytics and load reports on a few made-up flights, with results worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from flightdeck.operators import analytics, quality
from flightdeck.plans.build import Build
from flightdeck.schemas import LOAD_RUNS

JANUARY, FEBRUARY = dt.date(2024, 1, 1), dt.date(2024, 2, 1)
FIFTH, SIXTH = dt.date(2024, 1, 5), dt.date(2024, 1, 6)


def rows_of(frame):
    return sorted((tuple(r) for r in frame.collect()), key=str)


@pytest.fixture(scope="module")
def fact(spark):
    fair, severe, unknown = ("fair", 0.0, 10.0), ("severe", 30.0, 60.0), ("unknown", None, None)
    no_cause = (None,) * 5
    rows = [
        ("AA", FIFTH, "AAA", "BBB", 0.0, 0.0, 4.0, 10.0, 1, *no_cause, *fair),
        ("AA", FIFTH, "AAA", "BBB", 0.0, 0.0, 8.0, 40.0, 0, 30.0, 0.0, None, None, 10.0, *fair),
        ("AA", SIXTH, "AAA", "BBB", 1.0, 0.0, None, None, None, *no_cause, *severe),
        ("AA", SIXTH, "AAA", "CCC", 0.0, 1.0, 2.0, None, None, *no_cause, *severe),
        ("AA", SIXTH, "AAA", "CCC", 0.0, 0.0, 20.0, 55.0, 0, None, 40.0, None, None, None, *severe),
        ("BB", FEBRUARY, "CCC", "AAA", 0.0, 0.0, None, -5.0, 1, *no_cause, *unknown),
    ]
    return spark.createDataFrame(rows, "carrier_code string, fl_date date, origin_airport string, dest_airport string, cancelled double, diverted double, dep_delay double, "
                                       "arr_delay double, is_on_time int, carrier_delay double, weather_delay double, nas_delay double, security_delay double, "
                                       "late_aircraft_delay double, origin_weather_bucket string, origin_precip_mm double, origin_wind_max_kmh double")


@pytest.fixture(scope="module")
def staged(spark):
    rows = [("AAA", "BBB", FIFTH, "AA", 559, 4.0, 0.0, 10.0, 5.0), ("AAA", "BBB", SIXTH, "BB", 500, 8.0, 0.0, 20.0, None),
            ("AAA", "BBB", SIXTH, "AA", 2400, None, 1.0, None, None), ("BBB", "AAA", SIXTH, "AA", None, 1.0, 0.0, 12.0, 7.0)]
    return spark.createDataFrame(rows, "origin string, dest string, fl_date date, op_unique_carrier string, crs_dep_time int, dep_delay double, cancelled double, "
                                       "taxi_out double, taxi_in double")


def test_delay_causes(fact):
    assert rows_of(analytics.delay_cause_breakdown(fact)) == [("AA", JANUARY, 30.0, 40.0, None, None, 10.0, 2), ("BB", FEBRUARY, None, None, None, None, None, 0)]


def test_weather_uplift(fact):
    assert rows_of(analytics.weather_uplift_by_carrier(fact)) == [("AA", 25.0, 55.0, 30.0, 3), ("BB", None, None, None, 0)]


def test_weather_coverage(fact):
    assert rows_of(analytics.weather_coverage_by_origin(fact)) == [("AAA", JANUARY, 5, 5, 1.0), ("CCC", FEBRUARY, 1, 0, 0.0)]


def test_hubs_and_other_airports(spark, fact):
    airports = spark.createDataFrame([("AAA", True), ("BBB", False), ("CCC", False)], "iata_code string, is_hub boolean")
    assert rows_of(analytics.hub_vs_regional_performance(fact, airports)) == [(False, FEBRUARY, 1, 0.0, 1.0), (True, JANUARY, 5, 0.2, 1 / 3)]


def test_cancellations_by_weather(fact):
    assert rows_of(analytics.cancellation_by_weather(fact)) == [("fair", JANUARY, 2, 0, 0.0), ("severe", JANUARY, 3, 1, 1 / 3), ("unknown", FEBRUARY, 1, 0, 0.0)]


def test_airport_days_with_weather(fact):
    assert rows_of(analytics.airport_day_weather_ops(fact)) == [("AAA", FIFTH, "fair", 0.0, 10.0, 2, 6.0), ("AAA", SIXTH, "severe", 30.0, 60.0, 3, 11.0)]


def test_diversions(fact):
    assert rows_of(analytics.diversion_by_route(fact)) == [("AAA", "BBB", JANUARY, 3, 0, 0.0), ("AAA", "CCC", JANUARY, 2, 1, 0.5), ("CCC", "AAA", FEBRUARY, 1, 0, 0.0)]


def test_delay_by_scheduled_hour(staged):
    assert rows_of(analytics.hourly_departure_delay(staged)) == [("AAA", JANUARY, 24, 1, None), ("AAA", JANUARY, 5, 2, 6.0)]


def test_carrier_share_of_routes(staged):
    assert rows_of(analytics.route_carrier_share(staged)) == [("AAA", "BBB", JANUARY, "AA", 2, 2 / 3), ("AAA", "BBB", JANUARY, "BB", 1, 1 / 3), ("BBB", "AAA", JANUARY, "AA", 1, 1.0)]


def test_taxi_times(staged):
    assert rows_of(analytics.taxi_times_by_airport(staged)) == [("AAA", JANUARY, 2, 15.0, 1, 7.0), ("BBB", JANUARY, 1, 12.0, 1, 5.0)]


def test_weather_gaps(spark, staged):
    airports = spark.createDataFrame([("AAA", True), ("BBB", False), ("CCC", True)], "iata_code string, is_hub boolean")
    weather = spark.createDataFrame([("AAA", FIFTH), ("BBB", SIXTH)], "airport_iata string, weather_date date")
    assert rows_of(analytics.weather_gap_report(airports, weather, staged)) == [("AAA", SIXTH, 2), ("CCC", FIFTH, 0), ("CCC", SIXTH, 0)]
    assert rows_of(analytics.weather_gap_report(airports, weather, staged.limit(0))) == []


def test_colliding_weather_keys(spark, staged):
    weather = spark.createDataFrame([("AAA", FIFTH), ("aaa ", FIFTH), ("AAA", SIXTH), ("CCC", FIFTH), ("ccc", FIFTH)], "airport_iata string, weather_date date")
    assert rows_of(quality.weather_key_collisions(weather, staged)) == [("AAA", FIFTH, 2, 1), ("CCC", FIFTH, 2, 0)]


def test_audited_and_stored_counts(spark):
    def run(number, status, rows, month):
        at = dt.datetime(2024, 5, number)
        return number, "bts_flights", at, at, status, rows, month

    runs = spark.createDataFrame([run(1, "ok", 5, "2024-01"), run(2, "ok", 3, "2024-01"), run(3, "failed", 9, "2024-02"), run(4, "ok", 7, "2024-03"), run(5, "ok", 1, None)], LOAD_RUNS)
    flights = spark.createDataFrame([(2024, 1)] * 3 + [(2024, 2), (2024, None)], "year int, month int")
    assert rows_of(quality.load_reconciliation(runs, flights)) == [("2024-01", 3, 3, True), ("2024-02", None, 1, False), ("2024-03", 7, 0, False), (None, 1, 1, False)]


def test_only_tests_of_unbuilt_relations_are_skipped(spark):
    build = Build(spark, None, None)
    build.view("keys_with_a_repeat", spark.createDataFrame([("A",), ("A",)], "code string"))
    build.view("users_of_keys", spark.createDataFrame([("A",), ("B",)], "code string"))
    build.unique("keys_with_a_repeat", "code")
    build.test("users_of_keys", "code", "relationships", lambda: 1, extra_parents=["keys_with_a_repeat"])
    build.test("users_of_keys", "code", "relationships", lambda: 1, extra_parents=["never_built"])
    assert build.table("made_from_keys", build.models["keys_with_a_repeat"], ["keys_with_a_repeat"]) is None
    build.not_null("made_from_keys", ["code"])
    assert [row[3:] for row in build.report] == [(1, "fail"), (1, "fail"), (None, "skipped"), (None, "skipped")]
