"""Staging, star and marts on a few made-up flights, with results worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from flightdeck.functions.parsing import parse_flight_date
from flightdeck.operators import marts, staging, star
from flightdeck.schemas import FLIGHTS, WEATHER_DAILY
from flightdeck.sources import archives
from flightdeck.sources.weather_json import weather_json_scan

LOADED = dt.datetime(2024, 2, 1)


def flight(**values):
    row = dict.fromkeys(FLIGHTS.fieldNames()) | {
        "fl_date": dt.date(2024, 1, 5), "year": 2024, "month": 1, "op_unique_carrier": "AA", "op_carrier_fl_num": "1",
        "origin": "AAA", "dest": "BBB", "cancelled": 0.0, "diverted": 0.0, "source_file": "otp_2024_01.zip", "loaded_at": LOADED}
    return tuple((row | values)[c] for c in FLIGHTS.fieldNames())


@pytest.fixture(scope="module")
def flights(spark):
    return spark.createDataFrame([
        flight(origin=" aaa ", arr_delay=15.0, dep_delay=4.0, distance=100.0),       # exactly 15 minutes late is on time
        flight(arr_delay=16.0, dep_delay=8.0, distance=200.0),
        flight(cancelled=1.0),
        flight(origin="CCC", dest="AAA", op_unique_carrier="zz", arr_delay=-5.0, dep_delay=0.0, distance=300.0),
        flight(dest=None), flight(op_unique_carrier=None), flight(origin=None),      # dropped: a required code is missing
    ], FLIGHTS)


@pytest.fixture(scope="module")
def fact(spark, flights):
    weather = spark.createDataFrame([("aaa ", dt.date(2024, 1, 5), 3.0, -1.0, 12.0, None, 63, LOADED)], WEATHER_DAILY)
    return star.fact_flights(star.flights_enriched(staging.stage_flights(flights), staging.stage_weather_daily(weather)))


def test_staged_flights(flights):
    rows = staging.stage_flights(flights).select("op_unique_carrier", "origin", "dest", "is_on_time").collect()
    assert sorted(map(tuple, rows), key=str) == sorted([
        ("AA", "AAA", "BBB", 1), ("AA", "AAA", "BBB", 0), ("AA", "AAA", "BBB", None), ("ZZ", "CCC", "AAA", 1)], key=str)


def test_fact_has_origin_weather(fact):
    rows = {(r.origin_airport, r.origin_precip_mm, r.origin_wind_max_kmh) for r in fact.collect()}
    assert rows == {("AAA", 12.0, 0.0), ("CCC", None, None)}


def test_carrier_mart(fact):
    rows = {r.carrier_code: r for r in marts.mart_carrier_reliability(fact).collect()}
    aa = rows["AA"]
    assert (aa.flight_count, aa.cancelled_flights, aa.avg_arr_delay_min, aa.on_time_rate) == (3, 1, 15.5, 0.5)
    assert aa.cancel_rate == pytest.approx(1 / 3)
    assert (rows["ZZ"].flight_count, rows["ZZ"].on_time_rate) == (1, 1.0)


def test_airport_and_route_marts(fact):
    airports = {r.origin_airport if "origin_airport" in r else r[0]: r for r in marts.mart_airport_ops(fact).collect()}
    assert {k: r.avg_dep_delay_min for k, r in airports.items()} == {"AAA": 6.0, "CCC": 0.0}
    routes = marts.mart_route_performance(fact).collect()
    assert sorted(r.flight_count for r in routes) == [1, 3]


@pytest.mark.parametrize("text", ["2024-01-05", "2024-01-05 00:00:00.000", "2024-01-05T00:00:00Z", "2024-01-05T10:00:00+02:00", "\u00a01/5/2024 12:00:00 AM "])
def test_flight_dates(spark, text):
    assert spark.createDataFrame([(text,)], "t string").select(parse_flight_date("t")).first()[0] == dt.date(2024, 1, 5)


def test_doubled_quotes_stay_in_their_field(spark):
    names = ["CityName", *archives.TARGET_COLUMNS]
    values = ['"Big, ""City"", X"', *(f"v{i}" for i in range(len(archives.TARGET_COLUMNS)))]
    lines = spark.createDataFrame([("/a/otp_2024_01.zip", 1, ",".join(names)), ("/a/otp_2024_01.zip", 2, ",".join(values))],
                                  "source_path string, line_no int, line string")
    row = archives.archive_csv_scan(lines).first()
    assert [row[c] for c in archives.TARGET_COLUMNS] == values[1:]


def test_weather_array_after_a_line_break(spark):
    files = spark.createDataFrame([("/w.json", '\n\t[{"airport_iata": "AAA", "daily": {"time": ["2024-01-01"]}}]')], "path string, body string")
    assert [(r.airport_iata, r.n_days) for r in weather_json_scan(files).collect()] == [("AAA", 1)]
