"""Archive headers, archive lines, the landing manifest and weather files, on rows built here."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.errors import PySparkException

from flightdeck.schemas import TARGET_COLUMNS
from flightdeck.sources import archives, landing, weather_json

CAMEL = ("FlightDate,Reporting_Airline,Flight_Number_Reporting_Airline,Origin,Dest,CRSDepTime,DepTime,DepDelay,"
         "TaxiOut,TaxiIn,CRSArrTime,ArrTime,ArrDelay,Cancelled,Diverted,CRSElapsedTime,ActualElapsedTime,AirTime,"
         "Distance,CarrierDelay,WeatherDelay,NASDelay,SecurityDelay,LateAircraftDelay,Year,Month")


def lines_df(spark, files):
    rows = [(path, i + 1, line) for path, lines in files.items() for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, "source_path string, line_no int, line string")


def test_header_aliases_exact_before_case_insensitive(spark):
    upper = CAMEL.upper().replace("FLIGHTDATE", "FL_DATE")
    # 'fl_date' also appears in lower case; 'FL_DATE' is an exact alias and must win.
    shuffled = "extra,fl_date," + upper.replace("FL_DATE,", "") + ",FL_DATE,"
    missing = CAMEL.replace("Origin,", "")
    df = lines_df(spark, {"/l/otp_2024_01.zip": [CAMEL], "/l/otp_2024_02.zip": [shuffled],
                          "/l/otp_2024_03.zip": [missing]})
    res = {(r.source_path, r.target): r for r in archives.resolve_header_aliases(df).collect()}
    assert res[("/l/otp_2024_01.zip", "fl_date")].position == 0
    assert res[("/l/otp_2024_01.zip", "fl_date")].complete
    cells = shuffled.split(",")
    assert res[("/l/otp_2024_02.zip", "fl_date")].found_header == "FL_DATE"
    assert res[("/l/otp_2024_02.zip", "fl_date")].position == cells.index("FL_DATE")
    assert res[("/l/otp_2024_02.zip", "origin")].found_header == "ORIGIN"
    assert res[("/l/otp_2024_03.zip", "origin")].position is None
    assert not res[("/l/otp_2024_03.zip", "dest")].complete
    assert len(res) == 3 * len(TARGET_COLUMNS)


def test_scan_and_coerce_lines(spark):
    good = ('1/5/2024 12:00:00 AM, aa ,12,atl ,"Big, City",851.0,0851,850.5,x,NaN,1,2,3,0,0,1,1,1,100.50,'
            ',,,,,2024,1')
    short = "2024-01-06,BB,7,ATL,BOS"
    bad_date = "2024-13-01,BB,7,ATL,BOS,1,1,1,1,1,1,1,1,0,0,1,1,1,1,,,,,,2024,1"
    df = lines_df(spark, {"/l/otp_2024_01.zip": [CAMEL, good, "", short],
                          "/l/otp_2024_02.zip": [CAMEL, bad_date]})
    scanned = archives.archive_csv_scan(df)
    rows = {(r.source_path, r.line_no): r for r in scanned.collect()}
    assert set(rows) == {("/l/otp_2024_01.zip", 2), ("/l/otp_2024_01.zip", 4), ("/l/otp_2024_02.zip", 2)}
    first = rows[("/l/otp_2024_01.zip", 2)]
    assert first.dest == "Big, City" and first.op_unique_carrier == " aa " and first.source_file == "otp_2024_01.zip"
    coerced = {(r.source_path, r.line_no): r for r in archives.coerce_flight_fields(df).collect()}
    g = coerced[("/l/otp_2024_01.zip", 2)]
    assert g.fl_date == dt.date(2024, 1, 5)
    assert (g.op_unique_carrier, g.origin, g.dest, g.op_carrier_fl_num) == ("AA", "ATL", "BIG, CITY", "12")
    assert (g.crs_dep_time, g.dep_time) == (851, 851)
    assert g.dep_delay == 850.5 and g.taxi_out is None and g.taxi_in is None
    s = coerced[("/l/otp_2024_01.zip", 4)]
    assert s.crs_dep_time is None and s.distance is None and not s.bad_archive
    assert coerced[("/l/otp_2024_02.zip", 2)].bad_archive


def test_quarantine_reasons(spark):
    rows = [CAMEL,
            "2024-01-05,AA,1,ATL,BOS,1,1,1,1,1,1,1,1,0,0,1,1,1,1,,,,,,2024,1",
            "junk,AA,1,ATL,BOS,1,1,1,1,1,1,1,1,0,0,1,1,1,1,,,,,,2024,1",
            "2024-01-05,AA,1,ATL,,1,1,1,1,1,1,1,1,0,0,1,1,1,1,,,,,,2024,1",
            "2025-01-05,AA,1,ATL,BOS,1,1,1,1,1,1,1,1,0,0,1,1,1,1,,,,,,2024,1",
            "2024-01-05,AA,1,ATL,BOS,1,1,x,1,1,1,1,1,0,0,1,1,1,1,,,,,,2024,1",
            "   "]
    q = archives.quarantine_bad_archive_rows(lines_df(spark, {"/l/otp_2024_01.zip": rows}))
    got = {r.line_no: r.reason for r in q.collect()}
    assert got == {3: "bad_date", 4: "missing_required", 5: "outside_month", 6: "bad_number"}


def test_source_manifest_readiness(spark):
    listing = [
        ("/a/otp_2024_01.zip", "otp_2024_01.zip", 5000, ["x.txt", "data.CSV", "b.csv"]),
        ("/a/otp_2024_02.zip", "otp_2024_02.zip", 999, ["a.csv"]),
        ("/a/otp_2024_03.zip", "otp_2024_03.zip", 5000, None),
        ("/a/otp_2024_04.zip", "otp_2024_04.zip", 5000, ["readme.html"]),
        ("/a/OTP_2024_05.ZIP", "OTP_2024_05.ZIP", 5000, ["a.csv"]),
        ("/a/otp_2024_06.zip.part", "otp_2024_06.zip.part", 5000, None),
        ("/b/notes.txt", "notes.txt", 10, None),
    ]
    df = spark.createDataFrame(listing, "path string, file_name string, length bigint, members array<string>")
    out = {(r.folder, r.month): r for r in landing.source_manifest(df, 2024).collect()}
    assert len(out) == 24
    assert out[("/a", 1)].ready and out[("/a", 1)].csv_member == "data.CSV"
    assert not out[("/a", 2)].ready and not out[("/a", 3)].ready and not out[("/a", 4)].ready
    assert out[("/a", 5)].file_path is None and not out[("/a", 5)].ready
    assert out[("/a", 6)].file_path is None
    assert out[("/b", 1)].file_path is None


def payload(blocks):
    return json.dumps(blocks)


def test_weather_file_unnest(spark):
    # Invented weather blocks: a short array, a longer array, a missing array, a JSON null and no daily data.
    blocks = [
        {"airport_iata": "AAA", "daily": {"time": ["2024-01-01", "2024-01-02"], "temperature_2m_max": [1.0],
                                          "temperature_2m_min": [0.0, -1.0, 5.0], "precipitation_sum": [None, 2.0],
                                          "wind_speed_10m_max": [3.0, 4.0]}},
        {"airport_iata": "BBB"},
        {"daily": {"time": ["2024-01-03"]}},
    ]
    df = spark.createDataFrame([("/w/x.json", 2024, dt.datetime(2024, 2, 1), payload(blocks))],
                               "path string, year int, fetched_at timestamp, body string")
    scan = weather_json.weather_json_scan(df).orderBy("block_pos").collect()
    assert [(r.airport_iata, r.has_daily, r.n_days) for r in scan] == [("AAA", True, 2), ("BBB", False, None),
                                                                        (None, True, 1)]
    days = weather_json.unnest_weather_days(df).orderBy("block_pos", "day_pos").collect()
    assert len(days) == 3
    d0, d1 = days[0], days[1]
    assert (d0.temp_max_c, d0.temp_min_c, d0.precip_mm, d0.weather_code) == (1.0, 0.0, None, None)
    assert (d1.temp_max_c, d1.temp_min_c, d1.precip_mm, d1.wind_max_kmh) == (None, -1.0, 2.0, 4.0)
    assert days[2].airport_iata is None and days[2].weather_date == dt.date(2024, 1, 3)


def test_weather_file_must_be_an_array(spark):
    df = spark.createDataFrame([("/w/x.json", payload({"airport_iata": "AAA"}))], "path string, body string")
    with pytest.raises(PySparkException):
        weather_json.weather_json_scan(df).collect()
