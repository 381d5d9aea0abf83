"""Readers for landed files, on small files written here."""

from __future__ import annotations

import datetime as dt
import json
import os
import tempfile
import zipfile

import pytest
from pyspark.errors import PySparkException

from flightdeck.sources import archives, landed, weather_json

HEADER = ("Year,Month,FlightDate,Reporting_Airline,Flight_Number_Reporting_Airline,Origin,Dest,CRSDepTime,"
          "DepTime,DepDelay,TaxiOut,TaxiIn,CRSArrTime,ArrTime,ArrDelay,Cancelled,Diverted,CRSElapsedTime,"
          "ActualElapsedTime,AirTime,Distance,CarrierDelay,WeatherDelay,NASDelay,SecurityDelay,LateAircraftDelay")


@pytest.fixture(scope="module")
def landing_dir():
    folder = tempfile.mkdtemp(prefix="run-")
    line = '2024,1,2024-01-05,AA,10,ATL,"BOS\r\nLogan",851,851,1,1,1,1,1,1,0,0,1,1,1,1,,,,,'
    with zipfile.ZipFile(os.path.join(folder, "otp_2024_01.zip"), "w") as zf:
        zf.writestr("readme.html", "<p>made up for the test</p>")
        zf.writestr("On_Time_2024_1.CSV", "\r\n".join([HEADER, line, line]) + "\r\n")
        zf.writestr("second.csv", HEADER + "\n")
    with zipfile.ZipFile(os.path.join(folder, "otp_2024_02.zip"), "w") as zf:
        zf.writestr("notes.txt", "no csv here")
    with open(os.path.join(folder, "otp_2024_03.zip"), "wb") as fh:
        fh.write(b"PK\x03\x04 truncated download")
    return folder


def test_listing_reads_members(spark, landing_dir):
    rows = {r.file_name: r for r in landed.landed_listing(spark, landing_dir).collect()}
    assert rows["otp_2024_01.zip"].members == ["readme.html", "On_Time_2024_1.CSV", "second.csv"]
    assert rows["otp_2024_02.zip"].members == ["notes.txt"]
    assert rows["otp_2024_03.zip"].members is None
    assert bytes(rows["otp_2024_03.zip"].magic) == b"PK\x03\x04"


def test_zip_lines_feed_the_archive_scan(spark, landing_dir):
    lines = landed.archive_lines_from_zips(spark, os.path.join(landing_dir, "*.zip"))
    got = sorted((r.source_path.rsplit("/", 1)[-1], r.line_no) for r in lines.collect())
    assert got == [("otp_2024_01.zip", 1), ("otp_2024_01.zip", 2), ("otp_2024_01.zip", 3)]
    typed = archives.coerce_flight_fields(lines).collect()
    assert len(typed) == 2 and typed[0].crs_dep_time == 851 and typed[0].fl_date == dt.date(2024, 1, 5)


def test_weather_files(spark):
    folder = tempfile.mkdtemp(prefix="run-")
    path = os.path.join(folder, "hubs_daily_2024.json")
    with open(path, "w") as fh:
        json.dump([{"airport_iata": "AAA", "daily": {"time": ["2024-01-01"]}}], fh)
    days = weather_json.unnest_weather_days(landed.read_weather_files(spark, path)).collect()
    assert [(d.airport_iata, d.weather_date) for d in days] == [("AAA", dt.date(2024, 1, 1))]
    with pytest.raises(PySparkException):
        landed.read_weather_files(spark, os.path.join(folder, "missing.json")).collect()
