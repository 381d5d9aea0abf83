"""Streams stopped and restarted on the same checkpoint end where one run would."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from flightdeck.plans.warehouse import Warehouse, month_row_counts
from flightdeck.schemas import FLIGHTS, LOAD_RUNS
from flightdeck.session import new_run_dir
from flightdeck.streaming import archive_ingest, carrier_reliability
from flightdeck.tables import Tables
from flightdeck import queries


def split_into_files(df, folder, parts):
    """Write ``df`` as ``parts`` parquet files landing one after another."""
    df = df.withColumn("_part", F.abs(F.xxhash64(*df.columns)) % parts)
    for i in range(parts):
        df.where(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(os.path.join(folder, f"batch={i}"))


def test_carrier_stream_restart_matches_batch(spark, sf001):
    t = Tables(spark, sf001)
    flights = t.flight_rows()
    staged_dir = tempfile.mkdtemp(prefix="run-")
    split_into_files(flights, staged_dir, 3)
    land = tempfile.mkdtemp(prefix="run-")
    run = new_run_dir(spark, "test-stream")
    weather = t.weather_daily()
    for i in range(3):
        # Files land one at a time; each run resumes from the same checkpoint.
        for name in os.listdir(os.path.join(staged_dir, f"batch={i}")):
            if name.endswith(".parquet"):
                os.link(os.path.join(staged_dir, f"batch={i}", name), os.path.join(land, f"{i}-{name}"))
        carrier_reliability.carrier_reliability_stream(spark, land, weather, f"{run}/mart", f"{run}/ck")
    streamed = carrier_reliability.read_mart(spark, f"{run}/mart")
    batch = queries.mart_carrier_reliability(spark, sf001)
    assert streamed.count() == batch.count()
    joined = streamed.alias("s").join(batch.alias("b"), ["carrier_code", "month_start"])
    assert joined.where(F.col("s.flight_count") != F.col("b.flight_count")).count() == 0
    assert joined.where(F.abs(F.col("s.cancel_rate") - F.col("b.cancel_rate")) > 1e-12).count() == 0


def test_archive_stream_restart_matches_single_run(spark, sf001):
    t = Tables(spark, sf001)
    lines_dir = tempfile.mkdtemp(prefix="run-")
    lines = t.archive_lines()
    paths = sorted(r.source_path for r in lines.select("source_path").distinct().collect())
    first, second = paths[: len(paths) // 2], paths[len(paths) // 2:]
    load_time = queries.replay_load_time(spark, sf001)

    def land(group, tag):
        staged = tempfile.mkdtemp(prefix="run-")
        lines.where(F.col("source_path").isin(group)).coalesce(2).write.mode("overwrite").parquet(staged)
        for name in os.listdir(staged):
            if name.endswith(".parquet"):
                os.link(os.path.join(staged, name), os.path.join(lines_dir, f"{tag}-{name}"))

    wh = Warehouse(spark, new_run_dir(spark, "test-ingest")).seed_from(
        flight_rows=t.flight_rows(), load_runs=t.load_runs())
    land(first, "a")
    archive_ingest.archive_ingest_stream(spark, lines_dir, t.landed_files, wh, f"{wh.root}/ck", load_time)
    land(second, "b")
    archive_ingest.archive_ingest_stream(spark, lines_dir, t.landed_files, wh, f"{wh.root}/ck", load_time)
    restarted = {(r.year, r.month): r.row_count for r in month_row_counts(wh.flights()).collect()}
    single = {(r.year, r.month): r.row_count for r in queries.stream_archive_ingest(spark, sf001).collect()}
    assert restarted == single


def test_weather_stream_applies_files_in_fetch_order(spark, sf001):
    t = Tables(spark, sf001)
    result = {(r.airport_iata, r.weather_date): r.loaded_at for r in queries.stream_weather_upsert(spark, sf001)
              .collect()}
    assert len(result) == len(set(result))
    payloads = t.weather_payloads().orderBy("fetched_at").collect()
    last_2024 = [p for p in payloads if p.year == 2024][-1]
    year_2024 = {k: v for k, v in result.items() if k[1].year == 2024}
    assert set(year_2024.values()) == {last_2024.fetched_at}


def test_newest_accepted_archive_wins(spark):
    header = ("FlightDate,Reporting_Airline,Flight_Number_Reporting_Airline,Origin,Dest,CRSDepTime,DepTime,"
              "DepDelay,TaxiOut,TaxiIn,CRSArrTime,ArrTime,ArrDelay,Cancelled,Diverted,CRSElapsedTime,"
              "ActualElapsedTime,AirTime,Distance,CarrierDelay,WeatherDelay,NASDelay,SecurityDelay,"
              "LateAircraftDelay,Year,Month")

    def line(day):
        return f"{day},AA,1,ATL,BOS,1,1,1,1,1,1,1,1,0,0,1,1,1,1,,,,,,2024,1"

    files = {
        "/a/otp_2024_01.zip": ([header, line("2024-01-02")], dt.datetime(2024, 2, 1)),
        "/b/otp_2024_01.zip": ([header, line("2024-01-02"), line("2024-01-03")], dt.datetime(2024, 2, 2)),
        "/c/otp_2024_01.zip": ([header, line("not a date")], dt.datetime(2024, 2, 3)),
    }
    rows = [(p, i + 1, text) for p, (lines, _) in files.items() for i, text in enumerate(lines)]
    lines_df = spark.createDataFrame(rows, archive_ingest.ARCHIVE_LINES)
    landed_df = spark.createDataFrame(
        [(p, p.rsplit("/", 1)[1], 5000, t, bytearray(b"PK\x03\x04"), ["x.csv"]) for p, (_, t) in files.items()],
        "path string, file_name string, length bigint, modified_at timestamp, magic binary, members array<string>")
    wh = Warehouse(spark, new_run_dir(spark, "test-newest")).seed_from(
        flight_rows=spark.createDataFrame([], FLIGHTS), load_runs=spark.createDataFrame([], LOAD_RUNS))
    archive_ingest.ingest_batch(wh, lines_df, 0, landed_df, dt.datetime(2024, 3, 1))
    counts = {(r.year, r.month): r.row_count for r in month_row_counts(wh.flights()).collect()}
    assert counts == {(2024, 1): 2}
    assert {r.source_file for r in wh.flights().collect()} == {"otp_2024_01.zip"}
    audited = [r.notes for r in wh.runs().collect()]
    assert audited == ["2024-01"]
    # Replaying the same batch, as after a failure, changes nothing.
    archive_ingest.ingest_batch(wh, lines_df, 0, landed_df, dt.datetime(2024, 3, 1))
    assert {(r.year, r.month): r.row_count for r in month_row_counts(wh.flights()).collect()} == counts


@pytest.mark.parametrize("listed_late", [False, True])
def test_split_archive_loads_whole(spark, listed_late):
    """Made-up archive of three flights whose lines arrive in two batches, its listing with the second one or the first."""
    header = ",".join(["FlightDate", "Reporting_Airline", "Flight_Number_Reporting_Airline", "Origin", "Dest", "CRSDepTime", "DepTime",
                       "DepDelay", "TaxiOut", "TaxiIn", "CRSArrTime", "ArrTime", "ArrDelay", "Cancelled", "Diverted", "CRSElapsedTime",
                       "ActualElapsedTime", "AirTime", "Distance", "CarrierDelay", "WeatherDelay", "NASDelay", "SecurityDelay",
                       "LateAircraftDelay", "Year", "Month"])
    path = "/a/otp_2024_01.zip"
    rows = [(path, 1, header)] + [(path, n + 1, f"2024-01-0{n},AA,{n},ATL,BOS,1,1,1,1,1,1,1,1,0,0,1,1,1,1,,,,,,2024,1") for n in (1, 2, 3)]
    listing = spark.createDataFrame([(path, "otp_2024_01.zip", 5000, dt.datetime(2024, 2, 1), bytearray(b"PK"), ["x.csv"])],
                                    "path string, file_name string, length bigint, modified_at timestamp, magic binary, members array<string>")
    wh = Warehouse(spark, new_run_dir(spark, "test-split")).seed_from(
        flight_rows=spark.createDataFrame([], FLIGHTS), load_runs=spark.createDataFrame([], LOAD_RUNS))
    for batch_id, (part, listed) in enumerate([(rows[2:], not listed_late), (rows[:2], True)]):
        batch = spark.createDataFrame(part, archive_ingest.ARCHIVE_LINES)
        archive_ingest.ingest_batch(wh, batch, batch_id, listing if listed else listing.limit(0), dt.datetime(2024, 3, 1))
    assert sorted(r.op_carrier_fl_num for r in wh.flights().collect()) == ["1", "2", "3"]


HEADER = ",".join(["FlightDate", "Reporting_Airline", "Flight_Number_Reporting_Airline", "Origin", "Dest", "CRSDepTime", "DepTime",
                   "DepDelay", "TaxiOut", "TaxiIn", "CRSArrTime", "ArrTime", "ArrDelay", "Cancelled", "Diverted", "CRSElapsedTime",
                   "ActualElapsedTime", "AirTime", "Distance", "CarrierDelay", "WeatherDelay", "NASDelay", "SecurityDelay",
                   "LateAircraftDelay", "Year", "Month"])
LISTING = "path string, file_name string, length bigint, modified_at timestamp, magic binary, members array<string>"


def archive_of(path, *days):
    """Lines of a made-up archive of January 2024, one flight a day."""
    return [(path, 1, HEADER)] + [(path, n, f"{day},AA,{n},ATL,BOS,1,1,1,1,1,1,1,1,0,0,1,1,1,1,,,,,,2024,1") for n, day in enumerate(days, 2)]


def listed(spark, *paths):
    return spark.createDataFrame([(p, p.rsplit("/", 1)[1], 5000, dt.datetime(2024, 2, n), bytearray(b"PK"), ["x.csv"]) for n, p in enumerate(paths, 1)], LISTING)


@pytest.mark.parametrize("older", [True, False])
def test_a_line_that_spoils_the_newest_archive_brings_back_what_was_before(spark, older):
    old, new = archive_of("/a/otp_2024_01.zip", "2024-01-02", "2024-01-03"), archive_of("/b/otp_2024_01.zip", "2024-01-04", "no date")
    stored = [{"fl_date": dt.date(2024, 1, 9), "year": 2024, "month": 1, "source_file": "stored", "op_unique_carrier": "AA", "origin": "A", "dest": "B"}]
    batches = [old, new[:2], new[2:]] if older else [new[:2], new[2:]]
    for split in (batches, [sum(batches, [])]):
        wh = Warehouse(spark, new_run_dir(spark, "test-spoilt")).seed_from(
            flight_rows=spark.createDataFrame([tuple(r.get(c) for c in FLIGHTS.names) for r in stored], FLIGHTS), load_runs=spark.createDataFrame([], LOAD_RUNS))
        for batch_id, part in enumerate(split):
            archive_ingest.ingest_batch(wh, spark.createDataFrame(part, archive_ingest.ARCHIVE_LINES), batch_id,
                                        listed(spark, old[0][0], new[0][0]), dt.datetime(2024, 3, 1))
        assert sorted(r.fl_date.day for r in wh.flights().collect()) == ([2, 3] if older else [9])


def test_a_late_listing_needs_no_new_lines(spark):
    lines_dir = os.path.join(tempfile.mkdtemp(prefix="run-"), "lines")
    spark.createDataFrame(archive_of("/a/otp_2024_01.zip", "2024-01-02"), archive_ingest.ARCHIVE_LINES).coalesce(1).write.parquet(lines_dir)
    wh = Warehouse(spark, new_run_dir(spark, "test-late")).seed_from(
        flight_rows=spark.createDataFrame([], FLIGHTS), load_runs=spark.createDataFrame([], LOAD_RUNS))
    for listing, rows in ((listed(spark, "/a/other.zip"), 0), (listed(spark, "/a/otp_2024_01.zip"), 1)):
        archive_ingest.archive_ingest_stream(spark, lines_dir, lambda: listing, wh, f"{wh.root}/ck", dt.datetime(2024, 3, 1))
        assert wh.flights().count() == rows


@pytest.mark.parametrize("query", [queries.stream_carrier_reliability, queries.stream_weather_upsert, queries.stream_archive_ingest])
def test_streams_read_a_folder_of_part_files(spark, sf0001, query):
    folder = tempfile.mkdtemp(prefix="run-")
    for name in os.listdir(sf0001):
        os.symlink(os.path.join(sf0001, name), os.path.join(folder, name)) if name not in ("flight_rows.parquet", "weather_payloads.parquet", "archive_lines.parquet") else (
            spark.read.parquet(os.path.join(sf0001, name)).repartition(3).write.parquet(os.path.join(folder, name)))

    def rows(tables_dir):
        return sorted(str([round(x, 6) if isinstance(x, float) else x for x in r]) for r in query(spark, tables_dir).collect())

    assert rows(folder) == rows(sf0001)
