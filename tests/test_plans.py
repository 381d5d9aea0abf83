"""Loads, upserts and the warehouse build on small rows built here."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from flightdeck.operators.quality import ConstraintViolation
from flightdeck.plans import build, loads, upserts
from flightdeck.plans.warehouse import Warehouse, month_row_counts
from flightdeck.schemas import AIRPORTS, FLIGHTS, HUB_LIST, LOAD_RUNS, WEATHER_DAILY
from flightdeck.session import new_run_dir

T0 = dt.datetime(2024, 1, 1, 0, 0, 0)
T1 = dt.datetime(2024, 6, 1, 0, 0, 0)
CAMEL = ("FlightDate,Reporting_Airline,Flight_Number_Reporting_Airline,Origin,Dest,CRSDepTime,DepTime,DepDelay,"
         "TaxiOut,TaxiIn,CRSArrTime,ArrTime,ArrDelay,Cancelled,Diverted,CRSElapsedTime,ActualElapsedTime,AirTime,"
         "Distance,CarrierDelay,WeatherDelay,NASDelay,SecurityDelay,LateAircraftDelay,Year,Month")


def flight(day, year, month, carrier="AA"):
    base = {f.name: None for f in FLIGHTS.fields}
    base.update(fl_date=day, year=year, month=month, op_unique_carrier=carrier, origin="AAA", dest="BBB",
                cancelled=0.0, source_file=f"otp_{year}_{month:02d}.zip" if month else None, loaded_at=T0)
    return tuple(base[f.name] for f in FLIGHTS.fields)


def counts(wh):
    return {(r.year, r.month): (r.row_count, r.max_loaded_at) for r in month_row_counts(wh.flights()).collect()}


@pytest.fixture
def wh(spark):
    return Warehouse(spark, new_run_dir(spark, "test"))


def test_month_overwrite_replaces_only_its_month(spark, wh):
    stored = [flight(dt.date(2024, 1, 5), 2024, 1), flight(dt.date(2024, 1, 6), 2024, 1),
              flight(dt.date(2024, 2, 5), 2024, 2)]
    wh.seed_from(flight_rows=spark.createDataFrame(stored, FLIGHTS))
    batch = spark.createDataFrame([flight(dt.date(2024, 1, 9), 2024, 1), flight(dt.date(2024, 1, 9), 2024, 1),
                                   flight(dt.date(2024, 1, 31), 2024, 2)], FLIGHTS)
    loads.month_overwrite(wh, batch, 2024, 1, T1)
    first = counts(wh)
    assert first[(2024, 1)] == (2, T1)  # the row labelled February is rejected
    assert first[(2024, 2)] == (1, T0)
    loads.month_overwrite(wh, batch, 2024, 1, T1)
    assert counts(wh) == first
    loads.month_overwrite(wh, spark.createDataFrame([], FLIGHTS), 2024, 2, T1)
    assert (2024, 2) not in counts(wh)


def test_weather_upsert_last_row_wins_and_year_is_replaced(spark):
    existing = spark.createDataFrame([
        ("AAA", dt.date(2023, 12, 31), 1.0, 0.0, 0.0, 0.0, 1, T0),
        ("AAA", dt.date(2024, 1, 1), 1.0, 0.0, 0.0, 0.0, 1, T0),
        ("ZZZ", dt.date(2024, 3, 1), 1.0, 0.0, 0.0, 0.0, 1, T0),
        ("AAA", dt.date(2025, 1, 1), 1.0, 0.0, 0.0, 0.0, 1, T0),
    ], WEATHER_DAILY)
    incoming = spark.createDataFrame([
        ("f", 0, 0, "AAA", dt.date(2024, 1, 1), 5.0, 0.0, 1.0, 1.0, 2),
        ("f", 1, 0, "AAA", dt.date(2024, 1, 1), 7.0, 0.0, 1.0, 1.0, 3),
        ("f", 1, 1, "AAA", dt.date(2025, 1, 1), 9.0, 0.0, 1.0, 1.0, 4),
    ], "path string, block_pos int, day_pos int, airport_iata string, weather_date date, temp_max_c double,"
       " temp_min_c double, precip_mm double, wind_max_kmh double, weather_code int")
    out = {(r.airport_iata, r.weather_date): r for r in
           upserts.weather_year_upsert(existing, incoming, 2024, T1).collect()}
    assert set(out) == {("AAA", dt.date(2023, 12, 31)), ("AAA", dt.date(2024, 1, 1)), ("AAA", dt.date(2025, 1, 1))}
    assert out[("AAA", dt.date(2024, 1, 1))].temp_max_c == 7.0
    assert out[("AAA", dt.date(2025, 1, 1))].temp_max_c == 9.0 and out[("AAA", dt.date(2025, 1, 1))].loaded_at == T1
    assert out[("AAA", dt.date(2023, 12, 31))].loaded_at == T0


def test_hub_upsert(spark):
    airports = spark.createDataFrame([("AAA", "Old", None, None, 1.0, 1.0, False),
                                      ("QQQ", "Regional", "C", "S", 2.0, 2.0, False),
                                      (" aaa", "Padded", None, None, 1.0, 1.0, True)], AIRPORTS)
    hubs = spark.createDataFrame([(1, "AAA", "First", "C", None, 3.0, 3.0),
                                  (2, "AAA", "Second", "C", "S", 4.0, 4.0),
                                  (3, "BBB", "New", None, None, 5.0, 5.0)], HUB_LIST)
    out = {r.iata_code: r for r in upserts.hub_airport_upsert(airports, hubs).collect()}
    assert set(out) == {"AAA", "QQQ", " aaa", "BBB"}
    assert (out["AAA"].airport_name, out["AAA"].latitude, out["AAA"].is_hub) == ("Second", 4.0, True)
    assert out["QQQ"].is_hub is False and out[" aaa"].airport_name == "Padded"


def test_load_audit_rows(spark):
    flights = spark.createDataFrame([flight(dt.date(2024, 2, 1), 2024, 2), flight(dt.date(2024, 1, 1), 2024, 1),
                                     flight(dt.date(2024, 1, 1), 2024, 1), flight(dt.date(2024, 1, 1), None, None)],
                                    FLIGHTS)
    rows = loads.load_audit_rows(flights, 8, T1).orderBy("run_id").collect()
    assert [(r.run_id, r.notes, r.row_count, r.status) for r in rows] == [(8, "2024-01", 2, "ok"),
                                                                         (9, "2024-02", 1, "ok")]


def landed(spark, paths):
    return spark.createDataFrame(
        [(p, p.rsplit("/", 1)[1], 5000, T0, bytearray(b"PK\x03\x04"), ["data.csv"]) for p in paths],
        "path string, file_name string, length bigint, modified_at timestamp, magic binary, members array<string>")


def lines_df(spark, files):
    rows = [(path, i + 1, line) for path, lines in files.items() for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, "source_path string, line_no int, line string")


def row(day, carrier="AA", origin="ATL"):
    return f"{day},{carrier},1,{origin},BOS,1,1,1,1,1,1,1,1,0,0,1,1,1,1,,,,,,2024,1"


def test_load_flights_year_and_rerun(spark, wh):
    wh.seed_from(flight_rows=spark.createDataFrame([flight(dt.date(2024, 3, 3), 2024, 3),
                                                    flight(dt.date(2024, 1, 3), 2024, 1)], FLIGHTS),
                 load_runs=spark.createDataFrame([], LOAD_RUNS))
    files = {
        "/l/otp_2024_01.zip": [CAMEL, row("2024-01-05"), row("2024-01-05"), row("2024-02-01")],
        "/l/otp_2024_02.zip": [CAMEL, row("2024-02-05"), row("2024-02-06", origin="")],
        "/l/otp_2024_04.zip": [CAMEL, row("2024-04-05"), row("junk")],
    }
    lf = landed(spark, list(files))
    lines = lines_df(spark, files)
    out = {r.month: r for r in loads.load_flights_year(spark, wh, lf, lines, "/l", 2024, T1).collect()}
    assert (out[1].status, out[1].rows_loaded, out[1].rows_dropped) == ("loaded", 2, 1)
    assert out[2].status == "rejected" and out[4].status == "rejected" and out[3].status == "not_ready"
    c = counts(wh)
    assert c[(2024, 1)] == (2, T1) and c[(2024, 3)] == (1, T0) and (2024, 2) not in c
    runs = wh.runs().collect()
    assert [(r.notes, r.row_count) for r in runs] == [("2024-01", 2)]
    loads.load_flights_year(spark, wh, lf, lines, "/l", 2024, T1)
    assert counts(wh) == c
    with pytest.raises(loads.NoReadyMonth):
        loads.load_flights_year(spark, wh, lf, lines, "/l", 2023, T1)


def test_weather_load_rejects_broken_keys(spark, wh):
    import json
    # Invented weather file whose two blocks give the same hub under different spellings.
    body = json.dumps([{"airport_iata": "AAA", "daily": {"time": ["2024-01-01"]}},
                       {"airport_iata": " aaa", "daily": {"time": ["2024-01-01"]}}])
    payloads = spark.createDataFrame([("/w/f.json", 2024, T1, body)],
                                     "path string, year int, fetched_at timestamp, body string")
    hubs = spark.createDataFrame([(1, "AAA", "A", None, None, 1.0, 1.0)], HUB_LIST)
    wh.seed_from(weather=spark.createDataFrame([("AAA", dt.date(2023, 1, 1), 1.0, 0.0, 0.0, 0.0, 1, T0)],
                                               WEATHER_DAILY),
                 load_runs=spark.createDataFrame([], LOAD_RUNS))
    with pytest.raises(ConstraintViolation):
        loads.load_weather_year(spark, wh, hubs, payloads, "/w/f.json", 2024, T1)
    assert wh.weather().count() == 1 and wh.runs().count() == 0
    with pytest.raises(loads.MissingPayload):
        loads.load_weather_year(spark, wh, hubs, payloads, "/w/missing.json", 2024, T1)


def test_build_gate_and_report(spark, wh):
    wh.seed_from(flight_rows=spark.createDataFrame([flight(dt.date(2024, 1, 5), 2024, 1)], FLIGHTS),
                 weather=spark.createDataFrame([("AAA", dt.date(2024, 1, 5), 1.0, 0.0, 0.0, 0.0, 1, T0)],
                                               WEATHER_DAILY),
                 airports=spark.createDataFrame([("AAA", "A", None, None, 1.0, 1.0, True),
                                                 ("BBB", "B", None, None, 1.0, 1.0, True)], AIRPORTS),
                 load_runs=spark.createDataFrame([(1, "bts_flights", T0, T0, "ok", 1, "2024-01")], LOAD_RUNS))
    seed = spark.createDataFrame([("AA", "Alpha")], "carrier_code string, carrier_name string")
    with pytest.raises(build.FreshnessGateFailed):
        build.build_warehouse(spark, wh, seed, T0 + dt.timedelta(days=8))
    report = build.build_warehouse(spark, wh, seed, T0 + dt.timedelta(hours=1)).collect()
    assert len(report) == 33
    assert all(r.status == "pass" for r in report), [r for r in report if r.status != "pass"]
    assert spark.read.parquet(wh.analytics_path("mart_carrier_reliability")).count() == 1
    assert spark.sql("SELECT flight_count FROM mart_carrier_reliability").first()[0] == 1
    assert spark.sql("SELECT count(*) FROM stage_flights").first()[0] == 1


def test_fixture_full_refresh(spark, wh):
    wh.seed_from(airports=spark.createDataFrame([("QQQ", "Regional", None, None, 1.0, 1.0, False)], AIRPORTS),
                 load_runs=spark.createDataFrame([(7, "bts_flights", T0, T0, "ok", 3, "2023-01")], LOAD_RUNS))
    flights = spark.createDataFrame([flight(dt.date(2024, 1, 5), 2024, 1)] * 3, FLIGHTS)
    weather = spark.createDataFrame([("AAA", dt.date(2024, 1, 5), 1.0, 0.0, 0.0, 0.0, 1, T0)], WEATHER_DAILY)
    hubs = spark.createDataFrame([(1, "AAA", "Alpha", None, None, 1.0, 1.0)], HUB_LIST)
    runs = loads.fixture_full_refresh(spark, wh, flights, weather, hubs, T1).orderBy("run_id").collect()
    assert [(r.run_id, r.source_name, r.row_count, r.notes, r.started_at) for r in runs] == [
        (1, "bts_flights", 3, None, T1), (2, "weather_daily", 1, None, T1)]
    assert wh.flights().where(F.col("loaded_at") == T1).count() == 3
    assert {r.iata_code: r.is_hub for r in wh.airports().collect()} == {"QQQ": False, "AAA": True}


def test_daily_chain_retries_a_failing_step(spark, wh, monkeypatch):
    from flightdeck.plans import daily

    calls = {"n": 0}

    def flaky_weather(*args, **kwargs):
        calls["n"] += 1
        if calls["n"] == 1:
            raise RuntimeError("weather service hiccup")
        return None

    monkeypatch.setattr(loads, "load_weather_year", flaky_weather)
    monkeypatch.setattr(build, "build_warehouse", lambda *a, **k: spark.createDataFrame([], build.REPORT_SCHEMA))
    files = {"/l/otp_2024_01.zip": [CAMEL, row("2024-01-05")]}
    wh.seed_from(flight_rows=spark.createDataFrame([], FLIGHTS), load_runs=spark.createDataFrame([], LOAD_RUNS))
    log = daily.daily_refresh_run(spark, wh, landed(spark, list(files)), lines_df(spark, files),
                                  spark.createDataFrame([], "path string, year int, fetched_at timestamp, body string"),
                                  spark.createDataFrame([], HUB_LIST),
                                  spark.createDataFrame([], "carrier_code string, carrier_name string"),
                                  2024, "/w/none.json", T1, retries=2).collect()
    steps = [(r.step, r.attempt, r.status) for r in log]
    assert steps == [("check_landed_files", 1, "ok"), ("load_flights", 1, "ok"), ("load_weather", 1, "error"),
                     ("load_weather", 2, "ok"), ("build_warehouse", 1, "ok")]


def test_daily_chain_raises_when_a_step_fails_for_good(spark, wh, monkeypatch):
    from flightdeck.plans import daily

    long_text = "down " * 200
    monkeypatch.setattr(loads, "load_weather_year", lambda *a, **k: (_ for _ in ()).throw(RuntimeError(long_text)))
    files = {"/l/otp_2024_01.zip": [CAMEL, row("2024-01-05")]}
    wh.seed_from(flight_rows=spark.createDataFrame([], FLIGHTS), load_runs=spark.createDataFrame([], LOAD_RUNS))
    payloads = spark.createDataFrame([], "path string, year int, fetched_at timestamp, body string")
    arguments = (spark, wh, landed(spark, list(files)), lines_df(spark, files), payloads, spark.createDataFrame([], HUB_LIST),
                 spark.createDataFrame([], "carrier_code string, carrier_name string"), 2024, "/w/none.json", T1)
    with pytest.raises(daily.StepFailed) as failed:
        daily.daily_refresh_run(*arguments, retries=1)
    assert [(step, attempt, status) for step, attempt, status, _ in failed.value.log[-2:]] == [("load_weather", 1, "error"), ("load_weather", 2, "error")]
    assert long_text in failed.value.log[-1][3]
    with pytest.raises(daily.StepFailed) as failed:
        daily.daily_refresh_run(*arguments, retries=1, require_weather=True)
    assert [step[:3] for step in failed.value.log] == [("check_landed_files", 1, "error")]


def test_month_has_few_files_however_many_tasks_write(spark, wh):
    rows = [flight(dt.date(2024, m, d), 2024, m) for m in (1, 2) for d in range(1, 21)]
    wh.seed_flights(spark.createDataFrame(rows, FLIGHTS).repartition(20))
    assert wh.flights().select(F.input_file_name()).distinct().count() <= 4


def test_failed_month_write_keeps_the_old_month(spark, wh):
    stored = [flight(dt.date(2024, 1, 5), 2024, 1), flight(dt.date(2024, 1, 6), 2024, 1)]
    wh.seed_from(flight_rows=spark.createDataFrame(stored, FLIGHTS))
    before = counts(wh)
    # A batch whose values fail while the write runs, standing in for a job that dies mid-write.
    batch = spark.createDataFrame([flight(dt.date(2024, 1, 9), 2024, 1)], FLIGHTS).withColumn(
        "dep_delay", F.raise_error(F.lit("write failed")).cast("double"))
    with pytest.raises(Exception):
        wh.write_month(batch, 2024, 1)
    assert counts(wh) == before


def test_failed_weather_version_keeps_the_current_one(spark, wh):
    current = spark.createDataFrame([("AAA", dt.date(2024, 1, 1), 1.0, 0.0, 0.0, 0.0, 1, T0)], WEATHER_DAILY)
    wh.write_weather(current)
    # A version whose values fail while it is written, standing in for a job that dies mid-write.
    broken = current.withColumn("precip_mm", F.raise_error(F.lit("write failed")).cast("double"))
    with pytest.raises(Exception):
        wh.write_weather(broken)
    assert [(r.airport_iata, r.precip_mm) for r in wh.weather().collect()] == [("AAA", 0.0)]
    wh.write_weather(current.withColumn("precip_mm", F.lit(2.0)))
    assert [r.precip_mm for r in wh.weather().collect()] == [2.0]
