"""Publication, incremental refresh, kept versions and the source gate (small tables made up for the test)."""

from __future__ import annotations

import datetime as dt

import pytest

from flightdeck.operators import marts, staging, star
from flightdeck.plans import history, incremental, publish
from flightdeck.plans.warehouse import Warehouse
from flightdeck.schemas import AIRPORTS, FLIGHTS, HUB_LIST, LOAD_RUNS, WEATHER_DAILY
from flightdeck.session import new_run_dir
from flightdeck.sources import landing

JANUARY, FEBRUARY, MARCH = dt.date(2024, 1, 1), dt.date(2024, 2, 1), dt.date(2024, 3, 1)


def flights(spark, rows):
    """Flights of (date, carrier, delay, load day)."""
    full = [{"fl_date": day, "year": 2020, "month": 7, "op_unique_carrier": carrier, "origin": " hub", "dest": "OUT", "arr_delay": delay,
             "cancelled": 0.0 if delay is not None else 1.0, "loaded_at": dt.datetime(2024, 5, load)} for day, carrier, delay, load in rows]
    return spark.createDataFrame([tuple(r.get(c) for c in FLIGHTS.names) for r in full], FLIGHTS)


def weather(spark, rows):
    """Weather of (date, precipitation, load day)."""
    return spark.createDataFrame([("HUB", day, None, None, rain, None, None, dt.datetime(2024, 5, load)) for day, rain, load in rows], WEATHER_DAILY)


def same(left, right) -> bool:
    return sorted(map(str, left.select(sorted(left.columns)).collect())) == sorted(map(str, right.select(sorted(right.columns)).collect()))


def files_of(wh, name, month):
    return set(wh.spark.read.parquet(f"{wh.analytics_path(name)}/month_start={month}").inputFiles())


def test_refresh_rebuilds_touched_months_only(spark):
    wh = Warehouse(spark, new_run_dir(spark, "refresh-test"))
    old = [(JANUARY, "AA", 5.0, 1), (JANUARY, "BB", 30.0, 1), (FEBRUARY, "AA", None, 1), (MARCH, "AA", 1.0, 1)]
    rain = [(JANUARY, 0.0, 1), (FEBRUARY, 0.0, 1)]
    assert incremental.refresh(wh, flights(spark, old), weather(spark, rain)) == [JANUARY, FEBRUARY, MARCH]
    assert incremental.refresh(wh, flights(spark, old), weather(spark, rain)) == []
    january, february = files_of(wh, "fact_flights", JANUARY), files_of(wh, "fact_flights", FEBRUARY)

    # A reload left no usable flight in March, and new weather touches February.
    new = flights(spark, [*old[:3], (MARCH, None, 1.0, 3)])
    later = weather(spark, [rain[0], (FEBRUARY, 50.0, 2)])
    assert incremental.refresh(wh, new, later) == [FEBRUARY, MARCH]
    assert files_of(wh, "fact_flights", JANUARY) == january and not files_of(wh, "fact_flights", FEBRUARY) & february

    fact = star.fact_flights(star.flights_enriched(staging.stage_flights(new), staging.stage_weather_daily(later)))
    assert same(incremental.read_months(wh, "fact_flights").drop("month_start"), fact)
    for mart in incremental.MARTS:
        assert same(incremental.read_months(wh, mart.__name__), mart(fact))
    assert incremental.refresh(wh, new, later) == []


def test_refresh_sees_each_source_by_its_own_load_times(spark):
    wh = Warehouse(spark, new_run_dir(spark, "refresh-test"))
    incremental.refresh(wh, flights(spark, [(JANUARY, "AA", 5.0, 1)]), weather(spark, [(JANUARY, 0.0, 20)]))
    late = flights(spark, [(JANUARY, "AA", 5.0, 1), (FEBRUARY, "AA", 5.0, 10)])
    assert incremental.refresh(wh, late, weather(spark, [(JANUARY, 0.0, 20)])) == [FEBRUARY]


def test_publication(spark):
    rows = [(JANUARY, "AA", 15.0, 1), (JANUARY, "AA", 15.0, 1), (JANUARY, " bb", 15.5, 1), (FEBRUARY, "AA", None, 1), (FEBRUARY, None, 1.0, 1)]
    tables = {
        "flights": flights(spark, rows),
        "weather_daily": weather(spark, [(JANUARY, 10.0, 1), (FEBRUARY, None, 1)]),
        "airports": spark.createDataFrame([("hub ", "Hub", None, None, 1.0, 2.0, True)], AIRPORTS),
        "ingestion_runs": spark.createDataFrame([(1, " BTS", dt.datetime(2024, 1, 1), None, "OK ", 3, None), (2, None, None, None, "ok", None, None)], LOAD_RUNS),
    }
    paths = {name: new_run_dir(spark, name) for name in tables}
    for name, table in tables.items():
        table.write.parquet(paths[name])
    seed = spark.createDataFrame([("AA", "Alpha")], "carrier_code string, carrier_name string")
    for _ in range(2):
        publish.publish_warehouse(spark, paths, seed)
        counts = {f"{r.schema_name}.{r.relation_name}": (r.kind, r.row_count) for r in publish.published_relations(spark).collect()}
    assert len(counts) == 14 and counts["staging.stg_flights"] == ("view", 4) and counts["analytics.fct_flights"] == ("table", 4)
    assert counts["analytics.dim_date"] == ("table", 32)

    reader, staged = spark.newSession(), staging.stage_flights(tables["flights"])
    enriched = star.flights_enriched(staged, staging.stage_weather_daily(tables["weather_daily"]))
    for name, expected in {"stg_flights": staged, "stg_weather_daily": staging.stage_weather_daily(tables["weather_daily"]),
                           "stg_airports": staging.stage_airports(tables["airports"]), "stg_ingestion_runs": staging.stage_load_runs(tables["ingestion_runs"]),
                           "int_flights_enriched": enriched}.items():
        found = reader.table(f"staging.{name}")
        assert found.dtypes == expected.dtypes and same(found, expected)
    assert same(reader.table("analytics.mart_airport_ops"), marts.mart_airport_ops(star.fact_flights(enriched)))


def test_views_equal_the_staging_functions_on_odd_tables(spark, odd):
    raw = {"flights": "flight_rows", "weather_daily": "weather_daily", "airports": "airports", "ingestion_runs": "load_runs"}
    publish.publish_warehouse(spark, {k: f"{odd}/{v}.parquet" for k, v in raw.items()}, spark.read.parquet(f"{odd}/carrier_seed.parquet"))
    expected = star.flights_enriched(staging.stage_flights(spark.read.parquet(f"{odd}/flight_rows.parquet")),
                                     staging.stage_weather_daily(spark.read.parquet(f"{odd}/weather_daily.parquet")))
    found = spark.newSession().table("staging.int_flights_enriched")
    assert found.exceptAll(expected).isEmpty() and expected.exceptAll(found).isEmpty()


def test_kept_versions(spark):
    table = history.History(spark, "numbers", ["k"], keep=2)
    for version in ([(1, "a", 1), (2, None, 1), (3, "c", 1)], [(1, "a", 2), (2, None, 2), (3, "c", 2), (4, "d", 2)], [(1, "a", 3), (2, "b", 3), (4, "d", 3)]):
        path = [*table.versions.values()][:1]
        table.write(spark.createDataFrame(version, "k int, v string, loaded_at int"))
    assert [tuple(r) for r in table.report().orderBy("version").collect()] == [("numbers", 1, 4, 1, 1), ("numbers", 2, 3, 0, 0)]
    assert table.read(1).count() == 4
    with pytest.raises(KeyError):
        table.read(0)
    assert path and path[0] not in table.versions.values()


def test_airport_history(spark):
    airports = spark.createDataFrame([("AAA", "old", None, None, 1.0, 1.0, False), ("BBB", "b", None, None, 1.0, 1.0, False)], AIRPORTS)
    hubs = spark.createDataFrame([(1, "AAA", "new", None, None, 1.0, 1.0), (2, "CCC", "c", None, None, 1.0, 1.0)], HUB_LIST)
    assert [tuple(r)[1:] for r in history.airport_history(airports, hubs).report().orderBy("version").collect()] == [(0, 2, 0, 1), (1, 3, 0, 0)]


def test_source_gate(spark):
    good, files = ["a.CSV"], []
    for path, size, members in (("/in/otp_2023_01.zip", 2000, good), ("/in/otp_2023_02.zip", 999, good), ("/in/otp_2024_13.zip", 2000, good),
                                ("/in/otp_2022_05.zip", 2000, None), ("/in/x/otp_2023_03.zip", 2000, good), ("/in/my_otp_2021_01.zip", 2000, good)):
        files.append((path, path.rsplit("/", 1)[-1], size, members))
    landed = spark.createDataFrame(files, "path string, file_name string, length bigint, members array<string>")
    payloads = spark.createDataFrame([(2022,), (2022,)], "year int")
    gate = {(r.folder, r.year): tuple(r)[2:] for r in landing.landed_source_gate(landed, payloads).collect()}
    assert gate == {("/in", 2023): (1, False, True, False), ("/in", 2022): (0, True, False, False), ("/in/x", 2023): (1, False, True, False)}
    landing.require_sources(landed, payloads, "/in/", 2023)
    for folder, year, need in (("/in", 2023, True), ("/in", 2022, False), ("/in", 2024, False)):
        with pytest.raises(landing.SourcesMissing):
            landing.require_sources(landed, payloads, folder, year, need)
