"""Named queries over a folder of stored tables.

Each function takes ``(spark, tables_dir)`` and reads the tables it needs
from ``<tables_dir>/<name>.parquet``.  Model, report, check and analytics
queries return lazy DataFrames.  Jobs (loads, upserts, the build, the
streams) first copy the tables they change into a fresh warehouse under the
session's checkpoint folder, run there, and return their result.
Parameters that a caller would normally pass (a month, ``k``, a clock)
default to values derived from the data, so every query runs over the whole
tables as stored.
"""

from __future__ import annotations

import datetime
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightdeck.functions import in_month
from flightdeck.operators import analytics, marts, models, network, quality, reliability, reports, sketches, staging, star
from flightdeck.plans import build, daily, history, incremental, loads, publish, upserts
from flightdeck.plans.warehouse import ReadOnlySources, Warehouse, month_row_counts
from flightdeck.session import new_run_dir
from flightdeck.sources import archives, landing, records, seeds, weather_json
from flightdeck.streaming import archive_ingest, carrier_reliability, weather_upsert
from flightdeck.tables import Tables


class Model:
    """Lazily built staging and star relations over one folder of tables."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.tables = Tables(spark, tables_dir)

    def staged_flights(self) -> DataFrame:
        return staging.stage_flights(self.tables.flight_rows())

    def staged_weather(self) -> DataFrame:
        return staging.stage_weather_daily(self.tables.weather_daily())

    def staged_airports(self) -> DataFrame:
        return staging.stage_airports(self.tables.airports())

    def staged_runs(self) -> DataFrame:
        return staging.stage_load_runs(self.tables.load_runs())

    def enriched(self) -> DataFrame:
        return star.flights_enriched(self.staged_flights(), self.staged_weather())

    def fact(self) -> DataFrame:
        return star.fact_flights(self.enriched())


# Staging


def stage_flights(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Model(spark, tables_dir).staged_flights()


def stage_weather_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Model(spark, tables_dir).staged_weather()


def stage_airports(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Model(spark, tables_dir).staged_airports()


def stage_load_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Model(spark, tables_dir).staged_runs()


# Star schema


def flights_enriched(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Model(spark, tables_dir).enriched()


def fact_flights(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Model(spark, tables_dir).fact()


def seen_airports(spark: SparkSession, tables_dir: str) -> DataFrame:
    return star.seen_airports(Model(spark, tables_dir).staged_flights())


def dim_carrier(spark: SparkSession, tables_dir: str) -> DataFrame:
    m = Model(spark, tables_dir)
    return star.dim_carrier(m.staged_flights(), m.tables.carrier_seed())


def dim_airport(spark: SparkSession, tables_dir: str) -> DataFrame:
    m = Model(spark, tables_dir)
    return star.dim_airport(m.staged_flights(), m.staged_airports())


def dim_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    return star.dim_date(Model(spark, tables_dir).staged_flights())


# Marts


def mart_carrier_reliability(spark: SparkSession, tables_dir: str) -> DataFrame:
    return marts.mart_carrier_reliability(Model(spark, tables_dir).fact())


def mart_airport_ops(spark: SparkSession, tables_dir: str) -> DataFrame:
    return marts.mart_airport_ops(Model(spark, tables_dir).fact())


def mart_weather_impact(spark: SparkSession, tables_dir: str) -> DataFrame:
    return marts.mart_weather_impact(Model(spark, tables_dir).fact())


def mart_route_performance(spark: SparkSession, tables_dir: str) -> DataFrame:
    return marts.mart_route_performance(Model(spark, tables_dir).fact())


# Reports


def _latest_month(df: DataFrame, column: str = "month_start") -> str | None:
    """The latest month in a (small) aggregate, as ISO text; one scalar to the driver."""
    row = df.agg(F.max(column).alias("m")).first()
    return None if row is None or row["m"] is None else row["m"].isoformat()


def recent_runs(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    return reports.recent_runs(Tables(spark, tables_dir).load_runs(), n)


def carrier_ranking(spark: SparkSession, tables_dir: str, month: str | None = None) -> DataFrame:
    return reports.carrier_ranking(mart_carrier_reliability(spark, tables_dir), month)


def weather_delay_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.weather_delay_summary(Model(spark, tables_dir).fact())


def top_delay_airports(spark: SparkSession, tables_dir: str, month: str | None = None,
                       k: int = 10) -> DataFrame:
    """Top-k departure-delay origins; ``month`` defaults to the latest flown month."""
    m = Model(spark, tables_dir)
    if month is None:
        month = _latest_month(m.staged_flights().select(F.trunc("fl_date", "month").alias("month_start")))
    return reports.top_delay_airports(marts.mart_airport_ops(m.fact().where(in_month("fl_date", month))), month, k)


def busiest_routes(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    return reports.busiest_routes(mart_route_performance(spark, tables_dir), k)


def carrier_monthly_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.carrier_monthly_rank(mart_carrier_reliability(spark, tables_dir))


def on_time_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.on_time_trend(mart_carrier_reliability(spark, tables_dir))


# Data tests and data-quality reports

DEFAULT_NOT_NULL_COLUMNS = ["fl_date", "op_unique_carrier", "origin", "dest"]


def check_not_null(spark: SparkSession, tables_dir: str, relation: str = "flight_rows",
                   columns: list[str] | None = None) -> DataFrame:
    df = Tables(spark, tables_dir).read(relation)
    return quality.check_not_null(df, columns or DEFAULT_NOT_NULL_COLUMNS)


def check_unique(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repeated normalised airport codes in the stored airport list."""
    return quality.check_unique(Model(spark, tables_dir).staged_airports(), "iata_code")


def check_relationships(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged flight carriers and airports without a row in the seed or airport list."""
    m = Model(spark, tables_dir)
    flights = m.staged_flights()
    airports = m.staged_airports()
    carriers = m.tables.carrier_seed()
    return quality.check_relationships(flights, {"op_unique_carrier": (carriers, "carrier_code"), "origin": (airports, "iata_code"), "dest": (airports, "iata_code")})


def check_accepted_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.check_accepted_values(Model(spark, tables_dir).staged_runs(), "status", ["ok", "error"])


def latest_load_time(spark: SparkSession, tables_dir: str) -> datetime.datetime:
    """The most recent ``loaded_at`` across flights and weather: the data's own clock."""
    t = Tables(spark, tables_dir)
    a = t.flight_rows().agg(F.max("loaded_at").alias("m")).first()["m"]
    b = t.weather_daily().agg(F.max("loaded_at").alias("m")).first()["m"]
    return max(x for x in (a, b) if x is not None)


def source_freshness(spark: SparkSession, tables_dir: str,
                     as_of: datetime.datetime | None = None) -> DataFrame:
    """Freshness of flights and weather; ``as_of`` defaults to the latest load seen."""
    t = Tables(spark, tables_dir)
    when = as_of or latest_load_time(spark, tables_dir)
    return quality.source_freshness({"flights": t.flight_rows(), "weather": t.weather_daily()}, when)


def raw_constraints(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return quality.raw_constraints(t.flight_rows(), t.weather_daily(), t.airports(), t.load_runs())


def weather_key_collisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    m = Model(spark, tables_dir)
    return quality.weather_key_collisions(m.tables.weather_daily(), m.staged_flights())


def duplicate_flight_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.duplicate_flight_rows(Tables(spark, tables_dir).flight_rows())


def mislabelled_month_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.mislabelled_month_rows(Tables(spark, tables_dir).flight_rows())


def load_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    m = Model(spark, tables_dir)
    return quality.load_reconciliation(m.staged_runs(), m.tables.flight_rows())


def stale_and_failed_loads(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.stale_and_failed_loads(Model(spark, tables_dir).staged_runs())


# Analytics


def hourly_departure_delay(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.hourly_departure_delay(Model(spark, tables_dir).staged_flights())


def delay_cause_breakdown(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.delay_cause_breakdown(Model(spark, tables_dir).fact())


def weather_uplift_by_carrier(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.weather_uplift_by_carrier(Model(spark, tables_dir).fact())


def weather_coverage_by_origin(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.weather_coverage_by_origin(Model(spark, tables_dir).fact())


def weather_gap_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    m = Model(spark, tables_dir)
    return analytics.weather_gap_report(m.staged_airports(), m.staged_weather(), m.staged_flights())


def hub_vs_regional_performance(spark: SparkSession, tables_dir: str) -> DataFrame:
    m = Model(spark, tables_dir)
    return analytics.hub_vs_regional_performance(m.fact(), star.dim_airport(m.staged_flights(), m.staged_airports()))


def cancellation_by_weather(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.cancellation_by_weather(Model(spark, tables_dir).fact())


def airport_day_weather_ops(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.airport_day_weather_ops(Model(spark, tables_dir).fact())


def route_carrier_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.route_carrier_share(Model(spark, tables_dir).staged_flights())


def diversion_by_route(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.diversion_by_route(Model(spark, tables_dir).fact())


def taxi_times_by_airport(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.taxi_times_by_airport(Model(spark, tables_dir).staged_flights())


# Bounded-error summaries, network and models


def approx_delay_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sketches.approx_delay_quantiles(Model(spark, tables_dir).staged_flights())


def approx_distinct_routes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sketches.approx_distinct_routes(Model(spark, tables_dir).staged_flights())


def approx_heavy_routes(spark: SparkSession, tables_dir: str, phi: float = 0.001) -> DataFrame:
    return sketches.approx_heavy_routes(Model(spark, tables_dir).staged_flights(), phi)


def route_reachability(spark: SparkSession, tables_dir: str, month: str | None = None,
                       k: int = 3) -> DataFrame:
    """Airports reachable from each hub; ``month`` defaults to the latest flown month."""
    m = Model(spark, tables_dir)
    flights = m.staged_flights()
    if month is None:
        month = _latest_month(flights.select(F.trunc("fl_date", "month").alias("month_start")))
    hubs = m.staged_airports().where(F.col("is_hub")).select("iata_code")
    return network.route_reachability(network.route_edges(flights, month), hubs, k)


def weather_delay_regression(spark: SparkSession, tables_dir: str) -> DataFrame:
    return models.weather_delay_regression(Model(spark, tables_dir).fact())


def on_time_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Held-out flights with the probability that they arrive on time, by a model learned from the others."""
    train, held_out = models.split_flights(models.on_time_flights(Model(spark, tables_dir).fact()))
    return models.predict_on_time(models.learn_on_time(train), held_out)


def airport_disruption_episodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    m = Model(spark, tables_dir)
    return reliability.airport_disruption_episodes(m.staged_flights(), m.staged_weather())


def like_for_like_carrier_reliability(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reliability.like_for_like_carrier_reliability(Model(spark, tables_dir).fact())


# Sources


def zip_csv_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records of the landed monthly archives; those without any go to a quarantine table with the reason."""
    return _records_of(spark, tables_dir, records.zip_csv_scan, "archives")


def csv_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed records of the landed CSV extracts; refused files go to a quarantine table with the reason."""
    return _records_of(spark, tables_dir, records.csv_scan, "extracts")


def _records_of(spark: SparkSession, tables_dir: str, scan: Callable[[DataFrame, str], tuple[DataFrame, DataFrame]], name: str) -> DataFrame:
    wh = _fresh_warehouse(spark, name)
    found, refused = scan(Tables(spark, tables_dir).file_contents(), wh.staging_path(name))
    refused.write.parquet(wh.quarantine_path(name))
    return found


def landed_source_gate(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return landing.landed_source_gate(t.landed_files(), t.weather_payloads())


def source_manifest(spark: SparkSession, tables_dir: str, year: int | None = None) -> DataFrame:
    """Readiness per landing folder and month; ``year`` defaults to the latest archive year."""
    landed = Tables(spark, tables_dir).landed_files()
    if year is None:
        year = latest_archive_year(landed)
    return landing.source_manifest(landed, year)


def latest_archive_year(landed: DataFrame) -> int:
    """The latest year named by an ``otp_YYYY_MM.zip`` file in the listing."""
    y = F.regexp_extract("file_name", r"^otp_([0-9]{4})_[0-9]{2}\.zip$", 1)
    row = landed.where(y != "").agg(F.max(y.cast("int")).alias("y")).first()
    if row is None or row["y"] is None:
        raise ValueError("no monthly archive names in the landing listing")
    return int(row["y"])


def resolve_header_aliases(spark: SparkSession, tables_dir: str) -> DataFrame:
    return archives.resolve_header_aliases(Tables(spark, tables_dir).archive_lines())


def archive_csv_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    return archives.archive_csv_scan(Tables(spark, tables_dir).archive_lines())


def coerce_flight_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    return archives.coerce_flight_fields(Tables(spark, tables_dir).archive_lines())


def weather_json_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    return weather_json.weather_json_scan(Tables(spark, tables_dir).weather_payloads())


def unnest_weather_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    return weather_json.unnest_weather_days(Tables(spark, tables_dir).weather_payloads())


def seed_lookups(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return seeds.seed_lookups(t.carrier_seed(), t.hub_list())


# Loads and warehouse jobs.  Each runs in a fresh warehouse under the
# session's checkpoint folder, started from the stored tables.


def replay_load_time(spark: SparkSession, tables_dir: str) -> datetime.datetime:
    """Load time for replayed jobs: one day after the latest load in the tables."""
    return latest_load_time(spark, tables_dir) + datetime.timedelta(days=1)


def _fresh_warehouse(spark: SparkSession, label: str) -> Warehouse:
    return Warehouse(spark, new_run_dir(spark, label))


def quarantine_bad_archive_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Faulty archive lines, written to their own table and read back."""
    wh = _fresh_warehouse(spark, "quarantine")
    rows = archives.quarantine_bad_archive_rows(Tables(spark, tables_dir).archive_lines())
    path = wh.quarantine_path("archive_lines")
    rows.write.parquet(path)
    return spark.read.parquet(path)


def fact_flights_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The flight fact written as a table partitioned by year and month, read back."""
    wh = _fresh_warehouse(spark, "fact")
    fact = Model(spark, tables_dir).fact()
    path = wh.analytics_path("fact_flights")
    fact.hint("rebalance", "year", "month").write.partitionBy("year", "month").parquet(path)
    return spark.read.parquet(path).select(*fact.columns)


def hub_airport_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return upserts.hub_airport_upsert(t.airports(), t.hub_list())


def latest_payload(payloads: DataFrame) -> tuple[str, int]:
    """Path and year of the most recently fetched weather file (ties by path)."""
    row = payloads.select("path", "year", "fetched_at").orderBy(
        F.col("fetched_at").desc(), F.col("path").desc()).first()
    if row is None:
        raise loads.MissingPayload("no weather payloads")
    return row["path"], int(row["year"])


def weather_year_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge the latest fetched weather file into the stored weather."""
    t = Tables(spark, tables_dir)
    payloads = t.weather_payloads()
    path, year = latest_payload(payloads)
    incoming = weather_json.unnest_weather_days(payloads.where(F.col("path") == path))
    return upserts.weather_year_upsert(t.weather_daily(), incoming, year, replay_load_time(spark, tables_dir))


def load_audit_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Audit rows for every stored month, appended to a copy of the audit log."""
    t = Tables(spark, tables_dir)
    wh = _fresh_warehouse(spark, "audit").seed_from(load_runs=t.load_runs())
    first = wh.max_run_id() + 1
    rows = loads.load_audit_rows(t.flight_rows(), first, replay_load_time(spark, tables_dir))
    wh.append_runs(rows)
    return wh.runs().where(F.col("run_id") >= first)


def first_landing_folder(landed: DataFrame) -> str:
    row = landed.select(landing.folder_of("path").alias("folder")).agg(F.min("folder").alias("f")).first()
    return row["f"]


def load_flights_year(spark: SparkSession, tables_dir: str, folder: str | None = None,
                      year: int | None = None) -> DataFrame:
    """Load one landing folder's year into a copy of the flights table."""
    t = Tables(spark, tables_dir)
    landed = t.landed_files()
    folder = folder or first_landing_folder(landed)
    year = year or latest_archive_year(landed)
    wh = _fresh_warehouse(spark, "flights-load").seed_from(flight_rows=t.flight_rows(), load_runs=t.load_runs())
    return loads.load_flights_year(spark, wh, landed, t.archive_lines(), folder, year,
                                   replay_load_time(spark, tables_dir))


def load_weather_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Upsert hubs and load the latest fetched weather file into a copy of the weather table."""
    t = Tables(spark, tables_dir)
    payloads = t.weather_payloads()
    path, year = latest_payload(payloads)
    wh = _fresh_warehouse(spark, "weather-load").seed_from(
        weather=t.weather_daily(), airports=t.airports(), load_runs=t.load_runs())
    return loads.load_weather_year(spark, wh, t.hub_list(), payloads, path, year,
                                   replay_load_time(spark, tables_dir))


def fixture_full_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reload a warehouse from the stored flights and weather as a fixture."""
    t = Tables(spark, tables_dir)
    wh = _fresh_warehouse(spark, "fixture").seed_from(airports=t.airports())
    return loads.fixture_full_refresh(spark, wh, t.flight_rows(), t.weather_daily(), t.hub_list(),
                                      replay_load_time(spark, tables_dir))


def build_as_of(spark: SparkSession, tables_dir: str) -> datetime.datetime:
    """The moment both sources had just been loaded: the older of their latest loads."""
    t = Tables(spark, tables_dir)
    a = t.flight_rows().agg(F.max("loaded_at").alias("m")).first()["m"]
    b = t.weather_daily().agg(F.max("loaded_at").alias("m")).first()["m"]
    return min(x for x in (a, b) if x is not None)


def build_warehouse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build and test a warehouse from the stored raw tables."""
    t = Tables(spark, tables_dir)
    wh = ReadOnlySources(spark, new_run_dir(spark, "build"), t.flight_rows(), t.weather_daily(), t.airports(), t.load_runs())
    return build.build_warehouse(spark, wh, t.carrier_seed(), build_as_of(spark, tables_dir))


def daily_refresh_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the daily chain for the latest archive year against a copy of the stored tables."""
    t = Tables(spark, tables_dir)
    landed = t.landed_files()
    payloads = t.weather_payloads()
    year = latest_archive_year(landed)
    wanted = payloads.where(F.col("year") == year)
    path, _ = latest_payload(wanted if wanted.limit(1).count() else payloads)
    wh = _fresh_warehouse(spark, "daily").seed_from(
        flight_rows=t.flight_rows(), weather=t.weather_daily(), airports=t.airports(), load_runs=t.load_runs())
    return daily.daily_refresh_run(spark, wh, landed, t.archive_lines(), payloads, t.hub_list(),
                                   t.carrier_seed(), year, path, replay_load_time(spark, tables_dir))


def publish_warehouse_schemas(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the stored tables, the staging views and the analytics tables in the catalog, and count them by name."""
    t = Tables(spark, tables_dir)
    raw = {"flights": "flight_rows", "weather_daily": "weather_daily", "airports": "airports", "ingestion_runs": "load_runs"}
    publish.publish_warehouse(spark, {name: t.path(table) for name, table in raw.items()}, t.carrier_seed())
    return publish.published_relations(spark)


def incremental_warehouse_refresh(spark: SparkSession, tables_dir: str,
                                  since: datetime.datetime = datetime.datetime(2024, 12, 1, tzinfo=datetime.timezone.utc)) -> DataFrame:
    """The carrier mart after a build from rows loaded up to ``since`` and a refresh with the later ones."""
    t = Tables(spark, tables_dir)
    wh = _fresh_warehouse(spark, "refresh")
    incremental.refresh(wh, *[rows.where(F.col("loaded_at") <= F.lit(since)) for rows in (t.flight_rows(), t.weather_daily())])
    months = incremental.refresh(wh, t.flight_rows(), t.weather_daily())
    mart = incremental.read_months(wh, "mart_carrier_reliability")
    return mart.select("carrier_code", "month_start", "flight_count", "cancelled_flights", "cancel_rate", "avg_arr_delay_min", "on_time_rate",
                       F.col("month_start").isin(months).alias("refreshed"))


def table_version_retention(spark: SparkSession, tables_dir: str, keep: int = 3) -> DataFrame:
    """What the kept versions of weather and airports hold, after all fetched files and the hub list were applied."""
    t = Tables(spark, tables_dir)
    weather = history.weather_history(t.weather_daily(), t.weather_payloads(), keep)
    return weather.report().unionByName(history.airport_history(t.airports(), t.hub_list(), keep).report())


# Streaming versions: each stream reads the stored table's file as its
# source, runs to the end of the available input and returns the result.


def stream_carrier_reliability(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The carrier reliability mart maintained by the flights stream."""
    t = Tables(spark, tables_dir)
    run = new_run_dir(spark, "stream-carriers")
    carrier_reliability.carrier_reliability_stream(
        spark, t.stream_path("flight_rows"), t.weather_daily(), f"{run}/mart", f"{run}/checkpoint")
    return carrier_reliability.read_mart(spark, f"{run}/mart")


def stream_weather_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored weather after every fetched file has been applied by the payload stream."""
    t = Tables(spark, tables_dir)
    wh = _fresh_warehouse(spark, "stream-weather").seed_from(weather=t.weather_daily())
    weather_upsert.weather_upsert_stream(spark, t.stream_path("weather_payloads"), wh, f"{wh.root}/checkpoint")
    return wh.weather()


def stream_archive_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per stored month after the archive-lines stream has loaded every archive."""
    t = Tables(spark, tables_dir)
    wh = _fresh_warehouse(spark, "stream-archives").seed_from(flight_rows=t.flight_rows(), load_runs=t.load_runs())
    archive_ingest.archive_ingest_stream(spark, t.stream_path("archive_lines"), t.landed_files, wh, f"{wh.root}/checkpoint",
                                         replay_load_time(spark, tables_dir))
    return month_row_counts(wh.flights()).select("year", "month", "row_count")
