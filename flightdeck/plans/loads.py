"""Audited, idempotent loads into the warehouse.

A flight load replaces whole (year, month) partitions, so rerunning a load
replaces a month rather than adding to it, and the audit rows for months
are appended only after their write has committed.  Validation runs
before anything is written: a rejected month or weather batch leaves the
stored data untouched.  The decisions (which month is ready, accepted or
rejected) are made on per-archive summaries of at most twelve rows; the
rows themselves never leave the executors.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flightdeck.functions import year_month_label
from flightdeck.operators import quality
from flightdeck.plans.upserts import hub_airport_upsert, weather_year_upsert
from flightdeck.plans.warehouse import FLIGHT_DATA_COLUMNS, Warehouse
from flightdeck.schemas import LOAD_RUNS, REQUIRED_CODES
from flightdeck.sources import archives, landing, weather_json

FLIGHTS_SOURCE = "bts_flights"
WEATHER_SOURCE = "weather_daily"


class NoReadyMonth(Exception):
    """No monthly archive of the requested folder and year is ready to load."""


class MissingPayload(Exception):
    """The requested weather file is not among the fetched payloads."""


def load_audit_rows(flights: DataFrame, first_run_id: int, load_time: _dt.datetime) -> DataFrame:
    """Audit rows for month loads: one per (year, month) with its row count.

    Run ids rise from ``first_run_id`` in (year, month) order; the window
    runs over one row per month, not over flights.
    """
    per_month = flights.where(F.col("year").isNotNull() & F.col("month").isNotNull()).groupBy(
        "year", "month"
    ).agg(F.count(F.lit(1)).alias("row_count"))
    t = F.lit(load_time).cast("timestamp")
    return per_month.select(
        (F.lit(first_run_id - 1) + F.row_number().over(Window.orderBy("year", "month"))).cast("bigint").alias("run_id"),
        F.lit(FLIGHTS_SOURCE).alias("source_name"),
        t.alias("started_at"),
        t.alias("finished_at"),
        F.lit("ok").alias("status"),
        F.col("row_count").cast("bigint").alias("row_count"),
        year_month_label("year", "month").alias("notes"),
    )


def month_overwrite(wh: Warehouse, batch: DataFrame, year: int, month: int,
                    load_time: _dt.datetime) -> None:
    """Replace flights partition (year, month) with the batch rows labelled (year, month).

    Rows labelled with another month are rejected (not written).  An empty
    batch clears the month.  Running twice gives the same table.
    """
    accepted = batch.where((F.col("year") == year) & (F.col("month") == month))
    stamped = accepted.withColumn("loaded_at", F.lit(load_time).cast("timestamp"))
    wh.write_month(stamped, year, month)


@dataclass
class MonthOutcome:
    year: int
    month: int
    status: str
    rows_loaded: int | None = None
    rows_dropped: int | None = None
    detail: str | None = None


MONTH_OUTCOME_SCHEMA = "year int, month int, status string, rows_loaded bigint, rows_dropped bigint"


def _archive_summaries(lines: DataFrame) -> tuple[DataFrame, dict[str, dict]]:
    """Typed rows of the given archives plus one summary per archive."""
    coerced, positions = archives.typed_archive_rows(lines)
    complete = {r["source_path"]: r["complete"] for r in positions.select("source_path", "complete").collect()}
    req_year, req_month = archives.requested_month("source_path")
    in_month = (F.year("fl_date") == req_year) & (F.month("fl_date") == req_month)
    missing = F.lit(False)
    for c in REQUIRED_CODES:
        missing = missing | F.col(c).isNull()
    marked = coerced.withColumn("_in_month", F.coalesce(in_month, F.lit(False))).withColumn("_missing", missing)
    stats = marked.groupBy("source_path").agg(
        F.count_if(F.col("fl_date").isNull()).alias("bad_dates"),
        F.count_if(F.col("_in_month") & F.col("_missing")).alias("missing_codes"),
        F.count_if(F.col("_in_month")).alias("kept"),
        F.count_if(~F.col("_in_month") & F.col("fl_date").isNotNull()).alias("dropped"),
    ).collect()
    summary = {p: {"complete": c, "bad_dates": 0, "missing_codes": 0, "kept": 0, "dropped": 0}
               for p, c in complete.items()}
    for r in stats:
        summary[r["source_path"]].update(
            bad_dates=r["bad_dates"], missing_codes=r["missing_codes"], kept=r["kept"], dropped=r["dropped"]
        )
    return marked, summary


def load_archives(wh: Warehouse, archive_lines: DataFrame, archives_by_month: dict[tuple[int, int], str],
                  load_time: _dt.datetime) -> dict[tuple[int, int], MonthOutcome]:
    """Validate and load one archive per (year, month); returns each month's outcome.

    A month is rejected when its header lacks a required column, a flight
    date fails to parse, or a kept row lacks a carrier, origin or dest.
    Rows dated outside the month are dropped and counted.  Rejected months
    are not written and get no audit row.
    """
    outcomes: dict[tuple[int, int], MonthOutcome] = {}
    if not archives_by_month:
        return outcomes
    lines = archive_lines.where(F.col("source_path").isin(list(archives_by_month.values())))
    marked, summary = _archive_summaries(lines)
    accepted: dict[tuple[int, int], str] = {}
    for (y, m), path in sorted(archives_by_month.items()):
        s = summary.get(path)
        if s is None or not s["complete"]:
            outcomes[(y, m)] = MonthOutcome(y, m, "rejected", detail="header lacks required columns")
        elif s["bad_dates"] > 0:
            outcomes[(y, m)] = MonthOutcome(y, m, "rejected", detail="unparseable flight date")
        elif s["missing_codes"] > 0:
            outcomes[(y, m)] = MonthOutcome(y, m, "rejected", detail="missing carrier, origin or dest")
        else:
            accepted[(y, m)] = path
            outcomes[(y, m)] = MonthOutcome(y, m, "loaded", s["kept"], s["dropped"])
    if accepted:
        kept = {k: outcomes[k].rows_loaded or 0 for k in accepted}
        _write_accepted_months(wh, marked, accepted, kept, load_time)
    return outcomes


def load_newest_archives(wh: Warehouse, archive_lines: DataFrame, candidates: dict[tuple[int, int], list[str]],
                         load_time: _dt.datetime) -> dict[str, MonthOutcome]:
    """Load the first acceptable archive of each month's list; returns the outcome of each archive tried, by path."""
    tried: dict[str, MonthOutcome] = {}
    place = 0
    while todo := {month: paths[place] for month, paths in candidates.items() if place < len(paths)}:
        outcomes = load_archives(wh, archive_lines, todo, load_time)
        tried |= {todo[month]: outcome for month, outcome in outcomes.items()}
        candidates = {month: paths for month, paths in candidates.items() if month in outcomes and outcomes[month].status == "rejected"}
        place += 1
    return tried


def load_flights_year(spark: SparkSession, wh: Warehouse, landed_files: DataFrame, archive_lines: DataFrame,
                      folder: str, year: int, load_time: _dt.datetime,
                      months: list[int] | None = None) -> DataFrame:
    """Load every ready month of ``folder`` and ``year`` (or just ``months``).

    Returns one row per month 1-12: status ``not_ready``, ``rejected`` or
    ``loaded`` (``skipped`` for months outside ``months``), with rows loaded
    and rows dropped for loaded months.  Raises ``NoReadyMonth`` when no
    month is ready.
    """
    folder = folder.rstrip("/")
    manifest = landing.source_manifest(landed_files, year, folder).collect()
    ready = {r["month"]: r["file_path"] for r in manifest if r["ready"]}
    if not ready:
        raise NoReadyMonth(f"no ready archive in {folder} for {year}")
    wanted = {(year, m): p for m, p in ready.items() if months is None or m in months}
    outcomes = load_archives(wh, archive_lines, wanted, load_time)
    for m in range(1, 13):
        if m not in ready:
            outcomes[(year, m)] = MonthOutcome(year, m, "not_ready")
        elif (year, m) not in wanted:
            outcomes[(year, m)] = MonthOutcome(year, m, "skipped")
    rows = [(o.year, o.month, o.status, o.rows_loaded, o.rows_dropped) for o in
            (outcomes[(year, m)] for m in range(1, 13))]
    return spark.createDataFrame(rows, MONTH_OUTCOME_SCHEMA)


def _write_accepted_months(wh: Warehouse, marked: DataFrame, paths: dict[tuple[int, int], str],
                           kept_rows: dict[tuple[int, int], int], load_time: _dt.datetime) -> None:
    """Replace every accepted month in one write, then audit each month.

    One job with dynamic partition overwrite replaces exactly the months
    present in the kept rows and leaves every other month alone; accepted
    months with no kept rows are cleared explicitly.  Rows are gathered by
    month first, so a month has a few files however many tasks write.  Audit
    rows are appended only after the write has committed.
    """
    kept = marked.where(F.col("_in_month") & F.col("source_path").isin(list(paths.values())))
    req_year, req_month = archives.requested_month("source_path")
    rows = kept.select(
        *[F.col(c) for c in FLIGHT_DATA_COLUMNS if c not in ("source_file", "loaded_at")],
        archives.file_name("source_path").alias("source_file"),
        F.lit(load_time).cast("timestamp").alias("loaded_at"),
        req_year.alias("year"),
        req_month.alias("month"),
    )
    non_empty = [k for k in paths if kept_rows.get(k, 0) > 0]
    if non_empty:
        (
            rows.hint("rebalance", "year", "month").sortWithinPartitions("year", "month", "fl_date", "origin")
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("year", "month")
            .parquet(wh.flights_path)
        )
    for (y, m) in paths:
        if kept_rows.get((y, m), 0) == 0:
            wh.write_month(rows.limit(0), y, m)
    first = wh.max_run_id() + 1
    audit = [
        (first + i, FLIGHTS_SOURCE, load_time, load_time, "ok", kept_rows.get((y, m), 0), f"{y:04d}-{m:02d}")
        for i, (y, m) in enumerate(sorted(paths))
    ]
    wh.append_runs(wh.spark.createDataFrame(audit, LOAD_RUNS))


def load_weather_year(spark: SparkSession, wh: Warehouse, hub_list: DataFrame, payloads: DataFrame,
                      payload_path: str, year: int, load_time: _dt.datetime) -> DataFrame:
    """Upsert hubs, then replace ``year`` of weather from one fetched file and audit it.

    The merged table is checked before it is written: a NULL or repeated
    normalised key rejects the load (``ConstraintViolation``) and leaves the
    stored weather as it was.  Returns the new weather table.
    """
    wh.write_airports(hub_airport_upsert(wh.airports(), hub_list))
    payload = payloads.where(F.col("path") == payload_path)
    if payload.select("path").limit(1).count() == 0:
        raise MissingPayload(payload_path)
    incoming = weather_json.unnest_weather_days(payload).persist()
    incoming_rows = incoming.count()
    merged = weather_year_upsert(wh.weather(), incoming, year, load_time)
    staged = wh.spark.read.parquet(_stage(wh, merged, f"weather-{year}"))
    quality.enforce_constraints(quality.raw_constraints(weather=staged))
    written = wh.write_weather(staged)
    incoming.unpersist()
    wh.append_run(WEATHER_SOURCE, incoming_rows, f"{year:04d}", load_time, load_time)
    return written


def _stage(wh: Warehouse, df: DataFrame, label: str) -> str:
    path = wh.staging_path(label)
    df.write.parquet(path)
    return path


def fixture_full_refresh(spark: SparkSession, wh: Warehouse, flights: DataFrame, weather: DataFrame,
                         hub_list: DataFrame, load_time: _dt.datetime) -> DataFrame:
    """Replace flights, weather and the audit log with a fixture; upsert hubs.

    Returns the two audit rows written (run ids 1 and 2).
    """
    t = F.lit(load_time).cast("timestamp")
    wh.seed_flights(flights.withColumn("loaded_at", t))
    written_weather = wh.write_weather(weather.withColumn("loaded_at", t))
    wh.write_airports(hub_airport_upsert(wh.airports(), hub_list))
    n_flights = wh.flights().count()
    n_weather = written_weather.count()
    runs = spark.createDataFrame(
        [
            (1, FLIGHTS_SOURCE, load_time, load_time, "ok", n_flights, None),
            (2, WEATHER_SOURCE, load_time, load_time, "ok", n_weather, None),
        ],
        LOAD_RUNS,
    )
    runs.write.mode("overwrite").parquet(wh.runs_path)
    return wh.runs().select("run_id", "source_name", "status", "row_count", "notes", "started_at", "finished_at")
