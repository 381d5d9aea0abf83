"""Warehouse build: freshness gate, models in dependency order, declared data tests.

Staging relations are published as temporary views; dimensions, the fact
(partitioned by year and month) and the marts are written as tables, read
back and published under their names too, so each later model and every
test reads the stored table instead of recomputing its lineage, and users
can query every layer with ``spark.sql``.  The fact is written once and the four marts are
built from it.  Tests run right after their model; a failing test skips
every model downstream of it, and the tests of skipped models are reported
as ``skipped``.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightdeck.operators import marts, quality, staging, star
from flightdeck.plans.warehouse import Warehouse

REPORT_SCHEMA = "relation string, column_name string, check_name string, failures bigint, status string"


class FreshnessGateFailed(Exception):
    """A source is too stale (or empty) to build from."""


def freshness_gate(wh: Warehouse, as_of: _dt.datetime) -> DataFrame:
    """Freshness of flights and weather; raises when either is ``error``."""
    report = quality.source_freshness({"flights": wh.flights(), "weather": wh.weather()}, as_of)
    rows = report.collect()
    stale = [r["source"] for r in rows if r["status"] == "error"]
    if stale:
        raise FreshnessGateFailed(f"stale sources: {', '.join(stale)}")
    return report


def _unique(df: DataFrame, col: str) -> int:
    return quality.check_unique(df, col).count()


def _accepted(df: DataFrame, col: str, values: list[str]) -> int:
    return quality.check_accepted_values(df, col, values).count()


class Build:
    """One run of the warehouse build."""

    def __init__(self, spark: SparkSession, wh: Warehouse, carrier_seed: DataFrame):
        self.spark = spark
        self.wh = wh
        self.seed = carrier_seed
        self.models: dict[str, DataFrame] = {}
        self.failed: set[str] = set()
        self.skipped: set[str] = set()
        self.report: list[tuple] = []

    def _blocked(self, parents: list[str]) -> bool:
        return any(p in self.failed or p in self.skipped for p in parents)

    def view(self, name: str, df: DataFrame) -> DataFrame:
        df.createOrReplaceTempView(name)
        self.models[name] = self.spark.table(name)
        return self.models[name]

    def table(self, name: str, df: DataFrame, parents: list[str],
              partition_by: list[str] | None = None) -> DataFrame | None:
        if self._blocked(parents):
            self.skipped.add(name)
            return None
        path = self.wh.analytics_path(name)
        writer = (df.hint("rebalance", *partition_by) if partition_by else df).write.mode("overwrite")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
        stored = self.spark.read.parquet(path).select(*df.columns)
        stored.createOrReplaceTempView(name)
        self.models[name] = stored
        return stored

    def test(self, relation: str, column: str, check: str, run, extra_parents: list[str] | None = None) -> None:
        if any(r not in self.models for r in [relation, *(extra_parents or [])]):
            self.report.append((relation, column, check, None, "skipped"))
            return
        failures = int(run())
        status = "pass" if failures == 0 else "fail"
        if failures:
            self.failed.add(relation)
        self.report.append((relation, column, check, failures, status))

    def not_null(self, relation: str, columns: list[str]) -> None:
        """All not-null tests of a model from one aggregate over its table."""
        counts: dict[str, int] = {}
        if relation not in self.skipped and relation in self.models:
            row = self.models[relation].agg(
                *[F.count_if(F.col(c).isNull()).alias(c) for c in columns]).first()
            counts = {c: int(row[c]) for c in columns}
        for c in columns:
            self.test(relation, c, "not_null", lambda c=c: counts[c])

    def unique(self, relation: str, column: str) -> None:
        self.test(relation, column, "unique", lambda: _unique(self.models[relation], column))


def build_warehouse(spark: SparkSession, wh: Warehouse, carrier_seed: DataFrame,
                    as_of: _dt.datetime) -> DataFrame:
    """Gate on freshness, build every model, run the declared tests; return the report."""
    freshness_gate(wh, as_of)
    b = Build(spark, wh, carrier_seed)

    stg_flights = b.view("stage_flights", staging.stage_flights(wh.flights()))
    b.not_null("stage_flights", ["fl_date", "origin", "dest", "op_unique_carrier"])
    stg_weather = b.view("stage_weather_daily", staging.stage_weather_daily(wh.weather()))
    b.not_null("stage_weather_daily", ["airport_iata", "weather_date"])
    stg_airports = b.view("stage_airports", staging.stage_airports(wh.airports()))
    b.not_null("stage_airports", ["iata_code"])
    b.unique("stage_airports", "iata_code")
    b.view("stage_load_runs", staging.stage_load_runs(wh.runs()))
    b.not_null("stage_load_runs", ["source_name", "status", "row_count"])
    b.test("stage_load_runs", "status", "accepted_values",
           lambda: _accepted(b.models["stage_load_runs"], "status", ["ok", "error"]))

    if b.table("dim_date", star.dim_date(stg_flights), ["stage_flights"]) is not None:
        b.not_null("dim_date", ["date_day"])
        b.unique("dim_date", "date_day")
    else:
        b.test("dim_date", "date_day", "not_null", None)
        b.test("dim_date", "date_day", "unique", None)
    if b.table("dim_carrier", star.dim_carrier(stg_flights, carrier_seed), ["stage_flights"]) is not None:
        b.not_null("dim_carrier", ["carrier_code"])
        b.unique("dim_carrier", "carrier_code")
    else:
        b.test("dim_carrier", "carrier_code", "not_null", None)
        b.test("dim_carrier", "carrier_code", "unique", None)
    if b.table("dim_airport", star.dim_airport(stg_flights, stg_airports), ["stage_flights", "stage_airports"]) is not None:
        b.not_null("dim_airport", ["iata_code"])
        b.unique("dim_airport", "iata_code")
    else:
        b.test("dim_airport", "iata_code", "not_null", None)
        b.test("dim_airport", "iata_code", "unique", None)

    fact = b.table(
        "fact_flights", star.fact_flights(star.flights_enriched(stg_flights, stg_weather)),
        ["stage_flights", "stage_weather_daily"], partition_by=["year", "month"],
    )
    fact_cols = ["fl_date", "carrier_code", "origin_airport", "dest_airport"]
    if fact is not None:
        b.not_null("fact_flights", fact_cols)
    else:
        for c in fact_cols:
            b.test("fact_flights", c, "not_null", None)
    parents = {"carrier_code": ("dim_carrier", "carrier_code"), "origin_airport": ("dim_airport", "iata_code"), "dest_airport": ("dim_airport", "iata_code")}
    built = {column: (b.models[parent], key) for column, (parent, key) in parents.items() if parent in b.models}
    orphans = {}
    if fact is not None and built:
        orphans = {r.check_column: r.n for r in quality.check_relationships(fact, built).groupBy("check_column").agg(F.sum("orphan_rows").alias("n")).collect()}
    for column, (parent, _) in parents.items():
        b.test("fact_flights", column, "relationships", lambda column=column: orphans.get(column, 0), extra_parents=[parent])

    mart_specs = [
        ("mart_carrier_reliability", marts.mart_carrier_reliability, ["carrier_code", "month_start", "flight_count"]),
        ("mart_airport_ops", marts.mart_airport_ops, ["airport_iata", "month_start"]),
        ("mart_weather_impact", marts.mart_weather_impact, ["weather_bucket"]),
        ("mart_route_performance", marts.mart_route_performance, ["origin_airport", "dest_airport"]),
    ]
    for name, build, cols in mart_specs:
        built = b.table(name, build(fact) if fact is not None else None, ["fact_flights"])
        if built is not None:
            b.not_null(name, cols)
        else:
            for c in cols:
                b.test(name, c, "not_null", None)

    return spark.createDataFrame(b.report, REPORT_SCHEMA)
