"""Warehouse layout and the table writes every load relies on.

Layout under one root folder:

``raw/flights/year=Y/month=M/``   flights, partitioned by the archive's month
``raw/weather_daily/version=N/``  weather, one full version per load (N rising)
``raw/airports/version=N/``       airports, one full version per upsert (N rising)
``raw/ingestion_runs/``           append-only audit log
``analytics/<name>/``             dimensions, fact (partitioned) and marts
``quarantine/<name>/``            rows set aside by loads

Flights are replaced by (year, month) partition with dynamic partition
overwrite, which swaps only the partitions present in the batch and only
when the job commits; no other month is touched, and an empty batch clears
its month explicitly.  Small whole-table rewrites (weather, airports)
never overwrite the folder they read: each writes the next version and
readers take the highest committed one, so a failed write leaves the
current version in place.
"""

from __future__ import annotations

import datetime as _dt
import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from flightdeck.schemas import AIRPORTS, FLIGHTS, LOAD_RUNS, WEATHER_DAILY

FLIGHT_DATA_COLUMNS = [f.name for f in FLIGHTS.fields if f.name not in ("year", "month")]


class Warehouse:
    """The tables of one warehouse under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    # Paths

    @property
    def flights_path(self) -> str:
        return f"{self.root}/raw/flights"

    def month_path(self, year: int, month: int) -> str:
        return f"{self.flights_path}/year={year}/month={month}"

    @property
    def runs_path(self) -> str:
        return f"{self.root}/raw/ingestion_runs"

    def versioned_path(self, name: str) -> str:
        return f"{self.root}/raw/{name}"

    def analytics_path(self, name: str) -> str:
        return f"{self.root}/analytics/{name}"

    def quarantine_path(self, name: str) -> str:
        return f"{self.root}/quarantine/{name}"

    def staging_path(self, label: str) -> str:
        return f"{self.root}/_staging/{label}-{_dt.datetime.now(_dt.timezone.utc):%Y%m%d%H%M%S%f}"

    # Flights

    def seed_flights(self, flight_rows: DataFrame) -> None:
        """Write ``flight_rows`` as the flights table, replacing what was there.

        Rows are gathered by month first, so a month has a few files however
        many tasks write, and sorted so that Parquet statistics prune well.
        """
        (
            flight_rows.select(*[f.name for f in FLIGHTS.fields])
            .hint("rebalance", "year", "month")
            .sortWithinPartitions("year", "month", "fl_date", "origin")
            .write.mode("overwrite")
            .partitionBy("year", "month")
            .parquet(self.flights_path)
        )

    def flights(self) -> DataFrame:
        """The flights table in stored column order."""
        df = self.spark.read.schema(_flights_read_schema()).option("basePath", self.flights_path).parquet(
            self.flights_path
        )
        return df.select(*[f.name for f in FLIGHTS.fields])

    def write_month(self, rows: DataFrame, year: int, month: int) -> None:
        """Replace partition (year, month) with ``rows`` (whose year/month are ignored).

        A non-empty batch is written with dynamic partition overwrite: files
        are staged and the partition is swapped only when the job commits, so
        a failed write leaves the old month in place.  An empty batch clears
        the month by overwriting that partition's folder alone.
        """
        data = rows.select(*FLIGHT_DATA_COLUMNS)
        if data.limit(1).count() == 0:
            data.limit(0).write.mode("overwrite").parquet(self.month_path(year, month))
            return
        (
            data.withColumn("year", F.lit(year).cast("int"))
            .withColumn("month", F.lit(month).cast("int"))
            .sortWithinPartitions("fl_date", "origin")
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("year", "month")
            .parquet(self.flights_path)
        )

    # Versioned small tables

    def current_version(self, name: str) -> int | None:
        try:
            df = self.spark.read.parquet(self.versioned_path(name))
        except AnalysisException:
            return None
        row = df.select(F.max("version").alias("v")).first()
        return None if row is None or row["v"] is None else int(row["v"])

    def read_version(self, name: str, schema) -> DataFrame | None:
        v = self.current_version(name)
        if v is None:
            return None
        return self.spark.read.schema(schema).parquet(f"{self.versioned_path(name)}/version={v}")

    def write_version(self, name: str, df: DataFrame, schema) -> DataFrame:
        """Write ``df`` as the next version of ``name`` and return it read back.

        Version numbers rise and are unique per write (at least the write's
        start time in microseconds), so a folder left behind by a failed
        write, which holds no committed files and is never read, cannot
        collide with a later version.
        """
        v = max((self.current_version(name) or 0) + 1, time.time_ns() // 1000)
        path = f"{self.versioned_path(name)}/version={v}"
        df.select(*[f.name for f in schema.fields]).write.mode("error").parquet(path)
        return self.spark.read.schema(schema).parquet(path)

    def weather(self) -> DataFrame:
        df = self.read_version("weather_daily", WEATHER_DAILY)
        if df is None:
            return self.spark.createDataFrame([], WEATHER_DAILY)
        return df

    def write_weather(self, df: DataFrame) -> DataFrame:
        return self.write_version("weather_daily", df, WEATHER_DAILY)

    def airports(self) -> DataFrame:
        df = self.read_version("airports", AIRPORTS)
        if df is None:
            return self.spark.createDataFrame([], AIRPORTS)
        return df

    def write_airports(self, df: DataFrame) -> DataFrame:
        return self.write_version("airports", df, AIRPORTS)

    # Audit log

    def runs(self) -> DataFrame:
        try:
            return self.spark.read.schema(LOAD_RUNS).parquet(self.runs_path)
        except AnalysisException:
            return self.spark.createDataFrame([], LOAD_RUNS)

    def seed_runs(self, load_runs: DataFrame) -> None:
        load_runs.select(*[f.name for f in LOAD_RUNS.fields]).write.mode("overwrite").parquet(self.runs_path)

    def max_run_id(self) -> int:
        row = self.runs().agg(F.max("run_id").alias("m")).first()
        return 0 if row is None or row["m"] is None else int(row["m"])

    def append_runs(self, rows: DataFrame) -> None:
        rows.select(*[f.name for f in LOAD_RUNS.fields]).write.mode("append").parquet(self.runs_path)

    def append_run(self, source_name: str, row_count: int | None, notes: str | None,
                   started_at: _dt.datetime, finished_at: _dt.datetime, status: str = "ok") -> int:
        """Append one audit row with the next run id; returns that id."""
        run_id = self.max_run_id() + 1
        row = self.spark.createDataFrame(
            [(run_id, source_name, started_at, finished_at, status, row_count, notes)], LOAD_RUNS
        )
        self.append_runs(row)
        return run_id

    # Seeding from stored tables

    def seed_from(self, flight_rows: DataFrame | None = None, weather: DataFrame | None = None,
                  airports: DataFrame | None = None, load_runs: DataFrame | None = None) -> "Warehouse":
        """Start the warehouse from existing tables (for example a snapshot)."""
        if flight_rows is not None:
            self.seed_flights(flight_rows)
        if weather is not None:
            self.write_weather(weather)
        if airports is not None:
            self.write_airports(airports)
        if load_runs is not None:
            self.seed_runs(load_runs)
        return self


class ReadOnlySources(Warehouse):
    """A warehouse whose raw tables are given and stay where they are; only what is built from them is written under ``root``."""

    def __init__(self, spark: SparkSession, root: str, flights: DataFrame, weather: DataFrame, airports: DataFrame, runs: DataFrame):
        super().__init__(spark, root)
        self._given = {"flights": flights, "weather": weather, "airports": airports, "runs": runs}

    def flights(self) -> DataFrame:
        return self._given["flights"]

    def weather(self) -> DataFrame:
        return self._given["weather"]

    def airports(self) -> DataFrame:
        return self._given["airports"]

    def runs(self) -> DataFrame:
        return self._given["runs"]


def _flights_read_schema():
    from pyspark.sql.types import IntegerType, StructField, StructType

    data = [f for f in FLIGHTS.fields if f.name not in ("year", "month")]
    return StructType(data + [StructField("year", IntegerType()), StructField("month", IntegerType())])


def month_row_counts(flights: DataFrame) -> DataFrame:
    """Rows and latest load time per stored (year, month)."""
    return flights.groupBy("year", "month").agg(
        F.count(F.lit(1)).alias("row_count"), F.max("loaded_at").alias("max_loaded_at")
    )
