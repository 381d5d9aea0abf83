"""Access to the stored tables of one folder (``<dir>/<name>.parquet``).

Readers return lazy DataFrames; column pruning and filters added later are
pushed into the Parquet scan by Catalyst.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


class Tables:
    """Stored tables under one folder, each at ``<folder>/<name>.parquet``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def stream_path(self, name: str) -> str:
        """The table's path as a pattern, which a file stream reads whether it is one file or a folder of part files."""
        return f"{self.folder}/{name}.parque[t]"

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(name))

    def flight_rows(self) -> DataFrame:
        return self.read("flight_rows")

    def weather_daily(self) -> DataFrame:
        return self.read("weather_daily")

    def airports(self) -> DataFrame:
        return self.read("airports")

    def hub_list(self) -> DataFrame:
        return self.read("hub_list")

    def carrier_seed(self) -> DataFrame:
        return self.read("carrier_seed")

    def load_runs(self) -> DataFrame:
        return self.read("load_runs")

    def landed_files(self) -> DataFrame:
        return self.read("landed_files")

    def archive_lines(self) -> DataFrame:
        return self.read("archive_lines")

    def weather_payloads(self) -> DataFrame:
        return self.read("weather_payloads")

    def file_contents(self) -> DataFrame:
        return self.read("file_contents")
