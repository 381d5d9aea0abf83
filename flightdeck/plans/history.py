"""Tables that keep their last versions, and what the older versions hold."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightdeck.plans.upserts import hub_airport_upsert, weather_year_upsert
from flightdeck.session import new_run_dir
from flightdeck.sources.weather_json import unnest_weather_days


class History:
    """The versions of one table that a job writes, numbered from 0; the newest ``keep`` stay.

    Every version is a folder of its own, so readers of an older one are not
    disturbed by a new one.  A version is dropped only after the newer ones are
    complete, and only if this object wrote it.
    """

    def __init__(self, spark: SparkSession, name: str, key: list[str], keep: int = 3):
        if keep < 1:
            raise ValueError("keep must be at least 1")
        self.spark, self.name, self.key, self.keep = spark, name, key, keep
        self.versions: dict[int, str] = {}
        self._next = 0

    def write(self, rows: DataFrame) -> DataFrame:
        """Write the next version, drop those beyond the last ``keep``, and return the new one read back."""
        path = new_run_dir(self.spark, f"{self.name}-v{self._next}")
        rows.write.parquet(path)
        self.versions[self._next] = path
        self._next += 1
        for version in sorted(self.versions)[: -self.keep]:
            folder = self.spark._jvm.org.apache.hadoop.fs.Path(self.versions.pop(version))
            folder.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(folder, True)
        return self.read()

    def read(self, version: int | None = None) -> DataFrame:
        """A kept version; the newest if none is named."""
        return self.spark.read.parquet(self.versions[max(self.versions) if version is None else version])

    def report(self) -> DataFrame:
        """Rows of each kept version, and how many of its keys the newest one lacks or has other values for.

        Keys compare as stored.  ``loaded_at`` is no value, and NULL equals NULL.
        """
        now = self.read()
        values = [c for c in now.columns if c not in self.key and c != "loaded_at"]
        now = now.select(*[F.col(c).alias(f"now_{c}") for c in self.key], F.struct(*values).alias("now"))

        def compare(version: int) -> DataFrame:
            rows = self.read(version).select(*self.key, F.struct(*values).alias("then"))
            both = rows.join(now, [F.col(c).eqNullSafe(F.col(f"now_{c}")) for c in self.key], "left")
            return both.agg(F.count("*").alias("row_count"), F.count_if(F.col("now").isNull()).alias("missing_now"),
                            F.count_if(F.col("now").isNotNull() & ~F.col("now").eqNullSafe(F.col("then"))).alias("changed_since")
                            ).select(F.lit(self.name).alias("table_name"), F.lit(version).alias("version"), "row_count", "missing_now", "changed_since")

        return reduce(DataFrame.unionByName, map(compare, sorted(self.versions)))


def weather_history(weather: DataFrame, payloads: DataFrame, keep: int = 3) -> History:
    """The stored weather as version 0, and a version for every fetched file, in the order of fetching."""
    history = History(weather.sparkSession, "weather_daily", ["airport_iata", "weather_date"], keep)
    current = history.write(weather)
    for file in payloads.select("path", "year", "fetched_at").orderBy("fetched_at", "path").collect():  # one row for each file
        current = history.write(weather_year_upsert(current, unnest_weather_days(payloads.where(F.col("path") == file.path)), file.year, file.fetched_at))
    return history


def airport_history(airports: DataFrame, hub_list: DataFrame, keep: int = 3) -> History:
    """The stored airports as version 0, and the upserted hubs as version 1."""
    history = History(airports.sparkSession, "airports", ["iata_code"], keep)
    history.write(hub_airport_upsert(history.write(airports), hub_list))
    return history
