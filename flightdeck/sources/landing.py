"""Readiness of landed monthly archives.

A month is ready to load when its landing folder holds exactly
``otp_YYYY_MM.zip`` with at least 1,000 bytes and a readable member list
that names a ``.csv`` file (any case).  The manifest is built from the file
listing alone: each folder expands to its 12 months with ``sequence``, and
one left join on the exact path finds the archive.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MIN_ARCHIVE_BYTES = 1000


def folder_of(path: str | Column = "path") -> Column:
    """Path up to (not including) the last slash."""
    p = F.col(path) if isinstance(path, str) else path
    return F.regexp_extract(p, r"^(.*)/[^/]*$", 1)


def csv_members(members: str | Column = "members") -> Column:
    """Members whose name ends in ``.csv``, case ignored, in list order."""
    m = F.col(members) if isinstance(members, str) else members
    return F.filter(m, lambda x: F.lower(x).endswith(".csv"))


def _is_ready() -> Column:
    """Whether a listed archive is large enough and has a readable list of members with a CSV file."""
    return (F.col("length") >= MIN_ARCHIVE_BYTES) & F.col("members").isNotNull() & (F.size(csv_members("members")) > 0)


def source_manifest(landed_files: DataFrame, year: int, folder: str | None = None) -> DataFrame:
    """One row per landing folder and month of ``year``: archive path, readiness, CSV member."""
    folders = landed_files.select(folder_of("path").alias("folder")).distinct()
    if folder is not None:
        folders = folders.where(F.col("folder") == F.lit(folder.rstrip("/")))
    slots = folders.select("folder", F.explode(F.sequence(F.lit(1), F.lit(12))).alias("month"))
    slots = slots.withColumn(
        "_want", F.format_string(f"%s/otp_{year:04d}_%02d.zip", F.col("folder"), F.col("month"))
    )
    files = landed_files.select(F.col("path").alias("_path"), "length", "members")
    joined = slots.join(files, slots["_want"] == files["_path"], "left")
    csvs, ready = csv_members("members"), F.col("_path").isNotNull() & _is_ready()
    return joined.select(
        "folder",
        F.col("month").cast("int").alias("month"),
        F.col("_path").alias("file_path"),
        F.coalesce(ready, F.lit(False)).alias("ready"),
        F.when(F.col("members").isNotNull(), F.get(csvs, 0)).alias("csv_member"),
    )


class SourcesMissing(Exception):
    """A landing folder lacks what a load of the year needs."""


def landed_source_gate(landed_files: DataFrame, weather_payloads: DataFrame) -> DataFrame:
    """For each landing folder and year with monthly archives: ready months, the weather file, and whether a load may start.

    A load needs one ready month at least.  ``accepted_with_weather`` is the
    verdict for callers that need the year's weather file too.
    """
    month_file = F.regexp_extract("path", r"/otp_([0-9]{4})_(0[1-9]|1[0-2])\.zip$", 1)
    archives = landed_files.withColumn("name_year", month_file).where("name_year <> ''")
    years = archives.groupBy(folder_of("path").alias("folder"), F.col("name_year").cast("int").alias("year")).agg(F.count_if(_is_ready()).alias("ready_months"))
    fetched = weather_payloads.select("year").distinct().withColumn("has_weather", F.lit(True))
    accepted = F.col("ready_months") >= 1
    return years.join(fetched, "year", "left").select(
        "folder", "year", "ready_months", F.coalesce("has_weather", F.lit(False)).alias("has_weather"), accepted.alias("accepted"),
        (accepted & F.coalesce("has_weather", F.lit(False))).alias("accepted_with_weather"))


def require_sources(landed_files: DataFrame, weather_payloads: DataFrame, folder: str, year: int, require_weather: bool = False) -> None:
    """Raise ``SourcesMissing`` unless a load of the folder's year may start; call it before anything is written."""
    gate = landed_source_gate(landed_files, weather_payloads).where((F.col("folder") == folder.rstrip("/")) & (F.col("year") == year)).first()
    if gate is None or not gate.accepted:
        raise SourcesMissing(f"no ready archive in {folder} for {year}")
    if require_weather and not gate.has_weather:
        raise SourcesMissing(f"no weather file for {year}")


# Expected-result SQL (DuckDB dialect) over the stored tables, used by the tests:
# the manifest for the latest year named by an archive file.
LATEST_YEAR_MANIFEST_SQL = r"""
WITH y AS (SELECT max(CAST(regexp_extract(file_name, '^otp_([0-9]{4})_[0-9]{2}\.zip$', 1) AS INTEGER)) AS year
           FROM landed_files WHERE regexp_matches(file_name, '^otp_[0-9]{4}_[0-9]{2}\.zip$')),
     folders AS (SELECT DISTINCT regexp_extract(path, '^(.*)/[^/]*$', 1) AS folder FROM landed_files),
     slots AS (SELECT folder, CAST(m AS INTEGER) AS month,
                      folder || '/otp_' || lpad(CAST(y.year AS VARCHAR), 4, '0') || '_' || lpad(CAST(m AS VARCHAR), 2, '0')
                      || '.zip' AS want
               FROM folders, y, range(1, 13) t(m))
SELECT s.folder, s.month, f.path AS file_path,
       coalesce(f.path IS NOT NULL AND f.length >= 1000 AND f.members IS NOT NULL
                AND len(list_filter(f.members, lambda x: lower(x) LIKE '%.csv')) > 0, false) AS ready,
       CASE WHEN f.members IS NOT NULL THEN list_filter(f.members, lambda x: lower(x) LIKE '%.csv')[1] END AS csv_member
FROM slots s LEFT JOIN landed_files f ON f.path = s.want
"""
