"""Continuous ingest of landed archive lines into the flights table.

Archive lines arrive in any order and split: a batch may hold part of an
archive, and lines may come before the listing names their file.  So landed
lines are kept by month, and an archive is loaded again from all its lines
whenever more of them arrive.  A month is replaced as a whole, which makes this
harmless.  The listing is read again for every batch and at every start, and
archives that it doesn't name yet stay pending.

Of the archives of a month, the newest accepted one (by landing time, then path)
holds it.  If more lines turn out to spoil the archive that holds a month, the
next older one is loaded again, and if there is none, the rows that the month had
before any archive came are put back.  A progress table records how each archive
fared and which one holds each month.  It is written after the load, so a crash in
between loads the month again and repeats its audit row.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Callable, Iterable, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType
from pyspark.sql.utils import AnalysisException

from flightdeck.functions import year_month_label
from flightdeck.plans.loads import load_newest_archives
from flightdeck.plans.warehouse import Warehouse
from flightdeck.schemas import FLIGHTS
from flightdeck.sources import archives, landing

ARCHIVE_LINES = StructType(
    [
        StructField("source_path", StringType()),
        StructField("line_no", IntegerType()),
        StructField("line", StringType()),
    ]
)

# How each archive that was tried fared, and which archive holds its month since (NULL: none).
PROGRESS = "step bigint, year int, month int, source_path string, status string, holder string"

LANDED_ARCHIVES = "source_path string, batch_id bigint"
SAVED_MONTHS = "year int, month int"


def _path(wh: Warehouse, name: str) -> str:
    return f"{wh.root}/raw/_stream_{name}"


def _read(wh: Warehouse, schema: StructType | str, name: str) -> DataFrame:
    try:
        return wh.spark.read.schema(schema).parquet(_path(wh, name))
    except AnalysisException:  # nothing has been written yet
        return wh.spark.createDataFrame([], schema)


def _add(wh: Warehouse, rows: list[tuple], schema: str, name: str) -> None:
    if rows:
        wh.spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(_path(wh, name))


def ready_archives(landed_files: DataFrame, paths: DataFrame) -> DataFrame:
    """Ready archives among ``paths``, with the (year, month) their name gives."""
    y, m = archives.requested_month("path")
    csvs = landing.csv_members("members")
    ready = (
        (F.col("length") >= landing.MIN_ARCHIVE_BYTES) & F.col("members").isNotNull() & (F.size(csvs) > 0)
        & (F.col("file_name").rlike(r"^otp_[0-9]{4}_[0-9]{2}\.zip$"))
    )
    return landed_files.join(paths, landed_files["path"] == paths["source_path"], "left_semi").where(ready).select(
        "path", "modified_at", y.alias("year"), m.alias("month")
    ).where(F.col("month").between(1, 12))


def _archive_month() -> Column:
    """The ``YYYY-MM`` in an archive's name; other files share one partition."""
    year, month = archives.requested_month("source_path")
    return F.coalesce(year_month_label(year, month), F.lit("other"))


def ingest_batch(wh: Warehouse, batch: DataFrame, batch_id: int, landed_files: DataFrame, load_time: _dt.datetime) -> None:
    """Keep the lines of ``batch`` and bring every month that it touches up to date."""
    lines = batch.select(*ARCHIVE_LINES.names, _archive_month().alias("archive_month"), F.lit(batch_id).alias("batch_id"))
    lines.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("archive_month", "batch_id").parquet(_path(wh, "lines"))
    touched = [r.source_path for r in batch.select("source_path").distinct().collect()]
    _add(wh, [(path, batch_id) for path in touched], LANDED_ARCHIVES, "archives")
    settle_months(wh, landed_files, load_time, touched)


def settle_months(wh: Warehouse, landed_files: DataFrame, load_time: _dt.datetime, touched: Sequence[str] = ()) -> None:
    """Let each month be held by its newest accepted archive, after new lines of ``touched`` archives or new listings.

    Only months with such archives are read.  Paths, landing times and outcomes
    of archives reach the driver, lines don't.
    """
    progress = _read(wh, PROGRESS, "progress")
    outcomes = {r.source_path: r.status for r in progress.groupBy("source_path").agg(F.max_by("status", "step").alias("status")).collect()}
    months = progress.groupBy("year", "month").agg(F.max_by("holder", "step").alias("holder"), F.max("step").alias("step")).collect()
    holders, step = {(r.year, r.month): r.holder for r in months}, 1 + max((r.step for r in months), default=0)

    candidates: dict[tuple[int, int], list[str]] = {}
    held: set[tuple[int, int]] = set()
    landed = _read(wh, LANDED_ARCHIVES, "archives").select("source_path").distinct()
    for r in ready_archives(landed_files, landed).orderBy(F.desc("modified_at"), F.desc("path")).collect():
        month, known = (r.year, r.month), r.path in outcomes and r.path not in touched
        if month in held or (known and outcomes[r.path] == "rejected"):
            continue
        if known and holders.get(month) == r.path:
            held.add(month)
        else:
            candidates.setdefault(month, []).append(r.path)
    if not candidates:
        return
    _save_months(wh, candidates)
    lines = _read(wh, StructType([*ARCHIVE_LINES, StructField("archive_month", StringType())]), "lines")
    lines = lines.where(F.col("archive_month").isin([f"{year:04d}-{month:02d}" for year, month in candidates])).drop("archive_month")
    tried = load_newest_archives(wh, lines, candidates, load_time)

    rows = []
    for month, paths in candidates.items():
        loaded = next((path for path in paths if path in tried and tried[path].status == "loaded"), None)
        holder = loaded or (holders.get(month) if month in held else None)
        if holder is None and holders.get(month):
            wh.write_month(_read(wh, FLIGHTS, "replaced").where((F.col("year") == month[0]) & (F.col("month") == month[1])), *month)
        rows += [(step, *month, path, tried[path].status, holder) for path in paths if path in tried]
    _add(wh, rows, PROGRESS, "progress")


def _save_months(wh: Warehouse, months: Iterable[tuple[int, int]]) -> None:
    """Keep the rows that months have before their first archive is loaded."""
    saved = {tuple(r) for r in _read(wh, SAVED_MONTHS, "saved").collect()}
    if new := sorted(set(months) - saved):
        rows = wh.flights().where(reduce(or_, [(F.col("year") == year) & (F.col("month") == month) for year, month in new]))
        rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("year", "month").parquet(_path(wh, "replaced"))
        _add(wh, new, SAVED_MONTHS, "saved")


def archive_ingest_stream(spark: SparkSession, lines_dir: str, landed_files: Callable[[], DataFrame], wh: Warehouse,
                          checkpoint: str, load_time: _dt.datetime,
                          max_files_per_trigger: int | None = None, available_now: bool = True):
    """Start the ingest stream; returns the StreamingQuery (finished when ``available_now``).

    ``landed_files`` reads the current listing; it is called for every batch,
    and at the start, as new listings alone start no batch.
    """
    settle_months(wh, landed_files(), load_time)
    reader = spark.readStream.schema(ARCHIVE_LINES)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    lines = reader.parquet(lines_dir)

    def apply(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        ingest_batch(wh, batch, batch_id, landed_files(), load_time)
        batch.unpersist()

    writer = lines.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="5 minutes")
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query
