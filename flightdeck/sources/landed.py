"""Readers for files as they land: listings, lines of zip archives, weather JSON.

``records`` reads whole flight records from archives and CSV extracts instead.

* ``landed_listing`` lists a landing folder with Spark's ``binaryFile``
  source and records, per file, its size, time, first bytes and (for zip
  archives) the member names.
* ``archive_lines_from_zips`` turns landed archives into the
  ``archive_lines`` relation the loaders read: one row per line of the first
  CSV member, where a line break inside quotes doesn't end a line.  Spark cannot open zip archives, so this is the one step that
  runs Python on executors: ``mapInArrow`` decodes each archive in the task
  that read it and streams its lines out in bounded Arrow batches.  An
  archive is not splittable, so parallelism is one task per archive.
* ``read_weather_files`` reads whole JSON files as one text value each.

Executors must be able to import this package (ship it with
``SparkContext.addPyFile`` or install it on the cluster).
"""

from __future__ import annotations

import io
import zipfile
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

LINES_PER_BATCH = 50_000

LISTING_SCHEMA = ("path string, file_name string, length bigint, modified_at timestamp, magic binary, "
                  "members array<string>")
LINES_SCHEMA = "source_path string, line_no int, line string"


def _members(content: bytes) -> list[str] | None:
    try:
        with zipfile.ZipFile(io.BytesIO(content)) as zf:
            return zf.namelist()
    except (zipfile.BadZipFile, OSError, ValueError):
        return None


def _listing_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        paths = batch.column("path").to_pylist()
        contents = batch.column("content").to_pylist()
        yield pa.RecordBatch.from_pydict(
            {
                "path": paths,
                "file_name": [p.rsplit("/", 1)[-1] for p in paths],
                "length": batch.column("length").to_pylist(),
                "modified_at": batch.column("modificationTime").to_pylist(),
                "magic": [c[:4] for c in contents],
                "members": [_members(c) for c in contents],
            },
            schema=pa.schema([
                ("path", pa.string()), ("file_name", pa.string()), ("length", pa.int64()),
                ("modified_at", pa.timestamp("us", tz="UTC")), ("magic", pa.binary()),
                ("members", pa.list_(pa.string())),
            ]),
        )


def landed_listing(spark: SparkSession, folder: str, recursive: bool = True) -> DataFrame:
    """The ``landed_files`` relation for every file under ``folder``."""
    raw = spark.read.format("binaryFile").option("recursiveFileLookup", str(recursive).lower()).load(folder)
    return raw.mapInArrow(_listing_batches, LISTING_SCHEMA)


def _first_csv_member(names: list[str]) -> str | None:
    for n in names:
        if n.lower().endswith(".csv"):
            return n
    return None


def _archive_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema([("source_path", pa.string()), ("line_no", pa.int32()), ("line", pa.string())])
    for batch in batches:
        for path, content in zip(batch.column("path").to_pylist(), batch.column("content").to_pylist()):
            try:
                zf = zipfile.ZipFile(io.BytesIO(content))
                member = _first_csv_member(zf.namelist())
            except (zipfile.BadZipFile, OSError, ValueError):
                continue
            if member is None:
                continue
            nos: list[int] = []
            lines: list[str] = []
            with zf.open(member) as raw:
                text = io.TextIOWrapper(raw, encoding="utf-8", errors="replace", newline="")
                for i, line in enumerate(text, start=1):
                    while line.count('"') % 2 and (more := next(text, None)) is not None:
                        line += more
                    nos.append(i)
                    lines.append(line.rstrip("\r\n"))
                    if len(lines) >= LINES_PER_BATCH:
                        yield pa.RecordBatch.from_pydict(
                            {"source_path": [path] * len(lines), "line_no": nos, "line": lines}, schema=schema)
                        nos, lines = [], []
            if lines:
                yield pa.RecordBatch.from_pydict(
                    {"source_path": [path] * len(lines), "line_no": nos, "line": lines}, schema=schema)


def archive_lines_from_zips(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Lines of the first CSV member of each readable archive at ``paths``."""
    raw = spark.read.format("binaryFile").load(paths)
    return raw.select("path", "content").mapInArrow(_archive_lines, LINES_SCHEMA)


def read_weather_files(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Whole weather JSON files as (path, body); a missing path fails the read."""
    return spark.read.text(paths, wholetext=True).select(
        F.col("_metadata.file_path").alias("path"), F.col("value").alias("body")
    )
