"""Flight records from the bytes of landed files: monthly zip archives and plain CSV extracts.

Spark opens neither zip archives nor files that each have columns in an order
of their own, so every file is read in the task that holds it.  Records leave it
in bounded Arrow batches.  A file that can't be used gives a single row with the
reason instead, and the others load.
"""

from __future__ import annotations

import csv
import io
import zipfile
import zlib
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightdeck.functions import parse_decimal, parse_flight_date, parse_rounded_int
from flightdeck.schemas import DOUBLE_COLUMNS, HEADER_ALIASES, INT_COLUMNS, TARGET_COLUMNS
from flightdeck.sources.archives import ARCHIVE_NAME_PATTERN
from flightdeck.sources.landing import MIN_ARCHIVE_BYTES

RECORDS_PER_BATCH = 20_000

_TEXT_SCHEMA = ", ".join(["source_path string", "source_file string", "row_no int", *[f"{c} string" for c in TARGET_COLUMNS], "reason string"])
_NAMES = ["source_path", "source_file", "row_no", *TARGET_COLUMNS, "reason"]
_TYPES = [pa.string(), pa.string(), pa.int32(), *[pa.string()] * (len(TARGET_COLUMNS) + 1)]


class Unusable(Exception):
    """Why a file gives no rows."""


def landed_contents(spark: SparkSession, folder: str) -> DataFrame:
    """``path``, ``modified_at``, ``length`` and ``content`` of every file under a folder."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(folder)
    return files.select("path", F.col("modificationTime").alias("modified_at"), "length", "content")


def _archive_text(content: bytes) -> io.TextIOBase:
    """The text of the first CSV member of an archive, checked for damage before any of it is used."""
    if len(content) < MIN_ARCHIVE_BYTES:
        raise Unusable("too small")
    try:
        archive = zipfile.ZipFile(io.BytesIO(content))
        member = next((m for m in archive.namelist() if m.lower().endswith(".csv")), None)
        if member is None:
            raise Unusable("no CSV member")
        with archive.open(member) as data:
            while data.read(1 << 20):
                pass
        return io.TextIOWrapper(archive.open(member), encoding="utf-8-sig", errors="replace", newline="")
    except (zipfile.BadZipFile, zlib.error, EOFError, OSError, RuntimeError, ValueError) as damage:
        raise Unusable("not a readable zip archive") from damage


def _plain_text(content: bytes) -> io.TextIOBase:
    return io.TextIOWrapper(io.BytesIO(content), encoding="utf-8-sig", errors="replace", newline="")


def _alias_positions(header: list[str]) -> list[int]:
    """Where each flight column is under one of its aliases: for each alias in turn an exact match, then one in another case."""
    lower = [name.lower() for name in header]
    positions = []
    for column, aliases in HEADER_ALIASES.items():
        found = (cells.index(name) for alias in aliases for cells, name in ((header, alias), (lower, alias.lower())) if name in cells)
        positions.append(next(found, None))
        if positions[-1] is None:
            raise Unusable(f"no column for {column}")
    return positions


def _named_positions(header: list[str]) -> list[int]:
    if missing := [column for column in TARGET_COLUMNS if column not in header]:
        raise Unusable(f"no column {missing[0]}")
    return [header.index(column) for column in TARGET_COLUMNS]


def _records(text: io.TextIOBase) -> Iterator[list[str]]:
    """The records of CSV text; lines of white space alone are none."""
    csv.field_size_limit(1 << 30)
    return (cells for cells in csv.reader(text) if len(cells) > 1 or (cells and cells[0].strip()))


def _read(files: DataFrame, open_text: Callable[[bytes], io.TextIOBase], find_columns: Callable[[list[str]], list[int]]) -> DataFrame:
    """All records as text, numbered within their file, and one row with a ``reason`` for each file without any."""
    def batch_of(path: str, first: int, rows: list[list[str | None]], reason: str | None = None) -> pa.RecordBatch:
        columns = [*zip(*rows)] if rows else [[None]] * len(TARGET_COLUMNS)
        n = max(len(rows), 1)
        numbers = range(first, first + n) if rows else [None]
        values = [[path] * n, [path.rsplit("/", 1)[-1]] * n, numbers, *columns, [reason] * n]
        return pa.RecordBatch.from_arrays([pa.array(v, t) for v, t in zip(values, _TYPES)], names=_NAMES)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(batch.column("path"), batch.column("content")):
                path, first, rows = path.as_py(), 1, []
                try:
                    records = _records(open_text(content.as_py() or b""))
                    positions = find_columns(next(records, []))
                    for cells in records:
                        rows.append([cells[at] or None if at < len(cells) else None for at in positions])
                        if len(rows) == RECORDS_PER_BATCH:
                            yield batch_of(path, first, rows)
                            first, rows = first + len(rows), []
                    if rows or first == 1:
                        yield batch_of(path, first, rows, None if rows else "no records")
                except Unusable as why:
                    yield batch_of(path, 1, [], str(why))

    return files.select("path", "content").mapInArrow(run, _TEXT_SCHEMA)


def _split(records: DataFrame, folder: str) -> tuple[DataFrame, DataFrame]:
    """Store what was read, so that every file is opened once, and part the records from the files without any."""
    records.write.parquet(folder)
    stored = records.sparkSession.read.schema(_TEXT_SCHEMA).parquet(folder)
    return stored.where("row_no IS NOT NULL").drop("reason"), stored.where("row_no IS NULL").select("source_path", "reason")


def zip_csv_scan(files: DataFrame, folder: str) -> tuple[DataFrame, DataFrame]:
    """Records of the monthly archives among ``files``, as text, and the archives that gave none.

    An archive ``otp_YYYY_MM.zip`` is read if it has at least 1,000 bytes, is a
    sound zip file and has a member ending in ``.csv``, of which the first
    counts.  Its header may use any known vintage of column names.  Both
    results are read from a new table in ``folder``.
    """
    archives = files.where(F.regexp_like("path", F.lit("(^|/)" + ARCHIVE_NAME_PATTERN)))
    return _split(_read(archives, _archive_text, _alias_positions), folder)


def csv_scan(files: DataFrame, folder: str) -> tuple[DataFrame, DataFrame]:
    """Typed records of the ``.csv`` files among ``files``, and the files that were refused.

    Headers name the flight columns exactly, in any order.  Codes and flight
    numbers stay as written.  A file is refused if it lacks a column or if any
    of its records has no real date.  Both results are read from a new table in
    ``folder``.
    """
    text, refused = _split(_read(files.where(F.col("path").endswith(".csv")), _plain_text, _named_positions), folder)
    dated = text.withColumn("fl_date", parse_flight_date("fl_date"))
    undated = dated.where("fl_date IS NULL").groupBy("source_path").agg(F.format_string("no real date in record %d", F.min("row_no")).alias("reason"))
    typed = dated.select("source_path", "source_file", "row_no", *[
        parse_rounded_int(c).alias(c) if c in INT_COLUMNS else parse_decimal(c).alias(c) if c in DOUBLE_COLUMNS else F.col(c) for c in TARGET_COLUMNS])
    return typed.join(undated.select("source_path"), "source_path", "left_anti"), refused.where("reason <> 'no records'").unionByName(undated)
