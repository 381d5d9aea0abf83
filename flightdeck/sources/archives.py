"""Archive lines to typed flight rows.

Landed monthly archives arrive as text lines (``archive_lines``: one row per
CSV line of the archive's CSV member, line 1 being the header).  Header
vintages differ in names, case, order and extra columns, so every archive
resolves its own header; reading many archives with one shared header would
silently swap columns.

All steps are column expressions or small joins:

* header resolution explodes each header (one row per archive) and meets a
  fixed alias table;
* data lines are parsed with ``from_csv`` (quotes and embedded commas
  handled in the JVM) and each target column is picked by its per-archive
  position, so lines are never grouped by archive;
* per-archive facts (header positions, a bad date anywhere in the archive)
  are aggregated to one row per archive and joined back; that side is
  bounded by the number of archive files.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flightdeck.functions import parse_decimal, parse_flight_date, parse_rounded_int, strip_ws
from flightdeck.schemas import DOUBLE_COLUMNS, HEADER_ALIASES, INT_COLUMNS, REQUIRED_CODES, TARGET_COLUMNS
from flightdeck.session import stored

ARCHIVE_NAME_PATTERN = r"otp_([0-9]{4})_([0-9]{2})\.zip$"
NUMERIC_COLUMNS = [c for c in TARGET_COLUMNS if c in INT_COLUMNS or c in DOUBLE_COLUMNS]


def alias_table(spark: SparkSession) -> DataFrame:
    """The header alias table as a small DataFrame: target, rank, alias."""
    rows = [
        (target, rank, alias)
        for target, aliases in HEADER_ALIASES.items()
        for rank, alias in enumerate(aliases)
    ]
    return spark.createDataFrame(rows, "target string, alias_rank int, alias string")


def file_name(path: str | Column = "source_path") -> Column:
    """Text after the last slash of a path."""
    p = F.col(path) if isinstance(path, str) else path
    return F.regexp_extract(p, r"([^/]*)$", 1)


def requested_month(path: str | Column = "source_path") -> tuple[Column, Column]:
    """(year, month) named by an ``otp_YYYY_MM.zip`` file name; NULL otherwise."""
    p = F.col(path) if isinstance(path, str) else path
    y = F.regexp_extract(p, ARCHIVE_NAME_PATTERN, 1)
    m = F.regexp_extract(p, ARCHIVE_NAME_PATTERN, 2)
    return (F.when(y != "", y.cast("int")), F.when(m != "", m.cast("int")))


def header_positions(archive_lines: DataFrame) -> DataFrame:
    """One row per archive: the header cell chosen for each target, and completeness.

    Header cells (line 1, split on commas) meet the fixed alias table in a
    broadcast left join.  The best cell per (archive, target) is the
    smallest (alias rank, exact-before-case-insensitive, position); the hits
    of one archive (at most 26) are then gathered into a map keyed by
    target.  Column ``_hit_<target>`` holds (header, position) or NULL.
    """
    spark = archive_lines.sparkSession
    headers = archive_lines.where(F.col("line_no") == 1).select(
        "source_path", F.posexplode(F.split(F.col("line"), ",", -1)).alias("position", "header")
    )
    aliases = F.broadcast(alias_table(spark))
    matches = headers.join(aliases, F.lower(headers["header"]) == F.lower(aliases["alias"]), "left")
    priority = F.col("alias_rank") * 2 + F.when(F.col("header") == F.col("alias"), 0).otherwise(1)
    best = matches.groupBy("source_path", "target").agg(
        F.min(F.struct(priority.alias("p"), F.col("position").cast("int").alias("position"),
                       F.col("header"))).alias("b")
    )
    hit = F.struct(F.col("b.header").alias("header"), F.col("b.position").alias("position"))
    per_archive = best.groupBy("source_path").agg(
        F.map_from_entries(F.collect_list(F.when(F.col("target").isNotNull(), F.struct("target", hit))))
        .alias("_hits")
    )
    return per_archive.select(
        "source_path",
        *[F.col("_hits")[t].alias(f"_hit_{t}") for t in TARGET_COLUMNS],
        (F.size("_hits") == len(TARGET_COLUMNS)).alias("complete"),
    )


def resolve_header_aliases(archive_lines: DataFrame) -> DataFrame:
    """For each archive and target column: the header cell that supplies it.

    For each alias in priority order an exact match wins, then a match
    ignoring case; the first hit wins (leftmost cell on a tie).  Targets
    with no match have NULL header and position; ``complete`` tells whether
    the archive supplies all 26 targets.
    """
    per_archive = header_positions(archive_lines)
    slots = F.array(*[
        F.struct(F.lit(t).alias("target"), F.col(f"_hit_{t}.header").alias("found_header"),
                 F.col(f"_hit_{t}.position").alias("position"))
        for t in TARGET_COLUMNS
    ])
    return per_archive.select("source_path", "complete", F.inline(slots)).select(
        "source_path", "target", "found_header", "position", "complete"
    )


def _is_blank(c: Column) -> Column:
    return c.isNull() | (strip_ws(c) == "")


def scan_archive_text(archive_lines: DataFrame, positions: DataFrame | None = None,
                      keep_line: bool = False) -> DataFrame:
    """Data lines of complete archives as the 26 target columns, still text.

    ``positions`` is ``header_positions(archive_lines)``, computed here when
    not given.
    """
    if positions is None:
        positions = header_positions(archive_lines)
    positions = positions.where(F.col("complete")).select(
        "source_path", *[F.col(f"_hit_{t}.position").alias(f"_pos_{t}") for t in TARGET_COLUMNS]
    )
    width_row = positions.agg(F.max(F.greatest(*[F.col(f"_pos_{t}") for t in TARGET_COLUMNS])).alias("w")).first()
    width = (width_row["w"] or 0) + 1
    schema = ", ".join(f"c{i} STRING" for i in range(width))
    data = archive_lines.where((F.col("line_no") > 1) & ~_is_blank(F.col("line")))
    # Parse each line into one array of cells before meeting the per-archive
    # positions, so the array is built once per line and every target is a
    # cheap positional pick from it.
    parsed = data.select(
        "source_path", "line_no", "line",
        F.from_csv(F.col("line"), schema, {"mode": "PERMISSIVE", "escape": '"'}).alias("_cells"),
    ).select(
        "source_path", "line_no", "line",
        F.array(*[F.col("_cells")[f"c{i}"] for i in range(width)]).alias("_arr"),
    )
    as_array = parsed.join(positions, "source_path")
    out = [
        file_name("source_path").alias("source_file"),
        F.col("source_path"),
        F.col("line_no"),
        *[F.get(F.col("_arr"), F.col(f"_pos_{t}")).alias(t) for t in TARGET_COLUMNS],
    ]
    if keep_line:
        out.append(F.col("line"))
    return as_array.select(*out)


def archive_csv_scan(archive_lines: DataFrame) -> DataFrame:
    """Data lines of every archive whose header resolves all targets, as text."""
    return scan_archive_text(archive_lines)


def coerce_fields(scanned: DataFrame) -> DataFrame:
    """Typed flight columns from text columns, row by row (no archive context).

    White space is stripped once per field in its own projection; the typed
    columns then read the stripped text.  Adds ``_bad_number``: some
    non-empty numeric field did not parse.
    """
    extra = [c for c in scanned.columns if c not in TARGET_COLUMNS]
    stripped = scanned.select(*extra, *[strip_ws(F.col(t)).alias(t) for t in TARGET_COLUMNS])
    cols: list[Column] = []
    for t in TARGET_COLUMNS:
        s = F.col(t)
        if t == "fl_date":
            cols.append(parse_flight_date(s, stripped=True).alias(t))
        elif t in REQUIRED_CODES:
            cols.append(F.when(s != "", F.upper(s)).alias(t))
        elif t == "op_carrier_fl_num":
            cols.append(F.when(s != "", s).alias(t))
        elif t in INT_COLUMNS:
            cols.append(parse_rounded_int(s, stripped=True).alias(t))
        else:
            cols.append(parse_decimal(s, stripped=True).alias(t))
    typed = stripped.select(
        *extra, *cols, *[(F.col(t) != "").alias(f"_given_{t}") for t in NUMERIC_COLUMNS]
    )
    bad_number = F.lit(False)
    for t in NUMERIC_COLUMNS:
        bad_number = bad_number | (F.coalesce(F.col(f"_given_{t}"), F.lit(False)) & F.col(t).isNull())
    return typed.select(*extra, *TARGET_COLUMNS, bad_number.alias("_bad_number"))


def with_bad_archive_flag(coerced: DataFrame) -> DataFrame:
    """Mark every row of an archive in which any flight date failed to parse."""
    bad = coerced.groupBy(F.col("source_path").alias("_bp")).agg(
        F.max(F.col("fl_date").isNull()).alias("bad_archive")
    )
    return coerced.join(bad, coerced["source_path"] == bad["_bp"]).drop("_bp")


def typed_archive_rows(archive_lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Typed data lines of complete archives, and the header positions of every archive, both stored.

    Each line is read and parsed once, however often the results are used.
    """
    positions = stored(header_positions(archive_lines), "archive-headers")
    return stored(coerce_fields(scan_archive_text(archive_lines, positions)), "archive-rows"), positions


def coerce_flight_fields(archive_lines: DataFrame) -> DataFrame:
    """Data lines of complete archives typed under the loader's rules, flagged per bad archive."""
    flagged = with_bad_archive_flag(typed_archive_rows(archive_lines)[0])
    return flagged.select(
        "source_path", "line_no", *TARGET_COLUMNS, "bad_archive"
    )


QUARANTINE_REASONS = ["bad_date", "missing_required", "outside_month", "bad_number"]


def fault_reason(year_req: Column, month_req: Column) -> Column:
    """First fault of a coerced row, in reason order; NULL for a clean row."""
    missing = F.col("op_unique_carrier").isNull() | F.col("origin").isNull() | F.col("dest").isNull()
    outside = (F.year("fl_date") != year_req) | (F.month("fl_date") != month_req) | year_req.isNull()
    return (
        F.when(F.col("fl_date").isNull(), F.lit("bad_date"))
        .when(missing, F.lit("missing_required"))
        .when(outside, F.lit("outside_month"))
        .when(F.col("_bad_number"), F.lit("bad_number"))
    )


def quarantine_bad_archive_rows(archive_lines: DataFrame) -> DataFrame:
    """Data lines that cannot be loaded, with the first reason that applies."""
    scanned = scan_archive_text(archive_lines, keep_line=True)
    coerced = coerce_fields(scanned)
    y, m = requested_month("source_path")
    return coerced.select("source_path", "line_no", fault_reason(y, m).alias("reason"), "line").where(
        F.col("reason").isNotNull()
    )
