"""Data tests and data-quality reports.

Every check returns a DataFrame of failures, so failing rows can be inspected
at any scale; none collects rows to the driver.  Counting checks are single
aggregates (partial per task, then merged), and key checks group by the key.
"""

from __future__ import annotations

import datetime as _dt
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from flightdeck.functions import norm_code, year_month_label
from flightdeck.schemas import FLIGHTS, RAW_REQUIRED

WARN_AFTER = _dt.timedelta(hours=24)
ERROR_AFTER = _dt.timedelta(days=7)


class ConstraintViolation(Exception):
    """A batch broke a required-column or key rule and was not written."""


def _status(failures: Column) -> Column:
    return F.when(failures == 0, F.lit("pass")).otherwise(F.lit("fail"))


def check_not_null(df: DataFrame, columns: list[str]) -> DataFrame:
    """NULL count per column (empty strings are not NULL), one aggregate pass."""
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    stacked = counts.select(
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("failures")) for c in columns])
        ).alias("t")
    ).select("t.column_name", "t.failures")
    return stacked.withColumn("status", _status(F.col("failures")))


def check_unique(df: DataFrame, column: str | Column) -> DataFrame:
    """Non-NULL values that occur more than once, with their occurrence counts."""
    value = (F.col(column) if isinstance(column, str) else column).cast(StringType()).alias("value")
    return (
        df.select(value)
        .where(F.col("value").isNotNull())
        .groupBy("value")
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .where(F.col("occurrences") > 1)
    )


def check_relationships(child: DataFrame, parents: dict[str, tuple[DataFrame, str]]) -> DataFrame:
    """Non-NULL child keys with no parent row, counted per column and value.

    ``parents`` gives the parent and its key for each column of the child.  All
    columns are counted in one pass over the child; only the counts meet the
    parents, in an anti join, which a repeated parent key doesn't multiply.
    """
    pairs = F.array(*[F.struct(F.lit(c).alias("check_column"), F.col(c).cast("string").alias("value")) for c in parents])
    keys = child.select(F.inline(pairs)).where("value IS NOT NULL").groupBy("check_column", "value").agg(F.count("*").alias("orphan_rows"))
    known = reduce(DataFrame.unionByName, [parent.select(F.lit(c).alias("check_column"), F.col(field).cast("string").alias("value")) for c, (parent, field) in parents.items()])
    return keys.join(known, ["check_column", "value"], "left_anti")


def check_accepted_values(df: DataFrame, column: str, accepted: list[str]) -> DataFrame:
    """Distinct non-NULL values outside ``accepted``, with their row counts."""
    c = F.col(column)
    return (
        df.where(c.isNotNull() & ~c.isin(*accepted))
        .groupBy(c.cast(StringType()).alias("value"))
        .agg(F.count(F.lit(1)).alias("row_count"))
    )


def freshness_status(age_micros: Column, warn_after: _dt.timedelta = WARN_AFTER,
                     error_after: _dt.timedelta = ERROR_AFTER) -> Column:
    """``error`` past ``error_after`` or when unknown, ``warn`` past ``warn_after``."""
    warn_us = int(warn_after.total_seconds() * 1_000_000)
    error_us = int(error_after.total_seconds() * 1_000_000)
    return (
        F.when(age_micros.isNull(), F.lit("error"))
        .when(age_micros > error_us, F.lit("error"))
        .when(age_micros > warn_us, F.lit("warn"))
        .otherwise(F.lit("pass"))
    )


def source_freshness(sources: dict[str, DataFrame], as_of: _dt.datetime,
                     column: str = "loaded_at") -> DataFrame:
    """Age of each source's latest load against ``as_of``; empty means error."""
    as_of_col = F.lit(as_of).cast("timestamp")
    parts = []
    for name, df in sources.items():
        parts.append(df.agg(F.max(column).alias("last_loaded_at")).select(
            F.lit(name).alias("source"), "last_loaded_at"
        ))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    age_us = F.unix_micros(as_of_col) - F.unix_micros(F.col("last_loaded_at"))
    return out.select(
        "source",
        "last_loaded_at",
        F.floor(age_us / 1_000_000).cast("bigint").alias("age_seconds"),
        freshness_status(age_us).alias("status"),
    )


def _blank_or_null(df: DataFrame, column: str) -> Column:
    c = F.col(column)
    if isinstance(df.schema[column].dataType, StringType):
        return c.isNull() | (F.regexp_replace(c, r"^\s+|\s+$", "") == "")
    return c.isNull()


def constraint_report(table_name: str, df: DataFrame, required: list[str],
                      key: list[Column] | None = None) -> DataFrame:
    """One row per rule of one table: ``not_null:COLUMN`` and, with a key, ``key``.

    Key failures count surplus rows (rows minus distinct keys).  ``accepted``
    is false on every row of the table when any rule fails.
    """
    aggs = [F.count_if(_blank_or_null(df, c)).alias(c) for c in required]
    counts = df.agg(*aggs)
    rules = [F.struct(F.lit(f"not_null:{c}").alias("rule"), F.col(c).cast("bigint").alias("failures"))
             for c in required]
    report = counts.select(F.explode(F.array(*rules)).alias("r")).select("r.rule", "r.failures")
    if key is not None:
        per_key = df.groupBy(*key).agg(F.count(F.lit(1)).alias("n"))
        surplus = per_key.agg(F.coalesce(F.sum(F.col("n") - 1), F.lit(0)).cast("bigint").alias("failures"))
        report = report.unionByName(surplus.select(F.lit("key").alias("rule"), "failures"))
    accepted = F.max(F.col("failures")).over(Window.partitionBy(F.lit(table_name))) == 0
    return report.select(
        F.lit(table_name).alias("table_name"), "rule", "failures", accepted.alias("accepted")
    )


def raw_constraints(flights: DataFrame | None = None, weather: DataFrame | None = None,
                    airports: DataFrame | None = None, load_runs: DataFrame | None = None) -> DataFrame:
    """Required-column and key rules of the raw tables, for the tables given."""
    parts = []
    if flights is not None:
        parts.append(constraint_report("flight_rows", flights, RAW_REQUIRED["flight_rows"]))
    if weather is not None:
        parts.append(constraint_report("weather_daily", weather, RAW_REQUIRED["weather_daily"],
                                       [norm_code("airport_iata"), F.col("weather_date")]))
    if airports is not None:
        parts.append(constraint_report("airports", airports, RAW_REQUIRED["airports"],
                                       [norm_code("iata_code")]))
    if load_runs is not None:
        parts.append(constraint_report("load_runs", load_runs, RAW_REQUIRED["load_runs"],
                                       [F.col("run_id")]))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def enforce_constraints(report: DataFrame) -> None:
    """Raise ``ConstraintViolation`` when any rule in ``report`` failed.

    Only the failing rules (a handful of rows) reach the driver.
    """
    failed = report.where(F.col("failures") > 0).select("table_name", "rule", "failures").collect()
    if failed:
        detail = ", ".join(f"{r.table_name} {r.rule}: {r.failures}" for r in failed)
        raise ConstraintViolation(f"batch rejected: {detail}")


def weather_key_collisions(weather_daily: DataFrame, staged_flights: DataFrame) -> DataFrame:
    """Normalised weather keys held by several stored rows, with affected flights.

    Flights are pre-aggregated per (origin, day) before the join, so the join
    sees one row per key on each side.
    """
    keyed = weather_daily.select(
        norm_code("airport_iata").alias("airport_iata"), "weather_date", F.col("airport_iata").alias("_stored")
    )
    collisions = keyed.groupBy("airport_iata", "weather_date").agg(
        F.count(F.lit(1)).alias("_rows"), F.count_distinct("_stored").alias("stored_codes")
    ).where(F.col("_rows") > 1)
    per_day = staged_flights.groupBy(
        F.col("origin").alias("_origin"), F.col("fl_date").alias("_day")
    ).agg(F.count(F.lit(1)).alias("_flights"))
    joined = collisions.join(
        per_day,
        (collisions["airport_iata"] == per_day["_origin"]) & (collisions["weather_date"] == per_day["_day"]),
        "left",
    )
    return joined.select(
        "airport_iata", "weather_date", "stored_codes",
        F.coalesce(F.col("_flights"), F.lit(0)).cast("bigint").alias("flights_affected"),
    )


def duplicate_flight_rows(flight_rows: DataFrame) -> DataFrame:
    """Per archive file: distinct rows stored more than once, and surplus rows.

    Nearly all rows are distinct, so tasks hold each row's 128-bit fingerprint
    rather than its 28 columns.  Hashes skip NULLs; the fingerprint therefore
    covers which columns are NULL, and NULL equals only NULL.
    """
    all_cols = [f.name for f in FLIGHTS.fields]
    content = [*all_cols, *[F.col(c).isNull() for c in all_cols]]
    groups = (
        flight_rows.select("source_file", F.xxhash64(*content).alias("_a"), F.xxhash64(F.lit(1), *content).alias("_b"))
        .groupBy("source_file", "_a", "_b").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1)
    )
    return groups.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("distinct_rows"),
        F.sum(F.col("_n") - 1).cast("bigint").alias("extra_rows"),
    )


def mislabelled_month_rows(flight_rows: DataFrame) -> DataFrame:
    """Flights filed under a (year, month) other than their flight date's."""
    fy, fm = F.year("fl_date"), F.month("fl_date")
    return (
        flight_rows.where(
            F.col("year").isNotNull() & F.col("month").isNotNull()
            & ((F.col("year") != fy) | (F.col("month") != fm))
        )
        .groupBy("year", "month", fy.alias("fl_year"), fm.alias("fl_month"))
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def load_reconciliation(staged_runs: DataFrame, flight_rows: DataFrame) -> DataFrame:
    """Latest successful audited count per month next to the stored row count.

    Runs and flights without a month together make one NULL month, which never matches.
    """
    audited = (
        staged_runs.where((F.col("source_name") == "bts_flights") & (F.col("status") == "ok"))
        .groupBy(F.col("notes").alias("year_month"))
        .agg(F.max_by("row_count", F.struct("finished_at", "run_id")).alias("audited_rows"))
    )
    has_month = F.col("year").isNotNull() & F.col("month").isNotNull()
    stored = (
        flight_rows.groupBy(F.when(has_month, year_month_label("year", "month")).alias("year_month"))
        .agg(F.count(F.lit(1)).alias("stored_rows"))
    )
    # Grouping both sides together, unlike a join, also brings their NULL months together.
    both = audited.unionByName(stored, allowMissingColumns=True).groupBy("year_month").agg(
        F.max("audited_rows").alias("audited_rows"), F.max("stored_rows").alias("_stored"))
    matches = F.col("year_month").isNotNull() & (F.col("audited_rows") == F.col("_stored"))
    return both.select(
        "year_month",
        "audited_rows",
        F.coalesce(F.col("_stored"), F.lit(0)).cast("bigint").alias("stored_rows"),
        F.coalesce(matches, F.lit(False)).alias("matches"),
    )


def stale_and_failed_loads(staged_runs: DataFrame) -> DataFrame:
    """Runs not ``ok`` or never finished, flagged when a later ok run replaced them.

    The latest ok run per (source, notes) is a pre-aggregate with one row per
    loaded month or year; it is broadcast back to the flagged runs, so no
    group of repeated loads is gathered into one task.
    """
    last_ok = staged_runs.where(F.col("status") == "ok").groupBy(
        F.col("source_name").alias("_s"), F.col("notes").alias("_n")
    ).agg(F.max("run_id").alias("_last_ok"))
    flagged = staged_runs.where((F.col("status") != "ok") | F.col("finished_at").isNull())
    joined = flagged.join(
        last_ok,
        flagged["source_name"].eqNullSafe(last_ok["_s"]) & flagged["notes"].eqNullSafe(last_ok["_n"]),
        "left",
    )
    return joined.select(
        "run_id", "source_name", "notes", "status", "started_at",
        F.coalesce(F.col("_last_ok") > F.col("run_id"), F.lit(False)).alias("superseded"),
    )


# Expected-result SQL (DuckDB dialect) over the stored tables, used by the tests.
CHECK_NOT_NULL_FLIGHTS_SQL = """
WITH c AS (
  SELECT count(*) FILTER (WHERE fl_date IS NULL) AS fl_date,
         count(*) FILTER (WHERE op_unique_carrier IS NULL) AS op_unique_carrier,
         count(*) FILTER (WHERE origin IS NULL) AS origin,
         count(*) FILTER (WHERE dest IS NULL) AS dest
  FROM flight_rows)
SELECT column_name, failures, CASE WHEN failures = 0 THEN 'pass' ELSE 'fail' END AS status
FROM (UNPIVOT c ON fl_date, op_unique_carrier, origin, dest INTO NAME column_name VALUE failures)
"""

DUPLICATE_FLIGHT_ROWS_SQL = """
WITH g AS (SELECT source_file, count(*) AS n FROM flight_rows GROUP BY ALL_COLUMNS HAVING count(*) > 1)
SELECT source_file, count(*) AS distinct_rows, CAST(sum(n - 1) AS BIGINT) AS extra_rows
FROM g GROUP BY source_file
""".replace("ALL_COLUMNS", ", ".join(f.name for f in FLIGHTS.fields))

MISLABELLED_MONTH_ROWS_SQL = """
SELECT year, month, CAST(year(fl_date) AS INTEGER) AS fl_year, CAST(month(fl_date) AS INTEGER) AS fl_month,
       count(*) AS rows
FROM flight_rows
WHERE year IS NOT NULL AND month IS NOT NULL
  AND (year <> year(fl_date) OR month <> month(fl_date))
GROUP BY 1, 2, 3, 4
"""


def _blank_sql(c: str) -> str:
    return f"count(*) FILTER (WHERE {c} IS NULL OR regexp_replace(CAST({c} AS VARCHAR), '^\\s+|\\s+$', '', 'g') = '')"


def _not_null_sql(table: str, cols: list[str], string_cols: set[str]) -> str:
    parts = []
    for c in cols:
        expr = _blank_sql(c) if c in string_cols else f"count(*) FILTER (WHERE {c} IS NULL)"
        parts.append(f"SELECT '{table}' AS table_name, 'not_null:{c}' AS rule, {expr} AS failures FROM {table}")
    return " UNION ALL ".join(parts)


RAW_CONSTRAINTS_SQL = f"""
WITH rules AS (
  {_not_null_sql("flight_rows", RAW_REQUIRED["flight_rows"], {"op_unique_carrier", "origin", "dest"})}
  UNION ALL {_not_null_sql("weather_daily", RAW_REQUIRED["weather_daily"], {"airport_iata"})}
  UNION ALL SELECT 'weather_daily', 'key', count(*) - count(DISTINCT (upper(trim(airport_iata)), weather_date))
            FROM weather_daily
  UNION ALL {_not_null_sql("airports", RAW_REQUIRED["airports"], {"iata_code"})}
  UNION ALL SELECT 'airports', 'key', count(*) - count(DISTINCT upper(trim(iata_code))) FROM airports
  UNION ALL {_not_null_sql("load_runs", RAW_REQUIRED["load_runs"], {"source_name", "status"})}
  UNION ALL SELECT 'load_runs', 'key', count(*) - count(DISTINCT run_id) FROM load_runs)
SELECT table_name, rule, CAST(failures AS BIGINT) AS failures,
       max(failures) OVER (PARTITION BY table_name) = 0 AS accepted
FROM rules
"""

SOURCE_FRESHNESS_LATEST_LOAD_SQL = """
WITH l AS (SELECT 'flights' AS source, max(loaded_at) AS last_loaded_at FROM flight_rows
           UNION ALL SELECT 'weather', max(loaded_at) FROM weather_daily),
     a AS (SELECT max(last_loaded_at) AS as_of FROM l)
SELECT source, last_loaded_at,
       CAST(floor((epoch_us(as_of) - epoch_us(last_loaded_at)) / 1000000) AS BIGINT) AS age_seconds,
       CASE WHEN last_loaded_at IS NULL THEN 'error'
            WHEN epoch_us(as_of) - epoch_us(last_loaded_at) > 604800000000 THEN 'error'
            WHEN epoch_us(as_of) - epoch_us(last_loaded_at) > 86400000000 THEN 'warn'
            ELSE 'pass' END AS status
FROM l, a
"""
