"""The daily chain: check landed files, load flights, load weather, build.

Each step is retried a bounded number of times, but an error that a retry
can't heal (no ready month, a broken rule) is not.  A step that fails for good
raises ``StepFailed`` with the step log, as later steps depend on it.  Every step
is idempotent (month and version replacement), so a retry or a rerun of the
whole chain converges to the same tables.  The newest acceptable archive of each
month is loaded, whichever landing folder it is in.  The chain returns its step log; a build whose
data tests fail is logged as ``tests failed``.
"""

from __future__ import annotations

import datetime as _dt
import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightdeck.operators.quality import ConstraintViolation
from flightdeck.plans import build, loads
from flightdeck.plans.warehouse import Warehouse
from flightdeck.sources import landing

STEP_LOG_SCHEMA = "step string, attempt int, status string, detail string"


NOT_HEALED_BY_RETRY = (loads.NoReadyMonth, loads.MissingPayload, build.FreshnessGateFailed, ConstraintViolation)


class StepFailed(RuntimeError):
    """A step failed for good; ``log`` has all attempts so far."""

    def __init__(self, log: list[tuple]):
        super().__init__(f"{log[-1][0]}: {log[-1][3]}")
        self.log = log


def _run_step(log: list, name: str, fn, retries: int, wait_seconds: float) -> None:
    for attempt in range(1, retries + 2):
        try:
            result = fn()
        except Exception as exc:  # a failed attempt is logged and retried
            log.append((name, attempt, "error", f"{type(exc).__name__}: {exc}"))
            if isinstance(exc, NOT_HEALED_BY_RETRY):
                break
            if attempt <= retries and wait_seconds:
                time.sleep(wait_seconds)
            continue
        log.append((name, attempt, "ok", result))
        return
    raise StepFailed(log)


def daily_refresh_run(spark: SparkSession, wh: Warehouse, landed_files: DataFrame, archive_lines: DataFrame,
                      weather_payloads: DataFrame, hub_list: DataFrame, carrier_seed: DataFrame,
                      year: int, weather_path: str, load_time: _dt.datetime,
                      retries: int = 2, wait_seconds: float = 0.0, require_weather: bool = False) -> DataFrame:
    """Run the chain for one year and return the step log.

    With ``require_weather`` the first step also fails if the weather file is missing.
    """
    log: list[tuple] = []
    ready = landing.source_manifest(landed_files, year).where(F.col("ready")).select("month", F.col("file_path").alias("path"))
    newest_first = ready.join(landed_files.select("path", "modified_at"), "path").orderBy(F.desc("modified_at"), F.desc("path"))
    candidates: dict[tuple[int, int], list[str]] = {}
    for r in newest_first.collect():  # one row for each archive of the year
        candidates.setdefault((year, r["month"]), []).append(r["path"])

    def check_landed():
        if not candidates:
            raise loads.NoReadyMonth(f"no ready archive for {year}")
        if require_weather and weather_payloads.where(F.col("path") == weather_path).isEmpty():
            raise loads.MissingPayload(weather_path)
        return f"{len(candidates)} months are ready"

    _run_step(log, "check_landed_files", check_landed, retries, wait_seconds)

    def load_flights():
        tried = loads.load_newest_archives(wh, archive_lines, candidates, load_time)
        return f"{sum(o.status == 'loaded' for o in tried.values())} of {len(candidates)} months loaded"

    _run_step(log, "load_flights", load_flights, retries, wait_seconds)

    def load_weather():
        loads.load_weather_year(spark, wh, hub_list, weather_payloads, weather_path, year, load_time)
        return weather_path

    _run_step(log, "load_weather", load_weather, retries, wait_seconds)

    def build_step():
        report = build.build_warehouse(spark, wh, carrier_seed, load_time)
        failed = report.where(F.col("status") == "fail").count()
        return f"{failed} failing tests"

    _run_step(log, "build_warehouse", build_step, retries, wait_seconds)
    if not log[-1][3].startswith("0 "):
        log[-1] = (*log[-1][:2], "tests failed", log[-1][3])
    return spark.createDataFrame(log, STEP_LOG_SCHEMA)
