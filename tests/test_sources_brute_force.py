"""File readers over the stored tables against plain-Python versions of the same rules."""

from __future__ import annotations

import csv
import datetime as dt
import json

import pyarrow.parquet as pq
import pytest

from flightdeck import queries
from flightdeck.schemas import HEADER_ALIASES, TARGET_COLUMNS
from flightdeck.sources.weather_json import MEASURE_ARRAYS

FOLDERS = ["sf001", "odd"]


def _get(arr, i):
    return arr[i] if arr is not None and i < len(arr) else None


@pytest.mark.parametrize("folder", FOLDERS)
def test_weather_files_match_python_json(spark, request, folder):
    tables_dir = request.getfixturevalue(folder)
    payloads = pq.read_table(f"{tables_dir}/weather_payloads.parquet").to_pylist()
    want_blocks, want_days = set(), set()
    for p in payloads:
        for b, block in enumerate(json.loads(p["body"])):
            daily = block.get("daily")
            times = daily.get("time") if daily else None
            want_blocks.add((p["path"], b, block.get("airport_iata"), daily is not None,
                             None if times is None else len(times)))
            for i, day in enumerate(times or []):
                measures = tuple(
                    (float(v) if dst != "weather_code" and v is not None else v)
                    for dst, src in MEASURE_ARRAYS.items() for v in [_get(daily.get(src), i)]
                )
                want_days.add((p["path"], b, i, block.get("airport_iata"), dt.date.fromisoformat(day)) + measures)
    got_blocks = {tuple(r) for r in queries.weather_json_scan(spark, tables_dir).collect()}
    got_days = {tuple(r) for r in queries.unnest_weather_days(spark, tables_dir).collect()}
    assert got_blocks == want_blocks
    assert got_days == want_days


def _resolve(header_cells):
    found = {}
    for target, aliases in HEADER_ALIASES.items():
        hit = None
        for alias in aliases:
            exact = [i for i, c in enumerate(header_cells) if c == alias]
            loose = [i for i, c in enumerate(header_cells) if c.lower() == alias.lower()]
            if exact:
                hit = exact[0]
                break
            if loose:
                hit = loose[0]
                break
        found[target] = hit
    return found


@pytest.mark.parametrize("folder", FOLDERS)
def test_headers_and_lines_match_python_csv(spark, request, folder):
    tables_dir = request.getfixturevalue(folder)
    rows = pq.read_table(f"{tables_dir}/archive_lines.parquet").to_pylist()
    headers = {r["source_path"]: r["line"].split(",") for r in rows if r["line_no"] == 1}
    resolved = {p: _resolve(cells) for p, cells in headers.items()}
    got = {(r.source_path, r.target): (r.found_header, r.position, r.complete)
           for r in queries.resolve_header_aliases(spark, tables_dir).collect()}
    want = {}
    for p, found in resolved.items():
        complete = all(v is not None for v in found.values())
        for t, pos in found.items():
            want[(p, t)] = (None if pos is None else headers[p][pos], pos, complete)
    assert got == want

    want_lines = {}
    for r in rows:
        p = r["source_path"]
        if r["line_no"] == 1 or not r["line"].strip() or p not in resolved:
            continue
        if not all(v is not None for v in resolved[p].values()):
            continue
        cells = next(csv.reader([r["line"]]))
        values = []
        for t in TARGET_COLUMNS:
            pos = resolved[p][t]
            v = cells[pos] if pos < len(cells) else None
            values.append(None if v == "" else v)
        want_lines[(p, r["line_no"])] = tuple(values)
    scanned = queries.archive_csv_scan(spark, tables_dir).collect()
    got_lines = {(r.source_path, r.line_no): tuple(r[t] for t in TARGET_COLUMNS) for r in scanned}
    assert got_lines == want_lines


WS = " \t\n\r\f\v"
NUMBER_CHARS = set("0123456789+-.eE")


def _number(text):
    if text is None:
        return None
    s = text.strip(WS)
    if not s or not set(s) <= NUMBER_CHARS:
        return None
    try:
        return float(s)
    except ValueError:
        return None


def _date(text):
    if text is None:
        return None
    s = text.strip(WS)
    part = s.replace("T", " ").split(" ")[0]
    for fmt in ("%Y-%m-%d", "%m/%d/%Y"):
        try:
            d = dt.datetime.strptime(part, fmt).date()
        except ValueError:
            continue
        rest = s[len(part):]
        if fmt == "%Y-%m-%d" and rest and not rest[1:].replace(":", "").isdigit():
            return None
        return d
    return None


def _typed(t, text):
    from flightdeck.schemas import INT_COLUMNS, REQUIRED_CODES
    if t == "fl_date":
        return _date(text)
    if t in REQUIRED_CODES:
        s = None if text is None else text.strip(WS).upper()
        return s or None
    if t == "op_carrier_fl_num":
        s = None if text is None else text.strip(WS)
        return s or None
    n = _number(text)
    if t in INT_COLUMNS:
        return None if n is None else int(round(n))
    return n


@pytest.mark.parametrize("folder", FOLDERS)
def test_typing_rules_match_python(spark, request, folder):
    tables_dir = request.getfixturevalue(folder)
    scanned = queries.archive_csv_scan(spark, tables_dir).collect()
    want = {}
    bad = set()
    for r in scanned:
        values = tuple(_typed(t, r[t]) for t in TARGET_COLUMNS)
        want[(r.source_path, r.line_no)] = values
        if values[0] is None:
            bad.add(r.source_path)
    got_rows = queries.coerce_flight_fields(spark, tables_dir).collect()
    got = {(r.source_path, r.line_no): tuple(r[t] for t in TARGET_COLUMNS) for r in got_rows}
    assert set(got) == set(want)
    for key, values in want.items():
        assert got[key] == values, (key, got[key], values)
    assert {r.source_path for r in got_rows if r.bad_archive} == bad


@pytest.mark.parametrize("folder", FOLDERS)
def test_quarantine_reasons_match_python(spark, request, folder):
    import re

    from flightdeck.sources.archives import NUMERIC_COLUMNS

    tables_dir = request.getfixturevalue(folder)
    lines = {(r["source_path"], r["line_no"]): r["line"]
             for r in pq.read_table(f"{tables_dir}/archive_lines.parquet").to_pylist()}
    want = {}
    for r in queries.archive_csv_scan(spark, tables_dir).collect():
        typed = {t: _typed(t, r[t]) for t in TARGET_COLUMNS}
        m = re.search(r"otp_([0-9]{4})_([0-9]{2})\.zip$", r.source_path)
        req = (int(m.group(1)), int(m.group(2))) if m else None
        reason = None
        if typed["fl_date"] is None:
            reason = "bad_date"
        elif any(typed[c] is None for c in ("op_unique_carrier", "origin", "dest")):
            reason = "missing_required"
        elif req is None or (typed["fl_date"].year, typed["fl_date"].month) != req:
            reason = "outside_month"
        elif any(r[c] is not None and r[c].strip(WS) != "" and typed[c] is None for c in NUMERIC_COLUMNS):
            reason = "bad_number"
        if reason:
            key = (r.source_path, r.line_no)
            want[key] = (reason, lines[key])
    got = {(r.source_path, r.line_no): (r.reason, r.line) for r in queries.quarantine_bad_archive_rows(
        spark, tables_dir).collect()}
    assert got == want


@pytest.mark.parametrize("folder", FOLDERS)
def test_yearly_load_outcome_matches_python(spark, request, folder):
    tables_dir = request.getfixturevalue(folder)
    landed = pq.read_table(f"{tables_dir}/landed_files.parquet").to_pylist()
    folder_name = min(p["path"].rsplit("/", 1)[0] for p in landed)
    year = max(int(p["file_name"][4:8]) for p in landed
               if len(p["file_name"]) == 15 and p["file_name"].startswith("otp_") and p["file_name"].endswith(".zip")
               and p["file_name"][4:8].isdigit() and p["file_name"][9:11].isdigit())
    by_path = {p["path"]: p for p in landed}
    scanned = {}
    for r in queries.archive_csv_scan(spark, tables_dir).collect():
        scanned.setdefault(r.source_path, []).append({t: _typed(t, r[t]) for t in TARGET_COLUMNS})
    resolved = {}
    for r in queries.resolve_header_aliases(spark, tables_dir).collect():
        resolved[r.source_path] = r.complete
    want = {}
    for m in range(1, 13):
        path = f"{folder_name}/otp_{year:04d}_{m:02d}.zip"
        f = by_path.get(path)
        ready = (f is not None and f["length"] >= 1000 and f["members"] is not None
                 and any(x.lower().endswith(".csv") for x in f["members"]))
        if not ready:
            want[m] = ("not_ready", None, None)
            continue
        rows = scanned.get(path, [])
        in_month = [r for r in rows if r["fl_date"] is not None and (r["fl_date"].year, r["fl_date"].month) == (year, m)]
        if not resolved.get(path, False) or any(r["fl_date"] is None for r in rows) or any(
                r[c] is None for r in in_month for c in ("op_unique_carrier", "origin", "dest")):
            want[m] = ("rejected", None, None)
        else:
            want[m] = ("loaded", len(in_month), len(rows) - len(in_month))
    got = {r.month: (r.status, r.rows_loaded, r.rows_dropped) for r in queries.load_flights_year(spark, tables_dir)
           .collect()}
    assert got == want
