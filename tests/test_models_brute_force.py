"""Analytics over the stored tables against plain-Python versions."""

from __future__ import annotations

import datetime as dt
import json
import math
from collections import deque

import numpy as np
import pytest

from flightdeck import queries


def test_reachability_on_stored_flights(spark, sf001):
    staged = queries.stage_flights(spark, sf001).select("fl_date", "origin", "dest", "cancelled").toPandas()
    latest = max(d.replace(day=1) for d in staged.fl_date)
    month = staged[(staged.fl_date.map(lambda d: d.replace(day=1)) == latest) & (staged.cancelled == 0)]
    adj = {}
    for o, d in set(zip(month.origin, month.dest)):
        adj.setdefault(o, set()).add(d)
    hubs = {r.iata_code for r in queries.stage_airports(spark, sf001).where("is_hub").collect()}
    want = {}
    for hub in hubs:
        dist = {hub: 0}
        queue = deque([hub])
        while queue:
            node = queue.popleft()
            if dist[node] == 3:
                continue
            for nxt in adj.get(node, ()):
                if nxt not in dist:
                    dist[nxt] = dist[node] + 1
                    queue.append(nxt)
        want.update({(hub, a): d for a, d in dist.items() if a != hub})
    got = {(r.hub, r.airport): r.legs for r in queries.route_reachability(spark, sf001).collect()}
    assert got == want


def test_regression_on_stored_flights(spark, sf001):
    fact = queries.fact_flights(spark, sf001).where(
        "cancelled = 0 AND arr_delay IS NOT NULL AND origin_weather_bucket <> 'unknown'"
    ).select("carrier_code", "arr_delay", "origin_precip_mm", "origin_wind_max_kmh").toPandas()
    got = {r.carrier_code: r for r in queries.weather_delay_regression(spark, sf001).collect()}
    for carrier, g in fact.groupby("carrier_code"):
        if len(g) < 3:
            assert carrier not in got
            continue
        design = np.column_stack([np.ones(len(g)), g.origin_precip_mm, g.origin_wind_max_kmh])
        if np.linalg.matrix_rank(design) < 3:
            assert got[carrier].b_precip is None
            continue
        coef, *_ = np.linalg.lstsq(design, g.arr_delay.values, rcond=None)
        r = got[carrier]
        assert r.n == len(g)
        assert (r.intercept, r.b_precip, r.b_wind) == pytest.approx(tuple(coef), rel=1e-6, abs=1e-9)


def test_quantiles_on_stored_flights(spark, sf001):
    staged = queries.stage_flights(spark, sf001).where("cancelled = 0 AND arr_delay IS NOT NULL").select(
        "op_unique_carrier", "fl_date", "arr_delay").toPandas()
    staged["m"] = staged.fl_date.map(lambda d: d.replace(day=1))
    groups = {k: np.sort(g.arr_delay.values) for k, g in staged.groupby(["op_unique_carrier", "m"])}
    for r in queries.approx_delay_quantiles(spark, sf001).collect():
        vals = groups[(r.carrier_code, r.month_start)]
        n = len(vals)
        assert r.n == n
        for q, got in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            lo = np.searchsorted(vals, got, side="left") + 1
            hi = np.searchsorted(vals, got, side="right")
            exact = math.ceil(q * n)
            assert lo - 0.01 * n - 1 <= exact <= hi + 0.01 * n + 1


def test_weather_year_upsert_on_stored_tables(spark, sf001):
    import pyarrow.parquet as pq

    payloads = sorted(pq.read_table(f"{sf001}/weather_payloads.parquet").to_pylist(),
                      key=lambda p: (p["fetched_at"], p["path"]))
    latest = payloads[-1]
    load_time = queries.replay_load_time(spark, sf001)
    incoming = {}
    for block in json.loads(latest["body"]):
        daily = block.get("daily") or {}
        for i, day in enumerate(daily.get("time") or []):
            pc = daily.get("precipitation_sum")
            incoming[(block.get("airport_iata"), dt.date.fromisoformat(day))] = (
                pc[i] if pc is not None and i < len(pc) else None)
    stored = pq.read_table(f"{sf001}/weather_daily.parquet").to_pylist()
    want = {(w["airport_iata"], w["weather_date"]): w["precip_mm"] for w in stored
            if w["weather_date"].year != latest["year"] and (w["airport_iata"], w["weather_date"]) not in incoming}
    want.update(incoming)
    rows = queries.weather_year_upsert(spark, sf001).collect()
    got = {(r.airport_iata, r.weather_date): r.precip_mm for r in rows}
    assert len(rows) == len(got)
    assert got == want
    assert {r.loaded_at for r in rows if (r.airport_iata, r.weather_date) in incoming} == {load_time}
