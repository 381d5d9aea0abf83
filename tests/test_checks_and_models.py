"""Data tests, bounded-error summaries, reachability and the regression, against brute force."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import deque

import numpy as np
import pytest
from pyspark.sql import functions as F

from flightdeck import queries
from flightdeck.operators import models, network, quality, sketches
from flightdeck.schemas import FLIGHTS, LOAD_RUNS
from tests.conftest import data_root

T = dt.datetime(2024, 1, 10, 0, 0, 0)


def test_not_null_unique_relationships_accepted(spark):
    df = spark.createDataFrame([("a", "x"), (None, "x"), ("", None), ("a", None)], "k string, v string")
    nn = {r.column_name: (r.failures, r.status) for r in quality.check_not_null(df, ["k", "v"]).collect()}
    assert nn == {"k": (1, "fail"), "v": (2, "fail")}
    assert [(r.value, r.occurrences) for r in quality.check_unique(df, "k").collect()] == [("a", 2)]
    parent = spark.createDataFrame([("a",)], "p string")
    rel = {(r.check_column, r.value): r.orphan_rows for r in
           quality.check_relationships(df, {"v": (parent, "p")}).collect()}
    assert rel == {("v", "x"): 2}
    acc = {r.value: r.row_count for r in quality.check_accepted_values(df, "v", ["y"]).collect()}
    assert acc == {"x": 2}


@pytest.mark.parametrize("age,status", [
    (dt.timedelta(hours=24), "pass"),
    (dt.timedelta(hours=24, seconds=1), "warn"),
    (dt.timedelta(days=7), "warn"),
    (dt.timedelta(days=7, seconds=1), "error"),
])
def test_freshness_thresholds(spark, age, status):
    df = spark.createDataFrame([(T - age,)], "loaded_at timestamp")
    row = quality.source_freshness({"x": df}, T).first()
    assert row.status == status and row.age_seconds == int(age.total_seconds())


def test_freshness_of_empty_table_is_error(spark):
    row = quality.source_freshness({"x": spark.createDataFrame([], "loaded_at timestamp")}, T).first()
    assert row.status == "error" and row.last_loaded_at is None


def test_raw_constraints_and_rejection(spark):
    weather = spark.createDataFrame([("AAA", dt.date(2024, 1, 1), T), (" aaa", dt.date(2024, 1, 1), T),
                                     ("  ", dt.date(2024, 1, 2), T)],
                                    "airport_iata string, weather_date date, loaded_at timestamp")
    report = {r.rule: (r.failures, r.accepted) for r in quality.raw_constraints(weather=weather).collect()}
    assert report["key"] == (1, False) and report["not_null:airport_iata"] == (1, False)
    with pytest.raises(quality.ConstraintViolation):
        quality.enforce_constraints(quality.raw_constraints(weather=weather))


def test_stale_and_failed_loads(spark):
    runs = spark.createDataFrame([
        (1, "bts_flights", T, None, "running", None, "2024-01"),
        (2, "bts_flights", T, T, "error", 5, "2024-01"),
        (3, "bts_flights", T, T, "ok", 5, "2024-01"),
        (4, "bts_flights", T, T, "error", 5, "2024-02"),
    ], LOAD_RUNS)
    out = {r.run_id: r.superseded for r in quality.stale_and_failed_loads(runs).collect()}
    assert out == {1: True, 2: True, 4: False}


def staged_routes(spark, rng, n):
    origins = rng.choice(["A", "B", "C", "D", "E", "F"], size=n, p=[0.4, 0.2, 0.2, 0.1, 0.05, 0.05])
    dests = rng.choice(["A", "B", "C", "D", "E", "F", "G"], size=n)
    delays = rng.normal(5, 30, size=n).round(1)
    rows = [(dt.date(2024, 1 + i % 2, 1 + i % 27), "C" + str(i % 3), str(o), str(d), 0.0, float(x))
            for i, (o, d, x) in enumerate(zip(origins, dests, delays))]
    return spark.createDataFrame(
        rows, "fl_date date, op_unique_carrier string, origin string, dest string, cancelled double, arr_delay double")


def test_quantiles_within_one_percent_of_rank(spark):
    rng = np.random.default_rng(3)
    df = staged_routes(spark, rng, 4000)
    out = sketches.approx_delay_quantiles(df).collect()
    pdf = df.toPandas()
    pdf["m"] = pdf.fl_date.map(lambda d: d.replace(day=1))
    for r in out:
        vals = np.sort(pdf[(pdf.op_unique_carrier == r.carrier_code) & (pdf.m == r.month_start)].arr_delay.values)
        n = len(vals)
        assert r.n == n
        for q, got in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            lo = np.searchsorted(vals, got, side="left") + 1
            hi = np.searchsorted(vals, got, side="right")
            exact = math.ceil(q * n)
            assert lo - 0.01 * n - 1 <= exact <= hi + 0.01 * n + 1


def test_distinct_and_heavy_routes_match_brute_force(spark):
    rng = np.random.default_rng(5)
    df = staged_routes(spark, rng, 3000)
    pdf = df.toPandas()
    pdf["m"] = pdf.fl_date.map(lambda d: d.replace(day=1))
    exact = pdf.drop_duplicates(["op_unique_carrier", "m", "origin", "dest"]).groupby(["op_unique_carrier", "m"]).size()
    for r in sketches.approx_distinct_routes(df).collect():
        assert r.routes == exact[(r.carrier_code, r.month_start)]
    phi = 0.03
    counts = pdf.groupby(["origin", "dest"]).size()
    want = {k: v for k, v in counts.items() if v > phi * len(pdf)}
    got = {(r.origin, r.dest): r.est_flights for r in sketches.approx_heavy_routes(df, phi).collect()}
    assert got == want


def test_reachability_matches_bfs(spark):
    edges = [("H", "A"), ("A", "B"), ("B", "C"), ("C", "D"), ("H", "B"), ("B", "H"), ("X", "Y"), ("G", "H")]
    e = spark.createDataFrame(edges, "origin string, dest string")
    hubs = spark.createDataFrame([("H",), ("G",), ("Q",)], "iata_code string")
    got = {(r.hub, r.airport): r.legs for r in network.route_reachability(e, hubs, 3).collect()}
    adj = {}
    for o, d in edges:
        adj.setdefault(o, []).append(d)
    want = {}
    for hub in ("H", "G", "Q"):
        dist = {hub: 0}
        queue = deque([hub])
        while queue:
            node = queue.popleft()
            for nxt in adj.get(node, []):
                if nxt not in dist:
                    dist[nxt] = dist[node] + 1
                    queue.append(nxt)
        want.update({(hub, a): d for a, d in dist.items() if a != hub and d <= 3})
    assert got == want


def test_regression_matches_least_squares(spark):
    rng = np.random.default_rng(11)
    n = 200
    p = rng.uniform(0, 20, n)
    w = rng.uniform(0, 50, n)
    y = 3 + 1.5 * p + 0.4 * w + rng.normal(0, 2, n)
    rows = [("AA", float(a), float(b), float(c), 0.0, "fair") for a, b, c in zip(y, p, w)]
    rows += [("BB", 1.0, 0.0, 5.0, 0.0, "fair"), ("BB", 2.0, 0.0, 6.0, 0.0, "fair"), ("BB", 3.0, 0.0, 7.0, 0.0, "fair")]
    fact = spark.createDataFrame(rows, "carrier_code string, arr_delay double, origin_precip_mm double,"
                                       " origin_wind_max_kmh double, cancelled double, origin_weather_bucket string")
    from flightdeck.operators import models
    out = {r.carrier_code: r for r in models.weather_delay_regression(fact).collect()}
    design = np.column_stack([np.ones(n), p, w])
    coef, *_ = np.linalg.lstsq(design, y, rcond=None)
    resid = y - design @ coef
    r2 = 1 - resid @ resid / ((y - y.mean()) @ (y - y.mean()))
    aa = out["AA"]
    assert aa.n == n
    assert (aa.intercept, aa.b_precip, aa.b_wind, aa.r2) == pytest.approx((coef[0], coef[1], coef[2], r2), rel=1e-6)
    assert out["BB"].b_precip is None and out["BB"].intercept is None


def test_classifier_learns_a_planted_signal(spark):
    """Flights made up for the test: one carrier and severe weather are mostly late."""
    rows = spark.range(6000).select(
        F.lit(dt.date(2024, 1, 1)).alias("fl_date"), F.concat(F.lit("C"), F.col("id") % 4).alias("carrier_code"), F.col("id").cast("string").alias("flight_number"),
        F.concat(F.lit("A"), F.col("id") % 7).alias("origin_airport"), F.concat(F.lit("B"), F.col("id") % 11).alias("dest_airport"), F.lit(0.0).alias("cancelled"),
        F.when(F.col("id") % 5 == 0, "severe").otherwise("fair").alias("origin_weather_bucket"), F.lit(None).cast("double").alias("origin_precip_mm"),
        F.when(F.col("id") % 5 == 0, 60.0).otherwise(5.0).alias("origin_wind_max_kmh"))
    late = (F.col("carrier_code") == "C1") | (F.col("origin_weather_bucket") == "severe")
    fact = rows.withColumn("is_on_time", (late == (F.pmod(F.xxhash64("flight_number"), F.lit(10)) == 0)).cast("int"))
    train, held_out = models.split_flights(models.on_time_flights(fact))
    found = models.predict_on_time(models.learn_on_time(train), held_out)
    right = found.agg(F.avg(((F.col("on_time_probability") >= 0.5) == (F.col("is_on_time") == 1)).cast("int"))).first()[0]
    majority = found.agg(F.avg("is_on_time")).first()[0]
    assert train.count() + held_out.count() == 6000 and found.count() == held_out.count()
    assert right > 0.85 > max(majority, 1 - majority) + 0.1 and models.area_under_roc(found) > 0.85


def test_classifier_beats_chance_on_stored_flights(spark):
    found = queries.on_time_classifier(spark, os.path.join(data_root(), "sf0.1"))
    assert found.count() > 40_000 and models.area_under_roc(found) > 0.508  # chance stays within 0.5 +- 0.006


def test_duplicate_rows_match_in_every_column_and_null(spark):
    def flight(file, **values):
        return tuple({"source_file": file, **values}.get(f.name) for f in FLIGHTS.fields)

    rows = [flight("a.zip", taxi_out=5.0), flight("a.zip", taxi_in=5.0), flight("a.zip", taxi_in=5.0), flight("a.zip", taxi_in=5.0),
            flight("a.zip", dep_delay=0.0), flight("a.zip", dep_delay=-0.0), flight("b.zip", taxi_in=5.0), flight("c.zip", origin=""), flight("c.zip"),
            flight(None, arr_delay=math.nan), flight(None, arr_delay=math.nan)]
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in FLIGHTS.fields)
    found = quality.duplicate_flight_rows(spark.createDataFrame(rows, schema)).collect()
    assert {tuple(r) for r in found} == {("a.zip", 2, 3), (None, 1, 1)}
