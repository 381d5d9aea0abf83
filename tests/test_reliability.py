"""Disruption episodes and like-for-like rates (flights made up for the test)."""

from __future__ import annotations

import datetime as dt
import statistics

import numpy as np

from flightdeck.operators.reliability import airport_disruption_episodes, like_for_like_carrier_reliability

START = dt.date(2024, 1, 1)


def test_episodes_by_hand(spark):
    day = [START + dt.timedelta(i) for i in range(60)]
    rows = []
    for i in range(20):  # one or two of ten flights fail on a usual day
        rows += [("AAA", day[i], 0.0, int(k >= 1 + i % 2)) for k in range(10)]
    rows += [("AAA", day[20], 1.0, None)] * 5 + [("AAA", day[21], 0.0, 0)] * 4 + [("AAA", day[21], 0.0, None)] * 9
    rows += [("AAA", day[22], 0.0, 1)] * 3 + [("AAA", day[24], 0.0, 0)] * 2
    rows += [("BBB", d, 0.0, 1) for d in day[:9]] + [("BBB", day[10], 0.0, 0)]  # never varied before
    rows += [("CCC", day[i], 0.0, i % 2) for i in range(6)] + [("CCC", day[6], 1.0, None)]  # too few days
    flights = spark.createDataFrame(rows, "origin string, fl_date date, cancelled double, is_on_time int")
    weather = spark.createDataFrame([("AAA", day[21], "severe"), ("AAA", day[21], "severe"), ("AAA", day[20], "fair"), ("BBB", day[20], "severe")],
                                    "airport_iata string, weather_date date, weather_bucket string")
    found = airport_disruption_episodes(flights, weather).orderBy("start_date").collect()
    assert [tuple(r) for r in found] == [("AAA", day[20], day[21], 2, 9, 9, 1), ("AAA", day[24], day[24], 1, 2, 2, 0)]


def test_episodes_against_a_plain_version(spark):
    random, rows = np.random.default_rng(4), []
    for origin in ("AAA", "BBB"):
        for i in random.choice(200, 150, replace=False).tolist():
            bad = 0.8 if random.random() < 0.1 else 0.2
            rows += [(origin, START + dt.timedelta(i), 0.0, int(random.random() > bad)) for _ in range(random.integers(1, 12))]
    expected = set()
    for origin in ("AAA", "BBB"):
        days = {}
        for o, d, _, on_time in rows:
            if o == origin:
                days.setdefault(d, []).append(1 - on_time)
        rate, run = {d: sum(v) / len(v) for d, v in days.items()}, []
        for i in range(201):
            d = START + dt.timedelta(i)
            past = [rate[p] for k in range(1, 29) if (p := d - dt.timedelta(k)) in rate]
            if d in rate and len(past) >= 7 and len(set(past)) > 1 and rate[d] > statistics.mean(past) + 2 * statistics.stdev(past):
                run.append(d)
            elif run:
                expected.add((origin, run[0], run[-1], len(run), sum(len(days[r]) for r in run), sum(sum(days[r]) for r in run), 0))
                run = []
    flights = spark.createDataFrame(rows, "origin string, fl_date date, cancelled double, is_on_time int")
    weather = spark.createDataFrame([], "airport_iata string, weather_date date, weather_bucket string")
    assert {tuple(r) for r in airport_disruption_episodes(flights, weather).collect()} == expected and len(expected) > 5


def test_like_for_like(spark):
    rows = [("AA", "HUB", START, "fair", 0.0, 1)] * 3 + [("BB", "HUB", START, "fair", 0.0, 0)]
    rows += [("BB", "HUB", START, "severe", 0.0, 1), ("AA", "HUB", dt.date(2025, 1, 9), "fair", 0.0, 0)]
    rows += [("CC", "FAR", START, "unknown", 0.0, 1), ("DD", "OFF", START, "fair", 0.0, 0), ("AA", "HUB", START, "fair", 1.0, None), ("BB", "HUB", START, "fair", 2.0, 1)]
    fact = spark.createDataFrame(rows, "carrier_code string, origin_airport string, fl_date date, origin_weather_bucket string, cancelled double, is_on_time int")
    found = {r.carrier_code: tuple(r)[1:] for r in like_for_like_carrier_reliability(fact).collect()}
    assert found == {"AA": (4, 0.75, 0.5625, 0.75 / 0.5625), "BB": (2, 0.5, 0.875, 0.5 / 0.875), "CC": (1, 1.0, 1.0, 1.0), "DD": (1, 0.0, 0.0, None)}
