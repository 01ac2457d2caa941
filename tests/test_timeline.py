"""Sessions, silences and trailing means against brute force on a random, skewed history."""

import datetime as dt
import random

import pytest

from fleetlake.operators.timeline import sessions, silences, trailing_mean

BASE = dt.datetime(2026, 3, 1)


@pytest.fixture(scope="module")
def history(spark):
    rng = random.Random(11)
    rows = []
    for sensor, n in (("s_0", 900), ("s_1", 120), ("s_2", 3)):
        t = BASE
        for _ in range(n):
            t += dt.timedelta(seconds=rng.choice([1, 30, 299.5, 300, 300.000001, 600, 600.5, 3600]))
            speed = rng.choice([None, float("nan"), rng.random() * 80])
            rows.append((sensor, t, speed))
            if rng.random() < 0.1:
                rows.append((sensor, t, speed))  # repeated reading
    rows.append((None, BASE, 1.0))
    rows.append(("s_3", None, 1.0))
    return spark.createDataFrame(rows, "sensorID string, dateHour timestamp, gpsSpeed double")


def _rows_by_sensor(df):
    out = {}
    for r in df.collect():
        if r["sensorID"] is not None and r["dateHour"] is not None:
            out.setdefault(r["sensorID"], []).append(r)
    for v in out.values():
        v.sort(key=lambda r: r["dateHour"])
    return out


def _ok(v):
    return v is not None and v == v


def test_sessions_brute_force(history):
    expect = []
    for sensor, rows in _rows_by_sensor(history).items():
        current = [rows[0]]
        for prev, r in zip(rows, rows[1:]):
            if (r["dateHour"] - prev["dateHour"]).total_seconds() > 600:
                expect.append((sensor, current))
                current = []
            current.append(r)
        expect.append((sensor, current))
    want = set()
    for sensor, rs in expect:
        speeds = [r["gpsSpeed"] for r in rs if _ok(r["gpsSpeed"])]
        mean = round(sum(speeds) / len(speeds), 9) if speeds else None
        want.add((sensor, rs[0]["dateHour"], rs[-1]["dateHour"], len(rs), mean))
    got = {
        (r["sensorID"], r["session_start"], r["session_end"], r["readings"],
         None if r["mean_gpsSpeed"] is None else round(r["mean_gpsSpeed"], 9))
        for r in sessions(history, gap_s=600).collect()
    }
    assert got == want


def test_silences_brute_force(history):
    want = set()
    for sensor, rows in _rows_by_sensor(history).items():
        times = sorted({r["dateHour"] for r in rows})
        for a, b in zip(times, times[1:]):
            if (b - a).total_seconds() > 600:
                want.add((sensor, a, b))
    got = {(r["sensorID"], r["gap_start"], r["gap_end"]) for r in silences(history, threshold_s=600).collect()}
    assert got == want


def test_trailing_mean_brute_force(history):
    by_sensor = _rows_by_sensor(history)
    want = []
    for sensor, rows in by_sensor.items():
        for r in rows:
            window = [x["gpsSpeed"] for x in rows
                      if r["dateHour"] - dt.timedelta(seconds=300) <= x["dateHour"] <= r["dateHour"] and _ok(x["gpsSpeed"])]
            want.append((sensor, r["dateHour"], len(window), round(sum(window) / len(window), 9) if window else None))
    got = [
        (r["sensorID"], r["dateHour"], r["rolling_n"], None if r["rolling_mean"] is None else round(r["rolling_mean"], 9))
        for r in trailing_mean(history, width_s=300).collect()
    ]
    assert sorted(got, key=str) == sorted(want, key=str)
