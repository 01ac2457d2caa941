"""Sketch-based jobs stay within their stated error of the exact answer."""

import os

import numpy as np
from pyspark.sql import functions as F
from fleetlake.plans import warehouse as wh
from fleetlake.schema import CHANNELS
from fleetlake.sources import tables


def _rank_ok(values, v, q, tol=0.01):
    n = len(values)
    below = int(np.sum(values < v))
    above = int(np.sum(values > v))
    return below <= (q + tol) * n + 1e-9 and above <= (1 - q + tol) * n + 1e-9


def test_channel_profile_approx_rank_error(spark, data_root):
    d = os.path.join(data_root, "sf0.01")
    got = {r["channel"]: r for r in wh.channel_profile_approx(spark, d).collect()}
    pdf = tables.warehouse(spark, d).toPandas()
    for c in CHANNELS:
        vals = pdf[c].astype(float).dropna().to_numpy()
        row = got[c]
        assert row["n"] == len(vals)
        for q, name in ((0.25, "p25"), (0.5, "p50"), (0.75, "p75")):
            assert _rank_ok(vals, row[name], q)


def test_sensor_percentiles_rank_error(spark, odd):
    got = {r["sensorID"]: r for r in wh.sensor_speed_percentiles_approx(spark, odd).collect()}
    pdf = tables.warehouse(spark, odd).where(F.col("clientid").isNotNull()).toPandas()
    for sensor, g in pdf.groupby("clientid"):
        speed = g["gpsSpeed"].dropna().to_numpy()
        row = got[sensor]
        assert row["n_speed"] == len(speed)
        for q, name in ((0.5, "p50_speed"), (0.95, "p95_speed")):
            assert _rank_ok(speed, row[name], q)
