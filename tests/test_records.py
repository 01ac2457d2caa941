"""Text forms of readings: semicolon lines round-trip, console blocks print like Python."""

import datetime as dt
import math

from pyspark.sql import functions as F

from fleetlake.functions.text import plain_decimal, python_float_text

ODD = [
    (dt.datetime(2026, 3, 5, 14, 40, 0, 512345), 36.26234670517347, 221, 135, 135, 80, 20, 20, 3, 0, 5, 33019, 101, 33006, 1650, "vehicle/sensor_data", "s_0"),
    (None, None, None, None, None, None, None, None, None, None, None, None, None, None, None, None, None),
    (dt.datetime(1969, 12, 31, 23, 59, 30), float("nan"), -1, -40, 9999, 65535, 20, 20, 0, 0, 0, 0, 0, 0, 0, "vehicle/status", " S_1 "),
    (dt.datetime(2026, 3, 5), 1e-05, 0, 0, 0, 0, 0, 0, 0, 0, 0, 0, 0, 0, 0, "t", "c"),
    (dt.datetime(2026, 3, 5), 12345678.9, 0, 0, 0, 0, 0, 0, 0, 0, 0, 0, 0, 0, 0, "t", "c"),
    (dt.datetime(2026, 3, 5), 40.0, 0, 0, 0, 0, 0, 0, 0, 0, 0, 0, 0, 0, 0, "t", ""),
]


def _same(a, b):
    if isinstance(a, float) and isinstance(b, float) and math.isnan(a) and math.isnan(b):
        return True
    return a == b


def test_number_text_like_python(spark):
    values = [36.26234670517347, 9999.0, 1e-05, 0.0001, 0.001, 12345678.9, 1e16, 1.5e22, -40.0, 2.5e-07]
    df = spark.createDataFrame([(v,) for v in values], "v double")
    got = [(r[0], r[1]) for r in df.select(python_float_text(F.col("v")), plain_decimal(F.col("v"))).collect()]
    for v, (py, plain) in zip(values, got):
        assert py == repr(v)
        assert float(plain) == v and "E" not in plain and "e" not in plain
