"""Message parsing on hand-made payloads, one per case the stream carries.

All payloads, ids and clients below are made up for the tests.
"""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from fleetlake.operators import messages as msg
from fleetlake.schema import CHANNELS, ENVELOPE_SCHEMA

FULL = {
    "dateHour": "2026-03-05 14:40:00.512345",
    "gpsSpeed": 36.26234670517347,
    "gpsSatCount": 221,
    "Gear": 135,
    "Brake_pedal": 135,
    "Accel_pedal": 80,
    "Machine_Speed_Mesured": 20,
    "AST_Direction": 20,
    "Ast_HPMB1_Pressure_bar": 3,
    "Ast_HPMA_Pressure_bar": 0,
    "Pressure_HighPressureReturn": 5,
    "Pressure_HighPressure": 33019,
    "Oil_Temperature": 101,
    "Ast_FrontAxleSpeed_Rpm": 33006,
    "Pump_Speed": 1650,
    "sensorID": "s_0",
}


def _with(**changes):
    d = dict(FULL)
    for k, v in changes.items():
        if v is ...:
            d.pop(k)
        else:
            d[k] = v
    return json.dumps(d).encode()


def _renamed(old, new):
    d = {}
    for k, v in FULL.items():
        d[new if k == old else k] = v
    return json.dumps(d).encode()


PARTIAL = b'{"dateHour": "2026-03-11T06:25:10", "gpsSpeed": 41, "gpsSatCount": 12, "Gear": "127", "Brake_pedal": 0.25, "Accel_pedal": 0.4}'

CASES = {
    "M1": json.dumps(FULL).encode(),
    "M2": PARTIAL,
    "M3": _renamed("Machine_Speed_Mesured", "Machine_Speed_Measured"),
    "M4": _with(fw="2.3.7"),
    "M5": _with(Gear=None),
    "M6": _renamed("Gear", "gear"),
    "M7": _with(Gear="high"),
    "M8": _with(dateHour="soon"),
    "M9": b"{}",
    "M10a": b"[1]",
    "M10b": b"null",
    "M11a": b"{bad",
    "M11b": b"",
    "M12": b"\xffA",
    "NaN": b'{"gpsSpeed": NaN}',
    "dupkey": b'{"Gear": 1, "Gear": 2}',
    "zoned": _with(dateHour="2026-03-05T14:40:00+01:00"),
    "zulu": _with(dateHour="2026-03-05T14:40:00.5Z"),
    "quoted_fraction": _with(Gear="3.0"),
}


@pytest.fixture(scope="module")
def envelopes(spark):
    rows = [
        (name, "vehicle/sensor_data", None, dt.datetime(2026, 3, 5, 14, 41), bytearray(payload))
        for name, payload in CASES.items()
    ]
    return spark.createDataFrame(rows, ENVELOPE_SCHEMA)


def _by_id(df):
    return {r["message_id"]: r for r in df.collect()}


def test_stream_parse_outcomes(envelopes):
    got = _by_id(msg.parse_messages(envelopes))
    assert got["M1"]["reason"] is None and got["M1"]["Pump_Speed"] == 1650.0
    assert got["M1"]["dateHour"] == dt.datetime(2026, 3, 5, 14, 40, 0, 512345)
    assert got["M2"]["reason"] is None and got["M2"]["Gear"] == 127.0 and got["M2"]["Brake_pedal"] == 0.25
    assert sum(got["M2"][c] is None for c in CHANNELS) == 9 and got["M2"]["sensorID"] is None
    assert got["M3"]["Machine_Speed_Mesured"] == 20.0
    assert got["M4"]["reason"] is None
    assert got["M5"]["reason"] is None and got["M5"]["Gear"] is None
    assert got["M6"]["reason"] is None and got["M6"]["Gear"] is None
    assert got["M7"]["reason"] == "bad_value" and got["M7"]["bad_fields"] == "Gear"
    assert got["M8"]["reason"] == "bad_value" and got["M8"]["bad_fields"] == "dateHour"
    assert got["M9"]["reason"] is None and all(got["M9"][c] is None for c in CHANNELS)
    assert got["M10a"]["reason"] == "not_object" and got["M10b"]["reason"] == "not_object"
    assert got["M11a"]["reason"] == "bad_json" and got["M11b"]["reason"] == "bad_json"
    assert got["M12"]["reason"] == "bad_utf8"
    assert got["NaN"]["reason"] == "bad_json" and got["dupkey"]["reason"] == "bad_json"
    assert got["zoned"]["dateHour"] == dt.datetime(2026, 3, 5, 13, 40)
    assert got["zulu"]["dateHour"] == dt.datetime(2026, 3, 5, 14, 40, 0, 500000)


def test_warehouse_parse_refuses_fractions(envelopes):
    parsed = msg.parse_for_warehouse(envelopes)
    got = _by_id(parsed)
    assert got["M2"]["reason"] == "bad_value" and got["M2"]["bad_fields"] == "Accel_pedal,Brake_pedal"
    assert got["quoted_fraction"]["reason"] is None and got["quoted_fraction"]["Gear"] == 3
    loaded = msg.warehouse_rows(parsed)
    rejected = msg.rejected_rows(parsed)
    assert loaded.count() + rejected.count() == envelopes.count()
    row = loaded.where(F.col("gpsSpeed").isNotNull()).orderBy("dateHour").first()
    assert row["clientid"] == "s_0"  # falls back to the payload's sensorID


def test_required_keys(envelopes):
    got = _by_id(msg.missing_keys(envelopes))
    assert got["M1"]["missing"] == "" and got["M1"]["n_missing"] == 0
    assert got["M2"]["n_missing"] == 9
    assert got["M3"]["missing"] == "Machine_Speed_Mesured"
    assert got["M5"]["n_missing"] == 0  # a key holding null is present
    assert got["M6"]["missing"] == "Gear"
    assert got["M9"]["n_missing"] == 15
    assert got["M10a"]["missing"] is None and got["M11a"]["missing"] is None
