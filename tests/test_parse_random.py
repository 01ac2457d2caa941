"""The message parser against a plain-Python statement of its rules, on generated payloads.

Every payload here is generated for the test.
"""

import datetime as dt
import json
import random
import re

import pytest

from fleetlake.operators import messages as msg
from fleetlake.schema import CHANNELS, ENVELOPE_SCHEMA

NUMBER = re.compile(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$")
ISO = re.compile(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?(Z|[+-][0-9]{2}:[0-9]{2})?$")


def _strict_loads(text):
    def pairs(items):
        keys = [k for k, _ in items]
        if len(keys) != len(set(keys)):
            raise ValueError("repeated key")
        return dict(items)

    def constant(name):
        raise ValueError(name)

    return json.loads(text, object_pairs_hook=pairs, parse_constant=constant)


def _to_utc(text):
    if not isinstance(text, str) or not ISO.match(text):
        return None
    try:
        value = dt.datetime.fromisoformat(text.replace("Z", "+00:00"))
    except ValueError:  # a well-formed text naming no real date, such as month 13
        return None
    if value.tzinfo is not None:
        value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return value


def _number(value):
    if isinstance(value, bool):
        return None
    if isinstance(value, (int, float)):
        return float(value)
    if isinstance(value, str) and NUMBER.match(value):
        return float(value)
    return None


def expected(payload: bytes):
    try:
        text = payload.decode("utf-8")
    except UnicodeDecodeError:
        return "bad_utf8", None
    try:
        doc = _strict_loads(text)
    except ValueError:
        return "bad_json", None
    if not isinstance(doc, dict):
        return "not_object", None
    fields = {}
    bad = False
    raw_time = doc.get("dateHour")
    fields["dateHour"] = _to_utc(raw_time)
    bad |= raw_time is not None and fields["dateHour"] is None
    for c in CHANNELS:
        key = c if c in doc or c != "Machine_Speed_Mesured" else "Machine_Speed_Measured"
        raw = doc.get(key)
        fields[c] = _number(raw)
        bad |= raw is not None and fields[c] is None
    return ("bad_value" if bad else None), fields


def _value(rng):
    kind = rng.randrange(10)
    if kind == 0:
        return None
    if kind == 1:
        return rng.randint(-5, 40000)
    if kind == 2:
        return round(rng.uniform(-100, 100), rng.randint(0, 12))
    if kind == 3:
        return rng.choice(["3", "3.0", "0.5", "-7", ".5", "1e2", "high", "", " 3", "NaN", "3d"])
    if kind == 4:
        return rng.choice([True, False])
    if kind == 5:
        return {"nested": 1}
    return rng.randint(0, 255)


def _time(rng):
    return rng.choice(
        [
            "2026-03-05 14:40:00.512345",
            "2026-03-05T14:40:00",
            "2026-03-05T14:40:00.123Z",
            "2026-03-05T14:40:00+01:00",
            "2026-03-05 14:40:00",
            "soon",
            "2026-03-05",
            "2026-13-05 14:40:00",
            None,
            20260305,
        ]
    )


def _payload(rng):
    shape = rng.randrange(12)
    if shape == 0:
        return rng.choice([b"", b"{bad", b"\xffA", b"[1]", b"null", b"3", b'"x"'])
    if shape == 1:
        return b'{"gpsSpeed": NaN, "Gear": 1}'
    if shape == 2:
        return b'{"Gear": 1, "Gear": 2}'
    doc = {}
    if rng.random() < 0.8:
        doc["dateHour"] = _time(rng)
    for c in CHANNELS:
        if rng.random() < 0.7:
            name = "Machine_Speed_Measured" if c == "Machine_Speed_Mesured" and rng.random() < 0.3 else c
            doc[name] = _value(rng)
    if rng.random() < 0.2:
        doc["gear"] = 5
    if rng.random() < 0.7:
        doc["sensorID"] = rng.choice(["s_0", " s_1 ", "S_2", None])
    return json.dumps(doc).encode()


@pytest.fixture(scope="module")
def generated(spark):
    rng = random.Random(2026)
    payloads = [_payload(rng) for _ in range(600)]
    rows = [(str(i), "vehicle/sensor_data", "c", dt.datetime(2026, 3, 5), bytearray(p)) for i, p in enumerate(payloads)]
    parsed = msg.parse_messages(spark.createDataFrame(rows, ENVELOPE_SCHEMA))
    return payloads, {int(r["message_id"]): r for r in parsed.collect()}


def test_parse_matches_rules(generated):
    payloads, got = generated
    for i, payload in enumerate(payloads):
        reason, fields = expected(payload)
        row = got[i]
        assert row["reason"] == reason, (payload, row["reason"], row["bad_fields"])
        if reason is None:
            assert row["dateHour"] == fields["dateHour"], payload
            for c in CHANNELS:
                assert row[c] == fields[c], (payload, c)


def test_generated_payloads_cover_every_outcome(generated):
    payloads, _ = generated
    outcomes = {expected(p)[0] for p in payloads}
    assert outcomes == {None, "bad_utf8", "bad_json", "not_object", "bad_value"}
