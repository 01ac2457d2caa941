"""Inputs that used to be altered, dropped or wrongly accepted.  All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from fleetlake.functions.convert import text_to_long
from fleetlake.operators.messages import parse_messages
from fleetlake.plans import archive
from fleetlake.streaming import messages as sm

NOON = dt.datetime(2026, 3, 5, 12)
ENVELOPE = "message_id string, topic string, clientid string, publish_time timestamp, payload binary"


def folder() -> str:
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def test_text_after_a_json_value_is_refused(spark):
    cases = {
        b'{"Gear":1}': None, b' {"Gear":1}\n': None,
        b'{"Gear":1} x': "bad_json", b'{"Gear":1}{"Gear":2}': "bad_json", b'{"Gear":1}]': "bad_json",
        b'{"Gear":1}}': "bad_json", b'{"Gear":1},"more":2': "bad_json", b"": "bad_json", b"null": "not_object",
    }
    rows = [(str(i), "t", "c", NOON, bytearray(p)) for i, p in enumerate(cases)]
    got = {r.message_id: r.reason for r in parse_messages(spark.createDataFrame(rows, ENVELOPE)).collect()}
    assert [got[str(i)] for i in range(len(cases))] == list(cases.values())


def test_whole_numbers_are_read_from_their_digits(spark):
    cases = {
        "9007199254740993": 9007199254740993, "3.00000000000000000001": None, "3.000": 3, "-7": -7, "1e3": 1000,
        "1.5": None, "3\n": None, "x": None, "99999999999999999999": None,
    }
    rows = spark.createDataFrame([(k,) for k in cases], "t string").select("t", text_to_long(F.col("t")).alias("n"))
    assert {r.t: r.n for r in rows.collect()} == cases


def test_late_messages_and_copies_across_batches(spark):
    data, root = folder(), folder()
    table = os.path.join(data, "sensor_messages.parquet")

    def land(*ids_and_hours):
        rows = [(i, "t", "c", NOON + dt.timedelta(hours=h), bytearray(b"{}")) for i, h in ids_and_hours]
        spark.createDataFrame(rows, ENVELOPE).coalesce(1).write.mode("append").parquet(table)

    land(("a", 0), ("a", 0), ("b", 50))
    sm.dedupe_stream(spark, data, root)
    land(("a", 0), ("c", -90), ("b", 50), ("d", 50))
    sm.dedupe_stream(spark, data, root)
    got = spark.read.parquet(f"{root}/messages").select("message_id").collect()
    assert sorted(r.message_id for r in got) == ["a", "b", "c", "d"]


def test_topic_filters(spark):
    topics = ["a", "a/b", "a/b/c", "A/b", "a/", "$a/b", None]
    table = spark.createDataFrame([(t,) for t in topics], "t string")

    def hits(topic_filter):
        return [r.t for r in table.where(sm.matches_filter(F.col("t"), topic_filter)).collect()]

    assert hits("a/#") == ["a", "a/b", "a/b/c", "a/"]
    assert hits("+/b") == ["a/b", "A/b"]
    assert hits("a/+") == ["a/b", "a/"]
    assert hits("#") == topics[:5]
    for wrong in ("a+/b", "a/#/b", "a/b#"):
        with pytest.raises(ValueError):
            sm.matches_filter(F.col("t"), wrong)


def test_flush_lag_uses_the_first_flush(spark, sf01):
    got = archive.archive_flush_lag(spark, sf01)
    rows = spark.read.parquet(f"{sf01}/archive_batches.parquet")
    assert got.count() == rows.count()
    flushes = spark.read.parquet(f"{sf01}/archive_flushes.parquet")
    later = got.join(flushes.withColumnRenamed("flushed_at", "f"), "batch_file").where("f < flushed_at")
    assert later.isEmpty() and not got.where("lag_s is not null").isEmpty()
