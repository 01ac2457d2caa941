"""Streaming jobs: restarts add nothing, replayed batches duplicate nothing, state is kept."""

import os
import shutil
import tempfile
import time

import pytest
from pyspark.sql import functions as F

from fleetlake.streaming import messages as sm


@pytest.fixture()
def landing(odd):
    """A private copy of the landed tables, so new files can arrive between runs."""
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for name in ("sensor_messages", "inbox_files", "log_lines", "warehouse_readings"):
        os.makedirs(os.path.join(folder, f"{name}.parquet"))
        shutil.copy(os.path.join(odd, f"{name}.parquet"), os.path.join(folder, f"{name}.parquet", "part-0.parquet"))
    return folder


def test_ingest_restart_adds_only_new_files(spark, landing):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    sm.ingest_stream(spark, landing, root)
    first = spark.read.parquet(f"{root}/stream_table").count()
    rejects = spark.read.parquet(f"{root}/rejects").count()
    total = spark.read.parquet(os.path.join(landing, "sensor_messages.parquet")).count()
    assert first + rejects == total
    sm.ingest_stream(spark, landing, root)  # nothing new
    assert spark.read.parquet(f"{root}/stream_table").count() == first
    shutil.copy(
        os.path.join(landing, "sensor_messages.parquet", "part-0.parquet"),
        os.path.join(landing, "sensor_messages.parquet", "part-1.parquet"),
    )
    sm.ingest_stream(spark, landing, root)  # one new file: its rows only
    assert spark.read.parquet(f"{root}/stream_table").count() == 2 * first


def test_large_warehouse_loads_are_cut_into_more_tasks(spark, monkeypatch):
    folder, root = (tempfile.mkdtemp(prefix="run-", dir="/tmp") for _ in range(2))
    reading = F.format_string('{"dateHour": "2026-03-05T14:00:%02d", "gpsSpeed": 1.5}', F.col("id") % 60)
    spark.range(60).select(
        F.col("id").cast("string").alias("message_id"),
        F.lit("t").alias("topic"),
        F.lit("c").alias("clientid"),
        F.lit("2026-03-05 14:00:00").cast("timestamp").alias("publish_time"),
        reading.cast("binary").alias("payload"),
    ).write.parquet(f"{folder}/sensor_messages.parquet")
    monkeypatch.setattr(sm, "TASK_ROWS", 2)
    sm.warehouse_load_stream(spark, folder, root)
    loaded = spark.read.parquet(f"{root}/warehouse")
    assert loaded.count() == 60
    assert len(loaded.inputFiles()) > spark.sparkContext.defaultParallelism


def test_warehouse_load_splits_every_message(spark, landing):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    sm.warehouse_load_stream(spark, landing, root)
    loaded = sm.read_loaded_warehouse(spark, f"{root}/warehouse").count()
    errors = spark.read.parquet(f"{root}/errors")
    total = spark.read.parquet(os.path.join(landing, "sensor_messages.parquet")).count()
    assert loaded + errors.count() == total
    assert errors.where(F.col("reason") == "bad_value").where(F.col("fields") == "").count() == 0


def test_dedupe_keeps_one_row_per_id(spark, landing):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    sm.dedupe_stream(spark, landing, root)
    out = spark.read.parquet(f"{root}/messages")
    src = spark.read.parquet(os.path.join(landing, "sensor_messages.parquet"))
    assert out.count() == out.select("message_id").distinct().count() == src.select("message_id").distinct().count()


def test_latest_state_survives_restart_and_ignores_older_readings(spark, landing):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    sm.latest_state_stream(spark, landing, root)
    before = {r["sensorID"]: r["dateHour"] for r in spark.read.parquet(f"{root}/latest").collect()}
    shutil.copy(
        os.path.join(landing, "sensor_messages.parquet", "part-0.parquet"),
        os.path.join(landing, "sensor_messages.parquet", "part-1.parquet"),
    )
    sm.latest_state_stream(spark, landing, root)  # the same readings again: nothing newer
    after = {r["sensorID"]: r["dateHour"] for r in spark.read.parquet(f"{root}/latest").collect()}
    assert after == before


def test_hourly_stats_restart_does_not_double_count(spark, landing):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    sm.hourly_stats_stream(spark, landing, root)
    once = spark.read.parquet(f"{root}/hourly").agg(F.sum("readings")).first()[0]
    sm.hourly_stats_stream(spark, landing, root)
    assert spark.read.parquet(f"{root}/hourly").agg(F.sum("readings")).first()[0] == once
    shutil.copy(
        os.path.join(landing, "sensor_messages.parquet", "part-0.parquet"),
        os.path.join(landing, "sensor_messages.parquet", "part-1.parquet"),
    )
    sm.hourly_stats_stream(spark, landing, root)  # late copies update their hours
    assert spark.read.parquet(f"{root}/hourly").agg(F.sum("readings")).first()[0] == 2 * once


def _file_sizes(spark, archive):
    return [r["count"] for r in spark.read.parquet(archive).groupBy(F.input_file_name()).count().collect()]


def _land_again(landing, part):
    folder = os.path.join(landing, "warehouse_readings.parquet")
    shutil.copy(os.path.join(folder, "part-0.parquet"), os.path.join(folder, part))


def _wait_until(done, seconds=120):
    end = time.monotonic() + seconds
    while not done():
        assert time.monotonic() < end, "waited too long"
        time.sleep(0.5)
