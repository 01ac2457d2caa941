"""Aggregates from a stream: late rows count, replays and crashes change nothing."""

import os
import tempfile
from collections import defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from fleetlake.streaming import messages as sm
from fleetlake.streaming.aggregates import add_to_aggregates
from tests.compare import normalized, spark_rows


def expected(rows):
    groups = defaultdict(list)
    for key, day, v in rows:
        groups[key, day].append(v)
    return {(k, d, len(v), sum(v), max(v)) for (k, d), v in groups.items()}


def add(spark, root, batch_id, rows):
    batch = spark.createDataFrame(rows, "key string, day string, v long")
    partials = batch.groupBy("key", "day").agg(F.count("v").alias("n"), F.sum("v").alias("sum_v"), F.max("v").alias("max_v"))
    add_to_aggregates(partials, batch_id, root, "t", ["key"], "day", {"mean": F.try_divide("sum_v", "n")})


def held(spark, root):
    rows = spark.read.parquet(f"{root}/t").select("key", F.col("day").cast("string"), "n", "sum_v", "max_v")
    return {tuple(r) for r in rows.collect()}


def test_late_replayed_and_lost_partitions(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    batches = [
        [("a", "2026-03-05", 1), ("a", "2026-03-05", 5), (None, "2026-03-06", 2)],
        [("b", "2026-03-06", 7), (None, None, 3)],
        [("a", "2026-03-05", 9), (None, None, 4), (None, "2026-03-06", 1)],
    ]
    for i, rows in enumerate(batches):
        add(spark, root, i, rows)
        add(spark, root, i, rows)  # a replay of the last batch
    every = [r for rows in batches for r in rows]
    assert held(spark, root) == expected(every)
    # A crash took the rows of one day; the next batch that touches it brings all of them back.
    spark.createDataFrame([], spark.read.parquet(f"{root}/t").drop("day").schema).write.mode("overwrite").parquet(f"{root}/t/day=2026-03-05")
    add(spark, root, 3, [("c", "2026-03-05", 0)])
    assert held(spark, root) == expected([*every, ("c", "2026-03-05", 0)])
    add(spark, root, 4, [])
    assert held(spark, root) == expected([*every, ("c", "2026-03-05", 0)])


@pytest.mark.parametrize("job,table", [(sm.minute_window_stream, "minutes"), (sm.stream_hourly_stats, "hourly")])
def test_two_arrivals_give_the_same_as_one(spark, odd, job, table):
    messages = pq.read_table(os.path.join(odd, "sensor_messages.parquet"))
    folder, root = (tempfile.mkdtemp(prefix="run-", dir="/tmp") for _ in range(2))
    os.makedirs(os.path.join(folder, "sensor_messages.parquet"))
    # The later part first: what arrives then is weeks older than what is stored.
    half = messages.num_rows // 2
    pq.write_table(messages.slice(half), os.path.join(folder, "sensor_messages.parquet", "part-0.parquet"))
    job(spark, folder, root)
    pq.write_table(messages.slice(0, half), os.path.join(folder, "sensor_messages.parquet", "part-1.parquet"))
    again = job(spark, folder, root)
    assert normalized(spark_rows(again)) == normalized(spark_rows(job(spark, odd)))
