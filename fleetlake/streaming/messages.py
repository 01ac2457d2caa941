"""Streaming jobs over the message stream: ingest, warehouse load, relay, dedupe and state.

Every job reads ``sensor_messages`` as a stream and runs with a checkpoint under a work
folder; the ``*_dir`` arguments let a deployment point sinks and checkpoints at fixed
locations so that restarts resume instead of starting over.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fleetlake.functions.convert import nan_to_null
from fleetlake.functions.timeaxis import event_hour, floor_to, utc_day, utc_hour
from fleetlake.operators import messages as msg
from fleetlake.plans.messages import PARSED_MESSAGES_SQL, PARSED_WAREHOUSE_MESSAGES_SQL
from fleetlake.schema import CHANNELS, DEFAULT_TOPIC, hourly_warehouse_schema
from fleetlake.session import work_dir
from fleetlake.sinks.lake import read_partitions
from fleetlake.sources.tables import MESSAGES
from fleetlake.streaming.aggregates import add_to_aggregates
from fleetlake.streaming.runner import BATCH, computed_once, for_each_batch, run, table_stream, upsert_partitions, write_batch
from fleetlake.streaming.topics import TopicWriter, folder_topic

#: Rows that a task sorts into hour partitions on average, at most.
TASK_ROWS = 1_000_000


def _paths(spark: SparkSession, name: str, root: str | None) -> str:
    return root or work_dir(spark, name)


def _read_table(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path).drop(BATCH)


# --- ingest ------------------------------------------------------------------------------


def ingest_stream(
    spark: SparkSession, data_dir: str, root: str, window_seconds: int = 60, source: DataFrame | None = None, trigger: str | None = None
) -> StreamingQuery | None:
    """Parse the stream, append readings to ``root/stream_table`` and refusals to ``root/rejects``.

    ``source`` replaces the landed table with another envelope stream (see ``kafka_stream``).
    With a ``trigger`` the job keeps running (see :func:`fleetlake.streaming.runner.run`).
    """

    def sink(batch: DataFrame, batch_id: int) -> None:
        with computed_once(msg.parse_messages(batch), f"{root}/_staging") as parsed:
            write_batch(msg.stream_readings(parsed, window_seconds), f"{root}/stream_table", batch_id)
            write_batch(msg.rejected_rows(parsed), f"{root}/rejects", batch_id)

    stream = source if source is not None else table_stream(spark, data_dir, MESSAGES)
    return run(stream.writeStream.foreachBatch(sink), f"{root}/_checkpoint", trigger)


def stream_ingest(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Decode and parse each message, tag its 60 s publish-time window, append to the stream table."""
    root = _paths(spark, "stream_ingest", root)
    ingest_stream(spark, data_dir, root)
    return _read_table(spark, f"{root}/stream_table")


def warehouse_load_stream(
    spark: SparkSession, data_dir: str, root: str, source: DataFrame | None = None, trigger: str | None = None
) -> StreamingQuery | None:
    """Load messages into ``root/warehouse`` (hour partitions) and refusals into ``root/errors``."""

    def sink(batch: DataFrame, batch_id: int) -> None:
        with computed_once(msg.parse_for_warehouse(batch), f"{root}/_staging") as parsed:
            tasks = max(batch.sparkSession.sparkContext.defaultParallelism, math.ceil(parsed.count() / TASK_ROWS))
            rows = msg.warehouse_rows(parsed).repartitionByRange(tasks, "event_hour", "dateHour")
            write_batch(rows, f"{root}/warehouse", batch_id, partition_by=["event_hour"])
            write_batch(msg.rejected_rows(parsed), f"{root}/errors", batch_id)

    stream = source if source is not None else table_stream(spark, data_dir, MESSAGES)
    return run(stream.writeStream.foreachBatch(sink), f"{root}/_checkpoint", trigger)


def read_loaded_warehouse(spark: SparkSession, path: str) -> DataFrame:
    schema = hourly_warehouse_schema().add(BATCH, "long")
    return spark.read.schema(schema).parquet(path).drop(BATCH)


def stream_warehouse_load(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Load JSON messages into the hour-partitioned warehouse table; misfits go to an error table."""
    root = _paths(spark, "stream_warehouse_load", root)
    warehouse_load_stream(spark, data_dir, root)
    return read_loaded_warehouse(spark, f"{root}/warehouse")


# --- relay -------------------------------------------------------------------------------


def relay_stream(
    spark: SparkSession,
    data_dir: str,
    root: str,
    source_topic: str = DEFAULT_TOPIC,
    target_topic: str | None = None,
    source: DataFrame | None = None,
    publish: TopicWriter | None = None,
    trigger: str | None = None,
) -> StreamingQuery | None:
    """Forward valid JSON payloads on ``source_topic`` unchanged, through ``publish`` or to ``root/topic``.

    Bad UTF-8 or bad JSON goes to ``root/rejects``; forwarded objects lacking required
    keys are reported in ``root/incomplete``.
    """
    target = target_topic or source_topic
    publish = publish or folder_topic(f"{root}/topic")

    def sink(checked: DataFrame, batch_id: int) -> None:
        ok = checked.where(F.col("status") == "ok")
        publish(ok.select("message_id", F.lit(target).alias("topic"), "payload"), batch_id)
        bad = checked.where(F.col("status") != "ok").select(*msg.ENVELOPE_COLUMNS, F.col("status").alias("reason"))
        write_batch(bad, f"{root}/rejects", batch_id)
        incomplete = ok.where(F.col("_object") & (F.col("n_missing") > 0)).select("message_id", "missing", "n_missing")
        write_batch(incomplete, f"{root}/incomplete", batch_id)

    stream = source if source is not None else table_stream(spark, data_dir, MESSAGES)
    stream = stream.where(F.col("topic") == source_topic)
    checked = msg.missing_keys(stream).withColumn(
        "status",
        F.when(F.col("_text").isNull(), F.lit("bad_utf8"))
        .when(F.col("_doc").isNull(), F.lit("bad_json"))
        .otherwise(F.lit("ok")),
    ).drop("_doc")
    return run(checked.writeStream.foreachBatch(for_each_batch(sink, f"{root}/_staging")), f"{root}/_checkpoint", trigger)


def stream_relay(
    spark: SparkSession,
    data_dir: str,
    source_topic: str = DEFAULT_TOPIC,
    target_topic: str | None = None,
    root: str | None = None,
) -> DataFrame:
    """Forward every valid JSON message on the subscribed topic, unchanged, to the target topic."""
    root = _paths(spark, "stream_relay", root)
    relay_stream(spark, data_dir, root, source_topic, target_topic)
    return _read_table(spark, f"{root}/topic")


# --- dedupe ------------------------------------------------------------------------------


def dedupe_stream(spark: SparkSession, data_dir: str, root: str, source: DataFrame | None = None) -> None:
    """Keep one row per message id in ``root/messages``, dropping redelivered copies.

    Every batch is collapsed by id, with a partial step in each task, and only ids that are
    not stored yet are appended.  Copies of a message share its publish time, so they are
    looked for in the publish days of the batch alone.  There is no streaming state and no
    watermark: a message is kept however late it comes.  A batch overwrites its own rows and
    ignores them when it looks for copies, so a replay adds nothing.
    """
    table = f"{root}/messages"

    def sink(batch: DataFrame, batch_id: int) -> None:
        firsts = (
            batch.groupBy("message_id", "publish_time")
            .agg(F.min(F.struct("topic", "clientid", "payload")).alias("m"))
            .select("message_id", "m.topic", "m.clientid", "publish_time", "m.payload")
            .withColumn("publish_day", F.date_format("publish_time", "yyyy-MM-dd"))
        )
        days = [r[0] for r in firsts.select("publish_day").distinct().collect()]
        schema = firsts.withColumn(BATCH, F.lit(batch_id).cast("long")).schema
        stored = read_partitions(spark, table, "publish_day", days, schema)
        if stored is not None:
            others = stored.where(F.col(BATCH) != batch_id).select("message_id")
            firsts = firsts.join(others, "message_id", "left_anti").select(firsts.columns)
        # Few files for each day, and several tasks for a busy one.
        clustered = firsts.repartitionByRange("publish_day", "message_id")
        write_batch(clustered, table, batch_id, partition_by=["publish_day"])

    stream = source if source is not None else table_stream(spark, data_dir, MESSAGES)
    run(stream.writeStream.foreachBatch(for_each_batch(sink, f"{root}/_staging")), f"{root}/_checkpoint")


def stream_dedupe_messages(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """The message stream without redelivered copies, first arrival of each id kept."""
    root = _paths(spark, "stream_dedupe", root)
    dedupe_stream(spark, data_dir, root)
    return spark.read.parquet(f"{root}/messages").drop("publish_day", BATCH)


# --- subscriptions -----------------------------------------------------------------------


def matches_filter(topic: Column, topic_filter: str) -> Column:
    """Whether ``topic`` matches an MQTT topic filter; never for a null topic.

    ``+`` stands for one level and a last ``#`` for any number of them.  Topics that start
    with ``$`` do not match a filter that starts with either.
    """
    wanted = topic_filter.split("/")
    if any(("+" in w or "#" in w) and w != "+" and not (w == "#" and i == len(wanted) - 1) for i, w in enumerate(wanted)):
        raise ValueError(f"+ and # must be whole levels, and # the last one: {topic_filter!r}")
    levels = F.split(topic, "/")
    fixed = wanted[:-1] if wanted[-1] == "#" else wanted
    found = F.size(levels) >= len(fixed) if wanted[-1] == "#" else F.size(levels) == len(fixed)
    for i, level in enumerate(fixed):
        if level != "+":
            found = found & (F.get(levels, F.lit(i)) == level)
    if wanted[0] in ("+", "#"):
        found = found & ~topic.startswith("$")
    return F.coalesce(found & topic.isNotNull(), F.lit(False))


def topic_subscriptions(
    spark: SparkSession,
    data_dir: str,
    filters: Sequence[str] = ("vehicle/+", "+/sensor_data/#"),
    root: str | None = None,
) -> DataFrame:
    """Deliver every message whose topic matches a filter, unchanged and once, with the filters it matches."""
    root = _paths(spark, "topic_subscriptions", root)
    ordered = sorted(set(filters), key=str.encode)
    hits = F.array(*[F.when(matches_filter(F.col("topic"), f), F.lit(f)) for f in ordered])
    matched = table_stream(spark, data_dir, MESSAGES).select(
        "message_id", "topic", "payload", F.filter(hits, lambda f: f.isNotNull()).alias("filters")
    )
    writer = matched.where(F.size("filters") > 0).writeStream.foreachBatch(
        lambda batch, batch_id: write_batch(batch, f"{root}/delivered", batch_id)
    )
    run(writer, f"{root}/_checkpoint")
    return _read_table(spark, f"{root}/delivered")


# --- state tables ------------------------------------------------------------------------


def _upsert_sink(root: str, table: str, keys: list[str], part_col: str):
    def sink(updated: DataFrame, batch_id: int) -> None:
        upsert_partitions(updated, f"{root}/{table}", keys, part_col, f"{root}/_staging/{table}/{batch_id}")

    return sink


def latest_state_stream(
    spark: SparkSession, data_dir: str, root: str, buckets: int = 16, source: DataFrame | None = None
) -> None:
    """Keep ``root/latest``: each sensor's newest reading, upserted as the stream runs.

    The newest reading is the greatest (dateHour, publish_time, message_id): a late,
    older reading never replaces it.  Per-sensor state lives in the state store.
    """
    parsed = msg.parse_messages(source if source is not None else table_stream(spark, data_dir, MESSAGES))
    rows = parsed.where(F.col("reason").isNull() & F.col("sensorID").isNotNull() & F.col("dateHour").isNotNull())
    newest = rows.groupBy("sensorID").agg(
        F.max(
            F.struct("dateHour", "publish_time", "message_id", "gpsSpeed", "Oil_Temperature", "Pump_Speed")
        ).alias("r")
    )
    updated = newest.select(
        "sensorID",
        "r.dateHour",
        "r.gpsSpeed",
        "r.Oil_Temperature",
        "r.Pump_Speed",
        "r.publish_time",
        "r.message_id",
        F.pmod(F.xxhash64("sensorID"), F.lit(buckets)).alias("bucket"),
    )
    writer = updated.writeStream.outputMode("update").foreachBatch(_upsert_sink(root, "latest", ["sensorID"], "bucket"))
    run(writer, f"{root}/_checkpoint")


def sensor_latest_state(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Each sensor's most recent reading, merged from the message stream."""
    root = _paths(spark, "sensor_latest_state", root)
    latest_state_stream(spark, data_dir, root)
    return spark.read.parquet(f"{root}/latest").drop("bucket")


HOURLY_COLUMNS = (
    "sensorID", "hour", "readings", "min_gpsSpeed", "mean_gpsSpeed", "max_gpsSpeed", "min_Pump_Speed", "mean_Pump_Speed", "max_Pump_Speed",
)


def hourly_stats_stream(spark: SparkSession, data_dir: str, root: str, source: DataFrame | None = None) -> None:
    """Keep ``root/hourly``: per-sensor hourly statistics of loaded messages, however late they come.

    See :mod:`fleetlake.streaming.aggregates` for how an hour is brought up to date.
    """
    speed = nan_to_null(F.col("gpsSpeed"))

    def sink(batch: DataFrame, batch_id: int) -> None:
        loaded = msg.warehouse_rows(msg.parse_for_warehouse(batch))
        partials = loaded.groupBy(F.col("clientid").alias("sensorID"), utc_hour(F.col("dateHour")).alias("hour")).agg(
            F.count(F.lit(1)).alias("n"),
            F.count(speed).alias("n_gpsSpeed"),
            F.sum(speed).alias("sum_gpsSpeed"),
            F.min(speed).alias("min_gpsSpeed"),
            F.max(speed).alias("max_gpsSpeed"),
            F.count("Pump_Speed").alias("n_Pump_Speed"),
            F.sum(F.col("Pump_Speed").cast("decimal(38,0)")).alias("sum_Pump_Speed"),
            F.min("Pump_Speed").alias("min_Pump_Speed"),
            F.max("Pump_Speed").alias("max_Pump_Speed"),
        )
        finish = {
            "readings": F.col("n"),
            "mean_gpsSpeed": F.try_divide("sum_gpsSpeed", "n_gpsSpeed"),
            "mean_Pump_Speed": F.try_divide(F.col("sum_Pump_Speed").cast("double"), F.col("n_Pump_Speed")),
        }
        partials = partials.withColumn("day", utc_day(F.col("hour")))
        add_to_aggregates(partials, batch_id, root, "hourly", ["sensorID", "hour"], "day", finish)

    stream = source if source is not None else table_stream(spark, data_dir, MESSAGES)
    run(stream.writeStream.foreachBatch(sink), f"{root}/_checkpoint")


def stream_hourly_stats(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Per-sensor hourly statistics kept up to date from the stream; late readings update their hour."""
    root = _paths(spark, "stream_hourly_stats", root)
    hourly_stats_stream(spark, data_dir, root)
    return spark.read.parquet(f"{root}/hourly").select(*HOURLY_COLUMNS)


MINUTE_COLUMNS = ("sensorID", "window_start", "window_end", "readings", "mean_gpsSpeed", "max_Oil_Temperature")


def minute_windows_stream(spark: SparkSession, data_dir: str, root: str, source: DataFrame | None = None) -> None:
    """Keep ``root/minutes``: one-minute event-time windows per sensor, however late readings come.

    See :mod:`fleetlake.streaming.aggregates` for how a window is brought up to date.
    """
    speed = nan_to_null(F.col("gpsSpeed"))

    def sink(batch: DataFrame, batch_id: int) -> None:
        parsed = msg.parse_messages(batch)
        rows = parsed.where(F.col("reason").isNull() & F.col("sensorID").isNotNull() & F.col("dateHour").isNotNull())
        partials = rows.groupBy("sensorID", floor_to(F.col("dateHour"), 60).alias("window_start")).agg(
            F.count(F.lit(1)).alias("n"),
            F.count(speed).alias("n_gpsSpeed"),
            F.sum(speed).alias("sum_gpsSpeed"),
            F.max("Oil_Temperature").alias("max_Oil_Temperature"),
        )
        finish = {
            "window_end": F.col("window_start") + F.expr("INTERVAL 1 MINUTE"),
            "readings": F.col("n"),
            "mean_gpsSpeed": F.try_divide("sum_gpsSpeed", "n_gpsSpeed"),
        }
        partials = partials.withColumn("event_hour", event_hour(F.col("window_start")))
        add_to_aggregates(partials, batch_id, root, "minutes", ["sensorID", "window_start"], "event_hour", finish)

    stream = source if source is not None else table_stream(spark, data_dir, MESSAGES)
    run(stream.writeStream.foreachBatch(sink), f"{root}/_checkpoint")


def minute_window_stream(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """One-minute event-time windows per sensor from the parsed stream, late readings counted."""
    root = _paths(spark, "minute_window_stream", root)
    minute_windows_stream(spark, data_dir, root)
    return spark.read.parquet(f"{root}/minutes").select(*MINUTE_COLUMNS)


# --- reference SQL (DuckDB) --------------------------------------------------------------

STREAM_INGEST_SQL = PARSED_MESSAGES_SQL + """
SELECT dateHour, sensorID, """ + ", ".join(CHANNELS) + """,
       make_timestamp((epoch_us(publish_time) // 60000000) * 60000000) AS window_start,
       make_timestamp((epoch_us(publish_time) // 60000000) * 60000000 + 60000000) AS window_end
FROM parsed WHERE reason IS NULL
"""

STREAM_WAREHOUSE_LOAD_SQL = PARSED_WAREHOUSE_MESSAGES_SQL + """
SELECT dateHour, gpsSpeed, """ + ", ".join(CHANNELS[1:]) + """, topic, coalesce(clientid, sensorID) AS clientid,
       strftime(dateHour, '%Y-%m-%d-%H') AS event_hour
FROM parsed WHERE reason IS NULL
"""

STREAM_RELAY_SQL = PARSED_MESSAGES_SQL + """
SELECT message_id, topic, payload FROM parsed WHERE topic = 'vehicle/sensor_data' AND txt IS NOT NULL
"""

STREAM_DEDUPE_MESSAGES_SQL = """
SELECT DISTINCT message_id, topic, clientid, timezone('UTC', publish_time) AS publish_time, payload FROM sensor_messages
"""

SENSOR_LATEST_STATE_SQL = PARSED_MESSAGES_SQL + """
SELECT sensorID, dateHour, gpsSpeed, Oil_Temperature, Pump_Speed, publish_time, message_id FROM (
  SELECT *, row_number() OVER (PARTITION BY sensorID ORDER BY dateHour DESC, publish_time DESC, message_id COLLATE "C" DESC) AS rn
  FROM parsed WHERE reason IS NULL AND sensorID IS NOT NULL AND dateHour IS NOT NULL)
WHERE rn = 1
"""

STREAM_HOURLY_STATS_SQL = PARSED_WAREHOUSE_MESSAGES_SQL + """
SELECT coalesce(clientid, sensorID) AS sensorID, date_trunc('hour', dateHour) AS hour, count(*) AS readings,
       min(CASE WHEN isnan(gpsSpeed) THEN NULL ELSE gpsSpeed END) AS min_gpsSpeed,
       avg(CASE WHEN isnan(gpsSpeed) THEN NULL ELSE gpsSpeed END) AS mean_gpsSpeed,
       max(CASE WHEN isnan(gpsSpeed) THEN NULL ELSE gpsSpeed END) AS max_gpsSpeed,
       min(Pump_Speed) AS min_Pump_Speed, avg(Pump_Speed) AS mean_Pump_Speed, max(Pump_Speed) AS max_Pump_Speed
FROM parsed WHERE reason IS NULL GROUP BY 1, 2
"""

MINUTE_WINDOW_STREAM_SQL = PARSED_MESSAGES_SQL + """
SELECT sensorID, make_timestamp((epoch_us(dateHour) // 60000000) * 60000000) AS window_start,
       make_timestamp((epoch_us(dateHour) // 60000000) * 60000000 + 60000000) AS window_end,
       count(*) AS readings, avg(CASE WHEN isnan(gpsSpeed) THEN NULL ELSE gpsSpeed END) AS mean_gpsSpeed,
       max(Oil_Temperature) AS max_Oil_Temperature
FROM parsed WHERE reason IS NULL AND sensorID IS NOT NULL AND dateHour IS NOT NULL GROUP BY 1, 2, 3
"""
