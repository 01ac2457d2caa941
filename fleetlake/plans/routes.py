"""Jobs that bring the three routes together: device log lines, broker messages and the archive.

A reading can reach the lake by more than one route.  Its sensor id is compared in canonical form,
without surrounding white space and in lower case.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.operators import messages as msg
from fleetlake.operators.records import reading_json
from fleetlake.plans.archive import archive_sql
from fleetlake.plans.logs import ingest_sql
from fleetlake.plans.messages import PARSED_MESSAGES_SQL
from fleetlake.schema import CHANNELS, DEFAULT_TOPIC
from fleetlake.session import materialize, work_dir
from fleetlake.sources import logs, tables
from fleetlake.sources.archive import typed_archive

READING = ("sensorID", "dateHour", *CHANNELS)


def canonical_sensor(sensor: Column) -> Column:
    return F.lower(F.regexp_replace(sensor, r"(?U)^\s+|\s+$", ""))


def logged_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings of the current device logs, with the sensor that each device reports under."""
    lines = tables.log_lines(spark, data_dir)
    rows = logs.readings(lines, logs.current_csv_copies(lines))
    sensors = tables.read_table(spark, data_dir, "device_sensors").dropDuplicates(["device"])
    device = F.substring_index(logs.base_name(F.col("source_file")), "_", 1)
    joined = rows.withColumn("device", device).join(sensors.select("device", "sensorID"), "device", "left")
    return joined.select("source_file", "line_no", canonical_sensor(F.col("sensorID")).alias("sensorID"), "dateHour", *CHANNELS)


def messaged_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings that came as messages, on either subscription."""
    both = tables.messages(spark, data_dir).unionByName(tables.read_table(spark, data_dir, "device_messages"))
    parsed = msg.parse_messages(both).where(F.col("reason").isNull())
    return parsed.select("message_id", canonical_sensor(F.col("sensorID")).alias("sensorID"), "dateHour", *CHANNELS)


def unified_readings(spark: SparkSession, data_dir: str, table_dir: str | None = None) -> DataFrame:
    """Every reading that the lake received, once, with its number of arrivals on each route.

    Rows that repeat a reading are counted in each task before they are shuffled, so a reading that
    came very often, or one without sensor and time, is no hot key.
    """
    archived = typed_archive(tables.archive(spark, data_dir))
    routes = {
        "log": logged_readings(spark, data_dir),
        "message": messaged_readings(spark, data_dir),
        "archive": archived.withColumn("sensorID", canonical_sensor(F.col("sensorID"))),
    }
    rows = None
    for route, readings in routes.items():
        part = readings.select(*READING, F.lit(route).alias("route"))
        rows = part if rows is None else rows.unionByName(part)
    merged = rows.groupBy(*READING).agg(*[F.count_if(F.col("route") == route).alias(f"{route}_rows") for route in routes])
    path = table_dir or work_dir(spark, "unified_readings")
    merged.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def _placed(readings: DataFrame) -> DataFrame:
    return readings.where(F.col("sensorID").isNotNull() & F.col("dateHour").isNotNull())


def log_message_overlap(spark: SparkSession, data_dir: str, report_dir: str | None = None) -> DataFrame:
    """Moments of a sensor that came both as a log line and as a message.

    A report next to it gives, for each sensor, the share of its log readings that also came as
    messages.
    """
    place = ["sensorID", "dateHour"]
    logged = _placed(logged_readings(spark, data_dir)).groupBy(place).agg(F.count(F.lit(1)).alias("log_rows"))
    sent = _placed(messaged_readings(spark, data_dir)).groupBy(place).agg(F.count_distinct("message_id").alias("messages"))
    both = materialize(logged.join(sent, place, "left"), "log_moments")
    sent_rows = F.coalesce(F.sum(F.when(F.col("messages").isNotNull(), F.col("log_rows"))), F.lit(0))
    report = both.groupBy("sensorID").agg(F.sum("log_rows").alias("log_rows"), (sent_rows / F.sum("log_rows")).alias("also_sent"))
    report.write.mode("overwrite").parquet(report_dir or work_dir(spark, "log_message_shares"))
    return both.where(F.col("messages").isNotNull())


def replay_missed_readings(
    spark: SparkSession, data_dir: str, topic: str = DEFAULT_TOPIC, topic_dir: str | None = None
) -> DataFrame:
    """Publish logged readings that never came as messages, each once, from its first log line."""
    place = ["sensorID", "dateHour"]
    sent = _placed(messaged_readings(spark, data_dir)).select(*place).distinct()
    missed = _placed(logged_readings(spark, data_dir)).join(sent, place, "left_anti")
    first = missed.groupBy(*READING).agg(F.min(F.struct("source_file", "line_no")).alias("at"))
    out = first.select(
        "at.source_file", "at.line_no", *place, F.lit(topic).alias("topic"), reading_json(F.col("sensorID")).cast("binary").alias("payload")
    )
    path = topic_dir or work_dir(spark, "replayed_readings")
    out.write.mode("append").parquet(path)
    return spark.read.parquet(path)


# --- reference SQL (DuckDB) --------------------------------------------------------------

_CHANNELS = ", ".join(CHANNELS)
_ROUTES_SQL = (
    PARSED_MESSAGES_SQL.replace("FROM sensor_messages", "FROM (FROM sensor_messages UNION ALL BY NAME FROM device_messages)")
    + f"""
, logged AS ({ingest_sql("SELECT * FROM r", current_from_files=False)}),
archived AS ({archive_sql("SELECT * FROM a")}),
sensors AS (SELECT device, any_value(sensorID) AS sensorID FROM device_sensors GROUP BY 1),
from_logs AS (SELECT source_file, line_no, lower(trim(sensors.sensorID)) AS sensorID, dateHour, {_CHANNELS}
      FROM logged LEFT JOIN sensors ON sensors.device = split_part(regexp_extract(source_file, '[^/]*$'), '_', 1)),
from_messages AS (SELECT message_id, lower(trim(sensorID)) AS sensorID, dateHour, {_CHANNELS} FROM parsed WHERE reason IS NULL)
"""
)

UNIFIED_READINGS_SQL = _ROUTES_SQL + f"""
SELECT sensorID, dateHour, {_CHANNELS}, count(*) FILTER (WHERE route = 'l') AS log_rows,
       count(*) FILTER (WHERE route = 'm') AS message_rows, count(*) FILTER (WHERE route = 'a') AS archive_rows
FROM (SELECT sensorID, dateHour, {_CHANNELS}, 'l' AS route FROM from_logs
      UNION ALL SELECT sensorID, dateHour, {_CHANNELS}, 'm' FROM from_messages
      UNION ALL SELECT lower(trim(sensorID)), dateHour, {_CHANNELS}, 'a' FROM archived)
GROUP BY ALL
"""

LOG_MESSAGE_OVERLAP_SQL = _ROUTES_SQL + """
SELECT sensorID, dateHour, log_rows, messages
FROM (SELECT sensorID, dateHour, count(*) AS log_rows FROM from_logs GROUP BY 1, 2)
JOIN (SELECT sensorID, dateHour, count(DISTINCT message_id) AS messages FROM from_messages GROUP BY 1, 2) USING (sensorID, dateHour)
"""
