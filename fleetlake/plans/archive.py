"""Jobs over the all-string archive ``archive_batches`` and its relation to the warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.functions.convert import naive_text_to_utc, whole_to_long
from fleetlake.functions.timeaxis import event_hour, utc_hour
from fleetlake.plans.storage import HOUR_RANGE_COLUMNS, read_hours, write_hour_partitions
from fleetlake.schema import (
    ARCHIVE_SCHEMA,
    CHANNELS,
    DEFAULT_TOPIC,
    INTEGER_CHANNELS,
    hourly_warehouse_schema,
)
from fleetlake.session import materialize, work_dir
from fleetlake.sinks.lake import hours_between, replace_partitions
from fleetlake.sources import tables
from fleetlake.sources.archive import ARCHIVE_TZ, typed_archive


def archive_recovery(
    spark: SparkSession, data_dir: str, source_tz: str = ARCHIVE_TZ, out_dir: str | None = None
) -> DataFrame:
    """Convert the all-string archive to typed readings and store them as Parquet."""
    path = out_dir or work_dir(spark, "archive_typed")
    typed_archive(tables.archive(spark, data_dir), source_tz).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def archive_flush_lag(spark: SparkSession, data_dir: str, source_tz: str = ARCHIVE_TZ) -> DataFrame:
    """How long each archived reading waited for the first flush of its batch file, in seconds.

    A crash before that flush would have lost the reading.  Files without a recorded flush
    have a null lag.
    """
    flushes = tables.read_table(spark, data_dir, "archive_flushes")
    first = flushes.groupBy("batch_file").agg(F.min("flushed_at").alias("flushed_at"))
    rows = tables.archive(spark, data_dir).select(
        "batch_file", "sensorID", naive_text_to_utc(F.col("dateHour"), source_tz).alias("dateHour")
    )
    lag = (F.unix_micros("flushed_at") - F.unix_micros("dateHour")) / 1e6
    return rows.join(first, "batch_file", "left").select("batch_file", "sensorID", "dateHour", "flushed_at", lag.alias("lag_s"))


def archive_sql(select: str) -> str:
    num = "[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?"
    chans = ", ".join(
        f"CASE WHEN regexp_full_match({c}, '{num}') THEN CAST({c} AS DOUBLE) END AS {c}" for c in CHANNELS
    )
    return f"""
WITH a AS (SELECT batch_file,
       CASE WHEN regexp_full_match(dateHour, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}[T ][0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}(\\.[0-9]+)?')
            THEN timezone('UTC', TRY_CAST(dateHour || '+01:00' AS TIMESTAMPTZ)) END AS dateHour,
       sensorID, {chans} FROM archive_batches)
{select}"""


ARCHIVE_RECOVERY_SQL = archive_sql("SELECT batch_file, dateHour, sensorID, " + ", ".join(CHANNELS) + " FROM a")


def archive_batch_audit(spark: SparkSession, data_dir: str, cap: int = 10) -> DataFrame:
    """Rows, distinct rows, sensors and time span of every archive batch file, with the row-cap check."""
    raw = tables.archive(spark, data_dir)
    distinct = raw.groupBy(*ARCHIVE_SCHEMA.fieldNames()).agg(F.count(F.lit(1)).alias("_copies"))
    distinct_counts = distinct.groupBy("batch_file").agg(F.count(F.lit(1)).alias("distinct_rows"))
    typed = typed_archive(raw)
    stats = typed.groupBy("batch_file").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("sensorID").alias("sensors"),
        F.min("dateHour").alias("first_time"),
        F.max("dateHour").alias("last_time"),
    )
    # Both sides hold one row per batch file.
    return stats.join(distinct_counts, "batch_file").select(
        "batch_file", "rows", "distinct_rows", "sensors", "first_time", "last_time",
        (F.col("rows") > cap).alias("over_cap"),
    )


ARCHIVE_BATCH_AUDIT_SQL = archive_sql(
    """, d AS (SELECT batch_file, count(*) AS distinct_rows FROM (SELECT DISTINCT * FROM archive_batches) GROUP BY 1)
SELECT batch_file, count(*) AS rows, any_value(d.distinct_rows) AS distinct_rows, count(DISTINCT sensorID) AS sensors,
       min(dateHour) AS first_time, max(dateHour) AS last_time, count(*) > 10 AS over_cap
FROM a JOIN d USING (batch_file) GROUP BY batch_file"""
)


def archive_warehouse_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reading counts per sensor and hour in the archive against the warehouse."""
    arch = typed_archive(tables.archive(spark, data_dir)).where(
        F.col("sensorID").isNotNull() & F.col("dateHour").isNotNull()
    )
    a = arch.groupBy("sensorID", utc_hour(F.col("dateHour")).alias("hour")).agg(
        F.count(F.lit(1)).alias("archive_rows")
    )
    wh = tables.warehouse(spark, data_dir).where(F.col("clientid").isNotNull() & F.col("dateHour").isNotNull())
    w = wh.groupBy(F.col("clientid").alias("sensorID"), utc_hour(F.col("dateHour")).alias("hour")).agg(
        F.count(F.lit(1)).alias("warehouse_rows")
    )
    both = a.join(w, ["sensorID", "hour"], "full_outer")
    return both.select(
        "sensorID",
        "hour",
        F.coalesce("archive_rows", F.lit(0)).cast("long").alias("archive_rows"),
        F.coalesce("warehouse_rows", F.lit(0)).cast("long").alias("warehouse_rows"),
        (F.coalesce("archive_rows", F.lit(0)) - F.coalesce("warehouse_rows", F.lit(0))).cast("long").alias("diff"),
    )


ARCHIVE_WAREHOUSE_RECONCILE_SQL = archive_sql(
    """, x AS (SELECT sensorID, date_trunc('hour', dateHour) AS hour, count(*) AS n FROM a
           WHERE sensorID IS NOT NULL AND dateHour IS NOT NULL GROUP BY 1, 2),
w AS (SELECT clientid AS sensorID, date_trunc('hour', timezone('UTC', dateHour)) AS hour, count(*) AS n FROM warehouse_readings
      WHERE clientid IS NOT NULL AND dateHour IS NOT NULL GROUP BY 1, 2)
SELECT coalesce(x.sensorID, w.sensorID) AS sensorID, coalesce(x.hour, w.hour) AS hour,
       coalesce(x.n, 0) AS archive_rows, coalesce(w.n, 0) AS warehouse_rows, coalesce(x.n, 0) - coalesce(w.n, 0) AS diff
FROM x FULL OUTER JOIN w ON x.sensorID = w.sensorID AND x.hour = w.hour"""
)


def archive_as_warehouse(archive: DataFrame, topic: str = DEFAULT_TOPIC) -> DataFrame:
    """Typed archive rows in warehouse layout; rows with a fractional integer channel are skipped."""
    typed = typed_archive(archive)
    longs = {c: whole_to_long(F.col(c)) for c in INTEGER_CHANNELS}
    fractional = F.lit(False)
    for c, v in longs.items():
        fractional = fractional | (F.col(c).isNotNull() & v.isNull())
    return typed.where(~fractional).select(
        "dateHour",
        "gpsSpeed",
        *[v.alias(c) for c, v in longs.items()],
        F.lit(topic).alias("topic"),
        F.col("sensorID").alias("clientid"),
    )


def replace_hours(spark: SparkSession, table: str, rows: DataFrame, from_ts: str, to_ts: str) -> None:
    """Make the hour partitions of ``table`` overlapping [from, to) hold exactly ``rows`` in range.

    Rows of those partitions outside the range are kept; partitions outside the range are
    not touched (dynamic partition overwrite).  An affected hour left with no rows is
    overwritten with an empty file set.
    """
    lo, hi = F.to_timestamp(F.lit(from_ts)), F.to_timestamp(F.lit(to_ts))
    hours = hours_between(from_ts, to_ts)
    schema = hourly_warehouse_schema()
    current = read_hours(spark, table, hours)
    kept = current.where(~((F.col("dateHour") >= lo) & (F.col("dateHour") < hi)))
    incoming = rows.where((F.col("dateHour") >= lo) & (F.col("dateHour") < hi)).withColumn(
        "event_hour", event_hour(F.col("dateHour"))
    )
    replace_partitions(kept.unionByName(incoming).to(schema), table, "event_hour", hours, spread_by=["dateHour"])


def backfill_hours_from_archive(
    spark: SparkSession,
    data_dir: str,
    from_ts: str = "2026-03-10T00:00:00Z",
    to_ts: str = "2026-03-11T00:00:00Z",
    table_dir: str | None = None,
) -> DataFrame:
    """Rebuild the warehouse hours in [from, to) from the archive, leaving other hours untouched."""
    path = table_dir or work_dir(spark, "warehouse_backfill")
    write_hour_partitions(tables.warehouse(spark, data_dir), path)
    replace_hours(spark, path, archive_as_warehouse(tables.archive(spark, data_dir)), from_ts, to_ts)
    schema = hourly_warehouse_schema()
    return spark.read.schema(schema).parquet(path).select(*HOUR_RANGE_COLUMNS)


BACKFILL_HOURS_FROM_ARCHIVE_SQL = archive_sql(
    """, aw AS (SELECT * FROM a WHERE dateHour >= TIMESTAMP '2026-03-10 00:00:00' AND dateHour < TIMESTAMP '2026-03-11 00:00:00'
              AND """
    + " AND ".join(f"({c} IS NULL OR {c} = floor({c}))" for c in INTEGER_CHANNELS)
    + """)
SELECT timezone('UTC', dateHour) AS dateHour, gpsSpeed, Gear, Oil_Temperature, Pump_Speed, topic, clientid,
       strftime(timezone('UTC', dateHour), '%Y-%m-%d-%H') AS event_hour
FROM warehouse_readings
WHERE dateHour IS NULL OR dateHour < TIMESTAMPTZ '2026-03-10 00:00:00+00' OR dateHour >= TIMESTAMPTZ '2026-03-11 00:00:00+00'
UNION ALL
SELECT dateHour, gpsSpeed, CAST(Gear AS BIGINT), CAST(Oil_Temperature AS BIGINT), CAST(Pump_Speed AS BIGINT),
       'vehicle/sensor_data', sensorID, strftime(dateHour, '%Y-%m-%d-%H') FROM aw"""
)


def fill_gaps(spark: SparkSession, table: str, archive: DataFrame) -> DataFrame:
    """Append the archive's readings of sensor-hours that the hour-partitioned ``table`` lacks; return them.

    Only the archive's hours are read from the table.  All rows of a sensor-hour go into one file, which
    appears at once, so a run that fails leaves no half-filled hour behind and the next one goes on
    where it stopped.
    """
    rows = archive_as_warehouse(archive).where(F.col("dateHour").isNotNull()).distinct()
    rows = materialize(rows.withColumn("event_hour", event_hour(F.col("dateHour"))), "archive_hours")
    hours = [r[0] for r in rows.select("event_hour").distinct().collect()]  # bounded by the archive's time span
    held = read_hours(spark, table, hours).select("clientid", "event_hour").distinct()
    missing = materialize(rows.join(held, ["clientid", "event_hour"], "left_anti").select(rows.columns), "missing_hours")
    missing.repartition("event_hour", "clientid").write.mode("append").partitionBy("event_hour").parquet(table)
    return missing


def warehouse_gap_fill(spark: SparkSession, data_dir: str, table_dir: str | None = None) -> DataFrame:
    """Fill holes in the warehouse from the archive; the rows appended.

    ``table_dir`` is an existing hour-partitioned table.  Without it, the warehouse is stored as one first.
    """
    path = table_dir
    if path is None:
        path = work_dir(spark, "warehouse_filled")
        write_hour_partitions(tables.warehouse(spark, data_dir), path)
    return fill_gaps(spark, path, tables.archive(spark, data_dir))


WAREHOUSE_GAP_FILL_SQL = archive_sql(
    """, aw AS (SELECT DISTINCT dateHour, gpsSpeed, """
    + ", ".join(f"CAST({c} AS BIGINT) AS {c}" for c in INTEGER_CHANNELS)
    + """, 'vehicle/sensor_data' AS topic, sensorID AS clientid, strftime(dateHour, '%Y-%m-%d-%H') AS event_hour
FROM a WHERE dateHour IS NOT NULL AND """
    + " AND ".join(f"({c} IS NULL OR {c} = floor({c}))" for c in INTEGER_CHANNELS)
    + """),
held AS (SELECT DISTINCT clientid, strftime(timezone('UTC', dateHour), '%Y-%m-%d-%H') AS event_hour FROM warehouse_readings)
SELECT aw.* FROM aw ANTI JOIN held USING (clientid, event_hour)"""
)
