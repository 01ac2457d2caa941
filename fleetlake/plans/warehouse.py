"""Jobs over the hour-partitioned warehouse table ``warehouse_readings``.

The warehouse holds one row per loaded reading: ``dateHour``, ``gpsSpeed`` (double), 13
integer channels, ``topic`` and ``clientid`` (the sensor).  Every column is nullable;
rows repeat, speeds can be NaN and values can fall outside the usual ranges, so each job
states how it treats those.  ``clientid`` is reported as ``sensorID``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetlake.functions.convert import nan_to_null
from fleetlake.functions.timeaxis import floor_to, utc_day, utc_hour
from fleetlake.operators.profile import (
    channel_correlations,
    describe_channels,
    describe_channels_approx,
)
from fleetlake.operators.timeline import sessions, silences, trailing_mean
from fleetlake.schema import CHANNEL_RANGES, CHANNELS, DEFAULT_TOPIC
from fleetlake.sources import tables


def _sensor_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Warehouse rows with a sensor and a time, the sensor as ``sensorID``."""
    return (
        tables.warehouse(spark, data_dir)
        .where(F.col("clientid").isNotNull() & F.col("dateHour").isNotNull())
        .withColumnRenamed("clientid", "sensorID")
    )


# --- profiles ---------------------------------------------------------------------------


def warehouse_channel_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact distribution of each of the 14 channels over the whole warehouse table."""
    return describe_channels(tables.warehouse(spark, data_dir), CHANNELS)


def _profile_sql() -> str:
    parts = []
    for c in CHANNELS:
        v = f"CASE WHEN isnan(CAST({c} AS DOUBLE)) THEN NULL ELSE CAST({c} AS DOUBLE) END"
        parts.append(
            f"SELECT '{c}' AS channel, count({v}) AS n, avg({v}) AS mean, stddev_samp({v}) AS std, "
            f"min({v}) AS min, quantile_cont({v}, 0.25) AS p25, quantile_cont({v}, 0.5) AS p50, "
            f"quantile_cont({v}, 0.75) AS p75, max({v}) AS max FROM warehouse_readings"
        )
    return "\nUNION ALL\n".join(parts)


WAREHOUSE_CHANNEL_PROFILE_SQL = _profile_sql()


def channel_profile_approx(spark: SparkSession, data_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Channel profile with sketch-based quartiles (rank error about 1/accuracy)."""
    return describe_channels_approx(tables.warehouse(spark, data_dir), CHANNELS, accuracy)


def channel_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlation of every pair of channels (91 pairs)."""
    return channel_correlations(tables.warehouse(spark, data_dir), CHANNELS)


def _correlation_sql() -> str:
    parts = []
    for i, a in enumerate(CHANNELS):
        for b in CHANNELS[i + 1 :]:
            va = f"CASE WHEN isnan(CAST({a} AS DOUBLE)) THEN NULL ELSE CAST({a} AS DOUBLE) END"
            vb = f"CASE WHEN isnan(CAST({b} AS DOUBLE)) THEN NULL ELSE CAST({b} AS DOUBLE) END"
            parts.append(
                f"SELECT '{a}' AS channel_a, '{b}' AS channel_b, count(*) FILTER (WHERE {va} IS NOT NULL AND {vb} IS NOT NULL) AS n, "
                f"CASE WHEN count(*) FILTER (WHERE {va} IS NOT NULL AND {vb} IS NOT NULL) >= 2 "
                f"AND stddev_pop({va}) FILTER (WHERE {vb} IS NOT NULL) > 0 AND stddev_pop({vb}) FILTER (WHERE {va} IS NOT NULL) > 0 "
                f"THEN corr({va}, {vb}) END AS correlation FROM warehouse_readings"
            )
    return "\nUNION ALL\n".join(parts)


CHANNEL_CORRELATION_SQL = _correlation_sql()


def channel_range_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per channel, present values checked against the usual range and the count outside it."""
    wh = tables.warehouse(spark, data_dir)
    aggs, rows = [], []
    for c in CHANNELS:
        lo, hi = CHANNEL_RANGES[c]
        v = F.col(c).cast("double")
        present = v.isNotNull() & ~F.isnan(v)
        aggs += [
            F.count_if(present).alias(f"{c}__checked"),
            F.count_if(present & ((v < lo) | (v > hi))).alias(f"{c}__violations"),
            F.count_if(v.isNotNull() & F.isnan(v)).alias(f"{c}__nan"),
        ]
        rows.append(
            F.struct(
                F.lit(c).alias("channel"),
                F.lit(lo).alias("lo"),
                F.lit(hi).alias("hi"),
                F.col(f"{c}__checked").alias("checked"),
                F.col(f"{c}__violations").alias("violations"),
                F.col(f"{c}__nan").alias("nan"),
            )
        )
    return wh.agg(*aggs).select(F.inline(F.array(*rows)))


def _range_sql() -> str:
    parts = []
    for c in CHANNELS:
        lo, hi = CHANNEL_RANGES[c]
        v = f"CAST({c} AS DOUBLE)"
        parts.append(
            f"SELECT '{c}' AS channel, {lo}::DOUBLE AS lo, {hi}::DOUBLE AS hi, "
            f"count(*) FILTER (WHERE {v} IS NOT NULL AND NOT isnan({v})) AS checked, "
            f"count(*) FILTER (WHERE {v} IS NOT NULL AND NOT isnan({v}) AND ({v} < {lo} OR {v} > {hi})) AS violations, "
            f"count(*) FILTER (WHERE isnan({v})) AS nan FROM warehouse_readings"
        )
    return "\nUNION ALL\n".join(parts)


CHANNEL_RANGE_VIOLATIONS_SQL = _range_sql()


def fleet_daily_channel_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and mean of every channel per UTC day, fleet-wide."""
    wh = tables.warehouse(spark, data_dir).where(F.col("dateHour").isNotNull())
    aggs, rows = [], []
    for c in CHANNELS:
        v = nan_to_null(F.col(c).cast("double"))
        aggs += [F.count(v).alias(f"{c}__n"), F.avg(v).alias(f"{c}__mean")]
        rows.append(
            F.struct(
                F.lit(c).alias("channel"),
                F.col(f"{c}__n").alias("n"),
                F.col(f"{c}__mean").alias("mean"),
            )
        )
    daily = wh.groupBy(utc_day(F.col("dateHour")).alias("day")).agg(*aggs)
    return daily.select("day", F.inline(F.array(*rows)))


def _daily_means_sql() -> str:
    parts = []
    for c in CHANNELS:
        v = f"CASE WHEN isnan(CAST({c} AS DOUBLE)) THEN NULL ELSE CAST({c} AS DOUBLE) END"
        parts.append(
            f"SELECT CAST(timezone('UTC', dateHour) AS DATE) AS day, '{c}' AS channel, count({v}) AS n, avg({v}) AS mean "
            f"FROM warehouse_readings WHERE dateHour IS NOT NULL GROUP BY 1"
        )
    return "\nUNION ALL\n".join(parts)


FLEET_DAILY_CHANNEL_MEANS_SQL = _daily_means_sql()


# --- per sensor -------------------------------------------------------------------------


def sensor_day_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily activity and key channel statistics per sensor."""
    rows = _sensor_rows(spark, data_dir)
    return rows.groupBy("sensorID", utc_day(F.col("dateHour")).alias("day")).agg(
        F.count(F.lit(1)).alias("readings"),
        F.count_distinct(utc_hour(F.col("dateHour"))).alias("hours"),
        F.min("dateHour").alias("first_time"),
        F.max("dateHour").alias("last_time"),
        F.avg(nan_to_null(F.col("gpsSpeed"))).alias("mean_gpsSpeed"),
        F.max("Oil_Temperature").alias("max_Oil_Temperature"),
    )


SENSOR_DAY_STATS_SQL = """
SELECT clientid AS sensorID, CAST(timezone('UTC', dateHour) AS DATE) AS day,
       count(*) AS readings,
       count(DISTINCT date_trunc('hour', timezone('UTC', dateHour))) AS hours,
       timezone('UTC', min(dateHour)) AS first_time, timezone('UTC', max(dateHour)) AS last_time,
       avg(CASE WHEN isnan(gpsSpeed) THEN NULL ELSE gpsSpeed END) AS mean_gpsSpeed,
       max(Oil_Temperature) AS max_Oil_Temperature
FROM warehouse_readings
WHERE clientid IS NOT NULL AND dateHour IS NOT NULL
GROUP BY 1, 2
"""


def hour_partition_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, sensors and time span of each ``yyyy-MM-dd-HH`` partition, null-time rows included."""
    wh = tables.warehouse(spark, data_dir)
    return wh.groupBy(F.date_format("dateHour", "yyyy-MM-dd-HH").alias("event_hour")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("clientid").alias("sensors"),
        F.min("dateHour").alias("first_time"),
        F.max("dateHour").alias("last_time"),
    )


HOUR_PARTITION_SIZES_SQL = """
SELECT strftime(timezone('UTC', dateHour), '%Y-%m-%d-%H') AS event_hour, count(*) AS rows,
       count(DISTINCT clientid) AS sensors,
       timezone('UTC', min(dateHour)) AS first_time, timezone('UTC', max(dateHour)) AS last_time
FROM warehouse_readings GROUP BY 1
"""


def speed_band_histogram(spark: SparkSession, data_dir: str, band_width: int = 10) -> DataFrame:
    """Readings per sensor and speed band of ``band_width`` km/h, with each band's share of the sensor."""
    if band_width != int(band_width) or band_width < 1:
        raise ValueError("bands are named by whole speeds, so their width has to be a whole number")
    wh = tables.warehouse(spark, data_dir).where(
        F.col("clientid").isNotNull() & F.col("gpsSpeed").isNotNull() & ~F.isnan("gpsSpeed")
    )
    bands = wh.groupBy(
        F.col("clientid").alias("sensorID"),
        (F.floor(F.col("gpsSpeed") / band_width) * band_width).cast("long").alias("band"),
    ).agg(F.count(F.lit(1)).alias("readings"))
    # One row per sensor and band: a small table, so a per-sensor window is cheap.
    total = F.sum("readings").over(Window.partitionBy("sensorID"))
    return bands.withColumn("share", F.col("readings") / total)


SPEED_BAND_HISTOGRAM_SQL = """
SELECT sensorID, band, readings, readings / sum(readings) OVER (PARTITION BY sensorID) AS share
FROM (SELECT clientid AS sensorID, CAST(floor(gpsSpeed / 10) * 10 AS BIGINT) AS band, count(*) AS readings
      FROM warehouse_readings
      WHERE clientid IS NOT NULL AND gpsSpeed IS NOT NULL AND NOT isnan(gpsSpeed)
      GROUP BY 1, 2)
"""


def sensor_speed_percentiles_approx(
    spark: SparkSession, data_dir: str, accuracy: int = 10_000
) -> DataFrame:
    """Approximate median and 95th percentile of speed and oil temperature per sensor."""
    wh = tables.warehouse(spark, data_dir).where(F.col("clientid").isNotNull())
    speed = nan_to_null(F.col("gpsSpeed"))
    oil = nan_to_null(F.col("Oil_Temperature").cast("double"))
    stats = wh.groupBy(F.col("clientid").alias("sensorID")).agg(
        F.count(speed).alias("n_speed"),
        F.percentile_approx(speed, [0.5, 0.95], accuracy).alias("_qs"),
        F.count(oil).alias("n_oil"),
        F.percentile_approx(oil, [0.5, 0.95], accuracy).alias("_qo"),
    )
    return stats.select(
        "sensorID",
        "n_speed",
        F.col("_qs")[0].alias("p50_speed"),
        F.col("_qs")[1].alias("p95_speed"),
        "n_oil",
        F.col("_qo")[0].alias("p50_oil"),
        F.col("_qo")[1].alias("p95_oil"),
    )


def channel_outliers(
    spark: SparkSession, data_dir: str, channel: str = "Oil_Temperature", k: float = 3.0
) -> DataFrame:
    """Readings more than ``k`` sample deviations from their sensor's mean of ``channel``."""
    wh = tables.warehouse(spark, data_dir)
    value = F.col(channel).cast("double")
    rows = wh.where(F.col("clientid").isNotNull() & value.isNotNull() & ~F.isnan(value)).select(
        F.col("clientid").alias("sensorID"), "dateHour", value.alias("value")
    )
    stats = rows.groupBy("sensorID").agg(
        F.avg("value").alias("mean"), F.stddev_samp("value").alias("std")
    ).where(F.col("std") > 0)
    # One row per sensor: AQE broadcasts it when small and splits a hot sensor's partition
    # of the row side otherwise (skew join), so no sensor's rows meet in one task.
    joined = rows.join(stats, "sensorID")
    z = (F.col("value") - F.col("mean")) / F.col("std")
    return joined.withColumn("z", z).where(F.abs(F.col("z")) > k).select(
        "sensorID", "dateHour", "value", "mean", "std", "z"
    )


CHANNEL_OUTLIERS_SQL = """
WITH r AS (SELECT clientid AS sensorID, timezone('UTC', dateHour) AS dateHour, CAST(Oil_Temperature AS DOUBLE) AS value
           FROM warehouse_readings WHERE clientid IS NOT NULL AND Oil_Temperature IS NOT NULL),
s AS (SELECT sensorID, avg(value) AS mean, stddev_samp(value) AS std FROM r GROUP BY 1)
SELECT r.sensorID, r.dateHour, r.value, s.mean, s.std, (r.value - s.mean) / s.std AS z
FROM r JOIN s USING (sensorID)
WHERE s.std > 0 AND abs((r.value - s.mean) / s.std) > 3
"""


def drive_sessions(spark: SparkSession, data_dir: str, gap: float = 600.0) -> DataFrame:
    """Driving sessions per sensor, split wherever the sensor is silent for more than ``gap`` s."""
    return sessions(_sensor_rows(spark, data_dir), "sensorID", "dateHour", gap, "gpsSpeed")


DRIVE_SESSIONS_SQL = """
WITH r AS (SELECT clientid AS sensorID, timezone('UTC', dateHour) AS t,
                  CASE WHEN isnan(gpsSpeed) THEN NULL ELSE gpsSpeed END AS v
           FROM warehouse_readings WHERE clientid IS NOT NULL AND dateHour IS NOT NULL),
m AS (SELECT *, CASE WHEN lag(t) OVER w IS NULL OR epoch_us(t) - epoch_us(lag(t) OVER w) > 600000000 THEN 1 ELSE 0 END AS s
      FROM r WINDOW w AS (PARTITION BY sensorID ORDER BY t)),
g AS (SELECT *, sum(s) OVER (PARTITION BY sensorID ORDER BY t ROWS UNBOUNDED PRECEDING) AS sid FROM m)
SELECT sensorID, min(t) AS session_start, max(t) AS session_end, count(*) AS readings,
       (epoch_us(max(t)) - epoch_us(min(t))) / 1e6 AS duration_s, avg(v) AS mean_gpsSpeed
FROM g GROUP BY sensorID, sid
"""


def sensor_gaps(spark: SparkSession, data_dir: str, threshold: float = 600.0) -> DataFrame:
    """Silences longer than ``threshold`` seconds between a sensor's consecutive reading times."""
    return silences(_sensor_rows(spark, data_dir), "sensorID", "dateHour", threshold)


SENSOR_GAPS_SQL = """
WITH t AS (SELECT DISTINCT clientid AS sensorID, timezone('UTC', dateHour) AS t
           FROM warehouse_readings WHERE clientid IS NOT NULL AND dateHour IS NOT NULL),
p AS (SELECT sensorID, lag(t) OVER (PARTITION BY sensorID ORDER BY t) AS gap_start, t AS gap_end FROM t)
SELECT sensorID, gap_start, gap_end, (epoch_us(gap_end) - epoch_us(gap_start)) / 1e6 AS gap_seconds
FROM p WHERE gap_start IS NOT NULL AND epoch_us(gap_end) - epoch_us(gap_start) > 600000000
"""


def rolling_speed_mean(spark: SparkSession, data_dir: str, width: float = 300.0) -> DataFrame:
    """Each reading with the mean speed of its sensor over the trailing ``width`` seconds."""
    return trailing_mean(_sensor_rows(spark, data_dir), "sensorID", "dateHour", "gpsSpeed", width)


ROLLING_SPEED_MEAN_SQL = """
WITH r AS (SELECT clientid AS sensorID, timezone('UTC', dateHour) AS dateHour, gpsSpeed,
                  CASE WHEN isnan(gpsSpeed) THEN NULL ELSE gpsSpeed END AS v
           FROM warehouse_readings WHERE clientid IS NOT NULL AND dateHour IS NOT NULL)
SELECT sensorID, dateHour, gpsSpeed,
       count(v) OVER w AS rolling_n, avg(v) OVER w AS rolling_mean
FROM r WINDOW w AS (PARTITION BY sensorID ORDER BY dateHour RANGE BETWEEN INTERVAL 300 SECONDS PRECEDING AND CURRENT ROW)
"""


def aggregate_rows(wh: DataFrame) -> DataFrame:
    """Per sensor and UTC hour: reading count and min/mean/max of three key channels."""
    aggs = [F.count(F.lit(1)).alias("readings")]
    for c in ("gpsSpeed", "Oil_Temperature", "Pump_Speed"):
        v = nan_to_null(F.col(c)) if c == "gpsSpeed" else F.col(c)
        aggs += [F.min(v).alias(f"min_{c}"), F.avg(v).alias(f"mean_{c}"), F.max(v).alias(f"max_{c}")]
    return wh.groupBy(
        F.col("clientid").alias("sensorID"), utc_hour(F.col("dateHour")).alias("hour")
    ).agg(*aggs)


AGGREGATE_TABLE_REFRESH_SQL = """
SELECT clientid AS sensorID, date_trunc('hour', timezone('UTC', dateHour)) AS hour, count(*) AS readings,
       min(CASE WHEN isnan(gpsSpeed) THEN NULL ELSE gpsSpeed END) AS min_gpsSpeed,
       avg(CASE WHEN isnan(gpsSpeed) THEN NULL ELSE gpsSpeed END) AS mean_gpsSpeed,
       max(CASE WHEN isnan(gpsSpeed) THEN NULL ELSE gpsSpeed END) AS max_gpsSpeed,
       min(Oil_Temperature) AS min_Oil_Temperature, avg(Oil_Temperature) AS mean_Oil_Temperature,
       max(Oil_Temperature) AS max_Oil_Temperature,
       min(Pump_Speed) AS min_Pump_Speed, avg(Pump_Speed) AS mean_Pump_Speed, max(Pump_Speed) AS max_Pump_Speed
FROM warehouse_readings GROUP BY 1, 2
"""


# --- data tests -------------------------------------------------------------------------


def quality_checks(spark: SparkSession, data_dir: str, topic: str = DEFAULT_TOPIC) -> DataFrame:
    """Six data tests on the warehouse table; ``failures`` counts the rows each one flags."""
    wh = tables.warehouse(spark, data_dir)
    simple = wh.agg(
        F.count_if(F.col("dateHour").isNull()).alias("not_null_dateHour"),
        F.count_if(F.col("clientid").isNull()).alias("not_null_clientid"),
        F.count_if(F.col("topic").isNotNull() & (F.col("topic") != topic)).alias("accepted_topic"),
        F.count_if(
            F.col("Gear").isNotNull() & ((F.col("Gear") < 124) | (F.col("Gear") > 137))
        ).alias("accepted_gear"),
    )
    unique = (
        wh.where(F.col("clientid").isNotNull() & F.col("dateHour").isNotNull())
        .groupBy("clientid", "dateHour")
        .agg(F.count(F.lit(1)).alias("copies"))
        .agg(F.coalesce(F.sum(F.when(F.col("copies") > 1, F.col("copies"))), F.lit(0)).alias("failures"))
        .select(F.lit("unique_clientid_dateHour").alias("test"), "failures")
    )
    known = tables.messages(spark, data_dir).where(F.col("clientid").isNotNull()).select("clientid").distinct()
    orphans = (
        wh.where(F.col("clientid").isNotNull())
        .join(known, "clientid", "left_anti")
        .agg(F.count(F.lit(1)).alias("failures"))
        .select(F.lit("relationship_clientid").alias("test"), "failures")
    )
    simple_rows = simple.select(
        F.inline(
            F.array(
                *[
                    F.struct(F.lit(n).alias("test"), F.col(n).alias("failures"))
                    for n in ("not_null_dateHour", "not_null_clientid", "accepted_topic", "accepted_gear")
                ]
            )
        )
    )
    # Each part is a single aggregate; the union holds six rows.
    return (
        simple_rows.unionByName(unique)
        .unionByName(orphans)
        .select("test", F.col("failures").cast("long").alias("failures"))
        .withColumn("passed", F.col("failures") == 0)
    )


QUALITY_CHECKS_SQL = """
SELECT 'not_null_dateHour' AS test, count(*) FILTER (WHERE dateHour IS NULL) AS failures FROM warehouse_readings
UNION ALL SELECT 'not_null_clientid', count(*) FILTER (WHERE clientid IS NULL) FROM warehouse_readings
UNION ALL SELECT 'unique_clientid_dateHour', coalesce(sum(c), 0) FROM (
    SELECT count(*) AS c FROM warehouse_readings WHERE clientid IS NOT NULL AND dateHour IS NOT NULL
    GROUP BY clientid, dateHour HAVING count(*) > 1)
UNION ALL SELECT 'accepted_topic', count(*) FILTER (WHERE topic IS NOT NULL AND topic <> 'vehicle/sensor_data') FROM warehouse_readings
UNION ALL SELECT 'accepted_gear', count(*) FILTER (WHERE Gear IS NOT NULL AND (Gear < 124 OR Gear > 137)) FROM warehouse_readings
UNION ALL SELECT 'relationship_clientid', count(*) FROM warehouse_readings w
    WHERE clientid IS NOT NULL AND clientid NOT IN (SELECT clientid FROM sensor_messages WHERE clientid IS NOT NULL)
"""


def quality_checks_sql() -> str:
    return f"SELECT test, CAST(failures AS BIGINT) AS failures, failures = 0 AS passed FROM ({QUALITY_CHECKS_SQL})"


def sensor_hourly_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each hour a sensor reported in: readings and distinct active minutes.

    ``coverage`` is active minutes over 60.  A connected sensor reports every minute;
    low coverage points at a flaky link or a parked vehicle.
    """
    rows = _sensor_rows(spark, data_dir)
    return (
        rows.groupBy("sensorID", utc_hour(F.col("dateHour")).alias("hour"))
        .agg(
            F.count(F.lit(1)).alias("readings"),
            F.count_distinct(floor_to(F.col("dateHour"), 60)).alias("active_minutes"),
        )
        .withColumn("coverage", F.col("active_minutes") / F.lit(60.0))
    )


SENSOR_HOURLY_COVERAGE_SQL = """
SELECT clientid AS sensorID, date_trunc('hour', timezone('UTC', dateHour)) AS hour, count(*) AS readings,
       count(DISTINCT date_trunc('minute', timezone('UTC', dateHour))) AS active_minutes,
       count(DISTINCT date_trunc('minute', timezone('UTC', dateHour))) / 60.0 AS coverage
FROM warehouse_readings WHERE clientid IS NOT NULL AND dateHour IS NOT NULL GROUP BY 1, 2
"""
