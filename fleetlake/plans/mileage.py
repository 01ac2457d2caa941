"""Distance driven, estimated from speed readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetlake.functions.convert import nan_to_null
from fleetlake.functions.timeaxis import utc_day
from fleetlake.sources import tables

#: Least width of the time buckets in which neighbours are looked for, in seconds.
BUCKET = 3600


def sensor_daily_distance(spark: SparkSession, data_dir: str, max_gap: float = 600) -> DataFrame:
    """Kilometres driven and seconds covered for each sensor and day.

    Speeds (km/h) at one moment are averaged.  Between two moments at most ``max_gap`` seconds apart, a
    vehicle drives at the mean of their speeds; longer silences add nothing.  A stretch counts for the
    day on which it begins.

    Neighbours are found within time buckets at least as wide as the gap, and between a bucket's last
    moment and the next bucket's first.  So no task ever orders all readings of one sensor.
    """
    micros = int(max(BUCKET, max_gap) * 1_000_000) + 1
    speed = nan_to_null(F.col("gpsSpeed"))
    usable = tables.warehouse(spark, data_dir).where(F.col("clientid").isNotNull() & F.col("dateHour").isNotNull() & speed.isNotNull())
    moments = usable.groupBy(F.col("clientid").alias("sensorID"), F.unix_micros("dateHour").alias("t")).agg(F.avg("gpsSpeed").alias("v"))
    moments = moments.withColumn("bucket", F.floor(F.col("t") / micros))
    here = F.struct("t", "v")
    inside = moments.withColumn("next", F.lead(here).over(Window.partitionBy("sensorID", "bucket").orderBy("t")))

    # Only the last moment of a bucket has its neighbour in the next one.
    firsts = moments.groupBy("sensorID", "bucket").agg(F.min(here).alias("first"))
    firsts = firsts.select("sensorID", (F.col("bucket") - 1).alias("bucket"), "first")
    last = inside.where("next is null").join(firsts, ["sensorID", "bucket"], "left").select("sensorID", "t", "v", F.col("first").alias("next"))
    pairs = inside.where("next is not null").select("sensorID", "t", "v", "next").unionByName(last)

    between = F.col("next.t") - F.col("t")
    driven = F.when(between <= max_gap * 1_000_000, between).otherwise(0)
    kilometres = (F.col("v") + F.col("next.v")) / 2 * driven / 3.6e9
    return pairs.groupBy("sensorID", utc_day(F.timestamp_micros("t")).alias("day")).agg(
        F.coalesce(F.sum(kilometres), F.lit(0.0)).alias("distance_km"), (F.sum(driven) / 1_000_000).alias("covered_s")
    )


SENSOR_DAILY_DISTANCE_SQL = """
WITH p AS (SELECT clientid AS sensorID, epoch_us(dateHour) AS t, avg(gpsSpeed) AS v FROM warehouse_readings
           WHERE clientid IS NOT NULL AND dateHour IS NOT NULL AND gpsSpeed IS NOT NULL AND NOT isnan(gpsSpeed) GROUP BY 1, 2),
n AS (SELECT *, lead(t) OVER w - t AS gap, lead(v) OVER w AS u FROM p WINDOW w AS (PARTITION BY sensorID ORDER BY t))
SELECT sensorID, CAST(make_timestamp(t) AS DATE) AS day,
       coalesce(sum((v + u) / 2 * gap / 3.6e9) FILTER (WHERE gap <= 600000000), 0) AS distance_km,
       coalesce(sum(gap) FILTER (WHERE gap <= 600000000), 0) / 1e6 AS covered_s
FROM n GROUP BY 1, 2
"""
