"""Channel profiles of any time range from small sketches, without reading the readings again.

For every hour of the warehouse and every channel there is one row: the count, sum and extremes of the
values, and a KLL sketch of their distribution.  Sketches merge, so a profile of a month reads a few
hundred of them, and a new hour only adds its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.functions.timeaxis import event_hour
from fleetlake.schema import CHANNELS
from fleetlake.session import use_utc, work_dir
from fleetlake.sources import tables

#: Size of a sketch: quantiles are off by less than 1 % of the rank.
SKETCH_SIZE = 400


def hourly_sketches(readings: DataFrame) -> DataFrame:
    """``event_hour``, ``channel``, ``n``, ``total``, ``min``, ``max`` and ``sketch``; NaN and null values play no part."""
    hour = event_hour(F.col("dateHour")).alias("event_hour")
    cells = readings.select(hour, *[F.col(c).cast("double").alias(c) for c in CHANNELS])
    values = cells.unpivot(["event_hour"], list(CHANNELS), "channel", "value").where("value is not null and not isnan(value)")
    return values.groupBy("event_hour", "channel").agg(
        F.count("value").alias("n"),
        F.sum("value").alias("total"),
        F.min("value").alias("min"),
        F.max("value").alias("max"),
        F.kll_sketch_agg_double("value", SKETCH_SIZE).alias("sketch"),
    )


def profile_hours(sketches: DataFrame, first_hour: str | None = None, last_hour: str | None = None) -> DataFrame:
    """Count, mean, extremes and approximate quartiles of each channel between two hours (``yyyy-MM-dd-HH``, inclusive)."""
    if first_hour is not None:
        sketches = sketches.where(F.col("event_hour") >= first_hour)
    if last_hour is not None:
        sketches = sketches.where(F.col("event_hour") <= last_hour)
    merged = sketches.groupBy("channel").agg(
        F.sum("n").alias("n"),
        (F.sum("total") / F.sum("n")).alias("mean"),
        F.min("min").alias("min"),
        F.max("max").alias("max"),
        F.kll_merge_agg_double("sketch", SKETCH_SIZE).alias("sketch"),
    )
    quartiles = [F.kll_sketch_get_quantile_double("sketch", F.lit(q / 100)).alias(f"p{q}") for q in (25, 50, 75)]
    return merged.select("channel", "n", "mean", "min", *quartiles, "max")


def channel_range_profile(
    spark: SparkSession, data_dir: str, first_hour: str = "2026-03-10-00", last_hour: str = "2026-03-16-23", sketch_dir: str | None = None
) -> DataFrame:
    """Store hourly sketches of the warehouse and profile the channels over a range of hours from them alone."""
    use_utc(spark)
    path = sketch_dir or work_dir(spark, "channel_sketches")
    hourly_sketches(tables.warehouse(spark, data_dir)).write.mode("overwrite").parquet(path)
    return profile_hours(spark.read.parquet(path), first_hour, last_hour)
