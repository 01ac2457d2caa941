"""Per-sensor time-line operators: sessions, silences and trailing means.

All three look back at earlier readings of the same sensor.  A window ``PARTITION BY
sensor ORDER BY time`` would send all of a sensor's history to one task, and one sensor
may send a third of all readings.  Instead:

* Sessions and silences cut time into buckets as wide as the gap looked for.  Two
  readings in the same bucket are less than one width apart, so a silence longer than
  the width can only fall *between* buckets.  Per-(sensor, bucket) first/last times come
  from a map-side combined aggregate, and the look-back runs over those summary rows --
  at most one per bucket, however many readings a bucket holds.
* Trailing means need every row, so they are differences of running totals over
  range-partitioned data (see :func:`trailing_mean`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetlake.functions.convert import nan_to_null
from fleetlake.functions.timeaxis import seconds_between
from fleetlake.session import materialize

# Exact type for running sums of channel values (18 integer and 18 fractional digits).
_EXACT = "decimal(36,18)"


def _bucket(ts_col: str, width_s: float):
    width = int(round(width_s * 1_000_000))
    micros = F.unix_micros(F.col(ts_col))
    return (micros - F.pmod(micros, F.lit(width))) / F.lit(width)


def _bucket_summary(df: DataFrame, key: str, ts: str, width_s: float, speed: str | None):
    aggs = [
        F.min(ts).alias("_first"),
        F.max(ts).alias("_last"),
        F.count(F.lit(1)).alias("_rows"),
    ]
    if speed:
        v = nan_to_null(F.col(speed))
        aggs += [F.sum(v).alias("_speed_sum"), F.count(v).alias("_speed_n")]
    return df.withColumn("_bucket", _bucket(ts, width_s).cast("long")).groupBy(key, "_bucket").agg(*aggs)


def sessions(
    df: DataFrame, key: str = "sensorID", ts: str = "dateHour", gap_s: float = 600.0,
    speed: str = "gpsSpeed",
) -> DataFrame:
    """Cut each key's readings into sessions separated by silences longer than ``gap_s``.

    Returns ``key, session_start, session_end, readings, duration_s, mean_<speed>``.
    """
    buckets = _bucket_summary(df.where(F.col(key).isNotNull() & F.col(ts).isNotNull()), key, ts, gap_s, speed)
    by_key = Window.partitionBy(key).orderBy("_bucket")
    prev_last = F.lag("_last").over(by_key)
    starts = buckets.withColumn(
        "_new",
        F.when(prev_last.isNull(), 1)
        .when(seconds_between(F.col("_first"), prev_last) > gap_s, 1)
        .otherwise(0),
    ).withColumn("_session", F.sum("_new").over(by_key.rowsBetween(Window.unboundedPreceding, 0)))
    out = starts.groupBy(key, "_session").agg(
        F.min("_first").alias("session_start"),
        F.max("_last").alias("session_end"),
        F.sum("_rows").alias("readings"),
        (F.sum("_speed_sum") / F.sum("_speed_n")).alias(f"mean_{speed}"),
    )
    return out.select(
        key,
        "session_start",
        "session_end",
        F.col("readings").cast("long").alias("readings"),
        seconds_between(F.col("session_end"), F.col("session_start")).alias("duration_s"),
        F.col(f"mean_{speed}"),
    )


def silences(
    df: DataFrame, key: str = "sensorID", ts: str = "dateHour", threshold_s: float = 600.0
) -> DataFrame:
    """Intervals longer than ``threshold_s`` between consecutive distinct reading times of a key."""
    buckets = _bucket_summary(
        df.where(F.col(key).isNotNull() & F.col(ts).isNotNull()), key, ts, threshold_s, None
    )
    by_key = Window.partitionBy(key).orderBy("_bucket")
    gaps = buckets.select(
        key, F.lag("_last").over(by_key).alias("gap_start"), F.col("_first").alias("gap_end")
    ).where(F.col("gap_start").isNotNull())
    gaps = gaps.withColumn("gap_seconds", seconds_between(F.col("gap_end"), F.col("gap_start")))
    return gaps.where(F.col("gap_seconds") > threshold_s)


def trailing_mean(
    df: DataFrame,
    key: str = "sensorID",
    ts: str = "dateHour",
    value: str = "gpsSpeed",
    width_s: float = 300.0,
    partitions: int | None = None,
) -> DataFrame:
    """For every row, the count and mean of ``value`` over the key's rows in [t - width, t].

    Computed as a difference of running totals, so no partition ever holds more than one
    range of the sorted data -- even when one key, or one moment, holds most rows:

    * every row also emits two probes, one just before ``t - width`` and one just after
      ``t`` (rows at the same time sort between them);
    * rows and probes are range-partitioned on (key, time); running count and sum of the
      present values are taken inside each range and offset by the totals of the key's
      earlier ranges (one row per key and range);
    * a row's window is its upper probe minus its lower probe, joined back by row id.

    Sums are exact decimals, so subtracting two large running totals loses nothing.
    """
    n_parts = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    width = int(round(width_s * 1_000_000))
    base = df.where(F.col(key).isNotNull() & F.col(ts).isNotNull()).select(
        F.col(key).alias("_k"),
        F.col(ts).alias("_ts"),
        F.col(value).alias("_raw"),
        F.unix_micros(F.col(ts)).alias("_t"),
        F.monotonically_increasing_id().alias("_id"),
    )
    amount = nan_to_null(F.col("_raw")).cast(_EXACT)
    no_ts, no_raw, no_v = F.lit(None).cast("timestamp"), F.lit(None).cast("double"), F.lit(None).cast(_EXACT)

    def event(t, kind, ts_col, raw_col, v_col):
        return F.struct(
            t.alias("_t"), F.lit(kind).alias("_kind"), ts_col.alias("_ts"), raw_col.alias("_raw"), v_col.alias("_v")
        )

    # The row and its two probes come from one projection, so all three carry the same
    # row id even when a task is recomputed.
    events = base.select(
        "_k",
        "_id",
        F.explode(
            F.array(
                event(F.col("_t"), 1, F.col("_ts"), F.col("_raw"), amount),
                event(F.col("_t") - width, 0, no_ts, no_raw, no_v),
                event(F.col("_t"), 2, no_ts, no_raw, no_v),
            )
        ).alias("_e"),
    ).select("_k", "_id", "_e._t", "_e._kind", "_e._ts", "_e._raw", "_e._v")
    ranged = materialize(
        events.repartitionByRange(n_parts, "_k", "_t", "_kind")
        .withColumn("_part", F.spark_partition_id()),
        "trailing",
    )
    per_part = ranged.groupBy("_k", "_part").agg(F.count("_v").alias("_pn"), F.sum("_v").alias("_ps"))
    earlier = Window.partitionBy("_k").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_part.select(
        "_k",
        "_part",
        F.coalesce(F.sum("_pn").over(earlier), F.lit(0)).alias("_on"),
        F.coalesce(F.sum("_ps").over(earlier), F.lit(0).cast(_EXACT)).alias("_os"),
    )
    running = Window.partitionBy("_k", "_part").orderBy("_t", "_kind").rowsBetween(
        Window.unboundedPreceding, 0
    )
    probes = (
        ranged.withColumn("_cn", F.count("_v").over(running))
        .withColumn("_cs", F.coalesce(F.sum("_v").over(running), F.lit(0).cast(_EXACT)))
        .where(F.col("_kind") != 1)
        .join(offsets, ["_k", "_part"])
        .select("_id", "_kind", (F.col("_on") + F.col("_cn")).alias("_n"), (F.col("_os") + F.col("_cs")).alias("_s"))
    )
    lower = probes.where(F.col("_kind") == 0).select("_id", F.col("_n").alias("_lo_n"), F.col("_s").alias("_lo_s"))
    upper = probes.where(F.col("_kind") == 2).select("_id", F.col("_n").alias("_hi_n"), F.col("_s").alias("_hi_s"))
    rows = ranged.where(F.col("_kind") == 1).select("_id", "_k", "_ts", "_raw")
    # Row ids are unique: these joins have no hot key.
    joined = rows.join(upper, "_id").join(lower, "_id")
    count = (F.col("_hi_n") - F.col("_lo_n")).cast("long")
    total = F.col("_hi_s") - F.col("_lo_s")
    return joined.select(
        F.col("_k").alias(key),
        F.col("_ts").alias(ts),
        F.col("_raw").alias(value),
        count.alias("rolling_n"),
        F.when(count > 0, (total / count).cast("double")).alias("rolling_mean"),
    )
