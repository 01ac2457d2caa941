"""Per-channel summaries: the distribution of each channel over a set of readings.

``describe_channels`` is the exact profile (count, mean, sample deviation, min, linearly
interpolated quartiles, max); ``describe_channels_approx`` swaps the quartiles for
``percentile_approx`` sketches whose memory does not grow with the input.  NaN is treated
as null throughout, so it never poisons a mean or a maximum.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlake.functions.convert import nan_to_null
from fleetlake.operators.ranking import exact_quantiles
from fleetlake.operators.spread import spread

QUARTILES = (0.25, 0.5, 0.75)
QUARTILE_NAMES = ("p25", "p50", "p75")


def _channel_values(df: DataFrame, channels: Sequence[str]) -> DataFrame:
    """Long form ``(channel, value)``, one row per input row and channel; NaN as null."""
    return df.select(
        *[nan_to_null(F.col(c).cast("double")).alias(c) for c in channels]
    ).unpivot([], list(channels), "channel", "value")


def _moments(df: DataFrame, channels: Sequence[str]) -> DataFrame:
    """n, mean, std, min and max of every channel, one row per channel.

    The wide rows are unpivoted and aggregated by channel; the generator and the partial
    aggregate run in the same stage, so only 14 partial rows per task are shuffled.
    """
    position = F.array_position(F.array(*[F.lit(c) for c in channels]), F.col("channel")) - 1
    return (
        _channel_values(df, channels)
        .groupBy("channel")
        .agg(
            F.count("value").alias("n"),
            F.avg("value").alias("mean"),
            F.stddev_samp("value").alias("std"),
            F.min("value").alias("min"),
            F.max("value").alias("max"),
        )
        .withColumn("position", position)
    )


def describe_channels(df: DataFrame, channels: Sequence[str]) -> DataFrame:
    """Exact profile of each channel: ``channel, n, mean, std, min, p25, p50, p75, max``.

    Moments come from one aggregate over the wide rows (partial aggregation, one tiny
    exchange).  Quartiles come from :func:`exact_quantiles` over the long form, which
    never buffers a whole channel in one task.
    """
    df = spread(df)
    moments = _moments(df, channels)
    quartiles = exact_quantiles(
        _channel_values(df, channels), ["channel"], "value", QUARTILES, QUARTILE_NAMES
    ).drop("n")
    # Both sides hold one row per channel.
    return (
        moments.join(F.broadcast(quartiles), "channel", "left")
        .orderBy("position")
        .select("channel", "n", "mean", "std", "min", *QUARTILE_NAMES, "max")
    )


def describe_channels_approx(
    df: DataFrame, channels: Sequence[str], accuracy: int = 10_000
) -> DataFrame:
    """Profile with ``percentile_approx`` quartiles (rank error about 1/accuracy).

    Exact n, mean, std, min and max; one pass, one aggregate, sketches of bounded size.
    """
    aggs = []
    for c in channels:
        v = nan_to_null(F.col(c).cast("double"))
        aggs += [
            F.count(v).alias(f"{c}__n"),
            F.avg(v).alias(f"{c}__mean"),
            F.stddev_samp(v).alias(f"{c}__std"),
            F.min(v).alias(f"{c}__min"),
            F.max(v).alias(f"{c}__max"),
            F.percentile_approx(v, list(QUARTILES), accuracy).alias(f"{c}__q"),
        ]
    wide = spread(df).agg(*aggs)
    rows = [
        F.struct(
            F.lit(c).alias("channel"),
            F.col(f"{c}__n").alias("n"),
            F.col(f"{c}__mean").alias("mean"),
            F.col(f"{c}__std").alias("std"),
            F.col(f"{c}__min").alias("min"),
            F.col(f"{c}__q")[0].alias("p25"),
            F.col(f"{c}__q")[1].alias("p50"),
            F.col(f"{c}__q")[2].alias("p75"),
            F.col(f"{c}__max").alias("max"),
        )
        for c in channels
    ]
    return wide.select(F.inline(F.array(*rows)))


def channel_correlations(df: DataFrame, channels: Sequence[str]) -> DataFrame:
    """Pearson correlation of every unordered channel pair, in channel order.

    ``n`` counts rows where both values are present (non-null, non-NaN).  Each row is
    expanded into its complete pairs and aggregated per pair in the same stage; ``corr``
    is null when n < 2 or a side is constant on those rows.
    """
    pairs = [(a, b) for i, a in enumerate(channels) for b in channels[i + 1 :]]
    values = {c: nan_to_null(F.col(c).cast("double")) for c in channels}
    expanded = spread(df).select(
        F.inline(
            F.array(
                *[
                    F.struct(
                        F.lit(a).alias("channel_a"),
                        F.lit(b).alias("channel_b"),
                        values[a].alias("va"),
                        values[b].alias("vb"),
                    )
                    for a, b in pairs
                ]
            )
        )
    ).where(F.col("va").isNotNull() & F.col("vb").isNotNull())
    stats = expanded.groupBy("channel_a", "channel_b").agg(
        F.count(F.lit(1)).alias("n"), F.corr("va", "vb").alias("r")
    )
    catalog = df.sparkSession.range(1).select(
        F.inline(
            F.array(
                *[
                    F.struct(F.lit(a).alias("channel_a"), F.lit(b).alias("channel_b"), F.lit(i).alias("_pos"))
                    for i, (a, b) in enumerate(pairs)
                ]
            )
        )
    )
    # Both sides hold at most one row per pair (91 for the 14 channels).
    return (
        F.broadcast(catalog)
        .join(stats, ["channel_a", "channel_b"], "left")
        .orderBy("_pos")
        .select(
            "channel_a",
            "channel_b",
            F.coalesce(F.col("n"), F.lit(0)).alias("n"),
            F.when(F.col("n") >= 2, nan_to_null(F.col("r"))).alias("correlation"),
        )
    )
