"""Spreading CPU-heavy work over the cluster when a scan yields too few partitions.

A table stored as a handful of large, single-row-group files scans as a handful of
tasks; parsing its JSON payloads would then run on a handful of cores.  ``spread``
round-robins such input over the session's default parallelism.  When the scan already
has at least that many partitions -- the normal case for a large table -- it returns the
DataFrame unchanged and adds no shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def spread(df: DataFrame) -> DataFrame:
    if df.isStreaming:
        return df
    target = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= target:
        return df
    return df.repartition(target)
