"""Session settings and shared storage the jobs rely on.

Jobs that write (the raw zone, warehouse partitions, exports, streaming sinks and their
checkpoints) or that cut a long lineage write under the folder named by the session's
``spark.checkpoint.dir``.  On a cluster that folder is shared storage every executor can
reach, so a lost executor never takes a written table with it.  The library never picks a
machine-local folder on its own.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

UTC = "UTC"
TEXTS_AT_ONCE = 1000


def use_utc(spark: SparkSession) -> SparkSession:
    """Pin the session time zone to UTC.

    Telemetry times are UTC instants; hours, days and ``yyyy-MM-dd-HH`` partition names are
    all UTC, so every job runs with the session zone set to UTC.
    """
    if spark.conf.get("spark.sql.session.timeZone") != UTC:
        spark.conf.set("spark.sql.session.timeZone", UTC)
    return spark


def use_short_batches(spark: SparkSession) -> None:
    """Send at most ``TEXTS_AT_ONCE`` rows to a Python worker at a time, for jobs on whole texts.

    An executor and its workers hold several batches at once, and texts are long.
    """
    key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(spark.conf.get(key)) <= TEXTS_AT_ONCE:
        spark.conf.set(key, TEXTS_AT_ONCE)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``; raise when the session has none."""
    root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError(
            "set spark.checkpoint.dir (or SparkContext.setCheckpointDir) to a shared folder; "
            "fleetlake writes tables and streaming checkpoints there"
        )
    return root.rstrip("/")


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of one job, under the checkpoint root."""
    return f"{checkpoint_root(spark)}/fleetlake/{name}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame, name: str = "stage") -> DataFrame:
    """Write ``df`` as Parquet under the checkpoint root and read it back.

    This cuts the lineage at a stable, shared copy: values computed from partition layout
    (such as range-partition ids) stay fixed even if a later stage is retried on another
    executor, and AQE sees the real size of the result.
    """
    spark = df.sparkSession
    path = work_dir(spark, name)
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def shuffled(table: DataFrame) -> DataFrame:
    """Mark a table that grows with the input for joins, which then shuffle it and never send it to all executors.

    Left to itself, Spark sends a table whose files are small.  Hashes and ids in them can take many
    times that in memory, and the driver has to hold them all.
    """
    return table.hint("merge")


def remove_own(spark: SparkSession, path: str) -> None:
    """Remove a staging folder.  Only for a path that the caller has just made itself, under a fresh name."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(hadoop_path, True)
