"""Storage of landed log files that copies can be deleted from.

A store holds the landing listing and the lines, both partitioned by the day on which a copy was
loaded.  Deleting takes two steps.  ``bury`` writes tombstones, and from then on no reader sees the
copies.  ``purge`` rewrites the load days that still hold buried rows, and can be repeated after a
crash.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.sinks.lake import path_exists, read_partitions, replace_partitions, write_partitioned

LOAD_DAY = "load_day"
TOMBSTONES = "generation long, lines_only boolean"
FILE_COLUMNS = "generation long, path string, size_bytes long, modified_at timestamp, load_day string"
LINE_COLUMNS = "generation long, source_file string, line_no long, line string, load_day string"


def store_landings(files: DataFrame, lines: DataFrame, store: str) -> None:
    """Make a store of the landed copies in ``files`` and their ``lines``; lines of other copies have no load day."""
    listed = files.select("*", F.date_format("modified_at", "yyyy-MM-dd").alias(LOAD_DAY))
    write_partitioned(listed, f"{store}/files", [LOAD_DAY], spread_by=["generation"], replace="all")
    dated = lines.join(listed.select("generation", LOAD_DAY), "generation", "left")
    write_partitioned(dated, f"{store}/lines", [LOAD_DAY], spread_by=["generation", "line_no"], replace="all")


def _tombstones(spark: SparkSession, store: str) -> DataFrame:
    path = f"{store}/tombstones"
    if not path_exists(spark, path):
        return spark.createDataFrame([], TOMBSTONES)
    return spark.read.schema(TOMBSTONES).parquet(path)


def stored_files(spark: SparkSession, store: str) -> DataFrame:
    """The listing of copies that are not deleted."""
    files = spark.read.schema(FILE_COLUMNS).parquet(f"{store}/files")
    gone = _tombstones(spark, store).where("not lines_only").select("generation")
    return files.join(gone, "generation", "left_anti")


def stored_lines(spark: SparkSession, store: str) -> DataFrame:
    """The lines of copies that are not deleted."""
    lines = spark.read.schema(LINE_COLUMNS).parquet(f"{store}/lines")
    return lines.join(_tombstones(spark, store).select("generation"), "generation", "left_anti")


def bury(spark: SparkSession, store: str, copies: DataFrame, lines_only: bool) -> None:
    """Delete ``copies`` (by ``generation``) for readers; with ``lines_only`` they stay in the listing."""
    marks = copies.select("generation", F.lit(lines_only).alias("lines_only"))
    marks.coalesce(1).write.mode("append").parquet(f"{store}/tombstones")


def purge(spark: SparkSession, store: str) -> None:
    """Remove what is buried from the files of the store; only load days that hold some are rewritten."""
    gone = _tombstones(spark, store)
    for table, schema, buried in (("lines", LINE_COLUMNS, gone), ("files", FILE_COLUMNS, gone.where("not lines_only"))):
        path = f"{store}/{table}"
        rows = spark.read.schema(schema).parquet(path)
        buried = buried.select("generation").distinct()
        days = [r[0] for r in rows.join(buried, "generation", "left_semi").select(LOAD_DAY).distinct().collect()]
        if days:
            touched = read_partitions(spark, path, LOAD_DAY, days, rows.schema)
            replace_partitions(touched.join(buried, "generation", "left_anti").select(rows.columns), path, LOAD_DAY, days, ["generation"])
