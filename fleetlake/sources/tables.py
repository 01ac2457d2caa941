"""Reading the landed tables from a data folder.

Each table is Parquet at ``<data_dir>/<name>.parquet`` (a file or a folder of files).
Readers return lazy DataFrames; Catalyst prunes the columns a job does not use and pushes
its filters into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetlake.session import use_utc

MESSAGES = "sensor_messages"
LOG_LINES = "log_lines"
INBOX_FILES = "inbox_files"
ARCHIVE = "archive_batches"
WAREHOUSE = "warehouse_readings"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    use_utc(spark)
    return spark.read.parquet(table_path(data_dir, name))


def messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Message envelopes: ``message_id, topic, clientid, publish_time, payload``."""
    return read_table(spark, data_dir, MESSAGES)


def log_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Device log files, one row per line: ``generation, source_file, line_no, line``."""
    return read_table(spark, data_dir, LOG_LINES)


def inbox_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landing-folder listing, one row per landed copy: ``generation, path, size_bytes, modified_at``."""
    return read_table(spark, data_dir, INBOX_FILES)


def archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """The all-string archive: ``batch_file``, ``dateHour``, 14 channels, ``sensorID``."""
    return read_table(spark, data_dir, ARCHIVE)


def warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """The warehouse table: ``dateHour``, 14 channels, ``topic``, ``clientid``."""
    return read_table(spark, data_dir, WAREHOUSE)
