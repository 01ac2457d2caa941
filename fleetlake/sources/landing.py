"""Reading a landing folder of real files into the table shapes the log jobs use.

``read_log_lines`` turns the text files of a folder into ``log_lines`` rows
(``generation, source_file, line_no, line``) and ``list_folder`` into an ``inbox_files``
listing, so every log job also runs straight off a folder of device logs.

Spark's text reader splits large files and keeps no line numbers.  Within one split the
rows arrive in file order, and splits are ordered by their start offset, so a file's
lines are numbered by ordering on (file, split start, position in split) -- with the
range-partitioned ordinal, never with one task per file.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.operators.ranking import global_ordinal
from fleetlake.session import use_utc


def _relative(path: Column, folder: str) -> Column:
    """A file URI as a path relative to the folder's parent (``inbox/a.csv``), decoded.

    File paths arrive percent-encoded; a literal ``+`` is escaped before decoding so it
    is not read as a space.
    """
    decoded = F.url_decode(F.regexp_replace(path, r"\+", "%2B"))
    name = folder.rstrip("/").rsplit("/", 1)[-1]
    return F.concat(F.lit(name + "/"), F.regexp_extract(decoded, "^.*?/" + _escape(name) + "/(.*)$", 1))


def _escape(text: str) -> str:
    return "".join("\\" + c if c in ".^$*+?()[]{}|\\" else c for c in text)


def read_log_lines(
    spark: SparkSession, folder: str, pattern: str | None = None, recursive: bool = True
) -> DataFrame:
    """Every line of the files under ``folder`` as ``generation, source_file, line_no, line``.

    ``generation`` is the file's modification time in epoch microseconds (a reloaded file
    gets a new one); ``source_file`` is relative to the folder's parent; ``line_no``
    counts from 1.  ``pattern`` filters file names (``K300000_*.csv``).
    """
    use_utc(spark)
    reader = spark.read.option("recursiveFileLookup", str(recursive).lower())
    if pattern:
        reader = reader.option("pathGlobFilter", pattern)
    raw = reader.text(folder).select(
        F.col("_metadata.file_path").alias("_path"),
        F.unix_micros(F.col("_metadata.file_modification_time")).alias("generation"),
        F.col("_metadata.file_block_start").alias("_split"),
        F.monotonically_increasing_id().alias("_pos"),
        F.col("value").alias("line"),
    )
    numbered = global_ordinal(raw, ["_path", "_split", "_pos"], "_ord")
    # One row per file: the ordinal of its first line.
    first = numbered.groupBy("_path").agg(F.min("_ord").alias("_first"))
    return numbered.join(first, "_path").select(
        "generation",
        _relative(F.col("_path"), folder).alias("source_file"),
        (F.col("_ord") - F.col("_first") + 1).alias("line_no"),
        "line",
    )


def list_folder(spark: SparkSession, folder: str, recursive: bool = True) -> DataFrame:
    """The files under ``folder`` as an ``inbox_files`` listing (content is never read).

    Spark's file listing skips empty files and names starting with ``.`` or ``_``.
    """
    use_utc(spark)
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", str(recursive).lower())
        .load(folder)
        .select("path", "length", "modificationTime")
    )
    return files.select(
        F.unix_micros("modificationTime").alias("generation"),
        _relative(F.col("path"), folder).alias("path"),
        F.col("length").alias("size_bytes"),
        F.col("modificationTime").alias("modified_at"),
    )
