"""Device log files as landed line by line, and the readings they hold.

A log file is semicolon CSV: line 1 is a header naming the columns, every further line
is one reading.  Files differ in layout (reordered, missing or extra columns), so cells
are bound to channels *by name*, through each file's own header: a small per-file table
(one row per file) holds the position of every channel, and each line looks its cells up
there.  This is one join of the lines with a table the size of the file count -- not one
DataFrame per layout.

A path can be landed more than once; the copy with the highest ``generation`` is current.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlake.functions.convert import decimal_to_double, naive_text_to_utc
from fleetlake.schema import CHANNELS

LOG_SEPARATOR = ";"


def is_csv(path: Column) -> Column:
    """Accepted as a log: the name ends in ``.csv``, case-sensitive."""
    return path.endswith(".csv")


def base_name(path: Column) -> Column:
    return F.substring_index(path, "/", -1)


def object_name(path: Column, zone: str = "raw") -> Column:
    """``<zone>/`` plus the base name with only its final ``.csv`` replaced by ``.parquet``."""
    return F.concat(F.lit(zone + "/"), F.regexp_replace(base_name(path), r"\.csv$", ".parquet"))


def header_columns(header: Column, sep: str = LOG_SEPARATOR) -> Column:
    """Header line split on the separator, names trimmed."""
    return F.transform(F.split(header, sep_pattern(sep), -1), lambda c: F.trim(c))


def sep_pattern(sep: str) -> str:
    return "\\" + sep if sep in ".|()[]{}^$*+?\\" else sep


def current_generations(lines: DataFrame, files: DataFrame | None = None) -> DataFrame:
    """``(source_file, generation)`` of the current copy of each path.

    From the landing listing when given (so an empty newest copy still supersedes an
    older one), else from the lines themselves.  A partial, map-side aggregate.
    """
    if files is not None:
        return files.groupBy(F.col("path").alias("source_file")).agg(
            F.max("generation").alias("generation")
        )
    return lines.groupBy("source_file").agg(F.max("generation").alias("generation"))


def file_layouts(lines: DataFrame, copies: DataFrame, sep: str = LOG_SEPARATOR) -> DataFrame:
    """One row per file copy in ``copies``: its header, column names and channel positions.

    ``_pos_<name>`` is the 1-based position of ``dateHour`` or a channel in the header, 0
    when absent; ``header`` is null when the copy has no line 1.
    """
    headers = lines.where(F.col("line_no") == 1).select(
        "source_file", "generation", F.col("line").alias("header")
    )
    layouts = copies.join(headers, ["source_file", "generation"], "left").withColumn(
        "columns", F.when(F.col("header").isNotNull(), header_columns(F.col("header"), sep))
    )
    positions = [
        F.coalesce(F.array_position(F.col("columns"), name), F.lit(0)).cast("int").alias(f"_pos_{name}")
        for name in ("dateHour", *CHANNELS)
    ]
    return layouts.select("source_file", "generation", "header", "columns", *positions)


def readings(
    lines: DataFrame,
    copies: DataFrame,
    sep: str = LOG_SEPARATOR,
    keep_cells: bool = False,
    keep_extra: bool = False,
) -> DataFrame:
    """Every line after line 1 of the given file copies, with cells bound by header name.

    Output: ``source_file, generation, line_no, dateHour`` and the 14 channels as doubles.
    ``dateHour`` is ``yyyy-MM-dd[T ]HH:mm:ss[.f]`` read as UTC, else null; a channel cell is
    a decimal number, else null (empty, ``NaN``, ``ERR``); absent channels are null.
    With ``keep_cells``, also ``_cells`` (number of cells) and ``_columns`` (header width);
    with ``keep_extra``, also ``extra_columns``: header columns beyond dateHour and the 14
    channels (such as ``Fuel_Level``), as (name, cell text) pairs in header order.
    """
    layouts = file_layouts(lines, copies, sep)
    body = lines.where(F.col("line_no") > 1).withColumn(
        "_cell", F.split(F.col("line"), sep_pattern(sep), -1)
    )
    # Join the lines with one row per file copy; AQE splits a skewed (huge) file's side.
    joined = body.join(layouts, ["source_file", "generation"])

    def cell(name: str) -> Column:
        pos = F.col(f"_pos_{name}")
        return F.when(pos > 0, F.try_element_at(F.col("_cell"), pos))

    cols = [
        "source_file",
        "generation",
        "line_no",
        naive_text_to_utc(cell("dateHour")).alias("dateHour"),
        *[decimal_to_double(cell(c)).alias(c) for c in CHANNELS],
    ]
    if keep_cells:
        cols += [F.size("_cell").alias("_cells"), F.size("columns").alias("_columns")]
    if keep_extra:
        known = F.array(*[F.lit(c) for c in ("dateHour", *CHANNELS)])
        pairs = F.arrays_zip(F.col("columns").alias("name"), F.col("_cell").alias("value"))
        cols.append(
            F.filter(pairs, lambda x: x["name"].isNotNull() & ~F.array_contains(known, x["name"])).alias(
                "extra_columns"
            )
        )
    return joined.select(*cols)


def current_csv_copies(lines: DataFrame, files: DataFrame | None = None) -> DataFrame:
    """Current copy of every path ending in ``.csv``."""
    return current_generations(lines, files).where(is_csv(F.col("source_file")))


def device_copies(lines: DataFrame, device: str, folder: str = "inbox") -> DataFrame:
    """Current copies of one device's logs directly in ``folder`` (no sub-folders).

    The base name must start with ``<device>_`` and end in ``.csv``, case-sensitive, so
    ``K3000008_x.csv`` does not belong to device ``K300000``.
    """
    prefix = f"{folder}/{device}_"
    path = F.col("source_file")
    direct = ~F.substring(path, len(folder) + 2, 1 << 30).contains("/")
    return current_generations(lines.where(path.startswith(prefix))).where(
        direct & is_csv(path)
    )
