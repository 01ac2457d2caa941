"""The all-string archive: readings flushed by the producer as Parquet batches of text.

Every value is text: ``dateHour`` is naive local time, channels are digits (or ``None``,
``nan``, empty, null).  ``typed_archive`` turns a batch into typed readings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlake.functions.convert import naive_text_to_utc, number_to_double
from fleetlake.schema import CHANNELS

ARCHIVE_TZ = "+01:00"


def typed_archive(archive: DataFrame, source_tz: str = ARCHIVE_TZ) -> DataFrame:
    """Archive rows as typed readings: UTC ``dateHour``, double channels, ids kept as given.

    Column names are trimmed first, since some producers wrote ``" sensorID"``.
    """
    renamed = archive.select(*[F.col(f"`{c}`").alias(c.strip()) for c in archive.columns])
    return renamed.select(
        "batch_file",
        naive_text_to_utc(F.col("dateHour"), source_tz).alias("dateHour"),
        "sensorID",
        *[number_to_double(F.col(c)).alias(c) for c in CHANNELS],
    )
