"""Edge cases of the time axis, the archive layout and log separators (made-up rows)."""

import datetime as dt

from pyspark.sql import functions as F

from fleetlake.functions.timeaxis import floor_to
from fleetlake.schema import CHANNELS, LOG_LINES_SCHEMA
from fleetlake.sources import logs
from fleetlake.sources.archive import typed_archive


def test_minute_windows_at_boundaries_and_before_1970(spark):
    times = [
        dt.datetime(2026, 3, 5, 0, 0, 59, 999999),
        dt.datetime(2026, 3, 5, 0, 1, 0),
        dt.datetime(1969, 12, 31, 23, 59, 30),
        None,
    ]
    df = spark.createDataFrame([(t,) for t in times], "t timestamp")
    got = [r[0] for r in df.select(floor_to(F.col("t"), 60)).collect()]
    assert got == [dt.datetime(2026, 3, 5, 0, 0), dt.datetime(2026, 3, 5, 0, 1), dt.datetime(1969, 12, 31, 23, 59), None]


def test_archive_names_are_trimmed_and_local_time_converted(spark):
    cols = ["batch_file", "dateHour"] + list(CHANNELS) + [" sensorID"]
    row = ["archive_x.parquet", "2026-03-05 15:40:00.512345"] + ["None", "nan", "", None] + ["7"] * (len(CHANNELS) - 4) + ["s_0"]
    df = spark.createDataFrame([row], ", ".join(f"`{c}` string" for c in cols))
    got = typed_archive(df).first()
    assert got["sensorID"] == "s_0"
    assert got["dateHour"] == dt.datetime(2026, 3, 5, 14, 40, 0, 512345)
    assert [got[c] for c in CHANNELS[:4]] == [None, None, None, None] and got[CHANNELS[4]] == 7.0


def test_comma_logs_read_with_their_separator(spark):
    lines = spark.createDataFrame(
        [(1, "inbox/X8_2023-05-08 14_40_00.500000.csv", 1, "dateHour,gpsSpeed,Pump_Speed"),
         (1, "inbox/X8_2023-05-08 14_40_00.500000.csv", 2, "2023-05-08 14:40:00.5,60.5,1000")],
        LOG_LINES_SCHEMA,
    )
    copies = lines.select("source_file", "generation").distinct()
    row = logs.readings(lines, copies, sep=",").first()
    assert (row["dateHour"], row["gpsSpeed"], row["Pump_Speed"]) == (dt.datetime(2023, 5, 8, 14, 40, 0, 500000), 60.5, 1000.0)
