"""Names, types and value ranges shared by every job.

A reading is a timestamp, 14 numeric channels and, on some paths, a sensor id.  The
channel names below are spelled as the devices write them in their log headers, including
the device firmware's ``Machine_Speed_Mesured``.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The 14 channels, in device log header order.
CHANNELS: tuple[str, ...] = (
    "gpsSpeed",
    "gpsSatCount",
    "Gear",
    "Brake_pedal",
    "Accel_pedal",
    "Machine_Speed_Mesured",
    "AST_Direction",
    "Ast_HPMB1_Pressure_bar",
    "Ast_HPMA_Pressure_bar",
    "Pressure_HighPressureReturn",
    "Pressure_HighPressure",
    "Oil_Temperature",
    "Ast_FrontAxleSpeed_Rpm",
    "Pump_Speed",
)

# gpsSpeed is real; the other 13 channels are integers in the warehouse.
REAL_CHANNELS: tuple[str, ...] = ("gpsSpeed",)
INTEGER_CHANNELS: tuple[str, ...] = CHANNELS[1:]

# Spelling used by some message producers for Machine_Speed_Mesured.
CHANNEL_ALIASES: dict[str, str] = {"Machine_Speed_Mesured": "Machine_Speed_Measured"}

# A message must carry these keys to be a complete reading (sensorID is optional).
REQUIRED_KEYS: tuple[str, ...] = ("dateHour",) + CHANNELS

# Channels left out of the plotted series of a device's logs.
SERIES_EXCLUDED: tuple[str, ...] = (
    "Machine_Speed_Mesured",
    "AST_Direction",
    "Ast_HPMB1_Pressure_bar",
    "Ast_HPMA_Pressure_bar",
    "Pressure_HighPressureReturn",
)

# Usual inclusive value range of each channel: (low, high).
CHANNEL_RANGES: dict[str, tuple[float, float]] = {
    "gpsSpeed": (0.0, 87.06),
    "gpsSatCount": (0.0, 255.0),
    "Gear": (124.0, 137.0),
    "Brake_pedal": (124.0, 137.0),
    "Accel_pedal": (0.0, 100.0),
    "Machine_Speed_Mesured": (20.0, 20.0),
    "AST_Direction": (20.0, 20.0),
    "Ast_HPMB1_Pressure_bar": (0.0, 13.0),
    "Ast_HPMA_Pressure_bar": (0.0, 13.0),
    "Pressure_HighPressureReturn": (0.0, 13.0),
    "Pressure_HighPressure": (32767.0, 33195.0),
    "Oil_Temperature": (11.0, 255.0),
    "Ast_FrontAxleSpeed_Rpm": (32767.0, 33195.0),
    "Pump_Speed": (577.0, 1799.0),
}

# Console labels of the message fields, in field order (dateHour, then the 14 channels).
RECORD_LABELS: tuple[str, ...] = (
    "Date and Hour",
    "GPS Speed",
    "GPS Sat Count",
    "Gear",
    "Brake Pedal",
    "Accel Pedal",
    "Machine Speed Measured",
    "AST Direction",
    "AST HPMB1 Pressure (bar)",
    "AST HPMA Pressure (bar)",
    "Pressure High Pressure Return",
    "Pressure High Pressure",
    "Oil Temperature",
    "AST Front Axle Speed (RPM)",
    "Pump Speed",
)

DEFAULT_TOPIC = "vehicle/sensor_data"

ENVELOPE_SCHEMA = T.StructType(
    [
        T.StructField("message_id", T.StringType()),
        T.StructField("topic", T.StringType()),
        T.StructField("clientid", T.StringType()),
        T.StructField("publish_time", T.TimestampType()),
        T.StructField("payload", T.BinaryType()),
    ]
)

WAREHOUSE_SCHEMA = T.StructType(
    [T.StructField("dateHour", T.TimestampType()), T.StructField("gpsSpeed", T.DoubleType())]
    + [T.StructField(c, T.LongType()) for c in INTEGER_CHANNELS]
    + [T.StructField("topic", T.StringType()), T.StructField("clientid", T.StringType())]
)

WAREHOUSE_COLUMNS: tuple[str, ...] = tuple(WAREHOUSE_SCHEMA.fieldNames())


def hourly_warehouse_schema() -> T.StructType:
    """The warehouse schema plus its ``event_hour`` partition column (a new object each call)."""
    return T.StructType(list(WAREHOUSE_SCHEMA.fields) + [T.StructField("event_hour", T.StringType())])

READING_COLUMNS: tuple[str, ...] = ("dateHour", "sensorID") + CHANNELS

ARCHIVE_SCHEMA = T.StructType(
    [T.StructField("batch_file", T.StringType()), T.StructField("dateHour", T.StringType())]
    + [T.StructField(c, T.StringType()) for c in CHANNELS]
    + [T.StructField("sensorID", T.StringType())]
)

LOG_LINES_SCHEMA = T.StructType(
    [
        T.StructField("generation", T.LongType()),
        T.StructField("source_file", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
    ]
)

INBOX_FILES_SCHEMA = T.StructType(
    [
        T.StructField("generation", T.LongType()),
        T.StructField("path", T.StringType()),
        T.StructField("size_bytes", T.LongType()),
        T.StructField("modified_at", T.TimestampType()),
    ]
)
