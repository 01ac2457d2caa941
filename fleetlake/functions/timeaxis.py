"""Time-axis expressions: UTC hours, days, epoch-aligned windows and partition names.

Jobs pin the session zone to UTC (see ``fleetlake.session.use_utc``); the window bounds
are computed on epoch microseconds, so a null time keeps its row with null bounds instead
of being dropped as ``window()`` would.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

HOUR_PARTITION_FORMAT = "yyyy-MM-dd-HH"
MICROS_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"


def floor_to(ts: Column, seconds: int) -> Column:
    """Floor an instant to a multiple of ``seconds`` since the epoch (null stays null)."""
    width = seconds * 1_000_000
    micros = F.unix_micros(ts)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(width)))


def utc_hour(ts: Column) -> Column:
    return floor_to(ts, 3600)


def utc_day(ts: Column) -> Column:
    return F.to_date(ts)


def event_hour(ts: Column) -> Column:
    """Partition name ``yyyy-MM-dd-HH`` of an instant in UTC; null for a null time."""
    return F.date_format(ts, HOUR_PARTITION_FORMAT)


def seconds_between(later: Column, earlier: Column) -> Column:
    """``later - earlier`` in seconds, exact to the microsecond."""
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(1_000_000.0)


def micros_text(ts: Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss.SSSSSS`` in UTC."""
    return F.date_format(ts, MICROS_TIME_FORMAT)
