"""Turning text into typed values, without ever raising on bad input.

Spark's lenient casts accept more than the telemetry formats allow (``'3d'`` is a valid
double, ``'2023'`` a valid timestamp), so each conversion is guarded by a pattern and only
then cast.  Everything stays a built-in expression, inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number, optionally signed, as written in device log cells.
DECIMAL_TEXT = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)\z"

# A number as JSON writes it, or as a numeric string inside JSON (exponent allowed).
NUMBER_TEXT = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"

# Date and time with T or a space, seconds, optional fraction; no zone.
NAIVE_DATETIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?\z"

# The same, optionally followed by Z or a +hh:mm / -hh:mm offset.
ISO_DATETIME = (
    r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?"
    r"(Z|[+-][0-9]{2}:[0-9]{2})?\z"
)

_ZONE_SUFFIX = r"(Z|[+-][0-9]{2}:[0-9]{2})\z"
_MAX_EXACT_LONG = 9.0e18


def decimal_to_double(text: Column) -> Column:
    """Plain decimal text to double; anything else (empty, NaN, ERR, None) to null."""
    return F.when(text.rlike(DECIMAL_TEXT), text.cast("double"))


def number_to_double(text: Column) -> Column:
    """JSON number text (exponent allowed) to double; anything else to null."""
    return F.when(text.rlike(NUMBER_TEXT), text.cast("double"))


def whole_to_long(value: Column) -> Column:
    """A double to bigint when it is whole and in range; null when fractional or absent."""
    return F.when(
        (value == F.floor(value)) & (F.abs(value) < F.lit(_MAX_EXACT_LONG)), value.cast("long")
    )


def text_to_long(text: Column) -> Column:
    """Number text to bigint when it is whole and in range; null when fractional or no number.

    Digits are read as they stand, so large values stay exact and no fraction is too small
    to count.  Only text with an exponent, or without digits before the point, goes through
    a double.
    """
    whole = F.regexp_replace(text, r"\.0*\z", "")
    plain_fraction = text.rlike(r"^[+-]?[0-9]+\.[0-9]*\z")
    return (
        F.when(whole.rlike(r"^[+-]?[0-9]+\z"), whole.try_cast("long"))
        .when(plain_fraction, F.lit(None).cast("long"))
        .otherwise(whole_to_long(number_to_double(text)))
    )


def naive_text_to_utc(text: Column, tz: str = "UTC") -> Column:
    """``yyyy-MM-dd[T ]HH:mm:ss[.f]`` read as wall-clock time at ``tz``, as an instant.

    ``tz`` is a fixed offset such as ``+01:00`` or ``UTC``.  Other text gives null.  The
    zone is written into the text before the cast, so the session zone plays no part.
    """
    suffix = "Z" if tz.upper() in ("UTC", "Z", "+00:00", "GMT") else tz
    iso = F.concat(F.regexp_replace(text, " ", "T"), F.lit(suffix))
    return F.when(text.rlike(NAIVE_DATETIME), iso.try_cast("timestamp"))


def iso_text_to_utc(text: Column) -> Column:
    """ISO date-time text with T or space, optional fraction, optional Z or offset.

    Text without a zone is read as UTC.  Anything else -- ``soon``, a bare year, a date
    without a time -- gives null.
    """
    normalized = F.regexp_replace(text, " ", "T")
    zoned = F.when(text.rlike(_ZONE_SUFFIX), normalized).otherwise(F.concat(normalized, F.lit("Z")))
    return F.when(text.rlike(ISO_DATETIME), zoned.try_cast("timestamp"))


def nan_to_null(value: Column) -> Column:
    """NaN becomes null, so that counts, means and extremes skip it."""
    return F.when(~F.isnan(value), value)
