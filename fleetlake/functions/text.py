"""Rendering numbers as text, JVM-side.

Spark writes a double the way Java does: the shortest digits that read back to the same
value, but in E-notation below 1e-3 and from 1e7 up (``1.0E-5``, ``1.23456789E7``).
These expressions rewrite that into a plain decimal, or into Python's ``repr`` layout
for text meant to look like what a Python consumer prints.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_SCI = r"^(-?)([0-9])\.([0-9]+)E(-?[0-9]+)$"


def _parts(java_text: Column):
    sign = F.regexp_extract(java_text, _SCI, 1)
    lead = F.regexp_extract(java_text, _SCI, 2)
    frac = F.regexp_extract(java_text, _SCI, 3)
    exp = F.regexp_extract(java_text, _SCI, 4).cast("int")
    frac = F.when(frac == "0", F.lit("")).otherwise(frac)
    return sign, F.concat(lead, frac), exp


def _plain_from_sci(java_text: Column) -> Column:
    sign, digits, exp = _parts(java_text)
    int_len = exp + 1  # digits before the decimal point
    n = F.length(digits)
    small = F.concat(sign, F.lit("0."), F.repeat(F.lit("0"), -int_len), digits)
    big = F.concat(sign, digits, F.repeat(F.lit("0"), int_len - n), F.lit(".0"))
    mid = F.concat(
        sign,
        F.substring(digits, F.lit(1), int_len),
        F.lit("."),
        F.substring(digits, int_len + 1, F.lit(1 << 20)),
    )
    return F.when(int_len <= 0, small).when(int_len >= n, big).otherwise(mid)


def plain_decimal(value: Column) -> Column:
    """Shortest digits of a double as a plain decimal (``0.00001``, ``12345678.9``, ``40.0``).

    NaN and infinities keep Spark's spelling (``NaN``, ``Infinity``); null stays null.
    """
    text = value.cast("string")
    return F.when(text.rlike(_SCI), _plain_from_sci(text)).otherwise(text)


def python_float_text(value: Column) -> Column:
    """A double laid out as Python's ``repr`` does: plain from 1e-4 to below 1e16, else
    ``d.ddde-05`` / ``d.ddde+16``; ``nan``, ``inf`` and ``-inf`` in lower case."""
    text = value.cast("string")
    sign, digits, exp = _parts(text)
    mant = F.when(F.length(digits) > 1, F.concat(F.substring(digits, 1, 1), F.lit("."), F.substring(digits, 2, 1 << 20))).otherwise(digits)
    exp_txt = F.concat(
        F.when(exp < 0, F.lit("-")).otherwise(F.lit("+")), F.lpad(F.abs(exp).cast("string"), 2, "0")
    )
    sci = F.concat(sign, mant, F.lit("e"), exp_txt)
    return (
        F.when(F.isnan(value), F.lit("nan"))
        .when(value == float("inf"), F.lit("inf"))
        .when(value == float("-inf"), F.lit("-inf"))
        .when(text.rlike(_SCI) & (exp >= -4) & (exp < 16), _plain_from_sci(text))
        .when(text.rlike(_SCI), sci)
        .otherwise(text)
    )
