"""Decoding, validating and parsing JSON telemetry messages.

A message is an envelope -- ``message_id, topic, clientid, publish_time, payload`` -- whose
payload should be one UTF-8 JSON object holding a reading.  Each payload is parsed exactly
once, into Spark's VARIANT type; every field is then looked up by exact, case-sensitive
key.  Validity follows RFC 8259: bare ``NaN``, single quotes, repeated keys and text after the
value are refused.

Outcomes, in the order they are tested:

* ``bad_utf8``   -- the payload bytes are not valid UTF-8;
* ``bad_json``   -- not strict JSON (empty payloads included);
* ``not_object`` -- valid JSON whose top-level value is not an object (``[1]``, ``null``);
* ``bad_value``  -- a present, non-null field cannot be converted (``"Gear": "high"``,
  ``"dateHour": "soon"``, or a fraction bound for an integer channel in the warehouse).
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlake.functions.convert import iso_text_to_utc, number_to_double, text_to_long
from fleetlake.functions.timeaxis import event_hour, floor_to
from fleetlake.operators.spread import spread
from fleetlake.schema import CHANNEL_ALIASES, CHANNELS, INTEGER_CHANNELS, REQUIRED_KEYS

ENVELOPE_COLUMNS = ("message_id", "topic", "clientid", "publish_time", "payload")

# Reasons a message is refused, in the order they are tested.
REASONS = ("bad_utf8", "bad_json", "not_object", "bad_value")

_OBJECT_START = r"^[ \t\r\n]*\{"


def _path(key: str) -> str:
    return "$['" + key.replace("'", "\\'") + "']"


def payload_text(payload: Column) -> Column:
    """The payload as a string when its bytes are valid UTF-8, else null."""
    text = payload.cast("string")
    return F.when(F.is_valid_utf8(text), text)


def decode(envelopes: DataFrame) -> DataFrame:
    """Add ``_text`` (valid UTF-8 text), ``_doc`` (strict JSON as VARIANT) and ``_object``.

    Parsing is the expensive step, so input that scans as too few partitions is spread
    over the cluster first (see :func:`fleetlake.operators.spread.spread`).
    """
    # The parser stops after the first complete value.  Set in an array in front of a text that no
    # sender can know, the payload is one value exactly when that text is the second element.
    end = uuid.uuid4().hex
    framed = F.concat(F.lit("["), F.col("_text"), F.lit(f',"{end}"]'))
    one_value = F.try_variant_get("_framed", "$[1]", "string") == end
    return (
        spread(envelopes).withColumn("_text", payload_text(F.col("payload")))
        .withColumn("_framed", F.try_parse_json(framed))
        .withColumn("_doc", F.when(one_value, F.variant_get("_framed", "$[0]", "variant")))
        .drop("_framed")
        .withColumn("_object", F.col("_doc").isNotNull() & F.col("_text").rlike(_OBJECT_START))
    )


def has_key(doc: Column, key: str) -> Column:
    """True when the object has ``key``, even if it holds JSON null."""
    return F.variant_get(doc, _path(key), "variant").isNotNull()


def key_text(doc: Column, key: str) -> Column:
    """The value at ``key`` as text: strings as they are, numbers as digits; null if absent or null."""
    return F.try_variant_get(doc, _path(key), "string")


def object_keys(doc: Column) -> Column:
    """Top-level key names of an object, distinct and sorted in byte order."""
    return F.array_sort(F.map_keys(F.try_variant_get(doc, "$", "map<string,variant>")))


def field_text(doc: Column, name: str, aliases: Mapping[str, str]) -> Column:
    """Text of field ``name``, falling back to its alias when ``name`` is absent."""
    alias = aliases.get(name)
    if alias is None:
        return key_text(doc, name)
    return F.when(has_key(doc, name), key_text(doc, name)).otherwise(key_text(doc, alias))


def parse_messages(
    envelopes: DataFrame,
    integer_channels: Sequence[str] = (),
    aliases: Mapping[str, str] = CHANNEL_ALIASES,
) -> DataFrame:
    """Parse every envelope into reading fields plus ``reason`` and ``bad_fields``.

    Channels are doubles, except those in ``integer_channels``, which become bigint when
    whole and are refused when fractional -- never truncated.  ``reason`` is null for a
    message that loads; ``bad_fields`` names the fields that could not be converted,
    sorted and comma-joined.  All envelope columns are kept.

    The work is staged in projections -- decode, field text, typed value, verdict -- so
    each lookup and conversion is computed once and the generated code stays small.
    """
    doc = F.col("_doc")
    fields = ("dateHour", *CHANNELS, "sensorID")
    raw = {k: field_text(doc, k, aliases) for k in fields if k != "sensorID"}
    raw["sensorID"] = key_text(doc, "sensorID")
    staged = decode(envelopes).select(
        *envelopes.columns,
        "_text",
        "_doc",
        "_object",
        *[F.when(F.col("_object"), raw[k]).alias(f"_raw_{k}") for k in fields],
    )

    def typed(k: str) -> Column:
        text = F.col(f"_raw_{k}")
        if k == "dateHour":
            return iso_text_to_utc(text)
        if k == "sensorID":
            return text
        return text_to_long(text) if k in integer_channels else number_to_double(text)

    converted = staged.select(
        *envelopes.columns,
        "_text",
        "_doc",
        "_object",
        *[F.col(f"_raw_{k}").isNotNull().alias(f"_has_{k}") for k in fields],
        *[typed(k).alias(k) for k in fields],
    )
    bad = {k: F.col(f"_has_{k}") & F.col(k).isNull() for k in fields}
    flagged = converted.select(
        *envelopes.columns,
        "_text",
        "_doc",
        "_object",
        *fields,
        F.concat_ws(",", *[F.when(bad[k], F.lit(k)) for k in sorted(fields)]).alias("bad_fields"),
    )
    reason = (
        F.when(F.col("_text").isNull(), F.lit("bad_utf8"))
        .when(F.col("_doc").isNull(), F.lit("bad_json"))
        .when(~F.col("_object"), F.lit("not_object"))
        .when(F.col("bad_fields") != "", F.lit("bad_value"))
    )
    # The guard is always true.  Being non-deterministic, it keeps the optimizer from
    # pushing later filters on ``reason`` below this projection, which would copy every
    # field conversion into the filter condition and blow up the generated code.
    guarded = F.when(F.spark_partition_id() >= 0, reason)
    return flagged.select(
        *envelopes.columns,
        "dateHour",
        "sensorID",
        *CHANNELS,
        guarded.alias("reason"),
        "bad_fields",
    )


def stream_readings(parsed: DataFrame, window_seconds: int = 60) -> DataFrame:
    """Accepted readings with the publish-time window each message falls in."""
    start = floor_to(F.col("publish_time"), window_seconds)
    return parsed.where(F.col("reason").isNull()).select(
        "dateHour",
        "sensorID",
        *CHANNELS,
        start.alias("window_start"),
        (start + F.expr(f"INTERVAL {window_seconds} SECONDS")).alias("window_end"),
    )


def warehouse_rows(parsed: DataFrame) -> DataFrame:
    """Loaded messages in warehouse layout: integer channels, topic, client and event hour.

    ``parsed`` must come from :func:`parse_messages` with ``integer_channels`` set to the
    13 integer channels.  ``clientid`` falls back to the payload's sensorID.
    """
    return parsed.where(F.col("reason").isNull()).select(
        "dateHour",
        "gpsSpeed",
        *INTEGER_CHANNELS,
        "topic",
        F.coalesce(F.col("clientid"), F.col("sensorID")).alias("clientid"),
        event_hour(F.col("dateHour")).alias("event_hour"),
    )


def rejected_rows(parsed: DataFrame) -> DataFrame:
    """Refused messages: the envelope plus ``reason`` and offending ``fields``."""
    return parsed.where(F.col("reason").isNotNull()).select(
        *ENVELOPE_COLUMNS, "reason", F.col("bad_fields").alias("fields")
    )


def parse_for_warehouse(envelopes: DataFrame) -> DataFrame:
    return parse_messages(envelopes, integer_channels=INTEGER_CHANNELS)


def missing_keys(envelopes: DataFrame, required: Sequence[str] = REQUIRED_KEYS) -> DataFrame:
    """For each JSON-object message, the required keys it lacks (null-valued keys count as present).

    Adds ``missing`` (names sorted in byte order, comma-joined; empty when none),
    ``n_missing`` and ``_object``; non-object messages have null ``missing``.
    """
    doc = F.col("_doc")
    names = sorted(required)
    flags = decode(envelopes).select(
        "*", *[(~has_key(doc, k)).alias(f"_lacks_{i}") for i, k in enumerate(names)]
    )
    lacks = [F.when(F.col(f"_lacks_{i}"), F.lit(k)) for i, k in enumerate(names)]
    count = sum(F.col(f"_lacks_{i}").cast("int") for i in range(len(names)))
    return flags.withColumn("missing", F.when(F.col("_object"), F.concat_ws(",", *lacks))).withColumn(
        "n_missing", F.when(F.col("_object"), count).cast("int")
    )
