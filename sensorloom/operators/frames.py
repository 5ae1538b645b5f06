"""The wire format of a reading: ``edge_id;serial_number;unused;ts;depth;value``, unquoted."""

from __future__ import annotations

from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorloom.functions.clock import HOUR, minute_label, period_index
from sensorloom.functions.text import format_double, is_full_match, format_timestamp
from sensorloom.operators.readings import is_valid

Dialect = Literal["epoch_hour", "repeat_value"]

SEPARATOR = ";"
FIELDS = ("edge_id", "serial_number", "unused", "ts", "depth", "value")

_TIMESTAMP_PATTERN = r"\d{4}-\d\d-\d\d \d\d:\d\d:\d\d(?:\.\d{1,9})?"


def decode(frames: DataFrame) -> DataFrame:
    """Parse batch or streaming frames and add typed reading columns; malformed fields become null.

    ``written_at`` is the broker timestamp, so replaying a frame produces an identical row.
    """
    raw_fields = {name: F.get("_fields", index) for index, name in enumerate(FIELDS)}
    utc_time = F.concat(raw_fields["ts"], F.lit("Z")).try_cast("timestamp")
    reading = F.struct(
        raw_fields["edge_id"].alias("edge_id"),
        raw_fields["serial_number"].alias("serial_number"),
        F.when(is_full_match(raw_fields["ts"], _TIMESTAMP_PATTERN), utc_time).alias(
            "ts"
        ),
        raw_fields["depth"].try_cast("double").alias("depth"),
        raw_fields["value"].try_cast("double").alias("value"),
    )
    # ``inline`` blocks predicate pushdown. With a plain select, each filter would re-parse the frame.
    return (
        frames.withColumn("_fields", F.split("payload", SEPARATOR, len(FIELDS) + 1))
        .select(*frames.columns, F.inline(F.array(reading)))
        .withColumns(
            {"time_bucket": minute_label("ts"), "written_at": F.col("broker_ts")}
        )
    )


def valid_readings(frames: DataFrame) -> DataFrame:
    """Decode frames and keep those that have a serial number and a timestamp."""
    return decode(frames).where(is_valid())


def extract_serial_number() -> Column:
    """Extract the serial number without decoding the whole frame; empty string if it is missing."""
    return F.coalesce(F.get(F.split("payload", SEPARATOR, 3), 1), F.lit(""))


def fault_reason() -> Column:
    """Return the first validation error of a decoded frame, or null if there is none."""
    num_fields = F.size(F.split("payload", SEPARATOR, len(FIELDS)))
    return (
        F.when(is_valid(), F.when(F.isnull("depth") | F.isnull("value"), "bad_measure"))
        .when(F.isnull("payload") | (F.col("payload") == ""), "empty")
        .when(num_fields <= FIELDS.index("ts"), "too_short")
        .when(F.col("serial_number") == "", "no_serial")
        .otherwise("bad_ts")
    )


def get_rejected_frames(decoded: DataFrame) -> DataFrame:
    """Return the frames rejected for lacking a serial number or timestamp, with the ``reason``."""
    return decoded.where(~is_valid()).withColumn("reason", fault_reason())


def is_encodable() -> Column:
    """Check that a reading's IDs do not contain the separator, which the format cannot escape."""
    return ~F.concat_ws("", "edge_id", "serial_number").contains(SEPARATOR)


def payload(dialect: Dialect = "epoch_hour") -> Column:
    """Encode a reading as a frame payload, with empty fields for nulls.

    Gateways either fill the unused field with hours since the Unix epoch (``epoch_hour``), or
    repeat the value there and end the frame with a newline (``repeat_value``).
    """
    value = format_double("value")
    unused_field, terminator = {
        "epoch_hour": (period_index("ts", HOUR).cast("string"), ""),
        "repeat_value": (value, "\n"),
    }[dialect]
    fields = (
        "edge_id",
        "serial_number",
        unused_field,
        format_timestamp("ts"),
        format_double("depth"),
        value,
    )
    joined = F.concat_ws(SEPARATOR, *(F.coalesce(field, F.lit("")) for field in fields))
    return F.concat(joined, F.lit(terminator))
