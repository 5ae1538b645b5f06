"""Tests for the wire, CSV and output formats. The corrupt samples are synthetic."""

from __future__ import annotations

import json
import math
import random
import struct
from datetime import datetime, timezone
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from sensorloom.functions.clock import minute_label
from sensorloom.functions.text import format_double, format_timestamp
from sensorloom.operators.frames import decode, fault_reason, is_encodable, payload
from sensorloom.schemas import ARCHIVE, FRAMES
from sensorloom.sources.datasets import load
from tests.comparison import assert_same_rows, to_tuples
from tests.fleets import START, make_dataframe


def utc(*fields: int) -> datetime:
    return datetime(*fields, tzinfo=timezone.utc)


def test_decodes_frames_and_reports_fault_reasons(spark):
    noon = utc(2024, 3, 1, 12)
    null_fields = (None, None, None)
    expected = {
        "g;s;7;2024-03-01 12:00:00.0;1.5E-3;-2": ("g", "s", noon, 0.0015, -2.0, None),
        "g;s ;9;2024-03-01 12:00:00; 1 ;NaN\n": ("g", "s ", noon, 1.0, math.nan, None),
        ";s;;2024-03-01 12:00:00;-Infinity;2;x;y": (
            "",
            "s",
            noon,
            -math.inf,
            2.0,
            None,
        ),
        "g;s;7;2024-03-01 12:00:00;12,5;2": ("g", "s", noon, None, 2.0, "bad_measure"),
        "g;s;7;2024-03-01 12:00:00": ("g", "s", noon, None, None, "bad_measure"),
        "g;s;7;2023-02-29 12:00:00;1;2": ("g", "s", None, 1.0, 2.0, "bad_ts"),
        "g;s;7;2024;1;2": ("g", "s", None, 1.0, 2.0, "bad_ts"),
        "g;;7;junk": ("g", "", *null_fields, "no_serial"),
        "g;;7": ("g", "", *null_fields, "too_short"),
        "": ("", None, *null_fields, "empty"),
        None: (None, None, *null_fields, "empty"),
    }
    frames_df = make_dataframe(
        spark, [(0, 0, 0, START, None, text) for text in expected], FRAMES.schema
    )
    decoded_df = decode(frames_df).select(
        "payload", "edge_id", "serial_number", "ts", "depth", "value"
    )
    actual = to_tuples(decoded_df.select("*", fault_reason()))
    assert_same_rows(actual, [(text, *reading) for text, reading in expected.items()])


@pytest.mark.parametrize("dialect", ["epoch_hour", "repeat_value"])
def test_encode_decode_round_trip(spark, awkward, dialect):
    source_df = load(spark, awkward, ARCHIVE).where(is_encodable())
    broker_ts = F.col("written_at").alias("broker_ts")
    frames_df = source_df.select("seq", broker_ts, payload(dialect).alias("payload"))
    decoded_df = decode(frames_df).select(source_df.columns)
    assert sorted(map(repr, to_tuples(decoded_df))) == sorted(
        map(repr, to_tuples(source_df.fillna("")))
    )


def test_formats_timestamps_in_utc_with_calendar_year(spark):
    expected = [
        (
            utc(2024, 12, 30, 23, 59, 59, 120000),
            "202412302359",
            "2024-12-30 23:59:59.12",
        ),
        (utc(2024, 3, 10, 2, 30), "202403100230", "2024-03-10 02:30:00.0"),
        (
            utc(1969, 12, 31, 23, 59, 59, 1),
            "196912312359",
            "1969-12-31 23:59:59.000001",
        ),
        (None, None, None),
    ]
    df = make_dataframe(spark, [row[:1] for row in expected], "ts timestamp")
    assert (
        to_tuples(df.select("ts", minute_label("ts"), format_timestamp("ts")))
        == expected
    )


def test_formats_doubles_with_shortest_round_trip_representation(spark):
    expected = {
        5e-4: "5.0E-4",
        1e-3: "0.001",
        1e7: "1.0E7",
        2e23: "2.0E23",
        -math.inf: "-Infinity",
    }
    rng = random.Random(1)
    numbers = [
        x
        for x in struct.unpack("5000d", rng.randbytes(40_000))
        if 1e-300 < abs(x) < 1e300
    ]
    df = make_dataframe(
        spark, [(number,) for number in (*expected, *numbers)], "number double"
    )
    formatted = dict(to_tuples(df.select("number", format_double("number"))))

    def count_digits(text: str) -> int:
        return len(Decimal(text).normalize().as_tuple().digits)

    assert {number: formatted[number] for number in expected} == expected
    assert all(
        float(formatted[x]) == x and count_digits(formatted[x]) == count_digits(repr(x))
        for x in numbers
    )
