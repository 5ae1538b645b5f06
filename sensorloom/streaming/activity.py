"""Streaming sessionization and inactivity alerts for sensors.

Spark's session windows emit nothing until a watermark closes them, and process all rows of a sensor
in one task. These queries instead merge each micro-batch with the stored spans it can affect.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sensorloom.functions.clock import (
    DAY,
    HOUR,
    SECOND,
    collect_nearby_days,
    period_index,
    shifted,
)
from sensorloom.functions.measures import is_alarm
from sensorloom.operators.frames import extract_serial_number, valid_readings
from sensorloom.operators.readings import compute_timestamp_literal
from sensorloom.operators.runs import as_spans, merge_spans
from sensorloom.schemas import INT, LONG, STRING, TIMESTAMP, TableSpec
from sensorloom.sources.datasets import stream_frames
from sensorloom.sources.scratch import materialize
from sensorloom.sources.tables import KeyedTable
from sensorloom.streaming.app import StreamApp

_SPAN_COLUMNS = {"serial_number": STRING, "start_ts": TIMESTAMP, "end_ts": TIMESTAMP}

SESSIONS = TableSpec(
    "reporting_sessions",
    {**_SPAN_COLUMNS, "readings": LONG, "alarms": LONG, "shelf": INT},
    key=("serial_number", "start_ts", "shelf"),
    by_day="shelf",
)

PRESENCE = TableSpec(
    "presence",
    {**_SPAN_COLUMNS, "resumed_at": TIMESTAMP, "resumed_on": INT},
    key=("serial_number", "start_ts", "resumed_on"),
    by_day="resumed_on",
)

SILENCES = TableSpec(
    "silence_alerts",
    {
        "serial_number": STRING,
        "last_seen": TIMESTAMP,
        "alert_at": TIMESTAMP,
        "resumed_at": TIMESTAMP,
    },
    key=("serial_number", "last_seen"),
    by_day="last_seen",
)

# Sentinel epoch days that fall before year 0 and after year 9999.
_FIRST_DAY, _LAST_DAY = -(2**20), 2**22


def track_sessions(
    app: StreamApp, frames: DataFrame, gap_seconds: int = 60
) -> KeyedTable:
    """Sessionize each sensor's readings. A late reading can merge two stored sessions."""
    sessions = app.table(SESSIONS)
    gap = gap_seconds * SECOND
    sum_exprs = [F.sum(name).alias(name) for name in ("readings", "alarms")]

    def merge_batch(batch: DataFrame, tag: str) -> None:
        days = collect_nearby_days(batch, "start_ts", gap)
        stored = sessions.read(
            {
                partition
                for day in days
                for partition in _session_partitions_for_day(day)
            }
        )
        cutoffs = batch.groupBy("serial_number").agg(
            shifted(F.min("start_ts"), -gap).alias("since")
        )
        affected = (
            stored.join(cutoffs, "serial_number").where("end_ts >= since").drop("since")
        )
        spans = batch.unionByName(affected.drop("shelf"))
        merged = merge_spans(spans, ["serial_number"], gap, *sum_exprs)
        sessions.revise(affected, merged.withColumn("shelf", _session_partition()), tag)

    reading_spans = as_spans(valid_readings(frames)).withColumns(
        {"readings": F.lit(1), "alarms": F.when(is_alarm(), 1).otherwise(0)}
    )
    spans = reading_spans.select(*_SPAN_COLUMNS, "readings", "alarms")
    app.for_each_batch(SESSIONS.name, spans, merge_batch)
    return sessions


def _session_partition() -> Column:
    """Return a partition ID that lets a session of any length be looked up by any day it covers.

    Days map to odd numbers and the midnights between them to even numbers. A session's partition
    is the number in its range with the most trailing zero bits.
    """
    first, last = (
        2 * (period_index(ts, DAY) - _FIRST_DAY) + 1 for ts in ("start_ts", "end_ts")
    )
    alignment = F.pow(2, F.length(F.bin((first - 1).bitwiseXOR(last))) - 1).cast("long")
    return (last - last % alignment).cast("int")


def _session_partitions_for_day(day: int) -> list[int]:
    """Return the partitions whose sessions may overlap ``day``, one per trailing zero bit count."""
    day_id = 2 * (day - _FIRST_DAY) + 1
    return [
        (day_id >> zeros | 1) << zeros for zeros in range(_LAST_DAY.bit_length() + 1)
    ]


def stream_reporting_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sensor's sessions, allowing at most one minute between readings."""
    with StreamApp.temporary(spark) as app:
        sessions = track_sessions(app, stream_frames(spark, data_dir))
    return sessions.read().drop("shelf")


def alert_on_silence(
    app: StreamApp, frames: DataFrame, silent_hours: int = 6
) -> KeyedTable:
    """Open an alert when a sensor exceeds the inactivity timeout, and close it when data resumes.

    Stream time is the latest broker timestamp. Messages without a sensor are stored under an empty
    serial number so that they also advance it. Each batch merges only its own sensors' spans; for
    other sensors, it only checks for open spans that have just timed out.
    """
    presence = app.table(PRESENCE)
    silences = app.table(SILENCES)
    timeout = silent_hours * HOUR
    # Spans are hours apart, so each sensor's window partition has only a few rows per day.
    next_start = F.lead("start_ts").over(
        Window.partitionBy("serial_number").orderBy("start_ts")
    )

    def build_alerts(spans: DataFrame, as_of: Column) -> DataFrame:
        alert_cols = {
            "last_seen": F.col("end_ts"),
            "alert_at": shifted("end_ts", timeout),
        }
        is_overdue = (F.col("serial_number") != "") & (F.col("alert_at") < as_of)
        return spans.withColumns(alert_cols).where(is_overdue).select(*SILENCES.columns)

    def process_batch(batch: DataFrame, tag: str) -> None:
        arrival_micros = F.unix_micros("start_ts")
        earliest, latest = batch.agg(
            F.min(arrival_micros), F.max(arrival_micros)
        ).first()
        batch_keys = batch.select("serial_number").distinct()
        open_spans = presence.read({_LAST_DAY})
        previous_ts = compute_timestamp_literal(open_spans, F.max("end_ts"))
        current_ts = F.greatest(previous_ts, F.timestamp_micros(F.lit(latest)))

        recent = presence.read(range(earliest // DAY, _LAST_DAY + 1))
        stored = recent.join(batch_keys, "serial_number", "left_semi")
        merged = merge_spans(
            batch.union(stored.select(batch.columns)), ["serial_number"], timeout
        )
        resumed_on = F.coalesce(
            period_index("resumed_at", DAY).cast("int"), F.lit(_LAST_DAY)
        )
        spans = materialize(merged.withColumn("resumed_at", next_start))
        overdue = build_alerts(open_spans, current_ts).where(
            F.col("alert_at") >= previous_ts
        )
        alerts = build_alerts(spans, current_ts).union(
            overdue.join(batch_keys, "serial_number", "left_anti")
        )
        # Write the spans last so that a batch replayed after a partial failure sees them unchanged.
        silences.revise(build_alerts(stored, previous_ts), alerts, tag)
        presence.revise(stored, spans.withColumn("resumed_on", resumed_on), tag)

    heartbeats = as_spans(
        frames.withColumn("serial_number", extract_serial_number()), "broker_ts"
    )
    app.for_each_batch(SILENCES.name, heartbeats.select(*_SPAN_COLUMNS), process_batch)
    return silences


def stream_silence_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return inactivity periods longer than six hours; ``resumed_at`` is null for ongoing ones."""
    with StreamApp.temporary(spark) as app:
        silences = alert_on_silence(app, stream_frames(spark, data_dir))
    return silences.read()
