"""Streaming alarm enrichment, state transition tracking and cross-sensor confirmation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from sensorloom.functions.arrival import arrival
from sensorloom.functions.clock import (
    SECOND,
    collect_nearby_days,
    period_index,
    shifted,
)
from sensorloom.functions.measures import is_alarm, is_finite
from sensorloom.operators.frames import valid_readings
from sensorloom.operators.keyed import top_n_per_key
from sensorloom.operators.messages import parse_json, to_messages
from sensorloom.operators.ordered import (
    SeriesSpec,
    with_trailing_window,
    with_running_aggregates,
    with_quantile_blocks,
)
from sensorloom.operators.runs import as_spans, merge_spans
from sensorloom.operators.skew import lookup_join, skew_join
from sensorloom.operators.summaries import entries_for
from sensorloom.schemas import (
    BOOLEAN,
    DOUBLE,
    INT,
    LONG,
    META,
    STRING,
    TIMESTAMP,
    TableSpec,
    struct_of,
)
from sensorloom.sources.batches import BATCH, BatchFolder
from sensorloom.sources.datasets import get_dataset_path, stream_frames
from sensorloom.sources.scratch import materialize
from sensorloom.sources.tables import KeyedTable, open_table
from sensorloom.sources.topics import ALARM_TOPIC, publish, read_published
from sensorloom.streaming.app import StreamApp

_ALARM_COLUMNS = {
    "seq": LONG,
    "edge_id": STRING,
    "serial_number": STRING,
    "ts": TIMESTAMP,
}

ALARM_MESSAGE = TableSpec(
    "alarm_message",
    {
        **_ALARM_COLUMNS,
        "value": DOUBLE,
        "known": BOOLEAN,
        "hive_num": INT,
        "floor": INT,
        "wing": STRING,
        "sensor_type": STRING,
        "retired": BOOLEAN,
    },
)

TRANSITIONS = TableSpec(
    "alarm_transitions",
    {
        "serial_number": STRING,
        "seq": LONG,
        "ts": TIMESTAMP,
        "value": DOUBLE,
        "transition": STRING,
    },
)

ALARM_STATE = TableSpec(
    "alarm_state",
    {
        "serial_number": STRING,
        "recent": ArrayType(struct_of({"ts": TIMESTAMP, "value": DOUBLE})),
    },
    key=("serial_number",),
)

GATEWAY_ALARMS = TableSpec("gateway_alarms", _ALARM_COLUMNS, key=("seq",), by_day="ts")

CONFIRMATIONS = TableSpec(
    "alarm_confirmations",
    {**_ALARM_COLUMNS, "confirming_sensors": LONG},
    key=("seq",),
    by_day="ts",
)


def publish_alarms(
    app: StreamApp, frames: DataFrame, registry: str, topic: str
) -> None:
    """Publish one JSON message per alarm, with the sensor's location and type if it is ``known``.

    The registry is reloaded for every batch, so updates take effect without a restart.
    """
    meta = open_table(app.spark, registry, META)

    def publish_batch(alarms: DataFrame, tag: str) -> None:
        sensors = entries_for(alarms, meta.read_checked()).withColumn(
            "known", F.lit(True)
        )
        enriched = skew_join(alarms, sensors, META.key, "left").fillna({"known": False})
        publish(
            to_messages(enriched.select(*ALARM_MESSAGE.columns), "json"), topic, tag
        )

    alarms = valid_readings(frames).where(is_alarm()).select(*_ALARM_COLUMNS, "value")
    app.for_each_batch(ALARM_MESSAGE.name, alarms, publish_batch)


def stream_enriched_alarms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish enriched alarms and return the messages as a consumer would parse them."""
    with StreamApp.temporary(spark) as app:
        topic = app.location(ALARM_TOPIC)
        publish_alarms(
            app, stream_frames(spark, data_dir), get_dataset_path(data_dir, META), topic
        )
    messages = parse_json(read_published(spark, topic), ALARM_MESSAGE.schema)
    return messages.select(*ALARM_MESSAGE.columns)


def track_transitions(
    app: StreamApp, frames: DataFrame, clear_after: int = 3
) -> BatchFolder:
    """Append a row whenever a sensor's alarm is raised, or cleared by consecutive normal values.

    Readings with out-of-order or duplicate timestamps are ignored. An alarm is raised if and only
    if any of the sensor's last ``clear_after`` readings is an alarm. Those readings are its entire
    state, so transitions can be detected with a bounded window and no single task has to scan all
    readings of a high-volume sensor.
    """
    state = app.table(ALARM_STATE)
    transitions = BatchFolder(app.spark, app.location(TRANSITIONS.name))
    key_cols = ("serial_number",)

    def build_alarm_flags(window: WindowSpec) -> dict[str, Column]:
        alarm_count = F.count_if(is_alarm())
        return {
            "was_raised": alarm_count.over(window.rowsBetween(-clear_after, -1)) > 0,
            "is_raised": alarm_count.over(window.rowsBetween(1 - clear_after, 0)) > 0,
        }

    def process_batch(batch: DataFrame, tag: str) -> None:
        if state.has(tag):
            return
        stored_readings = (
            state.read()
            .join(batch.select(*key_cols).distinct(), *key_cols, "left_semi")
            .select(*key_cols, F.posexplode("recent"))
            .selectExpr(
                *key_cols, "pos AS seq", "pos AS arrival", "col.*", "-1 AS block"
            )
        )
        combined = with_quantile_blocks(batch, "arrival", batch).unionByName(
            stored_readings
        )
        in_order = materialize(
            with_running_aggregates(
                combined,
                SeriesSpec(key_cols, "arrival", "block"),
                before={"newest": (F.max, "ts")},
            )
            .where("newest IS NULL OR ts > newest")
            .drop("newest")
        )
        changes = (
            with_trailing_window(
                in_order,
                SeriesSpec(key_cols, "ts", "block"),
                clear_after,
                build_alarm_flags,
            )
            .where("block >= 0 AND was_raised != is_raised")
            .withColumn("transition", F.expr("if(is_raised, 'raised', 'cleared')"))
        )
        latest = top_n_per_key(
            in_order, key_cols, [F.desc("ts")], clear_after, "recency"
        )
        recent = F.sort_array(F.collect_list(F.struct("ts", "value"))).alias("recent")
        # Write the state last so that a batch replayed after a partial failure sees it unchanged.
        transitions.add(changes.select(*TRANSITIONS.columns), tag)
        state.upsert(latest.groupBy(*key_cols).agg(recent), tag)

    readings = valid_readings(frames).where(is_finite())
    with_arrival = readings.select(
        *key_cols, "seq", arrival().alias("arrival"), "ts", "value"
    )
    app.for_each_batch(TRANSITIONS.name, with_arrival, process_batch)
    return transitions


def stream_alarm_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every alarm transition (raised or cleared) with the reading that triggered it."""
    with StreamApp.temporary(spark) as app:
        transitions = track_transitions(app, stream_frames(spark, data_dir))
    return transitions.read(TRANSITIONS.columns).drop(BATCH)


def count_confirming_sensors(alarms: DataFrame, tolerance: int) -> DataFrame:
    """Add the count of other sensors on the gateway that alarm within ``tolerance`` microseconds.

    Uses a sweep line to avoid a pairwise self-join. Each sensor's alarms are padded on both sides
    and merged into intervals, and the running count of open intervals is looked up at every alarm.
    """
    intervals = merge_spans(
        as_spans(alarms), ["edge_id", "serial_number"], 2 * tolerance
    )
    boundaries = F.array(
        F.struct(shifted("start_ts", -tolerance).alias("ts"), F.lit(1).alias("step")),
        F.struct(shifted("end_ts", tolerance + 1).alias("ts"), F.lit(-1).alias("step")),
    )
    deltas = (
        intervals.select("edge_id", F.inline(boundaries))
        .union(alarms.select("edge_id", "ts", F.lit(0)))
        .groupBy("edge_id", "ts")
        .agg(F.sum("step").alias("step"))
        .withColumn("second", period_index("ts", SECOND))
    )
    series_spec = SeriesSpec(("edge_id",), "ts", "second")
    open_counts = with_running_aggregates(
        deltas, series_spec, before={"open": (F.sum, "step")}
    )
    peer_counts = open_counts.selectExpr(
        "edge_id", "ts", "open + step - 1 AS confirming_sensors"
    )
    return lookup_join(alarms, peer_counts, ["edge_id", "ts"])


def confirm_alarms(
    app: StreamApp, frames: DataFrame, within_seconds: int = 60
) -> KeyedTable:
    """Upsert alarms confirmed by other sensors on the same gateway, with no lateness limit.

    Each batch recounts only alarms in its own and adjacent time buckets. Those counts depend on
    their own neighbors, so two buckets are read on either side.
    """
    alarm_history = app.table(GATEWAY_ALARMS)
    confirmations = app.table(CONFIRMATIONS)
    tolerance = within_seconds * SECOND
    bucket = period_index("ts", tolerance).alias("period")

    def update_confirmations(batch: DataFrame, tag: str) -> None:
        alarm_history.upsert(batch, tag)
        buckets = (
            batch.select(
                "edge_id", bucket, F.explode(F.lit([-2, -1, 0, 1, 2])).alias("step")
            )
            .groupBy("edge_id", F.expr("period + step AS period"))
            .agg(F.expr("min(abs(step)) <= 1 AS is_affected"))
        )
        stored = alarm_history.read(collect_nearby_days(batch, "ts", 3 * tolerance))
        nearby = materialize(
            lookup_join(stored.select("*", bucket), buckets, ["edge_id", "period"])
        )
        with_counts = count_confirming_sensors(nearby, tolerance)
        confirmations.upsert(
            with_counts.where("is_affected AND confirming_sensors > 0"), tag
        )

    alarms = valid_readings(frames).where(is_alarm() & (F.col("edge_id") != ""))
    app.for_each_batch(
        CONFIRMATIONS.name, alarms.select(*_ALARM_COLUMNS), update_confirmations
    )
    return confirmations


def stream_alarm_confirmation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return confirmed alarms with the number of confirming sensors on the same gateway."""
    with StreamApp.temporary(spark) as app:
        confirmations = confirm_alarms(app, stream_frames(spark, data_dir))
    return confirmations.read()
