"""Per-sensor streaming aggregations: bounded-state, sliding-window, enriched and backfilled."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorloom.functions.clock import MINUTE, elapsed_micros, utc_day
from sensorloom.functions.measures import finite_or_null, is_alarm
from sensorloom.operators.frames import valid_readings
from sensorloom.operators.keyed import keep_latest
from sensorloom.operators.messages import parse_json, to_messages
from sensorloom.operators.readings import distinct_messages
from sensorloom.operators.summaries import enrich, entries_for, pool, summarize
from sensorloom.schemas import (
    ARCHIVE,
    DATE,
    DOUBLE,
    FULL_SUMMARY,
    INT,
    LONG,
    MEASURES,
    META,
    STORED_READING_COLUMNS,
    STRING,
    SUMMARY,
    TIMESTAMP,
    TableSpec,
)
from sensorloom.sources.batches import BATCH
from sensorloom.sources.datasets import get_dataset_path, read_parquet, stream_frames
from sensorloom.sources.scratch import materialize
from sensorloom.sources.tables import KeyedTable, open_table
from sensorloom.sources.topics import SUMMARY_TOPIC, publish, read_published
from sensorloom.streaming.app import StreamApp

TIMELY_SUMMARY = replace(
    SUMMARY,
    name="timely_summary",
    columns={**SUMMARY.columns, **{f"count_{measure}": LONG for measure in MEASURES}},
)
UNTIMELY_READINGS = "untimely_readings"

SLIDING_SUMMARY = TableSpec(
    "sliding_summary",
    {
        "serial_number": STRING,
        "window_start": TIMESTAMP,
        "window_end": TIMESTAMP,
        "row_count": INT,
        "max_depth": DOUBLE,
        "max_value": DOUBLE,
        "avg_value": DOUBLE,
        "stddev_value": DOUBLE,
    },
    key=("serial_number", "window_start"),
    by_day="window_start",
)

DAILY_TOTALS = TableSpec(
    "daily_totals",
    {
        "serial_number": STRING,
        "day": DATE,
        "archived": LONG,
        "streamed": LONG,
        "alarms": LONG,
        "avg_value": DOUBLE,
        "max_value": DOUBLE,
        "value_count": LONG,
        "value_sum": DOUBLE,
    },
    key=("serial_number", "day"),
    by_day="day",
)


def summarize_timely(
    app: StreamApp, frames: DataFrame, tolerance_minutes: int = 10
) -> KeyedTable:
    """Maintain per-minute summaries of finite measures with bounded state.

    Only readings whose ``ts`` is within the tolerance of their arrival time are aggregated; the
    rest go to a side output. The query holds no window state: each batch is merged with the
    matching stored summaries, so a topic partition can lag indefinitely without data loss.
    """
    readings = valid_readings(frames)
    delay = elapsed_micros("ts", "broker_ts")
    is_on_time = F.abs(delay) <= tolerance_minutes * MINUTE
    reason = F.when(delay > 0, "too_late").otherwise("too_early").alias("reason")
    rejected = readings.where(~is_on_time).select(*STORED_READING_COLUMNS, reason)
    app.append(UNTIMELY_READINGS, rejected)

    summary = app.table(TIMELY_SUMMARY)
    count_exprs = [F.count(measure).alias(f"count_{measure}") for measure in MEASURES]

    def merge_batch(batch: DataFrame, tag: str) -> None:
        batch_summary = summarize(batch, further=count_exprs)
        summary.upsert(
            pool(batch_summary.unionByName(_read_matching_rows(summary, batch))), tag
        )

    measures = (finite_or_null(name).alias(name) for name in MEASURES)
    on_time = readings.where(is_on_time).select(*SUMMARY.key, "ts", *measures)
    app.for_each_batch(TIMELY_SUMMARY.name, on_time, merge_batch)
    return summary


def _read_matching_rows(table: KeyedTable, batch: DataFrame) -> DataFrame:
    """Read the stored rows that match the batch's keys, scanning only its day partitions."""
    keys = list(table.spec.key)
    return table.read(table.days_of(batch)).join(
        batch.select(keys).distinct(), keys, "left_semi"
    )


def stream_summary_bounded_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-minute summaries of readings that arrived within ten minutes of event time."""
    with StreamApp.temporary(spark) as app:
        summary = summarize_timely(app, stream_frames(spark, data_dir))
    return summary.read().select(
        *SUMMARY.key, "row_count", "min_value", "max_value", "avg_value"
    )


def summarize_sliding(
    app: StreamApp,
    frames: DataFrame,
    window: str = "5 minutes",
    slide: str = "1 minute",
) -> KeyedTable:
    """Aggregate finite measures over sliding windows. No watermark is set, so late data is kept."""
    window_stats = (
        valid_readings(frames)
        .select(
            "serial_number",
            "ts",
            *(finite_or_null(name).alias(name) for name in MEASURES),
        )
        .groupBy("serial_number", F.window("ts", window, slide))
        .agg(
            F.count("*").cast("int").alias("row_count"),
            F.max("depth").alias("max_depth"),
            F.max("value").alias("max_value"),
            F.avg("value").alias("avg_value"),
            F.stddev("value").alias("stddev_value"),
        )
        .withColumns(
            {"window_start": F.col("window.start"), "window_end": F.col("window.end")}
        )
    )
    return app.upsert(app.table(SLIDING_SUMMARY), window_stats)


def stream_sliding_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-sensor statistics over five-minute windows that slide every minute."""
    with StreamApp.temporary(spark) as app:
        summary = summarize_sliding(app, stream_frames(spark, data_dir))
    return summary.read()


def publish_summaries(
    app: StreamApp, frames: DataFrame, registry: str, topic: str
) -> KeyedTable:
    """Enrich and upsert the per-minute summaries updated by each batch, and publish them as JSON.

    The registry is reloaded for every batch, so updates take effect without a restart.
    """
    full_summary = app.table(FULL_SUMMARY)
    meta = open_table(app.spark, registry, META)

    def upsert_and_publish(batch: DataFrame, tag: str) -> None:
        enriched = materialize(enrich(batch, entries_for(batch, meta.read_checked())))
        full_summary.upsert(enriched, tag)
        publish(to_messages(enriched, "json"), topic, tag)

    app.for_each_batch(
        FULL_SUMMARY.name, summarize(valid_readings(frames)), upsert_and_publish
    )
    return full_summary


def stream_full_summary_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish summaries and return the topic's latest message for each sensor and minute."""
    with StreamApp.temporary(spark) as app:
        topic = app.location(SUMMARY_TOPIC)
        publish_summaries(
            app, stream_frames(spark, data_dir), get_dataset_path(data_dir, META), topic
        )
    messages = parse_json(read_published(spark, topic), FULL_SUMMARY.schema)
    return keep_latest(messages, SUMMARY.key, BATCH).select(
        *SUMMARY.key,
        "row_count",
        "max_value",
        "avg_value",
        "hive_num",
        "floor",
        "wing",
        "sensor_type",
    )


def continue_totals(app: StreamApp, frames: DataFrame, archive: str) -> KeyedTable:
    """Backfill per-sensor daily totals from the archive, then update them from the stream.

    The backfill is the table's first snapshot, so it runs only once. Each batch is committed
    together with its tag, so replays are not double counted.
    """
    totals = app.table(DAILY_TOTALS)
    if not totals.is_written():
        history = read_parquet(app.spark, archive, ARCHIVE)
        deduplicated = distinct_messages(history, "serial_number", "ts", "value")
        totals.replace(_merge_totals(_as_totals(deduplicated, archived=True)))

    def merge_batch(batch: DataFrame, tag: str) -> None:
        stored = _read_matching_rows(totals, batch)
        totals.upsert(_merge_totals(batch.unionByName(stored.drop("avg_value"))), tag)

    app.for_each_batch(
        DAILY_TOTALS.name,
        _as_totals(valid_readings(frames), archived=False),
        merge_batch,
    )
    return totals


def _as_totals(readings: DataFrame, archived: bool) -> DataFrame:
    return readings.select(
        "serial_number",
        utc_day("ts").alias("day"),
        F.lit(int(archived)).alias("archived"),
        F.lit(int(not archived)).alias("streamed"),
        F.when(is_alarm(), 1).otherwise(0).alias("alarms"),
        finite_or_null().alias("max_value"),
        finite_or_null().isNotNull().cast("int").alias("value_count"),
        finite_or_null().alias("value_sum"),
    )


def _merge_totals(totals: DataFrame) -> DataFrame:
    sum_cols = ("archived", "streamed", "alarms", "value_count", "value_sum")
    return (
        totals.groupBy(*DAILY_TOTALS.key)
        .agg(
            F.max("max_value").alias("max_value"),
            *(F.sum(name).alias(name) for name in sum_cols),
        )
        .withColumn("avg_value", F.try_divide("value_sum", "value_count"))
    )


def stream_backfill_cutover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-sensor daily totals across archive and stream, with no gaps or double counting."""
    with StreamApp.temporary(spark) as app:
        frames = stream_frames(spark, data_dir)
        totals = continue_totals(app, frames, get_dataset_path(data_dir, ARCHIVE))
    return totals.read().drop("value_count", "value_sum")
