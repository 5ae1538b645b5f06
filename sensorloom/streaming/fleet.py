"""Incremental updates to the hive dashboard and sensor metadata."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorloom.functions.measures import finite_or_null, is_alarm
from sensorloom.functions.text import normalize_label
from sensorloom.jobs.registry import REJECTED_LINES
from sensorloom.operators.frames import decode
from sensorloom.operators.keyed import keep_latest
from sensorloom.operators.readings import normalize_readings
from sensorloom.operators.skew import lookup_join
from sensorloom.operators.summaries import enrich, entries_for
from sensorloom.schemas import (
    DOUBLE,
    FULL_SUMMARY,
    INT,
    LAST,
    LONG,
    META,
    META_LINES,
    STRING,
    SUMMARY,
    TIMESTAMP,
    TableSpec,
)
from sensorloom.sources.datasets import load, get_dataset_path, stream_frames
from sensorloom.sources.deliveries import accepted, parse_lines
from sensorloom.sources.scratch import materialize
from sensorloom.sources.tables import KeyedTable, open_table
from sensorloom.sources.topics import stream_files
from sensorloom.streaming.app import StreamApp

CURRENT_READINGS = replace(LAST, name="current_readings")

DASHBOARD = TableSpec(
    "hive_dashboard",
    {
        "panel": STRING,
        "hive_num": INT,
        "sensor_type": STRING,
        "sensors": LONG,
        "reporting": LONG,
        "alarming": LONG,
        "avg_value": DOUBLE,
        "max_value": DOUBLE,
        "newest_ts": TIMESTAMP,
    },
    key=("panel",),
)

LATEST_META_LINES = replace(
    META,
    name="winning_lines",
    columns={**META.columns, "line_id": LONG},
    precedence="line_id",
)


def keep_dashboard(app: StreamApp, frames: DataFrame, registry: str) -> KeyedTable:
    """Maintain current metrics for active sensors, grouped by hive and sensor type.

    Superseded readings must drop out of the aggregates, so each batch recomputes affected panels
    from the latest readings. The registry is loaded at startup, which also refreshes all panels.
    """
    latest_readings = app.table(CURRENT_READINGS)
    dashboard = app.table(DASHBOARD)
    active_sensors = materialize(
        open_table(app.spark, registry, META)
        .read_checked()
        .where("retired IS NOT TRUE")
        .withColumn(
            "sensor_type", F.coalesce(normalize_label("sensor_type"), F.lit("unknown"))
        )
        .select("serial_number", "hive_num", "sensor_type")
        .withColumn("panel", F.to_json(F.struct("hive_num", "sensor_type")))
    )

    def build_panels(sensors: DataFrame) -> DataFrame:
        return (
            sensors.join(latest_readings.read(), "serial_number", "left")
            .groupBy("panel", "hive_num", "sensor_type")
            .agg(
                F.count("*").alias("sensors"),
                F.count("ts").alias("reporting"),
                F.count_if(is_alarm()).alias("alarming"),
                F.avg(finite_or_null()).alias("avg_value"),
                F.max(finite_or_null()).alias("max_value"),
                F.max("ts").alias("newest_ts"),
            )
        )

    def refresh_panels(batch: DataFrame, tag: str) -> None:
        latest_readings.upsert(batch, tag)
        affected = entries_for(batch, active_sensors).select("panel").distinct()
        dashboard.upsert(
            build_panels(lookup_join(active_sensors, affected, DASHBOARD.key)), tag
        )

    dashboard.replace(build_panels(active_sensors))
    readings = normalize_readings(decode(frames)).select(*CURRENT_READINGS.columns)
    app.for_each_batch(DASHBOARD.name, readings, refresh_panels)
    return dashboard


def stream_hive_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return reporting and alarming sensor counts and current value statistics by hive and type."""
    with StreamApp.temporary(spark) as app:
        dashboard = keep_dashboard(
            app, stream_frames(spark, data_dir), get_dataset_path(data_dir, META)
        )
    return dashboard.read().drop("panel")


def apply_deliveries(
    spark: SparkSession,
    lines: str,
    summary: str,
    output: str,
    checkpoints: str,
    live: bool = False,
) -> None:
    """Ingest a stream of registry ``lines`` and re-enrich the affected full summary rows.

    The registry, full summary and quarantine tables are stored under ``output``. For each sensor,
    the highest ``line_id`` takes precedence regardless of arrival order. Only rows for sensors in
    the batch are written.
    """
    app = StreamApp(spark, output, checkpoints, live)
    minute_summary = open_table(spark, summary, SUMMARY)
    latest_lines = app.table(LATEST_META_LINES)
    full_summary = app.table(FULL_SUMMARY)

    def process_batch(batch: DataFrame, tag: str) -> None:
        app.table(REJECTED_LINES).upsert(batch.where(F.isnotnull("reason")), tag)
        latest_lines.upsert(accepted(batch), tag)
        updates = entries_for(accepted(batch), latest_lines.read())
        app.table(META).upsert(updates, tag)
        stored, fresh = (
            enrich(df.select(*SUMMARY.columns), updates).withColumn(
                "is_fresh", F.lit(is_fresh)
            )
            for df, is_fresh in (
                (full_summary.read(), False),
                (minute_summary.read_checked(), True),
            )
        )
        full_summary.upsert(
            keep_latest(stored.union(fresh), SUMMARY.key, "is_fresh"), tag
        )

    with app:
        app.for_each_batch(
            META.name,
            parse_lines(stream_files(spark, lines, META_LINES)),
            process_batch,
        )


def stream_registry_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all registry updates into a copy of the full summary and return the result."""
    app = StreamApp.temporary(spark)
    for spec in (META, FULL_SUMMARY):
        app.table(spec).replace(
            load(spark, data_dir, spec).dropDuplicates(list(spec.key))
        )
    input_paths = (get_dataset_path(data_dir, spec) for spec in (META_LINES, SUMMARY))
    apply_deliveries(spark, *input_paths, app.output, app.checkpoints)
    return app.table(FULL_SUMMARY).read()
