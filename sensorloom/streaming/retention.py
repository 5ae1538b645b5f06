"""A streaming detail table, backfilled from the archive, with TTL enforced at read time."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorloom.functions.clock import HOUR, minute_label, shifted
from sensorloom.jobs.archive import expire_detail, expiry_time
from sensorloom.operators.frames import decode
from sensorloom.operators.readings import (
    partition_history_by_sensor,
    compute_timestamp_literal,
    normalize_readings,
)
from sensorloom.schemas import ARCHIVE, DETAIL, FRAMES
from sensorloom.sources.datasets import (
    load,
    get_dataset_path,
    read_parquet,
    stream_frames,
)
from sensorloom.sources.scratch import materialize
from sensorloom.sources.tables import KeyedTable
from sensorloom.streaming.app import StreamApp


def continue_detail(app: StreamApp, frames: DataFrame, archive: str) -> KeyedTable:
    """Backfill the detail table from the archive once, then upsert the stream into it.

    Archived rows are stored with a null ``seq`` so that streamed frames always take precedence.
    """
    detail = app.table(DETAIL)
    if not detail.is_written():
        history = partition_history_by_sensor(read_parquet(app.spark, archive, ARCHIVE))
        backfill_cols = {
            "time_bucket": minute_label("ts"),
            "seq": F.lit(None).cast("long"),
        }
        detail.replace(history.withColumns(backfill_cols))
    return app.upsert(detail, normalize_readings(decode(frames)))


def live_rows(detail: KeyedTable, as_of: Column) -> DataFrame:
    """Summarize each sensor's unexpired rows at the ``as_of`` timestamp."""
    return (
        detail.read(now=as_of)
        .groupBy(as_of.alias("read_at"), "serial_number")
        .agg(
            F.count("*").alias("live_rows"),
            F.min("ts").alias("oldest_ts"),
            F.max("ts").alias("newest_ts"),
            F.min(expiry_time()).alias("next_expiry"),
        )
    )


def stream_detail_expiry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the unexpired detail rows at the end of the stream, and 1, 3 and 6 days later."""
    with StreamApp.temporary(spark) as app:
        frames = stream_frames(spark, data_dir)
        detail = continue_detail(app, frames, get_dataset_path(data_dir, ARCHIVE))
    archived = load(spark, data_dir, ARCHIVE)
    streamed = load(spark, data_dir, FRAMES)
    write_times = archived.select("written_at").union(streamed.select("broker_ts"))
    end_ts = compute_timestamp_literal(write_times, F.max("written_at"))
    summaries = (
        live_rows(detail, shifted(end_ts, hours * HOUR)) for hours in (0, 24, 72, 144)
    )
    result = materialize(reduce(DataFrame.union, summaries))
    expire_detail(spark, detail.location, end_ts, confirm=True)
    return result
