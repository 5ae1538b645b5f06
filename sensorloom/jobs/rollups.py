"""Aggregate tables retained beyond the raw readings: counts, rollups, sketches, compressed history."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from sensorloom.functions.clock import (
    DAY,
    HOUR,
    MINUTE,
    minute_label,
    period_index,
    period_start,
)
from sensorloom.functions.measures import is_finite
from sensorloom.operators.deadband import compress
from sensorloom.operators.ordered import SeriesSpec, with_trailing_window
from sensorloom.operators.readings import (
    distinct_messages,
    partition_history_by_sensor,
    is_valid,
)
from sensorloom.schemas import (
    ARCHIVE,
    DOUBLE,
    INGEST_COUNT,
    LONG,
    MEASURES,
    STRING,
    SUMMARY,
    TIMESTAMP,
    TableSpec,
)
from sensorloom.sources.datasets import get_dataset_path, read_parquet
from sensorloom.sources.tables import KeyedTable, open_table

# Length of the minute label prefix that identifies a period at each grain.
GRAIN_DIGITS = {"hour": 10, "day": 8}

HOURLY_SUMMARY = TableSpec(
    "hourly_summary",
    {
        "serial_number": STRING,
        "grain": STRING,
        "period": STRING,
        "minutes": LONG,
        "row_count": LONG,
        "min_depth": DOUBLE,
        "max_depth": DOUBLE,
        "sum_depth": DOUBLE,
        "min_value": DOUBLE,
        "max_value": DOUBLE,
        "sum_value": DOUBLE,
        "avg_value": DOUBLE,
        "stddev_value": DOUBLE,
    },
    key=("serial_number", "period"),
    by_day="period",
)

DAILY_SUMMARY = replace(HOURLY_SUMMARY, name="daily_summary")

SENSOR_SKETCHES = TableSpec(
    "sensor_sketches",
    {"hour": STRING, "archive_rows": LONG, "sketch": BinaryType()},
    key=("hour",),
)

COMPRESSED_HISTORY = TableSpec(
    "compressed_history",
    {"serial_number": STRING, "ts": TIMESTAMP, "value": DOUBLE, "represents": LONG},
    key=("serial_number", "ts"),
)

# 2^14 registers give a standard error of 0.8% in 8 kB.
_SKETCH_BITS = 14


def count_messages_per_minute(messages: DataFrame, periods: int = 5) -> DataFrame:
    """Count fleet-wide messages per minute, with a moving average over the last ``periods`` rows.

    The fleet is a single series, so it is partitioned by day and only the rows at day boundaries
    are processed in a single task.
    """
    counts = messages.groupBy(period_start("ts", MINUTE).alias("ts")).count()
    return with_trailing_window(
        counts.withColumns({"pk": F.lit(0), "day": period_index("ts", DAY)}),
        SeriesSpec(("pk",), "ts", "day"),
        periods - 1,
        lambda window: {
            "count_ma": F.avg("count").over(window.rowsBetween(1 - periods, 0))
        },
    ).drop("day")


def count_ingest(
    spark: SparkSession, archive: str, counts: str, periods: int = 5
) -> None:
    """Upsert the archive's messages per minute, and their moving average, into the count table."""
    messages = distinct_messages(read_parquet(spark, archive, ARCHIVE), "ts")
    open_table(spark, counts, INGEST_COUNT).upsert(
        count_messages_per_minute(messages, periods)
    )


def ingest_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of readings per minute, with a five-row moving average."""
    counts = KeyedTable.temporary(spark, INGEST_COUNT)
    count_ingest(spark, get_dataset_path(data_dir, ARCHIVE), counts.location)
    return counts.read()


def roll_up(summary: DataFrame, grain: str) -> DataFrame:
    """Aggregate minute summaries by sensor and ``hour`` or ``day``.

    The standard deviation is pooled around the period mean to avoid catastrophic cancellation in
    the sums of squares. The window for that mean holds at most 1,440 rows, one per minute of a day.
    """
    period_window = Window.partitionBy("serial_number", "period")
    has_values = F.isnotnull("avg_value") & (F.col("row_count") > 0)
    weight = F.col("weight")
    avg = F.col("avg_value")
    mean = F.col("mean")
    squared_deviations = (weight - 1) * F.zeroifnull("stddev_value") ** 2 + weight * (
        avg - mean
    ) ** 2
    measure_aggs = (
        F.call_function(statistic, f"{statistic}_{measure}").alias(
            f"{statistic}_{measure}"
        )
        for measure in MEASURES
        for statistic in ("min", "max", "sum")
    )
    return (
        summary.withColumn("period", F.substring("time_bucket", 1, GRAIN_DIGITS[grain]))
        .withColumn("weight", F.when(has_values, F.col("row_count")))
        .withColumn(
            "mean",
            F.sum(weight * avg).over(period_window) / F.sum(weight).over(period_window),
        )
        .groupBy("serial_number", "period")
        .agg(
            F.lit(grain).alias("grain"),
            F.count("*").alias("minutes"),
            F.sum("row_count").alias("row_count"),
            *measure_aggs,
            F.max(mean).alias("avg_value"),
            F.sqrt(F.try_divide(F.sum(squared_deviations), F.sum(weight) - 1)).alias(
                "stddev_value"
            ),
        )
    )


def roll_up_summary(spark: SparkSession, summary: str, hourly: str, daily: str) -> None:
    """Roll up the stored minute summaries and upsert them into the hourly and daily tables."""
    minute_summary = open_table(spark, summary, SUMMARY).read_checked()
    open_table(spark, hourly, HOURLY_SUMMARY).upsert(roll_up(minute_summary, "hour"))
    open_table(spark, daily, DAILY_SUMMARY).upsert(roll_up(minute_summary, "day"))


def summary_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the union of the hourly and daily rollups, distinguished by ``grain``."""
    hourly, daily = (
        KeyedTable.temporary(spark, spec) for spec in (HOURLY_SUMMARY, DAILY_SUMMARY)
    )
    roll_up_summary(
        spark, get_dataset_path(data_dir, SUMMARY), hourly.location, daily.location
    )
    return hourly.read().unionByName(daily.read())


def sketch_sensors(spark: SparkSession, archive: str, sketches: str) -> None:
    """Store a HyperLogLog sketch of the sensors that reported in each hour of arrival."""
    hourly_sketches = (
        read_parquet(spark, archive, ARCHIVE)
        .where(is_valid())
        .groupBy(period_start("written_at", HOUR).alias("hour"))
        .agg(
            F.count("*").alias("archive_rows"),
            F.hll_sketch_agg("serial_number", _SKETCH_BITS).alias("sketch"),
        )
        .withColumn("hour", F.substring(minute_label("hour"), 1, GRAIN_DIGITS["hour"]))
    )
    KeyedTable(spark, sketches, SENSOR_SKETCHES).upsert(hourly_sketches)


def estimate_distinct_sensors(sketches: DataFrame) -> DataFrame:
    """Estimate distinct sensors per hour, per day and overall by merging the hourly sketches."""
    periods_expr = (
        "stack(3, 'hour', hour, 'day', left(hour, 8), 'all', 'all') AS (grain, period)"
    )
    return (
        sketches.selectExpr(periods_expr, "archive_rows", "sketch")
        .groupBy("grain", "period")
        .agg(
            F.sum("archive_rows").alias("archive_rows"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("sensors"),
        )
    )


def approx_active_sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate number of active sensors per hour, per day and overall."""
    sketches = KeyedTable.temporary(spark, SENSOR_SKETCHES)
    sketch_sensors(spark, get_dataset_path(data_dir, ARCHIVE), sketches.location)
    return estimate_distinct_sensors(sketches.read())


def compress_history(
    spark: SparkSession,
    archive: str,
    target: str,
    band: float = 2.0,
    heartbeat_minutes: int = 10,
) -> None:
    """Store only the readings that change by more than ``band``, plus periodic heartbeats."""
    readings = partition_history_by_sensor(read_parquet(spark, archive, ARCHIVE)).where(
        is_finite()
    )
    compressed = compress(readings, band, heartbeat_minutes * MINUTE)
    KeyedTable(spark, target, COMPRESSED_HISTORY).replace(compressed)


def deadband_compression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return history compressed for long-term storage, with the reading count each row represents."""
    target = KeyedTable.temporary(spark, COMPRESSED_HISTORY)
    compress_history(spark, get_dataset_path(data_dir, ARCHIVE), target.location)
    return target.read()
