"""Downsample, resample, time-weight and smooth irregular readings for charting."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorloom.functions.clock import HOUR, MILLISECOND, MINUTE, floor_div
from sensorloom.functions.measures import is_alarm, is_finite
from sensorloom.operators.moving import with_smoothing
from sensorloom.operators.readings import (
    SENSOR_SERIES_BY_HOUR,
    partition_history_by_sensor,
    history_of,
)
from sensorloom.schemas import ARCHIVE
from sensorloom.sources.datasets import load, load_history


def downsample(history: DataFrame) -> DataFrame:
    """Return the first, last, min and max points per sensor and hour; ties use the earliest."""
    min_point = F.min(F.struct("value", "ts"))
    max_point = F.min(F.struct(-F.col("value"), "ts"))
    return (
        history.where(is_finite())
        .groupBy("serial_number", "hour")
        .agg(
            F.timestamp_micros(F.col("hour") * HOUR).alias("hour_start"),
            F.count("*").alias("readings"),
            F.min("ts").alias("first_ts"),
            F.min_by("value", "ts").alias("first_value"),
            F.max("ts").alias("last_ts"),
            F.max_by("value", "ts").alias("last_value"),
            min_point["ts"].alias("min_ts"),
            F.min("value").alias("min_value"),
            max_point["ts"].alias("max_ts"),
            F.max("value").alias("max_value"),
        )
        .drop("hour")
    )


def chart_downsample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downsample each series to four points per hour, preserving peaks for charts."""
    return downsample(load_history(spark, data_dir))


def resample(
    archive: DataFrame, step: int = MINUTE, max_gap: int = 10 * MINUTE
) -> DataFrame:
    """Resample to multiples of ``step``, linearly interpolating gaps of at most ``max_gap``.

    Each reading generates the grid points in the interval (previous timestamp, own timestamp].
    """
    ts_micros = F.unix_micros("ts")
    window = SENSOR_SERIES_BY_HOUR.within_block()
    prev_micros, prev_value, value, grid_micros = map(
        F.col, ("before", "earlier", "value", "point")
    )
    first_index = (
        floor_div(
            F.when(ts_micros - prev_micros <= max_gap, prev_micros).otherwise(
                ts_micros - 1
            ),
            step,
        )
        + 1
    )
    interpolated_value = prev_value + (value - prev_value) * (
        grid_micros - prev_micros
    ) / (ts_micros - prev_micros)
    return (
        history_of(archive, overlap=max_gap)
        .where(is_finite())
        .withColumns(
            {
                "before": F.lag(ts_micros).over(window),
                "earlier": F.lag(value).over(window),
            }
        )
        .where(~F.col("borrowed") & (first_index * step <= ts_micros))
        .withColumn(
            "point", F.explode(F.sequence(first_index * step, ts_micros, F.lit(step)))
        )
        .select(
            "serial_number",
            F.timestamp_micros(grid_micros).alias("grid_ts"),
            F.when(grid_micros == ts_micros, value)
            .otherwise(interpolated_value)
            .alias("value"),
            (grid_micros != ts_micros).alias("interpolated"),
        )
    )


def resample_interpolate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample readings to a one-minute grid, linearly interpolating gaps of up to ten minutes."""
    return resample(load(spark, data_dir, ARCHIVE))


def compute_time_weighted_stats(
    archive: DataFrame, max_hold: int = MINUTE
) -> DataFrame:
    """Compute hourly time-weighted mean and time in alarm, forward-filling up to ``max_hold``.

    Each hour includes the earlier readings that can carry into it, so it is computed independently.
    """
    ts_micros = F.unix_micros("ts")
    hour_start = F.col("hour") * HOUR
    next_micros = F.lead(ts_micros).over(SENSOR_SERIES_BY_HOUR.within_block())
    duration_micros = F.least(
        next_micros, ts_micros + max_hold, hour_start + HOUR
    ) - F.greatest(ts_micros, hour_start)
    duration_ms = F.col("held_ms")
    return (
        history_of(archive, overlap=max_hold)
        .where(is_finite())
        .withColumn("held_ms", (duration_micros / MILLISECOND).cast("long"))
        .where(duration_ms > 0)
        .groupBy("serial_number", "hour")
        .agg(
            F.timestamp_micros(hour_start).alias("hour_start"),
            F.sum(duration_ms).alias("covered_ms"),
            F.sum(F.when(is_alarm(), duration_ms).otherwise(0)).alias("alarm_ms"),
            (F.sum(duration_ms * F.col("value")) / F.sum(duration_ms)).alias(
                "weighted_avg"
            ),
        )
        .drop("hour")
    )


def time_weighted_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly means and time in alarm, time-weighted to account for irregular reporting."""
    return compute_time_weighted_stats(load(spark, data_dir, ARCHIVE))


def smoothed_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each finite reading with its six-point and exponentially weighted moving averages."""
    history = partition_history_by_sensor(load(spark, data_dir, ARCHIVE))
    readings = history.where(is_finite()).select("serial_number", "hour", "ts", "value")
    smoothed = with_smoothing(readings, points=6, alpha=0.2)
    return smoothed.select("serial_number", "ts", "value", "moving_avg", "ewma")
