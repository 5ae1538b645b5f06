"""Detect anomalies that a fixed threshold misses: jumps, local outliers and stuck values."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorloom.functions.clock import MINUTE, SECOND, elapsed_micros
from sensorloom.functions.measures import is_finite
from sensorloom.operators.moving import with_rolling_statistics
from sensorloom.operators.readings import SENSOR_SERIES_BY_HOUR, history_of
from sensorloom.operators.runs import find_runs_by_label
from sensorloom.schemas import ARCHIVE
from sensorloom.sources.datasets import load, load_history


def find_jumps(
    archive: DataFrame, min_delta: float = 20.0, max_gap: int = MINUTE
) -> DataFrame:
    """Find changes above ``min_delta`` between consecutive readings at most ``max_gap`` apart."""
    window = SENSOR_SERIES_BY_HOUR.within_block()
    gap_micros = elapsed_micros(F.lag("ts").over(window), "ts")
    delta = F.col("value") - F.col("previous_value")
    gap_seconds = F.col("pause") / SECOND
    return (
        history_of(archive, overlap=max_gap)
        .where(is_finite())
        .withColumns(
            {"previous_value": F.lag("value").over(window), "pause": gap_micros}
        )
        .where(
            ~F.col("borrowed")
            & (F.col("pause") <= max_gap)
            & (F.abs(delta) > min_delta)
        )
        .select(
            "serial_number",
            "ts",
            "value",
            "previous_value",
            delta.alias("delta"),
            gap_seconds.alias("elapsed_seconds"),
            (delta / gap_seconds).alias("rate_per_second"),
        )
    )


def value_jumps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect rate-of-change alarms: rises or falls of more than 20 within a minute."""
    return find_jumps(load(spark, data_dir, ARCHIVE))


def find_local_outliers(
    archive: DataFrame,
    lookback: int = 10 * MINUTE,
    min_baseline_count: int = 5,
    max_z: float = 4.0,
) -> DataFrame:
    """Find readings whose absolute z-score over the sensor's ``lookback`` exceeds ``max_z``."""
    readings = history_of(archive, overlap=lookback).where(is_finite())
    return (
        with_rolling_statistics(
            readings, SENSOR_SERIES_BY_HOUR.block_key, "baseline", -lookback
        )
        .where("NOT borrowed AND baseline.min < baseline.max")
        .where(F.col("baseline.count") >= min_baseline_count)
        .selectExpr(
            "serial_number",
            "ts",
            "value",
            "baseline.count AS baseline_count",
            "baseline.avg AS baseline_avg",
            "baseline.stddev AS baseline_stddev",
            "try_divide(value - baseline.avg, baseline.stddev) AS z",
        )
        .where(F.abs("z") > max_z)
    )


def rolling_zscore_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect outliers using a rolling z-score over each sensor's preceding ten minutes."""
    return find_local_outliers(load(spark, data_dir, ARCHIVE))


def find_stuck_runs(history: DataFrame, min_readings: int = 6) -> DataFrame:
    """Find runs of at least ``min_readings`` consecutive identical finite values."""
    runs = find_runs_by_label(history.where(is_finite()), "value").where(
        F.col("readings") >= min_readings
    )
    return runs.select("serial_number", "start_ts", "end_ts", "readings", "value")


def stuck_sensor_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods in which a sensor was stuck reporting the same value."""
    return find_stuck_runs(load_history(spark, data_dir))
