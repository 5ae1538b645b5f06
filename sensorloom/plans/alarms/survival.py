"""Survival analysis of the time from a sensor's recovery to its next alarm."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sensorloom.functions.clock import HOUR, elapsed_micros, floor_div
from sensorloom.functions.measures import is_alarm, is_finite
from sensorloom.functions.text import normalize_label
from sensorloom.operators.ordered import with_running_aggregates, with_previous
from sensorloom.operators.readings import SENSOR_SERIES_BY_HOUR
from sensorloom.operators.skew import skew_join
from sensorloom.schemas import META
from sensorloom.sources.datasets import load, load_history
from sensorloom.sources.scratch import materialize


def find_alarm_free_intervals(history: DataFrame) -> DataFrame:
    """Return one row per recovery with the ``hours`` until the next alarm, rounded up.

    If no alarm follows, ``relapsed`` is false and the interval is censored at the last reading.
    """
    readings = materialize(
        history.select("serial_number", "hour", "ts", is_alarm().alias("alarm"))
    )
    with_next_alarm = with_running_aggregates(
        readings,
        SENSOR_SERIES_BY_HOUR,
        after={"next_alarm": (F.min, F.when(F.col("alarm"), F.col("ts")))},
        whole={"last_ts": (F.max, "ts")},
    )
    duration = elapsed_micros("ts", F.coalesce("next_alarm", "last_ts"))
    recoveries = with_previous(with_next_alarm, SENSOR_SERIES_BY_HOUR, "alarm").where(
        "previous_alarm AND NOT alarm"
    )
    return recoveries.select(
        "serial_number",
        floor_div(duration + HOUR - 1, HOUR).alias("hours"),
        F.isnotnull("next_alarm").alias("relapsed"),
    )


def estimate_survival_by_vendor(intervals: DataFrame, meta: DataFrame) -> DataFrame:
    """Estimate each vendor's Kaplan-Meier curve. The windows process only one row per duration."""
    vendor = F.coalesce(normalize_label("vendor"), F.lit("unknown")).alias("vendor")
    duration_window = Window.partitionBy("vendor").orderBy("hours")
    at_risk = F.sum(F.expr("relapses + censored")).over(
        duration_window.orderBy(F.desc("hours"))
    )
    return (
        skew_join(intervals, meta.select("serial_number", vendor), META.key)
        .groupBy("vendor", "hours")
        .agg(
            F.expr("count_if(relapsed) AS relapses"),
            F.expr("count_if(NOT relapsed) AS censored"),
        )
        .select("vendor", "hours", at_risk.alias("at_risk"), "relapses", "censored")
        .withColumn(
            "survival",
            F.product(F.expr("1 - relapses / at_risk")).over(duration_window),
        )
    )


def alarm_free_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the fraction of sensors that stay alarm-free, by vendor and hours since recovery."""
    within_clock_tolerance = F.abs(elapsed_micros("ts", "written_at")) <= 72 * HOUR
    intervals = find_alarm_free_intervals(
        load_history(spark, data_dir).where(is_finite() & within_clock_tolerance)
    )
    return estimate_survival_by_vendor(intervals, load(spark, data_dir, META))
