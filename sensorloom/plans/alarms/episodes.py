"""Alarm episodes per sensor: onset, duration and recovery."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorloom.functions.clock import MINUTE, period_index
from sensorloom.functions.measures import is_alarm, is_finite
from sensorloom.operators.moving import with_rolling_statistics
from sensorloom.operators.ordered import with_running_aggregates, with_previous
from sensorloom.operators.readings import SENSOR_SERIES_BY_HOUR
from sensorloom.operators.runs import as_spans, merge_spans
from sensorloom.operators.skew import lookup_join
from sensorloom.sources.datasets import load_history
from sensorloom.sources.scratch import materialize


def find_episodes(history: DataFrame, max_gap: int = 5 * MINUTE) -> DataFrame:
    """Sessionize alarms into episodes that end at a normal reading or a gap over ``max_gap``.

    ``cleared_ts`` is the time of the sensor's next normal reading, with no time limit. Alarms are
    consecutive if and only if they share it, so later steps only need to process alarm rows.
    """
    next_normal = {"cleared_ts": (F.min, F.when(~is_alarm(), F.col("ts")))}
    alarms = with_running_aggregates(
        history.where(is_finite()), SENSOR_SERIES_BY_HOUR, after=next_normal
    ).where(is_alarm())
    peak = F.struct((-F.col("value")).alias("negated"), "ts")
    episodes = merge_spans(
        as_spans(alarms).withColumn("peak", peak).withColumn("readings", F.lit(1)),
        ["serial_number", "cleared_ts"],
        max_gap,
        F.sum("readings").alias("readings"),
        F.min("peak").alias("peak"),
    )
    return episodes.selectExpr(
        "serial_number",
        "start_ts",
        "end_ts",
        "readings",
        "-peak.negated AS peak_value",
        "peak.ts AS peak_ts",
        "cleared_ts",
    )


def alarm_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return episodes of consecutive alarm readings with start, end, peak and recovery time."""
    return find_episodes(load_history(spark, data_dir))


def get_values_around_onsets(
    history: DataFrame, window_duration: int = 5 * MINUTE
) -> DataFrame:
    """Aggregate the sensor's values within ``window_duration`` before and after each alarm onset.

    An onset is an alarm where the sensor's previous finite reading, if any, was not an alarm.
    """
    reading_cols = ["serial_number", "ts", "value"]
    sensor_key = ["serial_number"]
    is_onset = is_alarm() & ~is_alarm("previous_value").eqNullSafe(True)
    readings = materialize(
        with_previous(
            history.where(is_finite()), SENSOR_SERIES_BY_HOUR, "value"
        ).select(
            *reading_cols,
            is_onset.alias("is_onset"),
            period_index("ts", window_duration).alias("period"),
        )
    )
    periods = readings.where("is_onset").selectExpr(
        "serial_number", "explode(sequence(period - 1, period + 1)) AS period"
    )
    nearby_readings = lookup_join(readings, periods.distinct(), periods.columns)
    with_before_stats = with_rolling_statistics(
        nearby_readings, sensor_key, "before", -window_duration
    )
    with_all_stats = with_rolling_statistics(
        with_before_stats, sensor_key, "after", window_duration
    )
    stat_cols = (
        F.col(f"{side}.{statistic}").alias(f"{name}_{side}")
        for side in ("before", "after")
        for statistic, name in {"count": "readings", "avg": "avg", "max": "max"}.items()
    )
    return with_all_stats.where("is_onset").select(*reading_cols, *stat_cols)


def alarm_lead_up(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return reading statistics for the five minutes before and after each alarm onset."""
    return get_values_around_onsets(load_history(spark, data_dir))
