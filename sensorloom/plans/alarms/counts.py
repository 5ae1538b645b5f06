"""Alarm events, alarm counts and backtests of alternative thresholds."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorloom.functions.clock import minute_label, utc_day
from sensorloom.functions.measures import is_alarm, is_finite
from sensorloom.operators.keyed import top_n_per_key
from sensorloom.operators.ordered import with_running_aggregates
from sensorloom.operators.readings import SENSOR_SERIES_BY_HOUR, distinct_messages
from sensorloom.schemas import ARCHIVE, MEASURES, META, READING_COLUMNS
from sensorloom.sources.datasets import load, load_history
from sensorloom.sources.scratch import materialize


def alarm_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all alarm messages in the archive, including readings resent under a new ``seq``."""
    alarms = load(spark, data_dir, ARCHIVE).where(is_alarm())
    messages = distinct_messages(alarms, "edge_id", "serial_number", "ts", *MEASURES)
    return messages.withColumn("time_bucket", minute_label("ts")).select(
        "seq", *READING_COLUMNS
    )


def rank_by_alarms(history: DataFrame, meta: DataFrame, top_n: int = 3) -> DataFrame:
    """Return each hive's ``top_n`` sensors by alarm count, with their share of the hive total."""
    sensor_counts = materialize(
        history.where(is_alarm())
        .groupBy("serial_number")
        .agg(
            F.count("*").alias("alarms"),
            F.count_distinct(utc_day("ts")).alias("alarm_days"),
        )
        .join(meta.where(F.isnotnull("hive_num")), "serial_number")
        .select("hive_num", "serial_number", "alarms", "alarm_days")
    )
    hive_totals = sensor_counts.groupBy("hive_num").agg(
        F.sum("alarms").alias("hive_alarms")
    )
    rank_order = [F.desc("alarms"), "serial_number"]
    top_sensors = top_n_per_key(
        sensor_counts, ["hive_num"], rank_order, top_n, "alarm_rank"
    )
    return top_sensors.join(hive_totals, "hive_num").selectExpr(
        "hive_num",
        "alarm_rank",
        "serial_number",
        "alarms",
        "alarm_days",
        "alarms / hive_alarms AS hive_share",
    )


def top_alarm_sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three sensors with the most alarms in each hive, as maintenance candidates."""
    return rank_by_alarms(load_history(spark, data_dir), load(spark, data_dir, META))


def backtest_thresholds(history: DataFrame, thresholds: Sequence[int]) -> DataFrame:
    """Count the alarms, alarming sensors and onsets that each threshold would produce per measure.

    An onset is an alarm where the sensor's previous finite reading, if any, was not an alarm.
    """
    threshold = F.explode(F.lit(list(thresholds))).alias("threshold")
    last_finite = {
        f"last_{name}": (F.max, F.when(is_finite(name), F.struct("ts", name)))
        for name in MEASURES
    }
    stack_args = ", ".join(f"'{name}', {name}, last_{name}.{name}" for name in MEASURES)
    counts = (
        with_running_aggregates(history, SENSOR_SERIES_BY_HOUR, before=last_finite)
        .selectExpr(
            "serial_number",
            f"stack(2, {stack_args}) AS (measure, level, previous_level)",
        )
        .where(is_finite("level"))
        .select("*", threshold)
        .where("level > threshold")
        .groupBy("measure", "threshold")
        .agg(
            F.count("*").alias("alarms"),
            F.count_distinct("serial_number").alias("sensors"),
            F.expr(
                "count_if(previous_level IS NULL OR previous_level <= threshold) AS onsets"
            ),
        )
    )
    measure = F.explode(F.lit(list(MEASURES))).alias("measure")
    parameter_grid = (
        history.sparkSession.range(1).select(measure).select("*", threshold)
    )
    return parameter_grid.join(counts, ["measure", "threshold"], "left").fillna(0)


def threshold_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest thresholds from 51 to 201 in steps of 10 against the history of both measures."""
    return backtest_thresholds(load_history(spark, data_dir), range(51, 202, 10))
