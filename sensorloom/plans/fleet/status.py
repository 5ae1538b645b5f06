"""Current status and availability of each sensor."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorloom.functions.arrival import arrival
from sensorloom.functions.clock import (
    DAY,
    MINUTE,
    elapsed_micros,
    period_start,
    utc_day,
)
from sensorloom.functions.measures import is_alarm
from sensorloom.operators.keyed import top_n_per_key
from sensorloom.operators.readings import get_latest_write_time, is_valid
from sensorloom.operators.skew import lookup_join
from sensorloom.schemas import ARCHIVE, MEASURES, META, SUMMARY
from sensorloom.sources.datasets import load
from sensorloom.sources.scratch import materialize


def get_latest_readings(archive: DataFrame) -> DataFrame:
    """Return each sensor's latest reading by ``ts``, flagged if an older one was written after it.

    Duplicate rows cannot change a maximum, so the archive is not deduplicated first.
    """
    reading = F.struct("seq", "edge_id", "ts", *MEASURES)
    return (
        archive.where(is_valid())
        .groupBy("serial_number")
        .agg(
            F.max_by(reading, F.struct("ts", arrival())).alias("newest"),
            F.max_by("ts", arrival()).alias("last_written_ts"),
        )
        .select("serial_number", "newest.*", "last_written_ts")
        .withColumn("displaced", F.col("last_written_ts") < F.col("ts"))
    )


def latest_by_event_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sensor's latest reading by event time, and the ``ts`` of its last-written one."""
    return get_latest_readings(load(spark, data_dir, ARCHIVE))


def newest_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten latest minute summaries per sensor, ranked newest first."""
    summary = load(spark, data_dir, SUMMARY)
    return top_n_per_key(
        summary, ["serial_number"], [F.desc("time_bucket")], 10, "recency"
    )


def get_sensor_states(
    archive: DataFrame, meta: DataFrame, inactivity_timeout: int = DAY
) -> DataFrame:
    """Return every registered sensor with its last-written reading and alarm, and its status."""
    alarm_order = F.when(is_alarm(), arrival())
    aggregates = {
        "last_ts": F.max_by("ts", arrival()),
        "last_value": F.max_by("value", arrival()),
        "alarm_ts": F.max_by("ts", alarm_order),
        "alarm_value": F.max_by("value", alarm_order),
    }
    latest_by_sensor = (
        archive.where(is_valid())
        .groupBy("serial_number")
        .agg(
            F.max_by("written_at", arrival()).alias("last_written"),
            *(aggregate.alias(name) for name, aggregate in aggregates.items()),
        )
    )
    status = (
        F.when(F.col("retired"), "retired")
        .when(F.isnull("last_ts"), "never_seen")
        .when(
            elapsed_micros("last_written", get_latest_write_time(archive))
            > inactivity_timeout,
            "silent",
        )
        .when(is_alarm("last_value"), "alarm")
        .otherwise("ok")
    )
    return meta.join(latest_by_sensor, "serial_number", "left").select(
        "serial_number",
        "hive_num",
        "floor",
        "wing",
        *aggregates,
        status.alias("status"),
    )


def fleet_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every registered sensor with its location, last reading, last alarm and status."""
    return get_sensor_states(
        load(spark, data_dir, ARCHIVE), load(spark, data_dir, META)
    )


def measure_availability(archive: DataFrame, meta: DataFrame) -> DataFrame:
    """Compute each active sensor's daily reporting minutes as a fraction of its hive's."""
    active_sensors = meta.where("hive_num IS NOT NULL AND retired IS NOT TRUE")
    active_sensors = active_sensors.select("serial_number", "hive_num")
    reporting_minutes = materialize(
        archive.where(F.isnotnull("ts"))
        .select("serial_number", period_start("ts", MINUTE).alias("minute"))
        .distinct()
        .join(active_sensors, "serial_number")
        .withColumn("day", utc_day("minute"))
    )
    hive_counts = reporting_minutes.groupBy("hive_num", "day").agg(
        F.count_distinct("minute").alias("expected")
    )
    sensor_counts = reporting_minutes.groupBy("serial_number", "day").count()
    return (
        lookup_join(active_sensors, hive_counts, ["hive_num"])
        .join(sensor_counts, ["serial_number", "day"], "left")
        .selectExpr(
            "serial_number",
            "day",
            "hive_num",
            "expected AS expected_minutes",
            "zeroifnull(count) AS heard_minutes",
            "zeroifnull(count) / expected AS availability",
        )
    )


def sensor_availability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily availability of each active sensor relative to its hive."""
    return measure_availability(
        load(spark, data_dir, ARCHIVE), load(spark, data_dir, META)
    )
