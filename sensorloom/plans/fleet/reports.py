"""Aggregate reports by sensor, location, vendor and sensor type."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorloom.functions.measures import finite_or_null, is_alarm, is_finite
from sensorloom.functions.text import normalize_label
from sensorloom.operators.frames import valid_readings
from sensorloom.operators.summaries import enrich, summarize
from sensorloom.schemas import FRAMES, FULL_SUMMARY, META
from sensorloom.sources.datasets import load, load_history


def frames_full_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize raw frames per registered sensor and minute, without persisting anything."""
    summary = summarize(valid_readings(load(spark, data_dir, FRAMES)))
    return enrich(summary, load(spark, data_dir, META))


def rollup_by_location(full_summary: DataFrame) -> DataFrame:
    """Roll up daily totals by fleet, hive, floor and wing. Null locations form their own groups."""
    location_cols = ["hive_num", "floor", "wing"]
    level = (
        F.when(F.grouping("hive_num") == 1, "fleet")
        .when(F.grouping("floor") == 1, "hive")
        .when(F.grouping("wing") == 1, "floor")
        .otherwise("wing")
    )
    # Pre-aggregate by sensor and day so the four grouping sets do not replicate every minute row.
    sensor_days = full_summary.groupBy(
        F.substring("time_bucket", 1, 8).alias("day"), *location_cols, "serial_number"
    ).agg(
        F.sum(F.zeroifnull("row_count")).alias("readings"),
        F.count_if(is_alarm("max_value")).alias("alarm_minutes"),
        F.max(finite_or_null("max_value")).alias("max_value"),
    )
    grouping_sets = [
        ["day", *location_cols[:depth]] for depth in range(len(location_cols) + 1)
    ]
    return (
        sensor_days.groupingSets(grouping_sets, "day", *location_cols)
        .agg(
            level.alias("level"),
            F.count_distinct("serial_number").alias("sensors"),
            F.sum("readings").alias("readings"),
            F.sum("alarm_minutes").alias("alarm_minutes"),
            F.max("max_value").alias("max_value"),
        )
        .select(
            "day",
            "level",
            *location_cols,
            "sensors",
            "readings",
            "alarm_minutes",
            "max_value",
        )
    )


def site_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily totals for drilling down from the whole fleet to hive, floor and wing."""
    return rollup_by_location(load(spark, data_dir, FULL_SUMMARY))


def compare_vendors_and_types(history: DataFrame, meta: DataFrame) -> DataFrame:
    """Count alarms and missing values by vendor, by sensor type, by both and overall."""
    dimensions = ("vendor", "sensor_type")
    sensor_counts = history.groupBy("serial_number").agg(
        F.count("*").alias("readings"),
        (F.count("*") - F.count(finite_or_null())).alias("missing"),
        F.count_if(is_finite() & is_alarm()).alias("alarms"),
    )
    aggregates = {
        "sensors": F.count("*"),
        **{
            name: F.zeroifnull(F.sum(name))
            for name in ("readings", "missing", "alarms")
        },
        "alarming_sensors": F.count_if(F.col("alarms") > 0),
        "alarm_rate": F.sum("alarms") / F.sum("readings"),
    }
    level = F.get(
        F.lit(["vendor_type", "vendor", "type", "all"]), F.grouping_id().cast("int")
    )
    return (
        meta.withColumns(
            {
                name: F.coalesce(normalize_label(name), F.lit("unknown"))
                for name in dimensions
            }
        )
        .join(sensor_counts, "serial_number", "left")
        .cube(*dimensions)
        .agg(
            level.alias("level"),
            *(aggregate.alias(name) for name, aggregate in aggregates.items()),
        )
        .select("level", *dimensions, *aggregates)
    )


def vendor_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare vendors and sensor types by frequency of alarms and missing values."""
    return compare_vendors_and_types(
        load_history(spark, data_dir), load(spark, data_dir, META)
    )
