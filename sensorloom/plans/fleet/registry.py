"""Sensor registry quality checks, reconciliation with message traffic and historical lookups."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorloom.functions.geo import parse_coordinate
from sensorloom.operators.asof import as_of_join
from sensorloom.operators.readings import distinct_messages, is_valid
from sensorloom.operators.skew import skew_join
from sensorloom.schemas import ARCHIVE, META, META_LINES
from sensorloom.sources.datasets import load


def audit_registry(meta: DataFrame) -> DataFrame:
    """Return one row per sensor and failed registry check. Null dates are not flagged."""
    lat = parse_coordinate("latitude", 90)
    lon = parse_coordinate("longitude", 180)
    checks = {
        "no_placement": F.expr("hive_num IS NULL OR floor IS NULL OR wing IS NULL"),
        "no_type": F.expr("sensor_type IS NULL OR sensor_type = ''"),
        "bad_coordinates": lat.isNull() | lon.isNull(),
        "zero_coordinates": (lat == 0) & (lon == 0),
        "lat_long_mismatch": F.expr("lat_long != concat(latitude, ',', longitude)"),
        "made_after_deploy": F.expr("manuf_date > deploy_date"),
        "maintained_before_deploy": F.expr("main_date < deploy_date"),
    }
    return meta.select(
        "serial_number", _explode_matching_labels(checks).alias("problem")
    )


def meta_quality_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find registry entries with missing placement, invalid coordinates or out-of-order dates."""
    return audit_registry(load(spark, data_dir, META))


def find_mismatches(archive: DataFrame, meta: DataFrame) -> DataFrame:
    """Return one row per sensor and finding, with the count and time range of affected messages."""
    deployments = meta.select("serial_number", "deploy_date")
    messages = archive.where(is_valid()).select("seq", "serial_number", "ts")
    with_deploy_date = skew_join(messages, deployments, META.key, "left")
    pre_deploy_ts = F.when(F.col("ts") < F.col("deploy_date"), F.col("ts"))
    message_stats = (
        distinct_messages(with_deploy_date, "serial_number", "ts", "deploy_date")
        .groupBy("serial_number")
        .agg(
            _count_and_time_range(F.col("ts")).alias("every"),
            _count_and_time_range(pre_deploy_ts).alias("early"),
        )
    )
    checks = {
        "unknown": F.expr("registered IS NULL"),
        "never_reported": F.expr("every IS NULL AND retired IS NOT TRUE"),
        "retired_reporting": F.expr("every IS NOT NULL AND retired"),
        "before_deploy": F.expr("early.messages > 0"),
    }
    return (
        message_stats.join(
            meta.withColumn("registered", F.lit(True)), "serial_number", "full"
        )
        .withColumn("finding", _explode_matching_labels(checks))
        .withColumn("concerned", F.expr("if(finding = 'before_deploy', early, every)"))
        .select("serial_number", "finding", "concerned.*")
        .fillna({"messages": 0})
    )


def registry_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sensors that are unregistered, never report, or report while retired or undeployed."""
    return find_mismatches(load(spark, data_dir, ARCHIVE), load(spark, data_dir, META))


def _explode_matching_labels(conditions: dict[str, Column]) -> Column:
    labels = (F.when(condition, label) for label, condition in conditions.items())
    return F.explode(F.array_compact(F.array(*labels)))


def _count_and_time_range(ts: Column) -> Column:
    return F.struct(
        F.count(ts).alias("messages"),
        F.min(ts).alias("first_ts"),
        F.max(ts).alias("last_ts"),
    )
