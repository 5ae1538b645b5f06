"""Correlated alarms across sensors: site-wide alarm storms, co-alarm groups and root causes."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sensorloom.functions.clock import MINUTE, period_index
from sensorloom.functions.measures import is_alarm, is_finite
from sensorloom.functions.text import normalize_label
from sensorloom.operators.coincidence import link_sensors
from sensorloom.operators.readings import group_by_slot
from sensorloom.operators.skew import lookup_join
from sensorloom.schemas import META
from sensorloom.sources.datasets import load, load_history
from sensorloom.sources.scratch import materialize


def find_storms(
    history: DataFrame, meta: DataFrame, min_sensors: int = 3, min_fraction: float = 0.5
) -> DataFrame:
    """Find each hive's ten-minute slots that contain an alarm storm.

    A storm requires alarms from at least ``min_sensors`` sensors and at least ``min_fraction`` of
    the hive's reporting sensors.
    """
    first_alarm = F.min(
        F.when(F.isnotnull("alarm_ts"), F.struct("alarm_ts", "serial_number"))
    )
    num_alarming = F.col("alarming_sensors")
    return (
        group_by_slot(history.where(is_finite()))
        .agg(
            F.min(F.when(is_alarm(), F.col("ts"))).alias("alarm_ts"),
            F.max("value").alias("peak"),
        )
        .join(meta.where(F.isnotnull("hive_num")), "serial_number")
        .groupBy("hive_num", "slot_start")
        .agg(
            F.count("*").alias("reporting_sensors"),
            F.count("alarm_ts").alias("alarming_sensors"),
            first_alarm["alarm_ts"].alias("first_ts"),
            first_alarm["serial_number"].alias("first_serial"),
            F.max("peak").alias("peak_value"),
        )
        .where(
            (num_alarming >= min_sensors)
            & (num_alarming >= min_fraction * F.col("reporting_sensors"))
        )
    )


def alarm_storms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return slots where at least three, and at least half, of a hive's reporting sensors alarm."""
    return find_storms(load_history(spark, data_dir), load(spark, data_dir, META))


def group_co_alarms(history: DataFrame, meta: DataFrame) -> DataFrame:
    """Group each hive's sensors into connected components by alarm co-occurrence.

    Two sensors are linked if they alarm in the same minute in at least two different hours.
    """
    alarm_minutes = (
        history.where(is_alarm())
        .select("serial_number", "hour", period_index("ts", MINUTE).alias("minute"))
        .distinct()
        .join(meta.where(F.isnotnull("hive_num")), "serial_number")
    )
    linked_sensors = link_sensors(alarm_minutes)
    groups = linked_sensors.groupBy("component").agg(
        F.min("serial_number").alias("group_id"), F.count("*").alias("group_size")
    )
    return lookup_join(linked_sensors, groups, ["component"]).select(
        "serial_number", "hive_num", "links", "group_id", "group_size"
    )


def co_alarm_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group sensors that repeatedly alarm together, so their notifications can be deduplicated."""
    return group_co_alarms(load_history(spark, data_dir), load(spark, data_dir, META))


def rank_causes(
    history: DataFrame,
    meta: DataFrame,
    affected_fraction: float = 0.6,
    prior_odds: float = 0.05,
) -> DataFrame:
    """Rank four candidate root causes for each burst (a sensor's alarms in one ten-minute slot).

    The evidence is whether the sensor's peers alarmed in that slot. Peers are the other sensors on
    its gateway, in its hive, or from its vendor across the fleet. The model assumes that a shared
    cause makes ``affected_fraction`` of those peers alarm on top of the fleet's baseline rate,
    while a sensor fault leaves them at the baseline. Bayes' rule gives posterior probabilities
    that sum to 1, using ``prior_odds`` for each shared cause relative to a sensor fault. A cause
    is omitted if the sensor's gateway, hive or vendor is missing from the frames or the registry.
    """
    burst_key = ["serial_number", "slot_start"]
    peer_group_key = ["cause", "suspect", "slot_start"]
    slots = materialize(
        group_by_slot(history.where(is_finite()))
        .agg(
            F.count_if(is_alarm()).alias("alarms"),
            F.max_by("edge_id", "ts").alias("edge_id"),
        )
        .join(meta, "serial_number", "left")
        .select(
            *burst_key,
            "alarms",
            F.nullif("edge_id", F.lit("")).alias("gateway"),
            F.col("hive_num").cast("string").alias("site"),
            normalize_label("vendor").alias("vendor"),
        )
    )
    baseline_rate = slots.agg(
        F.expr("(count_if(alarms > 0) + 1) / (count(*) + 2)")
    ).first()[0]
    shared_causes = slots.unpivot(
        [*burst_key, "alarms"], ["gateway", "site", "vendor"], "cause", "suspect"
    )
    peer_counts = shared_causes.groupBy(peer_group_key).agg(
        F.expr("count(*) - 1 AS peers"),
        F.expr("count_if(alarms > 0) - 1 AS alarming_peers"),
    )
    log_odds = (
        F.col("alarming_peers")
        * math.log(1 + affected_fraction * (1 - baseline_rate) / baseline_rate)
        + F.expr("peers - alarming_peers") * math.log(1 - affected_fraction)
        + math.log(prior_odds)
    )
    sensor_causes = slots.selectExpr(
        *burst_key,
        "alarms",
        "'sensor' AS cause",
        "serial_number AS suspect",
        "0D AS log_odds",
    )
    causes = (
        lookup_join(
            shared_causes, peer_counts.where("alarming_peers >= 0"), peer_group_key
        )
        .withColumn("log_odds", log_odds)
        .unionByName(sensor_causes, allowMissingColumns=True)
        .where("alarms > 0")
    )
    burst_window = Window.partitionBy(burst_key)
    odds = F.exp(F.col("log_odds") - F.max("log_odds").over(burst_window))
    return causes.withColumn("odds", odds).select(
        *burst_key,
        "alarms",
        F.row_number()
        .over(burst_window.orderBy(F.desc("log_odds"), "cause"))
        .alias("cause_rank"),
        "cause",
        "suspect",
        "peers",
        "alarming_peers",
        (F.col("odds") / F.sum("odds").over(burst_window)).alias("probability"),
    )


def alarm_root_cause(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the likely root causes of each alarm burst: sensor, gateway, vendor or site."""
    return rank_causes(load_history(spark, data_dir), load(spark, data_dir, META))
