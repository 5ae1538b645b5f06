"""Track gateway assignments and attribute reporting gaps to the sensor or its gateway."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorloom.functions.clock import HOUR, SECOND, elapsed_micros, period_index
from sensorloom.operators.ordered import (
    SeriesSpec,
    with_running_aggregates,
    with_previous,
)
from sensorloom.operators.readings import SENSOR_SERIES_BY_HOUR
from sensorloom.operators.runs import find_runs_by_label
from sensorloom.operators.skew import skew_join
from sensorloom.sources.datasets import load_history
from sensorloom.sources.scratch import materialize


def find_gateway_runs(history: DataFrame) -> DataFrame:
    """Find each sensor's runs of consecutive readings via one gateway. Gaps do not end a run."""
    return find_runs_by_label(history.where("edge_id != ''"), "edge_id").selectExpr(
        "serial_number",
        "edge_id",
        "start_ts AS first_ts",
        "end_ts AS last_ts",
        "readings",
        "previous AS previous_edge_id",
    )


def gateway_assignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sensor's gateway assignments over time, to identify handovers."""
    return find_gateway_runs(load_history(spark, data_dir))


def find_gaps(history: DataFrame, gap_threshold: int = 30 * SECOND) -> DataFrame:
    """Find gaps in each sensor's readings and count its gateway's readings during each gap.

    The count is the difference between the gateway's running counts at the gap's end and start,
    which avoids a range join between gaps and readings.
    """
    readings = history.select("serial_number", "hour", "ts", "edge_id")
    lagged_readings = materialize(
        with_previous(readings, SENSOR_SERIES_BY_HOUR, "ts", "edge_id")
    )
    gaps = lagged_readings.where(
        elapsed_micros("previous_ts", "ts") > gap_threshold
    ).selectExpr(
        "serial_number",
        "previous_ts AS gap_start",
        "ts AS gap_end",
        "previous_edge_id AS edge_id",
    )
    gateway_counts = (
        lagged_readings.selectExpr("edge_id", "ts", "1 AS readings")
        .union(gaps.selectExpr("edge_id", "gap_end", "0"))
        .where("edge_id != ''")
        .groupBy("edge_id", "ts")
        .agg(F.sum("readings").alias("readings"))
        .withColumn("hour", period_index("ts", HOUR))
    )
    gateway_series = SeriesSpec(("edge_id",), "ts", "hour")
    running_counts = materialize(
        with_running_aggregates(
            gateway_counts, gateway_series, before={"earlier": (F.sum, "readings")}
        )
    )
    start_counts = running_counts.selectExpr(
        "edge_id", "ts AS gap_start", "earlier + readings AS by_start"
    )
    end_counts = running_counts.selectExpr(
        "edge_id", "ts AS gap_end", "earlier AS before_end"
    )
    # A gateway polls all its sensors at the same timestamp, so these join keys are skewed.
    with_start_counts = materialize(
        skew_join(gaps, start_counts, ["edge_id", "gap_start"], "left")
    )
    return skew_join(
        with_start_counts, end_counts, ["edge_id", "gap_end"], "left"
    ).select(
        "serial_number",
        "gap_start",
        "gap_end",
        (elapsed_micros("gap_start", "gap_end") / SECOND).alias("gap_seconds"),
        "edge_id",
        F.expr("before_end - by_start AS gateway_readings"),
    )


def reporting_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps longer than 30 seconds, distinguishing sensor outages from gateway outages."""
    return find_gaps(load_history(spark, data_dir))
