"""Delivery checks for lost, duplicate and late messages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorloom.functions.arrival import arrival
from sensorloom.functions.clock import (
    MILLISECOND,
    MINUTE,
    SECOND,
    elapsed_micros,
    minute_label,
    period_start,
    utc_day,
)
from sensorloom.operators.ordered import (
    SeriesSpec,
    with_running_aggregates,
    with_previous,
    with_quantile_blocks,
)
from sensorloom.operators.percentiles import exact_percentiles
from sensorloom.operators.readings import distinct_messages
from sensorloom.schemas import ARCHIVE, FRAMES, MEASURES
from sensorloom.sources.datasets import load

# Each topic partition is split into blocks of 2^16 offsets.
_OFFSET_BLOCK_BITS = 16


def find_missing_offset_ranges(frames: DataFrame) -> DataFrame:
    """Find missing offset ranges between consecutive messages in each topic partition."""
    block = F.shiftright("topic_offset", _OFFSET_BLOCK_BITS)
    with_blocks = frames.withColumns(
        {"block": block, "place": F.struct("topic_offset", "seq")}
    )
    partition_series = SeriesSpec(("topic_partition",), "place", "block")
    return (
        with_previous(with_blocks, partition_series, "topic_offset", "broker_ts")
        .selectExpr(
            "topic_partition",
            "previous_topic_offset + 1 AS first_lost",
            "topic_offset - 1 AS last_lost",
            "topic_offset - previous_topic_offset - 1 AS lost",
            "previous_broker_ts AS before_ts",
            "broker_ts AS after_ts",
        )
        .where("lost > 0")
    )


def lost_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the offsets that the consumer silently skipped, and when each loss happened."""
    return find_missing_offset_ranges(load(spark, data_dir, FRAMES))


def reconcile_message_counts(archive: DataFrame) -> DataFrame:
    """Find minutes in which a sensor has more messages than distinct millisecond timestamps.

    ``conflicts`` counts timestamps with conflicting measures; the other duplicates are resends.
    """
    conflict_sql = " OR ".join(
        f"min({name}) < max({name}) OR count({name}) NOT IN (0, count(*))"
        for name in MEASURES
    )
    return (
        distinct_messages(archive, "serial_number", "ts", *MEASURES)
        .groupBy("serial_number", period_start("ts", MILLISECOND).alias("ts"))
        .agg(F.count("*").alias("messages"), F.expr(conflict_sql).alias("disagree"))
        .groupBy("serial_number", period_start("ts", MINUTE).alias("time_bucket"))
        .agg(
            F.sum("messages").alias("summary_count"),
            F.count("*").alias("detail_count"),
            F.count_if("disagree").alias("conflicts"),
        )
        .where("summary_count > detail_count")
        .withColumn("time_bucket", minute_label("time_bucket"))
    )


def summary_detail_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report where the minute summary counts more readings than the detail table, and why."""
    return reconcile_message_counts(load(spark, data_dir, ARCHIVE))


def measure_lateness(
    archive: DataFrame, late_threshold_seconds: float = 60.0
) -> DataFrame:
    """Compute delay statistics and out-of-order counts per gateway and arrival day.

    A message is out of order if its sensor already delivered a later ``ts`` through any gateway.
    """
    messages = distinct_messages(
        archive, "edge_id", "serial_number", "ts", "written_at"
    )
    arrival_series = SeriesSpec(("serial_number",), "arrival", "block")
    message_arrivals, archive_arrivals = (
        df.withColumn("arrival", arrival()) for df in (messages, archive)
    )
    with_blocks = with_quantile_blocks(message_arrivals, "arrival", archive_arrivals)
    delays = (
        with_running_aggregates(
            with_blocks, arrival_series, before={"newest": (F.max, "ts")}
        )
        .where("edge_id != ''")
        .select(
            "edge_id",
            utc_day("written_at").alias("day"),
            (elapsed_micros("ts", "written_at") / SECOND).alias("delay"),
            F.expr("newest > ts AS overtaken"),
        )
    )
    counts = {
        "messages": F.count("*"),
        "out_of_order": F.count_if("overtaken"),
        "late": F.count_if(F.col("delay") > late_threshold_seconds),
        "ahead": F.count_if(F.col("delay") < 0),
    }
    return exact_percentiles(
        delays,
        ["edge_id", "day"],
        "delay",
        {"median_delay": 0.5},
        F.max("delay").alias("max_delay"),
        *(count.alias(name) for name, count in counts.items()),
    ).select("edge_id", "day", *counts, "median_delay", "max_delay")


def gateway_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report delays, clock skew and out-of-order arrivals to help choose streaming watermarks."""
    return measure_lateness(load(spark, data_dir, ARCHIVE))
