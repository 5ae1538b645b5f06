"""Compare each sensor with its peers in the same time slot."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sensorloom.functions.measures import is_finite, is_normal
from sensorloom.operators.calibration import PEER_GROUP, fit_offsets
from sensorloom.operators.percentiles import exact_percentiles
from sensorloom.operators.readings import group_by_slot
from sensorloom.operators.skew import (
    GROUP_ROW_LIMIT,
    transform_by_group_size,
    lookup_join,
)
from sensorloom.plans.geo.places import find_backup_sensors
from sensorloom.schemas import META
from sensorloom.sources.datasets import load, load_history
from sensorloom.sources.scratch import materialize

# A series with a value range below this is treated as constant and gets a null correlation.
_MIN_VARIATION = 1e-6


def compute_slot_means(readings: DataFrame) -> DataFrame:
    return group_by_slot(readings).agg(F.avg("value").alias("sensor_avg")).drop("hour")


def compute_slot_means_with_peer_group(
    readings: DataFrame, meta: DataFrame
) -> DataFrame:
    """Compute slot means and add the peer group columns: hive and lowercased sensor type."""
    peer_groups = meta.select(
        "serial_number", "hive_num", F.lower("sensor_type").alias("sensor_type")
    )
    return compute_slot_means(readings).join(peer_groups.dropna(), "serial_number")


def compare_with_peers(
    history: DataFrame,
    meta: DataFrame,
    min_peers: int = 3,
    limit: int = GROUP_ROW_LIMIT,
) -> DataFrame:
    """Compare each slot mean with its peer group's median and median absolute deviation (MAD)."""
    slot_keys = [*PEER_GROUP, "slot_start"]
    deviation = F.col("sensor_avg") - F.col("peer_median")

    def add_stats_with_window(df: DataFrame) -> DataFrame:
        window = Window.partitionBy(slot_keys)
        with_median = df.withColumns(
            {
                "peers": F.count("*").over(window),
                "peer_median": F.median("sensor_avg").over(window),
            }
        )
        return with_median.withColumn(
            "peer_mad", F.median(F.abs(deviation)).over(window)
        )

    def add_stats_with_joins(df: DataFrame) -> DataFrame:
        percentiles = {"peer_median": 0.5}
        peer_count = F.count("*").alias("peers")
        medians = exact_percentiles(
            df, slot_keys, "sensor_avg", percentiles, peer_count, limit=limit
        )
        with_median = lookup_join(df, medians, slot_keys)
        abs_deviations = with_median.select(
            *slot_keys, F.abs(deviation).alias("distance")
        )
        mads = exact_percentiles(
            abs_deviations, slot_keys, "distance", {"peer_mad": 0.5}, limit=limit
        )
        return lookup_join(with_median, mads, slot_keys)

    slot_means = compute_slot_means_with_peer_group(history.where(is_finite()), meta)
    return (
        transform_by_group_size(
            slot_means, slot_keys, add_stats_with_window, add_stats_with_joins, limit
        )
        .where(F.col("peers") >= min_peers)
        .select(
            "serial_number",
            "slot_start",
            "peers",
            "sensor_avg",
            "peer_median",
            "peer_mad",
        )
        .withColumn("deviation", deviation)
    )


def peer_deviation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each sensor's deviation from the median for its type, hive and time slot."""
    return compare_with_peers(
        load_history(spark, data_dir), load(spark, data_dir, META)
    )


def calibration_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each sensor's constant bias against its peers, controlling for shared conditions."""
    readings = load_history(spark, data_dir).where(is_normal())
    return fit_offsets(
        compute_slot_means_with_peer_group(readings, load(spark, data_dir, META)),
        passes=10,
    )


def correlate_with_hive(
    history: DataFrame, meta: DataFrame, min_slots: int = 10
) -> DataFrame:
    """Correlate each sensor's centred slot means with the average of the rest of its hive.

    Slot means are centred on each sensor's own average (the ``swing`` column), so the hive average
    is not biased by which sensors report in a slot. The cost is linear in the size of the hive.
    """
    hives = meta.select("serial_number", "hive_num").dropna()
    baseline = F.avg("sensor_avg").over(Window.partitionBy("serial_number"))
    slot_means = compute_slot_means(history.where(is_normal())).join(
        hives, "serial_number"
    )
    centred_means = materialize(
        slot_means.withColumn("swing", F.col("sensor_avg") - baseline)
    )
    slot_keys = ["hive_num", "slot_start"]
    totals = centred_means.groupBy(slot_keys).agg(
        F.sum("swing").alias("total"), F.count("*").alias("sensors")
    )
    leave_one_out_mean = F.expr("(total - swing) / (sensors - 1)")
    return (
        lookup_join(centred_means, totals.where("sensors > 1"), slot_keys)
        .groupBy("serial_number", "hive_num")
        .agg(
            F.count("*").alias("slots"),
            _correlation(F.col("swing"), leave_one_out_mean),
        )
        .where(F.col("slots") >= min_slots)
    )


def hive_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate each sensor with its hive to find sensors that do not track local conditions."""
    return correlate_with_hive(
        load_history(spark, data_dir), load(spark, data_dir, META)
    )


def correlate_pairs(
    history: DataFrame, pairs: DataFrame, min_slots: int = 10
) -> DataFrame:
    """Correlate the slot means of each (``serial_number``, ``neighbour_serial``) pair."""
    slot_means = materialize(compute_slot_means(history.where(is_normal())))
    neighbour_means = slot_means.toDF("neighbour_serial", "slot_start", "neighbour_avg")
    return (
        lookup_join(slot_means, pairs, ["serial_number"])
        .join(neighbour_means, ["neighbour_serial", "slot_start"])
        .groupBy(pairs.columns)
        .agg(
            F.count("*").alias("slots"),
            _correlation(F.col("sensor_avg"), F.col("neighbour_avg")),
        )
        .where(F.col("slots") >= min_slots)
    )


def neighbour_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate each sensor with its three nearest backup sensors to find redundant ones."""
    backup_sensors = find_backup_sensors(load(spark, data_dir, META))
    return correlate_pairs(load_history(spark, data_dir), backup_sensors)


def _correlation(a: Column, b: Column) -> Column:
    both_vary = F.least(F.max(a) - F.min(a), F.max(b) - F.min(b)) >= _MIN_VARIATION
    pearson = F.try_divide(F.covar_pop(a, b), F.stddev_pop(a) * F.stddev_pop(b))
    return F.when(both_vary, pearson).alias("correlation")
