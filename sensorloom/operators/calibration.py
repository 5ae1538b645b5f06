"""Estimate each sensor's constant bias relative to its peer group."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorloom.operators.groups import downcast_large_types
from sensorloom.operators.skew import (
    GROUP_ROW_LIMIT,
    transform_by_group_size,
    lookup_join,
)

PEER_GROUP = ["hive_num", "sensor_type"]

_OFFSET_SCHEMA = (
    "serial_number string, hive_num int, slots long, calibration_offset double"
)


def fit_offsets(
    slot_averages: DataFrame, passes: int, limit: int = GROUP_ROW_LIMIT
) -> DataFrame:
    """Fit ``sensor_avg`` as a level per peer group and slot plus an offset per sensor.

    Runs ``passes`` iterations of alternating least squares over the slots with at least two
    sensors. Groups of up to ``limit`` rows are fitted in a single task; larger ones use joins.
    """

    def fit_group(group: pa.Table) -> pa.Table:
        slot_starts = group["slot_start"].to_numpy()
        _, slot_idx, sensors_per_slot = np.unique(
            slot_starts, return_inverse=True, return_counts=True
        )
        has_peers = sensors_per_slot[slot_idx] >= 2
        group = group.filter(has_peers)
        slot_idx = slot_idx[has_peers]
        encoded_serials = group["serial_number"].combine_chunks().dictionary_encode()
        sensor_idx = encoded_serials.indices.to_numpy()
        means = group["sensor_avg"].to_numpy()
        slots_per_sensor = np.bincount(sensor_idx)
        offsets = np.zeros(len(slots_per_sensor))
        for _ in range(passes):
            levels = (
                np.bincount(
                    slot_idx, means - offsets[sensor_idx], len(sensors_per_slot)
                )
                / sensors_per_slot
            )
            offsets = (
                np.bincount(sensor_idx, means - levels[slot_idx]) / slots_per_sensor
            )
        fitted = pa.table(
            {
                "serial_number": encoded_serials.dictionary,
                "hive_num": group["hive_num"][: len(slots_per_sensor)],
                "slots": slots_per_sensor,
                "calibration_offset": offsets,
            }
        )
        return downcast_large_types(fitted)

    def fit_in_memory(df: DataFrame) -> DataFrame:
        return df.groupBy(PEER_GROUP).applyInArrow(fit_group, _OFFSET_SCHEMA)

    def fit_distributed(df: DataFrame) -> DataFrame:
        slot_key = [*PEER_GROUP, "slot_start"]
        corrected = df.withColumn("calibration_offset", F.lit(0.0))
        for remaining_passes in reversed(range(passes)):
            levels = corrected.groupBy(slot_key).agg(
                F.expr("avg(sensor_avg - calibration_offset) AS level"),
                F.count("*").alias("crowd"),
            )
            offsets = (
                lookup_join(df, levels.where("crowd >= 2"), slot_key)
                .groupBy("serial_number", "hive_num")
                .agg(
                    F.count("*").alias("slots"),
                    F.expr("avg(sensor_avg - level) AS calibration_offset"),
                )
            )
            if remaining_passes:
                corrected = lookup_join(df, offsets, ["serial_number", "hive_num"])
        return offsets

    return transform_by_group_size(
        slot_averages, PEER_GROUP, fit_in_memory, fit_distributed, limit
    )
