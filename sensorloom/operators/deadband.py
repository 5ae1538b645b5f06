"""Deadband compression: keep a reading only on a significant change or when a heartbeat is due.

Whether a reading is kept depends on the last one kept, which appears strictly sequential. However,
each reading's next hop (``due``, the earliest time of the next kept reading if this one is kept)
can be computed independently and is at most one heartbeat ahead. The kept readings form the chain
of hops from a sensor's first reading, which can be traversed in parallel across blocks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from sensorloom.functions.clock import floor_div
from sensorloom.operators.groups import downcast_large_types
from sensorloom.operators.ordered import with_overlapping_blocks
from sensorloom.operators.skew import GROUP_ROW_LIMIT, transform_by_group_size

_HOP_COLUMNS = ["serial_number", "at", "value", "due", "represents"]
_HOP_SCHEMA = "serial_number string, at long, value double, due long, represents long"

# Length of the smallest blocks in heartbeats, and the factor by which blocks grow at each level.
_FAN_OUT = 8
_ALL_TIME = 2**58


def compress(
    history: DataFrame, deadband: float, heartbeat: int, limit: int = GROUP_ROW_LIMIT
) -> DataFrame:
    """Return the kept readings, each with the number of input readings that it ``represents``.

    A reading is kept if it differs from the last kept value by more than ``deadband``, or comes at
    least ``heartbeat`` after it. Sensors with more than ``limit`` rows are split into blocks.
    """

    def compress_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return _compress_single_pass(batches, deadband, heartbeat)

    def compute_hops(readings: pa.Table) -> pa.Table:
        hops = _with_hops(
            downcast_large_types(readings).sort_by("at"), deadband, heartbeat
        )
        return hops.filter(pc.invert(hops["borrowed"])).drop_columns(
            ["block", "borrowed"]
        )

    def compress_small_groups(df: DataFrame) -> DataFrame:
        sorted_df = df.repartition("serial_number").sortWithinPartitions(
            "serial_number", "at"
        )
        schema = "serial_number string, at long, value double, represents long"
        return sorted_df.mapInArrow(compress_partition, schema)

    def compress_large_groups(df: DataFrame) -> DataFrame:
        block_span = _FAN_OUT * heartbeat
        # Negate time so that each block's overlap holds the rows after it.
        blocks = with_overlapping_blocks(df, -F.col("at"), block_span, heartbeat)
        hops = blocks.groupBy("serial_number", "block").applyInArrow(
            compute_hops, _HOP_SCHEMA
        )
        return _reachable_rows(hops, block_span, heartbeat, limit).drop("due")

    readings = history.select("serial_number", F.unix_micros("ts").alias("at"), "value")
    compressed = transform_by_group_size(
        readings, ["serial_number"], compress_small_groups, compress_large_groups, limit
    )
    return compressed.select(
        "serial_number", F.timestamp_micros("at").alias("ts"), "value", "represents"
    )


def _compress_single_pass(
    batches: Iterator[pa.RecordBatch], deadband: float, heartbeat: int
) -> Iterator[pa.RecordBatch]:
    """Compress readings sorted by sensor and time, holding one batch in memory at a time.

    The last kept reading is carried into the next batch, where its ``represents`` count may grow.
    """
    carryover: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        with_counts = batch.append_column(
            "represents", pa.array(np.ones(len(batch), np.int64))
        )
        compressed = _compress_batch(
            pa.Table.from_batches([*carryover, with_counts]), deadband, heartbeat
        )
        yield from compressed.slice(0, len(compressed) - 1).to_batches()
        carryover = compressed.slice(len(compressed) - 1).to_batches()
    yield from carryover


def _compress_batch(readings: pa.Table, deadband: float, heartbeat: int) -> pa.Table:
    """Compress a sorted batch that may contain several sensors.

    Sensors are concatenated on a synthetic timeline, a heartbeat apart, so one chain covers all.
    """
    serials = readings["serial_number"]
    is_new_sensor = pc.not_equal(serials[1:], serials[:-1]).to_numpy()
    gaps = np.where(
        is_new_sensor,
        heartbeat,
        np.minimum(np.diff(readings["at"].to_numpy()), heartbeat),
    )
    timeline = np.append(0, np.cumsum(gaps))
    heartbeat_idx = np.searchsorted(timeline, timeline + heartbeat)
    kept_idx = _reachable_indices(
        np.minimum(
            heartbeat_idx, _next_change_indices(readings["value"].to_numpy(), deadband)
        ),
        0,
    )
    reading_counts = np.add.reduceat(readings["represents"].to_numpy(), kept_idx)
    return (
        readings.take(kept_idx)
        .drop_columns("represents")
        .append_column("represents", [reading_counts])
    )


def _reachable_indices(next_idx: np.ndarray, start_idx: int) -> np.ndarray:
    """Return the indices reachable from ``start_idx``, using pointer doubling."""
    end = len(next_idx)
    jump = np.append(next_idx, end)
    chain = np.array([start_idx])
    while chain[-1] < end:
        chain = np.append(chain, jump[chain])
        jump = jump[jump]
    return chain[chain < end]


def _reachable_rows(
    hops: DataFrame, block_span: int, heartbeat: int, limit: int
) -> DataFrame:
    """Return the rows reachable by following hops from each sensor's first row.

    A chain can enter a block only at a row in its first heartbeat interval, or at the next row.
    Each candidate entry gets a shortcut to where its chain exits the block. Traversing the much
    shorter chain of shortcuts gives each block's actual entry, from which the block is traversed.
    """

    def traverse_from_first_row(rows: pa.Table) -> pa.Table:
        return _traverse_chain(rows, rows)

    def compute_shortcuts(rows: pa.Table) -> pa.Table:
        return _compute_block_hops(
            downcast_large_types(rows).sort_by("at"), block_span, heartbeat
        )

    def traverse_by_sensor(rows: DataFrame) -> DataFrame:
        return rows.groupBy("serial_number").applyInArrow(
            traverse_from_first_row, _HOP_SCHEMA
        )

    def group_by_block(rows: DataFrame) -> GroupedData:
        return rows.groupBy("serial_number", floor_div(F.col("at"), block_span))

    def traverse_by_block(rows: DataFrame) -> DataFrame:
        shortcuts = group_by_block(rows).applyInArrow(compute_shortcuts, _HOP_SCHEMA)
        entries = _reachable_rows(shortcuts, block_span * _FAN_OUT, heartbeat, limit)
        return (
            group_by_block(rows)
            .cogroup(group_by_block(entries))
            .applyInArrow(_traverse_chain, _HOP_SCHEMA)
        )

    if block_span >= _ALL_TIME:
        return traverse_by_sensor(hops)
    return transform_by_group_size(
        hops, ["serial_number"], traverse_by_sensor, traverse_by_block, limit
    )


def _traverse_chain(rows: pa.Table, entries: pa.Table) -> pa.Table:
    """Return the rows reachable from the earliest of ``entries``, or no rows if it is empty."""
    rows = rows.sort_by("at")
    timestamps = rows["at"].to_numpy()
    next_idx = np.searchsorted(timestamps, rows["due"].to_numpy())
    start_idx = (
        np.searchsorted(timestamps, pc.min(entries["at"]).as_py())
        if len(entries)
        else len(rows)
    )
    return downcast_large_types(
        rows.take(_reachable_indices(next_idx, start_idx)).select(_HOP_COLUMNS)
    )


def _compute_block_hops(rows: pa.Table, block_span: int, heartbeat: int) -> pa.Table:
    timestamps = rows["at"].to_numpy()
    due_at = rows["due"].to_numpy()
    next_idx = np.searchsorted(timestamps, due_at)
    exit_idx = np.where(next_idx < len(rows), next_idx, np.arange(len(rows)))
    while (exit_idx != exit_idx[exit_idx]).any():
        exit_idx = exit_idx[exit_idx]
    num_entries = (
        np.searchsorted(
            timestamps, timestamps[0] // block_span * block_span + heartbeat
        )
        + 1
    )
    shortcuts = rows.drop_columns("due").append_column(
        "due", pa.array(due_at[exit_idx])
    )
    return shortcuts.slice(0, num_entries).select(_HOP_COLUMNS)


def _with_hops(readings: pa.Table, deadband: float, heartbeat: int) -> pa.Table:
    timestamps = readings["at"].to_numpy()
    changed_at = np.append(timestamps, timestamps[-1] + heartbeat)[
        _next_change_indices(readings["value"].to_numpy(), deadband)
    ]
    due_at = np.minimum(timestamps + heartbeat, changed_at)
    reading_counts = np.searchsorted(timestamps, due_at) - np.arange(len(timestamps))
    return readings.append_column("due", [due_at]).append_column(
        "represents", [reading_counts]
    )


def _next_change_indices(values: np.ndarray, deadband: float) -> np.ndarray:
    """Return the index of the next value outside each value's deadband, or ``len(values)`` if none.

    The search is vectorised over all values. It skips aligned power-of-two segments whose min and
    max lie within the deadband, first in increasing and then in decreasing order of size.
    """
    num_levels = len(values).bit_length()
    padded = np.append(values, np.full(2**num_levels - len(values), np.inf))
    segments_by_level = [padded.reshape(-1, 2**level) for level in range(num_levels)]
    bounds_by_level = [
        (segments.min(axis=1), segments.max(axis=1)) for segments in segments_by_level
    ]
    position = np.arange(1, len(values) + 1)

    def skip_segments(level: int, is_aligned: np.ndarray) -> None:
        low, high = (bounds[position >> level] for bounds in bounds_by_level[level])
        position[
            is_aligned & (high - values <= deadband) & (values - low <= deadband)
        ] += (2**level)

    for level in range(num_levels):
        skip_segments(level, position % 2 ** (level + 1) == 2**level)
    for level in reversed(range(num_levels)):
        skip_segments(level, position % 2**level == 0)
    return position
