"""The two deduplicated views of the archive used by the analyses: messages and history."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from sensorloom.functions.arrival import ARRIVAL_ORDER_EXPR
from sensorloom.functions.clock import (
    HOUR,
    MILLISECOND,
    SLOT,
    period_index,
    period_start,
)
from sensorloom.operators.keyed import keep_latest
from sensorloom.operators.ordered import SeriesSpec, with_overlapping_blocks
from sensorloom.operators.skew import (
    GROUP_ROW_LIMIT,
    Transform,
    apply_with_bounded_partitions,
)

# History has one row per sensor and millisecond, so an hourly block has at most 3.6 million rows.
SENSOR_SERIES_BY_HOUR = SeriesSpec(("serial_number",), "ts", "hour")


def is_valid() -> Column:
    """Return whether a reading has a timestamp and a non-empty serial number. Never null."""
    return F.expr(
        "ts IS NOT NULL AND serial_number IS NOT NULL AND serial_number != ''"
    )


def normalize_readings(readings: DataFrame) -> DataFrame:
    """Keep valid readings and truncate ``ts`` to milliseconds, the keyed tables' precision."""
    return readings.where(is_valid()).withColumn("ts", period_start("ts", MILLISECOND))


def _identity(rows: DataFrame) -> DataFrame:
    return rows


def deduplicate_by_seq(
    archive: DataFrame, by: str = "seq", then: Transform = _identity
) -> DataFrame:
    """Return one row per ``seq``. Resent readings have their own ``seq`` and are kept.

    Duplicates match in every column, so a wider key gives the same result and lets Spark use a
    hash aggregate instead of sorting. Doubles are excluded because grouping turns -0.0 into 0.0.
    Rows are partitioned on the ``by`` column into tasks of bounded size. The ``then`` transform
    runs after deduplication. It must also group by that column and needs no additional shuffle.
    """
    dedup_keys = [name for name, dtype in archive.dtypes if dtype != "double"]
    return apply_with_bounded_partitions(
        archive, [by], lambda rows: then(rows.dropDuplicates(dedup_keys))
    )


def distinct_messages(
    archive: DataFrame, *columns: str, by: str = "seq", then: Transform = _identity
) -> DataFrame:
    """Return ``seq`` and the given columns of the valid messages, deduplicated by ``seq``."""
    return deduplicate_by_seq(
        archive.where(is_valid()).select("seq", *columns), by, then
    )


def get_latest_writes(rows: DataFrame) -> DataFrame:
    """Return the last row to arrive per sensor and ``ts``, using map-side partial aggregation.

    ``ts`` comes first in the key because timestamps distinguish rows faster than serial numbers.
    """
    return keep_latest(rows, ["ts", "serial_number"], ARRIVAL_ORDER_EXPR)


def history_of(archive: DataFrame, overlap: int = 0) -> DataFrame:
    """Return the latest write per sensor and millisecond, with its ``hour`` since the Unix epoch.

    If ``overlap`` is set, each hour also includes the rows in that lookback interval, flagged as
    ``borrowed``. Duplicates are combined before the shuffle, so a stuck clock does not cause skew.
    """
    latest = get_latest_writes(normalize_readings(archive))
    if overlap:
        return with_overlapping_blocks(
            latest, F.unix_micros("ts"), HOUR, overlap, "hour"
        )
    return latest.withColumn("hour", period_index("ts", HOUR))


def partition_history_by_sensor(
    archive: DataFrame, limit: int = GROUP_ROW_LIMIT
) -> DataFrame:
    """Apply ``history_of`` with each sensor in one partition, unless it exceeds ``limit`` rows.

    Each output file then contains few sensors, which keeps the file and its per-sensor aggregates
    small.
    """
    return apply_with_bounded_partitions(archive, ["serial_number"], history_of, limit)


def group_by_slot(history: DataFrame) -> GroupedData:
    """Group by sensor and ``slot_start``. Including the hour lets Spark reuse its partitioning."""
    return history.groupBy(
        *SENSOR_SERIES_BY_HOUR.block_key, period_start("ts", SLOT).alias("slot_start")
    )


def compute_timestamp_literal(rows: DataFrame, aggregate: Column) -> Column:
    """Eagerly evaluate a timestamp aggregate and return it as a literal for predicate pushdown."""
    micros = rows.agg(F.unix_micros(aggregate)).first()[0]
    return F.timestamp_micros(F.lit(micros).cast("long"))


def get_latest_write_time(archive: DataFrame) -> Column:
    """Return the latest ``written_at``, which jobs on the archive use as the current time."""
    return compute_timestamp_literal(archive, F.max("written_at"))
