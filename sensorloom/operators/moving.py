"""Moving statistics of sensor values, computed in linear time regardless of series density."""

from __future__ import annotations

import math
import sys
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from sensorloom.functions.clock import floor_div
from sensorloom.operators.ordered import (
    with_running_aggregates,
    with_overlapping_blocks,
)
from sensorloom.operators.readings import SENSOR_SERIES_BY_HOUR
from sensorloom.operators.skew import (
    GROUP_ROW_LIMIT,
    transform_by_group_size,
    estimate_task_count,
)
from sensorloom.sources.scratch import materialize

# Decay factor over one page of rows: small enough to keep the page count low, but far from underflow.
_PAGE_DECAY = 1e-25
# After this many pages, even the largest double has decayed to exactly zero.
_PAGES_TO_ZERO = math.ceil(
    (math.log(math.ulp(0.0)) - math.log(sys.float_info.max)) / math.log(_PAGE_DECAY)
)


def with_rolling_statistics(
    df: DataFrame, keys: Sequence[str], output_col: str, span: int
) -> DataFrame:
    """Add a struct ``output_col`` with rolling ``count``, ``avg``, ``stddev``, ``min`` and ``max``.

    The window covers the values of the key's other rows from ``ts`` up to and including
    ``ts + span``; a negative span looks back. A sliding frame would re-aggregate them for every
    row. Instead, time is split into span-length blocks, so each window is a prefix of the row's
    own block plus a suffix of the adjacent one, and both are plain running aggregates.
    """
    position = F.unix_micros("ts") * (1 if span < 0 else -1)
    replicated = df.withColumn("_lent", F.explode(F.lit([0, 1]))).withColumns(
        {
            "_span_block": floor_div(position, abs(span)) + F.col("_lent"),
            "_phase": F.pmod(position, F.lit(abs(span))) * 2 + F.col("_lent"),
        }
    )
    block_window = Window.partitionBy("_span_block", *keys)
    preceding_window = block_window.rowsBetween(Window.unboundedPreceding, -1)
    is_original = F.col("_lent") == 0
    partial_stats = replicated.withColumns(
        {
            "_near": _moments(
                F.when(is_original, F.col("value")), preceding_window.orderBy("_phase")
            ),
            "_far": _moments(
                F.when(~is_original, F.col("value")),
                preceding_window.orderBy(F.desc("_phase")),
            ),
        }
    )
    stats = _pool_statistics(F.col("_near"), F.col("_far"))
    return partial_stats.where(is_original).select(*df.columns, stats.alias(output_col))


def _moments(value: Column, window: WindowSpec) -> Column:
    return F.struct(
        F.count(value).over(window).alias("count"),
        F.avg(value).over(window).alias("avg"),
        F.zeroifnull(F.var_pop(value).over(window)).alias("variance"),
        F.min(value).over(window).alias("min"),
        F.max(value).over(window).alias("max"),
    )


def _pool_statistics(left: Column, right: Column) -> Column:
    """Merge the partial statistics of two sets of values; either set may be empty."""
    count = left["count"] + right["count"]
    right_weight = F.try_divide(right["count"], count)
    delta = F.zeroifnull(right["avg"] - left["avg"])
    sum_of_squares = (left["variance"] + delta * delta * right_weight) * left["count"]
    sum_of_squares += right["variance"] * right["count"]
    return F.struct(
        count.alias("count"),
        F.coalesce(left["avg"] + delta * right_weight, right["avg"]).alias("avg"),
        F.sqrt(F.try_divide(sum_of_squares, count - 1)).alias("stddev"),
        F.least(left["min"], right["min"]).alias("min"),
        F.greatest(left["max"], right["max"]).alias("max"),
    )


def with_smoothing(
    history: DataFrame, points: int, alpha: float, limit: int = GROUP_ROW_LIMIT
) -> DataFrame:
    """Add ``moving_avg`` of the last ``points`` values and ``ewma`` with smoothing factor ``alpha``.

    Rows are numbered and split into fixed-size pages. Within a page, the EWMA is a running sum of
    geometrically weighted values plus the decayed EWMA from the start of the page. Only sensors
    with more than ``limit`` rows have their pages distributed across tasks.
    """
    if not 0 < alpha < 1:
        raise ValueError("alpha must lie strictly between 0 and 1")
    if points < 1:
        raise ValueError("points must be positive")
    page_size = math.ceil(math.log(_PAGE_DECAY, 1 - alpha))
    position = F.col("position")
    value = F.col("value")
    weight = F.pow(1 - alpha, page_size - 1 - position % page_size)
    decay = (1 - alpha) ** page_size
    weighted = F.when(position == 0, value).otherwise(alpha * value) * weight
    decayed_start = F.zeroifnull("start") * F.pow(1 - alpha, position % page_size + 1)
    page_window = Window.partitionBy("serial_number", "block").orderBy("position")
    running_window = page_window.rowsBetween(Window.unboundedPreceding, 0)

    def smooth_small_groups(df: DataFrame) -> DataFrame:
        sensor_window = Window.partitionBy("serial_number").orderBy("ts")
        # From a page's first row, these lags point to the last row of each preceding page.
        prior_ewma = F.lit(0.0)
        for pages_back in range(min(_PAGES_TO_ZERO, limit // page_size), -1, -1):
            prior_ewma = decay * prior_ewma + F.lag(
                "total", pages_back * page_size + 1, 0.0
            ).over(sensor_window)
        start_ewma = F.last(
            F.when(position % page_size == 0, F.col("start")), ignorenulls=True
        )
        moving_avg = F.avg(value).over(sensor_window.rowsBetween(1 - points, 0))
        return (
            df.repartition(estimate_task_count(df, df.count()), "serial_number")
            .withColumns(
                {
                    "position": F.row_number().over(sensor_window) - 1,
                    "moving_avg": moving_avg,
                }
            )
            .withColumn("block", floor_div(position, page_size))
            .withColumn("total", F.sum(weighted).over(running_window))
            .withColumn("start", prior_ewma)
            .withColumn(
                "start",
                start_ewma.over(
                    sensor_window.rowsBetween(Window.unboundedPreceding, 0)
                ),
            )
            .withColumn("ewma", F.col("total") / weight + decayed_start)
            .select(*history.columns, "moving_avg", "ewma")
        )

    def smooth_large_groups(df: DataFrame) -> DataFrame:
        numbered = materialize(
            with_running_aggregates(
                df, SENSOR_SERIES_BY_HOUR, before={"position": (F.sum, F.lit(1))}
            )
        )
        pages = numbered.groupBy(
            "serial_number", floor_div(position, page_size).alias("block")
        )
        page_starts = _ewma_at_page_starts(
            pages.agg(F.sum(weighted).alias("total")), decay
        )
        local_ewma = (
            F.sum(F.when(~F.col("borrowed"), weighted)).over(running_window) / weight
        )
        moving_avg = F.avg(value).over(page_window.rowsBetween(1 - points, 0))
        return (
            with_overlapping_blocks(numbered, position, page_size, points - 1)
            .join(page_starts, ["serial_number", "block"], "left")
            .withColumns({"moving_avg": moving_avg, "ewma": local_ewma + decayed_start})
            .where("NOT borrowed")
            .select(*history.columns, "moving_avg", "ewma")
        )

    # Sorting lets serial numbers compress to almost nothing in files and shuffles.
    sorted_df = history.sortWithinPartitions("serial_number", "ts")
    return transform_by_group_size(
        sorted_df, ["serial_number"], smooth_small_groups, smooth_large_groups, limit
    )


def _ewma_at_page_starts(page_totals: DataFrame, decay: float) -> DataFrame:
    """Compute the EWMA at the ``start`` of each page from the ``total`` of each preceding page."""
    following_page = F.explode(
        F.sequence(F.col("block") + 1, F.col("block") + _PAGES_TO_ZERO + 1)
    )
    preceding_pages = F.sort_array(F.collect_list("earlier"))
    start_ewma = F.aggregate(
        preceding_pages, F.lit(0.0), lambda acc, page: decay * acc + page.total
    )
    replicated = page_totals.withColumn(
        "earlier", F.struct("block", "total")
    ).withColumn("block", following_page)
    return replicated.groupBy("serial_number", "block").agg(start_ewma.alias("start"))
