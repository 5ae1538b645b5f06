"""Window functions over series that are too long for one task.

``Window.partitionBy(sensor)`` would send all rows of a high-volume sensor to one task. These
operators split each series into blocks, process the blocks in parallel, and exchange only the small
amount of data needed at block boundaries. The results match those of a single window.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from sensorloom.functions.clock import floor_div
from sensorloom.operators.skew import get_shuffle_partitions

# An aggregate function (``F.sum``, ``F.min`` or ``F.max``) and its input column.
Aggregate = tuple[Callable[[Column | str], Column], Column | str]

_MAX_QUANTILE_BLOCKS = 4_096

_MERGE_FUNCTIONS = {
    F.sum: lambda left, right: F.zeroifnull(left) + F.zeroifnull(right),
    F.min: F.least,
    F.max: F.greatest,
}


@dataclass(frozen=True)
class SeriesSpec:
    """Defines how rows are partitioned into series, ordered, and split into blocks.

    Attributes:
        keys: The columns that identify a series. Must not be null.
        order: The sort column. Must be unique within a series.
        block: The column that assigns rows to blocks of bounded size. Must be non-decreasing
            in ``order``.
    """

    keys: tuple[str, ...]
    order: str
    block: str

    @property
    def block_key(self) -> list[str]:
        return [self.block, *self.keys]

    def within_block(self) -> WindowSpec:
        return Window.partitionBy(self.block_key).orderBy(self.order)

    def across_blocks(self) -> WindowSpec:
        """Return a window over a whole series, intended for only a few rows per block."""
        return Window.partitionBy(*self.keys).orderBy(self.order)


def with_trailing_window(
    df: DataFrame,
    series: SeriesSpec,
    lookback: int,
    build_columns: Callable[[WindowSpec], dict[str, Column]],
) -> DataFrame:
    """Add window expressions over the current row and at most ``lookback`` preceding rows.

    Only the first ``lookback`` rows of a block depend on earlier blocks. They are recomputed in a
    second window that contains just the first and last ``lookback`` rows of every block.
    """
    block_window = series.within_block()
    flagged = df.withColumns(
        {
            **build_columns(block_window),
            "_head": F.lag(series.order, lookback).over(block_window).isNull(),
            "_tail": F.lead(series.order, lookback).over(block_window).isNull(),
        }
    )
    boundary_rows = flagged.where("_head OR _tail").withColumns(
        build_columns(series.across_blocks())
    )
    return (
        flagged.where("NOT _head")
        .unionByName(boundary_rows.where("_head"))
        .drop("_head", "_tail")
    )


def with_previous(df: DataFrame, series: SeriesSpec, *columns: str) -> DataFrame:
    """Add ``previous_<column>`` from the preceding row of the series, regardless of the gap."""
    return with_trailing_window(
        df,
        series,
        1,
        lambda window: {f"previous_{c}": F.lag(c).over(window) for c in columns},
    )


def with_running_aggregates(
    df: DataFrame,
    series: SeriesSpec,
    before: Mapping[str, Aggregate] | None = None,
    after: Mapping[str, Aggregate] | None = None,
    whole: Mapping[str, Aggregate] | None = None,
) -> DataFrame:
    """Add aggregates over rows strictly ``before`` or ``after`` each row, or its ``whole`` series.

    Over an empty frame, the sum is 0 and the minimum and maximum are null. Each row merges the
    partial aggregate from its own block with the totals of the other blocks.
    """
    agg_specs = [
        (name, *aggregate, F.asc) for name, aggregate in (before or {}).items()
    ]
    agg_specs += [
        (name, *aggregate, F.desc) for name, aggregate in (after or {}).items()
    ]
    block_key = series.block_key
    preceding_window = Window.rowsBetween(Window.unboundedPreceding, -1)

    block_exprs = []
    cross_block_exprs = []
    output_exprs = {}
    for name, agg_func, input_col, direction in agg_specs:
        cross_block_window = preceding_window.partitionBy(*series.keys).orderBy(
            direction(series.block)
        )
        block_window = preceding_window.partitionBy(block_key).orderBy(
            direction(series.order)
        )
        block_exprs.append(agg_func(input_col).alias(name))
        cross_block_exprs.append(
            agg_func(name).over(cross_block_window).alias(f"_outside_{name}")
        )
        output_exprs[name] = _MERGE_FUNCTIONS[agg_func](
            agg_func(input_col).over(block_window), f"_outside_{name}"
        )
    for name, (agg_func, input_col) in (whole or {}).items():
        block_exprs.append(agg_func(input_col).alias(name))
        cross_block_exprs.append(
            agg_func(name).over(Window.partitionBy(*series.keys)).alias(name)
        )
        output_exprs[name] = F.col(name)

    cross_block_totals = (
        df.groupBy(block_key).agg(*block_exprs).select(*block_key, *cross_block_exprs)
    )
    joined = df.join(cross_block_totals, block_key, "left")
    return joined.select(
        *df.columns, *(expr.alias(name) for name, expr in output_exprs.items())
    )


def with_overlapping_blocks(
    df: DataFrame,
    position: Column,
    block_size: int,
    overlap: int,
    block_col: str = "block",
) -> DataFrame:
    """Split rows into blocks of ``block_size``, copying the last ``overlap`` of each into the next.

    Adds ``block_col`` and a ``borrowed`` flag that marks the copies. A window over one block can
    then look back up to ``overlap`` before the block's own rows.
    """
    source_block = floor_div(position, block_size)
    replicated = df.withColumn(
        block_col,
        F.explode(F.sequence(source_block, floor_div(position + overlap, block_size))),
    )
    return replicated.withColumn("borrowed", F.col(block_col) != source_block)


def with_quantile_blocks(
    df: DataFrame, order_col: str, reference_df: DataFrame
) -> DataFrame:
    """Add ``block`` for a numeric sort column that has no natural unit, such as a sparse counter.

    The blocks are approximate quantile ranges of ``reference_df``, one per shuffle partition. They
    only balance the load, so ``reference_df`` can be any cheap table with a similar distribution.
    """
    num_blocks = min(max(get_shuffle_partitions(df), 2), _MAX_QUANTILE_BLOCKS)
    probabilities = [index / num_blocks for index in range(1, num_blocks)]
    quantiles = reference_df.approxQuantile(
        order_col, probabilities, 0.25 / num_blocks
    ) or [0.0]
    splits = [-math.inf, *sorted(set(quantiles)), math.inf]
    blocks = Bucketizer(splits=splits, inputCol=order_col, outputCol="block").transform(
        df
    )
    return blocks.withColumn("block", F.col("block").cast("int"))
