"""Exact percentiles for groups of any size."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sensorloom.operators.skew import (
    GROUP_ROW_LIMIT,
    transform_by_group_size,
    lookup_join,
    skew_join,
)
from sensorloom.sources.scratch import materialize

_NUM_BUCKETS = 64


def exact_percentiles(
    df: DataFrame,
    keys: Sequence[str],
    column: str,
    percentiles: Mapping[str, float],
    *aggregates: Column,
    limit: int = GROUP_ROW_LIMIT,
) -> DataFrame:
    """Compute the named percentiles of ``column`` and any additional aggregates per group.

    Values must be finite. The percentile for a fraction p is at position p * (n - 1) of the sorted
    values, with linear interpolation. Spark's built-in aggregate holds a group's values in memory,
    so it is only used for groups of up to ``limit`` rows. Larger groups are iteratively narrowed
    to the value ranges that contain the target ranks.
    """

    def aggregate_small_groups(groups: DataFrame) -> DataFrame:
        percentile_agg = F.percentile(column, list(percentiles.values())).alias(
            "_found"
        )
        output_cols = {
            name: F.col("_found")[index] for index, name in enumerate(percentiles)
        }
        return (
            groups.groupBy(*keys)
            .agg(*aggregates, percentile_agg)
            .withColumns(output_cols)
            .drop("_found")
        )

    def aggregate_large_groups(groups: DataFrame) -> DataFrame:
        sizes = materialize(
            groups.groupBy(*keys).agg(*aggregates, F.count("*").alias("_size"))
        )
        value_counts = groups.groupBy(*keys, F.col(column).alias("_value")).count()
        candidates = skew_join(value_counts, sizes.select(*keys, "_size"), keys)
        return sizes.join(
            _select_ranks(candidates, keys, percentiles, limit), list(keys)
        ).drop("_size")

    return transform_by_group_size(
        df, keys, aggregate_small_groups, aggregate_large_groups, limit
    )


def _select_ranks(
    value_counts: DataFrame,
    keys: Sequence[str],
    percentiles: Mapping[str, float],
    limit: int,
) -> DataFrame:
    """Compute percentiles from distinct ``_value`` rows and their ``count``.

    Candidates are grouped into value ranges, each identified by ``_below``, the number of the
    group's values below the range. Ranges are split until each fits in a task, then sorted.
    """
    positions = {
        name: (F.col("_size") - 1) * fraction for name, fraction in percentiles.items()
    }
    range_key = [*keys, "_size", "_below"]
    candidates = materialize(value_counts.withColumn("_below", F.lit(0).cast("long")))
    while (
        not candidates.groupBy(range_key)
        .count()
        .where(F.col("count") > limit)
        .isEmpty()
    ):
        candidates = materialize(
            _narrow_candidate_ranges(candidates, range_key, list(positions.values()))
        )

    window = Window.partitionBy(range_key).orderBy("_value")
    ranked = candidates.withColumn(
        "_through", F.col("_below") + F.sum("count").over(window)
    )

    def interpolate(position: Column) -> Column:
        low, high = (
            F.min(F.when(F.col("_through") > rank, F.col("_value")))
            for rank in (F.floor(position), F.ceil(position))
        )
        return low + (high - low) * (position - F.floor(position))

    percentile_aggs = (
        interpolate(position).alias(name) for name, position in positions.items()
    )
    return ranked.groupBy(*keys, "_size").agg(*percentile_aggs).drop("_size")


def _narrow_candidate_ranges(
    candidates: DataFrame, range_key: list[str], positions: list[Column]
) -> DataFrame:
    """Bucket each range by approximate quantiles and keep the buckets containing a target rank.

    Only the bucket boundaries are approximate; the counts are exact.
    """
    quantiles = [index / _NUM_BUCKETS for index in range(1, _NUM_BUCKETS)]
    boundaries = candidates.groupBy(range_key).agg(
        F.percentile_approx("_value", quantiles, 4 * _NUM_BUCKETS).alias("_cuts")
    )
    bucket_index = F.size(
        F.filter("_cuts", lambda boundary: boundary < F.col("_value"))
    )
    bucketed = lookup_join(candidates, boundaries, range_key).withColumn(
        "_slice", bucket_index
    )

    window = Window.partitionBy(range_key).orderBy("_slice")
    first_rank = F.col("_first")
    bucket_size = F.col("_weight")
    contains_target = F.exists(
        F.array(positions),
        lambda pos: (F.ceil(pos) >= first_rank)
        & (F.floor(pos) < first_rank + bucket_size),
    )
    target_buckets = (
        bucketed.groupBy(*range_key, "_slice")
        .agg(F.sum("count").alias("_weight"))
        .withColumn(
            "_first", F.col("_below") + F.sum(bucket_size).over(window) - bucket_size
        )
        .where(contains_target)
    )
    narrowed = lookup_join(
        bucketed.drop("_cuts"), target_buckets, [*range_key, "_slice"]
    )
    return narrowed.withColumn("_below", first_rank).select(candidates.columns)
