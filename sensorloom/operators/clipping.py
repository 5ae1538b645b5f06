"""Sigma clipping: mean and standard deviation with iterative outlier removal."""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from sensorloom.operators.skew import (
    GROUP_ROW_LIMIT,
    transform_by_group_size,
    skew_join,
)
from sensorloom.sources.scratch import materialize

_BASELINE_SCHEMA = pa.schema(
    {
        "serial_number": pa.string(),
        "readings": pa.int64(),
        "rounds": pa.int32(),
        "kept": pa.int64(),
        "baseline_avg": pa.float64(),
        "baseline_stddev": pa.float64(),
    }
)


def sigma_clip(
    history: DataFrame, sigmas: float, max_passes: int, limit: int = GROUP_ROW_LIMIT
) -> DataFrame:
    """Compute each sensor's sigma-clipped mean and standard deviation.

    Values more than ``sigmas`` standard deviations from the mean are removed until none remain or
    ``max_passes`` is reached. ``rounds`` counts the passes that removed a value. Sensors with up to
    ``limit`` rows are clipped in a single task; larger ones use a distributed aggregation per pass.
    """
    if sigmas < 1:
        raise ValueError("Below one deviation, a pass could remove every value.")

    def clip_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            series = (values.values.to_numpy() for values in batch["values"])
            columns = zip(
                *(_clip_in_memory(values, sigmas, max_passes) for values in series)
            )
            yield pa.record_batch(
                [batch["serial_number"], *columns], schema=_BASELINE_SCHEMA
            )

    def clip_small_groups(df: DataFrame) -> DataFrame:
        series = df.groupBy("serial_number").agg(
            F.collect_list("value").alias("values")
        )
        return series.mapInArrow(clip_batches, from_arrow_schema(_BASELINE_SCHEMA))

    def clip_large_groups(df: DataFrame) -> DataFrame:
        return _clip_distributed(df, sigmas, max_passes)

    readings = history.select("serial_number", "value")
    return transform_by_group_size(
        readings, ["serial_number"], clip_small_groups, clip_large_groups, limit
    )


def _clip_in_memory(values: np.ndarray, sigmas: float, max_passes: int) -> tuple:
    inliers, passes = values, 0
    while passes < max_passes and inliers.min() < inliers.max():
        is_outlier = abs(inliers - inliers.mean()) > sigmas * inliers.std(ddof=1)
        if not is_outlier.any():
            break
        inliers, passes = inliers[~is_outlier], passes + 1
    return (
        len(values),
        passes,
        len(inliers),
        inliers.mean(),
        inliers.std(ddof=1) if len(inliers) > 1 else None,
    )


def _clip_distributed(readings: DataFrame, sigmas: float, max_passes: int) -> DataFrame:
    """Run sigma clipping with one distributed aggregation per pass.

    The inliers always form a value range, so the state between passes is one small row per sensor.
    """
    agg_exprs = (
        F.count("*").alias("kept"),
        F.avg("value").alias("baseline_avg"),
        F.stddev("value").alias("baseline_stddev"),
        F.min("value").alias("low"),
        F.max("value").alias("high"),
    )
    threshold = sigmas * F.col("baseline_stddev")
    max_deviation = F.expr("greatest(high - baseline_avg, baseline_avg - low)")
    has_outliers = F.expr("low < high") & (max_deviation > threshold)
    is_inlier = F.expr("value BETWEEN low AND high") & (
        F.expr("abs(value - baseline_avg)") <= threshold
    )

    stats = readings.groupBy("serial_number").agg(
        F.count("*").alias("readings"), *agg_exprs
    )
    final_stats = []
    for passes in range(max_passes + 1):
        needs_clipping = has_outliers & F.lit(passes < max_passes)
        stats = materialize(stats).withColumn("rounds", F.lit(passes))
        final_stats.append(stats.where(~needs_clipping))
        if stats.where(needs_clipping).isEmpty():
            break
        inliers = skew_join(
            readings, stats.where(needs_clipping), ["serial_number"]
        ).where(is_inlier)
        stats = inliers.groupBy("serial_number", "readings").agg(*agg_exprs)
    return reduce(DataFrame.unionByName, final_stats).select(_BASELINE_SCHEMA.names)
