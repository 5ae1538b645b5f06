"""Estimate a sensor's readings from the other sensors in its hive, to impute values in outages.

Each sensor is modelled as its own daily cycle plus its response to a hive-wide common factor. In
each time slot, that factor is the mean standardized residual of the hive's other sensors.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorloom.functions.clock import DAY, shifted
from sensorloom.functions.measures import finite_or_null, is_normal
from sensorloom.models.daily_cycle import (
    predict,
    solve_coefficients,
    weighted_sum_aggregates,
    with_regression_terms,
)
from sensorloom.models.evaluation import holdout_start, next_run_path, report_metrics
from sensorloom.operators.readings import group_by_slot, history_of
from sensorloom.operators.skew import lookup_join, skew_join
from sensorloom.schemas import ARCHIVE, META
from sensorloom.sources.datasets import get_dataset_path, read_parquet
from sensorloom.sources.scratch import materialize, new_scratch_location
from sensorloom.sources.tables import open_table

_SLOT_KEY = ["hive_num", "slot_start"]
# Soft-clip residuals at this many stddevs, so one faulty sensor cannot dominate the common factor.
_MAX_DEVIATION = 4
# Sum residuals as fixed-point integers, so a sensor's own contribution can be subtracted exactly.
_STEPS_PER_SPREAD = 10**6


def estimate_day(
    history: DataFrame, meta: DataFrame, day_start: Column, min_slots: int = 10
) -> DataFrame:
    """Compute each sensor's ``estimate`` for the day's slots in which another in its hive reports.

    Only sensors with at least ``min_slots`` ten-minute means before ``day_start`` are included.
    ``baseline`` is the average of those means. ``actual`` is the sensor's own mean in the slot,
    which is never used for its estimate.
    """
    slot_means = materialize(
        group_by_slot(history.where(is_normal())).agg(F.avg("value").alias("actual"))
    )
    is_training = F.col("slot_start") < day_start
    daily_cycles = materialize(
        _fit_daily_cycles(slot_means.where(is_training), meta, min_slots)
    )

    residual = F.col("actual") - predict("slot_start")
    clipped_z_score = (
        F.tanh(F.try_divide(residual, _MAX_DEVIATION * F.col("spread")))
        * _MAX_DEVIATION
    )
    quantized_z_score = F.zeroifnull(
        (clipped_z_score * _STEPS_PER_SPREAD).try_cast("long")
    )
    residuals = materialize(
        skew_join(slot_means, daily_cycles, META.key).select(
            *META.key,
            *_SLOT_KEY,
            "actual",
            residual.alias("residual"),
            quantized_z_score.alias("swing"),
        )
    )
    hive_totals = materialize(
        residuals.groupBy(_SLOT_KEY).agg(
            F.sum("swing").alias("swings"), F.count("*").alias("crowd")
        )
    )
    n_peers = F.col("crowd") - F.isnotnull("swing").cast("int")
    # Adding 1 to the denominator shrinks the common factor towards zero when few peers report.
    common_factor = (
        (F.col("swings") - F.zeroifnull("swing")) / (n_peers + 1) / _STEPS_PER_SPREAD
    )
    exposures = (
        skew_join(residuals.where(is_training), hive_totals, _SLOT_KEY)
        .groupBy(*META.key)
        .agg(
            (
                F.sum(common_factor * F.col("residual")) / (F.sum(common_factor**2) + 1)
            ).alias("exposure")
        )
    )

    target_slots = hive_totals.where(
        ~is_training & (F.col("slot_start") < shifted(day_start, DAY))
    )
    return (
        skew_join(
            lookup_join(daily_cycles, exposures, META.key), target_slots, ["hive_num"]
        )
        .join(residuals, [*META.key, *_SLOT_KEY], "left")
        .where(n_peers > 0)
        .withColumn(
            "estimate", predict("slot_start") + F.col("exposure") * common_factor
        )
        .withColumn(
            "estimate",
            F.coalesce(
                finite_or_null("estimate"), finite_or_null("baseline"), F.lit(0.0)
            ),
        )
        .select(*META.key, "slot_start", "actual", "baseline", "estimate")
    )


def _fit_daily_cycles(
    slot_means: DataFrame, meta: DataFrame, min_slots: int
) -> DataFrame:
    return solve_coefficients(
        with_regression_terms(slot_means, "slot_start", "actual")
        .groupBy(*META.key)
        .agg(F.avg("actual").alias("baseline"), *weighted_sum_aggregates())
        .where(F.col("w") >= min_slots)
        .join(meta.select(*META.key, "hive_num").dropna(), *META.key)
    )


def backtest_virtual_sensors(
    spark: SparkSession, archive: str, registry: str, output: str
) -> DataFrame:
    """Estimate the archive's last day, and save error metrics for the estimate and baseline."""
    archive_df = read_parquet(spark, archive, ARCHIVE)
    meta = open_table(spark, registry, META)
    estimates = materialize(
        estimate_day(
            history_of(archive_df), meta.read_checked(), holdout_start(archive_df)
        )
    )
    report_metrics(
        estimates,
        next_run_path(spark, output),
        cells=F.count("actual"),
        estimate_mean_absolute_error=F.expr("avg(abs(estimate - actual))"),
        baseline_mean_absolute_error=F.expr("avg(abs(baseline - actual))"),
    )
    return estimates


def virtual_sensor_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each sensor's readings on the last day from the other sensors in its hive."""
    input_paths = (get_dataset_path(data_dir, spec) for spec in (ARCHIVE, META))
    return backtest_virtual_sensors(
        spark, *input_paths, new_scratch_location(spark, "virtual_sensors")
    )
