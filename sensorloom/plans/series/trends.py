"""Changes in sensor baselines: drift, level shifts and maintenance effects."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorloom.functions.clock import DAY, HOUR, elapsed_micros
from sensorloom.functions.measures import is_alarm, is_finite, is_normal
from sensorloom.operators.ordered import with_running_aggregates
from sensorloom.operators.readings import (
    SENSOR_SERIES_BY_HOUR,
    get_latest_write_time,
    history_of,
    get_latest_writes,
    normalize_readings,
)
from sensorloom.operators.skew import skew_join
from sensorloom.schemas import ARCHIVE, META
from sensorloom.sources.datasets import load, load_history


def fit_trends(
    archive: DataFrame, min_readings: int = 10, max_clock_skew: int = 72 * HOUR
) -> DataFrame:
    """Fit a least-squares line to each sensor's normal values.

    Readings more than ``max_clock_skew`` from their arrival time are excluded as clock errors.
    """
    # Measure time relative to the latest write to preserve floating-point precision in the sums.
    time_offset = elapsed_micros(get_latest_write_time(archive), "ts").cast("double")
    has_variation = F.min("value") < F.max("value")
    slope = F.when(has_variation, F.regr_slope("value", time_offset)).otherwise(0.0)
    r_squared = F.try_divide(slope * slope * F.var_pop(time_offset), F.var_pop("value"))
    return (
        history_of(archive)
        .where(
            is_normal() & (F.abs(elapsed_micros("ts", "written_at")) <= max_clock_skew)
        )
        .groupBy("serial_number")
        .agg(
            F.count("*").alias("readings"),
            (slope * DAY).alias("slope_per_day"),
            (F.avg("value") + slope * (F.max(time_offset) - F.avg(time_offset))).alias(
                "fitted_last"
            ),
            F.when(has_variation, r_squared).alias("r_squared"),
        )
        .where(F.col("readings") >= min_readings)
    )


def drift_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the drift in each sensor's normal values to find sensors that need calibration."""
    return fit_trends(load(spark, data_dir, ARCHIVE))


def find_level_shifts(history: DataFrame, min_segment_size: int = 10) -> DataFrame:
    """Find the change point that explains the most variance in each sensor's normal values.

    A split's gain (reduction in squared error) depends only on the counts and sums of its two
    segments, so one running sum scores every split. Gains are rounded to 36 bits and ties go to
    the earliest split; otherwise floating-point summation order would decide between equal splits.
    """
    segment_stats = with_running_aggregates(
        history.where(is_normal()),
        SENSOR_SERIES_BY_HOUR,
        before={"rows_before": (F.sum, F.lit(1)), "sum_before": (F.sum, "value")},
        whole={"all_rows": (F.sum, F.lit(1)), "sum_of_all": (F.sum, "value")},
    ).selectExpr(
        "*",
        "all_rows - rows_before AS rows_after",
        "try_divide(sum_before, rows_before) AS avg_before",
        "(sum_of_all - sum_before) / (all_rows - rows_before) AS avg_after",
    )
    gain = F.expr("pow(avg_after - avg_before, 2) / (1 / rows_before + 1 / rows_after)")
    is_valid_split = F.least("rows_before", "rows_after") >= min_segment_size
    splits = segment_stats.withColumn("gain", F.when(is_valid_split, gain))
    rounding_step = F.expr("pow(2, floor(log2(gain)) - 36)")
    loss = -F.zeroifnull(F.rint(F.try_divide("gain", rounding_step)) * rounding_step)
    candidate = F.struct(loss, "ts", "avg_before", "avg_after", "gain")
    return (
        splits.groupBy("serial_number")
        .agg(
            F.count("*").alias("readings"),
            F.min(F.when(F.isnotnull("gain"), candidate)).alias("best"),
            F.expr("var_pop(value) * count(*) AS total"),
            F.expr("min(value) < max(value) AS varies"),
        )
        .where("varies AND best IS NOT NULL")
        .selectExpr(
            "serial_number",
            "readings",
            "best.ts AS shift_ts",
            "best.avg_before",
            "best.avg_after",
            "try_divide(best.gain, total) AS explained",
        )
    )


def level_shift_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the strongest level shift in each sensor's normal values."""
    return find_level_shifts(load_history(spark, data_dir))


def compare_maintenance(
    archive: DataFrame, meta: DataFrame, span: int = 2 * DAY
) -> DataFrame:
    """Compare readings, alarms and normal mean within ``span`` before and after ``main_date``.

    Few rows are that close to a maintenance date, so the time filter runs before deduplication.
    """
    offset = elapsed_micros("main_date", "ts")
    aggregates = []
    for period, in_period in {"before": offset < 0, "after": offset >= 0}.items():
        aggregates += [
            F.count_if(in_period).alias(f"readings_{period}"),
            F.count_if(in_period & is_alarm()).alias(f"alarms_{period}"),
            F.avg(F.when(in_period & ~is_alarm(), F.col("value"))).alias(
                f"normal_avg_{period}"
            ),
        ]
    readings = normalize_readings(archive).select(
        "seq", "written_at", "serial_number", "ts", "value"
    )
    with_maintenance_date = skew_join(
        readings, meta.select("serial_number", "main_date"), META.key
    )
    return (
        get_latest_writes(
            with_maintenance_date.where((offset >= -span) & (offset < span))
        )
        .where(is_finite())
        .groupBy("serial_number", "main_date")
        .agg(*aggregates)
        .where("readings_before > 0 AND readings_after > 0")
    )


def maintenance_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each sensor's baseline and alarms in the two days before and after maintenance."""
    return compare_maintenance(
        load(spark, data_dir, ARCHIVE), load(spark, data_dir, META)
    )
