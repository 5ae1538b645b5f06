"""Forecast each sensor's hourly mean one day ahead."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorloom.functions.clock import DAY, HOUR, elapsed_micros, period_start
from sensorloom.functions.measures import is_normal
from sensorloom.models.daily_cycle import (
    predict,
    solve_coefficients,
    weighted_sum_aggregates,
    with_regression_terms,
)
from sensorloom.models.evaluation import holdout_start, next_run_path, report_metrics
from sensorloom.operators.readings import history_of
from sensorloom.schemas import ARCHIVE
from sensorloom.sources.datasets import get_dataset_path, read_parquet
from sensorloom.sources.scratch import materialize, new_scratch_location

# Lower bound on the decay weight, so a level can still be fitted after years of inactivity.
_MIN_WEIGHT = 1e-9


def forecast_day(
    history: DataFrame, day_start: Column, min_hours: int = 10, half_life: int = DAY
) -> DataFrame:
    """Forecast one day's hourly means from earlier data, and return them with the actual values.

    A daily cycle is fitted per sensor, with exponentially decaying weights so that it tracks
    recent conditions. ``baseline`` is the unweighted average of the sensor's earlier hourly means.
    """
    hourly_means = (
        history.where(is_normal())
        .groupBy("serial_number", "hour", period_start("ts", HOUR).alias("hour_start"))
        .agg(F.avg("value").alias("actual"))
        .drop("hour")
    )
    age = elapsed_micros("hour_start", day_start)
    weight = F.greatest(F.pow(0.5, age / half_life), F.lit(_MIN_WEIGHT))
    sums = (
        with_regression_terms(hourly_means.where(age > 0), "hour_start", "actual")
        .withColumn("weight", weight)
        .groupBy("serial_number")
        .agg(
            F.count("*").alias("hours"),
            F.avg("actual").alias("baseline"),
            *weighted_sum_aggregates("weight"),
        )
        .where(F.col("hours") >= min_hours)
    )
    return (
        hourly_means.where((age <= 0) & (age > -DAY))
        .join(solve_coefficients(sums), "serial_number")
        .select(
            *hourly_means.columns, "baseline", predict("hour_start").alias("forecast")
        )
    )


def backtest_forecast(spark: SparkSession, archive: str, output: str) -> DataFrame:
    """Forecast the archive's last day, and save error metrics for the forecast and baseline."""
    archive_df = read_parquet(spark, archive, ARCHIVE)
    forecasts = materialize(
        forecast_day(history_of(archive_df), holdout_start(archive_df))
    )
    report_metrics(
        forecasts,
        next_run_path(spark, output),
        hours=F.count("*"),
        forecast_mean_absolute_error=F.expr("avg(abs(forecast - actual))"),
        baseline_mean_absolute_error=F.expr("avg(abs(baseline - actual))"),
    )
    return forecasts


def value_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sensor's forecast, baseline and actual hourly means for the last day."""
    output = new_scratch_location(spark, "forecast")
    return backtest_forecast(spark, get_dataset_path(data_dir, ARCHIVE), output)
