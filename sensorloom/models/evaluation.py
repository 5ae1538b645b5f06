"""Holdout evaluation and versioned run directories shared by all models."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession

from sensorloom.functions.clock import DAY, period_start
from sensorloom.operators.readings import get_latest_write_time
from sensorloom.sources import folders

log = logging.getLogger(__name__)


def holdout_start(archive_df: DataFrame) -> Column:
    """Return the exclusive training cutoff: the start of the day of the archive's latest write."""
    return period_start(get_latest_write_time(archive_df), DAY)


def next_run_path(spark: SparkSession, output: str) -> str:
    """Return the next ``output/run=<number>`` path, so reruns do not overwrite earlier runs."""
    run_numbers = (
        int(name.partition("=")[2])
        for (name,) in folders.list_glob_matches(spark, output, "run=*")
    )
    return f"{output}/run={max(run_numbers, default=-1) + 1:06d}"


def latest_run_path(spark: SparkSession, output: str) -> str:
    """Return the path of the latest run that successfully saved its metrics."""
    completed_runs = folders.list_glob_matches(
        spark, output, "run=*", "metrics", "_SUCCESS"
    )
    if not completed_runs:
        raise FileNotFoundError(f"No finished run in {output}")
    return f"{output}/{max(completed_runs)[0]}"


def report_metrics(
    predictions: DataFrame, run_path: str, **metrics: Column
) -> dict[str, float | None]:
    """Compute the metrics, save them as JSON in ``run_path/metrics``, then log and return them."""
    metrics_path = f"{run_path}/metrics"
    metrics_df = predictions.agg(
        *(metric.alias(name) for name, metric in metrics.items())
    )
    metrics_df.write.json(metrics_path, ignoreNullFields=False)
    metric_values = (
        predictions.sparkSession.read.schema(metrics_df.schema)
        .json(metrics_path)
        .first()
        .asDict()
    )
    log.info("%s: %s", metrics_path, metric_values)
    return metric_values
