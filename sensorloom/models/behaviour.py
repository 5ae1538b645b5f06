"""Cluster sensors by behaviour, without using registry metadata."""

from __future__ import annotations

from functools import partial

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import SQLTransformer, StandardScaler, VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorloom.functions.measures import finite_or_null, is_finite, is_normal
from sensorloom.models.evaluation import next_run_path, report_metrics
from sensorloom.operators.readings import history_of
from sensorloom.schemas import ARCHIVE
from sensorloom.session import run_concurrently
from sensorloom.sources.datasets import get_dataset_path, read_parquet
from sensorloom.sources.scratch import materialize, new_scratch_location

FEATURES = ["avg_value", "stddev_value", "avg_depth", "stddev_depth"]


def build_behaviour_features(history: DataFrame, min_readings: int = 20) -> DataFrame:
    """Compute the mean and stddev of value and depth over each sensor's normal readings."""
    statistics = (
        _overflow_safe_aggregate(*name.split("_")).alias(name) for name in FEATURES
    )
    return (
        history.where(is_normal() & is_finite("depth"))
        .groupBy("serial_number")
        .agg(F.count("*").alias("readings"), *statistics)
        .where(F.col("readings") >= min_readings)
        .drop("readings")
    )


def cluster_sensors(
    spark: SparkSession, archive: str, output: str, clusters: int = 4, starts: int = 4
) -> DataFrame:
    """Cluster sensors with k-means on standardized features, keeping the lowest-cost restart.

    The scalers and centroids are saved as a ``PipelineModel`` in a new run under ``output``. It
    assigns new sensors to clusters given the output of ``build_behaviour_features``.
    """
    sensors = materialize(
        build_behaviour_features(history_of(read_parquet(spark, archive, ARCHIVE)))
    )
    if sensors.isEmpty():
        return sensors.withColumn("cluster", F.lit(0))
    assembler = VectorAssembler(
        inputCols=[f"unit_{name}" for name in FEATURES], outputCol="unit"
    )
    scaler = StandardScaler(inputCol="unit", outputCol="features", withMean=True)
    scaling_model = Pipeline(
        stages=[_build_max_abs_scaler(sensors), assembler, scaler]
    ).fit(sensors)
    scaled_df = scaling_model.transform(sensors)
    # Spark's k-means can fail if k exceeds the number of distinct points.
    k = max(sensors.select(FEATURES).distinct().limit(clusters).count(), 2)
    fit_tasks = (
        partial(
            KMeans(k=k, predictionCol="cluster", maxIter=100, seed=seed).fit, scaled_df
        )
        for seed in range(starts)
    )
    best_model = min(
        run_concurrently(spark, fit_tasks),
        key=lambda fitted: fitted.summary.trainingCost,
    )
    model = PipelineModel([*scaling_model.stages, best_model])
    run_path = next_run_path(spark, output)
    model.save(f"{run_path}/model")
    report_metrics(
        sensors,
        run_path,
        sensors=F.count("*"),
        cost=F.lit(best_model.summary.trainingCost),
    )
    return model.transform(sensors).select(*sensors.columns, "cluster")


def behaviour_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sensor's behaviour features and its assignment to one of four clusters."""
    output = new_scratch_location(spark, "behaviour")
    return cluster_sensors(spark, get_dataset_path(data_dir, ARCHIVE), output)


def _overflow_safe_aggregate(function_name: str, measure: str) -> Column:
    """Aggregate ``measure``, falling back to values rescaled by a power of two on overflow."""
    unscaled = F.call_function(function_name, measure)
    scaled = F.call_function(function_name, F.col(measure) / 2.0**600)
    return F.when(is_finite(unscaled), unscaled).otherwise(scaled * 2.0**600)


def _build_max_abs_scaler(sensors: DataFrame) -> SQLTransformer:
    """Build a transformer that divides each feature by its maximum finite absolute value.

    This prevents variance overflow without changing the standardized features. An infinite
    standard deviation is treated as the maximum.
    """
    max_abs_values = sensors.agg(
        *(F.max(F.abs(finite_or_null(name))) for name in FEATURES)
    ).first()
    scaled_exprs = (
        f"IF({name} = double('inf'), 1D, {name} / double('{max_abs or 1.0!r}')) AS unit_{name}"
        for name, max_abs in zip(FEATURES, max_abs_values)
    )
    return SQLTransformer(
        statement=f"SELECT *, {', '.join(scaled_exprs)} FROM __THIS__"
    )
