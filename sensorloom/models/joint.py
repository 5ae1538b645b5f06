"""Detect multivariate anomalies in depth and value that stay below the alarm threshold."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorloom.functions.measures import is_finite, is_normal
from sensorloom.operators.readings import history_of
from sensorloom.operators.skew import skew_join
from sensorloom.schemas import ARCHIVE, DOUBLE, LONG, MEASURES, STRING, TableSpec
from sensorloom.sources.datasets import get_dataset_path, read_parquet
from sensorloom.sources.scratch import materialize, new_scratch_location
from sensorloom.sources.tables import KeyedTable

JOINT_MODELS = TableSpec(
    "joint_models",
    {
        "serial_number": STRING,
        "readings": LONG,
        "avg_depth": DOUBLE,
        "avg_value": DOUBLE,
        "stddev_depth": DOUBLE,
        "stddev_value": DOUBLE,
        "correlation": DOUBLE,
    },
    key=("serial_number",),
)

# At or above this, the measures are effectively collinear and the covariance is near-singular.
_MAX_CORRELATION = 0.9999


def fit_joint_models(readings: DataFrame, min_readings: int = 30) -> DataFrame:
    """Compute per-sensor means, standard deviations and correlation of depth and value.

    Sensors with too few readings, or with constant or collinear measures, are excluded.
    """
    has_variance = F.expr("min(depth) < max(depth) AND min(value) < max(value)")
    correlation = F.expr(
        "try_divide(covar_samp(depth, value), stddev(depth) * stddev(value))"
    )
    return (
        readings.groupBy("serial_number")
        .agg(
            F.count("*").alias("readings"),
            *(F.avg(name).alias(f"avg_{name}") for name in MEASURES),
            *(F.stddev(name).alias(f"stddev_{name}") for name in MEASURES),
            F.when(has_variance, correlation).alias("correlation"),
        )
        .where(
            (F.col("readings") >= min_readings)
            & (F.abs("correlation") < _MAX_CORRELATION)
        )
    )


def with_mahalanobis_score(readings: DataFrame, models: DataFrame) -> DataFrame:
    """Add ``score``, the squared Mahalanobis distance. Sensors without a model are dropped."""
    z_depth, z_value = (
        F.expr(f"({name} - avg_{name}) / stddev_{name}") for name in MEASURES
    )
    r = F.col("correlation")
    score = (z_depth * z_depth - 2 * r * z_depth * z_value + z_value * z_value) / (
        1 - r * r
    )
    joined_df = skew_join(readings, models, JOINT_MODELS.key)
    return joined_df.select(*readings.columns, score.alias("score"))


def find_joint_anomalies(
    spark: SparkSession, archive: str, models: str, max_score: float = 16.0
) -> DataFrame:
    """Fit and save per-sensor models, and return normal readings scoring above ``max_score``."""
    history = history_of(read_parquet(spark, archive, ARCHIVE))
    valid_readings = history.where(is_normal() & is_finite("depth"))
    readings = materialize(valid_readings.select("serial_number", "ts", *MEASURES))
    model_table = KeyedTable(spark, models, JOINT_MODELS)
    model_table.replace(fit_joint_models(readings))
    return with_mahalanobis_score(readings, model_table.read()).where(
        F.col("score") > max_score
    )


def joint_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return readings whose combination of depth and value is anomalous for their sensor."""
    models_path = new_scratch_location(spark, JOINT_MODELS.name)
    return find_joint_anomalies(spark, get_dataset_path(data_dir, ARCHIVE), models_path)
