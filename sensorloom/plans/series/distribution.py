"""Value distributions: percentiles, robust baselines and random samples."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sensorloom.functions.clock import utc_day
from sensorloom.functions.measures import is_finite
from sensorloom.operators.clipping import sigma_clip
from sensorloom.operators.keyed import top_n_per_key
from sensorloom.operators.percentiles import exact_percentiles
from sensorloom.operators.readings import distinct_messages, is_valid
from sensorloom.operators.skew import skew_join
from sensorloom.schemas import ARCHIVE, MEASURES, META
from sensorloom.sources.datasets import load, load_history

# Accuracy for percentile_approx; the relative rank error is 1 / accuracy.
_QUANTILE_ACCURACY = 2_000


def value_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact daily percentiles of each sensor's finite values."""
    readings = load_history(spark, data_dir).where(is_finite())
    return exact_percentiles(
        readings.select("serial_number", utc_day("ts").alias("day"), "value"),
        ["serial_number", "day"],
        "value",
        {"p05": 0.05, "p50": 0.5, "p95": 0.95, "p99": 0.99},
        F.count("*").alias("readings"),
    )


def estimate_quantiles(
    archive: DataFrame, meta: DataFrame, percents: Sequence[int]
) -> DataFrame:
    """Estimate quantiles of finite values per sensor type and day using fixed-size sketches."""
    probabilities = [percent / 100 for percent in percents]
    readings = archive.where(is_valid() & is_finite()).select(
        "serial_number", "ts", "value"
    )
    sensor_types = meta.select(
        "serial_number", F.lower("sensor_type").alias("sensor_type")
    )
    return (
        skew_join(readings, sensor_types, META.key, "left")
        .fillna({"sensor_type": "unknown"})
        .groupBy("sensor_type", utc_day("ts").alias("day"))
        .agg(
            F.count("*").alias("readings"),
            F.percentile_approx("value", probabilities, _QUANTILE_ACCURACY).alias(
                "estimates"
            ),
        )
        .select("*", F.explode(F.map_from_arrays(F.lit(list(percents)), "estimates")))
        .selectExpr(
            "sensor_type", "day", "key AS percent", "readings", "value AS estimate"
        )
    )


def approx_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily value quantiles for each sensor type across the fleet."""
    archive = load(spark, data_dir, ARCHIVE)
    meta = load(spark, data_dir, META)
    return estimate_quantiles(archive, meta, (5, 50, 95, 99))


def clipped_baselines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each sensor's baseline level and spread using iterative 3-sigma clipping."""
    return sigma_clip(
        load_history(spark, data_dir).where(is_finite()), sigmas=3.0, max_passes=20
    )


def draw_sample(archive: DataFrame, sample_size: int = 20, seed: int = 0) -> DataFrame:
    """Draw a uniform random sample of up to ``sample_size`` messages per sensor.

    Messages are ranked by a hash of ``seq``, so row order and task retries do not affect the sample.
    """
    messages = distinct_messages(archive, "serial_number", "ts", *MEASURES)
    population_sizes = messages.groupBy("serial_number").agg(
        F.count("*").alias("population")
    )
    sampled = top_n_per_key(
        messages,
        ["serial_number"],
        [F.xxhash64(F.lit(seed), "seq")],
        sample_size,
        "draw",
    )
    row_number = F.row_number().over(Window.partitionBy("serial_number").orderBy("seq"))
    return (
        sampled.withColumn("pick", row_number)
        .join(population_sizes, "serial_number")
        .select("serial_number", "pick", "population", "seq", "ts", *MEASURES)
    )


def sample_per_sensor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a reproducible random sample of 20 readings per sensor for notebooks and spot checks."""
    return draw_sample(load(spark, data_dir, ARCHIVE))
