"""Heatmaps, nearest-neighbour search and spatial clustering based on registry coordinates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorloom.functions.clock import utc_day
from sensorloom.functions.geo import parse_coordinate
from sensorloom.functions.measures import is_alarm, is_finite
from sensorloom.operators.skew import lookup_join
from sensorloom.operators.spatial import find_nearest_neighbours, cluster_by_distance
from sensorloom.schemas import META
from sensorloom.sources.datasets import load, load_history


def filter_valid_coordinates(meta: DataFrame) -> DataFrame:
    """Keep sensors with valid coordinates, adding numeric ``lat`` and ``lon`` columns."""
    coordinates = {
        "lat": parse_coordinate("latitude", 90),
        "lon": parse_coordinate("longitude", 180),
    }
    return meta.withColumns(coordinates).dropna(subset=list(coordinates))


def _get_sensor_points(meta: DataFrame) -> DataFrame:
    """Return sensors with valid coordinates, except the (0, 0) placeholder for "not measured"."""
    return (
        filter_valid_coordinates(meta)
        .where("lat != 0 OR lon != 0")
        .withColumnRenamed("serial_number", "id")
    )


def aggregate_by_grid_cell(
    history: DataFrame, meta: DataFrame, cells_per_degree: int = 4
) -> DataFrame:
    """Aggregate finite values by day and latitude/longitude grid cell."""
    cell_cols = [
        F.floor(F.col(axis) * cells_per_degree).cast("int").alias(f"cell_{axis}")
        for axis in ("lat", "lon")
    ]
    return (
        history.where(is_finite())
        .groupBy("serial_number", utc_day("ts").alias("day"))
        .agg(
            F.count("*").alias("readings"),
            F.count_if(is_alarm()).alias("alarms"),
            F.sum("value").alias("total"),
        )
        .join(
            filter_valid_coordinates(meta).select("serial_number", *cell_cols),
            "serial_number",
        )
        .groupBy("cell_lat", "cell_lon", "day")
        .agg(
            F.count("*").alias("sensors"),
            F.sum("readings").alias("readings"),
            F.sum("alarms").alias("alarms"),
            (F.sum("total") / F.sum("readings")).alias("avg_value"),
        )
    )


def geo_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a daily heatmap of mean values and alarm counts on a quarter-degree grid."""
    return aggregate_by_grid_cell(
        load_history(spark, data_dir), load(spark, data_dir, META)
    )


def find_backup_sensors(
    meta: DataFrame, max_neighbours: int = 3, max_distance_m: float = 1_000.0
) -> DataFrame:
    """Find nearest neighbours among active sensors of the same type (ignoring case) in any hive."""
    active_sensors = _get_sensor_points(meta).where(
        "sensor_type IS NOT NULL AND retired IS NOT TRUE"
    )
    points = active_sensors.select(
        "id", "lat", "lon", F.lower("sensor_type").alias("kind")
    )
    neighbours = find_nearest_neighbours(points, "kind", max_neighbours, max_distance_m)
    return neighbours.toDF(
        "serial_number", "neighbour_rank", "neighbour_serial", "distance_m"
    )


def nearest_sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the three nearest backup sensors within a kilometre of each active sensor."""
    return find_backup_sensors(load(spark, data_dir, META))


def find_installations(meta: DataFrame, max_distance_m: float = 50.0) -> DataFrame:
    """Cluster sensors by single linkage within ``max_distance_m`` and count hives per cluster."""
    sensors = cluster_by_distance(
        _get_sensor_points(meta).select("id", "lat", "lon", "hive_num"), max_distance_m
    )
    clusters = sensors.groupBy("component").agg(
        F.min("id").alias("cluster_id"),
        F.count("*").alias("cluster_size"),
        F.count_distinct("hive_num").alias("hives"),
    )
    return lookup_join(sensors, clusters, ["component"]).selectExpr(
        "id AS serial_number", "cluster_id", "cluster_size", "hives"
    )


def geo_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer physical installations from coordinates alone, to cross-check the registered hives."""
    return find_installations(load(spark, data_dir, META))
