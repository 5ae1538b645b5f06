"""I/O for the input tables in a data directory, each stored as ``<table name>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sensorloom.operators.readings import history_of
from sensorloom.schemas import ARCHIVE, FRAMES, TableSpec
from sensorloom.sources import folders
from sensorloom.sources.topics import read_frames


def get_dataset_path(data_dir: str, spec: TableSpec) -> str:
    return f"{data_dir}/{spec.name}.parquet"


def read_parquet(spark: SparkSession, location: str, spec: TableSpec) -> DataFrame:
    """Read the declared columns, dropping any extras added by partition discovery."""
    return spark.read.schema(spec.schema).parquet(location).selectExpr(*spec.columns)


def append_missing(messages_df: DataFrame, location: str) -> None:
    """Append rows to a plain Parquet directory, skipping those whose ``seq`` already exists."""
    spark = messages_df.sparkSession
    if folders.exists(spark, location):
        existing_df = spark.read.schema("seq long").parquet(location).select("seq")
        messages_df = messages_df.join(existing_df, "seq", "left_anti")
    messages_df.write.mode("append").parquet(location)


def load(spark: SparkSession, data_dir: str, spec: TableSpec) -> DataFrame:
    return read_parquet(spark, get_dataset_path(data_dir, spec), spec)


def load_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the archive, deduplicated to the latest write per sensor and millisecond."""
    return history_of(load(spark, data_dir, ARCHIVE))


def stream_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the stored inbound topic as a streaming DataFrame."""
    return read_frames(spark, get_dataset_path(data_dir, FRAMES))
