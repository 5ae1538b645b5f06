"""Batch jobs that decode and validate raw frames, and encode the archive for replay."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorloom.operators.frames import (
    Dialect,
    decode,
    fault_reason,
    is_encodable,
    payload,
)
from sensorloom.operators.readings import is_valid, deduplicate_by_seq
from sensorloom.schemas import ARCHIVE, FRAMES, READING_COLUMNS
from sensorloom.sources.batches import SNAPSHOT, BatchFolder
from sensorloom.sources.datasets import (
    append_missing,
    load,
    get_dataset_path,
    read_parquet,
)
from sensorloom.sources.scratch import new_scratch_location


def frames_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode frames into typed readings with minute labels, without failing on malformed input."""
    return decode(load(spark, data_dir, FRAMES)).select(
        "seq", "broker_ts", *READING_COLUMNS
    )


def validate_frames(spark: SparkSession, frames: str, output: str) -> DataFrame:
    """Validate frames and partition them into ``outcome=readings`` and ``outcome=quarantine``.

    Each run adds a batch under ``output`` in a single write, so every frame lands in exactly one
    partition. Returns the frames with validation errors. A frame that is only missing a measurement
    is included, but is not marked ``rejected``.
    """
    validated = decode(read_parquet(spark, frames, FRAMES)).withColumn(
        "reason", fault_reason()
    )
    classified = validated.withColumns(
        {
            "payload": F.when(F.isnotnull("reason"), F.col("payload")),
            "outcome": F.when(is_valid(), "readings").otherwise("quarantine"),
        }
    )
    batches = BatchFolder(spark, output)
    batch_path = batches.path(
        batches.add(classified, kind=SNAPSHOT, partition_by="outcome")
    )
    errors = (
        spark.read.schema(classified.schema)
        .parquet(batch_path)
        .where(F.isnotnull("reason"))
    )
    return errors.selectExpr(
        "seq", "reason", "outcome = 'quarantine' AS rejected", "payload"
    )


def frames_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the frames with validation errors, each with the first matching reason."""
    return validate_frames(
        spark, get_dataset_path(data_dir, FRAMES), new_scratch_location(spark, "frames")
    )


def replay_archive(
    spark: SparkSession,
    archive: str,
    topic: str,
    quarantine: str,
    dialect: Dialect = "epoch_hour",
) -> None:
    """Encode archived messages as frames and write them to a directory for streaming ingestion.

    Messages that cannot be encoded are quarantined. A rerun appends only missing messages.
    """
    archive_df = read_parquet(spark, archive, ARCHIVE)
    append_missing(deduplicate_by_seq(archive_df.where(~is_encodable())), quarantine)
    frames = deduplicate_by_seq(archive_df.where(is_encodable())).select(
        "seq",
        F.lit(0).alias("topic_partition"),
        F.col("seq").alias("topic_offset"),
        F.col("written_at").alias("broker_ts"),
        F.lit(None).cast("string").alias("msg_key"),
        payload(dialect).alias("payload"),
    )
    append_missing(frames, topic)


def frames_replay_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the archive encoded as wire-format frames."""
    topic = new_scratch_location(spark, "replay")
    quarantine = new_scratch_location(spark, "quarantine")
    replay_archive(spark, get_dataset_path(data_dir, ARCHIVE), topic, quarantine)
    return read_parquet(spark, topic, FRAMES).select("seq", "msg_key", "payload")
