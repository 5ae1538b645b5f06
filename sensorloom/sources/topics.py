"""Readers for inbound topics and writers for outbound topics.

A topic's location is either ``kafka://host:port[,host:port]/name``, which requires Spark's Kafka
connector on the classpath, or a Parquet location used in place of a broker. Connector options, such
as those for TLS and SASL, can be passed as a query string in a Kafka location, or set for all
topics as ``spark.sensorloom.kafka.<option>``.

``kafka-dump:<location>`` replays stored frames as if they came from Kafka, using their partition,
offset and broker timestamp and ignoring the stored ``seq``.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorloom.functions.arrival import seq_from_offset
from sensorloom.schemas import FRAMES, MESSAGES, TableSpec
from sensorloom.sources import folders
from sensorloom.sources.batches import BatchFolder
from sensorloom.sources.options import session_options, split_options

SUMMARY_TOPIC = "full_summary"
ALARM_TOPIC = "alarms"

KAFKA_FORMAT = "kafka"
KAFKA_DUMP = "kafka-dump:"

_KAFKA = re.compile(r"kafka://(?P<servers>[^/]+)/(?P<topic>[^/]+)")


def kafka_source_options(
    location: str, starting_offsets: str = "latest"
) -> dict[str, str] | None:
    """Return source options that tolerate lost offsets, or ``None`` for a non-Kafka location.

    ``starting_offsets`` applies only to the first run. A restart resumes from its checkpoint.
    """
    base_uri, uri_options = split_options(location)
    match = _KAFKA.fullmatch(base_uri)
    return match and {
        "kafka.bootstrap.servers": match["servers"],
        "subscribe": match["topic"],
        "startingOffsets": starting_offsets,
        "failOnDataLoss": "false",
        **uri_options,
    }


def kafka_sink_options(location: str) -> dict[str, str] | None:
    base_uri, uri_options = split_options(location)
    if match := _KAFKA.fullmatch(base_uri):
        return {
            "kafka.bootstrap.servers": match["servers"],
            "topic": match["topic"],
            **uri_options,
        }
    return None


def kafka_records_to_frames(records_df: DataFrame) -> DataFrame:
    """Convert Kafka records to the ``FRAMES`` schema.

    Arrival order is defined by broker timestamp, then offset, then partition, so producers do not
    need to key their messages.
    """
    return records_df.select(
        seq_from_offset("partition", "offset").alias("seq"),
        F.col("partition").alias("topic_partition"),
        F.col("offset").alias("topic_offset"),
        F.col("timestamp").alias("broker_ts"),
        F.col("key").cast("string").alias("msg_key"),
        F.col("value").cast("string").alias("payload"),
    )


def read_frames(
    spark: SparkSession,
    location: str,
    batch_limit: int = 0,
    starting_offsets: str = "latest",
) -> DataFrame:
    """Read the inbound topic as a streaming DataFrame.

    A nonzero ``batch_limit`` caps the Kafka messages or files per micro-batch, which helps with a
    backlog. A new Kafka subscription begins at ``starting_offsets`` (``earliest`` or ``latest``);
    file sources are always read in full.
    """
    if location.startswith(KAFKA_DUMP):
        frames_df = read_frames(spark, location.removeprefix(KAFKA_DUMP), batch_limit)
        return frames_df.withColumn(
            "seq", seq_from_offset("topic_partition", "topic_offset")
        )
    if kafka_options := kafka_source_options(location, starting_offsets):
        limit_options = {"maxOffsetsPerTrigger": batch_limit} if batch_limit else {}
        options = session_options(spark, "kafka") | limit_options | kafka_options
        return kafka_records_to_frames(
            spark.readStream.format(KAFKA_FORMAT).options(**options).load()
        )
    return stream_files(spark, location, FRAMES, batch_limit)


def stream_files(
    spark: SparkSession, location: str, spec: TableSpec, batch_limit: int = 0
) -> DataFrame:
    """Read a Parquet file or landing directory as a streaming DataFrame."""
    if folders.is_file(spark, location):
        # The file source requires a directory or glob, so convert a single file's path to a glob.
        location = f"{location[:-1]}[{location[-1]}]"
    limit_options = {"maxFilesPerTrigger": batch_limit} if batch_limit else {}
    return (
        spark.readStream.options(**limit_options).schema(spec.schema).parquet(location)
    )


def publish(messages_df: DataFrame, location: str, tag: str | None = None) -> None:
    """Publish rows with ``msg_key`` and ``payload`` columns, raising if the write fails.

    A Parquet sink preserves extra columns and deduplicates writes by ``tag``. Kafka delivery is
    at-least-once, so consumers see duplicates when a micro-batch is replayed.
    """
    if kafka_options := kafka_sink_options(location):
        records_df = messages_df.select(
            F.col("msg_key").alias("key"), F.col("payload").alias("value")
        )
        options = session_options(messages_df.sparkSession, "kafka") | kafka_options
        records_df.write.format(KAFKA_FORMAT).options(**options).mode("append").save()
    else:
        BatchFolder(messages_df.sparkSession, location).add(messages_df, tag)


def read_published(spark: SparkSession, location: str, **extra_columns) -> DataFrame:
    """Read all messages from a Parquet sink. The ``batch`` column gives their publish order."""
    return BatchFolder(spark, location).read({**MESSAGES.columns, **extra_columns})
