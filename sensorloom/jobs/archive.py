"""Jobs that maintain the archive and rebuild keyed tables from it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sensorloom.functions.clock import resolve_now, minute_label, shifted, utc_day
from sensorloom.operators.readings import (
    get_latest_write_time,
    distinct_messages,
    partition_history_by_sensor,
    deduplicate_by_seq,
)
from sensorloom.operators.skew import apply_with_bounded_partitions
from sensorloom.operators.summaries import summarize
from sensorloom.schemas import (
    ARCHIVE,
    DETAIL,
    READING_COLUMNS,
    STRING,
    SUMMARY,
    TableSpec,
)
from sensorloom.sources import folders
from sensorloom.sources.datasets import load, get_dataset_path, read_parquet
from sensorloom.sources.scratch import materialize, new_scratch_location
from sensorloom.sources.tables import KeyedTable, open_table

DAILY_ARCHIVE = TableSpec("daily_archive", {**ARCHIVE.columns, "event_day": STRING})


class CompactionError(RuntimeError):
    """Raised when the compacted archive does not contain each source message exactly once."""


def compact_archive(spark: SparkSession, archive: str, target: str) -> DataFrame:
    """Deduplicate the archive and rewrite it partitioned by event day.

    A rerun overwrites only the partitions it writes. Validates the output against the source and
    returns a per-day report.
    """
    if folders.locations_overlap(spark, archive, target):
        raise ValueError(
            "The compacted archive needs a location apart from its source."
        )
    event_day = F.coalesce(utc_day("ts").cast("string"), F.lit("undated"))
    source = read_parquet(spark, archive, ARCHIVE).withColumn("event_day", event_day)
    # Rebalancing avoids small files while still splitting days that are too large for one task.
    writer = (
        deduplicate_by_seq(source)
        .hint("rebalance", "event_day")
        .write.partitionBy("event_day")
    )
    writer.mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(target)
    return validate_compaction(source, read_parquet(spark, target, DAILY_ARCHIVE))


def validate_compaction(source: DataFrame, compacted: DataFrame) -> DataFrame:
    """Return statistics per source day, or raise if a day has a missing, duplicate or extra ``seq``."""
    combined = source.selectExpr("event_day", "seq", "1 AS before", "0 AS after").union(
        compacted.selectExpr("event_day", "seq", "0", "1")
    )
    sensor_count = F.count_distinct(F.nullif("serial_number", F.lit(""))).alias(
        "sensors"
    )
    counts = F.sum("before").alias("before"), F.sum("after").alias("after")
    report = materialize(
        apply_with_bounded_partitions(
            combined, ["seq"], lambda df: df.groupBy("event_day", "seq").agg(*counts)
        )
        .groupBy("event_day")
        .agg(
            F.sum("before").alias("rows_before"),
            F.sum("after").alias("rows_after"),
            F.min("seq").alias("min_seq"),
            F.max("seq").alias("max_seq"),
            F.count_if(F.expr("before = 0 OR after != 1")).alias("faults"),
        )
        .where("rows_before > 0")
        .join(compacted.groupBy("event_day").agg(sensor_count), "event_day", "left")
    )
    if mismatch := report.where("faults > 0").first():
        raise CompactionError(
            f"{mismatch.faults} messages are wrong on {mismatch.event_day}"
        )
    return report.drop("faults")


def archive_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row counts per event day before and after compaction."""
    target = new_scratch_location(spark, DAILY_ARCHIVE.name)
    return compact_archive(spark, get_dataset_path(data_dir, ARCHIVE), target)


def backfill_summary(spark: SparkSession, archive: str, summary: str) -> None:
    """Recompute and upsert per-minute summaries from the archive. Other minutes are unchanged."""
    archive_df = read_parquet(spark, archive, ARCHIVE)
    columns = ("serial_number", "ts", "depth", "value")
    summary_df = distinct_messages(
        archive_df, *columns, by="serial_number", then=summarize
    )
    open_table(spark, summary, SUMMARY).upsert(summary_df)


def summary_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill a temporary copy of the summary table from the archive and return it."""
    summary = KeyedTable.temporary(spark, SUMMARY, load(spark, data_dir, SUMMARY))
    backfill_summary(spark, get_dataset_path(data_dir, ARCHIVE), summary.location)
    return summary.read()


def rebuild_detail(spark: SparkSession, archive: str, detail: str) -> None:
    """Overwrite the detail table with the latest archived record per sensor and millisecond."""
    df = partition_history_by_sensor(read_parquet(spark, archive, ARCHIVE))
    open_table(spark, detail, DETAIL).replace(
        df.withColumn("time_bucket", minute_label("ts"))
    )


def detail_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rebuilt detail table, ranked newest first within each sensor and minute."""
    detail = KeyedTable.temporary(spark, DETAIL)
    rebuild_detail(spark, get_dataset_path(data_dir, ARCHIVE), detail.location)
    # There are at most 60,000 rows per sensor and minute, so this window needs no skew handling.
    window = Window.partitionBy("serial_number", "time_bucket").orderBy(F.desc("ts"))
    return detail.read().select(
        *READING_COLUMNS, F.row_number().over(window).alias("recency")
    )


def expiry_time() -> Column:
    """Return a detail row's expiry time.

    The TTL starts at ``written_at`` rather than ``ts``, so a resend resets it.
    """
    return shifted("written_at", DETAIL.lifetime)


def expire_detail(
    spark: SparkSession,
    detail: str,
    now: Column | str | None = None,
    confirm: bool = False,
) -> list[str]:
    """Rewrite daily detail partitions that contain superseded rows or rows expired as of ``now``.

    ``now`` defaults to the current time. If the rewrite fails, the previous version stays readable.
    Returns the superseded directories; with ``confirm``, those from this run are deleted.
    """
    table = KeyedTable(spark, detail, DETAIL)
    table.expire(resolve_now(now))
    return table.clean_up() if confirm else table.superseded()


def detail_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the detail rows that have not expired as of the archive's latest write time."""
    detail = KeyedTable.temporary(spark, DETAIL)
    rebuild_detail(spark, get_dataset_path(data_dir, ARCHIVE), detail.location)
    expire_detail(
        spark, detail.location, get_latest_write_time(load(spark, data_dir, ARCHIVE))
    )
    return detail.read().select(*READING_COLUMNS, expiry_time().alias("expires_at"))
