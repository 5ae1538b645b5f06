"""Jobs that copy the archive, correcting gateway clock skew and normalizing serial numbers."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sensorloom.functions.clock import DAY, MINUTE, elapsed_micros, floor_div
from sensorloom.operators.readings import deduplicate_by_seq
from sensorloom.operators.skew import (
    apply_with_bounded_partitions,
    lookup_join,
    skew_join,
)
from sensorloom.schemas import (
    ARCHIVE,
    BOOLEAN,
    LONG,
    META,
    STRING,
    TIMESTAMP,
    TableSpec,
)
from sensorloom.sources.datasets import get_dataset_path, read_parquet
from sensorloom.sources.scratch import new_scratch_location
from sensorloom.sources.tables import KeyedTable, get_table_location, open_table

UNOWNED_MESSAGES = replace(
    ARCHIVE, name="unowned_messages", key=("seq",), by_day="written_at"
)

REPAIRED_ARCHIVE = replace(
    UNOWNED_MESSAGES,
    name="repaired_archive",
    columns={
        **ARCHIVE.columns,
        "original_ts": TIMESTAMP,
        "serial_fixed": BOOLEAN,
        "time_fix": STRING,
    },
)

CLOCK_ERRORS = TableSpec(
    "clock_errors", {"edge_id": STRING, "error_minutes": LONG}, key=("edge_id",)
)


class RepairError(RuntimeError):
    """Raised unless each source message appears exactly once in the repaired archive or quarantine."""


def repair_archive(
    spark: SparkSession, archive: str, registry: str, output: str
) -> DataFrame:
    """Write the repaired archive, gateway clock offsets, and messages without a serial number.

    Event times that are null or more than a year from the arrival time fall back to the arrival
    time. A rerun overwrites the three tables under ``output``; the source is never modified.
    """
    repaired, clock_offsets, quarantine = (
        KeyedTable(spark, get_table_location(output, spec), spec)
        for spec in (REPAIRED_ARCHIVE, CLOCK_ERRORS, UNOWNED_MESSAGES)
    )
    source = read_parquet(spark, archive, ARCHIVE)
    with_serial = source.where("serial_number != ''")
    meta = open_table(spark, registry, META)
    quarantine.replace(
        deduplicate_by_seq(source.where("serial_number IS NULL OR serial_number = ''"))
    )
    clock_offsets.replace(clock_errors(with_serial))
    messages = deduplicate_by_seq(
        normalize_serials(with_serial, meta.read_checked()), by="serial_number"
    )
    repaired.replace(correct_timestamps(messages, clock_offsets.read()))

    output_seqs = repaired.read().select("seq").union(quarantine.read().select("seq"))
    combined = source.selectExpr("seq", "1 AS before").union(
        output_seqs.selectExpr("seq", "0")
    )
    exactly_once = F.expr("max(before) = 1 AND count_if(before = 0) = 1 AS once")
    reconciliation = apply_with_bounded_partitions(
        combined, ["seq"], lambda df: df.groupBy("seq").agg(exactly_once)
    )
    if mismatch := reconciliation.where("NOT once").first():
        raise RepairError(f"Message {mismatch.seq} was lost, repeated or added.")
    return repaired.read()


def clock_errors(messages: DataFrame) -> DataFrame:
    """Estimate each gateway's clock offset in minutes as the lower median over its messages.

    A positive offset means the clock is ahead. Duplicate messages count once. Rounding is
    monotonic, so the median can be computed from a histogram of offsets rounded to the minute.
    """
    offset = floor_div(elapsed_micros("written_at", "ts") + MINUTE // 2, MINUTE).alias(
        "error_minutes"
    )
    window = Window.partitionBy("edge_id")
    cumulative, total = (
        F.sum("count").over(w) for w in (window.orderBy("error_minutes"), window)
    )
    valid_df = messages.where(_has_plausible_timestamp() & (F.col("edge_id") != ""))
    return (
        deduplicate_by_seq(valid_df.select("seq", "edge_id", offset), by="edge_id")
        .groupBy("edge_id", "error_minutes")
        .count()
        .withColumn("reaches_middle", 2 * cumulative >= total)
        .where("reaches_middle")
        .groupBy("edge_id")
        .agg(F.min("error_minutes").alias("error_minutes"))
    )


def normalize_serials(messages: DataFrame, meta: DataFrame) -> DataFrame:
    """Replace each serial number with its registered form if there is exactly one match.

    Matching ignores case and leading or trailing spaces.
    """
    join_key = F.lower(F.trim("serial_number")).alias("plain")
    unique_serial = F.expr("IF(count(*) = 1, min(serial_number), NULL) AS only")
    lookup = meta.groupBy(join_key).agg(unique_serial)
    serials = messages.select("serial_number").distinct().select("*", join_key)
    corrections = serials.join(lookup, "plain").where(
        F.col("only") != F.col("serial_number")
    )
    joined = lookup_join(messages, corrections.drop("plain"), ["serial_number"], "left")
    serial = F.coalesce("only", "serial_number")
    updates = {
        "serial_number": serial,
        "serial_fixed": serial != F.col("serial_number"),
    }
    return joined.withColumns(updates).select(*messages.columns, "serial_fixed")


def correct_timestamps(messages: DataFrame, clock_offsets: DataFrame) -> DataFrame:
    offset = F.zeroifnull("error_minutes") * MINUTE
    is_valid = _has_plausible_timestamp()
    corrected_ts = F.timestamp_micros(F.unix_micros("ts") - offset)
    fix_type = F.when(
        is_valid, F.when(offset != 0, "clock").otherwise("none")
    ).otherwise("arrival")
    ts = F.when(is_valid, corrected_ts).otherwise(F.col("written_at"))
    joined = skew_join(messages, clock_offsets, CLOCK_ERRORS.key, "left")
    return joined.withColumns(
        {"original_ts": F.col("ts"), "time_fix": fix_type, "ts": ts}
    )


def _has_plausible_timestamp() -> Column:
    return F.abs(elapsed_micros("written_at", "ts")) <= 365 * DAY


def archive_repair_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the archive with corrected timestamps and serial numbers, plus audit columns."""
    input_paths = (get_dataset_path(data_dir, spec) for spec in (ARCHIVE, META))
    return repair_archive(spark, *input_paths, new_scratch_location(spark, "repair"))
