"""Jobs that move data from retired sensors to cold storage."""

from __future__ import annotations

from dataclasses import replace
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorloom.functions.clock import minute_label
from sensorloom.jobs.copies import ConfirmationRequired
from sensorloom.operators.keyed import DELETED
from sensorloom.operators.skew import skew_join
from sensorloom.schemas import ARCHIVE, FULL_SUMMARY, META, SUMMARY, TableSpec
from sensorloom.session import run_concurrently
from sensorloom.sources.datasets import load, get_dataset_path
from sensorloom.sources.scratch import materialize, new_scratch_location
from sensorloom.sources.tables import KeyedTable, get_table_location, open_table

# The append-only archive does not support deletes, so it is first copied into this keyed table.
KEYED_ARCHIVE = replace(ARCHIVE, key=("seq",), by_day="written_at")

_TABLES = (KEYED_ARCHIVE, SUMMARY, FULL_SUMMARY)


def decommission_sensors(
    spark: SparkSession, registry: str, live: str, cold: str, confirm: bool = False
) -> None:
    """Move the archive and summary rows of retired sensors from ``live`` to ``cold``.

    Missing rows are upserted into cold storage before they are deleted from the live table, so the
    job is idempotent and safe to restart after an interruption.
    """
    if not confirm:
        raise ConfirmationRequired(
            f"This removes rows from the tables in {live}; confirm it."
        )
    meta = open_table(spark, registry, META).read_checked()
    retired_keys = materialize(meta.where("retired").select(*META.key))

    def move_retired_rows(spec: TableSpec) -> None:
        source, target = (
            _open_keyed_table(spark, base_dir, spec) for base_dir in (live, cold)
        )
        retired_df = materialize(
            skew_join(source.read_checked(), retired_keys, META.key)
        )
        if not retired_df.isEmpty():
            upsert_keys = (
                retired_df.select(*spec.columns)
                .exceptAll(target.read())
                .select(*spec.key)
            )
            if not upsert_keys.isEmpty():
                target.upsert(retired_df.join(upsert_keys, list(spec.key), "left_semi"))
            source.upsert(retired_df.withColumn(DELETED, F.lit(True)))

    run_concurrently(spark, (partial(move_retired_rows, spec) for spec in _TABLES))


def sensor_decommission_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decommission sensors in a copy of the data and count kept and moved rows per table and day."""
    live = new_scratch_location(spark, "live")
    cold = new_scratch_location(spark, "cold")
    copy_tasks = (
        partial(_open_keyed_table(spark, live, s).replace, load(spark, data_dir, s))
        for s in _TABLES
    )
    run_concurrently(spark, copy_tasks)
    decommission_sensors(
        spark, get_dataset_path(data_dir, META), live, cold, confirm=True
    )

    tagged_dfs = (
        df.select(F.lit(spec.name), _day(spec), F.lit(status), "serial_number")
        for spec in _TABLES
        for status, df in (
            ("before", load(spark, data_dir, spec)),
            ("kept", _open_keyed_table(spark, live, spec).read()),
            ("moved", _open_keyed_table(spark, cold, spec).read()),
        )
    )
    counts = (
        F.expr(f"count_if(place = '{p}') AS rows_{p}")
        for p in ("before", "kept", "moved")
    )
    sensor_count = F.expr(
        "count(DISTINCT IF(place = 'moved', serial_number, NULL)) AS sensors_moved"
    )
    combined = reduce(DataFrame.union, tagged_dfs).toDF(
        "table_name", "day", "place", "serial_number"
    )
    return combined.groupBy("table_name", "day").agg(*counts, sensor_count)


def _open_keyed_table(
    spark: SparkSession, base_dir: str, spec: TableSpec
) -> KeyedTable:
    return KeyedTable(spark, get_table_location(base_dir, spec), spec)


def _day(spec: TableSpec) -> Column:
    time_bucket = (
        F.col("time_bucket") if "time_bucket" in spec.columns else minute_label("ts")
    )
    return F.coalesce(F.substring(time_bucket, 1, 8), F.lit("undated"))
