"""Jobs that preview, copy and compact stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sensorloom.catalog import get_keyed_table_specs
from sensorloom.functions.clock import resolve_now
from sensorloom.schemas import FULL_SUMMARY, META, META_COPY, NARROW_SUMMARY
from sensorloom.sources.datasets import get_dataset_path
from sensorloom.sources.tables import KeyedTable, open_table


class ConfirmationRequired(RuntimeError):
    """Raised when a job that deletes stored rows is run without confirmation."""


def copy_table(
    spark: SparkSession,
    source: str,
    target: str,
    table: str = META_COPY.name,
    confirm: bool = False,
) -> None:
    """Overwrite the target with the source's rows, using the schema of ``table``."""
    if not confirm:
        raise ConfirmationRequired(
            f"Copying discards all rows of {target}; confirm to go ahead."
        )
    spec = get_keyed_table_specs()[table]
    open_table(spark, target, spec).replace(
        open_table(spark, source, spec).read_checked()
    )


def meta_copy_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy the sensor registry to a temporary table and return the copy."""
    target = KeyedTable.temporary(spark, META_COPY)
    copy_table(spark, get_dataset_path(data_dir, META), target.location, confirm=True)
    return target.read()


def narrow_summary_copy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a copy of the full summary without the average, mean and deviation columns."""
    source = get_dataset_path(data_dir, FULL_SUMMARY)
    target = KeyedTable.temporary(spark, NARROW_SUMMARY)
    copy_table(spark, source, target.location, NARROW_SUMMARY.name, confirm=True)
    return target.read()


def some_rows(
    spark: SparkSession,
    table: str,
    location: str,
    rows: int = 20,
    now: str | None = None,
) -> DataFrame:
    return (
        open_table(spark, location, get_keyed_table_specs()[table])
        .read_checked(resolve_now(now))
        .limit(rows)
    )


def preview_table(
    spark: SparkSession,
    table: str,
    location: str,
    rows: int = 20,
    now: str | None = None,
) -> None:
    """Print an untruncated preview of the named table, excluding rows expired as of ``now``."""
    some_rows(spark, table, location, rows, now).show(rows, truncate=False)


def meta_preview_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return up to 20 arbitrary rows from the sensor registry."""
    return some_rows(spark, META.name, get_dataset_path(data_dir, META))


def compact_table(spark: SparkSession, table: str, location: str) -> list[str]:
    """Compact daily partitions with pending changes and return the superseded directories."""
    keyed_table = KeyedTable(spark, location, get_keyed_table_specs()[table])
    keyed_table.compact()
    return keyed_table.superseded()
