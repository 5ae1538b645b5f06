"""Gaps-and-islands operators that merge consecutive rows by label or by time gap."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from sensorloom.functions.clock import elapsed_micros, period_index
from sensorloom.operators.readings import SENSOR_SERIES_BY_HOUR


def find_runs_by_label(history: DataFrame, label: str) -> DataFrame:
    """Return one row per maximal run of a sensor's rows with the same non-null ``label``.

    A run has ``start_ts``, ``end_ts``, its number of ``readings``, and the ``previous`` and
    ``following`` label. Runs are first computed per hour. Only the first and last run of an hour
    can cross its boundaries, so only those are merged in a window over the whole sensor.
    """
    null_label = F.lit(None).cast(history.schema[label].dataType)
    single_row_runs = history.select(
        *SENSOR_SERIES_BY_HOUR.block_key, "ts", label
    ).withColumns(
        {
            "end_ts": F.col("ts"),
            "readings": F.lit(1),
            "previous": null_label,
            "following": null_label,
        }
    )
    hourly_runs = _merge_partial_runs(
        single_row_runs, label, SENSOR_SERIES_BY_HOUR.within_block()
    ).drop("hour")
    at_boundary = F.isnull("previous") | F.isnull("following")
    boundary_runs = _merge_partial_runs(
        hourly_runs.where(at_boundary), label, SENSOR_SERIES_BY_HOUR.across_blocks()
    )
    return (
        hourly_runs.where(~at_boundary)
        .unionByName(boundary_runs)
        .withColumnRenamed("ts", "start_ts")
    )


def _merge_partial_runs(
    partial_runs: DataFrame, label: str, window: WindowSpec
) -> DataFrame:
    """Merge adjacent partial runs that have the same label.

    A non-null ``previous`` or ``following`` in the input marks a known run boundary.
    """
    cumulative_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    with_neighbours = partial_runs.withColumns(
        {
            "previous": F.coalesce("previous", F.lag(label).over(window)),
            "following": F.coalesce("following", F.lead(label).over(window)),
            "_count": F.sum("readings").over(cumulative_window),
        }
    )
    is_start = ~F.equal_null("previous", label)
    is_end = ~F.equal_null("following", label)

    def get_end_value(name: str) -> Column:
        return F.when(is_end, F.col(name)).otherwise(F.lead(name).over(window))

    run_cols = {
        "end_ts": get_end_value("end_ts"),
        "following": get_end_value("following"),
        "readings": get_end_value("_count") - F.col("_count") + F.col("readings"),
    }
    return (
        with_neighbours.where(is_start | is_end)
        .withColumns(run_cols)
        .where(is_start)
        .drop("_count")
    )


def as_spans(df: DataFrame, ts_col: str = "ts") -> DataFrame:
    """Convert timestamps to zero-length spans for ``merge_spans``."""
    return df.withColumns({"start_ts": F.col(ts_col), "end_ts": F.col(ts_col)})


def merge_spans(
    spans: DataFrame, keys: Sequence[str], max_gap: int, *aggregates: Column
) -> DataFrame:
    """Merge spans with the same key that overlap or are at most ``max_gap`` apart.

    Spans run from ``start_ts`` to ``end_ts``. ``aggregates`` must support re-aggregating their own
    output, such as ``F.sum("readings").alias("readings")``. Spans that start in the same period
    of length ``max_gap`` always merge and are pre-aggregated, so the window processes one row per
    period regardless of how many rows the key has.
    """
    span_aggs = (
        F.min("start_ts").alias("start_ts"),
        F.max("end_ts").alias("end_ts"),
        *aggregates,
    )
    periods = spans.groupBy(
        *keys, period_index("start_ts", max_gap).alias("_period")
    ).agg(*span_aggs)
    window = Window.partitionBy(*keys).orderBy("_period")
    max_previous_end = F.max("end_ts").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        periods.withColumn(
            "_opens", elapsed_micros(max_previous_end, "start_ts") > max_gap
        )
        .withColumn("_span", F.count_if("_opens").over(window))
        .groupBy(*keys, "_span")
        .agg(*span_aggs)
        .drop("_span")
    )
