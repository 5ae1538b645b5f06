"""Jobs that load metadata deliveries into the sensor registry and track its version history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorloom.functions.clock import HOUR, floor_div
from sensorloom.operators.asof import since
from sensorloom.operators.keyed import keep_latest
from sensorloom.operators.ordered import (
    SeriesSpec,
    with_running_aggregates,
    with_previous,
)
from sensorloom.schemas import INT, META, META_LINES, STRING, TIMESTAMP, TableSpec
from sensorloom.sources.datasets import load
from sensorloom.sources.scratch import materialize, new_scratch_location
from sensorloom.sources.tables import KeyedTable, open_table

REJECTED_LINES = TableSpec(
    "rejected_lines",
    {
        "file_name": STRING,
        "delivered_at": TIMESTAMP,
        "line_no": INT,
        "line_text": STRING,
        "reason": STRING,
    },
    key=("file_name", "delivered_at", "line_no"),
)

META_HISTORY = TableSpec(
    "sensor_meta_history",
    {**META.columns, "version": INT, "valid_from": TIMESTAMP, "valid_to": TIMESTAMP},
    key=("serial_number", "version"),
)


def build_version_history(states: DataFrame) -> DataFrame:
    """Build each sensor's SCD Type 2 history, setting ``version`` and ``valid_to``.

    Unchanged states are skipped. A null ``valid_from`` marks the state before the first delivery.
    """
    series = SeriesSpec(("serial_number",), "since", "hour")
    helper_cols = {
        "since": since(),
        "hour": floor_div(since(), HOUR),
        "state": F.struct(META.attributes),
    }
    df = materialize(states).withColumns(helper_cols)
    changes = with_previous(df, series, "state").where(
        ~F.equal_null("state", "previous_state")
    )
    history = with_running_aggregates(
        materialize(changes.drop("state", "previous_state")),
        series,
        before={"earlier": (F.sum, F.lit(1))},
        after={"valid_to": (F.min, "valid_from")},
    )
    return history.withColumn("version", (F.col("earlier") + 1).cast("int"))
