"""Schemas and primary keys of the tables shared across jobs."""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from sensorloom.functions.arrival import ARRIVAL_ORDER_EXPR
from sensorloom.functions.clock import DAY

BOOLEAN = BooleanType()
DATE = DateType()
DOUBLE = DoubleType()
INT = IntegerType()
LONG = LongType()
STRING = StringType()
TIMESTAMP = TimestampType()


class SchemaMismatchError(ValueError):
    """Raised when data does not match its table spec, e.g. a missing or mistyped column."""


def struct_of(columns: dict[str, DataType]) -> StructType:
    return StructType([StructField(name, dtype) for name, dtype in columns.items()])


@dataclass(frozen=True)
class TableSpec:
    """A table's schema, primary key and storage settings.

    Attributes:
        key: Primary key columns. Writing an existing key replaces its row.
        precedence: Optional SQL expression. For each key, the row with the highest value is kept,
            regardless of write order.
        newest_first: Columns to sort files by, in descending order, to enable data skipping.
        by_day: Column used to partition the table by day. A key must always map to the same day,
            and deletes are supported only if this column is part of the key.
        lifetime: Row TTL in microseconds, measured from ``written_at``.
        compact_after: Number of pending change batches above which a write triggers compaction.
    """

    name: str
    columns: dict[str, DataType]
    key: tuple[str, ...] = ()
    precedence: str | None = None
    newest_first: tuple[str, ...] = ()
    by_day: str | None = None
    lifetime: int | None = None
    compact_after: int = 32

    @property
    def schema(self) -> StructType:
        return struct_of(self.columns)

    @property
    def attributes(self) -> list[str]:
        """The names of the non-key columns."""
        return [name for name in self.columns if name not in self.key]

    def check(self, schema: StructType) -> None:
        """Raise ``SchemaMismatchError`` unless ``schema`` has every declared column and type."""
        actual_types = {field.name: field.dataType.simpleString() for field in schema}
        mismatches = [
            f"{name} should be {dtype.simpleString()} but is {actual_types.get(name, 'missing')}"
            for name, dtype in self.columns.items()
            if actual_types.get(name) != dtype.simpleString()
        ]
        if mismatches:
            raise SchemaMismatchError(f"{self.name}: {'; '.join(mismatches)}")


MEASURES = ("depth", "value")
STATISTICS = ("max", "min", "sum", "avg", "mean", "stddev")

MESSAGES = TableSpec("messages", {"msg_key": STRING, "payload": STRING})

FRAMES = TableSpec(
    "sensor_frames",
    {
        "seq": LONG,
        "topic_partition": INT,
        "topic_offset": LONG,
        "broker_ts": TIMESTAMP,
        **MESSAGES.columns,
    },
)

REJECTED_FRAMES = TableSpec(
    "rejected_frames",
    {**FRAMES.columns, "reason": STRING},
    key=("seq",),
    by_day="broker_ts",
)

ARCHIVE = TableSpec(
    "sensor_archive",
    {
        "seq": LONG,
        "edge_id": STRING,
        "serial_number": STRING,
        "ts": TIMESTAMP,
        "depth": DOUBLE,
        "value": DOUBLE,
        "written_at": TIMESTAMP,
    },
)

READING_COLUMNS = {
    "edge_id": STRING,
    "serial_number": STRING,
    "time_bucket": STRING,
    "ts": TIMESTAMP,
    "depth": DOUBLE,
    "value": DOUBLE,
}

STORED_READING_COLUMNS = {"seq": LONG, **READING_COLUMNS, "written_at": TIMESTAMP}

DETAIL = TableSpec(
    "sensor_detail",
    STORED_READING_COLUMNS,
    key=("serial_number", "time_bucket", "ts"),
    precedence=ARRIVAL_ORDER_EXPR,
    newest_first=("time_bucket", "serial_number", "ts"),
    by_day="time_bucket",
    lifetime=7 * DAY,
)

LAST = TableSpec(
    "last",
    STORED_READING_COLUMNS,
    key=("serial_number",),
    precedence=ARRIVAL_ORDER_EXPR,
)

ALARM = replace(LAST, name="sensor_alarm")

META = TableSpec(
    "sensor_meta",
    {
        "serial_number": STRING,
        "deploy_date": TIMESTAMP,
        "floor": INT,
        "hive_num": INT,
        "latitude": STRING,
        "longitude": STRING,
        "main_date": TIMESTAMP,
        "manuf_date": TIMESTAMP,
        "retired": BOOLEAN,
        "sensor_type": STRING,
        "vendor": STRING,
        "wing": STRING,
        "lat_long": STRING,
    },
    key=("serial_number",),
)

META_COPY = replace(META, name="dup_sensor_meta")

META_LINES = TableSpec(
    "meta_csv_lines",
    {
        "line_id": LONG,
        "file_name": STRING,
        "delivered_at": TIMESTAMP,
        "line_no": INT,
        "line_text": STRING,
    },
)

SUMMARY = TableSpec(
    "sensor_summary",
    {
        "serial_number": STRING,
        "time_bucket": STRING,
        **{
            f"{statistic}_{measure}": DOUBLE
            for statistic in STATISTICS
            for measure in MEASURES
        },
        "row_count": INT,
    },
    key=("serial_number", "time_bucket"),
    newest_first=("time_bucket",),
    by_day="time_bucket",
)

FULL_SUMMARY = replace(
    SUMMARY, name="sensor_full_summary", columns={**SUMMARY.columns, **META.columns}
)

NARROW_SUMMARY = replace(
    SUMMARY,
    name="dup_full_summary",
    columns={
        name: dtype
        for name, dtype in FULL_SUMMARY.columns.items()
        if not name.startswith(("avg_", "mean_", "stddev_"))
    },
)

INGEST_COUNT = TableSpec(
    "count",
    {"pk": INT, "ts": TIMESTAMP, "count": LONG, "count_ma": DOUBLE},
    key=("pk", "ts"),
)
