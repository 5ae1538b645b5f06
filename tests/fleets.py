"""Small test input tables. All data is synthetic, including the malformed frames and lines."""

from __future__ import annotations

import math
import random
from datetime import datetime, timedelta, timezone
from functools import cache
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from sensorloom.schemas import ARCHIVE, FRAMES, FULL_SUMMARY, META, META_LINES, SUMMARY
from sensorloom.sources.datasets import get_dataset_path

INPUT_SPECS = (FRAMES, ARCHIVE, META, META_LINES, SUMMARY, FULL_SUMMARY)

START = datetime(2024, 12, 30, 22, tzinfo=timezone.utc)
SENSORS = [f"s{i:02d}" for i in range(18)]

# Polling intervals and values lie at or near the thresholds used by the queries.
PAUSES = [
    0.001,
    1,
    *[10] * 6,
    30,
    30.001,
    59.999,
    60,
    60.001,
    299.999,
    300,
    600,
    600.001,
]
EDGE_CASE_MEASURES = [
    None,
    math.nan,
    math.inf,
    -math.inf,
    0.0,
    -0.0,
    101.0,
    101.001,
    5e-4,
    -3e7,
]
SKEWED_TIMESTAMPS = [
    datetime(1969, 12, 31, 23, 59, 59, 999500, tzinfo=timezone.utc),
    datetime(2000, 1, 1, tzinfo=timezone.utc),
    datetime(2024, 3, 10, 2, 30, tzinfo=timezone.utc),
    datetime(2031, 5, 5, 5, 5, 5, tzinfo=timezone.utc),
]
MALFORMED_FRAMES = [
    None,
    "",
    "PING",
    ";;;;;",
    "g0;s01",
    "g0;s01;1;2025-02-30 10:00:00;1.0;500.0",
    "g0;s01;1;2025-01-01 24:00:00;1.0;500.0",
    "g0;s01;1;12:30;1.0;2.0",
    "g0;;1;2025-01-01 10:00:00;1.0;500.0",
    "g0;s01;1;2025-01-01 10:00:00",
    "g0;s01;1;2025-01-01 10:00:01;ERR;12,5",
    "g0;S01 ;1;2025-01-01 10:00:02; 1e2 ;+.5\n",
    "g0;s01;1;2025-01-01 10:00:03;1.0;2.0;extra;" + "x" * 5_000,
]
POSITIONS = [
    ("10.5", "179.9999"),
    ("10.5001", "-179.9999"),
    ("10.5", "179.9999"),
    ("10.50043", "-179.9997"),
    ("10.505", "179.998"),
    ("89.9999", "20"),
    ("89.9998", "-160"),
    ("-0.1", "-0.1"),
    ("0.0", "0.0"),
    ("91", "5"),
    ("1e1", " 5"),
    (None, ""),
]


def at(seconds: float) -> datetime:
    return START + timedelta(seconds=seconds)


def make_arrow_table(rows: list[tuple], schema: StructType) -> pa.Table:
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def make_dataframe(
    spark: SparkSession, rows: list[tuple], schema: StructType | str
) -> DataFrame:
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def make_registry_row(serial_number: str, **columns) -> tuple:
    return serial_number, *(columns.get(name) for name in META.attributes)


def write_tables(data_dir: Path, tables: dict[str, list[tuple]]) -> str:
    for spec in INPUT_SPECS:
        if spec.name in tables:
            pq.write_table(
                make_arrow_table(tables[spec.name], spec.schema),
                get_dataset_path(data_dir, spec),
            )
    return str(data_dir)


@cache
def awkward_tables(seed: int = 0) -> dict[str, list[tuple]]:
    rng = random.Random(seed)
    meta = [_generate_meta_row(rng, sensor) for sensor in (*SENSORS[:-1], "unheard")]
    summary = _generate_summary(rng)
    return {
        ARCHIVE.name: _generate_archive(rng),
        FRAMES.name: _generate_frames(rng),
        META.name: meta,
        META_LINES.name: _generate_meta_lines(rng, meta),
        SUMMARY.name: summary[20:],
        FULL_SUMMARY.name: _generate_full_summary(rng, summary[:120], meta),
    }


def _generate_readings(
    rng: random.Random, start_seconds: float, n_polls: int
) -> list[tuple]:
    """Generate (gateway, sensor, event time, depth, value, arrival time) rows in arrival order."""
    rows = []
    poll_seconds = start_seconds
    current_values = dict.fromkeys(SENSORS, 50.0)
    for _ in range(n_polls):
        poll_seconds += rng.choice(
            [3_600, 21_600, 30_000] if rng.random() < 0.03 else PAUSES
        )
        if rng.random() < 0.04:
            poll_seconds = (poll_seconds // 3_600 + 1) * 3_600 - rng.choice([0, 10, 30])
        is_fleet_spike = rng.random() < 0.02
        for sensor_index, sensor in enumerate(SENSORS):
            if sensor_index and rng.random() < 0.6:
                continue
            if is_fleet_spike or rng.random() < 0.03:
                current_values[sensor] = float(rng.choice([110, 150, 205]))
            elif rng.random() < (0.15 if sensor_index % 5 == 0 else 0.9):
                current_values[sensor] = rng.choice(
                    [50.0, 52.0, 70.0, round(rng.gauss(50, 2), 2)]
                )
            value = 0.1 if sensor_index == 7 else current_values[sensor]
            gateway = rng.choice([f"g{sensor_index % 3}"] * 30 + ["g9", "g;", "", None])
            ts = (
                rng.choice(SKEWED_TIMESTAMPS)
                if rng.random() < 0.01
                else at(poll_seconds)
            )
            while True:
                depth = (
                    rng.choice(EDGE_CASE_MEASURES[:6])
                    if rng.random() < 0.05
                    else rng.expovariate(1)
                )
                value = (
                    rng.choice(EDGE_CASE_MEASURES)
                    if sensor_index != 7 and rng.random() < 0.05
                    else value
                )
                delay = rng.choice([0] * 20 + [-5, 60, 600, 600.001, 7_000])
                for _ in range(rng.choice([1] * 20 + [2, 3])):
                    rows.append(
                        (gateway, sensor, ts, depth, value, at(poll_seconds + delay))
                    )
                if rng.random() > 0.05:
                    break
                ts += timedelta(microseconds=rng.choice([0, 7]))
    return sorted(rows, key=lambda row: row[-1])


def _generate_archive(rng: random.Random) -> list[tuple]:
    readings = _generate_readings(rng, -250_000, 350) + [
        ("g0", None, at(0), 1.0, 500.0, at(0)),
        ("g0", "", at(0), 1.0, 500.0, at(0)),
        ("g0", "s01", None, 1.0, 500.0, at(0)),
        ("g0", "lonely", at(0), None, 2e23, at(0)),
    ]
    rows = [(i * i - 50, *reading) for i, reading in enumerate(readings)]
    rows += rng.choices(rows, k=100) + [rows[9]] * 200
    return rng.sample(rows, len(rows))


def _generate_frames(rng: random.Random) -> list[tuple]:
    def format_number(number: float | None) -> str:
        return str(number).replace("nan", "NaN").replace("inf", "Infinity")

    messages = [
        (
            arrival_ts,
            f"{gateway or ''};{sensor};0;{ts:%F %T.%f};{format_number(depth)};{format_number(value)}\n",
        )
        for gateway, sensor, ts, depth, value, arrival_ts in _generate_readings(
            rng, 60_000, 200
        )
    ]
    messages += [(rng.choice(messages)[0], frame) for frame in MALFORMED_FRAMES]
    messages.sort(key=lambda message: message[0])
    messages.append((messages[-1][0] + timedelta(hours=6), "PING"))
    rows, offsets = [], [65_500, 0, 2**40]
    for i, (arrival_ts, payload) in enumerate(messages):
        partition = rng.randrange(3)
        offsets[partition] += rng.choice([1] * 60 + [2, 40, 200_000])
        rows.append((3 * i, partition, offsets[partition], arrival_ts, None, payload))
    return rng.sample(rows, len(rows))


def _generate_meta_row(rng: random.Random, sensor: str) -> tuple:
    def sample_timestamp() -> datetime | None:
        return rng.choice([None, at(-1e7), at(-200_000), at(-150_000), at(-100_000)])

    lat, lon = rng.choice(POSITIONS[:7] + POSITIONS)
    return (
        sensor,
        sample_timestamp(),
        rng.choice([-1, 2, None]),
        rng.choice([1, 1, 1, 2, 2, None]),
        lat,
        lon,
        sample_timestamp(),
        sample_timestamp(),
        rng.choice([False, False, False, None, True]),
        rng.choice(["Moisture"] * 4 + ["MOISTURE", " Moisture", "Tilt", "", None]),
        rng.choice(['Say "Hi", Ltd', " acme", "ACME", "霧", "", None]),
        rng.choice(["North", "north ", "a\\b", None]),
        rng.choice([f"{lat},{lon}", f"{lon},{lat}", None]),
    )


def to_csv_line(row: tuple) -> str:
    def format_field(value) -> str:
        if isinstance(value, datetime):
            return f"{value.astimezone(timezone(timedelta(hours=5.5))):%F %T%z}"
        text = "" if value is None else str(value)
        return '"' + text.replace('"', '""') + '"' if set(text) & set(',"') else text

    return ",".join(map(format_field, row))


def _generate_meta_lines(rng: random.Random, meta: list[tuple]) -> list[tuple]:
    header = ",".join(META.columns)
    edge_case_lines = [
        "",
        header,
        "s01,,,,,,,,,,,",
        "s01,,,,,,,,,,,,,",
        ",,,,,,,,,,,,",
        '"",,,,,,,,,,,,',
        's01,,,,,,,,,,"open,,',
        's01,,,,,,,,,,"a"b,,',
        "s01,2024-02-30 00:00:00+0000,,,,,,,,,,,",
        "s01,,3rd,,,,,,,,,,",
        "s01,,,2147483648,,,,,,,,,",
        "s01,,,,,,,,yes,,,,",
        '#new,,"-7",2147483647, 1 ,"",,,TrUe,"""",\\,null," "',
    ]
    meta_versions = meta[:6] + [
        _generate_meta_row(rng, rng.choice([*SENSORS[:6], "s17"])) for _ in range(12)
    ]
    lines = edge_case_lines + [
        to_csv_line(version) for version in rng.choices(meta_versions, k=80)
    ]
    rng.shuffle(lines)
    rows = []
    for file_index in range(16):
        delivered_at = at(-240_000 + file_index // 2 * 21_600)
        for line_no, line in enumerate([header, *lines[file_index::16]], start=1):
            rows.append(
                (
                    7 * len(rows),
                    f"file{file_index:02d}.csv",
                    delivered_at,
                    line_no,
                    line,
                )
            )
    return rng.sample(rows, len(rows))


def _generate_summary(rng: random.Random) -> list[tuple]:
    def sample_measure() -> float | None:
        return (
            rng.choice(EDGE_CASE_MEASURES)
            if rng.random() < 0.1
            else rng.uniform(0, 120)
        )

    rows = [
        (
            sensor,
            f"{at(60 * minute):%Y%m%d%H%M}",
            *(sample_measure() for _ in range(12)),
            rng.choice([None, 0, 1, 1, 2, 6]),
        )
        for sensor in SENSORS[10:]
        for minute in rng.sample(range(112, 150), 20)
    ]
    return rng.sample(rows, len(rows))


def _generate_full_summary(
    rng: random.Random, summary: list[tuple], meta: list[tuple]
) -> list[tuple]:
    meta_by_sensor = {row[0]: row for row in meta}
    rows = []
    for row in summary:
        aggregates = (*row[:-1], 99) if rng.random() < 0.2 else row
        stale_meta = (row[0], at(0.12345), *_generate_meta_row(rng, row[0])[2:])
        rows.append(
            aggregates
            + (
                stale_meta
                if rng.random() < 0.2
                else meta_by_sensor.get(row[0], stale_meta)
            )[1:]
        )
    return rows
