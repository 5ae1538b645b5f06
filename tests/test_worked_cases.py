"""Query tests on small synthetic fleets, with results computed by hand independently of SQL."""

from __future__ import annotations

import math

import pytest

from sensorloom import catalog
from sensorloom.schemas import ARCHIVE, META, SUMMARY
from tests.comparison import assert_same_rows, to_tuples
from tests.fleets import at, make_registry_row, write_tables

QUERIES = catalog.queries()


@pytest.fixture
def run(spark, tmp_path):
    """Run a query on one gateway's (sensor, second, value) readings and select columns."""

    def run_query(
        name: str, readings: list[tuple], columns: str, **tables
    ) -> list[tuple]:
        archive = [
            (n, "g", s, at(t), 1.0, float(y), at(t))
            for n, (s, t, y) in enumerate(readings)
        ]
        data_dir = write_tables(tmp_path, {ARCHIVE.name: archive, **tables})
        return to_tuples(QUERIES[name](spark, data_dir).select(*columns.split()))

    return run_query


def test_normal_reading_ends_alarm_episode(run):
    readings = [("s", 10 * i, value) for i, value in enumerate([5, 110, 130, 101, 150])]
    actual = run("alarm_episodes", readings, "start_ts end_ts peak_value")
    assert_same_rows(actual, [(at(10), at(20), 130.0), (at(40), at(40), 150.0)])


def test_lead_up_window_spans_exactly_five_minutes_before_and_after_alarm(run):
    readings = [
        ("s", *point) for point in [(-1, 7), (0, 10), (9, 20), (300, 200), (600, 300)]
    ]
    columns = "ts readings_before avg_before max_before readings_after avg_after"
    actual = run("alarm_lead_up", [*readings, ("s", 601, 1)], columns)
    assert actual == [(at(300), 2, 15.0, 20.0, 1, 300.0)]


def test_time_weighted_average_caps_intervals_at_one_minute_and_splits_by_hour(run):
    readings = [("s", 0, 10), ("s", 3_580, 200), ("s", 3_615, 50)]
    actual = run(
        "time_weighted_average", readings, "hour_start covered_ms alarm_ms weighted_avg"
    )
    assert_same_rows(
        actual, [(at(0), 80_000, 20_000, 57.5), (at(3_600), 75_000, 15_000, 80.0)]
    )


def test_summary_rollup_matches_aggregates_of_raw_readings(run):
    def make_summary_row(
        label: str, count: int, mean: float, stddev: float | None
    ) -> tuple:
        stats = {"row_count": count, "avg_value": mean, "stddev_value": stddev}
        return "s", label, *(stats.get(name) for name in SUMMARY.attributes)

    # Raw readings: 1 and 3 at 10:00, 8 at 10:59, and 12 at 11:00.
    minutes = [("202501011000", 2, 2.0, 2**0.5), ("202501011059", 1, 8.0, None)]
    summary = {
        SUMMARY.name: [
            make_summary_row(*m) for m in (*minutes, ("202501011100", 1, 12.0, None))
        ]
    }
    assert_same_rows(
        run(
            "summary_rollup",
            [],
            "period minutes row_count avg_value stddev_value",
            **summary,
        ),
        [
            ("2025010110", 2, 3, 4.0, 13**0.5),
            ("2025010111", 1, 1, 12.0, None),
            ("20250101", 3, 4, 6.0, (74 / 3) ** 0.5),
        ],
    )


def test_correlations_distinguish_correlated_anticorrelated_and_constant_sensors(run):
    slopes = {"up": 2, "steep": 3, "down": -1, "frozen": 0}
    readings = [
        (name, 600 * i, 50 + slopes[name] * i) for name in slopes for i in range(10)
    ]
    shared_attrs = {
        "hive_num": 1,
        "sensor_type": "t",
        "latitude": "5.0",
        "longitude": "5.0",
    }
    meta = {META.name: [make_registry_row(name, **shared_attrs) for name in slopes]}
    hive_corrs = run("hive_correlation", readings, "serial_number correlation", **meta)
    assert_same_rows(
        hive_corrs, [("up", 1.0), ("steep", 1.0), ("down", -1.0), ("frozen", None)]
    )
    columns = "serial_number neighbour_serial correlation"
    pairs = run("neighbour_correlation", readings, columns, **meta)
    up_sensor_corrs = [pair[1:] for pair in pairs if pair[0] == "up"]
    assert_same_rows(
        up_sensor_corrs, [("steep", 1.0), ("down", -1.0), ("frozen", None)]
    )


def test_reporting_gap_counts_gateway_readings_with_exclusive_bounds(run):
    readings = [("quiet", 0, 1), ("quiet", 30, 1), ("quiet", 90, 1)]
    readings += [("busy", second, 1) for second in (30, 50, 70, 90)]
    actual = run(
        "reporting_gaps",
        readings,
        "serial_number gap_start gap_seconds gateway_readings",
    )
    assert actual == [("quiet", at(30), 60.0, 2)]


def test_sampling_preserves_negative_zero(run):
    ((value,),) = run("sample_per_sensor", [("s", 0, -0.0)], "value")
    assert math.copysign(1, value) == -1


def test_survival_includes_right_censored_intervals(run):
    points_by_sensor = {
        "a": [(0, 200), (1, 5), (1.5, 200), (2, 5), (5, 200)],
        "b": [(0, 200), (1, 5), (3, 5)],
        "c": [(0, 200), (1, 5)],
    }
    readings = [
        (s, 3_600 * h, y) for s, points in points_by_sensor.items() for h, y in points
    ]
    meta = {META.name: [make_registry_row(name, vendor=" Acme") for name in "abc"]}
    actual = run(
        "alarm_free_survival", readings, "hours at_risk relapses survival", **meta
    )
    assert_same_rows(
        actual, [(0, 4, 0, 1.0), (1, 3, 1, 2 / 3), (2, 2, 0, 2 / 3), (3, 1, 1, 0.0)]
    )
