"""Tests that sketches and samples stay within their documented error bounds."""

from __future__ import annotations

from collections import defaultdict
from statistics import fmean

from sensorloom.jobs.rollups import approx_active_sensors
from sensorloom.plans.series.distribution import (
    approx_value_quantiles,
    draw_sample,
    sample_per_sensor,
)
from sensorloom.schemas import ARCHIVE
from sensorloom.sources.datasets import load
from sensorloom.sqltext import build_statement
from tests.comparison import assert_same_rows, run_sql, to_tuples


def test_active_sensors_are_estimated_within_five_percent(spark, data_dir):
    sql = """
        SELECT grain, period, count(*), count(DISTINCT serial_number)
        FROM (
            SELECT serial_number, unnest(['hour', 'day', 'all']) AS grain,
                strftime(written_at, unnest(['%Y%m%d%H', '%Y%m%d', 'all'])) AS period
            FROM sensor_archive WHERE ts IS NOT NULL AND serial_number <> ''
        )
        GROUP BY ALL"""
    estimates = sorted(to_tuples(approx_active_sensors(spark, data_dir)))
    for estimate, exact in zip(
        estimates, sorted(to_tuples(run_sql(sql, data_dir))), strict=True
    ):
        assert estimate[:3] == exact[:3] and abs(estimate[3] - exact[3]) <= max(
            2, 0.05 * exact[3]
        )


def test_quantile_rank_error_is_within_half_a_percent(spark, data_dir):
    sql = """
        SELECT coalesce(lower(sensor_type), 'unknown'), ts::DATE, list(value)
        FROM sensor_archive LEFT JOIN sensor_meta USING (serial_number)
        WHERE ts IS NOT NULL AND serial_number <> '' AND isfinite(value)
        GROUP BY ALL"""
    groups = {
        (sensor_type, day): values
        for sensor_type, day, values in to_tuples(run_sql(sql, data_dir))
    }
    actual = to_tuples(approx_value_quantiles(spark, data_dir))
    expected_keys = [
        (*group, percentile) for group in groups for percentile in (5, 50, 95, 99)
    ]
    assert sorted(row[:3] for row in actual) == sorted(expected_keys)
    for sensor_type, day, percentile, num_readings, estimate in actual:
        values, quantile = groups[sensor_type, day], percentile / 100
        assert num_readings == len(values) and estimate in values
        assert (
            sum(value < estimate for value in values)
            <= (quantile + 0.005) * num_readings + 1
        )
        assert (
            sum(value <= estimate for value in values)
            >= (quantile - 0.005) * num_readings - 1
        )


def test_sample_is_stratified_unbiased_and_deterministic(spark, data_dir):
    sql = f"SELECT serial_number, seq, ts, depth, value FROM ({build_statement('distinct_messages')})"
    messages_by_sensor = defaultdict(list)
    for sensor, *message in to_tuples(run_sql(f"{sql} ORDER BY seq", data_dir)):
        messages_by_sensor[sensor].append(message)
    sample = to_tuples(sample_per_sensor(spark, data_dir))
    sampled_seqs = {row[3] for row in sample}
    expected = []
    relative_ranks = []
    for sensor, messages in messages_by_sensor.items():
        ranks = [
            rank for rank, message in enumerate(messages) if message[0] in sampled_seqs
        ]
        assert len(ranks) == min(20, len(messages))
        expected += [
            (sensor, i, len(messages), *messages[rank])
            for i, rank in enumerate(ranks, 1)
        ]
        relative_ranks += [(rank + 0.5) / len(messages) for rank in ranks]
    assert_same_rows(sample, expected)
    assert 0.45 < fmean(relative_ranks) < 0.55
    assert_same_rows(
        to_tuples(draw_sample(load(spark, data_dir, ARCHIVE).repartition(5))), sample
    )
