"""Test blockwise operators against window and loop references, below and above their size limits."""

from __future__ import annotations

import random
from collections import defaultdict
from datetime import timedelta
from statistics import fmean, stdev

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from sensorloom.functions.clock import HOUR, MINUTE, period_index
from sensorloom.functions.measures import is_finite, is_normal
from sensorloom.jobs.rollups import deadband_compression
from sensorloom.operators.asof import as_of_join
from sensorloom.operators.calibration import fit_offsets
from sensorloom.operators.clipping import sigma_clip
from sensorloom.operators.deadband import compress
from sensorloom.operators.moving import with_smoothing
from sensorloom.operators.ordered import (
    SeriesSpec,
    with_trailing_window,
    with_running_aggregates,
)
from sensorloom.operators.percentiles import exact_percentiles
from sensorloom.plans.fleet.peers import (
    calibration_offsets,
    compare_with_peers,
    compute_slot_means_with_peer_group,
)
from sensorloom.plans.series.distribution import clipped_baselines
from sensorloom.plans.series.shaping import smoothed_values
from sensorloom.plans.series.trends import find_level_shifts
from sensorloom.schemas import META
from sensorloom.sources.datasets import load, load_history
from sensorloom.sqltext import build_statement
from tests.comparison import assert_matches_sql, assert_same_rows, run_sql, to_tuples
from tests.fleets import at, make_dataframe

HEARTBEAT = timedelta(minutes=10)
HISTORY_SCHEMA = "serial_number string, ts timestamp, value double"


def load_finite_series(data_dir: str) -> dict[str, list[tuple]]:
    sql = f"SELECT serial_number, ts, value FROM ({build_statement('finite_history')}) ORDER BY ts"
    series = defaultdict(list)
    for sensor, ts, value in to_tuples(run_sql(sql, data_dir)):
        series[sensor].append((ts, value))
    return series


def make_history_df(spark, series: dict[str, list[tuple]]):
    rows = [(sensor, *point) for sensor, points in series.items() for point in points]
    return make_dataframe(spark, rows, HISTORY_SCHEMA).withColumn(
        "hour", period_index("ts", HOUR)
    )


def reference_deadband(series: dict[str, list[tuple]]) -> list[tuple]:
    retained_rows = []
    for sensor, points in series.items():
        for index, (ts, value) in enumerate(points):
            if (
                not index
                or abs(value - retained_rows[-1][2]) > 2
                or ts - retained_rows[-1][1] >= HEARTBEAT
            ):
                retained_rows.append([sensor, ts, value, 0])
            retained_rows[-1][3] += 1
    return [tuple(row) for row in retained_rows]


def reference_clipped_baselines(
    series: dict[str, list[tuple]], max_passes: int
) -> list[tuple]:
    rows = []
    for sensor, points in series.items():
        values, passes = [value for _, value in points], 0
        while passes < max_passes and len(set(values)) > 1:
            mean, threshold = fmean(values), 3 * stdev(values)
            inliers = [value for value in values if abs(value - mean) <= threshold]
            if inliers == values:
                break
            values, passes = inliers, passes + 1
        sample_stddev = stdev(values) if len(values) > 1 else None
        rows.append(
            (sensor, len(points), passes, len(values), fmean(values), sample_stddev)
        )
    return rows


def reference_calibration_offsets(data_dir: str) -> list[tuple]:
    sql = f"""
        SELECT serial_number, hive_num, lower(sensor_type) AS kind, slot_start, mean
        FROM ({build_statement("normal_slot_means")}) JOIN sensor_meta USING (serial_number)
        WHERE hive_num IS NOT NULL AND sensor_type IS NOT NULL
        QUALIFY count(*) OVER (PARTITION BY hive_num, kind, slot_start) >= 2"""
    means_pdf = run_sql(sql, data_dir).to_pandas().assign(offset=0.0)
    slot_keys = [means_pdf.hive_num, means_pdf.kind, means_pdf.slot_start]
    for _ in range(10):
        peer_mean = (
            (means_pdf["mean"] - means_pdf.offset).groupby(slot_keys).transform("mean")
        )
        means_pdf["offset"] = (
            (means_pdf["mean"] - peer_mean)
            .groupby(means_pdf.serial_number)
            .transform("mean")
        )
    offsets_pdf = means_pdf.groupby(["serial_number", "hive_num"]).offset.agg(
        ["size", "first"]
    )
    return list(offsets_pdf.reset_index().itertuples(index=False, name=None))


@pytest.mark.parametrize("block_size", [1, 7, 1_000])
def test_blockwise_windows_match_single_window(spark, block_size):
    rng = random.Random(block_size)
    rows = [
        (key, position, rng.choice([None, *range(-5, 5)]))
        for key, count in enumerate([1, 2, 150])
        for position in rng.sample(range(-100, 100), count)
    ]
    df = make_dataframe(spark, rows, "key int, position long, number long")
    df = df.withColumn("block", F.floor(F.col("position") / block_size))
    spec = SeriesSpec(("key",), "position", "block")
    result_df = with_running_aggregates(
        with_trailing_window(
            df, spec, 3, lambda window: {"third_last": F.lag("number", 3).over(window)}
        ),
        spec,
        before={"sum": (F.sum, "number"), "max": (F.max, "number")},
        after={"min": (F.min, "number")},
    )
    key_window = Window.partitionBy("key").orderBy("position")
    preceding_window = key_window.rowsBetween(Window.unboundedPreceding, -1)
    expected_df = df.select(
        "*",
        F.lag("number", 3).over(key_window),
        F.zeroifnull(F.sum("number").over(preceding_window)),
        F.max("number").over(preceding_window),
        F.min("number").over(key_window.rowsBetween(1, Window.unboundedFollowing)),
    )
    assert_same_rows(to_tuples(result_df), to_tuples(expected_df))


def test_smoothing_matches_reference(spark, data_dir):
    expected = []
    for sensor, points in load_finite_series(data_dir).items():
        ewma = points[0][1]
        for index, (ts, value) in enumerate(points):
            ewma = 0.2 * value + 0.8 * ewma
            window_values = [
                point[1] for point in points[max(index - 5, 0) : index + 1]
            ]
            expected.append((sensor, ts, value, fmean(window_values), ewma))
    assert_same_rows(to_tuples(smoothed_values(spark, data_dir)), expected)


@pytest.mark.parametrize("spike", [1e100, -1e308])
def test_ewma_decays_extreme_spike_without_truncation(spark, spike):
    values = [1e-30] * 5 + [spike] + [1e-30] * 8_000
    expected = [1e-30]
    for value in values[1:]:
        expected.append(0.2 * value + 0.8 * expected[-1])
    history_df = make_history_df(
        spark, {"s": [(at(9 * i), value) for i, value in enumerate(values)]}
    )
    actual = to_tuples(with_smoothing(history_df, 6, 0.2).orderBy("ts").select("ewma"))
    assert [ewma for (ewma,) in actual] == pytest.approx(expected, rel=1e-9, abs=0)


def test_deadband_and_calibration_support_large_arrow_types(spark, awkward, set_option):
    set_option("spark.sql.execution.arrow.useLargeVarTypes", "true")
    series = {
        "few": [(at(0), 1.0)],
        "many": [(at(7 * step), step / 16) for step in range(900)],
    }
    compressed_df = compress(
        make_history_df(spark, series), 2.0, 10 * MINUTE, limit=500
    )
    assert_same_rows(to_tuples(compressed_df), reference_deadband(series))
    assert_same_rows(
        to_tuples(calibration_offsets(spark, awkward)),
        reference_calibration_offsets(awkward),
    )


def test_deadband_matches_reference(spark, data_dir):
    expected = reference_deadband(load_finite_series(data_dir))
    assert_same_rows(to_tuples(deadband_compression(spark, data_dir)), expected)


@pytest.mark.parametrize("batch_rows", [1, 50])
def test_deadband_respects_arrow_batch_size(spark, set_option, monkeypatch, batch_rows):
    set_option("spark.sql.execution.arrow.maxRecordsPerBatch", str(batch_rows))
    series = {
        f"s{n}": [(at(7 * step), n * step / 16) for step in range(400)]
        for n in range(3)
    }
    history_df = make_history_df(spark, series)
    original_map_in_arrow = type(history_df).mapInArrow

    def check_batch_size(batch):
        if batch.nbytes > 64 * batch_rows:
            raise MemoryError(f"A batch of {batch.nbytes} bytes")
        return batch

    def map_with_size_check(df, func, schema):
        return original_map_in_arrow(
            df, lambda batches: func(map(check_batch_size, batches)), schema
        )

    monkeypatch.setattr(type(history_df), "mapInArrow", map_with_size_check)
    assert_same_rows(
        to_tuples(compress(history_df, 2.0, 10 * MINUTE)), reference_deadband(series)
    )


def test_blockwise_deadband_matches_reference(spark, awkward):
    rng = random.Random(3)
    # In flat and ramp series, chains of retained readings from different starting points never
    # converge, so every block depends on all preceding blocks.
    series = {
        **load_finite_series(awkward),
        "flat": [(at(7 * step), 1.0) for step in range(4_000)],
        "ramp": [(at(11 * step), step / 16) for step in range(4_096)],
        "noise": [(at(5 * step), float(rng.randrange(4))) for step in range(4_000)],
    }
    compressed_df = compress(
        make_history_df(spark, series), 2.0, 10 * MINUTE, limit=130
    )
    assert_same_rows(to_tuples(compressed_df), reference_deadband(series))


def test_sigma_clipping_matches_reference(spark, data_dir):
    expected = reference_clipped_baselines(load_finite_series(data_dir), 20)
    assert_same_rows(to_tuples(clipped_baselines(spark, data_dir)), expected)


@pytest.mark.parametrize(("limit", "max_passes"), [(0, 20), (130, 2)])
def test_distributed_sigma_clipping_matches_reference(
    spark, awkward, limit, max_passes
):
    result_df = sigma_clip(
        load_history(spark, awkward).where(is_finite()), 3.0, max_passes, limit
    )
    assert_same_rows(
        to_tuples(result_df),
        reference_clipped_baselines(load_finite_series(awkward), max_passes),
    )


def test_calibration_matches_reference(spark, data_dir):
    assert_same_rows(
        to_tuples(calibration_offsets(spark, data_dir)),
        reference_calibration_offsets(data_dir),
    )


def test_distributed_calibration_matches_reference(spark, awkward):
    means_df = compute_slot_means_with_peer_group(
        load_history(spark, awkward).where(is_normal()), load(spark, awkward, META)
    )
    assert_same_rows(
        to_tuples(fit_offsets(means_df, 10, limit=10)),
        reference_calibration_offsets(awkward),
    )


def test_distributed_peer_medians_match_sql(spark, awkward):
    result_df = compare_with_peers(
        load_history(spark, awkward), load(spark, awkward, META), limit=3
    )
    assert_matches_sql(result_df, "peer_deviation", awkward)
    assert not result_df.where("peers > 3").isEmpty()


def test_percentiles_of_large_groups_are_exact(spark):
    rng = np.random.default_rng(4)
    groups = {
        "one": [3.0],
        "equal": [7.0] * 100,
        "spread": rng.lognormal(0, 8, 6_000).tolist(),
        "tied": rng.integers(-2, 40, 3_001).astype(float).tolist() + [0.0] * 3_000,
    }
    quantiles = {
        "least": 0.0,
        "low": 0.05,
        "middle": 0.5,
        "high": 0.99,
        "greatest": 1.0,
    }
    rows = [(name, value) for name, values in groups.items() for value in values]
    df = make_dataframe(spark, rows, "name string, value double")
    result_df = exact_percentiles(
        df, ["name"], "value", quantiles, F.count("*").alias("n"), limit=10
    )
    expected = [
        (name, len(values), *np.quantile(values, list(quantiles.values())).tolist())
        for name, values in groups.items()
    ]
    assert_same_rows(to_tuples(result_df), expected)


def test_as_of_join_with_few_and_with_many_versions(spark):
    rng = random.Random(5)
    version_times = {
        "calm": [20, 40],
        "busy": rng.sample(range(5, 60), 30),
        "always": [-1, 1, 2, 3, 4],
    }
    versions = [
        (key, at(900 * t) if t >= 0 else None, t)
        for key in version_times
        for t in version_times[key]
    ]
    events = [
        (key, t)
        for key in (*version_times, "unknown")
        for t in rng.choices(range(70), k=100)
    ]
    joined_df = as_of_join(
        make_dataframe(
            spark, [(key, at(900 * t)) for key, t in events], "key string, ts timestamp"
        ),
        make_dataframe(
            spark, versions, "key string, valid_from timestamp, version int"
        ),
        "key",
        few=3,
    )
    expected = [
        (
            key,
            at(900 * t),
            max(
                (start for start in version_times.get(key, []) if start <= t),
                default=None,
            ),
        )
        for key, t in events
    ]
    assert_same_rows(to_tuples(joined_df.select("key", "ts", "version")), expected)


def test_level_shift_ties_resolve_to_earliest_timestamp(spark):
    series = {
        f"s{baseline}": [
            (at(700 * i), baseline + 0.7 * (12 <= i < 25)) for i in range(37)
        ]
        for baseline in (0.1, 0.3, 33.3, 47.19, 99.9)
    }
    shifts_df = find_level_shifts(make_history_df(spark, series))
    assert to_tuples(shifts_df.select("shift_ts")) == [(at(700 * 12),)] * len(series)
