"""Model tests on holdout data and on synthetic fleets with known ground truth."""

from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from sensorloom.models import (
    alarm_risk,
    behaviour,
    forecast,
    joint,
    sensor_type,
    virtual_sensor,
)
from sensorloom.models.evaluation import holdout_start, latest_run_path
from sensorloom.plans.alarms.together import alarm_root_cause
from sensorloom.schemas import ARCHIVE, FRAMES, META
from sensorloom.sources.datasets import load, load_history, get_dataset_path
from sensorloom.sources.tables import KeyedTable
from sensorloom.sqltext import build_statement
from sensorloom.streaming.adaptive import stream_adaptive_anomalies
from tests.comparison import assert_same_rows, run_sql, to_tuples
from tests.fleets import at, make_registry_row, write_tables

FINITE_HISTORY_SQL = f"({build_statement('finite_history')})"
LAST_DAY_SQL = "(SELECT max(written_at)::DATE FROM sensor_archive)"


def inputs(data_dir: str) -> list[str]:
    return [get_dataset_path(data_dir, ARCHIVE), get_dataset_path(data_dir, META)]


def make_archive_rows(readings: list[tuple]) -> list[tuple]:
    return [
        (seq, edge, name, ts, 1.0, value, ts)
        for seq, (edge, name, ts, value) in enumerate(readings)
    ]


def test_behaviour_clusters_are_compact_and_model_is_saved(spark, fleet, tmp_path):
    result_df = behaviour.cluster_sensors(spark, inputs(fleet)[0], str(tmp_path))
    sensors_pdf = result_df.toPandas().sort_values("avg_value")
    features = sensors_pdf[behaviour.FEATURES].to_numpy()
    points = (features - features.mean(axis=0)) / features.std(axis=0)

    def compute_squared_distances(labels: np.ndarray) -> np.ndarray:
        centroids = np.array(
            [points[labels == label].mean(axis=0) for label in range(4)]
        )
        return ((points[:, None] - centroids) ** 2).sum(axis=2)

    indices = np.arange(len(points))
    clusters = sensors_pdf.cluster.to_numpy()
    quartiles = indices * 4 // len(points)
    assert set(clusters) == {0, 1, 2, 3}
    assert (
        compute_squared_distances(clusters).argmin(axis=1) == clusters
    ).mean() >= 0.95
    cost, baseline_cost = (
        compute_squared_distances(labels)[indices, labels].sum()
        for labels in (clusters, quartiles)
    )
    assert cost <= 0.8 * baseline_cost
    saved_model = PipelineModel.load(f"{latest_run_path(spark, str(tmp_path))}/model")
    predictions_df = saved_model.transform(result_df.drop("cluster"))
    assert_same_rows(
        to_tuples(predictions_df.select(result_df.columns)), to_tuples(result_df)
    )


def test_behaviour_features_match_sql(spark, awkward):
    sql = f"""
        SELECT serial_number, avg(value), stddev(value), avg(depth), stddev(depth) FROM {FINITE_HISTORY_SQL}
        WHERE value <= 101 AND isfinite(depth) GROUP BY ALL HAVING count(*) >= 20"""
    features_df = behaviour.behaviour_clusters(spark, awkward).drop("cluster")
    assert_same_rows(to_tuples(features_df), to_tuples(run_sql(sql, awkward)))


def test_clustering_preserves_extreme_features_and_saves_each_run_separately(
    spark, tmp_path
):
    depths = {
        "vast": [1e150] * 20,
        "wild": [1e300, -1e300] * 10,
        "calm": [1.0, 3.0] * 10,
    }
    readings = [
        (name, i, depth) for name in depths for i, depth in enumerate(depths[name])
    ]
    rows = [
        (seq, "g", name, at(i), depth, 1.0, at(i))
        for seq, (name, i, depth) in enumerate(readings)
    ]
    archive_path = get_dataset_path(
        write_tables(tmp_path, {ARCHIVE.name: rows}), ARCHIVE
    )
    for _ in range(2):
        result_df = behaviour.cluster_sensors(
            spark, archive_path, f"{tmp_path}/out", starts=1
        )
    sample_stddev = math.sqrt(20 / 19)
    assert_same_rows(
        to_tuples(result_df.select("serial_number", "avg_depth", "stddev_depth")),
        [
            ("vast", 1e150, 0.0),
            ("wild", 0.0, 1e300 * sample_stddev),
            ("calm", 2.0, sample_stddev),
        ],
    )
    assert latest_run_path(spark, f"{tmp_path}/out").endswith("run=000001")


def test_type_classifier_beats_majority_class_baseline(spark, fleet, tmp_path):
    result_pdf = (
        sensor_type.classify_sensors(spark, *inputs(fleet), str(tmp_path))
        .toPandas()
        .dropna()
    )
    accuracy = (result_pdf.recorded_type == result_pdf.predicted_type).mean()
    assert accuracy >= result_pdf.recorded_type.value_counts(normalize=True).max() + 0.2
    metrics = spark.read.json(
        f"{latest_run_path(spark, str(tmp_path))}/metrics"
    ).first()
    assert metrics.held_out_accuracy == pytest.approx(accuracy)
    saved_model = PipelineModel.load(f"{latest_run_path(spark, str(tmp_path))}/model")
    predictions_df = saved_model.transform(
        sensor_type.build_type_features(load_history(spark, fleet))
    )
    assert {row.predicted_type for row in predictions_df.collect()} == set(
        result_pdf.recorded_type
    )


def test_classifier_predicts_known_type_for_every_sensor_with_enough_readings(
    spark, awkward
):
    sql = f"""
        SELECT serial_number, count(*), nullif(lower(trim(sensor_type)), '')
        FROM {FINITE_HISTORY_SQL} LEFT JOIN sensor_meta USING (serial_number)
        GROUP BY ALL HAVING count(*) >= 20"""
    actual = to_tuples(sensor_type.sensor_type_classifier(spark, awkward))
    assert_same_rows([row[:3] for row in actual], to_tuples(run_sql(sql, awkward)))
    assert {row[3] for row in actual} <= {row[2] for row in actual} - {None}


@pytest.mark.parametrize(
    ("recorded", "predicted"),
    [
        ({"a": "x", "b": "y"}, {"a": "y", "b": "x"}),
        ({"a": "x", "b": None}, {"a": None, "b": "x"}),
    ],
)
def test_type_classifier_has_no_label_leakage(spark, tmp_path, recorded, predicted):
    readings = [
        ("g", name, at(step), float(ord(name)))
        for name in recorded
        for step in range(20)
    ]
    meta = [
        make_registry_row(name, sensor_type=label) for name, label in recorded.items()
    ]
    data_dir = write_tables(
        tmp_path, {ARCHIVE.name: make_archive_rows(readings), META.name: meta}
    )
    result_df = sensor_type.sensor_type_classifier(spark, data_dir)
    assert (
        dict(to_tuples(result_df.select("serial_number", "predicted_type")))
        == predicted
    )


def test_alarm_risk_beats_base_rate_without_holdout_leakage(spark, fleet, tmp_path):
    result_df = alarm_risk.train_alarm_risk(spark, *inputs(fleet), str(tmp_path))
    result_pdf = result_df.toPandas()
    mse = ((result_pdf.risk - result_pdf.alarmed) ** 2).mean()
    assert mse <= 0.9 * ((result_pdf.base_rate - result_pdf.alarmed) ** 2).mean()
    metrics = spark.read.json(
        f"{latest_run_path(spark, str(tmp_path))}/metrics"
    ).first()
    assert metrics.risk_mean_squared_error == pytest.approx(mse)

    ((day,),) = to_tuples(run_sql(f"SELECT {LAST_DAY_SQL}", fleet))
    train_df = load_history(spark, fleet).where(f"ts < '{day} 00:00:00Z'")
    saved_model = PipelineModel.load(f"{latest_run_path(spark, str(tmp_path))}/model")
    risk_by_sensor = dict(
        to_tuples(
            alarm_risk.score_day(
                saved_model, train_df, load(spark, fleet, META), F.lit(day)
            )
        )
    )
    matched_pdf = result_pdf[result_pdf.serial_number.isin(risk_by_sensor)]
    assert len(matched_pdf) > 100 and np.allclose(
        matched_pdf.serial_number.map(risk_by_sensor), matched_pdf.risk
    )
    for _ in range(2):
        job_args = (*inputs(fleet), str(tmp_path), str(day), f"{tmp_path}/risks")
        stored_df = alarm_risk.score_alarm_risk(spark, *job_args)
    assert_same_rows(to_tuples(stored_df.drop("day")), risk_by_sensor.items())


def test_alarm_outcomes_and_base_rate_match_sql(spark, awkward):
    sql = f"""
        WITH days AS (
            SELECT serial_number, ts::DATE AS day, max(value) > 101 AS alarmed
            FROM {FINITE_HISTORY_SQL} GROUP BY ALL
        )
        SELECT serial_number, alarmed, (SELECT avg(alarmed::INT) FROM days WHERE day < {LAST_DAY_SQL})
        FROM days WHERE day = {LAST_DAY_SQL}"""
    actual = to_tuples(alarm_risk.alarm_risk_model(spark, awkward))
    assert_same_rows([row[:3] for row in actual], to_tuples(run_sql(sql, awkward)))
    assert actual and all(0 <= row[3] <= 1 for row in actual)


@pytest.mark.parametrize(
    ("past", "risk"), [([], 0.5), ([1.0, 1.0], 0.0), ([200.0], 1.0)]
)
def test_alarm_risk_with_insufficient_training_data(spark, tmp_path, past, risk):
    readings = [
        ("g", "s", at(86_400 * day), value) for day, value in enumerate([*past, 1.0])
    ]
    data_dir = write_tables(
        tmp_path, {ARCHIVE.name: make_archive_rows(readings), META.name: []}
    )
    assert alarm_risk.alarm_risk_model(spark, data_dir).first().risk == risk


def test_forecast_beats_baseline_without_holdout_leakage(spark, fleet, tmp_path):
    result_df = forecast.backtest_forecast(spark, inputs(fleet)[0], str(tmp_path))
    result_pdf = result_df.toPandas()
    mae = (result_pdf.forecast - result_pdf.actual).abs().mean()
    assert mae <= 0.8 * (result_pdf.baseline - result_pdf.actual).abs().mean()
    metrics = spark.read.json(
        f"{latest_run_path(spark, str(tmp_path))}/metrics"
    ).first()
    assert metrics.forecast_mean_absolute_error == pytest.approx(mae)

    day = holdout_start(load(spark, fleet, ARCHIVE))
    masked_value = F.when(
        (F.col("ts") >= day) & (F.col("value") <= 101), 0.0
    ).otherwise(F.col("value"))
    masked_result_df = forecast.forecast_day(
        load_history(spark, fleet).withColumn("value", masked_value), day
    )
    assert_same_rows(
        to_tuples(masked_result_df.drop("actual")), to_tuples(result_df.drop("actual"))
    )


def test_forecast_actuals_and_baseline_match_sql(spark, awkward):
    sql = f"""
        WITH hours AS (
            SELECT serial_number, date_trunc('hour', ts) AS hour, avg(value) AS mean FROM {FINITE_HISTORY_SQL}
            WHERE value <= 101 GROUP BY ALL
        )
        SELECT * FROM hours JOIN (
            SELECT serial_number, avg(mean) FROM hours WHERE hour::DATE < {LAST_DAY_SQL}
            GROUP BY ALL HAVING count(*) >= 10
        ) USING (serial_number)
        WHERE hour::DATE = {LAST_DAY_SQL}"""
    actual = to_tuples(forecast.value_forecast(spark, awkward))
    assert_same_rows([row[:4] for row in actual], to_tuples(run_sql(sql, awkward)))
    assert actual and all(math.isfinite(row[4]) for row in actual)


def test_virtual_sensors_beat_baseline_without_target_leakage(spark, fleet):
    result_df = virtual_sensor.virtual_sensor_estimates(spark, fleet)
    result_pdf = result_df.toPandas()
    mae = (result_pdf.estimate - result_pdf.actual).abs().mean()
    assert mae <= 0.65 * (result_pdf.baseline - result_pdf.actual).abs().mean()
    assert result_pdf.actual.isna().any() and np.isfinite(result_pdf.estimate).all()

    day = holdout_start(load(spark, fleet, ARCHIVE))
    is_target = F.col("serial_number") == result_pdf.dropna().serial_number.iloc[0]
    masked_history_df = load_history(spark, fleet).where(
        ~is_target | (F.col("ts") < day)
    )
    masked_result_df = virtual_sensor.estimate_day(
        masked_history_df, load(spark, fleet, META), day
    )
    assert_same_rows(
        *(
            to_tuples(df.where(is_target).drop("actual"))
            for df in (masked_result_df, result_df)
        )
    )


def test_stored_joint_models_reproduce_anomaly_scores(spark, fleet, tmp_path):
    anomalies_df = joint.find_joint_anomalies(spark, inputs(fleet)[0], str(tmp_path))
    models_df = KeyedTable(spark, str(tmp_path), joint.JOINT_MODELS).read()
    rescored_df = joint.with_mahalanobis_score(anomalies_df.drop("score"), models_df)
    assert_same_rows(to_tuples(rescored_df), to_tuples(anomalies_df))


def test_root_cause_identifies_injected_faults(spark, tmp_path):
    sensor_ids = range(96)
    injected_faults = [
        ("sensor", "s5", [5]),
        (
            "gateway",
            "g3",
            [sensor_id for sensor_id in sensor_ids if sensor_id // 8 == 3],
        ),
        (
            "site",
            "2",
            [
                sensor_id
                for sensor_id in sensor_ids
                if sensor_id // 24 == 2 and sensor_id % 5
            ],
        ),
        ("vendor", "v1", [sensor_id for sensor_id in sensor_ids if sensor_id % 4 == 1]),
    ]
    affected_ids_by_slot = [affected_ids for _, _, affected_ids in injected_faults] + [
        []
    ] * 20
    readings = [
        (f"g{n // 8}", f"s{n}", at(600 * slot), 150.0 if n in affected_ids else 50.0)
        for slot, affected_ids in enumerate(affected_ids_by_slot)
        for n in sensor_ids
    ]
    meta = [
        make_registry_row(f"s{n}", hive_num=n // 24, vendor=f"V{n % 4}")
        for n in sensor_ids
    ]
    data_dir = write_tables(
        tmp_path, {ARCHIVE.name: make_archive_rows(readings), META.name: meta}
    )
    top_causes_df = alarm_root_cause(spark, data_dir).where("cause_rank = 1")
    assert Counter(
        to_tuples(top_causes_df.select("slot_start", "cause", "suspect"))
    ) == {
        (at(600 * slot), cause, suspect): len(affected_ids)
        for slot, (cause, suspect, affected_ids) in enumerate(injected_faults)
    }


def test_root_cause_probabilities_sum_to_one_per_burst(spark, awkward):
    bursts = alarm_root_cause(spark, awkward).groupBy(
        "serial_number", "slot_start", "alarms"
    )
    sql = f"""
        SELECT serial_number, slot_start, count(*), 1::DOUBLE FROM {FINITE_HISTORY_SQL}
        WHERE value > 101 GROUP BY ALL"""
    assert_same_rows(
        to_tuples(bursts.sum("probability")), to_tuples(run_sql(sql, awkward))
    )


def test_adaptive_model_flags_spikes_and_adapts_to_level_shift(spark, tmp_path):
    rng, steps_per_day = random.Random(9), 48

    def make_reading(name: str, step: int) -> tuple:
        value = 40 + 8 * math.sin(math.tau * step / steps_per_day) + rng.gauss(0, 0.5)
        is_elevated = step >= 0 and (
            name == "shifted" or (name == "spiky" and step % 40 == 7)
        )
        return "g", name, at(7_200 + 1_800 * step), value + 12 * is_elevated

    known_sensors = ["steady", "spiky", "shifted"]
    live_readings = [
        make_reading(name, step)
        for step in range(3 * steps_per_day)
        for name in (*known_sensors, "new")
    ]
    tables = {
        ARCHIVE.name: make_archive_rows(
            [
                make_reading(name, step)
                for step in range(-200, 0)
                for name in known_sensors
            ]
        ),
        META.name: [
            make_registry_row(name, sensor_type="t") for name in (*known_sensors, "new")
        ],
        FRAMES.name: [
            (seq, 0, seq, ts, None, f"{edge};{name};0;{ts:%F %T};1;{value}")
            for seq, (edge, name, ts, value) in enumerate(live_readings)
        ],
    }
    scores_df = stream_adaptive_anomalies(spark, write_tables(tmp_path, tables))
    assert scores_df.where("score IS NOT NULL").count() == len(live_readings)
    flagged = {
        (row.serial_number, row.seq // 4)
        for row in scores_df.where("is_anomaly").collect()
    }
    spikes = {("spiky", step) for step in range(7, 3 * steps_per_day, 40)}
    assert flagged == spikes | {("shifted", step) for step in range(steps_per_day)}


@pytest.mark.parametrize(
    ("age_days", "verdicts"), [(4_000, [False, True]), (None, [None, None])]
)
def test_adaptive_scoring_of_known_and_new_sensors_with_stale_or_no_history(
    spark, tmp_path, age_days, verdicts
):
    steps = range(200 if age_days else 0)
    history = [
        ("g", "known", at(1_800 * i - 86_400 * age_days), 40.0 + i % 3) for i in steps
    ]
    payloads = [
        f"g;{name};0;{at(0):%F %T};1;{value}"
        for name in ("known", "new")
        for value in (41, 99)
    ]
    frames = [
        (seq, 0, seq, at(0), None, payload) for seq, payload in enumerate(payloads)
    ]
    tables = {
        ARCHIVE.name: make_archive_rows(history),
        META.name: [],
        FRAMES.name: frames,
    }
    scores_df = stream_adaptive_anomalies(spark, write_tables(tmp_path, tables))
    assert [
        row.is_anomaly for row in scores_df.orderBy("seq").collect()
    ] == verdicts * 2
