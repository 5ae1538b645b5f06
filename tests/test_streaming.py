"""Test streaming jobs across multiple micro-batches, with restarts and batch replay."""

from __future__ import annotations

import random
import re
from collections.abc import Callable
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from py4j.protocol import Py4JError
from pyspark.errors import StreamingQueryException

from sensorloom.jobs.copies import compact_table
from sensorloom.operators.frames import valid_readings
from sensorloom.operators.readings import history_of
from sensorloom.schemas import (
    ARCHIVE,
    FRAMES,
    META,
    SUMMARY,
)
from sensorloom.sources.batches import BATCH, BatchFolder
from sensorloom.sources.datasets import load, get_dataset_path
from sensorloom.sources.scratch import materialize
from sensorloom.sources.topics import read_frames
from sensorloom.sqltext import build_statement
from sensorloom.streaming import activity, adaptive, alarms, windows
from sensorloom.streaming.app import StreamApp
from sensorloom.streaming.fleet import apply_deliveries, keep_dashboard
from tests.comparison import assert_matches_sql, assert_same_rows, run_sql, to_tuples
from tests.fleets import make_arrow_table, at, awkward_tables

SHUFFLED_FRAMES = awkward_tables()[FRAMES.name]
ORDERED_FRAMES = sorted(SHUFFLED_FRAMES)
FRAMES_BY_PARTITION = sorted(SHUFFLED_FRAMES, key=lambda frame: frame[1:3])


class Deployment:
    """Test harness that manages a streaming job's file-backed topic, output and checkpoints."""

    def __init__(self, spark, base_dir: Path):
        self.spark = spark
        self.folder = base_dir
        self.topic = base_dir / "topic"
        self.outbound = str(base_dir / "outbound")
        self.topic.mkdir()

    def app(self, live: bool = False) -> StreamApp:
        return StreamApp(
            self.spark, f"{self.folder}/output", f"{self.folder}/checkpoints", live
        )

    def deliver(self, frames: list[tuple]) -> None:
        filename = f"{len(list(self.topic.iterdir()))}.parquet"
        pq.write_table(make_arrow_table(frames, FRAMES.schema), self.topic / filename)

    def drain(self, job: Callable, *job_args):
        with self.app() as self.last_app:
            return job(
                self.last_app, read_frames(self.spark, str(self.topic)), *job_args
            )

    def crash_before_commit(self) -> None:
        """Delete each query's last commit to simulate a crash after the write and force a replay."""
        for commits_dir in self.folder.glob("checkpoints/*/commits"):
            last_commit = max(commits_dir.glob("[0-9]"))
            last_commit.unlink()
            last_commit.with_name(f".{last_commit.name}.crc").unlink(missing_ok=True)

    def feed(self, frames: list[tuple], job: Callable, *job_args):
        """Run the job on the frames in three batches, simulating a crash after the second."""
        for batch_index in range(3):
            self.deliver(
                frames[
                    batch_index
                    * len(frames)
                    // 3 : (batch_index + 1)
                    * len(frames)
                    // 3
                ]
            )
            result = self.drain(job, *job_args)
            if batch_index == 1:
                self.crash_before_commit()
        return result


@pytest.fixture
def deployment(spark, tmp_path) -> Deployment:
    return Deployment(spark, tmp_path)


def make_frame_rows(
    *payloads: str, first_seq: int = 0, arrival: float = 0
) -> list[tuple]:
    indexed_payloads = enumerate(payloads, start=first_seq)
    return [
        (seq, 0, seq, at(arrival), None, payload) for seq, payload in indexed_payloads
    ]


@pytest.mark.parametrize(
    ("job", "name"),
    [
        (windows.summarize_sliding, "stream_sliding_summary"),
        (alarms.confirm_alarms, "stream_alarm_confirmation"),
        (activity.track_sessions, "stream_reporting_sessions"),
        (activity.alert_on_silence, "stream_silence_alerts"),
    ],
)
@pytest.mark.parametrize(
    "frames", [ORDERED_FRAMES, SHUFFLED_FRAMES], ids=["in_order", "shuffled"]
)
def test_output_tables_are_independent_of_batch_boundaries(
    awkward, deployment, frames, job, name
):
    assert_matches_sql(deployment.feed(frames, job).read().drop("shelf"), name, awkward)


def test_backfill_and_stream_rows_are_counted_exactly_once(awkward, deployment):
    totals = deployment.feed(
        SHUFFLED_FRAMES, windows.continue_totals, get_dataset_path(awkward, ARCHIVE)
    )
    result_df = totals.read().drop("value_count", "value_sum")
    assert_matches_sql(result_df, "stream_backfill_cutover", awkward)


def test_alarm_transitions_are_independent_of_batch_boundaries(awkward, deployment):
    transitions = deployment.feed(ORDERED_FRAMES, alarms.track_transitions)
    result_df = transitions.read(alarms.TRANSITIONS.columns).drop(BATCH)
    assert_matches_sql(result_df, "stream_alarm_transitions", awkward)


def test_alarm_state_persists_across_restarts(deployment):
    seconds_and_values = [
        [(1, 200), (2, 0), (5, 0)],
        [(4, 0), (5, 200), (6, 0), (7, 200)],
    ]
    for batch_index, batch in enumerate(seconds_and_values):
        payloads = (
            f"g;s;0;2025-01-01 00:00:0{second};0;{value}" for second, value in batch
        )
        deployment.deliver(make_frame_rows(*payloads, first_seq=10 * batch_index))
        transitions = deployment.drain(alarms.track_transitions)
    result_df = transitions.read(alarms.TRANSITIONS.columns).select("seq", "transition")
    assert sorted(to_tuples(result_df)) == [
        (0, "raised"),
        (12, "cleared"),
        (13, "raised"),
    ]


def test_silence_alert_fires_before_sensor_resumes_reporting(deployment):
    hour = 3_600
    steps = [
        ("g;s", 0, []),
        ("PING", 6 * hour, []),
        ("PING", 6 * hour + 1, [("s", at(0), at(6 * hour), None)]),
        ("g;s", 7 * hour, [("s", at(0), at(6 * hour), at(7 * hour))]),
    ]
    for payload, arrival, expected in steps:
        deployment.deliver(make_frame_rows(payload, first_seq=arrival, arrival=arrival))
        assert to_tuples(deployment.drain(activity.alert_on_silence).read()) == expected


@pytest.mark.parametrize(
    "frames", [FRAMES_BY_PARTITION, SHUFFLED_FRAMES], ids=["by_partition", "shuffled"]
)
def test_timely_summary_is_stateless_and_quarantines_late_and_early_readings(
    spark, awkward, deployment, frames
):
    summary_df = deployment.feed(frames, windows.summarize_timely).read()
    result_df = summary_df.select(
        *SUMMARY.key, "row_count", "min_value", "max_value", "avg_value"
    )
    assert_matches_sql(result_df, "stream_summary_bounded_lateness", awkward)
    assert not deployment.last_app.queries[-1].lastProgress.stateOperators
    quarantined_df = spark.read.parquet(
        deployment.app().location(windows.UNTIMELY_READINGS)
    )
    aggregated_count = sum(row.row_count for row in summary_df.collect())
    assert (
        aggregated_count + quarantined_df.count()
        == run_sql(build_statement("valid_readings"), awkward).num_rows
    )
    assert set(to_tuples(quarantined_df.select("reason"))) == {
        ("too_late",),
        ("too_early",),
    }


def test_timely_summary_matches_sql_when_partitions_are_read_sequentially(
    spark, fleet, deployment
):
    partitioned_df = load(spark, fleet, FRAMES).repartitionByRange(4, "topic_partition")
    partitioned_df.write.parquet(str(deployment.topic), mode="append")
    with deployment.app() as app:
        summary = windows.summarize_timely(
            app, read_frames(spark, str(deployment.topic), 1)
        )
    result_df = summary.read().select(
        *SUMMARY.key, "row_count", "min_value", "max_value", "avg_value"
    )
    assert_matches_sql(result_df, "stream_summary_bounded_lateness", fleet)


def test_lagging_partition_causes_no_data_loss(deployment):
    for batch_index, (arrival, values) in enumerate(
        [(0, [1, 2]), (10**6, [9]), (0, [6, "NaN"])]
    ):
        payloads = (f"g;s;0;{at(arrival):%F %T};;{value}" for value in values)
        deployment.deliver(
            make_frame_rows(*payloads, first_seq=10 * batch_index, arrival=arrival)
        )
        summary_df = deployment.drain(windows.summarize_timely).read()
    result_df = summary_df.select("row_count", "avg_value", "stddev_value", "avg_depth")
    assert_same_rows(
        to_tuples(result_df), [(4, 3.0, 7**0.5, None), (1, 9.0, None, None)]
    )


@pytest.mark.parametrize(
    "job",
    [
        activity.track_sessions,
        activity.alert_on_silence,
        alarms.confirm_alarms,
        windows.continue_totals,
        windows.summarize_timely,
    ],
)
def test_micro_batch_avoids_full_history_scan(deployment, empty, monkeypatch, job):
    def make_frame(day: int, ts: str = "") -> tuple:
        arrival = at(86_400 * day)
        return (
            day,
            0,
            day,
            arrival,
            None,
            f"g;s;0;{ts or format(arrival, '%F %T')};1;200",
        )

    def spy_on_read(folder, columns, paths=None, original_read=BatchFolder.read):
        scanned_paths.update(paths)
        return original_read(folder, columns, paths)

    job_args = (
        [get_dataset_path(empty, ARCHIVE)] if job is windows.continue_totals else []
    )
    deployment.deliver([make_frame(day) for day in range(40)])
    deployment.drain(job, *job_args)
    scanned_paths = set()
    monkeypatch.setattr(BatchFolder, "read", spy_on_read)
    deployment.deliver([make_frame(40), make_frame(41, "2000-01-01 00:00:00")])
    deployment.drain(job, *job_args)
    assert len(scanned_paths) <= 3


def test_readings_merge_into_long_running_session(deployment):
    for days in (range(20), [13.5, 20]):
        deployment.deliver(
            make_frame_rows(*(f"g;s;0;{at(86_400 * day):%F %T};1;2" for day in days))
        )
        sessions_df = deployment.drain(activity.track_sessions, 86_400).read()
    assert to_tuples(sessions_df.select("start_ts", "end_ts", "readings")) == [
        (at(0), at(1_728_000), 22)
    ]


def test_adaptive_scores_are_independent_of_batch_boundaries(
    spark, awkward, deployment
):
    input_paths = (get_dataset_path(awkward, spec) for spec in (ARCHIVE, META))
    scores = deployment.feed(ORDERED_FRAMES, adaptive.score_adaptively, *input_paths)
    single_batch_df = adaptive.stream_adaptive_anomalies(spark, awkward)
    assert_same_rows(
        to_tuples(scores.read(adaptive.SCORES.columns).drop(BATCH)),
        to_tuples(single_batch_df),
    )


def test_sink_failure_stops_all_queries_in_live_app(spark, deployment):
    def raise_sink_error(batch_df, tag):
        raise OSError("sink is down")

    deployment.deliver(make_frame_rows("PING"))
    frames_df = read_frames(spark, str(deployment.topic))
    with pytest.raises(StreamingQueryException, match="sink is down"):
        with deployment.app(live=True) as app:
            app.append("healthy", frames_df)
            app.for_each_batch("failing", frames_df, raise_sink_error)
    assert not any(query.isActive for query in app.queries)


def test_sink_error_with_long_message_is_propagated(deployment):
    def raise_sink_error(batch_df, tag):
        raise Py4JError(
            "An error occurred while calling the sink, " + "and then\n" * 5_000
        )

    deployment.deliver(make_frame_rows("PING"))
    with pytest.raises(Exception, match="calling the sink"):
        deployment.drain(
            lambda app, frames_df: app.for_each_batch(
                "failing", frames_df, raise_sink_error
            )
        )


def test_scratch_space_is_freed_after_each_batch(deployment):
    scratch_files = []

    def process_batch(batch_df, tag):
        scratch_files.extend(materialize(batch_df).inputFiles())

    deployment.deliver(make_frame_rows("PING"))
    deployment.drain(
        lambda app, frames_df: app.for_each_batch("scratch", frames_df, process_batch)
    )
    assert scratch_files and not any(
        Path(file.removeprefix("file:")).exists() for file in scratch_files
    )
