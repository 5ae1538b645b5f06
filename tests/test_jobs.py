"""Tests for batch job entry points: side outputs, reruns and validation errors."""

from __future__ import annotations

import os
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from sensorloom import cli
from sensorloom.jobs import archive, copies, frames
from sensorloom.jobs.decommission import KEYED_ARCHIVE, decommission_sensors
from sensorloom.jobs.repair import repair_archive
from sensorloom.models.forecast import backtest_forecast
from sensorloom.schemas import (
    ARCHIVE,
    DETAIL,
    FRAMES,
    FULL_SUMMARY,
    META,
    META_LINES,
    SUMMARY,
)
from sensorloom.sources.datasets import load, get_dataset_path
from sensorloom.sources.tables import KeyedTable, get_table_location
from sensorloom.sqltext import build_statement
from sensorloom.streaming.windows import SLIDING_SUMMARY
from tests.comparison import assert_matches_sql, assert_same_rows, run_sql, to_tuples
from tests.fleets import awkward_tables

LINES = sorted(awkward_tables()[META_LINES.name])


@pytest.fixture
def csv_folder(tmp_path) -> str:
    csv_dir = tmp_path / "delivered"
    csv_dir.mkdir()
    for _, name, delivered_at, _, text in LINES:
        with open(csv_dir / name, "a", encoding="utf-8") as file:
            file.write(text + "\r\n")
        os.utime(csv_dir / name, (0, delivered_at.timestamp()))
    return str(csv_dir)


@pytest.fixture
def copy_of(spark, awkward):
    return lambda spec: KeyedTable.temporary(spark, spec, load(spark, awkward, spec))


def test_copy_table_requires_confirmation_and_overwrites_target(spark, fleet, copy_of):
    source_path = get_dataset_path(fleet, META)
    target = copy_of(META)
    original_rows = to_tuples(target.read())
    with pytest.raises(copies.ConfirmationRequired):
        copies.copy_table(spark, source_path, target.location)
    assert_same_rows(to_tuples(target.read()), original_rows)
    copies.copy_table(spark, source_path, target.location, confirm=True)
    assert_matches_sql(target.read(), "meta_copy_job", fleet)


def test_preview_returns_up_to_twenty_distinct_source_rows(spark, data_dir):
    preview_rows = to_tuples(copies.meta_preview_job(spark, data_dir))
    source_rows = to_tuples(load(spark, data_dir, META))
    assert (
        len(preview_rows)
        == len(set(preview_rows) & set(source_rows))
        == min(20, len(source_rows))
    )


def test_validation_routes_each_frame_to_exactly_one_output(spark, awkward, tmp_path):
    for _ in range(2):
        frames.validate_frames(spark, get_dataset_path(awkward, FRAMES), str(tmp_path))
    latest_batch = max(tmp_path.glob("batch=*"))
    readings_path, quarantine_path = (
        f"{latest_batch}/outcome={name}" for name in ("readings", "quarantine")
    )
    valid_df = spark.read.parquet(readings_path).select("seq")
    expected = run_sql(
        f"SELECT seq FROM ({build_statement('valid_readings')})", awkward
    )
    assert_same_rows(to_tuples(valid_df), to_tuples(expected))
    invalid_df = load(spark, awkward, FRAMES).join(valid_df, "seq", "left_anti")
    assert_same_rows(
        to_tuples(spark.read.parquet(quarantine_path).select(invalid_df.columns)),
        to_tuples(invalid_df),
    )


def test_compaction_is_idempotent(spark, awkward, tmp_path):
    for _ in range(2):
        report_df = archive.compact_archive(
            spark, get_dataset_path(awkward, ARCHIVE), f"{tmp_path}/once"
        )
    assert_matches_sql(report_df, "archive_compaction", awkward)
    assert (tmp_path / "once" / "event_day=undated").is_dir()
    rerun_df = archive.compact_archive(spark, f"{tmp_path}/once", f"{tmp_path}/twice")
    assert (
        rerun_df.count() == report_df.count()
        and rerun_df.where("rows_before != rows_after").isEmpty()
    )
    with pytest.raises(ValueError, match="apart"):
        archive.compact_archive(spark, f"{tmp_path}/once", f"file:{tmp_path}/once/")


@pytest.mark.parametrize("written", [[1], [1, 2, 2], [1, 2, 3], [1, 1]])
def test_compaction_validation_detects_missing_duplicate_and_extra_messages(
    spark, written
):
    def make_messages_df(seqs: list[int]):
        base_df = spark.sql("SELECT 'undated' AS event_day, 's' AS serial_number")
        return base_df.withColumn("seq", F.explode(F.lit(seqs)))

    with pytest.raises(archive.CompactionError):
        archive.validate_compaction(
            make_messages_df([1, 1, 2]), make_messages_df(written)
        )


def test_backfill_is_idempotent(spark, awkward, copy_of):
    summary = copy_of(SUMMARY)
    for _ in range(2):
        archive.backfill_summary(
            spark, get_dataset_path(awkward, ARCHIVE), summary.location
        )
    assert_matches_sql(summary.read(), "summary_backfill", awkward)


def test_detail_is_sorted_newest_first_and_preserved_when_expiry_fails(
    spark, awkward, tmp_path
):
    detail = KeyedTable(spark, str(tmp_path), DETAIL)
    archive.rebuild_detail(spark, get_dataset_path(awkward, ARCHIVE), detail.location)
    for file in Path(detail.location).glob("*/*/*.parquet"):
        sort_keys = to_tuples(pq.read_table(file, columns=list(DETAIL.newest_first)))
        assert sort_keys == sorted(sort_keys, reverse=True)
    with pytest.raises(Exception, match="no clock"):
        archive.expire_detail(spark, detail.location, F.raise_error("no clock"))
    assert (
        detail.read().count() == run_sql(build_statement("history"), awkward).num_rows
    )
    archive.expire_detail(spark, detail.location, "2040-01-01 00:00:00Z")
    assert detail.read().isEmpty()


def test_repair_and_backtest_support_reruns(spark, awkward, tmp_path):
    archive_path, meta_path = (
        get_dataset_path(awkward, spec) for spec in (ARCHIVE, META)
    )
    for _ in range(2):
        repaired_df = repair_archive(
            spark, archive_path, meta_path, f"{tmp_path}/repair"
        )
        backtest_forecast(spark, archive_path, f"{tmp_path}/forecast")
    assert_matches_sql(repaired_df, "archive_repair_job", awkward)
    assert len(list(tmp_path.glob("forecast/run=*/metrics"))) == 2


@pytest.mark.parametrize(
    ("job", "inputs"),
    [
        ("rebuild_detail", [ARCHIVE]),
        ("count_ingest", [ARCHIVE]),
        ("sketch_sensors", [ARCHIVE]),
        ("compress_history", [ARCHIVE]),
        ("find_joint_anomalies", [ARCHIVE]),
        ("classify_sensors", [ARCHIVE, META]),
        ("train_alarm_risk", [ARCHIVE, META]),
    ],
)
def test_job_can_rerun_with_same_output_path(spark, awkward, tmp_path, job, inputs):
    (run_job,) = (function for function in cli.JOBS if function.__name__ == job)
    for _ in range(2):
        run_job(
            spark, *(get_dataset_path(awkward, spec) for spec in inputs), str(tmp_path)
        )
    assert (
        len([*tmp_path.glob("batch=*/_SUCCESS"), *tmp_path.glob("run=*/metrics")]) == 2
    )


def test_interrupted_decommission_completes_on_rerun(
    spark, awkward, tmp_path, monkeypatch
):
    def get_table(tier: str, spec) -> KeyedTable:
        return KeyedTable(spark, get_table_location(f"{tmp_path}/{tier}", spec), spec)

    def fail_on_live_upsert(target, rows, original_upsert=KeyedTable.upsert):
        if "/live/" in target.location:
            raise InterruptedError
        original_upsert(target, rows)

    for spec in (KEYED_ARCHIVE, SUMMARY, FULL_SUMMARY):
        get_table("live", spec).replace(load(spark, awkward, spec))
    job_args = (
        spark,
        get_dataset_path(awkward, META),
        f"{tmp_path}/live",
        f"{tmp_path}/cold",
    )
    with pytest.raises(copies.ConfirmationRequired):
        decommission_sensors(*job_args)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(KeyedTable, "upsert", fail_on_live_upsert)
        decommission_sensors(*job_args, confirm=True)
    decommission_sensors(*job_args, confirm=True)
    files_before_rerun = set(tmp_path.rglob("*.parquet"))
    decommission_sensors(*job_args, confirm=True)
    assert set(tmp_path.rglob("*.parquet")) == files_before_rerun
    live_rows, cold_rows = (
        to_tuples(get_table(tier, KEYED_ARCHIVE).read()) for tier in ("live", "cold")
    )
    assert live_rows and cold_rows
    assert_same_rows(live_rows + cold_rows, to_tuples(load(spark, awkward, ARCHIVE)))


def test_cli_runs_jobs_streams_and_queries(
    spark, awkward, tmp_path, monkeypatch, capsys
):
    monkeypatch.setattr(cli, "build_session", lambda name: spark)
    cli.main(
        f"preview-table --table sensor_meta --location {get_dataset_path(awkward, META)}".split()
    )
    assert 'Say "Hi", Ltd' in capsys.readouterr().out

    cli.main(
        f"run-query --name fleet_status --data-dir {awkward} --output {tmp_path}/out".split()
    )
    assert_matches_sql(spark.read.parquet(f"{tmp_path}/out"), "fleet_status", awkward)

    source_path = get_dataset_path(awkward, FRAMES)
    path_args = f"--source {source_path} --output {tmp_path} --checkpoints {tmp_path}/checkpoints"
    cli.main(f"summarize-sliding {path_args}".split())
    output_table = KeyedTable(
        spark, f"{tmp_path}/{SLIDING_SUMMARY.name}", SLIDING_SUMMARY
    )
    assert_matches_sql(output_table.read(), "stream_sliding_summary", awkward)


@pytest.mark.parametrize("function", [*cli.JOBS, *cli.STREAMS])
def test_every_command_prints_help(function, capsys):
    with pytest.raises(SystemExit, match="0"):
        cli.main([function.__name__.replace("_", "-"), "--help"])
    assert "--" in capsys.readouterr().out and cli.build_parser().format_help()
