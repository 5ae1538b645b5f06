"""Tests for keyed tables, Kafka topics and scratch storage."""

from __future__ import annotations

import shutil
from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from sensorloom.functions.clock import DAY
from sensorloom.schemas import (
    FRAMES,
    LONG,
    STRING,
    TIMESTAMP,
    SchemaMismatchError,
    TableSpec,
)
from sensorloom.sources import topics
from sensorloom.sources.batches import BatchFolder
from sensorloom.sources.scratch import materialize
from sensorloom.sources.tables import KeyedTable
from tests.comparison import to_tuples
from tests.fleets import START, at, make_dataframe

NOTES = TableSpec("notes", {"id": LONG, "note": STRING}, key=("id",))

EXPIRING_SPEC = TableSpec(
    "diary",
    {"label": STRING, "written_at": TIMESTAMP},
    key=("label",),
    by_day="label",
    lifetime=DAY,
)


@pytest.fixture
def table(spark, tmp_path) -> KeyedTable:
    return KeyedTable(spark, str(tmp_path / "notes"), NOTES)


@pytest.fixture
def notes(spark):
    return lambda *rows: make_dataframe(spark, list(rows), NOTES.schema)


@pytest.fixture
def entries(spark):
    return lambda second, *labels: make_dataframe(
        spark, [(x, at(second)) for x in labels], EXPIRING_SPEC.schema
    )


@pytest.fixture
def diary(spark, tmp_path, entries) -> KeyedTable:
    table = KeyedTable(spark, str(tmp_path / "diary"), EXPIRING_SPEC)
    table.replace(
        entries(0, "19700102a", "19700103a").union(entries(9, "19700103b", "19700104a"))
    )
    return table


def content(table: KeyedTable) -> list[tuple]:
    return sorted(to_tuples(table.read()))


def test_upsert_replaces_matching_rows_and_preserves_others(table, notes):
    assert not table.is_written() and content(table) == []
    table.upsert(notes((1, "a"), (2, "b")))
    table.upsert(notes((2, None), (3, "c")))
    assert content(table) == [(1, "a"), (2, None), (3, "c")]
    table.upsert(notes((3, "d")))
    assert content(table) == [(1, "a"), (2, None), (3, "d")]


def test_precedence_column_overrides_write_order(spark, tmp_path, notes):
    table = KeyedTable(spark, str(tmp_path), replace(NOTES, precedence="note"))
    table.upsert(notes((1, "b"), (1, "c"), (2, "a")))
    table.upsert(notes((1, "a"), (2, "b")))
    assert content(table) == [(1, "c"), (2, "b")]


def test_tagged_upsert_is_idempotent_after_compaction(table, notes):
    table.upsert(notes((1, "a")), tag="query-0")
    table.compact()
    table.upsert(notes((1, "replayed")), tag="query-0")
    assert content(table) == [(1, "a")]


def test_revise_writes_only_changed_rows_and_deletes(table, notes):
    table.replace(notes((1, "a"), (2, "b"), (3, "c")))
    table.revise(table.read(), notes((1, "a"), (2, "x"), (4, "d")))
    assert content(table) == [(1, "a"), (2, "x"), (4, "d")]
    assert table.spark.read.parquet(table.location).count() == 3 + 3
    table.upsert(notes((3, "back")))
    assert (3, "back") in content(table)


@pytest.mark.parametrize("write", [KeyedTable.upsert, KeyedTable.replace])
def test_failed_write_leaves_table_unchanged(table, notes, write):
    table.replace(notes((1, "a")))
    with pytest.raises(Exception, match="disk full"):
        write(
            table,
            notes((1, "b")).withColumn(
                "note", F.raise_error("disk full").cast("string")
            ),
        )
    assert content(table) == [(1, "a")]
    table.upsert(notes((2, "b")))
    assert content(table) == [(1, "a"), (2, "b")]


def test_batch_without_success_marker_is_ignored(table, notes):
    table.replace(notes((1, "a")))
    table.upsert(notes((1, "half")), tag="query-0")
    max(Path(table.location).glob("*/_SUCCESS")).unlink()
    assert content(table) == [(1, "a")]
    table.upsert(notes((1, "whole")), tag="query-0")
    assert content(table) == [(1, "whole")]
    assert table.superseded() == [f"{table.location}/batch=0000000001-change-query-0"]


def test_compaction_preserves_data_and_supersedes_old_batches(spark, tmp_path, notes):
    table = KeyedTable(spark, str(tmp_path), replace(NOTES, compact_after=2))
    for row_id in range(4):
        table.upsert(notes((row_id, "new"), (row_id + 1, "old")))
    assert len(table.superseded()) == 3
    table.compact(keep=F.col("id") > 0)
    table.compact(keep=F.col("id") > 2)
    assert content(table) == [(3, "new"), (4, "old")]


def test_table_remains_usable_after_deleting_superseded_batches(table, notes):
    table.replace(notes(*((row_id, "a") for row_id in range(5))))
    for min_id in range(1, 5):
        table.compact(keep=F.col("id") >= min_id)
        for batch_dir in table.superseded():
            shutil.rmtree(batch_dir)
        assert content(table) == [(row_id, "a") for row_id in range(min_id, 5)]


def test_read_and_compaction_skip_unrelated_day_partitions(diary, entries):
    other_day_files = sorted(diary.read({1, 3}).inputFiles())
    diary.upsert(entries(20, "19700103a", "19700103c"))
    rows_before = content(diary)
    diary.compact()
    assert (
        content(diary) == rows_before
        and sorted(diary.read({1, 3}).inputFiles()) == other_day_files
    )
    assert diary.read({2}).count() == 3
    assert all(
        "-tidied-000000/stored_day=2/" in file for file in diary.read({2}).inputFiles()
    )


def test_expired_rows_are_filtered_on_read_and_purged_per_partition(diary):
    now = F.lit(at(86_400))
    live_rows = [("19700103b", at(9)), ("19700104a", at(9))]
    assert sorted(to_tuples(diary.read(now=now))) == live_rows
    unaffected_files = diary.read({3}).inputFiles()
    diary.expire(now)
    assert content(diary) == live_rows and diary.clean_up() == []
    stored_df = diary.spark.read.parquet(diary.location).select("label").dropna()
    assert sorted(to_tuples(stored_df)) == [row[:1] for row in live_rows]
    assert (
        content(diary) == live_rows and diary.read({3}).inputFiles() == unaffected_files
    )


def test_cleanup_lists_but_does_not_delete_batches_from_previous_runs(
    diary, entries, monkeypatch
):
    monkeypatch.setattr(BatchFolder, "_written_in_this_run", set())
    diary.replace(entries(0))
    (retained_dir,) = diary.clean_up()
    assert list(Path(retained_dir).rglob("*.parquet")) and content(diary) == []


def test_batch_directory_count_stays_bounded(spark, tmp_path, entries):
    table = KeyedTable(spark, str(tmp_path), replace(EXPIRING_SPEC, compact_after=3))
    max_dirs = 0
    labels = [f"1970010{2 + i // 12}-{i:02d}" for i in range(24)]
    for label in labels:
        table.upsert(entries(0, label), tag=label)
        max_dirs = max(max_dirs, len(list(tmp_path.glob("batch=*"))))
    assert max_dirs <= 10 and [label for label, _ in content(table)] == labels


def test_compaction_rejects_mismatched_key(table, notes):
    table.create()
    assert table.read_checked().isEmpty()
    table.upsert(notes((1, "a"), (2, "a")))
    with pytest.raises(SchemaMismatchError):
        KeyedTable(table.spark, table.location, replace(NOTES, key=("note",))).compact()


def test_plain_parquet_is_read_only_and_schema_validated(table, notes):
    with pytest.raises(FileNotFoundError):
        table.read_checked()
    notes((1, "a")).write.parquet(table.location)
    assert to_tuples(table.read_checked()) == [(1, "a")]
    with pytest.raises(ValueError, match="only be read"):
        table.replace(notes((2, "b")))
    mismatched_spec = replace(NOTES, columns={"id": STRING, "text": STRING})
    with pytest.raises(
        SchemaMismatchError, match="id should be string but is bigint; text .* missing"
    ):
        KeyedTable(table.spark, table.location, mismatched_spec).read_checked()


def test_materialize_writes_to_configured_checkpoint_dir(spark, notes):
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    files = materialize(notes((1, "a"))).inputFiles()
    assert files and all(checkpoint_dir.removeprefix("file:") in file for file in files)


def test_kafka_uri_is_parsed_into_connector_options():
    uri = "kafka://one:9092,two:9092/stream_ts"
    servers = {"kafka.bootstrap.servers": "one:9092,two:9092"}
    source_defaults = {"startingOffsets": "latest", "failOnDataLoss": "false"}
    expected_source_options = {**servers, "subscribe": "stream_ts", **source_defaults}
    assert topics.kafka_source_options(uri) == expected_source_options
    assert topics.kafka_sink_options(uri) == {**servers, "topic": "stream_ts"}
    assert topics.kafka_source_options("hdfs://namenode/topic") is None


def test_kafka_records_convert_to_frames_in_offset_order(spark):
    schema = "key binary, value binary, partition int, offset long, timestamp timestamp"
    records = [
        (None, "é;s".encode(), *position, START)
        for position in [(0, 5), (1, 5), (0, 6)]
    ]
    frames_df = topics.kafka_records_to_frames(make_dataframe(spark, records, schema))
    FRAMES.check(frames_df.schema)
    first, second, third = to_tuples(frames_df)
    assert first[1:] == (0, 5, START, None, "é;s") and first[0] < second[0] < third[0]
