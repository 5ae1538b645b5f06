"""Tests for shuffle volume and rows per task. All readings are synthetic."""

from __future__ import annotations

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorloom.functions.clock import minute_label
from sensorloom.jobs.archive import backfill_summary
from sensorloom.jobs.repair import clock_errors, normalize_serials
from sensorloom.operators import readings, skew
from sensorloom.operators.moving import with_smoothing
from sensorloom.plans.series.shaping import smoothed_values
from sensorloom.schemas import ARCHIVE, DETAIL
from sensorloom.sources import tables
from sensorloom.sources.datasets import load, get_dataset_path, stream_frames
from sensorloom.sources.tables import KeyedTable
from sensorloom.streaming.app import StreamApp
from sensorloom.streaming.retention import continue_detail
from tests.comparison import assert_same_rows, to_tuples

READINGS, SENSORS = 6_000, 20


@pytest.fixture(scope="module")
def steady(spark, tmp_path_factory) -> str:
    """Write a single-day archive with one reading per second, round-robin across sensors."""
    data_dir = str(tmp_path_factory.mktemp("steady"))
    spark.range(READINGS).selectExpr(
        "id AS seq",
        "'g' AS edge_id",
        f"concat('s', id % {SENSORS}) AS serial_number",
        "timestamp_seconds(86400 + id) AS ts",
        "1D AS depth",
        "double(id % 7) AS value",
        "timestamp_seconds(86400 + id) AS written_at",
    ).write.parquet(get_dataset_path(data_dir, ARCHIVE))
    return data_dir


def count_shuffled_rows(df: DataFrame) -> int:
    """Execute the DataFrame and return the total shuffle records written by its plan."""

    def sum_shuffle_records(node) -> int:
        if node.nodeName() == "AdaptiveSparkPlan":
            return sum_shuffle_records(node.executedPlan())
        if node.nodeName().endswith("QueryStage"):
            return sum_shuffle_records(node.plan())
        children = node.children()
        is_shuffle = node.nodeName() == "Exchange"
        written = (
            node.metrics().apply("shuffleRecordsWritten").value() if is_shuffle else 0
        )
        return written + sum(
            sum_shuffle_records(children.apply(i)) for i in range(children.size())
        )

    df.collect()
    return sum_shuffle_records(df._jdf.queryExecution().executedPlan())


def test_read_shuffles_only_potentially_updated_rows(
    spark, steady, set_option, monkeypatch
):
    set_option("spark.sql.autoBroadcastJoinThreshold", "-1")
    df = load(spark, steady, ARCHIVE).withColumn("time_bucket", minute_label("ts"))
    detail = KeyedTable.temporary(spark, DETAIL, df)
    detail.upsert(df.where("seq % 100 = 0").withColumn("value", F.lit(-1.0)))
    assert count_shuffled_rows(detail.read()) < READINGS / 10
    expected_df = df.withColumn("value", F.expr("IF(seq % 100 = 0, -1D, value)"))
    monkeypatch.setattr(tables, "_BITMAP_WORDS", 1)
    assert_same_rows(
        to_tuples(detail.read()), to_tuples(expected_df.select(*DETAIL.columns))
    )


def test_detail_table_starts_with_one_file_per_sensor_per_day(spark, steady, empty):
    with StreamApp.temporary(spark) as app:
        detail = continue_detail(
            app, stream_frames(spark, empty), get_dataset_path(steady, ARCHIVE)
        )
    stored_df = spark.read.parquet(*detail.read().inputFiles())
    assert (
        stored_df.select("serial_number", F.input_file_name()).distinct().count()
        == SENSORS
    )


def test_skewed_sensor_is_preaggregated_before_shuffle(spark, steady):
    hot_key_df = spark.range(50_000).selectExpr(
        "id",
        "'g'",
        "'stuck'",
        "timestamp_seconds(0)",
        "1D",
        "2D",
        "timestamp_seconds(id)",
    )
    df = load(spark, steady, ARCHIVE).union(hot_key_df)
    history_df = readings.partition_history_by_sensor(df, limit=1_000)
    assert count_shuffled_rows(history_df) < READINGS + 1_000
    assert_same_rows(to_tuples(history_df), to_tuples(readings.history_of(df)))


def test_normalize_serials_avoids_shuffle_with_large_registry(
    spark, steady, set_option
):
    set_option(skew.BROADCAST_THRESHOLD_KEY, "1000")
    set_option("spark.sql.autoBroadcastJoinThreshold", "-1")
    meta_df = spark.range(1_000).selectExpr(
        "concat(IF(id = 3, 'S', 's'), id) AS serial_number"
    )
    normalized_df = normalize_serials(load(spark, steady, ARCHIVE), meta_df)
    assert count_shuffled_rows(normalized_df) == 0
    fixed_counts_df = (
        normalized_df.where("serial_fixed").groupBy("serial_number").count()
    )
    assert to_tuples(fixed_counts_df) == [("S3", READINGS // SENSORS)]


def test_duplicates_do_not_affect_clock_error(spark):
    messages_df = spark.sql(
        "SELECT explode(array(1, 2, 9, 9, 9, 9)) AS seq"
    ).selectExpr(
        "seq",
        "'g' AS edge_id",
        "timestamp_seconds(60 * seq) AS ts",
        "timestamp_seconds(0) AS written_at",
    )
    assert to_tuples(clock_errors(messages_df)) == [("g", 2)]


def test_smoothing_shuffles_each_reading_once(spark, steady):
    assert count_shuffled_rows(smoothed_values(spark, steady)) == READINGS


def test_smoothing_matches_above_and_below_skew_threshold(spark, steady):
    serial = F.expr("IF(seq % 3 = 0, 'quiet', 'chatty')")
    history_df = readings.history_of(
        load(spark, steady, ARCHIVE).withColumn("serial_number", serial)
    )
    split_df, unsplit_df = (
        with_smoothing(history_df, 6, 0.2, limit) for limit in (READINGS // 2, READINGS)
    )
    assert_same_rows(to_tuples(split_df), to_tuples(unsplit_df))


def test_backfill_shuffles_each_message_once(spark, steady, tmp_path, monkeypatch):
    shuffle_counts = []
    monkeypatch.setattr(
        KeyedTable,
        "upsert",
        lambda _, df: shuffle_counts.append(count_shuffled_rows(df)),
    )
    backfill_summary(spark, get_dataset_path(steady, ARCHIVE), str(tmp_path))
    assert shuffle_counts == [READINGS]


def test_partition_size_stays_bounded_as_input_grows(spark, steady, monkeypatch):
    monkeypatch.setattr(skew, "TASK_ROWS", 400)
    messages_df = load(spark, steady, ARCHIVE)
    deduped_df = readings.deduplicate_by_seq(messages_df.union(messages_df))
    sizes = [
        size
        for _, size in to_tuples(deduped_df.groupBy(F.spark_partition_id()).count())
    ]
    assert sum(sizes) == READINGS and max(sizes) < 400
