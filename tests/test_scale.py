"""Test the query plans and fallbacks used at scale by forcing them on small datasets."""

from __future__ import annotations

import contextlib
import io

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorloom import catalog
from sensorloom.operators import readings
from sensorloom.operators.skew import BROADCAST_THRESHOLD_KEY, skew_join
from sensorloom.schemas import ARCHIVE
from sensorloom.sources.datasets import load
from tests.comparison import assert_matches_sql, assert_same_rows, to_tuples

QUERIES = catalog.queries()


def get_query_plan(df: DataFrame) -> str:
    with contextlib.redirect_stdout(io.StringIO()) as stdout:
        df.explain("formatted")
    return stdout.getvalue()


@pytest.fixture
def nothing_is_small(set_option):
    set_option(BROADCAST_THRESHOLD_KEY, "-1")
    set_option("spark.sql.autoBroadcastJoinThreshold", "-1")


@pytest.mark.parametrize("how", ["inner", "left"])
def test_skew_join_distributes_hot_key_across_partitions(
    spark, nothing_is_small, set_option, how
):
    set_option("spark.sql.adaptive.enabled", "false")
    set_option("spark.sql.shuffle.partitions", "32")
    key_expr = "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN NULL ELSE id % 500 END AS key"
    skewed_df = spark.range(0, 30_000, 1, 64).selectExpr(key_expr)
    lookup_df = spark.range(400).selectExpr("id AS key", "-id AS found")
    joined_df = skew_join(skewed_df, lookup_df, ["key"], how)
    assert_same_rows(
        to_tuples(joined_df), to_tuples(skewed_df.join(lookup_df, "key", how))
    )
    partition_counts_df = joined_df.groupBy(F.spark_partition_id()).count()
    assert max(count for _, count in to_tuples(partition_counts_df)) < 5_000


def test_skew_join_partitioning_ignores_rounding_differences_on_retry(
    spark, nothing_is_small, set_option
):
    set_option("spark.sql.adaptive.enabled", "false")
    lookup_df = spark.range(10).toDF("key")

    def get_partition_assignments(total: float) -> list[tuple]:
        df = spark.range(1_000).selectExpr("id", "id % 2 AS key", f"{total}D AS total")
        return to_tuples(
            skew_join(df, lookup_df, ["key"]).select("id", F.spark_partition_id())
        )

    assert_same_rows(
        get_partition_assignments(0.1 + 0.2), get_partition_assignments(0.3)
    )


@pytest.mark.parametrize(
    "name",
    [
        "co_alarm_groups",
        "geo_clusters",
        "maintenance_effect",
        "nearest_sensors",
        "registry_mismatches",
        "reporting_gaps",
        "stream_alarm_confirmation",
    ],
)
def test_results_match_sql_with_broadcast_joins_disabled(
    spark, awkward, nothing_is_small, name
):
    assert_matches_sql(QUERIES[name](spark, awkward), name, awkward)


def test_readings_with_same_timestamp_are_deduplicated_before_shuffle(spark, fleet):
    archive_df = load(spark, fleet, ARCHIVE)
    duplicates_df = spark.range(200_000).selectExpr(
        "id", "'g'", "'s'", "now()", "1D", "2D", "now()"
    )
    history_df = readings.history_of(archive_df.union(duplicates_df))
    assert "row_number(), 1, Partial" in get_query_plan(history_df)
    assert to_tuples(history_df.where("serial_number = 's'").select("seq")) == [
        (199_999,)
    ]


@pytest.mark.parametrize(
    "name",
    [
        "chart_downsample",
        "rolling_zscore_anomalies",
        "time_weighted_average",
        "value_jumps",
    ],
)
def test_archive_is_scanned_once(spark, awkward, name):
    get_job_ids = spark.sparkContext.statusTracker().getJobIdsForGroup
    initial_job_ids = set(get_job_ids())
    plan = get_query_plan(QUERIES[name](spark, awkward))
    assert set(get_job_ids()) <= initial_job_ids
    assert (plan.count(") Scan parquet"), plan.count(") Exchange")) == (1, 2)


@pytest.mark.parametrize(
    ("name", "step"),
    [
        ("alarm_events", "GreaterThan(value,101.0)"),
        ("newest_summaries", "row_number(), 10, Partial"),
        (
            "value_jumps",
            "<seq:bigint,serial_number:string,ts:timestamp,value:double,written_at:",
        ),
    ],
)
def test_filters_limits_and_projections_are_pushed_down(spark, awkward, name, step):
    assert step in get_query_plan(QUERIES[name](spark, awkward))
