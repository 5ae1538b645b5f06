"""Test neighbour search, clustering and co-alarm groups against brute force on dense inputs."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest

from sensorloom.operators import coincidence, components
from sensorloom.operators.components import connected_components
from sensorloom.plans.alarms.together import co_alarm_groups
from sensorloom.plans.geo.places import geo_clusters, nearest_sensors
from sensorloom.schemas import ARCHIVE, META
from sensorloom.sources.scratch import materialize
from tests.comparison import assert_matches_sql, to_tuples
from tests.fleets import at, make_dataframe, make_registry_row, write_tables

DEGREES_PER_METRE = 1 / 111_194.93


@pytest.fixture(scope="module")
def crowded(tmp_path_factory) -> str:
    rng = random.Random(6)

    def make_cluster(
        count: int, lat: float, lon: float, metres: float
    ) -> list[tuple[float, float]]:
        offsets = [(rng.random(), rng.random()) for _ in range(count)]
        return [
            (
                lat + dy * metres * DEGREES_PER_METRE,
                lon + dx * metres * DEGREES_PER_METRE,
            )
            for dy, dx in offsets
        ]

    positions = [
        *make_cluster(60, 5, 5, 0),
        *make_cluster(150, 5, 5, 0.01),
        *make_cluster(200, 5, 5, 700),
        *make_cluster(30, 40, 40, 6_000),
        *make_cluster(60, -30, 179.9985, 350),
        *[
            (90 - 120 * DEGREES_PER_METRE * rng.random(), rng.uniform(-180, 180))
            for _ in range(30)
        ],
        *[(20 + step * 49.9 * DEGREES_PER_METRE, 20) for step in range(60)],
        # Dense clusters connected only by their boundary points, and others just out of range.
        *make_cluster(150, 0, 60, 2),
        *make_cluster(150, 51.9 * DEGREES_PER_METRE, 60, 2),
        *[
            (
                step * 0.02 * DEGREES_PER_METRE,
                70 + (gap - step * 0.02) * DEGREES_PER_METRE,
            )
            for step in range(90)
            for gap in (0, 70.8)
        ],
    ]
    meta = [
        make_registry_row(
            f"s{rng.random():.9f}",
            latitude=f"{lat:.12f}",
            longitude=f"{(lon + 180) % 360 - 180:.12f}",
            sensor_type=rng.choice("aAb"),
            hive_num=rng.choice([1, 2, None]),
        )
        for lat, lon in positions
    ]
    return write_tables(tmp_path_factory.mktemp("crowded"), {META.name: meta})


def test_nearest_sensors_match_sql_on_dense_input(spark, crowded):
    assert_matches_sql(nearest_sensors(spark, crowded), "nearest_sensors", crowded)


def test_geo_clusters_match_sql_on_dense_input(spark, crowded):
    assert_matches_sql(geo_clusters(spark, crowded), "geo_clusters", crowded)


def test_connected_components_merge_across_batches(spark, set_option, monkeypatch):
    monkeypatch.setattr(components, "BATCH_EDGES", 40)
    set_option("spark.sql.execution.arrow.maxRecordsPerBatch", "20")
    edges = [(f"chain{i}", f"chain{i + 1}") for i in range(200)]
    edges += [("star", f"star{i}") for i in range(100)] + [("loop", "loop")]
    random.Random(7).shuffle(edges)
    members = defaultdict(list)
    components_df = connected_components(
        make_dataframe(spark, edges, "a string, b string")
    )
    for node, component in to_tuples(components_df):
        members[component].append(node[:4])
    assert sorted(members.values()) == [["chai"] * 201, ["loop"], ["star"] * 101]


def test_co_alarm_groups_match_sql_on_large_hive(spark, tmp_path):
    rng = random.Random(8)
    alarm_minutes = {f"random{i}": rng.sample(range(0, 400, 20), 3) for i in range(250)}
    alarm_minutes |= {f"twin{i}": [1_000, 1_100] for i in range(40)}
    alarm_minutes |= {f"same_hour{i}": [2_040, 2_041, 3_000 + 60 * i] for i in range(5)}
    alarm_minutes |= {
        f"sparse{i}": [5_000, *rng.sample(range(4_990, 5_200), 3)] for i in range(150)
    }
    alarms = [
        (sensor, at(60 * minute))
        for sensor in alarm_minutes
        for minute in alarm_minutes[sensor]
    ]
    hives = [1] * 6 + [2, None]
    tables = {
        ARCHIVE.name: [
            (seq, "g", *alarm, 0.0, 200.0, at(0)) for seq, alarm in enumerate(alarms)
        ],
        META.name: [
            make_registry_row(name, hive_num=rng.choice(hives))
            for name in alarm_minutes
        ],
    }
    data_dir = write_tables(tmp_path, tables)
    assert (
        assert_matches_sql(
            co_alarm_groups(spark, data_dir), "co_alarm_groups", data_dir
        )
        > 200
    )


def test_intermediate_rows_scale_linearly_with_hive_size_for_two_alarm_storms(
    spark, monkeypatch
):
    def count_intermediate_rows(hive_size: int) -> int:
        materialized_dfs = []
        monkeypatch.setattr(
            coincidence,
            "materialize",
            lambda df: materialized_dfs.append(materialize(df)) or materialized_dfs[-1],
        )
        minute_expr = "explode(array(0, 60, 120 + id, -120 - id div 2)) AS minute"
        sensors_df = spark.range(hive_size)
        alarm_minutes_df = sensors_df.selectExpr(
            "1 AS hive_num", "string(id) AS serial_number", minute_expr
        )
        groups_df = (
            coincidence.link_sensors(alarm_minutes_df)
            .groupBy("component", "links")
            .count()
        )
        assert [row[1:] for row in to_tuples(groups_df)] == [(hive_size - 1, hive_size)]
        return sum(df.count() for df in materialized_dfs)

    assert count_intermediate_rows(8_000) < 2.1 * count_intermediate_rows(4_000)
