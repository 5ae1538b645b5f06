"""Exact geospatial neighbour search on adaptive grids that are finer where points are dense.

Points have a unique string ``id`` and ``lat`` and ``lon`` in degrees. Both operators avoid
all-pairs comparisons in dense areas.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorloom.functions.geo import to_cartesian, chord_length_m, great_circle_m
from sensorloom.operators.components import connected_components
from sensorloom.operators.keyed import top_n_per_key
from sensorloom.operators.skew import lookup_join
from sensorloom.sources.scratch import materialize

_AXES = "xyz"
# Cell side length shrinks by this factor at each grid level.
_SUBDIVISION_FACTOR = 4
# Enough levels to go from a kilometre to a micrometre.
_LEVELS = 16
_ROUNDING_TOLERANCE_M = 1e-6


def find_nearest_neighbours(
    points: DataFrame, group_col: str, k: int, max_distance_m: float
) -> DataFrame:
    """Find each point's ``k`` nearest neighbours with the same ``group_col`` value.

    Returns ``id``, ``rank``, ``neighbour`` and ``distance_m`` for neighbours within
    ``max_distance_m``, breaking ties by the smaller id. For each location, the search is limited
    to a radius guaranteed to contain enough points, and uses the grid level whose cell size is
    about that radius.
    """
    location_key = [group_col, "lat", "lon"]
    num_candidates = k + 1
    # Among co-located points, only the k + 1 with the smallest ids can be selected as neighbours.
    targets = top_n_per_key(
        points, location_key, ["id"], num_candidates, "turn"
    ).withColumns(to_cartesian("lat", "lon"))
    cell_size = max_distance_m / F.pow(F.lit(_SUBDIVISION_FACTOR), "level")
    indexed = (
        materialize(targets)
        .withColumn("level", F.explode(F.sequence(F.lit(0), F.lit(_LEVELS - 1))))
        .withColumn("cell", _cell_id(F.col(axis) / cell_size for axis in _AXES))
    )
    cell_key = [group_col, "level", "cell"]

    boxes = (
        indexed.groupBy(cell_key)
        .agg(*_bounding_box_aggregates())
        .where(F.col("points") >= num_candidates)
    )
    max_corner_distance = _euclidean_norm(
        F.expr(f"greatest({a} - min_{a}, max_{a} - {a})") for a in _AXES
    )
    radius = F.col("radius")
    search_level = F.floor(
        F.log(float(_SUBDIVISION_FACTOR), max_distance_m / radius)
    ).cast("int")
    queries = (
        lookup_join(indexed.where("turn = 1"), boxes, cell_key, "left")
        .groupBy(*location_key, *_AXES)
        .agg(
            (
                F.least(F.min(max_corner_distance), F.lit(max_distance_m))
                + _ROUNDING_TOLERANCE_M
            ).alias("radius")
        )
        .withColumn(
            "level", F.least(F.greatest(search_level, F.lit(0)), F.lit(_LEVELS - 1))
        )
    )
    axis_ranges = [
        ((F.col(axis) - radius) / cell_size, (F.col(axis) + radius) / cell_size)
        for axis in _AXES
    ]
    cell_points = indexed.select(
        *cell_key, F.struct("id", "lat", "lon", *_AXES).alias("other")
    )
    distance = great_circle_m(*map(F.col, ("lat", "lon", "other.lat", "other.lon")))
    candidates = (
        lookup_join(
            cell_points,
            _explode_overlapping_cells(queries, axis_ranges, "cell"),
            cell_key,
        )
        .where(
            _euclidean_norm(F.expr(f"{axis} - other.{axis}") for axis in _AXES)
            <= radius
        )
        .select(
            *location_key,
            distance.alias("distance_m"),
            F.col("other.id").alias("neighbour"),
        )
        .where(F.col("distance_m") <= max_distance_m)
    )
    nearest = (
        top_n_per_key(
            candidates,
            location_key,
            ["distance_m", "neighbour"],
            num_candidates,
            "turn",
        )
        .groupBy(location_key)
        .agg(
            F.sort_array(F.collect_list(F.struct("distance_m", "neighbour"))).alias(
                "nearest"
            )
        )
    )
    excluding_self = F.filter(
        "nearest", lambda candidate: candidate["neighbour"] != F.col("id")
    )
    return (
        lookup_join(points, nearest, location_key)
        .select("id", F.posexplode(F.slice(excluding_self, 1, k)))
        .selectExpr("id", "pos + 1 AS rank", "col.neighbour", "col.distance_m")
    )


def cluster_by_distance(
    points: DataFrame, max_distance_m: float, sample_size: int = 16
) -> DataFrame:
    """Add a ``component`` label using single-linkage clustering with threshold ``max_distance_m``.

    Cells are small enough that all points in a cell are linked, so only links between cells need
    to be found. Sampling up to ``sample_size`` points per cell confirms most links, and bounding
    boxes rule out most other pairs. Unresolved pairs are subdivided until none remain.
    """
    max_chord_m = chord_length_m(max_distance_m)
    cell_size = (max_chord_m - _ROUNDING_TOLERANCE_M) / math.sqrt(3)
    indexed = points.withColumns(to_cartesian("lat", "lon")).withColumn(
        "cell", _box_id(cell_size, 0)
    )
    indexed = materialize(indexed)
    locations = indexed.select("cell", *_AXES).distinct()

    boxes = _build_bounding_boxes(locations, cell_size, 0, sample_size)
    axis_ranges = [
        (
            (F.col(f"a.min_{axis}") - max_distance_m) / cell_size,
            (F.col(f"a.max_{axis}") + max_distance_m) / cell_size,
        )
        for axis in _AXES
    ]
    pairs = (
        _explode_overlapping_cells(_as_join_side(boxes, "a"), axis_ranges, "b_parent")
        .where("a_parent < b_parent")
        .join(_as_join_side(boxes, "b"), "b_parent")
    )
    links = []
    for level in itertools.count(1):
        compared = materialize(_compare_boxes(pairs, max_chord_m, sample_size))
        links.append(compared.where("linked").select("a", "b"))
        unresolved = compared.where("NOT linked").join(
            links[-1], ["a", "b"], "left_anti"
        )
        if unresolved.isEmpty():
            break
        cells = unresolved.select(F.explode(F.array("a", "b")).alias("cell")).distinct()
        boxes = _build_bounding_boxes(
            lookup_join(locations, cells, ["cell"]), cell_size, level, sample_size
        )
        pairs = (
            unresolved.select("a_parent", "b_parent")
            .join(_as_join_side(boxes, "a"), "a_parent")
            .join(_as_join_side(boxes, "b"), "b_parent")
        )

    edges = reduce(DataFrame.unionByName, links).orderBy("a")
    labels = connected_components(edges).withColumnRenamed("node", "cell")
    labelled = lookup_join(indexed, labels, ["cell"], "left")
    return labelled.select(
        *points.columns, F.coalesce("component", "cell").alias("component")
    )


def _build_bounding_boxes(
    locations: DataFrame, cell_size: float, level: int, sample_size: int
) -> DataFrame:
    """Return the non-empty boxes at ``level``, each with its bounds and a sample of its points."""
    box_key = ["cell", "parent", "box"]
    indexed = locations.withColumns(
        {
            "parent": _box_id(cell_size, max(level - 1, 0)),
            "box": _box_id(cell_size, level),
        }
    )
    sampled_points = top_n_per_key(
        indexed, box_key, [F.xxhash64(*_AXES)], sample_size, "turn"
    )
    samples = sampled_points.groupBy(box_key).agg(
        F.collect_list(F.struct(*_AXES)).alias("witnesses")
    )
    return (
        indexed.groupBy(box_key).agg(*_bounding_box_aggregates()).join(samples, box_key)
    )


def _as_join_side(boxes: DataFrame, side: str) -> DataFrame:
    return boxes.select(
        F.col("parent").alias(f"{side}_parent"), F.struct("*").alias(side)
    )


def _compare_boxes(pairs: DataFrame, max_chord_m: float, sample_size: int) -> DataFrame:
    """Return the pairs of boxes ``a`` and ``b`` that are ``linked`` or cannot yet be ruled out."""
    min_distance = _euclidean_norm(
        F.expr(f"greatest(a.min_{axis} - b.max_{axis}, b.min_{axis} - a.max_{axis}, 0)")
        for axis in _AXES
    )
    is_linked = F.exists(
        "a.witnesses",
        lambda p: F.exists(
            "b.witnesses",
            lambda q: _euclidean_norm(p[a] - q[a] for a in _AXES) <= max_chord_m,
        ),
    )
    return (
        pairs.where(min_distance <= max_chord_m)
        .withColumn("linked", is_linked)
        .where(F.col("linked") | (F.greatest("a.points", "b.points") > sample_size))
        .selectExpr(
            "a.cell AS a",
            "b.cell AS b",
            "a.box AS a_parent",
            "b.box AS b_parent",
            "linked",
        )
    )


def _bounding_box_aggregates() -> list[Column]:
    bounds = [
        F.expr(f"{agg}({axis}) AS {agg}_{axis}")
        for agg in ("min", "max")
        for axis in _AXES
    ]
    return [F.count("*").alias("points"), *bounds]


def _euclidean_norm(components: Iterable[Column]) -> Column:
    return F.sqrt(sum(component * component for component in components))


def _cell_id(coordinates: Iterable[Column]) -> Column:
    return F.concat_ws(",", *map(F.floor, coordinates))


def _box_id(cell_size: float, level: int) -> Column:
    """Return the id of the box containing each point at ``level``.

    Scaling by a power of two is exact, so each box is fully contained in its parent.
    """
    return _cell_id(
        F.col(axis) / cell_size * float(_SUBDIVISION_FACTOR**level) for axis in _AXES
    )


def _explode_overlapping_cells(
    df: DataFrame, axis_ranges: Sequence[tuple[Column, Column]], output_col: str
) -> DataFrame:
    """Explode each row into one row per cell overlapping its three axis ranges, in cell units."""
    index_cols = [f"_step_{axis}" for axis in _AXES]
    for index_col, (low, high) in zip(index_cols, axis_ranges):
        df = df.withColumn(
            index_col, F.explode(F.sequence(F.floor(low), F.floor(high)))
        )
    return df.withColumn(output_col, _cell_id(map(F.col, index_cols))).drop(*index_cols)
