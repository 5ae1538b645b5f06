"""Find sensors in a hive whose activity repeatedly co-occurs, even during hive-wide bursts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sensorloom.operators.components import connected_components
from sensorloom.operators.ordered import SeriesSpec, with_running_aggregates
from sensorloom.operators.skew import lookup_join, skew_join
from sensorloom.sources.scratch import materialize

_WORD_BITS = 64
# Bitmap words per join bucket (``lane``). Bucketing spreads a dense minute across many tasks.
_LANE_WORDS = 16

_MINUTE_KEY = ["hive_num", "minute"]
# Prefix sensor node IDs so that they cannot collide with pattern IDs in the graph.
_NODE_ID_TEMPLATE = "concat(':', {})"
_SET_KEY = ["hive_num", "word", "mask"]


def link_sensors(activity: DataFrame, few: int = 8) -> DataFrame:
    """Link the sensors of a hive that share a ``minute`` in at least two different hours.

    Returns each linked sensor's degree (``links``) and ``component``. Pairs are enumerated only
    for sparse minutes, which have at most ``few`` active sensors. A dense minute would cross-join
    a whole hive, so sensors with the same set of dense minutes are grouped into one *pattern*,
    regardless of their other activity.
    """
    activity = materialize(activity.select(*_MINUTE_KEY, "serial_number"))
    sensor_counts = (
        activity.groupBy(_MINUTE_KEY)
        .agg(F.count("*").alias("crowd"))
        .where("crowd > 1")
    )
    cooccurring = materialize(lookup_join(activity, sensor_counts, _MINUTE_KEY))
    dense = cooccurring.where(F.col("crowd") > few)
    sparse = cooccurring.where(F.col("crowd") <= few)

    # XOR the hashes to get a 128-bit fingerprint of a set of minutes without collecting it.
    digest = (F.bit_xor(F.xxhash64(F.lit(seed), *_MINUTE_KEY)) for seed in range(2))
    pattern = F.sha2(F.concat_ws(",", *digest), 256).alias("pattern")
    sensor_patterns = materialize(
        dense.groupBy("hive_num", "serial_number").agg(pattern)
    )
    patterns = sensor_patterns.groupBy("hive_num", "pattern").agg(
        F.count("*").alias("count"), F.min("serial_number").alias("serial_number")
    )
    pattern_bits = materialize(_assign_bit_positions(patterns))
    pattern_activity = materialize(
        lookup_join(dense.drop("hive_num"), pattern_bits, ["serial_number"])
    )

    pattern_links, pattern_edges = _link_patterns(pattern_bits, pattern_activity)
    dense_links = materialize(lookup_join(sensor_patterns, pattern_links, ["pattern"]))
    sparse_pairs = materialize(_additional_sparse_links(sparse, dense))
    membership_edges = dense_links.selectExpr(
        "hive_num", "pattern", _NODE_ID_TEMPLATE.format("serial_number")
    )
    edges = (
        pattern_edges.union(membership_edges)
        .union(
            sparse_pairs.selectExpr(
                "hive_num", _NODE_ID_TEMPLATE.format("a"), _NODE_ID_TEMPLATE.format("b")
            )
        )
        .orderBy("hive_num", "a")
    )
    link_counts = (
        dense_links.select("hive_num", "serial_number", "links")
        .union(sparse_pairs.select("hive_num", F.explode(F.array("a", "b")), F.lit(1)))
        .groupBy("hive_num", "serial_number")
        .agg(F.sum("links").alias("links"))
        .withColumn("node", F.expr(_NODE_ID_TEMPLATE.format("serial_number")))
    )
    return link_counts.join(connected_components(edges), "node").drop("node")


def _additional_sparse_links(sparse: DataFrame, dense: DataFrame) -> DataFrame:
    """Return the pairs (a, b) that are linked only when their sparse minutes are included."""

    def get_hour_bounds(suffix: str) -> list[Column]:
        return [
            F.expr(f"{bound}(floor(minute / 60)) AS {bound}_{suffix}")
            for bound in ("min", "max")
        ]

    def alias_sensor(df: DataFrame, alias: str) -> DataFrame:
        return df.selectExpr(*_MINUTE_KEY, f"serial_number AS {alias}")

    pair_key = ["hive_num", "a", "b"]
    cooccurrences = (
        alias_sensor(sparse, "a")
        .join(alias_sensor(sparse, "b"), _MINUTE_KEY)
        .where("a < b")
    )
    sparse_pairs = materialize(
        cooccurrences.groupBy(pair_key).agg(*get_hour_bounds("sparse"))
    )
    dense_hour_bounds = (
        skew_join(
            sparse_pairs.select(pair_key), alias_sensor(dense, "a"), ["hive_num", "a"]
        )
        .join(alias_sensor(dense, "b"), [*_MINUTE_KEY, "b"])
        .groupBy(pair_key)
        .agg(*get_hour_bounds("crowded"))
    )
    return (
        sparse_pairs.join(dense_hour_bounds, pair_key, "left")
        .where("min_crowded <=> max_crowded")
        .where("least(min_sparse, min_crowded) < greatest(max_sparse, max_crowded)")
        .select(pair_key)
    )


def _link_patterns(
    pattern_bits: DataFrame, pattern_activity: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return each pattern's per-sensor ``links`` from dense minutes, and edges between patterns.

    The patterns active in a minute are stored as a bitmap of 64-bit words, so a pattern's
    neighbours can be found with bitwise operations.
    """
    neighbour_masks = materialize(_neighbour_bitmasks(pattern_activity))
    set_members = (
        neighbour_masks.select(_SET_KEY)
        .distinct()
        .join(pattern_bits, ["hive_num", "word"])
        .where("mask & bit != 0")
        .withColumn("leader", F.min("pattern").over(Window.partitionBy(_SET_KEY)))
    )
    set_sizes = set_members.groupBy(*_SET_KEY, "leader").agg(
        F.sum("count").alias("sensors")
    )
    neighbour_sets = lookup_join(neighbour_masks, set_sizes, _SET_KEY)

    # A set's members are connected through a common neighbour, so edges to its leader suffice.
    edge_exprs = ("hive_num", "pattern AS a", "leader AS b")
    edges = (
        neighbour_sets.selectExpr(*edge_exprs)
        .union(set_members.selectExpr(*edge_exprs))
        .distinct()
    )
    # Every pattern is among its own neighbours, so subtract the sensor's self-link.
    link_counts = neighbour_sets.groupBy("pattern").agg(
        (F.sum("sensors") - 1).alias("links")
    )
    return link_counts.where("links > 0"), materialize(edges)


def _assign_bit_positions(patterns: DataFrame) -> DataFrame:
    """Assign each pattern a bitmap position (``word``, ``bit``) that is unique within its hive."""
    blocks = patterns.withColumn("prefix", F.substring("pattern", 1, 3))
    series = SeriesSpec(("hive_num",), "pattern", "prefix")
    numbered = with_running_aggregates(
        blocks, series, before={"seat": (F.sum, F.lit(1))}
    )
    return numbered.selectExpr(
        "*",
        f"seat div {_WORD_BITS} AS word",
        f"shiftleft(1L, int(seat % {_WORD_BITS})) AS bit",
    )


def _neighbour_bitmasks(pattern_activity: DataFrame) -> DataFrame:
    """Return, per pattern and word, the ``mask`` of patterns co-occurring in two or more hours."""
    pattern_activity = pattern_activity.selectExpr(
        "*", f"word div {_LANE_WORDS} AS lane"
    )
    bitmaps = pattern_activity.groupBy(*_MINUTE_KEY, "word").agg(
        F.bit_or("bit").alias("mask")
    )
    replicated_bitmaps = (
        pattern_activity.select(*_MINUTE_KEY, "lane")
        .distinct()
        .join(bitmaps, _MINUTE_KEY)
    )

    keys = ["hive_num", "pattern", "word"]
    preceding_hours = (
        Window.partitionBy(keys)
        .orderBy("hour")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        pattern_activity.select(*_MINUTE_KEY, "lane", "pattern")
        .join(replicated_bitmaps, [*_MINUTE_KEY, "lane"])
        .groupBy(*keys, F.floor(F.col("minute") / 60).alias("hour"))
        .agg(F.bit_or("mask").alias("mask"))
        .withColumn(
            "again", F.col("mask").bitwiseAND(F.bit_or("mask").over(preceding_hours))
        )
        .where("again != 0")
        .groupBy(keys)
        .agg(F.bit_or("again").alias("mask"))
    )
