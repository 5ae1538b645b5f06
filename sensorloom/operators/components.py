"""Distributed connected components for graphs of any size."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorloom.operators.skew import skew_join
from sensorloom.sources.scratch import materialize

# Approximate maximum number of edges that a task processes in memory at once.
BATCH_EDGES = 200_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every ``node`` with its ``component``, given edges (a, b) of string or integer IDs.

    Components are first computed locally per batch, which resolves most of the graph if related
    edges are co-located. Components that span batches are then contracted with joins, in a number
    of iterations that is logarithmic in the node count, regardless of the graph's diameter.
    """
    node_type = dict(edges.dtypes)["a"]
    local_components = edges.select("a", "b").mapInArrow(
        _compute_local_components, f"node {node_type}, root {node_type}"
    )
    local_roots = materialize(local_components)
    labels = local_roots.groupBy("node").agg(F.min("root").alias("component"))
    cross_batch_edges = local_roots.join(labels, "node").selectExpr(
        "root AS a", "component AS b"
    )
    return _merge_components(labels, cross_batch_edges, 0)


def _compute_local_components(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in _coalesce_batches(batches):
        endpoints = pa.concat_arrays(batch.columns).dictionary_encode()
        a, b = endpoints.indices.to_numpy().reshape(2, batch.num_rows)
        root = np.arange(len(endpoints.dictionary))
        while (root[a] != root[b]).any():
            np.minimum.at(
                root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b])
            )
            while (root != root[root]).any():
                root = root[root]
        yield pa.record_batch(
            {"node": endpoints.dictionary, "root": endpoints.dictionary.take(root)}
        )


def _coalesce_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    buffer = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= BATCH_EDGES:
            yield pa.concat_batches(buffer)
            buffer = []
    if buffer:
        yield pa.concat_batches(buffer)


def _merge_components(labels: DataFrame, edges: DataFrame, iteration: int) -> DataFrame:
    """Merge the components connected by ``edges`` using randomised contraction.

    Each node is mapped to the node with the smallest hash among itself and its neighbours. With a
    new hash per iteration, at least a quarter of the nodes are expected to be eliminated each time
    (Bögeholz, Brand and Todor, "In-database connected component analysis", 2020).
    """
    edges = edges.where("a != b")
    if edges.isEmpty():
        return labels
    edges = materialize(edges.distinct())
    hashed_endpoints = [
        F.struct(F.xxhash64(endpoint, F.lit(iteration)), F.col(endpoint).alias("name"))
        for endpoint in "ab"
    ]
    label_mapping = materialize(
        edges.select(
            F.explode(F.array("a", "b")).alias("node"),
            F.least(*hashed_endpoints).alias("target"),
        )
        .groupBy("node")
        .agg(F.min("target")["name"].alias("component"))
    )
    contracted_edges = _relabel(_relabel(edges, "a", label_mapping), "b", label_mapping)
    return _relabel(
        labels,
        "component",
        materialize(_merge_components(label_mapping, contracted_edges, iteration + 1)),
    )


def _relabel(df: DataFrame, column: str, label_mapping: DataFrame) -> DataFrame:
    lookup = label_mapping.select(
        F.col("node").alias(column), F.col("component").alias("_moved")
    )
    joined = skew_join(df, lookup, [column], "left")
    return joined.withColumn(column, F.coalesce("_moved", column)).select(df.columns)
