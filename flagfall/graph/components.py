"""Distributed connected components for undirected graphs."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flagfall.session import checkpoint, enable_pickle_by_value


def connected_components(edges: DataFrame, edges_per_task: int = 200_000) -> DataFrame:
    """Label each ``node`` in ``edges`` (``source``, ``target``) with the minimum node ID in its ``component``.

    Each iteration range-partitions the edges and contracts each partition-local component to a single
    root. Roots that share a node are connected to form the next iteration's graph. Each task processes
    about ``edges_per_task`` edges, regardless of skew in component size or node degree.
    """
    enable_pickle_by_value()
    edges = checkpoint(edges.select("source", "target"))
    labels = edges.toDF("node", "component").limit(0)
    levels = []
    while num_partitions := math.ceil(edges.count() / edges_per_task):
        partitioned_edges = (
            edges.repartitionByRange(num_partitions, "source", "target")
            if num_partitions > 1
            else edges.coalesce(1)
        )
        local_roots = checkpoint(
            partitioned_edges.mapInArrow(_find_local_roots, labels.schema.toNullable())
        )
        if num_partitions == 1:
            labels = local_roots
            break
        min_roots = checkpoint(
            local_roots.groupBy("node").agg(F.min("component").alias("root"))
        )
        root_edges = local_roots.join(min_roots, "node").filter(
            F.col("root") != F.col("component")
        )
        edges = checkpoint(
            root_edges.select("root", "component").toDF("source", "target").distinct()
        )
        levels.append(min_roots)
    for min_roots in reversed(levels):
        resolved_roots = min_roots.join(
            labels.withColumnRenamed("node", "root"), "root", "left"
        )
        labels = resolved_roots.select(
            "node", F.coalesce("component", "root").alias("component")
        )
    return labels


def _find_local_roots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Run union-find on one partition's edges, labelling each node with the minimum reachable node ID."""
    batches = list(batches)
    if not batches:
        return
    endpoints = pa.concat_arrays(
        [batch[column] for column in ("source", "target") for batch in batches]
    )
    nodes = endpoints.unique().sort()
    source, target = pc.index_in(endpoints, nodes).to_numpy().reshape(2, -1)
    root = np.arange(len(nodes))
    while (root[source] != root[target]).any():
        np.minimum.at(
            root,
            np.maximum(root[source], root[target]),
            np.minimum(root[source], root[target]),
        )
        while (root != root[root]).any():
            root = root[root]
    yield pa.record_batch({"node": nodes, "component": nodes.take(root)})
