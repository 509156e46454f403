"""PageRank of a weighted, directed graph."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flagfall.operators.joins import join_null_safe, union_all
from flagfall.session import checkpoint

_STEPS_PER_CHECKPOINT = 8
_HUB_SELF_LOOP_PROBABILITY = 0.25


def pagerank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-8
) -> DataFrame:
    """Return the weighted out-degree, weighted in-degree and ``rank`` of each ``node``.

    ``edges`` has columns ``source``, ``target`` and ``weight``. Teleportation and the rank of dangling
    nodes are routed through a virtual hub node with a null ID. This preserves the relative ranks of the
    real nodes and reduces each iteration to one join and one aggregation. Iteration stops when the L1
    change in rank between checkpoints is at most ``tolerance``.
    """
    edges = checkpoint(edges)
    endpoints = [
        edges.select(
            F.col("source").alias("node"),
            F.col("weight").alias("out"),
            F.lit(0).alias("in"),
        ),
        edges.select(
            F.col("target").alias("node"),
            F.lit(0).alias("out"),
            F.col("weight").alias("in"),
        ),
    ]
    weight_sums = [
        F.sum(direction).alias(f"{direction}_weight") for direction in ("out", "in")
    ]
    nodes = checkpoint(union_all(endpoints).groupBy("node").agg(*weight_sums))
    node_count = max(nodes.count(), 1)
    transitions = checkpoint(_build_transitions(edges, nodes, node_count, damping))

    ranks = nodes.select("node", F.lit(1 / node_count).alias("rank"))
    delta = 1.0
    while delta > tolerance:
        previous_ranks = ranks
        for _ in range(_STEPS_PER_CHECKPOINT):
            contributions = join_null_safe(transitions, ranks, ["node"]).groupBy(
                F.col("next").alias("node")
            )
            ranks = contributions.agg(
                F.sum(F.col("rank") * F.col("share")).alias("rank")
            )
        ranks = checkpoint(ranks)
        with_previous = join_null_safe(
            ranks, previous_ranks.withColumnRenamed("rank", "before"), ["node"], "left"
        )
        delta = (
            with_previous.agg(
                F.sum(F.abs(F.col("rank") - F.zeroifnull("before")))
            ).first()[0]
            or 0.0
        )

    ranked_nodes = nodes.join(ranks, "node")
    return ranked_nodes.withColumn(
        "rank", F.col("rank") / ranks.dropna().agg(F.sum("rank")).scalar()
    )


def _build_transitions(
    edges: DataFrame, nodes: DataFrame, node_count: int, damping: float
) -> DataFrame:
    """Return the transition probability (``share``) from each ``node`` to each ``next`` node, including the hub."""
    node = F.col("node")
    hub = F.lit(None).cast(nodes.schema["node"].dataType)

    def select_transitions(
        df: DataFrame, source: Column, target: Column, probability: Column | float
    ) -> DataFrame:
        return df.select(
            source.alias("node"),
            target.alias("next"),
            F.lit(probability).alias("share"),
        )

    out_edges = edges.withColumnRenamed("source", "node").join(nodes, "node")
    return union_all(
        [
            select_transitions(
                out_edges,
                node,
                F.col("target"),
                damping * F.col("weight") / F.col("out_weight"),
            ),
            select_transitions(
                nodes,
                node,
                hub,
                F.when(F.col("out_weight") > 0, 1 - damping).otherwise(1.0),
            ),
            select_transitions(
                nodes, hub, node, (1 - _HUB_SELF_LOOP_PROBABILITY) / node_count
            ),
            # Without this self-loop, rank could oscillate indefinitely between the hub and dangling nodes.
            select_transitions(
                nodes.sparkSession.range(1, numPartitions=1),
                hub,
                hub,
                _HUB_SELF_LOOP_PROBABILITY,
            ),
        ]
    )
