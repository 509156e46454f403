"""Community detection on an undirected graph by local modularity optimisation."""

from __future__ import annotations

from itertools import count
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flagfall.session import checkpoint


class _CommunityAssignment(NamedTuple):
    """Each node's community and best move. Scores are exact integers: modularity times the squared total degree."""

    nodes: DataFrame
    score: int
    best_gain: int
    best_node: object


def refine_communities(
    edges: DataFrame, initial_assignment: DataFrame, tolerance: float = 1e-4
) -> DataFrame:
    """Reassign nodes until no move increases modularity by more than ``tolerance``.

    ``initial_assignment`` has columns ``node``, ``degree`` and ``community``. ``edges`` (``node``,
    ``neighbour``, ``weight``) must contain each edge in both directions. All improving moves are applied
    in parallel. If they conflict and modularity does not increase, the attempt is discarded and retried
    on a smaller sample, down to the single best move. Modularity therefore increases monotonically,
    and the result is deterministic.
    """
    total_degree = initial_assignment.agg(F.sum("degree")).first()[0]
    if not total_degree:
        return initial_assignment
    min_gain = int(tolerance * total_degree**2)
    current = _evaluate_communities(edges, initial_assignment, total_degree)
    num_buckets = 1
    for attempt in count():
        if current.best_gain <= min_gain:
            break
        is_sampled = (
            F.pmod(F.xxhash64("node", F.lit(attempt)), F.lit(num_buckets)) == 0
        ) | (F.col("node") == current.best_node)
        should_move = is_sampled & (
            F.col("gain") > F.lit(str(min_gain)).cast("decimal(38,0)")
        )
        community = F.when(should_move, F.col("best")).otherwise(F.col("community"))
        candidate = _evaluate_communities(
            edges,
            current.nodes.select("node", "degree", community.alias("community")),
            total_degree,
        )
        if candidate.score > current.score:
            current = candidate
            num_buckets = max(num_buckets // 2, 1)
        else:
            num_buckets *= 2
    return current.nodes.select(*initial_assignment.columns)


def _evaluate_communities(
    edges: DataFrame, nodes: DataFrame, total_degree: int
) -> _CommunityAssignment:
    """Compute each node's best community and the modularity score of the current assignment."""

    def multiply_exact(left: Column, right: Column | int) -> Column:
        return left.cast("decimal(17,0)") * F.lit(right).cast("decimal(17,0)")

    neighbour_communities = nodes.select(
        F.col("node").alias("neighbour"), F.col("community").alias("option")
    )
    current_communities = nodes.select(
        "node", F.col("community").alias("option"), F.lit(0).alias("weight")
    )
    community_edges = (
        edges.join(neighbour_communities, "neighbour")
        .select(*current_communities.columns)
        .unionByName(current_communities)
    )
    community_degrees = nodes.groupBy(F.col("community").alias("option")).agg(
        F.sum("degree").alias("size")
    )
    weights = community_edges.groupBy("node", "option").agg(
        F.sum("weight").alias("weight")
    )
    candidates = weights.join(community_degrees, "option").join(nodes, "node")

    is_current = F.col("option") == F.col("community")
    degree = F.col("degree")
    other_members_degree = F.col("size") - F.when(is_current, degree).otherwise(0)
    insertion_gain = multiply_exact(F.col("weight"), total_degree) - multiply_exact(
        degree, other_members_degree
    )
    removal_cost = F.max(F.when(is_current, insertion_gain))
    scored_nodes = checkpoint(
        candidates.groupBy("node", "degree", "community").agg(
            F.max_by("option", F.struct(insertion_gain, "option")).alias("best"),
            ((F.max(insertion_gain) - removal_cost) * 2).alias("gain"),
            (removal_cost - multiply_exact(degree, degree)).alias("score"),
        )
    )
    score, best_gain, best_node = scored_nodes.agg(
        F.sum("score"), F.max("gain"), F.max_by("node", F.struct("gain", "node"))
    ).first()
    return _CommunityAssignment(scored_nodes, int(score), int(best_gain), best_node)
