"""All-pairs shortest paths in a directed graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flagfall.functions.clock import floor_div
from flagfall.session import checkpoint


def shortest_paths(edges: DataFrame) -> DataFrame:
    """Return the shortest path ``length`` from each ``source`` to every other reachable ``target``.

    Ties are broken by the lowest hop count (``legs``). Edges must have a positive integer ``length``,
    with at most one edge per ordered pair. A shortest path of k+1 to 2k hops is a shortest path of
    exactly k hops followed by one of at most k. Each iteration therefore doubles the hop limit while
    extending only the paths at that limit, so a path of n hops takes log n iterations.
    """
    # Encode (length, hops) as one integer; the base exceeds any hop count, so ordering is preserved. A scalar
    # lets Spark use hash aggregation for the minimum, whereas a struct would force sort aggregation.
    base = edges.select("source").distinct().count() + 1
    cost = F.col("cost")
    num_partitions = edges.sparkSession.sparkContext.defaultParallelism

    best_paths = edges.select(
        "source", "target", (F.col("length") * base + 1).alias("cost")
    )
    max_hops = 1
    while not (frontier := best_paths.filter(cost % base == max_hops)).isEmpty():
        prefixes = frontier.toDF("source", "via", "head").repartition(
            num_partitions, "source"
        )
        extended_paths = prefixes.join(
            best_paths.toDF("via", "target", "tail"), "via"
        ).filter(F.col("source") != F.col("target"))
        candidates = extended_paths.select(
            "source", "target", (F.col("head") + F.col("tail")).alias("cost")
        )
        best_paths = checkpoint(
            best_paths.unionByName(candidates)
            .groupBy("source", "target")
            .agg(F.min(cost).alias("cost"))
        )
        max_hops *= 2
    return best_paths.withColumns(
        {"length": floor_div(cost, base), "legs": (cost % base).cast("int")}
    ).drop("cost")
