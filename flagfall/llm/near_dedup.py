"""Near-duplicate detection: LSH banding of SetSketch registers, likelihood estimation and exact verification.

Buckets are never capped or expanded into pairs.

1. Documents with identical shingle sets collapse into one node. Nodes that match on a band share a bucket.
2. Each node is compared with the pivots of its buckets. This is linear, and connects true clusters of any size.
3. A bucket is unresolved if its other nodes still span several components. Shingles exclusive to a node's
   component give an upper bound on its similarity, which prunes documents that only share a passage or
   a template. The remaining nodes are compared with a second pivot: the one with the fewest exclusive shingles.
4. Nodes that are still unresolved are compared across components, in tiles of bounded size.
"""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flagfall.functions.clock import floor_div
from flagfall.graph.components import connected_components
from flagfall.llm.corpus import (
    document_key,
    fetch_texts,
    join_lookup,
    filter_documents,
    apply_text_udf,
)
from flagfall.llm.setsketch import SetSketch, shingle_set
from flagfall.session import materialize


@dataclass(frozen=True)
class SimilarityRule:
    """Near-duplicate matching criteria and the shingle limit for each side of a comparison tile."""

    threshold: Fraction = Fraction(3, 4)
    shingle_words: int = 5
    sketch: SetSketch = SetSketch()
    tile_shingles: int = 500_000

    def __post_init__(self):
        object.__setattr__(
            self, "threshold", Fraction(self.threshold).limit_denominator(10_000)
        )
        if not 0 < self.threshold <= 1 or self.shingle_words < 1:
            raise ValueError(
                "the threshold must be above 0 and at most 1, and a shingle needs a word"
            )


def find_near_duplicates(
    docs: DataFrame, rule: SimilarityRule = SimilarityRule()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id``, ``kept`` and the document ``key`` for each row.

    A document's shingle set holds its distinct word n-grams, with ASCII letters lowercased. A text shorter
    than one n-gram is a single shingle, and long texts are not truncated. Two documents share an edge if
    their Jaccard similarity meets the threshold. Each connected component is identified by its smallest id
    (nulls last), and that document is kept. Null or blank texts never match. Duplicate rows get the same result.
    """

    def compute_sketch(text: bytes) -> tuple[int, bytes | None, bytes]:
        shingles = shingle_set(text, rule.shingle_words)
        digest = xxhash.xxh3_128_digest(shingles.tobytes()) if len(shingles) else None
        return len(shingles), digest, rule.sketch.registers(shingles).tobytes()

    sketch_col = apply_text_udf(
        docs.sparkSession, compute_sketch, "size long, digest binary, registers binary"
    )
    sketches = materialize(
        docs.select(document_key().alias("key"), sketch_col.alias("set")).select(
            "key", "set.*"
        )
    )
    nodes = _deduplicate_sets(sketches)
    labelled = materialize(
        join_lookup(
            nodes.drop("registers"), _find_components(docs, nodes, rule), "node", "left"
        )
    )
    connected_nodes = labelled.filter("component IS NOT NULL")
    representatives = connected_nodes.groupBy("component").agg(
        F.min("first").alias("leader")
    )
    representative_by_digest = (
        join_lookup(connected_nodes, representatives, "component")
        .select("digest", "leader")
        .union(
            labelled.filter("component IS NULL AND copies > 1").select(
                "digest", "first"
            )
        )
    )
    representative_key = F.coalesce("leader.key", "key")
    return join_lookup(sketches, representative_by_digest, "digest", "left").select(
        "key.doc_id",
        F.col("size").alias("n_shingles"),
        representative_key["doc_id"].alias("component_id"),
        (representative_key == F.col("key")).alias("kept"),
        "key",
    )


def drop_near_duplicates(
    docs: DataFrame, rule: SimilarityRule = SimilarityRule()
) -> DataFrame:
    """Keep one row, with all its columns, per component found by `find_near_duplicates`."""
    return filter_documents(docs, find_near_duplicates(docs, rule))


def _deduplicate_sets(sketches: DataFrame) -> DataFrame:
    """Return one ``node`` id per distinct shingle set, with its ``first`` document and number of ``copies``."""
    sort_key = F.struct(F.isnull("key.doc_id").alias("unnamed"), "key")
    distinct_sets = (
        sketches.filter("size > 0")
        .groupBy("digest", "size", "registers")
        .agg(F.min(sort_key).alias("first"), F.count("*").alias("copies"))
    )
    # Heavily duplicated texts are the likeliest originals, so give them the lowest ids to make them pivots.
    node_id = F.monotonically_increasing_id() - F.shiftleft(
        F.least("copies", F.lit(255)), 55
    )
    return materialize(distinct_sets.withColumn("node", node_id))


def _find_components(
    docs: DataFrame, nodes: DataFrame, rule: SimilarityRule
) -> DataFrame:
    """Return the ``component`` of each ``node`` that has a verified edge."""
    members = _find_candidate_buckets(nodes, rule.sketch)
    shingle_sets = _compute_shingle_sets(
        docs,
        join_lookup(nodes, members.select("node").distinct(), "node", "left_semi"),
        rule,
    )

    pending = members.withColumns({"component": F.col("node"), "private": F.lit(0)})
    edges = _compare_candidates(_build_pivot_groups(pending), shingle_sets, rule)
    components = connected_components(edges)

    pending = _prune_candidates(_drop_pivots(pending, components), rule)
    if not pending.isEmpty():
        pending = _prune_candidates(
            _count_exclusive_shingles(pending, shingle_sets), rule
        )
    if pending.isEmpty():
        return components
    edges = edges.union(
        _compare_candidates(_build_pivot_groups(pending), shingle_sets, rule)
    )
    components = connected_components(edges)

    pending = _prune_candidates(_drop_pivots(pending, components), rule)
    if pending.isEmpty():
        return components
    return connected_components(
        edges.union(_compare_candidates(_neighbourhoods(pending), shingle_sets, rule))
    )


def _find_candidate_buckets(nodes: DataFrame, sketch: SetSketch) -> DataFrame:
    """Return a row per ``node`` in each multi-node LSH ``bucket``, with the bucket's lowest node id as ``pivot``."""
    band_bytes = 2 * sketch.band_width
    band_hashes = [
        F.xxhash64(
            F.lit(band), F.substring("registers", band * band_bytes + 1, band_bytes)
        )
        for band in range(sketch.bands)
    ]
    banded = nodes.select(
        "node", "size", F.explode(F.array(*band_hashes)).alias("bucket")
    )
    pivots = banded.groupBy("bucket").agg(
        F.min("node").alias("pivot"), F.count("*").alias("nodes")
    )
    return materialize(
        join_lookup(banded, pivots.filter("nodes > 1").drop("nodes"), "bucket")
    )


def _compute_shingle_sets(
    docs: DataFrame, nodes: DataFrame, rule: SimilarityRule
) -> DataFrame:
    """Return ``shingles`` and ``registers`` for the given nodes. Only their texts are shingled a second time."""

    def hash_shingles(text: bytes) -> np.ndarray:
        return shingle_set(text, rule.shingle_words).view(np.int64)

    representatives = nodes.select("first.key", "node", "registers")
    texts = fetch_texts(docs, representatives).join(representatives, "key")
    hashes = apply_text_udf(docs.sparkSession, hash_shingles, "array<long>")
    return materialize(texts.select("node", "registers", hashes.alias("shingles")))


def _drop_pivots(members: DataFrame, components: DataFrame) -> DataFrame:
    """Drop each bucket's pivot, already compared with all other members, and refresh the component labels."""
    labelled = join_lookup(
        members.filter("node != pivot").drop("component"), components, "node", "left"
    )
    return labelled.withColumn("component", F.coalesce("component", "node"))


def _spans_components() -> Column:
    return (F.min("component") != F.max("component")).alias("spans_components")


def _prune_candidates(members: DataFrame, rule: SimilarityRule) -> DataFrame:
    """Keep members that could still match another component in their bucket, and pick a new ``pivot``.

    ``private`` counts a node's exclusive shingles, so its similarity to another node is at most
    (size - private) / (size + the other node's private). ``slack`` is the maximum number of exclusive
    shingles the other node can have and still meet the threshold.
    """
    numerator, denominator = rule.threshold.as_integer_ratio()
    slack = floor_div(
        (F.col("size") - F.col("private")) * denominator, numerator
    ) - F.col("size")
    members = members.drop("pivot").withColumn("slack", slack).filter("slack >= 0")
    bucket_stats = members.groupBy("bucket").agg(
        _spans_components(),
        F.min(F.struct("private", "node")).alias("best"),
        F.max("slack").alias("most_slack"),
    )
    unresolved = join_lookup(
        members,
        bucket_stats.filter("spans_components").drop("spans_components"),
        "bucket",
    )
    candidates = unresolved.filter("slack >= best.private AND private <= most_slack")
    return materialize(
        candidates.select(*members.columns, F.col("best.node").alias("pivot"))
    )


def _count_exclusive_shingles(members: DataFrame, shingle_sets: DataFrame) -> DataFrame:
    """Set ``private`` to the number of a node's shingles that no member of another component has.

    The count can only increase in later rounds.
    """
    labelled = join_lookup(
        shingle_sets, members.select("node", "component").distinct(), "node"
    )
    shingles = labelled.select(
        "node", "component", F.explode("shingles").alias("shingle")
    )
    shared_shingles = (
        shingles.groupBy("shingle")
        .agg(_spans_components())
        .filter("spans_components")
        .select("shingle")
    )
    shared_counts = (
        join_lookup(shingles, shared_shingles, "shingle", "left_semi")
        .groupBy("node")
        .count()
    )
    return (
        join_lookup(members, shared_counts, "node")
        .withColumn("private", F.col("size") - F.col("count"))
        .drop("count")
    )


def _build_pivot_groups(members: DataFrame) -> DataFrame:
    """Build one comparison group (``circle``) per pivot from all its buckets. The pivot is the only probe."""
    return members.selectExpr(
        "pivot AS circle", "node", "size", "component", "node = pivot AS is_probe"
    ).distinct()


def _neighbourhoods(members: DataFrame) -> DataFrame:
    """Merge overlapping buckets into groups, so each pair is compared once rather than once per shared band.

    Every missing edge has an endpoint outside the group's largest component. It also has an endpoint with
    ``private <= slack``. Either set of nodes suffices as probes, so the one with fewer shingles is used.
    """
    groups = connected_components(
        members.selectExpr("pivot AS source", "node AS target").distinct()
    )
    nodes = members.selectExpr(
        "node", "size", "component", "private <= slack AS is_tight"
    ).distinct()
    nodes = materialize(join_lookup(nodes, groups.toDF("node", "circle"), "node"))
    component_sizes = nodes.groupBy("circle", "component").agg(
        F.sum("size").alias("weight"),
        F.sum(F.col("size") * F.col("is_tight").cast("int")).alias("tight"),
    )
    probe_costs = component_sizes.groupBy("circle").agg(
        F.max(F.struct("weight", "component"))["component"].alias("core"),
        (F.sum("weight") - F.max("weight")).alias("outside"),
        F.sum("tight").alias("tight"),
    )
    candidates = join_lookup(
        nodes, probe_costs.filter("outside > 0 AND tight > 0"), "circle"
    )
    return candidates.withColumn(
        "is_probe", F.expr("if(tight < outside, is_tight, component != core)")
    )


def _compare_candidates(
    groups: DataFrame, shingle_sets: DataFrame, rule: SimilarityRule
) -> DataFrame:
    """Compare each group's probes with all its nodes, and return enough edges to connect the matches.

    Probes and nodes are each hash-partitioned into blocks of bounded size, and a tile pairs one block of each.
    A small probe set is cheap to replicate, so its group is partitioned more finely, across more tasks.
    """

    def find_edges(tile: pa.Table) -> pa.Table:
        return _find_links_in_tile(tile, rule)

    weight = F.col("size") + rule.sketch.size
    probe_weight = F.greatest(F.sum(F.when(F.col("is_probe"), weight)), F.min(weight))
    grids = groups.groupBy("circle").agg(
        F.ceil(probe_weight / rule.tile_shingles).alias("height"),
        F.ceil(
            F.sum(weight) / F.least(probe_weight * 64, F.lit(rule.tile_shingles))
        ).alias("width"),
    )
    nodes_with_grid = join_lookup(
        groups, grids.filter("width > 1"), "circle", "left"
    ).fillna(1, ["height", "width"])
    height, width = F.col("height"), F.col("width")
    row = F.pmod(F.xxhash64("node"), height)
    column = F.pmod(F.xxhash64("node"), width)
    target_tiles = F.transform(
        F.sequence(F.lit(0), height - 1), lambda tile_row: tile_row * width + column
    )
    probe_tiles = F.transform(
        F.sequence(F.lit(0), width - 1), lambda tile_column: row * width + tile_column
    )
    tiles = F.when(
        F.col("is_probe"), F.array_union(target_tiles, probe_tiles)
    ).otherwise(target_tiles)
    tiled_nodes = (
        nodes_with_grid.withColumn("tiles", tiles)
        .join(shingle_sets.hint("merge"), "node")
        .withColumn("tile", F.explode("tiles"))
        .withColumn(
            "is_probe", F.col("is_probe") & (F.floor(F.col("tile") / width) == row)
        )
        .withColumn("is_target", F.col("tile") % width == column)
        .select(
            "circle",
            "tile",
            "component",
            "is_probe",
            "is_target",
            "registers",
            "shingles",
        )
    )
    return materialize(
        tiled_nodes.groupBy("circle", "tile").applyInArrow(
            find_edges, "source long, target long"
        )
    )


def _find_links_in_tile(tile: pa.Table, rule: SimilarityRule) -> pa.Table:
    """Return edges between a tile's components.

    There are fewer edges than input rows, since merged components are not compared again.
    """
    registers = np.frombuffer(b"".join(tile["registers"].to_pylist()), "<u2").reshape(
        len(tile), -1
    )
    shingles = tile["shingles"].combine_chunks()
    sizes = shingles.value_lengths().to_numpy().astype(np.int64)
    vocabulary = shingles.flatten().dictionary_encode()
    shingle_sets = pa.LargeListArray.from_arrays(
        np.append(0, sizes.cumsum()), vocabulary.indices
    )
    in_probe = np.zeros(len(vocabulary.dictionary), bool)
    component = tile["component"].to_numpy().copy()
    targets = np.flatnonzero(tile["is_target"].to_numpy())
    min_estimate = rule.sketch.lowest_estimate(float(rule.threshold))
    edges = []
    for probe in np.flatnonzero(tile["is_probe"].to_numpy()):
        candidates = targets[component[targets] != component[probe]]
        estimates = rule.sketch.similarity(
            registers[probe], sizes[probe], registers[candidates], sizes[candidates]
        )
        candidates = candidates[estimates >= min_estimate]
        if not len(candidates):
            continue
        probe_shingles = shingle_sets[probe].values.to_numpy()
        in_probe[probe_shingles] = True
        is_shared = in_probe[shingle_sets.take(candidates).flatten().to_numpy()]
        in_probe[probe_shingles] = False
        intersection = np.add.reduceat(
            is_shared, sizes[candidates].cumsum() - sizes[candidates], dtype=np.int64
        )
        union = sizes[probe] + sizes[candidates] - intersection
        matched = np.unique(
            component[
                candidates[
                    intersection * rule.threshold.denominator
                    >= union * rule.threshold.numerator
                ]
            ]
        )
        edges += [(component[probe], other) for other in matched]
        component[np.isin(component, matched)] = component[probe]
    source, target = np.array(edges, np.int64).reshape(-1, 2).T
    return pa.table({"source": source, "target": target})
