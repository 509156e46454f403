"""Tests for the graph jobs against brute-force reference implementations."""

from __future__ import annotations

from collections import Counter
from datetime import timedelta
from itertools import combinations, product
from random import Random
from statistics import median_low

import numpy as np
import pytest

from flagfall.graph import zones as city
from flagfall.graph.components import connected_components
from flagfall.graph.near_duplicates import near_duplicate_trips
from flagfall.plans.trips import stg_taxi_trips
from flagfall.session import create_local_df
from tests.samples import Trip, at, row_multiset, records, make_trip, zones

START = at("2024-01-01")


def make_route_trips(routes, duration_fn=lambda: 600) -> list[Trip]:
    """Build two identical trips per route, plus a few trips that every graph must exclude."""
    trips = [
        make_trip(
            START + timedelta(minutes=i),
            seconds=duration_fn(),
            origin=origin,
            destination=destination,
        )
        for i, (origin, destination) in enumerate(routes)
    ]
    superseded = [row._replace(dropoff=None, origin=77) for row in trips[:1]]
    return [
        *trips,
        *trips,
        *superseded,
        make_trip(None, origin=None),
        make_trip(START, vendor=None, destination=None),
    ]


def reference_component_labels(edges) -> dict:
    labels = {node: node for edge in edges for node in edge}
    while any(labels[a] != labels[b] for a, b in edges):
        for a, b in edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels


def test_connected_components_merges_long_chains_across_batches(spark):
    rng = Random(1)
    chain = rng.sample(range(300), 300)
    edges = [
        *zip(chain, chain[1:]),
        *[(1000, leaf) for leaf in range(900, 960)],
        (2000, 2000),
        (2001, 2002),
    ]
    edges_df = create_local_df(spark, edges, "source int, target int")
    for edges_per_task in (40, len(edges)):
        assert dict(
            connected_components(edges_df, edges_per_task).collect()
        ) == reference_component_labels(edges)


@pytest.mark.parametrize(("step", "span"), [(0.001, 2500), (5, 2500), (0.001, 200)])
def test_near_duplicate_groups_match_pairwise_comparison(spark, step, span):
    rng = Random(step)
    pickups = {
        START + timedelta(seconds=rng.randrange(int(span / step)) * step)
        for _ in range(400)
    }
    trips = [
        make_trip(pickup, seconds=rng.randrange(int(200 / step)) * step)
        for pickup in sorted(pickups)
    ]
    trips = [row._replace(origin=rng.choice([1, 1, 1, 2, None])) for row in trips]
    labels = reference_component_labels(
        [
            (a.pickup, b.pickup)
            for a, b in combinations([row for row in trips if row.origin], 2)
            if a.origin == b.origin
            and abs(a.pickup - b.pickup) <= timedelta(seconds=10)
            and abs(a.dropoff - b.dropoff) <= timedelta(seconds=30)
        ]
    )
    trips_df = records(spark, trips * 2)
    group_sizes = Counter(labels.values())
    trip_ids = dict(
        stg_taxi_trips(trips_df).select("pickup_datetime", "trip_id").collect()
    )
    assert len(group_sizes) > 3
    assert row_multiset(near_duplicate_trips(trips_df)) == row_multiset(
        (trip_ids[pickup], trip_ids[first], group_sizes[first], pickup == first)
        for pickup, first in labels.items()
    )


@pytest.mark.parametrize(
    "routes",
    [
        [(Random(n).randrange(12), Random(n + 500).randrange(15)) for n in range(120)],
        [(1, 2), (2, 1), (3, 1), (4, 4), (5, 6)],
    ],
    ids=["dense", "cycles and dead ends"],
)
def test_flow_rank_matches_exact_pagerank(spark, routes):
    nodes = sorted({node for route in routes for node in route})
    flows = np.array([[routes.count((a, b)) for b in nodes] for a in nodes], float)
    out_degree = flows.sum(axis=1, keepdims=True)
    transitions = np.where(
        out_degree > 0, flows / np.maximum(out_degree, 1), 1 / len(nodes)
    )
    ranks = np.linalg.solve(
        np.eye(len(nodes)) - 0.85 * transitions.T,
        np.full(len(nodes), 0.15 / len(nodes)),
    )
    actual = np.array(
        sorted(city.flow_rank(records(spark, make_route_trips(routes))).collect())
    )
    np.testing.assert_allclose(
        actual,
        np.column_stack([nodes, out_degree, flows.sum(axis=0), ranks]),
        rtol=1e-6,
    )


def test_travel_times_match_floyd_warshall(spark):
    rng = Random(2)
    routes = [(rng.randrange(10), rng.randrange(10)) for _ in range(60)] + [
        (n, n + 1) for n in range(9, 30)
    ] * 4
    trips = make_route_trips(
        routes, lambda: rng.choice([59.999, 60, 60.5, 120, 120, 180, 240, 900])
    )
    durations: dict[tuple, list] = {}
    for row in trips[: len(routes)]:
        if (
            row.origin != row.destination
            and (seconds := (row.dropoff - row.pickup).seconds) >= 60
        ):
            durations.setdefault((row.origin, row.destination), []).append(seconds)
    direct = {route: median_low(seconds) for route, seconds in durations.items()}
    shortest = {route: (seconds, 1) for route, seconds in direct.items()}
    for via, a, b in product(range(31), repeat=3):
        if a != b and (a, via) in shortest and (via, b) in shortest:
            candidate = (
                shortest[a, via][0] + shortest[via, b][0],
                shortest[a, via][1] + shortest[via, b][1],
            )
            shortest[a, b] = min(shortest.get((a, b), candidate), candidate)
    assert max(hops for _, hops in shortest.values()) > 16
    assert row_multiset(city.travel_times(records(spark, trips))) == row_multiset(
        (*r, *shortest[r], direct.get(r)) for r in shortest
    )


def test_service_area_modularity_exceeds_boroughs_and_is_locally_optimal(spark):
    rng = Random(3)
    routes = [
        (a, b)
        for a, b in product(range(24), repeat=2)
        if rng.random() < (0.7 if a // 6 == b // 6 else 0.08)
    ]
    edges = [route for route in routes if route[0] != route[1]]
    degree = Counter(node for edge in edges for node in edge)

    def modularity(labels: dict) -> float:
        community_degrees = Counter(labels[node] for edge in edges for node in edge)
        internal_fraction = sum(labels[a] == labels[b] for a, b in edges) / len(edges)
        return internal_fraction - sum(
            (count / (2 * len(edges))) ** 2 for count in community_degrees.values()
        )

    trips_df = records(spark, make_route_trips(routes))
    zones_df = zones(
        spark,
        [(node, ["A", "B", "C", None][node % 4], "zone", None) for node in range(22)],
    )
    actual = city.service_areas(trips_df, zones_df).collect()
    areas = {row.location_id: row.community_id for row in actual}
    assert {row.location_id: row.trip_ends for row in actual} == degree
    assert all(
        area == min(node for node in areas if areas[node] == area)
        for area in areas.values()
    )
    assert (
        modularity(areas)
        > modularity({row.location_id: row.borough for row in actual}) + 0.2
    )
    moves = product(areas, set(areas.values()))
    assert (
        max(modularity(areas | {node: area}) for node, area in moves)
        <= modularity(areas) + 0.001
    )
    assert row_multiset(
        city.service_areas(trips_df.repartition(3), zones_df)
    ) == row_multiset(actual)


def test_graph_jobs_return_empty_results_without_edges(spark):
    trips_df = records(spark, make_route_trips([]))
    results = [
        city.flow_rank(trips_df),
        city.travel_times(trips_df),
        city.service_areas(trips_df, zones(spark)),
    ]
    assert all(
        result.isEmpty() for result in [*results, near_duplicate_trips(trips_df)]
    )
