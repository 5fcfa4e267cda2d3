"""Test the path, centrality and community queries against brute-force reference implementations."""

import math
from collections import Counter

import numpy as np
import pytest

from scorepath.networks import queries as networks
from scorepath.networks.sql import SOCIAL_EDGE_CTES, TRANSPORT_EDGE_CTES
from scorepath.trips import queries as trips
from scorepath.trips.sql import GRAPH_CTES
from tests import brute_force
from tests.support import assert_same_rows, collect_rows, fetch_sql_rows


def load_follower_graph(data_dir):
    ids = [
        vertex
        for (vertex,) in fetch_sql_rows(
            data_dir, "SELECT id FROM social_nodes ORDER BY id"
        )
    ]
    return ids, fetch_sql_rows(data_dir, f"WITH {SOCIAL_EDGE_CTES} FROM links")


def load_transport_network(data_dir):
    vertex_rows = fetch_sql_rows(
        data_dir,
        "SELECT id FROM transport_nodes ORDER BY population DESC NULLS LAST, id",
    )
    return [vertex for (vertex,) in vertex_rows], fetch_sql_rows(
        data_dir, f"WITH {TRANSPORT_EDGE_CTES} FROM roads"
    )


def load_trip_edges(data_dir, columns="src, dst", condition="true"):
    edges = fetch_sql_rows(
        data_dir, f"WITH {GRAPH_CTES} SELECT {columns} FROM edges WHERE {condition}"
    )
    return sorted({vertex for edge in edges for vertex in edge[:2]}), edges


def test_social_pagerank_is_within_tolerance(spark, odd_data):
    expected = brute_force.pagerank(*load_follower_graph(odd_data))
    assert dict(networks.social_pagerank(spark, odd_data).collect()) == pytest.approx(
        expected, rel=1e-3
    )


def test_station_pagerank_weights_edges_by_trip_count(spark, odd_data):
    actual = dict(trips.station_pagerank(spark, odd_data).collect())
    assert actual == pytest.approx(
        brute_force.pagerank(*load_trip_edges(odd_data)), rel=1e-3
    )
    assert sum(actual.values()) == pytest.approx(1, abs=1e-12)


def test_social_hops_finds_shortest_paths_to_most_followed_account(spark, odd_data):
    ids, edges = load_follower_graph(odd_data)
    target = max(ids, key=Counter(dst for _, dst in edges).__getitem__)
    expected = brute_force.shortest_path_tree(
        ids, [(dst, src, 1) for src, dst in edges], target
    )
    assert_same_rows(networks.social_hops(spark, odd_data), expected)


def test_transport_shortest_paths_start_at_most_populous_vertex(spark, odd_data):
    ids, edges = load_transport_network(odd_data)
    expected = brute_force.shortest_path_tree(
        ids, brute_force.to_undirected(edges), ids[0]
    )
    assert_same_rows(networks.transport_shortest_paths(spark, odd_data), expected)


def test_spanning_forest_matches_kruskal(spark, odd_data):
    _, edges = load_transport_network(odd_data)
    assert_same_rows(
        networks.transport_spanning_forest(spark, odd_data),
        brute_force.spanning_forest(edges),
    )


def test_fastest_paths_minimize_duration_then_hop_count(spark, odd_data):
    ids, edges = load_trip_edges(odd_data, "src, dst, duration_ms")
    best = {"JC013": (0, 0)}
    for _ in ids:
        for src, dst, duration in edges:
            if src in best and (duration or 0) > 0:
                best[dst] = min(
                    best.get(dst, (math.inf,)),
                    (best[src][0] + duration, best[src][1] + 1),
                )
    expected = [(vertex, *best.get(vertex, (None, None))) for vertex in ids]
    assert_same_rows(trips.station_fastest_paths(spark, odd_data), expected)


def test_earliest_arrivals_match_connection_scan(spark, odd_data):
    condition = "in_slice AND duration_ms > 0 ORDER BY started_ms"
    _, edges = load_trip_edges(odd_data, "src, dst, started_ms, ended_ms", condition)
    arrivals = {"JC013": -math.inf}
    for src, dst, started_ms, ended_ms in edges:
        if arrivals.get(src, math.inf) <= started_ms:
            arrivals[dst] = min(arrivals.get(dst, math.inf), ended_ms)
    del arrivals["JC013"]
    assert len(arrivals) > 5
    assert_same_rows(trips.station_earliest_arrival(spark, odd_data), arrivals.items())


def test_closeness_estimates_approximate_exact_harmonic_centrality(spark, small_data):
    ids, edges = load_follower_graph(small_data)
    hops = brute_force.distances(ids, [(*edge, 1) for edge in edges])
    np.fill_diagonal(hops, np.inf)
    expected = dict(zip(ids, (1 / hops).sum(axis=0)))
    follower_counts = Counter(dst for _, dst in edges)

    actual = collect_rows(networks.approx_social_closeness(spark, small_data))
    assert_same_rows(
        [row[:2] for row in actual],
        [(vertex, follower_counts[vertex]) for vertex in ids],
    )
    assert {vertex: closeness for vertex, _, closeness in actual} == pytest.approx(
        expected, rel=0.15, abs=0
    )


def test_betweenness_estimates_are_within_tolerance(spark, small_data):
    ids, edges = load_transport_network(small_data)
    degrees = Counter(vertex for edge in edges for vertex in edge[:2])

    actual = collect_rows(networks.approx_transport_betweenness(spark, small_data))
    assert_same_rows(
        [row[:2] for row in actual], [(vertex, degrees[vertex]) for vertex in ids]
    )
    assert {vertex: score for vertex, _, score in actual} == pytest.approx(
        brute_force.betweenness(ids, edges), abs=0.05
    )
    assert {score for _, degree, score in actual if degree < 2} == {0.0}


def test_station_communities_are_connected_with_high_modularity(spark, small_data):
    ids, edges = load_trip_edges(small_data, condition="src <> dst")
    actual = collect_rows(trips.station_communities(spark, small_data))
    labels = {vertex: community for vertex, _, community in actual}
    internal_edges = [(src, dst) for src, dst in edges if labels[src] == labels[dst]]

    assert {vertex: degree for vertex, degree, _ in actual} == Counter(
        vertex for edge in edges for vertex in edge
    )
    assert labels == {
        vertex: min_id
        for vertex, min_id, _ in brute_force.components(
            ids, brute_force.to_undirected(internal_edges)
        )
    }
    community_degrees = Counter(labels[vertex] for edge in edges for vertex in edge)
    assert (
        len(internal_edges) / len(edges)
        - sum((degree / (2 * len(edges))) ** 2 for degree in community_degrees.values())
        > 0.65
    )
