"""Predefined network queries over the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from scorepath.graph.components import (
    connected_components,
    strongly_connected_components,
)
from scorepath.graph.forest import minimum_spanning_forest
from scorepath.graph.triangles import local_clustering
from scorepath.networks.social import FollowerGraph
from scorepath.networks.transport import TransportNetwork
from scorepath.sources.tables import read_table


def social_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each account's followers, followed accounts and mutual follows."""
    return _load_follower_graph(spark, data_dir).degrees()


def social_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each account's PageRank."""
    return _load_follower_graph(spark, data_dir).influence()


def social_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of the follower graph."""
    graph = _load_follower_graph(spark, data_dir)
    return connected_components(graph.accounts, graph.links)


def social_strong_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the strongly connected components of the follower graph."""
    graph = _load_follower_graph(spark, data_dir)
    return strongly_connected_components(graph.accounts, graph.links)


def social_triangles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each account's local clustering coefficient."""
    graph = _load_follower_graph(spark, data_dir)
    return local_clustering(graph.accounts, graph.links)


def social_hops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each account's shortest path, in hops, to the most followed account."""
    return _load_follower_graph(spark, data_dir).hops_to_most_followed()


def approx_social_closeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each account's harmonic closeness centrality."""
    return _load_follower_graph(spark, data_dir).closeness()


def transport_shortest_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the lowest-cost path from the largest place to every other place."""
    return _load_transport_network(spark, data_dir).routes_from_largest_place()


def transport_spanning_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the minimum spanning forest of the road network."""
    return minimum_spanning_forest(_load_transport_network(spark, data_dir).roads)


def approx_transport_betweenness(
    spark: SparkSession, data_dir: str, tolerance: float = 0.05
) -> DataFrame:
    """Estimate each place's betweenness centrality over lowest-cost paths."""
    return _load_transport_network(spark, data_dir).betweenness(tolerance)


def _load_follower_graph(spark: SparkSession, data_dir: str) -> FollowerGraph:
    nodes, edges = (
        read_table(spark, data_dir, name) for name in ("social_nodes", "social_edges")
    )
    return FollowerGraph.from_tables(nodes, edges)


def _load_transport_network(spark: SparkSession, data_dir: str) -> TransportNetwork:
    nodes, edges = (
        read_table(spark, data_dir, name)
        for name in ("transport_nodes", "transport_edges")
    )
    return TransportNetwork.from_tables(nodes, edges)
