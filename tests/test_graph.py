"""Test graph algorithms on topologies missing from the test datasets: long chains, equal-cost paths and hubs."""

import itertools
import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    lit,
    spark_partition_id,
)

from scorepath.graph import betweenness
from scorepath.graph.betweenness import estimate_betweenness
from scorepath.graph.closeness import _sketch_signature
from scorepath.graph.communities import _CommunityGraph, find_communities
from scorepath.graph.components import (
    connected_components,
    strongly_connected_components,
)
from scorepath.graph.edges import symmetrize_edges, endpoints
from scorepath.graph.forest import minimum_spanning_forest
from scorepath.graph.pagerank import pagerank
from scorepath.graph.paths import shortest_path_tree, earliest_arrivals
from scorepath.graph.propagation import partitioned
from scorepath.graph.triangles import local_clustering
from scorepath.plans.lineage import IterationCheckpointer
from tests import brute_force
from tests.support import assert_same_rows, collect_rows

NUM_SPOKES = 60_000


def make_vertices(spark, ids):
    return spark.createDataFrame([(vertex_id,) for vertex_id in ids], "id long")


@pytest.fixture
def wheel(spark):
    """Return the edges of a wheel graph: a ring around hub vertex 0, which is incident to half of the edges."""
    rim = spark.range(1, NUM_SPOKES + 1)
    return rim.select(
        explode(array(lit(0), col("id") % NUM_SPOKES + 1)).alias("src"),
        col("id").alias("dst"),
    )


def test_connected_components_handles_long_chains_by_contraction(spark):
    edges_df = (
        spark.range(1999)
        .filter("id <> 1499")
        .select(col("id").alias("src"), (col("id") + 1).alias("dst"))
    )
    actual = (
        connected_components(spark.range(2001), edges_df)
        .groupBy("component", "size")
        .count()
    )
    assert_same_rows(actual, [(0, 1500, 1500), (1500, 500, 500), (2000, 1, 1)])


def test_strongly_connected_components_on_chained_cycles_and_sparse_random_graph(spark):
    rng = random.Random(4)
    edges = [(rng.randrange(60), rng.randrange(60)) for _ in range(90)]
    for offset in range(60, 90, 3):
        edges += [
            (offset, offset + 1),
            (offset + 1, offset + 2),
            (offset + 2, offset),
            (offset + 2, offset + 3),
        ]
    ids = list(range(92))
    actual = strongly_connected_components(
        make_vertices(spark, ids), spark.createDataFrame(edges, "src long, dst long")
    )
    assert_same_rows(actual, brute_force.components(ids, edges))


def test_shortest_paths_have_no_depth_limit_and_prefer_fewer_hops(spark):
    edges = [(vertex, vertex + 1, 1) for vertex in range(21)] + [
        (0, 21, 22),
        (0, 4, 4),
        (30, 0, 1),
    ]
    tree = shortest_path_tree(
        spark.createDataFrame(edges, "src long, dst long, cost int"),
        make_vertices(spark, [0]),
    )
    actual = {
        row.id: (row.total_cost, row.steps, row.previous_id) for row in tree.collect()
    }
    assert (actual[0], actual[4], actual[21]) == ((0, 0, None), (4, 1, 0), (21, 18, 20))
    assert 30 not in actual


def test_earliest_arrivals_skips_edges_departing_before_arrival(spark):
    edges = [
        (0, 1, 10, 20),
        (1, 2, 19, 21),
        (1, 2, 20, 30),
        (2, 3, 25, 26),
        (2, 0, 40, 50),
        (0, 4, -9, -5),
    ]
    edges_df = spark.createDataFrame(
        edges, "src long, dst long, departs long, arrives long"
    )
    assert_same_rows(
        earliest_arrivals(edges_df, make_vertices(spark, [0])),
        [(1, 20), (2, 30), (4, -5)],
    )


def test_spanning_forest_breaks_ties_and_follows_long_pointer_chains(spark):
    edges = [(vertex, vertex + 1, vertex + 1) for vertex in range(40)] + [(0, 40, 40)]
    edges += [(a, b, 1) for a, b in itertools.combinations(range(50, 56), 2)]
    forest = minimum_spanning_forest(
        spark.createDataFrame(edges, "src long, dst long, cost int")
    )
    assert_same_rows(forest, brute_force.spanning_forest(edges))


def test_betweenness_is_exact_on_small_grid_with_equal_cost_paths(spark):
    edges = [(cell, cell + 1, 1) for cell in range(12) if cell % 4 < 3] + [
        (cell, cell + 4, 1) for cell in range(8)
    ]
    edges += [(0, 6, 3), (11, 12, 5)]
    ids = list(range(14))
    actual = estimate_betweenness(
        make_vertices(spark, ids),
        spark.createDataFrame(edges, "src long, dst long, cost int"),
    )
    assert_same_rows(actual, brute_force.betweenness(ids, edges).items())


def test_betweenness_samples_more_targets_and_sources_at_tight_tolerance(
    spark, monkeypatch
):
    monkeypatch.setattr(betweenness, "LANES", 5)
    ids = list(range(10))
    edges = [(vertex, (vertex - 1) // 3, 1) for vertex in range(1, 10)]
    edges_df = spark.createDataFrame(edges, "src long, dst long, cost int")
    actual = estimate_betweenness(make_vertices(spark, ids), edges_df, tolerance=0.01)
    assert_same_rows(actual, brute_force.betweenness(ids, edges).items())


def test_sketch_signature_detects_change_when_rounded_estimate_is_unchanged(spark):
    base = spark.range(200).agg(hll_sketch_agg("id", 10)).scalar().alias("base")
    sketches = spark.range(400).groupBy("id").agg(hll_sketch_agg("id", 10).alias("one"))
    sketches = sketches.select("id", "one", base).withColumn(
        "before", hll_union("base", "base")
    )
    before = col("before")
    after = hll_union(hll_union("one", "base"), "base")
    changed = _sketch_signature(after, 1024) != _sketch_signature(before, 1024)
    assert sketches.filter(changed & (col("id") < 200)).isEmpty()
    assert not sketches.filter(
        changed & (hll_sketch_estimate(after) == hll_sketch_estimate(before))
    ).isEmpty()


def test_move_vertices_iterates_while_modularity_improves(spark):
    rng = random.Random(3)
    edges = [
        (vertex, vertex // 60 * 60 + rng.randrange(60), 1)
        for vertex in range(240)
        for _ in range(5)
    ]
    edges_df = symmetrize_edges(
        spark.createDataFrame(edges, "src long, dst long, weight int")
    )
    labels, gain = _CommunityGraph(
        edges_df, IterationCheckpointer(), IterationCheckpointer()
    ).move_vertices(min_gain=0.002)
    assert gain > 0.7 and labels.select("label").distinct().count() <= 6


def test_find_communities_separates_loosely_connected_cliques(spark):
    edges = [
        (offset + a, offset + b, 5)
        for offset in (0, 10, 20)
        for a, b in itertools.combinations(range(6), 2)
    ]
    edges += [(0, 10, 1), (11, 20, 1), (21, 21, 99)]
    actual = find_communities(
        spark.createDataFrame(edges, "src long, dst long, weight int")
    )
    assert_same_rows(
        actual,
        [(offset + member, offset) for offset in (0, 10, 20) for member in range(6)],
    )


def test_partitioned_splits_hub_edges_and_restores_session_config(spark, wheel):
    original_conf = spark.conf.getAll
    with partitioned(symmetrize_edges(wheel)) as graph:
        counts_df = (
            graph.leaving(spark.range(NUM_SPOKES + 1))
            .groupBy(spark_partition_id())
            .agg(count_if(col("src") == 0))
        )
        hub_edges_per_partition = [count for _, count in counts_df.collect()]
    assert sum(hub_edges_per_partition) == NUM_SPOKES
    assert max(hub_edges_per_partition) < 0.6 * NUM_SPOKES
    assert spark.conf.getAll == original_conf


def test_pagerank_on_star_graph_with_hub_split_across_partitions(
    wheel, without_broadcasts
):
    star = wheel.filter("src = 0").withColumn("weight", lit(1))
    ranks = (
        pagerank(endpoints(star), star)
        .groupBy(col("id") == 0)
        .agg(F.min("rank"), F.max("rank"))
    )
    total = NUM_SPOKES + 1.85
    for is_hub, min_rank, max_rank in ranks.collect():
        assert [min_rank, max_rank] == pytest.approx(
            [(1 if is_hub else 1 + 0.85 / NUM_SPOKES) / total] * 2, rel=1e-9
        )


def test_triangle_count_avoids_enumerating_hub_neighbour_pairs(
    wheel, without_broadcasts
):
    actual = (
        local_clustering(endpoints(wheel), wheel)
        .groupBy("neighbours", "triangles")
        .count()
    )
    assert sorted(collect_rows(actual)) == [
        (3, 2, NUM_SPOKES),
        (NUM_SPOKES, NUM_SPOKES, 1),
    ]
