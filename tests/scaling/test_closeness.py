"""Tests that sketches mostly stay local to their task and closeness estimates are independent of partitioning."""

import random

import numpy as np
import pytest

from scorepath.graph import closeness
from scorepath.graph.closeness import harmonic_closeness
from tests import brute_force
from tests.scaling.usage import measured
from tests.support import assert_same_rows


def test_sketches_are_not_shuffled_within_communities(spark):
    num_vertices, num_edges = 6400, 64_000
    edges = spark.range(num_edges).selectExpr(
        f"id % {num_vertices} src",
        f"IF(pmod(hash(id, 1), 20) = 0, pmod(hash(id), {num_vertices}), src - src % 40 + pmod(hash(id), 40)) dst",
    )
    with measured(spark) as usage:
        scores = dict(harmonic_closeness(spark.range(num_vertices), edges).collect())
    assert usage.shuffled_bytes < 500 * num_edges

    assert len(scores) == num_vertices
    src, dst = np.array(edges.collect()).T
    for vertex in range(0, num_vertices, 100):
        hops = np.where(np.arange(num_vertices) == vertex, 0, np.inf)
        while len(edges_to_relax := np.flatnonzero(hops[dst] + 1 < hops[src])):
            hops[src[edges_to_relax]] = hops[dst[edges_to_relax]] + 1
        assert scores[vertex] == pytest.approx((1 / hops[hops > 0]).sum(), rel=0.1)


def test_small_neighbourhoods_stay_exact_when_communities_and_hubs_are_split(
    spark, monkeypatch, without_broadcasts
):
    monkeypatch.setattr(closeness, "MAX_ROWS_PER_TASK", 2000)
    rng, ids = random.Random(1), list(range(80))
    pairs = {
        (vertex, vertex // 10 * 10 + rng.randrange(10))
        for vertex in range(70)
        for _ in range(3)
    }
    pairs |= {(0, vertex) for vertex in range(1, 70, 3)} | {
        (vertex, 11) for vertex in range(70)
    }
    pairs = sorted(pairs | {(11, 0), (11, 70), (70, 71), (71, 72), (75, 76), (76, 75)})
    hops = brute_force.distances(
        ids, [(*pair, 1) for pair in pairs if pair[0] != pair[1]]
    )
    np.fill_diagonal(hops, np.inf)

    vertices = spark.createDataFrame(
        [(vertex,) for vertex in (*ids, 5, None)], "id long"
    )
    edges = spark.createDataFrame(
        [*pairs, *[(12, 11)] * 30, (None, 3), (3, None), (99, 3)], "src long, dst long"
    )
    assert_same_rows(
        harmonic_closeness(vertices, edges), zip(ids, (1 / hops).sum(axis=0).tolist())
    )
