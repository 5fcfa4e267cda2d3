"""Tests that multi-source search runs locally within regions and is exact regardless of graph partitioning."""

import random

from scorepath.graph import regions
from scorepath.graph.betweenness import estimate_betweenness
from tests import brute_force
from tests.scaling.usage import measured
from tests.support import assert_same_rows


def test_shuffles_only_boundary_costs(spark):
    num_vertices = 20_000
    edges = spark.range(1, num_vertices).selectExpr(
        "id src", "greatest(id - 5000, 0) dst", "pmod(hash(id), 900) + 1 cost"
    )
    with measured(spark) as usage:
        root = (
            estimate_betweenness(spark.range(num_vertices), edges)
            .orderBy("betweenness", ascending=False)
            .first()
        )
    assert root.id == 0
    assert usage.shuffled_bytes < 1000 * num_vertices


def test_betweenness_is_exact_when_oversized_regions_are_split(spark, monkeypatch):
    monkeypatch.setattr(regions, "MAX_LINKS_PER_REGION", 8)
    rng, ids = random.Random(1), list(range(43))
    pairs = {tuple(sorted(rng.sample(range(40), 2))) for _ in range(70)} | {
        (0, dst) for dst in range(1, 40, 2)
    }
    edges = [(*pair, rng.randint(1, 2)) for pair in sorted(pairs)] + [
        (40, 41, 2**31 - 1),
        (41, 42, 2**31 - 1),
    ]
    result = estimate_betweenness(
        spark.range(43), spark.createDataFrame(edges, "src long, dst long, cost int")
    )
    assert_same_rows(result, brute_force.betweenness(ids, edges).items())
