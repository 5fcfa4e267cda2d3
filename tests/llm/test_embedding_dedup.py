"""Tests for small-world nearest-neighbor search and embedding deduplication, checked against brute force."""

import math

import numpy as np
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, lit

from scorepath.llm.embedding_dedup import SearchConfig, find_similar_embeddings
from scorepath.llm.small_world import SmallWorld
from tests.llm.corpus import components, with_conflicting_columns
from tests.support import assert_same_rows

EMBEDDINGS_SCHEMA = "vec_id long, embedding array<double>, label int"


def normalize_vectors(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def make_near_duplicate_vectors(count: int, dimensions: int = 48) -> np.ndarray:
    """Generate random vectors, neighbors on both sides of the similarity threshold, and a tight and a loose cluster."""
    rng = np.random.default_rng(0)

    def add_noise(centers, noise):
        return normalize_vectors(
            centers + noise * normalize_vectors(rng.standard_normal(centers.shape))
        )

    base = normalize_vectors(rng.standard_normal((count, dimensions)))
    neighbors = add_noise(base[: count // 4], rng.uniform(0.05, 0.5, (count // 4, 1)))
    clusters = [
        add_noise(np.repeat(base[[-i]], count // 6, axis=0), noise)
        for i, noise in ((1, 0.02), (2, 0.27))
    ]
    return rng.permutation(np.vstack([base, neighbors, *clusters]))


def test_deserialized_graph_has_high_recall():
    vectors = make_near_duplicate_vectors(2400)
    graph = SmallWorld.from_bytes(
        vectors, SmallWorld.build(vectors, degree=16, beam=32).to_bytes()
    )
    match_counts = np.zeros((len(vectors), len(vectors)), int)
    for pairs in graph.nodes_near(vectors, 0.93, beam=64):
        np.add.at(match_counts, pairs, 1)
    is_similar = vectors @ vectors.T >= 0.93
    assert match_counts.max() == 1
    assert (
        (match_counts[:, graph.anchors] * is_similar).sum(axis=1)
        / is_similar.sum(axis=1)
    ).mean() > 0.995


def test_beam_width_grows_until_cross_shard_recall_target_is_met(
    spark, without_broadcasts
):
    vectors = make_near_duplicate_vectors(1200)
    df = spark.createDataFrame(
        [(index, vector, 0) for index, vector in enumerate(vectors.tolist())],
        EMBEDDINGS_SCHEMA,
    )
    result = find_similar_embeddings(
        df, search=SearchConfig(shard_size=700, degree=6, beam=2)
    )
    actual = result.vectors.orderBy("vec_id").toArrow()
    is_similar = vectors @ vectors.T >= 0.93
    expected_links = is_similar.sum(axis=1) - 1
    actual_links = actual["n_links"].to_numpy()

    assert (actual_links <= expected_links).all()
    assert (
        actual_links[expected_links > 0] / expected_links[expected_links > 0]
    ).mean() > 0.98
    assert (
        actual["component_id"].to_numpy()
        == components(len(vectors), np.argwhere(is_similar).tolist())
    ).mean() > 0.99
    num_shard_pairs, min_beam, min_recall = result.audits.agg(
        F.count("*"), F.min("beam"), F.min("recall")
    ).first()
    assert num_shard_pairs == 6 and min_beam > 2 and min_recall >= 0.99


def test_handles_edge_case_embeddings(spark):
    def make_unit_vector(degrees: float) -> list[float]:
        return [math.cos(math.radians(degrees)), math.sin(math.radians(degrees))]

    max_angle = math.degrees(math.acos(0.93))
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
    ] * 2
    cases = [
        *(
            ((vec_id, vector, 1), (0, vec_id, True))
            for vec_id, vector in enumerate(invalid_vectors, start=100)
        ),
        ((1, make_unit_vector(0), 1), (1, 1, True)),
        ((2, make_unit_vector(max_angle - 1e-7), 1), (2, 1, False)),
        ((3, make_unit_vector(2 * max_angle - 2e-7), 1), (1, 1, False)),
        ((4, make_unit_vector(-max_angle - 1e-7), 1), (0, 4, True)),
        ((5, [1.0, 0.0, 0.0], 1), (0, 5, True)),
        ((6, make_unit_vector(0), None), (0, 6, True)),
        ((7, make_unit_vector(0), None), (0, 7, True)),
        *[((8, [1e300, 0.0], 2), (3, 8, True))] * 2,
        ((9, [1e-300, -0.0], 2), (3, 8, False)),
        ((None, [1e-300, 0.0], 2), (3, 8, False)),
        ((None, [5.0], 3), (0, None, True)),
    ]
    df = with_conflicting_columns(
        spark.createDataFrame([row for row, _ in cases], EMBEDDINGS_SCHEMA)
    )
    assert_same_rows(
        find_similar_embeddings(df).vectors,
        [(row[0], *expected) for row, expected in cases],
    )


def test_counts_large_near_duplicate_cluster_without_pairwise_comparison(spark):
    jitter = [lit(1.0) + F.hash("id", lit(axis)) / 2**36 for axis in range(8)]
    cluster_df = spark.range(100_000).select(
        col("id").alias("vec_id"), array(*jitter).alias("embedding")
    )
    result_df = find_similar_embeddings(
        cluster_df.withColumn("label", lit("all"))
    ).vectors
    assert_same_rows(
        result_df.groupBy("n_links", "component_id").count(), [(99_999, 0, 100_000)]
    )
