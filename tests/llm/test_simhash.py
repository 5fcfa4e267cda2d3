"""Tests for SimHash fingerprints, vantage-point trees and near-duplicate groups against brute-force results."""

import re
from itertools import combinations

import numpy as np
import pytest
import xxhash

from scorepath.llm.simhash import (
    link_similar_fingerprints,
    drop_near_duplicates,
    find_near_duplicates,
)
from scorepath.llm.vantage import VantageTree, get_hamming_bounds, hamming_distance
from tests.llm.corpus import (
    components,
    documents,
    select_representatives,
    make_edge_case_rows,
    prose,
    with_conflicting_columns,
)
from tests.support import assert_same_rows

ROWS = [
    *make_edge_case_rows(),
    *enumerate(
        [
            "Up And DOWN again",
            "up\tand down\nagain ",
            "É a b",
            "é a b",
            "a b c d",
            "x x x x x x y",
        ],
        start=100,
    ),
    *((200 + edit, f"{prose(7, 3000)} {prose(edit, edit)}") for edit in range(12)),
]


def compute_reference_simhash(text: str | None) -> int:
    words = re.findall(
        "[^ \t-\r]+", re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    )
    shingles = (
        [" ".join(words[start : start + 3]) for start in range(max(1, len(words) - 2))]
        if words
        else []
    )
    hashes = [
        xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


@pytest.fixture(scope="module")
def expected():
    fingerprints = [compute_reference_simhash(text) for _, text in ROWS]
    similar_pairs = [
        (a, b)
        for a, b in combinations(range(len(ROWS)), 2)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 3
    ]
    assert any(fingerprints[a] != fingerprints[b] for a, b in similar_pairs)
    assignments = select_representatives(
        [doc_id for doc_id, _ in ROWS], components(len(ROWS), similar_pairs)
    )
    signed = np.array(fingerprints, np.uint64).view(np.int64).tolist()
    return [
        (row[0], value, *assignment)
        for row, value, assignment in zip(ROWS, signed, assignments)
    ]


@pytest.fixture(scope="module")
def points():
    """Return random fingerprints, neighbours at each small Hamming distance, and one dense cluster."""
    rng = np.random.default_rng(0)

    def flip_random_bits(values, num_flips):
        bits = np.uint64(1) << rng.integers(
            64, size=(num_flips, len(values)), dtype=np.uint64
        )
        return values ^ np.bitwise_xor.reduce(bits)

    base_points = rng.integers(2**64, size=1500, dtype=np.uint64)
    neighbours = [
        flip_random_bits(base_points[num_flips * 200 :][:200], num_flips)
        for num_flips in range(1, 6)
    ]
    return np.unique(
        np.concatenate(
            [
                base_points,
                *neighbours,
                flip_random_bits(np.repeat(base_points[:1], 900), 3),
            ]
        )
    )


def test_near_duplicate_groups_match_brute_force(spark, without_broadcasts, expected):
    assert_same_rows(find_near_duplicates(documents(spark, ROWS)), expected)


def test_deduplication_keeps_one_unmodified_row_per_group(spark, expected):
    docs = with_conflicting_columns(documents(spark, ROWS))
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.dtypes == docs.dtypes
    assert deduplicated.exceptAll(docs).isEmpty()
    assert_same_rows(
        deduplicated.select("doc_id"), [row[:1] for row in expected if row[-1]]
    )


def list_comparisons(points: np.ndarray, distance: int) -> list[tuple]:
    trees = [VantageTree(points, 16, bounds) for bounds in get_hamming_bounds(distance)]
    return [
        (query_indices, tree.members[leaf])
        for tree in trees
        for leaf, query_indices in tree.reach(points)
    ]


@pytest.mark.parametrize("distance, share", [(0, 0.01), (3, 0.35), (5, 0.7)])
def test_trees_prune_leaves_without_missing_matches(points, distance, share):
    compared = np.zeros((len(points), len(points)), bool)
    for query_indices, members in list_comparisons(points, distance):
        compared[np.ix_(query_indices, members)] = True
    assert compared[hamming_distance(points[:, None], points) <= distance].all()
    assert compared.mean() < share


def test_comparisons_per_fingerprint_grow_sublinearly():
    points = np.random.default_rng(1).integers(2**64, size=32_000, dtype=np.uint64)
    small_cost, large_cost = (
        sum(len(a) * len(b) for a, b in list_comparisons(points[:n], 3)) / n
        for n in (2000, 32_000)
    )
    assert large_cost < 3 * small_cost


def test_links_preserve_components_across_shards_without_quadratic_growth(
    spark, points
):
    signed = points.view(np.int64).tolist()
    fingerprints = spark.createDataFrame(
        [(value,) for value in signed * 2], "fingerprint long"
    )
    index = {value: position for position, value in enumerate(signed)}
    links = [
        (index[node], index[parent])
        for node, parent in link_similar_fingerprints(
            fingerprints, 3, shards=8
        ).collect()
    ]
    similar_pairs = np.argwhere(hamming_distance(points[:, None], points) <= 3).tolist()
    assert components(len(points), links) == components(len(points), similar_pairs)
    assert len(links) < 2 * len(points)
