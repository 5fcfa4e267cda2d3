"""Vantage-point trees over 64-bit fingerprints under the Hamming distance."""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np

VANTAGE_POINT_CANDIDATES = 4
MIN_SPLIT_FRACTION = 0.25
_UINT64_MASK = np.uint64(2**64 - 1)
_LOW_32_BITS_MASK = np.uint64(2**32 - 1)


def hamming_distance(
    left: np.ndarray, right, mask: np.uint64 | None = None
) -> np.ndarray:
    """Count the differing bits between unsigned fingerprints, optionally restricted to ``mask``."""
    return np.bitwise_count(left ^ right if mask is None else (left ^ right) & mask)


class HammingBound(NamedTuple):
    """The maximum Hamming ``distance`` of a matching pair, measured over the bit mask ``bits``."""

    bits: np.uint64
    distance: int


def get_hamming_bounds(distance: int) -> list[list[HammingBound]]:
    """Return bounds for two trees that together find all pairs within ``distance``, each tree's tighter bound first.

    A matching pair has at most half of its differing bits in one of the 32-bit halves. Comparing only that half cuts
    the fraction of queries that must search both subtrees of a node from over half to about a quarter.
    """
    return [
        [HammingBound(half_mask, distance // 2), HammingBound(_UINT64_MASK, distance)]
        for half_mask in (_LOW_32_BITS_MASK, ~_LOW_32_BITS_MASK)
    ]


class _Split(NamedTuple):
    """A node split that sends points within ``radius`` of ``vantage`` to the inner child.

    ``share`` is the fraction of points in the smaller child.
    """

    share: float
    bound: HammingBound
    vantage: np.uint64
    radius: int

    def distances(self, points: np.ndarray) -> np.ndarray:
        return hamming_distance(points, self.vantage, self.bound.bits)


class VantageTree:
    """Partitions the fingerprint space into leaves that each hold at most ``leaf_size`` of the ``points``.

    Each node uses the first of the ``bounds`` that gives a reasonably balanced split. The last bound must distinguish
    all points. ``members`` maps each leaf to the indices of its points.
    """

    def __init__(
        self, points: np.ndarray, leaf_size: int, bounds: Sequence[HammingBound]
    ):
        self._forks: dict[int, tuple[_Split, int]] = {}
        self.members: dict[int, np.ndarray] = {}
        rng = np.random.default_rng(0)
        stack = [(0, np.arange(len(points)))]
        while stack:
            node, point_indices = stack.pop()
            if len(point_indices) <= leaf_size:
                self.members[node] = point_indices
                continue
            node_points = points[point_indices]
            candidates = node_points[
                rng.integers(len(node_points), size=VANTAGE_POINT_CANDIDATES)
            ]
            for bound in bounds:
                if (
                    split := _find_most_balanced_split(node_points, candidates, bound)
                ).share >= MIN_SPLIT_FRACTION:
                    break
            inner_child = 2 * len(self._forks) + 1
            is_inside = split.distances(node_points) <= split.radius
            self._forks[node] = split, inner_child
            stack += [
                (inner_child, point_indices[is_inside]),
                (inner_child + 1, point_indices[~is_inside]),
            ]

    def reach(
        self, queries: np.ndarray, *, overlap: bool = True
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each leaf with the indices of the queries that may have a match in it.

        With ``overlap=False``, each query is routed only to the leaf that contains it.

        By the triangle inequality, the distances from a query and its match to a vantage point differ by at most the
        bound's distance. One subtree can therefore be pruned unless the query is near the split boundary.
        """
        stack = [(0, np.arange(len(queries)))]
        while stack:
            node, query_indices = stack.pop()
            if not len(query_indices):
                continue
            if node not in self._forks:
                yield node, query_indices
                continue
            split, inner_child = self._forks[node]
            distances = split.distances(queries[query_indices])
            margin = split.bound.distance if overlap else 0
            stack.append(
                (inner_child, query_indices[distances <= split.radius + margin])
            )
            stack.append(
                (inner_child + 1, query_indices[distances > split.radius - margin])
            )


def _find_most_balanced_split(
    points: np.ndarray, candidates: np.ndarray, bound: HammingBound
) -> _Split:
    histograms = [
        np.bincount(hamming_distance(points, vantage, bound.bits), minlength=65)
        for vantage in candidates
    ]
    cumulative_counts = np.cumsum(histograms, axis=1)
    smaller_child_sizes = np.minimum(cumulative_counts, len(points) - cumulative_counts)
    best_index, radius = np.unravel_index(
        smaller_child_sizes.argmax(), cumulative_counts.shape
    )
    return _Split(
        smaller_child_sizes.max() / len(points),
        bound,
        candidates[best_index],
        int(radius),
    )
