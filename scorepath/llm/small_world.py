"""A hierarchical navigable small-world (HNSW) graph (Malkov and Yashunin, 2018) over one shard's unit vectors.

Insertions and searches are batched and vectorized. Two extensions adapt the graph for deduplication. A vector that is
nearly identical to a node is attached to it as a *satellite* instead of becoming a node, so that duplicates cannot
saturate the beam. Each search also ends with a flood fill from its hits, so the number of matches is not limited.
"""

import io
import math
from collections.abc import Iterator
from functools import cached_property
from itertools import pairwise

import numpy as np

from scorepath.llm.arrays import expand_ranges, lengths_to_offsets

BATCH_SIZE = 256
SATELLITE_COSINE = 0.98
NO_NODE = -1
_EXPANSIONS_PER_BEAM = 8
_NUMBERS_PER_STEP = 1 << 17
_FLOOD_FILL_BATCH_SIZE = 1 << 15
_ROUNDING_TOLERANCE = 1e-4


def cosine_similarities(
    left: np.ndarray, left_rows: np.ndarray, right: np.ndarray, right_rows: np.ndarray
) -> np.ndarray:
    """Compute the cosine similarity of each selected pair of unit vectors, in chunks to bound memory use."""
    result = np.empty(len(left_rows), left.dtype)
    chunk_size = max(1, _NUMBERS_PER_STEP // left.shape[1])
    for start in range(0, len(result), chunk_size):
        chunk = slice(start, start + chunk_size)
        result[chunk] = np.einsum(
            "ij,ij->i",
            left.take(left_rows[chunk], axis=0),
            right.take(right_rows[chunk], axis=0),
        )
    return result


class SmallWorld:
    """An HNSW index over unit vectors, which must be in random order.

    ``layers[0]`` covers all vectors, and each higher layer covers a prefix of them. Each row of a layer holds a node's
    outgoing edges, followed by its closest incoming edges. ``anchors`` maps each satellite to its node, and each node
    to itself.
    """

    def __init__(
        self, vectors: np.ndarray, anchors: np.ndarray, layers: list[np.ndarray]
    ):
        self._vectors = vectors.astype(np.float32)
        self.anchors = anchors
        self._layers = layers

    @classmethod
    def build(cls, vectors: np.ndarray, degree: int, beam: int) -> "SmallWorld":
        """Build the graph, linking each node to up to ``degree`` of the ``beam`` nearest nodes found."""
        layer_sizes = [len(vectors)]
        while layer_sizes[-1] > 1:
            layer_sizes.append(math.ceil(layer_sizes[-1] / degree))
        layers = [
            np.full((size, 2 * degree), NO_NODE, np.int32) for size in layer_sizes
        ]
        graph = cls(vectors, np.arange(len(vectors)), layers)
        for start, stop in pairwise(
            sorted({*layer_sizes, *range(1, len(vectors), BATCH_SIZE)})
        ):
            graph._insert(np.arange(start, stop), beam)
        return graph

    @classmethod
    def from_bytes(cls, vectors: np.ndarray, content: bytes) -> "SmallWorld":
        """Deserialize the graph that :meth:`to_bytes` serialized for these vectors."""
        anchors, *layers = np.load(io.BytesIO(content)).values()
        return cls(vectors, anchors, layers)

    def to_bytes(self) -> bytes:
        """Serialize the anchors and layers, without the vectors."""
        buffer = io.BytesIO()
        np.savez(buffer, self.anchors, *self._layers)
        return buffer.getvalue()

    def nodes_near(
        self, queries: np.ndarray, min_cosine: float, beam: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of candidate (query, node) pairs where the node or its satellites may meet ``min_cosine``."""
        threshold = (
            math.cos(min(math.pi, math.acos(min_cosine) + math.acos(SATELLITE_COSINE)))
            - _ROUNDING_TOLERANCE
        )
        for start in range(0, len(queries), BATCH_SIZE):
            batch = queries[start : start + BATCH_SIZE].astype(np.float32)
            for query_indices, nodes in self._flood(
                batch, self._descend(batch, beam)[0][0], threshold
            ):
                yield start + query_indices, nodes

    def _descend(
        self, queries: np.ndarray, beam: int
    ) -> list[tuple[np.ndarray, np.ndarray]]:
        """Search top-down and return each layer's nearest nodes and cosine similarities, bottom layer first."""
        entry_points = np.zeros((len(queries), 1), np.int32)
        results = []
        for level in reversed(range(len(self._layers))):
            width = max(1, beam // 4) if level else beam
            results.append(
                self._search(
                    self._layers[level],
                    queries,
                    entry_points,
                    min(width, len(self._layers[level])),
                )
            )
            entry_points = results[-1][0]
        return results[::-1]

    def _search(
        self, layer: np.ndarray, queries: np.ndarray, candidates: np.ndarray, width: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run a beam search: keep the top ``width`` nodes and expand the best unexpanded ones until none remain."""
        visited = np.zeros((len(queries), len(layer) + 1), bool)
        visited[:, NO_NODE] = True
        nodes = np.full((len(queries), width), NO_NODE, np.int32)
        scores = np.full(nodes.shape, -np.inf, np.float32)
        unexpanded = np.zeros(nodes.shape, bool)
        active = np.arange(len(queries))
        nodes_per_step = math.ceil(width / _EXPANSIONS_PER_BEAM)
        while len(active):
            candidates = np.sort(candidates, axis=1)
            is_new = ~visited[active[:, None], candidates] & (
                np.diff(candidates, axis=1, prepend=NO_NODE) != 0
            )
            visited[active[:, None], candidates] = True
            candidate_scores = np.full(candidates.shape, -np.inf, np.float32)
            query_indices = np.repeat(active, is_new.sum(axis=1))
            candidate_scores[is_new] = cosine_similarities(
                queries, query_indices, self._vectors, candidates[is_new]
            )
            top_indices = _top_k_indices(
                np.hstack([scores[active], candidate_scores]), width
            )
            for state, updates in (
                (nodes, np.where(is_new, candidates, NO_NODE)),
                (scores, candidate_scores),
                (unexpanded, is_new),
            ):
                state[active] = np.take_along_axis(
                    np.hstack([state[active], updates]), top_indices, axis=1
                )

            active = active[unexpanded[active].any(axis=1)]
            to_expand = active[:, None], _top_k_indices(
                np.where(unexpanded[active], scores[active], -np.inf), nodes_per_step
            )
            candidates = np.where(
                unexpanded[to_expand][..., None], layer[nodes[to_expand]], NO_NODE
            )
            candidates = candidates.reshape(
                len(active), nodes_per_step * layer.shape[1]
            )
            unexpanded[to_expand] = False
        return nodes, scores

    def _flood(
        self, queries: np.ndarray, seeds: np.ndarray, threshold: float
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Flood fill from the seeds, yielding and expanding (query, node) pairs whose cosine meets ``threshold``."""
        offsets, neighbors = self._adjacency
        num_vectors = len(self._vectors)
        visited = np.zeros(len(queries) * num_vectors, bool)
        pending = [
            (np.arange(len(queries))[:, None] * num_vectors + seeds)[seeds != NO_NODE]
        ]
        while pending:
            pairs = pending.pop()
            pairs = np.sort(pairs[~visited[pairs]])
            pairs = pairs[np.diff(pairs, prepend=-1) != 0]
            visited[pairs] = True
            matches = pairs[
                cosine_similarities(
                    queries, pairs // num_vectors, self._vectors, pairs % num_vectors
                )
                >= threshold
            ]
            for start in range(0, len(matches), _FLOOD_FILL_BATCH_SIZE):
                query_indices, nodes = np.divmod(
                    matches[start : start + _FLOOD_FILL_BATCH_SIZE], num_vectors
                )
                yield query_indices, nodes
                pair_indices, edge_indices = expand_ranges(
                    offsets[nodes], offsets[nodes + 1]
                )
                next_pairs = (
                    query_indices[pair_indices] * num_vectors + neighbors[edge_indices]
                )
                pending.append(next_pairs[~visited[next_pairs]])

    @cached_property
    def _adjacency(self) -> tuple[np.ndarray, np.ndarray]:
        edge_indices = np.nonzero(self._layers[0] != NO_NODE)
        endpoints = [edge_indices[0], self._layers[0][edge_indices]]
        sources = np.concatenate(endpoints)
        targets = np.concatenate(endpoints[::-1])
        return (
            lengths_to_offsets(np.bincount(sources, minlength=len(self._vectors))),
            targets[np.argsort(sources)],
        )

    def _insert(self, new_ids: np.ndarray, beam: int) -> None:
        vectors = self._vectors[new_ids]
        layer_results = self._descend(vectors, beam)
        neighbors, scores = layer_results[0]
        best_indices = np.arange(len(new_ids)), scores.argmax(axis=1)
        anchors = np.where(
            scores[best_indices] >= SATELLITE_COSINE, neighbors[best_indices], NO_NODE
        )

        # Vectors in this batch are not in the graph yet, so compare them with each other directly.
        similarities = vectors @ vectors.T
        can_attach = np.tril(similarities >= SATELLITE_COSINE, -1) & (
            anchors == NO_NODE
        )
        can_attach &= ~can_attach.any(axis=1)
        anchors = np.where(
            (anchors == NO_NODE) & can_attach.any(axis=1),
            new_ids[can_attach.argmax(axis=1)],
            anchors,
        )
        self.anchors[new_ids] = np.where(anchors == NO_NODE, new_ids, anchors)
        node_rows = np.flatnonzero(anchors == NO_NODE)
        if not len(node_rows):
            return
        batch_neighbors = new_ids[node_rows][
            _top_k_indices(
                similarities[np.ix_(node_rows, node_rows)],
                min(len(node_rows), self._layers[0].shape[1] // 2),
            )
        ]
        batch_neighbors[batch_neighbors == new_ids[node_rows, None]] = NO_NODE
        for layer, (candidates, _) in zip(self._layers, layer_results):
            if new_ids[0] < len(layer):
                self._connect(
                    layer,
                    new_ids[node_rows],
                    np.hstack([candidates[node_rows], batch_neighbors]),
                )

    def _connect(
        self, layer: np.ndarray, new_ids: np.ndarray, candidates: np.ndarray
    ) -> None:
        """Link each node to its nearest candidates, pruning those that are closer to an already selected neighbor."""
        degree = layer.shape[1] // 2
        rows = np.arange(len(new_ids))
        candidate_vectors = self._vectors[candidates]
        scores = np.where(
            candidates == NO_NODE,
            -np.inf,
            np.einsum("ijk,ik->ij", candidate_vectors, self._vectors[new_ids]),
        )
        for slot in range(degree):
            selected = scores.argmax(axis=1)
            layer[new_ids, slot] = np.where(
                scores[rows, selected] > -np.inf, candidates[rows, selected], NO_NODE
            )
            scores[
                np.einsum(
                    "ijk,ik->ij", candidate_vectors, candidate_vectors[rows, selected]
                )
                > scores
            ] = -np.inf
            scores[rows, selected] = -np.inf

        neighbors = np.setdiff1d(layer[new_ids, :degree], [NO_NODE])
        targets = np.concatenate(
            [layer[new_ids, :degree].ravel(), np.repeat(neighbors, degree)]
        )
        sources = np.concatenate(
            [np.repeat(new_ids, degree), layer[neighbors, degree:].ravel()]
        )
        is_valid = (targets != NO_NODE) & (sources != NO_NODE)
        targets = targets[is_valid]
        sources = sources[is_valid]
        order = np.lexsort(
            (
                -cosine_similarities(self._vectors, targets, self._vectors, sources),
                targets,
            )
        )
        targets, sources = targets[order], sources[order]
        rank = np.arange(len(targets)) - np.searchsorted(targets, targets)
        layer[targets[rank < degree], degree + rank[rank < degree]] = sources[
            rank < degree
        ]


def _top_k_indices(scores: np.ndarray, k: int) -> np.ndarray:
    return np.argpartition(-scores, k - 1, axis=1)[:, :k]
