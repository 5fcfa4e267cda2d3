"""Near-duplicate detection for embeddings using a small-world graph index per shard.

The distinct vectors of each label are hash-partitioned into shards of bounded size, and each shard is indexed once.
Each pair of shards within a label is searched in one task, where the higher-numbered shard queries the index of the
lower-numbered one. The task first increases the beam width until it reaches the target recall against brute force.
Candidates are verified in double precision, and the task emits only match counts and spanning forest edges. A cluster
of near-identical vectors is verified in bulk by the triangle inequality, so it costs a query no more than one vector.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    exists,
    explode,
    forall,
    inline,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    size,
    struct,
    transform,
    xxhash64,
)

from scorepath.llm.arrays import expand_ranges, build_list_array, lengths_to_offsets
from scorepath.llm.groups import UnionFind, find_component_roots
from scorepath.llm.small_world import SmallWorld, cosine_similarities
from scorepath.llm.workers import Batches, map_batches, map_groups
from scorepath.operators.joins import lookup_join
from scorepath.plans.lineage import materialize, materialize_with_metrics

MAX_SEARCH_TASKS = 100_000

# Safety margin in radians, larger than the floating-point error of an angle.
_ANGLE_MARGIN = 1e-6
_SPACE_KEYS = ["label", "dimensions"]
_SHARDS_SCHEMA = "space long, shard long, shards long, nodes binary, copies binary, vectors binary, graph binary"
_SEARCH_RESULTS_SCHEMA = "beam long, recall double, links array<struct<node long, parent long, n_links long>>"


@dataclass(frozen=True)
class SearchConfig:
    """Settings for sharding, indexing and recall audits. ``shard_size`` bounds memory usage per task."""

    shard_size: int = 32_768
    degree: int = 16
    beam: int = 32
    target_recall: float = 0.99
    audit_queries: int = 256


@dataclass(frozen=True)
class EmbeddingDuplicates:
    """Deduplication results. ``vectors`` has ``vec_id``, ``n_links``, ``component_id`` and ``kept`` per input row.

    ``audits`` has the final ``beam`` width and the measured ``recall`` for each shard pair.
    """

    vectors: DataFrame
    audits: DataFrame


def find_similar_embeddings(
    embeddings: DataFrame,
    min_cosine: float = 0.93,
    search: SearchConfig = SearchConfig(),
) -> EmbeddingDuplicates:
    """Match rows with the same ``label`` whose ``embedding`` cosine similarity is at least ``min_cosine``.

    ``n_links`` counts a row's direct matches, ``component_id`` is the smallest ``vec_id`` in its connected component,
    and ``kept`` is true if that is its own id. There are no false positives, but about ``1 - target_recall`` of the
    matches nearest the threshold may be missed.

    Rows never match if their label is null or their vector is null, empty, zero or contains a null or non-finite
    value. Vectors of different lengths never match each other. Duplicate rows match each other and get the same
    result. Null ids sort last when choosing a component id, other columns are ignored, and empty input returns an
    empty result.
    """
    vector = col("embedding").cast("array<double>")
    is_finite = forall(vector, lambda x: x.isNotNull() & (F.abs(x) < math.inf))
    valid = coalesce(
        col("label").isNotNull() & is_finite & exists(vector, lambda x: x != 0),
        lit(False),
    )
    # Adding zero normalizes -0.0 to 0.0, so that equal vectors have the same hash.
    rows = embeddings.filter(valid).select(
        "vec_id", "label", transform(vector, lambda x: x + 0.0).alias("vector")
    )
    distinct = rows.groupBy("label", "vector").agg(
        count("*").alias("copies"), F.min("vec_id").alias("first_id")
    )
    nodes = materialize(
        distinct.withColumns(
            {"node": monotonically_increasing_id(), "dimensions": size("vector")}
        )
    )

    search_pairs = partial(_search_shard_pairs, min_cosine=min_cosine, search=search)
    search_results = materialize(
        map_batches(
            _build_shard_pairs(nodes, search), search_pairs, _SEARCH_RESULTS_SCHEMA
        )
    )
    links = search_results.select(inline("links"))
    link_counts = links.groupBy("node").agg(F.sum("n_links").alias("n_links"))
    linked = nodes.join(link_counts, "node", "left").join(
        find_component_roots(links), "node", "left"
    )
    n_links = coalesce("n_links", lit(0)) + col("copies") - 1
    linked = materialize(
        linked.withColumns({"root": coalesce("root", "node"), "n_links": n_links})
    )
    component_ids = materialize(
        linked.groupBy("root").agg(F.min("first_id").alias("component_id"))
    )

    assignments = lookup_join(linked, component_ids, "root").select(
        "label", "vector", "n_links", "component_id"
    )
    assigned = lookup_join(rows, assignments, ["label", "vector"]).drop(
        "label", "vector"
    )
    invalid = embeddings.filter(~valid).select(
        "vec_id", lit(0).alias("n_links"), col("vec_id").alias("component_id")
    )
    vectors = assigned.unionByName(invalid).withColumn(
        "kept", col("vec_id").eqNullSafe(col("component_id"))
    )
    return EmbeddingDuplicates(vectors, search_results.select("beam", "recall"))


def _build_shard_pairs(nodes: DataFrame, search: SearchConfig) -> DataFrame:
    """Return one row per shard pair in each vector space: the index shard (``host``) and query shard (``guest``)."""
    shard_count = ceil(count("*") / search.shard_size).alias("shards")
    spaces = nodes.groupBy(*_SPACE_KEYS).agg(F.min("node").alias("space"), shard_count)
    spaces, metrics = materialize_with_metrics(
        spaces, shards=F.sum("shards"), pairs=F.sum(col("shards") ** 2)
    )
    sharded = lookup_join(nodes, spaces, _SPACE_KEYS).withColumn(
        "order", xxhash64("vector")
    )
    sharded = sharded.withColumn("shard", pmod("order", "shards")).drop(
        *_SPACE_KEYS, "first_id"
    )
    # Set the partition count explicitly: this stage is CPU-bound, and Spark would coalesce partitions by data size.
    sharded = sharded.repartition(_num_tasks(metrics["shards"]), "space", "shard")
    shards = materialize(
        map_groups(
            sharded,
            ["space", "shard"],
            partial(_index_shard, search=search),
            _SHARDS_SCHEMA,
        )
    )

    shard_cols = ["shard", "nodes", "copies", "vectors"]
    host_id = explode(sequence(lit(0), "shard"))
    guest_id = explode(sequence("shard", col("shards") - 1))
    hosts = shards.select(
        "space", struct(*shard_cols, "graph").alias("host"), guest_id.alias("visitor")
    )
    guests = shards.select(
        "space", struct(*shard_cols).alias("guest"), host_id.alias("visited")
    )
    join_keys = ["space", "visited", "visitor"]
    num_partitions = _num_tasks(metrics["pairs"])
    hosts = hosts.withColumn("visited", col("host.shard")).repartition(
        num_partitions, *join_keys
    )
    guests = guests.withColumn("visitor", col("guest.shard")).repartition(
        num_partitions, *join_keys
    )
    return hosts.join(guests.hint("merge"), join_keys).select("host", "guest")


def _num_tasks(work_units: float | None) -> int:
    """Return two tasks per work unit, capped at ``MAX_SEARCH_TASKS``, so that few units hash to the same task."""
    return min(MAX_SEARCH_TASKS, 2 * int(work_units or 1))


def _index_shard(members: pa.Table, search: SearchConfig) -> pa.Table:
    members = members.sort_by("order")
    vectors = (
        members["vector"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(len(members), -1)
    )
    vectors = _unit(vectors / np.abs(vectors).max(axis=1, keepdims=True))
    return pa.table(
        {
            **{name: members[name][:1] for name in ("space", "shard", "shards")},
            "nodes": [members["node"].to_numpy().tobytes()],
            "copies": [members["copies"].to_numpy().tobytes()],
            "vectors": [vectors.tobytes()],
            "graph": [SmallWorld.build(vectors, search.degree, search.beam).to_bytes()],
        }
    )


def _unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(
        np.linalg.norm(vectors, axis=1, keepdims=True), np.finfo(float).tiny
    )


def _angles(*pairs: np.ndarray) -> np.ndarray:
    return np.arccos(np.clip(cosine_similarities(*pairs), -1, 1))


class _Shard:
    def __init__(self, record: dict):
        self.number = record["shard"]
        self.nodes = np.frombuffer(record["nodes"], np.int64)
        self.copies = np.frombuffer(record["copies"], np.int64)
        self.vectors = np.frombuffer(record["vectors"]).reshape(len(self.nodes), -1)


class _HostShard(_Shard):
    """An indexed shard whose vectors are sorted by anchor node, then by angular distance to that anchor."""

    def __init__(self, record: dict, min_cosine: float):
        super().__init__(record)
        self._graph = SmallWorld.from_bytes(self.vectors, record["graph"])
        self._min_cosine = min_cosine
        anchors = self._graph.anchors
        sort_keys = self._rank(
            anchors,
            _angles(self.vectors, np.arange(len(anchors)), self.vectors, anchors),
        )
        order = np.argsort(sort_keys)
        self._node_vectors = self.vectors
        self._ranks = sort_keys[order]
        self._crowds = lengths_to_offsets(np.bincount(anchors, minlength=len(anchors)))
        self.nodes, self.copies, self.vectors = (
            self.nodes[order],
            self.copies[order],
            self.vectors[order],
        )

    @staticmethod
    def _rank(node: np.ndarray, angle: np.ndarray) -> np.ndarray:
        return 2 * math.pi * node + angle

    def matches(
        self, queries: np.ndarray, beam_width: int
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield batches of ``(query_idx, start, stop)``, where each range of shard vectors is a verified match."""
        for query_idx, node in self._graph.nodes_near(
            queries, self._min_cosine, beam_width
        ):
            start = self._crowds[node]
            stop = self._crowds[node + 1]
            slack = (
                math.acos(self._min_cosine)
                - _angles(queries, query_idx, self._node_vectors, node)
                - _ANGLE_MARGIN
            )
            guaranteed_stop = np.clip(
                np.searchsorted(self._ranks, self._rank(node, slack)), start, stop
            )
            yield query_idx, start, guaranteed_stop
            pair_idx, vector_idx = expand_ranges(guaranteed_stop, stop)
            is_match = (
                cosine_similarities(
                    queries, query_idx[pair_idx], self.vectors, vector_idx
                )
                >= self._min_cosine
            )
            yield query_idx[pair_idx[is_match]], vector_idx[is_match], vector_idx[
                is_match
            ] + 1

    def audit(self, queries: np.ndarray, search: SearchConfig) -> tuple[int, float]:
        """Double the beam width until it reaches the target recall or covers the shard. Return the width and recall.

        Most real queries have no match and would pass trivially. Recall is therefore also measured on synthetic probes,
        made by rotating shard vectors to just within the similarity threshold, and the lower of the two values is used.
        """
        rng = np.random.default_rng(0)
        base_vectors = rng.choice(self.vectors, search.audit_queries)
        noise = rng.standard_normal(base_vectors.shape)
        orthogonal = _unit(
            noise - base_vectors * (noise * base_vectors).sum(axis=1, keepdims=True)
        )
        angle = 0.999 * math.acos(self._min_cosine)
        probes = _unit(math.cos(angle) * base_vectors + math.sin(angle) * orthogonal)
        samples = [rng.choice(queries, search.audit_queries), probes]
        exact_counts = [
            (sample @ self.vectors.T >= self._min_cosine).sum(axis=1)
            for sample in samples
        ]
        beam_width = search.beam
        while True:
            recall = min(
                self._recall(sample, counts, beam_width)
                for sample, counts in zip(samples, exact_counts)
            )
            if recall >= search.target_recall or beam_width >= len(self.vectors):
                return beam_width, recall
            beam_width *= 2

    def _recall(
        self, queries: np.ndarray, exact_counts: np.ndarray, beam_width: int
    ) -> float:
        queries, exact_counts = (
            queries[exact_counts > 0],
            exact_counts[exact_counts > 0],
        )
        match_ranges = self.matches(queries, beam_width)
        found_counts = sum(
            np.bincount(idx, stop - start, len(queries))
            for idx, start, stop in match_ranges
        )
        return (
            float(np.minimum(found_counts / exact_counts, 1).mean())
            if len(queries)
            else 1.0
        )


def _search_shard_pairs(
    batches: Batches, min_cosine: float, search: SearchConfig
) -> Batches:
    for batch in batches:
        for host, guest in zip(*batch.columns):
            yield _search_shard_pair(
                _HostShard(host.as_py(), min_cosine), _Shard(guest.as_py()), search
            )


def _search_shard_pair(
    host: _HostShard, guest: _Shard, search: SearchConfig
) -> pa.RecordBatch:
    same_shard = host.number == guest.number
    copy_offsets = lengths_to_offsets(host.copies)
    guest = host if same_shard else guest
    nodes, query_offset = (
        (host.nodes, 0)
        if same_shard
        else (np.append(host.nodes, guest.nodes), len(host.nodes))
    )
    union_find = UnionFind(len(nodes))
    n_links = np.zeros(len(nodes), np.int64)
    beam_width, recall = host.audit(guest.vectors, search)
    # Use difference arrays so that updating a range only touches its two endpoints.
    count_deltas, chain_deltas = np.zeros((2, len(host.nodes) + 1), np.int64)
    for query_idx, start, stop in host.matches(guest.vectors, beam_width):
        stop = np.minimum(stop, query_idx) if same_shard else stop
        query_idx, start, stop = (
            column[start < stop] for column in (query_idx, start, stop)
        )
        np.add.at(
            n_links, query_offset + query_idx, copy_offsets[stop] - copy_offsets[start]
        )
        union_find.link(query_offset + query_idx, start)
        for deltas, first, amount in (
            (count_deltas, start, guest.copies[query_idx]),
            (chain_deltas, start + 1, 1),
        ):
            np.add.at(deltas, first, amount)
            np.subtract.at(deltas, stop, amount)
    n_links[: len(host.nodes)] += count_deltas.cumsum()[:-1]
    chained_idx = np.flatnonzero(chain_deltas.cumsum())
    union_find.link(chained_idx, chained_idx - 1)
    linked_idx = np.flatnonzero(n_links)
    links = pa.StructArray.from_arrays(
        [
            nodes[linked_idx],
            union_find.smallest(nodes)[linked_idx],
            n_links[linked_idx],
        ],
        ["node", "parent", "n_links"],
    )
    return pa.record_batch(
        {
            "beam": [beam_width],
            "recall": [recall],
            "links": build_list_array(links, [0, len(links)]),
        }
    )
