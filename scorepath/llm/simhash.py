"""Near-duplicate detection with SimHash, using vantage-point trees to find every pair of similar fingerprints.

A tree built on a sample partitions the distinct fingerprints into shards. Each fingerprint is indexed in one shard and
sent as a query to the shards whose boundary its search radius overlaps. Within a shard, a second tree prunes the search
to the few leaves that can contain a match. This runs once for each half of the bits. The sample only affects shard
balance: no pair is missed.
"""

import math
from functools import partial
from itertools import groupby, islice, repeat
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, lit, pmod, xxhash64
from xxhash import xxh64_intdigest

from scorepath.llm.addresses import StoredRows
from scorepath.llm.arrays import coalesce_batches
from scorepath.llm.groups import (
    LINKS_SCHEMA,
    UnionFind,
    mark_canonical_rows,
    find_component_roots,
)
from scorepath.llm.vantage import VantageTree, get_hamming_bounds, hamming_distance
from scorepath.llm.workers import Batches, map_batches, map_values
from scorepath.operators.joins import lookup_join
from scorepath.plans.lineage import materialize, materialize_with_metrics
from scorepath.plans.sizing import estimate_num_partitions, repartition_small_scan

HASH_SEED = 42
SHINGLES_PER_VOTE = 1 << 15
SAMPLES_PER_SHARD = 64
LEAF_SIZE = 128
FINGERPRINTS_PER_STEP = 1 << 20
QUERIES_PER_LEAF_SCAN = 1 << 10

_SHARD_MESSAGES_SCHEMA = "half long, shard long, visiting boolean, fingerprints binary"


def simhash(text: Column | str, shingle_words: int = 3) -> Column:
    """Compute a 64-bit fingerprint: the bits set in over half of a text's :func:`shingle_hashes`, or 0 if no words."""

    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        fingerprints = [
            _majority_bits(shingle_hashes(text, shingle_words))
            for text in texts.to_pylist()
        ]
        return pa.array(np.frombuffer(b"".join(fingerprints), "<i8"))

    return map_values(
        compute_fingerprints, coalesce(text, lit("")).cast("binary"), "long"
    )


def shingle_hashes(text: bytes, shingle_words: int) -> np.ndarray:
    """Return the XXH64 hash of each word shingle, including repeats. A text with too few words is a single shingle.

    Words are split on ASCII whitespace and joined with one space, and only A to Z are lowercased.
    """
    words = text.lower().split()
    shingles = zip(
        *(
            islice(words, offset, None)
            for offset in range(min(shingle_words, len(words)))
        )
    )
    return np.fromiter(
        map(xxh64_intdigest, map(b" ".join, shingles), repeat(HASH_SEED)), "<u8"
    )


def find_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint``, ``keep_id``, ``group_size`` and ``kept`` for each row of ``docs``.

    Documents are linked if their fingerprints differ in at most ``max_distance`` bits, and each connected component is
    a group. Null, empty and blank texts have fingerprint 0, which is matched like any other. Exactly one row per group
    is kept, even with duplicate rows: the one with the smallest ``doc_id``, nulls last. Other columns are ignored, and
    empty input gives an empty result.
    """
    return _mark_duplicates(
        StoredRows.of(docs.select("doc_id", "text")), shingle_words, max_distance
    ).drop("file", "row")


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Return the rows that :func:`find_near_duplicates` keeps, with all columns unchanged."""
    stored_rows = StoredRows.of(docs)
    return stored_rows.pick(
        _mark_duplicates(stored_rows, shingle_words, max_distance).filter("kept")
    ).select("record.*")


def link_similar_fingerprints(
    fingerprints: DataFrame, max_distance: int, shards: int | None = None
) -> DataFrame:
    """Return edges (``node``, ``parent``) that span the connected components of similar ``fingerprint`` values.

    Fingerprints are deduplicated, and each task reduces its matches to star graphs, so a group is never expanded into
    all of its pairs. By default, ``shards`` is large enough to bound the data per task.
    """
    distinct_df, metrics = materialize_with_metrics(
        fingerprints.select("fingerprint").distinct()
    )
    shards = shards or estimate_num_partitions(
        distinct_df.sparkSession, metrics["rows"]
    )
    sample_size = shards * SAMPLES_PER_SHARD
    stride = max(1, math.ceil(metrics["rows"] / sample_size))
    sample = (
        distinct_df.filter(pmod(xxhash64("fingerprint"), lit(stride)) == 0)
        .limit(2 * sample_size)
        .toArrow()
    )
    sample = np.sort(sample["fingerprint"].to_numpy()).view(np.uint64)
    routers = [
        VantageTree(sample, SAMPLES_PER_SHARD, bounds)
        for bounds in get_hamming_bounds(max_distance)
    ]

    messages_df = map_batches(
        distinct_df,
        partial(_route_fingerprints, routers=routers),
        _SHARD_MESSAGES_SCHEMA,
    )
    num_tasks = sum(len(router.members) for router in routers)
    shuffled_df = messages_df.repartition(
        num_tasks, "half", "shard"
    ).sortWithinPartitions("half", "shard", "visiting")
    return map_batches(
        shuffled_df, partial(_search_shards, distance=max_distance), LINKS_SCHEMA
    )


def _mark_duplicates(
    docs: StoredRows, shingle_words: int, max_distance: int
) -> DataFrame:
    texts_df = repartition_small_scan(docs.select("doc_id", "text"))
    hashed_df = materialize(
        texts_df.select(
            "row", "file", "doc_id", simhash("text", shingle_words).alias("fingerprint")
        )
    )
    roots_df = find_component_roots(
        link_similar_fingerprints(hashed_df, max_distance)
    ).withColumnRenamed("node", "fingerprint")
    joined_df = lookup_join(hashed_df, roots_df, "fingerprint", "left").withColumn(
        "root", coalesce("root", "fingerprint")
    )
    marked_df = mark_canonical_rows(materialize(joined_df), ["root"])
    return marked_df.select(
        "file", "row", "doc_id", "fingerprint", "keep_id", "group_size", "kept"
    )


def _majority_bits(hashes: np.ndarray) -> bytes:
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), SHINGLES_PER_VOTE):
        bits = np.unpackbits(hashes[start : start + SHINGLES_PER_VOTE].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return np.packbits(2 * bit_counts > len(hashes)).tobytes()


def _route_fingerprints(batches: Batches, routers: list[VantageTree]) -> Batches:
    """Route each fingerprint to its primary shard and, as a query, to the lower-numbered shards it overlaps.

    Two similar fingerprints overlap each other's shards, so querying in one direction is enough.
    """
    for batch in coalesce_batches(batches, FINGERPRINTS_PER_STEP):
        points = batch["fingerprint"].to_numpy().view(np.uint64)
        primary_shards = np.empty(len(points), np.int64)
        for half, router in enumerate(routers):
            for shard, local_indices in router.reach(points, overlap=False):
                primary_shards[local_indices] = shard
                yield _build_shard_message(half, shard, False, points[local_indices])
            for shard, overlap_indices in router.reach(points):
                if len(
                    remote_indices := overlap_indices[
                        primary_shards[overlap_indices] > shard
                    ]
                ):
                    yield _build_shard_message(
                        half, shard, True, points[remote_indices]
                    )


def _build_shard_message(
    half: int, shard: int, is_remote: bool, points: np.ndarray
) -> pa.RecordBatch:
    packed = points.astype("<u8").tobytes()
    return pa.record_batch(
        {
            "half": [half],
            "shard": [shard],
            "visiting": [is_remote],
            "fingerprints": [packed],
        }
    )


def _search_shards(batches: Batches, distance: int) -> Batches:
    """Find the matching fingerprints in each shard.

    A shard's local fingerprints arrive first and stay in memory. Queries from other shards are streamed in batches.
    """
    messages = (message for batch in batches for message in batch.to_pylist())
    for (half, _, is_remote), group in groupby(
        messages, itemgetter("half", "shard", "visiting")
    ):
        point_batches = (
            pa.record_batch({"point": np.frombuffer(message["fingerprints"], "<u8")})
            for message in group
        )
        if not is_remote:
            local_points = np.sort(
                pa.concat_batches(list(point_batches))["point"].to_numpy()
            )
            tree = VantageTree(
                local_points, LEAF_SIZE, get_hamming_bounds(distance)[half]
            )
            yield _match_fingerprints(tree, local_points, local_points[:0], distance)
        else:
            for remote_batch in coalesce_batches(point_batches, FINGERPRINTS_PER_STEP):
                yield _match_fingerprints(
                    tree, local_points, remote_batch["point"].to_numpy(), distance
                )


def _match_fingerprints(
    tree: VantageTree,
    local_points: np.ndarray,
    remote_points: np.ndarray,
    distance: int,
) -> pa.RecordBatch:
    """Link remote fingerprints to similar local ones, or local ones to each other if ``remote_points`` is empty."""
    queries, query_offset = (
        (remote_points, len(local_points)) if len(remote_points) else (local_points, 0)
    )
    union_find = UnionFind(len(local_points) + len(remote_points))
    for leaf, query_indices in tree.reach(queries):
        members = tree.members[leaf]
        for start in range(0, len(query_indices), QUERIES_PER_LEAF_SCAN):
            chunk_indices = query_indices[start : start + QUERIES_PER_LEAF_SCAN]
            matches = np.flatnonzero(
                hamming_distance(queries[chunk_indices, None], local_points[members])
                <= distance
            )
            union_find.link(
                query_offset + chunk_indices[matches // len(members)],
                members[matches % len(members)],
            )
    return union_find.stars(
        np.concatenate([local_points, remote_points]).view(np.int64)
    )
