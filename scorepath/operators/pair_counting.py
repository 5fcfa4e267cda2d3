"""Executor-side code for :mod:`scorepath.operators.cooccurrence`: computes one row block of the item-item matrix."""

import sys

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

# Pickle this module's functions by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def count_block_pairs(
    block_id: int,
    num_blocks: int,
    baskets: pa.Table,
    weights: pa.Table,
    k: int,
    min_shared: int,
    tolerance: float,
) -> pa.Table:
    """Count the baskets ``shared`` by each ``item`` in a block and each ``other`` item, both identified by code.

    A code is twice the item's index, plus one if it is popular. Each row of ``weights`` applies from its ``code`` up to
    the next row's. A block with a negative id pairs popular items for a subset of users and returns all partial counts.
    Other blocks have complete counts and return only top-``k`` candidates for their own and co-occurring popular items.
    """
    baskets = baskets.sort_by("user")
    entries = pc.list_flatten(baskets["code"]).combine_chunks()
    unique_codes = pc.unique(entries).sort()
    codes = unique_codes.to_numpy()
    item_indices = pc.index_in(entries, unique_codes).to_numpy().astype(np.int64)
    is_popular = codes % 2 == 1
    in_block = (
        is_popular
        if block_id < 0
        else ~is_popular & (codes // 2 % num_blocks == block_id)
    )

    lengths = pc.list_value_length(baskets["code"]).to_numpy()
    # Unsplit baskets have a null user and sort last. Assign each a unique owner id.
    null_offsets = np.cumsum(baskets["user"].is_null().to_numpy())
    owners = np.repeat(
        pc.rank(baskets["user"], tiebreaker="dense").to_numpy().astype(np.int64)
        + null_offsets,
        lengths,
    )
    copies = np.repeat(baskets["copies"].to_numpy(), lengths)
    item, other, shared = _count_pairs(
        item_indices, owners, copies, np.flatnonzero(in_block[item_indices]), len(codes)
    )
    if block_id >= 0:
        pairs = np.array([item, other, shared])
        item, other, shared = np.hstack([pairs, pairs[:, is_popular[other]][[1, 0, 2]]])
        total_shared = shared.copy()
        if "mask" in baskets.column_names:
            masks = (
                pc.list_flatten(baskets["mask"], recursive=True)
                .to_numpy()
                .reshape(len(item_indices), -1)
            )
            for word in masks[pc.index_in(unique_codes, entries).to_numpy()].T:
                total_shared += np.bitwise_count(
                    (word[item] & word[other]).view(np.uint64)
                )
        weight = weights["weight"].to_numpy()[
            np.searchsorted(weights["code"].to_numpy(), codes, "right") - 1
        ]
        eligible = np.flatnonzero(total_shared >= min_shared)
        score = total_shared[eligible] / np.sqrt(weight[other[eligible]])
        selected = eligible[
            _select_candidate_indices(
                item[eligible], total_shared[eligible], score, k, tolerance
            )
        ]
        item = item[selected]
        other = other[selected]
        shared = shared[selected]
    return pa.table(
        {
            "item": codes[item],
            "other": codes[other],
            "shared": np.ascontiguousarray(shared),
        }
    )


def _count_pairs(
    items: np.ndarray,
    owners: np.ndarray,
    copies: np.ndarray,
    left_indices: np.ndarray,
    num_items: int,
) -> tuple[np.ndarray, ...]:
    """Pair each entry at ``left_indices`` with all entries of the same owner, and return counts sorted by pair."""
    sizes = np.bincount(owners)
    lengths = sizes[owners[left_indices]]
    end_offsets = np.cumsum(sizes)[owners[left_indices]]
    right_indices = np.arange(lengths.sum()) + np.repeat(
        end_offsets - np.cumsum(lengths), lengths
    )
    pairs, inverse = np.unique(
        np.repeat(items[left_indices] * num_items, lengths) + items[right_indices],
        return_inverse=True,
    )
    return *np.divmod(pairs, num_items), np.bincount(
        inverse, np.repeat(copies[left_indices], lengths)
    ).astype(np.int64)


def _select_candidate_indices(
    item: np.ndarray, shared: np.ndarray, score: np.ndarray, k: int, tolerance: float
) -> np.ndarray:
    """Return the indices of each item's top ``k`` pairs and near ties, keeping at most ``k`` per exact tie."""
    order = np.lexsort((shared, -score, item))
    item = item[order]
    shared = shared[order]
    score = score[order]
    sizes = np.bincount(item)
    cutoff_index = (np.cumsum(sizes) - sizes + np.minimum(sizes, k) - 1)[item]
    index = np.arange(len(item))
    is_run_start = (
        (item != np.roll(item, 1))
        | (shared != np.roll(shared, 1))
        | (score != np.roll(score, 1))
    )
    run_offset = index - np.maximum.accumulate(index * is_run_start)
    return order[(score >= score[cutoff_index] - tolerance) & (run_offset < k)]
