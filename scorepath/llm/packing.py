"""Sequence packing for training examples, using vector bin packing.

Each sequence has simultaneous limits on tokens, segments and loss tokens. It is filled greedily: among the pieces that
fit, the one whose demand has the highest dot product with the residual capacity is added next (Panigrahy et al.,
2011). Pieces are shuffled into equal-sized pools, and each pool is packed independently.

An *example* has a ``doc_id``, packed ``ids`` and ``prompt_tokens``, the number of leading ids excluded from the loss.
"""

import math
from dataclasses import astuple, dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_repeat,
    bit_count,
    col,
    collect_list,
    concat,
    explode,
    flatten,
    greatest,
    least,
    lit,
    octet_length,
    sequence,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from scorepath.llm.addresses import StoredRows
from scorepath.llm.arrays import flatten_binary_array, build_list_array
from scorepath.llm.tokenizing import ID_TYPE, Tokenizer
from scorepath.llm.workers import map_groups, map_values
from scorepath.operators.ranking import with_position
from scorepath.plans.sizing import repartition_small_scan

POOL_PIECES = 2048
# The plain dot product favours large pieces, which works best when one constraint is binding. Damping by size favours
# pieces whose proportions match the residual capacity, which works best when several are. Each pool is packed with
# both settings, and the result with fewer sequences is used.
SIZE_DAMPINGS = (0.0, 0.8)


@dataclass(frozen=True)
class SequenceLimits:
    """Capacity limits for a single training sequence."""

    tokens: int = 4096
    segments: int = 128
    loss_tokens: int = 4096

    def __post_init__(self):
        if min(astuple(self)) < 1:
            raise ValueError(f"Every limit must be at least 1: {self}")


def document_examples(docs: DataFrame, tokenizer: Tokenizer, end_id: int) -> DataFrame:
    """Tokenize each ``text`` and append ``end_id``, with loss on all tokens. Null or empty text gives only that id."""
    ids = tokenizer.packed_ids("text", end_id).alias("ids")
    return repartition_small_scan(docs.select("doc_id", "text")).select(
        "doc_id", ids, lit(0).alias("prompt_tokens")
    )


def instruction_examples(
    pairs: DataFrame, tokenizer: Tokenizer, end_id: int
) -> DataFrame:
    """Tokenize each ``prompt`` (excluded from the loss) and ``response``, then append ``end_id``. Nulls count as empty."""
    texts = repartition_small_scan(pairs.select("doc_id", "prompt", "response"))
    encoded = {
        "prompt": tokenizer.packed_ids("prompt"),
        "response": tokenizer.packed_ids("response", end_id),
    }
    ids = concat("prompt", "response").alias("ids")
    return texts.withColumns(encoded).select(
        "doc_id", ids, _token_count("prompt").alias("prompt_tokens")
    )


def split_into_pieces(examples: DataFrame, limits: SequenceLimits) -> DataFrame:
    """Split examples into pieces that each fit in a sequence.

    Returns ``doc_id``, ``doc_tokens`` and each piece's ``start``, ``length``, ``loss_tokens`` and ``ids``. Examples
    that already fit are not split; the rest are split into the longest pieces guaranteed to fit. Null or empty ids
    produce no rows, null ``prompt_tokens`` is treated as 0, and other columns are ignored.
    """
    doc_tokens = col("doc_tokens")
    start = col("start")
    length = col("length")
    prompt_tokens = greatest("prompt_tokens", lit(0))
    safe_length = min(limits.tokens, limits.loss_tokens)
    stride = when(
        doc_tokens - prompt_tokens <= limits.loss_tokens, limits.tokens
    ).otherwise(safe_length)
    with_counts = examples.select(
        "doc_id", "ids", "prompt_tokens", _token_count("ids").alias("doc_tokens")
    )
    exploded = with_counts.withColumn(
        "start", explode(when(doc_tokens > 0, sequence(lit(0), doc_tokens - 1, stride)))
    )
    return exploded.withColumn("length", least(stride, doc_tokens - start)).select(
        "doc_id",
        "doc_tokens",
        "start",
        "length",
        greatest(least(length, start + length - prompt_tokens), lit(0)).alias(
            "loss_tokens"
        ),
        col("ids")
        .substr(start * ID_TYPE.itemsize + 1, length * ID_TYPE.itemsize)
        .alias("ids"),
    )


def pack_pieces(
    pieces: DataFrame, limits: SequenceLimits, pool_pieces: int = POOL_PIECES
) -> DataFrame:
    """Add or replace the ``sequence_id`` and in-sequence ``offset`` of each piece from :func:`split_into_pieces`.

    Bin packing uses only the piece sizes; the other columns are joined back afterwards. Sequence ids are unique but
    not consecutive. Duplicate rows and null ids are packed like any others, and empty input gives an empty result.
    Ties are broken by a hash of ``doc_id`` and ``start``, so the result does not depend on partitioning.
    """
    stored = StoredRows.of(pieces)
    sizes = stored.select(
        "length", "loss_tokens", xxhash64("doc_id", "start").alias("lot")
    )
    shuffled = with_position(sizes, ["lot", "length", "loss_tokens", "file", "row"])
    num_pools = max(1, math.ceil(stored.table.count() / pool_pieces))
    pack_fn = partial(_pack_pool, limits=limits, pools=num_pools)
    pooled = shuffled.withColumn("pool", col("position") % num_pools)
    assignments = map_groups(
        pooled, ["pool"], pack_fn, "file long, row long, sequence_id long, offset long"
    )
    record = (
        col("record")
        .withField("sequence_id", col("sequence_id"))
        .withField("offset", col("offset"))
    )
    return (
        stored.records()
        .join(assignments, ["file", "row"])
        .select(record.alias("record"))
        .select("record.*")
    )


def assemble_sequences(
    packed_pieces: DataFrame, limits: SequenceLimits, pad_id: int
) -> DataFrame:
    """Assemble the output of :func:`pack_pieces` into one row per sequence.

    Returns ``sequence_id``, ``input_ids``, ``segment_ids`` and ``loss_mask``. Segment ids start at 1; padding has
    segment id 0 and is excluded from the loss. A sequence is padded to the token limit unless its length is a power
    of two.
    """
    pieces = sort_array(
        collect_list(struct("offset", "length", "loss_tokens", "ids"))
    ).alias("pieces")
    sequences = packed_pieces.groupBy("sequence_id").agg(
        pieces, F.sum("length").alias("length")
    )
    pad_length = when(bit_count("length") == 1, 0).otherwise(
        limits.tokens - col("length")
    )
    packed_ids = aggregate(
        "pieces", lit(b""), lambda acc, piece: concat(acc, piece.ids)
    )
    segment_ids = transform(
        "pieces", lambda piece, index: _repeat(index + 1, piece.length)
    )
    loss_masks = transform("pieces", _loss_mask)
    return sequences.select(
        "sequence_id",
        concat(
            map_values(_unpack_ids, packed_ids, "array<int>"),
            _repeat(pad_id, pad_length),
        ).alias("input_ids"),
        concat(flatten(segment_ids), _repeat(0, pad_length)).alias("segment_ids"),
        concat(flatten(loss_masks), _repeat(False, pad_length)).alias("loss_mask"),
    )


def _token_count(packed: str) -> Column:
    return (octet_length(packed) / ID_TYPE.itemsize).cast("long")


def _repeat(value, count: Column) -> Column:
    return array_repeat(lit(value), count.cast("int"))


def _loss_mask(piece: Column) -> Column:
    return concat(
        _repeat(False, piece.length - piece.loss_tokens),
        _repeat(True, piece.loss_tokens),
    )


def _unpack_ids(packed: pa.Array) -> pa.ListArray:
    data, offsets = flatten_binary_array(packed)
    return build_list_array(
        data.view(ID_TYPE).astype(np.int32), offsets // ID_TYPE.itemsize
    )


def _pack_pool(pieces: pa.Table, limits: SequenceLimits, pools: int) -> pa.Table:
    pieces = pieces.sort_by("position")
    capacity = np.array(astuple(limits))
    demands = np.array(
        [
            pieces["length"].to_numpy(),
            np.ones(len(pieces), np.int64),
            pieces["loss_tokens"].to_numpy(),
        ]
    )
    if not (demands.T <= capacity).all():
        raise ValueError(f"A piece does not fit into an empty sequence of {limits}.")
    local_ids, offsets = min(
        (_bin_pack(demands, capacity, damping) for damping in SIZE_DAMPINGS),
        key=lambda p: p[0].max(),
    )
    sequence_ids = local_ids * pools + pieces["pool"][0].as_py()
    return pa.table(
        {
            "file": pieces["file"],
            "row": pieces["row"],
            "sequence_id": sequence_ids,
            "offset": offsets,
        }
    )


def _bin_pack(demands: np.ndarray, capacity: np.ndarray, damping: float) -> np.ndarray:
    """Return each piece's sequence index and offset. Scoring normalises both demand and residual by ``capacity``."""
    normalised_demands = demands / capacity[:, None]
    initial_weights = normalised_demands / capacity[:, None]
    damped_weights = (
        initial_weights / np.linalg.norm(normalised_demands, axis=0) ** damping
    )
    assignments = np.zeros((2, demands.shape[1]), np.int64)
    unassigned = np.ones(demands.shape[1], bool)
    sequence_id = -1
    residual = np.zeros_like(capacity)
    for _ in unassigned:
        fits = unassigned & (demands <= residual[:, None]).all(axis=0)
        weights = damped_weights
        if not fits.any():
            fits = unassigned
            weights = initial_weights
            sequence_id = sequence_id + 1
            residual = capacity
        piece = np.where(fits, residual @ weights, -1).argmax()
        assignments[:, piece], unassigned[piece] = (
            sequence_id,
            capacity[0] - residual[0],
        ), False
        residual = residual - demands[:, piece]
    return assignments
