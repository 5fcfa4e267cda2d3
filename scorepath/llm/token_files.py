"""Read and write a corpus as one compressed stream of token ids, ordered by document id.

The stream is split at document boundaries into blocks (see :mod:`scorepath.llm.context_mixing`) that can be decoded
independently. A token directory holds two Parquet tables, so that Spark handles file commits and input splits:

- ``blocks``: each block's partition (``part``), its ``offset`` within it, and its ``doc_ids``, ``lengths`` and ``code``.
- ``parts``: each partition's ``start`` in the stream. It is written last, so a directory without it is incomplete.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, xxhash64

from scorepath.llm.arrays import build_binary_array, lengths_to_offsets
from scorepath.llm.context_mixing import CorruptBlockError, decode_block, encode_block
from scorepath.llm.tokenizing import ID_TYPE, Tokenizer
from scorepath.llm.workers import (
    CHUNK_SIZE,
    Batches,
    iter_chunk_slices,
    map_batches,
    sanitize_text,
)
from scorepath.operators.joins import lookup_join

BLOCK_IDS = 1 << 21

_BLOCKS_SCHEMA = "part long, offset long, size long, doc_ids array<long>, lengths array<long>, code binary"
_PARTITIONS_SCHEMA = "part long, start long"
_DOCUMENTS_SCHEMA = "doc_id long, start long, n_tokens long, ids binary"
# Blocks are already compressed. Limit each row group to a few of them to keep reader memory low.
_WRITER_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary": "false",
    "parquet.block.size": str(16 << 20),
    "parquet.page.size.row.check.min": "1",
}


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer: Tokenizer,
    end_id: int,
    block_ids: int = BLOCK_IDS,
) -> None:
    """Tokenize each ``text``, append ``end_id`` and write a new token directory.

    A block is flushed once it has at least ``block_ids`` tokens, and a document is never split, however long. A null or
    empty text produces only ``end_id``. Every row is written, ordered by ``doc_id`` with nulls last and ties broken by
    text hash. Other columns are ignored, and empty input gives a directory that reads as empty.
    """
    spark = docs.sparkSession
    sort_keys = [asc_nulls_last("doc_id"), "tie"]
    texts_df = docs.select(
        col("doc_id").cast("long"), "text", xxhash64("text").alias("tie")
    )
    sorted_df = texts_df.orderBy(*sort_keys).select(
        "doc_id", sanitize_text("text").alias("text")
    )
    encode = partial(
        _encode_partition, tokenizer=tokenizer, end_id=end_id, block_ids=block_ids
    )
    map_batches(sorted_df, encode, _BLOCKS_SCHEMA).write.options(
        **_WRITER_OPTIONS
    ).parquet(f"{path}/blocks")

    # This collects only one token count per output file to the driver.
    sizes = (
        _read_blocks(spark, path)
        .groupBy("part")
        .agg(F.sum("size").alias("size"))
        .toArrow()
        .sort_by("part")
    )
    offsets = pa.table(
        {
            "part": sizes["part"],
            "start": pc.subtract(pc.cumulative_sum(sizes["size"]), sizes["size"]),
        }
    )
    spark.createDataFrame(offsets, _PARTITIONS_SCHEMA).coalesce(1).write.parquet(
        f"{path}/parts"
    )


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read each document's ``doc_id``, ``start`` in the stream, ``n_tokens`` and packed ``ids``, including the end id.

    A corrupt block fails the job.
    """
    blocks_df = lookup_join(
        _read_blocks(spark, path),
        spark.read.schema(_PARTITIONS_SCHEMA).parquet(f"{path}/parts"),
        "part",
    )
    with_start_df = blocks_df.select(
        (col("start") + col("offset")).alias("start"), "doc_ids", "lengths", "code"
    )
    return map_batches(with_start_df, _decode_blocks, _DOCUMENTS_SCHEMA)


def _read_blocks(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(_BLOCKS_SCHEMA).parquet(f"{path}/blocks")


def _encode_partition(
    batches: Batches, tokenizer: Tokenizer, end_id: int, block_ids: int
) -> Batches:
    partition_id = TaskContext.get().partitionId()
    offset = 0
    for block in _tokenize_into_blocks(batches, tokenizer, end_id, block_ids):
        doc_ids, lengths, token_ids = zip(*block)
        token_ids = np.concatenate(token_ids)
        yield pa.record_batch(
            {
                "part": [partition_id],
                "offset": [offset],
                "size": [len(token_ids)],
                "doc_ids": pa.array(
                    [pa.concat_arrays(doc_ids).to_pylist()], pa.list_(pa.int64())
                ),
                "lengths": [np.concatenate(lengths)],
                "code": [encode_block(token_ids)],
            }
        )
        offset += len(token_ids)


def _tokenize_into_blocks(
    batches: Batches, tokenizer: Tokenizer, end_id: int, block_ids: int
) -> Iterator[list[tuple]]:
    block, num_tokens = [], 0
    for batch in batches:
        for chunk in iter_chunk_slices(batch["text"], min(CHUNK_SIZE, 2 * block_ids)):
            token_ids, offsets = tokenizer.encode_flat(batch["text"][chunk], end_id)
            block.append((batch["doc_id"][chunk], np.diff(offsets), token_ids))
            num_tokens += len(token_ids)
            if num_tokens >= block_ids:
                yield block
                block, num_tokens = [], 0
    if block:
        yield block


def _decode_blocks(batches: Batches) -> Batches:
    for batch in batches:
        for start, doc_ids, lengths, encoded_block in zip(*batch.columns):
            token_ids = decode_block(encoded_block.as_py())
            offsets = lengths_to_offsets(lengths.values.to_numpy())
            if offsets[-1] != len(token_ids):
                raise CorruptBlockError(
                    "The lengths of a token block's documents do not add up to its ids."
                )
            yield pa.record_batch(
                {
                    "doc_id": doc_ids.values,
                    "start": start.as_py() + offsets[:-1],
                    "n_tokens": lengths.values,
                    "ids": build_binary_array(
                        token_ids, offsets * ID_TYPE.itemsize
                    ).cast(pa.binary()),
                }
            )
