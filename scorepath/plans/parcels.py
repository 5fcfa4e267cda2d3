"""Compressed shuffles for low-entropy data with few repeated sequences, which Spark's default codec handles poorly."""

import pickle
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, inline, spark_partition_id
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import ArrayType

# Each key's payloads are split into this many buckets, and each bucket is decompressed into one array.
LOTS = 16


def repartition_compressed(df: DataFrame, key: str) -> DataFrame:
    """Repartition ``df`` by a low-cardinality ``key`` of type long, shuffling rows as Zstandard-compressed payloads."""
    rows_type = ArrayType(df.drop(key).schema.toNullable())
    arrow_rows_type = to_arrow_type(rows_type)

    def compress_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            keys, *columns = (column.to_pylist() for column in batch.columns)
            payloads = []
            for key_value, group in groupby(zip(keys, zip(*columns)), itemgetter(0)):
                pickled = pickle.dumps([row for _, row in group])
                payloads.append(
                    {
                        key: key_value,
                        "size": len(pickled),
                        "parcel": pa.compress(pickled, "zstd", asbytes=True),
                    }
                )
            yield pa.RecordBatch.from_pylist(payloads)

    # Use an aggregate UDF because Spark loses the output partitioning after any other kind of Python function.
    @arrow_udf(rows_type)
    def decompress_payloads(payloads: pa.Array, sizes: pa.Array) -> pa.Scalar:
        buffers = (
            pa.decompress(payload, size, "zstd")
            for payload, size in zip(payloads.to_pylist(), sizes.to_pylist())
        )
        return pa.scalar(
            [row for pickled in buffers for row in pickle.loads(pickled)],
            arrow_rows_type,
        )

    sorted_df = df.select(key, *rows_type.elementType.names).sortWithinPartitions(key)
    compressed_df = sorted_df.mapInArrow(
        compress_batches, f"{key} long, size long, parcel binary"
    )
    shuffled_df = compressed_df.withColumn(
        "lot", spark_partition_id() % LOTS
    ).repartition(key)
    return (
        shuffled_df.groupBy(key, "lot")
        .agg(decompress_payloads("parcel", "size").alias("rows"))
        .select(key, inline("rows"))
    )
