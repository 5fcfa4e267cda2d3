"""Tests that shards balance bytes, tokens and rows, co-locate duplicate groups and number rows contiguously."""

import zlib

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, length, lit, pmod, repeat, when, xxhash64

from scorepath.llm import sharding
from scorepath.llm.sharding import plan_shards
from tests.llm.corpus import documents, make_edge_case_rows, with_conflicting_columns
from tests.support import assert_same_rows


def make_corpus(spark, hot_text: str | None = None, partitions: int = 4):
    """Build a corpus with long-tailed text sizes, uncorrelated token counts and duplicate pairs.

    If given, ``hot_text`` replaces the text in a third of the rows.
    """
    key = col("id") % 5000
    text = concat(
        key.cast("string"),
        repeat(lit("x"), (3000 / (1 + pmod(F.hash(key), 300))).cast("int")),
    )
    if hot_text is not None:
        text = when(col("id") % 3 == 0, hot_text).otherwise(text)
    docs = spark.range(0, 6000, numPartitions=partitions).select(
        col("id").alias("doc_id"), text.alias("text")
    )
    return docs.withColumn("count", pmod(xxhash64("text"), 10) ** 3)


def collect_shard_assignments(docs, num_shards: int):
    assignments = (
        plan_shards(docs, num_shards, col("count"))
        .places.drop("file", "row")
        .toPandas()
    )
    for _, shard in assignments.groupby("shard"):
        assert shard.sort_values("doc_id")["slot"].tolist() == list(range(len(shard)))
    return assignments.sort_values("doc_id", ignore_index=True)


def compute_load_imbalance(loads) -> float:
    return (loads.max() - loads.min()) / loads.mean()


def test_balances_bytes_tokens_and_rows_across_pools_regardless_of_partitioning(
    spark, without_broadcasts, monkeypatch
):
    monkeypatch.setattr(sharding, "POOL_GROUPS_PER_SHARD", 128)
    assignments = collect_shard_assignments(make_corpus(spark), 8)
    shards = assignments.groupby("shard")
    assert (
        len(shards) == 8
        and assignments.groupby("text_crc32")["shard"].nunique().max() == 1
    )
    assert compute_load_imbalance(shards["size"].sum()) < 0.01
    assert (
        compute_load_imbalance(shards["tokens"].sum()) < 0.03
        and compute_load_imbalance(shards.size()) < 0.03
    )
    assert assignments.equals(
        collect_shard_assignments(make_corpus(spark, partitions=1), 8)
    )


@pytest.mark.parametrize("hot_text, hot_shards", [("y" * 60, 3), ("", 1)])
def test_hot_group_is_split_only_if_it_exceeds_shard_size(spark, hot_text, hot_shards):
    assignments = collect_shard_assignments(make_corpus(spark, hot_text), 8)
    shards_per_group = assignments.groupby("text_crc32")["shard"].nunique()
    assert (
        shards_per_group.pop(zlib.crc32(hot_text.encode())) == hot_shards
        and shards_per_group.max() == 1
    )
    assert compute_load_imbalance(assignments.groupby("shard")["size"].sum()) < 0.01


def test_edge_case_rows_are_written_once_with_all_columns(spark, tmp_path):
    docs = with_conflicting_columns(documents(spark, make_edge_case_rows()))
    plan = plan_shards(docs, 3, length("text"))
    texts = [(doc_id, (text or "").encode()) for doc_id, text in make_edge_case_rows()]
    expected = [(doc_id, len(text) + 8, zlib.crc32(text)) for doc_id, text in texts]
    assert_same_rows(plan.places.select("doc_id", "size", "text_crc32"), expected)
    plan.write(f"{tmp_path}/shards")
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/shards").select("record.*"),
        map(tuple, docs.collect()),
    )
