"""Tests for Golomb coding, the fingerprint exchange and exact deduplication."""

import hashlib
import re

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit, when

from scorepath.llm import exact_dedup, golomb, queries, sql
from scorepath.llm.addresses import StoredRows
from scorepath.llm.exact_dedup import (
    drop_exact_duplicates,
    find_exact_duplicates,
    flag_duplicate_candidates,
)
from tests.llm.corpus import (
    documents,
    select_representatives,
    make_edge_case_rows,
    prose,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, connect

ROWS = [
    *make_edge_case_rows(),
    *enumerate(
        ["a b", "a\tb", "a \r\n b", "a\x0b\x0cb", " a b", "a b ", "A b", "a b", "ab"],
        start=100,
    ),
    *((doc_id, prose(doc_id % 90)) for doc_id in range(200, 320)),
]


def expected_rows() -> list[tuple]:
    texts = [re.sub("[ \t-\r]+", " ", text or "") for _, text in ROWS]
    dedup_results = select_representatives([doc_id for doc_id, _ in ROWS], texts)
    digests = [hashlib.sha256(text.encode()).digest() for text in texts]
    return [
        (row[0], *result, digest)
        for row, result, digest in zip(ROWS, dedup_results, digests)
    ]


@given(st.lists(st.integers(0, 2**62) | st.integers(0, 50)))
def test_golomb_encoding_round_trips(values):
    assert golomb.decode(
        golomb.encode(np.array(sorted(values), np.int64))
    ).tolist() == sorted(values)


def test_golomb_encoded_size_is_close_to_gap_entropy():
    values = np.sort(np.random.default_rng(0).integers(256 * 10_000, size=10_000))
    assert 8 * len(golomb.encode(values)) / len(values) < 9.8


@pytest.mark.parametrize("false_suspects", [1 / 256, 50])
def test_matches_brute_force_at_any_fingerprint_collision_rate(
    spark, without_broadcasts, false_suspects
):
    result_df = find_exact_duplicates(
        with_conflicting_columns(documents(spark, ROWS)), false_suspects
    )
    assert_same_rows(
        result_df.select("doc_id", "keep_id", "group_size", "kept", "digest"),
        expected_rows(),
    )


def test_digest_collisions_do_not_merge_distinct_texts(spark, monkeypatch):
    monkeypatch.setattr(exact_dedup, "_sha256", lambda text: lit(bytes(32)))
    result_df = find_exact_duplicates(documents(spark, ROWS)).select(
        "doc_id", "keep_id", "group_size", "kept"
    )
    assert_same_rows(result_df, [row[:4] for row in expected_rows()])


def test_candidates_include_all_duplicates_and_few_false_positives(spark):
    text = (
        when(col("id") % 3 == 0, "copy")
        .otherwise(col("id").cast("string"))
        .alias("text")
    )
    docs = StoredRows.of(
        spark.range(0, 30_000, numPartitions=5).select(col("id").alias("doc_id"), text)
    )
    counts = dict(
        flag_duplicate_candidates(docs, 1 / 256)
        .filter("suspect")
        .groupBy(col("doc_id") % 3 == 0)
        .count()
        .collect()
    )
    assert counts[True] == 10_000
    assert counts.get(False, 0) < 20_000 / 128


def test_drop_exact_duplicates_keeps_one_full_row_per_text(spark):
    docs_df = with_conflicting_columns(documents(spark, ROWS))
    deduplicated_df = drop_exact_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert deduplicated_df.exceptAll(docs_df).isEmpty()
    assert_same_rows(
        deduplicated_df.select("doc_id"), [row[:1] for row in expected_rows() if row[3]]
    )


def test_query_matches_reference_sql(spark, small_data):
    with connect(small_data) as connection:
        connection.read_parquet(f"{small_data}/documents.parquet").create_view(
            "documents"
        )
        expected = connection.sql(sql.EXACT_DUPLICATE_GROUPS).fetchall()
    assert_same_rows(queries.exact_duplicate_groups(spark, small_data), expected)
