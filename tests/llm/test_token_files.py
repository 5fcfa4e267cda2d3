"""Tests for per-word tokenization, the block codec and token file storage."""

import json
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException

from scorepath.llm import queries
from scorepath.llm.context_mixing import CorruptBlockError, decode_block, encode_block
from scorepath.llm.queries import BYTE_VOCABULARY, WORD_VOCABULARY
from scorepath.llm.token_files import read_token_files, write_token_files
from scorepath.llm.tokenizing import Tokenizer
from scorepath.llm.word_memo import TOKEN_IDS_TYPE, CachedWordEncoder
from scorepath.plans.settings import scoped_settings
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    encode_with_reference_tokenizer,
    make_edge_case_rows,
    prose,
    get_tokenizer_path,
    with_conflicting_columns,
)
from tests.support import assert_same_rows

FRAGMENTS = [
    *" \n\t\r.,'\"-(1aZéßΣ×\xa0\x85\u0301\u3000字",
    "'s",
    "'LL",
    "word",
    "<|endoftext|>",
    "<|",
]
TRICKY_TEXTS = st.lists(
    st.sampled_from(FRAGMENTS) | st.characters(max_codepoint=0x600), max_size=30
).map("".join)


@pytest.mark.parametrize("name", [BYTE_VOCABULARY, WORD_VOCABULARY])
def test_per_word_tokenization_matches_full_text_tokenization(name):
    tokenizer = Tokenizer.load(get_tokenizer_path(name))
    reference = tokenizers.Tokenizer.from_file(str(get_tokenizer_path(name)))

    @settings(deadline=None, max_examples=300)
    @given(st.lists(TRICKY_TEXTS | st.sampled_from(EDGE_CASE_TEXTS[1:]), min_size=1))
    def assert_matches_reference(texts):
        expected = [
            reference.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert tokenizer.encode(pa.array(texts)).to_pylist() == expected

    assert_matches_reference()
    codepoint_texts = [f"x{chr(code)} {chr(code)}{chr(code)}y" for code in range(0x600)]
    assert tokenizer.encode(
        pa.array(codepoint_texts)
    ).to_pylist() == encode_with_reference_tokenizer(name, codepoint_texts)


def test_context_dependent_tokenizer_falls_back_to_full_text():
    definition = json.loads(get_tokenizer_path(BYTE_VOCABULARY).read_text())
    definition["pre_tokenizer"]["add_prefix_space"] = True
    text = "one, two.\nthree"
    expected = tokenizers.Tokenizer.from_str(json.dumps(definition)).encode(text).ids
    assert Tokenizer(json.dumps(definition)).encode(pa.array([text])).to_pylist() == [
        expected
    ]


def test_word_cache_handles_collisions_and_oversized_words():
    encoder = CachedWordEncoder(
        lambda data: data[1:] == ord(" "),
        lambda words: pa.array(map(list, words.to_pylist()), TOKEN_IDS_TYPE),
        512,
    )
    for text in [*map(prose, range(5)), "a a\0 a\0\0", f" {'x' * 30}y {'x' * 30}z"] * 2:
        assert encoder.encode(pa.array([text, ""])).to_pylist() == [
            list(text.encode()),
            [],
        ]


@settings(deadline=None, max_examples=40)
@given(
    st.lists(st.integers(0, 2**32 - 1) | st.integers(0, 3), min_size=1),
    st.integers(1, 60),
)
def test_block_codec_round_trips_arbitrary_ids(ids, repeats):
    assert decode_block(encode_block(np.array(ids * repeats))).tolist() == ids * repeats


@pytest.mark.parametrize(
    "order, bits_per_id", [(None, 12.7), (0, 2.4), (1, 2.2), (2, 2.6)]
)
def test_compression_exploits_each_context_order(order, bits_per_id):
    rng = np.random.default_rng(0)
    ids = (
        rng.geometric(0.5, 200_000)
        if order == 0
        else rng.integers(4096 if order is None else 64, size=200_000)
    )
    if order:
        for index in np.flatnonzero(rng.random(len(ids)) < 0.9):
            ids[index] = (ids[index - 1] + (order - 1) * ids[index - 2] + 1) % 64
    block = encode_block(ids)
    assert np.array_equal(decode_block(block), ids)
    assert 8 * len(block) / len(ids) < bits_per_id


def test_detects_block_corruption_at_any_offset():
    block = encode_block(np.arange(700) % 9)
    # Deliberately corrupt the block at each offset, once by flipping a bit and once by truncating it.
    for offset in range(len(block)):
        for corrupted in (
            block[:offset] + bytes([block[offset] ^ 4]) + block[offset + 1 :],
            block[:offset],
        ):
            with pytest.raises(CorruptBlockError):
                decode_block(corrupted)


def test_edge_case_rows_round_trip_in_order_across_blocks_and_partitions(
    spark, tmp_path
):
    rows = [
        *make_edge_case_rows(),
        *((doc_id, prose(doc_id)) for doc_id in range(300, 100, -1)),
    ]
    docs = with_conflicting_columns(documents(spark, rows))
    tokenizer = Tokenizer.load(get_tokenizer_path(BYTE_VOCABULARY))
    with scoped_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}
    ):
        write_token_files(
            docs, f"{tmp_path}/tokens", tokenizer, end_id=2, block_ids=2000
        )
    stored = read_token_files(spark, f"{tmp_path}/tokens").orderBy("start").collect()

    expected = zip(
        (doc_id for doc_id, _ in rows),
        encode_with_reference_tokenizer(
            BYTE_VOCABULARY, [text for _, text in rows], (2,)
        ),
    )
    assert_same_rows(
        [(row.doc_id, np.frombuffer(row.ids, "<u4").tolist()) for row in stored],
        expected,
    )
    assert [row.doc_id for row in stored] == sorted(
        (row[0] for row in rows), key=lambda n: (n is None, n or 0)
    )
    assert [row.start for row in stored] == np.cumsum(
        [0, *(row.n_tokens for row in stored[:-1])]
    ).tolist()
    parts = pq.read_table(tmp_path / "tokens/blocks")["part"]
    assert len(parts) > len(parts.unique()) > 1
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        write_token_files(docs, f"{tmp_path}/tokens", tokenizer, end_id=2)


def test_token_file_index_matches_reference_tokenizer(spark, small_data):
    docs = pq.read_table(f"{small_data}/documents.parquet").sort_by("doc_id")
    encoded_docs = encode_with_reference_tokenizer(
        BYTE_VOCABULARY, docs["text"].to_pylist(), (2,)
    )
    lengths = list(map(len, encoded_docs))
    checksums = [zlib.crc32(np.array(token_ids, "<u4")) for token_ids in encoded_docs]
    expected = zip(
        docs["doc_id"].to_pylist(),
        np.cumsum([0, *lengths]).tolist(),
        lengths,
        checksums,
    )
    assert_same_rows(queries.token_file_index(spark, small_data), expected)
