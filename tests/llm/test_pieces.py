"""Tests for the double-array trie, Viterbi segmentation and the encode/decode round trip."""

import math
from functools import cache

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from scorepath.llm.double_array import DoubleArrayTrie
from scorepath.llm.pieces import FALLBACK_PENALTY, PieceModel, _Codec
from scorepath.llm.queries import PIECE_VOCABULARY
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    make_edge_case_rows,
    prose,
    get_tokenizer_path,
    with_conflicting_columns,
)
from tests.support import assert_same_rows


@pytest.fixture(scope="module")
def model():
    return PieceModel.load(get_tokenizer_path(PIECE_VOCABULARY))


@pytest.fixture(scope="module")
def codec(model):
    return _Codec(model)


def make_small_codec(scores: dict[str, float]) -> _Codec:
    piece_bytes = (
        *(bytes([byte]) for byte in range(256)),
        *(piece.encode() for piece in scores),
    )
    return _Codec(
        PieceModel(
            piece_bytes,
            (*[None] * 256, *scores.values()),
            tuple(range(256)),
            leading_space=False,
        )
    )


@given(
    st.sets(
        st.binary(min_size=1, max_size=3) | st.text("ab", min_size=1).map(str.encode)
    ),
    st.text("ab\0ÿ"),
)
def test_trie_matches_brute_force_substring_search(keys, text):
    entries = {key: value for value, key in enumerate(keys)}
    data = text.encode() + b"".join(keys)
    spans = [
        (start, end)
        for start in range(len(data))
        for end in range(start + 1, len(data) + 1)
    ]
    starts = np.arange(len(data))
    limits = np.full(len(data), len(data))
    matches = DoubleArrayTrie(entries).matches(
        np.frombuffer(data, np.uint8), starts, limits
    )
    assert sorted(zip(*matches)) == [
        (a, b, entries[data[a:b]]) for a, b in spans if data[a:b] in entries
    ]


@settings(deadline=None)
@given(
    st.dictionaries(
        st.text("ab é", min_size=1, max_size=4), st.floats(-20, -0.1), min_size=1
    ),
    st.lists(st.text("ab é字", max_size=14), min_size=1, max_size=4),
)
def test_viterbi_finds_highest_scoring_segmentation(scores, texts):
    penalty = min(scores.values()) - FALLBACK_PENALTY
    piece_scores = list(scores.values())

    @cache
    def get_best_score(text: str) -> float:
        candidates = {text[:1]: penalty} | scores
        return (
            max(
                score + get_best_score(text[len(p) :])
                for p, score in candidates.items()
                if text.startswith(p)
            )
            if text
            else 0
        )

    codec = make_small_codec(scores)
    encoded = codec.encode(pa.array(texts))
    assert codec.decode(encoded).to_pylist() == texts
    for text, ids in zip(texts, encoded.to_pylist()):
        total = sum(
            (
                piece_scores[piece - 256]
                if piece >= 256
                else penalty * (piece & 0xC0 != 0x80)
            )
            for piece in ids
        )
        assert math.isclose(total, get_best_score(text), abs_tol=1e-9)


def test_tie_break_prefers_longer_last_piece():
    assert make_small_codec({"a": -1, "aa": -2}).encode(
        pa.array(["aaa"])
    ).to_pylist() == [[256, 257]]


def test_token_ids_match_sentencepiece_in_unigram_mode(model, codec):
    proto = pytest.importorskip("sentencepiece.sentencepiece_model_pb2").ModelProto()
    proto.ParseFromString(get_tokenizer_path(PIECE_VOCABULARY).read_bytes())
    proto.trainer_spec.model_type = proto.trainer_spec.UNIGRAM
    for piece, score in zip(proto.pieces, model.log_scores):
        piece.score = score or 0
    texts = [(text or "").replace("▁", "") for text in EDGE_CASE_TEXTS] + [
        prose(1, 40, lang) for lang in ("aa", "bb", "cc")
    ]
    reference_tokenizer = SentencePieceProcessor(model_proto=proto.SerializeToString())
    assert codec.encode(pa.array(texts)).to_pylist() == reference_tokenizer.encode(
        texts
    )


@settings(deadline=None)
@given(st.lists(st.text(), min_size=1))
def test_arbitrary_text_round_trips(codec, texts):
    assert codec.decode(codec.encode(pa.array(texts))).to_pylist() == texts


def test_edge_case_rows_round_trip_in_spark(spark, model):
    rows = [*make_edge_case_rows(), (99, "=" * 20_000)]
    encoded_df = with_conflicting_columns(documents(spark, rows)).withColumn(
        "ids", model.encode("text")
    )
    assert_same_rows(
        encoded_df.select("doc_id", model.decode("ids")),
        [(doc_id, text or "") for doc_id, text in rows],
    )


def test_decodes_special_null_and_invalid_token_ids(spark, model):
    reference_tokenizer = SentencePieceProcessor(
        model_file=str(get_tokenizer_path(PIECE_VOCABULARY))
    )
    hello_ids = reference_tokenizer.encode("Hello  wörld 🙂")
    lead_byte_id = model.byte_ids[0xC3]
    cases = [
        ([1, *hello_ids, 2], "Hello  wörld 🙂"),
        (None, ""),
        ([lead_byte_id], "�"),
        ([None, -7, 10**6], "⁇  ⁇  ⁇ "),
    ]
    df = spark.createDataFrame(cases, "ids array<int>, text string")
    assert_same_rows(
        df.select(model.decode("ids"), "text"), [(text, text) for _, text in cases]
    )
