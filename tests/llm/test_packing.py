"""Tests that packing assigns each token to exactly one sequence, within all three limits and with little padding."""

import random

import numpy as np
import pytest

from scorepath.llm.packing import (
    SequenceLimits,
    assemble_sequences,
    split_into_pieces,
    document_examples,
    instruction_examples,
    pack_pieces,
)
from scorepath.llm.queries import WORD_VOCABULARY
from scorepath.llm.tokenizing import Tokenizer
from tests.llm.corpus import (
    documents,
    encode_with_reference_tokenizer,
    make_edge_case_rows,
    get_tokenizer_path,
    with_conflicting_columns,
)
from tests.support import assert_same_rows

EXAMPLES_SCHEMA = "doc_id long, ids binary, prompt_tokens long"


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.load(get_tokenizer_path(WORD_VOCABULARY))


def make_examples(spark, lengths):
    rows = [
        (doc_id, bytes(4 * tokens), prompt_tokens)
        for doc_id, (tokens, prompt_tokens) in enumerate(lengths)
    ]
    return spark.createDataFrame(rows, EXAMPLES_SCHEMA)


def run_packing(df, limits: SequenceLimits, **options):
    pieces = pack_pieces(
        with_conflicting_columns(split_into_pieces(df, limits)), limits, **options
    ).toPandas()
    pieces = pieces.sort_values(["sequence_id", "offset"], ignore_index=True)
    sequences = pieces.groupby("sequence_id")
    assert (sequences["length"].cumsum() - pieces["length"] == pieces["offset"]).all()
    assert sequences["length"].sum().max() <= limits.tokens
    assert sequences.size().max() <= limits.segments
    assert sequences["loss_tokens"].sum().max() <= limits.loss_tokens
    return pieces


def test_packs_each_token_of_edge_case_rows_exactly_once(
    spark, tokenizer, without_broadcasts
):
    rows = make_edge_case_rows()
    limits = SequenceLimits(tokens=256, segments=16, loss_tokens=256)
    pieces = run_packing(
        document_examples(
            with_conflicting_columns(documents(spark, rows)), tokenizer, 2
        ),
        limits,
    )
    actual = [
        (
            None if np.isnan(piece.doc_id) else piece.doc_id,
            piece.start,
            np.frombuffer(piece.ids, "<u4").tolist(),
        )
        for piece in pieces[["doc_id", "start", "ids"]].itertuples()
    ]
    encoded = zip(
        rows,
        encode_with_reference_tokenizer(
            WORD_VOCABULARY, [text for _, text in rows], (2,)
        ),
    )
    expected = [
        (row[0], start, ids[start : start + 256])
        for row, ids in encoded
        for start in range(0, len(ids), 256)
    ]
    assert_same_rows(actual, expected)


@pytest.mark.parametrize(
    "segments, loss_tokens", [(64, 512), (4, 512), (64, 200), (6, 256)]
)
def test_sequence_count_is_close_to_lower_bound(spark, segments, loss_tokens):
    rng = random.Random(0)
    limits = SequenceLimits(512, segments, loss_tokens)
    lengths = [
        (tokens, rng.randrange(tokens))
        for tokens in (1 + int(rng.expovariate(1 / 90)) for _ in range(3000))
    ]
    pieces = run_packing(make_examples(spark, lengths), limits, pool_pieces=1000)
    assert pieces["loss_tokens"].sum() == sum(
        tokens - prompt_tokens for tokens, prompt_tokens in lengths
    )
    totals = pieces["length"].sum(), len(pieces), pieces["loss_tokens"].sum()
    lower_bound = max(
        total / limit
        for total, limit in zip(
            totals, (limits.tokens, limits.segments, limits.loss_tokens)
        )
    )
    assert pieces["sequence_id"].nunique() < 1.2 * lower_bound


def test_packing_is_independent_of_partitioning(spark):
    df = make_examples(spark, [(1 + doc_id % 7, 0) for doc_id in range(300)])
    limits = SequenceLimits(16, 8, 16)
    assert run_packing(df.coalesce(1), limits, pool_pieces=50).equals(
        run_packing(df, limits, pool_pieces=50)
    )


def test_skips_null_or_empty_examples_and_rejects_invalid_limits(spark):
    df = spark.createDataFrame(
        [(1, None, 0), (2, b"", 0), (3, bytes(8), None), (4, bytes(8), 9)],
        EXAMPLES_SCHEMA,
    )
    assert_same_rows(
        split_into_pieces(df, SequenceLimits()).select(
            "doc_id", "length", "loss_tokens"
        ),
        [(3, 2, 2), (4, 2, 0)],
    )
    with pytest.raises(ValueError, match="at least 1"):
        SequenceLimits(segments=0)


def test_sequences_mask_prompts_and_are_padded_unless_length_is_power_of_two(
    spark, tokenizer
):
    # Synthetic instructions in which each word is a single token.
    turns = [
        (1, "name a colour", "dark red"),
        (2, None, "yes"),
        (3, "count to three", "one two three four"),
    ]
    df = spark.createDataFrame(turns, "doc_id long, prompt string, response string")
    limits = SequenceLimits(12, 2, 7)
    packed_df = pack_pieces(
        split_into_pieces(instruction_examples(df, tokenizer, 2), limits), limits
    )
    first, second, third = encode_with_reference_tokenizer(
        WORD_VOCABULARY,
        [f"{prompt or ''} {response}" for _, prompt, response in turns],
        (2,),
    )
    expected = [
        (
            third + second + [0] * 2,
            [1] * 8 + [2] * 2 + [0] * 2,
            [False] * 3 + [True] * 7 + [False] * 2,
        ),
        (first + [0] * 6, [1] * 6 + [0] * 6, [False] * 3 + [True] * 3 + [False] * 6),
    ]
    assert_same_rows(
        assemble_sequences(packed_df, limits, pad_id=0).drop("sequence_id"), expected
    )
    single_doc_df = assemble_sequences(packed_df.where("doc_id = 3"), limits, pad_id=0)
    assert_same_rows(single_doc_df.select("input_ids"), [(third,)])
