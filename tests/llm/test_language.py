"""Tests for bit-sliced Bloom filters and language identification accuracy on held-out texts."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col

from scorepath.llm import queries
from scorepath.llm.language import LanguageModel, SlicedBloomFilter
from tests.llm.corpus import (
    SYLLABLES,
    documents,
    make_edge_case_rows,
    prose,
    with_conflicting_columns,
)
from tests.support import assert_same_rows


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (seed, prose(seed, lang=lang), lang) for seed in range(30) for lang in SYLLABLES
    ]
    unlabeled_rows = [(doc_id, text, None) for doc_id, text in make_edge_case_rows()]
    noisy_rows = [
        (None, None, "aa"),
        (90, prose(90, lang="bb"), "aa"),
        (91, "", "bb"),
        rows[0],
    ]
    return LanguageModel.fit(
        with_conflicting_columns(documents(spark, rows + unlabeled_rows + noisy_rows))
    )


def collect_predictions(spark, model, texts) -> list[tuple]:
    predictions_df = documents(spark, enumerate(texts)).select(
        "doc_id", model.predict("text").alias("found")
    )
    return [tuple(row.found) for row in predictions_df.orderBy("doc_id").collect()]


def test_bloom_filter_has_no_false_negatives_and_expected_false_positive_rate():
    rng = np.random.default_rng(0)
    ngrams, unseen_ngrams = rng.integers(2**64, size=(2, 40_000), dtype=np.uint64)
    is_member = rng.random((20, len(ngrams))) < np.linspace(0.05, 0.8, 20)[:, None]
    language_indices, ngram_indices = np.nonzero(is_member)
    filters = SlicedBloomFilter.build(ngrams[ngram_indices], language_indices, 20)
    masks = map(filters.masks, (ngrams, unseen_ngrams))
    seen_hits, unseen_hits = (
        np.unpackbits(mask, axis=0, count=20, bitorder="little") for mask in masks
    )
    assert seen_hits[is_member].all()
    assert unseen_hits.mean(axis=1) == pytest.approx(
        filters.false_positive_rates, abs=0.004
    )


def test_false_positives_from_saturated_filter_do_not_change_prediction(model):
    bits = np.unpackbits(model.filters.planes, axis=0, count=3, bitorder="little")
    bits[model.languages.index("cc")] = (
        np.random.default_rng(0).random(bits.shape[1]) < 0.93
    )
    filters = SlicedBloomFilter(
        np.packbits(bits, axis=0, bitorder="little"), bits.mean(axis=1) ** 3
    )
    mixed_text = f"{prose(1, 700)} {prose(2, 200, 'bb')}"
    assert (
        LanguageModel(model.languages, filters)
        ._predict(pa.array([mixed_text]))[0]["lang"]
        .as_py()
        == "aa"
    )


def test_identifies_unseen_texts_regardless_of_case_and_length(spark, model):
    cases = [
        (prose(1000 + num_words, num_words, lang), lang)
        for num_words in (3, 20, 30_000)
        for lang in SYLLABLES
    ]
    cases += [(text.upper().replace(" ", ", 42 "), lang) for text, lang in cases[:6]]
    predictions = collect_predictions(spark, model, [text for text, _ in cases])
    assert [lang for lang, _ in predictions] == [lang for _, lang in cases]
    assert all(0.7 < score <= 1 for _, score in predictions)


def test_prediction_uses_full_text(spark, model):
    assert (
        collect_predictions(spark, model, [f"{prose(1, 5000)} {prose(2, 9000, 'cc')}"])[
            0
        ][0]
        == "cc"
    )


def test_texts_without_letters_are_undetermined_and_ties_use_most_frequent_language(
    spark, model
):
    texts = [None, "", " \n", "12 + 3 🙂", "\u0301", "字"]
    assert collect_predictions(spark, model, texts) == [("und", 0.0)] * 5 + [
        ("aa", 0.0)
    ]


def test_reloaded_model_gives_same_prediction_for_long_text_without_spaces(
    spark, model, tmp_path
):
    model.save(spark, f"{tmp_path}/model.npz")
    spaced_text = prose(5, 60_000, "cc")
    unspaced_text = prose(5, 60_000, "cc").replace(" ", "/")
    loaded_model = LanguageModel.load(spark, f"{tmp_path}/model.npz")
    assert collect_predictions(
        spark, loaded_model, [unspaced_text]
    ) == collect_predictions(spark, model, [spaced_text])


def test_only_unidentified_texts_are_rejected(spark, model):
    valid_rows = [(1, prose(500)), (1, prose(500)), (None, prose(501, 4, "cc"))]
    docs_df = with_conflicting_columns(
        documents(spark, [*valid_rows, (2, None), (3, "1234"), (4, "日本語のテキスト")])
    )
    identified_df = model.keep_identified(docs_df)
    assert identified_df.dtypes == docs_df.dtypes
    assert_same_rows(identified_df.select("doc_id", "text"), valid_rows)


def test_model_without_labels_predicts_undetermined_and_drops_only_texts_without_letters(
    spark,
):
    docs_df = documents(spark, [(1, "word"), (2, "42"), (3, None)])
    model = LanguageModel.fit(docs_df)
    assert collect_predictions(spark, model, ["word"]) == [("und", 0.0)]
    assert_same_rows(model.keep_identified(docs_df).select("doc_id"), [(1,)])


def test_accuracy_on_held_out_documents(spark, small_data):
    docs_df = queries.read_corpus_table(spark, small_data, "documents")
    held_out_df = (
        queries.document_languages(spark, small_data)
        .filter("held_out")
        .join(docs_df, "doc_id")
    )
    count, accuracy = held_out_df.agg(
        F.count("*"), avg((col("lang") == col("lang_pred")).cast("int"))
    ).first()
    assert count > 200 and accuracy > 0.97
