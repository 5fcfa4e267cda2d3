"""Tests for individual toxicity features and model predictions on unseen text. All insults are synthetic test data."""

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from scorepath.llm import queries
from scorepath.llm.toxicity import ToxicityModel
from scorepath.llm.toxicity_features import Lexicon, features, normalize_words
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    prose,
    with_conflicting_columns,
)
from tests.support import assert_same_rows

LABELS_SCHEMA = "doc_id long, toxic int"
EMPTY_LEXICON = Lexicon(pa.array([], pa.string()), np.zeros(0))


def insulting(seed: int, endings=("ax", "ex", "ix", "ox")) -> str:
    rng = random.Random(seed)
    words = prose(seed).split()
    return " ".join(
        f"zorg{rng.choice(endings)}" if n % 20 == 0 else word
        for n, word in enumerate(words)
    )


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (seed, insulting(seed) if seed % 4 == 0 else prose(seed), int(seed % 4 == 0))
        for seed in range(100, 500)
    ]
    rows += [
        (seed, f"{insulting(1)} {prose(1, 400)} bystander {seed}", 1)
        for seed in range(500, 700)
    ]
    rows += [(doc_id, text, 0) for doc_id, text in make_edge_case_rows()]
    labels = [(doc_id, toxic) for doc_id, _, toxic in rows] + [
        (100, 0),
        (101, None),
        (None, 1),
        (9999, 1),
    ]
    docs = with_conflicting_columns(documents(spark, [row[:2] for row in rows]))
    return ToxicityModel.fit(
        docs,
        with_conflicting_columns(spark.createDataFrame(labels, LABELS_SCHEMA)),
        trees=8,
    )


def test_normalizes_and_flags_obfuscated_words():
    words = [
        "Id10t",
        "i.d.i.o.t",
        "idiooot!",
        "i-d-i-o-t",
        "«IDIOT»",
        "well-known",
        "good",
        "2024",
        "...",
        "été",
    ]
    normalized, is_obfuscated = normalize_words(pa.array(words))
    assert normalized.to_pylist() == ["idiot"] * 5 + [
        "well-known",
        "good",
        "2024",
        "",
        "été",
    ]
    assert is_obfuscated.tolist() == [True] * 4 + [False] * 6


def test_features_match_hand_computed_values():
    lexicon = Lexicon(pa.array(["zorg*"]), np.array([0.6]))
    result = features(
        pa.array(["YOU utter m0ron, zorgax!!", "idiot", "you", " ", ""]), lexicon
    )
    first = {name: values[0] for name, values in result.items()}
    assert (
        first["seed_density"],
        first["learnt_0.55_density"],
        first["learnt_0.7_hits"],
    ) == (1 / 4, 1 / 4, 0)
    assert (
        first["capital_rate"],
        first["punctuation_rate"],
        first["exclamation_rate"],
    ) == (3 / 22, 3 / 22, 2 / 4)
    assert (
        first["shouted_word_rate"]
        == first["obfuscation_rate"]
        == first["obfuscated_offence_rate"]
        == 1 / 4
    )
    assert result["second_person_proximity"].tolist() == [1 / 2, 0, 0, 0, 0]
    assert not any(values[3:].any() for values in result.values())
    assert not any(
        values.any() for values in features(pa.array([""]), EMPTY_LEXICON).values()
    )


def test_lexicon_stem_matches_suffixed_words_but_not_bare_stem():
    lexicon = Lexicon(pa.array(["zorg*"]), np.array([0.6]))
    assert lexicon.strength_of(
        pa.array(["zorg", "zorgs", "zorgling", "zor"])
    ).tolist() == [0, 0.6, 0.6, 0]


def test_filters_unseen_insult_variants_and_keeps_clean_texts(spark, model):
    clean = [(seed, prose(seed)) for seed in range(1000, 1050)] + [
        (1, f"bystander {prose(1)} bystander bystander")
    ]
    toxic = [(seed, insulting(seed, ("ux", "ling"))) for seed in range(2000, 2050)]
    toxic += [(2, f"{prose(2, 30_000)} {' '.join(map(insulting, range(500)))}")]
    assert_same_rows(
        model.keep_harmless(documents(spark, clean + toxic)).select("doc_id", "text"),
        clean,
    )


def test_scores_edge_case_rows_and_preserves_columns(spark, model):
    docs = with_conflicting_columns(documents(spark, make_edge_case_rows()))
    scored = model.score(docs)
    assert_same_rows(scored.drop("toxicity"), map(tuple, docs.collect()))
    scores = {row.text: row.toxicity for row in scored.collect()}
    assert scores[None] == scores[""] and all(
        0 <= score < 0.5 for score in scores.values()
    )
    assert (
        model.score(docs, "score").columns
        == model.keep_harmless(docs).columns
        == docs.columns
    )


def test_reloaded_model_produces_same_scores(spark, model, tmp_path):
    docs = documents(
        spark, [(1, prose(1)), (2, insulting(2)), (3, "zorgax " + prose(3))]
    )
    model.save(spark, f"{tmp_path}/model")
    assert_same_rows(
        ToxicityModel.load(spark, f"{tmp_path}/model").score(docs),
        model.score(docs).collect(),
    )


def test_model_trained_on_single_class_scores_zero(spark):
    docs = documents(spark, [(1, "idiot"), (2, None)])
    model = ToxicityModel.fit(docs, spark.createDataFrame([(1, 1)], LABELS_SCHEMA))
    assert_same_rows(model.score(docs).select("toxicity"), [(0.0,), (0.0,)])
    assert model.keep_harmless(docs).count() == 2


def test_held_out_scores_are_accurate_and_calibrated(spark, test_data):
    data_dir = f"{test_data}/sf0.1"
    labels = queries.read_corpus_table(spark, data_dir, "labels")
    held_out = (
        queries.toxicity_scores(spark, data_dir)
        .filter("held_out")
        .join(labels, "doc_id")
    )
    sums = [
        F.sum(column)
        for column in ("toxic", "predicted", col("toxic") * col("predicted"), "score")
    ]
    actual_positives, predicted_positives, true_positives, expected_positives = (
        held_out.agg(*sums).first()
    )
    assert (
        true_positives / actual_positives > 0.85
        and true_positives / predicted_positives > 0.95
    )
    assert expected_positives == pytest.approx(actual_positives, rel=0.15)
