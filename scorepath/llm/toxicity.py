"""Toxicity scoring with gradient-boosted trees over dense features, calibrated by isotonic regression.

The strongest features count matches against a lexicon that is itself learned from the labels. To avoid target leakage,
the examples are split into folds, and each is featurized with an out-of-fold lexicon. One fold is also held out from
training the trees and used to calibrate their output.
"""

from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count_distinct,
    greatest,
    lit,
    monotonically_increasing_id,
    pmod,
    struct,
    xxhash64,
)

from scorepath.llm.arrays import Words, offsets_to_segment_ids
from scorepath.llm.simhash import shingle_hashes
from scorepath.llm.toxicity_features import (
    STRENGTH_TIERS,
    Lexicon,
    feature_vectors,
    normalize_words,
    extract_terms,
)
from scorepath.llm.workers import (
    Batches,
    iter_chunk_slices,
    map_batches,
    map_values,
    sanitize_text,
)
from scorepath.plans.lineage import materialize
from scorepath.plans.sizing import repartition_small_scan
from scorepath.sources import filesystem

NUM_FOLDS = 5
CALIBRATION_FOLD = 0
THRESHOLD = 0.5
MIN_TERM_PRECISION = 0.7

_FEATURES_SCHEMA = "lot long, fold long, label double, features array<double>"
_TERM_COUNT_COLUMNS = [
    f"{label}_{fold}" for label in ("clean", "toxic") for fold in range(NUM_FOLDS)
]
_NORMAL_QUANTILE = 1.96
_SHINGLE_WORDS = 5
# Each odd multiplier defines a different permutation of the shingle hashes.
_MINHASH_MULTIPLIERS = np.array([1, 0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9], np.uint64)


@dataclass(frozen=True)
class ToxicityModel:
    """A toxicity classifier. ``trees`` and ``calibration`` are ``None`` unless the training data had both classes."""

    lexicon: Lexicon
    trees: GBTClassificationModel | None = None
    calibration: IsotonicRegressionModel | None = None

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        max_examples: int = 30_000,
        max_terms: int = 50_000,
        trees: int = 20,
        depth: int = 3,
    ) -> "ToxicityModel":
        """Train on the ``text`` of up to ``max_examples`` ``docs`` that have a ``toxic`` label (0, 1) in ``labels``.

        Examples are sampled by a hash of ``doc_id``, and the lexicon keeps the ``max_terms`` terms with the highest
        support. Null ids and labels are ignored, a document with conflicting labels is treated as toxic, and exact and
        near duplicates count once. Without examples of both classes, the model scores every text 0.
        """
        examples_df = _sample_deduplicated_examples(docs, labels, max_examples)
        lexicon, fold_lexicons = _learn_lexicons(examples_df, max_terms)
        features_df = materialize(
            map_batches(
                examples_df,
                partial(_featurize_batches, lexicons=fold_lexicons),
                _FEATURES_SCHEMA,
            )
        )
        # The features take only a few megabytes, so use one sorted partition to make training deterministic.
        features_df = features_df.coalesce(1).sortWithinPartitions("lot", "label")
        features_df = features_df.withColumn("features", array_to_vector("features"))
        train_df = features_df.where(col("fold") != CALIBRATION_FOLD)
        if train_df.agg(count_distinct("label")).first()[0] < 2:
            return cls(lexicon)
        gbt = GBTClassifier(
            maxIter=trees, maxDepth=depth, minInstancesPerNode=5, stepSize=0.2, seed=0
        )
        gbt_model = gbt.fit(train_df)

        calibration_df = gbt_model.transform(
            features_df.where(col("fold") == CALIBRATION_FOLD)
        ).select("label", _raw_score())
        # A few points on the diagonal keep the curve increasing where the calibration fold is sparse or lacks a class.
        diagonal_df = docs.sparkSession.range(0, 5, 1, 1).selectExpr(
            "id / 4 AS label", "id / 4 AS raw"
        )
        isotonic = IsotonicRegression(featuresCol="raw", predictionCol="score")
        return cls(lexicon, gbt_model, isotonic.fit(calibration_df.union(diagonal_df)))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "ToxicityModel":
        """Load a model written by :meth:`save`."""
        terms, strengths = spark.read.parquet(f"{path}/lexicon").toArrow().columns
        lexicon = Lexicon(terms.combine_chunks(), strengths.to_numpy())
        if not filesystem.exists(spark, f"{path}/trees"):
            return cls(lexicon)
        gbt_model = GBTClassificationModel.load(f"{path}/trees")
        return cls(
            lexicon, gbt_model, IsotonicRegressionModel.load(f"{path}/calibration")
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model to a new directory."""
        if self.trees is not None:
            self.trees.save(f"{path}/trees")
            self.calibration.save(f"{path}/calibration")
        lexicon = pa.table(
            {"term": self.lexicon.terms, "strength": self.lexicon.strengths}
        )
        spark.createDataFrame(lexicon).coalesce(1).write.parquet(f"{path}/lexicon")

    def score(self, docs: DataFrame, output_col: str = "toxicity") -> DataFrame:
        """Add or replace ``output_col`` with the probability that the whole ``text`` is toxic.

        Null text is scored as empty, identical texts get the same score, and all other columns are unchanged.
        """
        if self.trees is None:
            return docs.withColumn(output_col, lit(0.0))
        record = col("record").withField(output_col, col("score"))
        return self._scored(docs).select(record.alias("record")).select("record.*")

    def keep_harmless(self, docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
        """Return the ``docs`` that score below ``threshold``, with all columns unchanged."""
        return (
            docs
            if self.trees is None
            else self._scored(docs).where(col("score") < threshold).select("record.*")
        )

    def _scored(self, docs: DataFrame) -> DataFrame:
        vectors = map_values(
            partial(feature_vectors, lexicon=self.lexicon),
            sanitize_text("text"),
            "array<double>",
        )
        features = array_to_vector(vectors).alias("features")
        features_df = repartition_small_scan(docs).select(
            struct("*").alias("record"), features
        )
        return self.calibration.transform(
            self.trees.transform(features_df).select("record", _raw_score())
        )


def _raw_score() -> Column:
    return vector_to_array("probability")[1].alias("raw")


def _sample_deduplicated_examples(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Return sampled examples with ``text``, ``label``, ``fold`` and ``lot``, a text hash used as a random sort key.

    A heavily duplicated toxic text would make all of its words look offensive, so examples are deduplicated on their
    label and each MinHash value.
    """
    label = F.max(col("toxic").cast("int") > 0).cast("double").alias("label")
    doc_labels_df = (
        labels.select("doc_id", "toxic").dropna().groupBy("doc_id").agg(label)
    )
    sampled_labels_df = materialize(
        doc_labels_df.orderBy(xxhash64("doc_id")).limit(max_examples)
    )
    texts_df = repartition_small_scan(docs.select("doc_id", "text")).join(
        broadcast(sampled_labels_df), "doc_id"
    )
    texts_df = texts_df.select(
        "label",
        sanitize_text("text").alias("text"),
        monotonically_increasing_id().alias("example"),
    )
    sketch = map_values(_min_hashes, col("text").cast("binary"), "array<long>")
    sample_df = materialize(
        texts_df.withColumns({"lot": xxhash64("text"), "sketch": sketch})
    )

    hash_cols = {
        f"hash_{index}": col("sketch")[index]
        for index in range(len(_MINHASH_MULTIPLIERS))
    }
    dedup_keys = sample_df.withColumns(hash_cols).drop("text", "sketch")
    dedup_keys = (
        dedup_keys.orderBy("lot", "label").limit(max_examples).toArrow().to_pandas()
    )
    deduplicated_pdf = reduce(
        lambda pdf, hash_col: pdf.drop_duplicates(["label", hash_col]),
        hash_cols,
        dedup_keys,
    )
    example_ids_df = docs.sparkSession.createDataFrame(
        pa.table({"example": deduplicated_pdf["example"].to_numpy()})
    )
    return (
        repartition_small_scan(sample_df)
        .join(broadcast(example_ids_df), "example")
        .withColumn("fold", pmod("lot", lit(NUM_FOLDS)))
    )


def _min_hashes(texts: pa.Array) -> pa.Array:
    hashes_per_text = (
        shingle_hashes(text, _SHINGLE_WORDS) for text in texts.to_pylist()
    )
    signatures = [
        np.outer(_MINHASH_MULTIPLIERS, hashes)
        .view(np.int64)
        .min(axis=1, initial=np.iinfo(np.int64).max)
        for hashes in hashes_per_text
    ]
    return pa.array(signatures)


def _learn_lexicons(
    examples_df: DataFrame, max_terms: int
) -> tuple[Lexicon, list[Lexicon]]:
    """Learn one lexicon from all examples and an out-of-fold lexicon for each fold."""
    schema = ", ".join(
        ["term string", *(f"{name} int" for name in _TERM_COUNT_COLUMNS)]
    )
    sum_exprs = (F.sum(name).alias(name) for name in _TERM_COUNT_COLUMNS)
    counts_df = (
        map_batches(examples_df, _count_terms, schema).groupBy("term").agg(*sum_exprs)
    )
    n_clean, n_toxic = (
        sum(map(col, names))
        for names in (_TERM_COUNT_COLUMNS[:NUM_FOLDS], _TERM_COUNT_COLUMNS[NUM_FOLDS:])
    )
    # Keep terms that qualify with any one fold left out, or that fold's labels would leak into its own lexicon.
    is_candidate = (n_toxic >= 2) & (
        n_toxic
        >= MIN_TERM_PRECISION
        * (n_toxic + n_clean - greatest(*_TERM_COUNT_COLUMNS[:NUM_FOLDS]))
    )
    candidates = (
        counts_df.where(is_candidate)
        .orderBy(n_toxic.desc(), "term")
        .limit(max_terms)
        .toArrow()
    )
    terms = candidates["term"].combine_chunks()
    fold_counts = np.array(
        [candidates[name].to_numpy() for name in _TERM_COUNT_COLUMNS]
    ).reshape(2, NUM_FOLDS, len(terms))
    totals = fold_counts.sum(axis=1)
    return _build_lexicon(terms, *totals), [
        _build_lexicon(terms, *(totals - fold_counts[:, fold]))
        for fold in range(NUM_FOLDS)
    ]


def _build_lexicon(
    terms: pa.Array, n_clean: np.ndarray, n_toxic: np.ndarray
) -> Lexicon:
    """Build a lexicon of the terms that meet the strength and precision thresholds.

    A term's strength is the Wilson lower bound on the fraction of texts containing it that are toxic.
    """
    n_texts = np.maximum(n_clean + n_toxic, 1)
    z = _NORMAL_QUANTILE
    strengths = (
        n_toxic + z**2 / 2 - z * np.sqrt(n_toxic * n_clean / n_texts + z**2 / 4)
    ) / (n_texts + z**2)
    is_selected = (strengths >= STRENGTH_TIERS[0]) & (
        n_toxic >= MIN_TERM_PRECISION * n_texts
    )
    return Lexicon(terms.filter(is_selected), strengths[is_selected])


def _count_terms(batches: Batches) -> Batches:
    """Compute each term's document frequency by class and fold."""
    for batch in batches:
        col_indices = (
            batch["label"].to_numpy() * NUM_FOLDS + batch["fold"].to_numpy()
        ).astype(np.int64)
        for chunk in iter_chunk_slices(batch["text"]):
            words = Words.of(batch["text"][chunk])
            word_to_row = offsets_to_segment_ids(words.offsets) + chunk.start
            for terms in extract_terms(normalize_words(words.distinct)[0]):
                encoded = terms.dictionary_encode(null_encoding="encode")
                pairs = np.sort(
                    encoded.indices.to_numpy().astype(np.int64)[words.index]
                    * len(col_indices)
                    + word_to_row
                )
                term_ids, row_indices = np.divmod(
                    pairs[np.diff(pairs, prepend=-1) != 0], len(col_indices)
                )
                counts = np.zeros(
                    (len(_TERM_COUNT_COLUMNS), len(encoded.dictionary)), np.int32
                )
                np.add.at(
                    counts.reshape(-1),
                    col_indices[row_indices] * len(encoded.dictionary) + term_ids,
                    np.int32(1),
                )
                yield pa.record_batch(
                    [encoded.dictionary, *counts], ["term", *_TERM_COUNT_COLUMNS]
                ).drop_null()


def _featurize_batches(batches: Batches, lexicons: list[Lexicon]) -> Batches:
    for batch in batches:
        for fold, lexicon in enumerate(lexicons):
            fold_batch = batch.filter(batch["fold"].to_numpy() == fold)
            for chunk in iter_chunk_slices(fold_batch["text"]):
                vectors = feature_vectors(fold_batch["text"][chunk], lexicon)
                yield fold_batch[chunk].select(["lot", "fold", "label"]).append_column(
                    "features", vectors
                )
