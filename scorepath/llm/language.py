"""Language identification with bit-sliced Bloom filters of character n-grams.

Each language has a Bloom filter of its characteristic n-grams. The filters share their hash functions and store one
bit per language in each slot, so a few probes return a bitmask of all languages that contain an n-gram. A text is
scored by counting the hits for each language and correcting for the expected false positives.
"""

import io
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, col, desc, get, lit, pmod, xxhash64

from scorepath.llm.arrays import (
    Words,
    lengths_to_offsets,
    offsets_to_segment_ids,
    to_python_strings,
)
from scorepath.llm.workers import Batches, map_batches, map_values, sanitize_text
from scorepath.plans.lineage import materialize
from scorepath.plans.sizing import repartition_small_scan
from scorepath.sources import filesystem

UNDETERMINED = "und"
MAX_ORDER = 4
MAX_LANGUAGES = 512
NUM_PROBES = 3
SLOTS_PER_NGRAM = 8
CHARACTERS_PER_STEP = 1 << 16

_SAMPLING_STEPS = 1 << 40
# Odd constants from SplitMix64, chosen for good bit mixing.
_CHAIN = np.uint64(0x9E3779B97F4A7C15)
_MIX = np.uint64(0xBF58476D1CE4E5B9)


@dataclass(frozen=True)
class SlicedBloomFilter:
    """Bit-sliced Bloom filters, where ``planes[p, slot]`` holds a slot's bits for languages ``8p`` to ``8p + 7``."""

    planes: np.ndarray
    false_positive_rates: np.ndarray

    @classmethod
    def build(
        cls, ngrams: np.ndarray, language_ids: np.ndarray, num_languages: int
    ) -> "SlicedBloomFilter":
        """Build the filters from parallel arrays of n-gram hashes and language ids."""
        min_slots = SLOTS_PER_NGRAM * int(np.bincount(language_ids).max(initial=1))
        bits = np.zeros((num_languages, 1 << min_slots.bit_length()), bool)
        for slots in _probe_slots(ngrams, bits.shape[1]):
            bits[language_ids, slots] = True
        return cls(
            np.packbits(bits, axis=0, bitorder="little"),
            bits.mean(axis=1) ** NUM_PROBES,
        )

    def masks(self, ngrams: np.ndarray) -> np.ndarray:
        """Return a bitmask of the languages that may contain each n-gram, as one column of bytes per n-gram."""
        probe_masks = [
            self.planes.take(slots, axis=1)
            for slots in _probe_slots(ngrams, self.planes.shape[1])
        ]
        return np.bitwise_and.reduce(probe_masks)


@dataclass(frozen=True)
class LanguageModel:
    """A language classifier: the trained ``languages``, most frequent first, and their Bloom filters."""

    languages: tuple[str, ...]
    filters: SlicedBloomFilter

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        docs_per_language: int = 10_000,
        min_rate: float = 5e-6,
        min_ratio: float = 0.2,
    ) -> "LanguageModel":
        """Train on the ``text`` of about ``docs_per_language`` rows per ``lang``, sampled by a hash of ``doc_id``.

        An n-gram is selected for a language if its relative frequency there is at least ``min_rate``, and at least
        ``min_ratio`` times its relative frequency in any other language. This filters out noise from quotations and
        mislabelled rows, and caps the model at ``1 / min_rate`` n-grams per language. Rows with a null ``lang`` are
        ignored, and the input is not deduplicated.
        """
        labelled = docs.filter(col("lang").isNotNull())
        doc_counts = (
            labelled.groupBy("lang")
            .count()
            .orderBy(desc("count"), "lang")
            .take(MAX_LANGUAGES + 1)
        )
        if len(doc_counts) > MAX_LANGUAGES:
            raise ValueError(
                f"The column lang has more than {MAX_LANGUAGES} different values."
            )
        languages = tuple(language for language, _ in doc_counts)
        language_id = (
            array_position(_array_literal(languages, "string"), col("lang")) - 1
        ).cast("int")
        thresholds = _array_literal(
            [_SAMPLING_STEPS * docs_per_language / count for _, count in doc_counts],
            "double",
        )
        sample = labelled.filter(
            pmod(xxhash64("doc_id"), lit(_SAMPLING_STEPS))
            < get(thresholds, language_id)
        )
        sample = repartition_small_scan(
            sample.select(
                language_id.alias("language"), sanitize_text("text").alias("text")
            )
        )

        partial_counts = map_batches(
            sample, _count_ngrams, "language int, ngram long, count long"
        )
        counts = materialize(
            partial_counts.groupBy("language", "ngram").agg(
                F.sum("count").alias("count")
            )
        )
        totals = dict(counts.groupBy("language").sum("count").collect())
        rate = col("count") / get(
            _array_literal([totals.get(i, 1) for i in range(len(doc_counts))], "long"),
            "language",
        )
        frequent = counts.withColumn("rate", rate).filter(col("rate") >= min_rate)
        with_max_rate = frequent.withColumn(
            "best", F.max("rate").over(Window.partitionBy("ngram"))
        )
        selected = (
            with_max_rate.filter(col("rate") >= min_ratio * col("best"))
            .select("ngram", "language")
            .toArrow()
        )
        ngrams = selected["ngram"].to_numpy().view(np.uint64)
        return cls(
            languages,
            SlicedBloomFilter.build(
                ngrams, selected["language"].to_numpy(), len(languages)
            ),
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "LanguageModel":
        """Load a model written by :meth:`save`."""
        languages, planes, rates = np.load(
            io.BytesIO(filesystem.read_bytes(spark, path))
        ).values()
        return cls(tuple(languages.tolist()), SlicedBloomFilter(planes, rates))

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model to a new file."""
        buffer = io.BytesIO()
        np.savez(
            buffer,
            np.array(self.languages, str),
            self.filters.planes,
            self.filters.false_positive_rates,
        )
        filesystem.publish(spark, path, buffer.getvalue())

    def predict(self, text: Column | str) -> Column:
        """Predict the language of the full text, returning a struct of ``lang`` and ``score``.

        The score is the fraction of the text's n-grams that are characteristic of that language. The result is ``und``
        with score 0 if the text is null or has no letters, or if the model has no languages. Ties go to the more
        frequent language.
        """
        return map_values(
            self._predict, sanitize_text(text), "struct<lang string, score double>"
        )

    def keep_identified(self, docs: DataFrame, min_score: float = 0.25) -> DataFrame:
        """Filter ``docs`` to rows whose ``text`` scores at least ``min_score`` for a language, preserving all columns.

        A model with no languages cannot score texts, so it only drops those that contain no letters.
        """
        if not self.languages:
            return docs.filter(col("text").rlike(r"\p{L}"))

        def is_identified(texts: pa.Array) -> pa.Array:
            lang, score = self._predict(texts).flatten()
            return pc.and_(
                pc.not_equal(lang, UNDETERMINED), pc.greater_equal(score, min_score)
            )

        return docs.filter(map_values(is_identified, sanitize_text("text"), "boolean"))

    def _predict(self, texts: pa.Array) -> pa.StructArray:
        words = Words.of(texts)
        *hits_per_word, ngrams_per_word = self._popcounts(words.distinct)
        ngram_counts = words.total(ngrams_per_word)
        has_letter = (
            words.total(
                pc.match_substring_regex(words.distinct, r"\pL").to_numpy(
                    zero_copy_only=False
                )
            )
            > 0
        )
        best_ids = np.full(len(texts), len(self.languages))
        best_scores = np.full(len(texts), -np.inf)
        for language_id, fp_rate in enumerate(self.filters.false_positive_rates):
            hits = words.total(hits_per_word[language_id])
            scores = np.clip(
                (hits / np.maximum(ngram_counts, 1) - fp_rate) / (1 - fp_rate), 0, 1
            )
            is_better = has_letter & (scores > best_scores)
            best_ids[is_better], best_scores[is_better] = language_id, scores[is_better]
        labels = pa.array([*self.languages, UNDETERMINED]).take(best_ids)
        return pa.StructArray.from_arrays(
            [labels, pa.array(np.maximum(best_scores, 0))], ["lang", "score"]
        )

    def _popcounts(self, words: pa.Array) -> np.ndarray:
        """Count each word's n-gram hits, one row per language. The last row holds each word's total n-gram count."""
        counts = np.zeros((len(self.languages) + 1, len(words)), np.int32)
        for ngrams, word_indices in _iter_ngram_hashes(words):
            masks = self.filters.masks(ngrams)
            for language_id in range(len(self.languages)):
                is_hit = masks[language_id // 8] & (1 << language_id % 8) != 0
                counts[language_id] += np.bincount(
                    word_indices[is_hit], minlength=len(words)
                )
            counts[-1] += np.bincount(word_indices, minlength=len(words))
        return counts


def _array_literal(values, element_type: str) -> Column:
    return lit(list(values)).cast(f"array<{element_type}>")


def _probe_slots(ngrams: np.ndarray, num_slots: int) -> Iterator[np.ndarray]:
    mixed = (ngrams ^ ngrams >> np.uint64(31)) * _MIX
    base = (mixed >> np.uint64(36)).view(np.int64)
    stride = (mixed >> np.uint64(12)).view(np.int64) | 1
    return ((base + probe * stride) & (num_slots - 1) for probe in range(NUM_PROBES))


@cache
def _is_word_character() -> np.ndarray:
    """Return a code point lookup table that flags letters and combining marks, which many scripts use for vowels."""
    return np.array(
        [
            unicodedata.category(chr(code_point))[0] in "LM"
            for code_point in range(0x110000)
        ]
    )


def _iter_ngram_hashes(words: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the n-gram hashes of the lowercased words and their source word indices, in chunks of bounded size.

    Non-letter characters are treated as boundaries, which may appear at the start or end of an n-gram.
    """
    lowercased = pc.utf8_lower(words)
    text = np.frombuffer(
        f" {' '.join(to_python_strings(lowercased))}{' ' * MAX_ORDER}".encode(
            "utf-32-le"
        ),
        "<u4",
    )
    char_to_word = offsets_to_segment_ids(
        lengths_to_offsets(pc.utf8_length(lowercased).to_numpy() + 1)
    )
    for start in range(0, len(char_to_word), CHARACTERS_PER_STEP):
        word_indices = char_to_word[start : start + CHARACTERS_PER_STEP]
        num_chars = len(word_indices)
        code_points = text[start : start + len(word_indices) + MAX_ORDER]
        is_word_char = _is_word_character().take(code_points)
        code_points = (code_points * is_word_char + 1).astype(np.uint64)

        hashes = code_points[:num_chars] * _CHAIN
        is_valid = is_word_char[:num_chars] | is_word_char[1 : num_chars + 1]
        ngrams_by_order = [
            (hashes[is_word_char[:num_chars]], word_indices[is_word_char[:num_chars]])
        ]
        for offset in range(1, MAX_ORDER):
            hashes = (hashes + code_points[offset : num_chars + offset]) * _CHAIN
            ngrams_by_order.append((hashes[is_valid], word_indices[is_valid]))
            is_valid = is_valid & is_word_char[offset : num_chars + offset]
        yield tuple(map(np.concatenate, zip(*ngrams_by_order)))


def _count_ngrams(batches: Batches) -> Batches:
    for batch in batches:
        for language_id in batch["language"].unique():
            words = Words.of(
                batch["text"].filter(pc.equal(batch["language"], language_id))
            )
            word_counts = np.bincount(words.index, minlength=len(words.distinct))
            for ngrams, word_indices in _iter_ngram_hashes(words.distinct):
                encoded = pa.array(ngrams.view(np.int64)).dictionary_encode()
                counts = np.bincount(
                    encoded.indices.to_numpy(), weights=word_counts[word_indices]
                ).astype(np.int64)
                language_ids = pa.repeat(language_id, len(counts))
                yield pa.record_batch(
                    {
                        "language": language_ids,
                        "ngram": encoded.dictionary,
                        "count": counts,
                    }
                )
