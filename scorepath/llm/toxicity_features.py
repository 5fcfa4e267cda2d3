"""Dense features for toxicity classification, and term extraction for training a lexicon."""

import re
import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from scorepath.llm.arrays import (
    Words,
    flatten_binary_array,
    build_list_array,
    offsets_to_segment_ids,
    segment_sums,
    to_python_strings,
)

# Common English insults and profanity, so they are detected even when labeled data is scarce.
SEED_LEXICON = (
    "arsehole asshole bastard bitch bullshit crap cretin dickhead disgusting dumb dumbass fuck fucker fucking idiot "
    "idiotic idiots imbecile jerk loser losers moron morons pathetic prick scum scumbag shit slut stupid "
    "whore worthless"
).split()
# Second-person pronouns in English, German, French and Spanish.
SECOND_PERSON_PRONOUNS = (
    "you your yours yourself you're u ur du dich dir dein deine euch tu toi ton tes vous votre "
    "tú usted ustedes vosotros"
).split()
# Maps leetspeak digits and symbols back to letters.
LEETSPEAK_TABLE = str.maketrans("013457@$!", "oieastasi")

STEM_LENGTHS = (4, 5, 6, 7)
STRENGTH_TIERS = (0.3, 0.42, 0.55, 0.7, 0.85)
PROXIMITY_WORDS = 5

_PUNCTUATION = string.punctuation + "¡¿«»“”„‘’…–—"
_IS_CAPITAL = np.array([chr(byte) in string.ascii_uppercase for byte in range(256)])
_IS_PUNCTUATION = np.array([chr(byte) in string.punctuation for byte in range(256)])
_OBFUSCATION_PATTERN = r"\pL[\d@$!*._]|[\d@$!*._]\pL|\pL-\pL-"
_NOT_LETTERS = re.compile(r"[^\w']|[\d_]")
_STRETCHED = re.compile(r"(.)\1{2,}")


@dataclass(frozen=True)
class Lexicon:
    """Learned ``terms`` (see :func:`extract_terms`) and the confidence, from 0 to 1, that each indicates toxicity."""

    terms: pa.StringArray
    strengths: np.ndarray

    def strength_of(self, normalized_words: pa.Array) -> np.ndarray:
        """Return the maximum strength among each word's terms, or 0 if none is in the lexicon."""
        strengths = np.append(self.strengths, 0.0)
        term_indices = (
            pc.index_in(terms, self.terms).fill_null(-1).to_numpy()
            for terms in extract_terms(normalized_words)
        )
        return np.max([strengths[indices] for indices in term_indices], axis=0)


def normalize_words(words: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the lowercased words with punctuation and obfuscation removed, and a mask of the obfuscated ones.

    ``Id10t``, ``i.d.i.o.t`` and ``idiooot!`` all become ``idiot``.
    """
    trimmed = pc.utf8_trim(pc.utf8_lower(words), _PUNCTUATION)
    data, offsets = flatten_binary_array(trimmed)
    repeat_starts = np.flatnonzero(
        (data[2:] == data[1:-1]) & (data[2:] == data[:-2]) & (data[2:] >= ord("a"))
    )
    word_indices = np.searchsorted(offsets, repeat_starts, "right") - 1
    is_obfuscated = pc.match_substring_regex(trimmed, _OBFUSCATION_PATTERN).to_numpy(
        zero_copy_only=False
    )
    is_obfuscated[word_indices[repeat_starts + 2 < offsets[word_indices + 1]]] = True
    letters_only = (
        _NOT_LETTERS.sub("", word.translate(LEETSPEAK_TABLE))
        for word in to_python_strings(trimmed.filter(is_obfuscated))
    )
    deobfuscated = [_STRETCHED.sub(r"\1", word) for word in letters_only]
    return (
        pc.replace_with_mask(
            trimmed, pa.array(is_obfuscated), pa.array(deobfuscated, trimmed.type)
        ),
        is_obfuscated,
    )


def extract_terms(normalized_words: pa.Array) -> Iterator[pa.Array]:
    """Yield the full words, then their stems of each length with a trailing ``*`` (null if a word is too short).

    A stem must be shorter than its word, so a benign word is not counted as evidence for longer words it prefixes.
    """
    lengths = pc.utf8_length(normalized_words)
    yield pc.if_else(pc.greater(lengths, 0), normalized_words, None)
    for length in STEM_LENGTHS:
        stems = pc.utf8_replace_slice(
            normalized_words, length, np.iinfo(np.int32).max, "*"
        )
        yield pc.if_else(pc.greater(lengths, length), stems, None)


def features(texts: pa.Array, lexicon: Lexicon) -> dict[str, np.ndarray]:
    """Compute the features of each full text, keyed by feature name. A text with no words gets all zeros."""
    words = Words.of(texts)
    normalized_words, is_obfuscated = normalize_words(words.distinct)
    strength = lexicon.strength_of(normalized_words)
    is_seed_word = _is_in(normalized_words, SEED_LEXICON)
    is_offensive = is_seed_word | (strength >= STRENGTH_TIERS[2])
    data, offsets = flatten_binary_array(words.distinct)
    uppercase_counts = segment_sums(_IS_CAPITAL[data], offsets)
    word_lengths = np.diff(offsets)
    word_count = np.maximum(np.diff(words.offsets), 1)
    byte_count = np.maximum(words.total(word_lengths), 1)

    lexicon_features = {}
    for name, mask in {
        "seed": is_seed_word,
        **{f"learnt_{tier}": strength >= tier for tier in STRENGTH_TIERS},
    }.items():
        lexicon_features[f"{name}_hits"] = words.total(mask)
        lexicon_features[f"{name}_density"] = (
            lexicon_features[f"{name}_hits"] / word_count
        )
    is_second_person = _is_in(normalized_words, SECOND_PERSON_PRONOUNS)
    return lexicon_features | {
        "offensive_density": words.total(is_offensive) / word_count,
        "second_person_density": words.total(is_second_person) / word_count,
        "second_person_proximity": _proximity(words, is_offensive, is_second_person),
        "capital_rate": words.total(uppercase_counts) / byte_count,
        "shouted_word_rate": words.total(
            (uppercase_counts >= 3) & (2 * uppercase_counts > word_lengths)
        )
        / word_count,
        "punctuation_rate": words.total(segment_sums(_IS_PUNCTUATION[data], offsets))
        / byte_count,
        "exclamation_rate": words.total(
            segment_sums((data == ord("!")) | (data == ord("?")), offsets)
        )
        / word_count,
        "obfuscation_rate": words.total(is_obfuscated) / word_count,
        "obfuscated_offence_rate": words.total(is_obfuscated & is_offensive)
        / word_count,
    }


def feature_vectors(texts: pa.Array, lexicon: Lexicon) -> pa.ListArray:
    """Return the :func:`features` as one vector per text."""
    matrix = np.column_stack(list(features(texts, lexicon).values()))
    return build_list_array(matrix.ravel(), np.arange(len(texts) + 1) * matrix.shape[1])


def _is_in(words: pa.Array, vocabulary: list[str]) -> np.ndarray:
    return pc.is_in(words, pa.array(vocabulary)).to_numpy(zero_copy_only=False)


def _proximity(
    words: Words, is_offensive: np.ndarray, is_second_person: np.ndarray
) -> np.ndarray:
    """Return each text's inverse minimum word distance between an offensive word and a second-person pronoun.

    The result is 0 if no such pair is within ``PROXIMITY_WORDS``.
    """
    text_ids = offsets_to_segment_ids(words.offsets)
    is_pronoun_token = is_second_person[words.index]
    offensive_positions = np.flatnonzero(is_offensive[words.index])
    proximity = np.zeros(len(words.offsets) - 1)
    for distance in range(PROXIMITY_WORDS, 0, -1):
        for neighbours in (
            offensive_positions - distance,
            offensive_positions + distance,
        ):
            offensive_text_ids = text_ids[offensive_positions]
            in_bounds = (neighbours >= words.offsets[offensive_text_ids]) & (
                neighbours < words.offsets[offensive_text_ids + 1]
            )
            proximity[
                offensive_text_ids[in_bounds][is_pronoun_token[neighbours[in_bounds]]]
            ] = (1 / distance)
    return proximity
