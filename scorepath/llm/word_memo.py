"""Word-level token cache that avoids tokenizing repeated words.

Tokenizers never merge characters across certain boundaries, such as the start of a word. Splitting texts there leaves
the token ids unchanged and produces words that are mostly cache hits.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa

from scorepath.llm.arrays import (
    build_binary_array,
    flatten_binary_array,
    flatten_list_array,
    build_list_array,
    lengths_to_offsets,
)

TOKEN_IDS_TYPE = pa.list_(pa.int32())
CACHE_BYTES = 32 << 20
WORD_BYTES, WORD_IDS = 24, 9
# Each entry fills one CPU cache line: the zero-padded word, its length, and its token count and ids.
_CACHE_ENTRY_DTYPE = np.dtype(
    [
        ("word", "<u8", WORD_BYTES // 8),
        ("length", "<u2"),
        ("count", "<u2"),
        ("ids", "<i4", WORD_IDS),
    ]
)
_BYTE_PREFIX_MASKS = (255 * np.tri(WORD_BYTES + 1, WORD_BYTES, -1, np.uint8)).view(
    "<u8"
)
_ID_PREFIX_MASKS = np.tri(WORD_IDS + 1, WORD_IDS, -1, bool)
# Odd multipliers from the SplitMix64 generator, chosen for good bit mixing.
_HASH_MULTIPLIERS = np.array(
    [0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB], np.uint64
)


class CachedWordEncoder:
    """Encodes texts word by word, calling ``encode_words`` only on cache misses.

    ``can_split`` returns whether a word boundary is allowed between each pair of adjacent UTF-8 bytes. The cache is
    direct-mapped and uses at most ``memo_bytes``: a new word evicts the entry in its slot. Words too long for an entry
    are not cached.
    """

    def __init__(
        self,
        can_split: Callable[[np.ndarray], np.ndarray],
        encode_words: Callable[[pa.Array], pa.ListArray],
        memo_bytes: int = CACHE_BYTES,
    ):
        self._may_cut = can_split
        self._encode_words = encode_words
        slot_bits = (memo_bytes // _CACHE_ENTRY_DTYPE.itemsize).bit_length() - 1
        self._entries = np.zeros(1 << slot_bits, _CACHE_ENTRY_DTYPE)
        self._shift = np.uint64(64 - slot_bits)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text."""
        data, offsets = flatten_binary_array(texts)
        is_boundary = np.empty(len(data) + 1, bool)
        is_boundary[1:-1] = self._may_cut(data)
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        words = build_binary_array(data, boundaries).dictionary_encode()
        token_ids, list_indices = self._recall(words.dictionary)
        token_ids = token_ids.take(list_indices.take(words.indices.to_numpy()))
        return build_list_array(
            token_ids.values,
            token_ids.offsets.to_numpy()[np.searchsorted(boundaries, offsets)],
        )

    def _recall(self, words: pa.Array) -> tuple[pa.ListArray, np.ndarray]:
        """Return token id lists and the index of each word's list, encoding and caching any misses."""
        data, offsets = flatten_binary_array(words)
        lengths = np.diff(offsets)
        padded = np.append(data, np.zeros(WORD_BYTES, np.uint8))
        prefixes = np.ndarray(len(data) + 1, f"V{WORD_BYTES}", padded, strides=1)[
            offsets[:-1]
        ]
        keys = prefixes.view("<u8").reshape(
            -1, WORD_BYTES // 8
        ) & _BYTE_PREFIX_MASKS.take(lengths, axis=0, mode="clip")
        slots = (keys @ _HASH_MULTIPLIERS >> self._shift).view(np.int64)
        entries = self._entries.take(slots)
        is_hit = (entries["length"] == lengths) & (entries["word"] == keys).all(axis=1)
        counts = entries["count"] * is_hit
        cached_ids = build_list_array(
            entries["ids"][_ID_PREFIX_MASKS[counts]], lengths_to_offsets(counts)
        )
        list_indices = np.arange(len(words))
        if not len(misses := np.flatnonzero(~is_hit)):
            return cached_ids, list_indices

        encoded = self._encode_words(words.take(misses))
        cacheable = (lengths[misses] <= WORD_BYTES) & (
            encoded.value_lengths().to_numpy() <= WORD_IDS
        )
        self._remember(
            slots[misses[cacheable]],
            keys[misses[cacheable]],
            lengths[misses[cacheable]],
            encoded.filter(cacheable),
        )
        list_indices[misses] = len(words) + np.arange(len(misses))
        return pa.concat_arrays([cached_ids, encoded]), list_indices

    def _remember(
        self,
        slots: np.ndarray,
        keys: np.ndarray,
        lengths: np.ndarray,
        encoded: pa.ListArray,
    ) -> None:
        token_ids, offsets = flatten_list_array(encoded)
        entries = np.zeros(len(slots), _CACHE_ENTRY_DTYPE)
        entries["word"], entries["length"], entries["count"] = (
            keys,
            lengths,
            np.diff(offsets),
        )
        entries["ids"][_ID_PREFIX_MASKS[entries["count"]]] = token_ids
        self._entries.put(slots, entries)
