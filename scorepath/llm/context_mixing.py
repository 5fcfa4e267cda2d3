"""Compression of token ID blocks by adaptive context mixing of three models.

The order-0 model tracks each ID's running frequency. The order-1 and order-2 models each predict a single ID from the
previous one or two IDs. Mixing weights are learned separately for each mixer context, that is, each combination of the
higher orders' confidence and agreement. The decoder makes the same updates from the decoded IDs, so no model is
stored. The model is reset for each block.

A block is split into lanes of up to ``LANE_LENGTH`` IDs that advance in lockstep and share the model. The block layout
is little-endian:

    magic, ID count, alphabet size in bytes, CRC-32 of the IDs | alphabet | range code | CRC-32 of all preceding bytes

The alphabet is the Golomb-coded list of distinct IDs in the block, and a *symbol* is an ID's index in it. A prediction
(*guess*) packs a symbol into the high bits and a confidence into the low bits.
"""

import math
import struct
import zlib

import numpy as np
import pyarrow as pa

from scorepath.llm import golomb
from scorepath.llm.arrays import lengths_to_offsets
from scorepath.llm.range_coder import TOTAL, RangeDecoder, RangeEncoder

MAGIC = b"CMX1"
LANE_LENGTH = 500
STEPS_PER_UPDATE = 16
CONFIDENCE_BITS = 4
FREQUENCY_SCALE = 1 << 16
TABLE_BITS = 16

_HEADER = struct.Struct("<4sIII")
_CHECKSUM = struct.Struct("<I")
_MAX_CONFIDENCE = (1 << CONFIDENCE_BITS) - 1
_NUM_MIXER_CONTEXTS = 2 << 2 * CONFIDENCE_BITS
# A prime near 2**32 divided by the golden ratio.
_HASH_MULTIPLIER = np.uint32(2654435761)


class CorruptBlockError(ValueError):
    """Raised when a block fails magic number or checksum validation."""


def encode_block(ids: np.ndarray) -> bytes:
    """Compress one or more unsigned 32-bit IDs."""
    ids = np.ascontiguousarray(ids, "<u4")
    dict_array = pa.array(ids).dictionary_encode()
    alphabet, index_to_symbol = np.unique(
        dict_array.dictionary.to_numpy().astype(np.int64), return_inverse=True
    )
    num_lanes, num_steps = _lane_shape(len(ids))
    padded = np.zeros(num_lanes * num_steps, np.int32)
    padded[: len(ids)] = index_to_symbol.astype(np.int32).take(
        dict_array.indices.to_numpy()
    )

    model = _MixtureModel(len(alphabet), num_lanes)
    encoder = RangeEncoder(num_lanes)
    for symbols in np.ascontiguousarray(padded.reshape(num_lanes, num_steps).T):
        encoder.put(*model.advance(symbols))
    encoded_alphabet = golomb.encode(alphabet)
    body = (
        _HEADER.pack(MAGIC, len(ids), len(encoded_alphabet), zlib.crc32(ids))
        + encoded_alphabet
        + encoder.finish()
    )
    return body + _CHECKSUM.pack(zlib.crc32(body))


def decode_block(block: bytes) -> np.ndarray:
    """Decompress a block, verifying the block checksum before decoding and the ID checksum afterwards."""
    body = block[: -_CHECKSUM.size]
    checksum = block[-_CHECKSUM.size :]
    if not body.startswith(MAGIC) or checksum != _CHECKSUM.pack(zlib.crc32(body)):
        raise CorruptBlockError(
            "The bytes of a token block do not match their checksum."
        )
    _, num_ids, alphabet_bytes, ids_checksum = _HEADER.unpack_from(body)
    code_start = _HEADER.size + alphabet_bytes
    alphabet = golomb.decode(body[_HEADER.size : code_start]).astype("<u4")
    num_lanes, num_steps = _lane_shape(num_ids)

    model = _MixtureModel(len(alphabet), num_lanes)
    decoder = RangeDecoder(body[code_start:], num_lanes)
    decoded = np.empty((num_steps, num_lanes), "<u4")
    for step in range(num_steps):
        symbols = model.symbols_at(decoder.peek())
        decoder.take(*model.advance(symbols))
        decoded[step] = _take_unchecked(alphabet, symbols)
    ids = decoded.T.ravel()[:num_ids]
    if zlib.crc32(ids) != ids_checksum:
        raise CorruptBlockError("The ids of a token block do not match their checksum.")
    return ids


def _lane_shape(num_ids: int) -> tuple[int, int]:
    num_lanes = math.ceil(num_ids / LANE_LENGTH)
    return num_lanes, math.ceil(num_ids / num_lanes)


def _hash_slots(prev_symbols: np.ndarray, symbols: np.ndarray) -> np.ndarray:
    """Hash each symbol pair to a table slot. Collisions only affect the compression ratio."""
    hashes = ((prev_symbols << 16) + symbols).view(np.uint32) * _HASH_MULTIPLIER
    return (hashes >> np.uint32(32 - TABLE_BITS)).astype(np.intp)


def _take_unchecked(table: np.ndarray, index: np.ndarray) -> np.ndarray:
    """Index into ``table`` without the cost of bounds checking."""
    return table.take(index, mode="wrap")


def _if_negative(signs: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return the 32-bit ``values`` where ``signs`` is negative, else 0. Several times faster than a conditional."""
    return signs >> 31 & values


class _Order1Model:
    """Predicts the most frequent successor of the last symbol, using its relative frequency as the confidence."""

    def __init__(self, num_symbols: int):
        self._visits = np.ones(num_symbols, np.int64)
        self._pairs = np.zeros(1 << TABLE_BITS, np.int32)
        self._leaders = np.zeros(num_symbols, np.int64)
        self.guesses = np.zeros(num_symbols, np.int32)

    def learn(self, contexts: np.ndarray, symbols: np.ndarray) -> None:
        """Update the bigram counts and recompute the prediction for each context."""
        slots = _hash_slots(contexts, symbols)
        self._visits += np.bincount(contexts, minlength=len(self._visits))
        np.add.at(self._pairs, slots, np.int32(1))
        np.maximum.at(
            self._leaders,
            contexts,
            _take_unchecked(self._pairs, slots).astype(np.int64) << 32 | symbols,
        )
        confidence = np.minimum(
            (self._leaders >> 32 << CONFIDENCE_BITS) // self._visits, _MAX_CONFIDENCE
        )
        self.guesses = (self._leaders << CONFIDENCE_BITS | confidence).astype(np.int32)


class _Order2Model:
    """Predicts one successor of the last two symbols.

    Hits increment the confidence and misses decrement it. The prediction is replaced when its confidence reaches zero.
    """

    def __init__(self):
        self._table = np.zeros(1 << TABLE_BITS, np.int32)

    def guess(self, prev_symbols: np.ndarray, symbols: np.ndarray) -> np.ndarray:
        """Return the packed prediction for each lane."""
        self._asked = _hash_slots(prev_symbols, symbols)
        self._guesses = _take_unchecked(self._table, self._asked)
        return self._guesses

    def learn(self, symbols: np.ndarray, hits: np.ndarray) -> None:
        """Update the latest predictions. If lanes share a slot, the largest entry wins regardless of write order."""
        confidence = np.minimum(
            (self._guesses & _MAX_CONFIDENCE) + 2 * hits - 1, _MAX_CONFIDENCE
        )
        updated = self._guesses & ~_MAX_CONFIDENCE | confidence
        replacements = symbols << CONFIDENCE_BITS | 1
        self._table[self._asked] = 0
        np.maximum.at(
            self._table,
            self._asked,
            replacements ^ _if_negative(-confidence, updated ^ replacements),
        )


class _MixtureModel:
    """Per-lane next-symbol distribution: scaled order-0 frequencies plus a point mass for each higher-order prediction.

    A point mass widens its symbol's interval, so mixed intervals take a few lookups and the full CDF is never built.
    """

    def __init__(self, num_symbols: int, num_lanes: int):
        self._order0 = np.zeros(num_symbols, np.int64)
        self._order1 = _Order1Model(num_symbols)
        self._order2 = _Order2Model()
        # Hit counts per mixer context: neither higher order, order 1 only, order 2 only, both.
        self._outcomes = np.tile([2, 1, 1, 0], (_NUM_MIXER_CONTEXTS, 1))
        self._recent_symbols = [np.zeros(num_lanes, np.int32)]
        self._recent_outcomes = []
        self._step = 0
        self._weigh()
        self._predict(*2 * self._recent_symbols)

    def advance(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and size of each symbol's interval, updating the model and advancing one step."""
        order1_hit = (symbols == self._first).astype(np.int32)
        order2_hit = (symbols == self._second).astype(np.int32)
        index = symbols.astype(np.intp)
        start = self._unit * _take_unchecked(self._starts, index)
        start += _if_negative(self._first - symbols, self._first_weight)
        start += _if_negative(self._second - symbols, self._second_weight)
        size = self._unit * _take_unchecked(self._frequencies, index)
        size += self._first_weight * order1_hit + self._second_weight * order2_hit

        prev_symbols = self._recent_symbols[-1]
        self._order2.learn(symbols, order2_hit)
        self._recent_symbols.append(symbols)
        self._recent_outcomes.append(4 * self._situation + 2 * order2_hit + order1_hit)
        self._step += 1
        if self._step % STEPS_PER_UPDATE == 0 or self._step.bit_count() == 1:
            self._review()
            self._weigh()
        self._predict(prev_symbols, symbols)
        return start, size

    def symbols_at(self, code_values: np.ndarray) -> np.ndarray:
        """Return the symbols whose intervals contain ``code_values``.

        Subtracting the higher-order mass below each value reduces the search to an order-0 lookup.
        """
        if self._symbol_at is None:
            self._symbol_at = np.repeat(
                np.arange(len(self._frequencies), dtype=np.int32), self._frequencies
            )
        symbol_diff = self._second - self._first
        order1_start = self._unit * _take_unchecked(
            self._starts, self._first
        ) + _if_negative(symbol_diff, self._second_weight)
        order2_start = self._unit * _take_unchecked(
            self._starts, self._second
        ) + _if_negative(~symbol_diff, self._first_weight)
        mass_below = np.minimum(
            np.maximum(code_values, order1_start) - order1_start, self._first_weight
        )
        mass_below += np.minimum(
            np.maximum(code_values, order2_start) - order2_start, self._second_weight
        )
        return _take_unchecked(
            self._symbol_at, ((code_values - mass_below) / self._unit).astype(np.intp)
        )

    def _predict(self, prev_symbols: np.ndarray, symbols: np.ndarray) -> None:
        order1_preds = _take_unchecked(self._order1.guesses, symbols)
        order2_preds = self._order2.guess(prev_symbols, symbols)
        self._first, self._second = (
            order1_preds >> CONFIDENCE_BITS,
            order2_preds >> CONFIDENCE_BITS,
        )
        confidences = (
            order1_preds & _MAX_CONFIDENCE
        ) << CONFIDENCE_BITS | order2_preds & _MAX_CONFIDENCE
        self._situation = 2 * confidences + (self._first == self._second)
        index = self._situation.astype(np.intp)
        self._unit, self._first_weight, self._second_weight = (
            _take_unchecked(row, index) for row in self._weights
        )

    def _review(self) -> None:
        recent_symbols = np.stack(self._recent_symbols)
        outcomes = np.concatenate(self._recent_outcomes)
        self._order0 += np.bincount(
            recent_symbols[1:].ravel(), minlength=len(self._order0)
        )
        self._order1.learn(recent_symbols[:-1].ravel(), recent_symbols[1:].ravel())
        self._outcomes += np.bincount(outcomes, minlength=self._outcomes.size).reshape(
            self._outcomes.shape
        )
        self._recent_symbols, self._recent_outcomes = self._recent_symbols[-1:], []

    def _weigh(self) -> None:
        frequencies = 1 + (self._order0 + 1) * FREQUENCY_SCALE // (
            self._order0.sum() + len(self._order0)
        )
        self._frequencies, self._starts = frequencies.astype(
            np.int32
        ), lengths_to_offsets(frequencies).astype(np.int32)
        self._symbol_at = None
        total_frequency = frequencies.sum()
        _, order1_weight, order2_weight, joint_weight = (
            self._outcomes.T * (TOTAL - total_frequency) // self._outcomes.sum(axis=1)
        )
        self._weights = np.array(
            [
                (TOTAL - order1_weight - order2_weight - joint_weight)
                // total_frequency,
                order1_weight,
                order2_weight + joint_weight,
            ],
            np.int32,
        )
