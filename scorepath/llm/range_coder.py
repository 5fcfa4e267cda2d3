"""A vectorised range coder that processes many lanes in lockstep, coding one symbol per lane in each array operation.

Each symbol is an interval of ``TOTAL``, given by ``start`` and ``size``. The encoded stream contains a 64-bit initial
value per lane, followed by 32-bit words in the order in which the decoder's lanes need them for renormalisation.
"""

import numpy as np

TOTAL_BITS = 28
TOTAL = 1 << TOTAL_BITS
_WORD_BITS = 32
_FULL_RANGE = 1 << 62
_NARROW_RANGE = _FULL_RANGE >> _WORD_BITS


class RangeEncoder:
    """Encodes symbols by narrowing an independent range for each lane."""

    def __init__(self, num_lanes: int):
        self._low = np.zeros(num_lanes, np.int64)
        self._range = np.full(num_lanes, _FULL_RANGE)
        self._set_aside: list[tuple[np.ndarray, np.ndarray]] = []

    def put(self, start: np.ndarray, size: np.ndarray) -> None:
        """Encode one symbol per lane."""
        scale = self._range >> TOTAL_BITS
        self._low += scale * start
        self._range = scale * size
        renorm_lanes = np.flatnonzero(self._range < _NARROW_RANGE)
        self._set_aside.append((renorm_lanes, self._low[renorm_lanes]))
        self._low[renorm_lanes] = 0
        self._range[renorm_lanes] <<= _WORD_BITS

    def finish(self) -> bytes:
        """Propagate carries from the last word back to the first and return the encoded bytes."""
        words = []
        for renorm_lanes, previous_low in reversed(self._set_aside):
            current_low = self._low[renorm_lanes]
            words.append(current_low.astype("<u4").tobytes())
            self._low[renorm_lanes] = previous_low + (current_low >> _WORD_BITS)
        return b"".join([self._low.astype("<i8").tobytes(), *reversed(words)])


class RangeDecoder:
    """Decodes :class:`RangeEncoder` output: :meth:`peek` locates the next symbols and :meth:`take` consumes them."""

    def __init__(self, code: bytes, num_lanes: int):
        self._value = np.frombuffer(code, "<i8", num_lanes).copy()
        self._words = np.frombuffer(code, "<u4", offset=self._value.nbytes)
        self._range = np.full(num_lanes, _FULL_RANGE)

    def peek(self) -> np.ndarray:
        """Return a value within the next symbol's interval for each lane."""
        scale = self._range >> TOTAL_BITS
        # Float division is much faster than integer division. The rounded quotient is either exact or one too high.
        quotient = (self._value / scale + 0.5).astype(np.int64)
        return (quotient + (self._value - quotient * scale >> 63)).astype(np.int32)

    def take(self, start: np.ndarray, size: np.ndarray) -> None:
        """Consume one symbol per lane, given its interval."""
        scale = self._range >> TOTAL_BITS
        self._value -= scale * start
        self._range = scale * size
        renorm_lanes = np.flatnonzero(self._range < _NARROW_RANGE)
        words, self._words = (
            self._words[: len(renorm_lanes)],
            self._words[len(renorm_lanes) :],
        )
        self._value[renorm_lanes] = self._value[renorm_lanes] << _WORD_BITS | words
        self._range[renorm_lanes] <<= _WORD_BITS
