"""Golomb-Rice coding of sorted integers (Golomb coding with a power-of-two divisor).

Each delta is split into a unary-coded quotient and a fixed-width remainder. The encoded data consists of a header with
the count and bit width, then all remainders, then all quotients. ``n`` integers spread over a range ``u`` take about
``log2(u / n) + 1.5`` bits each.
"""

import struct

import numpy as np

_HEADER = struct.Struct("<IB")


def encode(values: np.ndarray) -> bytes:
    """Encode non-negative 64-bit integers sorted in ascending order. Duplicates are allowed."""
    deltas = np.diff(values, prepend=0)
    mean_delta = int(deltas.sum()) // max(1, len(deltas))
    width = max(0, mean_delta.bit_length() - 1)
    remainders = np.unpackbits(
        deltas.astype("<i8").view(np.uint8).reshape(-1, 8),
        axis=1,
        count=width,
        bitorder="little",
    )
    unary_lengths = (deltas >> width) + 1
    quotients = np.zeros(unary_lengths.sum(), np.uint8)
    quotients[np.cumsum(unary_lengths) - 1] = 1
    return (
        _HEADER.pack(len(values), width)
        + np.packbits(np.concatenate([remainders.ravel(), quotients])).tobytes()
    )


def decode(encoded: bytes) -> np.ndarray:
    """Decode the output of :func:`encode` into the original sorted integers."""
    count, width = _HEADER.unpack_from(encoded)
    bits = np.unpackbits(np.frombuffer(encoded, np.uint8, offset=_HEADER.size))
    padded = np.zeros((count, 64), np.uint8)
    padded[:, :width] = bits[: count * width].reshape(count, width)
    remainders = np.packbits(padded, bitorder="little").view("<i8")
    quotients = np.diff(np.flatnonzero(bits[count * width :]), prepend=-1) - 1
    return np.cumsum((quotients << width) + remainders)
