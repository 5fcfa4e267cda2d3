"""Helpers for ragged data stored as flat NumPy arrays with offsets, matching Arrow's memory layout."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def lengths_to_offsets(lengths) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the end offset of the last."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:], dtype=np.int64)
    return offsets


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment ID of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def expand_ranges(
    starts: np.ndarray, stops: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand ``[start, stop)`` ranges into parallel arrays of range indices and values."""
    offsets = lengths_to_offsets(stops - starts)
    segment_ids = offsets_to_segment_ids(offsets)
    return segment_ids, np.arange(offsets[-1]) + (starts - offsets[:-1])[segment_ids]


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the integers in each segment. Empty segments sum to 0."""
    return np.diff(lengths_to_offsets(values)[offsets])


def flatten_binary_array(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and offsets of a string or binary array, which must not contain nulls."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def build_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.LargeBinaryArray:
    """Build a binary array from bytes and offsets. Inverse of :func:`flatten_binary_array`."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64, copy=False)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def to_python_strings(values: pa.Array) -> list[str]:
    """Convert a string or UTF-8 binary array to Python strings. Much faster than ``to_pylist``."""
    return values.cast(pa.large_string()).to_numpy(zero_copy_only=False).tolist()


def flatten_list_array(
    lists: pa.ListArray, null: int = 0
) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values and offsets of a numeric list array, filling missing values with ``null``."""
    offsets = lists.offsets.to_numpy().astype(np.int64)
    return lists.flatten().fill_null(null).to_numpy(), offsets - offsets[0]


def build_list_array(values, offsets) -> pa.ListArray:
    """Build a list array from values and offsets. Inverse of :func:`flatten_list_array`."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def coalesce_batches(
    batches: Iterable[pa.RecordBatch], min_rows: int
) -> Iterator[pa.RecordBatch]:
    """Concatenate consecutive batches until they reach ``min_rows``. The last may be smaller, but none is empty."""
    buffered_batches, row_count = [], 0
    for batch in batches:
        buffered_batches.append(batch)
        row_count += batch.num_rows
        if row_count >= min_rows:
            yield pa.concat_batches(buffered_batches)
            buffered_batches, row_count = [], 0
    if row_count:
        yield pa.concat_batches(buffered_batches)


@dataclass(frozen=True)
class Words:
    """Texts split on whitespace and dictionary-encoded, so that each distinct word is processed only once."""

    distinct: pa.StringArray
    index: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.StringArray) -> "Words":
        """Tokenize ``texts``. ``index`` holds each word's position in ``distinct``; ``offsets`` delimits each text."""
        token_lists = pc.utf8_split_whitespace(texts)
        tokens = token_lists.flatten()
        is_nonempty = pc.binary_length(tokens).to_numpy() > 0
        encoded = tokens.dictionary_encode()
        return cls(
            encoded.dictionary,
            encoded.indices.to_numpy()[is_nonempty],
            lengths_to_offsets(is_nonempty)[token_lists.offsets.to_numpy()],
        )

    def total(self, word_values: np.ndarray) -> np.ndarray:
        """Sum ``word_values`` (one integer per distinct word) over the words of each text."""
        return segment_sums(word_values.take(self.index), self.offsets)
