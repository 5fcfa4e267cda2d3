"""Double-array trie (Aoe, 1989) over byte strings, with vectorized prefix matching from many text positions."""

from collections.abc import Mapping
from itertools import groupby

import numpy as np

_FREE = -1
_ALPHABET_SIZE = 256


class DoubleArrayTrie:
    """Trie where byte ``b`` transitions node ``s`` to ``t = base[s] + b`` if ``check[t] == s``. The root is node 0."""

    def __init__(self, entries: Mapping[bytes, int]):
        """Build the trie from ``entries``, which must map non-empty keys to non-negative values."""
        bases, parents, values = {}, {}, {}
        occupied = bytearray(b"\1" * _ALPHABET_SIZE + bytes(2 * _ALPHABET_SIZE))
        first_free = 0
        stack = [(0, 0, sorted(entries))]
        while stack:
            node, depth, keys = stack.pop()
            if keys and len(keys[0]) == depth:
                values[node] = entries[keys.pop(0)]
            branches = {
                label: list(group)
                for label, group in groupby(keys, lambda key: key[depth])
            }
            if not branches:
                continue
            first_free = occupied.find(0, first_free)
            base = bases[node] = _first_fit(occupied, first_free, list(branches))
            occupied.extend(bytes(max(0, base + 3 * _ALPHABET_SIZE - len(occupied))))
            for label, child_keys in branches.items():
                occupied[base + label], parents[base + label] = 1, node
                stack.append((base + label, depth + 1, child_keys))
        self._base, self._check, self._value = (
            _to_dense_array(cells, len(occupied)) for cells in (bases, parents, values)
        )

    def matches(
        self, data: np.ndarray, starts: np.ndarray, limits: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Find every key in ``data`` that begins at one of ``starts`` and ends at or before the corresponding limit.

        Returns arrays of start offsets, end offsets and values, with shorter matches first.
        """
        results = [(starts[:0],) * 3]
        nodes = np.zeros(len(starts), np.int32)
        ends = starts
        while len(starts):
            children = self._base[nodes] + data[ends]
            has_transition = self._check[children] == nodes
            ends = ends + 1
            values = self._value[children]
            matched = np.flatnonzero(has_transition & (values != _FREE))
            results.append((starts[matched], ends[matched], values[matched]))
            active = np.flatnonzero(has_transition & (ends < limits))
            nodes = children[active]
            starts = starts[active]
            ends = ends[active]
            limits = limits[active]
        return tuple(map(np.concatenate, zip(*results)))


def _first_fit(occupied: bytearray, cell: int, labels: list[int]) -> int:
    while any(occupied[cell - labels[0] + label] for label in labels):
        cell = occupied.find(0, cell + 1)
    return cell - labels[0]


def _to_dense_array(cells: Mapping[int, int], size: int) -> np.ndarray:
    array = np.full(size, _FREE, np.int32)
    array[list(cells)] = list(cells.values())
    return array
