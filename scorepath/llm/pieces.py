"""SentencePiece encoding and decoding, using Viterbi search over a unigram model.

Text is segmented into the pieces with the highest total log score. Out-of-vocabulary characters use byte fallback,
with one piece per byte. Text is not normalised, so the encode/decode round trip is lossless.
"""

from dataclasses import dataclass
from functools import lru_cache
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import array, coalesce
from sentencepiece import SentencePieceProcessor

from scorepath.llm.arrays import (
    build_binary_array,
    flatten_binary_array,
    flatten_list_array,
    build_list_array,
    lengths_to_offsets,
    offsets_to_segment_ids,
)
from scorepath.llm.double_array import DoubleArrayTrie
from scorepath.llm.word_memo import CachedWordEncoder
from scorepath.llm.workers import iter_chunk_slices, map_values, sanitize_text

SPACE_MARKER = "▁"
# SentencePiece's surface form for unknown ids, and the penalty it subtracts from the lowest piece score for
# out-of-vocabulary characters.
UNKNOWN_SURFACE = " ⁇ "
FALLBACK_PENALTY = 10.0
LATTICE_BYTES = 1 << 18


@dataclass(frozen=True)
class PieceModel:
    """A SentencePiece vocabulary: each id's surface bytes (with the marker replaced by a space) and log score.

    Only normal pieces have a score. ``byte_ids`` holds the ids of the 256 byte-fallback pieces.
    """

    surfaces: tuple[bytes, ...]
    log_scores: tuple[float | None, ...]
    byte_ids: tuple[int, ...]
    leading_space: bool = True

    @classmethod
    def load(cls, path: str | Path) -> "PieceModel":
        """Load the vocabulary from a ``.model`` file with byte fallback.

        BPE models store integer merge ranks instead of unigram log probabilities. Ranks are converted to log
        probabilities using Zipf's law, so the ids are valid for that vocabulary but may differ from BPE's own output.
        """
        model = SentencePieceProcessor(model_file=str(path))
        byte_ids = tuple(model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256))
        if not all(map(model.is_byte, byte_ids)):
            raise ValueError(f"{path} has no pieces for single bytes.")
        surfaces = {piece: bytes([byte]) for byte, piece in enumerate(byte_ids)}
        surfaces[model.unk_id()] = UNKNOWN_SURFACE.encode()
        piece_ids = range(model.get_piece_size())
        normal_ids = [
            piece
            for piece in piece_ids
            if not (piece in surfaces or model.is_control(piece))
        ]
        surfaces |= {
            piece: model.id_to_piece(piece).replace(SPACE_MARKER, " ").encode()
            for piece in normal_ids
        }
        usable_ids = [piece for piece in normal_ids if not model.is_unused(piece)]
        scores = np.array(model.get_score(usable_ids))
        log_scores = dict(
            zip(
                usable_ids,
                (
                    _zipf_log_probs(scores) if (scores % 1 == 0).all() else scores
                ).tolist(),
            )
        )
        leading_space = surfaces[model.encode("a")[0]].startswith(b" ")
        ordered_surfaces = tuple(surfaces.get(piece, b"") for piece in piece_ids)
        return cls(
            ordered_surfaces,
            tuple(map(log_scores.get, piece_ids)),
            byte_ids,
            leading_space,
        )

    def encode(self, text: Column | str) -> Column:
        """Encode the full text as token ids. Null or empty text gives an empty array.

        Ties go to the segmentation with the longer last piece. A literal space marker in the input is encoded with
        byte fallback so that it does not decode to a space.
        """
        return map_values(
            lambda texts: _get_codec(self).encode(texts),
            sanitize_text(text),
            "array<int>",
        )

    def decode(self, ids: Column | str) -> Column:
        """Decode token ids to text. A null array gives an empty string.

        Control pieces are dropped, null and out-of-range ids decode as unknown, and invalid UTF-8 becomes U+FFFD.
        """
        ids_or_empty = coalesce(ids, array().cast("array<int>")).cast("array<long>")
        return map_values(
            lambda id_lists: _get_codec(self).decode(id_lists),
            ids_or_empty,
            "string",
            1 << 20,
        )

    def encode_verified(self, text: Column | str) -> Column:
        """Return a struct of the text's ``ids`` and whether they decode back to it (``round_trip``), in one pass."""

        def encode_and_verify(texts: pa.Array) -> pa.Array:
            codec = _get_codec(self)
            ids = codec.encode(texts)
            return pa.StructArray.from_arrays(
                [ids, pc.equal(codec.decode(ids), texts)], ["ids", "round_trip"]
            )

        return map_values(
            encode_and_verify,
            sanitize_text(text),
            "struct<ids array<int>, round_trip boolean>",
        )


def _zipf_log_probs(scores: np.ndarray) -> np.ndarray:
    ranks = 1 + np.searchsorted(np.sort(-scores), -scores)
    return -np.log(ranks * (1 / ranks).sum())


class _Codec:
    def __init__(self, model: PieceModel):
        piece_scores = {
            piece: score
            for piece, score in enumerate(model.log_scores)
            if score is not None
        }
        self._trie = DoubleArrayTrie(
            {model.surfaces[piece]: piece for piece in piece_scores}
        )
        self._byte_ids = np.array(model.byte_ids, np.int32)
        self._scores = np.zeros(len(model.surfaces))
        self._scores[list(piece_scores)] = list(piece_scores.values())
        # Apply the fallback penalty once per character, on its leading byte.
        self._scores[self._byte_ids[_starts_character(np.arange(256))]] = (
            self._scores.min() - FALLBACK_PENALTY
        )
        self._surfaces = pa.array(
            [*model.surfaces, UNKNOWN_SURFACE.encode()], pa.large_binary()
        )
        self._prefix = " " if model.leading_space else ""

        # Two bytes that are never adjacent within a piece or character mark a safe split point, because every
        # segmentation has a boundary between them.
        self._separable = np.tile(_starts_character(np.arange(256)), (256, 1))
        for piece in piece_scores:
            surface = np.frombuffer(model.surfaces[piece], np.uint8)
            self._separable[surface[:-1], surface[1:]] = False
        self._memo = CachedWordEncoder(self._may_cut, self._encode_words)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        prefixed = pc.if_else(
            pc.equal(texts, ""),
            texts,
            pc.binary_replace_slice(texts, 0, 0, self._prefix),
        )
        return self._memo.encode(prefixed)

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        ids, offsets = flatten_list_array(id_lists, null=-1)
        unk_id = len(self._surfaces) - 1
        data, byte_offsets = flatten_binary_array(
            self._surfaces.take(np.where((ids < 0) | (ids > unk_id), unk_id, ids))
        )
        raw_texts = build_binary_array(data, byte_offsets[offsets]).to_pylist()
        return pa.array(
            [
                text.decode(errors="replace").removeprefix(self._prefix)
                for text in raw_texts
            ],
            pa.string(),
        )

    def _may_cut(self, data: np.ndarray) -> np.ndarray:
        return self._separable.take(data[:-1].astype(np.uint16) << 8 | data[1:])

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        return pa.concat_arrays(
            [
                self._viterbi(words[chunk])
                for chunk in iter_chunk_slices(words, LATTICE_BYTES)
            ]
        )

    def _lattice(
        self, data: np.ndarray, word_ends: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the start, end and id of every lattice edge (piece matches and byte fallbacks), shortest first."""
        is_char_start = np.append(_starts_character(data), True)
        char_starts = np.flatnonzero(is_char_start[:-1]).astype(np.int32)
        starts, ends, ids = self._trie.matches(
            data, char_starts, word_ends[char_starts]
        )
        byte_to_char = np.cumsum(is_char_start, dtype=np.int32) - 1
        in_vocab = np.zeros(len(char_starts), bool)
        in_vocab[
            byte_to_char[starts[byte_to_char[ends] == byte_to_char[starts] + 1]]
        ] = True
        fallbacks = np.flatnonzero(~in_vocab[byte_to_char[:-1]]).astype(np.int32)
        return (
            np.append(fallbacks, starts),
            np.append(fallbacks + 1, ends),
            np.append(self._byte_ids[data[fallbacks]], ids),
        )

    def _viterbi(self, words: pa.Array) -> pa.ListArray:
        """Find each word's best segmentation, vectorised across words and advancing one byte position per step."""
        data, offsets = flatten_binary_array(words)
        byte_to_word = offsets_to_segment_ids(offsets).astype(np.int32)
        starts, ends, ids = self._lattice(data, offsets[1:][byte_to_word])
        word_indices = byte_to_word[starts]
        depth = ends - offsets.astype(np.int32)[word_indices]
        order = np.argsort(depth, kind="stable")
        # Offset node ids by the word index so that each word has its own start node.
        sources = (starts + word_indices)[order]
        targets = (ends + word_indices)[order]
        ids = ids[order]
        start_nodes = offsets + np.arange(len(offsets))

        edge_scores = self._scores[ids]
        best_scores = np.full(start_nodes[-1], -np.inf)
        best_scores[start_nodes[:-1]] = 0
        for low, high in pairwise(lengths_to_offsets(np.bincount(depth)).tolist()):
            np.maximum.at(
                best_scores,
                targets[low:high],
                best_scores[sources[low:high]] + edge_scores[low:high],
            )

        best_edges = np.flatnonzero(
            best_scores[sources] + edge_scores == best_scores[targets]
        )
        backpointers = np.full(len(best_scores), -1)
        np.maximum.at(backpointers, targets[best_edges], best_edges)
        on_path = np.zeros(len(best_scores), bool)
        nodes = start_nodes[1:] - 1
        while len(nodes):
            on_path[nodes] = True
            nodes = sources[backpointers[nodes]]
            nodes = nodes[backpointers[nodes] >= 0]
        return build_list_array(
            ids[backpointers[on_path]], lengths_to_offsets(on_path)[start_nodes]
        )


def _starts_character(data: np.ndarray) -> np.ndarray:
    return data & 0xC0 != 0x80


@lru_cache(maxsize=1)
def _get_codec(model: PieceModel) -> _Codec:
    """Return the model's codec. Each worker caches the most recent one to reuse its trie across tasks."""
    return _Codec(model)
