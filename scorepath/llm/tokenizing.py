"""Tokenize text using a tokenizer file from the ``tokenizers`` library.

Token ids are passed between operators *packed* into one binary value of little-endian unsigned 32-bit integers, which
Spark can shuffle, slice and checksum without processing each id.
"""

import json
import os
import string
from dataclasses import dataclass
from functools import lru_cache, partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tokenizers
from pyspark.sql import Column

from scorepath.llm.arrays import (
    build_binary_array,
    flatten_list_array,
    build_list_array,
    to_python_strings,
)
from scorepath.llm.word_memo import TOKEN_IDS_TYPE, CACHE_BYTES, CachedWordEncoder
from scorepath.llm.workers import map_values, sanitize_text

ID_TYPE = np.dtype("<u4")

# Settings under which no token crosses a word boundary or depends on the text beyond it.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_WORD_PRE_TOKENIZERS = (
    {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True},
    {
        "type": "Split",
        "pattern": {"Regex": _WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
)
_WORD_LOCAL_NORMALIZERS = (
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "ByteLevel", "add_prefix_space": False},
)

# Byte class flags. _STOP excludes brackets, pipes and underscores because special tokens contain them.
_VISIBLE = 1
_LETTER = 2
_SPACE = 4
_STOP = 8
_NEWLINE = 16
_CHAR_CLASS_MEMBERS = {
    _VISIBLE: string.ascii_letters + string.digits + string.punctuation,
    _LETTER: string.ascii_letters,
    _SPACE: " \t\n\r",
    _STOP: '.,;:!?"#$%&*()-',
    _NEWLINE: "\n",
}
_BYTE_CLASS_FLAGS = bytes(
    sum(flag for flag, members in _CHAR_CLASS_MEMBERS.items() if chr(byte) in members)
    for byte in range(256)
)
# Latin, Greek and Cyrillic letters lie below this code point, and none of them combines with another.
_PLAIN_LETTERS_END = 0x530


@dataclass(frozen=True)
class Tokenizer:
    """A tokenizer whose JSON ``definition`` is serialized with the tasks. Null text is treated as empty.

    ``memo_bytes`` is the size of each worker's word cache. A larger cache is faster and does not affect the ids.
    """

    definition: str
    memo_bytes: int = CACHE_BYTES

    @classmethod
    def load(cls, path: str | Path, memo_bytes: int = CACHE_BYTES) -> "Tokenizer":
        """Load a tokenizer from a local file on the driver."""
        return cls(Path(path).read_text(encoding="utf-8"), memo_bytes)

    def count(self, text: Column | str) -> Column:
        """Count the tokens in each text."""
        return map_values(
            lambda texts: pc.list_value_length(self.encode(texts)),
            sanitize_text(text),
            "int",
        )

    def packed_ids(self, text: Column | str, end_id: int | None = None) -> Column:
        """Return each text's packed token ids, followed by ``end_id`` if given."""

        def encode_and_pack(texts: pa.Array) -> pa.Array:
            token_ids, offsets = self.encode_flat(texts, end_id)
            return build_binary_array(token_ids, offsets * ID_TYPE.itemsize).cast(
                pa.binary()
            )

        return map_values(encode_and_pack, sanitize_text(text), "binary")

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the library's token ids for each text, without adding special tokens. Runs inside a task."""
        return _memo(self.definition, self.memo_bytes).encode(texts)

    def encode_flat(
        self, texts: pa.Array, end_id: int | None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return flattened token ids and offsets, appending ``end_id`` to each text if given. Runs inside a task."""
        token_ids, offsets = flatten_list_array(self.encode(texts))
        token_ids = token_ids.astype(ID_TYPE)
        if end_id is None:
            return token_ids, offsets
        return np.insert(token_ids, offsets[1:], end_id), offsets + np.arange(
            len(offsets)
        )


@lru_cache(maxsize=1)
def _memo(definition: str, memo_bytes: int) -> CachedWordEncoder:
    """Return the encoder for a tokenizer definition. Each worker caches its most recent one across tasks."""
    # Disable parallelism by default because Spark allocates one core per task.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = tokenizers.Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    if _supports_per_word_encoding(json.loads(definition)):
        return CachedWordEncoder(
            _word_boundaries,
            partial(_encode_words, tokenizer, _build_translation_table(tokenizer)),
            memo_bytes,
        )
    return CachedWordEncoder(
        _no_boundaries, partial(_encode_texts, tokenizer), memo_bytes
    )


def _encode_texts(tokenizer: tokenizers.Tokenizer, texts: pa.Array) -> pa.ListArray:
    encodings = tokenizer.encode_batch_fast(
        to_python_strings(texts), add_special_tokens=False
    )
    return pa.array([encoding.ids for encoding in encodings], TOKEN_IDS_TYPE)


def _encode_words(
    tokenizer: tokenizers.Tokenizer, spellings: dict[int, str], words: pa.Array
) -> pa.ListArray:
    """Encode words, with a fast path for those that contain only plain letters.

    The pre-tokenizer never splits such words, so they are passed directly to the model at a quarter of the cost.
    """
    words = words.cast(pa.large_string())
    is_plain = pc.match_substring_regex(
        words, f"^ ?[{''.join(map(chr, spellings)).strip()}]+$"
    )
    token_ids, offsets = [], [0]
    for tokens in map(
        tokenizer.model.tokenize,
        _translate_words(to_python_strings(words.filter(is_plain)), spellings),
    ):
        for token in tokens:
            token_ids.append(token.id)
        offsets.append(len(token_ids))
    plain_ids = build_list_array(np.array(token_ids, np.int32), np.array(offsets))
    combined_ids = pa.concat_arrays(
        [_encode_texts(tokenizer, words.filter(pc.invert(is_plain))), plain_ids]
    )
    return combined_ids.take(
        pc.inverse_permutation(pc.sort_indices(is_plain).cast(pa.int64()))
    )


def _translate_words(words: list[str], spellings: dict[int, str]) -> list[str]:
    table = [spellings.get(code, code) for code in range(_PLAIN_LETTERS_END)]
    return "\n".join([*words, ""]).translate(table).split("\n")[:-1]


def _build_translation_table(tokenizer: tokenizers.Tokenizer) -> dict[int, str]:
    """Map a leading space and each plain letter to its normalized, pre-tokenized form."""

    def pre_tokenize(text: str) -> list[str]:
        text = (
            tokenizer.normalizer.normalize_str(text) if tokenizer.normalizer else text
        )
        return [piece for piece, _ in tokenizer.pre_tokenizer.pre_tokenize_str(text)]

    letters = {
        code: pre_tokenize(chr(code))
        for code in range(_PLAIN_LETTERS_END)
        if chr(code).isalpha()
    }
    return {ord(" "): pre_tokenize(" a")[0][:-1]} | {
        code: pieces[0] for code, pieces in letters.items() if len(pieces) == 1
    }


def _word_boundaries(data: np.ndarray) -> np.ndarray:
    """Mark word boundaries: before whitespace, between a letter and ``_STOP`` punctuation, and after a lone newline."""
    flags = np.frombuffer(bytearray(data).translate(_BYTE_CLASS_FLAGS), np.uint8)
    # Two-byte characters from U+00C0 onward are never whitespace, so mark their last byte as visible.
    flags[1:] |= (data[:-1] >= 0xC3) & (data[:-1] <= 0xDF)
    is_visible, is_letter, is_space, is_delimiter, is_newline = (
        flags & flag != 0 for flag in _CHAR_CLASS_MEMBERS
    )
    is_boundary = is_visible[:-1] & is_space[1:] | is_letter[:-1] & is_delimiter[1:]
    is_boundary[1:] |= is_visible[:-2] & is_newline[1:-1] & is_visible[2:]
    return is_boundary


def _no_boundaries(data: np.ndarray) -> np.ndarray:
    return np.zeros_like(data[1:], bool)


def _supports_per_word_encoding(config: dict) -> bool:
    """Check whether words can be encoded independently. The whole-text fallback is equally correct but slower."""

    def get_steps(stage: str, steps_key: str) -> list[dict]:
        return (
            config[stage].get(steps_key, [config[stage]]) if config.get(stage) else []
        )

    def matches_any(step: dict, supported: tuple[dict, ...]) -> bool:
        return any(
            all(step.get(name) == value for name, value in option.items())
            for option in supported
        )

    def spans_words(token: dict) -> bool:
        token_bytes = np.frombuffer(token["content"].encode(), np.uint8)
        return (
            token["lstrip"]
            or token["rstrip"]
            or token["single_word"]
            or _word_boundaries(token_bytes).any()
        )

    pre_tokenizers = get_steps("pre_tokenizer", "pretokenizers")
    return (
        bool(pre_tokenizers)
        and matches_any(pre_tokenizers[0], _WORD_PRE_TOKENIZERS)
        and all(
            matches_any(step, _WORD_LOCAL_NORMALIZERS)
            for step in get_steps("normalizer", "normalizers") + pre_tokenizers[1:]
        )
        and not any(map(spans_words, config.get("added_tokens", [])))
    )
