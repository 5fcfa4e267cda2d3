"""Small test corpora. All texts are synthetic."""

import os
import random
from pathlib import Path

import tokenizers

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = [
    *"file row record value slot bits digest fingerprint root kept keep_id group group_size shard size tokens".split(),
    *"ids start length offset position pool score features probability prediction label raw fold".split(),
    *"_metadata _salt with.dot".split(),
]
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\n\r\x0b\x0c ",
    "12345 !?",
    "one",
    "Two  words",
    "It's   DONE.\n\nWe'll see:\r\n\ta,b;c <|endoftext|> <|startoftext|>x",
    "no break em\u0085next\u3000wide\x1fend \x00 nul",
    "İstanbul ΟΔΟΣ ǅ ß ﬁ é café  × ÷ \n\"quoted\"\n'single' ▁marker",
    "日本語のテキスト 🙂🙂 \U0010ffff",
]
SYLLABLES = {
    "aa": "ka lo mi nu ta pe ho wa".split(),
    "bb": "str ght ing the ble wh ck ou".split(),
    "cc": "щи да но вы ра же ль ст".split(),
}


def prose(seed: int, words: int = 60, lang: str = "aa") -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4))) for _ in range(words)
    )


def documents(spark, rows, num_partitions: int = 3):
    """Create a documents DataFrame from (doc_id, text) or (doc_id, text, lang) rows, padded with nulls."""
    padded_rows = [(*row, *[None] * (5 - len(row))) for row in rows]
    return spark.createDataFrame(padded_rows, DOCUMENTS_SCHEMA).coalesce(num_partitions)


def make_edge_case_rows() -> list[tuple]:
    """Return rows covering edge-case texts, a very long text, duplicate rows, a duplicate id and null ids."""
    text_rows = list(enumerate([*EDGE_CASE_TEXTS, prose(1, 40_000)], start=-3))
    return [
        *text_rows,
        (50, prose(2)),
        (50, prose(2)),
        (50, prose(3)),
        (None, prose(3)),
        (None, prose(4)),
        (None, None),
    ]


def with_conflicting_columns(df):
    return df.selectExpr(
        "*",
        *(
            f"'{name}' AS `{name}`"
            for name in CONFLICTING_COLUMN_NAMES
            if name not in df.columns
        ),
    )


def get_tokenizer_path(name: str) -> Path:
    return Path(os.environ["TOKENIZER_DIR"], name)


def encode_with_reference_tokenizer(
    name: str, texts, suffix_ids: tuple[int, ...] = ()
) -> list[list[int]]:
    tokenizer = tokenizers.Tokenizer.from_file(str(get_tokenizer_path(name)))
    encodings = tokenizer.encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [[*encoding.ids, *suffix_ids] for encoding in encodings]


def components(num_nodes: int, edges) -> list[int]:
    """Return the smallest node index in each node's connected component."""
    node_components = [{node} for node in range(num_nodes)]
    for src, dst in edges:
        if node_components[src] is not node_components[dst]:
            merged = node_components[src] | node_components[dst]
            for node in merged:
                node_components[node] = merged
    return [min(component) for component in node_components]


def select_representatives(ids: list, group_keys: list) -> list[tuple]:
    """Return (representative id, group size, is representative) for each row."""
    members = {}
    for index, key in enumerate(group_keys):
        members.setdefault(key, []).append(index)
    representatives = {
        key: min(rows, key=lambda i: (ids[i] is None, ids[i] or 0))
        for key, rows in members.items()
    }
    return [
        (ids[representatives[key]], len(members[key]), representatives[key] == i)
        for i, key in enumerate(group_keys)
    ]
